"""Dashboard filters and panel datasets."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    desc,
    format_number,
    isnotnull,
    lit,
    max_by,
)

from playlake.functions.measures import format_percent, sum_or_zero, sum_columns
from playlake.operators.dedupe import get_latest_snapshots, get_daily_snapshots
from playlake.operators.joins import lookup, union_all
from playlake.operators.ordering import with_global_row_number
from playlake.plans.serving import marts
from playlake.plans.serving.marts import (
    CURVE_MART,
    DAILY_MART,
    INVENTORY_MART,
    MAIN_MART,
    Mart,
)
from playlake.plans.warehouse.entities import explode_curve_seconds
from playlake.session import materialize, run_concurrently
from playlake.sources.catalog import count_rows
from playlake.sources.lake import Lake
from playlake.sources.tables import Table

PANELS = (
    "kpis",
    "metadata",
    "trend",
    "plays_by_title",
    "visitors_by_title",
    "curve",
    "daily",
    "preview",
    "inventory",
)

# Maps each bar chart measure to its rank column.
RANK_COLUMNS = {"play_count": "play_rank", "visitors": "visitor_rank"}


@dataclass(frozen=True)
class Selection:
    """User-selected title and load date filters. None selects all values and an empty list selects nothing.

    Rows with a null title are always excluded. A long list of titles can be passed as a single-column DataFrame.
    """

    titles: Sequence[str] | DataFrame | None = None
    dates: Sequence[str | date] | None = None

    def on_dates(self, df: DataFrame) -> DataFrame:
        """Filter `df` to the selected load dates."""
        return (
            df
            if self.dates is None
            else df.filter(col("load_date").isin([str(day) for day in self.dates]))
        )

    def apply(self, mart: DataFrame) -> DataFrame:
        """Filter the mart by title and load date. Lists become predicates that Spark pushes down to the scans."""
        df = self.on_dates(mart.filter(isnotnull("media_title")))
        if isinstance(self.titles, DataFrame):
            return lookup(
                df,
                self.titles.toDF("media_title").distinct(),
                ["media_title"],
                "left_semi",
            )
        return (
            df
            if self.titles is None
            else df.filter(col("media_title").isin(list(self.titles)))
        )

    def within(self, main: DataFrame) -> "Selection":
        """Return a selection for other marts, with unset filters limited to the titles and dates in the `main` mart."""
        titles, dates = self.titles, self.dates
        return Selection(
            main.select("media_title") if titles is None else titles,
            (
                [row.load_date for row in main.select("load_date").distinct().collect()]
                if dates is None
                else dates
            ),
        )


def get_filter_options(main: DataFrame) -> DataFrame:
    """Return the main mart's distinct titles and load dates, each ranked in ascending order."""

    def get_options(column: str) -> DataFrame:
        values = main.select(col(column).alias("option_value")).dropna().distinct()
        ranked = with_global_row_number(
            values, ["option_value"], "option_rank", start=1
        )
        return ranked.select(lit(column).alias("filter_name"), "*")

    return union_all(
        run_concurrently(
            main.sparkSession,
            partial(get_options, "media_title"),
            partial(get_options, "load_date"),
        )
    )


def compute_kpis(facts: DataFrame) -> DataFrame:
    """Compute the five dashboard KPIs (totals and unweighted means) and their display labels."""
    kpis = facts.agg(
        sum_or_zero("play_count").alias("total_plays"),
        sum_or_zero("visitors").alias("total_visitors"),
        avg("play_rate").alias("avg_play_rate"),
        avg("engagement").alias("avg_engagement"),
        sum_or_zero("hours_watched").alias("total_hours"),
    )
    return kpis.withColumns(
        {
            "plays_label": format_number("total_plays", 0),
            "visitors_label": format_number("total_visitors", 0),
            "play_rate_label": format_percent("avg_play_rate"),
            "engagement_label": format_percent("avg_engagement"),
            "hours_label": format_number("total_hours", 2),
        }
    )


def load_date_trend(facts: DataFrame) -> DataFrame:
    """Compute totals and unweighted means per load date, sorted by date."""
    daily_kpis = facts.groupBy("load_date").agg(*_kpi_aggregations())
    return daily_kpis.withColumn(
        "load_date", col("load_date").try_cast("date")
    ).orderBy("load_date")


def aggregate_by_title(facts: DataFrame) -> DataFrame:
    """Sum and rank plays and visitors per title. Media that share a title are aggregated together."""
    totals = facts.groupBy("media_title").agg(
        *sum_columns(*RANK_COLUMNS), count_distinct("media_id").alias("media_count")
    )
    return _with_ranks(totals, "media_title")


def aggregate_by_media(facts: DataFrame) -> DataFrame:
    """Sum and rank plays and visitors per media. A renamed media yields a single row with its latest title."""
    latest_title = max_by("media_title", "load_date").alias("media_title")
    return _with_ranks(
        facts.groupBy("media_id").agg(latest_title, *sum_columns(*RANK_COLUMNS)),
        "media_id",
    )


def get_distinct_descriptions(facts: DataFrame) -> DataFrame:
    """Return the distinct combinations of description columns for each media."""
    return facts.select("media_id", *marts.DESCRIPTION_COLUMNS).distinct()


def get_latest_curves(
    curves: DataFrame, metadata: DataFrame, selection: Selection
) -> DataFrame:
    """Return the latest engagement and rewatch series of each selected media within the selected dates."""
    return _build_curve_series(
        get_latest_snapshots(selection.on_dates(curves)), metadata, selection
    )


def build_chart_panels(
    stats: DataFrame, curves: DataFrame, metadata: DataFrame, selection: Selection
) -> dict[str, DataFrame]:
    """Build the `kpis`, `trend`, `bars` and `curve` panels filtered by `selection`. Each is evaluated lazily."""
    facts = selection.apply(marts.build_main_mart(stats, metadata))
    return {
        "kpis": facts.agg(*_kpi_aggregations()),
        "trend": facts.groupBy("load_date").agg(*_kpi_aggregations()),
        "bars": facts.groupBy("media_title").agg(*sum_columns(*RANK_COLUMNS)),
        "curve": _build_curve_series(
            get_daily_snapshots(curves),
            metadata,
            selection.within(marts.build_main_mart(stats, metadata)),
        ),
    }


def get_filtered_marts(
    lake: Lake, database: str, selection: Selection
) -> dict[Mart, DataFrame]:
    """Publish the four mart views and return them filtered by `selection`. The inventory is never filtered."""
    views = marts.publish_marts(lake, database)
    scoped_selection = selection.within(views[MAIN_MART])
    if selection.titles is None:
        # Materialize the titles so the two marts that filter on them don't each recompute the main mart's join.
        scoped_selection = replace(
            scoped_selection, titles=materialize(scoped_selection.titles.distinct())
        )
    selections = {
        MAIN_MART: selection,
        CURVE_MART: scoped_selection,
        DAILY_MART: scoped_selection,
    }
    return {
        mart: selections[mart].apply(view) if mart in selections else view
        for mart, view in views.items()
    }


def refresh_dashboard(
    lake: Lake,
    database: str,
    titles: Sequence[str] | DataFrame | None = None,
    dates: Sequence[str | date] | None = None,
) -> dict[str, Table]:
    """Overwrite each `dashboard/<panel>` table from the marts and return the tables by panel name.

    All titles and dates are selected by default. Stored rows are unordered, so the bar charts include rank columns.
    """
    filtered_marts = get_filtered_marts(lake, database, Selection(titles, dates))
    tables = {panel: lake.table("dashboard", panel, []) for panel in PANELS}

    def write_bar_charts(facts: DataFrame) -> None:
        ranked = aggregate_by_title(facts)
        tables["plays_by_title"].overwrite(ranked)
        tables["visitors_by_title"].overwrite(ranked)

    def write_main_panels() -> None:
        # The preview contains all selected facts, so the other panels read it instead of recomputing the mart's join.
        tables["preview"].overwrite(filtered_marts[MAIN_MART])
        facts = tables["preview"].read()
        run_concurrently(
            lake.spark,
            lambda: write_bar_charts(facts),
            lambda: tables["kpis"].overwrite(compute_kpis(facts)),
            lambda: tables["metadata"].overwrite(get_distinct_descriptions(facts)),
            lambda: tables["trend"].overwrite(load_date_trend(facts)),
        )

    run_concurrently(
        lake.spark,
        write_main_panels,
        lambda: tables["curve"].overwrite(filtered_marts[CURVE_MART]),
        lambda: tables["daily"].overwrite(filtered_marts[DAILY_MART]),
        lambda: tables["inventory"].overwrite(filtered_marts[INVENTORY_MART]),
    )
    return tables


def count_panel_rows(panels: Mapping[str, Table]) -> DataFrame:
    """Return the `row_count` of each stored `panel`."""
    return count_rows({panel: table.read() for panel, table in panels.items()}, "panel")


def _kpi_aggregations() -> list[Column]:
    means = (avg(name).alias(name) for name in ("play_rate", "engagement"))
    return [*sum_columns("play_count", "visitors", "hours_watched"), *means]


def _build_curve_series(
    curves: DataFrame, metadata: DataFrame, selection: Selection
) -> DataFrame:
    seconds = explode_curve_seconds(
        selection.apply(marts.with_description(curves, metadata))
    )
    return seconds.select(
        "media_id",
        "second_index",
        "media_title",
        "load_date",
        "engagement_value",
        "rewatch_value",
    )


def _with_ranks(totals: DataFrame, tiebreaker: str) -> DataFrame:
    for measure, rank_column in RANK_COLUMNS.items():
        totals = with_global_row_number(
            totals, [desc(measure), tiebreaker], rank_column, start=1
        )
    return totals
