"""Mart and dashboard queries over a directory of input tables. Write jobs use a new lake in the shared directory."""

import posixpath
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from playlake.operators.joins import union_all
from playlake.operators.ordering import get_latest_dates
from playlake.plans.serving import dashboard, exports, marts
from playlake.plans.serving.dashboard import Selection
from playlake.plans.warehouse.entities import GOLD, build_gold_view
from playlake.plans.warehouse.loads import load_datasets
from playlake.schemas import CURVE, DAILY, INVENTORY, METADATA, STATS
from playlake.session import materialize, new_scratch_dir
from playlake.sources.inputs import read_datasets, read_input, read_inputs
from playlake.sources.lake import Lake

SELECT_ALL = Selection()

_PANEL_COLUMNS = (
    *("panel", "load_date", "media_title", "media_id", "second_index"),
    *(
        "play_count",
        "visitors",
        "hours_watched",
        "play_rate",
        "engagement",
        "engagement_value",
        "rewatch_value",
    ),
)


def main_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all engagement snapshots with the description from the same load date, latest load first."""
    return marts.MAIN_MART.present(_build_main_mart(spark, data_dir))


def curve_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per second of each curve snapshot with its media title, sorted by media and second."""
    return marts.build_sorted_curve_mart(*read_inputs(spark, data_dir, CURVE, METADATA))


def daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily load counts, plays and hours watched reported on each load date, latest `stat_date` first."""
    return marts.DAILY_MART.present(
        marts.build_daily_mart(*read_inputs(spark, data_dir, DAILY, METADATA))
    )


def inventory_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inventory for all load dates with parsed timestamps, most recently updated first."""
    inventory = build_gold_view(INVENTORY, read_input(spark, data_dir, INVENTORY))
    return marts.INVENTORY_MART.present(marts.with_parsed_timestamps(inventory))


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted title and load date options for the dashboard filters."""
    return dashboard.get_filter_options(_build_main_mart(spark, data_dir))


def filtered_daily_mart(
    spark: SparkSession, data_dir: str, selection: Selection | None = None
) -> DataFrame:
    """Filter the daily mart by `selection`, which defaults to video titles and the last seven load dates."""
    daily = marts.build_daily_mart(*read_inputs(spark, data_dir, DAILY, METADATA))
    return (
        (selection or _build_recent_video_selection(spark, data_dir))
        .apply(daily)
        .select(*marts.DAILY_MART.columns)
    )


def dashboard_selection_panels(
    spark: SparkSession,
    data_dir: str,
    selection: Selection | None = None,
    panels: Collection[str] | None = None,
) -> DataFrame:
    """Union the KPI, trend, bar and curve panels, or only `panels`. Defaults to videos on the last seven load dates."""
    selection = selection or _build_recent_video_selection(spark, data_dir)
    charts = dashboard.build_chart_panels(
        *read_inputs(spark, data_dir, STATS, CURVE, METADATA), selection
    )
    df = union_all(
        chart.withColumn("panel", lit(name)) for name, chart in charts.items()
    ).select(*_PANEL_COLUMNS)
    return df if panels is None else df.filter(col("panel").isin(list(panels)))


def dashboard_kpis(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return the five dashboard KPIs and their display labels."""
    return dashboard.compute_kpis(_get_filtered_facts(spark, data_dir, selection))


def load_date_trend(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return plays, visitors, hours watched, play rate and engagement per load date."""
    return dashboard.load_date_trend(_get_filtered_facts(spark, data_dir, selection))


def plays_and_visitors_by_title(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Sum and rank plays and visitors per title."""
    return dashboard.aggregate_by_title(_get_filtered_facts(spark, data_dir, selection))


def plays_and_visitors_by_media(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Sum and rank plays and visitors per media, so that shared or changed titles don't distort the totals."""
    return dashboard.aggregate_by_media(_get_filtered_facts(spark, data_dir, selection))


def selected_media_metadata(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return the distinct descriptions of the selected media."""
    return dashboard.get_distinct_descriptions(
        _get_filtered_facts(spark, data_dir, selection)
    )


def current_curve_series(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return the engagement and rewatch series from the latest snapshot of each media that has a title."""
    return dashboard.get_latest_curves(
        *read_inputs(spark, data_dir, CURVE, METADATA), selection
    )


def export_main_mart_csv(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Export the main mart to CSV with the dashboard filters applied, and read it back."""
    return exports.export_main_mart(
        _get_filtered_facts(spark, data_dir, selection),
        new_scratch_dir(spark, "main_mart_csv"),
    )


def export_daily_mart_csv(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Export the selected daily mart rows to CSV, excluding null titles, and read them back."""
    daily = selection.apply(
        marts.build_daily_mart(*read_inputs(spark, data_dir, DAILY, METADATA))
    )
    return exports.export_daily_mart(daily, new_scratch_dir(spark, "daily_mart_csv"))


def export_inventory_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the inventory to CSV and read it back."""
    inventory = build_gold_view(INVENTORY, read_input(spark, data_dir, INVENTORY))
    return exports.export_inventory(inventory, new_scratch_dir(spark, "inventory_csv"))


def register_catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lake, register seven of its tables, and return their row counts as queried through the catalog."""
    lake, database = _create_populated_lake(
        spark, data_dir, gold_only=GOLD.keys() - {STATS}
    )
    marts.publish_catalog(lake, database)
    return marts.count_catalog_rows(lake, database)


def dashboard_refresh(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Load the lake, write all panel tables, and return their row counts."""
    lake, database = _create_populated_lake(spark, data_dir, gold_only=GOLD.keys())
    return dashboard.count_panel_rows(
        dashboard.refresh_dashboard(lake, database, selection.titles, selection.dates)
    )


def serve_marts_across_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mart views once and return their coverage before and after loading the latest date."""
    lake = Lake.scratch(spark)
    documents = read_datasets(spark, data_dir, *GOLD)
    database = posixpath.basename(lake.root)
    load_dates = union_all(df.select("load_date") for df in documents.values())
    is_latest_date = col("load_date").isin(get_latest_dates(load_dates, 1))

    def load_batch(date_filter: Column) -> None:
        load_datasets(
            lake,
            {dataset: df.filter(date_filter) for dataset, df in documents.items()},
            gold_only=GOLD,
        )

    def get_coverage(load_number: int) -> DataFrame:
        return marts.compute_mart_coverage(lake, database).select(
            lit(load_number).alias("load_number"), "*"
        )

    load_batch(~is_latest_date)
    marts.publish_marts(lake, database)
    initial_coverage = materialize(get_coverage(1))
    load_batch(is_latest_date)
    return initial_coverage.union(get_coverage(2))


def _build_recent_video_selection(spark: SparkSession, data_dir: str) -> Selection:
    """Build a selection of all video titles and the last seven load dates."""
    metadata, stats = read_inputs(spark, data_dir, METADATA, STATS)
    videos = build_gold_view(METADATA, metadata).filter(col("media_type") == "Video")
    return Selection(videos.select("media_title"), get_latest_dates(stats, 7))


def _build_main_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.build_main_mart(*read_inputs(spark, data_dir, STATS, METADATA))


def _get_filtered_facts(
    spark: SparkSession, data_dir: str, selection: Selection
) -> DataFrame:
    return selection.apply(_build_main_mart(spark, data_dir))


def _create_populated_lake(
    spark: SparkSession, data_dir: str, gold_only: Collection[str]
) -> tuple[Lake, str]:
    """Return a new lake with all gold tables loaded, and a database name taken from its unique directory name."""
    lake = Lake.scratch(spark)
    load_datasets(lake, read_datasets(spark, data_dir, *GOLD), gold_only=gold_only)
    return lake, posixpath.basename(lake.root)
