"""Folder-level metrics and change detection for account media libraries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    desc,
    grouping,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    stack,
    struct,
    when,
)

from playlake.functions.measures import SECONDS_PER_HOUR, sum_columns
from playlake.operators.dedupe import get_latest_snapshots, latest, top_n_per_key
from playlake.operators.joins import lookup, union_all
from playlake.plans.warehouse.entities import (
    get_latest_inventory_records,
    explode_inventory_records,
)
from playlake.session import materialize

FOLDER_KEY = ("account_id", "folder_hashed_id")

# Fields tracked for changes, in output order, mapped to their source columns.
TRACKED_FIELDS = {
    "archived": "archived",
    "duration": "duration",
    "folder": "folder_hashed_id",
    "name": "media_title",
    "section": "section",
    "status": "status",
}


def get_top_media_per_folder(
    inventory: DataFrame, stats: DataFrame, max_rank: int = 3
) -> DataFrame:
    """Return the media with the top `max_rank` play counts in each folder. Ties share a rank.

    Ranking distinct play counts instead of media avoids sending a large folder with many ties to a single task.
    """
    plays = (
        get_latest_snapshots(stats)
        .filter(col("play_count") > 0)
        .select("media_id", "play_count")
    )
    folder_media = get_latest_inventory_records(inventory).filter(
        isnotnull("folder_hashed_id")
    )
    media = materialize(
        folder_media.select("media_id", *FOLDER_KEY, "folder_name", "media_title").join(
            plays, "media_id"
        )
    )
    distinct_counts = media.select(*FOLDER_KEY, "play_count").distinct()
    top_counts = top_n_per_key(
        distinct_counts, FOLDER_KEY, [desc("play_count")], max_rank, "play_rank"
    )
    return lookup(media, top_counts, distinct_counts.columns, "inner")


def build_library_rollup(inventory: DataFrame, stats: DataFrame) -> DataFrame:
    """Aggregate library size, tracking coverage and plays by folder, then roll up to account and grand totals."""
    latest_stats = get_latest_snapshots(stats).select(
        "media_id", "play_count", "hours_watched", lit(True).alias("tracked")
    )
    folder_totals = (
        get_latest_inventory_records(inventory)
        .join(latest_stats, "media_id", "left")
        .groupBy(*FOLDER_KEY)
        .agg(
            count("*").alias("media_count"),
            count_if("archived").alias("archived_count"),
            count("tracked").alias("tracked_count"),
            (F.sum("duration") / SECONDS_PER_HOUR).alias("library_hours"),
            *sum_columns("play_count", "hours_watched"),
        )
    )
    measures = folder_totals.columns[len(FOLDER_KEY) :]
    level = when(grouping("folder_hashed_id") == 0, "folder").otherwise("account")
    subtotals = folder_totals.groupingSets(
        [FOLDER_KEY, FOLDER_KEY[:1]], *FOLDER_KEY
    ).agg(level.alias("level"), *sum_columns(*measures))
    # Unlike an empty grouping set, a global aggregate returns a row even when the input is empty.
    grand_total = folder_totals.agg(lit("all").alias("level"), *sum_columns(*measures))
    return union_all([subtotals, grand_total]).select("level", *FOLDER_KEY, *measures)


def detect_library_changes(inventory: DataFrame) -> DataFrame:
    """Detect media added, removed or edited between each account's consecutive inventory snapshots.

    Adjacent load dates are computed from the keys alone, so no task holds all of an account's snapshots. Each record
    is then compared twice in a single shuffle: as the new state for its own date and as the old state for the next.
    """
    load_key = ["account_id", "load_date"]
    account_window = Window.partitionBy("account_id").orderBy("load_date")
    adjacent_dates = {
        "earlier": lag("load_date").over(account_window),
        "later": lead("load_date").over(account_window),
    }
    load_dates = inventory.select(*load_key).distinct().withColumns(adjacent_dates)
    snapshots = latest(inventory, load_key, ["ingested_at_utc"]).join(
        load_dates, load_key, "left"
    )
    state = struct("position", *TRACKED_FIELDS.values())
    null_state = lit(None)
    stacked_states = stack(
        lit(2),
        "load_date",
        "earlier",
        null_state,
        state,
        "later",
        "load_date",
        state,
        null_state,
    )
    state_pairs = (
        explode_inventory_records(snapshots)
        .select(
            "account_id",
            "media_id",
            stacked_states.alias("load_date", "previous_load_date", "old", "new"),
        )
        .dropna(subset=["media_id", "load_date", "previous_load_date"])
        .groupBy("account_id", "load_date", "media_id", "previous_load_date")
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
    )

    def has_changed(column: str) -> Column:
        return ~col(f"old.{column}").eqNullSafe(col(f"new.{column}"))

    changed_fields = concat_ws(
        ",",
        *(when(has_changed(column), field) for field, column in TRACKED_FIELDS.items()),
    )
    change_type = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .when(changed_fields != "", "edited")
    )
    return (
        state_pairs.withColumn("change", change_type)
        .filter(isnotnull("change"))
        .withColumn("changed_fields", when(col("change") == "edited", changed_fields))
        .drop("old", "new")
    )
