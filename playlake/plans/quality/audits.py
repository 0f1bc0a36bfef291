"""Audits of parsed documents for duplicate, missing or inconsistent data that would affect the dashboard."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from playlake.functions.keys import surrogate_key
from playlake.functions.measures import is_true, sum_or_zero
from playlake.operators.dedupe import get_daily_snapshots
from playlake.operators.joins import union_all
from playlake.plans.warehouse.entities import (
    GOLD,
    GoldTable,
    daily_records,
    explode_inventory_records,
    build_silver_view,
)
from playlake.schemas import (
    AGGREGATED,
    CURVE,
    DAILY,
    INVENTORY,
    METADATA,
    SNAPSHOT_KEY,
    STATS,
)
from playlake.sources.lake import Lake


def count_duplicate_keys(documents: Mapping[str, DataFrame]) -> DataFrame:
    """Count the duplicate keys each gold table would have if all documents were appended without deduplication."""
    records = {
        STATS: documents[STATS],
        METADATA: documents[METADATA],
        DAILY: daily_records(documents[DAILY]),
        INVENTORY: explode_inventory_records(documents[INVENTORY]),
    }
    key_counts = {
        dataset: _count_rows_per_key(df, GOLD[dataset].key_parts)
        for dataset, df in records.items()
    }
    return _summarize_key_counts(
        {**key_counts, CURVE: _count_curve_second_keys(documents[CURVE])}
    )


def count_stored_duplicate_keys(lake: Lake) -> DataFrame:
    """Count duplicate keys within a load in each stored gold table. Only append-only loads produce duplicates."""

    def count_keys(gold_table: GoldTable) -> DataFrame:
        df = lake.table("gold", gold_table.name).read()
        return _count_rows_per_key(
            df,
            [
                name
                for name in ("account_id", "load_date", gold_table.key_name)
                if name in df.columns
            ],
        )

    return _summarize_key_counts(
        {dataset: count_keys(gold_table) for dataset, gold_table in GOLD.items()}
    )


def _summarize_key_counts(key_counts: Mapping[str, DataFrame]) -> DataFrame:
    """Return one summary row per gold table. Each input row gives a number of `keys` that occur `copies` times."""
    copies, keys = col("copies"), col("keys")
    aggregations = [
        sum_or_zero(copies * keys).alias("row_count"),
        sum_or_zero(keys).alias("distinct_keys"),
        sum_or_zero(when(copies > 1, keys)).alias("repeated_keys"),
        coalesce(F.max(copies), lit(0)).alias("max_copies"),
    ]
    return union_all(
        key_counts[dataset].agg(lit(gold_table.name).alias("table_name"), *aggregations)
        for dataset, gold_table in GOLD.items()
    )


def _count_rows_per_key(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    return df.groupBy(*key_columns).agg(
        count("*").alias("copies"), lit(1).alias("keys")
    )


def _count_curve_second_keys(curves: DataFrame) -> DataFrame:
    """Count per-second key occurrences from curve lengths, without exploding the arrays.

    A second occurs once in every curve long enough to include it, so seconds between adjacent lengths share a count.
    """
    length_counts = (
        curves.groupBy(*SNAPSHOT_KEY, array_size("engagement_data").alias("length"))
        .count()
        .filter("length > 0")
    )
    length_window = Window.partitionBy(*SNAPSHOT_KEY).orderBy(desc("length"))
    return length_counts.select(
        F.sum("count").over(length_window).alias("copies"),
        (col("length") - lead("length", default=0).over(length_window)).alias("keys"),
    )


def compute_rerun_fanout(stats: DataFrame, metadata: DataFrame) -> DataFrame:
    """Compute the fan-out in rows and plays from joining append-only facts and dimensions, per load date.

    Join cardinality is the product of the row counts per key on each side, so the joined rows are never materialized.
    """
    run_key = (*SNAPSHOT_KEY, "ingested_at_utc")
    fact_totals = (
        stats.select(*run_key, "play_count")
        .distinct()
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            count("*").alias("facts"),
            F.sum("play_count").alias("plays"),
            max_by("play_count", "ingested_at_utc").alias("last_plays"),
        )
    )
    dimension_counts = metadata.groupBy(*SNAPSHOT_KEY).agg(
        count_distinct("ingested_at_utc").alias("descriptions")
    )
    fanout = coalesce("descriptions", lit(1))
    return (
        fact_totals.join(dimension_counts, [*SNAPSHOT_KEY], "left")
        .groupBy("load_date")
        .agg(
            sum_or_zero("facts").alias("fact_rows"),
            count("*").alias("media_count"),
            sum_or_zero(col("facts") * fanout).alias("joined_rows"),
            sum_or_zero(when(isnull("descriptions"), col("facts"))).alias(
                "unmatched_rows"
            ),
            sum_or_zero(col("plays") * fanout).alias("joined_plays"),
            sum_or_zero("last_plays").alias("true_plays"),
        )
        .withColumn("inflation", try_divide("joined_plays", "true_plays"))
    )


def find_orphan_facts(facts: Mapping[str, DataFrame], metadata: DataFrame) -> DataFrame:
    """Return fact snapshots excluded by the dashboard's title filter, with the reason each has no title."""
    fact_keys = union_all(
        df.select(lit(dataset).alias("dataset"), *SNAPSHOT_KEY)
        for dataset, df in facts.items()
    )
    snapshots = fact_keys.groupBy(*SNAPSHOT_KEY).agg(
        collect_set("dataset").alias("datasets")
    )
    flags = {"titled": isnotnull("name"), "failed": isnotnull("metadata_error")}
    metadata_status = get_daily_snapshots(metadata.withColumns(flags)).select(
        *SNAPSHOT_KEY, *flags
    )
    title_status = metadata_status.groupBy("media_id").agg(
        bool_or("titled").alias("ever_titled")
    )
    reason = (
        when(isnull("titled"), "no_metadata")
        .when(col("failed"), "metadata_error")
        .otherwise("null_title")
    )
    return (
        snapshots.join(metadata_status, [*SNAPSHOT_KEY], "left")
        .filter(~is_true(col("titled")))
        .join(title_status, "media_id", "left")
        .select(
            explode("datasets").alias("dataset"),
            *SNAPSHOT_KEY,
            reason.alias("reason"),
            is_true(col("ever_titled")).alias("titled_elsewhere"),
        )
    )


def generate_strict_keys(lake: Lake, metadata: DataFrame) -> DataFrame:
    """Generate lenient and strict surrogate keys for each media item, and quarantine snapshots with no strict key.

    The lenient key skips a null `hashed_id`, so a failed fetch gives the same media item a second key. The quarantine
    reflects the latest snapshot across all calls, so a row is removed once a later run for its date supplies the ID.
    """
    key_columns = GOLD[METADATA].key_parts
    snapshots = get_daily_snapshots(metadata)
    strict_key = surrogate_key(*key_columns, strict=True)
    checked_table = lake.table("silver", "checked_media_keys")
    quarantine_table = lake.table("quarantine", "keyless_media")
    partition_dates = checked_table.days_of(metadata)
    checked_table.upsert(snapshots, SNAPSHOT_KEY, ["ingested_at_utc"], partition_dates)
    quarantine_table.overwrite(
        checked_table.read(partition_dates).filter(strict_key.isNull()), partition_dates
    )
    key_exprs = {
        "lenient_key": surrogate_key(*key_columns),
        "strict_key": strict_key,
        "keys_of_media": count("*").over(Window.partitionBy("media_id")),
    }
    return (
        snapshots.groupBy(*key_columns)
        .agg(count("*").alias("snapshot_count"))
        .withColumns(key_exprs)
    )


def find_incomplete_loads(documents: Mapping[str, DataFrame]) -> DataFrame:
    """Find the media and load dates with a missing dataset or with datasets from different runs."""
    datasets = sorted(documents)
    ingestion_times = union_all(
        df.select(*SNAPSHOT_KEY, col("ingested_at_utc").alias(name))
        for name, df in documents.items()
    )
    latest_runs = ingestion_times.groupBy(*SNAPSHOT_KEY).agg(
        *(F.max(name).alias(name) for name in datasets)
    )
    run_timestamps = array_compact(array(*datasets))
    return latest_runs.select(
        *SNAPSHOT_KEY,
        array_size(run_timestamps).alias("present_count"),
        concat_ws(",", *(when(isnull(name), name) for name in datasets)).alias(
            "missing"
        ),
        array_size(array_distinct(run_timestamps)).alias("run_count"),
    ).filter((col("present_count") < len(datasets)) | (col("run_count") > 1))


def find_invalid_curves(
    curves: DataFrame, metadata: DataFrame, tolerance_seconds: float = 1
) -> DataFrame:
    """Find curve snapshots that are empty, have unequal array lengths, contain nulls or don't match the media duration.

    Array metrics are computed before deduplication to avoid shuffling the arrays themselves.
    """

    def size_or_zero(values: Column | str) -> Column:
        return coalesce(array_size(values), lit(0))

    def count_nulls(name: str) -> Column:
        return size_or_zero(F.filter(name, lambda value: value.isNull()))

    metrics = {
        "engagement_length": size_or_zero("engagement_data"),
        "rewatch_length": size_or_zero("rewatch_data"),
        "null_points": count_nulls("engagement_data") + count_nulls("rewatch_data"),
    }
    engagement_length = col("engagement_length")
    rewatch_length = col("rewatch_length")
    return (
        get_daily_snapshots(curves.withColumns(metrics))
        .join(
            get_daily_snapshots(metadata).select(*SNAPSHOT_KEY, "duration"),
            [*SNAPSHOT_KEY],
            "left",
        )
        .select(
            *SNAPSHOT_KEY,
            *metrics,
            greatest(rewatch_length - engagement_length, lit(0)).alias(
                "dropped_rewatch_points"
            ),
            "duration",
            is_true(
                F.abs(col("duration") - engagement_length) > tolerance_seconds
            ).alias("off_duration"),
        )
        .filter(
            (engagement_length == 0)
            | (engagement_length != rewatch_length)
            | (col("null_points") > 0)
            | col("off_duration")
        )
    )


def reconcile_totals(stats: DataFrame, aggregated_stats: DataFrame) -> DataFrame:
    """Reconcile lifetime plays and visitors between the stats and aggregated endpoints, per media item and load date."""
    stats_totals = get_daily_snapshots(stats).select(
        *SNAPSHOT_KEY, struct("play_count", "visitors").alias("first")
    )
    aggregated_totals = build_silver_view(AGGREGATED, aggregated_stats).select(
        *SNAPSHOT_KEY, struct("plays", "visitors").alias("second")
    )
    play_diff = col("first.play_count") - col("second.plays")
    visitor_diff = col("first.visitors") - col("second.visitors")
    match_status = (
        when(isnull("second"), "only_stats")
        .when(isnull("first"), "only_aggregated")
        .when((play_diff != 0) | (visitor_diff != 0), "different")
        .when(play_diff.isNull() | visitor_diff.isNull(), "incomplete")
        .otherwise("equal")
    )
    return stats_totals.join(aggregated_totals, [*SNAPSHOT_KEY], "full").select(
        *SNAPSHOT_KEY,
        col("first.play_count").alias("stats_plays"),
        col("second.plays").alias("aggregated_plays"),
        play_diff.alias("play_gap"),
        visitor_diff.alias("visitor_gap"),
        match_status.alias("verdict"),
    )


def find_restatements(daily_stats: DataFrame) -> DataFrame:
    """Find records for completed days whose play count differs from the previously reported value."""
    is_completed_day = col("stat_date") < col("load_date").cast("date")
    records = build_silver_view(DAILY, daily_stats).filter(
        is_completed_day & isnotnull("play_count")
    )
    media_day_window = Window.partitionBy("media_id", "stat_date").orderBy("load_date")
    records_with_previous = records.select(
        "media_id",
        "stat_date",
        "load_date",
        lag("load_date").over(media_day_window).alias("previous_load_date"),
        "play_count",
        lag("play_count").over(media_day_window).alias("previous_play_count"),
    )
    play_change = col("play_count") - col("previous_play_count")
    return records_with_previous.withColumn("play_change", play_change).filter(
        col("play_change") != 0
    )
