"""Silver and gold transformations for each dataset. This module performs no I/O.

`key_prefix` lists the leading columns of a table's key. It is empty for parsed documents, whose media IDs are globally
unique, and is the account column for raw files, where each account has its own lake root.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    get,
    isnotnull,
    posexplode,
    sort_array,
    struct,
    transform,
)

from playlake.functions.dates import leading_day
from playlake.functions.keys import surrogate_key
from playlake.operators.dedupe import get_daily_snapshots, latest
from playlake.schemas import (
    AGGREGATED,
    CURVE,
    DAILY,
    INVENTORY,
    METADATA,
    SNAPSHOT_KEY,
    STATS,
)

STATS_MEASURES = ("play_count", "play_rate", "engagement", "hours_watched", "visitors")
CURVE_MEASURES = ("engagement", "engagement_value", "rewatch_value")
DAILY_MEASURES = ("load_count", "play_count", "hours_watched")

# Mappings from warehouse column name to source field path.
DESCRIPTION_FIELDS = {
    "source_id": "id",
    "media_title": "name",
    "duration": "duration",
    "created_at": "created",
    "updated_at": "updated",
    "status": "status",
    "media_type": "type",
}
LIBRARY_FIELDS = {
    "archived": "archived",
    "folder_name": "folder.name",
    "folder_hashed_id": "folder.hashed_id",
    "section": "section",
    "thumbnail_url": "thumbnail.url",
}
FUNNEL_FIELDS = {
    "source_id": "id",
    "hashed_id": "hashed_id",
    "media_title": "name",
    "page_loads": "stats.pageLoads",
    "visitors": "stats.visitors",
    "percent_visitors_clicking_play": "stats.percentOfVisitorsClickingPlay",
    "plays": "stats.plays",
    "average_percent_watched": "stats.averagePercentWatched",
}

# Including this column in a key deduplicates within each raw file. Parsed listings are deduplicated across a load date.
FILE_PATH = "path"

# Ordering columns for deduplication: among records with the same key, the one with the highest values is the latest.
DAILY_RECORD_ORDER = ("load_date", "ingested_at_utc", "position")
INVENTORY_RECORD_ORDER = ("load_date", "ingested_at_utc", "account_id", "position")


def project(fields: Mapping[str, str], prefix: str = "") -> list[Column]:
    """Build aliased columns from a mapping of output name to field path."""
    return [col(prefix + path).alias(name) for name, path in fields.items()]


def explode_curve_seconds(documents: DataFrame) -> DataFrame:
    """Explode `engagement_data` to one row per element, paired with the rewatch value at the same index, if any.

    The arrays are zipped before they are exploded, so pairing them needs neither a join nor a shuffle.
    """
    rewatches = F.slice(
        coalesce("rewatch_data", array()), 1, array_size("engagement_data")
    )
    points = arrays_zip(
        col("engagement_data").alias("engagement_value"),
        rewatches.alias("rewatch_value"),
    )
    seconds = documents.select("*", posexplode(points).alias("second_index", "point"))
    return seconds.select("*", "point.*").drop(
        "engagement_data", "rewatch_data", "point"
    )


def daily_records(documents: DataFrame, records: Column | str = "records") -> DataFrame:
    """Explode daily records with their `position`, raw `date` and parsed `stat_date` (null if unparseable)."""
    flattened = (
        _explode_records(documents, records).select("*", "record.*").drop("record")
    )
    return flattened.withColumn("stat_date", leading_day("date"))


def explode_inventory_records(
    listings: DataFrame, records: Column | str = "records"
) -> DataFrame:
    """Explode listings to one row per media record with its `position`, flattened to the warehouse columns."""
    fields = {"media_id": "hashed_id", **DESCRIPTION_FIELDS, **LIBRARY_FIELDS}
    return (
        _explode_records(listings.drop("media_id"), records)
        .select("*", *project(fields, "record."))
        .drop("record")
    )


def get_latest_daily_records(documents: DataFrame) -> DataFrame:
    """Return the latest record per media and valid `stat_date` across loads, to avoid double-counting re-sent days."""
    valid_records = daily_records(documents).filter(isnotnull("stat_date"))
    return latest(valid_records, ["media_id", "stat_date"], DAILY_RECORD_ORDER)


def get_latest_inventory_records(listings: DataFrame) -> DataFrame:
    """Return the latest inventory record for each media across all listings."""
    return latest(
        explode_inventory_records(listings).filter(isnotnull("media_id")),
        ["media_id"],
        INVENTORY_RECORD_ORDER,
    )


def _explode_records(documents: DataFrame, records: Column | str) -> DataFrame:
    return documents.select("*", posexplode(records).alias("position", "record")).drop(
        "records"
    )


def _deduplicate_records(key: Callable[[Column], Column]) -> Column:
    """Deduplicate the `records` array, keeping the last record per key. Runs within each row, so it needs no shuffle."""

    def to_sort_entry(record: Column, position: Column) -> Column:
        return struct(
            key(record).alias("key"),
            (-position).alias("lateness"),
            record.alias("record"),
        )

    def keep_first_per_key(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, i: (i == 0) | ~entry.key.eqNullSafe(get(entries, i - 1).key),
        )

    # Wrapping the sorted entries in an array binds them to a lambda variable, so the sort is evaluated only once.
    return transform(
        array(sort_array(transform("records", to_sort_entry))), keep_first_per_key
    )[0]["record"]


def _project_documents(documents: DataFrame, key: Sequence[str]) -> DataFrame:
    return documents.select(
        *key, *(name for name in documents.columns if name not in key)
    )


def _flatten_curves(documents: DataFrame, key: Sequence[str]) -> DataFrame:
    return explode_curve_seconds(documents).select(
        *key, "second_index", *CURVE_MEASURES
    )


def _flatten_daily_stats(documents: DataFrame, key: Sequence[str]) -> DataFrame:
    # Parsed documents are already partitioned by this key, so the window only adds a sort.
    deduplicated = latest(daily_records(documents), [*key, "stat_date"], ["position"])
    return deduplicated.select(*key, "stat_date", *DAILY_MEASURES)


def _flatten_funnels(documents: DataFrame, key: Sequence[str]) -> DataFrame:
    return documents.select(*key, *project(FUNNEL_FIELDS))


def _flatten_inventory(listings: DataFrame, key: Sequence[str]) -> DataFrame:
    if FILE_PATH in key:
        deduplicated = explode_inventory_records(
            listings, _deduplicate_records(lambda record: record["hashed_id"])
        )
    else:
        deduplicated = latest(
            build_snapshot_rows(INVENTORY, listings), key, INVENTORY_RECORD_ORDER
        )
    return deduplicated.select(*key, *DESCRIPTION_FIELDS, *LIBRARY_FIELDS)


_FLATTENERS: dict[str, Callable[[DataFrame, Sequence[str]], DataFrame]] = {
    STATS: _project_documents,
    METADATA: _project_documents,
    CURVE: _flatten_curves,
    DAILY: _flatten_daily_stats,
    AGGREGATED: _flatten_funnels,
    INVENTORY: _flatten_inventory,
}


@dataclass(frozen=True)
class GoldTable:
    """A fact or dimension table definition: SQL expressions selected from silver and the surrogate key columns."""

    name: str
    columns: tuple[str, ...]
    key_name: str
    key_parts: tuple[str, ...]


# The aggregated statistics duplicate the engagement fact, so they have no gold table.
GOLD = {
    STATS: GoldTable(
        "fact_media_engagement",
        (*STATS_MEASURES, "try_cast(load_date AS date) AS engagement_date"),
        "surrogate_key",
        SNAPSHOT_KEY,
    ),
    METADATA: GoldTable(
        "dim_media",
        (
            "hashed_id",
            *(f"{field} AS {name}" for name, field in DESCRIPTION_FIELDS.items()),
        ),
        "media_surrogate_key",
        ("media_id", "hashed_id"),
    ),
    CURVE: GoldTable(
        "fact_engagement_curve",
        ("second_index", *CURVE_MEASURES),
        "curve_surrogate_key",
        (*SNAPSHOT_KEY, "second_index"),
    ),
    DAILY: GoldTable(
        "fact_media_daily_stats",
        ("stat_date", *DAILY_MEASURES),
        "daily_surrogate_key",
        ("media_id", "stat_date"),
    ),
    INVENTORY: GoldTable(
        "dim_media_inventory",
        (*DESCRIPTION_FIELDS, *LIBRARY_FIELDS),
        "media_inventory_surrogate_key",
        SNAPSHOT_KEY,
    ),
}


def build_snapshot_rows(dataset: str, documents: DataFrame) -> DataFrame:
    """Return media-level rows that can be used in place of the parsed documents. Inventory listings are exploded."""
    return (
        explode_inventory_records(documents)
        if dataset == INVENTORY and "records" in documents.columns
        else documents
    )


def select_silver_documents(dataset: str, documents: DataFrame) -> DataFrame:
    """Select the parsed documents for silver: the latest run per media and load date, or all inventory listings."""
    return documents if dataset == INVENTORY else get_daily_snapshots(documents)


def build_silver_rows(
    dataset: str, documents: DataFrame, key_prefix: Sequence[str] = ()
) -> DataFrame:
    """Flatten the selected documents to one silver row per key."""
    return _FLATTENERS[dataset](documents, (*key_prefix, *SNAPSHOT_KEY))


def build_silver_daily_rows(
    documents: DataFrame, key_prefix: Sequence[str] = ()
) -> DataFrame:
    """Build silver rows from daily documents that are unique per key, avoiding a partition-wide sort and its spill."""
    deduplicated = daily_records(
        documents, _deduplicate_records(lambda record: leading_day(record["date"]))
    )
    return deduplicated.select(*key_prefix, *SNAPSHOT_KEY, "stat_date", *DAILY_MEASURES)


def build_gold_rows(
    dataset: str, silver: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Project silver rows to the gold schema and add the surrogate key. The columns in `keep` come first."""
    return with_surrogate_key(
        dataset, silver.selectExpr(*keep, *SNAPSHOT_KEY, *GOLD[dataset].columns)
    )


def with_surrogate_key(dataset: str, df: DataFrame) -> DataFrame:
    """Compute the gold surrogate key at this point in the plan. Spark prunes any earlier computation of it.

    The key is often larger than the rest of its row and does not compress, so it should not pass through a shuffle.
    """
    gold_table = GOLD[dataset]
    return df.withColumn(gold_table.key_name, surrogate_key(*gold_table.key_parts))


def build_silver_view(dataset: str, documents: DataFrame) -> DataFrame:
    """Compute the silver rows for the parsed `documents` without writing them."""
    return build_silver_rows(dataset, select_silver_documents(dataset, documents))


def build_gold_view(dataset: str, documents: DataFrame) -> DataFrame:
    """Compute the gold rows for the parsed `documents` without writing them."""
    return build_gold_rows(dataset, build_silver_view(dataset, documents))
