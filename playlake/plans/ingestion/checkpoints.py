"""Each account's `state/checkpoint.json`: its `last_successful_run_utc` and its `last_load_date`.

Whatever is absent or unreadable falls back to 1970, field by field. Other fields are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    lit,
    struct,
    to_json,
    when,
)

from playlake.functions.dates import leading_day
from playlake.functions.json_values import get_string_field, with_parsed_json
from playlake.functions.paths import CHECKPOINT_PATH
from playlake.operators.partitioning import get_cluster_parallelism
from playlake.plans.ingestion.runs import is_successful_run
from playlake.session import materialize
from playlake.sources.lake import Lake
from playlake.sources.raw_files import with_content, write_files

# Default state for an account with no previous runs.
DEFAULT_LAST_RUN_UTC = "1970-01-01T00:00:00Z"
DEFAULT_LAST_LOAD_DATE = "1970-01-01"

STATE_FIELDS = ("last_successful_run_utc", "last_load_date")


def with_checkpoint_state(files: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the checkpoint state from `files` to `accounts`, which must be unique on `account_id`."""
    return _parse_checkpoints(
        accounts.join(_select_checkpoint_contents(files), "account_id", "left")
    )


def read_checkpoints(
    lake: Lake, accounts: DataFrame, inherited: DataFrame | None = None
) -> DataFrame:
    """Add the lake's checkpoint state to `accounts`, falling back to `inherited` files for missing checkpoints."""
    paths = accounts.withColumn("path", lit(CHECKPOINT_PATH)).repartition(
        get_cluster_parallelism(lake.spark), "account_id"
    )
    stored = with_content(paths, lake.root, tolerate=OSError).drop("path")
    if inherited is not None:
        fallback = _select_checkpoint_contents(inherited).withColumnRenamed(
            "content", "earlier"
        )
        stored = stored.join(fallback, "account_id", "left").withColumn(
            "content", coalesce("content", "earlier")
        )
    return _parse_checkpoints(stored.drop("earlier"))


def write_checkpoints(lake: Lake, state: DataFrame) -> None:
    """Write one checkpoint file per row of `state`."""
    content = to_json(struct(*STATE_FIELDS), {"pretty": "true"})
    write_files(
        state.select(
            "account_id", lit(CHECKPOINT_PATH).alias("path"), content.alias("content")
        ),
        lake.root,
    )


def advance_ingestion_checkpoints(
    state: DataFrame, outcomes: DataFrame, forward_only: bool = False
) -> DataFrame:
    """Advance each checkpoint to its latest successful run in `outcomes`; `advanced` flags accounts that have one.

    With `forward_only`, replaying an old run never moves a checkpoint backwards.
    """

    def resolve_field(candidate: str, field: str) -> Column:
        is_ahead = (
            lit(forward_only)
            & leading_day(field).isNotNull()
            & (col(field) > col(candidate))
        )
        return when(is_ahead, col(field)).otherwise(coalesce(candidate, field))

    successful_runs = outcomes.filter(is_successful_run()).groupBy("account_id")
    watermarks = successful_runs.agg(
        F.max("ingested_at_utc").alias("run"), F.max("load_date").alias("day")
    )
    updates = {
        "last_successful_run_utc": resolve_field("run", "last_successful_run_utc"),
        "last_load_date": resolve_field("day", "last_load_date"),
        "advanced": isnotnull("run"),
    }
    return (
        state.join(watermarks, "account_id", "left")
        .withColumns(updates)
        .drop("run", "day")
    )


def advance_transform_checkpoints(state: DataFrame, loads: DataFrame) -> DataFrame:
    """Return the checkpoints of the accounts in `loads`, advanced to each account's latest `load_date`.

    Invalid partitions such as `load_date=2025-99-99` are ignored; otherwise the rest of that year would be skipped.
    """
    valid_loads = loads.filter(leading_day("load_date").isNotNull())
    watermarks = valid_loads.groupBy("account_id").agg(F.max("load_date").alias("day"))
    new_load_date = greatest("last_load_date", "day")
    return (
        state.join(watermarks, "account_id")
        .withColumn("last_load_date", new_load_date)
        .drop("day")
    )


def commit_runs(lake: Lake, outcomes: DataFrame, files: DataFrame) -> DataFrame:
    """Write a checkpoint for every account in `outcomes` or `files`, then read them back and return them."""
    accounts = (
        outcomes.select("account_id").union(files.select("account_id")).distinct()
    )
    state = materialize(
        advance_ingestion_checkpoints(read_checkpoints(lake, accounts, files), outcomes)
    )
    write_checkpoints(lake, state)
    return read_checkpoints(lake, state.select("account_id", "advanced"))


def _select_checkpoint_contents(files: DataFrame) -> DataFrame:
    return files.filter(col("path") == CHECKPOINT_PATH).select("account_id", "content")


def _parse_checkpoints(raw_checkpoints: DataFrame) -> DataFrame:
    last_run, last_load_date = (
        get_string_field("json", field) for field in STATE_FIELDS
    )
    state_cols = {
        "last_successful_run_utc": coalesce(last_run, lit(DEFAULT_LAST_RUN_UTC)),
        "last_load_date": coalesce(last_load_date, lit(DEFAULT_LAST_LOAD_DATE)),
        "used_default": last_load_date.isNull(),
    }
    return (
        with_parsed_json(raw_checkpoints, "content")
        .withColumns(state_cols)
        .drop("content", "json")
    )
