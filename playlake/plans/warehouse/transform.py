"""Transform raw JSON files into the 17 bronze, silver and gold tables.

The unit of work is a load: one account's files for one date. A new load only appends rows. Reprocessing a load
replaces its rows in every table and leaves all others unchanged, so runs are idempotent. Table keys include
`account_id`, and silver records the `path` of each row's source document.

By default the jobs read the lake's own raw zones, listing only the dates they need. Pass a `files` DataFrame to read
from that instead.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, struct, when

from playlake.functions.dates import get_run_timestamp
from playlake.functions.paths import build_date_partition_path, get_parent_dir
from playlake.operators.joins import broadcast_if_small, lookup, union_all
from playlake.plans.ingestion.checkpoints import (
    advance_transform_checkpoints,
    read_checkpoints,
    write_checkpoints,
)
from playlake.plans.ingestion.control import queue_table
from playlake.plans.warehouse import raw_zone
from playlake.plans.warehouse.entities import FILE_PATH
from playlake.plans.warehouse.loads import (
    LAYER_TIMESTAMP_COLUMNS,
    layer_tables,
    write_downstream_layers,
)
from playlake.plans.warehouse.parsing import parsed_files
from playlake.schemas import DATASETS, STATS
from playlake.session import materialize, run_concurrently
from playlake.sources.lake import Lake
from playlake.sources.tables import Table

ACCOUNT_KEY = ("account_id",)
LOAD_KEY = (*ACCOUNT_KEY, "load_date")

_FILE_VERSION_KEY = (*LOAD_KEY, "path", "modified_at")


def quarantine_table(lake: Lake) -> Table:
    """Return the table of data files that could not be loaded, with their content and rejection reason."""
    return lake.table("quarantine", "raw_files")


def loaded_files_table(lake: Lake) -> Table:
    """Return the control table that tracks the files of every completed load and their modification times."""
    return lake.table("control", "loaded_files")


def transform_latest(
    lake: Lake, files: DataFrame | None = None, run_at: datetime | None = None
) -> DataFrame:
    """Load each account's latest statistics date, unless it is already up to date, and return the processed loads."""
    with _list_date_folders(lake, files) as folders_df:
        latest_df = materialize(raw_zone.get_latest_stats_dates(folders_df))
    if latest_df.isEmpty():
        raise raw_zone.NoLoadDateError(
            f"No account has a raw/{STATS}/load_date=yyyy-MM-dd/ folder"
        )
    return transform_loads(
        lake, _filter_changed_loads(lake, files, latest_df), files, run_at
    )


def transform_dates(
    lake: Lake,
    dates: Sequence[str],
    files: DataFrame | None = None,
    run_at: datetime | None = None,
) -> DataFrame:
    """Load the given dates for every account that has them, even if unchanged, and return the processed loads."""
    return transform_loads(
        lake,
        _get_available_loads(lake, files).filter(col("load_date").isin(list(dates))),
        files,
        run_at,
    )


def transform_pending(
    lake: Lake, files: DataFrame | None = None, run_at: datetime | None = None
) -> DataFrame:
    """Load every date after each account's checkpoint, plus loads queued by ingestion, and return the processed loads.

    Checkpoints advance only after all tables are written. An interrupted run leaves its dates pending, and the next
    run overwrites its partial output.
    """
    loads = (
        _get_loads_with_checkpoints(lake, files)
        .filter(col("load_date") > col("last_load_date"))
        .select(*LOAD_KEY)
    )
    if files is None and (queue := queue_table(lake)).exists():
        queue.recover()
        loads = loads.union(queue.read()).distinct()
    loads = transform_loads(lake, materialize(loads), files, run_at)
    commit_loads(lake, loads, files)
    return loads


def transform_late(
    lake: Lake,
    files: DataFrame | None = None,
    since: str = "",
    run_at: datetime | None = None,
) -> DataFrame:
    """Reprocess and return the loads up to each account's checkpoint that have new or modified files.

    This picks up files that arrive or are rewritten after the checkpoint has passed their date. Dates before `since`
    are not listed. Checkpoints do not advance.
    """
    checkpointed_df = _get_loads_with_checkpoints(lake, files).filter(
        ~col("used_default")
    )
    checkpointed_df = checkpointed_df.filter(
        col("load_date").between(since, col("last_load_date"))
    ).select(*LOAD_KEY)
    return transform_loads(
        lake,
        _filter_changed_loads(lake, files, materialize(checkpointed_df)),
        files,
        run_at,
    )


def catch_up(
    lake: Lake, files: DataFrame | None = None, since: str | None = None
) -> DataFrame:
    """Run the daily job: process pending loads, then late-arriving files from `since` onward, and return the loads.

    `since` defaults to the earliest date loaded into the lake, so older dates are excluded.
    """
    since = since or min(loaded_files_table(lake).days(), default=None)
    loads = transform_pending(lake, files)
    return loads.union(transform_late(lake, files, since)) if since else loads


def transform_loads(
    lake: Lake,
    loads: DataFrame,
    files: DataFrame | None = None,
    run_at: datetime | None = None,
) -> DataFrame:
    """Rebuild `loads` (distinct account and date pairs) from their current files and return them.

    Files without a JSON object are quarantined, and datasets without files are recorded in `audit/missing_datasets`.
    Neither blocks the rest of the load. Each file is read and parsed once, and the result feeds all tables.
    """
    quarantine = quarantine_table(lake)
    run_timestamp = get_run_timestamp(run_at)
    load_counts_by_date = dict(
        loads.groupBy(col("load_date").cast("string")).count().collect()
    )
    load_dates = set(load_counts_by_date)
    if not load_dates and loaded_files_table(lake).exists():
        return loads
    # Broadcast the load keys so that other accounts' rows in the same files are copied without a shuffle.
    scope_df = broadcast_if_small(loads, sum(load_counts_by_date.values()))

    def write_layer(layer: str, name: str, rows: DataFrame) -> DataFrame:
        lake.table(layer, name).replace_within(
            rows.withColumn(LAYER_TIMESTAMP_COLUMNS[layer], run_timestamp),
            scope_df,
            load_dates,
        )
        return rows

    requested_loads_df = loads if files is None else scope_df
    with _list_files_for_loads(
        lake, files, requested_loads_df
    ) as data_files_df, parsed_files(lake, data_files_df) as batch:

        def load_dataset(dataset: str) -> None:
            run_concurrently(
                lake.spark,
                lambda: write_downstream_layers(
                    dataset,
                    batch.newest_documents(dataset),
                    write_layer,
                    ACCOUNT_KEY,
                    [FILE_PATH],
                ),
                lambda: write_layer("bronze", dataset, batch.bronze_rows(dataset)),
            )

        run_concurrently(
            lake.spark,
            *(partial(load_dataset, dataset) for dataset in DATASETS),
            lambda: quarantine.replace_within(batch.rejected(), scope_df, load_dates),
            lambda: write_layer(
                "audit",
                "missing_datasets",
                _find_missing_datasets(batch.files(), loads),
            ),
        )
        loaded_files_table(lake).replace_within(
            batch.files().select(*_FILE_VERSION_KEY), scope_df, load_dates
        )
    return loads


def commit_loads(lake: Lake, loads: DataFrame, files: DataFrame | None = None) -> None:
    """Advance the checkpoints past the completed `loads` and remove those loads from the ingestion queue."""
    checkpoints_df = read_checkpoints(
        lake, loads.select(*ACCOUNT_KEY).distinct(), inherited=files
    )
    write_checkpoints(lake, advance_transform_checkpoints(checkpoints_df, loads))
    if files is None:
        dequeue(lake, loads)


def dequeue(lake: Lake, loads: DataFrame) -> None:
    """Remove `loads` from the ingestion queue."""
    queue = queue_table(lake)
    if queue.exists() and not loads.isEmpty():
        queue.replace_within(loads.limit(0), loads)


def count_stored_rows(lake: Lake) -> DataFrame:
    """Return the `row_count` per `layer` and `dataset`, computed in a single aggregation."""
    tables = {
        (layer, dataset): table
        for dataset in DATASETS
        for layer, table in layer_tables(lake, dataset).items()
    }
    table_dfs = run_concurrently(lake.spark, *(table.read for table in tables.values()))
    labeled_dfs = [
        df.selectExpr(
            f"'{layer}' AS layer", f"'{dataset}' AS dataset", "true AS stored"
        )
        for (layer, dataset), df in zip(tables, table_dfs, strict=True)
    ]
    table_names_df = lake.spark.sql(
        f"VALUES {', '.join(map(str, tables))} AS names(layer, dataset)"
    )
    return (
        union_all([table_names_df, *labeled_dfs])
        .groupBy("layer", "dataset")
        .agg(count("stored").alias("row_count"))
    )


def count_stored_rows_by_date(lake: Lake) -> DataFrame:
    """Return the `bronze_rows` and `silver_rows` counts per dataset and load date."""
    return _read_stored_rows(lake).groupBy("dataset", "load_date").agg(*_layer_counts())


def count_stored_rows_by_folder(lake: Lake) -> DataFrame:
    """Return the `bronze_rows` and `silver_rows` counts and the latest document's `path` per account and `folder`."""
    latest_path = F.max(when(col("layer") == "bronze", struct("modified_at", "path")))[
        "path"
    ]
    grouped_by_folder = _read_stored_rows(lake).groupBy(
        *ACCOUNT_KEY,
        "dataset",
        "load_date",
        get_parent_dir(col("path")).alias("folder"),
    )
    return grouped_by_folder.agg(latest_path.alias("path"), *_layer_counts())


def _read_stored_rows(lake: Lake) -> DataFrame:
    columns_by_layer = {"bronze": _FILE_VERSION_KEY, "silver": (*LOAD_KEY, "path")}
    return union_all(
        lake.table(layer, dataset)
        .read()
        .selectExpr(f"'{layer}' AS layer", f"'{dataset}' AS dataset", *columns)
        for dataset in DATASETS
        for layer, columns in columns_by_layer.items()
    )


def _layer_counts() -> list[Column]:
    return [
        count_if(col("layer") == layer).alias(f"{layer}_rows")
        for layer in ("bronze", "silver")
    ]


@contextmanager
def _list_date_folders(lake: Lake, files: DataFrame | None) -> Iterator[DataFrame]:
    if files is None:
        with lake.outline() as listing_df:
            yield raw_zone.get_load_folders(listing_df)
    else:
        yield raw_zone.get_load_folders(files)


@contextmanager
def _list_files_for_loads(
    lake: Lake, files: DataFrame | None, loads: DataFrame
) -> Iterator[DataFrame]:
    """Yield the data files of the known datasets in `loads`, with their key columns."""
    if files is None:
        folders_df = _explode_datasets(loads).select(
            *ACCOUNT_KEY, build_date_partition_path(col("dataset")).alias("path")
        )
        with lake.listing(folders_df) as listing_df:
            yield raw_zone.select_landed_data_files(lake, listing_df)
    else:
        yield lookup(
            raw_zone.select_data_files(files).filter(col("dataset").isin(*DATASETS)),
            loads,
            LOAD_KEY,
            "left_semi",
        )


def _get_available_loads(lake: Lake, files: DataFrame | None) -> DataFrame:
    """Return the account and date pairs that have at least one known dataset."""
    with _list_date_folders(
        lake, None if files is None else raw_zone.select_data_files(files)
    ) as folders_df:
        return materialize(
            folders_df.filter(col("dataset").isin(*DATASETS))
            .select(*LOAD_KEY)
            .distinct()
        )


def _get_loads_with_checkpoints(lake: Lake, files: DataFrame | None) -> DataFrame:
    """Return the available loads joined with their account's checkpoint state."""
    available_df = _get_available_loads(lake, files)
    return available_df.join(
        read_checkpoints(
            lake, available_df.select(*ACCOUNT_KEY).distinct(), inherited=files
        ),
        [*ACCOUNT_KEY],
    )


def _filter_changed_loads(
    lake: Lake, files: DataFrame | None, loads: DataFrame
) -> DataFrame:
    """Return the `loads` that have at least one new or modified file."""
    control_table = loaded_files_table(lake)
    if not control_table.exists():
        return loads
    control_table.recover()
    with _list_files_for_loads(lake, files, loads) as data_files_df:
        changed_files_df = data_files_df.join(
            control_table.read(control_table.days_of(loads)),
            [*_FILE_VERSION_KEY],
            "left_anti",
        )
        return materialize(changed_files_df.select(*LOAD_KEY).distinct())


def _explode_datasets(loads: DataFrame) -> DataFrame:
    return loads.withColumn("dataset", explode(lit(list(DATASETS))))


def _find_missing_datasets(files: DataFrame, loads: DataFrame) -> DataFrame:
    expected_df = _explode_datasets(loads)
    return expected_df.join(
        files.select(*expected_df.columns).distinct(), expected_df.columns, "left_anti"
    )
