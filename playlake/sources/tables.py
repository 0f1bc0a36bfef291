"""Parquet tables partitioned by day, with idempotent writes whose cost scales with the data changed.

A table is a plain Parquet directory that any engine can read. Its schema is stored alongside it under `_meta`, so
reads need no footer scan, an empty table still has columns, and a load can add columns without rewriting earlier
partitions. Concurrent writers are not supported.

New keys are appended. Updates are copy-on-write: only files containing the affected keys are rewritten, once, and
swapped in. Replaced files are moved to `_replaced` alongside the table, to be cleaned up by storage retention rules.
"""

import json
from collections.abc import Callable, Collection, Sequence
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from playlake.operators.dedupe import latest
from playlake.operators.joins import lookup, union_all
from playlake.session import unsorted_writes
from playlake.sources.storage import ScratchDirectory, HadoopStorage

# Partition values as strings; None means the whole table.
Days = Collection[str] | None

# A task with more rows than this for one partition writes multiple files.
MAX_ROWS_PER_FILE = 5_000_000

# Hex keys dominate fact table size. Snappy cannot compress them; Zstandard halves them even at its fastest level.
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

_READY, _PUBLISHED = "ready.json", "published"


class Table:
    """A Parquet table at `path`. The last `partition_by` column is the date used for pruning and overwrites."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = ("load_date",),
    ):
        self.spark = spark
        self.path = path
        self.partition_by = tuple(partition_by)
        self._storage = HadoopStorage(spark, path)
        parent, name = path.rsplit("/", 1)
        self._schemas = f"{parent}/_meta/{name}"
        self._sql_names = f"{parent}/_meta/{name}/sql_names"
        self._journal = f"{parent}/_journal/{name}"
        self._replaced = f"{parent}/_replaced/{name}"

    def exists(self) -> bool:
        return bool(self._schema_files())

    def schema(self) -> StructType:
        """Return the latest schema, which includes every column written by any load."""
        files = self._schema_files()
        if not files:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        return StructType.fromJson(
            json.loads(self._storage.read_text(f"{self._schemas}/{files[-1]}"))
        )

    def declare(self, schema: StructType) -> None:
        """Create the table or evolve its schema to include `schema`. Every write does this automatically."""
        version = len(self._schema_files())
        if not version and self._storage.names(self.path):
            raise FileExistsError(
                f"{self.path} holds files that belong to no table of this lake"
            )
        current_schema = self.schema() if version else StructType()
        merged_schema = _merge_schemas(current_schema, schema, self.path)
        if merged_schema != current_schema:
            self._storage.create_text(
                f"{self._schemas}/schema-{version:06d}.json", merged_schema.json()
            )

    def announce(self, sql_name: str) -> None:
        """Register `sql_name` so later writes refresh its partitions, if it exists in the writer's catalog."""
        marker_path = f"{self._sql_names}/{quote(sql_name, safe='')}.name"
        if not self._storage.exists(marker_path):
            self._storage.create_text(marker_path, "")

    def read(self, days: Days = None) -> DataFrame:
        """Read the table. If `days` is given, only files in those partitions are listed."""
        return self._read(list(self._folders(days)))

    def days(self) -> list[str]:
        """Return the sorted partition dates, using only directory names."""
        return sorted(set(self._day_folders().values()))

    def days_of(self, df: DataFrame) -> Days:
        """Collect the distinct partition dates in `df`: one value per day, regardless of row count."""
        if not self.partition_by:
            return None
        return {
            row[0]
            for row in df.select(col(self.partition_by[-1]).cast("string"))
            .distinct()
            .collect()
        }

    def clustered(self, df: DataFrame, days: Days = None) -> DataFrame:
        """Rebalance `df` to write files of the advisory size: one for a small partition, many for a skewed one.

        Otherwise every task writes a small file per partition. Skipped when the data is known to span a single day.
        """
        spans_multiple_days = self.partition_by and (days is None or len(days) > 1)
        return df.hint("rebalance", *self.partition_by) if spans_multiple_days else df

    def append(self, df: DataFrame) -> None:
        """Append `df`. This is the only non-idempotent write: repeating it creates duplicates."""
        self.recover()
        self._exchange([], df)

    def overwrite(self, df: DataFrame, days: Days = None) -> None:
        """Overwrite the partitions present in `df`, or all of an unpartitioned table. Other partitions are unchanged.

        Partitions listed in `days` are overwritten even if `df` has no rows for them.
        """
        self.recover()
        existing_partitions = self._folders(days) if days else {}
        incoming_days = self.days_of(df) if existing_partitions else ()
        self._write(df, "overwrite", self.path)
        for partition_dir, day in existing_partitions.items():
            if day not in incoming_days:
                df.limit(0).drop(*self.partition_by).write.mode("overwrite").parquet(
                    partition_dir
                )
        self._refresh_sql_names()

    def insert_missing(
        self, df: DataFrame, keys: Sequence[str], days: Days = None
    ) -> None:
        """Insert rows whose `keys` are not yet in the table. A key must always map to the same partition date."""
        self.recover()
        if self.exists():
            existing_keys_df = self.read(
                self.days_of(df) if days is None else days
            ).select(*keys)
            # A small batch is broadcast, so the existing keys are scanned but not shuffled.
            matched_keys_df = lookup(
                existing_keys_df, df.select(*keys).distinct(), keys, "left_semi"
            )
            df = lookup(df, matched_keys_df.distinct(), keys, "left_anti")
        self._exchange([], df)

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
        days: Days = None,
    ) -> None:
        """Upsert `df`, which must be unique on `keys`. An existing row with a greater `newest_by` is retained."""

        def merge_latest(existing_df: DataFrame) -> DataFrame:
            combined_df = union_all(
                [
                    existing_df.withColumn("_incoming", lit(False)),
                    df.withColumn("_incoming", lit(True)),
                ]
            )
            return latest(combined_df, keys, [*newest_by, "_incoming"]).drop(
                "_incoming"
            )

        days = self.days_of(df) if days is None and self.exists() else days
        self.merge(df, df.select(*keys), merge_latest, days)

    def merge(
        self,
        df: DataFrame,
        keys_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        days: Days = None,
    ) -> None:
        """Rewrite files matching `keys_df` by applying `merge_fn` to all their rows. If none match, append `df`."""
        files = self._files_holding(keys_df, days)
        self._exchange(
            files, self.clustered(merge_fn(self._read(files)) if files else df, days)
        )

    def replace_within(
        self, df: DataFrame, keys_df: DataFrame, days: Days = None
    ) -> None:
        """Replace the existing rows that match `keys_df` (for example, on account and day) with `df`."""
        if files := self._files_holding(keys_df, days):
            df = union_all(
                [df, lookup(self._read(files), keys_df, keys_df.columns, "left_anti")]
            )
        self._exchange(files, df)

    def rewrite(
        self,
        keys_df: DataFrame,
        transform_fn: Callable[[DataFrame], DataFrame],
        days: Days = None,
    ) -> None:
        """Rewrite files matching `keys_df` by applying `transform_fn` to all their rows, without rebalancing."""
        if files := self._files_holding(keys_df, days):
            self._exchange(files, transform_fn(self._read(files)))

    def compact(self, days: Days = None) -> None:
        """Compact the `days` partitions into fewer, larger files, e.g. after a stream writes a small file per batch."""
        self.recover()
        df = self.read(days)
        self._exchange(
            [unquote(file) for file in df.inputFiles()],
            df.hint("rebalance", *self.partition_by),
        )

    def recover(self) -> None:
        """Complete any interrupted commit. Every write calls this first; writers must also call it before reading."""
        for commit_id in self._storage.names(self._journal):
            files = self._storage.names(f"{self._journal}/{commit_id}")
            if _READY in files and _PUBLISHED not in files:
                self._publish(f"{self._journal}/{commit_id}")
                self._storage.create_text(
                    f"{self._journal}/{commit_id}/{_PUBLISHED}", ""
                )

    def _read(self, paths: Sequence[str]) -> DataFrame:
        schema = self.schema()
        if not paths:
            return self.spark.range(0).select(
                *(lit(None).cast(field.dataType).alias(field.name) for field in schema)
            )
        df = (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
        return df.selectExpr(*(f"`{name}`" for name in schema.names))

    def _files_holding(self, keys_df: DataFrame, days: Days) -> list[str]:
        """Return the files with a row matching `keys_df`, scanning only the key columns of the relevant partitions."""
        self.recover()
        partition_dirs = self.exists() and list(
            self._folders(self.days_of(keys_df) if days is None else days)
        )
        if not partition_dirs:
            return []
        existing_df = self._read(partition_dirs).select(
            *keys_df.columns, col("_metadata.file_path").alias("_file")
        )
        matched_files_df = (
            lookup(existing_df, keys_df, keys_df.columns, "left_semi")
            .select("_file")
            .distinct()
        )
        return [unquote(file) for (file,) in matched_files_df.collect()]

    def _exchange(self, old_files: Sequence[str], df: DataFrame) -> None:
        """Replace `old_files` with `df`. No file moves until all new files are staged and the commit is journaled."""
        if old_files:
            journal = ScratchDirectory(self.spark, self._journal)
            self._write(df, "append", f"{journal.path}/rows")
            self._storage.create_text(f"{journal.path}/{_READY}", json.dumps(old_files))
            self._publish(journal.path)
            journal.remove(_READY)
        else:
            self._write(df, "append", self.path)
        self._refresh_sql_names()

    def _publish(self, journal_dir: str) -> None:
        archive_dir = f"{self._replaced}/{journal_dir.rpartition('/')[2]}"
        for index, file in enumerate(
            json.loads(self._storage.read_text(f"{journal_dir}/{_READY}"))
        ):
            if self._storage.exists(file):
                self._storage.move(file, f"{archive_dir}/{index}.parquet")
        for file in self._storage.files_below(f"{journal_dir}/rows"):
            if file.endswith(".parquet"):
                self._storage.move(f"{journal_dir}/rows/{file}", f"{self.path}/{file}")

    def _write(self, df: DataFrame, mode: str, output_dir: str) -> None:
        self.declare(df.schema)
        writer = df.write.mode(mode).options(
            partitionOverwriteMode="dynamic", maxRecordsPerFile=MAX_ROWS_PER_FILE
        )
        with unsorted_writes(df.sparkSession):
            writer.options(**_COMPRESSION_OPTIONS).partitionBy(
                *self.partition_by
            ).parquet(output_dir)

    def _refresh_sql_names(self) -> None:
        catalog = self.spark.catalog
        for marker in self._storage.names(self._sql_names):
            if marker.endswith(".name") and catalog.tableExists(
                sql_name := unquote(marker.removesuffix(".name"))
            ):
                catalog.recoverPartitions(sql_name)

    def _folders(self, days: Days) -> dict[str, str | None]:
        """Map each existing partition directory for `days` to its date."""
        if days is None or not self.partition_by:
            return {self.path: None} if self._storage.exists(self.path) else {}
        return {
            partition_dir: day
            for partition_dir, day in self._day_folders().items()
            if day in days
        }

    def _day_folders(self) -> dict[str, str]:
        partition_dirs = {self.path: ""}
        for column in self.partition_by:
            partition_dirs = {
                f"{parent}/{name}": name.removeprefix(f"{column}=")
                for parent in partition_dirs
                for name in self._storage.names(parent)
                if name.startswith(f"{column}=")
            }
        return partition_dirs

    def _schema_files(self) -> list[str]:
        return [
            name
            for name in self._storage.names(self._schemas)
            if name.endswith(".json")
        ]


def _merge_schemas(existing: DataType, incoming: DataType, field_path: str) -> DataType:
    """Recursively merge new fields from `incoming` into `existing`. Raise TypeError if a field changes type."""
    if isinstance(existing, StructType) and isinstance(incoming, StructType):
        field_types = {field.name: field.dataType for field in existing}
        for field in incoming:
            field_types[field.name] = _merge_schemas(
                field_types.get(field.name, field.dataType),
                field.dataType,
                f"{field_path}: {field.name}",
            )
        return StructType(
            [StructField(name, data_type) for name, data_type in field_types.items()]
        )
    if isinstance(existing, ArrayType) and isinstance(incoming, ArrayType):
        return ArrayType(
            _merge_schemas(existing.elementType, incoming.elementType, field_path)
        )
    if existing != incoming:
        raise TypeError(
            f"{field_path} is stored as {existing.simpleString()}, not as {incoming.simpleString()}"
        )
    return existing
