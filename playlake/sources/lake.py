"""Data lake access: per-account raw zones and their derived tables, under a single root."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from playlake.session import apply_variant_settings, new_scratch_dir, get_shared_dir
from playlake.sources.raw_files import (
    list_account_root,
    list_files,
    list_date_partitions,
    repartition_listing,
    with_content,
)
from playlake.sources.storage import ScratchDirectory
from playlake.sources.tables import Table


@dataclass(frozen=True)
class Lake:
    """A data lake at `root`, a directory or URI accessible to all executors."""

    spark: SparkSession
    root: str

    def __post_init__(self) -> None:
        apply_variant_settings(self.spark)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the cluster's shared directory."""
        return cls(spark, new_scratch_dir(spark, "lake"))

    def table(
        self, layer: str, name: str, partition_by: Sequence[str] = ("load_date",)
    ) -> Table:
        """Return a handle to the table at `<root>/<layer>/<name>`, which may not exist yet."""
        return Table(self.spark, f"{self.root}/{layer}/{name}", partition_by)

    @contextmanager
    def outline(self) -> Iterator[DataFrame]:
        """Yield the `account_id` and `path` of the raw date partitions. The cost is independent of the media count.

        Like all listings, it is staged so that every job in the block sees the same entries and a known row count.
        """
        with self.staged(list_date_partitions(self.spark, self.root)) as listing:
            yield listing.read()

    @contextmanager
    def listing(self, directories: DataFrame) -> Iterator[DataFrame]:
        """Yield the `account_id`, `path` and `modified_at` of the raw files under `directories`."""
        with self.staged(list_files(directories, self.root)) as listing:
            yield listing.read()

    def open(
        self, listing: DataFrame, range_cols: Sequence[str] = ("account_id", "path")
    ) -> DataFrame:
        """Add the `content` of each raw file in `listing`, range-partitioning the reads by `range_cols`."""
        return with_content(repartition_listing(listing, range_cols), self.root)

    @contextmanager
    def outside_files(self, root: str, account_id: int) -> Iterator[DataFrame]:
        """Yield one account's files, with `content`, from an externally managed raw zone at `root`."""
        with self.staged(list_account_root(self.spark, root, account_id)) as listing:
            yield with_content(repartition_listing(listing.read(), ["path"]), root)

    @contextmanager
    def staged(self, df: DataFrame, *partition_by: str) -> Iterator[Table]:
        """Stage `df` as a table in the shared directory. It survives executor loss and is deleted on context exit."""
        with ScratchDirectory(self.spark, get_shared_dir(self.spark)) as staging_dir:
            table = Table(self.spark, f"{staging_dir}/rows", partition_by)
            table.append(df)
            yield table
