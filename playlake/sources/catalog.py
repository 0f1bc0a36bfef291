"""Registration of lake tables in the Spark SQL catalog."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from playlake.operators.joins import union_all
from playlake.session import run_concurrently
from playlake.sources.lake import Lake
from playlake.sources.storage import HadoopStorage
from playlake.sources.tables import Table


def quote_identifier(*parts: str) -> str:
    """Return a backtick-quoted, dot-separated SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def register_tables(
    lake: Lake, database: str, tables: Mapping[str, Table], replace: bool = True
) -> None:
    """Register `tables` as external tables and verify that the catalog lists them. Later loads appear automatically.

    An existing entry with the same name is dropped without deleting its data. If `replace` is false, the entry is
    kept when its location and columns already match.
    """
    spark = lake.spark
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} {_location_clause(spark, lake.root + '/catalog')}"
    )
    qualified_tables = {
        quote_identifier(database, name): table for name, table in tables.items()
    }
    run_concurrently(
        spark,
        *(
            partial(_register_table, spark, name, table, replace)
            for name, table in qualified_tables.items()
        ),
    )
    registered = spark.sql(f"SHOW TABLES IN {quote_identifier(database)}").filter(
        col("tableName").isin(*tables)
    )
    missing = set(tables) - {row.tableName for row in registered.collect()}
    if missing:
        raise RuntimeError(f"Database {database} does not list {sorted(missing)}")


def count_rows(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Return one row per DataFrame with its name in `label_col` and its `row_count`, computed in a single job."""
    return union_all(
        df.agg(lit(name).alias(label_col), count("*").alias("row_count"))
        for name, df in dfs.items()
    )


def _register_table(
    spark: SparkSession, name: str, table: Table, replace: bool
) -> None:
    if spark.catalog.tableExists(name):
        metadata = {
            row.col_name: row.data_type
            for row in spark.sql(f"DESCRIBE EXTENDED {name}").collect()
        }
        if metadata["Type"] != "EXTERNAL":
            raise RuntimeError(
                f"{name} is not an external table; dropping it would delete its data"
            )
        same_location = metadata["Location"] == HadoopStorage(
            spark, table.path
        ).full_path(table.path)
        if (
            not replace
            and same_location
            and set(spark.table(name).columns) == set(table.schema().names)
        ):
            spark.catalog.recoverPartitions(name)
            return
    schema_ddl = table.schema().toDDL()
    partition_cols = ", ".join(table.partition_by)
    definition = f"({schema_ddl}) USING parquet PARTITIONED BY ({partition_cols}) {_location_clause(spark, table.path)}"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} {definition}")
    table.announce(name)
    spark.catalog.recoverPartitions(name)


def _location_clause(spark: SparkSession, path: str) -> str:
    """Build a fully qualified LOCATION clause, since the catalog resolves relative paths against its warehouse."""
    escaped_path = (
        HadoopStorage(spark, path)
        .full_path(path)
        .replace("\\", "\\\\")
        .replace("'", "\\'")
    )
    return f"LOCATION '{escaped_path}'"
