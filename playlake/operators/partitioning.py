"""Partition sizing for stages whose input size understates the workload."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from playlake.session import is_local_mode

MIB = 2**20

# Minimum compressed output size that justifies a separate task.
MIN_FILE_BYTES = 4 * MIB

# Typical size of a Parquet row group, the smallest unit a scan assigns to a task.
ROW_GROUP_BYTES = 128 * MIB

# Cap the task count at this multiple of cluster parallelism to limit scheduler overhead; beyond it, tasks get larger.
MAX_TASK_WAVES = 10

# Skew detection counts rows per hash bucket. A bucket is hot if it exceeds twice the mean by `HOT_KEY_ROW_THRESHOLD`.
KEY_BUCKETS = 1024
HOT_KEY_ROW_THRESHOLD = 1000


def get_cluster_parallelism(spark: SparkSession) -> int:
    """Return the task count needed to saturate the cluster, even while executors are still starting."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local_mode(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def estimate_task_count(
    spark: SparkSession, total_size: int, size_per_task: int
) -> int:
    """Estimate the task count for `total_size`, capped at `MAX_TASK_WAVES` times the cluster parallelism."""
    return min(
        total_size // size_per_task, MAX_TASK_WAVES * get_cluster_parallelism(spark)
    )


def estimate_scan_bytes(df: DataFrame) -> int:
    """Estimate the size of the source files without running a job. `df` must be derived from a single table."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Check whether any key may have too many rows for a single task. Only counts are shuffled."""
    bucket_counts = df.groupBy(pmod(F.hash(*keys), lit(KEY_BUCKETS))).count()
    ((max_count, total_count),) = bucket_counts.agg(
        F.max("count"), F.sum("count")
    ).collect()
    return (
        bool(total_count)
        and max_count > 2 * total_count / KEY_BUCKETS + HOT_KEY_ROW_THRESHOLD
    )


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[str], growth: int
) -> DataFrame:
    """Range-partition and sort a table, targeting one row group per partition after it expands `growth` times.

    Use before an explode, where AQE would size tasks by the unexpanded input.
    """
    spark = df.sparkSession
    output_bytes = estimate_scan_bytes(df) * growth
    min_tasks = min(
        spark.sparkContext.defaultParallelism, output_bytes // MIN_FILE_BYTES
    )
    num_tasks = max(
        min_tasks, estimate_task_count(spark, output_bytes, ROW_GROUP_BYTES)
    )
    return (
        df.repartitionByRange(num_tasks, *order_by).sortWithinPartitions(*order_by)
        if num_tasks > 1
        else df
    )
