"""Spark session configuration, the shared scratch directory and concurrent execution of independent jobs."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# Each open file buffers a row group, so a task writing more partitions than this sorts its remaining rows instead.
MAX_OPEN_FILES = 8

# These affect results and can only be set per session. Duplicate JSON keys resolve to the last value, and stored
# VARIANTs are not shredded into typed columns, which would coerce 3 to 3.0 in a column that also contains 2.5.
VARIANT_SETTINGS = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.variant.inferShreddingSchema": "false",
}

DEFAULT_SETTINGS = {
    **VARIANT_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # This rule eliminates a join when one side is empty, which leaves the other side's skewed partitions unsplit.
    "spark.sql.adaptive.optimizer.excludedRules": "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

# One session entry per active `unsorted_writes` block.
_writing_sessions: list = []
_writing_lock = threading.Lock()


def build_session(
    app_name: str = "playlake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended defaults, extended or overridden by `settings`."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_variant_settings(spark: SparkSession) -> None:
    """Apply `VARIANT_SETTINGS`. Call this wherever a job reads raw JSON, as the session may be built elsewhere."""
    for key, value in VARIANT_SETTINGS.items():
        spark.conf.set(key, value)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output writers so tasks can write a few partitions without sorting and spilling all rows.

    The setting is session-wide and is unset when the last active block exits. A user-configured value is preserved.
    """
    jvm_session = spark._jsparkSession
    with _writing_lock:
        owns_setting = (
            jvm_session in _writing_sessions
            or spark.conf.get(OPEN_FILES_SETTING, None) is None
        )
        if owns_setting:
            spark.conf.set(OPEN_FILES_SETTING, MAX_OPEN_FILES)
            _writing_sessions.append(jvm_session)
    try:
        yield
    finally:
        if owns_setting:
            with _writing_lock:
                _writing_sessions.remove(jvm_session)
                if jvm_session not in _writing_sessions:
                    spark.conf.unset(OPEN_FILES_SETTING)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as the cluster names it in `spark.checkpoint.dir`.

    Only a session on a single machine may do without the setting; it gets a temporary folder that goes with it.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="playlake-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}_{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory and truncate its lineage. The result survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently so that straggler tasks don't leave the cluster idle.

    All jobs finish before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
