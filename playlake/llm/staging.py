"""Stage intermediate tables in the cluster's shared directory so that they survive executor loss."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from playlake.session import get_shared_dir
from playlake.sources.storage import ScratchDirectory

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_active_scope: ContextVar[ExitStack | None] = ContextVar("open_scope", default=None)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each job in the block, so that the files do not accumulate across jobs."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the intermediate tables written by operators within the block when it exits, even on error.

    An operator's result reads those tables lazily, so it must be written or collected within the block.
    """
    with ExitStack() as stack:
        stack.callback(_active_scope.reset, _active_scope.set(stack))
        yield


def new_staging_path(spark: SparkSession, name: str) -> str:
    """Return a new path in the shared directory. The innermost `scratch_scope` deletes it; without one it persists."""
    scratch_dir = ScratchDirectory(spark, get_shared_dir(spark))
    if scope := _active_scope.get():
        scope.enter_context(scratch_dir)
    return f"{scratch_dir.path}/{name}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to Parquet and read it back. Unlike a checkpoint, this gives size statistics and column pruning."""
    return _write_and_reload(df, new_staging_path(df.sparkSession, name))


def run_stages(
    df: DataFrame, stages: Iterable[tuple[str, Callable[[DataFrame], DataFrame]]]
) -> DataFrame:
    """Run the named `stages` in order, each on the materialized output of the previous one.

    Once a stage's output is written, its intermediate tables and the previous stage's output are deleted. The shared
    directory therefore holds at most two copies of the corpus, and only the final output remains at the end.
    """
    spark, previous_dir = df.sparkSession, None
    for name, stage in stages:
        output_dir = ScratchDirectory(spark, get_shared_dir(spark))
        with scratch_scope():
            df = _write_and_reload(stage(df), f"{output_dir.path}/{name}")
        if previous_dir:
            previous_dir.remove()
        previous_dir = output_dir
    return df


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    with shuffles_released(df.sparkSession):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
