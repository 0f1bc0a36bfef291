"""Start streaming queries that checkpoint to the lake."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playlake.sources.lake import Lake


def start_stream(
    lake: Lake,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch and its ID to `process_batch`, resuming from the checkpoint in `streams/<name>`.

    If `every` is a trigger interval such as `"5 minutes"`, the query runs until stopped. Otherwise it processes all
    available data and terminates.
    """
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{lake.root}/streams/{name}"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(process_batch).start()
