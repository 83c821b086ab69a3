"""Starting a streaming job and waiting for it, with a checkpoint per job."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def run_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Run ``handle(batch_df, batch_id)`` on every micro-batch of ``stream``.

    With ``available_now`` the job processes what is present and stops (the
    way a scheduled catch-up run works); otherwise it keeps running on a
    processing-time trigger.  Progress is kept in ``checkpoint``, so a restart
    resumes after the last committed micro-batch and replays at most the one
    that was interrupted.
    """
    writer = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(handle)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
