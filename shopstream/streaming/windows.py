"""Event-time window aggregates on streams, emitted once per window in append mode.

The event time is an epoch-millisecond column turned into a timestamp; a
watermark (largest event time seen minus ``delay``) decides when a window is
complete.  Spark keeps one aggregation state per open window and drops it
once the watermark passes the window's end, emitting the final row.  Rows
that arrive after their window was closed are dropped by Spark and show up
in the query progress as ``numRowsDroppedByWatermark``; the batch reports
of late rows list them exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.operators import channels as CH
from shopstream.operators import logs as L
from shopstream.operators import ticks as T
from shopstream.sources.tables import LOG_POSTS, TICK_LINES, stream_table

#: How late posts and ticks can arrive and still count; windows stay open for as long.
POST_DELAY, TICK_DELAY = "4 days", "10 minutes"
#: Event time of the row that closes all windows of a stream that has ended: the last day of 9999.
END_MS = 253_402_214_400_000


def _timed(df: DataFrame, ts_ms: str, delay: str, once: str | None = None) -> DataFrame:
    """The rows with their event time; copies, which share the value of ``once`` and their time, count once."""
    timed = df.withColumn("_t", F.timestamp_millis(F.col(ts_ms))).withWatermark("_t", delay)
    return timed.dropDuplicates([once, "_t"]) if once else timed


def _bounds(w: str = "window") -> list[Column]:
    return [
        F.unix_millis(F.col(f"{w}.start")).alias("window_start"),
        F.unix_millis(F.col(f"{w}.end")).alias("window_end"),
    ]


def window_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    ts_ms: str,
    size: str,
    aggs: Sequence[Column],
    slide: str | None = None,
    delay: str = "0 seconds",
    once: str | None = None,
) -> DataFrame:
    """``keys, window_start, window_end`` and ``aggs`` per tumbling or sliding window."""
    timed = _timed(df, ts_ms, delay, once)
    w = F.window("_t", size, slide) if slide else F.window("_t", size)
    out = timed.groupBy(*keys, w.alias("window")).agg(*aggs)
    return out.select(*keys, *_bounds(), *[c for c in out.columns if c not in (*keys, "window")])


def session_aggregate(df: DataFrame, keys: Sequence[str], ts_ms: str, gap: str, aggs: Sequence[Column],
                      delay: str = "0 seconds") -> DataFrame:
    """Per-key sessions (``session_window``) with ``aggs``."""
    timed = _timed(df, ts_ms, delay)
    out = timed.groupBy(*keys, F.session_window("_t", gap).alias("window")).agg(*aggs)
    return out.select(*keys, *_bounds(), *[c for c in out.columns if c not in (*keys, "window")])


def channel_counts(launches: DataFrame, delay: str = "0 seconds") -> DataFrame:
    """Launches per channel and 10-second window (null channel counts 0)."""
    return window_aggregate(launches, ["ch"], "ts", "10 seconds", [F.count("ch").alias("cnt")], delay=delay, once="seq")


def channel_counts_sql(spark: SparkSession, launches: DataFrame, view: str = "launch_stream",
                       delay: str = "0 seconds") -> DataFrame:
    """The same, as one SQL statement over the stream registered as a view."""
    _timed(launches, "ts", delay, "seq").createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT ch, unix_millis(window.start) AS window_start, unix_millis(window.end) AS window_end, "
        f"count(ch) AS cnt FROM {view} GROUP BY ch, window(_t, '{CH.CHANNEL_WINDOW_MS} milliseconds')"
    )


def _members() -> list[Column]:
    member = F.concat(F.col("key"), F.lit(":"), F.col("ts").cast("string"), F.lit(":1"))
    return [F.sort_array(F.collect_set(member)).alias("members"), F.count(F.lit(1)).alias("cnt")]


def tumbling_members(ticks: DataFrame, delay: str = "0 seconds") -> DataFrame:
    return window_aggregate(ticks, ["key"], "ts", f"{T.TUMBLING_MS} milliseconds", _members(), delay=delay)


def sliding_members(ticks: DataFrame, delay: str = "3 seconds") -> DataFrame:
    return window_aggregate(
        ticks, ["key"], "ts", f"{T.SLIDING_MS} milliseconds", _members(), slide=f"{T.SLIDE_MS} milliseconds", delay=delay
    )


def tick_sessions(ticks: DataFrame, delay: str = "3 seconds") -> DataFrame:
    """Sessions with a gap of 4 s: count, sum of times and the time-ordered trace."""
    aggs = [
        F.count(F.lit(1)).alias("cnt"),
        F.try_sum("ts").alias("sum_ts"),
        F.concat_ws(",", F.transform(F.sort_array(F.collect_list(F.struct("ts", "line_no"))),
                                     lambda x: x["ts"].cast("string"))).alias("trace"),
    ]
    out = session_aggregate(ticks, ["key"], "ts", f"{T.SESSION_GAP_MS} milliseconds", aggs, delay=delay)
    return out.withColumnRenamed("window_start", "session_start").withColumnRenamed("window_end", "session_end")


def run_to_end(rows: DataFrame, aggregate: Callable[[DataFrame], DataFrame], out_dir: str) -> DataFrame:
    """Run an append-mode window job over a stream that has an end; returns what it wrote.

    Windows are written once, when the watermark has passed them.  The last windows of a stream never
    see that happen.  So a second source joins the stream: it is empty until all rows are read, and then
    holds one row of the far future (in ``ts``, the rest is null), which closes every window but its own.
    """
    spark, closing, result = rows.sparkSession, f"{out_dir}/closing", f"{out_dir}/windows"
    nothing = spark.createDataFrame([], rows.schema)
    nothing.write.mode("append").parquet(closing)
    windows = aggregate(rows.unionByName(spark.readStream.schema(rows.schema).parquet(closing)))

    def run() -> None:
        writer = windows.writeStream.outputMode("append").option("checkpointLocation", f"{out_dir}/checkpoint")
        writer.trigger(availableNow=True).format("parquet").start(result).awaitTermination()

    run()
    last = spark.range(1).select(
        *[F.lit(END_MS if f.name == "ts" else None).cast(f.dataType).alias(f.name) for f in rows.schema]
    )
    last.write.mode("append").parquet(closing)
    run()
    return spark.read.schema(windows.schema).parquet(result)


def launch_stream(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Channel, time and post id of every launch, as posts come in."""
    posts = stream_table(spark, base_dir, LOG_POSTS, "post_id", "recv_ts", "body", max_files_per_trigger=max_files_per_trigger)
    return L.decode_launches(posts, distinct_posts=False).rows.select("seq", "ch", "ts")


def tick_stream(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Decoded ticks as their lines come in."""
    return T.decode_ticks(stream_table(spark, base_dir, TICK_LINES, max_files_per_trigger=max_files_per_trigger))


def start_append(df: DataFrame, name: str, checkpoint: str, sink: str = "memory",
                 path: str | None = None) -> StreamingQuery:
    """Start an append-mode query writing finished windows to a sink (``memory`` or a file format)."""
    writer = df.writeStream.queryName(name).outputMode("append").option("checkpointLocation", checkpoint)
    if path:
        writer = writer.option("path", path)
    return writer.format(sink).start()


def rows_dropped_by_watermark(query: StreamingQuery) -> int:
    """Rows the query's stateful operators dropped as late, over its recent progress reports."""
    total = 0
    for progress in query.recentProgress:
        for op in progress.get("stateOperators", []) if isinstance(progress, dict) else progress.stateOperators:
            value = op.get("numRowsDroppedByWatermark", 0) if isinstance(op, dict) else op.numRowsDroppedByWatermark
            total += int(value or 0)
    return total
