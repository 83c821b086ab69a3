"""Keyed ticks read from text lines ``<key> <epoch ms>``, and their event-time windows.

Windows are epoch-aligned and half-open: ``[start, start + size)``.  Window
aggregates group by ``(key, window)``, so a hot key is spread over its
windows and partial aggregation combines rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.time import sliding_starts, window_start
from shopstream.operators.sessions import gap_sessions

# The time field: 1 to 18 ASCII digits (always fits a signed 64-bit integer).
TIME_FIELD = r"^[0-9]{1,18}\z"

TUMBLING_MS = 5000
SLIDING_MS = 4000
SLIDE_MS = 2000
SESSION_GAP_MS = 4000


def decode_ticks(lines: DataFrame) -> DataFrame:
    """``line_no, key, ts, n`` for every well-formed line, ``n`` = 1.

    A line is split on the single space character; it is a tick when its
    second field is 1 to 18 ASCII digits.  Further fields are ignored.
    """
    parts = F.split(F.col("line"), " ", -1)
    second = F.get(parts, 1)
    good = second.rlike(TIME_FIELD)
    return lines.where(F.coalesce(good, F.lit(False))).select(
        "line_no",
        F.get(parts, 0).alias("key"),
        second.cast("bigint").alias("ts"),
        F.lit(1).alias("n"),
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Number of lines that are not ticks."""
    parts = F.split(F.col("line"), " ", -1)
    bad = ~F.coalesce(F.get(parts, 1).rlike(TIME_FIELD), F.lit(False))
    return lines.agg(F.count_if(bad).alias("rejected"))


def _member() -> F.Column:
    return F.concat(F.col("key"), F.lit(":"), F.col("ts").cast("string"), F.lit(":1"))


def _members(windowed: DataFrame, size_ms: int) -> DataFrame:
    out = windowed.groupBy("key", "window_start").agg(
        F.sort_array(F.collect_set(_member())).alias("members"), F.count(F.lit(1)).alias("cnt")
    )
    return out.select(
        "key", "window_start", (F.col("window_start") + size_ms).alias("window_end"), "members", "cnt"
    )


def tumbling_members(ticks: DataFrame, size_ms: int = TUMBLING_MS) -> DataFrame:
    """Distinct ``key:ts:1`` members and tick count per key and tumbling window."""
    return _members(ticks.withColumn("window_start", window_start("ts", size_ms)), size_ms)


def sliding_members(ticks: DataFrame, size_ms: int = SLIDING_MS, slide_ms: int = SLIDE_MS) -> DataFrame:
    """The same per sliding window; each tick is in ``size / slide`` windows."""
    windowed = ticks.withColumn("window_start", F.explode(sliding_starts("ts", size_ms, slide_ms)))
    return _members(windowed, size_ms)


def sessions(ticks: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Per-key sessions: start, end (last tick + gap), count, sum of times and time-ordered trace."""
    partial = {
        "_cnt": F.count(F.lit(1)),
        # A very long session of a hot key could pass 2^63 ms in total:
        # try_sum gives null there instead of failing the whole job.
        "_sum": F.try_sum("ts"),
        "_trace": F.concat_ws(
            ",", F.transform(F.sort_array(F.collect_list(F.struct("ts", "line_no"))), lambda x: x["ts"].cast("string"))
        ),
    }
    merge = {
        "cnt": F.sum("_cnt").cast("bigint"),
        "sum_ts": F.try_sum("_sum").cast("bigint"),
        "trace": F.concat_ws(
            ",",
            F.transform(
                F.sort_array(F.collect_list(F.struct("_first", "_bucket", "_part", "_trace"))),
                lambda x: x["_trace"],
            ),
        ),
    }
    out = gap_sessions(ticks, ["key"], "ts", gap_ms, partial, merge, tie=["line_no"])
    return out.select(
        "key",
        "session_start",
        (F.col("last_ts") + gap_ms).alias("session_end"),
        "cnt",
        "sum_ts",
        "trace",
    )


def window_sums(ticks: DataFrame) -> DataFrame:
    """Sum of weights per key over tumbling, sliding and session windows, tagged by kind."""
    tumbling = (
        ticks.withColumn("window_start", window_start("ts", TUMBLING_MS))
        .groupBy("key", "window_start")
        .agg(F.sum("n").cast("bigint").alias("total"))
        .select(F.lit("tumbling").alias("kind"), "key", "window_start",
                (F.col("window_start") + TUMBLING_MS).alias("window_end"), "total")
    )
    sliding = (
        ticks.withColumn("window_start", F.explode(sliding_starts("ts", SLIDING_MS, SLIDE_MS)))
        .groupBy("key", "window_start")
        .agg(F.sum("n").cast("bigint").alias("total"))
        .select(F.lit("sliding").alias("kind"), "key", "window_start",
                (F.col("window_start") + SLIDING_MS).alias("window_end"), "total")
    )
    sess = gap_sessions(ticks, ["key"], "ts", SESSION_GAP_MS, {"_n": F.sum("n")}, {"total": F.sum("_n").cast("bigint")}, tie=["line_no"])
    session = sess.select(
        F.lit("session").alias("kind"), "key", F.col("session_start").alias("window_start"),
        (F.col("last_ts") + SESSION_GAP_MS).alias("window_end"), "total",
    )
    return tumbling.unionByName(sliding).unionByName(session)
