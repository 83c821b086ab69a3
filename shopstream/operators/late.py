"""Rows that arrive after the watermark has closed their window.

The watermark before a row is the largest event time among rows that arrived
earlier (no delay).  Arrival order is a global order, so a running maximum
is computed in two levels instead of one ordered pass over all rows:

1. Arrivals are cut into chunks of consecutive positions; each chunk reports
   its largest event time.  A running maximum over the chunk maxima (one row
   per chunk) gives the watermark at the start of every chunk.
2. Inside each chunk a window ordered by arrival adds the running maximum of
   the earlier rows of the chunk.

Chunks are independent tasks, so no task orders more than one chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.time import floor_div, window_start

CHUNK = 1_000_000


def watermark_before(df: DataFrame, order: str, ts: str, chunk: int = CHUNK) -> DataFrame:
    """Add ``watermark``: the largest ``ts`` among rows with a smaller ``order`` (null for the first)."""
    c = df.withColumn("_chunk", floor_div(F.col(order), chunk))
    per_chunk = c.groupBy("_chunk").agg(F.max(ts).alias("_cmax"))
    w_chunks = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_chunk.select("_chunk", F.max("_cmax").over(w_chunks).alias("_prior"))
    w_rows = Window.partitionBy("_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    inside = c.withColumn("_inside", F.max(ts).over(w_rows))
    joined = inside.join(prior, "_chunk")
    return joined.withColumn("watermark", F.greatest("_prior", "_inside")).drop("_chunk", "_prior", "_inside")


def late_rows(df: DataFrame, order: str, ts: str, size_ms: int) -> DataFrame:
    """Rows whose tumbling window ``[start, start + size_ms)`` ended at or before their watermark."""
    marked = watermark_before(df, order, ts).withColumn("window_start", window_start(ts, size_ms))
    return marked.where(F.col("window_start") + size_ms <= F.col("watermark"))


def late_per_window(df: DataFrame, order: str, ts: str, size_ms: int) -> DataFrame:
    """Per window with late rows: how many, and the largest lag behind the watermark."""
    late = late_rows(df, order, ts, size_ms)
    return late.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("late"), F.max(F.col("watermark") - F.col(ts)).alias("max_delay_ms")
    )


def late_per_channel(launches: DataFrame, size_ms: int) -> DataFrame:
    """Late launches per channel and window; the watermark follows all channels together."""
    late = late_rows(launches, "seq", "ts", size_ms).groupBy("ch", "window_start").agg(
        F.count("*").alias("late"), F.max(F.col("watermark") - F.col("ts")).alias("max_delay_ms")
    )
    end = (F.col("window_start") + size_ms).alias("window_end")
    return late.select("ch", "window_start", end, "late", "max_delay_ms")
