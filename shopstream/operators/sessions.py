"""Gap-based sessions that stay balanced when one key holds a large share of rows.

A session is a maximal run of a key's rows, in time order, in which each row
is at most ``gap_ms`` after the previous one.  Sorting all rows of a key in
one task would put a hot key (an in-store kiosk, a hot tick key) on a single
executor, so sessions are built in two steps:

1. Rows are cut into ``(key, time bucket)`` slices.  Inside a slice a window
   over time marks the starts of partial sessions, and each partial session
   is reduced to one row of mergeable aggregates.
2. Partial sessions of a key are chained in time order and merged where the
   gap between one's end and the next one's start is at most ``gap_ms``.

Step 2 sorts only partial sessions.  Every session but the last of a key is
followed by a silence longer than the gap, so a key has at most
``span / gap + span / bucket`` partials, whatever its row count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.time import floor_div


def gap_sessions(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    gap_ms: int,
    partial: Mapping[str, Column],
    merge: Mapping[str, Column],
    tie: Sequence[str] = (),
    bucket_ms: int = 3_600_000,
) -> DataFrame:
    """Sessions of ``df`` per ``keys`` on epoch-ms column ``ts``.

    ``partial`` aggregates are computed per partial session (rows of one
    slice); ``merge`` aggregates combine those partial rows into sessions.
    The output has the keys, ``session_start`` (first ts), ``last_ts`` (last
    ts) and one column per ``merge`` entry.
    """
    keys = list(keys)
    bucket = floor_div(F.col(ts), bucket_ms)
    sliced = df.withColumn("_bucket", bucket)
    order = [F.col(ts)] + [F.col(c) for c in tie]
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    starts = F.when(
        F.lag(ts).over(w).isNull() | (F.col(ts) - F.lag(ts).over(w) > gap_ms), 1
    ).otherwise(0)
    marked = sliced.withColumn("_start", starts).withColumn(
        "_part", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    parts = marked.groupBy(*keys, "_bucket", "_part").agg(
        F.min(ts).alias("_first"),
        F.max(ts).alias("_last"),
        *[c.alias(name) for name, c in partial.items()],
    )
    w2 = Window.partitionBy(*keys).orderBy("_first", "_bucket", "_part")
    new = F.when(
        F.lag("_last").over(w2).isNull() | (F.col("_first") - F.lag("_last").over(w2) > gap_ms), 1
    ).otherwise(0)
    chained = parts.withColumn("_new", new).withColumn(
        "_sid", F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    out = chained.groupBy(*keys, "_sid").agg(
        F.min("_first").alias("session_start"),
        F.max("_last").alias("last_ts"),
        *[c.alias(name) for name, c in merge.items()],
    )
    return out.drop("_sid")
