"""Launch counts per install channel and account activity in sliding windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.time import window_start

CHANNEL_WINDOW_MS = 10_000
ACTIVE_WINDOW_MS = 3_600_000
ACTIVE_SLIDE_MS = 300_000

# The channel window count as one SQL statement over a launch table or stream
# registered under the name given by {table}.
CHANNEL_WINDOW_COUNT_SQL = """
SELECT ch, window_start, window_start + {size} AS window_end, count(ch) AS cnt
FROM (SELECT ch, CAST(floor(ts / {size}) AS BIGINT) * {size} AS window_start FROM {table})
GROUP BY ch, window_start
"""


def channel_window_counts(launches: DataFrame, size_ms: int = CHANNEL_WINDOW_MS) -> DataFrame:
    """Launches with a channel per channel and tumbling window; the null channel counts 0.

    ``launches`` must hold each post once.
    """
    per = launches.groupBy("ch", window_start("ts", size_ms).alias("window_start")).agg(
        F.count("ch").alias("cnt")
    )
    return per.select("ch", "window_start", (F.col("window_start") + size_ms).alias("window_end"), "cnt")


def channel_window_counts_sql(
    spark: SparkSession, launches: DataFrame, view: str = "launches", size_ms: int = CHANNEL_WINDOW_MS
) -> DataFrame:
    """The same counts, by registering ``launches`` as a SQL view and running one statement."""
    launches.createOrReplaceTempView(view)
    return spark.sql(CHANNEL_WINDOW_COUNT_SQL.format(size=int(size_ms), table=view))


def running_channel_counts(launches: DataFrame) -> DataFrame:
    """Launches per non-null channel, with the count also as text."""
    per = launches.where(F.col("ch").isNotNull()).groupBy("ch").agg(F.count(F.lit(1)).alias("cnt"))
    return per.withColumn("cnt_text", F.col("cnt").cast("string"))


def active_accounts_sliding(
    activity: DataFrame, size_ms: int = ACTIVE_WINDOW_MS, slide_ms: int = ACTIVE_SLIDE_MS
) -> DataFrame:
    """Distinct accounts and devices per sliding window holding a post with an account.

    Posts are first reduced to distinct ``(slot, uid)`` and ``(slot, mid)``
    pairs, where a slot is one slide long; only those pairs are copied into
    the ``size / slide`` windows that hold the slot, so the copy factor
    applies to distinct pairs, not to raw posts.
    """
    if size_ms % slide_ms:
        raise ValueError("the window size must be a multiple of the slide")
    n = size_ms // slide_ms
    slotted = activity.withColumn("_slot", window_start("ts", slide_ms))

    def spread(col: str) -> DataFrame:
        pairs = slotted.where(F.col(col).isNotNull()).select("_slot", col).distinct()
        starts = F.sequence(F.col("_slot") - F.lit((n - 1) * slide_ms), F.col("_slot"), F.lit(slide_ms).cast("bigint"))
        return pairs.select(F.explode(starts).alias("window_start"), col).distinct()

    accounts = spread("uid").groupBy("window_start").agg(F.count(F.lit(1)).alias("accounts"))
    devices = spread("mid").groupBy("window_start").agg(F.count(F.lit(1)).alias("devices"))
    out = accounts.join(devices, "window_start", "left")
    return out.select(
        "window_start",
        (F.col("window_start") + size_ms).alias("window_end"),
        "accounts",
        F.coalesce("devices", F.lit(0)).cast("bigint").alias("devices"),
    )
