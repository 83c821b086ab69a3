"""Running counts kept by Structured Streaming state, upserted after every trigger.

Word counts run as a streaming aggregation in ``update`` mode: after each
trigger Spark emits the words whose count changed, with their new totals,
and ``foreachBatch`` writes them as a new version of a keyed table.  Channel
counts must count each post once although posts can be redelivered at any
time, so each batch adds only launches whose post id was not counted
before.  Readers keep the latest version per key, the count over the whole
stream so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.functions.time import floor_div
from shopstream.operators import logs as L
from shopstream.operators import words as W
from shopstream.sources import keyed as K
from shopstream.sources.tables import LOG_POSTS, WORD_LINES, stream_table
from shopstream.streaming.runner import run_batches

WORD_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("cnt", T.LongType())])
CHANNEL_SCHEMA = T.StructType(
    [T.StructField("ch", T.StringType()), T.StructField("cnt", T.LongType()), T.StructField("cnt_text", T.StringType())]
)


def _run_update(counts: DataFrame, table: str, checkpoint: str, name: str) -> None:
    def handle(batch: DataFrame, batch_id: int) -> None:
        K.write_version(batch, table, batch_id)

    query = (
        counts.writeStream.queryName(name)
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def running_word_count(spark: SparkSession, base_dir: str, out_dir: str, max_files_per_trigger: int | None = None) -> str:
    """Count non-empty words of ``word_lines`` read as a stream; returns the table path."""
    lines = stream_table(spark, base_dir, WORD_LINES, "line", max_files_per_trigger=max_files_per_trigger)
    table = f"{out_dir}/word_counts"
    _run_update(W.count_words(W.stream_tokens(lines)), table, f"{out_dir}/checkpoint_words", "running_word_count")
    return table


SEEN_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("ch", T.StringType()), T.StructField("bucket", T.LongType())]
)
# Launches are remembered by post id in buckets of this many ids, so a batch
# looks up only the buckets its own ids fall in.
SEQ_BUCKET = 1_000_000


def count_new_launches(spark: SparkSession, launches: DataFrame, seen_table: str, counts_table: str, batch_id: int) -> None:
    """Add the batch's launches not counted before to the per-channel totals.

    A redelivered post (same post id) is recognised against the stored ids
    of its bucket and counted once, however late it comes.
    """
    batch = launches.select("seq", "ch").dropDuplicates(["seq"]).withColumn(
        "bucket", floor_div(F.col("seq"), SEQ_BUCKET)
    ).persist()
    buckets = [r[0] for r in batch.select("bucket").distinct().collect()]
    seen = K.read_versions(spark, seen_table, SEEN_SCHEMA).where(
        F.col("bucket").isin(buckets) & (F.col(K.BATCH) < batch_id)
    )
    fresh = batch.join(seen.select("seq"), "seq", "left_anti").persist()
    K.write_version(fresh, seen_table, batch_id, ["bucket"])
    delta = fresh.where(F.col("ch").isNotNull()).groupBy("ch").agg(F.count(F.lit(1)).alias("_d"))
    old = K.latest(
        K.read_versions(spark, counts_table, CHANNEL_SCHEMA).where(F.col(K.BATCH) < batch_id), ["ch"]
    ).select("ch", F.col("cnt").alias("_old"))
    totals = delta.join(old, "ch", "left").select(
        "ch", (F.coalesce("_old", F.lit(0)) + F.col("_d")).alias("cnt")
    ).withColumn("cnt_text", F.col("cnt").cast("string"))
    K.write_version(totals, counts_table, batch_id)
    fresh.unpersist()
    batch.unpersist()


def running_channel_count(spark: SparkSession, base_dir: str, out_dir: str, max_files_per_trigger: int | None = None) -> str:
    """Count launches per channel of ``log_posts`` read as a stream; returns the counts table path."""
    posts = stream_table(spark, base_dir, LOG_POSTS, "post_id", "recv_ts", "body",
                         max_files_per_trigger=max_files_per_trigger)
    counts, seen = f"{out_dir}/channel_counts", f"{out_dir}/counted_launches"

    def handle(batch: DataFrame, batch_id: int) -> None:
        count_new_launches(spark, L.decode_launches(batch, distinct_posts=False).rows, seen, counts, batch_id)

    run_batches(posts, handle, f"{out_dir}/checkpoint_channels", "running_channel_counts")
    return counts


def read_counts(spark: SparkSession, table: str, schema: T.StructType, key: str) -> DataFrame:
    latest = K.latest(K.read_versions(spark, table, schema), [key])
    return latest.select(*[f.name for f in schema.fields])
