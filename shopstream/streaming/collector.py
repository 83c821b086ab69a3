"""The log collector and the decoders as streaming jobs.

Collector: every raw post is archived as it came (partitioned by arrival
date on the shop clock), and every JSON-object post is stamped with its
arrival time and written to its topic folder (``topic=startup`` or
``topic=event``).  Decoders: launch or action posts become typed records and
posts that cannot be decoded go to a quarantine table with a reason.

All outputs are versioned by micro-batch id, so a batch replayed after a
restart rewrites exactly its own files; readers keep one row per post.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.functions.time import epoch_millis, local_date
from shopstream.operators import logs as L
from shopstream.sources import keyed as K
from shopstream.sources.tables import LOG_POSTS, stream_table
from shopstream.streaming.runner import run_batches

MESSAGE_SCHEMA = T.StructType(
    [T.StructField("post_id", T.LongType()), T.StructField("ts", T.LongType()),
     T.StructField("log_date", T.StringType()), T.StructField("message", T.StringType()),
     T.StructField("topic", T.StringType())]
)
ARCHIVE_SCHEMA = T.StructType(
    [T.StructField("post_id", T.LongType()), T.StructField("recv_ts", T.TimestampType()),
     T.StructField("body", T.StringType()), T.StructField("arrival_date", T.StringType())]
)


# A field repeated in one JSON object keeps its last value, as JSON readers do.
LAST_VALUE_WINS = {"spark.sql.mapKeyDedupPolicy": "LAST_WIN", "spark.sql.variant.allowDuplicateKeys": "true"}


@contextmanager
def session_settings(spark: SparkSession, settings: dict):
    """Apply SQL settings for the duration of a block, then restore the previous values."""
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def collect_job(spark: SparkSession, posts: DataFrame, out_dir: str) -> dict:
    paths = {"archive": f"{out_dir}/archive", "topics": f"{out_dir}/topics"}

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        archived = batch.withColumn("arrival_date", local_date(epoch_millis("recv_ts")))
        K.write_version(archived, paths["archive"], batch_id, ["arrival_date"])
        with session_settings(batch.sparkSession, LAST_VALUE_WINS):
            K.write_version(L.collect_posts(batch, distinct_posts=False), paths["topics"], batch_id, ["topic"])
        batch.unpersist()

    run_batches(posts, handle, f"{out_dir}/checkpoint", "collect_app_logs")
    return paths


def read_messages(spark: SparkSession, topics: str) -> DataFrame:
    """Routed messages, one per post_id."""
    latest = K.latest(K.read_versions(spark, topics, MESSAGE_SCHEMA), ["post_id"])
    return latest.select("post_id", "topic", "ts", "log_date", "message")


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    return K.read_versions(spark, archive, ARCHIVE_SCHEMA)


def decode_job(spark: SparkSession, posts: DataFrame, kind: str, out_dir: str) -> dict:
    """Decode ``startup`` or ``event`` posts of a stream into a record table and a quarantine table."""
    paths = {"rows": f"{out_dir}/{kind}", "quarantine": f"{out_dir}/{kind}_quarantine"}

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = L.decode_posts(batch).persist()
        decoded = L.split_decoded(parsed, kind, distinct_posts=False)
        K.write_version(decoded.rows, paths["rows"], batch_id)
        K.write_version(decoded.rejects, paths["quarantine"], batch_id)
        parsed.unpersist()

    run_batches(posts, handle, f"{out_dir}/checkpoint_{kind}", f"decode_{kind}")
    return paths


def read_decoded(spark: SparkSession, path: str, columns: tuple[str, ...]) -> DataFrame:
    """Decoded records, one per seq."""
    schema = T.StructType(
        [T.StructField(c, T.LongType() if c in ("seq", "ts") else T.StringType()) for c in columns]
    )
    return K.latest(K.read_versions(spark, path, schema), ["seq"]).select(*columns)


def run_collector(spark: SparkSession, base_dir: str, out_dir: str, max_files_per_trigger: int | None = None) -> dict:
    posts = stream_table(spark, base_dir, LOG_POSTS, "post_id", "recv_ts", "body",
                         max_files_per_trigger=max_files_per_trigger)
    return collect_job(spark, posts, out_dir)


def run_decoder(spark: SparkSession, base_dir: str, kind: str, out_dir: str,
                max_files_per_trigger: int | None = None) -> dict:
    posts = stream_table(spark, base_dir, LOG_POSTS, "post_id", "recv_ts", "body",
                         max_files_per_trigger=max_files_per_trigger)
    return decode_job(spark, posts, kind, out_dir)


def quarantine_counts(spark: SparkSession, path: str) -> DataFrame:
    """Quarantined posts per reason (one per post_id)."""
    schema = T.StructType([T.StructField("post_id", T.LongType()), T.StructField("reason", T.StringType())])
    return K.latest(K.read_versions(spark, path, schema), ["post_id"]).groupBy("reason").agg(
        F.count(F.lit(1)).alias("posts")
    )


def topic_messages(messages: DataFrame) -> DataFrame:
    """Routed messages as ``topic, value`` rows, ready for a broker sink.

    ``messages.writeStream.format("kafka")`` with this shape sends each
    message to its topic (``topic`` column); without a broker, the collector
    writes the same rows to topic folders.
    """
    return messages.select("topic", F.col("message").alias("value"))
