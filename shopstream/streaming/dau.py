"""Streaming daily active devices: first launch per device and day, upserted.

Each micro-batch decodes launch posts (undecodable ones go to a quarantine
table), reduces them to first launches per ``(log_date, mid)`` and compares
them with the stored table, which is also the set of devices seen per date.
A row is written only when the device is new for that date or the batch
holds an earlier launch than the stored one, so the latest stored version of
a key is always its true first launch, however late a launch arrives.

Only the date partitions touched by the batch are read back.  Writes are
versioned by batch id (see :mod:`shopstream.sources.keyed`), so a replayed
micro-batch after a restart rewrites exactly its own files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.operators import activity as A
from shopstream.operators import logs as L
from shopstream.sources import keyed as K
from shopstream.sources.tables import LOG_POSTS, stream_table
from shopstream.streaming.runner import run_batches

DAU_SCHEMA = T.StructType(
    [T.StructField("log_date", T.StringType()), T.StructField("mid", T.StringType()),
     T.StructField("log_hour", T.StringType()), T.StructField("seq", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in ("uid", "appid", "area", "os", "ch", "type", "vs")]
    + [T.StructField("ts", T.LongType())]
)
DAU_COLUMNS = [f.name for f in DAU_SCHEMA.fields]
QUARANTINE_SCHEMA = T.StructType([T.StructField("post_id", T.LongType()), T.StructField("reason", T.StringType())])


def upsert_first_launches(spark: SparkSession, launches: DataFrame, table: str, batch_id: int) -> None:
    """Merge a batch of launches into the first-launch table as version ``batch_id``."""
    firsts = A.first_launches(launches).persist()
    dates = [r[0] for r in firsts.select("log_date").distinct().collect()]
    if dates:
        stored = K.read_versions(spark, table, DAU_SCHEMA).where(
            F.col("log_date").isin(dates) & (F.col(K.BATCH) < batch_id)
        )
        seen = K.latest(stored.select("log_date", "mid", "ts", "seq", K.BATCH), ["log_date", "mid"])
        seen = seen.select("log_date", "mid", F.col("ts").alias("_ts"), F.col("seq").alias("_seq"))
        fresh = firsts.join(seen, ["log_date", "mid"], "left").where(
            F.col("_ts").isNull() | (F.struct("ts", "seq") < F.struct("_ts", "_seq"))
        )
        K.write_version(fresh.select(*DAU_COLUMNS), table, batch_id, ["log_date"])
    firsts.unpersist()


def dau_job(spark: SparkSession, posts: DataFrame, table: str, quarantine: str, checkpoint: str):
    """Run the job on a stream of raw posts until the available input is done."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = L.decode_posts(batch).persist()
        decoded = L.split_decoded(parsed, L.STARTUP, distinct_posts=False)
        K.write_version(decoded.rejects, quarantine, batch_id)
        upsert_first_launches(spark, decoded.rows, table, batch_id)
        parsed.unpersist()

    return run_batches(posts, handle, checkpoint, "dau_stream")


def read_dau(spark: SparkSession, table: str, day: str | None = None) -> DataFrame:
    """The stored table, one row per ``(log_date, mid)`` (latest write); one date only if given."""
    versions = K.read_versions(spark, table, DAU_SCHEMA)
    if day is not None:
        versions = versions.where(F.col("log_date") == F.lit(day))
    return K.latest(versions, ["log_date", "mid"]).select(*DAU_COLUMNS)


def compact_dau(spark: SparkSession, table: str, target: str) -> DataFrame:
    """Write one row per ``(log_date, mid)`` (the latest write) to a new location.

    The source table is left as it is; ``target`` must not exist yet.
    """
    return K.compact(spark, table, DAU_SCHEMA, ["log_date", "mid"], target, ["log_date"]).select(*DAU_COLUMNS)


def run_dau_stream(spark: SparkSession, base_dir: str, out_dir: str, max_files_per_trigger: int | None = None) -> str:
    """Run the job over ``log_posts`` of ``base_dir``; returns the table path."""
    posts = stream_table(spark, base_dir, LOG_POSTS, "post_id", "recv_ts", "body",
                         max_files_per_trigger=max_files_per_trigger)
    table = f"{out_dir}/dau"
    dau_job(spark, posts, table, f"{out_dir}/quarantine", f"{out_dir}/checkpoint")
    return table
