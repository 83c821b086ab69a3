"""Payment deadlines on a stream: a table of expired orders, kept right however late entries come.

The job's clock is the greatest commit time it has seen.  A micro-batch looks
again at two kinds of orders: those it has entries of, and those whose
deadline the clock has passed since the batch before.  It finds the latter in
a table of open deadlines by day, and reads what is known of both from a table
bucketed by order id.  An order that turns out to be paid in time after all
is withdrawn by a newer row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.operators import payments as P
from shopstream.sources import keyed as K
from shopstream.sources.tables import CHANGE_LOG, stream_table
from shopstream.streaming.runner import run_batches

DAY_MICROS = 86_400_000_000
FACTS_SCHEMA = (
    "id string, image struct<seq: long, row_pos: int, user_id: string, amount: decimal(18,2), expire_ts: timestamp>, "
    "paid_ts timestamp, cancelled_ts timestamp, parts long, bucket int"
)
DEADLINE_SCHEMA = "id string, due long, day int"
CLOCK_SCHEMA = "clock long"
EXPIRED_COLUMNS = ["order_id", "user_id", "amount", "expire_ts", "paid_ts"]
EXPIRED_SCHEMA = "order_id string, user_id string, amount decimal(18,2), expire_ts timestamp, paid_ts timestamp, expired boolean, bucket int"


def watch_payments(spark: SparkSession, changes: DataFrame, root: str, batch_id: int) -> None:
    """Carry a batch of change entries into the tables under ``root``; a repeated batch replaces what it wrote."""
    take_events(spark, P.payment_events(changes), root, batch_id)


def take_events(spark: SparkSession, events: DataFrame, root: str, batch_id: int) -> None:
    """The same for the payment events of a batch, which are read once."""

    def stored(name: str, schema: str) -> DataFrame:
        return K.read_versions(spark, f"{root}/{name}", T.StructType.fromDDL(schema)).where(F.col(K.BATCH) < batch_id)

    before = stored("clock", CLOCK_SCHEMA).agg(F.max("clock")).head()[0]
    merged = P.merged_facts(events, F.max("change_ts").alias("latest")).persist()
    latest = merged.agg(F.max(F.unix_micros("latest"))).head()[0]
    times = [t for t in (before, latest) if t is not None]
    if not times:
        merged.unpersist()
        return
    clock = max(times)

    says = F.col("image").isNotNull() | F.col("paid_ts").isNotNull() | F.col("cancelled_ts").isNotNull()
    fresh = merged.where(F.col("id").isNotNull() & says).drop("latest").withColumn(K.BUCKET, K.bucket("id"))
    passed = F.col("day").between((before or clock) // DAY_MICROS, clock // DAY_MICROS) & (F.col("due") < clock)
    due = stored("deadlines", DEADLINE_SCHEMA).where(passed & (F.col("due") >= (before or clock)))
    touched = fresh.select("id", K.BUCKET).union(due.select("id", K.bucket("id"))).distinct().persist()
    known = stored("facts", FACTS_SCHEMA).where(F.col(K.BUCKET).isin(K.values_of(touched, K.BUCKET)))
    old = known.drop(K.BATCH).join(touched.select("id"), "id", "left_semi")
    facts = P.merged_facts(fresh.unionByName(old)).withColumn(K.BUCKET, K.bucket("id"))
    K.write_version(facts, f"{root}/facts", batch_id, [K.BUCKET])
    touched.unpersist()

    # Only an order known before can have been reported, and so need a row that withdraws it.
    expired = P.is_expired(F.timestamp_micros(F.lit(clock)))
    written = K.read_versions(spark, f"{root}/facts", T.StructType.fromDDL(FACTS_SCHEMA)).where(F.col(K.BATCH) == batch_id)
    rows = P.order_deadlines(written.where(expired | (F.col("parts") > 1)), expired.alias("expired"), K.BUCKET)
    K.write_version(rows, f"{root}/expired", batch_id, [K.BUCKET])
    dated = fresh.select("id", F.unix_micros("image.expire_ts").alias("due")).where(F.col("due") >= clock)
    K.write_version(dated.withColumn("day", F.expr(f"cast(due div {DAY_MICROS} as int)")), f"{root}/deadlines", batch_id, ["day"])
    K.write_version(spark.range(1).select(F.lit(clock).alias("clock")), f"{root}/clock", batch_id)
    merged.unpersist()


def read_expired(spark: SparkSession, root: str) -> DataFrame:
    """Orders that are expired as of the last batch."""
    versions = K.read_versions(spark, f"{root}/expired", T.StructType.fromDDL(EXPIRED_SCHEMA))
    return K.latest(versions, ["order_id"]).where("expired").select(*EXPIRED_COLUMNS)


def run_payment_watch(spark: SparkSession, base_dir: str, out_dir: str, max_files_per_trigger: int | None = None) -> str:
    """Run the job over ``change_log`` of ``base_dir``; returns the folder of its tables."""
    changes = stream_table(spark, base_dir, CHANGE_LOG, max_files_per_trigger=max_files_per_trigger)
    root = f"{out_dir}/payments"

    def handle(batch: DataFrame, batch_id: int) -> None:
        take_events(spark, batch, root, batch_id)

    run_batches(P.payment_events(changes), handle, f"{out_dir}/checkpoint", "expired_orders_stream")
    return root
