"""Streaming order load and hourly revenue kept up to date.

Change entries are routed, flattened and reduced to the fields of orders while
they are read, so that a micro-batch never holds whole row images; the latest
order image per id is masked, dated and written as a new version of the orders
table (partitioned by creation date).

Hourly revenue is kept up to date by signed changes.  A narrow ledger, bucketed
by order id, holds what each order last counted for.  An order that is new or
has a newer image takes its old value out of its old hour and puts the new one
into its new hour; redelivered entries change nothing.  A batch reads only the
ledger buckets of its orders and the totals of the dates that change.  Hours
that lost all their orders keep a row with zero orders, which readers drop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.operators import changes as C
from shopstream.operators import orders as O
from shopstream.sources import keyed as K
from shopstream.sources.tables import CHANGE_LOG, stream_table
from shopstream.streaming.runner import run_batches

ORDER_COLUMNS = (
    "id", "user_id", "province_id", "consignee", "consignee_tel", "order_status", "payment_way",
    "amount", "create_time", "create_date", "create_hour", "seq",
)
ORDER_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ORDER_COLUMNS[:7]]
    + [T.StructField("amount", T.DecimalType(18, 2))]
    + [T.StructField(c, T.StringType()) for c in ("create_time", "create_date", "create_hour")]
    + [T.StructField("seq", T.LongType()), T.StructField("row_pos", T.IntegerType()), T.StructField("day", T.StringType())]
)
LEDGER_COLUMNS = ("id", "seq", "row_pos", "create_date", "create_hour", "amount")
LEDGER_SCHEMA = T.StructType(
    [f for f in ORDER_SCHEMA if f.name in LEDGER_COLUMNS] + [T.StructField(K.BUCKET, T.IntegerType())]
)
# ``priced`` counts the orders with an amount: without any, the revenue is unknown and not zero.
HOUR_SCHEMA = T.StructType(
    [T.StructField("create_date", T.StringType()), T.StructField("create_hour", T.StringType()),
     T.StructField("orders", T.LongType()), T.StructField("priced", T.LongType()),
     T.StructField("gmv", T.DecimalType(38, 2)), T.StructField("day", T.StringType())]
)
HOUR = ["create_date", "create_hour"]
TOTALS = ["orders", "priced", "gmv"]


def current_orders(versions: DataFrame) -> DataFrame:
    """Latest image per order id among stored versions."""
    return K.latest(versions.drop(K.BATCH), ["id"], ["seq", "row_pos"])


def hour_changes(orders: DataFrame, before: DataFrame) -> DataFrame:
    """What orders add to and take from each creation date and hour, given what they counted for before.

    ``before`` holds at most one row per id; orders that are no newer than it change nothing.
    """
    place, old_place = F.struct("seq", "row_pos"), F.struct("old.seq", "old.row_pos")
    both = orders.join(before.select("id", F.struct(*LEDGER_COLUMNS).alias("old")), "id", "left")
    newer = both.where(F.col("old").isNull() | (place > old_place))
    signed = F.array(
        F.struct(*HOUR, "amount", F.lit(1).alias("sign")),
        F.struct("old.create_date", "old.create_hour", "old.amount", F.lit(-1).alias("sign")),
    )
    rows = newer.select(F.inline(F.when(F.col("old").isNull(), F.slice(signed, 1, 1)).otherwise(signed)))
    return rows.where(F.col("create_date").isNotNull()).groupBy(*HOUR).agg(
        F.sum("sign").alias("orders"),
        F.sum(F.when(F.col("amount").isNotNull(), F.col("sign")).otherwise(0)).alias("priced"),
        F.coalesce(F.sum(F.col("amount") * F.col("sign")), F.lit(0)).cast("decimal(38,2)").alias("gmv"),
    )


def upsert_hours(spark: SparkSession, orders: DataFrame, ledger: str, hours_table: str, batch_id: int) -> None:
    """Carry a batch's orders (one row per id) into the hourly totals."""
    entries = orders.select(*LEDGER_COLUMNS, K.bucket("id"))
    buckets = K.values_of(entries, K.BUCKET)
    stored = K.read_versions(spark, ledger, LEDGER_SCHEMA).where(
        F.col(K.BUCKET).isin(buckets) & (F.col(K.BATCH) < batch_id)
    )
    changes = hour_changes(entries, K.latest(stored, ["id"], ["seq", "row_pos"])).persist()
    totals = stored_hours(spark, hours_table, K.values_of(changes, "create_date"), batch_id)
    sums = [F.sum(c).cast(HOUR_SCHEMA[c].dataType).alias(c) for c in TOTALS]
    fresh = changes.unionByName(totals).groupBy(*HOUR).agg(*sums)
    K.write_version(fresh.withColumn("day", F.col("create_date")), hours_table, batch_id, ["day"])
    K.write_version(entries, ledger, batch_id, [K.BUCKET])
    changes.unpersist()


def latest_hours(versions: DataFrame) -> DataFrame:
    """Latest totals of each date and hour; the hour of a date can be null."""
    return K.latest(versions.select(F.struct(*HOUR).alias("hour"), *TOTALS, K.BATCH), ["hour"]).select("hour.*", *TOTALS)


def stored_hours(spark: SparkSession, table: str, dates: list[str], before: int) -> DataFrame:
    """Totals of the hours of some dates as they were before a batch."""
    days = F.col("day").isin(dates) | (F.col("day").isNull() & F.lit("" in dates))
    return latest_hours(K.read_versions(spark, table, HOUR_SCHEMA).where(days & (F.col(K.BATCH) < before)))


def order_images(changes: DataFrame) -> DataFrame:
    """The order fields of every inserted order."""
    return C.topic_images(C.flatten_changes(changes, distinct_entries=False), C.ORDER_TOPIC, C.ORDER_FIELDS)


def upsert_orders(spark: SparkSession, changes: DataFrame, orders_table: str, hours_table: str | None, batch_id: int) -> None:
    """Carry a batch of change entries into the orders table, and into the hourly totals if there are any."""
    upsert_images(spark, order_images(changes), orders_table, hours_table, batch_id)


def upsert_images(spark: SparkSession, images: DataFrame, orders_table: str, hours_table: str | None, batch_id: int) -> None:
    shaped = C.shape_orders(C.latest_per_id(images), "row_pos").withColumn("day", F.col("create_date")).persist()
    K.write_version(shaped, orders_table, batch_id, ["day"])
    if hours_table is not None:
        upsert_hours(spark, shaped, f"{hours_table}_ledger", hours_table, batch_id)
    shaped.unpersist()


def order_job(spark: SparkSession, changes: DataFrame, orders_table: str, hours_table: str | None, checkpoint: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_images(spark, batch, orders_table, hours_table, batch_id)

    return run_batches(order_images(changes), handle, checkpoint, "order_stream")


def read_orders(spark: SparkSession, table: str) -> DataFrame:
    return current_orders(K.read_versions(spark, table, ORDER_SCHEMA)).select(*ORDER_COLUMNS)


def read_hours(spark: SparkSession, table: str) -> DataFrame:
    """Orders and revenue of every date and hour that has orders."""
    gmv = F.when(F.col("priced") > 0, F.col("gmv")).alias("gmv")
    return latest_hours(K.read_versions(spark, table, HOUR_SCHEMA)).where("orders > 0").select(*HOUR, "orders", gmv)


def run_order_stream(
    spark: SparkSession, base_dir: str, out_dir: str, hours: bool = True, max_files_per_trigger: int | None = None
) -> tuple[str, str | None]:
    """Run the job over ``change_log`` of ``base_dir``; returns the orders and hours table paths."""
    changes = stream_table(spark, base_dir, CHANGE_LOG, max_files_per_trigger=max_files_per_trigger)
    orders_table = f"{out_dir}/orders"
    hours_table = f"{out_dir}/gmv_hourly" if hours else None
    order_job(spark, changes, orders_table, hours_table, f"{out_dir}/checkpoint")
    return orders_table, hours_table
