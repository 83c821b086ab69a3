"""Payment deadlines of orders: which ones passed without a payment.

What is known of an order are three facts: its latest inserted image, its
earliest payment and its earliest cancellation.  Each is a maximum or a
minimum, so facts from any parts of the change log, in any order and with
repeats, merge to the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.text import money, shop_time
from shopstream.operators.changes import ORDER_TABLE, ROWDATA, SHOP_DB, image_value

PAID = "1002"


def payment_events(changes: DataFrame) -> DataFrame:
    """What each change says about an order: ``id, image, paid_ts, cancelled_ts`` and its ``change_ts``.

    Entries about anything else keep one row without an id, for their time.
    """
    of_order = (F.col("entry_type") == ROWDATA) & (F.col("db") == SHOP_DB) & (F.col("table_name") == ORDER_TABLE)
    entries = changes.select("seq", "change_ts", "event_type", F.when(of_order, F.col("rows")).alias("rows"))
    rows = entries.select("seq", "change_ts", "event_type", F.posexplode_outer("rows").alias("row_pos", "row"))
    fields = ("id", "user_id", "total_amount", "expire_time", "order_status")
    values = rows.select(
        "seq", "row_pos", "change_ts", "event_type",
        *[image_value(F.col("row.after"), name).alias(name) for name in fields],
        image_value(F.col("row.before"), "id").alias("old_id"),
    )
    image = F.struct(
        "seq",
        "row_pos",
        "user_id",
        money("total_amount").alias("amount"),
        shop_time("expire_time").alias("expire_ts"),
    )
    event = F.col("event_type")
    is_delete = event.eqNullSafe("DELETE")
    return values.select(
        F.when(is_delete, F.col("old_id")).otherwise(F.col("id")).alias("id"),
        F.when(event == "INSERT", image).alias("image"),
        F.when((event == "UPDATE") & (F.col("order_status") == PAID), F.col("change_ts")).alias("paid_ts"),
        F.when(is_delete, F.col("change_ts")).alias("cancelled_ts"),
        "change_ts",
    )


def merged_facts(facts: DataFrame, *extra: Column) -> DataFrame:
    """One row per order id from facts of several parts; ``parts`` counts them, ``extra`` are more aggregates."""
    return facts.groupBy("id").agg(
        F.max("image").alias("image"),
        F.min("paid_ts").alias("paid_ts"),
        F.min("cancelled_ts").alias("cancelled_ts"),
        F.count(F.lit(1)).alias("parts"),
        *extra,
    )


def is_expired(clock: Column) -> Column:
    """Whether the deadline lies before ``clock`` with no payment or cancellation up to the deadline.

    An order without a valid deadline never expires.
    """
    deadline = F.col("image.expire_ts")
    settled = F.least("paid_ts", "cancelled_ts")
    return F.coalesce((deadline < clock) & (settled.isNull() | (settled > deadline)), F.lit(False))


def order_deadlines(facts: DataFrame, *extra: str | Column) -> DataFrame:
    """Facts as report rows: ``order_id, user_id, amount, expire_ts, paid_ts``."""
    return facts.select(F.col("id").alias("order_id"), "image.user_id", "image.amount", "image.expire_ts", "paid_ts", *extra)
