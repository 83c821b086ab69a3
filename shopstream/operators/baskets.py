"""What buyers take together, and what they did before they bought it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.time import MS_PER_DAY, floor_div

#: Items of an order whose pairs one task makes; larger orders are dealt over several.
SLICE = 1_000


def bought_together(lines: DataFrame, k: int = 10) -> DataFrame:
    """For every item the ``k`` others that most orders share with it: ``sku_id, rank, other_sku_id, orders, share``.

    ``lines`` holds ``order_id`` and ``sku_id``; rows with a null in either are skipped, and lines of an
    order on the same item count once.  ``share`` is the part of the item's orders.  Equal counts rank by
    item id.  The items of a large order are dealt into slices, each joined with all items of the order.
    """
    held = lines.select("order_id", "sku_id").dropna().distinct()
    slices = held.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / SLICE).cast("int").alias("slices"))
    sized = held.join(slices.where("slices > 1"), "order_id", "left").fillna(1, ["slices"])
    item = sized.withColumn("slice", F.pmod(F.xxhash64("sku_id"), F.col("slices")).cast("int")).drop("slices")
    others = sized.select(
        "order_id", F.col("sku_id").alias("other_sku_id"), F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice")
    )
    pairs = item.join(others, ["order_id", "slice"]).where("sku_id != other_sku_id")
    counts = pairs.groupBy("sku_id", "other_sku_id").agg(F.count(F.lit(1)).alias("orders"))
    ranking = Window.partitionBy("sku_id").orderBy(F.desc("orders"), "other_sku_id")
    top = counts.withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= k)
    totals = held.groupBy("sku_id").agg(F.count(F.lit(1)).alias("held"))
    return top.join(totals, "sku_id").select(
        "sku_id", F.col("rank").cast("int").alias("rank"), "other_sku_id", "orders", (F.col("orders") / F.col("held")).alias("share")
    )


def last_touches(orders: DataFrame, lines: DataFrame, actions: DataFrame) -> DataFrame:
    """Every line of a captured order with the buyer's last action on its item up to the order.

    Columns: ``order_detail_id, order_id, user_id, sku_id`` and the action's ``touch_seq, touch_evid, touch_ts``,
    null where there is none.  Of actions at the same time the one with the greatest ``seq`` counts.

    Actions and sales of a buyer and item are ordered within each day; what earlier days end with is
    carried over from one row a day, so that no task orders all actions of a busy buyer.
    """
    sold = (
        lines.select(F.col("id").alias("order_detail_id"), "order_id", "sku_id")
        .join(orders.select(F.col("id").alias("order_id"), "user_id", F.unix_millis("change_ts").alias("at")), "order_id")
        .withColumn("day", floor_div(F.col("at"), MS_PER_DAY))
    )
    touch = F.struct(F.col("ts").alias("touch_ts"), F.col("seq").alias("touch_seq"), F.col("evid").alias("touch_evid"))
    touches = actions.where(F.col("uid").isNotNull() & F.col("itemid").isNotNull()).select(
        F.col("uid").alias("user_id"), F.col("itemid").alias("sku_id"), F.col("ts").alias("at"),
        floor_div(F.col("ts"), MS_PER_DAY).alias("day"), touch.alias("touch"),
    )
    key = ["user_id", "sku_id"]
    both = touches.unionByName(sold, allowMissingColumns=True)
    # a range up to the current time takes in the actions of the same moment
    so_far = Window.partitionBy(*key, "day").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    today = both.withColumn("today", F.max("touch").over(so_far)).where(F.col("order_detail_id").isNotNull())
    days = both.groupBy(*key, "day").agg(F.max("touch").alias("last"))
    before = Window.partitionBy(*key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = days.select(*key, "day", F.max("last").over(before).alias("earlier")).where("earlier is not null")
    found = today.join(earlier, [*key, "day"], "left").withColumn("touch", F.coalesce("today", "earlier"))
    return found.select(
        "order_detail_id", "order_id", "user_id", "sku_id", "touch.touch_seq", "touch.touch_evid", "touch.touch_ts"
    )
