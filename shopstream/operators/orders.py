"""Revenue reports over the captured orders (gross merchandise value, GMV).

Input is the orders table as loaded from the change stream: one row per
order id with ``amount`` (decimal), ``create_date``, ``create_hour`` and
``province_id``.  Sums are exact decimals; amounts that are null are left
out of sums but the order still counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.text import exact_decimal, plain_int


def _gmv():
    return F.sum("amount").cast("decimal(38,2)").alias("gmv")


def gmv_total(orders: DataFrame, day: str) -> DataFrame:
    """One row ``(dt, orders, gmv)`` for the orders created on ``day``."""
    on_day = orders.where(F.col("create_date") == F.lit(day))
    return on_day.agg(F.count(F.lit(1)).alias("orders"), _gmv()).select(
        F.lit(day).alias("dt"), "orders", "gmv"
    )


def gmv_hourly(orders: DataFrame) -> DataFrame:
    """Order count and GMV per creation date and hour."""
    dated = orders.where(F.col("create_date").isNotNull())
    return dated.groupBy("create_date", "create_hour").agg(F.count(F.lit(1)).alias("orders"), _gmv())


def province_sales(orders: DataFrame, provinces: DataFrame) -> DataFrame:
    """Orders and GMV per creation date and province, with the province name.

    Orders are aggregated first, so the name lookup joins two small tables.
    """
    per = (
        orders.where(F.col("create_date").isNotNull())
        .groupBy("create_date", "province_id")
        .agg(F.count(F.lit(1)).alias("orders"), _gmv())
    )
    names = provinces.select(
        F.col("province_id").cast("string").alias("_pid"), F.col("name").alias("province_name")
    )
    joined = per.join(names, per["province_id"] == names["_pid"], "left")
    return joined.select("create_date", "province_id", "province_name", "orders", "gmv")


def amount_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of order amounts per creation date.

    ``percentile_approx`` keeps a bounded-size summary per group (rank error
    at most ``1 / accuracy`` of the count), so it scales to any day size.
    """
    valid = orders.where(F.col("amount").isNotNull() & F.col("create_date").isNotNull())
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    out = valid.groupBy("create_date").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(
        "create_date",
        "n",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def sold_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of captured orders with their creation date, exact ``price`` and ``units``."""
    priced = lines.select(
        "order_id",
        "sku_id",
        "sku_name",
        "seq",
        "row_pos",
        exact_decimal("order_price").alias("price"),
        plain_int("sku_num").alias("units"),
    ).where(F.col("price").isNotNull() & F.col("units").isNotNull())
    dated = orders.where(F.col("create_date").isNotNull()).select(
        F.col("id").alias("order_id"), "create_date"
    )
    return priced.join(dated, "order_id")


def top_selling_skus(orders: DataFrame, lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` items with most revenue per order creation date.

    ``orders``: ``id, create_date``; ``lines``: ``id, order_id, sku_id, sku_name,
    order_price, sku_num, seq, row_pos``.  Lines whose price is not a plain
    decimal or quantity not a plain integer are skipped.
    """
    sold = sold_lines(orders, lines)
    per = sold.groupBy("create_date", "sku_id").agg(
        F.sum("units").cast("bigint").alias("units"),
        F.round(F.sum(F.col("price") * F.col("units")), 2).cast("decimal(38,2)").alias("revenue"),
        F.max_by("sku_name", F.struct("seq", "row_pos")).alias("sku_name"),
    )
    w = Window.partitionBy("create_date").orderBy(F.desc("revenue"), F.asc("sku_id"))
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        "create_date", F.col("rank").cast("int").alias("rank"), "sku_id", "sku_name", "units", "revenue"
    )
