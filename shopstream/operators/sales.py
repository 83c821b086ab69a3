"""Sale details: orders joined to their lines, enriched with the buyer.

Orders and order lines arrive as separate change streams.  A line has no
time of its own, so both sides are timed by the commit time of their change
entry; a line belongs to an order when it commits within ``bound`` seconds
of the order, either side first.  The buyer is looked up as of the pair's
position in the change stream, so a sale sees the user version that was
current when the later of its two entries committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.text import create_date, distinct_tokens, iso_date, money
from shopstream.operators import changes as C

JOIN_BOUND_SECONDS = 300
AGE_AS_OF = "2026-03-01"

LINE_FIELDS = ("id", "order_id", "sku_id", "sku_name", "order_price", "sku_num")
ORDER_JOIN_FIELDS = ("id", "user_id", "order_status", "create_time")

SALE_COLUMNS = (
    "order_detail_id",
    "order_id",
    "order_status",
    "create_time",
    "user_id",
    "sku_id",
    "user_gender",
    "user_age",
    "user_level",
    "sku_price",
    "sku_name",
    "dt",
)


def latest_orders(flat: DataFrame) -> DataFrame:
    """Latest inserted order image per id, with ``seq, row_pos, change_ts``."""
    return C.latest_images(flat, C.ORDER_TOPIC, C.ORDER_FIELDS)


def latest_lines(flat: DataFrame) -> DataFrame:
    """Latest inserted order-line image per id, with ``seq, row_pos, change_ts``."""
    return C.latest_images(flat, C.DETAIL_TOPIC, LINE_FIELDS)


def _within(order_ts, detail_ts, bound_s: int):
    bound = F.expr(f"INTERVAL {int(bound_s)} SECONDS")
    return (detail_ts >= order_ts - bound) & (detail_ts <= order_ts + bound)


def full_join(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every order-line pair by order id, plus orders without lines and lines without orders."""
    o = orders.select(F.col("id").alias("o_id"))
    d = lines.select(F.col("id").alias("order_detail_id"), F.col("order_id").alias("d_order_id"))
    j = o.join(d, o["o_id"] == d["d_order_id"], "full_outer")
    status = (
        F.when(F.col("o_id").isNotNull() & F.col("order_detail_id").isNotNull(), F.lit("both"))
        .when(F.col("o_id").isNotNull(), F.lit("order_only"))
        .otherwise(F.lit("detail_only"))
    )
    return j.select(
        F.coalesce("o_id", "d_order_id").alias("order_id"), "order_detail_id", status.alias("status")
    )


def interval_pairs(orders: DataFrame, lines: DataFrame, bound_s: int = JOIN_BOUND_SECONDS) -> DataFrame:
    """Order-line pairs whose commit times lie within ``bound_s`` of each other (inclusive).

    Output: the order's and line's fields prefixed ``o_`` and ``d_``.
    """
    o = orders.select([F.col(c).alias(f"o_{c}") for c in orders.columns])
    d = lines.select([F.col(c).alias(f"d_{c}") for c in lines.columns])
    cond = (o["o_id"] == d["d_order_id"]) & _within(o["o_change_ts"], d["d_change_ts"], bound_s)
    return o.join(d, cond, "inner")


def interval_join(orders: DataFrame, lines: DataFrame, bound_s: int = JOIN_BOUND_SECONDS) -> DataFrame:
    """``order_id, order_detail_id, order_ts, detail_ts`` of every pair within the bound."""
    pairs = interval_pairs(orders.select("id", "change_ts"), lines.select("id", "order_id", "change_ts"), bound_s)
    return pairs.select(
        F.col("o_id").alias("order_id"),
        F.col("d_id").alias("order_detail_id"),
        F.col("o_change_ts").alias("order_ts"),
        F.col("d_change_ts").alias("detail_ts"),
    )


def unmatched(orders: DataFrame, lines: DataFrame, bound_s: int = JOIN_BOUND_SECONDS) -> DataFrame:
    """Orders and lines with no partner within the bound: ``side, id, order_id, ts``."""
    o = orders.select("id", "change_ts")
    d = lines.select("id", "order_id", "change_ts")
    o_alone = o.alias("o").join(
        d.alias("d"),
        (F.col("o.id") == F.col("d.order_id")) & _within(F.col("o.change_ts"), F.col("d.change_ts"), bound_s),
        "left_anti",
    )
    d_alone = d.alias("d").join(
        o.alias("o"),
        (F.col("o.id") == F.col("d.order_id")) & _within(F.col("o.change_ts"), F.col("d.change_ts"), bound_s),
        "left_anti",
    )
    return o_alone.select(
        F.lit("order").alias("side"), "id", F.col("id").alias("order_id"), F.col("change_ts").alias("ts")
    ).unionByName(
        d_alone.select(F.lit("detail").alias("side"), "id", "order_id", F.col("change_ts").alias("ts"))
    )


def user_intervals(flat: DataFrame) -> DataFrame:
    """User versions by change-stream position: ``id, seq, next_seq, gender, level, birthday``.

    Versions within one entry collapse to its last row; ``next_seq`` is the
    seq of the id's next version (null for the current one).
    """
    rows = flat.where(F.col("topic") == C.USER_TOPIC).select(
        C.image_value(F.col("after"), "id").alias("id"),
        "seq",
        "row_pos",
        C.image_value(F.col("after"), "gender").alias("user_gender"),
        C.image_value(F.col("after"), "user_level").alias("user_level"),
        C.image_value(F.col("after"), "birthday").alias("birthday"),
    ).where(F.col("id").isNotNull())
    per_entry = rows.groupBy("id", "seq").agg(
        F.max_by(F.struct("user_gender", "user_level", "birthday"), "row_pos").alias("_v")
    )
    w = Window.partitionBy("id").orderBy("seq")
    return per_entry.select("id", "seq", F.lead("seq").over(w).alias("next_seq"), "_v.*")


def build_sales(
    flat: DataFrame,
    bound_s: int = JOIN_BOUND_SECONDS,
    as_of: str = AGE_AS_OF,
) -> DataFrame:
    """The sale-detail table: one row per order-line pair within the bound, buyer enriched."""
    return enrich_pairs(
        interval_pairs(latest_orders(flat), latest_lines(flat), bound_s), user_intervals(flat), as_of
    )


def enrich_pairs(pairs: DataFrame, users: DataFrame, as_of: str = AGE_AS_OF, keep: tuple[str, ...] = ()) -> DataFrame:
    """Shape joined pairs into sale rows and add the buyer as of the later entry's seq.

    The user version is the one with ``seq < S <= next_seq``, where ``S`` is
    the larger seq of the pair's two entries: an equi-join on the user id with
    a range condition, at most one match per pair.  ``keep`` names columns of
    ``pairs`` passed through unchanged after the sale columns.
    """
    p = pairs.select(
        F.col("d_id").alias("order_detail_id"),
        F.col("o_id").alias("order_id"),
        F.col("o_order_status").alias("order_status"),
        F.col("o_create_time").alias("create_time"),
        F.col("o_user_id").alias("user_id"),
        F.col("d_sku_id").alias("sku_id"),
        money("d_order_price").alias("sku_price"),
        F.col("d_sku_name").alias("sku_name"),
        create_date("o_create_time").alias("dt"),
        F.greatest("o_seq", "d_seq").alias("_s"),
        *keep,
    )
    u = users.select(
        F.col("id").alias("_uid"), F.col("seq").alias("_useq"), F.col("next_seq").alias("_unext"),
        "user_gender", "user_level", "birthday",
    )
    cond = (
        (p["user_id"] == u["_uid"])
        & (u["_useq"] < p["_s"])
        & (u["_unext"].isNull() | (u["_unext"] >= p["_s"]))
    )
    j = p.join(u, cond, "left")
    days = F.date_diff(F.lit(as_of).cast("date"), iso_date("birthday"))
    age = F.floor(days / F.lit(365)).cast("int")
    return j.select(
        "order_detail_id",
        "order_id",
        "order_status",
        "create_time",
        "user_id",
        "sku_id",
        "user_gender",
        age.alias("user_age"),
        "user_level",
        "sku_price",
        "sku_name",
        "dt",
        *keep,
    )


def token_index(sales: DataFrame) -> DataFrame:
    """``dt, token, order_detail_id`` for each distinct name token of each sale row."""
    return sales.select("dt", F.explode(distinct_tokens("sku_name")).alias("token"), "order_detail_id")


GENDER_BANDS = ("M", "F")
# Age-band labels of the dashboard: under 20, 20 to 29, 30 and over.
AGE_BAND_LABELS = ("20岁以下", "20岁到30岁", "30岁以上")


def age_band(age) -> F.Column:
    return (
        F.when(age.isNull(), F.lit(None))
        .when(age < 20, F.lit(AGE_BAND_LABELS[0]))
        .when(age < 30, F.lit(AGE_BAND_LABELS[1]))
        .otherwise(F.lit(AGE_BAND_LABELS[2]))
    )


def demographics_daily(sales: DataFrame) -> DataFrame:
    """Sale rows and value per date, buyer gender (M, F, other) and age band."""
    gender = F.when(F.col("user_gender").isin(*GENDER_BANDS), F.col("user_gender")).otherwise(F.lit("other"))
    band = F.coalesce(age_band(F.col("user_age")), F.lit("unknown"))
    return sales.groupBy("dt", gender.alias("gender"), band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("sku_price").cast("decimal(38,2)").alias("value")
    )
