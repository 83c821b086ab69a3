"""Coupon-abuse alerts and coupon reports over decoded actions.

The rule: on one device, within a group of actions (a day or an event-time
window), three or more distinct accounts take coupons and no action is an
item click.  Alerts carry the sorted account and item sets and the actions
in time order as evidence.

Groups are checked in two passes.  The first keeps only fixed-size state per
group (the number of distinct coupon accounts and a click flag) in a hash
aggregation that combines map-side;
the second collects evidence only for the groups that alert, reached by an
equi-join on the group key.  Exact copies of a post collapse inside the
sets, so no separate de-duplication shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.time import MS_PER_MINUTE, SHOP_OFFSET_HOURS, floor_div, local_date, sliding_starts, window_start

COUPON = "coupon"
CLICK = "clickItem"
MIN_USERS = 3

WINDOW_MS = 30_000
SLIDE_MS = 2_000
THROTTLE_MS = 60_000


def _is_coupon() -> Column:
    return F.col("evid") == COUPON


def _alerting_keys(grouped_rows: DataFrame, keys: list[str], min_users: int) -> DataFrame:
    """Keys of the alerting groups.

    One hash aggregation with small fixed-size state per group: the count of
    distinct coupon accounts and a click flag.  No sets are built here, so the
    pass stays in generated code however many groups there are.
    """
    stats = grouped_rows.groupBy(*keys).agg(
        F.count_distinct(F.when(_is_coupon(), F.col("uid"))).alias("_users"),
        F.bool_or(F.col("evid").eqNullSafe(CLICK)).alias("_clicked"),
    )
    return stats.where((F.col("_users") >= min_users) & ~F.col("_clicked")).select(*keys)


def _evidence(grouped_rows: DataFrame, alerting: DataFrame, keys: list[str]) -> DataFrame:
    """Sorted coupon accounts and items and the time-ordered actions of the alerting groups."""
    rows = grouped_rows.join(alerting, keys, "left_semi")
    ev = rows.groupBy(*keys).agg(
        F.sort_array(F.collect_set(F.when(_is_coupon(), F.col("uid")))).alias("uids"),
        F.sort_array(F.collect_set(F.when(_is_coupon(), F.col("itemid")))).alias("item_ids"),
        F.collect_set(F.struct("ts", "seq", "evid")).alias("_ev"),
    )
    return ev.select(*keys, "uids", "item_ids", F.transform(F.sort_array("_ev"), lambda x: x["evid"]).alias("events"))


def coupon_abuse(grouped_rows: DataFrame, keys: list[str], min_users: int = MIN_USERS) -> DataFrame:
    """Alerting groups of ``grouped_rows`` by ``keys``: ``uids, item_ids, events``."""
    return _evidence(grouped_rows, _alerting_keys(grouped_rows, keys, min_users), keys)


def coupon_abuse_daily(actions: DataFrame, offset_hours: float = SHOP_OFFSET_HOURS) -> DataFrame:
    """Per device and shop-clock day: alerting groups with ``coupon_users``."""
    dated = actions.withColumn("log_date", local_date("ts", offset_hours))
    out = coupon_abuse(dated, ["mid", "log_date"])
    return out.select(
        "mid", "log_date", "uids", "item_ids", "events", F.size("uids").cast("int").alias("coupon_users")
    )


def near_candidates(actions: DataFrame, size_ms: int = WINDOW_MS, min_users: int = MIN_USERS) -> DataFrame:
    """The actions that can belong to an alerting window of length ``size_ms``.

    A window ``[s, s + size)`` overlaps at most two aligned buckets of length
    ``size``: ``floor(s / size)`` and the next.  Its distinct coupon accounts
    are at most the sum of those two buckets' counts, so only buckets whose
    count plus the next bucket's reaches ``min_users`` can start an alerting
    window.  An action in bucket ``t`` lies only in windows starting in
    buckets ``t - 1`` and ``t``; actions near no candidate are dropped before
    the windows are expanded.  The test is exact: no alerting window loses a
    row.
    """
    bucket = floor_div(F.col("ts"), size_ms)
    coupon = actions.where(_is_coupon() & F.col("uid").isNotNull())
    per = coupon.select("mid", bucket.alias("bucket"), "uid").distinct().groupBy("mid", "bucket").agg(
        F.count(F.lit(1)).alias("n")
    )
    nxt = per.select("mid", (F.col("bucket") - 1).alias("bucket"), F.col("n").alias("n_next"))
    starts = per.join(nxt, ["mid", "bucket"], "full_outer").where(
        F.coalesce("n", F.lit(0)) + F.coalesce("n_next", F.lit(0)) >= min_users
    )
    # Buckets whose actions can fall in a window starting in a candidate bucket.
    covered = starts.select("mid", F.explode(F.array(F.col("bucket"), F.col("bucket") + 1)).alias("bucket")).distinct()
    return actions.withColumn("_bucket", bucket).join(covered.withColumnRenamed("bucket", "_bucket"), ["mid", "_bucket"], "left_semi").drop("_bucket")


def judged_windows(
    actions: DataFrame, size_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS, *extra: Column
) -> DataFrame:
    """Sliding event-time windows ``(mid, window)`` near a possible alert, and whether they are ``alerting``.

    Actions far from any possible alert are dropped first
    (:func:`near_candidates`), so only the remaining ones are copied into
    their ``size / slide`` windows and checked, in one aggregation.  ``extra``
    are more aggregates over the actions of a window.
    """
    rows = near_candidates(actions, size_ms).withColumn("window_start", F.explode(sliding_starts("ts", size_ms, slide_ms)))
    groups = rows.groupBy("mid", "window_start").agg(
        F.sort_array(F.collect_set(F.when(_is_coupon(), F.col("uid")))).alias("uids"),
        F.sort_array(F.collect_set(F.when(_is_coupon(), F.col("itemid")))).alias("item_ids"),
        F.bool_or(F.col("evid").eqNullSafe(CLICK)).alias("_clicked"),
        F.collect_set(F.struct("ts", "seq", "evid")).alias("_ev"),
        *extra,
    )
    return groups.select(
        "*",
        ((F.size("uids") >= MIN_USERS) & ~F.col("_clicked")).alias("alerting"),
        (F.col("window_start") + size_ms).alias("window_end"),
        F.transform(F.sort_array("_ev"), lambda x: x["evid"]).alias("events"),
    ).drop("_clicked", "_ev")


def alert_windows(actions: DataFrame, size_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS) -> DataFrame:
    """Alerting ``(mid, window)`` groups of sliding event-time windows."""
    return judged_windows(actions, size_ms, slide_ms).where("alerting").select(
        "mid", "window_start", "window_end", "uids", "item_ids", "events", F.col("window_end").alias("ts")
    )


def alert_id(mid: Column, window_end: Column, period_ms: int = THROTTLE_MS) -> Column:
    """``<mid>_<window end in whole periods since the epoch>``."""
    minute = ((window_end - F.pmod(window_end, F.lit(period_ms))) / period_ms).cast("bigint")
    return F.concat(mid, F.lit("_"), minute.cast("string"))


def throttle(alerts: DataFrame, period_ms: int = THROTTLE_MS) -> DataFrame:
    """At most one alert per device and period: the alerting window with the latest end."""
    keyed = alerts.withColumn("alert_id", alert_id(F.col("mid"), F.col("window_end"), period_ms))
    latest = keyed.groupBy("alert_id").agg(
        F.max_by(F.struct("mid", "window_end", "uids", "item_ids", "events"), "window_end").alias("_a")
    )
    return latest.select("alert_id", "_a.*")


def top_coupon_items(
    actions: DataFrame, k: int = 10, offset_hours: float = SHOP_OFFSET_HOURS
) -> DataFrame:
    """The ``k`` items with most coupon takes per day, with distinct accounts.

    ``actions`` must hold each post once (takes are counted).
    """
    takes = actions.where(_is_coupon() & F.col("itemid").isNotNull())
    per = takes.groupBy(local_date("ts", offset_hours).alias("log_date"), "itemid").agg(
        F.count(F.lit(1)).alias("takes"), F.count_distinct("uid").alias("accounts")
    )
    w = Window.partitionBy("log_date").orderBy(F.desc("takes"), F.asc("itemid"))
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("log_date", F.col("rank").cast("int").alias("rank"), "itemid", "takes", "accounts")


def action_minute_counts(actions: DataFrame, size_ms: int = MS_PER_MINUTE) -> DataFrame:
    """Actions, distinct devices and distinct accounts per action type and minute.

    ``actions`` must hold each post once.
    """
    per = actions.groupBy("evid", window_start("ts", size_ms).alias("window_start")).agg(
        F.count(F.lit(1)).alias("actions"),
        F.count_distinct("mid").alias("devices"),
        F.count_distinct("uid").alias("users"),
    )
    return per.select(
        "evid", "window_start", (F.col("window_start") + size_ms).alias("window_end"), "actions", "devices", "users"
    )


def coupon_order_conversion(
    actions: DataFrame, orders: DataFrame, offset_hours: float = SHOP_OFFSET_HOURS
) -> DataFrame:
    """Per shop-clock date: accounts that took a coupon, how many of them ordered that date, and the rate.

    ``orders``: ``user_id, create_date``.  Both sides are first reduced to
    distinct ``(date, account)`` pairs, so a heavy buyer or a kiosk account
    adds one row per date, and then matched with a semi-join.
    """
    takers = (
        actions.where(_is_coupon() & F.col("uid").isNotNull())
        .select(local_date("ts", offset_hours).alias("log_date"), "uid")
        .distinct()
    )
    buyers = (
        orders.where(F.col("user_id").isNotNull() & F.col("create_date").isNotNull())
        .select(F.col("create_date").alias("log_date"), F.col("user_id").alias("uid"))
        .distinct()
    )
    converted = takers.join(buyers, ["log_date", "uid"], "left_semi").groupBy("log_date").agg(
        F.count(F.lit(1)).alias("ordered")
    )
    per_day = takers.groupBy("log_date").agg(F.count(F.lit(1)).alias("coupon_accounts"))
    out = per_day.join(converted, "log_date", "left").select(
        "log_date", "coupon_accounts", F.coalesce("ordered", F.lit(0)).cast("bigint").alias("ordered")
    )
    return out.withColumn("rate", F.col("ordered").cast("double") / F.col("coupon_accounts"))


def alert_daily_summary(
    alerts: DataFrame, actions: DataFrame, provinces: DataFrame, offset_hours: float = SHOP_OFFSET_HOURS
) -> DataFrame:
    """Alerts and coupon takes per day and area, and the share of takes on devices with an alert that day.

    An alert belongs to the area of the last action in its window.  ``alerts``
    are throttled alerts; ``actions`` must hold each post once.
    """
    day = local_date("window_end", offset_hours).alias("log_date")
    bucket = floor_div(F.col("ts"), WINDOW_MS)
    start = F.col("window_end") - WINDOW_MS
    # A window touches two buckets of its own length.
    near = alerts.select(
        "alert_id", "mid", "window_end", F.explode(F.array(floor_div(start, WINDOW_MS), floor_div(start, WINDOW_MS) + 1)).alias("bucket")
    )
    inside = near.join(actions.select("mid", "ts", "seq", "area", bucket.alias("bucket")), ["mid", "bucket"]).where(
        (F.col("ts") >= start) & (F.col("ts") < F.col("window_end"))
    )
    placed = inside.groupBy("alert_id", "window_end").agg(F.max_by(F.struct("area"), F.struct("ts", "seq")).alias("last"))
    raised = placed.select(day, "last.area", F.lit("alerts").alias("kind"))
    alerting = alerts.select("mid", day, F.lit(True).alias("alerting")).distinct()
    takes = actions.where(_is_coupon()).select("mid", local_date("ts", offset_hours).alias("log_date"), "area")
    taken = takes.join(alerting, ["mid", "log_date"], "left").select(
        "log_date", "area", F.when(F.col("alerting"), "alerting_takes").otherwise("takes").alias("kind")
    )
    counts = raised.unionByName(taken).groupBy("log_date", "area").agg(
        F.count_if(F.col("kind") == "alerts").alias("alerts"),
        F.count_if(F.col("kind") != "alerts").alias("takes"),
        F.count_if(F.col("kind") == "alerting_takes").alias("alerting_takes"),
    )
    names = provinces.groupBy(F.col("area_code").alias("area")).agg(F.min_by("name", "province_id").alias("province_name"))
    return counts.join(names, "area", "left").select(
        "log_date", "area", "province_name", "alerts", "takes", "alerting_takes",
        F.try_divide("alerting_takes", "takes").alias("share"),
    )


def sku_funnel(actions: DataFrame, sold: DataFrame, offset_hours: float = SHOP_OFFSET_HOURS) -> DataFrame:
    """Clicks, cart adds and coupon takes per item and day next to the units sold.

    ``actions`` must hold each post once; ``sold``: ``create_date, sku_id, units``.
    """
    steps = {CLICK: "clicks", "addCart": "cart_adds", COUPON: "coupon_takes"}
    done = actions.where(F.col("evid").isin(*steps) & F.col("itemid").isNotNull()).groupBy(
        local_date("ts", offset_hours).alias("dt"), F.col("itemid").alias("sku_id")
    ).agg(*[F.count_if(F.col("evid") == k).alias(v) for k, v in steps.items()])
    units = sold.where(F.col("sku_id").isNotNull()).groupBy(F.col("create_date").alias("dt"), "sku_id").agg(F.sum("units").alias("units"))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in (*steps.values(), "units")]
    return done.join(units, ["dt", "sku_id"], "full").select("dt", "sku_id", *counts)
