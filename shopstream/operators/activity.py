"""Daily active devices (DAU): first launches, totals, hours, new devices, retention.

A device is active on a date when it has a launch whose arrival time falls
on that date on the shop clock.  Its first launch of the date is the launch
with the smallest ``(ts, seq)``; it decides the hour and the dimensions the
device is counted under.

First launches are found with grouped aggregates (``min`` of the time where
only the hour matters, ``min_by`` where the whole first row is needed),
which combine map-side before the shuffle, instead of ranking rows per
device in a window: a kiosk device with a large share of all launches then
costs one partial row per task, not one giant sorted partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.time import SHOP_OFFSET_HOURS, local_date, local_hour
from shopstream.operators.sessions import gap_sessions

LAUNCH_FIELDS = ("seq", "uid", "appid", "area", "os", "ch", "type", "vs", "ts")
DIMENSIONS = ("os", "ch", "vs", "area")


def with_calendar(launches: DataFrame, offset_hours: float = SHOP_OFFSET_HOURS) -> DataFrame:
    """Add ``log_date`` and ``log_hour`` of ``ts`` on the shop clock."""
    return launches.withColumn("log_date", local_date("ts", offset_hours)).withColumn(
        "log_hour", local_hour("ts", offset_hours)
    )


def first_launches(launches: DataFrame, offset_hours: float = SHOP_OFFSET_HOURS) -> DataFrame:
    """One row per ``(log_date, mid)``: all fields of the device's first launch that date."""
    dated = launches.withColumn("log_date", local_date("ts", offset_hours))
    fields = [c for c in LAUNCH_FIELDS if c in dated.columns]
    first = dated.groupBy("log_date", "mid").agg(
        F.min_by(F.struct(*fields), F.struct("ts", "seq")).alias("_f")
    )
    out = first.select("log_date", "mid", "_f.*")
    return out.withColumn("log_hour", local_hour("ts", offset_hours)).select(
        "log_date", "mid", "log_hour", *fields
    )


def first_launch_hours(launches: DataFrame, offset_hours: float = SHOP_OFFSET_HOURS) -> DataFrame:
    """``(log_date, mid, log_hour)`` of each device's first launch per date.

    Only the time of the first launch decides its hour, so the earliest ``ts``
    is enough: a fixed-width ``min`` runs as a hash aggregation, where the
    full first row (``min_by`` of a struct) needs a sort-based one.
    """
    dated = launches.select("mid", "ts", local_date("ts", offset_hours).alias("log_date"))
    first = dated.groupBy("log_date", "mid").agg(F.min("ts").alias("ts"))
    return first.select("log_date", "mid", local_hour("ts", offset_hours).alias("log_hour"))


def dau_hourly(first: DataFrame) -> DataFrame:
    """Devices per ``(log_date, log_hour)`` of their first launch that date."""
    return first.groupBy("log_date", "log_hour").agg(F.count(F.lit(1)).alias("dau"))


def dau_total(launches: DataFrame, day: str, offset_hours: float = SHOP_OFFSET_HOURS) -> DataFrame:
    """One row ``(dt, dau)``: distinct devices with a launch on ``day`` (0 if none)."""
    on_day = launches.where(local_date("ts", offset_hours) == F.lit(day))
    return on_day.agg(F.count_distinct("mid").alias("dau")).select(
        F.lit(day).alias("dt"), F.col("dau")
    )


def dau_cumulative_hourly(first: DataFrame, day: str) -> DataFrame:
    """24 rows for ``day``: new first launches per hour and their running total."""
    per_hour = (
        first.where(F.col("log_date") == F.lit(day))
        .groupBy("log_hour")
        .agg(F.count(F.lit(1)).alias("new_devices"))
    )
    hours = first.sparkSession.range(24).select(
        F.lpad(F.col("id").cast("string"), 2, "0").alias("log_hour")
    )
    filled = hours.join(F.broadcast(per_hour), "log_hour", "left").select(
        "log_hour", F.coalesce("new_devices", F.lit(0)).cast("bigint").alias("new_devices")
    )
    # 24 rows: a single ordered window is the simple, exact running sum here.
    from pyspark.sql import Window

    w = Window.orderBy("log_hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.select("log_hour", "new_devices", F.sum("new_devices").over(w).alias("cumulative"))


def device_first_dates(launches: DataFrame, offset_hours: float = SHOP_OFFSET_HOURS) -> DataFrame:
    """``(mid, first_date)``: the first date each device was seen."""
    return launches.groupBy("mid").agg(F.min(local_date("ts", offset_hours)).alias("first_date"))


def new_devices_daily(launches: DataFrame, offset_hours: float = SHOP_OFFSET_HOURS) -> DataFrame:
    """Devices seen for the first time, per date."""
    firsts = device_first_dates(launches, offset_hours)
    return firsts.groupBy(F.col("first_date").alias("log_date")).agg(
        F.count(F.lit(1)).alias("new_devices")
    )


def new_devices_by_channel(first: DataFrame) -> DataFrame:
    """New devices per first-seen date and the install channel of their first launch that date.

    ``first``: first launches per ``(log_date, mid)``.  A device is counted on
    its earliest date only; a null channel is a group of its own.
    """
    first_dates = first.groupBy("mid").agg(F.min("log_date").alias("log_date"))
    on_first = first.join(first_dates, ["mid", "log_date"], "left_semi")
    return on_first.groupBy("log_date", "ch").agg(F.count(F.lit(1)).alias("new_devices"))


def new_device_retention(
    launches: DataFrame, days: int = 7, offset_hours: float = SHOP_OFFSET_HOURS
) -> DataFrame:
    """Day-1 to day-``days`` retention of devices by the date they were first seen."""
    active = launches.select("mid", local_date("ts", offset_hours).alias("log_date")).distinct()
    cohorts = active.groupBy("mid").agg(F.min("log_date").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    returns = (
        active.join(cohorts, "mid")
        .select("cohort", F.date_diff(F.to_date("log_date"), F.to_date("cohort")).alias("day_n"))
        .where(F.col("day_n").between(1, days))
        .groupBy("cohort", "day_n")
        .agg(F.count(F.lit(1)).alias("retained"))
    )
    grid = sizes.select("cohort", "cohort_size", F.explode(F.sequence(F.lit(1), F.lit(days))).alias("day_n"))
    out = grid.join(returns, ["cohort", "day_n"], "left").select(
        "cohort",
        F.col("day_n").cast("int").alias("day_n"),
        "cohort_size",
        F.coalesce("retained", F.lit(0)).cast("bigint").alias("retained"),
    )
    return out.withColumn("rate", F.col("retained").cast("double") / F.col("cohort_size"))


def dau_by_dimension(first: DataFrame) -> DataFrame:
    """Active devices per date and value of os, ch, vs and area of their first launch."""
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in DIMENSIONS])
    exploded = first.select("log_date", F.inline(pairs))
    return exploded.groupBy("log_date", "dimension", "value").agg(F.count(F.lit(1)).alias("devices"))


def dau_approx(
    launches: DataFrame, rsd: float = 0.01, offset_hours: float = SHOP_OFFSET_HOURS
) -> DataFrame:
    """HyperLogLog++ estimate of distinct devices per date (relative std. error ``rsd``)."""
    return launches.groupBy(local_date("ts", offset_hours).alias("log_date")).agg(
        F.approx_count_distinct("mid", rsd).cast("double").alias("devices_est")
    )


def device_sessions(activity: DataFrame, gap_ms: int = 1_800_000) -> DataFrame:
    """Activity sessions per device, split by more than ``gap_ms`` of silence.

    Input: ``seq, kind, mid, uid, ts`` of launches and actions; redelivered
    copies of a post may be present.  Copies share device and time, so they
    fall into the same partial session, where posts are counted by distinct
    post id; no separate de-duplication shuffle is needed.  Output per
    session: first and last ts, posts, launches, actions and distinct
    non-null accounts.
    """
    partial = {
        "_posts": F.count_distinct("seq"),
        "_launches": F.count_distinct(F.when(F.col("kind") == "startup", F.col("seq"))),
        "_users": F.collect_set("uid"),
    }
    merge = {
        "posts": F.sum("_posts"),
        "launches": F.sum("_launches"),
        "users": F.size(F.array_distinct(F.flatten(F.collect_list("_users")))).cast("bigint"),
    }
    sessions = gap_sessions(activity, ["mid"], "ts", gap_ms, partial, merge, tie=["seq"])
    return sessions.select(
        "mid",
        "session_start",
        "last_ts",
        F.col("posts").cast("bigint").alias("posts"),
        F.col("launches").cast("bigint").alias("launches"),
        (F.col("posts") - F.col("launches")).cast("bigint").alias("actions"),
        "users",
    )


def device_growth(launches: DataFrame, offset_hours: float = SHOP_OFFSET_HOURS) -> DataFrame:
    """New, retained, returned and lapsed devices per date.

    A device lapses on the day after an active date if it is not active then,
    so the day after the last launches has a row too.
    """
    days = launches.select("mid", local_date("ts", offset_hours).cast("date").alias("day")).distinct()
    by_day = Window.partitionBy("mid").orderBy("day")
    near = days.select("day", F.lag("day").over(by_day).alias("before"), F.lead("day").over(by_day).alias("after"))
    next_day = F.date_add("day", 1)
    kind = F.when(F.col("before").isNull(), "new").when(F.date_add("before", 1) == F.col("day"), "retained")
    active = near.select("day", kind.otherwise("returned").alias("kind"))
    lapsed = near.where(~F.col("after").eqNullSafe(next_day)).select(next_day.alias("day"), F.lit("lapsed").alias("kind"))
    counts = active.unionByName(lapsed).groupBy(F.col("day").cast("string").alias("log_date"))
    return counts.agg(
        F.count_if(F.col("kind") != "lapsed").alias("active"),
        *[F.count_if(F.col("kind") == k).alias(k) for k in ("new", "retained", "returned", "lapsed")],
    )
