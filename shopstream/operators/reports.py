"""Dashboard reports: headline totals, hourly maps, day-before comparisons.

The inputs are the small per-date and per-hour aggregates of the activity
and revenue reports, so these joins and unions run on a few hundred rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.functions.text import iso_date

MONEY = "decimal(38,2)"

# Headline ids and their dashboard names: active devices, new devices, order value.
HEADLINES = (("dau", "新增日活"), ("new_mid", "新增设备"), ("order_amount", "交易额"))
HOURLY_METRICS = ("dau", "order_amount")


def realtime_totals(dau_total: DataFrame, new_devices: DataFrame, gmv_total: DataFrame, day: str) -> DataFrame:
    """Three rows ``(id, name, value)``: active devices, new devices and order value of ``day``."""
    names = dict(HEADLINES)
    dau = dau_total.select(F.lit("dau").alias("id"), F.col("dau").cast(MONEY).alias("value"))
    new = (
        new_devices.where(F.col("log_date") == F.lit(day))
        .agg(F.sum("new_devices").alias("n"))
        .select(F.lit("new_mid").alias("id"), F.coalesce("n", F.lit(0)).cast(MONEY).alias("value"))
    )
    amount = gmv_total.select(F.lit("order_amount").alias("id"), F.col("gmv").cast(MONEY).alias("value"))
    rows = dau.unionByName(new).unionByName(amount)
    label = F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))])
    return rows.select("id", label[F.col("id")].alias("name"), "value")


def _hour_values(metric: str, dau_hourly: DataFrame, gmv_hourly: DataFrame) -> DataFrame:
    """``(date, hour, value)`` of one hourly metric."""
    if metric == "dau":
        return dau_hourly.select(
            F.col("log_date").alias("date"), F.col("log_hour").alias("hour"), F.col("dau").cast(MONEY).alias("value")
        )
    if metric == "order_amount":
        return gmv_hourly.select(
            F.col("create_date").alias("date"), F.col("create_hour").alias("hour"), F.col("gmv").cast(MONEY).alias("value")
        )
    raise ValueError(f"unknown hourly metric {metric!r}; expected one of {HOURLY_METRICS}")


def hourly_map(metric: str, dau_hourly: DataFrame, gmv_hourly: DataFrame, day: str) -> DataFrame:
    """One row ``(metric, today)``: hour-to-value map of ``day``; hours without data are absent."""
    values = _hour_values(metric, dau_hourly, gmv_hourly).where((F.col("date") == F.lit(day)) & F.col("hour").isNotNull())
    entries = F.sort_array(F.collect_list(F.struct("hour", "value")))
    return values.agg(F.map_from_entries(entries).alias("today")).select(F.lit(metric).alias("metric"), "today")


def hourly_maps(dau_hourly: DataFrame, gmv_hourly: DataFrame, day: str, metrics=HOURLY_METRICS) -> DataFrame:
    out = None
    for m in metrics:
        one = hourly_map(m, dau_hourly, gmv_hourly, day)
        out = one if out is None else out.unionByName(one)
    return out


def hourly_vs_yesterday(
    spark: SparkSession, dau_hourly: DataFrame, gmv_hourly: DataFrame, day: str, metrics=HOURLY_METRICS
) -> DataFrame:
    """48 rows per pair of metrics: every hour of ``day`` and of the day before, gaps as 0."""
    prev = F.date_sub(F.lit(day).cast("date"), 1).cast("string")
    hours = spark.range(24).select(F.lpad(F.col("id").cast("string"), 2, "0").alias("hour"))
    out = None
    for m in metrics:
        v = _hour_values(m, dau_hourly, gmv_hourly)
        both = v.where(F.col("date").isin(F.lit(day), prev)).groupBy("hour").agg(
            F.sum(F.when(F.col("date") == F.lit(day), F.col("value"))).alias("today"),
            F.sum(F.when(F.col("date") == prev, F.col("value"))).alias("yesterday"),
        )
        filled = hours.join(both, "hour", "left").select(
            F.lit(m).alias("metric"),
            "hour",
            F.coalesce("today", F.lit(0)).cast(MONEY).alias("today"),
            F.coalesce("yesterday", F.lit(0)).cast(MONEY).alias("yesterday"),
        )
        out = filled if out is None else out.unionByName(filled)
    return out


def day_over_day(daily: DataFrame) -> DataFrame:
    """Per metric and date with a value: the previous calendar day's value and the change in percent.

    ``daily``: ``metric, dt, value``.  A ``dt`` that is not a ``yyyy-MM-dd`` date has no day before it and
    is none for others.
    """
    by_date = Window.partitionBy("metric", iso_date("dt").isNull()).orderBy("dt")
    follows = F.date_add(F.lag("dt").over(by_date).try_cast("date"), 1).cast("string") == F.col("dt")
    j = daily.where(F.col("value").isNotNull()).withColumn("prev_value", F.when(follows, F.lag("value").over(by_date)))
    pct = F.when(
        F.col("prev_value").isNotNull() & (F.col("prev_value") != 0),
        (F.col("value") - F.col("prev_value")).cast("double") / F.col("prev_value").cast("double") * 100.0,
    )
    return j.select(
        "metric", "dt", F.col("value").cast(MONEY).alias("value"), F.col("prev_value").cast(MONEY).alias("prev_value"),
        pct.alias("pct_change"),
    )
