"""Dashboard jobs combining app-log activity with order revenue.

Each job takes ``(spark, base_dir)`` and reads ``log_posts`` and
``change_log`` from ``base_dir``.  The report date defaults to 2026-02-14.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.time import local_date
from shopstream.operators import activity as A
from shopstream.operators import orders as O
from shopstream.operators import reports as RP
from shopstream.plans import activity as AC
from shopstream.plans import changes as CH
from shopstream.plans.activity import launches
from shopstream.plans.changes import orders

REPORT_DATE = "2026-02-14"


def realtime_totals(spark: SparkSession, base_dir: str, day: str = REPORT_DATE) -> DataFrame:
    """Active devices, new devices and order value of the report date."""
    lz = launches(spark, base_dir, distinct_posts=False)
    on_day = launches(spark, base_dir, distinct_posts=False, day=day)
    return RP.realtime_totals(
        A.dau_total(on_day, day), A.new_devices_daily(lz), O.gmv_total(orders(spark, base_dir), day), day
    )


def _hourlies(spark: SparkSession, base_dir: str, day: str, days_before: int = 0):
    """Hourly active devices and GMV; launches are read only for the dates needed."""
    lz = launches(spark, base_dir, distinct_posts=False, day=day, days_before=days_before)
    return A.dau_hourly(A.first_launch_hours(lz)), O.gmv_hourly(orders(spark, base_dir))


def realtime_hourly_map(spark: SparkSession, base_dir: str, day: str = REPORT_DATE) -> DataFrame:
    """Hour-to-value maps of active devices and order value for the report date."""
    dau_h, gmv_h = _hourlies(spark, base_dir, day)
    return RP.hourly_maps(dau_h, gmv_h, day)


def hourly_vs_yesterday(spark: SparkSession, base_dir: str, day: str = REPORT_DATE) -> DataFrame:
    """Every hour of the report date next to the same hour the day before."""
    dau_h, gmv_h = _hourlies(spark, base_dir, day, days_before=1)
    return RP.hourly_vs_yesterday(spark, dau_h, gmv_h, day)


def day_over_day_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change of each headline metric against the previous calendar day, for every date."""
    lz = launches(spark, base_dir, distinct_posts=False)
    dau = lz.groupBy(local_date("ts").alias("dt")).agg(F.count_distinct("mid").alias("value"))
    new = A.new_devices_daily(lz).select(F.col("log_date").alias("dt"), F.col("new_devices").alias("value"))
    gmv = (
        orders(spark, base_dir)
        .where(F.col("create_date").isNotNull())
        .groupBy(F.col("create_date").alias("dt"))
        .agg(F.sum("amount").alias("value"))
    )
    daily = (
        dau.select(F.lit("dau").alias("metric"), "dt", F.col("value").cast(RP.MONEY).alias("value"))
        .unionByName(new.select(F.lit("new_mid").alias("metric"), "dt", F.col("value").cast(RP.MONEY).alias("value")))
        .unionByName(gmv.select(F.lit("order_amount").alias("metric"), "dt", F.col("value").cast(RP.MONEY).alias("value")))
    )
    return RP.day_over_day(daily)


_BOTH = CH.ORDERS_SQL + ", " + AC.CALENDAR_SQL.strip()[len("WITH"):]

# Headline figures of the report date.
REALTIME_TOTALS_SQL = _BOTH + f"""
SELECT 'dau' AS id, '新增日活' AS name, CAST(count(DISTINCT mid) AS DECIMAL(38,2)) AS value
FROM dated WHERE log_date = '{REPORT_DATE}'
UNION ALL
SELECT 'new_mid', '新增设备', CAST(count(*) AS DECIMAL(38,2))
FROM (SELECT mid, min(log_date) AS fd FROM dated GROUP BY mid) WHERE fd = '{REPORT_DATE}'
UNION ALL
SELECT 'order_amount', '交易额', CAST(sum(amount) AS DECIMAL(38,2)) FROM orders WHERE create_date = '{REPORT_DATE}'
"""

# Hour-to-value maps of the report date.
REALTIME_HOURLY_MAP_SQL = _BOTH + f"""
SELECT 'dau' AS metric, map_from_entries(list({{'k': log_hour, 'v': v}})) AS today FROM (
  SELECT log_hour, CAST(count(*) AS DECIMAL(38,2)) AS v FROM firsts WHERE log_date = '{REPORT_DATE}' GROUP BY log_hour
)
UNION ALL
SELECT 'order_amount', map_from_entries(list({{'k': create_hour, 'v': v}})) FROM (
  SELECT create_hour, CAST(sum(amount) AS DECIMAL(38,2)) AS v FROM orders WHERE create_date = '{REPORT_DATE}' GROUP BY create_hour
)
"""

_HOURLY = _BOTH + """
, hours AS (SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS hour FROM range(24) t(h)),
vals AS (
  SELECT 'dau' AS metric, log_date AS d, log_hour AS hour, CAST(count(*) AS DECIMAL(38,2)) AS v FROM firsts GROUP BY ALL
  UNION ALL
  SELECT 'order_amount', create_date, create_hour, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2))
  FROM orders WHERE create_date IS NOT NULL GROUP BY ALL
),
metrics AS (SELECT * FROM (VALUES ('dau'), ('order_amount')) t(metric))
"""

# Every hour of the report date next to the day before, gaps as 0.
HOURLY_VS_YESTERDAY_SQL = _HOURLY + f"""
SELECT m.metric, h.hour,
       CAST(coalesce(t.v, 0) AS DECIMAL(38,2)) AS today, CAST(coalesce(y.v, 0) AS DECIMAL(38,2)) AS yesterday
FROM metrics m CROSS JOIN hours h
LEFT JOIN vals t ON t.metric = m.metric AND t.hour = h.hour AND t.d = '{REPORT_DATE}'
LEFT JOIN vals y ON y.metric = m.metric AND y.hour = h.hour AND y.d = CAST(DATE '{REPORT_DATE}' - 1 AS VARCHAR)
"""

# Day-over-day change of each headline metric.
DAY_OVER_DAY_CHANGE_SQL = _BOTH + """
, daily AS (
  SELECT 'dau' AS metric, log_date AS dt, CAST(count(DISTINCT mid) AS DECIMAL(38,2)) AS value FROM dated GROUP BY log_date
  UNION ALL
  SELECT 'new_mid', fd, CAST(count(*) AS DECIMAL(38,2)) FROM (SELECT mid, min(log_date) AS fd FROM dated GROUP BY mid) GROUP BY fd
  UNION ALL
  SELECT 'order_amount', create_date, CAST(sum(amount) AS DECIMAL(38,2)) FROM orders WHERE create_date IS NOT NULL GROUP BY create_date
),
cur AS (SELECT * FROM daily WHERE value IS NOT NULL)
SELECT c.metric, c.dt, c.value, p.value AS prev_value,
       CASE WHEN p.value IS NOT NULL AND p.value <> 0
            THEN CAST(c.value - p.value AS DOUBLE) / CAST(p.value AS DOUBLE) * 100 END AS pct_change
FROM cur c LEFT JOIN cur p ON p.metric = c.metric AND TRY_CAST(p.dt AS DATE) + 1 = TRY_CAST(c.dt AS DATE)
"""
