"""Jobs over the app logs: decoding, quality and daily-active-device reports.

Each job takes ``(spark, base_dir)`` and reads ``log_posts`` from
``base_dir``.  Dates and hours are on the shop clock (UTC+08:00).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.time import local_day_bounds

from shopstream.operators import activity as A
from shopstream.operators import logs as L
from shopstream.sources.tables import LOG_POSTS, read_table

REPORT_DATE = "2026-02-14"


def posts(spark: SparkSession, base_dir: str, day: str | None = None, days_before: int = 0) -> DataFrame:
    """Raw posts; with ``day``, only those that arrived from ``days_before`` days
    before it through the end of it, on the shop clock.

    The date filter is a range on ``recv_ts``, which reaches the Parquet scan.
    """
    df = read_table(spark, base_dir, LOG_POSTS, "post_id", "recv_ts", "body")
    if day is not None:
        start, end = local_day_bounds(day)
        if days_before:
            start = start - F.expr(f"INTERVAL {int(days_before)} DAYS")
        df = df.where((F.col("recv_ts") >= start) & (F.col("recv_ts") < end))
    return df


def launches(
    spark: SparkSession, base_dir: str, distinct_posts: bool = True, day: str | None = None, days_before: int = 0
) -> DataFrame:
    return L.decode_launches(posts(spark, base_dir, day, days_before), distinct_posts).rows


def actions(spark: SparkSession, base_dir: str, distinct_posts: bool = True) -> DataFrame:
    return L.decode_actions(posts(spark, base_dir), distinct_posts).rows


def decode_launches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed launch records, one per post_id."""
    return launches(spark, base_dir)


def decode_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed action records, one per post_id."""
    return actions(spark, base_dir)


def collect_app_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stamped and routed messages of every JSON-object post."""
    return L.collect_posts(posts(spark, base_dir))


def log_post_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily data-quality counts of the raw log stream."""
    return L.post_quality(posts(spark, base_dir))


def quarantined_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts the decoders set aside, per reason (each post once)."""
    return L.quarantine_counts(posts(spark, base_dir))


def dau_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active devices per date and hour of their first launch."""
    return A.dau_hourly(A.first_launch_hours(launches(spark, base_dir, distinct_posts=False)))


def dau_total(spark: SparkSession, base_dir: str, day: str = REPORT_DATE) -> DataFrame:
    """Distinct active devices on the report date."""
    return A.dau_total(launches(spark, base_dir, distinct_posts=False, day=day), day)


def dau_cumulative_hourly(spark: SparkSession, base_dir: str, day: str = REPORT_DATE) -> DataFrame:
    """Running total of active devices through the hours of the report date."""
    lz = launches(spark, base_dir, distinct_posts=False, day=day)
    return A.dau_cumulative_hourly(A.first_launch_hours(lz), day)


def new_devices_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Devices seen for the first time on each date."""
    return A.new_devices_daily(launches(spark, base_dir, distinct_posts=False))


def new_devices_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """New devices per first-seen date and install channel of their first launch."""
    return A.new_devices_by_channel(A.first_launches(launches(spark, base_dir, distinct_posts=False)))


def new_device_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day-1 to day-7 retention by first-seen date."""
    return A.new_device_retention(launches(spark, base_dir, distinct_posts=False))


def dau_by_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active devices by os, channel, version and area of their first launch."""
    return A.dau_by_dimension(A.first_launches(launches(spark, base_dir, distinct_posts=False)))


def device_growth_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """New, retained, returned and lapsed devices per date."""
    return A.device_growth(launches(spark, base_dir, distinct_posts=False))


def dau_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct active devices per date."""
    return A.dau_approx(launches(spark, base_dir, distinct_posts=False))


def device_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity sessions per device split by 30 minutes of silence."""
    return A.device_sessions(L.decode_activity(posts(spark, base_dir), distinct_posts=False))


# DuckDB statement of the launch decoding over the raw ``log_posts`` table;
# the reports below build on it.
LAUNCHES_SQL = """
WITH p AS (
  SELECT post_id, recv_ts, body,
         CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS j
  FROM log_posts
)
SELECT DISTINCT post_id AS seq,
       j->>'mid' AS mid, j->>'uid' AS uid, j->>'appid' AS appid, j->>'area' AS area,
       j->>'os' AS os, j->>'ch' AS ch, j->>'type' AS type, j->>'vs' AS vs,
       epoch_us(recv_ts) // 1000 AS ts
FROM p
WHERE j IS NOT NULL AND json_type(j->'type') = 'VARCHAR' AND j->>'type' = 'startup'
  AND json_type(j->'mid') = 'VARCHAR' AND j->>'mid' <> ''
"""

_CAL = """
launches AS ({launches}),
dated AS (
  SELECT *, strftime(make_timestamp((ts + 28800000) * 1000), '%Y-%m-%d') AS log_date,
            strftime(make_timestamp((ts + 28800000) * 1000), '%H') AS log_hour
  FROM launches
),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, seq) AS rn FROM dated
  ) WHERE rn = 1
)
"""

CALENDAR_SQL = "WITH " + _CAL.format(launches=LAUNCHES_SQL)

# Active devices per date and hour of first launch.
DAU_HOURLY_SQL = CALENDAR_SQL + """
SELECT log_date, log_hour, count(*) AS dau FROM firsts GROUP BY log_date, log_hour
"""

# Distinct devices with a launch on the report date.
DAU_TOTAL_SQL = CALENDAR_SQL + f"""
SELECT '{REPORT_DATE}' AS dt, count(DISTINCT mid) AS dau FROM dated WHERE log_date = '{REPORT_DATE}'
"""

# Running total of first launches through the hours of the report date.
DAU_CUMULATIVE_HOURLY_SQL = CALENDAR_SQL + f"""
, hours AS (SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS log_hour FROM range(24) t(h)),
per AS (SELECT log_hour, count(*) AS n FROM firsts WHERE log_date = '{REPORT_DATE}' GROUP BY log_hour)
SELECT h.log_hour, coalesce(n, 0) AS new_devices,
       sum(coalesce(n, 0)) OVER (ORDER BY h.log_hour) AS cumulative
FROM hours h LEFT JOIN per USING (log_hour)
"""

# Devices counted on the date they were first seen.
NEW_DEVICES_DAILY_SQL = CALENDAR_SQL + """
SELECT first_date AS log_date, count(*) AS new_devices
FROM (SELECT mid, min(log_date) AS first_date FROM dated GROUP BY mid) GROUP BY first_date
"""

# Day-1 to day-7 retention by first-seen date.
NEW_DEVICE_RETENTION_SQL = CALENDAR_SQL + """
, active AS (SELECT DISTINCT mid, log_date FROM dated),
cohorts AS (SELECT mid, min(log_date) AS cohort FROM active GROUP BY mid),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort),
grid AS (SELECT cohort, cohort_size, d AS day_n FROM sizes, range(1, 8) t(d))
SELECT g.cohort, CAST(g.day_n AS INT) AS day_n, g.cohort_size,
       count(a.mid) AS retained, count(a.mid) / g.cohort_size AS rate
FROM grid g
LEFT JOIN cohorts c ON c.cohort = g.cohort
LEFT JOIN active a ON a.mid = c.mid AND CAST(a.log_date AS DATE) = CAST(g.cohort AS DATE) + CAST(g.day_n AS INT)
GROUP BY g.cohort, g.day_n, g.cohort_size
"""

# Active devices by dimension value of their first launch.
DAU_BY_DIMENSION_SQL = CALENDAR_SQL + """
SELECT log_date, dimension, value, count(*) AS devices FROM (
  SELECT log_date, 'os' AS dimension, os AS value FROM firsts
  UNION ALL SELECT log_date, 'ch', ch FROM firsts
  UNION ALL SELECT log_date, 'vs', vs FROM firsts
  UNION ALL SELECT log_date, 'area', area FROM firsts
) GROUP BY ALL
"""


_POSTS_SQL = """
WITH b AS (
  SELECT post_id, body, epoch_us(recv_ts) // 1000 AS ts,
         strftime(make_timestamp(epoch_us(recv_ts) + 28800000000), '%Y-%m-%d') AS log_date,
         CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS j
  FROM log_posts
)
"""

# Activity sessions per device split by 30 minutes of silence.
DEVICE_SESSIONS_SQL = _POSTS_SQL + """
, a AS (
  SELECT DISTINCT post_id AS seq, j->>'mid' AS mid, j->>'uid' AS uid, ts,
         coalesce(json_type(j->'type') = 'VARCHAR' AND j->>'type' = 'startup', false) AS is_launch
  FROM b WHERE j IS NOT NULL AND json_type(j->'mid') = 'VARCHAR' AND j->>'mid' <> ''
),
g AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > 1800000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY mid ORDER BY ts, seq) AS sid
  FROM (SELECT *, lag(ts) OVER (PARTITION BY mid ORDER BY ts, seq) AS prev FROM a)
)
SELECT mid, min(ts) AS session_start, max(ts) AS last_ts, count(*) AS posts,
       count(*) FILTER (WHERE is_launch) AS launches, count(*) FILTER (WHERE NOT is_launch) AS actions,
       count(DISTINCT uid) AS users
FROM g GROUP BY mid, sid
"""

# Daily quality counts of the raw log stream.
LOG_POST_QUALITY_SQL = _POSTS_SQL + """
, r AS (SELECT log_date, count(*) AS rows FROM b GROUP BY log_date),
p AS (SELECT DISTINCT ON (post_id) * FROM b),
f AS (SELECT body, min(post_id) AS first_post FROM p WHERE body IS NOT NULL GROUP BY body)
SELECT p.log_date, r.rows, count(*) AS posts,
       count(*) FILTER (WHERE j IS NULL) AS malformed,
       count(*) FILTER (WHERE j IS NOT NULL AND NOT coalesce(json_type(j->'mid') = 'VARCHAR' AND j->>'mid' <> '', false)) AS no_device,
       count(*) FILTER (WHERE f.first_post < p.post_id) AS resent
FROM p JOIN r USING (log_date) LEFT JOIN f ON f.body = p.body
GROUP BY p.log_date, r.rows
"""

# First launch per device and date with all its fields.
DAU_STREAM_SQL = CALENDAR_SQL + """
SELECT log_date, mid, log_hour, seq, uid, appid, area, os, ch, type, vs, ts FROM firsts
"""

# Posts set aside by the decoders, per reason.
QUARANTINED_POSTS_SQL = _POSTS_SQL + """
SELECT reason, count(*) AS posts FROM (
  SELECT DISTINCT post_id, CASE
    WHEN body IS NULL THEN 'null_body'
    WHEN j IS NULL THEN 'not_object'
    WHEN NOT coalesce(json_type(j->'mid') = 'VARCHAR' AND j->>'mid' <> '', false) THEN 'no_device'
  END AS reason FROM b
) WHERE reason IS NOT NULL GROUP BY reason
"""

# New devices per first-seen date and channel of that day's first launch.
NEW_DEVICES_BY_CHANNEL_SQL = CALENDAR_SQL + """
, fd AS (SELECT mid, min(log_date) AS log_date FROM firsts GROUP BY mid)
SELECT f.log_date, f.ch, count(*) AS new_devices
FROM firsts f JOIN fd ON fd.mid = f.mid AND fd.log_date = f.log_date
GROUP BY f.log_date, f.ch
"""

# The compacted first-launch table: one row per device and date.
DAU_TABLE_COMPACTION_SQL = CALENDAR_SQL + """
SELECT log_date, mid, log_hour, seq, uid, appid, area, os, ch, type, vs, ts FROM firsts
"""

# One date of the first-launch table.
SERVING_DAY_READ_SQL = CALENDAR_SQL + f"""
SELECT log_date, mid, log_hour, seq, uid, appid, area, os, ch, type, vs, ts FROM firsts WHERE log_date = '{REPORT_DATE}'
"""
