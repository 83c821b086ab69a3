"""Jobs over decoded actions and launches: coupon alerts, rings and window counts.

Each job takes ``(spark, base_dir)`` and reads ``log_posts`` from ``base_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.time import MS_PER_MINUTE
from shopstream.operators import alerts as AL
from shopstream.operators import channels as CH
from shopstream.operators import late as LT
from shopstream.operators import logs as L
from shopstream.operators import rings as R
from shopstream.plans.activity import LAUNCHES_SQL, actions, launches, posts
from shopstream.sources.tables import PROVINCES, read_table


def coupon_abuse_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per device and day: coupon harvesting by three or more accounts without clicks."""
    return AL.coupon_abuse_daily(actions(spark, base_dir, distinct_posts=False))


def coupon_alert_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The coupon rule on 30-second windows sliding by 2 seconds."""
    return AL.alert_windows(actions(spark, base_dir, distinct_posts=False))


def coupon_alerts_throttled(spark: SparkSession, base_dir: str) -> DataFrame:
    """At most one alert per device and minute, the latest window winning."""
    return AL.throttle(AL.alert_windows(actions(spark, base_dir, distinct_posts=False)))


def device_user_rings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Devices grouped into rings linked by accounts that took coupons on several devices."""
    return R.device_rings(actions(spark, base_dir, distinct_posts=False))


def top_coupon_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten items with most coupon takes per day."""
    return AL.top_coupon_items(actions(spark, base_dir))


def action_minute_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actions, devices and accounts per action type and minute."""
    return AL.action_minute_counts(actions(spark, base_dir))


def late_action_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actions that arrived after the watermark passed their one-minute window."""
    return LT.late_per_window(actions(spark, base_dir), "seq", "ts", MS_PER_MINUTE)


def late_launch_drops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Launches that came after their 10-second channel window had closed."""
    return LT.late_per_channel(launches(spark, base_dir), 10_000)


def coupon_alert_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coupon alerts and takes per day and province."""
    provinces = read_table(spark, base_dir, PROVINCES)
    return AL.alert_daily_summary(coupon_alerts_throttled(spark, base_dir), actions(spark, base_dir), provinces)


def sku_sales_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks, cart adds, coupon takes and units sold per item and day."""
    from shopstream.plans.changes import sold_lines

    return AL.sku_funnel(actions(spark, base_dir), sold_lines(spark, base_dir))


def channel_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Launches per channel and 10-second window."""
    return CH.channel_window_counts(launches(spark, base_dir))


def channel_window_counts_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """The channel window count as one SQL statement over the launch table."""
    return CH.channel_window_counts_sql(spark, launches(spark, base_dir))


def running_channel_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Launch count per channel over all launches."""
    return CH.running_channel_counts(launches(spark, base_dir))


def active_accounts_sliding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct accounts and devices per one-hour window sliding by five minutes."""
    return CH.active_accounts_sliding(L.decode_activity(posts(spark, base_dir), distinct_posts=False))


def coupon_order_conversion_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of coupon-taking accounts that placed an order the same day."""
    from shopstream.plans.changes import orders

    return AL.coupon_order_conversion(actions(spark, base_dir, distinct_posts=False), orders(spark, base_dir))


def launch_jdbc_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows the relational export holds: account, device and app id per launch."""
    return launches(spark, base_dir).select("seq", "uid", "mid", "appid")


def launch_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every launch as a JSON document."""
    return launches(spark, base_dir).select(
        "seq", F.to_json(F.struct("mid", "uid", "appid", "area", "os", "ch", "type", "vs", "ts")).alias("doc")
    )


ACTIONS_SQL = """
WITH p AS (
  SELECT post_id, recv_ts, CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS j
  FROM log_posts
)
SELECT DISTINCT post_id AS seq, j->>'mid' AS mid, j->>'uid' AS uid, j->>'appid' AS appid, j->>'area' AS area,
       j->>'os' AS os, j->>'type' AS type, j->>'evid' AS evid, j->>'pgid' AS pgid, j->>'npgid' AS npgid,
       j->>'itemid' AS itemid, epoch_us(recv_ts) // 1000 AS ts
FROM p
WHERE j IS NOT NULL AND NOT coalesce(json_type(j->'type') = 'VARCHAR' AND j->>'type' = 'startup', false)
  AND json_type(j->'mid') = 'VARCHAR' AND j->>'mid' <> ''
"""

_ACT = "WITH actions AS (" + ACTIONS_SQL + ")"

# Per device and day alerts.
COUPON_ABUSE_DAILY_SQL = _ACT + """
, g AS (
  SELECT mid, strftime(make_timestamp((ts + 28800000) * 1000), '%Y-%m-%d') AS log_date,
         list_sort(list_distinct(list(uid) FILTER (WHERE evid = 'coupon' AND uid IS NOT NULL))) AS uids,
         list_sort(list_distinct(list(itemid) FILTER (WHERE evid = 'coupon' AND itemid IS NOT NULL))) AS item_ids,
         list(evid ORDER BY ts, seq) AS events,
         bool_or(coalesce(evid = 'clickItem', false)) AS clicked
  FROM actions GROUP BY ALL
)
SELECT mid, log_date, coalesce(uids, []) AS uids, coalesce(item_ids, []) AS item_ids, events,
       CAST(len(uids) AS INT) AS coupon_users
FROM g WHERE len(uids) >= 3 AND NOT clicked
"""

_WINDOWS = _ACT + """
, w AS (SELECT *, unnest(generate_series((ts // 2000) * 2000 - 28000, (ts // 2000) * 2000, 2000)) AS window_start FROM actions),
g AS (
  SELECT mid, window_start,
         list_sort(list_distinct(list(uid) FILTER (WHERE evid = 'coupon' AND uid IS NOT NULL))) AS uids,
         list_sort(list_distinct(list(itemid) FILTER (WHERE evid = 'coupon' AND itemid IS NOT NULL))) AS item_ids,
         list(evid ORDER BY ts, seq) AS events,
         bool_or(coalesce(evid = 'clickItem', false)) AS clicked
  FROM w GROUP BY ALL
),
alerts AS (
  SELECT mid, window_start, window_start + 30000 AS window_end, uids, coalesce(item_ids, []) AS item_ids, events,
         window_start + 30000 AS ts
  FROM g WHERE len(uids) >= 3 AND NOT clicked
)
"""

# Alerting 30-second windows sliding by 2 seconds.
COUPON_ALERT_WINDOWS_SQL = _WINDOWS + "SELECT * FROM alerts"

# The latest alerting window per device and minute.
COUPON_ALERTS_THROTTLED_SQL = _WINDOWS + """
SELECT alert_id, mid, window_end, uids, item_ids, events FROM (
  SELECT mid || '_' || CAST(window_end // 60000 AS VARCHAR) AS alert_id, *,
         row_number() OVER (PARTITION BY mid || '_' || CAST(window_end // 60000 AS VARCHAR) ORDER BY window_end DESC) AS rn
  FROM alerts
) WHERE rn = 1
"""

# Ten most-taken coupon items per day.
TOP_COUPON_ITEMS_SQL = _ACT + """
, per AS (
  SELECT strftime(make_timestamp((ts + 28800000) * 1000), '%Y-%m-%d') AS log_date, itemid,
         count(*) AS takes, count(DISTINCT uid) AS accounts
  FROM actions WHERE evid = 'coupon' AND itemid IS NOT NULL GROUP BY ALL
)
SELECT log_date, CAST(rank AS INT) AS rank, itemid, takes, accounts FROM (
  SELECT *, row_number() OVER (PARTITION BY log_date ORDER BY takes DESC, itemid) AS rank FROM per
) WHERE rank <= 10
"""

# Actions per type and minute.
ACTION_MINUTE_COUNTS_SQL = _ACT + """
SELECT evid, (ts // 60000) * 60000 AS window_start, (ts // 60000) * 60000 + 60000 AS window_end,
       count(*) AS actions, count(DISTINCT mid) AS devices, count(DISTINCT uid) AS users
FROM actions GROUP BY evid, ts // 60000
"""

# Late actions per one-minute window.
LATE_ACTION_ROWS_SQL = _ACT + """
SELECT (ts // 60000) * 60000 AS window_start, count(*) AS late, max(watermark - ts) AS max_delay_ms FROM (
  SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark FROM actions
) WHERE (ts // 60000) * 60000 + 60000 <= watermark GROUP BY 1
"""

# Launches per channel and 10-second window.
CHANNEL_WINDOW_COUNTS_SQL = "WITH launches AS (" + LAUNCHES_SQL + ")" + """
SELECT ch, (ts // 10000) * 10000 AS window_start, (ts // 10000) * 10000 + 10000 AS window_end, count(ch) AS cnt
FROM launches GROUP BY ch, ts // 10000
"""

# Launch count per channel.
RUNNING_CHANNEL_COUNTS_SQL = "WITH launches AS (" + LAUNCHES_SQL + ")" + """
SELECT ch, count(*) AS cnt, CAST(count(*) AS VARCHAR) AS cnt_text FROM launches WHERE ch IS NOT NULL GROUP BY ch
"""

# Account, device and app id per launch.
LAUNCH_JDBC_ROWS_SQL = "WITH launches AS (" + LAUNCHES_SQL + ") SELECT seq, uid, mid, appid FROM launches"

_ACTIVITY = """
WITH p AS (
  SELECT post_id, recv_ts, CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS j
  FROM log_posts
),
a AS (
  SELECT DISTINCT post_id, j->>'mid' AS mid, j->>'uid' AS uid, epoch_us(recv_ts) // 1000 AS ts FROM p
  WHERE j IS NOT NULL AND json_type(j->'mid') = 'VARCHAR' AND j->>'mid' <> ''
)
"""

# Distinct accounts and devices per hour window sliding by five minutes.
ACTIVE_ACCOUNTS_SLIDING_SQL = _ACTIVITY + """
, w AS (SELECT *, unnest(generate_series((ts // 300000) * 300000 - 3300000, (ts // 300000) * 300000, 300000)) AS window_start FROM a)
SELECT window_start, window_start + 3600000 AS window_end, count(DISTINCT uid) AS accounts, count(DISTINCT mid) AS devices
FROM w GROUP BY window_start HAVING count(uid) > 0
"""

def _conversion_sql() -> str:
    from shopstream.plans.changes import ORDERS_SQL

    return ORDERS_SQL + ", actions AS (" + ACTIONS_SQL + ")" + """
, takers AS (
  SELECT DISTINCT strftime(make_timestamp((ts + 28800000) * 1000), '%Y-%m-%d') AS log_date, uid
  FROM actions WHERE evid = 'coupon' AND uid IS NOT NULL
),
buyers AS (SELECT DISTINCT create_date AS log_date, user_id AS uid FROM orders WHERE user_id IS NOT NULL)
SELECT t.log_date, count(*) AS coupon_accounts, count(b.uid) AS ordered, count(b.uid) / count(*) AS rate
FROM takers t LEFT JOIN buyers b ON b.log_date = t.log_date AND b.uid = t.uid
GROUP BY t.log_date
"""


# Coupon-taking accounts per day and how many ordered the same day.
COUPON_ORDER_CONVERSION_DAILY_SQL = _conversion_sql()
