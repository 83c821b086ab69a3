"""Jobs over the captured database changes: routing, current state and revenue.

Each job takes ``(spark, base_dir)`` and reads ``change_log`` (and
``provinces`` for the map view) from ``base_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators import changes as C
from shopstream.operators import orders as O
from shopstream.functions.text import create_date
from shopstream.operators import sales as S
from shopstream.sources.tables import CHANGE_LOG, PROVINCES, read_table

REPORT_DATE = "2026-02-14"


def changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, CHANGE_LOG)


def flat(spark: SparkSession, base_dir: str, distinct_entries: bool = False) -> DataFrame:
    return C.flatten_changes(changes(spark, base_dir), distinct_entries)


def orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The loaded orders: latest inserted image per id, masked, with date and hour."""
    return C.captured_orders(flat(spark, base_dir))


def route_db_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept change entries with their topic and row count."""
    return C.route_changes(changes(spark, base_dir))


def dropped_change_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change entries sent nowhere, per table and event type."""
    return C.dropped_counts(changes(spark, base_dir))


def flatten_db_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """One message per changed row of a kept entry, its after-image as a map."""
    return C.as_messages(flat(spark, base_dir, distinct_entries=True))


def current_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current version of every user."""
    return C.current_users(flat(spark, base_dir))


def user_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """User versions with validity intervals."""
    return C.user_versions(changes(spark, base_dir))


def current_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current state of every order after inserts, updates and deletes."""
    return C.current_orders(changes(spark, base_dir))


def order_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows the order stream load stores, computed in batch."""
    return orders(spark, base_dir)


def gmv_total(spark: SparkSession, base_dir: str, day: str = REPORT_DATE) -> DataFrame:
    """Orders and GMV created on the report date."""
    return O.gmv_total(orders(spark, base_dir), day)


def gmv_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and GMV per creation date and hour."""
    return O.gmv_hourly(orders(spark, base_dir))


def province_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and GMV per creation date and province, with names."""
    return O.province_sales(orders(spark, base_dir), read_table(spark, base_dir, PROVINCES))


def order_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order amounts per date."""
    return O.amount_quantiles(orders(spark, base_dir))


def payment_conversion_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of orders created each day that were later paid."""
    return C.payment_conversion(changes(spark, base_dir))


def sold_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counted order lines with the creation date of their order."""
    f = flat(spark, base_dir)
    o = S.latest_orders(f).select("id", create_date("create_time").alias("create_date"))
    return O.sold_lines(o, S.latest_lines(f))


def top_selling_skus(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten items with most revenue per order creation date."""
    f = flat(spark, base_dir)
    o = S.latest_orders(f).select("id", create_date("create_time").alias("create_date"))
    return O.top_selling_skus(o, S.latest_lines(f))


def _img(field: str, image: str = "r.after") -> str:
    """DuckDB expression: the last value of ``field`` in a row image."""
    return f"list_filter({image}, lambda x: x.name = '{field}')[-1].value"


# Change entries once per seq, with their topic (null when sent nowhere).
ROUTED_SQL = """
WITH e AS (SELECT DISTINCT ON (seq) * FROM change_log),
routed AS (
  SELECT *, CASE
    WHEN entry_type = 'ROWDATA' AND db = 'shop' AND table_name = 'order_info' AND event_type = 'INSERT' THEN 'order'
    WHEN entry_type = 'ROWDATA' AND db = 'shop' AND table_name = 'order_detail' AND event_type = 'INSERT' THEN 'order_detail'
    WHEN entry_type = 'ROWDATA' AND db = 'shop' AND table_name = 'user_info' AND event_type IN ('INSERT', 'UPDATE') THEN 'user'
  END AS topic FROM e
)
"""

# Kept entries with topic and row count.
ROUTE_DB_CHANGES_SQL = ROUTED_SQL + """
SELECT seq, change_ts, topic, CAST(len(rows) AS INT) AS n_rows FROM routed WHERE topic IS NOT NULL
"""

# Entries sent nowhere, per table and event type.
DROPPED_CHANGE_COUNTS_SQL = ROUTED_SQL + """
SELECT table_name, event_type, count(*) AS entries FROM routed WHERE topic IS NULL GROUP BY ALL
"""

_FLAT_CTE = ROUTED_SQL + """
, flat AS (
  SELECT seq, topic, change_ts, CAST(generate_subscripts(rows, 1) - 1 AS INT) AS row_pos, unnest(rows) AS r
  FROM routed WHERE topic IS NOT NULL
)
"""

# Latest user image per id.
CURRENT_USERS_SQL = _FLAT_CTE + f"""
, u AS (
  SELECT {_img('id')} AS id, {_img('login_name')} AS login_name, {_img('user_level')} AS user_level,
         {_img('birthday')} AS birthday, {_img('gender')} AS gender, seq, row_pos
  FROM flat WHERE topic = 'user'
)
SELECT id, login_name, user_level, birthday, gender, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC, row_pos DESC) AS rn FROM u WHERE id IS NOT NULL
) WHERE rn = 1
"""


def _money(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '-?[0-9]+(\\.[0-9]+)?') "
        f"THEN CAST(round(CAST({expr} AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END"
    )


# Loaded orders: latest inserted image per id, phone masked, date and hour split.
ORDERS_SQL = _FLAT_CTE + f"""
, o AS (
  SELECT {_img('id')} AS id, {_img('user_id')} AS user_id, {_img('province_id')} AS province_id,
         {_img('consignee')} AS consignee, {_img('consignee_tel')} AS tel,
         {_img('order_status')} AS order_status, {_img('payment_way')} AS payment_way,
         {_img('total_amount')} AS total_amount, {_img('create_time')} AS create_time, seq, row_pos
  FROM flat WHERE topic = 'order'
),
orders AS (
  SELECT id, user_id, province_id, consignee,
         CASE WHEN tel IS NOT NULL THEN substr(tel, 1, 4) || '*******' END AS consignee_tel,
         order_status, payment_way, {_money('total_amount')} AS amount, create_time,
         split_part(create_time, ' ', 1) AS create_date,
         CASE WHEN strpos(create_time, ' ') > 0 THEN split_part(split_part(create_time, ' ', 2), ':', 1) END AS create_hour,
         seq
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC, row_pos DESC) AS rn
        FROM o WHERE id IS NOT NULL) WHERE rn = 1
)
"""

ORDER_ROWS_SQL = ORDERS_SQL + "SELECT * FROM orders"

# Orders and GMV created on the report date.
GMV_TOTAL_SQL = ORDERS_SQL + f"""
SELECT '{REPORT_DATE}' AS dt, count(*) AS orders, CAST(sum(amount) AS DECIMAL(38,2)) AS gmv
FROM orders WHERE create_date = '{REPORT_DATE}'
"""

# Orders and GMV per creation date and hour.
GMV_HOURLY_SQL = ORDERS_SQL + """
SELECT create_date, create_hour, count(*) AS orders, CAST(sum(amount) AS DECIMAL(38,2)) AS gmv
FROM orders WHERE create_date IS NOT NULL GROUP BY ALL
"""

# Orders and GMV per creation date and province with names.
PROVINCE_SALES_SQL = ORDERS_SQL + """
SELECT create_date, o.province_id, p.name AS province_name, count(*) AS orders,
       CAST(sum(amount) AS DECIMAL(38,2)) AS gmv
FROM orders o LEFT JOIN provinces p ON CAST(p.province_id AS VARCHAR) = o.province_id
WHERE create_date IS NOT NULL GROUP BY ALL
"""

_EVENTS = """
, ev AS (
  SELECT seq, change_ts, event_type, CAST(generate_subscripts(rows, 1) - 1 AS INT) AS row_pos, unnest(rows) AS r
  FROM e WHERE entry_type = 'ROWDATA' AND db = 'shop' AND table_name = '{table}'
)
"""

# Current state of every order.
CURRENT_ORDERS_SQL = "WITH e AS (SELECT DISTINCT ON (seq) * FROM change_log)" + _EVENTS.format(table="order_info") + f"""
, x AS (
  SELECT CASE WHEN event_type = 'DELETE' THEN {_img('id', 'r.before')} ELSE {_img('id')} END AS id,
         event_type = 'DELETE' AS is_delete,
         {_img('user_id')} AS user_id, {_img('province_id')} AS province_id, {_img('order_status')} AS order_status,
         {_money(_img('total_amount'))} AS amount, {_img('create_time')} AS create_time,
         {_img('operate_time')} AS operate_time, seq, row_pos
  FROM ev
)
SELECT id, user_id, province_id, order_status, amount, create_time, operate_time, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC, row_pos DESC) AS rn FROM x WHERE id IS NOT NULL
) WHERE rn = 1 AND NOT coalesce(is_delete, false)
"""

# User versions with validity intervals.
USER_VERSIONS_SQL = "WITH e AS (SELECT DISTINCT ON (seq) * FROM change_log)" + _EVENTS.format(table="user_info") + f"""
, x AS (
  SELECT CASE WHEN event_type = 'DELETE' THEN {_img('id', 'r.before')} ELSE {_img('id')} END AS id,
         event_type = 'DELETE' AS is_delete, seq, row_pos, change_ts,
         {_img('user_level')} AS user_level, {_img('birthday')} AS birthday, {_img('gender')} AS gender
  FROM ev WHERE event_type IN ('INSERT', 'UPDATE', 'DELETE')
),
m AS (
  SELECT *, sum(CASE WHEN NOT is_delete THEN 1 ELSE 0 END) OVER w AS version,
         lead(change_ts) OVER w AS valid_to, lead(is_delete) OVER w AS next_delete
  FROM x WHERE id IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY seq, row_pos)
)
SELECT id, CAST(version AS INT) AS version, seq, change_ts AS valid_from, valid_to,
       coalesce(next_delete, false) AS deleted, user_level, birthday, gender
FROM m WHERE NOT is_delete
"""

# Share of orders created each day that were later paid.
PAYMENT_CONVERSION_DAILY_SQL = "WITH e AS (SELECT DISTINCT ON (seq) * FROM change_log)" + _EVENTS.format(table="order_info") + f"""
, ins AS (
  SELECT id, create_date FROM (
    SELECT {_img('id')} AS id, split_part({_img('create_time')}, ' ', 1) AS create_date,
           row_number() OVER (PARTITION BY {_img('id')} ORDER BY seq DESC, row_pos DESC) AS rn
    FROM ev WHERE event_type = 'INSERT'
  ) WHERE rn = 1 AND id IS NOT NULL AND create_date IS NOT NULL
),
paid AS (SELECT DISTINCT {_img('id')} AS id FROM ev WHERE event_type = 'UPDATE' AND {_img('order_status')} = '1002')
SELECT create_date, count(*) AS orders, count(paid.id) AS paid, count(paid.id) / count(*) AS rate
FROM ins LEFT JOIN paid USING (id) GROUP BY create_date
"""

# Orders without a payment or cancellation up to their deadline, once the log has passed it.
EXPIRED_ORDERS_SQL = "WITH e AS (SELECT DISTINCT ON (seq) * FROM change_log)" + _EVENTS.format(table="order_info") + f"""
, due AS (
  SELECT id AS order_id, user_id, amount, CAST(try_cast(expire_time || '+08' AS TIMESTAMPTZ) AS TIMESTAMP) AS expire_ts FROM (
    SELECT {_img('id')} AS id, {_img('user_id')} AS user_id, {_money(_img('total_amount'))} AS amount,
           {_img('expire_time')} AS expire_time,
           row_number() OVER (PARTITION BY {_img('id')} ORDER BY seq DESC, row_pos DESC) AS rn
    FROM ev WHERE event_type = 'INSERT'
  ) WHERE rn = 1 AND id IS NOT NULL AND regexp_full_match(expire_time, '\\d{{4}}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d')
),
settled AS (
  SELECT {_img('id')} AS order_id, CAST(change_ts AS TIMESTAMP) AS settled_ts, true AS is_payment
  FROM ev WHERE event_type = 'UPDATE' AND {_img('order_status')} = '1002'
  UNION ALL
  SELECT {_img('id', 'r.before')}, CAST(change_ts AS TIMESTAMP), false FROM ev WHERE event_type = 'DELETE'
)
SELECT order_id, user_id, amount, expire_ts,
       (SELECT min(settled_ts) FROM settled s WHERE s.order_id = due.order_id AND is_payment) AS paid_ts
FROM due
WHERE expire_ts < (SELECT CAST(max(change_ts) AS TIMESTAMP) FROM change_log)
  AND NOT EXISTS (SELECT 1 FROM settled s WHERE s.order_id = due.order_id AND settled_ts <= expire_ts)
"""
