"""Jobs over the sale-detail table: order/line joins, enrichment and keyword search.

Each job takes ``(spark, base_dir)`` and reads ``change_log`` from
``base_dir``.  The search reports use the dashboard's defaults: report date
2026-02-14 and keyword ``red``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators import baskets as B
from shopstream.operators import logs as L
from shopstream.operators import search as Q
from shopstream.operators import sales as S
from shopstream.plans.changes import _FLAT_CTE, _img, _money, flat
from shopstream.sources.tables import LOG_POSTS, read_table
from shopstream.streaming.sales import shared_sale_table, stored_sales

REPORT_DATE = "2026-02-14"
KEYWORD = "red"
PAIR_KEYWORD = "red bolt"


def sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """The enriched sale-detail table, built in batch from the change log."""
    return S.build_sales(flat(spark, base_dir))


def hits(spark: SparkSession, base_dir: str, day: str = REPORT_DATE, keyword: str = KEYWORD) -> DataFrame:
    """Hits of a keyword in the stored sale table, of which only one date is read."""
    table = shared_sale_table(spark, base_dir)["sales"]
    return Q.search(stored_sales(spark, table, day), day, keyword)


def order_detail_full_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and lines by order id: matched, order-only and line-only rows."""
    f = flat(spark, base_dir)
    return S.full_join(S.latest_orders(f), S.latest_lines(f))


def order_detail_interval_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order-line pairs committed within 300 seconds of each other."""
    f = flat(spark, base_dir)
    return S.interval_join(S.latest_orders(f), S.latest_lines(f))


def unmatched_order_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and lines without a partner within 300 seconds."""
    f = flat(spark, base_dir)
    return S.unmatched(S.latest_orders(f), S.latest_lines(f))


def sale_detail_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sale-detail rows the streaming build stores, computed in batch."""
    return sales(spark, base_dir)


def sale_token_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct name tokens of every sale row, by date."""
    return S.token_index(sales(spark, base_dir))


def sale_demographics_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sale rows and value per day, buyer gender and age band."""
    return S.demographics_daily(sales(spark, base_dir))


def search_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sale rows of the report date whose names hold both keyword tokens."""
    return hits(spark, base_dir, keyword=PAIR_KEYWORD).select(*Q.HIT_COLUMNS)


def search_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of hits of the keyword on the report date."""
    return Q.total(hits(spark, base_dir))


def gender_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Male and female shares of the hits."""
    return Q.gender_share(hits(spark, base_dir))


def age_band_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shares of the hits by buyer age band."""
    return Q.age_band_share(hits(spark, base_dir))


def sale_facets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hit counts per buyer gender and per exact age."""
    return Q.facets(hits(spark, base_dir))


def top_facet_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most frequent genders and ages among the hits."""
    return Q.top_terms(Q.facets(hits(spark, base_dir)))


def search_page(spark: SparkSession, base_dir: str, page_no: int = 2, size: int = 20) -> DataFrame:
    """One page of hits, shortest names first."""
    return Q.page(hits(spark, base_dir), page_no, size)


def sale_search_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dashboard's nested search report: total, shares and the first page."""
    return Q.report(hits(spark, base_dir), 1, 10)


def items_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every item, the ten items that most orders hold together with it."""
    return B.bought_together(S.latest_lines(flat(spark, base_dir)))


def last_touch_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sold order line with its buyer's last action on the item before the order."""
    f = flat(spark, base_dir)
    posts = read_table(spark, base_dir, LOG_POSTS, "post_id", "recv_ts", "body")
    return B.last_touches(S.latest_orders(f), S.latest_lines(f), L.decode_actions(posts, distinct_posts=False).rows)


# Latest order and line images, timed by their entries' commit times.
_PAIRS = _FLAT_CTE + f"""
, o AS (
  SELECT * FROM (
    SELECT {_img('id')} AS id, {_img('user_id')} AS user_id, {_img('order_status')} AS order_status,
           {_img('create_time')} AS create_time, seq, row_pos, change_ts,
           row_number() OVER (PARTITION BY {_img('id')} ORDER BY seq DESC, row_pos DESC) AS rn
    FROM flat WHERE topic = 'order'
  ) WHERE rn = 1 AND id IS NOT NULL
),
d AS (
  SELECT * FROM (
    SELECT {_img('id')} AS id, {_img('order_id')} AS order_id, {_img('sku_id')} AS sku_id,
           {_img('sku_name')} AS sku_name, {_img('order_price')} AS order_price, {_img('sku_num')} AS sku_num,
           seq, row_pos, change_ts,
           row_number() OVER (PARTITION BY {_img('id')} ORDER BY seq DESC, row_pos DESC) AS rn
    FROM flat WHERE topic = 'order_detail'
  ) WHERE rn = 1 AND id IS NOT NULL
),
pairs AS (
  SELECT o.id AS order_id, d.id AS order_detail_id, o.change_ts AS order_ts, d.change_ts AS detail_ts,
         o.order_status, o.create_time, o.user_id, d.sku_id, d.sku_name, d.order_price,
         greatest(o.seq, d.seq) AS s
  FROM o JOIN d ON d.order_id = o.id
   AND d.change_ts BETWEEN o.change_ts - INTERVAL 300 SECOND AND o.change_ts + INTERVAL 300 SECOND
)
"""

# Order-line pairs within the 300-second bound.
ORDER_DETAIL_INTERVAL_JOIN_SQL = _PAIRS + """
SELECT order_id, order_detail_id, order_ts, detail_ts FROM pairs
"""

# Orders and lines by order id, with match status.
ORDER_DETAIL_FULL_JOIN_SQL = _PAIRS + """
SELECT coalesce(o.id, d.order_id) AS order_id, d.id AS order_detail_id,
       CASE WHEN o.id IS NOT NULL AND d.id IS NOT NULL THEN 'both'
            WHEN o.id IS NOT NULL THEN 'order_only' ELSE 'detail_only' END AS status
FROM o FULL OUTER JOIN d ON d.order_id = o.id
"""

# Orders and lines without a partner within the bound.
UNMATCHED_ORDER_DETAILS_SQL = _PAIRS + """
SELECT 'order' AS side, id, id AS order_id, change_ts AS ts FROM o
WHERE id NOT IN (SELECT order_id FROM pairs)
UNION ALL
SELECT 'detail', id, order_id, change_ts FROM d WHERE id NOT IN (SELECT order_detail_id FROM pairs)
"""

# Enriched sale rows: buyer as of the later entry of the pair.
SALES_SQL = _PAIRS + f"""
, u AS (
  SELECT id, seq, gender, user_level, birthday FROM (
    SELECT {_img('id')} AS id, seq, {_img('gender')} AS gender, {_img('user_level')} AS user_level,
           {_img('birthday')} AS birthday,
           row_number() OVER (PARTITION BY {_img('id')}, seq ORDER BY row_pos DESC) AS rn
    FROM flat WHERE topic = 'user'
  ) WHERE rn = 1 AND id IS NOT NULL
),
sales AS (
  SELECT p.order_detail_id, p.order_id, p.order_status, p.create_time, p.user_id, p.sku_id,
         m.b.gender AS user_gender,
         CAST(floor((DATE '2026-03-01' - CASE WHEN regexp_full_match(m.b.birthday, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                                                THEN TRY_CAST(m.b.birthday AS DATE) END) / 365) AS INT) AS user_age,
         m.b.user_level AS user_level, {_money('p.order_price')} AS sku_price, p.sku_name,
         split_part(p.create_time, ' ', 1) AS dt
  FROM pairs p
  LEFT JOIN (
    SELECT p2.order_detail_id, arg_max(u, u.seq) AS b
    FROM pairs p2 JOIN u ON u.id = p2.user_id AND u.seq < p2.s GROUP BY p2.order_detail_id
  ) m ON m.order_detail_id = p.order_detail_id
)
"""

SALE_DETAIL_ROWS_SQL = SALES_SQL + "SELECT * FROM sales"

# Sale rows per day, gender and age band.
SALE_DEMOGRAPHICS_DAILY_SQL = SALES_SQL + """
SELECT dt, CASE WHEN user_gender IN ('M', 'F') THEN user_gender ELSE 'other' END AS gender,
       CASE WHEN user_age IS NULL THEN 'unknown' WHEN user_age < 20 THEN '20岁以下'
            WHEN user_age < 30 THEN '20岁到30岁' ELSE '30岁以上' END AS age_band,
       count(*) AS rows, CAST(sum(sku_price) AS DECIMAL(38,2)) AS value
FROM sales GROUP BY ALL
"""

_TOKENS = "regexp_extract_all(lower({x}), '\\p{{Han}}|(?:[^\\P{{L}}\\p{{Han}}]|\\p{{Nd}})+')"


def _hits_sql(keyword: str) -> str:
    kw = _TOKENS.format(x=f"'{keyword}'")
    name = _TOKENS.format(x="sku_name")
    return SALES_SQL + f"""
, hits AS (
  SELECT *, len({name}) AS ntok FROM sales
  WHERE dt = '{REPORT_DATE}' AND len({kw}) > 0 AND list_has_all({name}, {kw})
)
"""


# Sale rows holding both keyword tokens.
SEARCH_SALES_SQL = _hits_sql(PAIR_KEYWORD) + """
SELECT order_detail_id, order_id, sku_name, sku_price, user_gender, user_age FROM hits
"""

# Hits of the keyword.
SEARCH_TOTAL_SQL = _hits_sql(KEYWORD) + "SELECT count(*) AS total FROM hits"

_PCT = "CASE WHEN t > 0 THEN floor(n * 1000.0 / t + 0.5) / 10.0 ELSE 0.0 END"

# Male and female shares of the hits.
GENDER_SHARE_SQL = _hits_sql(KEYWORD) + f"""
SELECT label, {_PCT} AS pct FROM (
  SELECT '男' AS label, count(*) FILTER (WHERE user_gender = 'M') AS n, count(*) AS t FROM hits
  UNION ALL SELECT '女', count(*) FILTER (WHERE user_gender = 'F'), count(*) FROM hits
)
"""

# Age-band shares of the hits.
AGE_BAND_SHARE_SQL = _hits_sql(KEYWORD) + f"""
SELECT label, {_PCT} AS pct FROM (
  SELECT '20岁以下' AS label, count(*) FILTER (WHERE user_age < 20) AS n, count(*) AS t FROM hits
  UNION ALL SELECT '20岁到30岁', count(*) FILTER (WHERE user_age >= 20 AND user_age < 30), count(*) FROM hits
  UNION ALL SELECT '30岁以上', count(*) FILTER (WHERE user_age >= 30), count(*) FROM hits
)
"""

# Hits per gender and per exact age.
SALE_FACETS_SQL = _hits_sql(KEYWORD) + """
SELECT 'user_gender' AS field, user_gender AS value, count(*) AS hits FROM hits WHERE user_gender IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'user_age', CAST(user_age AS VARCHAR), count(*) FROM hits WHERE user_age IS NOT NULL GROUP BY ALL
"""

# Most frequent genders (up to 100) and ages (up to 2) among the hits.
TOP_FACET_TERMS_SQL = _hits_sql(KEYWORD) + """
, f AS (
  SELECT 'user_gender' AS field, user_gender AS value, count(*) AS hits FROM hits WHERE user_gender IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'user_age', CAST(user_age AS VARCHAR), count(*) FROM hits WHERE user_age IS NOT NULL GROUP BY ALL
)
SELECT field, CAST(rank AS INT) AS rank, value, hits FROM (
  SELECT *, row_number() OVER (PARTITION BY field ORDER BY hits DESC, value) AS rank FROM f
) WHERE rank <= CASE field WHEN 'user_gender' THEN 100 ELSE 2 END
"""

# Page 2 of 20 hits, shortest names first.
SEARCH_PAGE_SQL = _hits_sql(KEYWORD) + """
SELECT CAST(position AS INT) AS position, order_detail_id, order_id, sku_name, sku_price, user_gender, user_age FROM (
  SELECT *, row_number() OVER (ORDER BY ntok, order_detail_id) AS position FROM hits
) WHERE position BETWEEN 21 AND 40
"""

# Distinct name tokens of every sale row.
SALE_TOKEN_INDEX_SQL = SALES_SQL + f"""
SELECT DISTINCT dt, unnest({_TOKENS.format(x="sku_name")}) AS token, order_detail_id FROM sales
"""

# Ten items with most revenue per order creation date.
TOP_SELLING_SKUS_SQL = _PAIRS + f"""
, sold AS (
  SELECT split_part(o.create_time, ' ', 1) AS create_date, d.sku_id, d.sku_name, d.seq, d.row_pos,
         {_money('d.order_price')} AS price, TRY_CAST(d.sku_num AS BIGINT) AS units
  FROM d JOIN o ON d.order_id = o.id
  WHERE regexp_full_match(d.order_price, '-?[0-9]+(\\.[0-9]+)?') AND regexp_full_match(d.sku_num, '-?[0-9]+')
    AND o.create_time IS NOT NULL
),
per AS (
  SELECT create_date, sku_id, CAST(sum(units) AS BIGINT) AS units, CAST(sum(price * units) AS DECIMAL(38,2)) AS revenue,
         arg_max(sku_name, seq * 100000 + row_pos) AS sku_name
  FROM sold GROUP BY create_date, sku_id
)
SELECT create_date, CAST(rank AS INT) AS rank, sku_id, sku_name, units, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY create_date ORDER BY revenue DESC, sku_id) AS rank FROM per
) WHERE rank <= 10
"""
