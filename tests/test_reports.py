"""Sessions, quality, window sums, dashboard reports and estimates against independent results."""

import math

import pytest
from pyspark.sql import functions as F

from shopstream.plans import activity, alerts, changes, reports, sales, ticks
from tests.helpers import assert_same, data_dir, duck, spark_rows

CASES = [
    (activity.device_sessions, activity.DEVICE_SESSIONS_SQL),
    (activity.log_post_quality, activity.LOG_POST_QUALITY_SQL),
    (ticks.tick_window_sums, ticks.TICK_WINDOW_SUMS_SQL),
    (sales.sale_token_index, sales.SALE_TOKEN_INDEX_SQL),
    (changes.top_selling_skus, sales.TOP_SELLING_SKUS_SQL),
    (reports.realtime_totals, reports.REALTIME_TOTALS_SQL),
    (reports.realtime_hourly_map, reports.REALTIME_HOURLY_MAP_SQL),
    (reports.hourly_vs_yesterday, reports.HOURLY_VS_YESTERDAY_SQL),
    (reports.day_over_day_change, reports.DAY_OVER_DAY_CHANGE_SQL),
    (changes.dropped_change_counts, changes.DROPPED_CHANGE_COUNTS_SQL),
    (ticks.rejected_tick_lines, ticks.REJECTED_TICK_LINES_SQL),
    (activity.quarantined_posts, activity.QUARANTINED_POSTS_SQL),
    (activity.new_devices_by_channel, activity.NEW_DEVICES_BY_CHANNEL_SQL),
    (alerts.coupon_order_conversion_daily, alerts.COUPON_ORDER_CONVERSION_DAILY_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, dataset, job, sql):
    base = data_dir(dataset)
    assert_same(job(spark, base), duck(base), sql)


def test_dau_approx_within_bound(spark):
    base = data_dir("sf0.01")
    exact = {r[0]: r[1] for r in duck(base).execute(
        "WITH " + activity._CAL.format(launches=activity.LAUNCHES_SQL)
        + " SELECT log_date, count(DISTINCT mid) FROM dated GROUP BY log_date").fetchall()}
    est = {r["log_date"]: r["devices_est"] for r in activity.dau_approx(spark, base).collect()}
    assert set(est) == set(exact)
    for d, n in exact.items():
        assert abs(est[d] - n) <= 0.05 * n


def test_quantiles_within_rank_bounds(spark):
    base = data_dir("sf0.01")
    amounts = {}
    for r in changes.orders(spark, base).where(F.col("amount").isNotNull() & F.col("create_date").isNotNull()).collect():
        amounts.setdefault(r["create_date"], []).append(float(r["amount"]))
    got = {r["create_date"]: r for r in changes.order_amount_quantiles(spark, base).collect()}
    assert set(got) == set(amounts)
    for d, xs in amounts.items():
        xs.sort()
        n = len(xs)
        assert got[d]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert xs[lo - 1] <= got[d][col] <= xs[hi - 1]


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_rings_match_union_find(spark, dataset):
    base = data_dir(dataset)
    acts = alerts.actions(spark, base).where((F.col("evid") == "coupon") & F.col("uid").isNotNull())
    edges = [("0" + r["mid"], "1" + r["uid"]) for r in acts.select("mid", "uid").distinct().collect()]
    root = _components(edges)
    want = {}
    for node, r in root.items():
        if node.startswith("0"):
            members = [n for n, x in root.items() if x == r]
            want[node[1:]] = (
                min(n for n in members if n.startswith("0"))[1:],
                sum(n.startswith("0") for n in members),
                sum(n.startswith("1") for n in members),
            )
    got = {r["mid"]: (r["ring_id"], r["devices"], r["users"]) for r in alerts.device_user_rings(spark, base).collect()}
    assert got == want


def test_collect_app_logs_messages(spark):
    import json

    base = data_dir("odd")
    got = {r["post_id"]: r for r in activity.collect_app_logs(spark, base).collect()}
    con = duck(base)
    raw = con.execute(
        "SELECT DISTINCT post_id, body, epoch_us(recv_ts) // 1000 FROM log_posts "
        "WHERE json_valid(body) AND json_type(body::JSON) = 'OBJECT'"
    ).fetchall()
    assert len(got) == len(raw)
    for pid, body, ts in raw:
        want = json.loads(body)
        want["ts"] = ts
        assert json.loads(got[pid]["message"]) == want
        assert got[pid]["topic"] == ("startup" if want.get("type") == "startup" else "event")
