"""Items bought together, last actions before a sale, and word reports; the rows are made up for the test."""

import datetime as dt
from collections import Counter
from itertools import permutations
from random import Random

from shopstream.operators import baskets
from shopstream.plans import sales, streams
from tests.helpers import data_dir, spark_rows


def test_bought_together_counts_every_order(spark, monkeypatch):
    monkeypatch.setattr(baskets, "SLICE", 7)
    pick = Random(4)
    orders = {str(o): {str(pick.randint(1, 30)) for _ in range(pick.choice([1, 2, 3, 40]))} for o in range(80)}
    rows = [(o, s) for o, items in orders.items() for s in items for _ in range(pick.randint(1, 2))]
    out = baskets.bought_together(spark.createDataFrame([*rows, (None, "1"), ("1", None)], "order_id string, sku_id string"), 4)
    held, both = Counter(), Counter()
    for items in orders.values():
        held.update(items)
        both.update(permutations(items, 2))
    want = []
    for sku in held:
        others = sorted((-n, other) for (item, other), n in both.items() if item == sku)[:4]
        want += [(sku, rank, other, -n, -n / held[sku]) for rank, (n, other) in enumerate(others, 1)]
    assert sorted(map(tuple, out.collect())) == sorted(want)


def test_last_touch_has_no_limit_back(spark):
    def at(day, ms):
        return dt.datetime(2026, 2, day) + dt.timedelta(milliseconds=ms)

    def millis(day, ms):
        return int(at(day, ms).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)

    spark.conf.set("spark.sql.session.timeZone", "UTC")
    orders = spark.createDataFrame(
        [("1", "7", at(20, 500)), ("2", "7", at(1, 0)), ("3", None, at(20, 0)), ("4", "7", at(20, 400))], "id string, user_id string, change_ts timestamp_ntz"
    ).selectExpr("id", "user_id", "cast(change_ts as timestamp) change_ts")
    lines = [("a", "1", "5"), ("b", "1", "6"), ("c", "2", "5"), ("d", "3", "5"), ("e", "1", None), ("f", "9", "5"), ("g", "4", "5")]
    actions = [(1, "7", "5", "coupon", millis(2, 0)), (2, "7", "5", "addCart", millis(20, 500)), (3, "7", "5", "clickItem", millis(20, 500)),
               (3, "7", "5", "clickItem", millis(20, 500)), (4, "7", "5", "coupon", millis(20, 501)), (5, "7", "6", None, millis(3, 9)),
               (6, "7", None, "coupon", millis(20, 0)), (7, None, "5", "coupon", millis(19, 0))]
    out = baskets.last_touches(
        orders,
        spark.createDataFrame(lines, "id string, order_id string, sku_id string"),
        spark.createDataFrame(actions, "seq long, uid string, itemid string, evid string, ts long"),
    )
    found = {r.order_detail_id: (r.touch_seq, r.touch_evid, r.touch_ts) for r in out.collect()}
    nothing = (None, None, None)
    assert found == {
        "a": (3, "clickItem", millis(20, 500)), "b": (5, None, millis(3, 9)), "c": nothing, "d": nothing, "e": nothing,
        "g": (1, "coupon", millis(2, 0)),
    }


def test_word_reports_equal_single_searches(spark):
    base = data_dir("sf0.01")
    reports = {(r.dt, r.token): r for r in streams.sale_word_reports(spark, base).collect()}
    r = reports[(sales.REPORT_DATE, sales.KEYWORD)]
    assert r.hits == sales.search_total(spark, base).head()[0] > 0
    assert [r.male_pct, r.female_pct] == [x.pct for x in sales.gender_share(spark, base).collect()]
    assert [r.under_20_pct, r.from_20_to_29_pct, r.from_30_pct] == [x.pct for x in sales.age_band_share(spark, base).collect()]
    words = spark_rows(sales.sale_token_index(spark, base).groupBy("dt", "token").count())
    assert sorted((d, t, x.hits) for (d, t), x in reports.items()) == sorted(w for w in words if w[0] is not None)
