"""Values at the edges of number, time and JSON parsing, worked out by hand."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shopstream.functions.json import ACTION_FIELDS, is_object, parse_body
from shopstream.functions.text import money, plain_int
from shopstream.functions.time import floor_div, window_start
from shopstream.operators import logs as L
from shopstream.operators.orders import top_selling_skus
from shopstream.operators.reports import day_over_day, hourly_map
from shopstream.operators.ticks import decode_ticks


def test_only_one_whole_json_object_is_a_body(spark):
    # The bodies are made up for the test.
    good = ['{"mid":"a"}', ' {"mid":"a","x":[1,{"y":2}]} \n', "{}"]
    bad = ['{"mid":"a"} trailing', '{"mid":"a"}{"x":1}', '{"mid":"a"}]', "{'mid':'a'}", '{"x":NaN}', '{"a":1},{"b":2}', "[]", "", None]
    rows = spark.createDataFrame([(b,) for b in good + bad], "body string")
    parsed = rows.select(F.coalesce(is_object(F.col("body"), parse_body(F.col("body"), ACTION_FIELDS)), F.lit(False)))
    assert [r[0] for r in parsed.collect()] == [True] * len(good) + [False] * len(bad)


def test_money_is_rounded_once(spark):
    rows = [("1.00499999999", "1.00"), ("1.005", "1.01"), ("-1.005", "-1.01"), ("7", "7.00"), ("1.5\r", None), ("1.5\n", None)]
    out = spark.createDataFrame(rows, "text string, want string").select(money("text"), "want").collect()
    assert [r[0] for r in out] == [Decimal(w) if w else None for _, w in rows]


def test_trailing_line_ends_are_no_digits(spark):
    rows = spark.createDataFrame([("12\n",), ("12\r",), ("12",)], "t string")
    assert [r[0] for r in rows.select(plain_int("t")).collect()] == [None, None, 12]
    lines = spark.createDataFrame([(1, "k1 123\r"), (2, "k1 123")], "line_no long, line string")
    assert [r.line_no for r in decode_ticks(lines).collect()] == [2]


def test_windows_of_long_times_are_exact(spark):
    times = [999_999_999_999_999_999, 123_456_789_012_345_678, 9_007_199_254_740_993, -1, 0]
    out = spark.createDataFrame([(t,) for t in times], "t long").select(floor_div(F.col("t"), 7), window_start("t", 5000)).collect()
    assert [tuple(r) for r in out] == [(t // 7, t // 5000 * 5000) for t in times]


def test_revenue_multiplies_the_exact_price(spark):
    orders = spark.createDataFrame([("1", "2026-02-01")], "id string, create_date string")
    lines = spark.createDataFrame([("9", "1", "5", "pen", "1.005", "2", 1, 0)], "id string, order_id string, sku_id string, sku_name string, order_price string, sku_num string, seq long, row_pos int")
    assert top_selling_skus(orders, lines).first().revenue == Decimal("2.01")


def test_order_without_an_hour_is_absent_from_the_map(spark):
    dau = spark.createDataFrame([], "log_date string, log_hour string, dau long")
    gmv = spark.createDataFrame([("2026-02-01", None, 1), ("2026-02-01", "07", 2)], "create_date string, create_hour string, gmv int")
    assert hourly_map("order_amount", dau, gmv, "2026-02-01").first().today == {"07": Decimal("2.00")}


def test_change_needs_the_day_before(spark):
    daily = spark.createDataFrame([("dau", "2026-02-01", 4), ("dau", "2026-02-02", 5), ("dau", "2026-02-04", 6)], "metric string, dt string, value int")
    found = {r.dt: (r.prev_value, r.pct_change) for r in day_over_day(daily).collect()}
    assert found == {"2026-02-01": (None, None), "2026-02-02": (Decimal(4), 25.0), "2026-02-04": (None, None)}


def test_long_numbers_keep_their_digits(spark):
    # Made-up bodies with numbers that a double cannot hold, beside strings and short numbers.
    bodies = [
        ('{"mid":"a","uid":12345678901234567890.12,"area":"1234567890123456789","vs":1.50}', ("12345678901234567890.12", "1234567890123456789", "1.5")),
        ('{"mid":"a","uid":-1234567890123456789012, "area":"x \\" 12345678901234567890","vs":1e3}', ("-1234567890123456789012", 'x " 12345678901234567890', "1000.0")),
        ('{"uid":[1,12345678901234567],"mid":"12345678901234567","vs":12345678901234567}', ('[1,12345678901234567]', None, "12345678901234567")),
        ('{"mid":12345678901234567890,"vs":7}', None),
        ('{"mid":"a","uid":"' + "12345678901234567890 ä " * 3000 + '","vs":3}', ("12345678901234567890 ä " * 3000, None, "3")),
    ]
    posts = spark.createDataFrame([(i, dt.datetime(2026, 2, 14), b) for i, (b, _) in enumerate(bodies)], "post_id long, recv_ts timestamp, body string")
    found = {r.seq: (r.uid, r.area, r.vs) for r in L.decode_actions(posts).rows.join(L.decode_posts(posts).select("seq", "vs"), "seq").collect()}
    assert found == {i: want for i, (_, want) in enumerate(bodies) if want}
