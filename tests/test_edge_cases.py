"""Operators on small hand-made rows, including malformed ones.

All rows, ids, phones and texts below are made up for these tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from shopstream.functions.text import mask_phone, tokens
from shopstream.operators import activity as A
from shopstream.operators import alerts as AL
from shopstream.operators import changes as C
from shopstream.operators import late as LT
from shopstream.operators import logs as L
from shopstream.operators import sales as S
from shopstream.operators import search as Q
from shopstream.operators import ticks as T
from shopstream.operators import words as W

UTC = dt.timezone.utc


def posts(spark, bodies):
    rows = [(i + 1, dt.datetime(2026, 2, 14, 1, 0, i, tzinfo=UTC), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "post_id long, recv_ts timestamp, body string")


def test_decode_routes_and_rejects(spark):
    bodies = [
        '{"mid":"m1","type":"startup","uid":"7","ch":"store","ts":1}',
        '{"mid":"m1","type":"Startup"}',
        '{"mid":"m1","type":" startup"}',
        '{"mid":"m1"}',
        '{"mid":"m1","type":"event","itemid":12,"pgid":"12"}',
        '{"mid":"","type":"startup"}',
        '{"type":"startup"}',
        '{"mid":5,"type":"startup"}',
        None,
        "",
        "null",
        "[]",
        "ping",
        "{}",
        '{"area":',
        '{"mid":"a","mid":"m2","type":"startup"}',
    ]
    df = posts(spark, bodies)
    launches = {r["seq"]: r for r in L.decode_launches(df).rows.collect()}
    assert sorted(launches) == [1, 16]
    assert launches[1]["uid"] == "7" and launches[1]["ch"] == "store"
    # The body's own ts is ignored; ts is the arrival time.
    assert launches[1]["ts"] == int(dt.datetime(2026, 2, 14, 1, 0, 0, tzinfo=UTC).timestamp() * 1000)
    assert launches[16]["mid"] == "m2"
    actions = {r["seq"]: r for r in L.decode_actions(df).rows.collect()}
    assert sorted(actions) == [2, 3, 4, 5]
    assert actions[5]["itemid"] == "12" and actions[5]["pgid"] == "12"
    rejects = {r["post_id"]: r["reason"] for r in L.decode_launches(df).rejects.collect()}
    assert rejects[6] == L.NO_DEVICE and rejects[7] == L.NO_DEVICE and rejects[8] == L.NO_DEVICE
    assert rejects[9] == L.NULL_BODY
    for pid in (10, 11, 12, 13, 15):
        assert rejects[pid] == L.NOT_OBJECT
    assert 14 not in rejects  # {} is an object, its missing type makes it an action post


def test_collector_stamps_and_routes(spark):
    import json

    df = posts(spark, ['{"type":"startup","ts":5,"x":{"a":[1,2]},"n":1.5}', '{"type":"STARTUP"}', '{"ts":"x"}', "[]", None])
    out = {r["post_id"]: r for r in L.collect_posts(df).collect()}
    assert sorted(out) == [1, 2, 3]
    assert out[1]["topic"] == "startup" and out[2]["topic"] == "event" and out[3]["topic"] == "event"
    msg = json.loads(out[1]["message"])
    assert msg["ts"] == out[1]["ts"] and msg["x"] == {"a": [1, 2]} and msg["n"] == 1.5 and msg["type"] == "startup"
    assert out[1]["log_date"] == "2026-02-14"


def test_first_launch_per_local_day(spark):
    # 23:59:59 and 00:00:01 on the shop clock (UTC+8) are on different dates.
    ms1 = int(dt.datetime(2026, 2, 14, 15, 59, 59, tzinfo=UTC).timestamp() * 1000)
    ms2 = ms1 + 2000
    df = spark.createDataFrame(
        [(1, "d", "u", "a", "p", "ios", "c", "startup", "1", ms1), (2, "d", "u", "a", "p", "ios", "c", "startup", "1", ms2)],
        "seq long, mid string, uid string, appid string, area string, os string, ch string, type string, vs string, ts long",
    )
    rows = sorted((r["log_date"], r["log_hour"]) for r in A.first_launches(df).collect())
    assert rows == [("2026-02-14", "23"), ("2026-02-15", "00")]


def test_route_changes(spark):
    rows = [
        (1, "ROWDATA", "shop", "order_info", "INSERT"),
        (2, "ROWDATA", "shop", "order_info", "UPDATE"),
        (3, "ROWDATA", "shop", "user_info", "UPDATE"),
        (4, "ROWDATA", "shop", "user_info", "DELETE"),
        (5, "ROWDATA", "shop", "order_detail", "INSERT"),
        (6, "ROWDATA", "shop_audit", "order_info", "INSERT"),
        (7, "TRANSACTIONBEGIN", "shop", None, None),
    ]
    df = spark.createDataFrame(
        [(s, dt.datetime(2026, 2, 1, tzinfo=UTC), e, d, t, ev, None) for s, e, d, t, ev in rows],
        "seq long, change_ts timestamp, entry_type string, db string, table_name string, event_type string, "
        "rows array<struct<before:array<struct<name:string,value:string>>,after:array<struct<name:string,value:string>>>>",
    )
    got = {r["seq"]: r["topic"] for r in C.route_changes(df).collect()}
    assert got == {1: "order", 3: "user", 5: "order_detail"}
    dropped = {(r["table_name"], r["event_type"]): r["entries"] for r in C.dropped_counts(df).collect()}
    assert dropped[("user_info", "DELETE")] == 1 and dropped[(None, None)] == 1


def test_image_map_last_value_wins(spark):
    df = spark.createDataFrame(
        [([("id", "1"), ("name", "a"), ("id", "2"), (None, "x"), ("v", None)],)],
        "img array<struct<name:string,value:string>>",
    )
    m = df.select(C.image_map(F.col("img")).alias("m")).first()["m"]
    assert m == {"id": "2", "name": "a", "v": None}


def test_mask_phone(spark):
    df = spark.createDataFrame([("13812345678",), ("12",), (None,)], "tel string")
    got = [r[0] for r in df.select(mask_phone("tel")).collect()]
    assert got == ["1381*******", "12*******", None]


def test_tokens_and_search(spark):
    df = spark.createDataFrame(
        [("1", "Red Bolt"), ("2", "bolt red"), ("3", "red ring"), ("4", "bored bolt"), ("5", "红色Bolt  x2")],
        "order_detail_id string, sku_name string",
    ).withColumn("dt", F.lit("2026-02-14"))
    hits = sorted(r[0] for r in Q.search(df, "2026-02-14", "red bolt").select("order_detail_id").collect())
    assert hits == ["1", "2"]
    assert Q.search(df, "2026-02-14", "  ,, ").count() == 0
    toks = df.where("order_detail_id = '5'").select(tokens("sku_name")).first()[0]
    assert toks == ["红", "色", "bolt", "x2"]
    assert sorted(r[0] for r in Q.search(df, "2026-02-14", "色 BOLT").select("order_detail_id").collect()) == ["5"]


def _actions(spark, rows):
    return spark.createDataFrame(
        [(i + 1, "dev", u, ev, "9", ts) for i, (u, ev, ts) in enumerate(rows)],
        "seq long, mid string, uid string, evid string, itemid string, ts long",
    )


def test_coupon_rule(spark):
    base = int(dt.datetime(2026, 2, 14, 4, 0, tzinfo=UTC).timestamp() * 1000)
    alert = _actions(spark, [("u1", "coupon", base), ("u2", "coupon", base + 1), ("u3", "coupon", base + 2)])
    assert AL.coupon_abuse_daily(alert).count() == 1
    few = _actions(spark, [("u1", "coupon", base), ("u1", "coupon", base + 1), ("u2", "coupon", base + 2)])
    assert AL.coupon_abuse_daily(few).count() == 0
    clicked = _actions(
        spark, [("u1", "coupon", base), ("u2", "coupon", base + 1), ("u3", "coupon", base + 2), ("u4", "clickItem", base + 3)]
    )
    assert AL.coupon_abuse_daily(clicked).count() == 0
    row = AL.coupon_abuse_daily(alert).first()
    assert row["uids"] == ["u1", "u2", "u3"] and row["events"] == ["coupon"] * 3 and row["coupon_users"] == 3


def test_alert_windows_and_throttle(spark):
    acts = _actions(spark, [("u1", "coupon", 0), ("u2", "coupon", 10_000), ("u3", "coupon", 20_000)])
    windows = AL.alert_windows(acts)
    starts = sorted(r["window_start"] for r in windows.collect())
    assert starts == [-8000, -6000, -4000, -2000, 0]
    throttled = AL.throttle(windows).collect()
    assert len(throttled) == 1 and throttled[0]["window_end"] == 30_000 and throttled[0]["alert_id"] == "dev_0"


def test_interval_join_bounds(spark):
    t0 = dt.datetime(2026, 2, 14, 1, 0, 0, tzinfo=UTC)
    orders = spark.createDataFrame(
        [("o1", t0), ("o2", t0)], "id string, change_ts timestamp"
    )
    lines = spark.createDataFrame(
        [("d1", "o1", t0 - dt.timedelta(seconds=300)), ("d2", "o2", t0 + dt.timedelta(seconds=301))],
        "id string, order_id string, change_ts timestamp",
    )
    pairs = [(r["order_id"], r["order_detail_id"]) for r in S.interval_join(orders, lines).collect()]
    assert pairs == [("o1", "d1")]
    alone = sorted((r["side"], r["id"]) for r in S.unmatched(orders, lines).collect())
    assert alone == [("detail", "d2"), ("order", "o2")]


def test_age_uses_365_day_years(spark):
    pairs = spark.createDataFrame(
        [("d1", "o1", "1001", "2024-01-15 10:00:00", "u1", "s1", "9.99", "red", 5, 6)],
        "d_id string, o_id string, o_order_status string, o_create_time string, o_user_id string, d_sku_id string, "
        "d_order_price string, d_sku_name string, o_seq long, d_seq long",
    )
    users = spark.createDataFrame(
        [("u1", 1, None, "F", "2", "2004-01-20")],
        "id string, seq long, next_seq long, user_gender string, user_level string, birthday string",
    )
    row = S.enrich_pairs(pairs, users, as_of="2024-01-15").first()
    assert row["user_age"] == 20 and row["sku_price"] is not None and row["dt"] == "2024-01-15"
    bad = users.withColumn("birthday", F.lit("2004/01/20"))
    assert S.enrich_pairs(pairs, bad, as_of="2024-01-15").first()["user_age"] is None


def test_word_counts(spark):
    lines = spark.createDataFrame([(" a  b ",), ("   ",), ("A\tb",)], "line string")
    got = {r["word"]: r["cnt"] for r in W.count_words(W.batch_tokens(lines)).collect()}
    assert got == {"": 2, "a": 1, "b": 1, "A\tb": 1}
    running = {r["word"]: r["cnt"] for r in W.count_words(W.stream_tokens(lines)).collect()}
    assert running == {"a": 1, "b": 1, "A\tb": 1}
    assert W.as_text_lines(W.count_words(W.stream_tokens(lines))).where("value = '(a,1)'").count() == 1


def test_keyed_int_average_truncates(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 3), ("b", 4), ("b", 6), ("c", 5), ("d", -3), ("d", -4), ("e", None)], "key string, value int"
    )
    got = {r["key"]: r["avg"] for r in W.keyed_int_average(df).collect()}
    assert got == {"a": 2, "b": 5, "c": 5, "d": -3}


def _hits(spark, genders, ages):
    rows = [(str(i), g, a, f"n{i}") for i, (g, a) in enumerate(zip(genders, ages))]
    return spark.createDataFrame(rows, "order_detail_id string, user_gender string, user_age int, sku_name string") \
        .withColumn("order_id", F.lit("o")).withColumn("sku_price", F.lit(1).cast("decimal(18,2)"))


def test_shares(spark):
    got = {r["label"]: r["pct"] for r in Q.gender_share(_hits(spark, ["F"] + ["M"] * 15, [1] * 16)).collect()}
    assert got == {"男": 93.8, "女": 6.3}
    got = {r["label"]: r["pct"] for r in Q.gender_share(_hits(spark, ["M", "M"], [1, 1])).collect()}
    assert got == {"男": 100.0, "女": 0.0}
    empty = _hits(spark, ["M"], [1]).where("false")
    assert {r["pct"] for r in Q.gender_share(empty).collect()} == {0.0}
    bands = [r["pct"] for r in Q.age_band_share(_hits(spark, ["M"] * 5, [19, 20, 29, 30, None])).collect()]
    assert bands == [20.0, 40.0, 20.0]


def test_pages(spark):
    hits = _hits(spark, ["M"] * 25, [1] * 25).withColumn("order_detail_id", F.lpad("order_detail_id", 2, "0"))
    p1 = [r["position"] for r in Q.page(hits, 1, 10).collect()]
    p3 = [r["position"] for r in Q.page(hits, 3, 10).collect()]
    assert sorted(p1) == list(range(1, 11)) and sorted(p3) == list(range(21, 26))
    assert Q.page(hits, 4, 10).count() == 0


def test_report_shape(spark):
    hits = _hits(spark, ["F", "M", None], [19, 35, None])
    row = Q.report(hits, 1, 2).first()
    assert row["total"] == 3
    assert [s["title"] for s in row["stat"]] == [Q.GENDER_TITLE, Q.AGE_TITLE]
    assert [o["name"] for o in row["stat"][1]["options"]] == list(S.AGE_BAND_LABELS)
    assert len(row["detail"]) == 2


def _ticks(spark, rows):
    return spark.createDataFrame([(i + 1, k, ts, 1) for i, (k, ts) in enumerate(rows)], "line_no long, key string, ts long, n int")


def test_tick_decoding(spark):
    lines = spark.createDataFrame(
        [(1, "k1 123"), (2, "k1\t123"), (3, "k1 123 "), (4, " 123"), (5, "k1  123"), (6, "k1 abc"),
         (7, "k1 1234567890123456789"), (8, "k1 5 extra"), (9, "")],
        "line_no long, line string",
    )
    got = {r["line_no"]: (r["key"], r["ts"]) for r in T.decode_ticks(lines).collect()}
    assert got == {1: ("k1", 123), 3: ("k1", 123), 4: ("", 123), 8: ("k1", 5)}
    assert T.rejected_lines(lines).first()["rejected"] == 5


def test_tick_windows(spark):
    t = _ticks(spark, [("a", 1000), ("a", 1000), ("a", 4999), ("a", 5000)])
    got = {r["window_start"]: (len(r["members"]), r["cnt"]) for r in T.tumbling_members(t).collect()}
    assert got == {0: (2, 3), 5000: (1, 1)}
    one = _ticks(spark, [("a", 5000)])
    assert sorted(r["window_start"] for r in T.sliding_members(one).collect()) == [2000, 4000]
    s = _ticks(spark, [("a", 1000), ("a", 2000), ("a", 6000), ("a", 10001)])
    got = sorted((r["session_start"], r["session_end"], r["cnt"], r["trace"]) for r in T.sessions(s).collect())
    assert got == [(1000, 10000, 3, "1000,2000,6000"), (10001, 14001, 1, "10001")]


def test_sessions_cross_slices(spark):
    # A session running across many one-second slices is merged back into one.
    rows = [("k", 500 * i) for i in range(40)] + [("k", 500 * 39 + 4001)]
    t = _ticks(spark, rows)
    from shopstream.operators.sessions import gap_sessions

    out = gap_sessions(t, ["key"], "ts", 4000, {"_c": F.count(F.lit(1))}, {"cnt": F.sum("_c")}, tie=["line_no"], bucket_ms=1000)
    got = sorted((r["session_start"], r["last_ts"], r["cnt"]) for r in out.collect())
    assert got == [(0, 19500, 40), (23501, 23501, 1)]


def test_watermark_before_spans_chunks(spark):
    rows = [(i, ts) for i, ts in enumerate([10, 50, 20, 70, 30, 80, 5, 90])]
    df = spark.createDataFrame(rows, "pos long, ts long")
    got = {r["pos"]: r["watermark"] for r in LT.watermark_before(df, "pos", "ts", chunk=3).collect()}
    assert got == {0: None, 1: 10, 2: 50, 3: 50, 4: 70, 5: 70, 6: 80, 7: 80}


def test_keyed_latest_keeps_rows_without_key(spark):
    from shopstream.sources import keyed as K

    rows = spark.createDataFrame(
        [("a", 1, 0), ("a", 2, 1), (None, 3, 0), (None, 4, 1)], "id string, v int, batch_id long"
    )
    got = sorted(((r["id"] or "", r["v"]) for r in K.latest(rows, ["id"]).collect()))
    assert got == [("", 3), ("", 4), ("a", 2)]


def test_text_lines_round_trip(spark):
    import tempfile

    from shopstream.sources.tables import read_text_lines

    folder = tempfile.mkdtemp(prefix="run-text-")
    with open(f"{folder}/in.txt", "w") as f:
        f.write(" a  b \nb\n")
    counts = W.count_words(W.batch_tokens(read_text_lines(spark, folder)))
    out = f"{folder}/out"
    W.write_text_lines(counts, out)
    lines = sorted(r["value"] for r in spark.read.text(out).collect())
    assert lines == ["(,2)", "(a,1)", "(b,2)"]


def test_image_value_last_occurrence(spark):
    df = spark.createDataFrame(
        [([("id", "1"), ("name", "a"), ("id", "2"), (None, "x"), ("v", None)],), (None,)],
        "img array<struct<name:string,value:string>>",
    )
    rows = df.select(*[C.image_value(F.col("img"), n).alias(n) for n in ("id", "name", "v", "zz")]).collect()
    assert tuple(rows[0]) == ("2", "a", None, None)
    assert tuple(rows[1]) == (None, None, None, None)
