"""Device growth, late launches, alert summary and item funnel on small rows worked out by hand."""

from decimal import Decimal

from shopstream.operators.activity import device_growth
from shopstream.operators.alerts import alert_daily_summary, sku_funnel
from shopstream.operators.late import late_per_channel

DAY = 86_400_000
# Noon of 1970-01-01 to 1970-01-03 on the shop's clock.
NOON = [4 * 3_600_000 + d * DAY for d in range(3)]


def test_device_growth(spark):
    rows = [("a", NOON[0]), ("a", NOON[1]), ("b", NOON[0]), ("b", NOON[2]), ("b", NOON[2]), ("c", NOON[1])]
    found = sorted(tuple(r) for r in device_growth(spark.createDataFrame(rows, "mid string, ts long")).collect())
    assert found == [
        ("1970-01-01", 2, 2, 0, 0, 0), ("1970-01-02", 2, 1, 1, 0, 1), ("1970-01-03", 1, 0, 0, 1, 2), ("1970-01-04", 0, 0, 0, 0, 1),
    ]


def test_late_launches_follow_one_watermark(spark):
    rows = [(1, "x", 5_000), (2, None, 25_000), (3, "x", 9_999), (4, None, 4_000), (5, None, 3_000), (6, "x", 20_000)]
    found = sorted(late_per_channel(spark.createDataFrame(rows, "seq long, ch string, ts long"), 10_000).collect(), key=lambda r: r.ch or "")
    assert [tuple(r) for r in found] == [(None, 0, 10_000, 2, 22_000), ("x", 0, 10_000, 1, 15_001)]


def test_alert_summary(spark):
    end = NOON[0] + 31_000
    alerts = spark.createDataFrame([("m_1", "m", end)], "alert_id string, mid string, window_end long")
    actions = spark.createDataFrame(
        [("m", end - 30_000, 1, "p01", "coupon"), ("m", end - 1, 2, None, "addCart"), ("m", end, 3, "p01", "coupon"), ("n", end, 4, "p01", "coupon")],
        "mid string, ts long, seq long, area string, evid string",
    )
    provinces = spark.createDataFrame([(1, "p01", "North")], "province_id long, area_code string, name string")
    found = sorted(alert_daily_summary(alerts, actions, provinces).collect(), key=lambda r: r.area or "")
    assert [tuple(r) for r in found] == [
        ("1970-01-01", None, None, 1, 0, 0, None), ("1970-01-01", "p01", "North", 0, 3, 2, 2 / 3),
    ]


def test_item_funnel(spark):
    actions = spark.createDataFrame(
        [("5", NOON[0], "clickItem"), ("5", NOON[0], "coupon"), ("6", NOON[0], "addCart"), (None, NOON[0], "clickItem"), ("7", NOON[0], "addFavor")],
        "itemid string, ts long, evid string",
    )
    sold = spark.createDataFrame([("1970-01-01", "5", Decimal("1.5"), 2), ("1970-01-02", "5", Decimal("1.5"), 3)], "create_date string, sku_id string, price decimal(9,2), units long")
    assert sorted(tuple(r) for r in sku_funnel(actions, sold).collect()) == [
        ("1970-01-01", "5", 1, 0, 1, 2), ("1970-01-01", "6", 0, 1, 0, 0), ("1970-01-02", "5", 0, 0, 0, 3),
    ]
