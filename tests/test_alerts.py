"""Alert and window-count jobs against DuckDB statements of the same results."""

import tempfile

import pytest
from pyspark.sql import functions as F

from shopstream.plans import alerts as P
from shopstream.sources import keyed as K
from shopstream.streaming import alerts as SA
from tests.helpers import assert_same, data_dir, duck

CASES = [
    (P.coupon_abuse_daily, P.COUPON_ABUSE_DAILY_SQL),
    (P.coupon_alert_windows, P.COUPON_ALERT_WINDOWS_SQL),
    (P.coupon_alerts_throttled, P.COUPON_ALERTS_THROTTLED_SQL),
    (P.top_coupon_items, P.TOP_COUPON_ITEMS_SQL),
    (P.action_minute_counts, P.ACTION_MINUTE_COUNTS_SQL),
    (P.late_action_rows, P.LATE_ACTION_ROWS_SQL),
    (P.channel_window_counts, P.CHANNEL_WINDOW_COUNTS_SQL),
    (P.channel_window_counts_sql, P.CHANNEL_WINDOW_COUNTS_SQL),
    (P.running_channel_counts, P.RUNNING_CHANNEL_COUNTS_SQL),
    (P.launch_jdbc_rows, P.LAUNCH_JDBC_ROWS_SQL),
    (P.active_accounts_sliding, P.ACTIVE_ACCOUNTS_SLIDING_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, dataset, job, sql):
    base = data_dir(dataset)
    assert_same(job(spark, base), duck(base), sql)


def test_stream_judges_only_windows_near_an_alert(spark):
    """Made-up actions: three accounts take coupons on device a, one on device b; clicks come late."""
    root = tempfile.mkdtemp(prefix="run-windows-")
    paths = {name: f"{root}/{name}" for name in ("actions", "windows", "alerts")}
    start = 1_771_041_600_000

    def take(batch_id, *rows):
        actions = spark.createDataFrame(list(rows), "seq long, mid string, uid string, evid string, itemid string, ts long")
        others = [F.lit(None).cast("string").alias(c) for c in ("appid", "area", "os", "type", "pgid", "npgid")]
        SA.check_batch(spark, actions.select("*", *others), paths, batch_id)
        windows = K.read_versions(spark, paths["windows"], SA.WINDOW_SCHEMA).where(F.col(K.BATCH) == batch_id)
        alerts = SA.read_alerts(spark, paths["alerts"])
        return {r.mid for r in windows.collect()}, {r.mid for r in alerts.collect()}

    coupons = [(i, "a", f"u{i}", "coupon", "9", start + 1000 * i) for i in range(3)]
    assert take(0, *coupons, (5, "b", "u1", "coupon", "9", start)) == ({"a"}, {"a"})
    assert take(1, (6, "b", "u1", "clickItem", "9", start + 1000)) == (set(), {"a"})
    assert take(2, (7, "a", "u1", "clickItem", "9", start + 1000)) == ({"a"}, set())
    assert SA.AL.judged_windows(spark.createDataFrame(coupons, "seq long, mid string, uid string, evid string, itemid string, ts long"),
                                SA.AL.WINDOW_MS, SA.AL.SLIDE_MS, F.max("seq").alias("last")).where("alerting").first()["last"] == 2
