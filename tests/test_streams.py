"""Streaming jobs equal their batch definitions, in one batch and in many."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shopstream.plans import activity, alerts, changes, streams
from shopstream.streaming import alerts as SA
from shopstream.streaming import dau as SD
from shopstream.streaming import orders as SO
from shopstream.streaming import sales as SS
from shopstream.streaming import collector as SC
from shopstream.streaming import counters as SN
from tests.helpers import data_dir, spark_rows


def split_table(spark, src_dir: str, name: str, key: str, parts: int) -> str:
    """Copy one table into ``parts`` files, each a slice of ``key`` order, for a multi-batch stream."""
    out = tempfile.mkdtemp(prefix="run-split-")
    df = spark.read.parquet(f"{src_dir}/{name}.parquet")
    lo, hi = df.agg(F.min(key), F.max(key)).first()
    step = (hi - lo) // parts + 1
    folder = f"{out}/{name}.parquet"
    os.makedirs(folder)
    for i in range(parts):
        chunk = df.where((F.col(key) >= lo + i * step) & (F.col(key) < lo + (i + 1) * step))
        chunk.coalesce(1).write.parquet(f"{folder}/part{i:03d}")
    # A file source reads a flat folder: move the single files up one level.
    for i in range(parts):
        sub = f"{folder}/part{i:03d}"
        for f in os.listdir(sub):
            if f.endswith(".parquet"):
                os.replace(f"{sub}/{f}", f"{folder}/{i:03d}-{f}")
    return out


def test_dau_stream_equals_batch(spark):
    base = data_dir("sf0.01")
    want = spark_rows(activity.dau_hourly(spark, base))
    got_table = streams.dau_stream(spark, base)
    got = spark_rows(got_table.groupBy("log_date", "log_hour").count())
    assert got == want


def test_dau_stream_many_batches_and_replay(spark):
    base = data_dir("sf0.01")
    split = split_table(spark, base, "log_posts", "post_id", 4)
    out = tempfile.mkdtemp(prefix="run-dau-")
    table = SD.run_dau_stream(spark, split, out, max_files_per_trigger=1)
    first = spark_rows(SD.read_dau(spark, table))
    # A restart from the same checkpoint finds nothing new and changes nothing.
    SD.run_dau_stream(spark, split, out, max_files_per_trigger=1)
    assert spark_rows(SD.read_dau(spark, table)) == first
    from shopstream.operators import activity as A
    batch = spark_rows(A.first_launches(activity.launches(spark, base)))
    assert first == batch


def test_order_stream_many_batches(spark):
    base = data_dir("odd")
    split = split_table(spark, base, "change_log", "seq", 3)
    out = tempfile.mkdtemp(prefix="run-orders-")
    orders_t, hours_t = SO.run_order_stream(spark, split, out, max_files_per_trigger=1)
    assert spark_rows(SO.read_orders(spark, orders_t)) == spark_rows(changes.order_rows(spark, base))
    assert spark_rows(SO.read_hours(spark, hours_t)) == spark_rows(changes.gmv_hourly(spark, base))


def test_alert_stream_many_batches(spark):
    base = data_dir("sf0.01")
    split = split_table(spark, base, "log_posts", "post_id", 3)
    out = tempfile.mkdtemp(prefix="run-alerts-")
    paths = SA.run_alert_stream(spark, split, out, max_files_per_trigger=1)
    want = spark_rows(alerts.coupon_alerts_throttled(spark, base))
    assert want
    assert spark_rows(SA.read_alerts(spark, paths["alerts"])) == want


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_sale_stream_equals_batch(spark, dataset):
    from shopstream.plans import sales
    base = data_dir(dataset)
    want = spark_rows(sales.sale_detail_rows(spark, base))
    assert want
    assert spark_rows(streams.sale_detail_build(spark, base)) == want


def test_sale_stream_many_batches(spark):
    from shopstream.plans import sales
    base = data_dir("sf0.01")
    split = split_table(spark, base, "change_log", "seq", 4)
    out = tempfile.mkdtemp(prefix="run-sales-")
    paths = SS.run_sale_build(spark, split, out, max_files_per_trigger=1)
    assert spark_rows(SS.read_sales(spark, paths["sales"])) == spark_rows(sales.sale_detail_rows(spark, base))
    index = spark_rows(SS.read_index(spark, paths["index"], paths["sales"]))
    assert index == spark_rows(sales.sale_token_index(spark, base))


def test_collector_stream(spark):
    base = data_dir("odd")
    split = split_table(spark, base, "log_posts", "post_id", 3)
    out = tempfile.mkdtemp(prefix="run-collect-")
    paths = SC.run_collector(spark, split, out, max_files_per_trigger=1)
    got = SC.read_messages(spark, paths["topics"])
    want = activity.collect_app_logs(spark, base)
    assert spark_rows(got.drop("message")) == spark_rows(want.drop("message"))
    # The archive keeps every raw post, valid or not, repeated rows included.
    raw = spark.read.parquet(f"{base}/log_posts.parquet")
    assert SC.read_archive(spark, paths["archive"]).count() == raw.count()


def test_decoder_stream_quarantine(spark):
    base = data_dir("odd")
    split = split_table(spark, base, "log_posts", "post_id", 2)
    out = tempfile.mkdtemp(prefix="run-decode-")
    paths = SC.run_decoder(spark, split, "startup", out, max_files_per_trigger=1)
    from shopstream.operators import logs as L
    got = SC.read_decoded(spark, paths["rows"], L.LAUNCH_COLUMNS)
    assert spark_rows(got) == spark_rows(activity.decode_launches(spark, base))
    reasons = {r["reason"] for r in SC.quarantine_counts(spark, paths["quarantine"]).collect()}
    assert {"null_body", "not_object"} <= reasons


def test_running_counts_streams(spark):
    from shopstream.plans import ticks
    base = data_dir("odd")
    assert spark_rows(streams.running_word_count(spark, base)) == spark_rows(ticks.running_word_count(spark, base))
    split = split_table(spark, base, "log_posts", "post_id", 3)
    out = tempfile.mkdtemp(prefix="run-channels-")
    table = SN.running_channel_count(spark, split, out, max_files_per_trigger=1)
    got = SN.read_counts(spark, table, SN.CHANNEL_SCHEMA, "ch")
    assert spark_rows(got) == spark_rows(alerts.running_channel_counts(spark, base))


def test_document_append_stream(spark):
    import json
    base = data_dir("sf0.01")
    got = {r["seq"]: json.loads(r["doc"]) for r in streams.launch_document_append(spark, base).collect()}
    want = {r["seq"]: json.loads(r["doc"]) for r in alerts.launch_documents(spark, base).collect()}
    assert got and got == want


def test_order_and_alert_streams_restart_cleanly(spark):
    base = data_dir("odd")
    split = split_table(spark, base, "change_log", "seq", 2)
    out = tempfile.mkdtemp(prefix="run-orders-restart-")
    orders_t, hours_t = SO.run_order_stream(spark, split, out, max_files_per_trigger=1)
    before = (spark_rows(SO.read_orders(spark, orders_t)), spark_rows(SO.read_hours(spark, hours_t)))
    SO.run_order_stream(spark, split, out, max_files_per_trigger=1)
    assert (spark_rows(SO.read_orders(spark, orders_t)), spark_rows(SO.read_hours(spark, hours_t))) == before

    posts = split_table(spark, data_dir("sf0.01"), "log_posts", "post_id", 2)
    out = tempfile.mkdtemp(prefix="run-alerts-restart-")
    paths = SA.run_alert_stream(spark, posts, out, max_files_per_trigger=1)
    first = spark_rows(SA.read_alerts(spark, paths["alerts"]))
    SA.run_alert_stream(spark, posts, out, max_files_per_trigger=1)
    assert spark_rows(SA.read_alerts(spark, paths["alerts"])) == first


def test_replayed_batch_rewrites_only_itself(spark):
    base = data_dir("odd")
    posts = activity.posts(spark, base)
    from shopstream.operators import logs as L

    launches = L.decode_launches(posts, distinct_posts=False).rows
    early, late = launches.where(F.col("seq") % 2 == 0), launches.where(F.col("seq") % 2 == 1)
    out = tempfile.mkdtemp(prefix="run-replay-")
    table = f"{out}/dau"
    SD.upsert_first_launches(spark, early, table, 0)
    SD.upsert_first_launches(spark, late, table, 1)
    once = spark_rows(SD.read_dau(spark, table))
    # Batch 1 handled again after a crash: same id, same rows.
    SD.upsert_first_launches(spark, late, table, 1)
    assert spark_rows(SD.read_dau(spark, table)) == once
    from shopstream.operators import activity as A

    assert once == spark_rows(A.first_launches(launches))

    changes_df = spark.read.parquet(f"{base}/change_log.parquet")
    orders_t, hours_t = f"{out}/orders", f"{out}/hours"
    a, b = changes_df.where(F.col("seq") % 2 == 0), changes_df.where(F.col("seq") % 2 == 1)
    SO.upsert_orders(spark, a, orders_t, hours_t, 0)
    SO.upsert_orders(spark, b, orders_t, hours_t, 1)
    SO.upsert_orders(spark, b, orders_t, hours_t, 1)
    assert spark_rows(SO.read_orders(spark, orders_t)) == spark_rows(changes.order_rows(spark, base))
    assert spark_rows(SO.read_hours(spark, hours_t)) == spark_rows(changes.gmv_hourly(spark, base))


def test_collector_keeps_last_value_of_repeated_fields(spark):
    import datetime as dt
    import json

    # Made-up posts whose bodies repeat a field name, at the top level and nested.
    folder = tempfile.mkdtemp(prefix="run-dupkeys-")
    rows = [
        (1, dt.datetime(2026, 2, 14, 1, 0, 0), '{"type":"startup","mid":"a","mid":"b","ts":5}'),
        (2, dt.datetime(2026, 2, 14, 1, 0, 1), '{"type":"event","x":{"k":1,"k":2}}'),
    ]
    spark.createDataFrame(rows, "post_id long, recv_ts timestamp, body string").coalesce(1).write.parquet(
        f"{folder}/log_posts.parquet"
    )
    out = tempfile.mkdtemp(prefix="run-dupkeys-out-")
    paths = SC.run_collector(spark, folder, out)
    got = {r["post_id"]: json.loads(r["message"]) for r in SC.read_messages(spark, paths["topics"]).collect()}
    assert got[1]["mid"] == "b" and got[2]["x"] == {"k": 2}
    assert spark.conf.get("spark.sql.mapKeyDedupPolicy") != "LAST_WIN"
