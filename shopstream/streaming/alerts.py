"""Streaming coupon alerts: sliding windows checked per micro-batch, throttled per minute.

Each micro-batch decodes action posts (undecodable ones go to a quarantine
table) and appends the actions to an action store partitioned by UTC day.
The windows the batch touches, ``(mid, window_start)``, are re-checked from
the stored actions of those devices and days, so late actions are checked
with everything that came before them.  Checked windows are written as new
versions of a window table (an alerting window, or a tombstone when a late
click cleared it), and the alert of every touched ``<mid>_<minute>`` id is
re-derived from the current windows of that minute and written to the
alerts table, keyed by alert id.

All writes are versioned by batch id, so replays after a restart rewrite
exactly their own files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.functions.time import MS_PER_DAY, floor_div
from shopstream.operators import alerts as AL
from shopstream.operators import logs as L
from shopstream.sources import keyed as K
from shopstream.sources.tables import LOG_POSTS, stream_table
from shopstream.streaming.runner import run_batches

ACTION_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in ("mid", "uid", "appid", "area", "os", "type", "evid", "pgid", "npgid", "itemid")]
    + [T.StructField("ts", T.LongType()), T.StructField("day", T.LongType())]
)
STRS = T.ArrayType(T.StringType())
WINDOW_SCHEMA = T.StructType(
    [T.StructField("mid", T.StringType()), T.StructField("window_start", T.LongType()),
     T.StructField("window_end", T.LongType()), T.StructField("alerting", T.BooleanType()),
     T.StructField("uids", STRS), T.StructField("item_ids", STRS), T.StructField("events", STRS),
     T.StructField("day", T.LongType())]
)
ALERT_SCHEMA = T.StructType(
    [T.StructField("alert_id", T.StringType()), T.StructField("mid", T.StringType()),
     T.StructField("window_end", T.LongType()), T.StructField("uids", STRS),
     T.StructField("item_ids", STRS), T.StructField("events", STRS),
     T.StructField("alerting", T.BooleanType()), T.StructField("day", T.LongType())]
)
ALERT_COLUMNS = ("alert_id", "mid", "window_end", "uids", "item_ids", "events")


def _day(ms) -> F.Column:
    return floor_div(ms, MS_PER_DAY)


def check_batch(spark: SparkSession, actions: DataFrame, paths: dict, batch_id: int,
                size_ms: int = AL.WINDOW_MS, slide_ms: int = AL.SLIDE_MS) -> None:
    store, windows_t, alerts_t = paths["actions"], paths["windows"], paths["alerts"]
    K.write_version(actions.withColumn("day", _day(F.col("ts"))), store, batch_id, ["day"])
    stored = K.read_versions(spark, store, ACTION_SCHEMA).where(F.col(K.BATCH) <= batch_id)
    is_new = F.col(K.BATCH) == batch_id
    fresh = stored.where(is_new)
    # The windows of an action begin and end less than their length away from it.
    reach = F.array(_day(F.col("ts") - size_ms), _day(F.col("ts") + size_ms))
    days = K.values_of(fresh.select(F.explode(reach).alias("day")), "day")
    if not days:
        return
    # Coupon accounts per bucket only grow as actions arrive, so a window that
    # cannot alert now never alerted before: only windows near a possible
    # alert are checked, and of those the ones with a new action are written.
    known = stored.where(F.col("day").isin(days)).join(fresh.select("mid").distinct(), "mid", "left_semi")
    judged = AL.judged_windows(known, size_ms, slide_ms, F.bool_or(is_new).alias("touched")).where("touched")
    evidence = [F.when(F.col("alerting"), F.col(c)).alias(c) for c in ("uids", "item_ids", "events")]
    checked = judged.select("mid", "window_start", "window_end", "alerting", *evidence, _day(F.col("window_end")).alias("day"))
    K.write_version(checked, windows_t, batch_id, ["day"])
    # Windows and alerts are both partitioned by the day of the window
    # end, so all windows of one alert id share a partition.
    windows = K.read_versions(spark, windows_t, WINDOW_SCHEMA).where(F.col(K.BATCH) <= batch_id)
    windows = windows.withColumn("alert_id", AL.alert_id(F.col("mid"), F.col("window_end")))
    ids = windows.where(is_new).select("alert_id", "mid", "day").distinct()
    current = K.latest(windows.where(F.col("day").isin(K.values_of(windows.where(is_new), "day"))), ["mid", "window_start"])
    live = AL.throttle(current.where("alerting").join(ids.select("alert_id"), "alert_id", "left_semi"))
    out = ids.join(live.drop("mid"), "alert_id", "left").select(
        "alert_id", "mid", "window_end", "uids", "item_ids", "events",
        F.col("window_end").isNotNull().alias("alerting"), "day",
    )
    K.write_version(out, alerts_t, batch_id, ["day"])


def alert_job(spark: SparkSession, posts: DataFrame, out_dir: str):
    paths = {
        "actions": f"{out_dir}/actions",
        "windows": f"{out_dir}/windows",
        "alerts": f"{out_dir}/alerts",
        "quarantine": f"{out_dir}/quarantine",
    }

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = L.decode_posts(batch).persist()
        decoded = L.split_decoded(parsed, L.EVENT, distinct_posts=False)
        K.write_version(decoded.rejects, paths["quarantine"], batch_id)
        check_batch(spark, decoded.rows, paths, batch_id)
        parsed.unpersist()

    run_batches(posts, handle, f"{out_dir}/checkpoint", "coupon_alert_stream")
    return paths


def read_alerts(spark: SparkSession, table: str) -> DataFrame:
    """Current alerts, one per alert id."""
    latest = K.latest(K.read_versions(spark, table, ALERT_SCHEMA), ["alert_id"])
    return latest.where("alerting").select(*ALERT_COLUMNS)


def run_alert_stream(spark: SparkSession, base_dir: str, out_dir: str, max_files_per_trigger: int | None = None) -> dict:
    posts = stream_table(spark, base_dir, LOG_POSTS, "post_id", "recv_ts", "body",
                         max_files_per_trigger=max_files_per_trigger)
    return alert_job(spark, posts, out_dir)
