"""Streaming jobs run over a whole input table, returning what they stored.

Each job reads its input table of ``base_dir`` as a file stream, processes
everything available (``availableNow``), and returns the stored table as
read back afterwards.  Checkpoints and tables go to a fresh folder under the
session's checkpoint folder (``spark.checkpoint.dir``); the sale tables, which
search reads too, are kept for the whole application.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators import logs as L
from shopstream.operators import search as Q
from shopstream.session import run_dir
from shopstream.streaming import alerts as SA
from shopstream.streaming import changes as SH
from shopstream.streaming import collector as SC
from shopstream.streaming import counters as SN
from shopstream.streaming import exports as SE
from shopstream.streaming import dau as SD
from shopstream.streaming import orders as SO
from shopstream.streaming import payments as SP
from shopstream.streaming import sales as SS
from shopstream.streaming import windows as SW

REPORT_DATE = "2026-02-14"


def dau_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """First launch per device and date, as the streaming upsert leaves it."""
    out = run_dir(spark, "dau_stream")
    return SD.read_dau(spark, SD.run_dau_stream(spark, base_dir, out))


def dau_table_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """The streamed first-launch table compacted to one row per key at a new location."""
    out = run_dir(spark, "dau_table_compaction")
    table = SD.run_dau_stream(spark, base_dir, out)
    return SD.compact_dau(spark, table, f"{out}/compacted")


def serving_day_read(spark: SparkSession, base_dir: str, day: str = REPORT_DATE) -> DataFrame:
    """One date of the streamed first-launch table, reading only that date's partition."""
    out = run_dir(spark, "serving_day_read")
    table = SD.run_dau_stream(spark, base_dir, out)
    return SD.read_dau(spark, table, day)


def order_stream_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The orders table as the streaming load leaves it."""
    out = run_dir(spark, "order_stream_load")
    orders_table, _ = SO.run_order_stream(spark, base_dir, out, hours=False)
    return SO.read_orders(spark, orders_table)


def gmv_hourly_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly order counts and GMV as the streaming job keeps them."""
    out = run_dir(spark, "gmv_hourly_stream")
    _, hours_table = SO.run_order_stream(spark, base_dir, out, hours=True)
    return SO.read_hours(spark, hours_table)


def expired_orders_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders not paid by their deadline, with the time of a late payment."""
    out = run_dir(spark, "expired_orders_stream")
    return SP.read_expired(spark, SP.run_payment_watch(spark, base_dir, out))


def coupon_alert_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The alerts table as the streaming alert job leaves it."""
    out = run_dir(spark, "coupon_alert_stream")
    paths = SA.run_alert_stream(spark, base_dir, out)
    return SA.read_alerts(spark, paths["alerts"])


def sale_detail_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sale table as the streaming join, enrichment and upsert leave it."""
    paths = SS.shared_sale_table(spark, base_dir)
    return SS.read_sales(spark, paths["sales"])


def sale_token_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """The token index stored with the streamed sale table."""
    paths = SS.shared_sale_table(spark, base_dir)
    return SS.read_index(spark, paths["index"], paths["sales"])


def collect_app_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routed messages as the collector job writes them (every raw post is also archived)."""
    out = run_dir(spark, "collect_app_logs")
    paths = SC.run_collector(spark, base_dir, out)
    return SC.read_messages(spark, paths["topics"])


def decode_launches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed launch records as the streaming decoder stores them; rejected posts go to a quarantine table."""
    paths = SC.run_decoder(spark, base_dir, L.STARTUP, run_dir(spark, "decode_launches"))
    return SC.read_decoded(spark, paths["rows"], L.LAUNCH_COLUMNS)


def decode_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed action records as the streaming decoder stores them; rejected posts go to a quarantine table."""
    paths = SC.run_decoder(spark, base_dir, L.EVENT, run_dir(spark, "decode_actions"))
    return SC.read_decoded(spark, paths["rows"], L.ACTION_COLUMNS)


def flatten_db_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """One message per changed row, as published to the topics."""
    return SH.read_messages(spark, SH.run_change_tables(spark, base_dir, run_dir(spark, "flatten_db_changes"), ["topics"]))


def current_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current version of every user, as merged into the keyed user table."""
    return SH.read_users(spark, SH.run_change_tables(spark, base_dir, run_dir(spark, "current_users"), ["users"]))


def current_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current state of every order, as merged into the keyed orders table."""
    return SH.read_orders(spark, SH.run_change_tables(spark, base_dir, run_dir(spark, "current_orders"), ["orders"]))


def running_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts as the streaming count holds them after the last trigger."""
    out = run_dir(spark, "running_word_count")
    return SN.read_counts(spark, SN.running_word_count(spark, base_dir, out), SN.WORD_SCHEMA, "word")


def running_channel_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Launch counts per channel as the streaming job stores them."""
    out = run_dir(spark, "running_channel_counts")
    return SN.read_counts(spark, SN.running_channel_count(spark, base_dir, out), SN.CHANNEL_SCHEMA, "ch")


def launch_document_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Launch documents as appended to the document folder."""
    out = run_dir(spark, "launch_document_append")
    return SE.read_docs(spark, SE.run_document_append(spark, base_dir, out))


def channel_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Launches per channel and 10-second window, each written once after the window closed."""
    launches = SW.launch_stream(spark, base_dir)
    return SW.run_to_end(launches, lambda rows: SW.channel_counts(rows, SW.POST_DELAY), run_dir(spark, "channel_window_counts"))


def channel_window_counts_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same counts by one SQL statement over the launch stream as a table."""
    return SW.run_to_end(
        SW.launch_stream(spark, base_dir),
        lambda rows: SW.channel_counts_sql(spark, rows, delay=SW.POST_DELAY),
        run_dir(spark, "channel_window_counts_sql"),
    )


def tumbling_tick_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct tick members per key and 5-second window, each written once after the window closed."""
    ticks = SW.tick_stream(spark, base_dir)
    return SW.run_to_end(ticks, lambda rows: SW.tumbling_members(rows, SW.TICK_DELAY), run_dir(spark, "tumbling_tick_members"))


def sliding_tick_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct tick members per key in 4-second windows sliding by 2 seconds, each written once."""
    ticks = SW.tick_stream(spark, base_dir)
    return SW.run_to_end(ticks, lambda rows: SW.sliding_members(rows, SW.TICK_DELAY), run_dir(spark, "sliding_tick_members"))


def sale_word_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search reports for every item-name word and date, stored by date."""
    path = run_dir(spark, "sale_word_reports")
    reports = Q.word_reports(SS.stored_sales(spark, SS.shared_sale_table(spark, base_dir)["sales"]))
    reports.withColumn("day", F.col("dt")).hint("rebalance", "day").write.partitionBy("day").parquet(path)
    return spark.read.schema(reports.schema).parquet(path).select(*reports.columns)
