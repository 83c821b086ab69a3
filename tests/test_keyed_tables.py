"""Keyed tables under a running job: buckets, compaction, signed changes; all rows are made up for the test."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from shopstream.operators.activity import first_launches
from shopstream.operators.reports import day_over_day
from shopstream.plans import activity, streams
from shopstream.sources import keyed as K
from shopstream.streaming import dau as SD
from shopstream.streaming import orders as SO
from tests.helpers import data_dir, spark_rows
from tests.test_streams import split_table

SCHEMA = "id string, seq long, row_pos int, create_date string, create_hour string, amount decimal(18,2)"


def test_job_resumes_after_compaction(spark):
    base = data_dir("sf0.01")
    files = split_table(spark, base, "log_posts", "post_id", 4)
    arrived = tempfile.mkdtemp(prefix="run-arrived-")
    os.makedirs(f"{arrived}/log_posts.parquet")
    out = tempfile.mkdtemp(prefix="run-compacted-")
    for name in sorted(os.listdir(f"{files}/log_posts.parquet")):
        if not name.endswith(".parquet"):
            continue
        shutil.copy(f"{files}/log_posts.parquet/{name}", f"{arrived}/log_posts.parquet/{name}")
        table = SD.run_dau_stream(spark, arrived, out, max_files_per_trigger=1)
        versions = K.read_versions(spark, table, SD.DAU_SCHEMA)
        last = versions.agg(F.max(K.BATCH)).head()[0]
        before = spark_rows(SD.read_dau(spark, table))
        K.compact_versions(spark, table, SD.DAU_SCHEMA, ["log_date", "mid"], last, ["log_date"])
        assert spark_rows(SD.read_dau(spark, table)) == before
        merged = K.read_versions(spark, table, SD.DAU_SCHEMA)
        assert merged.count() == len(before)
    want = first_launches(activity.launches(spark, base))
    assert spark_rows(SD.read_dau(spark, table)) == spark_rows(want)


def take(spark, root, batch_id, *orders):
    rows = spark.createDataFrame([(i, s, 0, d, h, a) for i, s, d, h, a in orders], SCHEMA.replace("decimal(18,2)", "string"))
    rows = rows.withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    SO.upsert_hours(spark, rows, f"{root}/ledger", f"{root}/hours", batch_id)
    hours = SO.read_hours(spark, f"{root}/hours").collect()
    return {(r.create_date, r.create_hour): (r.orders, r.gmv and float(r.gmv)) for r in hours}


def test_hourly_sums_follow_moved_and_repeated_orders(spark):
    root = tempfile.mkdtemp(prefix="run-hours-")
    assert take(spark, root, 0, ("1", 5, "2026-02-14", "09", "10.50"), ("2", 6, "2026-02-14", "09", None), ("3", 7, "", None, "1.00")) == {
        ("2026-02-14", "09"): (2, 10.5), ("", None): (1, 1.0)}
    moved = [("1", 8, "2026-02-15", "10", "11.00"), ("3", 9, "", None, "2.00"), ("4", 10, None, None, "9.00")]
    want = {("2026-02-14", "09"): (1, None), ("2026-02-15", "10"): (1, 11.0), ("", None): (1, 2.0)}
    assert take(spark, root, 1, *moved) == want
    assert take(spark, root, 1, *moved) == want, "a batch that runs again after a crash counts once"
    assert take(spark, root, 2, ("1", 5, "2026-02-14", "09", "10.50"), moved[1]) == want, "older and equal images change nothing"
    assert take(spark, root, 3, ("2", 11, "2026-02-15", "10", "1.00")) == {("2026-02-15", "10"): (2, 12.0), ("", None): (1, 2.0)}


def test_upsert_reads_only_touched_buckets(spark):
    path = f"{tempfile.mkdtemp(prefix='run-buckets-')}/ledger"
    rows = spark.range(2_000).select(F.col("id").cast("string"), F.lit(1).cast("long").alias("seq"))
    K.write_version(rows.select("*", K.bucket("id")), path, 0, [K.BUCKET])
    wanted = K.values_of(rows.where("id = '7'"), K.bucket("id"))
    schema = rows.select("*", K.bucket("id")).schema
    plan = K.read_versions(spark, path, schema).where(F.col(K.BUCKET).isin(wanted))
    assert len(wanted) == 1 and 20 < plan.count() < 150
    assert "PartitionFilters: [isnotnull(bucket" in plan._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [streams.serving_day_read, streams.dau_table_compaction])
def test_stored_launches_keep_all_columns(spark, job):
    assert job(spark, data_dir("sf0.001")).columns == SD.DAU_COLUMNS


def test_day_over_day_skips_texts_that_are_no_dates(spark):
    rows = [("m", "2026-02-14", 10), ("m", "2026-02-14T10:00", 99), ("m", "2026-02-15", 15), ("m", "2026-02-17", 1), ("m", "", 5)]
    out = day_over_day(spark.createDataFrame(rows, "metric string, dt string, value int")).collect()
    assert {r.dt: r.prev_value and float(r.prev_value) for r in out} == {
        "2026-02-14": None, "2026-02-14T10:00": None, "2026-02-15": 10.0, "2026-02-17": None, "": None}
