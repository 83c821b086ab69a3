"""Append-mode window streams emit each closed window once, with batch results.

The ticks are made up for the test; a far-future tick closes the last windows.
"""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shopstream.operators import ticks as T
from shopstream.plans import alerts, streams, ticks
from shopstream.streaming import windows as SW
from tests.helpers import data_dir, spark_rows
from tests.test_streams import split_table

SCHEMA = "line_no long, key string, ts long, n int"


def _files(spark, batches):
    folder = tempfile.mkdtemp(prefix="run-ticks-")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/b{i}")
    flat = f"{folder}/flat"
    os.makedirs(flat)
    for i in range(len(batches)):
        for f in os.listdir(f"{folder}/b{i}"):
            if f.endswith(".parquet"):
                os.replace(f"{folder}/b{i}/{f}", f"{flat}/{i:03d}-{f}")
    return flat


def _run(spark, build, folder, name):
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)
    query = SW.start_append(build(stream), name, tempfile.mkdtemp(prefix="run-ck-"))
    query.processAllAvailable()
    query.stop()
    return spark.table(name), query


def test_tumbling_members_stream(spark):
    first = [(1, "a", 1000, 1), (2, "a", 1000, 1), (3, "a", 4999, 1), (4, "b", 7000, 1)]
    second = [(5, "a", 5000, 1), (6, "a", 12_000, 1)]
    closing = [(7, "z", 1_000_000, 1)]
    folder = _files(spark, [first, second, closing])
    got, _ = _run(spark, SW.tumbling_members, folder, "tumbling_out")
    batch = T.tumbling_members(spark.createDataFrame(first + second, SCHEMA))
    assert spark_rows(got) == spark_rows(batch)


def test_sliding_and_sessions_stream(spark):
    rows = [(1, "a", 1000, 1), (2, "a", 2000, 1), (3, "a", 6000, 1), (4, "a", 10_001, 1)]
    closing = [(5, "z", 1_000_000, 1)]
    folder = _files(spark, [rows, closing])
    got, _ = _run(spark, SW.sliding_members, folder, "sliding_out")
    assert spark_rows(got) == spark_rows(T.sliding_members(spark.createDataFrame(rows, SCHEMA)))
    sess, _ = _run(spark, SW.tick_sessions, folder, "session_out")
    want = T.sessions(spark.createDataFrame(rows, SCHEMA))
    cols = ["key", "session_start", "session_end", "cnt", "sum_ts", "trace"]
    assert spark_rows(sess.select(*cols)) == spark_rows(want.select(*cols))


def test_late_rows_are_dropped_and_reported(spark):
    on_time = [(1, "a", 1000, 1), (2, "a", 20_000, 1)]
    filler = [(3, "a", 26_000, 1)]
    late = [(4, "a", 2000, 1), (5, "a", 30_000, 1)]
    closing = [(6, "z", 1_000_000, 1)]
    # Spark filters late rows against the watermark of the batch before the
    # previous one, so the late tick comes two batches after the one that
    # moved the watermark past its window.
    folder = _files(spark, [on_time, filler, late, closing])
    got, query = _run(spark, SW.tumbling_members, folder, "late_out")
    counts = {r["window_start"]: r["cnt"] for r in got.where(F.col("key") == "a").collect()}
    assert counts == {0: 1, 20_000: 1, 25_000: 1, 30_000: 1}
    assert SW.rows_dropped_by_watermark(query) >= 1


LAUNCH_SCHEMA = "seq long, ch string, ts long"


def test_channel_window_streams(spark):
    from shopstream.operators import channels as CH

    rows = [(1, "store", 1000), (2, "store", 9999), (3, None, 5000), (4, "app", 10_000)]
    closing = [(5, "late", 1_000_000)]
    folder = tempfile.mkdtemp(prefix="run-launch-")
    for i, part in enumerate([rows, closing]):
        spark.createDataFrame(part, LAUNCH_SCHEMA).coalesce(1).write.parquet(f"{folder}/b{i}")
    flat = f"{folder}/flat"
    os.makedirs(flat)
    for i in range(2):
        for f in os.listdir(f"{folder}/b{i}"):
            if f.endswith(".parquet"):
                os.replace(f"{folder}/b{i}/{f}", f"{flat}/{i:03d}-{f}")

    def run(build, name):
        stream = spark.readStream.schema(LAUNCH_SCHEMA).option("maxFilesPerTrigger", 1).parquet(flat)
        q = SW.start_append(build(stream), name, tempfile.mkdtemp(prefix="run-ck-"))
        q.processAllAvailable()
        q.stop()
        return spark.table(name)

    want = spark_rows(CH.channel_window_counts(spark.createDataFrame(rows, LAUNCH_SCHEMA)))
    assert spark_rows(run(SW.channel_counts, "channel_out")) == want
    assert spark_rows(run(lambda s: SW.channel_counts_sql(spark, s), "channel_sql_out")) == want


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_whole_streams_give_the_batch_windows(spark, dataset):
    base = data_dir(dataset)
    for job, batch in [
        (streams.channel_window_counts, alerts.channel_window_counts),
        (streams.channel_window_counts_sql, alerts.channel_window_counts_sql),
        (streams.tumbling_tick_members, ticks.tumbling_tick_members),
        (streams.sliding_tick_members, ticks.sliding_tick_members),
    ]:
        assert spark_rows(job(spark, base)) == spark_rows(batch(spark, base)), job.__name__


def test_windows_of_a_stream_in_many_batches(spark):
    """Ticks up to a minute late still count, in whichever batch they come."""
    folder = split_table(spark, data_dir("sf0.001"), "tick_lines", "line_no", 4)
    rows = SW.tick_stream(spark, folder, max_files_per_trigger=1)
    got = SW.run_to_end(rows, lambda r: SW.tumbling_members(r, SW.TICK_DELAY), tempfile.mkdtemp(prefix="run-end-"))
    assert spark_rows(got) == spark_rows(ticks.tumbling_tick_members(spark, data_dir("sf0.001")))
