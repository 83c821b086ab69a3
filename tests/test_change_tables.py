"""Published change messages and keyed change tables equal the batch results, in any order of arrival."""

import tempfile

import pytest
from pyspark.sql import functions as F

from shopstream.operators import changes as C
from shopstream.operators import words as W
from shopstream.plans import activity, changes, streams
from shopstream.streaming import changes as SH
from tests.helpers import data_dir, spark_rows
from tests.test_sale_stream import dealt


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_shuffled_entries_over_batches(spark, dataset):
    base = data_dir(dataset)
    log = spark.read.parquet(f"{base}/change_log.parquet")
    folder = dealt(log, F.pmod(F.xxhash64("seq"), F.lit(3)), 3)
    out = tempfile.mkdtemp(prefix="run-changes-")
    for _ in range(2):  # the second run finds nothing new
        root = SH.run_change_tables(spark, folder, out, ["topics", "users", "orders"], max_files_per_trigger=1)
        for read, batch in ((SH.read_users, changes.current_users), (SH.read_orders, changes.current_orders),
                            (SH.read_messages, changes.flatten_db_changes)):
            found, want = read(spark, root), batch(spark, base)
            assert found.columns == want.columns and spark_rows(found) == spark_rows(want)


@pytest.mark.parametrize("stream, batch", [
    (streams.decode_launches, activity.decode_launches), (streams.decode_actions, activity.decode_actions),
])
def test_decoders_as_streams(spark, stream, batch):
    found, want = stream(spark, data_dir("odd")), batch(spark, data_dir("odd"))
    assert found.columns == want.columns and spark_rows(found) == spark_rows(want)


def test_messages_keep_nulls_and_last_values(spark):
    """The images are made up for the test."""
    schema = "seq long, row_pos int, topic string, change_ts timestamp, after array<struct<name: string, value: string>>"
    images = [[("a", "1"), ("a", 'é"\\\n'), ("B ", None), ("", "")], [], None]
    flat = spark.createDataFrame([(i, 0, "order", None, image) for i, image in enumerate(images)], schema)
    found = {r.seq: r.after for r in C.from_messages(C.to_messages(flat)).collect()}
    assert found == {0: {"a": 'é"\\\n', "B ": None, "": ""}, 1: {}, 2: None}


def test_word_lines_read_back(spark):
    counts = spark.createDataFrame([("", 3), ("a,1)", 2), ("(\t\r", 1), ("\\,", 10**12)], "word string, cnt long")
    path = f"{tempfile.mkdtemp(prefix='run-words-')}/lines"
    W.write_text_lines(counts, path)
    assert spark_rows(W.from_text_lines(spark.read.option("lineSep", "\n").text(path))) == spark_rows(counts)
