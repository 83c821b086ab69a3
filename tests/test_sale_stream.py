"""The streaming sale build gives the batch result however its input is dealt over batches."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shopstream.plans import sales
from shopstream.streaming import sales as SS
from tests.helpers import data_dir, spark_rows


def dealt(changes, batch, batches: int) -> str:
    """A table folder with one file per value of ``batch`` (0 .. ``batches`` - 1), in that order of age."""
    folder = tempfile.mkdtemp(prefix="run-dealt-")
    os.makedirs(f"{folder}/change_log.parquet")
    for i in range(batches):
        part = f"{folder}/part{i}"
        changes.where(batch == i).coalesce(1).write.parquet(part)
        name = next(f for f in os.listdir(part) if f.endswith(".parquet"))
        target = f"{folder}/change_log.parquet/{i}.parquet"
        os.replace(f"{part}/{name}", target)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("files", [1, None])
def test_shuffled_entries_give_the_batch_result(spark, dataset, files):
    base = data_dir(dataset)
    log = spark.read.parquet(f"{base}/change_log.parquet")
    folder = dealt(log, F.pmod(F.xxhash64("seq"), F.lit(4)), 4)
    paths = SS.run_sale_build(spark, folder, tempfile.mkdtemp(prefix="run-shuffled-"), max_files_per_trigger=files)
    want = spark_rows(sales.sale_detail_rows(spark, base))
    assert want and spark_rows(SS.read_sales(spark, paths["sales"])) == want
    assert spark_rows(SS.read_index(spark, paths["index"], paths["sales"])) == spark_rows(sales.sale_token_index(spark, base))


@pytest.mark.parametrize("topics", [["order_info", "order_detail", "user_info"], ["user_info", "order_detail", "order_info"]])
def test_one_table_after_the_other(spark, topics):
    """Lines long after or before their orders, and users after all their sales."""
    base = data_dir("sf0.001")
    log = spark.read.parquet(f"{base}/change_log.parquet")
    place = F.coalesce(F.array_position(F.array(*map(F.lit, topics)), F.col("table_name")).cast("int") - 1, F.lit(0))
    folder = dealt(log, F.greatest(place, F.lit(0)), 3)
    out = tempfile.mkdtemp(prefix="run-topics-")
    paths = SS.run_sale_build(spark, folder, out, max_files_per_trigger=1)
    want = spark_rows(sales.sale_detail_rows(spark, base))
    assert spark_rows(SS.read_sales(spark, paths["sales"])) == want
    SS.run_sale_build(spark, folder, out, max_files_per_trigger=1)  # a restart finds nothing new
    assert spark_rows(SS.read_sales(spark, paths["sales"])) == want


def entry(seq, table, second, **values):
    """A made-up insert of one row."""
    image = [(name, value) for name, value in values.items()]
    time = dt.datetime(2026, 2, 14, 0, 59) + dt.timedelta(seconds=second)
    return (seq, time, "ROWDATA", "shop", table, "INSERT", [(None, image)])


SCHEMA = (
    "seq long, change_ts timestamp, entry_type string, db string, table_name string, event_type string, "
    "rows array<struct<before: array<struct<name: string, value: string>>, after: array<struct<name: string, value: string>>>>"
)


def test_bound_late_buyers_and_replays(spark):
    """300 s are within the bound and 301 s are not, over the hour; a buyer version counts from its place on."""
    line = {"sku_id": "5", "sku_name": "Red bolt", "order_price": "1.005", "sku_num": "1"}
    order = {"user_id": "7", "order_status": "1001"}
    lines = [entry(10, "order_detail", 0, id="a", order_id="1", **line), entry(11, "order_detail", 0, id="b", order_id="2", **line)]
    orders = [entry(20, "order_info", 300, id="1", create_time="", **order), entry(21, "order_info", 301, id="2", create_time=None, **order)]
    users = [entry(5, "user_info", 0, id="7", gender="F", user_level="1"), entry(15, "user_info", 0, id="7", gender="M", user_level="2"),
             entry(30, "user_info", 0, id="7", gender="F", user_level="3")]
    root = tempfile.mkdtemp(prefix="run-hand-")
    paths = {n: f"{root}/{n}" for n in ("sales", "index", "orders", "lines", "users", "pairs", "quarantine")}

    def take(batch_id, *entries):
        SS.store_batch(spark, spark.createDataFrame(list(entries), SCHEMA), paths, batch_id, 300)
        return [(r.order_detail_id, r.user_gender, r.user_level, r.dt) for r in SS.read_sales(spark, paths["sales"]).collect()]

    assert take(0, *lines) == []
    assert take(1, *orders) == [("a", None, None, "")]
    assert take(2, users[0], users[2]) == [("a", "F", "1", "")]
    assert take(3, users[1]) == [("a", "M", "2", "")]
    assert take(3, users[1]) == take(4, lines[0], orders[0]) == [("a", "M", "2", "")]
