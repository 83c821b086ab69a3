"""Expired orders: the stream gives the rows of a plain statement however entries are dealt over batches."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from shopstream.plans import changes
from shopstream.streaming import payments as SP
from tests.helpers import assert_same, data_dir, duck
from tests.test_sale_stream import SCHEMA, dealt


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_shuffled_entries_and_restart(spark, dataset):
    base = data_dir(dataset)
    log = spark.read.parquet(f"{base}/change_log.parquet")
    folder = dealt(log, F.pmod(F.xxhash64("seq"), F.lit(3)), 3)
    out = tempfile.mkdtemp(prefix="run-deadlines-")
    for _ in range(2):  # the second run finds nothing new
        root = SP.run_payment_watch(spark, folder, out, max_files_per_trigger=1)
        assert_same(SP.read_expired(spark, root), duck(base), changes.EXPIRED_ORDERS_SQL)


def entry(seq, minute, event, before=None, **after):
    """A made-up change of one order, minutes after 10:00 on the shop's clock."""
    time = dt.datetime(2026, 2, 14, 2) + dt.timedelta(minutes=minute)
    images = [list(image.items()) if image else None for image in (before, after)]
    return (seq, time, "ROWDATA", "shop", "order_info", event, [tuple(images)])


def test_deadlines_by_hand(spark):
    root = tempfile.mkdtemp(prefix="run-deadlines-hand-")

    def take(batch_id, *entries):
        SP.watch_payments(spark, spark.createDataFrame(list(entries), SCHEMA), root, batch_id)
        return {r.order_id: r.paid_ts and r.paid_ts.minute for r in SP.read_expired(spark, root).collect()}

    def order(seq, number, deadline):
        return entry(seq, 0, "INSERT", id=number, user_id="7", total_amount="1.00", expire_time=deadline)

    half_past = "2026-02-14 10:30:00"
    placed = [order(i, str(i), half_past) for i in range(1, 6)]
    assert take(0, *placed, order(8, "8", "2026-02-30 10:00:00"), order(9, "9", None), order(10, "10", half_past + "\n")) == {}
    at_deadline = entry(20, 30, "UPDATE", id="1", order_status="1002")
    assert take(1, at_deadline) == {}, "the clock has reached the deadline, not passed it"
    late = entry(21, 31, "UPDATE", id="2", order_status="1002")
    assert take(2, late) == {"2": 31, "3": None, "4": None, "5": None}
    assert take(2, late) == {"2": 31, "3": None, "4": None, "5": None}, "a batch that runs again changes nothing"
    cancelled = entry(11, 5, "DELETE", before={"id": "3"})
    in_time = entry(12, 29, "UPDATE", id="4", order_status="1002")
    other = entry(13, 10, "UPDATE", id="5", order_status="1003")
    assert take(3, cancelled, in_time, other) == {"2": 31, "5": None}, "late entries withdraw what they settle"
    assert take(4, order(30, "5", "2026-02-14 23:00:00")) == {"2": 31}, "a newer image moves the deadline"
    assert take(5, order(6, "6", half_past), *placed) == {"2": 31, "6": None}
