"""What micro-batches of the change log hold: the fields that a job uses, however long the row images are."""

import tempfile

import pytest
from pyspark.sql import types as T

from shopstream.plans import sales, streams
from shopstream.streaming import orders as SO
from shopstream.streaming import payments as SP
from shopstream.streaming import sales as SS
from tests.test_sale_stream import SCHEMA, entry

JOBS = [
    (SS, streams.sale_word_reports),
    (SS, sales.search_page),
    (SP, streams.expired_orders_stream),
    (SO, streams.order_stream_load),
    (SO, streams.gmv_hourly_stream),
]


class Started(Exception):
    """Carries the stream of a job that was about to run."""


@pytest.mark.parametrize("module,job", JOBS, ids=[job.__name__ for _, job in JOBS])
def test_batches_hold_no_row_images(spark, monkeypatch, module, job):
    folder = tempfile.mkdtemp(prefix="run-images-")
    rows = [entry(1, "order_info", 0, id="1", order_comment="made-up comment " * 1000)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/change_log.parquet")

    def start(stream, *args):
        raise Started(stream)

    monkeypatch.setattr(module, "run_batches", start)
    with pytest.raises(Started) as started:
        job(spark, folder)
    stream = started.value.args[0]
    assert "id" in stream.columns
    assert not [f.name for f in stream.schema if isinstance(f.dataType, T.ArrayType)]
