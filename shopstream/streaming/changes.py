"""Database changes on a stream: rows published to topics, and keyed tables of users and orders.

Each table takes only what a micro-batch holds: newer versions of its keys are
added, and readers keep the greatest ``(seq, row_pos)`` per key.  Entries can
therefore arrive late or twice.  Deleted orders keep a row that says so.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shopstream.operators import changes as C
from shopstream.sources import keyed as K
from shopstream.sources.tables import CHANGE_LOG, stream_table
from shopstream.streaming.runner import run_batches

MESSAGE_SCHEMA = "seq long, row_pos int, change_ts timestamp, value string, topic string"
USER_SCHEMA = ", ".join(f"{c} string" for c in C.USER_FIELDS) + ", seq long, row_pos int, bucket int"
ORDER_SCHEMA = (
    "id string, is_delete boolean, user_id string, province_id string, order_status string, amount decimal(18,2), "
    "create_time string, operate_time string, seq long, row_pos int, bucket int"
)
PLACE = ["seq", "row_pos"]


def store_changes(changes: DataFrame, root: str, tables: Sequence[str], batch_id: int) -> None:
    """Carry a batch of change entries into the named tables (``topics``, ``users``, ``orders``) under ``root``."""
    flat = C.flatten_changes(changes, distinct_entries=False)
    if "topics" in tables:
        K.write_version(C.to_messages(flat), f"{root}/topics", batch_id, ["topic"])
    if "users" in tables:
        users = C.latest_images(flat, C.USER_TOPIC, C.USER_FIELDS).drop("change_ts")
        K.write_version(users.withColumn(K.BUCKET, K.bucket("id")), f"{root}/users", batch_id, [K.BUCKET])
    if "orders" in tables:
        orders = C.latest_order_events(changes).withColumn(K.BUCKET, K.bucket("id"))
        K.write_version(orders, f"{root}/orders", batch_id, [K.BUCKET])


def run_change_tables(
    spark: SparkSession, base_dir: str, out_dir: str, tables: Sequence[str], max_files_per_trigger: int | None = None
) -> str:
    """Run the job over ``change_log`` of ``base_dir``; returns the folder of its tables."""
    changes = stream_table(spark, base_dir, CHANGE_LOG, max_files_per_trigger=max_files_per_trigger)
    root = f"{out_dir}/tables"
    run_batches(changes, lambda batch, n: store_changes(batch, root, tables, n), f"{out_dir}/checkpoint", "change_tables")
    return root


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return K.read_versions(spark, path, T.StructType.fromDDL(schema))


def read_messages(spark: SparkSession, root: str) -> DataFrame:
    """Published rows, each once: ``seq, row_pos, topic, change_ts, after``."""
    return C.from_messages(K.latest(_stored(spark, f"{root}/topics", MESSAGE_SCHEMA), PLACE))


def read_users(spark: SparkSession, root: str) -> DataFrame:
    return K.latest(_stored(spark, f"{root}/users", USER_SCHEMA), ["id"], PLACE).select(*C.USER_FIELDS, "seq")


def read_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders that are not deleted."""
    latest = K.latest(_stored(spark, f"{root}/orders", ORDER_SCHEMA), ["id"], PLACE)
    return latest.where("not is_delete").select(*C.ORDER_STATE_COLUMNS)
