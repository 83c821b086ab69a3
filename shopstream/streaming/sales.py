"""Streaming sale details: orders joined to lines within 300 s, enriched and stored.

Entries can reach the job in any order and any number of batches; the stored
sales are always those of a batch run over everything read so far.  Each batch

* stores its orders and lines, partitioned by the day of their commit, and
  its user versions, partitioned by a bucket of the user id;
* joins its orders and lines with the stored ones of the hours within reach.
  Files of a batch span few hours, so Parquet's statistics skip the others of
  the day, and no join state is held;
* stores the new pairs, partitioned by their place in the change log, and
  finds earlier pairs whose buyer has a new version that precedes them;
* enriches all these pairs with the buyer as of their place in the change log
  and upserts them, by ``order_detail_id``, into the sale table (partitioned
  by creation date) together with the search tokens and the token index.

Image rows that cannot be decoded (no id) go to a quarantine table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.functions.text import distinct_tokens
from shopstream.operators import changes as C
from shopstream.operators import sales as S
from shopstream.session import checkpoint_root
from shopstream.sources import keyed as K
from shopstream.sources.tables import CHANGE_LOG, stream_table
from shopstream.streaming.runner import run_batches

HOUR_SECONDS = 3600
#: Entries of the change log whose pairs share a partition.
SPAN = 1_000_000

TEXT, LONG, INT = T.StringType(), T.LongType(), T.IntegerType()


def schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(*f) for f in fields])


def side_schema(names: tuple[str, ...]) -> T.StructType:
    places = (("seq", LONG), ("row_pos", INT), ("change_ts", T.TimestampType()), ("hour", LONG), ("day", LONG))
    return schema(*((n, TEXT) for n in names), *places)


ORDER_SCHEMA = side_schema(S.ORDER_JOIN_FIELDS)
LINE_SCHEMA = side_schema(S.LINE_FIELDS)
USER_SCHEMA = schema(
    ("id", TEXT), ("seq", LONG), ("row_pos", INT), ("user_gender", TEXT), ("user_level", TEXT), ("birthday", TEXT),
    (K.BUCKET, INT),
)
PAIR_SCHEMA = schema(
    *((f"o_{f.name}", f.dataType) for f in ORDER_SCHEMA if f.name not in ("hour", "day")),
    *((f"d_{f.name}", f.dataType) for f in LINE_SCHEMA if f.name not in ("hour", "day")),
    ("span", LONG),
)
# The sale date is kept as it is; ``day`` is its partition, which cannot tell an empty text from null.
SALE_SCHEMA = schema(
    *((c, TEXT) for c in S.SALE_COLUMNS if c not in ("user_age", "sku_price")),
    ("user_age", INT), ("sku_price", T.DecimalType(18, 2)),
    ("_order", T.ArrayType(LONG)), ("tokens", T.ArrayType(TEXT)), ("day", TEXT),
)
INDEX_SCHEMA = schema(("token", TEXT), ("order_detail_id", TEXT), ("dt", TEXT), ("day", TEXT))
PAIR_PLACE = ("d_seq", "d_row_pos", "o_seq", "o_row_pos")
USER_FIELDS = ("id", "gender", "user_level", "birthday")
IMAGE_FIELDS = tuple(dict.fromkeys(S.ORDER_JOIN_FIELDS + S.LINE_FIELDS + USER_FIELDS))


def image_fields(changes: DataFrame) -> DataFrame:
    """One row per changed order, line and user with the fields that sales need of any of them."""
    flat = C.flatten_changes(changes, distinct_entries=False)
    return flat.select(*C.FLAT_COLUMNS, *[C.image_value(F.col("after"), n).alias(n) for n in IMAGE_FIELDS])


def images(rows: DataFrame, topic: str, names: tuple[str, ...]) -> DataFrame:
    """Rows of one topic with the named fields, their place in the change log, and hour and day of their commit."""
    hour = F.floor(F.unix_seconds("change_ts") / HOUR_SECONDS)
    return rows.where((F.col("topic") == topic) & F.col("id").isNotNull()).select(
        *names, "seq", "row_pos", "change_ts", hour.alias("hour"), F.floor(hour / 24).alias("day")
    )


def user_rows(rows: DataFrame) -> DataFrame:
    users = images(rows, C.USER_TOPIC, USER_FIELDS)
    return users.withColumnRenamed("gender", "user_gender").drop("change_ts", "hour", "day").withColumn(K.BUCKET, K.bucket("id"))


def quarantine_rows(rows: DataFrame) -> DataFrame:
    """Changed orders, lines and users whose after-image has no id."""
    return rows.where(F.col("id").isNull()).select("seq", "row_pos", "topic", F.lit("no_id").alias("reason"))


def user_intervals(spark: SparkSession, table: str, buckets: list[int]) -> DataFrame:
    """Stored versions of the users in ``buckets`` as intervals (see :func:`sales.user_intervals`)."""
    versions = K.read_versions(spark, table, USER_SCHEMA).where(F.col(K.BUCKET).isin(buckets))
    per_entry = versions.groupBy("id", "seq").agg(
        F.max_by(F.struct("user_gender", "user_level", "birthday"), "row_pos").alias("_v")
    )
    following = F.lead("seq").over(Window.partitionBy("id").orderBy("seq"))
    return per_entry.select("id", "seq", following.alias("next_seq"), "_v.*")


def new_pairs(
    spark: SparkSession, orders: DataFrame, lines: DataFrame, paths: dict, batch_id: int, bound_s: int
) -> DataFrame:
    """Pairs within the bound with at least one side from this batch.

    Stored orders and lines are read for the hours of the batch and those within the bound of them.
    """
    reach = -(-bound_s // HOUR_SECONDS)
    hours = K.values_of(orders.select("hour").unionByName(lines.select("hour")), "hour")
    near = sorted({h + k for h in hours for k in range(-reach, reach + 1)})
    days = sorted({h // 24 for h in near})

    def current(fresh: DataFrame, table: str, fields: T.StructType) -> DataFrame:
        rows = fresh.withColumn(K.BATCH, F.lit(batch_id).cast("bigint"))
        if batch_id:
            stored = K.read_versions(spark, paths[table], fields)
            within = F.col("day").isin(days) & F.col("hour").isin(near)
            rows = rows.unionByName(stored.where(within & (F.col(K.BATCH) < batch_id)))
        return K.latest(rows, ["id"], ["seq", "row_pos", K.BATCH])

    pairs = S.interval_pairs(current(orders, "orders", ORDER_SCHEMA), current(lines, "lines", LINE_SCHEMA), bound_s)
    fresh = pairs.where((F.col(f"o_{K.BATCH}") == batch_id) | (F.col(f"d_{K.BATCH}") == batch_id))
    return fresh.withColumn("span", F.floor(F.greatest("o_seq", "d_seq") / SPAN)).select(*PAIR_SCHEMA.names)


def outdated_pairs(spark: SparkSession, pairs_table: str, users: DataFrame, batch_id: int) -> DataFrame | None:
    """Earlier pairs that a user version of this batch precedes; None if there can be none.

    Versions that arrive in order have no later pairs, so only the last partition is read for them.
    """
    first = users.agg(F.min("seq")).head()[0]
    if first is None or batch_id == 0:
        return None
    stored = K.read_versions(spark, pairs_table, PAIR_SCHEMA).where(
        (F.col("span") >= first // SPAN) & (F.col(K.BATCH) < batch_id)
    )
    late = users.groupBy("id").agg(F.min("seq").alias("_first"))
    precedes = (F.col("o_user_id") == F.col("id")) & (F.greatest("o_seq", "d_seq") > F.col("_first"))
    return stored.join(late, precedes, "left_semi").drop(K.BATCH)


def store_batch(spark: SparkSession, changes: DataFrame, paths: dict, batch_id: int, bound_s: int) -> None:
    """Take one batch of change entries into the stored tables; a replay rewrites only its own rows."""
    store_rows(spark, image_fields(changes), paths, batch_id, bound_s)


def store_rows(spark: SparkSession, rows: DataFrame, paths: dict, batch_id: int, bound_s: int) -> None:
    """The same for the fields of a batch's images, which each of the tables reads."""
    rows = rows.persist()
    users = user_rows(rows).persist()
    orders, lines = images(rows, C.ORDER_TOPIC, S.ORDER_JOIN_FIELDS), images(rows, C.DETAIL_TOPIC, S.LINE_FIELDS)
    K.write_version(quarantine_rows(rows), paths["quarantine"], batch_id)
    K.write_version(users, paths["users"], batch_id, [K.BUCKET])
    K.write_version(orders, paths["orders"], batch_id, ["day"])
    K.write_version(lines, paths["lines"], batch_id, ["day"])

    pairs = new_pairs(spark, orders, lines, paths, batch_id, bound_s).persist()
    K.write_version(pairs, paths["pairs"], batch_id, ["span"])
    outdated = outdated_pairs(spark, paths["pairs"], users, batch_id)
    store_sales(spark, pairs if outdated is None else pairs.unionByName(outdated), paths, batch_id)
    for cached in (pairs, users, rows):
        cached.unpersist()


def store_sales(spark: SparkSession, pairs: DataFrame, paths: dict, batch_id: int) -> None:
    """Enrich pairs with their buyers and upsert them with their tokens."""
    buyers = user_intervals(spark, paths["users"], K.values_of(pairs, K.bucket("o_user_id")))
    sales = S.enrich_pairs(pairs, buyers, keep=PAIR_PLACE)
    place = F.array(*[F.col(c).cast("bigint") for c in PAIR_PLACE])
    rows = sales.select(
        *S.SALE_COLUMNS, place.alias("_order"), distinct_tokens("sku_name").alias("tokens"), F.col("dt").alias("day")
    )
    latest = K.latest(rows, ["order_detail_id"], ["_order"]).persist()
    K.write_version(latest, paths["sales"], batch_id, ["day"])
    index = latest.select(F.explode("tokens").alias("token"), "order_detail_id", "dt", "day")
    K.write_version(index, paths["index"], batch_id, ["day"])
    latest.unpersist()


def sale_job(spark: SparkSession, changes: DataFrame, out_dir: str, bound_s: int = S.JOIN_BOUND_SECONDS) -> dict:
    """Run the job on a stream of change entries until the available input is done; returns the table paths."""
    tables = {"sales": "sales", "index": "sale_tokens"}
    tables |= {name: name for name in ("orders", "lines", "users", "pairs", "quarantine")}
    paths = {name: f"{out_dir}/{table}" for name, table in tables.items()}

    def handle(batch: DataFrame, batch_id: int) -> None:
        store_rows(spark, batch, paths, batch_id, bound_s)

    run_batches(image_fields(changes), handle, f"{out_dir}/checkpoint", "sale_detail_build")
    return paths


def stored_sales(spark: SparkSession, table: str, day: str | None = None) -> DataFrame:
    """Stored sale rows with their tokens, one per ``order_detail_id``; one creation date only if given."""
    versions = K.read_versions(spark, table, SALE_SCHEMA)
    if day is not None:
        versions = versions.where(F.col("day") == day)
    return K.latest(versions, ["order_detail_id"], ["_order", K.BATCH])


def read_sales(spark: SparkSession, table: str) -> DataFrame:
    """Stored sale rows, one per ``order_detail_id`` (latest line and order versions)."""
    return stored_sales(spark, table).select(*S.SALE_COLUMNS)


def read_index(spark: SparkSession, index_table: str, sales_table: str) -> DataFrame:
    """Stored token index rows of the current sale rows (those written with the current version)."""
    current = stored_sales(spark, sales_table).select("order_detail_id", K.BATCH)
    index = K.read_versions(spark, index_table, INDEX_SCHEMA)
    return index.join(current, ["order_detail_id", K.BATCH], "left_semi").select("dt", "token", "order_detail_id")


def run_sale_build(spark: SparkSession, base_dir: str, out_dir: str, max_files_per_trigger: int | None = None) -> dict:
    """Run the job over ``change_log`` of ``base_dir``."""
    changes = stream_table(spark, base_dir, CHANGE_LOG, max_files_per_trigger=max_files_per_trigger)
    return sale_job(spark, changes, out_dir)


def shared_sale_table(spark: SparkSession, base_dir: str) -> dict:
    """The stored sale tables of ``base_dir``, which all jobs of an application share.

    The first call builds them; later ones only take in change entries that have come since.
    """
    source = hashlib.sha256(base_dir.rstrip("/").encode()).hexdigest()[:16]
    return run_sale_build(spark, base_dir, f"{checkpoint_root(spark)}/sales/{spark.sparkContext.applicationId}/{source}")
