"""Captured database changes: routing, flattening and keyed current state.

A change entry carries the table, the event type and the changed rows, each
with a ``before`` and an ``after`` image given as name/value text pairs.
Entries are routed to topics (orders, order lines, users), flattened to one
message per changed row and merged into current-state tables.

"Latest" always means the greatest ``(seq, row_pos)``: the commit position of
the entry and the row's position in it.  Latest-per-key is computed with
``max_by`` in a grouped aggregate, which combines map-side, so redelivered
copies of an entry cost nothing and hot keys do not pile up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.text import create_date, create_hour, mask_phone, money

ROWDATA = "ROWDATA"
SHOP_DB = "shop"
ORDER_TOPIC = "order"
DETAIL_TOPIC = "order_detail"
USER_TOPIC = "user"

ORDER_TABLE = "order_info"
DETAIL_TABLE = "order_detail"
USER_TABLE = "user_info"


def _topic() -> Column:
    t, e = F.col("table_name"), F.col("event_type")
    data = (F.col("entry_type") == ROWDATA) & (F.col("db") == SHOP_DB)
    return (
        F.when(data & (t == ORDER_TABLE) & (e == "INSERT"), F.lit(ORDER_TOPIC))
        .when(data & (t == DETAIL_TABLE) & (e == "INSERT"), F.lit(DETAIL_TOPIC))
        .when(data & (t == USER_TABLE) & e.isin("INSERT", "UPDATE"), F.lit(USER_TOPIC))
    )


def with_topic(changes: DataFrame) -> DataFrame:
    """Add ``topic``: null for entries that are sent nowhere."""
    return changes.withColumn("topic", _topic())


def routable(changes: DataFrame) -> DataFrame:
    """Entries that can have a topic; plain column predicates, pushed to the Parquet scan."""
    return changes.where(
        (F.col("entry_type") == ROWDATA)
        & (F.col("db") == SHOP_DB)
        & F.col("table_name").isin(ORDER_TABLE, DETAIL_TABLE, USER_TABLE)
        & F.col("event_type").isin("INSERT", "UPDATE")
    )


def route_changes(changes: DataFrame, distinct_entries: bool = True) -> DataFrame:
    """Kept entries, one per seq: ``seq, change_ts, topic, n_rows``.

    Kept are row-data entries of the shop database: order inserts, order-line
    inserts, and user inserts and updates.  Everything else, every delete
    included, is dropped.
    """
    kept = with_topic(routable(changes)).where(F.col("topic").isNotNull())
    out = kept.select(
        "seq",
        "change_ts",
        "topic",
        F.when(F.col("rows").isNotNull(), F.size("rows")).cast("int").alias("n_rows"),
    )
    return out.dropDuplicates(["seq"]) if distinct_entries else out


def dropped_counts(changes: DataFrame) -> DataFrame:
    """Entries sent nowhere, counted per table and event type (one per seq)."""
    dropped = with_topic(changes).where(F.col("topic").isNull()).dropDuplicates(["seq"])
    return dropped.groupBy("table_name", "event_type").agg(F.count(F.lit(1)).alias("entries"))


def image_map(image: Column) -> Column:
    """A row image (array of name/value pairs) as a map; a repeated name keeps its last value.

    The image is scanned from the end and a pair is kept when no later pair
    has its name.  Pairs with a null name cannot be map keys and are left out.
    """
    rev = F.reverse(image)
    kept = F.filter(
        rev,
        lambda e, i: e["name"].isNotNull()
        & ~F.exists(F.slice(rev, 1, i), lambda x: x["name"].eqNullSafe(e["name"])),
    )
    entries = F.transform(F.reverse(kept), lambda e: F.struct(e["name"].alias("key"), e["value"].alias("value")))
    return F.map_from_entries(entries)


def image_value(image: Column, name: str) -> Column:
    """The value of column ``name`` in a row image; a repeated name gives its last value.

    Built from array functions that run in generated code, one linear scan per
    field; fields read side by side share the reversed image.  A missing name
    or a null image gives null.
    """
    pos = F.array_position(F.reverse(image.getField("name")), F.lit(name))
    return F.get(F.reverse(image.getField("value")), (pos - 1).cast("int"))


def explode_rows(entries: DataFrame, *keep: str, images: tuple[str, ...] = ("before", "after")) -> DataFrame:
    """One row per element of ``rows``: ``row_pos`` (0-based) and the requested row images.

    Images stay arrays of name/value pairs (read fields with
    :func:`image_value`).  Only the requested images are read, so an
    after-image job never reads the before-images (nested column pruning).
    """
    if images == ("after",):
        exploded = entries.select(*keep, F.posexplode(F.col("rows").getField("after")).alias("row_pos", "after"))
        return exploded.select(*keep, F.col("row_pos").cast("int").alias("row_pos"), "after")
    exploded = entries.select(*keep, F.posexplode("rows").alias("row_pos", "_r"))
    return exploded.select(
        *keep,
        F.col("row_pos").cast("int").alias("row_pos"),
        *[F.col("_r").getField(i).alias(i) for i in images],
    )


def flatten_changes(changes: DataFrame, distinct_entries: bool = True) -> DataFrame:
    """One row per changed row of a kept entry: ``seq, row_pos, topic, change_ts, after``.

    ``after`` is the after-image as name/value pairs; :func:`as_messages`
    turns it into the published name-to-value map.
    """
    kept = with_topic(routable(changes)).where(F.col("topic").isNotNull())
    flat = explode_rows(kept, "seq", "topic", "change_ts", images=("after",))
    return flat.dropDuplicates(["seq", "row_pos"]) if distinct_entries else flat


FLAT_COLUMNS = ("seq", "row_pos", "topic", "change_ts")


def as_messages(flat: DataFrame) -> DataFrame:
    """Flattened rows with ``after`` as a map of column name to value text."""
    return flat.select(*FLAT_COLUMNS, image_map(F.col("after")).alias("after"))


def to_messages(flat: DataFrame) -> DataFrame:
    """Flattened rows as JSON objects of strings in ``value``, keyed by their topic."""
    return flat.select(*FLAT_COLUMNS, F.to_json(image_map(F.col("after")), {"ignoreNullFields": "false"}).alias("value"))


def from_messages(messages: DataFrame) -> DataFrame:
    """The rows that :func:`to_messages` wrote, ``after`` as a map again."""
    return messages.select(*FLAT_COLUMNS, F.from_json("value", "map<string,string>").alias("after"))


def _latest(df: DataFrame, key: str, fields: Sequence[Column]) -> DataFrame:
    agg = df.groupBy(key).agg(F.max_by(F.struct(*fields), F.struct("seq", "row_pos")).alias("_v"))
    return agg.select(key, "_v.*")


def _get(name: str, image: str = "after") -> Column:
    return image_value(F.col(image), name)


def topic_images(flat: DataFrame, topic: str, names: Sequence[str]) -> DataFrame:
    """The named fields (``id`` among them) of every after-image of one topic with an id, and its place and time."""
    rows = flat.where(F.col("topic") == topic).select(*[_get(n).alias(n) for n in names], "seq", "row_pos", "change_ts")
    return rows.where(F.col("id").isNotNull())


def latest_per_id(images: DataFrame) -> DataFrame:
    """Per id, the image with the greatest ``(seq, row_pos)``."""
    return _latest(images, "id", [F.col(c) for c in images.columns if c != "id"])


def latest_images(flat: DataFrame, topic: str, names: Sequence[str]) -> DataFrame:
    """Latest after-image per non-null id of one topic, with ``seq`` and ``change_ts``."""
    return latest_per_id(topic_images(flat, topic, names))


USER_FIELDS = ("id", "login_name", "user_level", "birthday", "gender")


def current_users(flat: DataFrame) -> DataFrame:
    """Current version of every user id: the latest insert or update image."""
    latest = latest_images(flat, USER_TOPIC, USER_FIELDS)
    return latest.select(*USER_FIELDS, "seq")


def table_events(changes: DataFrame, table: str) -> DataFrame:
    """Row events of one shop table: ``seq, row_pos, change_ts, event_type, id, is_delete, after``.

    The id comes from the after-image, or from the before-image for a delete.
    Redelivered entries are kept once.
    """
    entries = changes.where(
        (F.col("entry_type") == ROWDATA) & (F.col("db") == SHOP_DB) & (F.col("table_name") == table)
    )
    rows = explode_rows(entries, "seq", "change_ts", "event_type")
    is_delete = F.col("event_type").eqNullSafe("DELETE")
    out = rows.select(
        "seq",
        "row_pos",
        "change_ts",
        "event_type",
        F.when(is_delete, _get("id", "before")).otherwise(_get("id")).alias("id"),
        is_delete.alias("is_delete"),
        "after",
    )
    return out.where(F.col("id").isNotNull())


def user_versions(changes: DataFrame) -> DataFrame:
    """Validity intervals of user versions from inserts, updates and deletes.

    Per id, events in ``(seq, row_pos)`` order; each insert or update opens a
    version that lasts until the id's next event, a delete when ``deleted``.
    A user has few versions, so ordering them per id is cheap.
    """
    events = table_events(changes, USER_TABLE).where(
        F.col("event_type").isin("INSERT", "UPDATE", "DELETE")
    ).dropDuplicates(["seq", "row_pos"])
    w = Window.partitionBy("id").orderBy("seq", "row_pos")
    marked = events.select(
        "*",
        F.sum(F.when(~F.col("is_delete"), 1).otherwise(0)).over(w).alias("version"),
        F.lead("change_ts").over(w).alias("valid_to"),
        F.lead("is_delete").over(w).alias("next_delete"),
    )
    return marked.where(~F.col("is_delete")).select(
        "id",
        F.col("version").cast("int").alias("version"),
        "seq",
        F.col("change_ts").alias("valid_from"),
        "valid_to",
        F.coalesce("next_delete", F.lit(False)).alias("deleted"),
        _get("user_level").alias("user_level"),
        _get("birthday").alias("birthday"),
        _get("gender").alias("gender"),
    )


ORDER_STATE_COLUMNS = ("id", "user_id", "province_id", "order_status", "amount", "create_time", "operate_time", "seq")


def latest_order_events(changes: DataFrame) -> DataFrame:
    """Latest event of every order, deletes included: the state columns, ``row_pos`` and ``is_delete``."""
    fields = [
        F.col("is_delete"),
        _get("user_id").alias("user_id"),
        _get("province_id").alias("province_id"),
        _get("order_status").alias("order_status"),
        money(_get("total_amount")).alias("amount"),
        _get("create_time").alias("create_time"),
        _get("operate_time").alias("operate_time"),
        F.col("seq"),
        F.col("row_pos"),
    ]
    return _latest(table_events(changes, ORDER_TABLE), "id", fields)


def current_orders(changes: DataFrame) -> DataFrame:
    """Current state of every order after all inserts, updates and deletes."""
    return latest_order_events(changes).where(~F.col("is_delete")).select(*ORDER_STATE_COLUMNS)


ORDER_FIELDS = (
    "id",
    "user_id",
    "province_id",
    "consignee",
    "consignee_tel",
    "order_status",
    "payment_way",
    "total_amount",
    "create_time",
)


def captured_orders(flat: DataFrame) -> DataFrame:
    """Orders as loaded for revenue: latest inserted image per id, phone masked.

    Columns: ``id, user_id, province_id, consignee, consignee_tel, order_status,
    payment_way, amount, create_time, create_date, create_hour, seq``.
    """
    latest = latest_images(flat, ORDER_TOPIC, ORDER_FIELDS)
    return shape_orders(latest)


def shape_orders(latest: DataFrame, *extra: str) -> DataFrame:
    """Mask the phone, parse the amount and split the creation time; ``extra`` columns are kept."""
    return latest.select(
        "id",
        "user_id",
        "province_id",
        "consignee",
        mask_phone("consignee_tel").alias("consignee_tel"),
        "order_status",
        "payment_way",
        money("total_amount").alias("amount"),
        "create_time",
        create_date("create_time").alias("create_date"),
        create_hour("create_time").alias("create_hour"),
        "seq",
        *extra,
    )


def payment_conversion(changes: DataFrame) -> DataFrame:
    """Per creation date: orders inserted, orders later paid (status ``1002``) and the rate."""
    events = table_events(changes, ORDER_TABLE)
    inserts = (
        events.where(F.col("event_type") == "INSERT")
        .groupBy("id")
        .agg(F.max_by(create_date(_get("create_time")), F.struct("seq", "row_pos")).alias("create_date"))
        .where(F.col("create_date").isNotNull())
    )
    paid = (
        events.where((F.col("event_type") == "UPDATE") & (_get("order_status") == "1002"))
        .select("id")
        .distinct()
        .withColumn("paid", F.lit(True))
    )
    joined = inserts.join(paid, "id", "left")
    out = joined.groupBy("create_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("paid").isNotNull()).alias("paid"),
    )
    return out.withColumn("rate", F.col("paid").cast("double") / F.col("orders"))
