"""App-log decoding: the collector's stamping and routing, launches and actions.

Raw posts are ``(post_id, recv_ts, body)``.  The collector stamps each body
with its arrival time and routes it by ``type``; the analytics jobs then
decode launches (``type`` exactly ``startup``) and actions (everything else)
into typed records whose event time ``ts`` is the arrival time.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions import json as J
from shopstream.functions.time import SHOP_OFFSET_HOURS, epoch_millis, local_date

STARTUP = "startup"
EVENT = "event"

# Reasons a post is set aside.
NULL_BODY = "null_body"
NOT_OBJECT = "not_object"
NO_DEVICE = "no_device"

ALL_FIELDS = tuple(dict.fromkeys(J.LAUNCH_FIELDS + J.ACTION_FIELDS))

LAUNCH_COLUMNS = ("seq",) + J.LAUNCH_FIELDS + ("ts",)
ACTION_COLUMNS = ("seq",) + J.ACTION_FIELDS + ("ts",)


class Decoded(NamedTuple):
    """Typed rows and the posts set aside, each with its post_id and reason."""

    rows: DataFrame
    rejects: DataFrame


def decode_posts(posts: DataFrame) -> DataFrame:
    """Parse every post once into one wide row.

    Output: ``seq`` (post_id), ``ts`` (arrival epoch ms), ``kind`` (``startup``
    or ``event`` for decodable posts, else null), ``reason`` (why a post is
    set aside, else null) and every launch and action field as text.
    """
    parsed = J.parse_body(F.col("body"), ALL_FIELDS)
    df = posts.select(
        F.col("post_id").alias("seq"),
        epoch_millis("recv_ts").alias("ts"),
        F.col("body"),
        parsed.alias("_p"),
    )
    p = F.col("_p")
    # These are used several times below; as columns of their own they are worked out once.
    df = df.select("seq", "ts", "body", "_p", J.is_object(F.col("body"), p).alias("_object"), J.string_mid(p).alias("mid"))
    obj, mid = F.col("_object"), F.col("mid")
    typ = p.getField("type")
    kind = F.when(typ.eqNullSafe(STARTUP), F.lit(STARTUP)).otherwise(F.lit(EVENT))
    reason = (
        F.when(F.col("body").isNull(), F.lit(NULL_BODY))
        .when(~obj, F.lit(NOT_OBJECT))
        .when(mid.isNull() | (mid == ""), F.lit(NO_DEVICE))
    )
    fields = [mid] + [p.getField(f).alias(f) for f in ALL_FIELDS if f != "mid"]
    return df.select(
        "seq",
        "ts",
        F.when(obj, kind).alias("kind"),
        reason.alias("reason"),
        *fields,
    )


def split_decoded(decoded: DataFrame, kind: str, distinct_posts: bool = True) -> Decoded:
    """Launch (``startup``) or action (``event``) records and rejects of :func:`decode_posts` output.

    Lets a job decode a micro-batch once, cache the narrow decoded rows and
    take both record kinds and the rejects from the cache.
    """
    columns = LAUNCH_COLUMNS if kind == STARTUP else ACTION_COLUMNS
    return _split(decoded, kind, columns, distinct_posts)


def _split(decoded: DataFrame, kind: str, columns: tuple[str, ...], distinct_posts: bool) -> Decoded:
    is_kind = F.col("kind") == kind
    rows = decoded.where(is_kind & F.col("reason").isNull()).select(*columns)
    rejects = decoded.where(
        F.col("reason").isNotNull() & (F.col("kind").isNull() | is_kind)
    ).select(F.col("seq").alias("post_id"), "reason")
    if distinct_posts:
        rows = rows.dropDuplicates(["seq"])
        rejects = rejects.dropDuplicates(["post_id"])
    return Decoded(rows, rejects)


def decode_launches(posts: DataFrame, distinct_posts: bool = True) -> Decoded:
    """Launch records ``seq, mid, uid, appid, area, os, ch, type, vs, ts``.

    A launch is a JSON-object body with ``type`` exactly ``startup`` and a
    non-empty string ``mid``.  Rejected: startup posts without a usable mid,
    and null or non-object bodies.  With ``distinct_posts`` redelivered copies
    of a post_id are kept once; aggregates that are immune to exact copies
    (min, max, distinct counts) skip that shuffle.
    """
    return _split(decode_posts(posts), STARTUP, LAUNCH_COLUMNS, distinct_posts)


def decode_actions(posts: DataFrame, distinct_posts: bool = True) -> Decoded:
    """Action records ``seq, mid, uid, appid, area, os, type, evid, pgid, npgid, itemid, ts``.

    An action is a JSON-object body whose ``type`` is not exactly ``startup``
    (missing and null included) with a non-empty string ``mid``.
    """
    return _split(decode_posts(posts), EVENT, ACTION_COLUMNS, distinct_posts)


def decode_activity(posts: DataFrame, distinct_posts: bool = True) -> DataFrame:
    """Launches and actions together: ``seq, kind, mid, uid, ts`` of every decodable post."""
    rows = decode_posts(posts).where(F.col("kind").isNotNull() & F.col("reason").isNull())
    rows = rows.select("seq", "kind", "mid", "uid", "ts")
    return rows.dropDuplicates(["seq"]) if distinct_posts else rows


def quarantine_counts(posts: DataFrame) -> DataFrame:
    """Posts that neither decoder accepts, counted per reason (each post_id once)."""
    rejected = decode_posts(posts).where(F.col("reason").isNotNull()).select("seq", "reason")
    return rejected.dropDuplicates(["seq"]).groupBy("reason").agg(F.count(F.lit(1)).alias("posts"))


def collect_posts(posts: DataFrame, offset_hours: float = SHOP_OFFSET_HOURS, distinct_posts: bool = True) -> DataFrame:
    """The collector: stamp each JSON-object body with its arrival time and route it.

    One row per post_id whose body is a JSON object: ``topic`` is ``startup``
    when ``type`` is exactly that string and ``event`` otherwise, ``ts`` the
    arrival epoch ms, ``log_date`` the arrival date on the shop clock and
    ``message`` the body with its ``ts`` field set to the arrival time (all
    other fields and values unchanged).  A field repeated within one object
    keeps its last value when the session's map-key policy is last-wins; the
    streaming collector applies that policy around its own write.
    """
    parsed = J.parse_body(F.col("body"), ("type",))
    ts = epoch_millis("recv_ts")
    keyed = posts.select("post_id", "body", ts.alias("ts"), parsed.alias("_p"))
    keyed = keyed.where(J.is_object(F.col("body"), F.col("_p")))
    topic = F.when(F.col("_p").getField("type").eqNullSafe(STARTUP), F.lit(STARTUP)).otherwise(F.lit(EVENT))
    out = keyed.select(
        "post_id",
        topic.alias("topic"),
        "ts",
        local_date(F.col("ts"), offset_hours).alias("log_date"),
        stamp_body(F.col("body"), F.col("ts")).alias("message"),
    )
    return out.dropDuplicates(["post_id"]) if distinct_posts else out


def stamp_body(body: Column, ts_ms: Column) -> Column:
    """The JSON object ``body`` with its ``ts`` field set to ``ts_ms``.

    The object is parsed into an ordered map of field name to raw JSON
    value, so every other field keeps its value exactly.
    """
    fields = F.from_json(body, "map<string,variant>")
    stamped = F.map_concat(
        F.map_filter(fields, lambda k, v: k != F.lit("ts")),
        F.create_map(F.lit("ts"), F.parse_json(ts_ms.cast("string"))),
    )
    return F.to_json(stamped)


def post_quality(posts: DataFrame, offset_hours: float = SHOP_OFFSET_HOURS) -> DataFrame:
    """Daily quality counts of the raw log stream.

    Per arrival date on the shop clock: table rows, distinct posts, posts
    whose body is null or not a JSON object, object posts without a usable
    device id, and resends (a non-null body byte-for-byte equal to the body of
    a smaller post_id anywhere in the table).

    Every post of a body except the one with the smallest post_id is a
    resend, so per date ``resent = posts with a body - first posts of a
    body``.  Bodies are grouped by their SHA-256 digest and length, which
    keeps the shuffle narrow even for bodies of many kilobytes.
    """
    parsed = J.parse_body(F.col("body"), ("mid",))
    p = F.col("_p")
    base = posts.select(
        "post_id",
        local_date(epoch_millis("recv_ts"), offset_hours).alias("log_date"),
        "body",
        parsed.alias("_p"),
    )
    obj = J.is_object(F.col("body"), p)
    mid = J.string_mid(p)
    flagged = base.select(
        "post_id",
        "log_date",
        F.when(F.col("body").isNotNull(), F.concat_ws(":", F.sha2("body", 256), F.length("body"))).alias("body_key"),
        (~obj).alias("malformed"),
        (obj & (mid.isNull() | (mid == ""))).alias("no_device"),
    )
    rows = flagged.groupBy("log_date").agg(F.count(F.lit(1)).alias("rows"))
    per_post = (
        flagged.dropDuplicates(["post_id"])
        .groupBy("log_date")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.count_if("malformed").alias("malformed"),
            F.count_if("no_device").alias("no_device"),
            F.count("body_key").alias("with_body"),
        )
    )
    firsts = (
        flagged.where(F.col("body_key").isNotNull())
        .groupBy("body_key")
        .agg(F.min_by("log_date", "post_id").alias("log_date"))
        .groupBy("log_date")
        .agg(F.count(F.lit(1)).alias("first_bodies"))
    )
    out = rows.join(per_post, "log_date").join(firsts, "log_date", "left")
    return out.select(
        "log_date",
        "rows",
        "posts",
        "malformed",
        "no_device",
        (F.col("with_body") - F.coalesce("first_bodies", F.lit(0))).alias("resent"),
    )
