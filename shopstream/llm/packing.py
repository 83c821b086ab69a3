"""Hierarchical best-fit packing of tokenized documents into fixed-length sequences.

Each partition packs its own pieces best-fit.  Bins that are nearly full are
done.  The others travel on as single items: partitions of underfull bins are
merged level by level, and each level packs the bins it receives again.  Only
underfull bins are ever shuffled, and a bin holds at most ``capacity`` pieces.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_schema

from shopstream.llm.encoding import text_encoder
from shopstream.session import run_dir

#: A bin with fewer free places than this share of its capacity is done.
NEARLY_FULL = 0.005
#: Partitions of underfull bins that the next level merges into one.
FAN_IN = 8
#: Items that one task packs at a time, and underfull bins that one task may receive.
MOST_ITEMS = 200_000


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of item numbers: longest items first, each into the fullest bin that holds it.

    ``free`` has bit r set while some bin has r places left, so the best bin is
    found by the lowest bit that is not below the item's length.
    """
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = {}
    free = 0
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        n = lengths[i]
        fits = free >> n
        if fits:
            room = n + (fits & -fits).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                free ^= 1 << room
            bins[b].append(i)
        else:
            room, b = capacity, len(bins)
            bins.append([i])
        room -= n
        if room:
            by_room.setdefault(room, []).append(b)
            free |= 1 << room
    return bins


def cut(n_tokens: int, capacity: int) -> Iterator[tuple[int, int]]:
    """(start, length) of each piece; only the first piece of a long document is short."""
    start, length = 0, n_tokens % capacity or min(n_tokens, capacity)
    while start < n_tokens:
        yield start, length
        start, length = start + length, capacity


def joined(bins: list[dict], capacity: int) -> Iterator[dict]:
    """Packs small bins into larger ones and moves their members' offsets."""
    for group in best_fit([b["used"] for b in bins], capacity):
        used, members = 0, []
        for i in group:
            members += [m | {"offset": m["offset"] + used} for m in bins[i]["members"]]
            used += bins[i]["used"]
        yield {"used": used, "full": capacity - used <= NEARLY_FULL * capacity, "members": members}


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Packs whole documents into as few sequences of ``capacity`` tokens as it can.

    A document is its token ids followed by ``end_id``.  Only documents longer
    than ``capacity`` are cut.  One row per piece: the id column, ``piece``,
    ``start`` (tokens of the document before it), ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset`` (place in its sequence, without gaps).

    A null or empty text has the single token ``end_id``.  Rows that repeat an
    id are packed one by one.  Other columns are not read.  ``tokenizer`` is a
    byte-level BPE file that every worker can open.
    """
    spark = docs.sparkSession
    key = docs.schema[id_col].dataType
    member = T.StructType([
        T.StructField("id", key),
        T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType()),
        T.StructField("offset", T.LongType()),
    ])
    schema = T.StructType([
        T.StructField("used", T.LongType()),
        T.StructField("full", T.BooleanType()),
        T.StructField("members", T.ArrayType(member)),
    ])
    arrow = to_arrow_schema(schema)

    def batches(bins: Iterable[dict]) -> Iterator[pa.RecordBatch]:
        rows = []
        for b in bins:
            rows.append(b)
            if len(rows) == 2000:
                yield pa.RecordBatch.from_pylist(rows, arrow)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, arrow)

    def pieces(part: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        encode = text_encoder(tokenizer)
        for batch in part:
            for doc, text in zip(batch[0], batch[1]):
                ids = array("I", encode(text.as_py() or ""))
                ids.append(end_id)
                for k, (start, n) in enumerate(cut(len(ids), capacity)):
                    crc = crc32(ids[start : start + n].tobytes())
                    yield {"used": n, "members": [{"id": doc.as_py(), "piece": k, "start": start, "length": n, "ids_crc32": crc, "offset": 0}]}

    def packed(items: Iterable[dict]) -> Iterator[dict]:
        held: list[dict] = []
        for item in items:
            held.append(item)
            if len(held) == MOST_ITEMS:
                yield from joined(held, capacity)
                held = []
        yield from joined(held, capacity)

    def pack_pieces(part: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batches(packed(pieces(part)))

    def pack_bins(part: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batches(packed(b for batch in part for b in batch.to_pylist()))

    base = run_dir(spark, "packing")

    def stored(bins: DataFrame, level: int) -> DataFrame:
        bins.write.partitionBy("full").parquet(f"{base}/{level}")
        return spark.read.schema(schema).parquet(f"{base}/{level}")

    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    level, parts = 0, narrow.rdd.getNumPartitions()
    found = stored(narrow.mapInArrow(pack_pieces, schema), level)
    done = []
    while parts > 1:
        rest = found.where("not full")
        fewer = max(-(-parts // FAN_IN), -(-rest.count() // MOST_ITEMS))
        if fewer >= parts:
            break
        done.append(found.where("full"))
        level, parts = level + 1, fewer
        found = stored(rest.repartition(parts).mapInArrow(pack_bins, schema), level)
    for bins in done:
        found = found.unionByName(bins)
    numbered = found.select(F.monotonically_increasing_id().alias("sequence_id"), "members")
    return numbered.select("sequence_id", F.explode("members").alias("m")).select(
        F.col("m.id").alias(id_col), "m.piece", "m.start", "m.length", "m.ids_crc32", "sequence_id", "m.offset"
    )
