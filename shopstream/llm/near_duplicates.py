"""Exact similarity join of documents by their word shingles, and groups of near duplicates.

Two documents are linked when the Jaccard similarity of their sets of word
n-grams reaches a threshold.  The join finds every link, in steps that each
leave less to do:

1. Documents with equal sets become one class, so exact copies cost nothing more.
2. A tile holds the sets of one size band that share one of their least-hashed
   shingles.  Every set is compared with the one that has the fewest rare
   shingles: among edited copies that is the text they all stem from.
3. Two similar sets share a shingle among the first few of either, in any fixed
   order of all shingles.  Common shingles come last in that order, the most
   common at the end; which ones count as common changes the work, not the result.
   Only sets that share such a shingle and are not yet connected are compared,
   and only if enough shingles follow the shared one in both.
4. A comparison first takes hashed bitmaps.  A bit that only one set has stands
   for a shingle that the other lacks, so counting bits bounds the overlap from
   above.  Pairs that pass have their sorted arrays of shingles intersected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T

from shopstream.operators.rings import components
from shopstream.session import run_dir

#: One document in so many is read to find common shingles; one seen so often there is common.
SAMPLED, COMMON = 8, 4
#: Least-hashed shingles of a set that name its tiles.
TILES = 3
#: Sizes of one band differ by up to this factor.
BAND = 1.25
#: Rows of a few numbers each that may be sent to every executor; more rows are shuffled.
MOST_BROADCAST = 1_000_000


def mixed(x: np.ndarray) -> np.ndarray:
    """Scatters 64-bit numbers so that neighbours differ in all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None, n: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct n-word sequences; a shorter text is one sequence as a whole.

    Words are separated by ASCII white space, and A-Z count as a-z.
    """
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    digest = xxhash.xxh3_64_intdigest
    hashes = np.fromiter(map(digest, words), np.uint64, len(words))
    n = min(n, len(words))
    rows = len(words) - n + 1
    total = np.full(rows, n, np.uint64)
    for k in range(n):
        total = mixed(total + hashes[k : k + rows])
    return np.unique(total)


def bitmap(hashes: np.ndarray) -> bytes:
    """One to two bits for each shingle, set at the places that the hashes name."""
    bits = 1 << max(6, len(hashes).bit_length())
    found = np.zeros(bits, bool)
    found[(hashes & np.uint64(bits - 1)).astype(np.int64)] = True
    return np.packbits(found).tobytes()


def least_overlap(m: int, n: int, share: tuple[int, int]) -> int:
    """Common shingles that sets of m and n need, so that ``common / (m + n - common) >= share``."""
    return -(-share[0] * (m + n) // sum(share))


def may_be_similar(a: bytes, b: bytes, m: int, n: int, share: tuple[int, int]) -> bool:
    """Whether the bitmaps of two sets with m and n shingles leave room for the needed overlap."""
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    size = min(len(x), len(y))
    x, y = (np.bitwise_or.reduce(z.reshape(-1, size), axis=0) for z in (x, y))
    common = min(m - int(np.bitwise_count(x & ~y).sum()), n - int(np.bitwise_count(y & ~x).sum()))
    return common >= least_overlap(m, n, share)


def common_shingles(texts: DataFrame, n: int) -> np.ndarray:
    """Shingles that many documents of a sample hold, the most common last; at most ``MOST_BROADCAST``."""

    def hashes(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for text in part["text"]:
                yield pd.DataFrame({"h": shingles(text, n).view(np.int64)})

    sample = texts.where(F.pmod(F.xxhash64("id"), F.lit(SAMPLED)) == 0).select("text")
    counts = sample.mapInPandas(hashes, "h long").groupBy("h").count().where(F.col("count") >= COMMON)
    found = counts.orderBy(F.desc("count"), "h").limit(MOST_BROADCAST).select("h").toPandas()["h"]
    return found.to_numpy(np.int64)[::-1].view(np.uint64)


def near_duplicate_groups(
    docs: DataFrame, n: int = 5, share: tuple[int, int] = (4, 5), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its number of shingles and the smallest id that links lead to.

    Documents are linked when ``intersection / union >= share`` of their n-word
    shingles.  Columns: the id column, ``n_shingles`` and ``component_id``.  A
    document without words, or with a null text, has no shingles and no links.
    Ids are expected to be unique and not null; rows that repeat an id belong
    together.  Other columns are not read.
    """
    spark = docs.sparkSession
    base = run_dir(spark, "near-duplicates")
    key = docs.schema[id_col].dataType
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    ranked = common_shingles(texts, n)
    rank = np.argsort(ranked)
    common = ranked[rank]
    p, q = share

    def summaries(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Size, checksum and first shingles of every set."""
        for part in parts:
            rows = []
            for text in part["text"]:
                s = shingles(text, n)
                m = len(s)
                first = m - -(-p * m // q) + 1 if m else 0
                order, rare = s, m
                if len(common) and m:
                    place = np.minimum(np.searchsorted(common, s), len(common) - 1)
                    last = common[place] == s
                    rare = m - int(last.sum())
                    order = np.concatenate([s[~last], ranked[np.sort(rank[place[last]])]])
                total = int(mixed(s).sum(dtype=np.uint64).view(np.int64)) if m else 0
                rows.append((m, total, int(np.bitwise_xor.reduce(s).view(np.int64)) if m else 0, order[:first].view(np.int64), bitmap(s), s[:TILES].view(np.int64), rare))
            out = pd.DataFrame(rows, columns=["m", "sum", "xor", "first", "bits", "tiles", "rare"])
            out.insert(0, "id", part["id"].to_numpy())
            yield out

    schema = T.StructType([
        T.StructField("id", key),
        T.StructField("m", T.LongType()),
        T.StructField("sum", T.LongType()),
        T.StructField("xor", T.LongType()),
        T.StructField("first", T.ArrayType(T.LongType())),
        T.StructField("bits", T.BinaryType()),
        T.StructField("tiles", T.ArrayType(T.LongType())),
        T.StructField("rare", T.LongType()),
    ])

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    def small(rows: DataFrame) -> DataFrame:
        """Stored rows of a few numbers, to be joined without a shuffle if they are few enough."""
        return F.broadcast(rows) if rows.count() <= MOST_BROADCAST else rows

    sorted_set = F.pandas_udf(lambda t: pd.Series([shingles(x, n).view(np.int64) for x in t]), "array<bigint>")
    overlap = F.size(F.array_intersect("a", "b"))
    similar = overlap * q >= (F.size("a") + F.size("b") - overlap) * p
    compare_bits = F.pandas_udf(
        lambda *both: pd.Series([may_be_similar(*x, share) for x in zip(*both)], dtype=bool), "boolean"
    )

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs ``(u, v)`` whose sets are similar."""
        bits = single.select("id", "m", "bits")
        both = pairs.join(bits.toDF("u", "m1", "bits1"), "u").join(bits.toDF("v", "m2", "bits2"), "v")
        left = stored(both.where(compare_bits("bits1", "bits2", "m1", "m2")).select("u", "v"), f"{name}-pairs")
        ids = left.select(F.explode(F.array("u", "v")).alias("id")).distinct()
        needed = texts.join(small(stored(ids, f"{name}-ids")), "id", "left_semi").select("id", sorted_set("text").alias("s"))
        needed = stored(needed, f"{name}-sets")
        exact = left.join(needed.toDF("u", "a"), "u").join(needed.toDF("v", "b"), "v").where(similar)
        return stored(exact.select("u", "v"), f"{name}-links")

    sets = stored(texts.mapInPandas(summaries, schema), "sets")
    same = ["m", "sum", "xor"]
    classes = stored(sets.where("m > 0").groupBy(*same).agg(F.min("id").alias("class")), "classes")
    single = sets.join(small(classes.select(F.col("class").alias("id"))), "id", "left_semi")

    band = F.floor(F.log(F.col("m").cast("double")) / float(np.log(BAND)))
    members = single.select("id", "rare", band.alias("band"), F.explode("tiles").alias("h"))
    leaders = members.groupBy("band", "h").agg(F.min(F.struct("rare", "id")).alias("least"), F.count("*").alias("n"))
    leaders = leaders.where("n > 1").select("band", "h", F.col("least.id").alias("v"))
    tiles = members.join(leaders, ["band", "h"]).where("id != v").select(F.col("id").alias("u"), "v").distinct()
    links = linked(tiles, "tile")

    near = components(links).toDF("id", "group")
    grouped = single.join(near, "id", "left").select("id", "m", F.coalesce("group", "id").alias("group"), "first")
    # ``after``: shingles from this one on; those before the first shared shingle of two sets are not shared.
    entries = grouped.select("id", "m", "group", F.posexplode("first").alias("place", "h")).select(
        "id", "m", "group", "h", (F.col("m") - F.col("place")).alias("after")
    )
    shared = entries.groupBy("h").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    rest = stored(entries.join(small(stored(shared.select("h"), "shared")), "h"), "rest")
    left, right = (rest.select("h", *[F.col(c).alias(f"{c}{k}") for c in ("id", "m", "group", "after")]) for k in (1, 2))
    fits = (F.col("group1") < F.col("group2")) & (F.least("after1", "after2") * (p + q) >= (F.col("m1") + F.col("m2")) * p)
    pairs = left.join(right, "h").where(fits).select(F.col("id1").alias("u"), F.col("id2").alias("v")).distinct()
    links = links.unionByName(linked(pairs, "rest"))

    roots = components(links).toDF("class", "component_id")
    named = classes.join(roots, "class", "left").select(*same, F.coalesce("component_id", "class").alias("component_id"))
    return sets.join(named, same, "left").select(
        F.col("id").alias(id_col), F.col("m").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )
