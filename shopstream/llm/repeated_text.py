"""Exact removal of long byte strings that occur more than once in a corpus.

Every window of ``LENGTH`` bytes is named by the smallest hashed k-gram inside
it, its anchor.  Equal windows have equal anchors at equal places, so only
windows with a repeated anchor are looked at.  Neighbouring windows with the
same anchor form a run.  Runs with equal bytes repeat as a whole; of the other
runs, one for each distinct text is compared window by window with those that
share its anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T

from shopstream.llm.near_duplicates import mixed
from shopstream.session import run_dir

LENGTH, GRAM = 200, 32
BASE = 0x9E3779B97F4A7C15
#: Runs whose windows one task compares at a time, about.
RUNS_TOGETHER = 20_000


@lru_cache(maxsize=1)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n - 1 of the base and of its inverse, modulo 2**64."""
    out = []
    for b in (BASE, pow(BASE, -1, 1 << 64)):
        row = np.full(n, b, np.uint64)
        row[0] = 1
        out.append(np.cumprod(row, dtype=np.uint64))
    return out[0], out[1]


class Hashes:
    """Hashes of any substrings of a byte string, from sums over its beginnings."""

    def __init__(self, data: np.ndarray):
        up, self.down = powers(1 << max(17, len(data).bit_length()))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def windows(self, length: int) -> np.ndarray:
        n = len(self.sums) - length
        return mixed((self.sums[length:] - self.sums[:n]) * self.down[:n])


def sliding_least(x: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every ``width`` neighbours, from running minima of blocks in both directions."""
    padded = np.full(-(-len(x) // width) * width, np.iinfo(x.dtype).max, x.dtype)
    padded[: len(x)] = x
    blocks = padded.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(x) - width + 1
    return np.minimum(backward[:n], forward[width - 1 : width - 1 + n])


def runs_of(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows, anchor and checksum of every run of a text."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    if len(data) < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    hashes = Hashes(data)
    grams = hashes.windows(GRAM)
    places = np.arange(len(grams), dtype=np.uint64)
    low = np.uint64(0xFFFFFFFF)
    anchors = (sliding_least((grams & ~low) | places, LENGTH - GRAM + 1) & low).astype(np.int64)
    first = np.flatnonzero(np.diff(anchors, prepend=-1))
    count = np.diff(np.append(first, len(anchors)))
    checks = hashes.of(first, first + count + LENGTH - 1)
    return first, count, grams[anchors[first]].view(np.int64), checks.view(np.int64)


def repeated_windows(frame: pd.DataFrame) -> Iterator[tuple[int, int, int]]:
    """Row, start and end of the stretches of single runs that another run of the same anchor repeats."""
    texts, counts = list(frame["run"]), frame["windows"].to_numpy(np.int64)
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)
    rows = np.repeat(np.arange(len(texts)), counts)
    inside = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = offsets[rows] + inside
    found = Hashes(np.frombuffer(b"".join(texts), np.uint8)).of(starts, starts + LENGTH)
    found = mixed(found ^ frame["anchor"].to_numpy(np.int64).view(np.uint64)[rows])
    order = np.argsort(found)
    ranked = found[order]
    same = np.concatenate([[False], ranked[1:] == ranked[:-1], [False]])
    repeated = np.zeros(len(found), bool)
    repeated[order] = same[1:] | same[:-1]
    hits = np.flatnonzero(repeated & frame["single"].to_numpy(bool)[rows])
    breaks = np.flatnonzero((np.diff(hits) != 1) | (np.diff(rows[hits]) != 0)) + 1
    for part in np.split(hits, breaks) if len(hits) else []:
        yield int(rows[part[0]]), int(inside[part[0]]), int(inside[part[-1]]) + LENGTH


def cut_out(text: str | None, spans: list | None) -> tuple[int, int, int, str, bytes]:
    """Size, removed bytes, removed stretches, checksum of the rest, and the rest."""
    data = (text or "").encode()
    kept, done, removed, stretches = [], 0, 0, 0
    end = -1
    for span in sorted((s["a"], s["b"]) for s in (spans if spans is not None else [])):
        if span[0] > end:
            kept.append(data[done : span[0]])
            stretches += 1
            removed += span[1] - span[0]
        else:
            removed += max(0, span[1] - end)
        end = done = max(end, span[1])
    rest = b"".join([*kept, data[done:]])
    return len(data), removed, stretches, sha256(rest).hexdigest(), rest


def remove_repeated_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Removes every byte covered by a 200-byte string that also starts elsewhere in the corpus.

    Texts count as UTF-8 bytes, and strings are judged on the input.  One row
    per document: the id column, ``n_bytes``, ``n_removed``, ``n_spans`` (runs
    of removed bytes), ``kept_sha256`` and ``kept`` (the remaining bytes).  A
    null text is empty.  Ids must be unique and not null; other columns are not read.
    """
    spark = docs.sparkSession
    base = run_dir(spark, "repeated-text")
    key = T.StructField("id", docs.schema[id_col].dataType)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    def find_runs(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for a in range(0, len(part), 500):
                some = part.iloc[a : a + 500]
                found = [runs_of(t) for t in some["text"]]
                first, count, anchor, check = (np.concatenate(c) for c in zip(*found))
                ids = some["id"].repeat([len(f[0]) for f in found]).to_numpy()
                yield pd.DataFrame({"id": ids, "first": first, "windows": count, "anchor": anchor, "text_hash": check})

    numbers = [T.StructField(c, t) for c, t in (("first", T.IntegerType()), ("windows", T.ShortType()), ("anchor", T.LongType()), ("text_hash", T.LongType()))]
    runs = stored(texts.mapInPandas(find_runs, T.StructType([key, *numbers])), "runs")
    anchors = runs.groupBy("anchor").agg(
        F.count("*").alias("n"), F.min("text_hash").alias("low"), F.max("text_hash").alias("high")
    )
    again = anchors.where("n > 1").select("anchor", (F.col("low") == F.col("high")).alias("alike"))
    shared = stored(runs.join(again, "anchor"), "shared")
    mixed_runs = shared.where("not alike")
    distinct = stored(
        mixed_runs.groupBy("anchor", "text_hash").agg(
            F.count("*").alias("n"), F.min(F.struct("id", "first", "windows")).alias("run")
        ),
        "distinct",
    )
    whole = shared.where("alike").select("id", "first", "windows").unionByName(
        mixed_runs.join(distinct.where("n > 1").select("anchor", "text_hash"), ["anchor", "text_hash"], "left_semi")
        .select("id", "first", "windows")
    )

    places = distinct.select("run.*", "anchor", (F.col("n") == 1).alias("single"))
    by_text = places.groupBy("id").agg(F.collect_list(F.struct("first", "windows", "anchor", "single")).alias("runs"))
    run_fields = [T.StructField("first", T.IntegerType()), numbers[1], numbers[2], T.StructField("single", T.BooleanType())]

    def cut_runs(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for doc, text, found in zip(part["id"], part["text"], part["runs"]):
                data = text.encode()
                out = pd.DataFrame([(r["first"], r["windows"], r["anchor"], r["single"]) for r in found], columns=[f.name for f in run_fields])
                out["run"] = [data[a : a + n + LENGTH - 1] for a, n in zip(out["first"], out["windows"])]
                out.insert(0, "id", doc)
                yield out

    cut_schema = T.StructType([key, *run_fields, T.StructField("run", T.BinaryType())])
    groups = max(1, places.count() // RUNS_TOGETHER)
    pieces = texts.join(by_text, "id").mapInPandas(cut_runs, cut_schema)

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        found = list(repeated_windows(frame))
        rows = [r for r, _, _ in found]
        first = frame["first"].to_numpy(np.int64)[rows]
        return pd.DataFrame({
            "id": frame["id"].to_numpy()[rows],
            "a": first + np.array([a for _, a, _ in found], dtype=np.int64),
            "b": first + np.array([b for _, _, b in found], dtype=np.int64),
        })

    span_schema = T.StructType([key, T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])
    edges = pieces.groupBy(F.pmod("anchor", F.lit(groups)).alias("g")).applyInPandas(compare, span_schema)
    ends = F.col("first") + F.col("windows") + (LENGTH - 1)
    spans = stored(whole.select("id", F.col("first").cast("long").alias("a"), ends.cast("long").alias("b")).unionByName(edges), "spans")
    removed = spans.groupBy("id").agg(F.collect_list(F.struct("a", "b")).alias("spans"))

    @F.pandas_udf("n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")
    def cleaned(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = [cut_out(t, s) for t, s in zip(text, spans)]
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return texts.join(removed, "id", "left").select(F.col("id").alias(id_col), cleaned("text", "spans").alias("c")).select(id_col, "c.*")
