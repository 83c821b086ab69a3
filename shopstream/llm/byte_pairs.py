"""Token ids of whole texts under a byte-level BPE rank file, and the bytes of token ids.

Long texts are cut into overlapping chunks whose words are split in parallel.  A split
only looks ahead, so once two neighbouring chunks have a word end in common, all later
ends agree.  The text is cut at such ends, and the pieces are encoded in parallel.
Where neighbours share no end, one word spans the whole overlap; both chunks then stay in
one piece.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, functions as F

#: How the vocabulary splits a text into words, each of which is encoded by itself.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of a chunk, and how many more it shares with the next.
CHUNK, OVERLAP = 50_000, 500
#: A word end this close to the end of a chunk may depend on what follows.
AHEAD = 4
#: Texts that are encoded before their ids leave the worker.
ROWS = 500


@lru_cache(None)
def encodings(ranks_path: str):
    """Encoders of a text by its words, and of one word of any length."""
    import tiktoken

    with open(ranks_path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    by_word = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return by_word, tiktoken.Encoding("word", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})


def encode(text: str, ranks_path: str, longest: int = CHUNK + OVERLAP) -> np.ndarray:
    """Ids of a text.  Words of longer texts are found here, as the encoder cannot take back very long spaces."""
    by_word, word = encodings(ranks_path)
    if len(text) <= longest:
        return by_word.encode_to_numpy(text, disallowed_special=())
    ids = [word.encode_to_numpy(m.group(), disallowed_special=()) for m in regex.finditer(SPLIT, text)]
    return np.concatenate(ids)


def decode(ids: np.ndarray, ranks_path: str) -> bytes:
    """The bytes that token ids stand for, one after the other."""
    return encodings(ranks_path)[0].decode_bytes(ids.tolist())


def slices(batch: pa.RecordBatch, rows: int) -> Iterator[pa.RecordBatch]:
    return (batch.slice(start, rows) for start in range(0, len(batch), rows))


def word_ends(chunk: str, start: int, size: int, overlap: int) -> tuple[np.ndarray, np.ndarray]:
    """Ends of words in the parts of a chunk that the chunk before it and the one after it hold too."""
    ends = np.array([m.end() for m in regex.finditer(SPLIT, chunk)], dtype=np.int64)
    return ends[ends <= overlap] + start, ends[(ends >= size) & (ends <= len(chunk) - AHEAD)] + start


def encode_texts(
    docs: DataFrame,
    ranks_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = CHUNK,
    overlap: int = OVERLAP,
    with_bytes: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Token ids of all texts: those of up to ``size`` characters in the first table, longer ones in the second.

    Both hold the id column, ``text_row``, ``piece`` and ``ids``.  A short text is one row, with a null
    ``text_row``.  A longer text has one or more pieces, numbered from 0, whose ids follow each other;
    ``text_row`` tells texts apart, so null and repeated ids are fine.  A null text counts as empty and has
    no ids.  With ``with_bytes``, ``bytes`` holds what the ids decode to, to check the round trip where they
    are made.  Other columns are ignored.  Every worker must be able to open ``ranks_path``.
    """
    texts = docs.select(F.col(id_col), F.coalesce(text_col, F.lit("")).alias("text"))
    id_type = texts.schema[id_col].dataType.simpleString()
    short = texts.where(F.length("text") <= size).select(
        id_col, F.lit(None).cast("long").alias("text_row"), F.lit(0).alias("piece"), "text"
    )
    long = texts.where(F.length("text") > size).withColumn("text_row", F.monotonically_increasing_id()).checkpoint()

    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, text in zip(batch.text_row, batch.text):
                for start in range(0, len(text), size):
                    chunk = text[start : start + size + overlap]
                    yield pd.DataFrame({"text_row": [row], "start": [start], "chunk": [chunk]})

    def ends(chunk: pd.Series, start: pd.Series) -> pd.DataFrame:
        found = [word_ends(*c, size, overlap) for c in zip(chunk, start)]
        return pd.DataFrame(found, columns=["head", "tail"], dtype=object)

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc, row, text, cuts in batch.itertuples(index=False, name=None):
                for piece, (start, end) in enumerate(zip([0, *cuts], [*cuts, len(text)])):
                    yield pd.DataFrame({id_col: [doc], "text_row": [row], "piece": [piece], "text": [text[start:end]]})

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, ROWS)):
            ids = [encode(text, ranks_path, size + overlap) for text in batch["text"].to_pylist()]
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            values = pa.array(np.concatenate([np.zeros(0, np.int32), *ids]).astype(np.int32))
            columns = [*batch.columns[:3], pa.ListArray.from_arrays(pa.array(offsets), values)]
            if with_bytes:
                columns.append(pa.array([decode(row, ranks_path) for row in ids], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, names=names)

    names = [id_col, "text_row", "piece", "ids", "bytes"][: 4 + with_bytes]
    split = long.select("text_row", "text").mapInPandas(chunks, "text_row long, start long, chunk string")
    split = split.repartition("text_row", "start")
    both = F.pandas_udf(ends, "head array<long>, tail array<long>")("chunk", "start")
    seams = split.select("text_row", "start", both.alias("ends")).groupBy("text_row").agg(
        F.sort_array(F.collect_list(F.struct("start", "ends.head", "ends.tail"))).alias("c")
    )
    common = "transform(sequence(1, size(c) - 1), i -> array_min(array_intersect(c[i - 1].tail, c[i].head)))"
    cuts = seams.select("text_row", F.expr(f"filter({common}, cut -> cut is not null)").alias("cuts"))
    cut = long.join(cuts, "text_row").select(id_col, "text_row", "text", "cuts")
    schema = f"`{id_col}` {id_type}, text_row long, piece int"
    parts = cut.mapInPandas(pieces, f"{schema}, text string").repartition("text_row", "piece")
    result = f"{schema}, ids array<int>" + ", bytes binary" * with_bytes
    return short.mapInArrow(encoded, result), parts.mapInArrow(encoded, result)


def decoded(ids: Column, ranks_path: str) -> Column:
    """``decode`` as a column expression; null for null."""

    def run(rows: pd.Series) -> pd.Series:
        return pd.Series([None if ids is None else decode(ids, ranks_path) for ids in rows], dtype=object)

    return F.pandas_udf(run, "binary")(ids)
