"""Chunked encoding against the tokenizer library on whole texts, and exact round trips."""

import random

import pytest
from pyspark.sql import functions as F

from shopstream.llm.byte_pairs import decoded, encode, encode_texts, encodings
from shopstream.llm.encoding import default_tokenizer

RANKS = default_tokenizer("byte_bpe_multi_50k.tiktoken")
PARTS = ["a", "b", " ", "  ", "\n", "'", "'s", "'re", "1", "é", "日", "!", "\t", " x", "' '", "'ll'", "😀"]


def texts():
    pick = random.Random(3)
    mixed = ["".join(pick.choices(PARTS, k=pick.randint(0, 300))) for _ in range(150)]
    runs = ["a" * 200 + "b c" * 50, " " * 300 + "x y" * 20, "'" * 100 + "s" * 100 + " " * 90 + "re'll" * 30, "\n" * 150 + "a b" * 40]
    return [*mixed, *runs, None, ""]


@pytest.mark.parametrize("size, overlap", [(7, 5), (40, 12), (100, 30), (50_000, 500)])
def test_chunks_give_the_ids_of_the_whole_text(spark, size, overlap):
    rows = [(i if i % 3 else None, i, t, "clash") for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, k long, text string, piece string")
    short, long = encode_texts(docs, RANKS, id_col="k", size=size, overlap=overlap, with_bytes=True)
    ids = short.unionByName(long)
    found = {}
    for r in sorted(ids.withColumn("b", decoded(F.col("ids"), RANKS)).collect(), key=lambda r: r.piece):
        assert r.b == r.bytes
        before = found.get(r.k, ([], b""))
        found[r.k] = before[0] + r.ids, before[1] + bytes(r.b)
    whole = encodings(RANKS)[0]
    assert found == {i: (whole.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(texts())}


def test_repeated_and_null_ids_keep_texts_apart(spark):
    long = "some words here " * 40
    docs = spark.createDataFrame([(1, long), (1, long), (None, long)], "doc_id long, text string")
    short, long_texts = encode_texts(docs, RANKS, size=100, overlap=30)
    rows = long_texts.collect()
    assert short.count() == 0
    assert len({r.text_row for r in rows}) == 3
    assert sum(len(r.ids) for r in rows) == 3 * len(encodings(RANKS)[0].encode_ordinary(long))


def test_very_long_runs():
    assert len(encode(" " * 1_200_000 + "x", RANKS)) > 1
    by_word, word = encodings(RANKS)
    assert list(encode("ab" * 60_000, RANKS)) == by_word.encode_ordinary("ab" * 60_000)


def test_empty_table(spark):
    for ids in encode_texts(spark.createDataFrame([], "doc_id long, text string"), RANKS):
        assert ids.collect() == []
