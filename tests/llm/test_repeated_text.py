"""Removal of repeated byte strings against a count of every window."""

from collections import Counter
from hashlib import sha256
from random import Random

from shopstream.llm.repeated_text import LENGTH, remove_repeated_text
from tests.llm.texts import sentence_maker


def plain_removal(texts):
    data = {i: (t or "").encode() for i, t in texts}
    counts = Counter(b[k : k + LENGTH] for b in data.values() for k in range(len(b) - LENGTH + 1))
    out = {}
    for i, b in data.items():
        gone = bytearray(len(b) + 1)
        for k in range(len(b) - LENGTH + 1):
            if counts[b[k : k + LENGTH]] > 1:
                gone[k : k + LENGTH] = b"\1" * LENGTH
        kept = bytes(c for c, g in zip(b, gone) if not g)
        stretches = sum(gone[k] and not (k and gone[k - 1]) for k in range(len(b)))
        out[i] = (len(b), len(b) - len(kept), stretches, sha256(kept).hexdigest())
    return out


def test_removal_equals_window_counts(spark):
    words, r = sentence_maker(8), Random(9)
    shared = [words(60), words(45) + " é日本", "ab" * 200, words(400)]
    texts = [None, "", "x" * 199, "y" * 200, "z" * 201, shared[3], shared[3]]
    for _ in range(60):
        parts = [words(r.randint(0, 60)), r.choice(shared)[r.randint(0, 30) :], words(r.randint(0, 20))]
        r.shuffle(parts)
        texts.append(" ".join(parts))
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, first string").repartition(4)
    found = {r[0]: tuple(r[1:5]) for r in remove_repeated_text(docs).collect()}
    assert found == plain_removal(rows)


def test_empty_table(spark):
    assert remove_repeated_text(spark.createDataFrame([], "doc_id long, text string")).count() == 0
