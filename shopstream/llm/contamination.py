"""Search for benchmark items in training text.

The benchmark items form an inverted index with BM25 weights, in blocks of
items.  Every passage of every document is a query.  The largest weight that a
word has in a block bounds what it adds to the score of any item there, so whole
blocks are ruled out by one sum (block-max WAND); only the others are scored.
Items that score above a share of their own full score are kept if the passage
repeats the wording of both their question and their answer, or of the whole
item where it has no separate answer.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T

WORD = re.compile(r"\w+")
K1, B = 1.2, 0.75
#: Items of one block, and items that one index holds; more items take several passes over the documents.
BLOCK, MOST_ITEMS = 4, 1_000
#: Least share of an item's own score, and of the word sequences of its question and of its answer.
LEAST_SCORE, LEAST_OVERLAP = 0.6, 0.8
#: Share of the words of an item without a separate answer that counts as its question.
QUESTION = 0.7
#: Changed words that such an item may have in any case; each is in three word sequences.
CHANGED = 2
#: Passages that are scored at once.
PASSAGES = 512


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def sequences(part: list[str], n: int = 3) -> set[tuple[str, ...]]:
    """The n-word sequences of a text; a shorter one is a sequence as a whole."""
    n = min(n, len(part))
    return {tuple(part[k : k + n]) for k in range(len(part) - n + 1)} if n else set()


class ItemIndex:
    """BM25 weights of all words in all items, each item's weights adding up to 1."""

    def __init__(self, items: tuple[tuple[str, str | None], ...]):
        split = []
        for question, answer in items:
            q, a = words(question), words(answer)
            if answer is None:
                cut = max(1, round(QUESTION * len(q)))
                q, a = q[:cut], q[cut:]
            split.append((q, a))
        self.parts = [(sequences(q), sequences(a)) for q, a in split]
        self.whole = [None if answer is not None else sequences(q + a) for (q, a), (_, answer) in zip(split, items)]
        self.part_words = [(set(q), set(a)) for q, a in split]
        bags = [Counter(q + a) for q, a in split]
        sizes = np.array([max(1, b.total()) for b in bags])
        spread = Counter(w for b in bags for w in b)
        self.ids = {w: k + 1 for k, w in enumerate(sorted(spread))}
        blocks = -(-len(items) // BLOCK)
        self.weights = np.zeros((len(self.ids) + 1, blocks * BLOCK), np.float32)
        for i, bag in enumerate(bags):
            for w, n in bag.items():
                rarity = np.log(1 + (len(items) - spread[w] + 0.5) / (spread[w] + 0.5))
                self.weights[self.ids[w], i] = rarity * n * (K1 + 1) / (n + K1 * (1 - B + B * sizes[i] / sizes.mean()))
        self.weights /= np.maximum(self.weights.sum(0), 1e-9)
        self.block_most = self.weights.reshape(-1, blocks, BLOCK).max(2)
        self.step = int(sizes.max())

    def matches(self, text: str | None) -> dict[int, float]:
        """Items that the text repeats, with their best score.

        Passages are twice as long as the longest item and start that many words
        apart, so each place where an item can stand lies within one passage.
        """
        found: dict[int, float] = {}
        text_words = words(text)
        ids = np.fromiter((self.ids.get(w, 0) for w in text_words), np.int32, len(text_words))
        step = self.step
        n = max(1, -(-len(ids) // step) - 1)
        padded = np.zeros((n + 1) * step, np.int32)
        padded[: len(ids)] = ids
        rows = padded.reshape(-1, step)
        for a in range(0, n, PASSAGES):
            b = min(n, a + PASSAGES)
            query = np.sort(np.hstack([rows[a:b], rows[a + 1 : b + 1]]), axis=1)
            query[:, 1:][query[:, 1:] == query[:, :-1]] = 0
            place, term = np.nonzero(query)
            if not len(place):
                continue
            held = query[place, term]
            starts = np.searchsorted(place, np.arange(b - a))
            full = np.diff(np.append(starts, len(place))) > 0
            bound = np.zeros((b - a, self.block_most.shape[1]), np.float32)
            bound[full] = np.add.reduceat(self.block_most[held], starts[full], axis=0)
            for passage, block in zip(*np.nonzero(bound >= LEAST_SCORE)):
                terms = query[passage][query[passage] > 0]
                scores = self.weights[terms, block * BLOCK : (block + 1) * BLOCK].sum(0)
                for k in np.nonzero(scores >= LEAST_SCORE)[0]:
                    item, start = int(block * BLOCK + k), (a + int(passage)) * step
                    if scores[k] > found.get(item, 0) and self.repeats(text_words[start : start + 2 * step], item):
                        found[item] = float(scores[k])
        return found

    def repeats(self, passage: list[str], item: int) -> bool:
        """Whether the passage has the wording of the item's question and of its answer.

        Without a separate answer the whole item counts, and a quarter of the words of each part is enough.
        """
        whole = self.whole[item]
        if whole is not None:
            missing = len(whole - sequences(passage, len(next(iter(whole)))))
            allowed = min(max((1 - LEAST_OVERLAP) * len(whole), 3 * CHANGED), len(whole) / 2)
            held = set(passage)
            return missing <= allowed and all(len(p & held) >= len(p) // 4 for p in self.part_words[item])
        there = {n: sequences(passage, n) for n in {len(next(iter(p))) for p in self.parts[item] if p}}
        return all(sum(s in there[len(s)] for s in p) >= LEAST_OVERLAP * len(p) for p in self.parts[item] if p)


@lru_cache(maxsize=4)
def index_of(items: tuple[tuple[str, str | None], ...]) -> ItemIndex:
    return ItemIndex(items)


def benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    question_col: str = "text",
    answer_col: str | None = None,
) -> DataFrame:
    """One row for each document and benchmark item that it repeats: both ids and ``score``.

    Without ``answer_col``, most of the item's wording must be there, wherever
    words were changed, and some words of its last part.
    Items without words match nothing, nor do null or empty texts.  Repeated
    rows of documents or items each give their own rows.
    """
    answer = F.col(answer_col).cast("string") if answer_col else F.lit(None).cast("string")
    table = items.select(F.col(item_col).alias("item"), F.col(question_col).cast("string").alias("q"), answer.alias("a"))
    table = table.where(F.concat_ws(" ", "q", "a").rlike(r"\w"))
    shards = -(-table.count() // MOST_ITEMS)
    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType),
        T.StructField(item_col, items.schema[item_col].dataType),
        T.StructField("score", T.DoubleType()),
    ])
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    out = docs.sparkSession.createDataFrame([], schema)
    for shard in range(shards):
        part = table.where(F.pmod(F.xxhash64("item", "q"), F.lit(shards)) == shard).orderBy("item", "q", "a").collect()
        names, held = [r.item for r in part], tuple((r.q or "", r.a) for r in part)

        def search(parts: Iterator[pd.DataFrame], names: list = names, held: tuple = held) -> Iterator[pd.DataFrame]:
            index = index_of(held)
            for frame in parts:
                rows = [
                    (doc, names[k], score)
                    for doc, text in zip(frame["id"], frame["text"])
                    for k, score in sorted(index.matches(text).items())
                ]
                yield pd.DataFrame(rows, columns=schema.names)

        if part:
            out = out.unionByName(texts.mapInPandas(search, schema))
    return out
