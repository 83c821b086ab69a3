"""Toxicity by compression distance: which of two dictionaries shortens a window more.

Two zstandard dictionaries hold the same common words.  One also holds the
words that mark toxic training texts, the other ordinary words in their place.
A window with toxic wording compresses to fewer bytes under the first.  Windows
that do are measured again word by word, and a text's score rests on the two
words with the largest savings, so it does not depend on the text's length.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

#: Whole words of up to about 100 bytes; longer runs without spaces are cut.
WINDOW = re.compile(rb"\S.{0,100}\S{0,64}", re.S)
EDGES = b".,;:!?*&%$#|\"'()"
#: zstandard never starts a match in the last eight bytes of its input.
TAIL = b" " + b"\0" * 8
#: Bytes that a window must save before its words are measured.
SUSPICIOUS = 2
COMMON_WORDS, MARKED_BYTES = 2_300, 6_000


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionaries and the logistic curve from saved bytes to a probability."""

    ordinary: bytes
    toxic: bytes
    lead: bytes
    slope: float
    offset: float

    def compressors(self) -> list[Callable[[bytes], bytes]]:
        import zstandard

        settings = zstandard.ZstdCompressionParameters.from_level(
            7, min_match=3, window_log=17, write_content_size=False, write_dict_id=False,
            write_checksum=False, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        )
        found = []
        for content in (self.ordinary, self.toxic):
            words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(compression_params=settings)
            found.append(zstandard.ZstdCompressor(dict_data=words, compression_params=settings).compress)
        return found

    def savings(self) -> Callable[[str | None], int]:
        """A function from a text to the bytes that its two most toxic words save."""
        if not self.toxic:
            return lambda text: 0
        ordinary, toxic = self.compressors()

        def saved(part: bytes) -> int:
            return len(ordinary(part)) - len(toxic(part))

        def of_text(text: str | None) -> int:
            first = second = 0
            for window in WINDOW.findall((text or "").lower().encode()):
                if saved(b" " + window + TAIL) < SUSPICIOUS:
                    continue
                for word in window.split():
                    n = saved(self.lead + b" " + word.strip(EDGES) + TAIL)
                    if n > first:
                        first, second = n, first
                    elif n > second:
                        second = n
            return first + second

        return of_text

    def score(self, text: Column) -> Column:
        """Probability that a text is toxic; null and empty texts score as texts without a toxic word."""

        @F.pandas_udf("double")
        def scored(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            savings = self.savings()
            for texts in parts:
                yield pd.Series([self.probability(savings(t)) for t in texts], dtype="float64")

        return scored(text)

    def probability(self, saved: float) -> float:
        return 1 / (1 + math.exp(min(700, self.offset - self.slope * saved)))


def without_copies(texts: list[tuple[str, int]]) -> list[tuple[set[str], int]]:
    """Word sets of the texts; of texts with the same least-hashed long word, one stays."""
    seen, out = set(), []
    for text, label in texts:
        words = set(re.findall(r"\w+", text.lower()))
        key = min((crc32(w.encode()) for w in words if len(w) > 8), default=crc32(text.encode()))
        if key not in seen:
            seen.add(key)
            out.append((words, label))
    return out


def beginnings(words: set[str]) -> set[str]:
    """Each word as a whole, and its first 3 to 9 letters."""
    return {" " + w[:k] for w in words for k in range(3, min(len(w), 9) + 1)} | {f" {w} " for w in words}


def marks(texts: list[tuple[set[str], int]], least: int = 4, deviations: float = 6) -> list[str]:
    """Words and word beginnings that toxic texts hold far more often than chance allows."""
    n_toxic = sum(label for _, label in texts)
    n_other = len(texts) - n_toxic
    counts = [Counter(), Counter(p for words, label in texts if label for p in beginnings(words))]
    counts[1] = {p: n for p, n in counts[1].items() if n >= least}
    for words, label in texts:
        if not label:
            counts[0].update(p for p in beginnings(words) if p in counts[1])
    found = {}
    for part, n in counts[1].items():
        if n_other:
            m = counts[0][part]
            pooled = (n + m + 1) / len(texts) * (1 / n_toxic + 1 / n_other)
            strength = (n / n_toxic - m / n_other) / math.sqrt(pooled)
            if strength > deviations:
                found[part] = strength
    kept: list[str] = []
    for part in sorted(found, key=lambda p: (-found[p], -len(p), p)):
        if not any(part in k or k in part for k in kept):
            kept.append(part)
    return kept


def logistic_curve(x: np.ndarray, y: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset of P(y = 1) = 1 / (1 + exp(offset - slope * x)), by damped Newton steps."""
    data = np.column_stack([x, -np.ones_like(x)])
    w = np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(data @ w, -30, 30)))
        hessian = (data * (p * (1 - p))[:, None]).T @ data + 0.01 * np.eye(2)
        w += np.linalg.solve(hessian, data.T @ (y - p) - 0.01 * w)
    return float(w[0]), float(w[1])


def train_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learns both dictionaries and the calibration from a bounded sample of labelled texts.

    The rows are brought to the driver, so pass some thousands (see
    ``bounded_sample``).  Rows with a null text or label are left out.  Where no
    wording marks toxic texts, every text scores their share among the labelled ones.
    """
    text, label = F.col(text_col).cast("string"), F.col(label_col).cast("int")
    sample = labelled.select(text.alias("text"), label.alias("label")).where("text is not null and label in (0, 1)")
    texts = sorted((r.text, r.label) for r in sample.toLocalIterator())
    single = without_copies(texts)
    found = marks(single)
    y = np.array([label for _, label in texts], dtype=float)
    common = Counter(w for t, label in texts if not label for w in t.lower().split())
    ranked = sorted(common, key=lambda w: (-common[w], w))
    marked = Counter(w for t, label in texts if label for w in re.findall(r"\w+", t.lower()))
    stems = [m.rstrip(" ") for m in found]
    toxic_words = [w for w in sorted(marked, key=lambda w: (-marked[w], w)) if any(s in f" {w} " for s in stems)]
    if not toxic_words:
        share = (y.sum() + 0.5) / (len(y) + 10)
        return ToxicityModel(b"", b"", b"", 0.0, math.log(1 / share - 1))

    def joined(words: list[str]) -> bytes:
        return (" ".join(reversed(words)) + " ").encode()

    shared = joined(ranked[:COMMON_WORDS])
    toxic = joined(toxic_words)[-MARKED_BYTES:]
    ordinary = joined(ranked[COMMON_WORDS : COMMON_WORDS + 3000])[-len(toxic) :].rjust(len(toxic))
    model = ToxicityModel(ordinary + shared, toxic + shared, shared[-60:-20], 0.0, 0.0)
    savings = model.savings()
    x = np.array([savings(t) for t, _ in texts], dtype=float)
    slope, offset = logistic_curve(x, y)
    return ToxicityModel(model.ordinary, model.toxic, model.lead, slope, offset)
