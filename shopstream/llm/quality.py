"""Text quality learned from trusted good texts and unlabelled web text alone.

A linear model over binned text statistics minimises the non-negative unbiased
risk of positive-unlabelled learning: the loss of good texts, plus the loss of
unlabelled texts as bad ones less the share of it that the good texts among
them cause.  That difference estimates a loss, so training never lets it fall
below zero.  The share of good texts among the unlabelled ones is estimated first.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

BINS = 12
SYMBOLS = re.compile(r"[^\w\s.,;:'\"()-]")
STATISTICS = (
    "log_length", "word_length", "upper", "digit", "symbol", "stop", "distinct_words", "distinct_pairs",
    "top_word", "distinct_lines", "line_length", "long_words",
)


def statistics(text: str | None) -> list[float]:
    """Shares and averages of one text, in the order of ``STATISTICS``; all 0 without words."""
    text = text or ""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    n, chars = len(words), len(text)
    letters = "".join(words)
    counts: dict[str, int] = {}
    for w in words:
        counts[w] = counts.get(w, 0) + 1
    lines = [x for x in text.split("\n") if x.strip()]
    return [
        float(np.log(chars)),
        len(letters) / n,
        sum(map(str.isupper, letters)) / len(letters),
        sum(map(str.isdigit, letters)) / len(letters),
        len(SYMBOLS.findall(letters)) / n,
        (text.count(".") + text.count(",")) / n,
        len(counts) / n**0.8,
        len(set(zip(words, words[1:]))) / n,
        max(counts.values()) / n,
        len(set(lines)) / len(lines),
        float(np.log(chars / len(lines))),
        sum(len(w) > 25 for w in words) / n,
    ]


@dataclass(frozen=True)
class QualityModel:
    """Bin edges of every statistic, a weight for every bin, and a constant."""

    edges: np.ndarray
    weights: np.ndarray
    constant: float
    prior: float

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(binned(rows, self.edges) @ self.weights + self.constant, -30, 30)))

    def score(self, text: Column) -> Column:
        """Probability that a text is good; null counts as empty."""

        @F.pandas_udf("double")
        def scored(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in parts:
                rows = np.array([statistics(t) for t in texts]).reshape(-1, len(STATISTICS))
                yield pd.Series(self.probabilities(rows))

        return scored(text)


def binned(rows: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """One column for every bin of every statistic, 1 where the row falls into it."""
    out = np.zeros((len(rows), edges.shape[0] * (edges.shape[1] + 1)))
    for k, cuts in enumerate(edges):
        place = np.searchsorted(cuts, rows[:, k], side="right") + k * (edges.shape[1] + 1)
        out[np.arange(len(rows)), place] = 1
    return out


def minimise(good: np.ndarray, other: np.ndarray, prior: float | None, steps: int = 600, decay: float = 1e-3):
    """Weights and constant of the linear model with the least risk, by Adam steps.

    With ``prior`` the risk is the non-negative positive-unlabelled one;
    without it, good texts are told from all unlabelled ones.
    """

    def slope(x: np.ndarray, w: np.ndarray, label: int) -> np.ndarray:
        """Gradient of the mean logistic loss of rows that all have one label."""
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        return x.T @ (p - label) / len(x)

    def loss(x: np.ndarray, w: np.ndarray) -> float:
        """Mean loss of the rows as bad texts."""
        return float(np.logaddexp(0, x @ w).mean())

    good, other = (np.column_stack([x, np.ones(len(x))]) for x in (good, other))
    w = np.zeros(good.shape[1])
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, steps + 1):
        if prior is None:
            g = 0.5 * slope(good, w, 1) + 0.5 * slope(other, w, 0)
        else:
            bad_part = slope(other, w, 0) - prior * slope(good, w, 0)
            if loss(other, w) - prior * loss(good, w) < 0:
                g = -bad_part
            else:
                g = prior * slope(good, w, 1) + bad_part
        g = g + decay * np.append(w[:-1], 0)
        mean, square = 0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g * g
        w = w - 0.05 * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.999**t)) + 1e-8)
    return w[:-1], float(w[-1])


def good_share(good_scores: np.ndarray, other_scores: np.ndarray) -> float:
    """Share of good texts among the unlabelled ones.

    Above any score, the unlabelled texts hold at least that share of what the
    good texts hold, so the smallest ratio over all scores bounds it from above;
    scores that fewer than a tenth of the good texts reach are too noisy to count.
    """
    cuts = np.quantile(good_scores, np.linspace(0, 0.9, 46))
    ratios = [(other_scores >= c).mean() / (good_scores >= c).mean() for c in cuts]
    return float(np.clip(min(ratios), 0.05, 0.99))


def train_quality(good: DataFrame, unlabelled: DataFrame, text_col: str = "text") -> QualityModel:
    """Learns from bounded samples of texts known to be good and of unlabelled ones.

    The statistics of each row are brought to the driver, so pass some thousands
    (see ``bounded_sample``).  Null texts are left out.  Without good texts every
    text scores 0.5.
    """

    def sample(texts: DataFrame) -> np.ndarray:
        text = F.col(text_col).cast("string")
        numbers = F.pandas_udf(lambda t: pd.Series([statistics(x) for x in t]), "array<double>")
        found = texts.select(text.alias("text")).where("text is not null").select(numbers("text").alias("s")).collect()
        return np.array(sorted(r.s for r in found)).reshape(-1, len(STATISTICS))

    p, u = sample(good), sample(unlabelled)
    if not len(p) or not len(u):
        return QualityModel(np.zeros((len(STATISTICS), 1)), np.zeros(2 * len(STATISTICS)), 0.0, 0.5)
    edges = np.quantile(np.vstack([p, u]), np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    xp, xu = binned(p, edges), binned(u, edges)
    w, b = minimise(xp, xu, None)
    prior = good_share(xp @ w + b, xu @ w + b)
    w, b = minimise(xp, xu, prior)
    return QualityModel(edges, w, b, prior)
