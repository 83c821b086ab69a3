"""Whitening of vectors: projection on the leading principal components, each scaled to variance one.

The covariance is summed up where the vectors are.  Only the covariance matrix comes to
the driver, whose size depends on the vectors' length alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

#: Eigenvalues this close (as a share of the matrix norm) form a cluster, whose vectors are kept orthogonal.
CLUSTER = 1e-3
#: Rounds of inverse iteration; a start vector needs one or two.
ROUNDS = 4


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Householder reflections ``q`` and the two diagonals of ``q.T @ matrix @ q``."""
    a, q = np.array(matrix, dtype=float), np.eye(len(matrix))
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if not (size := np.linalg.norm(v)):
            continue
        v /= size
        a[k + 1 :] -= 2 * np.outer(v, v @ a[k + 1 :])
        a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def eigenvalues_below(diagonal: np.ndarray, beside: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Sturm counts: how many eigenvalues of the tridiagonal matrix are less than each ``x``."""
    tiny = np.finfo(float).tiny ** 0.5
    count, pivot = np.zeros(len(x), dtype=int), np.ones(len(x))
    for d, e in zip(diagonal, [0.0, *beside]):
        pivot = d - x - e * e / pivot
        pivot[np.abs(pivot) < tiny] = -tiny
        count += pivot < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` largest eigenvalues, falling, each by bisection to the last bit."""
    reach = np.abs([0.0, *beside]) + np.abs([*beside, 0.0])
    rank = len(diagonal) - 1 - np.arange(min(most, len(diagonal)))
    low, high = np.full(len(rank), min(diagonal - reach)), np.full(len(rank), max(diagonal + reach))
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        above = eigenvalues_below(diagonal, beside, middle) <= rank
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def leading_eigenvectors(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as rows."""
    diagonal, beside, q = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, beside, most)
    t = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    norm = np.abs(t).sum(axis=1).max() or 1.0
    random = np.random.default_rng(0)
    found: list[np.ndarray] = []
    for k, value in enumerate(values):
        cluster = [v for v, other in zip(found, values) if other - value < CLUSTER * norm]
        # a shift beside the eigenvalue keeps the system solvable; k sets equal eigenvalues apart
        system = t - (value + (k + 1) * np.finfo(float).eps * norm) * np.eye(len(t))
        v = random.normal(size=len(t))
        for _ in range(ROUNDS):
            v = np.linalg.solve(system, v / np.linalg.norm(v))
            for _ in range(2):
                for other in cluster:
                    v -= (v @ other) * other
        found.append(v / np.linalg.norm(v))
    return values, np.array(found).reshape(len(values), len(t)) @ q.T


def summed(vectors: DataFrame, column: str, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """``part`` of a block of vectors (a flat array), summed over all blocks; only the sums come to the driver."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(part(np.stack(batch[column])) for batch in batches if len(batch))
        if not np.isscalar(total):
            yield pd.DataFrame({"cell": np.arange(len(total)), "part": total})

    cells = vectors.select(column).mapInPandas(run, f"cell int, part {kind}").groupBy("cell").agg(F.sum("part"))
    return np.array([value for _, value in sorted(cells.collect())])


def covariance(vectors: DataFrame, column: str, mean: np.ndarray, n: int) -> np.ndarray:
    """Covariance with divisor ``n``; vectors are centred before they are multiplied."""

    def products(block: np.ndarray) -> np.ndarray:
        centred = block - mean
        return (centred.T @ centred).ravel()

    return summed(vectors, column, products, "double").reshape(len(mean), len(mean)) / n


@dataclass
class Whitening:
    """A fitted projection.  ``components`` are unit vectors in rows; ``explained`` are shares of the variance."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    explained: np.ndarray

    def project(self, vector: Column) -> Column:
        """The whitened vector, one entry per component; null for vectors of another length."""
        mean = self.sums / max(self.n, 1)
        scaled = self.components / np.sqrt(self.variances)[:, None]

        def run(vectors: pd.Series) -> pd.Series:
            fits = vectors.map(lambda x: x is not None and len(x) == len(mean)).astype(bool)
            rows = iter((np.stack(vectors[fits]) - mean) @ scaled.T if fits.any() else ())
            return pd.Series([next(rows) if fit else None for fit in fits], dtype=object)

        return F.pandas_udf(run, "array<double>")(vector)

    def identity_error(self, vectors: DataFrame, column: str) -> float:
        """How far the covariance of the whitened vectors is from the identity, at most."""
        if not len(self.components):
            return 0.0
        whitened = vectors.select(self.project(F.col(column)).alias("whitened"))
        found = covariance(whitened, "whitened", np.zeros(len(self.components)), self.n)
        return float(np.abs(found - np.eye(len(found))).max())


def fit_whitening(vectors: DataFrame, column: str, most: int = 16) -> tuple[Whitening, DataFrame]:
    """Fits on every distinct vector once; returns the projection and the stored distinct vectors.

    Vectors are arrays of whole numbers without nulls; null vectors are left out.  If lengths differ,
    only vectors of the most frequent length count (of two, the longer).  Directions without variance
    cannot be whitened, so there may be fewer than ``most`` components, and there are none for an
    empty table.
    """
    distinct = vectors.select(column).where(F.col(column).isNotNull() & (F.size(column) > 0)).distinct().checkpoint()
    lengths = distinct.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).head()
    if lengths is None:
        return Whitening(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), np.zeros(0)), distinct
    length, n = lengths
    distinct = distinct.where(F.size(column) == length)
    sums = summed(distinct, column, lambda block: block.sum(axis=0), "bigint")
    matrix = covariance(distinct, column, sums / n, n)
    values, components = leading_eigenvectors(matrix, most)
    usable = values > length * np.finfo(float).eps * np.trace(matrix)
    share = values[usable] / np.trace(matrix) if usable.any() else values[usable]
    return Whitening(n, sums, values[usable], components[usable], share), distinct
