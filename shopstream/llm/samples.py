"""Bounded samples of rows for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

PARTS = 1_000_000


def bounded_sample(rows: DataFrame, most: int, key: str) -> DataFrame:
    """About ``most`` rows at the most, chosen by the hash of ``key``; fewer rows stay as they are."""
    n = rows.count()
    if n <= most:
        return rows
    return rows.where(F.pmod(F.xxhash64(key), F.lit(PARTS)) < int(PARTS * most / n))
