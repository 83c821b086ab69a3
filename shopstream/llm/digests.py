"""Checksums of values that are spread over many rows."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame


def joined_sha256(rows: DataFrame, key: str, order: str, joined: dict[str, str]) -> DataFrame:
    """SHA-256 of each key's values in the order of ``order``, with a separator between them.

    ``joined`` names the text or binary columns and their separators; each becomes the hexadecimal
    checksum.  The rows of a key pass through one task in order, which holds one batch at a time, so
    a key can have any number of rows.  Keys must not be null.
    """
    separators = {column: separator.encode() for column, separator in joined.items()}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, sums = None, {}
        for batch in batches:
            done = []
            for row_key, *values in batch.itertuples(index=False, name=None):
                if row_key != current:
                    if sums:
                        done.append((current, *(s.hexdigest() for s in sums.values())))
                    current, sums = row_key, {}
                for (column, separator), value in zip(separators.items(), values):
                    if column in sums:
                        sums[column].update(separator)
                    sums.setdefault(column, sha256()).update(value.encode() if isinstance(value, str) else value)
            yield pd.DataFrame(done, columns=[key, *separators])
        if sums:
            yield pd.DataFrame([(current, *(s.hexdigest() for s in sums.values()))], columns=[key, *separators])

    key_type = rows.schema[key].dataType.simpleString()
    return (
        rows.repartition(key)
        .sortWithinPartitions(key, order)
        .select(key, *separators)
        .mapInPandas(run, ", ".join([f"`{key}` {key_type}", *(f"`{c}` string" for c in separators)]))
    )
