"""Word counts over text lines and integer averages per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def batch_tokens(lines: DataFrame) -> DataFrame:
    """Tokens of the batch count: trailing spaces removed, blank lines skipped, split on each space.

    Empty tokens from leading or repeated spaces are kept.
    """
    trimmed = lines.select(F.rtrim(F.col("line")).alias("line")).where(F.length("line") > 0)
    return trimmed.select(F.explode(F.split("line", " ", -1)).alias("word"))


def stream_tokens(lines: DataFrame) -> DataFrame:
    """Tokens of the running count: split on each space, empty pieces dropped."""
    words = lines.select(F.explode(F.split("line", " ", -1)).alias("word"))
    return words.where(F.length("word") > 0)


def count_words(words: DataFrame) -> DataFrame:
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def as_text_lines(counts: DataFrame) -> DataFrame:
    """Counts as text lines ``(word,cnt)``."""
    return counts.select(F.format_string("(%s,%d)", "word", "cnt").alias("value"))


def write_text_lines(counts: DataFrame, path: str) -> None:
    """Write word counts as a text file of ``(word,cnt)`` lines."""
    as_text_lines(counts).write.mode("errorifexists").option("lineSep", "\n").text(path)


def from_text_lines(lines: DataFrame) -> DataFrame:
    """Word counts from lines ``(word,cnt)``; a word can hold commas and brackets itself."""
    parts = r"(?s)^\((.*),([0-9]+)\)\z"
    return lines.select(
        F.regexp_extract("value", parts, 1).alias("word"), F.regexp_extract("value", parts, 2).cast("bigint").alias("cnt")
    )


def keyed_int_average(pairs: DataFrame) -> DataFrame:
    """Per key: count, 64-bit sum and their quotient truncated toward zero."""
    valid = pairs.where(F.col("value").isNotNull())
    out = valid.groupBy("key").agg(
        F.count(F.lit(1)).alias("cnt"), F.sum(F.col("value").cast("bigint")).alias("total")
    )
    return out.withColumn("avg", F.expr("total div cnt"))
