"""A training corpus in five stages, from raw documents to packed sequences.

Every stage takes what the stage before it kept.  All but the last return the
columns of the documents; the last returns one row per packed piece.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from shopstream.llm.boilerplate import remove_widespread_lines
from shopstream.llm.contamination import benchmark_matches
from shopstream.llm.encoding import default_tokenizer
from shopstream.llm.near_duplicates import near_duplicate_groups
from shopstream.llm.packing import pack_documents
from shopstream.llm.queries import training_texts
from shopstream.llm.toxicity import train_toxicity
from shopstream.session import run_dir

TOXIC = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leaves out documents that are more likely toxic than not."""
    model = train_toxicity(training_texts(spark, base_dir, "toxic"))
    return docs.where(model.score(F.col("text")) < TOXIC)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Takes lines that stand on many sites out of all texts but the first with the line.

    Documents of which nothing is left go: other documents have all their lines.
    """
    cleaned = remove_widespread_lines(docs, keep_first=True).where(r"removed_lines = 0 or text rlike '\\S'")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every group of near duplicates."""
    groups = near_duplicate_groups(docs)
    return docs.join(groups.where("doc_id = component_id").select("doc_id").distinct(), "doc_id", "left_semi")


def drop_leaked(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leaves out documents that repeat a benchmark item."""
    leaks = benchmark_matches(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Packs the remaining documents into sequences of 2048 tokens."""
    return pack_documents(docs, default_tokenizer())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line deduplication", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaked),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applies all stages to the documents; each writes its result and the next reads it."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    base = run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{base}/{k}")
        docs = spark.read.parquet(f"{base}/{k}")
    return docs
