"""Corpus jobs over the ``documents`` table of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shopstream.llm.boilerplate import remove_widespread_lines
from shopstream.llm.byte_pairs import encode_texts
from shopstream.llm.contamination import benchmark_matches
from shopstream.llm.digests import joined_sha256
from shopstream.llm.encoding import default_tokenizer
from shopstream.llm.near_duplicates import near_duplicate_groups
from shopstream.llm.packing import pack_documents
from shopstream.llm.personal_data import find_personal_data
from shopstream.llm.quality import train_quality
from shopstream.llm.quality_rules import kept_by, learn_rules, text_statistics
from shopstream.llm.repeated_text import remove_repeated_text
from shopstream.llm.samples import bounded_sample
from shopstream.llm.token_counts import token_count
from shopstream.llm.toxicity import train_toxicity
from shopstream.llm.whitening import fit_whitening

#: Labelled and unlabelled documents that a classifier is fitted on, at most.
MOST_LABELLED = 8_000


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document packed into training sequences of 2048 tokens, one row per piece."""
    return pack_documents(documents(spark, base_dir), default_tokenizer())


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of training: one in five, by the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def training_texts(spark: SparkSession, base_dir: str, label: str, most: int = MOST_LABELLED) -> DataFrame:
    """Texts and one label of about ``most`` labelled documents that are not held out."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").select("doc_id", label)
    sample = bounded_sample(labels.where(F.col(label).isNotNull() & ~held_out()), most, "doc_id")
    return documents(spark, base_dir).select("doc_id", "text").join(F.broadcast(sample), "doc_id")


def scored(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    return docs.select("doc_id", held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that each document is toxic."""
    model = train_toxicity(training_texts(spark, base_dir, "toxic"))
    return scored(documents(spark, base_dir), model.score(F.col("text")), 0.5)


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that each document is of good quality."""
    good = training_texts(spark, base_dir, "quality").where("quality = 1")
    unlabelled = bounded_sample(documents(spark, base_dir).where(~held_out()), MOST_LABELLED, "doc_id")
    return scored(documents(spark, base_dir), train_quality(good, unlabelled).score(F.col("text")), 0.3)


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts and checksum of the exact patterns, and all spans."""
    found = find_personal_data(documents(spark, base_dir))
    counts = [c for c in found.columns if c.startswith("n_")]
    return found.select("doc_id", *counts, F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicate_groups(documents(spark, base_dir), n=3, share=(9, 10))


def documents_without_boilerplate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that stand on more than ten sites; the first document with a line keeps it."""
    return remove_widespread_lines(documents(spark, base_dir), keep_first=True).select("doc_id", "removed_lines", "text")


def token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every document under a unigram vocabulary."""
    count = token_count(F.col("text"), default_tokenizer("piece_bpe_32k.model"))
    return documents(spark, base_dir).select("doc_id", count.alias("n_tokens"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that repeat a benchmark item, with the item."""
    return benchmark_matches(documents(spark, base_dir), spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def rule_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics of every document, and whether fixed limits and learned rules keep it."""
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    labelled = training_texts(spark, base_dir, "quality").withColumn("row", F.struct("doc_id", "quality"))
    passed = F.when(~failed, F.col("row.quality")).alias("quality")
    rules = learn_rules(text_statistics(labelled, "row").select(passed, "*"))
    return (
        text_statistics(documents(spark, base_dir))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & kept_by(rules))
        .drop("n_upper", "n_distinct")
    )


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What removing all repeated 200-byte strings leaves of every document."""
    return remove_repeated_text(documents(spark, base_dir)).drop("kept")


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to 16 whitened components of every embedding without gaps, with figures of the fit.

    Entries are counted in steps of 1/64, above zero, so that sums and deviations are exact.
    """
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet").select("vec_id", "embedding")
    finite = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    steps = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000)
    vectors = vectors.where(finite).select("vec_id", steps.alias("x"))
    model, fitted = fit_whitening(vectors, "x")
    sums = F.array(*[F.lit(int(s)) for s in model.sums]).cast("array<long>")
    parts = F.zip_with("x", sums, lambda x, s: (model.n * x - s) * (model.n * x - s))
    explained = F.array(*[F.lit(float(e)) for e in model.explained]).cast("array<double>")
    return (
        vectors.withColumn("deviation", F.aggregate(parts, F.lit(0).cast("long"), lambda a, b: a + b))
        .select("vec_id", "deviation", F.posexplode(model.project(F.col("x"))).alias("k", "whitened"))
        .select(
            "vec_id",
            (F.col("k") + 1).alias("component"),
            F.lit(model.n).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(explained, F.col("k")).alias("explained"),
            F.lit(model.identity_error(fitted, "x")).alias("identity_error"),
        )
    )


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of every document, and checksums of its ids and of the bytes they decode to."""
    ranks = default_tokenizer("byte_bpe_multi_50k.tiktoken")
    short, long = (
        ids.select(
            "doc_id",
            "text_row",
            "piece",
            F.size("ids").cast("long").alias("n_tokens"),
            F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids_sha256"),
            F.col("bytes").alias("decoded_sha256"),
        )
        for ids in encode_texts(documents(spark, base_dir), ranks, with_bytes=True)
    )
    digest = [F.sha2(F.col(c).cast("binary"), 256).alias(c) for c in ("ids_sha256", "decoded_sha256")]
    long = long.checkpoint()
    counts = long.groupBy("text_row").agg(F.first("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"))
    digests = joined_sha256(long, "text_row", "piece", {"ids_sha256": ",", "decoded_sha256": ""})
    return short.select("doc_id", "n_tokens", *digest).unionByName(counts.join(digests, "text_row").drop("text_row"))
