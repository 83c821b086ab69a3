"""Learned scores and rules: held-out accuracy on the labelled documents, and odd rows."""

import pytest
from pyspark.sql import functions as F

from shopstream.llm import queries
from shopstream.llm.quality import train_quality
from shopstream.llm.quality_rules import kept_by, learn_rules, text_statistics
from shopstream.llm.toxicity import train_toxicity
from tests.helpers import data_dir


def held_out_counts(spark, found, label):
    labels = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet")
    rows = found.where("held_out").join(labels, "doc_id").groupBy(label, "predicted").count().collect()
    return {(r[label], r.predicted): r["count"] for r in rows}


@pytest.mark.parametrize("job, label, least_recall, least_precision", [
    (queries.toxicity_scores, "toxic", 0.6, 0.75),
    (queries.quality_scores, "quality", 0.97, 0.95),
])
def test_held_out_accuracy(spark, job, label, least_recall, least_precision):
    n = held_out_counts(spark, job(spark, data_dir("sf0.1")), label)
    assert n[1, 1] >= least_recall * (n[1, 1] + n.get((1, 0), 0))
    assert n[1, 1] >= least_precision * (n[1, 1] + n.get((0, 1), 0))


def test_scores_without_training_texts(spark):
    none = spark.createDataFrame([], "text string, toxic int")
    texts = spark.createDataFrame([(None,), ("",), ("some words",)], "text string")
    for model in (train_toxicity(none), train_quality(none, none)):
        assert all(0 <= r[0] <= 1 for r in texts.select(model.score(F.col("text"))).collect())


def test_text_statistics_by_hand(spark):
    rows = [(1, "a b c a b c d\n#x\n#x"), (2, None), (3, " \t "), (4, "no repeats here at all"), (5, "u u u u")]
    found = text_statistics(spark.createDataFrame(rows, "doc_id long, text string"))
    columns = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert sorted(tuple(r) for r in found.select(*columns).collect()) == [
        (1, 9, 11, 2, 1, 6), (2, 0, 0, 0, 0, 0), (3, 0, 0, 0, 0, 0), (4, 5, 18, 0, 0, 0), (5, 4, 4, 0, 0, 4),
    ]


def test_rules_find_the_planted_threshold(spark):
    rows = [(i, ("word# " if i % 4 == 0 else "word ") * (60 + i), int(i % 4 != 0)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    counts = text_statistics(docs).join(docs.select("doc_id", "quality"), "doc_id")
    rules = learn_rules(counts)
    assert counts.where(kept_by(rules) != (F.col("quality") == 1)).count() == 0
    assert learn_rules(counts.limit(0)) == []
