"""Token counts against the unigram model of the ``tokenizers`` library."""

from random import Random

from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from shopstream.llm.encoding import default_tokenizer
from shopstream.llm.token_counts import text_counter, token_count, vocabulary

MODEL = "piece_bpe_32k.model"


def library(pieces, has_bytes):
    tokenizer = Tokenizer(models.Unigram(pieces, 0, has_bytes))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return lambda text: len(tokenizer.encode(text).ids)


def test_counts_with_ties_and_unknown_letters():
    pieces = [("<unk>", 0.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("▁", -1.5), ("▁a", -2.5), ("aba", -3.0), ("ba", -2.0)]
    count, want, r = text_counter(pieces), library(pieces, False), Random(1)
    for _ in range(5_000):
        text = "".join(r.choices("aaabbb xy▁", k=r.randint(0, 14)))
        assert count(text) == want(text), text


def test_counts_of_a_real_vocabulary():
    pieces = vocabulary(default_tokenizer(MODEL))
    count, want, r = text_counter(pieces), library(pieces, True), Random(2)
    for _ in range(3_000):
        text = "".join(r.choices("ab e▁\t☃é日<s>0xA in", k=r.randint(0, 40)))
        assert count(text) == want(text), text


def test_column_with_nulls(spark):
    docs = spark.createDataFrame([("hello world",), ("",), (None,)], "text string")
    counts = [r[0] for r in docs.select(token_count(F.col("text"), default_tokenizer(MODEL))).collect()]
    assert counts == [text_counter(vocabulary(default_tokenizer(MODEL)))("hello world"), 0, 0]
