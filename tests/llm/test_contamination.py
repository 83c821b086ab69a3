"""Benchmark search: planted items are found wherever they stand, and nothing else is."""

from random import Random

from shopstream.llm.contamination import ItemIndex, benchmark_matches
from tests.llm.texts import sentence_maker


def test_planted_items_are_found(spark):
    words, r = sentence_maker(11), Random(12)
    items = [(k, words(r.randint(12, 60))) for k in range(40)] + [(40, None), (41, " .! ")]
    docs, planted = [(900, None), (901, "")], set()
    for i in range(150):
        text = words(r.randint(0, 900)).split()
        if i % 3 == 0:
            k = r.randrange(40)
            at = r.randint(0, len(text))
            text[at:at] = items[k][1].upper().split()
            planted.add((i, k))
        docs.append((i, ", ".join(text)))
    found = benchmark_matches(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert {(r.doc_id, r.item_id) for r in found.collect()} == planted


def test_items_with_changed_words_are_found():
    words, r = sentence_maker(21), Random(22)
    items = tuple((words(n), None) for n in range(15, 60))
    index = ItemIndex(items)
    for k, (item, _) in enumerate(items):
        for places in [[at] for at in range(len(item.split()))] + [r.sample(range(len(item.split())), 2) for _ in range(20)]:
            text = item.split()
            for at in places:
                text[at] = "changed"
            assert k in index.matches(" ".join([words(40), *text, words(40)]))
        assert k in index.matches(" ".join([words(40), *item.split()[:-2], words(40)]))
        assert k not in index.matches(" ".join([words(40), *item.split()[: len(item.split()) // 2], words(40)]))


def test_question_without_its_answer_is_no_leak(spark):
    items = spark.createDataFrame([(1, "which invented river runs past the old mill", "the quiet velrenna river")], "item_id int, q string, a string")
    docs = spark.createDataFrame(
        [(1, "which invented river runs past the old mill the quiet velrenna river"), (2, "which invented river runs past the old mill")],
        "doc_id int, text string",
    )
    found = benchmark_matches(docs, items, question_col="q", answer_col="a").collect()
    assert [r.doc_id for r in found] == [1]


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([], f"{c} long, text string") for c in ("doc_id", "item_id"))
    assert benchmark_matches(docs, items).count() == 0
