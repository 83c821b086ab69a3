"""Lines on many sites: exact counts around the threshold, nulls and repeated rows."""

import corpus_pipeline
from shopstream.llm.boilerplate import remove_widespread_lines

SCHEMA = "doc_id long, text string, source string, id int"


def test_lines_on_more_sites_than_allowed_go(spark):
    rows = [(i, f"own {i}\n  Share   THIS page\nseen on four\n", f"s{i}", 1) for i in range(4)]
    rows += [(i, f"own {i}\nshare this page", f"s{i}", 1) for i in range(4, 6)]
    rows += [(6, "share this page", None, 1), (7, None, "s7", 1), (8, "share this page", "s1", 1), (8, "again\nshare this page", "s1", 1)]
    out = remove_widespread_lines(spark.createDataFrame(rows, SCHEMA), most_sites=4)
    assert out.columns == ["doc_id", "text", "source", "id", "removed_lines"]
    found = sorted((r.doc_id, r.text, r.removed_lines) for r in out.collect() if r.text is not None)
    assert found == [
        *[(i, f"own {i}\nseen on four\n", 1) for i in range(4)],
        (4, "own 4", 1), (5, "own 5", 1), (6, "", 1), (8, "", 1), (8, "again", 1),
    ]
    assert out.where("text is null").count() == 1


def test_copied_documents_keep_their_text_once(spark):
    """Copies and edited copies on many sites: the first keeps the text, the others what only they have."""
    page = "the mill stands by the river\nits wheel turns all day\n\nnobody lives there"
    rows = [(i, page, f"s{i}", 1) for i in range(3, 10)]
    rows += [(i, f"{page}\nedited by {i}", f"s{i}", 1) for i in range(10, 16)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: r.text.strip() for r in remove_widespread_lines(docs, most_sites=4, keep_first=True).collect()}
    assert found == {3: page} | {i: "" for i in range(4, 10)} | {i: f"edited by {i}" for i in range(10, 16)}
    left = corpus_pipeline.drop_boilerplate(spark, docs, "")
    assert {r.doc_id for r in left.collect()} == {3, *range(10, 16)}


def test_empty_table(spark):
    assert remove_widespread_lines(spark.createDataFrame([], SCHEMA)).count() == 0
