"""Personal data: exact patterns against plain regular expressions, added spans on invented sentences."""

import re
from random import Random

from shopstream.llm.personal_data import (
    KINDS, added_spans, base_spans, decode, find_personal_data, made_up_examples, trained_weights,
)

PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def plain_spans(text):
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            fits = (
                True,
                all(int(p) <= 255 for p in m[0].split(".")) if kind == 1 else False,
                14 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0,
                10 <= len(digits) <= 15,
            )
            if fits[kind]:
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_base_spans_equal_plain_patterns():
    r = Random(3)
    for _ in range(20_000):
        text = "".join(r.choices("a@.-1+ 25().x_%", k=r.randint(0, 40)))
        assert base_spans(text) == plain_spans(text), text


def test_address_with_thousands_of_leading_zeros():
    text = "0" * 5_000 + ".1.1.1"
    assert (0, 1, len(text)) in base_spans(text)


def test_long_runs_take_linear_time():
    assert base_spans("a" * 300_000 + " x@y") == []
    assert base_spans("1" * 300_000) == []


def test_model_finds_spans_of_new_invented_sentences():
    weights = trained_weights()
    examples = list(made_up_examples(200, seed=99))
    assert sum(decode(text, weights) == spans for text, spans in examples) >= 190


def test_added_spans_leave_base_spans_alone():
    # The number and the code are made up for the test.
    text = 'Mail jo@mail.example.com or call (212) 555-0143, token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0".'
    base = base_spans(text)
    more = added_spans(text, base, trained_weights())
    assert [KINDS[k] for _, k, _ in base] == ["email"]
    assert [(KINDS[k], text[s:e]) for s, k, e in more] == [
        ("phone", "(212) 555-0143"), ("secret", "9f8e7d6c5b4a39281706f5e4d3c2b1a0"),
    ]


def test_table_with_nulls_and_repeats(spark):
    rows = [(1, "a@b.co", 5), (1, "a@b.co", 5), (2, None, 6), (None, "", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans long")
    found = sorted((r.doc_id or 0, r.n_email, r.base_spans, r.spans) for r in find_personal_data(docs).collect())
    assert found == [(0, 0, "", ""), (1, 1, "email:0:6", "email:0:6"), (1, 1, "email:0:6", "email:0:6"), (2, 0, "", "")]
    assert find_personal_data(docs.limit(0)).count() == 0


def test_long_stretches_and_rests_beside_base_spans_are_searched():
    # All numbers and the code are made up for the test.
    r, weights = Random(5), trained_weights()
    phones = [f"{r.randint(200, 999)}-555-{r.randint(1000, 9999)}" for _ in range(60)]
    code = "a1" + "".join(r.choices("ABCDEFGHKLMabcdefghklm0123456789_-", k=340)) + "z"
    for text, wanted in (
        ("call " + " ".join(phones[:17]) + " now", phones[:17]),
        (" ".join(phones), phones),
        ("10.0.0.1 212-555-0143", ["212-555-0143"]),
        (f"token: {code} end", [code]),
    ):
        assert [text[s:e] for s, _, e in added_spans(text, base_spans(text), weights)] == wanted
