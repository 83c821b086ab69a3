"""Near-duplicate groups against all pairs, compared with exact sets of word sequences."""

from itertools import combinations
from random import Random

import pytest

from shopstream.llm.near_duplicates import near_duplicate_groups
from tests.llm.texts import sentence_maker


def all_pairs_groups(rows, n, share):
    sets = {}
    for i, text in rows:
        w = (text or "").encode().lower().split()
        k = min(n, len(w))
        sets[i] = {tuple(w[a : a + k]) for a in range(len(w) - k + 1)} if k else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(sets, 2):
        common = len(sets[i] & sets[j])
        if common and common * share[1] >= share[0] * (len(sets[i]) + len(sets[j]) - common):
            a, b = find(i), find(j)
            root[max(a, b)] = min(a, b)
    return {i: (len(s), find(i)) for i, s in sets.items()}


def corpus():
    words, r = sentence_maker(5), Random(6)
    passage = words(60)
    texts = [None, "", " \t\n", "One", "one", "one two", "ONE  two", passage]
    for _ in range(25):
        base = (words(r.randint(20, 200)) + " " + passage * r.randint(0, 1)).split()
        for _ in range(r.randint(1, 6)):
            copy = base[:]
            for _ in range(r.randint(0, max(1, len(base) // 25))):
                copy[r.randrange(len(copy))] = words(1)
            texts.append(" ".join(copy))
    return list(enumerate(texts))


@pytest.mark.parametrize("n, share", [(3, (9, 10)), (5, (4, 5))])
def test_groups_equal_those_of_all_pairs(spark, n, share):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, m int").repartition(5)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs, n, share).collect()}
    assert found == all_pairs_groups(rows, n, share)


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
