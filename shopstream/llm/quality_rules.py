"""Interpretable quality rules, learned as an ordered list of threshold conditions.

Sequential covering builds the list on labelled statistics.  A rule grows one
threshold at a time, by what best separates the texts that no earlier rule
covers.  It is then pruned: conditions go as long as the rule does no worse on
texts that were kept out of its growth.  The list is a Spark ``CASE WHEN``
expression over plain columns.  Everything runs on DataFrame functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from shopstream.session import run_dir

#: Thresholds that are tried for every measure, as quantiles.
QUANTILES = [0.01, 0.03, *[k / 16 for k in range(1, 16)], 0.97, 0.99]
MOST_RULES, MOST_CONDITIONS = 8, 3
#: Bad texts that a rule must cover outside its growth, and their least share among all that it covers there.
LEAST_COVERED, LEAST_PRECISION = 3, 0.8
GAP, SYMBOL, UPPER, WORD = r"[\x20\x09-\x0D]+", r"[#*$%&|<>]", r"\p{Lu}", r"[^\x20\x09-\x0D]"

#: What rules are made of: shares and averages that do not depend on the length of a text.
MEASURES = {
    "word_length": "try_divide(word_chars, n_words)",
    "symbols_per_word": "try_divide(n_symbols, n_words)",
    "upper_share": "try_divide(n_upper, word_chars)",
    "repeated_lines": "try_divide(n_dup_lines, n_words)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "distinct_words": "try_divide(n_distinct, pow(n_words, 0.8))",
}


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts of every text: words, their characters, symbols, repeated lines and repeated words.

    Words are separated by ASCII white space.  ``n_repeat_words`` counts words
    in those sequences of three that occur twice or more in the text.  A null
    text has no words.  The id column stays, all others go.
    """
    whole = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(
        F.col(id_col),
        whole.alias("whole"),
        F.filter(F.split(whole, GAP), lambda w: w != "").alias("words"),
        F.filter(F.split(whole, "\n"), lambda x: x.rlike(WORD)).alias("lines"),
    )
    # No lambda refers to another column: a filter that Spark moves below these steps then costs no extra passes.
    n = F.size("words")
    pairs = F.zip_with("words", F.slice("words", 2, n), lambda a, b: F.xxhash64(a, b))
    triples = F.slice(F.zip_with(pairs, F.slice("words", 3, n), lambda h, c: F.xxhash64(h, c)), 1, F.greatest(n - 2, F.lit(0)))
    hashed = texts.withColumn("triples", triples)
    repeats = F.size(F.array_distinct("triples")) < F.size("triples")
    in_order = F.sort_array(F.transform("triples", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    ordered = hashed.withColumn("ordered", F.when(repeats, in_order))
    neighbours = F.zip_with(
        "ordered",
        F.slice("ordered", 2, F.size("ordered")),
        lambda x, y: F.when(x["h"] == y["h"], F.array(x["i"], y["i"])),
    )
    starts = F.sort_array(F.array_distinct(F.flatten(F.filter(neighbours, lambda x: x.isNotNull()))))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")),
        lambda a, i: F.struct(
            (i + 3).alias("end"), (a["total"] + i + 3 - F.greatest(a["end"], i)).alias("total")
        ),
        lambda a: a["total"],
    )
    return ordered.select(
        id_col,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("whole", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.regexp_count("whole", F.lit(UPPER)).cast("long").alias("n_upper"),
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct"),
    )


@dataclass(frozen=True)
class Condition:
    """A measure that is at least, or below, a threshold."""

    measure: int
    at_least: bool
    place: int
    threshold: float

    def on_texts(self) -> Column:
        value = F.expr(list(MEASURES.values())[self.measure])
        return value >= self.threshold if self.at_least else value < self.threshold

    def on_places(self) -> Column:
        place = F.get("places", F.lit(self.measure))
        return place >= self.place if self.at_least else place < self.place


Rule = tuple[Condition, ...]


def all_of(conditions: Rule, places: bool = False) -> Column:
    out = F.lit(True)
    for c in conditions:
        out = out & (c.on_places() if places else c.on_texts())
    return out


def place_of(value: Column, thresholds: list[float]) -> Column:
    """How many thresholds the value reaches."""
    return F.size(F.filter(F.array(*map(F.lit, thresholds)), lambda t: t <= value))


def best_condition(rows: DataFrame, thresholds: list[list[float]]) -> tuple[Condition | None, bool]:
    """The condition with the largest information gain on the rows, and whether it leaves bad texts only."""
    counts = rows.select("bad", F.posexplode("places").alias("measure", "place")).groupBy("measure", "place")
    found = counts.agg(F.sum("bad").alias("bad"), F.count("*").alias("n")).collect()
    best, most, pure = None, 1e-9, False
    for m in range(len(MEASURES)):
        held = [(r.place, r.bad, r.n) for r in found if r.measure == m]
        bad, n = sum(h[1] for h in held), sum(h[2] for h in held)
        for k, threshold in enumerate(thresholds[m], 1):
            above = [sum(h[i] for h in held if h[0] >= k) for i in (1, 2)]
            for at_least, b, c in ((True, *above), (False, bad - above[0], n - above[1])):
                if b and c < n:
                    gain = b * (math.log(b / c) - math.log(bad / n))
                    if gain > most:
                        best, most, pure = Condition(m, at_least, k, threshold), gain, b == c
    return best, pure


def learn_rules(labelled: DataFrame, label_col: str = "quality") -> list[Rule]:
    """Rules that find bad texts (label 0), from statistics and labels.

    Two thirds of the rows grow the rules and one third prunes them.  Rows
    without words or with a null label are left out.  Without bad texts there
    are no rules.
    """
    values = F.array(*[F.expr(m).cast("double") for m in MEASURES.values()])
    base = run_dir(labelled.sparkSession, "quality-rules")
    labelled.select((1 - F.col(label_col)).alias("bad"), values.alias("values")).write.parquet(f"{base}/values")
    rows = labelled.sparkSession.read.parquet(f"{base}/values").where("bad in (0, 1) and values[0] is not null")
    rows = rows.withColumn("prune", F.pmod(F.xxhash64("values"), F.lit(3)) == 0)
    quantiles = F.array(*[F.percentile_approx(F.get("values", F.lit(m)), QUANTILES) for m in range(len(MEASURES))])
    cuts = rows.agg(quantiles.alias("q")).first().q
    if cuts[0] is None:
        return []
    thresholds = [sorted(set(c)) for c in cuts]
    places = [place_of(F.get("values", F.lit(m)), t) for m, t in enumerate(thresholds)]
    rows.select("bad", "prune", F.array(*places).alias("places")).coalesce(1).write.parquet(f"{base}/places")
    left = labelled.sparkSession.read.parquet(f"{base}/places")
    rules: list[Rule] = []
    while len(rules) < MOST_RULES:
        rule: Rule = ()
        while len(rule) < MOST_CONDITIONS:
            condition, pure = best_condition(left.where(~F.col("prune") & all_of(rule, places=True)), thresholds)
            if not condition:
                break
            rule += (condition,)
            if pure:
                break
        if not rule:
            break
        shorter = [rule[:k] for k in range(1, len(rule) + 1)]
        sums = [F.sum(F.when(all_of(r, places=True), F.col(x))).alias(f"{x}{k}") for k, r in enumerate(shorter) for x in ("bad", "one")]
        counts = left.where("prune").withColumn("one", F.lit(1)).agg(*sums).first()
        worth = [((counts[f"bad{k}"] or 0) + 1) / ((counts[f"one{k}"] or 0) + 2) for k in range(len(rule))]
        k = max(range(len(rule)), key=lambda i: (worth[i], -i))
        covered, bad = counts[f"one{k}"] or 0, counts[f"bad{k}"] or 0
        if bad < LEAST_COVERED or bad < LEAST_PRECISION * covered:
            break
        rules.append(shorter[k])
        left = left.where(~all_of(shorter[k], places=True))
    return rules


def kept_by(rules: list[Rule]) -> Column:
    """The decision list as one conditional expression: the first rule that holds rejects a text."""
    verdict = F.when(F.col("n_words") == 0, F.lit(False))
    for rule in rules:
        verdict = verdict.when(all_of(rule), F.lit(False))
    return verdict.otherwise(F.lit(True))
