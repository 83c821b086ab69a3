"""Keyword search over one day of the sale-detail table and its dashboard figures.

A row is a hit when its item name holds every token of the keyword, in any
order (see :func:`shopstream.functions.text.tokens`); a keyword without
tokens matches nothing.  The keyword's tokens are a constant that Catalyst
folds and those of the names are stored, so the test per row is a few lookups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.text import tokens
from shopstream.operators.sales import AGE_BAND_LABELS

HIT_COLUMNS = ("order_detail_id", "order_id", "sku_name", "sku_price", "user_gender", "user_age")

# Share labels of the dashboard: male, female.
GENDER_LABELS = (("男", "M"), ("女", "F"))
# Titles of the two share charts: gender shares, age shares.
GENDER_TITLE = "性别占比"
AGE_TITLE = "年龄占比"

# How many values each facet keeps: all genders, the two most common ages.
FACET_LIMITS = {"user_gender": 100, "user_age": 2}


def matches(words: Column, keyword: str) -> Column:
    """True when ``words`` holds every token of ``keyword`` (which must have one)."""
    kw = tokens(F.lit(keyword))
    return (F.size(kw) > 0) & (F.size(F.array_except(kw, words)) == 0)


def search(sales: DataFrame, day: str, keyword: str) -> DataFrame:
    """Hits of ``keyword`` among the sale rows of ``day``, by the stored ``tokens`` of their names where there are any."""
    words = F.col("tokens") if "tokens" in sales.columns else tokens("sku_name")
    return sales.where((F.col("dt") == F.lit(day)) & matches(words, keyword))


def word_reports(sales: DataFrame) -> DataFrame:
    """Hits and the shares of genders and age bands for every date and every word of the names."""
    gender, age = F.col("user_gender"), F.col("user_age")
    shares = {
        "male_pct": gender == "M",
        "female_pct": gender == "F",
        "under_20_pct": age < 20,
        "from_20_to_29_pct": (age >= 20) & (age < 30),
        "from_30_pct": age >= 30,
    }
    words = sales.where(F.col("dt").isNotNull()).select("dt", "user_gender", "user_age", F.explode("tokens").alias("token"))
    counts = words.groupBy("dt", "token").agg(
        F.count(F.lit(1)).alias("hits"), *[F.count_if(condition).alias(name) for name, condition in shares.items()]
    )
    return counts.select("dt", "token", "hits", *[_pct(F.col(name), F.col("hits")).alias(name) for name in shares])


def total(hits: DataFrame) -> DataFrame:
    return hits.agg(F.count(F.lit(1)).alias("total"))


def _pct(n: Column, tot: Column) -> Column:
    """Percent to one decimal, halves up; 0.0 when there are no hits."""
    return F.when(tot > 0, F.floor(n * F.lit(1000.0) / tot + F.lit(0.5)) / F.lit(10.0)).otherwise(F.lit(0.0))


def _share_rows(hits: DataFrame, labelled: list[tuple[str, Column]]) -> DataFrame:
    counts = hits.agg(
        F.count(F.lit(1)).alias("_tot"), *[F.count_if(cond).alias(f"_n{i}") for i, (_, cond) in enumerate(labelled)]
    )
    rows = F.array(
        *[
            F.struct(F.lit(i).alias("pos"), F.lit(label).alias("label"), _pct(F.col(f"_n{i}"), F.col("_tot")).alias("pct"))
            for i, (label, _) in enumerate(labelled)
        ]
    )
    return counts.select(F.inline(rows))


def _gender_rows(hits: DataFrame) -> DataFrame:
    labelled = [(label, F.col("user_gender") == code) for label, code in GENDER_LABELS]
    return _share_rows(hits, labelled)


def _age_rows(hits: DataFrame) -> DataFrame:
    age = F.col("user_age")
    labelled = [
        (AGE_BAND_LABELS[0], age < 20),
        (AGE_BAND_LABELS[1], (age >= 20) & (age < 30)),
        (AGE_BAND_LABELS[2], age >= 30),
    ]
    return _share_rows(hits, labelled)


def gender_share(hits: DataFrame) -> DataFrame:
    """Male then female share of all hits, in percent."""
    return _gender_rows(hits).select("label", "pct")


def age_band_share(hits: DataFrame) -> DataFrame:
    """Shares of hits under 20, 20 to 29, and 30 or over; a null age is in no band."""
    return _age_rows(hits).select("label", "pct")


def facets(hits: DataFrame) -> DataFrame:
    """Hits per buyer gender and per exact buyer age, in one pass; nulls left out."""
    pairs = F.array(
        F.struct(F.lit("user_gender").alias("field"), F.col("user_gender").alias("value")),
        F.struct(F.lit("user_age").alias("field"), F.col("user_age").cast("string").alias("value")),
    )
    exploded = hits.select(F.inline(pairs)).where(F.col("value").isNotNull())
    return exploded.groupBy("field", "value").agg(F.count(F.lit(1)).alias("hits"))


def top_terms(facet_counts: DataFrame, limits: dict[str, int] = FACET_LIMITS) -> DataFrame:
    """The most frequent values per facet, ranked by hits then value."""
    w = Window.partitionBy("field").orderBy(F.desc("hits"), F.asc("value"))
    ranked = facet_counts.withColumn("rank", F.row_number().over(w))
    limit = F.create_map(*[x for k, v in limits.items() for x in (F.lit(k), F.lit(v))])
    kept = ranked.where(F.col("rank") <= F.coalesce(limit[F.col("field")], F.lit(0)))
    return kept.select("field", F.col("rank").cast("int").alias("rank"), "value", "hits")


def page(hits: DataFrame, page_no: int, size: int) -> DataFrame:
    """Hits ``(page_no - 1) * size + 1`` to ``page_no * size`` by name length then id.

    Planned as a distributed top-k: each task keeps its best ``page_no * size``
    rows, so no task sorts all hits.
    """
    if page_no < 1 or size < 1:
        raise ValueError("pages count from 1 and hold at least one row")
    offset = (page_no - 1) * size
    keyed = hits.select(*HIT_COLUMNS, F.size(tokens("sku_name")).alias("_ntok"))
    top = keyed.orderBy(F.asc("_ntok"), F.asc("order_detail_id")).limit(offset + size)
    w = Window.orderBy(F.asc("_ntok"), F.asc("order_detail_id"))
    numbered = top.withColumn("position", F.row_number().over(w).cast("int"))
    return numbered.where(F.col("position") > offset).select("position", *HIT_COLUMNS)


def report(hits: DataFrame, page_no: int = 1, size: int = 10) -> DataFrame:
    """One nested row: ``total``, ``stat`` (gender then age shares) and ``detail`` (one page)."""
    hits = hits.select(*HIT_COLUMNS).checkpoint()  # each part reads them
    g = _gender_rows(hits)
    a = _age_rows(hits)
    p = page(hits, page_no, size)
    empty_opt = F.lit(None).cast("struct<name:string,value:double>")
    empty_hit = F.lit(None).cast(
        "struct<position:int,order_detail_id:string,order_id:string,sku_name:string,"
        "sku_price:decimal(18,2),user_gender:string,user_age:int>"
    )
    parts = (
        total(hits).select(F.lit("total").alias("kind"), F.col("total"), F.lit(0).alias("pos"), empty_opt.alias("opt"), empty_hit.alias("hit"))
        .unionByName(
            g.select(F.lit("gender").alias("kind"), F.lit(None).cast("bigint").alias("total"),
                     F.col("pos").cast("int").alias("pos"),
                     F.struct(F.col("label").alias("name"), F.col("pct").alias("value")).alias("opt"), empty_hit.alias("hit"))
        )
        .unionByName(
            a.select(F.lit("age").alias("kind"), F.lit(None).cast("bigint").alias("total"),
                     F.col("pos").cast("int").alias("pos"),
                     F.struct(F.col("label").alias("name"), F.col("pct").alias("value")).alias("opt"), empty_hit.alias("hit"))
        )
        .unionByName(
            p.select(F.lit("detail").alias("kind"), F.lit(None).cast("bigint").alias("total"), F.col("position").alias("pos"),
                     empty_opt.alias("opt"), F.struct("position", *HIT_COLUMNS).alias("hit"))
        )
    )

    def opts(kind: str) -> Column:
        picked = F.collect_list(F.when(F.col("kind") == kind, F.struct("pos", "opt")))
        return F.transform(F.sort_array(picked), lambda x: x["opt"])

    hits_sorted = F.sort_array(F.collect_list(F.when(F.col("kind") == "detail", F.col("hit"))))
    detail = F.transform(hits_sorted, lambda h: F.struct(*[h[c].alias(c) for c in HIT_COLUMNS]))
    return parts.agg(
        F.max(F.when(F.col("kind") == "total", F.col("total"))).alias("total"),
        F.array(
            F.struct(F.lit(GENDER_TITLE).alias("title"), opts("gender").alias("options")),
            F.struct(F.lit(AGE_TITLE).alias("title"), opts("age").alias("options")),
        ).alias("stat"),
        detail.alias("detail"),
    )
