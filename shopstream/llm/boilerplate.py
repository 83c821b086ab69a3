"""Removal of lines that stand on many sites.

A HyperLogLog sketch per line hash estimates how many sites hold the line;
sketches of the same line from different partitions merge by aggregation.
Where an estimate is close to the threshold, the sites are counted exactly.
Whole documents are copied to many sites too, and all their lines with them; so
that no text is lost, one document can keep each line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from shopstream.session import run_dir

#: Logarithm of the number of registers; the estimate is then within 5% in 19 of 20 cases.
REGISTERS = 11
#: Estimates within this share of the threshold are counted exactly; over six standard errors.
NEAR = 0.2


def line_hash(line: Column) -> Column:
    """Hash of a line without outer or repeated white space and in lower case; null for a blank line."""
    words = F.lower(F.trim(F.regexp_replace(line, r"\s+", " ")))
    return F.when(words != "", F.xxhash64(words))


def widespread_lines(lines: DataFrame, most_sites: int) -> DataFrame:
    """Those of the rows ``(id, h, site)`` whose line ``h`` is on more than ``most_sites`` distinct sites.

    ``first`` is the smallest id that has the line.
    """
    path = run_dir(lines.sparkSession, "widespread-lines")
    lines.write.parquet(f"{path}/lines")
    lines = lines.sparkSession.read.parquet(f"{path}/lines")
    estimates = lines.groupBy("h").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(REGISTERS))).alias("sites"), F.min("id").alias("first")
    )
    low, high = most_sites * (1 - NEAR), most_sites * (1 + NEAR) + 1
    lines.join(estimates.where(F.col("sites") > low).checkpoint(), "h").write.parquet(f"{path}/held")
    held = lines.sparkSession.read.parquet(f"{path}/held")
    near = held.where(F.col("sites") <= high).select("h", "site").distinct()
    exact = near.groupBy("h").agg(F.count("site").alias("exact")).where(F.col("exact") > most_sites)
    return held.where(F.col("sites") > high).unionByName(held.join(exact.select("h"), "h", "left_semi"))


def remove_widespread_lines(
    docs: DataFrame,
    most_sites: int = 10,
    site_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
    keep_first: bool = False,
) -> DataFrame:
    """The documents without the lines that stand on more than ``most_sites`` distinct sites.

    All columns stay, and ``removed_lines`` is added (or replaced).  Every row
    stays, with an empty text if all its lines go.  Blank lines are never
    boilerplate, a null text stays null, and a null site is no site.  Rows that
    repeat an id are cleaned alike.

    With ``keep_first``, the document with the smallest id among those that have
    a line keeps it.  Use it where documents may be copies of each other: their
    text then stays once, instead of going from every copy.
    """
    lines = F.split(F.col(text_col).cast("string"), "\n")
    found = docs.select(
        F.col(id_col).alias("id"), F.col(site_col).cast("string").alias("site"), F.explode(F.transform(lines, line_hash)).alias("h")
    ).where("h is not null")
    hits = widespread_lines(found, most_sites)
    if keep_first:
        hits = hits.where(~F.col("id").eqNullSafe(F.col("first")))
    hits = hits.groupBy("id").agg(F.collect_set("h").alias("_hits"))
    # the hits grow with the documents: a merge join at every size, so that its disk use does too
    both = docs.join(hits.hint("merge"), docs[id_col].eqNullSafe(hits["id"]), "left").drop(hits["id"])
    kept = F.filter(lines, lambda x: ~F.coalesce(F.array_contains("_hits", line_hash(x)), F.lit(False)))
    changed = F.col("_hits").isNotNull() & F.col(text_col).isNotNull()
    removed = F.when(changed, F.size(lines) - F.size(kept)).otherwise(0)
    text = F.when(changed, F.array_join(kept, "\n")).otherwise(F.col(text_col))
    return both.withColumns({"removed_lines": removed, text_col: text}).drop("_hits")
