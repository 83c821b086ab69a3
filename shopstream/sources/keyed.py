"""Keyed tables on plain Parquet: versioned writes, latest-version reads.

A streaming job writes each micro-batch's rows as a new version under
``<table>/<partition columns>/batch_id=<n>/`` with dynamic partition
overwrite, so a replayed micro-batch replaces exactly what it wrote before.
Readers keep, per key, the row of the greatest version (or of a caller-given
order), which makes the upsert idempotent without a table format that has
``MERGE``.

Partitioning a table by a bucket of its key lets an upsert read back only the
buckets of the keys it holds.  Compaction writes one row per key beside the
versions and notes up to which version it goes; readers and the running job
then start from there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"
BUCKET = "bucket"
#: Buckets of a table; more make an upsert of few keys read less, and every batch write more files.
BUCKETS = 32


def bucket(key: Column | str) -> Column:
    """Number of the bucket that holds a key."""
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int").alias(BUCKET)


def values_of(rows: DataFrame, column: Column | str) -> list:
    """Distinct partition values that a batch touches, for pruning what is read back."""
    return [value for (value,) in rows.select(column).distinct().collect()]


def write_version(
    rows: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()
) -> None:
    """Store ``rows`` as version ``batch_id`` of the table at ``path``.

    Rows of a partition are brought together first, so that a batch writes few
    files; Spark splits partitions that are too large for one task.
    """
    out = rows.withColumn(BATCH, F.lit(int(batch_id)).cast("bigint"))
    if partition_by:
        out = out.hint("rebalance", *partition_by)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, BATCH)
        .parquet(path)
    )


def read_folder(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The Parquet files at ``path``, or None where nothing is stored yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def compacted_up_to(spark: SparkSession, path: str) -> int | None:
    """The last version that a finished compaction of the table at ``path`` covers."""
    notes = read_folder(spark, f"{path}-compactions", T.StructType([T.StructField("through", T.LongType())]))
    return notes.agg(F.max("through")).head()[0] if notes is not None else None


def read_versions(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All stored versions; ``schema`` lists data and partition columns (``batch_id`` is added).

    Partition values are read as the types in ``schema``, so text keys such
    as dates stay text.  Versions that a compaction covers are read from what
    it wrote.
    """
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType())])
    versions = read_folder(spark, path, full)
    if versions is None:
        return spark.createDataFrame([], full)
    through = compacted_up_to(spark, path)
    if through is None:
        return versions
    compacted = spark.read.schema(full).parquet(f"{path}-compacted/{through}")
    return versions.where(F.col(BATCH) > through).unionByName(compacted)


def compact_versions(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    keys: Sequence[str],
    through: int,
    partition_by: Sequence[str] = (),
    order: Sequence[Column | str] = (BATCH,),
) -> None:
    """Merge all versions up to the finished batch ``through``, for readers and for the job itself.

    The merged rows keep the version they were written with.  They count only
    once the note about them is written, so a compaction that is cut short
    changes nothing.  Stored versions stay as they are.
    """
    done = read_versions(spark, path, schema).where(F.col(BATCH) <= through)
    target = f"{path}-compacted/{through}"
    latest(done, keys, order).write.mode("overwrite").partitionBy(*partition_by).parquet(target)
    spark.range(1).select(F.lit(int(through)).cast("bigint").alias("through")).write.mode("append").parquet(
        f"{path}-compactions"
    )


def latest(versions: DataFrame, keys: Sequence[str], order: Sequence[Column | str] = (BATCH,)) -> DataFrame:
    """Per key, the row with the greatest ``order`` (the latest version by default).

    Rows whose key has a null part carry no identity: like documents without
    an id they are all kept (appended), not merged into one.  Each such row
    gets a unique tag to group by, so the table is still read in one pass.
    """
    cols = [c for c in versions.columns if c not in keys]
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    tagged = versions.withColumn("_alone", F.when(~has_key, F.monotonically_increasing_id()))
    picked = tagged.groupBy(*keys, "_alone").agg(
        F.max_by(F.struct(*cols), F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])).alias("_v")
    )
    return picked.select(*keys, "_v.*")


def compact(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    keys: Sequence[str],
    target: str,
    partition_by: Sequence[str] = (),
    order: Sequence[Column | str] = (BATCH,),
) -> DataFrame:
    """Write the latest row per key of the table at ``path`` to a new table at ``target``.

    Readers of a long-running table pay for every stored version; a periodic
    compaction writes one row per key elsewhere and leaves the source as it
    is (``target`` must not exist yet).  The compacted table is returned.
    """
    current = latest(read_versions(spark, path, schema), keys, order).drop(BATCH)
    current.write.mode("errorifexists").partitionBy(*partition_by).parquet(target)
    return spark.read.schema(schema).parquet(target)
