"""Readers of the raw input tables, in batch and as streams.

Each input table is a Parquet file or folder ``<base_dir>/<name>.parquet``.
Reads select only the columns a job uses, so Parquet column pruning applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOG_POSTS = "log_posts"
CHANGE_LOG = "change_log"
TICK_LINES = "tick_lines"
WORD_LINES = "word_lines"
KEYED_INTS = "keyed_ints"
PROVINCES = "provinces"

#: Most input that a micro-batch takes unless a job limits its files; a larger backlog becomes several batches.
BATCH_BYTES = 64 << 30


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, *columns: str) -> DataFrame:
    """Batch read of one input table, optionally pruned to ``columns``."""
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is one file and not a folder, in whichever store it lies."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).getFileStatus(place).isFile()


def stream_table(
    spark: SparkSession,
    base_dir: str,
    name: str,
    *columns: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The same table read as an unbounded file stream.

    New Parquet files dropped into the table folder become new micro-batches;
    the schema is taken from the existing files.
    """
    path = table_path(base_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    if is_file(spark, path):
        # A file source watches folders: a table stored as one file is read
        # from its folder, filtered to its name.
        path, _, name = path.rpartition("/")
        reader = reader.option("pathGlobFilter", name)
    df = reader.parquet(path)
    return df.select(*columns) if columns else df


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """A text file or folder of text files, one row per line: ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def stream_text_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Text files dropped into ``folder`` as an unbounded stream of lines: ``line``.

    A replayable stand-in for a socket source: files are tracked in the
    checkpoint, so a restart neither loses nor repeats lines.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder).withColumnRenamed("value", "line")


def stream_topic(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest") -> DataFrame:
    """A message-broker topic as a stream of ``topic, value, timestamp`` (Kafka source).

    Needs the Spark Kafka connector on the classpath.  The result has the
    same shape the file-based jobs use for raw posts once ``value`` is cast
    to text, so any job can read from a topic instead of a folder.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.selectExpr("topic", "CAST(value AS STRING) AS value", "timestamp", "partition", "offset")
