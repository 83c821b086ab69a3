"""Jobs over the text inputs: socket tick lines, word lines and keyed integers.

Each job takes ``(spark, base_dir)`` and reads ``tick_lines``, ``word_lines``
or ``keyed_ints`` from ``base_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators import late as LT
from shopstream.operators import ticks as T
from shopstream.operators import words as W
from shopstream.session import run_dir
from shopstream.sources.tables import KEYED_INTS, TICK_LINES, WORD_LINES, read_table


def ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.decode_ticks(read_table(spark, base_dir, TICK_LINES, "line_no", "line"))


def decode_tick_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Timed ticks of weight one from well-formed lines."""
    return ticks(spark, base_dir)


def rejected_tick_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many tick lines were rejected."""
    return T.rejected_lines(read_table(spark, base_dir, TICK_LINES, "line_no", "line"))


def tumbling_tick_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct tick members per key in 5-second tumbling windows."""
    return T.tumbling_members(ticks(spark, base_dir))


def sliding_tick_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct tick members per key in 4-second windows sliding by 2 seconds."""
    return T.sliding_members(ticks(spark, base_dir))


def tick_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-key tick sessions split by more than 4 seconds."""
    return T.sessions(ticks(spark, base_dir))


def tick_window_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tick weights per key over tumbling, sliding and session windows."""
    return T.window_sums(ticks(spark, base_dir))


def late_tick_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticks that arrived after the watermark closed their 5-second window."""
    late = LT.late_rows(ticks(spark, base_dir), "line_no", "ts", T.TUMBLING_MS)
    return late.select("line_no", "key", "ts", "watermark")


def batch_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts of the text, empty tokens kept, written as ``(word,cnt)`` lines and read back."""
    path = run_dir(spark, "batch_word_count")
    W.write_text_lines(W.count_words(W.batch_tokens(read_table(spark, base_dir, WORD_LINES, "line"))), path)
    return W.from_text_lines(spark.read.option("lineSep", "\n").text(path))


def running_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of non-empty words, as the running count holds them at the end of the stream."""
    return W.count_words(W.stream_tokens(read_table(spark, base_dir, WORD_LINES, "line")))


def keyed_int_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-key integer average truncated toward zero."""
    return W.keyed_int_average(read_table(spark, base_dir, KEYED_INTS, "key", "value"))


_TICKS = """
WITH parts AS (SELECT line_no, string_split(line, ' ') AS f FROM tick_lines),
ticks AS (
  SELECT line_no, f[1] AS key, CAST(f[2] AS BIGINT) AS ts, 1 AS n FROM parts
  WHERE len(f) >= 2 AND regexp_full_match(f[2], '[0-9]{1,18}')
)
"""

# Ticks of well-formed lines.
DECODE_TICK_LINES_SQL = _TICKS + "SELECT * FROM ticks"

# Members and counts per key and 5-second window.
TUMBLING_TICK_MEMBERS_SQL = _TICKS + """
SELECT key, (ts // 5000) * 5000 AS window_start, (ts // 5000) * 5000 + 5000 AS window_end,
       list_sort(list_distinct(list(key || ':' || ts || ':1'))) AS members, count(*) AS cnt
FROM ticks GROUP BY key, ts // 5000
"""

# Members and counts per key and 4-second window sliding by 2 seconds.
SLIDING_TICK_MEMBERS_SQL = _TICKS + """
, w AS (SELECT *, unnest([(ts // 2000) * 2000 - 2000, (ts // 2000) * 2000]) AS window_start FROM ticks)
SELECT key, window_start, window_start + 4000 AS window_end,
       list_sort(list_distinct(list(key || ':' || ts || ':1'))) AS members, count(*) AS cnt
FROM w GROUP BY key, window_start
"""

# Per-key sessions with a gap of more than 4 seconds.
TICK_SESSIONS_SQL = _TICKS + """
, g AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > 4000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY key ORDER BY ts, line_no) AS sid
  FROM (SELECT *, lag(ts) OVER (PARTITION BY key ORDER BY ts, line_no) AS prev FROM ticks)
)
SELECT key, min(ts) AS session_start, max(ts) + 4000 AS session_end, count(*) AS cnt,
       CAST(sum(ts) AS BIGINT) AS sum_ts, string_agg(CAST(ts AS VARCHAR), ',' ORDER BY ts, line_no) AS trace
FROM g GROUP BY key, sid
"""

# Ticks whose window closed before they arrived.
LATE_TICK_ROWS_SQL = _TICKS + """
SELECT line_no, key, ts, watermark FROM (
  SELECT *, max(ts) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark FROM ticks
) WHERE (ts // 5000) * 5000 + 5000 <= watermark
"""

# Word counts, empty tokens kept.
BATCH_WORD_COUNT_SQL = """
SELECT word, count(*) AS cnt FROM (
  SELECT unnest(string_split(rtrim(line, ' '), ' ')) AS word FROM word_lines WHERE rtrim(line, ' ') <> ''
) GROUP BY word
"""

# Non-empty word counts.
RUNNING_WORD_COUNT_SQL = """
SELECT word, count(*) AS cnt FROM (SELECT unnest(string_split(line, ' ')) AS word FROM word_lines)
WHERE word <> '' GROUP BY word
"""

# Integer averages truncated toward zero.
KEYED_INT_AVERAGE_SQL = """
SELECT key, count(*) AS cnt, sum(value)::BIGINT AS total,
       CAST(trunc(sum(value)::BIGINT / count(*)) AS BIGINT) AS avg
FROM keyed_ints WHERE value IS NOT NULL GROUP BY key
"""

# Weights per key over tumbling, sliding and session windows.
TICK_WINDOW_SUMS_SQL = _TICKS + """
, g AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > 4000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY key ORDER BY ts, line_no) AS sid
  FROM (SELECT *, lag(ts) OVER (PARTITION BY key ORDER BY ts, line_no) AS prev FROM ticks)
)
SELECT 'tumbling' AS kind, key, (ts // 5000) * 5000 AS window_start, (ts // 5000) * 5000 + 5000 AS window_end,
       CAST(sum(n) AS BIGINT) AS total
FROM ticks GROUP BY key, ts // 5000
UNION ALL
SELECT 'sliding', key, ws, ws + 4000, CAST(sum(n) AS BIGINT) FROM (
  SELECT *, unnest([(ts // 2000) * 2000 - 2000, (ts // 2000) * 2000]) AS ws FROM ticks
) GROUP BY key, ws
UNION ALL
SELECT 'session', key, min(ts), max(ts) + 4000, CAST(sum(n) AS BIGINT) FROM g GROUP BY key, sid
"""

# Lines that are not ticks.
REJECTED_TICK_LINES_SQL = """
SELECT count(*) AS rejected FROM (SELECT string_split(line, ' ') AS f FROM tick_lines)
WHERE NOT coalesce(len(f) >= 2 AND regexp_full_match(f[2], '[0-9]{1,18}'), false)
"""
