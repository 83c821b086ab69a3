"""Tick, word and keyed-integer jobs against DuckDB statements of the same results."""

import pytest

from shopstream.plans import ticks as P
from tests.helpers import assert_same, data_dir, duck

CASES = [
    (P.decode_tick_lines, P.DECODE_TICK_LINES_SQL),
    (P.tumbling_tick_members, P.TUMBLING_TICK_MEMBERS_SQL),
    (P.sliding_tick_members, P.SLIDING_TICK_MEMBERS_SQL),
    (P.tick_sessions, P.TICK_SESSIONS_SQL),
    (P.late_tick_rows, P.LATE_TICK_ROWS_SQL),
    (P.batch_word_count, P.BATCH_WORD_COUNT_SQL),
    (P.running_word_count, P.RUNNING_WORD_COUNT_SQL),
    (P.keyed_int_average, P.KEYED_INT_AVERAGE_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, dataset, job, sql):
    base = data_dir(dataset)
    assert_same(job(spark, base), duck(base), sql)
