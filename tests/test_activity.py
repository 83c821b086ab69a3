"""Daily-active-device jobs against DuckDB statements of the same reports."""

import pytest

from shopstream.plans import activity as P
from tests.helpers import assert_same, data_dir, duck

CASES = [
    (P.decode_launches, P.LAUNCHES_SQL),
    (P.dau_hourly, P.DAU_HOURLY_SQL),
    (P.dau_total, P.DAU_TOTAL_SQL),
    (P.dau_cumulative_hourly, P.DAU_CUMULATIVE_HOURLY_SQL),
    (P.new_devices_daily, P.NEW_DEVICES_DAILY_SQL),
    (P.new_device_retention, P.NEW_DEVICE_RETENTION_SQL),
    (P.dau_by_dimension, P.DAU_BY_DIMENSION_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, dataset, job, sql):
    base = data_dir(dataset)
    assert_same(job(spark, base), duck(base), sql)
