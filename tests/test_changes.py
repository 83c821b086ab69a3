"""Change-capture jobs against DuckDB statements of the same results."""

import pytest

from shopstream.plans import changes as P
from tests.helpers import assert_same, data_dir, duck

CASES = [
    (P.route_db_changes, P.ROUTE_DB_CHANGES_SQL),
    (P.current_users, P.CURRENT_USERS_SQL),
    (P.user_versions, P.USER_VERSIONS_SQL),
    (P.current_orders, P.CURRENT_ORDERS_SQL),
    (P.order_rows, P.ORDER_ROWS_SQL),
    (P.gmv_total, P.GMV_TOTAL_SQL),
    (P.gmv_hourly, P.GMV_HOURLY_SQL),
    (P.province_sales, P.PROVINCE_SALES_SQL),
    (P.payment_conversion_daily, P.PAYMENT_CONVERSION_DAILY_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, dataset, job, sql):
    base = data_dir(dataset)
    assert_same(job(spark, base), duck(base), sql)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_flatten_matches_row_images(spark, dataset):
    base = data_dir(dataset)
    want = {}
    rows = duck(base).execute(P.ROUTED_SQL + """
        SELECT seq, CAST(generate_subscripts(rows, 1) - 1 AS INT) AS row_pos, topic, unnest(rows).after AS after
        FROM routed WHERE topic IS NOT NULL""").fetchall()
    for seq, pos, topic, after in rows:
        image = {}
        for pair in after or []:
            if pair["name"] is not None:
                image[pair["name"]] = pair["value"]
        want[(seq, pos)] = (topic, image if after is not None else None)
    got = {(r["seq"], r["row_pos"]): (r["topic"], r["after"]) for r in P.flatten_db_changes(spark, base).collect()}
    assert got == want
