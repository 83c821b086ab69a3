"""Sale join and search jobs against DuckDB statements of the same results."""

import pytest

from shopstream.plans import sales as P
from tests.helpers import assert_same, data_dir, duck

CASES = [
    (P.order_detail_interval_join, P.ORDER_DETAIL_INTERVAL_JOIN_SQL),
    (P.order_detail_full_join, P.ORDER_DETAIL_FULL_JOIN_SQL),
    (P.unmatched_order_details, P.UNMATCHED_ORDER_DETAILS_SQL),
    (P.sale_detail_rows, P.SALE_DETAIL_ROWS_SQL),
    (P.sale_demographics_daily, P.SALE_DEMOGRAPHICS_DAILY_SQL),
    (P.search_sales, P.SEARCH_SALES_SQL),
    (P.search_total, P.SEARCH_TOTAL_SQL),
    (P.gender_share, P.GENDER_SHARE_SQL),
    (P.age_band_share, P.AGE_BAND_SHARE_SQL),
    (P.sale_facets, P.SALE_FACETS_SQL),
    (P.top_facet_terms, P.TOP_FACET_TERMS_SQL),
    (P.search_page, P.SEARCH_PAGE_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, dataset, job, sql):
    base = data_dir(dataset)
    assert_same(job(spark, base), duck(base), sql, allow_empty=job is P.search_page)


def test_first_page_matches_oracle(spark):
    base = data_dir("sf0.01")
    sql = P.SEARCH_PAGE_SQL.replace("BETWEEN 21 AND 40", "BETWEEN 1 AND 5")
    assert_same(P.search_page(spark, base, page_no=1, size=5), duck(base), sql)
