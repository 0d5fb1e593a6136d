"""Compare every deterministic query with its reference SQL or brute-force implementation."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pricetrail.catalog import discover_queries, get_sql_path
from tests.brute_force import crawl, loads, market, offers, quotes
from tests.support import assert_same_rows, run_duckdb_query, collect_dicts

QUERIES = discover_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if get_sql_path(query).exists()
]
BRUTE_FORCE_IMPLEMENTATIONS = {
    name: getattr(module, name)
    for module in (crawl, loads, market, offers, quotes)
    for name in QUERIES
    if hasattr(module, name)
}
ID_GENERATING_QUERIES = {
    "stream_offer_history",
}
# Covered by round-trip, error-bound or quality tests in other modules.
TESTED_ELSEWHERE = {
    "approx_busiest_links",
    "approx_distinct_links",
    "approx_price_quantiles",
    "known_link_screen",
    "market_type_model",
    "offer_anomaly_scores",
    "offer_price_model",
    "offer_segments",
    "price_cut_model",
    "quote_export_by_ticker",
    "split_adjusted_closes",
    "street_name_unification",
}


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""

    def run_query(name):
        return collect_dicts(QUERIES[name](spark, data_dir))

    selected_tests = [
        test for test in request.session.items if "results" in test.fixturenames
    ]
    query_names = dict.fromkeys(test.callspec.params["name"] for test in selected_tests)
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, data_dir, name):
    expected = run_duckdb_query(
        get_sql_path(QUERIES[name]).read_text("utf-8"), data_dir
    )
    assert_same_rows(results[name].result(), expected)


@pytest.mark.parametrize("name", BRUTE_FORCE_IMPLEMENTATIONS)
def test_query_matches_brute_force(results, data_dir, name):
    rows = results[name].result()
    if name in ID_GENERATING_QUERIES:
        assert len({row.pop("id") for row in rows}) == len(rows)
    assert_same_rows(rows, list(BRUTE_FORCE_IMPLEMENTATIONS[name](data_dir)))
