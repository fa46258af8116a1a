"""Check each named query that has reference SQL against it, on typical and edge-case data."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from tradeflow.plans.catalog import named_queries

QUERIES = named_queries()
REFERENCE_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (
        sql := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}
MAIN_QUERIES = [
    name
    for name in REFERENCE_SQL
    if not QUERIES[name].__module__.endswith("drilldowns")
]
FIXED_ROW_QUERIES = [
    "profile_flows",
    "validate_flows",
    "taxon_cohorts",
    "export_totals_check",
    "allocation_audit",
    "trade_report",
    "resolved_report",
    "run_all_stages",
]
CASES = [
    *((name, "medium_release") for name in MAIN_QUERIES),
    *((name, "odd_release") for name in REFERENCE_SQL),
    *((name, "empty_release") for name in FIXED_ROW_QUERIES),
]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""

    def assert_query_matches_sql(name, release_dir):
        assert_matches_sql(
            QUERIES[name](spark, release_dir), REFERENCE_SQL[name], release_dir
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["release"]): pool.submit(
            assert_query_matches_sql,
            case["name"],
            request.getfixturevalue(case["release"]),
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "release"), CASES)
def test_query_matches_reference_sql(comparisons, name, release):
    comparisons[name, release].result()
