"""Compare every exact query with an independent reference implementation in SQL or plain Python."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from samplegate.queries import all_queries, equivalent_sql
from tests.bruteforce import EXPECTED
from tests.compare import assert_same_rows, expected_rows, run_sql

QUERIES_WITH_EXPECTED_RESULTS = sorted([*equivalent_sql(), *EXPECTED])


@pytest.fixture(scope="module")
def results(request, spark, folder_of):
    """Run the selected cases concurrently, since a single query on small tables leaves most cores idle."""

    def run_query(name, folder):
        result_df = all_queries()[name](spark, folder)
        return result_df.columns, result_df.collect()

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_query_result"
    )
    cases = [
        (params["name"], folder_of(params["collection_name"]))
        for params in selected_params
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {case: pool.submit(run_query, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_EXPECTED_RESULTS)
def test_query_result(results, collection, name):
    columns, rows = results[name, collection].result()
    assert_same_rows(rows, expected_rows(name, collection))
    if name not in EXPECTED:
        assert columns == run_sql(name, collection).column_names


def test_only_approximate_queries_lack_reference_implementation():
    modules = {
        query.__module__
        for name, query in all_queries().items()
        if name not in QUERIES_WITH_EXPECTED_RESULTS
    }
    assert modules == {"samplegate.queries.estimates"}


def test_messy_dataset_yields_rows_for_every_exact_query(messy):
    assert [
        name
        for name in QUERIES_WITH_EXPECTED_RESULTS
        if not expected_rows(name, messy.folder)
    ] == []


@pytest.mark.parametrize(
    ("name", "n_verdicts"),
    [
        ("validate_manifests", 13),
        ("ingest_uploads", 18),
        ("combine_with_history", 9),
        ("audit_consistency", 14),
        ("publish_manifests", 20),
        ("register_sample_ids", 7),
        ("unregister_sample_ids", 3),
    ],
)
def test_messy_dataset_covers_every_verdict(messy, name, n_verdicts):
    assert len({row[1] for row in expected_rows(name, messy.folder)}) == n_verdicts
