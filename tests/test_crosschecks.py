"""Compare report, dry run and replay results against their reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from snapferry.catalog import DRY_RUNS, REPORTS
from snapferry.crosscheck import build_crosscheck_sql
from tests.support import assert_matches_sql

QUERIES = {
    name: query
    for name, query in {**REPORTS, **DRY_RUNS}.items()
    if build_crosscheck_sql(query)
}

# All queries run on the first three datasets. The other three only run queries with the listed name prefixes.
DATASETS = {
    "sf0.001": ("",),
    "dirty": ("",),
    "empty": ("",),
    "spoiled": (
        "check_",
        "migrate_",
        "top_up",
        "sync_",
        "continuous_",
        "stream_poll_violations",
        "target_",
    ),
    "tidy": ("migrate_", "top_up"),
    "drained": (
        "sync_all",
        "sync_run_log",
        "continuous_",
        "cascade_",
        "mass_",
        "stream_grant",
        "migrate_companies",
    ),
}
CASES = [
    (name, data)
    for data, prefixes in DATASETS.items()
    for name in QUERIES
    if name.startswith(prefixes)
]


@pytest.fixture(scope="module")
def comparisons(request, spark, dataset):
    """Run the selected cases concurrently, since each small Spark job leaves most cores idle."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_matches_its_sql
    ]
    cases = [(params["name"], params["data"]) for params in selected_params]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, data): pool.submit(
            assert_matches_sql, QUERIES[name], spark.newSession(), dataset(data)
        )
        for name, data in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_matches_its_sql(comparisons, name, data):
    comparisons[name, data].result()


@pytest.mark.parametrize(
    "name", ["sync_all", "sync_assignments", "assign_grant_ids", "assignment_orphans"]
)
def test_results_do_not_depend_on_partitioning(uncoalesced, dataset, name):
    assert_matches_sql(QUERIES[name], uncoalesced, dataset("dirty"))
