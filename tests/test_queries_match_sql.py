"""Check each predefined query against the DuckDB result of the same-named SQL in its package."""

import importlib
import inspect
import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from starmart.analytics import queries as analytics
from starmart.quality import queries as quality
from starmart.schema import DOUBLE
from tests import hostile
from tests.support import assert_matches_sql

# These queries return estimates, free text or intermediate results and are tested separately.
WITHOUT_SQL = {
    "action_feed_profile",
    "distinct_across_deliveries",
    "stat_percentiles",
    "stints",
}


def queries_with_sql(*packages: str) -> list:
    cases = []
    for package in packages:
        queries, sql = (
            importlib.import_module(f"starmart.{package}.{name}")
            for name in ("queries", "sql")
        )
        for name, query in inspect.getmembers(queries, inspect.isfunction):
            if (
                query.__module__ == queries.__name__
                and not name.startswith("_")
                and name not in WITHOUT_SQL
            ):
                cases.append(
                    pytest.param(
                        query, getattr(sql, name.upper()), id=f"{package}.{name}"
                    )
                )
    return cases


@pytest.fixture(scope="module")
def finite_folder(tmp_path_factory):
    """Write the edge-case feeds with a large finite value in place of infinity, which DuckDB rejects."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setitem(
            hostile.VALUES_BY_TYPE,
            DOUBLE,
            [1e300 if x == math.inf else x for x in hostile.VALUES_BY_TYPE[DOUBLE]],
        )
        return hostile.write_landing_folder(tmp_path_factory.mktemp("finite"), seed=1)


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_folder, hostile_folder, finite_folder):
    """Return a future per selected comparison. They run concurrently because small queries are latency-bound."""
    folders = {
        "sample": sample_folder,
        "hostile": hostile_folder,
        "finite": finite_folder,
    }

    def compare(query, sql, data):
        assert_matches_sql(query(spark, folders[data]), sql, folders[data])

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            (case["query"], case["data"]): pool.submit(compare, **case)
            for case in selected_cases
        }


@pytest.mark.parametrize("data", ["sample", "hostile"])
@pytest.mark.parametrize(
    "query, sql",
    queries_with_sql("sources", "model", "warehouse", "quality", "analytics"),
)
def test_query_matches_reference_sql(comparisons, query, sql, data):
    comparisons[query, data].result()
