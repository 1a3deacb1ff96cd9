"""Test that every query with an exact result matches its DuckDB reference SQL."""

import importlib
import importlib.util

import pytest

from dwellwatch.plans.registry import QUERIES
from tests.compare import assert_tables_equal


def _get_reference_sql(query_name: str) -> str | None:
    module = f"{QUERIES[query_name].__module__}_sql"
    return importlib.util.find_spec(module) and getattr(
        importlib.import_module(module), query_name.upper(), None
    )


EXACT_QUERIES = [name for name in QUERIES if _get_reference_sql(name)]
# Streaming queries are slow and gain no coverage from cleaner data, so they run only on the "awkward" edge-case fleet.
CASES = [("awkward", name) for name in reversed(EXACT_QUERIES)] + [
    ("sample", n) for n in EXACT_QUERIES if not n.startswith("stream_")
]


@pytest.fixture(scope="module", autouse=True)
def start_the_selected_queries(request):
    for item in request.session.items:
        if item.module is request.module:
            request.getfixturevalue(item.callspec.params["fleet"]).start(
                item.callspec.params["name"]
            )


@pytest.mark.parametrize("fleet, name", CASES, indirect=["fleet"])
def test_query_matches_reference_sql(fleet, name):
    expected = fleet.defined(_get_reference_sql(name))
    assert expected.num_rows > 0
    assert_tables_equal(fleet.result(name), expected)
