"""Test that every query with a SQL definition returns the same rows as that definition."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pyarrow as pa
import pytest

from aisleflow.definitions import defined_names
from aisleflow.session import default_settings
from tests.support import SMALL_BLOCK_CONF, assert_matches_definition

MODULES = {
    name: import_module(f"aisleflow.{path.parts[-3]}.queries")
    for name, path in defined_names().items()
}
QUERIES = {
    name: getattr(module, name)
    for name, module in MODULES.items()
    if getattr(getattr(module, name, None), "__module__", None) == module.__name__
}
CONF_BY_ARCHIVE = {"archive": {}, "odd_archive": SMALL_BLOCK_CONF}


@pytest.fixture(scope="module", params=CONF_BY_ARCHIVE)
def runs(spark, request) -> Iterator[tuple[str, dict[str, Future]]]:
    """Yield an archive and a future per selected query. Queries run concurrently, as one leaves most cores idle."""
    archive = request.getfixturevalue(request.param)
    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]

    def run_query(name: str) -> pa.Table:
        return QUERIES[name](spark, archive).toArrow()

    with default_settings(spark, CONF_BY_ARCHIVE[request.param]), ThreadPoolExecutor(
        4
    ) as pool:
        query_names = [
            case["name"] for case in selected_cases if case["runs"] == request.param
        ]
        yield archive, {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_definition(runs, name):
    archive, futures = runs
    assert_matches_definition(futures[name].result(), archive, name)
