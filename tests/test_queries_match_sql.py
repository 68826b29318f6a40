"""Tests that each query with reference SQL returns exactly the same rows, with the expected types and key."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from cardveil.plans.catalog import QUERIES
from tests.result_shapes import assert_result_schema
from tests.support import LARGE_INPUT_CONF, assert_matches_sql, session_settings


def get_reference_sql(name: str) -> str | None:
    sql_module_name = f"{QUERIES[name].__module__}_sql"
    return find_spec(sql_module_name) and getattr(
        import_module(sql_module_name), name.upper(), None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


def compare_selected(request, spark, data_dir: str) -> Iterator[dict[str, Future]]:
    """Run the comparisons for a class's selected tests concurrently, since small jobs leave most cores idle."""

    def compare(name: str) -> None:
        result_df = QUERIES[name](spark, data_dir)
        assert_result_schema(
            name,
            result_df,
            assert_matches_sql(result_df, get_reference_sql(name), data_dir),
        )

    query_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.cls is request.cls
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(compare, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


class TestSampleTables:
    @pytest.fixture(scope="class")
    @classmethod
    def comparisons(cls, request, spark, sample_dir):
        yield from compare_selected(request, spark, sample_dir)

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_query(self, comparisons, name):
        comparisons[name].result()


class TestEdgeCaseTablesWithLargeInputPlans:
    @pytest.fixture(scope="class")
    @classmethod
    def comparisons(cls, request, spark, awkward_dir):
        with session_settings(spark, LARGE_INPUT_CONF):
            yield from compare_selected(request, spark, awkward_dir)

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_query(self, comparisons, name):
        comparisons[name].result()
