"""Check that every built-in query with a reference SQL statement returns the same rows as that statement.

Each query is compared on the sample tables, and on the edge-case tables using the large-data execution plans.
"""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from shoptrail import plans, settings
from tests.support import LARGE_DATA_CONF, assert_matches_sql, get_physical_plan


def _discover_sql_queries():
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, statement in vars(module).items():
            if name.endswith("_SQL"):
                query = getattr(module, name.removesuffix("_SQL").lower())
                yield pytest.param(query, statement, id=query.__name__)


@pytest.fixture(scope="module")
def comparisons(request, spark, small_tables, awkward_tables):
    """Yield a future per selected comparison. Comparisons run concurrently because each leaves most cores idle."""
    dataset_configs = {
        "sample": (small_tables, {}),
        "awkward": (awkward_tables, LARGE_DATA_CONF),
    }

    def compare(query, statement, dataset_name):
        session, (data_dir, overrides) = (
            spark.newSession(),
            dataset_configs[dataset_name],
        )
        with settings.overridden(session, overrides):
            result_df = query(session, data_dir)
            plan = get_physical_plan(result_df)
            assert not [
                node
                for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
                if node in plan
            ]
            assert_matches_sql(result_df, statement, data_dir)

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [
        (params["query"], params["statement"], params["tables"])
        for params in selected_params
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(compare, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize(("query", "statement"), list(_discover_sql_queries()))
def test_query_matches_sql_reference(comparisons, query, statement, tables):
    comparisons[query, statement, tables].result()
