import inspect
import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

_OUTCOMES = pytest.StashKey[dict]()


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Run this directory's ``spark``-only tests concurrently when the first one is called.

    On small tables an operator mostly waits for Spark to plan and schedule its many jobs.
    """
    if not _needs_only_spark(pyfuncitem):
        return None
    session = pyfuncitem.session
    spark = pyfuncitem.funcargs["spark"]
    if _OUTCOMES not in session.stash:
        with ThreadPoolExecutor(max_workers=5) as pool:
            session.stash[_OUTCOMES] = {
                item: pool.submit(item.obj, spark=spark, **_get_test_params(item))
                for item in session.items
                if item.path.parent == pyfuncitem.path.parent
                and _needs_only_spark(item)
            }
    session.stash[_OUTCOMES][pyfuncitem].result()
    return True


def _get_test_params(item):
    return item.callspec.params if hasattr(item, "callspec") else {}


def _needs_only_spark(item):
    return inspect.signature(item.obj).parameters.keys() == {
        "spark",
        *_get_test_params(item),
    }


@pytest.fixture
def no_python_in_plans(monkeypatch):
    """Fail the test if the plan of any Parquet write uses Python, Arrow or a cross join."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        return original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    yield
    assert plans
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans))
