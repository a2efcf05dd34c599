"""Shared test helpers for Spark sessions, sample data and assertions."""

import math
import os
import re
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from feedhouse.session import start_local_session

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def local_session() -> SparkSession:
    """Start the local SparkSession shared by all tests."""
    test_conf = {
        # Retry failed tasks, as a cluster would.
        "spark.master": "local[8,2]",
        # Use a zone with daylight saving time; results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        # On small tables the JVM's optimising compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1",
    }
    spark = start_local_session(8, test_conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Temporarily override session config values, restoring them on exit."""
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def stages_run(spark: SparkSession):
    """Yield a list that is populated on exit with metrics for the stages run in the block."""
    context = spark.sparkContext._jsc.sc()

    def run_marker_stage() -> int:
        spark.range(1, numPartitions=1).collect()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().jobsList(None).head().stageIds().head()

    stages, start_id = [], run_marker_stage()
    yield stages
    # Once a session has run many stages, the status store evicts skipped stages immediately.
    retained_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(start_id + 1, run_marker_stage()),
    )
    stages += map(context.statusStore().lastStageAttempt, retained_ids)


class Stopped(Exception):
    """Raised to simulate a process crash in the middle of a job."""


def stop(*_):
    raise Stopped


@contextmanager
def started_together(request: pytest.FixtureRequest, case: Callable):
    """Run ``case`` concurrently for each selected test that uses the calling fixture.

    Yields a function that blocks until a test's result is ready and returns it. Both ``case`` and
    that function take the test's parameters. On small tables, Spark planning and scheduling
    dominate query time, so running queries concurrently is much faster than running them serially.
    """
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    try:
        futures = {
            frozenset(params.items()): pool.submit(case, **params)
            for params in selected_params
        }
        yield lambda **params: futures[frozenset(params.items())].result()
    finally:
        pool.shutdown(cancel_futures=True)


def sample_dir(name: str) -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(root) / name)


def run_sql(statement: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query the input tables with DuckDB and return (column, Spark type) pairs and the rows."""
    connection = duckdb.connect(config={"threads": 2})
    tables = {path.stem for path in Path(data_dir).glob("*.parquet")}
    for name in tables.intersection(re.findall(r"\w+", statement)):
        # Load into a table: with a view, DuckDB would rely on Parquet statistics that ignore NaN.
        connection.execute(f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'")
    schema_rows = connection.execute(f"DESCRIBE {statement}").fetchall()
    columns = [(name, SPARK_TYPES.get(dtype, dtype)) for name, dtype, *_ in schema_rows]
    return columns, connection.execute(statement).fetchall()


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    columns, expected = run_sql(statement, data_dir)
    assert result.dtypes == columns, f"{result.dtypes} != {columns}"
    assert_same_rows(result, expected)


def assert_same_rows(actual, expected) -> None:
    """Assert rows are equal as multisets. Doubles match within a tolerance, and NaN equals NaN."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for left, right in zip(actual, expected):
        rows_match = left == right or (
            len(left) == len(right) and all(map(_values_match, left, right))
        )
        assert rows_match, f"{left} != {right}"


def _sorted_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            "" if isinstance(value, float) else repr(value) for value in row
        ]
        return non_float_key, [
            f"{value + 0.0:.9g}" for value in row if isinstance(value, float)
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-10)
    return left == right


def get_parquet_mtimes(directory: str) -> dict[str, int]:
    """Map each Parquet file under ``directory`` to its modification time in nanoseconds."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(directory).rglob("*.parquet")
    }
