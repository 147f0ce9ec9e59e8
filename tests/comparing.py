"""Compare Spark results with reference SQL or expected rows, ignoring row order."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from forgelens.definitions import build_sql_definition
from forgelens.sources.inputs import SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(source: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with the source tables loaded."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(source, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE TABLE {table} AS FROM '{files}'")
    return connection


def query_definition(
    name: str, source: str, query: str = "SELECT * FROM result"
) -> list[tuple]:
    """Run ``query`` against the named SQL definition, exposed as the CTE ``result``."""
    return (
        connect_duckdb(source)
        .sql(f"WITH result AS ({build_sql_definition(name)}) {query}")
        .fetchall()
    )


def _sort_key(row: tuple) -> list[str]:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats + [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=2e-9)
    return a == b


def assert_rows_equal(actual_df: DataFrame, expected: Iterable[tuple]) -> None:
    actual_rows = sorted(map(tuple, actual_df.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for a, b in zip(actual_rows, expected_rows):
        assert len(a) == len(b) and all(
            map(_values_match, a, b)
        ), f"got {a}, expected {b}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_definition(actual_df: DataFrame, name: str, source: str) -> int:
    """Assert that the schema and rows match the SQL definition, and return the row count."""
    connection = connect_duckdb(source)
    expected = connection.sql(build_sql_definition(name))
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual_df.dtypes == list(zip(expected.columns, expected_types)), (
        actual_df.dtypes,
        expected_types,
    )
    expected_rows = expected.fetchall()
    assert_rows_equal(actual_df, expected_rows)
    return len(expected_rows)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plans of all queries run in the context, including table writes."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_latest_executions(count: int):
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList(
            max(status_store.executionsCount() - count, 0), count
        )

    def get_latest_execution_id() -> int:
        return (
            -1
            if get_latest_executions(1).isEmpty()
            else get_latest_executions(1).head().executionId()
        )

    baseline_id = get_latest_execution_id()
    yield plans
    executions = get_latest_executions(max(get_latest_execution_id() - baseline_id, 1))
    recent_executions = (executions.apply(i) for i in range(executions.size()))
    plans += (
        execution.physicalPlanDescription()
        for execution in recent_executions
        if execution.executionId() > baseline_id
    )
