"""Helpers for comparing a job's result with its reference SQL or with expected rows."""

import io
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quotelake.sources.inputs import INPUT_TABLES

RELATIVE_TOLERANCE = 1e-9

# Only for values that should be zero. The smallest real prices are a thousand times larger.
ABSOLUTE_TOLERANCE = 1e-15


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB over the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as plain tuples."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on `df`, this is the final adaptive (AQE) plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list populated on exit with the physical plans the block ran, including writes."""
    store = spark._jsparkSession.sharedState().statusStore()
    plans = []
    first_id = _next_execution_id(spark)
    yield plans
    executions = map(store.execution, range(first_id, _next_execution_id(spark)))
    # Spark drops an execution's plan if one of its cancelled jobs ends after the execution does.
    descriptions = (
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    )
    plans += filter(None, descriptions)


@contextmanager
def file_scans(spark: SparkSession) -> Iterator[Callable[[str], int]]:
    """Yield a function that, after the block exits, counts its file scans of a directory.

    A scan that feeds a cache appears in several plans but is counted once.
    """
    store = spark._jsparkSession.sharedState().statusStore()
    scans = {}
    conf_key = "spark.sql.maxMetadataStringLength"
    first_id = _next_execution_id(spark)
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "1000")
    try:
        yield lambda directory: sum(f"/{directory}" in scan for scan in scans.values())
    finally:
        spark.conf.set(conf_key, original_value)
    for execution_id in range(first_id, _next_execution_id(spark)):
        nodes = store.planGraph(execution_id).allNodes()
        for node in map(nodes.apply, range(nodes.size())):
            if node.name().startswith("Scan"):
                scans[node.metrics().head().accumulatorId()] = node.desc()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result has the same columns, types and rows as the SQL output."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _next_execution_id(spark: SparkSession) -> int:
    store = spark._jsparkSession.sharedState().statusStore()
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    latest = store.executionsList(max(store.executionsCount() - 1, 0), 1)
    return 0 if latest.isEmpty() else latest.head().executionId() + 1


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[Sequence]:
    def sort_key(row: Sequence) -> tuple:
        float_keys = [f"{value + 0.0:.8e}" for value in row if isinstance(value, float)]
        return [
            "" if isinstance(value, float) else repr(value) for value in row
        ], float_keys

    return sorted(
        collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=sort_key
    )


def _values_match(got: object, wanted: object) -> bool:
    if not (isinstance(got, float) and isinstance(wanted, float)):
        return got == wanted
    if math.isnan(got) and math.isnan(wanted):
        return True
    abs_tol = (
        ABSOLUTE_TOLERANCE if min(abs(got), abs(wanted)) < ABSOLUTE_TOLERANCE else 0.0
    )
    return math.isclose(got, wanted, rel_tol=RELATIVE_TOLERANCE, abs_tol=abs_tol)
