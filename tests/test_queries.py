"""Compare queries with their reference SQL, if any, on sample tables with added edge-case rows."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quotelake.expected import build_expected_sql
from quotelake.plans.gold.models import run_models
from quotelake.queries import all_queries
from quotelake.sources.inputs import INPUT_TABLES
from quotelake.sources.scratch import checkpoint_to_parquet
from tests.builders import arrow_table
from tests.comparison import assert_matches_sql, executed_plans
from tests.odd_rows import EDGE_CASE_ROWS

QUERIES = all_queries()

# Approximations, models and free-form JSON have no reference SQL. Each is tested under `plans`.
WITHOUT_SQL = {
    "approx_distinct_coins",
    "approx_volume_quantiles",
    "coin_segments",
    "dev_coin_sample",
    "dropout_risk",
    "return_factors",
    "silver_export_as_pages",
    "volume_forecast",
}

NON_SCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def find_non_scalable_operators(plans: list[str]) -> list[str]:
    return [op for op in NON_SCALABLE_OPERATORS if any(op in plan for plan in plans)]


@pytest.fixture(scope="module")
def data_dir(sample_tables: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("tables")
    for name, columns in INPUT_TABLES.items():
        edge_cases = arrow_table(columns, EDGE_CASE_ROWS[name])
        sample = pq.read_table(
            sample_tables / "sf0.001" / f"{name}.parquet", schema=edge_cases.schema
        )
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), folder / f"{name}.parquet"
        )
    return str(folder)


def test_plan_check_detects_operators_in_intermediate_writes(spark):
    with executed_plans(spark) as plans:
        checkpoint_to_parquet(
            spark.range(2).crossJoin(spark.range(2).toDF("other"))
        ).collect()
    assert find_non_scalable_operators(plans) == ["BroadcastNestedLoopJoin"]


@pytest.mark.parametrize(
    "name", ["gold_model_run", "gold_sql_entry", "silver_table_setup"]
)
def test_result_remains_valid_after_catalog_tables_are_replaced(
    spark, lake, data_dir, name
):
    result_df = QUERIES[name](spark, data_dir)
    run_models(lake)
    assert_matches_sql(result_df, build_expected_sql(name), data_dir)


def test_every_query_is_documented():
    guide = (Path(__file__).parent.parent / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"| `{name}` |" not in guide] == []
