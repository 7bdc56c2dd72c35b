"""Ad-hoc SQL over the published tables."""

import re

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from quotelake.lake import create_temp_lake
from quotelake.plans.gold.models import build_models, register_source
from quotelake.sources.scratch import checkpoint_to_parquet

_METADATA_STATEMENT_PATTERN = re.compile(r"\s*(SHOW|DESC|DESCRIBE)\s", re.IGNORECASE)

PRICE_VS_WEEKLY_AVERAGE_SQL = """
SELECT latest.coin_id,
       latest.current_price,
       latest.ingestion_ts,
       count(daily.avg_price) AS priced_days,
       avg(daily.avg_price) AS avg_7d,
       try_divide(latest.current_price, avg(daily.avg_price)) AS price_ratio
FROM dev_gold.coins_latest AS latest
LEFT JOIN dev_gold.coins_daily AS daily
  ON daily.coin_id = latest.coin_id
 AND date_diff(CAST(latest.ingestion_ts AS DATE), daily.ingestion_date) BETWEEN 0 AND 6
WHERE latest.coin_id IS NOT NULL
GROUP BY latest.coin_id, latest.current_price, latest.ingestion_ts
"""


def run_read_only_query(
    spark: SparkSession, query: str, schema: str | None = None
) -> DataFrame:
    """Run a SQL query, resolving unqualified names against `schema` for this query only.

    Statements that could write are rejected because they would bypass table versioning.
    """
    if not _METADATA_STATEMENT_PATTERN.match(query):
        try:
            spark._jsparkSession.sessionState().sqlParser().parseQuery(
                query.rstrip("; \t\r\n")
            )
        except ParseException as error:
            raise ValueError(
                f"only a query, SHOW or DESCRIBE is answered: {error}"
            ) from None
    original_schema = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(schema or original_schema)
    try:
        return spark.sql(query)
    finally:
        spark.catalog.setCurrentDatabase(original_schema)


def gold_sql_entry(
    spark: SparkSession, data_dir: str, query: str = PRICE_VS_WEEKLY_AVERAGE_SQL
) -> DataFrame:
    """Build the dev models and query them with `silver` as the current schema."""
    register_source(spark, data_dir)
    build_models(create_temp_lake(spark))
    # Materialize now, because the catalog names may point to other data when the result is read.
    return checkpoint_to_parquet(run_read_only_query(spark, query, schema="silver"))
