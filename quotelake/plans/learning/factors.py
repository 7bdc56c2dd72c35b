"""Extract common factors from daily coin returns using singular value decomposition (SVD)."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.lake import create_temp_lake
from quotelake.operators.matrices import right_singular_vectors
from quotelake.plans.market.prices import compute_daily_returns
from quotelake.schemas import COIN_DAY
from quotelake.sources.inputs import read_quotes
from quotelake.sources.scratch import checkpoint_to_parquet
from quotelake.sources.versions import TableSpec

FACTOR_LOADINGS = TableSpec(
    "{target}_gold.factor_loadings",
    {"coin_id": "string", "factor": "int", "loading": "double"},
)
FACTOR_VALUES = TableSpec(
    "{target}_gold.factor_values",
    {"ingestion_date": "date", "factor": "int", "value": "double"},
)

# Clip returns so that a single outlier cannot produce its own factor.
MAX_LOG_RETURN = 0.2


class Factors(NamedTuple):
    """A factor model: a coin's `loadings` dotted with a day's `values` approximate its return."""

    strengths: DataFrame
    loadings: DataFrame
    values: DataFrame


def fit_common_factors(quotes: DataFrame, num_factors: int = 3) -> Factors:
    """Compute a truncated SVD of the coin-by-day return matrix, treating missing values as zero."""
    spark = quotes.sparkSession
    clipped = F.greatest(
        F.lit(-MAX_LOG_RETURN), F.least(F.lit(MAX_LOG_RETURN), "log_return")
    )
    returns = checkpoint_to_parquet(
        compute_daily_returns(quotes)
        .dropna()
        .select(*COIN_DAY, clipped.alias("log_return"))
    )
    svd = right_singular_vectors(returns, *COIN_DAY, "log_return", num_factors)

    factor_ids = np.arange(1, num_factors + 1, dtype=np.int32)
    singular_values = spark.createDataFrame(
        pa.table({"factor": factor_ids, "singular_value": svd.values})
    )
    explained_share = F.try_divide(
        F.pow("singular_value", 2), F.lit(svd.sum_of_squares)
    )
    factor_values = spark.createDataFrame(
        pa.table(
            {
                "ingestion_date": pa.array(svd.columns * num_factors, pa.date32()),
                "factor": factor_ids.repeat(len(svd.columns)),
                "value": svd.vectors.ravel(),
            }
        )
    )
    # `factor_values` has only `num_factors` rows per day, so it is safe to broadcast.
    loadings = (
        returns.join(F.broadcast(factor_values), "ingestion_date")
        .groupBy("coin_id", "factor")
        .agg(F.sum(F.col("log_return") * F.col("value")).alias("loading"))
    )
    return Factors(
        singular_values.withColumn("explained_share", explained_share),
        loadings,
        factor_values,
    )


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the top three factors and return their singular values and explained shares."""
    factors = fit_common_factors(read_quotes(spark, data_dir))
    lake = create_temp_lake(spark)
    lake.table(FACTOR_LOADINGS).replace(factors.loadings)
    lake.table(FACTOR_VALUES).replace(factors.values)
    return factors.strengths
