"""Cluster coins by market cap, turnover and price volatility using k-means."""

from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.plans.learning.fitting import feature_vector, training_set
from quotelake.plans.market.prices import filter_positive_quotes
from quotelake.session import run_together
from quotelake.sources.inputs import read_quotes
from quotelake.sources.scratch import checkpoint_to_parquet

FEATURES = ("log_size", "log_turnover", "swing")

# K-means can converge to a poor local optimum, so try several seeds and keep the best fit.
SEEDS = (1, 2, 3)
MAX_ITERATIONS = 100


def compute_coin_features(quotes: DataFrame, min_quotes: int = 10) -> DataFrame:
    """Compute `FEATURES` for coins with enough quotes of positive price, market cap and volume."""
    return (
        filter_positive_quotes(quotes, "current_price", "market_cap", "total_volume")
        .groupBy("coin_id")
        .agg(
            F.count("*").alias("quotes"),
            F.avg(F.log("market_cap")).alias("log_size"),
            F.avg(F.log("total_volume") - F.log("market_cap")).alias("log_turnover"),
            F.stddev_pop(F.log("current_price")).alias("swing"),
        )
        .filter(F.col("quotes") >= min_quotes)
        .drop("quotes")
    )


def segment_coins(quotes: DataFrame, segments: int = 5) -> DataFrame:
    """Return each coin's features and assigned `segment`. Segment 0 has the largest coins."""
    coins = checkpoint_to_parquet(compute_coin_features(quotes))
    means, stddevs = coins.agg(
        F.array(*map(F.avg, FEATURES)), F.array(*map(F.stddev_pop, FEATURES))
    ).first()
    if not any(stddevs):
        return coins.withColumn("segment", F.lit(0))

    z_scores = {
        f"{feature}_score": (F.col(feature) - mean) / (stddev or 1.0)
        for feature, mean, stddev in zip(FEATURES, means, stddevs)
    }
    standardized = coins.withColumns(z_scores)
    with training_set(standardized, ["coin_id"], list(z_scores)) as examples:
        estimators = (
            KMeans(k=segments, seed=seed, maxIter=MAX_ITERATIONS) for seed in SEEDS
        )
        models = run_together(
            coins.sparkSession,
            *(partial(estimator.fit, examples) for estimator in estimators),
        )
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    centroid_log_caps = np.array(best_model.clusterCenters())[
        :, FEATURES.index("log_size")
    ]
    segment = F.lit(np.argsort(np.argsort(-centroid_log_caps)).tolist())[
        F.col("prediction")
    ]
    clustered = best_model.transform(
        standardized.select("*", feature_vector(list(z_scores)))
    )
    return clustered.select(*coins.columns, segment.alias("segment"))


def coin_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the coins in the history into five segments."""
    return segment_coins(read_quotes(spark, data_dir))
