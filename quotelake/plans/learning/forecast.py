"""Forecast each coin's trading volume for the next day.

Log volume is mean-reverting and has weekly seasonality. A single linear model for all coins learns
these effects as a correction to the naive forecast, which repeats the previous day's value.
"""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.times import ingestion_date
from quotelake.plans.learning.fitting import linear_score, stable, training_set
from quotelake.plans.market.prices import (
    coin_daily_window,
    previous_day_value,
    filter_positive_quotes,
)
from quotelake.schemas import COIN_DAY
from quotelake.sources.inputs import read_quotes
from quotelake.sources.scratch import checkpoint_to_parquet

# Just enough regularization to keep the fit well-defined with collinear features, such as weekdays.
RIDGE_PENALTY = 1e-4


def forecast_volumes(quotes: DataFrame, test_days: int = 14) -> DataFrame:
    """Hold out the last `test_days` from training and forecast each of them one day ahead.

    `actual` is the log of a day's mean volume, and `baseline` is the previous day's `actual`.
    """
    features = _build_features()
    examples = checkpoint_to_parquet(
        _aggregate_daily_volumes(quotes)
        .withColumn("baseline", previous_day_value(F.col("actual")))
        .withColumns(features)
    )
    (last_day,) = examples.agg(F.max("ingestion_date")).first()
    is_test = F.date_diff(F.lit(last_day), "ingestion_date") < test_days
    examples = examples.filter(F.col("baseline").isNotNull())

    correction = _fit_correction(examples.filter(~is_test), list(features))
    return examples.filter(is_test).select(
        "coin_id",
        F.col("ingestion_date").alias("forecast_date"),
        "actual",
        "baseline",
        (stable(F.col("baseline")) + correction).alias("predicted"),
    )


def _aggregate_daily_volumes(quotes: DataFrame) -> DataFrame:
    last_quote = F.max(F.struct("ingestion_ts", "total_volume"))
    return (
        filter_positive_quotes(quotes, "total_volume")
        .groupBy("coin_id", ingestion_date())
        .agg(
            F.log(F.avg("total_volume")).alias("actual"),
            F.log(last_quote["total_volume"]).alias("closing"),
        )
    )


def _build_features() -> dict[str, Column]:
    """Build lagged log-volume features relative to the baseline, plus one-hot encoded weekdays."""
    lagged_volumes = {
        "last_week": F.avg("actual").over(coin_daily_window().rangeBetween(-7, -1)),
        "last_month": F.avg("actual").over(coin_daily_window().rangeBetween(-28, -1)),
        "last_quote": F.lag("closing").over(coin_daily_window()),
    }
    weekdays = {
        f"weekday_{day}": F.weekday("ingestion_date") == day for day in range(7)
    }
    return {
        name: volume - F.col("baseline") for name, volume in lagged_volumes.items()
    } | weekdays


def _fit_correction(training_data: DataFrame, features: list[str]) -> Column:
    label = stable(F.col("actual") - F.col("baseline")).alias("label")
    with training_set(training_data, COIN_DAY, features, label) as examples:
        min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
        if min_label == max_label:
            return F.lit(min_label or 0.0)
        model = LinearRegression(solver="normal", regParam=RIDGE_PENALTY).fit(examples)
    return linear_score(features, model.coefficients, model.intercept)


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast volumes for the last two weeks of the history."""
    return forecast_volumes(read_quotes(spark, data_dir))
