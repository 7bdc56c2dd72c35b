"""Estimate the probability that a coin will be missing from the fetched lists a week later.

Coins that drop out tend to have a low market cap, high volatility, few quotes, a declining trend
or earlier gaps in coverage. A logistic regression is fitted on these features.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.times import ingestion_date
from quotelake.functions.values import is_positive
from quotelake.operators.calendars import build_observed_calendar
from quotelake.plans.learning.fitting import linear_score, training_set
from quotelake.plans.market.prices import coin_daily_window, trailing_days_window
from quotelake.schemas import COIN_DAY
from quotelake.sources.inputs import read_quotes
from quotelake.sources.scratch import checkpoint_to_parquet

FEATURES = (
    "size",
    "polling",
    "page",
    "steadiness",
    "cap_trend",
    "volume_trend",
    "swing",
)

# Dropouts are rare, so regularize the weights to limit overfitting.
RIDGE_PENALTY = 0.05

# Clip absolute daily log returns so that one bad quote cannot make a coin look volatile.
MAX_LOG_MOVE = 0.2


def dropout_risks(
    quotes: DataFrame, horizon_days: int = 7, scoring_days: int = 14
) -> DataFrame:
    """Score the last `scoring_days` with known outcomes, holding them out from training.

    Training uses only days whose outcome was known before the first scoring day. Days whose
    outcome date has no batches are excluded, since their labels say nothing about the coins.
    """
    daily_activity = checkpoint_to_parquet(_aggregate_daily_activity(quotes))
    observed_days = [
        day for (day,) in daily_activity.select("ingestion_date").distinct().collect()
    ]
    day = F.col("ingestion_date")
    outcome_day = F.date_add(day, horizon_days)
    scoring_end = F.date_sub(F.lit(max(observed_days, default=None)), horizon_days)
    scoring_start = F.date_sub(scoring_end, scoring_days - 1)

    outcome_window = coin_daily_window().rangeBetween(horizon_days, horizon_days)
    examples = checkpoint_to_parquet(
        _with_features(daily_activity).withColumn(
            "dropped", F.count("*").over(outcome_window) == 0
        )
    )
    risk = _fit_risk_model(
        examples.filter((outcome_day < scoring_start) & outcome_day.isin(observed_days))
    )
    return examples.filter(day.between(scoring_start, scoring_end)).select(
        "coin_id", day.alias("score_date"), "dropped", risk.alias("risk")
    )


def _aggregate_daily_activity(quotes: DataFrame) -> DataFrame:
    def mean_log(measure: str) -> Column:
        return F.avg(F.when(is_positive(measure), F.log(measure)))

    return quotes.groupBy("coin_id", ingestion_date()).agg(
        F.log(F.count("*")).alias("log_quotes"),
        F.avg("page_number").alias("page"),
        mean_log("current_price").alias("log_price"),
        mean_log("market_cap").alias("log_cap"),
        mean_log("total_volume").alias("log_volume"),
    )


def _with_features(daily_activity: DataFrame) -> DataFrame:
    """Compute `FEATURES` per coin and day without lookahead, filling missing values with zero."""
    coins = daily_activity.filter(F.col("coin_id").isNotNull())
    market_averages = coins.groupBy("ingestion_date").agg(
        F.avg("log_cap").alias("usual_cap"), F.avg("log_quotes").alias("usual_quotes")
    )
    abs_log_return = F.abs(
        F.col("log_price") - F.lag("log_price").over(coin_daily_window())
    )
    days_tracked = F.col("day_index") - F.min("day_index").over(coin_daily_window()) + 1
    window_28d = trailing_days_window(28)
    features = {
        "size": F.col("log_cap") - F.col("usual_cap"),
        "polling": F.col("log_quotes") - F.col("usual_quotes"),
        "steadiness": F.count("*").over(coin_daily_window()) / days_tracked,
        "cap_trend": F.col("log_cap") - F.avg("log_cap").over(window_28d),
        "volume_trend": F.avg("log_volume").over(trailing_days_window(3))
        - F.avg("log_volume").over(window_28d),
        "swing": F.avg("move").over(trailing_days_window(14)),
    }
    # Like the calendar, `market_averages` has one row per day, so it is safe to broadcast.
    return (
        coins.join(F.broadcast(market_averages), "ingestion_date")
        .join(
            build_observed_calendar(daily_activity, "ingestion_date"), "ingestion_date"
        )
        .withColumn(
            "move",
            F.when(abs_log_return > MAX_LOG_MOVE, MAX_LOG_MOVE).otherwise(
                abs_log_return
            ),
        )
        .withColumns(features)
        .select(*COIN_DAY, *FEATURES)
        .fillna(0.0)
    )


def _fit_risk_model(training_data: DataFrame) -> Column:
    label = F.col("dropped").cast("double").alias("label")
    with training_set(training_data, COIN_DAY, FEATURES, label) as examples:
        (base_rate,) = examples.agg(F.avg("label")).first()
        if base_rate in (None, 0.0, 1.0):
            return F.lit(base_rate or 0.0)
        model = LogisticRegression(regParam=RIDGE_PENALTY).fit(examples)
    return 1 / (1 + F.exp(-linear_score(FEATURES, model.coefficients, model.intercept)))


def dropout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score dropout risk for the last two weeks of the history with known outcomes."""
    return dropout_risks(read_quotes(spark, data_dir))
