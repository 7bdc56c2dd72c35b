"""Check price consistency across sources that quote the same coins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.times import start_of_hour
from quotelake.plans.market.prices import filter_positive_quotes
from quotelake.sources.inputs import read_quotes


def compute_source_spreads(quotes: DataFrame) -> DataFrame:
    """Summarize hourly price spreads between sources per coin and day.

    The spread is `max / min - 1` across each source's last price of the hour. Only hours in which
    multiple sources quoted the coin are included.
    """
    price = F.col("current_price")
    hour = start_of_hour(F.col("ingestion_ts")).alias("hour")
    hourly_spreads = (
        filter_positive_quotes(quotes, "current_price")
        .dropna(subset="source")
        .groupBy("coin_id", hour, "source")
        .agg(
            F.max_by(price, F.struct("ingestion_ts", "page_number", price)).alias(
                "price"
            )
        )
        .groupBy("coin_id", "hour")
        .agg(
            F.count("*").alias("lists"),
            (F.max("price") / F.min("price") - 1).alias("spread"),
        )
        .filter(F.col("lists") > 1)
    )
    return hourly_spreads.groupBy(
        "coin_id", F.col("hour").cast("date").alias("ingestion_date")
    ).agg(
        F.count("*").alias("hours"),
        F.avg("spread").alias("mean_spread"),
        F.max("spread").alias("max_spread"),
    )


def source_price_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price spreads between sources over the full history."""
    return compute_source_spreads(read_quotes(spark, data_dir))
