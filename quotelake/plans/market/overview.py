"""Daily market summaries: total market cap, breadth, rankings and top movers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators.groups import top_n_per_group
from quotelake.operators.ranks import with_descending_rank
from quotelake.plans.market.prices import (
    get_daily_closes,
    get_daily_peak_caps,
    previous_day_value,
)
from quotelake.sources.inputs import read_quotes
from quotelake.sources.scratch import checkpoint_to_parquet


def build_market_overview(quotes: DataFrame) -> DataFrame:
    """Compute daily market size, dominance and breadth.

    Each coin contributes one closing quote per day, regardless of how often it was polled.
    """
    close, cap = F.col("close"), F.col("market_cap")
    closes = checkpoint_to_parquet(get_daily_closes(quotes, "market_cap"))
    breadth = (
        closes.withColumn("before", previous_day_value(close))
        .groupBy("ingestion_date")
        .agg(
            F.count("*").alias("coins"),
            F.sum(cap).alias("total_market_cap"),
            F.count_if(close > F.col("before")).alias("gainers"),
            F.count_if(close < F.col("before")).alias("losers"),
        )
    )
    top_coin_stats = (
        top_n_per_group(closes, ["ingestion_date"], [cap.desc(), "coin_id"], 10)
        .groupBy("ingestion_date")
        .agg(
            F.min_by("coin_id", "place").alias("top_coin_id"),
            F.max(cap).alias("top_cap"),
            F.sum(cap).alias("top10_cap"),
        )
    )
    total_cap = F.col("total_market_cap")
    return breadth.join(top_coin_stats, "ingestion_date").select(
        "ingestion_date",
        "coins",
        total_cap,
        "top_coin_id",
        (F.col("top_cap") / total_cap).alias("top_share"),
        F.least(F.col("top10_cap") / total_cap, F.lit(1.0)).alias("top10_share"),
        "gainers",
        "losers",
    )


def rank_by_market_cap(quotes: DataFrame) -> DataFrame:
    """Rank coins by daily peak market cap and compute the day-over-day rank improvement."""
    caps = get_daily_peak_caps(quotes).select(
        "ingestion_date", "coin_id", "max_market_cap"
    )
    ranked = with_descending_rank(
        caps, ["ingestion_date"], "max_market_cap", "coin_id", "cap_rank"
    )
    rank = F.col("cap_rank")
    return ranked.withColumn("places_gained", previous_day_value(rank) - rank)


def find_top_movers(quotes: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top gainers and losers relative to the previous day's close."""
    ratio = F.col("ratio")
    price_changes = (
        get_daily_closes(quotes)
        .withColumn("ratio", F.col("close") / previous_day_value(F.col("close")))
        .filter(ratio != 1)
        .withColumn("side", F.when(ratio > 1, "gainer").otherwise("loser"))
    )
    largest_change_first = [F.when(ratio > 1, -ratio).otherwise(ratio), "coin_id"]
    movers = top_n_per_group(
        price_changes, ["ingestion_date", "side"], largest_change_first, top_n
    )
    return movers.select("ingestion_date", "side", "place", "coin_id", "close", "ratio")


def market_overview_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily market overview over the full history."""
    return build_market_overview(read_quotes(spark, data_dir))


def market_cap_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily market cap rankings for all coins over the full history."""
    return rank_by_market_cap(read_quotes(spark, data_dir))


def top_movers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the daily top 10 gainers and losers over the full history."""
    return find_top_movers(read_quotes(spark, data_dir))
