"""Market-cap-weighted indices and index weights."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.operators.calendars import build_observed_calendar
from quotelake.operators.groups import top_n_per_group
from quotelake.plans.market.prices import (
    coin_daily_window,
    get_daily_closes,
    get_daily_peak_caps,
)
from quotelake.sources.inputs import read_quotes
from quotelake.sources.scratch import checkpoint_to_parquet

BASE_LEVEL = 1000.0


def compute_chained_index(quotes: DataFrame, size: int = 100) -> DataFrame:
    """Compute a daily chain-linked index of the previous index day's top `size` coins by market cap.

    Each daily return uses only coins with a close on both days, so constituent changes never affect
    the index level.
    """
    cap = F.col("market_cap")
    closes = checkpoint_to_parquet(get_daily_closes(quotes, "market_cap"))
    calendar = build_observed_calendar(closes, "ingestion_date")
    with_next_close = closes.withColumn(
        "next", F.lead(F.struct("ingestion_date", "close")).over(coin_daily_window())
    )
    gross_returns = (
        top_n_per_group(
            with_next_close, ["ingestion_date"], [cap.desc(), "coin_id"], size
        )
        .join(calendar, "ingestion_date")
        .filter(F.col("next.ingestion_date") == F.col("next_day"))
        .groupBy(F.col("next_day").alias("index_date"))
        .agg(
            (F.sum(cap * (F.col("next.close") / F.col("close"))) / F.sum(cap)).alias(
                "step"
            ),
            F.count("*").alias("members"),
        )
    )
    index_days = closes.select(F.col("ingestion_date").alias("index_date")).distinct()
    filled_returns = index_days.join(gross_returns, "index_date", "left").fillna(
        {"step": 1.0, "members": 0}
    )
    # The unpartitioned window is safe because there is only one row per day.
    level = BASE_LEVEL * F.product("step").over(Window.orderBy("index_date"))
    return filled_returns.select("index_date", level.alias("level"), "members")


def compute_capped_weights(quotes: DataFrame, min_constituents: int = 10) -> DataFrame:
    """Compute daily market cap weights, capped at `1 / min_constituents` per coin.

    Each weight is `min(1 / min_constituents, factor * cap)`. Capping the `m` largest coins gives a
    candidate factor of remaining weight divided by remaining market cap, and the correct factor is
    the largest candidate. Fewer than `min_constituents` coins need capping, so no iteration or full
    sort is required. Days with fewer than `min_constituents` coins have no solution and are dropped.
    """
    cap = F.col("max_market_cap")
    caps = checkpoint_to_parquet(get_daily_peak_caps(quotes))
    top_coins = (
        top_n_per_group(
            caps, ["ingestion_date"], [cap.desc(), "coin_id"], min_constituents
        )
        .groupBy("ingestion_date")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "coin_id", cap))).alias(
                "leaders"
            )
        )
    )
    is_top_coin = F.array_contains("leaders.coin_id", F.col("coin_id"))
    # Both broadcasts are small: one bounded-size row per day.
    daily_totals = (
        caps.join(F.broadcast(top_coins), "ingestion_date")
        .groupBy("ingestion_date", F.col("leaders.max_market_cap").alias("leader_caps"))
        .agg(
            F.sum(cap).alias("total"),
            F.sum(F.when(is_top_coin, 0.0).otherwise(cap)).alias("other_caps"),
        )
        .filter(F.size("leader_caps") == min_constituents)
    )

    def compute_candidate_factor(num_capped: Column) -> Column:
        remaining_top_caps = F.slice("leader_caps", num_capped + 1, min_constituents)
        remaining_cap = F.aggregate(
            remaining_top_caps, F.col("other_caps"), lambda acc, x: acc + x
        )
        return (min_constituents - num_capped) / min_constituents / remaining_cap

    factor = F.array_max(
        F.transform(
            F.sequence(F.lit(0), F.lit(min_constituents - 1)), compute_candidate_factor
        )
    )
    factors = daily_totals.select("ingestion_date", "total", factor.alias("factor"))
    return caps.join(F.broadcast(factors), "ingestion_date").select(
        "ingestion_date",
        "coin_id",
        cap,
        (cap / F.col("total")).alias("plain_weight"),
        F.least(F.lit(1 / min_constituents), F.col("factor") * cap).alias("weight"),
    )


def cap_weighted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cap-weighted index of the top 100 coins over the full history."""
    return compute_chained_index(read_quotes(spark, data_dir))


def capped_index_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily index weights, capped at 10%, over the full history."""
    return compute_capped_weights(read_quotes(spark, data_dir))
