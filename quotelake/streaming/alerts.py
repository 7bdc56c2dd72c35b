"""Alerts for coins whose price moved ten percent since their last alert, in event time."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotelake.functions.times import timestamp_literal
from quotelake.lake import Lake, create_temp_lake
from quotelake.operators.anchors import ThresholdBand, find_anchor_points
from quotelake.operators.joins import null_safe_join
from quotelake.plans.market.prices import (
    deduplicate_batch_prices,
    filter_positive_quotes,
)
from quotelake.schemas import QUOTE, QUOTE_KEY
from quotelake.sources.inputs import read_quotes
from quotelake.sources.scratch import cached
from quotelake.sources.tables import Table
from quotelake.sources.versions import TableSpec
from quotelake.streaming.runner import replay, start

TEN_PERCENT = ThresholdBand(lower=0.9, upper=1.1)

ALERT_QUOTES = TableSpec(
    "live.alert_quotes",
    {name: QUOTE[name] for name in (*QUOTE_KEY, "page_number", "current_price")},
    day_of="ingestion_ts",
    appendable=True,
)

# Each row records the anchor changing from `anchor_price` to `price`. A coin's first row has a null
# `anchor_price`. Its last is a sentinel at `END_OF_TIME` with a null `price` and the current anchor.
PRICE_ANCHORS = TableSpec(
    "live.price_anchors",
    {
        "coin_id": "string",
        "ingestion_ts": "timestamp_ntz",
        "price": "double",
        "anchor_price": "double",
    },
    day_of="ingestion_ts",
)

START_OF_TIME = datetime.min
END_OF_TIME = datetime.max


def follow_alerts(
    lake: Lake, quotes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append quotes to a log and recompute each coin's alerts from its earliest new quote onward.

    A late quote can cancel or shift any later alert for its coin, but never an earlier one. The
    first affected row provides the anchor to resume from, so earlier partitions are never read.
    Only partitions whose anchors change are rewritten.
    """
    quote_log = lake.table(ALERT_QUOTES)
    anchors = lake.table(PRICE_ANCHORS)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        cutoffs = batch_df.groupBy("coin_id").agg(F.min("ingestion_ts").alias("since"))
        with cached(batch_df), cached(cutoffs):
            quote_log.append(batch_df, load_id)
            (first_day,) = cutoffs.agg(F.min("since").cast("date")).first()
            # Unpersist early so the batch and the price series are never cached at the same time.
            batch_df.unpersist()
            if first_day:
                all_days = [*quote_log.days(), END_OF_TIME.date().isoformat()]
                days = [day for day in all_days if day >= first_day.isoformat()]
                _recompute_anchors(
                    anchors, quote_log.read(days), cutoffs, days, load_id
                )

    valid_quotes = filter_positive_quotes(quotes, "current_price").select(
        *ALERT_QUOTES.columns
    )
    return start(lake, "alerts", valid_quotes, process_batch, every)


def _recompute_anchors(
    anchors: Table, quotes: DataFrame, cutoffs: DataFrame, days: list[str], load_id: str
) -> None:
    ts = F.col("ingestion_ts")
    is_affected = (ts >= F.col("since")).eqNullSafe(True)
    stale = null_safe_join(anchors.read(days), cutoffs, ["coin_id"]).filter(is_affected)

    seed_anchors = stale.groupBy("coin_id").agg(
        timestamp_literal(START_OF_TIME).alias("ingestion_ts"),
        F.min_by("anchor_price", ts).alias("price"),
    )
    prices = deduplicate_batch_prices(
        null_safe_join(quotes, cutoffs, ["coin_id"]).filter(is_affected)
    )
    with (
        cached(seed_anchors.dropna().unionByName(prices.drop("page_number"))) as series,
        cached(
            find_anchor_points(series, *QUOTE_KEY, "price", TEN_PERCENT)
        ) as anchor_points,
    ):
        transitions = anchor_points.filter(ts > timestamp_literal(START_OF_TIME))
        sentinels = anchor_points.groupBy("coin_id").agg(
            timestamp_literal(END_OF_TIME), F.lit(None), F.max_by("price", ts)
        )
        old = stale.drop("since")
        new = transitions.union(sentinels).toDF(*PRICE_ANCHORS.columns)
        symmetric_diff = (
            old.union(new).groupBy(old.columns).count().filter(F.col("count") == 1)
        )
        changed_days = anchors.days_of(symmetric_diff)
        is_changed_day = ts.cast("date").cast("string").isin(changed_days)

        def replace_affected_anchors(existing: DataFrame) -> DataFrame:
            unaffected = null_safe_join(existing, cutoffs, ["coin_id"], "left").filter(
                ~is_affected
            )
            return unaffected.drop("since").union(new.filter(is_changed_day))

        anchors.rewrite(changed_days, replace_affected_anchors, load_id)


def read_alerts(lake: Lake) -> DataFrame:
    """Return the current alerts with a `direction` column."""
    alerts = lake.table(PRICE_ANCHORS).read().dropna(subset=["price", "anchor_price"])
    is_increase = F.col("price") > F.col("anchor_price")
    return alerts.withColumn("direction", F.when(is_increase, "up").otherwise("down"))


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the quote history as a stream and return the alerts."""
    lake = create_temp_lake(spark)
    replay(
        lake, read_quotes(spark, data_dir).select(*ALERT_QUOTES.columns), follow_alerts
    )
    return read_alerts(lake)
