"""Hourly OHLC candles from a stream that may contain late or duplicate quotes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotelake.functions.times import start_of_hour, timestamp_literal
from quotelake.lake import Lake, create_temp_lake
from quotelake.plans.market.prices import filter_positive_quotes
from quotelake.schemas import QUOTE
from quotelake.sources.inputs import read_quotes
from quotelake.sources.scratch import cached
from quotelake.sources.versions import TableSpec
from quotelake.streaming.runner import replay, start

# Deduplication key and sort order for a coin's quotes.
_TICK = ("ingestion_ts", "page_number", "current_price")

CANDLE_QUOTES = TableSpec(
    "live.candle_quotes",
    {name: QUOTE[name] for name in ("coin_id", *_TICK)},
    day_of="ingestion_ts",
    appendable=True,
)

HOURLY_CANDLES = TableSpec(
    "live.hourly_candles",
    {
        "coin_id": "string",
        "hour_start": "timestamp_ntz",
        "open": "double",
        "high": "double",
        "low": "double",
        "close": "double",
        "quotes": "bigint",
    },
    day_of="hour_start",
)


def hourly_candles(quotes: DataFrame) -> DataFrame:
    """Deduplicate quotes and compute open, high, low and close per coin and clock hour."""
    price = F.col("current_price")
    sort_key = F.struct(*_TICK)
    return (
        quotes.select("coin_id", *_TICK)
        .distinct()
        .groupBy("coin_id", _hour_start())
        .agg(
            F.min_by(price, sort_key).alias("open"),
            F.max(price).alias("high"),
            F.min(price).alias("low"),
            F.max_by(price, sort_key).alias("close"),
            F.count("*").alias("quotes"),
        )
    )


def follow_candles(
    lake: Lake, quotes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append incoming quotes to a log and use it to recompute candles for the affected hours."""
    quote_log = lake.table(CANDLE_QUOTES)
    candles = lake.table(HOURLY_CANDLES)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        quote_log.append(batch_df, load_id)
        with cached(batch_df.select(_hour_start()).distinct()) as batch_hours:
            # Safe to broadcast and collect: at most 24 rows per day.
            hours = F.broadcast(batch_hours)
            starts = [hour for (hour,) in batch_hours.collect()]
            if not starts:
                return
            days = {hour.date().isoformat() for hour in starts}
            # This predicate is pushed down to the scan, which skips files from earlier hours.
            recent = quote_log.read(days).filter(
                F.col("ingestion_ts") >= timestamp_literal(min(starts))
            )
            affected = recent.select("*", _hour_start()).join(
                hours, "hour_start", "left_semi"
            )

            def replace_affected_candles(existing: DataFrame) -> DataFrame:
                unaffected = existing.join(hours, "hour_start", "left_anti")
                return unaffected.unionByName(hourly_candles(affected))

            candles.rewrite(days, replace_affected_candles, load_id)

    valid_quotes = filter_positive_quotes(quotes, "current_price").select(
        *CANDLE_QUOTES.columns
    )
    return start(lake, "candles", valid_quotes, process_batch, every)


def _hour_start() -> Column:
    return start_of_hour(F.col("ingestion_ts")).alias("hour_start")


def stream_hourly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the quote history as a stream and return the candles."""
    lake = create_temp_lake(spark)
    replay(
        lake,
        read_quotes(spark, data_dir).select(*CANDLE_QUOTES.columns),
        follow_candles,
    )
    return lake.table(HOURLY_CANDLES).read()
