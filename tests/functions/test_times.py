"""Test the time expressions against `datetime`, including in the session time zone's DST gap."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from quotelake.functions import times
from tests.builders import make_dataframe

TIMESTAMPS = [
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 11, 1, 1, 30, 0, 120_000),
    datetime(2026, 2, 28, 23, 59, 59, 999_999),
    datetime(1969, 12, 31, 23, 59, 59, 1),
    datetime(2026, 3, 1),
]


def test_expressions_match_datetime(spark):
    time_col = F.col("time")
    df = make_dataframe(
        spark, {"time": "timestamp_ntz"}, ({"time": ts} for ts in TIMESTAMPS)
    )
    result_df = df.select(
        time_col,
        times.format_iso_timestamp(time_col).alias("text"),
        times.parse_iso_timestamp(times.format_iso_timestamp(time_col)).alias(
            "read_back"
        ),
        times.start_of_hour(time_col).alias("hour"),
        times.seconds_between(time_col, times.next_midnight(time_col)).alias(
            "rest_of_day"
        ),
    )
    for row in result_df.collect():
        midnight = datetime.combine(
            row.time.date() + timedelta(days=1), datetime.min.time()
        )
        assert row.text == row.time.isoformat()
        assert row.read_back == row.time
        assert row.hour == row.time.replace(minute=0, second=0, microsecond=0)
        assert float(row.rest_of_day) == (midnight - row.time).total_seconds()


def test_parse_iso_timestamp_returns_null_for_invalid_input(spark):
    invalid_texts = [
        "2026-03-01",
        "2026-03-01 00:00:00",
        "2026-03-01T00:00",
        "2026-03-01T00:00:00Z",
        "2026-03-01T00:00:00.",
        "2026-03-01T00:00:00\n",
        "2026-03-01T24:00:00",
        "2026-02-29T00:00:00",
    ]
    df = make_dataframe(
        spark, {"text": "string"}, ({"text": text} for text in invalid_texts)
    )
    assert (
        df.filter(times.parse_iso_timestamp(F.col("text")).isNotNull()).collect() == []
    )


def test_timestamp_literal_converts_aware_datetime_to_utc(spark):
    tokyo_time = datetime(2026, 3, 8, 11, 30, tzinfo=timezone(timedelta(hours=9)))
    assert (
        spark.range(1).select(times.timestamp_literal(tokyo_time)).first()[0]
        == TIMESTAMPS[0]
    )
