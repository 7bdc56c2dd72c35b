"""Helpers for timestamps without a time zone (`timestamp_ntz`).

`date_format`, `date_trunc` and `timestampdiff` convert these through the session time zone, which
shifts values that fall in a daylight saving gap. These expressions avoid that conversion.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

_ISO_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?"


def to_naive_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def timestamp_literal(dt: datetime) -> Column:
    """Return a UTC `timestamp_ntz` literal. Plain `lit` would use the system time zone."""
    return F.lit(to_naive_utc(dt).isoformat()).cast("timestamp_ntz")


def parse_iso_timestamp(text: Column, suffix: str = "") -> Column:
    """Strictly parse `yyyy-MM-ddTHH:mm:ss[.fraction]` followed by `suffix`, or return null."""
    return F.regexp_extract(
        text, rf"\A({_ISO_TIMESTAMP_PATTERN}){suffix}\z", 1
    ).try_cast("timestamp_ntz")


def format_iso_timestamp(ts: Column) -> Column:
    """Format as `yyyy-MM-ddTHH:mm:ss`, with six fractional digits unless the fraction is zero."""
    text = F.translate(ts.cast("string"), " ", "T")
    return F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text)


def ingestion_date() -> Column:
    """Return a quote's UTC ingestion date."""
    return F.col("ingestion_ts").cast("date").alias("ingestion_date")


def start_of_hour(ts: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return ts.cast("date").cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(ts))


def next_midnight(ts: Column) -> Column:
    """Return the start of the day after a timestamp."""
    return F.date_add(ts.cast("date"), 1).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end` as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def epoch_seconds(ts: Column) -> Column:
    """Return the seconds since the Unix epoch, including the fractional part."""
    return seconds_between(timestamp_literal(datetime(1970, 1, 1)), ts)


def time_bucket_index(ts: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains a timestamp."""
    return F.floor(
        (ts - timestamp_literal(datetime.min)).cast("bigint") / bucket_seconds
    )
