"""Detect schema drift in the source: fields that are added, removed or change JSON type."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.json_text import (
    mark_strings,
    parse_objects,
    type_of_marked,
    unmarked,
)
from quotelake.functions.times import parse_iso_timestamp
from quotelake.operators.calendars import build_observed_calendar
from quotelake.plans.bronze.pages import REQUIRED_KEYS, deduplicate_envelopes
from quotelake.sources.inputs import read_envelopes
from quotelake.sources.scratch import checkpoint_to_parquet


def count_fields(envelopes: DataFrame) -> DataFrame:
    """Count the `objects` that have each `field` with each `json_type`, per day.

    A page's objects have only a few distinct schemas, so each page is pre-aggregated to counts per
    schema before the shuffle, and each schema is exploded into fields only once per day.
    """
    objects = parse_objects(mark_strings(F.col("data")), "map<string,string>")
    dated = envelopes.withColumn(
        "ingestion_date", parse_iso_timestamp(F.col("ingestion_ts")).cast("date")
    ).filter(F.col("ingestion_date").isNotNull())
    with_signatures = dated.withColumn(
        "shapes", F.transform(F.array_compact(objects), _schema_signature)
    )
    page_counts = F.transform(F.array_distinct("shapes"), _with_object_count)
    daily_counts = (
        deduplicate_envelopes(
            with_signatures, "ingestion_date", page_counts.alias("tally")
        )
        .select("ingestion_date", F.inline("tally"))
        .groupBy("ingestion_date", "shape")
        .agg(F.sum("objects").alias("objects"))
    )
    fields = F.posexplode(F.from_json("shape", "map<string,string>"))
    return (
        daily_counts.select("*", fields.alias("position", "key", "json_type"))
        .groupBy(
            "ingestion_date", "shape", "objects", unmarked(F.col("key")).alias("field")
        )
        .agg(F.max_by("json_type", "position").alias("json_type"))
        .groupBy("ingestion_date", "field", "json_type")
        .agg(F.sum("objects").alias("objects"))
    )


def detect_schema_drift(envelopes: DataFrame) -> DataFrame:
    """Label each field and type `appeared`, `kept` or `vanished` since the previous observed day."""
    counts = checkpoint_to_parquet(count_fields(envelopes))
    calendar = build_observed_calendar(counts, "ingestion_date")
    previous_fields = (
        counts.join(calendar, "ingestion_date")
        .filter(F.col("next_day").isNotNull())
        .select(F.col("next_day").alias("ingestion_date"), "field", "json_type")
        .withColumn("seen_before", F.lit(True))
    )
    change = (
        F.when(F.col("objects").isNull(), "vanished")
        .when(F.col("seen_before"), "kept")
        .otherwise("appeared")
    )
    join_keys = ["ingestion_date", "field", "json_type"]
    return counts.join(previous_fields, join_keys, "full").select(
        *join_keys,
        F.coalesce("objects", F.lit(0)).alias("objects"),
        change.alias("change"),
        F.col("field").isin(*REQUIRED_KEYS).alias("required"),
    )


def _schema_signature(members: Column) -> Column:
    """Serialize an object's keys and types, including duplicate keys, as a comparable string."""
    return F.to_json(
        F.transform_values(members, lambda key, value: type_of_marked(value))
    )


def _with_object_count(shape: Column) -> Column:
    object_count = F.size("shapes") - F.size(F.array_remove("shapes", shape))
    return F.struct(shape.alias("shape"), object_count.alias("objects"))


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the schema drift report for all raw pages."""
    return detect_schema_drift(read_envelopes(spark, data_dir))
