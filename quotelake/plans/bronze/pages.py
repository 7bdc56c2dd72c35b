"""Parse page envelopes into typed quotes and report validation errors.

Missing keys are errors, but null values are allowed. Numbers may arrive as strings as long as they
are numeric. Pages are parsed map-side, so only the six typed fields are shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.json_text import (
    is_number,
    parse_objects,
    to_number,
    variant_text,
)
from quotelake.functions.times import parse_iso_timestamp
from quotelake.functions.values import evaluate_once
from quotelake.operators.groups import max_row_per_key
from quotelake.schemas import COIN, QUOTE_KEY
from quotelake.sources.inputs import read_envelopes

# Required keys of a coin object: string keys mapped to their output columns, and numeric keys.
TEXT_KEYS = {"id": "coin_id", "symbol": "symbol", "name": "name"}
NUMBER_KEYS = ("current_price", "market_cap", "total_volume")
REQUIRED_KEYS = (*TEXT_KEYS, *NUMBER_KEYS)

# Page validation errors, in the order they are checked.
ENVELOPE_ERRORS = ("no_page", "bad_time", "bad_json", "empty_page")
VALIDATION_ERRORS = (*ENVELOPE_ERRORS, "missing_key", "bad_number")

# Two tries of a run that start in the same second share a file key, but not an `extract_id`.
FILE_ID_COLUMNS = ("extract_id", "file_key")

# Sort order for deduplicating raw quotes: the last delivered quote per key is kept.
DELIVERY_ORDER = (*FILE_ID_COLUMNS, "page_number", "position")


def deduplicate_envelopes(envelopes: DataFrame, *columns: Column | str) -> DataFrame:
    """Drop redelivered envelopes and select `FILE_ID_COLUMNS`, `page_number` and `columns`."""
    if "extract_id" not in envelopes.columns:
        envelopes = envelopes.withColumn("extract_id", F.lit(None).cast("bigint"))
    digest = F.xxhash64("ingestion_ts", "source", "data").alias("_digest")
    selected = envelopes.select(*FILE_ID_COLUMNS, "page_number", digest, *columns)
    return selected.dropDuplicates([*FILE_ID_COLUMNS, "page_number", "_digest"]).drop(
        "_digest"
    )


def parse_pages(envelopes: DataFrame) -> DataFrame:
    """Parse each distinct envelope into a typed `ingestion_ts`, `coins` and first error (`fault`).

    Each entry in `coins` has a 1-based `position`, the typed fields, and a `flaw` if it is invalid.
    `elements` is the number of entries, and `raw` holds the payload of an invalid page.
    """
    parsed = envelopes.withColumns(
        {
            "batch_ts": parse_iso_timestamp(F.col("ingestion_ts")),
            "coins": F.transform(_extract_coin_fields(F.col("data")), _parse_coin),
        }
    ).withColumn("fault", _page_error())
    pages = deduplicate_envelopes(
        parsed,
        "batch_ts",
        "source",
        "fault",
        "coins",
        F.coalesce(F.array_size("coins"), F.lit(0)).alias("elements"),
        F.when(F.col("fault").isNotNull(), F.col("data")).alias("raw"),
    )
    return pages.withColumnRenamed("batch_ts", "ingestion_ts")


def get_file_verdicts(pages: DataFrame) -> DataFrame:
    """Return each file's `verdict`: the highest-priority error across its pages, or `ok`."""
    errors = F.lit(list(VALIDATION_ERRORS))
    first_error = F.get(errors, F.min(F.array_position(errors, F.col("fault"))) - 1)
    return pages.groupBy(*FILE_ID_COLUMNS).agg(
        F.coalesce(first_error, F.lit("ok")).alias("verdict"),
        F.count("*").alias("envelopes"),
        F.sum("elements").alias("elements"),
    )


def extract_valid_quotes(pages: DataFrame) -> DataFrame:
    """Flatten pages into one row per valid coin, with the quote columns and `DELIVERY_ORDER`."""
    usable_pages = pages.filter(
        F.col("fault").isNull() | ~F.col("fault").isin(*ENVELOPE_ERRORS)
    )
    envelope_columns = ["page_number", "ingestion_ts", "source", *FILE_ID_COLUMNS]
    coins = usable_pages.select(*envelope_columns, F.inline("coins"))
    return coins.filter(F.col("flaw").isNull()).select(
        *COIN, *envelope_columns, "position"
    )


def deduplicate_raw_quotes(raw_quotes: DataFrame) -> DataFrame:
    """Keep the last delivered quote per key, and all quotes with a null `coin_id`."""
    has_id = F.col("coin_id").isNotNull()
    deduplicated = max_row_per_key(raw_quotes.filter(has_id), QUOTE_KEY, DELIVERY_ORDER)
    return deduplicated.unionByName(raw_quotes.filter(~has_id))


def _extract_coin_fields(data: Column) -> Column:
    """Extract each object's first missing key (`absent`) and its required values as strings.

    Variants distinguish a null from a missing key in a single parse. However, a value containing
    duplicate keys is not a valid variant and also looks missing, so a page that appears to lack a
    key is reparsed.
    """

    def parse_as(value_type: str) -> Column:
        fields = ",".join(f"{key}:{value_type}" for key in REQUIRED_KEYS)
        return parse_objects(data, f"struct<{fields}>")

    def may_have_missing_key(texts: Column) -> Column:
        return texts["absent"].isNotNull()

    def choose_result(primary: Column, fallback: Column) -> Column:
        return F.when(may_have_missing_key(primary), fallback).otherwise(primary)

    def reparse_if_needed(coins: Column) -> Column:
        reparsed = F.zip_with(
            parse_as("string"),
            parse_objects(data, "map<string,string>"),
            _extract_by_keys,
        )
        return F.when(
            F.exists(coins, may_have_missing_key),
            F.zip_with(coins, reparsed, choose_result),
        ).otherwise(coins)

    return evaluate_once(
        F.transform(parse_as("variant"), _extract_from_variant), reparse_if_needed
    )


def _extract_from_variant(coin: Column) -> Column:
    missing_key = F.coalesce(
        *(F.when(coin[key].isNull(), key) for key in REQUIRED_KEYS)
    )
    text_fields = (variant_text(coin[key]).alias(key) for key in TEXT_KEYS)
    number_fields = (coin[key].cast("string").alias(key) for key in NUMBER_KEYS)
    return F.when(
        coin.isNotNull(),
        F.struct(missing_key.alias("absent"), *text_fields, *number_fields),
    )


def _extract_by_keys(coin: Column, members: Column) -> Column:
    missing_key = F.get(
        F.array_except(F.lit(list(REQUIRED_KEYS)), F.map_keys(members)), 0
    )
    # An unquoted NaN comes back quoted when parsed as a string.
    fields = (
        F.regexp_replace(coin[key], r'\A"NaN"\z', "NaN").alias(key)
        for key in REQUIRED_KEYS
    )
    return F.struct(missing_key.alias("absent"), *fields)


def _parse_coin(texts: Column, index: Column) -> Column:
    def build_error(reason: str, field: Column) -> Column:
        return F.struct(
            F.lit(reason).alias("reason"), field.cast("string").alias("field")
        )

    error = F.when(texts.isNull(), build_error("not_object", F.lit(None)))
    error = error.when(
        texts["absent"].isNotNull(), build_error("missing_key", texts["absent"])
    )
    for key in NUMBER_KEYS:
        error = error.when(
            ~is_number(texts[key]), build_error("bad_number", F.lit(key))
        )
    return F.struct(
        (index + 1).alias("position"),
        error.alias("flaw"),
        *(texts[key].alias(column) for key, column in TEXT_KEYS.items()),
        *(to_number(texts[key]).alias(key) for key in NUMBER_KEYS),
    )


def _page_error() -> Column:
    def has_coin_error(*reasons: str) -> Column:
        return F.exists("coins", lambda coin: coin["flaw"]["reason"].isin(*reasons))

    return (
        F.when(F.col("page_number").isNull(), "no_page")
        .when(F.col("batch_ts").isNull(), "bad_time")
        .when(F.col("coins").isNull(), "bad_json")
        .when(F.size("coins") == 0, "empty_page")
        .when(has_coin_error("not_object", "missing_key"), "missing_key")
        .when(has_coin_error("bad_number"), "bad_number")
    )


def bronze_file_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every raw file against the load rules."""
    return get_file_verdicts(parse_pages(read_envelopes(spark, data_dir))).drop(
        "extract_id"
    )
