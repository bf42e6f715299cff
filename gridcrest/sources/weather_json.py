"""Parse weather API responses: JSON with a `list` of samples in Unix seconds, degrees Celsius, percent and hPa."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    from_json,
    get,
    inline_outer,
    isnull,
    lit,
    md5,
    regexp_replace,
    schema_of_variant,
    struct,
    to_json,
    transform,
    when,
)

from gridcrest.functions.clock import from_unix_seconds
from gridcrest.functions.parsing import evaluate_once

MAX_UNIX_SECONDS = 9_999_999_999

WEATHER_SAMPLES_SCHEMA = (
    "response_id bigint, sample_no int, station_id bigint, ts_utc timestamp_ntz, "
    "temperature double, humidity double, pressure_hpa double, reason string"
)

# Only these fields are read. They are parsed as variants so that a type mismatch in one doesn't affect the others.
_SAMPLE_SCHEMA = (
    "dt variant, main struct<temp: variant, humidity: variant, pressure: variant>"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_weather_responses(responses: DataFrame, kind: str) -> DataFrame:
    """Parse responses of the given `kind`, replacing `body` with an array of `samples` that have valid timestamps.

    A response with no valid samples gets a `reason`. No shuffle is required, so `responses` may be a streaming DataFrame.
    """
    # `from_json` ignores content after the first value, so parse the body as the first of exactly two array elements.
    # The second is a sentinel: the body's own hash, which the body cannot forge.
    sentinel = md5("body")
    # Replace escaped quotes so that strings containing JSON can't be mistaken for objects.
    sanitized_body = regexp_replace("body", r'\\(?:["\\]|u0022)', r"\\/")
    envelope = from_json(
        concat(lit("["), sanitized_body, lit(',"'), sentinel, lit('"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    is_valid = F.slice("json", 2, 2).eqNullSafe(array(sentinel))
    raw_samples = from_json(when(is_valid, get("json", 0)), "list array<string>")[
        "list"
    ]
    samples = transform(
        transform(raw_samples, lambda sample: from_json(sample, _SAMPLE_SCHEMA)),
        _cast_sample,
    )
    valid_samples = F.filter(
        samples, lambda sample: sample["dt"].between(0, MAX_UNIX_SECONDS)
    )
    reason = (
        when(~is_valid, "invalid_json")
        .when(isnull("samples"), "no_list")
        .when(array_size("samples") == 0, "no_samples")
    )
    return (
        responses.filter(col("kind") == kind)
        .withColumn("json", evaluate_once(envelope))
        .withColumn("samples", evaluate_once(valid_samples))
        .withColumn("reason", reason)
        .drop("kind", "body", "json")
    )


def explode_weather_samples(parsed_df: DataFrame) -> DataFrame:
    """Return one row per sample, with `ts_utc`. A response with a rejection `reason` produces one row of null samples."""
    return (
        parsed_df.select("*", inline_outer("samples"))
        .withColumn("ts_utc", from_unix_seconds("dt"))
        .drop("samples")
    )


def _cast_sample(sample: Column, position: Column) -> Column:
    is_integer = schema_of_variant(sample["dt"]) == "BIGINT"
    return struct(
        (position + 1).alias("sample_no"),
        when(is_integer, sample["dt"].try_cast("bigint")).alias("dt"),
        _parse_json_number(sample["main"]["temp"]).alias("temperature"),
        _parse_json_number(sample["main"]["humidity"]).alias("humidity"),
        _parse_json_number(sample["main"]["pressure"]).alias("pressure_hpa"),
    )


def _parse_json_number(value: Column) -> Column:
    """Parse a JSON number as a double. Casting the JSON text rather than the variant rejects `"21.4"` and `true`."""
    return to_json(value).try_cast("double")
