"""Parse monthly station CSV files: a variable-length preamble, a header, then fully quoted data lines.

Spark's CSV parser accepts a field with no closing quote, so a download truncated inside `"21.4"`
could be read as 2 degrees. Fields are therefore extracted with a regular expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    isnull,
    lit,
    nullif,
    nullifzero,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    transform,
    trim,
    when,
)

from gridcrest.functions.parsing import (
    evaluate_once,
    parse_iso_minute,
    plain_decimal,
    split_lines,
)
from gridcrest.sources.schemas import STATION_COLUMNS, STATION_FIELDS, STATION_MEASURES

HEADER_START = '"Date/Time"'
# Fields of a data line, in order. The four after `ts` are redundant components of that timestamp.
LINE_LAYOUT = ("ts", "year", "month", "day", "time", *STATION_COLUMNS)
MISSING_VALUES = ("", "NA")
# Map preamble labels to output column names.
TEXT_LABELS = {"Station Name": "station_name", "Current Station Operator": "operator"}
NUMBER_LABELS = {
    "Latitude": "latitude",
    "Longitude": "longitude",
    "Elevation": "elevation",
}

WEATHER_LINES_SCHEMA = (
    f"file_id bigint, line_no int, station_id bigint, ts timestamp_ntz, {STATION_FIELDS}, "
    "reason string, raw_text string"
)

_QUOTED_PATTERN = r'"([^"]*+(?:""[^"]*+)*+)"'
# Matches one field and its delimiter. An improperly quoted field keeps its position but captures nothing.
_FIELD_PATTERN = rf"\G(?:{_QUOTED_PATTERN}|[^,]*+)(?:,|\z)"


def parse_weather_files(files: DataFrame) -> DataFrame:
    """Return one typed row per non-blank line after the header, including the file's metadata columns.

    A line with an invalid timestamp gets a `reason` and keeps its `raw_text`. A file with no header produces no rows.
    No shuffle is required, so `files` may be a streaming DataFrame.
    """
    metadata_cols = [name for name in files.columns if name != "body"]
    lines = (
        _with_header_line(files)
        .select(
            *metadata_cols, "header_line", posexplode("lines").alias("position", "line")
        )
        .filter((col("position") >= col("header_line")) & (trim("line") != ""))
        .withColumn("fields", evaluate_once(extract_quoted_fields(col("line"))))
        .withColumn("ts", parse_iso_minute(_get_field("ts")))
    )
    return lines.select(
        *metadata_cols,
        (col("position") + 1).alias("line_no"),
        "ts",
        *(_parse_field(name).alias(name) for name in STATION_COLUMNS),
        when(isnull("ts"), "bad_time").alias("reason"),
        when(isnull("ts"), col("line")).alias("raw_text"),
    )


def parse_weather_preambles(files: DataFrame) -> DataFrame:
    """Return one row per file with its `header_line` and station metadata, which are null if there is no header."""
    preamble = F.slice("lines", 1, col("header_line") - 1)
    return (
        _with_header_line(files)
        .withColumn("preamble", preamble)
        .withColumns(
            {
                name: _extract_preamble_value(label)
                for label, name in TEXT_LABELS.items()
            }
        )
        .withColumns(
            {
                name: plain_decimal(_extract_preamble_value(label))
                for label, name in NUMBER_LABELS.items()
            }
        )
        .drop("lines", "preamble")
    )


def extract_quoted_fields(line: Column) -> Column:
    """Extract the contents of each quoted field, returning an empty string for improperly quoted fields."""
    return regexp_extract_all(line, lit(_FIELD_PATTERN), 1)


def unescape(text: Column) -> Column:
    return replace(text, lit('""'), lit('"'))


def _with_header_line(files: DataFrame) -> DataFrame:
    position = array_position(
        transform("lines", lambda line: line.startswith(HEADER_START)), True
    )
    return (
        files.withColumn("lines", evaluate_once(split_lines(col("body"))))
        .withColumn("header_line", nullifzero(position).cast("int"))
        .drop("body")
    )


def _get_field(name: str) -> Column:
    return get("fields", LINE_LAYOUT.index(name))


def _parse_field(name: str) -> Column:
    text = _get_field(name)
    if name in STATION_MEASURES:
        return plain_decimal(text)
    return when(~text.isin(*MISSING_VALUES), unescape(text))


def _extract_preamble_value(label: str) -> Column:
    pattern = rf'\A"{label}",{_QUOTED_PATTERN}\z'
    line = get(F.filter("preamble", lambda candidate: candidate.rlike(pattern)), 0)
    return nullif(unescape(regexp_extract(line, pattern, 1)), lit(""))
