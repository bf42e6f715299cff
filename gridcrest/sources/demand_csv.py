"""Parser for yearly demand CSV files: three preamble lines, a header, then rows like `2025-03-09,17,412,371`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    get,
    isnull,
    posexplode,
    split,
    struct,
    trim,
    when,
)

from gridcrest.functions.clock import hour_end
from gridcrest.functions.parsing import (
    evaluate_once,
    hour_of_day,
    iso_date,
    plain_decimal,
    split_lines,
)

HEADER_LINE_COUNT = 4
# Parser for each CSV field, in column order. Extra fields are ignored.
FIELD_PARSERS = {
    "delivery_date": iso_date,
    "hour_ending": hour_of_day,
    "market_demand": plain_decimal,
    "demand": plain_decimal,
}
DEMAND_LINES_SCHEMA = (
    "file_id bigint, line_no int, series_id bigint, delivery_date date, hour_ending int, "
    "ts timestamp_ntz, market_demand double, demand double, reason string, raw_text string"
)


def parse_demand_files(files: DataFrame) -> DataFrame:
    """Parse each data line into a typed row, preserving the file's metadata columns.

    Lines without a valid date or an hour from 1 to 24 get a rejection `reason` and retain their `raw_text`.
    Unparseable measures become null without rejecting the line. There is no shuffle, so `files` may be a stream.
    """
    metadata_cols = [name for name in files.columns if name != "body"]
    lines = (
        files.select(
            *metadata_cols,
            posexplode(split_lines(col("body"))).alias("position", "line"),
        )
        .filter((col("position") >= HEADER_LINE_COUNT) & (trim("line") != ""))
        .withColumn("fields", split("line", ","))
    )
    values = [
        parse(trim(get("fields", i))).alias(name)
        for i, (name, parse) in enumerate(FIELD_PARSERS.items())
    ]
    parsed = lines.withColumn("values", evaluate_once(struct(*values))).select(
        "*", "values.*"
    )
    reason = when(isnull("delivery_date"), "bad_date").when(
        isnull("hour_ending"), "bad_hour"
    )
    return parsed.select(
        *metadata_cols,
        (col("position") + 1).alias("line_no"),
        *FIELD_PARSERS,
        hour_end().alias("ts"),
        reason.alias("reason"),
        when(reason.isNotNull(), col("line")).alias("raw_text"),
    )
