"""Parse published demand forecasts: XML documents with one block of 24 hourly entries per forecast day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_repeat,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    contains,
    exists,
    explode_outer,
    expr,
    flatten,
    from_xml,
    get,
    isnotnull,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    to_date,
    to_json,
    transform,
    when,
)

from gridcrest.functions.clock import hour_end
from gridcrest.functions.parsing import (
    evaluate_once,
    hour_of_day,
    iso_date,
    parse_whole_number,
)

FORECAST_DAYS = 35
WHOLE_AREA = "Total"

FORECAST_ENTRIES_SCHEMA = (
    "document_id bigint, entry_no int, series_id bigint, issue_date date, delivery_date date, "
    "hour_ending int, ts timestamp_ntz, rolled_date date, demand double, reason string, raw_text string"
)

# `from_xml` does not validate the root element's name or read past its end. The body is wrapped in an envelope
# to detect an unexpected root (`xs_any`), text outside the root (`_VALUE`) or premature termination.
# Elements are declared as arrays where the first occurrence must be selected.
_ENVELOPE_SCHEMA = """
    Document array<struct<DocBody: array<struct<ZonalDemands: array<struct<
        DeliveryDate: array<string>,
        ZonalDemand: array<struct<`{area}`: array<struct<
            Demand: array<struct<DeliveryHour: string, EnergyMW: string>>
        >>>>
    >>>>>>,
    xs_any array<string>, _VALUE array<string>, EndOfBody string, _corrupt_record string
"""
_XML_OPTIONS = {
    "ignoreNamespace": "true",
    "excludeAttribute": "true",
    "mode": "PERMISSIVE",
}
# Constructs valid only at the start of a file: byte order mark, XML declaration, and a DOCTYPE after any comments.
_PROLOG = (
    r"(?s)\A\x{FEFF}?(?:<\?xml\s[^>]*\?>)?"
    r"(?:(?>\s+|<!--.*?-->|<\?(?!xml\s).*?\?>)*+<!DOCTYPE\s[^>\[]*(?:\[.*?\]\s*)?>)?"
)
_ENTITY_NAME = r"<!ENTITY\s+([\w.-]+)"
# Expand only short, plain-text entities to guard against entity expansion attacks (XML bombs).
_PLAIN_ENTITY = r"""<!ENTITY\s+([\w.-]+)\s+(["'])([^"'<&%]{0,200})\2\s*>"""

# A static schema can't declare arbitrary area names, so tags are rewritten to `<e name="...">`, seven levels deep.
_NAME = r"[\w.\-\x{80}-\x{10FFFF}]++"
_START_TAG = rf"""<(?:{_NAME}:)?({_NAME})(?:\s+[^\s=<>]+\s*=\s*(?:"[^"<]*"|'[^'<]*'))*+\s*(/?)(?<!--)>"""
_END_TAG = rf"</(?:{_NAME}:)?{_NAME}\s*(?<!--)>"
_ELEMENT_TREE_SCHEMA = (
    "struct<_name: string, _VALUE: string, e: array<" * 7 + "string" + ">>" * 7
)


def parse_forecast_documents(
    documents: DataFrame, area: str = WHOLE_AREA, days: int = FORECAST_DAYS
) -> DataFrame:
    """Replace each document's `body` with `readable`, `refused_entity`, `n_blocks` and an `entries` array.

    Entries come from the first `days` blocks, using the first `area` element of each block's first `ZonalDemand`.
    A document has no entries if it is malformed, has a root other than `Document`, or references a nested,
    external or oversized entity. `refused_entity` distinguishes the last case from a corrupt document.
    No shuffle is required, so `documents` may be a streaming DataFrame.
    """
    envelope = concat(
        lit("<Envelope>"),
        _preprocess_xml("body"),
        lit("<EndOfBody>yes</EndOfBody></Envelope>"),
    )
    xml = from_xml(envelope, _ENVELOPE_SCHEMA.format(area=area), _XML_OPTIONS)
    is_readable = expr(
        "array_size(xml.Document) <=> 1 AND xml.EndOfBody IS NOT NULL "
        "AND xml._corrupt_record IS NULL AND xml.xs_any IS NULL AND xml._VALUE IS NULL"
    )
    blocks = when(
        is_readable, _find_first(col("xml"), "Document", "DocBody")["ZonalDemands"]
    )
    entries = transform(
        F.slice("blocks", 1, days), lambda block: _extract_block_entries(block, area)
    )
    return (
        documents.withColumn("xml", evaluate_once(xml))
        .withColumns({"readable": is_readable, "blocks": coalesce(blocks, array())})
        .withColumn(
            "refused_entity", ~col("readable") & _uses_unsupported_entity("body")
        )
        .withColumn("n_blocks", array_size("blocks"))
        .withColumn("entries", evaluate_once(flatten(array_compact(entries))))
        .drop("body", "xml", "blocks")
    )


def parse_forecast_areas(documents: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """Parse like `parse_forecast_documents`, but return one row per block and `area`, indexed by `block_no`.

    Each child of a block's first `ZonalDemand` is an area. For duplicate names, the first occurrence is used.
    An unreadable document produces one row with a null area.
    """
    generic_xml = regexp_replace(
        regexp_replace(_preprocess_xml("text"), _END_TAG, "</e>"),
        _START_TAG,
        '<e name="$1"$2>',
    )
    element_tree = when(col("readable"), from_xml(generic_xml, _ELEMENT_TREE_SCHEMA))
    blocks = F.slice(
        _find_children(_child(col("outline"), "DocBody"), "ZonalDemands"), 1, days
    )
    zonal_demand = _child(col("block"), "ZonalDemand")

    def build_entry(demand: Column) -> Column:
        hour, value = (
            _child(demand, name)["_VALUE"] for name in ("DeliveryHour", "EnergyMW")
        )
        return struct(
            col("day").alias("delivery_date"), hour.alias("hour"), value.alias("value")
        )

    return (
        parse_forecast_documents(documents.withColumn("text", col("body")), days=0)
        .withColumn("outline", evaluate_once(element_tree))
        .select("*", posexplode_outer(blocks).alias("block_no", "block"))
        .withColumn("day", iso_date(_child(col("block"), "DeliveryDate")["_VALUE"]))
        .withColumn("area", explode_outer(array_distinct(zonal_demand["e"]["_name"])))
        .withColumn(
            "entries",
            transform(
                _find_children(_child(zonal_demand, col("area")), "Demand"), build_entry
            ),
        )
        .drop("text", "outline", "block", "day")
    )


def good_entries() -> Column:
    """Return the typed `entries` of a parsed document that have a valid date, hour and value."""
    return F.filter(
        transform("entries", _cast_entry),
        lambda entry: _rejection_reason(entry).isNull(),
    )


def has_valid_entries() -> Column:
    return exists(
        "entries", lambda entry: _rejection_reason(_cast_entry(entry)).isNull()
    )


def forecast_entries(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed documents into one typed row per entry, numbered by `entry_no` in document order.

    Invalid entries have a rejection `reason`, as does the single row emitted for an unreadable document.
    `rolled_date` is the date on which the hour ends, which is the next day for hour 24.
    """
    metadata_cols = [
        name
        for name in parsed_df.columns
        if name not in ("readable", "refused_entity", "n_blocks", "entries")
    ]
    parse_error = when(col("refused_entity"), "refused_entity").otherwise("unreadable")
    reason = when(col("readable"), _rejection_reason(col("typed"))).otherwise(
        parse_error
    )
    return (
        parsed_df.select(
            *metadata_cols,
            "readable",
            "refused_entity",
            posexplode_outer("entries").alias("position", "entry"),
        )
        .filter(isnotnull("position") | ~col("readable"))
        .withColumn("typed", evaluate_once(_cast_entry(col("entry"))))
        .select(
            *metadata_cols,
            (col("position") + 1).alias("entry_no"),
            "typed.*",
            reason.alias("reason"),
            when(reason.isNotNull(), to_json("entry")).alias("raw_text"),
        )
        .withColumns({"ts": hour_end(), "rolled_date": to_date(hour_end())})
    )


def _preprocess_xml(body_col: str) -> Column:
    """Strip the XML prolog and expand the plain-text entities it declares."""

    def expand_entity(text: Column, declaration: Column) -> Column:
        name, value = (
            regexp_extract(declaration, _PLAIN_ENTITY, group) for group in (1, 3)
        )
        return replace(text, concat(lit("&"), name, lit(";")), value)

    declarations = regexp_extract_all(
        regexp_extract(body_col, _PROLOG, 0), lit(_PLAIN_ENTITY), 0
    )
    return aggregate(declarations, regexp_replace(body_col, _PROLOG, ""), expand_entity)


def _uses_unsupported_entity(body_col: str) -> Column:
    """Check whether the body references a declared entity that `_preprocess_xml` does not expand."""
    remaining_prolog = regexp_replace(
        regexp_extract(body_col, _PROLOG, 0), _PLAIN_ENTITY, ""
    )
    entity_names = regexp_extract_all(remaining_prolog, lit(_ENTITY_NAME), 1)
    return exists(
        entity_names, lambda name: contains(body_col, concat(lit("&"), name, lit(";")))
    )


def _find_children(element: Column, name: Column | str) -> Column:
    return F.filter(element["e"], lambda child: child["_name"] == name)


def _child(element: Column, name: Column | str) -> Column:
    return get(_find_children(element, name), 0)


def _find_first(element: Column, *path: str) -> Column:
    for name in path:
        element = get(element[name], 0)
    return element


def _extract_block_entries(block: Column, area: str) -> Column:
    hourly_demand = _find_first(block, "ZonalDemand", area)["Demand"]
    delivery_dates = array_repeat(
        iso_date(_find_first(block, "DeliveryDate")), array_size(hourly_demand)
    )
    entries = arrays_zip(
        delivery_dates, hourly_demand["DeliveryHour"], hourly_demand["EnergyMW"]
    )
    return entries.cast(
        "array<struct<delivery_date: date, hour: string, value: string>>"
    )


def _cast_entry(entry: Column) -> Column:
    return struct(
        entry["delivery_date"].alias("delivery_date"),
        hour_of_day(entry["hour"]).alias("hour_ending"),
        parse_whole_number(entry["value"]).alias("demand"),
    )


def _rejection_reason(entry: Column) -> Column:
    return (
        when(entry["delivery_date"].isNull(), "bad_date")
        .when(entry["hour_ending"].isNull(), "bad_hour")
        .when(entry["demand"].isNull(), "bad_value")
    )
