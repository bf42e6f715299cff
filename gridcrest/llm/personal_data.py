"""Regex-based detection of personal data (PII) and its character offsets in text.

Each pattern matches only at the start of a character run and uses possessive quantifiers to avoid backtracking. This
finds the same matches as the naive pattern, but in linear time and without recursion, even on long runs of digits or
letters.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    forall,
    get,
    inline,
    isnotnull,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from gridcrest.llm.words import lower_ascii, total

# Each digit's contribution to the Luhn checksum at a doubled position.
LUHN_DOUBLED = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]

_LOCAL_PART_CHAR = "[A-Za-z0-9._%+-]"
_DOMAIN_LABEL = "[A-Za-z0-9-]++"


@dataclass(frozen=True)
class EntityKind:
    """A PII entity type. Its mentions are the matches of `pattern` that pass `is_valid`.

    `identity` normalizes a mention; mentions with the same normalized value refer to the same entity.
    """

    name: str
    pattern: str
    is_valid: Callable[[Column], Column] = isnotnull
    identity: Callable[[Column], Column] = lower_ascii

    @classmethod
    def listed(cls, name: str, entities: Sequence[str]) -> EntityKind:
        """Create a kind that matches `entities`, such as people or diagnoses, as whole words, ignoring ASCII case."""
        alternatives = (
            "|".join(map(re.escape, sorted(entities, key=len, reverse=True))) or "(?!)"
        )
        return cls(
            name, rf"(?i)(?<![\p{{L}}\p{{N}}])(?:{alternatives})(?![\p{{L}}\p{{N}}])"
        )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: octet.rlike(r"\A0*+(1?[0-9]?[0-9]?|2[0-4][0-9]|25[0-5])\z"),
    )


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return when(index % 2 == 0, digit).otherwise(get(lit(LUHN_DOUBLED), digit))

    return (
        total(
            transform(
                split(reverse(_extract_digits(value)), "").cast("array<int>"),
                weight_digit,
            )
        )
        % 10
        == 0
    )


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


STANDARD_KINDS = (
    EntityKind(
        "email",
        rf"(?:\G|(?<!{_LOCAL_PART_CHAR})){_LOCAL_PART_CHAR}++@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++",
    ),
    EntityKind("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4_address),
    EntityKind(
        "card",
        r"[0-9](?<![0-9][ -]?[0-9])(?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
        _passes_luhn,
        _extract_digits,
    ),
    EntityKind(
        "phone", r"\+[0-9](?:[ ().-]*+[0-9])++", _is_phone_number, _extract_digits
    ),
)


def find_mentions(
    texts: DataFrame,
    kinds: Sequence[EntityKind],
    context_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Return one row per mention: `doc_id`, `text_hash`, `kind`, `entity`, `start`, `end` and `context`.

    Each kind is searched independently for leftmost, non-overlapping matches; invalid matches are dropped without
    rescanning. `context_fn` receives the text before and after a match, up to the adjacent matches of the same kind.
    """
    match_structs = [
        struct(
            lit(kind.name).alias("kind"),
            lit(kind.pattern).alias("pattern"),
            regexp_extract_all("text", lit(kind.pattern), 0).alias("values"),
        )
        for kind in kinds
    ]
    matches = texts.select("doc_id", "text", inline(array(*match_structs))).filter(
        size("values") > 0
    )
    gaps = split("text", col("pattern")).alias("gaps")
    value = col("value")
    entity = coalesce(
        *(
            when(
                col("kind") == kind.name,
                when(kind.is_valid(value), kind.identity(value)),
            )
            for kind in kinds
        )
    )
    spans = locate_matches(
        matches.select(
            "doc_id", xxhash64("text").alias("text_hash"), "kind", "values", gaps
        ),
        entity=entity,
        context=context_fn(col("before"), col("after")),
    )
    return spans.filter(isnotnull("entity"))


def locate_matches(matches: DataFrame, **extra_columns: Column) -> DataFrame:
    """Explode `values` into one row per match, with `start` and `end` offsets in code points.

    `gaps` holds the text segments around the matches. The remaining input columns, including `doc_id`, must uniquely
    identify a row. `extra_columns` may reference a match's `value` and the gaps `before` and `after` it.
    """
    key_columns = [name for name in matches.columns if name not in ("values", "gaps")]
    parts = arrays_zip(
        "values", "gaps", F.slice("gaps", 2, size("values")).alias("after")
    )
    exploded = (
        matches.select(*key_columns, posexplode(parts).alias("place", "part"))
        .select(*key_columns, "place", "part.*")
        .withColumnsRenamed({"values": "value", "gaps": "before"})
        .filter(isnotnull("value"))
        .withColumns(
            {"length": length("value"), "gap": length("before"), **extra_columns}
        )
    )
    cumulative_window = (
        Window.partitionBy(*key_columns)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    spans = exploded.withColumn(
        "end", F.sum(col("gap") + col("length")).over(cumulative_window)
    )
    return spans.select(
        *key_columns, (col("end") - col("length")).alias("start"), "end", *extra_columns
    )
