"""Column expressions for word-level text processing."""

from __future__ import annotations

import re
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    lit,
    regexp_extract_all,
    transform,
    translate,
)

# A word is a run of a-z, digits and non-ASCII characters, after lowercasing A-Z. Separators are listed individually
# so that Java's regex engine uses a lookup table, which is twice as fast as testing ranges.
SEPARATORS = [
    code
    for code in range(128)
    if chr(code) not in string.ascii_lowercase + string.digits
]
WORD_PATTERN = "[^" + "".join(rf"\x{code:02x}" for code in SEPARATORS) + "]+"


def lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z, so results are independent of the locale and Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column | str) -> Column:
    """Split text into words, lowercasing A-Z and dropping ASCII punctuation. Null produces an empty array."""
    return regexp_extract_all(
        lower_ascii(coalesce(text, lit(""))), lit(WORD_PATTERN), 0
    )


def literal_words(text: str) -> list[str]:
    """Split a Python string using the same rules as `words`."""
    return re.findall(
        WORD_PATTERN,
        text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)),
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Catalyst would otherwise recompute it per element in a lambda."""
    return transform(array(value), lambda bound_value: func(bound_value))[0]


def total(values: Column, data_type: str = "long") -> Column:
    """Sum the elements of an array column."""
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)
