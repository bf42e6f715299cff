"""Heuristic quality rules, with per-document metrics and failure bitmasks persisted in a ledger table.

Scanning the text is the only expensive step, and it happens once. Policies and ablations are then evaluated from
a single integer bitmask per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bit_and,
    bit_count,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    flatten,
    get,
    getbit,
    inline,
    length,
    lit,
    ltrim,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from gridcrest.llm.corpus import deduplicate_documents, exclude_documents
from gridcrest.llm.execution import ScratchSpace
from gridcrest.llm.words import bind

PHRASE_WORDS = 3
POSITION_BITS = 32


@dataclass(frozen=True)
class QualityRule:
    """A rule that a document fails when `fails_if`, a SQL predicate on its metrics, is true."""

    bit: int
    name: str
    fails_if: str


# Persisted ledgers depend on these bit positions: assign a new bit when adding or changing a rule.
RULES = (
    QualityRule(0, "too_short", "n_words < 50"),
    QualityRule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    QualityRule(2, "symbols", "100 * n_symbols > 10 * n_words"),
    QualityRule(3, "shouting", "100 * n_capitals > 40 * word_chars"),
    QualityRule(4, "few_letters", "100 * n_non_letters > 50 * word_chars"),
    QualityRule(
        5, "odd_word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"
    ),
    QualityRule(
        6,
        "repeated_lines",
        "100 * n_dup_lines > 30 * n_lines AND 100 * dup_line_chars > 30 * line_chars",
    ),
    QualityRule(
        7, "bullet_list", "n_lines > 1 AND 100 * n_bullet_lines > 90 * n_lines"
    ),
    QualityRule(8, "teasers", "n_lines > 1 AND 100 * n_ellipsis_lines > 30 * n_lines"),
    QualityRule(9, "too_long", "n_words > 100000"),
)


def rule_mask(names: Iterable[str]) -> int:
    """Return the bitmask for the named rules."""
    bit_by_name = {rule.name: rule.bit for rule in RULES}
    return sum(1 << bit_by_name[name] for name in set(names))


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects a document that fails a `fatal` rule, or more than `max_warnings` of the `warnings` rules."""

    version: int
    fatal: tuple[str, ...]
    warnings: tuple[str, ...] = ()
    max_warnings: int = 0

    def keeps(self, failures: Column) -> Column:
        n_warnings = bit_count(failures.bitwiseAND(rule_mask(self.warnings)))
        return (failures.bitwiseAND(rule_mask(self.fatal)) == 0) & (
            n_warnings <= self.max_warnings
        )


BASE_POLICY = QualityPolicy(version=1, fatal=("too_short", "repeated_phrases"))
STANDARD_POLICY = QualityPolicy(
    version=2,
    fatal=(*BASE_POLICY.fatal, "symbols", "shouting", "few_letters", "odd_word_length"),
    warnings=("repeated_lines", "bullet_list", "teasers", "too_long"),
    max_warnings=1,
)


class QualityLedger:
    """A Parquet table of `doc_id`, text metrics and `failures`, a bitmask of the failed rules."""

    def __init__(self, spark: SparkSession, path: str):
        self.rows = spark.read.parquet(path)

    @classmethod
    def record(cls, docs: DataFrame, path: str) -> QualityLedger:
        """Evaluate all rules on each document's full text and write the results to the new directory `path`.

        Each input row produces one ledger row, even if its id is null or duplicated; empty input gives an empty ledger.
        Null text is treated as empty: all its metrics are 0 and it fails `too_short`. Other columns are ignored.
        """
        metrics = docs.select(
            "doc_id", inline(array(compute_text_metrics(col("text"))))
        )
        flags = [
            shiftleft(expr(rule.fails_if).cast("long"), rule.bit) for rule in RULES
        ]
        metrics.withColumn(
            "failures", reduce(lambda left, right: left.bitwiseOR(right), flags)
        ).write.parquet(path)
        return cls(docs.sparkSession, path)

    def apply(self, policy: QualityPolicy = STANDARD_POLICY) -> DataFrame:
        """Apply `policy` to the ledger, adding the `kept` flag, `policy_version` and the names of `failed_rules`."""
        failed_names = [
            when(getbit("failures", lit(rule.bit)) == 1, rule.name) for rule in RULES
        ]
        return self.rows.withColumns(
            {
                "kept": policy.keeps(col("failures")),
                "policy_version": lit(policy.version),
                "failed_rules": array_compact(array(*failed_names)),
            }
        )

    def ablate(self, policy: QualityPolicy = STANDARD_POLICY) -> DataFrame:
        """Run a leave-one-out ablation of `policy`, returning one row per rule that at least one document fails.

        `n_failed` counts the documents that fail the rule. `n_regained` and `words_regained` count the additional
        documents and words kept without it. `implied` is the bitmask of rules failed by all of its failing documents.
        """
        rules = [
            struct(lit(rule.name).alias("rule"), lit(1 << rule.bit).alias("flag"))
            for rule in RULES
        ]
        failures = col("failures")
        is_regained = ~policy.keeps(failures) & policy.keeps(
            failures.bitwiseXOR(col("flag"))
        )
        return (
            self._patterns()
            .select("*", inline(array(*rules)))
            .filter(failures.bitwiseAND(col("flag")) != 0)
            .groupBy("rule")
            .agg(
                F.sum("n_documents").alias("n_failed"),
                F.sum(when(is_regained, col("n_documents")).otherwise(0)).alias(
                    "n_regained"
                ),
                F.sum(when(is_regained, col("n_words")).otherwise(0)).alias(
                    "words_regained"
                ),
                bit_and(failures).alias("implied"),
            )
        )

    def compare(
        self, old_policy: QualityPolicy, new_policy: QualityPolicy
    ) -> DataFrame:
        """Count documents and words, grouped by whether each of the two policies keeps them."""
        failures = col("failures")
        return (
            self._patterns()
            .groupBy(
                old_policy.keeps(failures).alias("kept_before"),
                new_policy.keeps(failures).alias("kept_after"),
            )
            .agg(
                F.sum("n_documents").alias("n_documents"),
                F.sum("n_words").alias("n_words"),
            )
        )

    def _patterns(self) -> DataFrame:
        return self.rows.groupBy("failures").agg(
            count("*").alias("n_documents"), F.sum("n_words").alias("n_words")
        )


def filter_by_quality(
    docs: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the documents that pass `policy`, preserving all columns.

    See `deduplicate_documents` for how null and duplicate ids are handled.
    """
    docs = deduplicate_documents(docs)
    with ScratchSpace(docs.sparkSession, "quality-ledger") as scratch:
        verdicts = QualityLedger.record(docs, scratch.new_path()).apply(policy)
        return exclude_documents(docs, verdicts.filter(~col("kept")))


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of the text metrics used by the rules. Words are delimited by ASCII whitespace."""
    text = coalesce(text, lit(""))
    words_and_lines = struct(
        regexp_extract_all(text, lit(r"\S+"), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
    )

    def compute_metrics(parsed: Column) -> Column:
        words, lines = parsed["words"], parsed["lines"]
        metrics = {
            "n_words": size(words),
            "word_chars": _count_characters(words),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_non_letters": regexp_count(text, lit(r"[^\p{L}\s\p{M}]")),
            "n_lines": size(lines),
            "line_chars": _count_characters(lines),
            "dup_line_chars": _count_characters(lines)
            - _count_characters(array_distinct(lines)),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: F.left(ltrim(line), lit(1)).isin(*"-*•‣◦"))
            ),
            "n_ellipsis_lines": size(
                F.filter(lines, lambda line: line.substr(-8, 8).rlike(r"(\.{3}|…)\s*$"))
            ),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    return bind(words_and_lines, compute_metrics)


def _count_characters(strings: Column) -> Column:
    return length(concat_ws("", strings))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams of length `PHRASE_WORDS` that occur more than once in the text.

    Sorting packed integers (n-gram hash in the high bits, position in the low bits) finds a small set of candidates.
    Comparing their strings then rules out hash collisions.
    """

    def get_ngram(start: Column) -> Column:
        return concat_ws(
            " ", *(get(words, start + offset) for offset in range(PHRASE_WORDS))
        )

    def encode_ngram(_: Column, start: Column) -> Column:
        return shiftleft(xxhash64(get_ngram(start)), POSITION_BITS) + start

    def decode_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND((1 << POSITION_BITS) - 1).cast("int")
        return struct(get_ngram(start).alias("phrase"), start.alias("start"))

    # The last two n-grams are truncated, so they cannot match any other.
    candidates = _find_duplicates_by_key(
        transform(words, encode_ngram), lambda packed: shiftright(packed, POSITION_BITS)
    )
    duplicates = _find_duplicates_by_key(
        transform(candidates, decode_ngram), lambda ngram: ngram["phrase"]
    )
    positions = transform(
        duplicates,
        lambda ngram: sequence(ngram["start"], ngram["start"] + PHRASE_WORDS - 1),
    )
    return size(array_distinct(flatten(positions)))


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items whose `key` is duplicated. The key must be a prefix of the items' sort order."""

    def find_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(get(sorted_items, i - 1)))
            | (key(item) == key(get(sorted_items, i + 1))),
        )

    return bind(sort_array(items), find_adjacent_duplicates)
