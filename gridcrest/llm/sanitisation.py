"""Redact protected entities and the terms that disclose them, following Sanchez and Batet, "C-sanitized" (2016).

An entity c has information content IC(c) = -log p(c), and its pointwise mutual information with a term t is
PMI(c; t) = log p(c | t) - log p(c). The term's *disclosure* is PMI / IC: 0 if the two are independent, and 1 if the
term fully identifies the entity. All probabilities are estimated from document frequencies in the corpus itself.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_position,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    desc,
    element_at,
    explode,
    flatten,
    format_string,
    isnull,
    left,
    length,
    lit,
    log,
    make_valid_utf8,
    map_from_arrays,
    min_by,
    posexplode,
    regexp_extract_all,
    repeat,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from gridcrest.llm.corpus import (
    deduplicate_documents,
    deduplicate_texts,
    valid_utf8_text,
)
from gridcrest.llm.execution import ScratchSpace, prefilter_by_bitmap
from gridcrest.llm.personal_data import (
    STANDARD_KINDS,
    EntityKind,
    find_mentions,
    locate_matches,
)
from gridcrest.llm.words import WORD_PATTERN, bind, lower_ascii, words
from gridcrest.session import checkpoint

TERM_KIND = "term"
REDACTION_MARKER = "[removed]"

_ENTITY_KEYS = ["kind", "entity"]


def mask_digits(term: Column) -> Column:
    """Progressively mask a number of 3 to 20 digits, such as a postcode: 90210 gives 9021*, 902** and 90***."""

    def mask_suffix(n_masked: Column) -> Column:
        return concat(left(term, length(term) - n_masked), repeat(lit("*"), n_masked))

    # The string comparison rejects nearly all words and is much cheaper than the regex.
    is_number = (term < ":") & term.rlike(r"\A[0-9]{3,20}\z")
    return when(
        is_number,
        transform(sequence(lit(1), length(term) - 2), lambda n: mask_suffix(n)),
    )


def make_generaliser(
    hierarchy: Mapping[str, Sequence[str]],
) -> Callable[[Column], Column]:
    """Build a generaliser that looks terms up in `hierarchy` and falls back to `mask_digits`.

    `hierarchy` maps lower-case terms to their generalisations, most specific first.
    """
    lookup = map_from_arrays(
        lit(list(hierarchy)), array(*(lit(list(forms)) for forms in hierarchy.values()))
    )
    return lambda term: coalesce(try_element_at(lookup, term), mask_digits(term))


@dataclass(frozen=True)
class Sanitiser:
    """Replaces every mention of one of `kinds` with the name of its kind, and generalises or redacts risky terms.

    A term co-occurs with an entity when it appears within `reach` words of a mention. It is risky if they co-occur in
    at least `min_support` distinct texts and its disclosure is at least `threshold`; exact duplicates count once
    towards support. A risky term is replaced in all documents, including those that don't mention the entity. The
    replacement is the first of its `broader` forms that isn't itself risky, counting all the terms that generalise
    to that form. If there is none, the term is redacted.

    Null or empty texts have no spans and are left unchanged. Texts are never truncated. For null and duplicate ids
    see `deduplicate_documents`. Other columns are ignored, and empty input produces no rows.
    """

    kinds: Sequence[EntityKind] = STANDARD_KINDS
    threshold: float = 0.95
    reach: int = 8
    min_support: int = 3
    broader: Callable[[Column], Column] = mask_digits

    def report(self, docs: DataFrame) -> DataFrame:
        """Return each document's `spans`: `kind`, `start` and exclusive `end` in code points, and `replacement`.

        Spans follow the order of `kinds`, with terms last, and are sorted by start within a kind. Mentions of
        different kinds may overlap, but terms that overlap a mention are omitted.
        """
        texts = deduplicate_texts(docs)
        kind_names = lit([*(kind.name for kind in self.kinds), TERM_KIND])
        span = struct(
            array_position(kind_names, col("kind")).alias("no"),
            "start",
            "end",
            "kind",
            "replacement",
        )
        sorted_spans = transform(
            sort_array(collect_list(span)), lambda s: s.dropFields("no")
        )
        doc_spans = (
            self._spans(texts).groupBy("doc_id").agg(sorted_spans.alias("spans"))
        )
        return (
            texts.select("doc_id")
            .join(doc_spans, "doc_id", "left")
            .withColumn("spans", coalesce("spans", array()))
        )

    def clean(self, docs: DataFrame) -> DataFrame:
        """Return the documents with `text` sanitised and all other columns preserved.

        Overlapping spans are merged and use the replacement of the earliest span, with ties going to the longest.
        """
        docs = deduplicate_documents(docs)
        edits = _collect_edits(
            self._spans(docs.select(col("doc_id").cast("long"), valid_utf8_text()))
        )
        rows = docs.select("doc_id", struct("*").alias("row")).join(
            edits, "doc_id", "left"
        )
        edited = _apply_edits(make_valid_utf8("row.text"), col("edits"))
        text = when(isnull("edits"), col("row.text")).otherwise(edited)
        return rows.select(col("row").withField("text", text).alias("row")).select(
            "row.*"
        )

    def disclosures(self, docs: DataFrame) -> DataFrame:
        """Return the `disclosure` of each (`term`, `kind`, `entity`) with enough `support`, including broader forms."""
        texts = deduplicate_texts(docs)
        with ScratchSpace(docs.sparkSession, "disclosures") as scratch:
            return checkpoint(
                self._disclosures(texts, self._mentions(texts, scratch), scratch)
            )

    def _mentions(self, texts: DataFrame, scratch: ScratchSpace) -> DataFrame:
        def extract_context(before: Column, after: Column) -> Column:
            sides = reverse(words(before)), words(after)
            return self._with_broader_forms(
                concat(*(F.slice(side, 1, self.reach) for side in sides))
            )

        return scratch.store(find_mentions(texts, self.kinds, extract_context))

    def _with_broader_forms(self, terms: Column) -> Column:
        def add_forms(bound: Column) -> Column:
            return array_union(
                bound,
                flatten(array_compact(transform(bound, lambda t: self.broader(t)))),
            )

        return bind(terms, add_forms)

    def _disclosures(
        self, texts: DataFrame, mentions: DataFrame, scratch: ScratchSpace
    ) -> DataFrame:
        n_texts = count_distinct("text_hash")
        cooccurrences = mentions.select(
            *_ENTITY_KEYS, "doc_id", "text_hash", explode("context").alias("term")
        ).distinct()
        pairs = cooccurrences.groupBy(*_ENTITY_KEYS, "term").agg(
            n_texts.alias("support"), count("*").alias("together")
        )
        pairs = scratch.store(pairs.filter(col("support") >= self.min_support))
        entity_counts = scratch.store(
            mentions.groupBy(_ENTITY_KEYS).agg(n_texts.alias("with_entity"))
        )
        doc_terms = texts.select(
            explode(self._with_broader_forms(words("text"))).alias("term")
        )
        doc_terms = doc_terms.join(
            scratch.lookup(pairs.select("term").distinct()), "term", "left_semi"
        )
        term_counts = scratch.store(
            doc_terms.groupBy("term").agg(count("*").alias("with_term"))
        )

        information = -log(col("with_entity") / max(texts.count(), 1))
        p_entity_given_term = col("support") / (
            col("support") + col("with_term") - col("together")
        )
        # An entity that appears in every document has zero information content, so there is nothing to disclose.
        disclosure = zeroifnull(
            try_divide(information + log(p_entity_given_term), information)
        )
        pair_stats = pairs.join(entity_counts, _ENTITY_KEYS).join(term_counts, "term")
        return pair_stats.select(
            "term", *_ENTITY_KEYS, "support", disclosure.alias("disclosure")
        )

    def _replacements(self, disclosures: DataFrame, scratch: ScratchSpace) -> DataFrame:
        risky_terms = scratch.store(
            disclosures.filter(col("disclosure") >= self.threshold)
            .select("term")
            .distinct()
        )
        forms = array_append(
            coalesce(self.broader(col("term")), array()), REDACTION_MARKER
        )
        return (
            risky_terms.select("term", posexplode(forms).alias("level", "form"))
            .join(risky_terms.toDF("form"), "form", "left_anti")
            .groupBy("term")
            .agg(min_by("form", "level").alias("replacement"))
        )

    def _spans(self, texts: DataFrame) -> DataFrame:
        """Return one row per mention and per occurrence of a risky term that doesn't overlap a mention."""
        with ScratchSpace(texts.sparkSession, "sanitisation") as scratch:
            mentions = self._mentions(texts, scratch)
            risky_terms = scratch.lookup(
                self._replacements(self._disclosures(texts, mentions, scratch), scratch)
            )
            mention_spans = mentions.select(
                "doc_id", "start", "end", "kind", format_string("[%s]", "kind")
            )
            spans = _find_term_spans(texts, risky_terms, scratch).union(mention_spans)

            is_mention = col("kind") != TERM_KIND
            doc_window = Window.partitionBy("doc_id")
            # A mention overlaps a term if it starts before the term's end and ends after the term's start.
            sweep_window = doc_window.orderBy(
                when(is_mention, col("start")).otherwise(col("end") - 1)
            )
            max_mention_end = zeroifnull(
                F.max(when(is_mention, col("end"))).over(sweep_window)
            )
            filtered = spans.withColumn("reached", max_mention_end).filter(
                is_mention | (col("reached") <= col("start"))
            )
            return checkpoint(filtered.drop("reached"))


def _find_term_spans(
    texts: DataFrame, risky_terms: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Find the spans of `risky_terms`. Only texts that contain one are shuffled to compute word offsets."""
    matches = texts.select("doc_id", explode(words("text")).alias("term")).join(
        risky_terms, "term"
    )
    matched_ids = scratch.lookup(matches.select("doc_id").distinct())
    matched_texts = (
        prefilter_by_bitmap(texts, matched_ids, "doc_id")
        .join(matched_ids, "doc_id", "left_semi")
        .repartition("doc_id")
    )
    tokenized = matched_texts.withColumn("text", lower_ascii(col("text"))).select(
        "doc_id",
        regexp_extract_all("text", lit(WORD_PATTERN), 0).alias("values"),
        split("text", WORD_PATTERN).alias("gaps"),
    )
    spans = prefilter_by_bitmap(
        locate_matches(tokenized, term=col("value")), risky_terms, "term"
    ).join(risky_terms, "term")
    return spans.select(
        "doc_id", "start", "end", lit(TERM_KIND).alias("kind"), "replacement"
    )


def _collect_edits(spans: DataFrame) -> DataFrame:
    """Collect each document's spans that end after all preceding spans. `resumes` is the largest preceding end."""
    span_window = Window.partitionBy("doc_id").orderBy("start", desc("end"), "kind")
    prev_end = zeroifnull(
        F.max("end").over(span_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    edits = sort_array(collect_list(struct("end", "resumes", "start", "replacement")))
    return (
        spans.withColumn("resumes", prev_end)
        .filter("end > resumes")
        .groupBy("doc_id")
        .agg(edits.alias("edits"))
    )


def _apply_edits(text: Column, edits: Column) -> Column:
    """Apply `edits` in linear time by slicing a character array; each substring call would rescan from the start."""

    def rewrite(characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(
                F.slice(characters, (start + 1).cast("int"), (end - start).cast("int")),
                "",
            )

        def render_edit(edit: Column) -> Column:
            is_disjoint = edit["start"] >= edit["resumes"]
            return when(
                is_disjoint,
                concat(slice_text(edit["resumes"], edit["start"]), edit["replacement"]),
            )

        suffix = slice_text(element_at(edits, -1)["end"], size(characters))
        return concat(
            array_join(transform(edits, lambda edit: render_edit(edit)), ""), suffix
        )

    return bind(split(text, ""), rewrite)
