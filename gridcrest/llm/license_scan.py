"""Detect license notices using a positional inverted index of their rarest words."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    element_at,
    exists,
    explode,
    flatten,
    forall,
    from_json,
    get,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from gridcrest.llm.license_notices import NOTICES, LicenseNotice
from gridcrest.llm.words import bind, literal_words, total, words

POSTINGS_TYPE = "map<string, array<struct<notice: int, offset: int>>>"
TEMPLATES_TYPE = """array<struct<
    label: string, words: array<string>, weights: array<double>, keys: array<struct<offset: int, words: array<string>>>
>>"""

MIN_VOTES = 2
SENTINEL_WORD = ""


@dataclass(frozen=True)
class LicenseScanner:
    """Matches texts against `notices`, a catalog small enough to embed in the query plan.

    The first pass computes the inverse document frequency (IDF) of each catalog word in the corpus. The index
    stores the top `rare_share` fraction of each notice's words by IDF, with their offsets. In the second pass, each
    indexed word in a text votes for its notice's start position. A position with two votes is a match if the notice's
    key phrases are present and words accounting for at least `min_score` of its total IDF occur within `drift`
    positions of their expected offsets. Neither pass shuffles any text.
    """

    notices: Sequence[LicenseNotice] = NOTICES
    rare_share: float = 0.3
    drift: int = 3
    min_score: float = 0.6

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `n_words`, `matches`, sorted distinct `labels` and best `score` (0 if no match).

        Each match has the notice's `start` word position, its index (`notice`), its `label` and its `score`. Texts are
        scanned in full, and every occurrence is listed. A null text has no words. Each input row produces one output
        row, even if its id is null or duplicated. Other columns are ignored, and an empty corpus returns no rows.
        """
        idf = self._inverse_frequencies(docs)
        templates = [_build_template(notice, idf) for notice in self.notices]
        index = self._index(templates)

        def scan_tokens(tokens: Column) -> Column:
            matches = self._verify(
                tokens,
                _candidates(tokens, index),
                _nested_literal(templates, TEMPLATES_TYPE),
            )
            return struct(
                size(tokens).cast("long").alias("n_words"), matches.alias("matches")
            )

        return docs.select(
            "doc_id", inline(array(bind(words("text"), scan_tokens)))
        ).withColumns(
            {
                "labels": sort_array(array_distinct("matches.label")),
                "score": zeroifnull(array_max("matches.score")),
            }
        )

    def _inverse_frequencies(self, docs: DataFrame) -> dict[str, float]:
        vocabulary = sorted(
            {word for notice in self.notices for word in literal_words(notice.text)}
        )
        matched_words = array_intersect(
            words("text"), _nested_literal(vocabulary, "array<string>")
        )
        # Append SENTINEL_WORD to every row so that its count gives the corpus size in the same pass.
        doc_words = docs.select(
            explode(array_append(matched_words, SENTINEL_WORD)).alias("word")
        )
        counts = defaultdict(int, doc_words.groupBy("word").count().collect())
        return {
            word: 1 + math.log((1 + counts[SENTINEL_WORD]) / (1 + counts[word]))
            for word in vocabulary
        }

    def _index(self, templates: Sequence[dict]) -> dict[str, list[dict]]:
        """Index each template's rarest words, including two from its first key phrase so that no match is missed."""
        index = defaultdict(list)
        for notice_id, template in enumerate(templates):
            weights, anchor = template["weights"], template["keys"][0]
            by_rarity = sorted(
                range(len(weights)), key=weights.__getitem__, reverse=True
            )
            anchor_offsets = [
                offset
                for offset in by_rarity
                if 0 <= offset - anchor["offset"] < len(anchor["words"])
            ]
            for offset in {
                *anchor_offsets[:MIN_VOTES],
                *by_rarity[: math.ceil(self.rare_share * len(weights))],
            }:
                index[template["words"][offset]].append(
                    {"notice": notice_id, "offset": offset}
                )
        return index

    def _verify(self, tokens: Column, candidates: Column, templates: Column) -> Column:
        shifts = sequence(lit(-self.drift), lit(self.drift))

        def matches_at(phrase: Column, pos: Column) -> Column:
            return when(
                pos >= 0, F.slice(tokens, pos + 1, size(phrase)) == phrase
            ).otherwise(False)

        def matches_near(phrase: Column, pos: Column) -> Column:
            return exists(shifts, lambda shift: matches_at(phrase, pos + shift))

        def score_candidate(candidate: Column) -> Column:
            start = candidate["start"]
            template = get(templates, candidate["notice"])
            # The first key phrase must match without drift so that each occurrence has a unique start position.
            anchor = template["keys"][0]
            has_key_phrases = matches_at(
                anchor["words"], start + anchor["offset"]
            ) & forall(
                template["keys"],
                lambda phrase: matches_near(phrase["words"], start + phrase["offset"]),
            )
            matched_weights = transform(
                template["words"],
                lambda word, i: when(
                    matches_near(array(word), start + i), get(template["weights"], i)
                ).otherwise(0.0),
            )
            score = when(
                has_key_phrases,
                total(matched_weights, "double") / total(template["weights"], "double"),
            )
            fields = {
                "start": start,
                "notice": candidate["notice"],
                "label": template["label"],
                "score": score,
            }
            return struct(*(value.alias(name) for name, value in fields.items()))

        return F.filter(
            transform(candidates, score_candidate),
            lambda match: match["score"] >= self.min_score,
        )


def _candidates(tokens: Column, index: Mapping[str, list[dict]]) -> Column:
    """Return the sorted (`start`, `notice`) pairs that get at least `MIN_VOTES` votes from the text's indexed words."""

    def get_votes(pos: Column) -> Column:
        return transform(
            element_at(_nested_literal(index, POSTINGS_TYPE), get(tokens, pos)),
            lambda posting: struct(
                (pos - posting["offset"]).alias("start"),
                posting["notice"].alias("notice"),
            ),
        )

    def filter_by_min_votes(sorted_votes: Column) -> Column:
        return F.filter(
            sorted_votes,
            lambda vote, i: (vote == get(sorted_votes, i + MIN_VOTES - 1))
            & ~vote.eqNullSafe(get(sorted_votes, i - 1)),
        )

    positions = array_compact(
        transform(tokens, lambda word, pos: when(word.isin(*index), pos))
    )
    return bind(
        sort_array(flatten(transform(positions, get_votes))), filter_by_min_votes
    )


def _build_template(notice: LicenseNotice, idf: Mapping[str, float]) -> dict:
    tokens = literal_words(notice.text)
    key_phrases = []
    for phrase in map(literal_words, notice.key_phrases or [notice.text]):
        offsets = [
            i for i in range(len(tokens)) if tokens[i : i + len(phrase)] == phrase
        ]
        if not offsets:
            raise ValueError(
                f"The notice for {notice.label} lacks its key phrase {phrase}."
            )
        key_phrases.append({"offset": offsets[0], "words": phrase})
    if len(key_phrases[0]["words"]) < MIN_VOTES:
        raise ValueError(
            f"The first key phrase for {notice.label} needs at least {MIN_VOTES} words."
        )
    return {
        "label": notice.label,
        "words": tokens,
        "weights": [idf[word] for word in tokens],
        "keys": key_phrases,
    }


def _nested_literal(value, schema: str) -> Column:
    """Build a nested literal column from JSON, which Catalyst parses once at planning time."""
    return from_json(lit(json.dumps(value)), schema)
