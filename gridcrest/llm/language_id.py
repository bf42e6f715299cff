"""Language identification by rank-order profiles of character n-grams (Cavnar and Trenkle, 1994)."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, row_number, xxhash64

from gridcrest.llm.batches import expand_lengths, slice_text_batches
from gridcrest.llm.corpus import select_texts, valid_utf8_text
from gridcrest.session import checkpoint

UNDETERMINED = "und"

# Three 21-bit code points fit in one long, so n-grams of one to three characters need no hashing.
CODE_BITS = 21
PAD_CODE_POINT = ord(" ")

COUNTING_CHARS = 1 << 18
MAX_PROFILE_ROWS = 2_000_000
RANKING_SALTS = 256


@dataclass(frozen=True)
class LanguageProfiles:
    """The `size` most frequent n-grams per language. `table` has `lang`, `ngram` and `rank`, and can be persisted."""

    table: DataFrame
    size: int

    @classmethod
    def fit(cls, docs: DataFrame, size: int = 2000) -> LanguageProfiles:
        """Build a profile per `lang` from n-gram counts over the full texts. Ties are broken by n-gram.

        Rows with a null `lang` or no letters are ignored. Duplicate rows are counted each time they occur.
        """
        examples = docs.dropna(subset=["lang", "text"]).select(
            col("lang").cast("string"), valid_utf8_text()
        )
        counts = examples.mapInArrow(
            _count_by_language, "lang string, ngram long, n long"
        )
        totals = counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
        # Spark only applies rank limits up to 1000 before the shuffle. Salting bounds each language's rows per task.
        salted = totals.withColumn("salt", pmod(xxhash64("ngram"), lit(RANKING_SALTS)))
        top_ngrams = _top_by_frequency(
            _top_by_frequency(salted, size, "lang", "salt"), size, "lang"
        )
        return cls(checkpoint(top_ngrams.select("lang", "ngram", "rank")), size)

    def identify(self, docs: DataFrame, document_size: int = 300) -> DataFrame:
        """Return each row's `doc_id`, nearest language `lang_pred`, `distance` and confidence `score` (both 0 to 1).

        Each of the full text's `document_size` most frequent n-grams adds to the distance the difference between its
        document rank and its language rank, or the profile size if it is missing from the profile. The score is the
        relative margin `(second_nearest - nearest) / second_nearest`. Ties go to the language that sorts first.

        Null texts and texts without letters get `und` with score 0, as do all texts if the profiles are empty.
        Each input row produces one output row, even if its id is null or duplicated. No other column is read.
        """
        profiles = (
            self.table.select("lang", "ngram", "rank")
            .limit(MAX_PROFILE_ROWS + 1)
            .toArrow()
            .sort_by("ngram")
        )
        if len(profiles) > MAX_PROFILE_ROWS:
            raise ValueError(
                f"Profiles of more than {MAX_PROFILE_ROWS} rows in all are too large to broadcast."
            )
        labels, lang_indices = np.unique(
            np.array(profiles["lang"].to_pylist(), object), return_inverse=True
        )
        model = (
            labels,
            profiles["ngram"].to_numpy(),
            lang_indices,
            profiles["rank"].to_numpy(),
        )
        predict = partial(
            _predict_languages,
            docs.sparkSession.sparkContext.broadcast(model),
            self.size,
            document_size,
        )
        return select_texts(docs).mapInArrow(
            predict, "doc_id long, lang_pred string, distance double, score double"
        )


class NgramCounter:
    """Counts n-grams of one to three characters in lowercased words padded with a space on each side."""

    def __init__(self):
        codes = np.arange(sys.maxunicode + 1, dtype="<i4")
        self._letters = np.where(
            np.char.isalpha(codes.view("<U1")), codes, PAD_CODE_POINT
        )

    def count(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-grams in ascending order and their counts."""
        codes = self._letters.take(
            np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<i4")
        )
        keep_mask = codes != PAD_CODE_POINT
        keep_mask[:-1] |= keep_mask[1:]
        codes = np.append(codes[keep_mask], codes[-1])
        blocks = [
            self._count_block(codes[i : i + COUNTING_CHARS + 2])
            for i in range(0, len(codes), COUNTING_CHARS)
        ]
        if len(blocks) == 1:
            return blocks[0]
        ngrams, counts = map(np.concatenate, zip(*blocks))
        distinct, inverse = np.unique(ngrams, return_inverse=True)
        return distinct, np.bincount(inverse, counts).astype(np.int64)

    def profile(self, text: str, size: int) -> np.ndarray:
        """Return the top `size` n-grams in descending order of frequency."""
        ngrams, counts = self.count(text)
        return ngrams[np.argsort(-counts, kind="stable")[:size]]

    @staticmethod
    def _count_block(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count the n-grams that start within the first `COUNTING_CHARS` characters."""
        codes = codes.astype(np.int64)
        unigrams = codes[:COUNTING_CHARS]
        bigrams = codes[:-1] << CODE_BITS | codes[1:]
        trigrams = (bigrams[:-1] << CODE_BITS | codes[2:])[
            codes[1:-1] != PAD_CODE_POINT
        ]
        return np.unique(
            np.concatenate(
                [
                    unigrams[unigrams != PAD_CODE_POINT],
                    bigrams[:COUNTING_CHARS],
                    trigrams,
                ]
            ),
            return_counts=True,
        )


def _top_by_frequency(counts: DataFrame, size: int, *groups: str) -> DataFrame:
    by_frequency = Window.partitionBy(*groups).orderBy(desc("n"), "ngram")
    return counts.withColumn("rank", row_number().over(by_frequency)).filter(
        col("rank") <= size
    )


def _count_by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counter = NgramCounter()
    for batch in slice_text_batches(batches, 4 << 20):
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            ngrams, counts = counter.count(" ".join(texts.to_pylist()))
            yield pa.record_batch(
                {"lang": pa.repeat(language, len(ngrams)), "ngram": ngrams, "n": counts}
            )


def _predict_languages(
    model: Broadcast, size: int, document_size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    labels, ngrams, lang_indices, ranks = model.value
    # Add two placeholder languages with no n-grams so that a nearest and a second-nearest language always exist.
    labels = np.append(labels, [UNDETERMINED] * 2)
    counter = NgramCounter()
    for batch in slice_text_batches(batches):
        profiles = [
            counter.profile(text or "", min(document_size, size))
            for text in batch["text"].to_pylist()
        ]
        lengths = np.array([len(profile) for profile in profiles])
        doc_ngrams = np.concatenate(profiles)
        doc_indices, positions = expand_lengths(lengths)
        match_starts = np.searchsorted(ngrams, doc_ngrams)
        hits, offsets = expand_lengths(
            np.searchsorted(ngrams, doc_ngrams, "right") - match_starts
        )
        entries = match_starts[hits] + offsets
        weights = size - np.abs(positions[hits] + 1 - ranks[entries])
        similarities = np.bincount(
            doc_indices[hits] * len(labels) + lang_indices[entries],
            weights,
            len(batch) * len(labels),
        )
        distances = (
            1
            - similarities.reshape(len(batch), -1)
            / (size * np.maximum(lengths, 1))[:, None]
        )
        nearest, second = np.sort(distances, axis=1)[:, :2].T
        predicted = np.where(
            lengths > 0, labels[distances.argmin(axis=1)], UNDETERMINED
        )
        score = np.divide(
            second - nearest, second, out=np.zeros(len(batch)), where=second > 0
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": predicted,
                "distance": nearest,
                "score": score,
            }
        )
