"""Compare term distributions across the sources of a language, using an exact integer chi-square divergence."""

from __future__ import annotations

import string
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    make_valid_utf8,
    pmod,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridcrest.functions.parsing import evaluate_once
from gridcrest.llm.execution import ScratchSpace
from gridcrest.llm.segment_trees import SegmentForest
from gridcrest.llm.words import lower_ascii
from gridcrest.session import checkpoint

# Shares (relative frequencies) are integer billionths, so their squares and the sum over a vocabulary fit in 64 bits.
SHARE_UNITS = 10**9

# A term is a run of a-z and non-ASCII characters, matched after lower-casing A-Z.
TERM_PATTERN = (
    "[^"
    + "".join(
        rf"\x{code:02x}"
        for code in range(128)
        if chr(code) not in string.ascii_lowercase
    )
    + "]+"
)

GROUP_KEYS = ["lang", "source"]
_CELL_KEYS = ["lang", "segment", "low_tile", "high_tile"]
_CELL_SCORE_SCHEMA = "lang string, source string, item string, value long, n_priced long, unused_value long"


@dataclass(frozen=True)
class DivergenceAudit:
    """Compares the term distributions of documents grouped by `lang` and `source`.

    A language's vocabulary is the V terms that appear in at least `min_docs` of its documents. In a group or language
    with N occurrences of those terms, a term that occurs `count` times has the smoothed share
    p = 1 + floor(10^9 (count + 1) / (N + V)). Against another share q, the term contributes floor((p - q)^2 / q).

    The vocabulary is hash-partitioned into segments of about `segment_terms` terms, and a language's sources into
    tiles of about `tile_sources` sources. Each task processes one segment for a pair of tiles (a cell), so task size
    doesn't grow with the size of a source or language. Neither setting affects the results.
    """

    min_docs: int = 3
    top_terms: int = 200
    segment_terms: int = 15_000
    tile_sources: int = 64

    def report(self, docs: DataFrame) -> DataFrame:
        """Return divergence scores with columns `lang`, `source`, `part`, `item`, `value` and `rank`.

        In part `pair`, the items are the language's other sources, and the value is the sum over the vocabulary, or 0
        if it is empty. In part `term`, the items are the `top_terms` terms that occur in the group with a higher share
        than in its language. Ranks start at 1 per group and part, by descending value and then item in UTF-8 order.

        Null texts, languages and sources are treated as empty, and groups without terms are still compared. Documents
        are neither deduplicated nor truncated. Other columns are ignored, and empty input produces no rows.
        """
        normalised = docs.select(
            *(_string_or_empty(name) for name in (*GROUP_KEYS, "text"))
        )
        with ScratchSpace(docs.sparkSession, "source-divergence") as scratch:
            counts = scratch.store(self._kept_counts(normalised))
            groups = scratch.lookup(self._groups(normalised, counts))
            pairs = _rank_values(self._pair_values(counts, groups), "pair")
            terms = _rank_values(_score_terms(counts, groups), "term").where(
                col("rank") <= self.top_terms
            )
            return checkpoint(pairs.union(terms))

    def _kept_counts(self, docs: DataFrame) -> DataFrame:
        """Count vocabulary terms per group (`count`) and language (`lang_count`). `is_first` flags one row per term."""
        terms = evaluate_once(
            regexp_extract_all(lower_ascii(col("text")), lit(TERM_PATTERN), 0)
        ).alias("terms")
        # Append each document's distinct terms, so that one aggregation computes both term and document frequency.
        exploded = posexplode(concat("terms", array_distinct("terms"))).alias(
            "place", "term"
        )
        is_occurrence = col("place") < col("n_terms")
        counts = (
            docs.select(*GROUP_KEYS, terms)
            .withColumn("n_terms", size("terms"))
            .select(*GROUP_KEYS, "n_terms", exploded)
            .groupBy(*GROUP_KEYS, "term")
            .agg(
                count_if(is_occurrence).alias("count"),
                count_if(~is_occurrence).alias("n_docs"),
            )
        )
        # Skew is bounded: after aggregation, even the most frequent term has only one row per source.
        term_window = Window.partitionBy("lang", "term")
        lang_stats = {
            "lang_count": F.sum("count").over(term_window),
            "n_docs": F.sum("n_docs").over(term_window),
            "is_first": col("source") == F.first("source").over(term_window),
        }
        return (
            counts.withColumns(lang_stats)
            .where(col("n_docs") >= self.min_docs)
            .drop("n_docs")
        )

    def _groups(self, docs: DataFrame, counts: DataFrame) -> DataFrame:
        """Return each group's `mass` (N + V) and `tile`, with its language's mass and term, segment and tile counts."""
        lang_window = Window.partitionBy("lang")
        return (
            counts.unionByName(docs.select(GROUP_KEYS), allowMissingColumns=True)
            .groupBy(GROUP_KEYS)
            .agg(
                zeroifnull(F.sum("count")).alias("total"),
                count_if("is_first").alias("n_first"),
            )
            .withColumn("n_terms", F.sum("n_first").over(lang_window))
            .select(
                *GROUP_KEYS,
                "n_terms",
                greatest(col("total") + col("n_terms"), lit(1)).alias("mass"),
                (F.sum("total").over(lang_window) + col("n_terms")).alias("lang_mass"),
                greatest(ceil(col("n_terms") / self.segment_terms), lit(1)).alias(
                    "n_segments"
                ),
                ceil(count("*").over(lang_window) / self.tile_sources).alias("n_tiles"),
            )
            .withColumn("tile", pmod(xxhash64("source"), "n_tiles"))
        )

    def _pair_values(self, counts: DataFrame, groups: DataFrame) -> DataFrame:
        schema = to_arrow_schema(StructType.fromDDL(_CELL_SCORE_SCHEMA))

        def score_cogroup(
            key: tuple, term_counts: pa.Table, source_stats: pa.Table
        ) -> pa.Table:
            rows = _score_cell(term_counts, source_stats, within_tile=key[2] == key[3])
            return pa.Table.from_pylist(
                [dict(zip(schema.names, (key[0].as_py(), *row))) for row in rows],
                schema,
            )

        term_counts = counts.join(groups, GROUP_KEYS).withColumn(
            "segment", pmod(xxhash64("term"), "n_segments")
        )
        source_stats = groups.withColumn(
            "segment", explode(sequence(lit(0), col("n_segments") - 1))
        )
        cells = _group_by_cell(term_counts, "source", "term", "count").cogroup(
            _group_by_cell(source_stats, "source", "mass", "tile")
        )
        scores_by_pair = cells.applyInArrow(score_cogroup, _CELL_SCORE_SCHEMA).groupBy(
            *GROUP_KEYS, "item", "unused_value"
        )
        # Terms absent from both tiles were not in any tree. Each contributes the same amount, so add them here.
        divergence = col("value") + (col("n_terms") - col("n_priced")) * col(
            "unused_value"
        )
        totals = scores_by_pair.agg(
            F.sum("value").alias("value"), F.sum("n_priced").alias("n_priced")
        )
        return totals.join(groups, GROUP_KEYS).withColumn("value", divergence)


def _string_or_empty(name: str) -> Column:
    return make_valid_utf8(coalesce(col(name).cast("string"), lit(""))).alias(name)


def _group_by_cell(df: DataFrame, *columns: str) -> GroupedData:
    """Replicate each row to every cell of its segment that involves its tile, then group by cell."""
    replicated = df.withColumn("other", explode(sequence(lit(0), col("n_tiles") - 1)))
    cells = replicated.withColumns(
        {"low_tile": least("tile", "other"), "high_tile": greatest("tile", "other")}
    )
    # Both sides of the cogroup derive from the same DataFrame, so alias the columns to avoid ambiguous references.
    return cells.select(
        *(col(name).alias(name) for name in (*_CELL_KEYS, *columns))
    ).groupBy(_CELL_KEYS)


def _score_cell(
    term_counts: pa.Table, source_stats: pa.Table, within_tile: bool
) -> list[tuple]:
    """Return the cell's divergence, its term count and an absent term's contribution for each ordered source pair."""
    sources, masses, tiles = (
        source_stats[name].to_pylist() for name in ("source", "mass", "tile")
    )
    terms = term_counts["term"].combine_chunks().dictionary_encode()
    counts = np.zeros((len(sources), len(terms.dictionary)), np.int64)
    source_indices = pc.index_in(
        term_counts["source"], source_stats["source"].combine_chunks()
    )
    counts[source_indices.to_numpy(), terms.indices.to_numpy()] = term_counts[
        "count"
    ].to_numpy()
    # Sort terms by their counts, so that similar terms are adjacent and many subtrees can be shared.
    forest = SegmentForest(counts[:, np.lexsort([*counts, counts.sum(axis=0)])])

    # Use Python integers so that large counts can't overflow the product.
    smoothed = SHARE_UNITS * (forest.leaves.astype(object) + 1)
    shares = [(1 + smoothed // mass).astype(np.int64) for mass in masses]

    def score_pair(first: int, second: int) -> list[tuple]:
        def score_leaves(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            p, q = shares[first][left], shares[second][right]
            return np.column_stack(
                [_chi_square_contribution(p, q), _chi_square_contribution(q, p)]
            )

        forward, reverse = forest.compare(first, second, score_leaves).tolist()
        p, q = (1 + SHARE_UNITS // masses[source_idx] for source_idx in (first, second))
        return [
            (
                sources[first],
                sources[second],
                forward,
                counts.shape[1],
                _chi_square_contribution(p, q),
            ),
            (
                sources[second],
                sources[first],
                reverse,
                counts.shape[1],
                _chi_square_contribution(q, p),
            ),
        ]

    pairs = combinations(range(len(sources)), 2)
    return [
        row
        for i, j in pairs
        if within_tile or tiles[i] != tiles[j]
        for row in score_pair(i, j)
    ]


def _chi_square_contribution(
    p: np.ndarray | int, q: np.ndarray | int
) -> np.ndarray | int:
    return (p - q) ** 2 // q


def _score_terms(counts: DataFrame, groups: DataFrame) -> DataFrame:
    def compute_share(count_col: str, mass_col: str) -> Column:
        return expr(
            f"1 + {SHARE_UNITS} * CAST({count_col} + 1 AS decimal(20, 0)) div {mass_col}"
        )

    shares = {
        "p": compute_share("count", "mass"),
        "q": compute_share("lang_count", "lang_mass"),
    }
    overrepresented = counts.join(groups, GROUP_KEYS).withColumns(shares).where("p > q")
    return overrepresented.selectExpr(
        *GROUP_KEYS, "term AS item", "(p - q) * (p - q) div q AS value"
    )


def _rank_values(scores: DataFrame, part: str) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(GROUP_KEYS).orderBy(desc("value"), "item")
    )
    return scores.select(
        *GROUP_KEYS, lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
