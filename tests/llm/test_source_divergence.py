import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from gridcrest.llm import queries
from gridcrest.llm.queries_sql import SOURCE_DIVERGENCES_SQL
from gridcrest.llm.segment_trees import SegmentForest
from gridcrest.llm.source_divergence import DivergenceAudit
from tests.comparison import assert_matches_sql
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus_df, reference_words

SCHEMA = "lang string, source string, text string"


def reference_divergence_report(rows, top_terms: int) -> list[tuple]:
    docs = defaultdict(lambda: defaultdict(list))
    report = []
    for lang, source, text in rows:
        docs[lang or ""][source or ""].append(
            reference_words(re.sub("[0-9]", " ", text or ""))
        )
    for lang, sources in docs.items():
        doc_freq = Counter(
            term for texts in sources.values() for terms in texts for term in set(terms)
        )
        vocabulary = {term for term, n in doc_freq.items() if n >= 3}
        counts = {
            name: Counter(t for terms in texts for t in terms if t in vocabulary)
            for name, texts in sources.items()
        }
        counts[None] = sum(counts.values(), Counter())
        distributions = {
            name: {
                term: 1
                + 10**9
                * (term_counts[term] + 1)
                // (term_counts.total() + len(vocabulary))
                for term in vocabulary
            }
            for name, term_counts in counts.items()
        }
        for name in sources:
            p = distributions[name]
            chi_square = {
                other: {t: (p[t] - q[t]) ** 2 // q[t] for t in vocabulary}
                for other, q in distributions.items()
            }
            pairs = {
                other: sum(chi_square[other].values())
                for other in sources
                if other != name
            }
            terms = {
                term: chi_square[None][term]
                for term in counts[name]
                if p[term] > distributions[None][term]
            }
            for section, scores, limit in (
                ("pair", pairs, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted(
                    scores.items(), key=lambda entry: (-entry[1], entry[0].encode())
                )[:limit]
                report += [
                    (lang, name, section, *entry, rank)
                    for rank, entry in enumerate(ranked, 1)
                ]
    return sorted(report)


def test_source_divergences_match_sql(spark, small_dir):
    assert_matches_sql(
        queries.source_divergences(spark, small_dir), SOURCE_DIVERGENCES_SQL, small_dir
    )


@pytest.mark.parametrize(
    "layout",
    [{}, {"segment_terms": 4, "tile_sources": 2}],
    ids=["one cell", "many cells"],
)
def test_edge_cases_match_reference_across_layouts(spark, layout):
    rng = random.Random(2)
    terms = [*"abcdefghijklmnop", "A", "É", "é", "x1y", "\N{FULLWIDTH TILDE}", "🙂"]
    sources = ["web", "news", "Web", "wiki", "🙂", "\N{FULLWIDTH TILDE}", "", None]
    rows = [
        (
            rng.choice(["en", "de", "", None]),
            rng.choice(sources),
            " ".join(rng.choices(terms, k=rng.randrange(7))),
        )
        for _ in range(120)
    ]
    rows += [("en", "odd", text) for _, text in EDGE_CASE_ROWS] + [
        ("en", "silent", None),
        ("en", "mute", "123"),
    ]
    rows += [("bare", "one", "a"), ("bare", "two", "a")] + [
        ("alone", "one", "a a b")
    ] * 3
    report_df = DivergenceAudit(top_terms=3, **layout).report(
        create_corpus_df(spark, rows, SCHEMA)
    )
    assert sorted(map(tuple, report_df.collect())) == reference_divergence_report(
        rows, top_terms=3
    )


def test_empty_corpus_returns_no_rows(spark):
    assert DivergenceAudit().report(create_corpus_df(spark, [], SCHEMA)).isEmpty()


def test_identical_subtrees_are_deduplicated_and_leaf_distances_are_computed_once():
    counts = np.array([[1, 2, 0, 0] * 250, [1, 2, 0, 3] * 250, [1, 2, 0, 0] * 250])
    forest = SegmentForest(counts)
    evaluated_pairs = []

    def distance(left, right):
        evaluated_pairs.extend(zip(left, right))
        return 1 + np.abs(forest.leaves[left] - forest.leaves[right])[:, None]

    assert forest.roots[0] == forest.roots[2] != forest.roots[1]
    assert sum(map(len, forest.children)) < 50
    assert forest.compare(0, 1, distance).tolist() == [1000 + 3 * 250]
    assert len(evaluated_pairs) == len(set(evaluated_pairs)) == 5
