"""A positional inverted index of a corpus, with phrase and proximity search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    forall,
    get,
    inline,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from gridcrest.llm.corpus import deduplicate_texts
from gridcrest.llm.execution import (
    ScratchSpace,
    broadcast_if_small,
    prefilter_by_bitmap,
)
from gridcrest.llm.words import words
from gridcrest.session import checkpoint

POSTINGS_SCHEMA = "term string, doc_id long, position int"
TERM_COUNTS_SCHEMA = "term string, count long"

# Join key: a phrase's rarest term, its second-rarest term, and the offset of the second relative to the first.
RAREST_PAIR_COLUMNS = ["term", "partner", "gap"]

# Sentinel term for the position after a document's last word. Words are never empty, so it cannot collide.
END_OF_TEXT = ""


class PositionalIndex:
    """Postings (`term`, `doc_id`, `position`) for every word in a corpus and each term's `count`, stored as Parquet.

    The index is sharded by document, as in search engines: each file holds the posting lists of one input
    split, clustered by term. Building it does not shuffle postings, and frequent terms cause no task skew.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.postings = spark.read.schema(POSTINGS_SCHEMA).parquet(f"{path}/postings")
        self.term_counts = spark.read.schema(TERM_COUNTS_SCHEMA).parquet(
            f"{path}/terms"
        )

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> PositionalIndex:
        """Index `docs` in the new directory `path`. Null or empty text is indexed as a document with no words."""
        spark = docs.sparkSession
        terms = array_append(words("text"), END_OF_TEXT)
        postings = deduplicate_texts(docs).select(
            "doc_id", posexplode(terms).alias("position", "term")
        )
        # A single integer sort key lets Spark use radix sort.
        sorted_postings = postings.sortWithinPartitions(F.hash("term"))
        sorted_postings.write.option("parquet.dictionary.page.size", 16 << 20).parquet(
            f"{path}/postings"
        )
        spark.read.schema(POSTINGS_SCHEMA).parquet(f"{path}/postings").groupBy(
            "term"
        ).count().write.parquet(f"{path}/terms")
        return cls(spark, path)

    def lengths(self) -> DataFrame:
        """Return each document's word count as `n_words`."""
        end_markers = self.postings.filter(col("term") == END_OF_TEXT)
        return end_markers.select(
            "doc_id", col("position").cast("long").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return (`phrase_id`, `doc_id`, `start`) for each phrase match; see `matches`."""
        return self.matches(phrases, slop).drop("distance")

    def matches(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return (`phrase_id`, `doc_id`, `start`, `distance`) for each phrase match.

        `phrases` must have a unique `phrase_id` and a `terms` array. A match is anchored on the phrase's rarest term
        (the first one on ties). Every other term may be up to `slop` words from its expected position, in any order,
        and one word may match multiple occurrences of a term in the phrase. `distance` is the maximum displacement of
        any term, so it is 0 for exact matches. An empty phrase matches nothing.

        The posting lists of the two rarest terms are intersected once for all phrases that share those terms and
        their gap. Longer lists are fetched only around the resulting anchors and checked from rarest to most frequent.
        No (posting, phrase) pair is materialized or shuffled until the match is verified, regardless of how many
        phrases share a term. Row size grows with the longest phrase, so split long passages into windows.
        """
        with ScratchSpace(phrases.sparkSession, "phrase-search") as scratch:
            terms = phrases.select(
                "phrase_id", posexplode("terms").alias("offset", "term")
            )
            vocabulary = scratch.lookup(terms.select("term").distinct())
            term_counts = scratch.store(
                self.term_counts.join(vocabulary, "term", "left_semi")
            )
            ranked = scratch.store(_rank_terms_by_rarity(terms, term_counts))
            radius = (ranked.agg(F.max(size("terms"))).first()[0] or 1) - 1 + slop

            anchors = scratch.store(
                _intersect_rarest(self.postings, ranked, slop, radius, scratch)
            )
            context_postings = prefilter_by_bitmap(
                self.postings, anchors, "doc_id"
            ).join(vocabulary, "term", "left_semi")
            candidates = _with_context_terms(anchors, context_postings, radius).select(
                "*", inline("partners")
            )
            return checkpoint(
                _verify(
                    candidates.join(broadcast_if_small(ranked), RAREST_PAIR_COLUMNS),
                    slop,
                )
            )


def _rank_terms_by_rarity(terms: DataFrame, term_counts: DataFrame) -> DataFrame:
    """Return each phrase's `terms` and `offsets`, rarest first, along with its `RAREST_PAIR_COLUMNS`.

    Phrases containing a term that is not in the corpus are dropped.
    """
    entry = struct(zeroifnull("count").alias("count"), "offset", "term")
    sorted_entries = sort_array(collect_list(entry)).alias("entries")
    phrases = (
        terms.join(term_counts, "term", "left").groupBy("phrase_id").agg(sorted_entries)
    )
    rarest = get("entries", 0)
    second_rarest = coalesce(get("entries", 1), rarest)
    return phrases.filter(rarest["count"] > 0).select(
        "phrase_id",
        col("entries.term").alias("terms"),
        col("entries.offset").alias("offsets"),
        rarest["term"].alias("term"),
        second_rarest["term"].alias("partner"),
        (second_rarest["offset"] - rarest["offset"]).alias("gap"),
    )


def _intersect_rarest(
    postings: DataFrame,
    ranked: DataFrame,
    slop: int,
    radius: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Intersect the posting lists of each phrase's two rarest terms.

    Returns one row per anchor (a matching posting of the rarest term) with its `partners` (`partner`, `gap`).
    Each posting is only compared with those within `radius` positions, bounding its cost and number of partners.
    """
    allowed_gaps = explode(sequence(col("gap") - slop, col("gap") + slop)).alias(
        "seen_gap"
    )
    pairs = scratch.lookup(
        ranked.select(RAREST_PAIR_COLUMNS).distinct().select("*", allowed_gaps)
    )
    rare_terms = scratch.lookup(
        ranked.select(explode(array("term", "partner")).alias("term")).distinct()
    )
    proximity_window = (
        Window.partitionBy("doc_id").orderBy("position").rangeBetween(-radius, radius)
    )
    neighbour = struct(
        col("term").alias("partner"), col("position").alias("partner_position")
    )
    return (
        postings.join(rare_terms, "term", "left_semi")
        .withColumn("neighbours", collect_list(neighbour).over(proximity_window))
        .select("doc_id", "position", "term", inline("neighbours"))
        .withColumn("seen_gap", col("partner_position") - col("position"))
        .join(pairs, ["term", "partner", "seen_gap"])
        .groupBy("doc_id", "position", "term")
        .agg(collect_set(struct("partner", "gap")).alias("partners"))
    )


def _with_context_terms(
    anchors: DataFrame, postings: DataFrame, radius: int
) -> DataFrame:
    """Add `surroundings` to each anchor: the terms starting at position `origin`, null where `postings` has no entry.

    Anchors in the same position bucket of a document share one array, covering the bucket plus `radius` on each side.
    """
    bucket_size = 2 * radius + 1

    def get_bucket_key(position: Column) -> Column:
        return struct(
            "doc_id",
            (position - pmod(position, lit(bucket_size)) - radius).alias("origin"),
        )

    position = col("position")
    anchors = anchors.withColumn("stretch", get_bucket_key(position))
    bucket_keys = explode(
        array_distinct(
            array(get_bucket_key(position - radius), get_bucket_key(position + radius))
        )
    )
    context_positions = sequence(
        col("stretch.origin"), col("stretch.origin") + bucket_size + 2 * radius - 1
    )
    contexts = (
        prefilter_by_bitmap(
            postings.withColumn("stretch", bucket_keys), anchors, "stretch"
        )
        .groupBy("stretch")
        .agg(
            map_from_entries(collect_list(struct("position", "term"))).alias("term_at")
        )
        .select(
            "stretch",
            transform(
                context_positions, lambda pos: try_element_at("term_at", pos)
            ).alias("surroundings"),
        )
    )
    return (
        anchors.join(contexts.hint("merge"), "stretch")
        .withColumn("origin", col("stretch.origin"))
        .drop("stretch")
    )


def _verify(candidates: DataFrame, slop: int) -> DataFrame:
    """Return the verified matches among `candidates`, which pair an anchor and its context terms with a phrase."""
    start = col("position") - get("offsets", 0)

    def get_displacement(rank: Column) -> Column:
        """Return the distance of the term at `rank` from its expected position, or null if not found within `slop`."""
        term = get("terms", rank)
        expected_index = start + get("offsets", rank) - col("origin")
        shifts = sorted(range(-slop, slop + 1), key=abs)
        return coalesce(
            *(
                when(get("surroundings", expected_index + shift) == term, abs(shift))
                for shift in shifts
            )
        )

    ranks = sequence(lit(0), size("terms") - 1)
    return candidates.filter(
        forall(ranks, lambda rank: get_displacement(rank).isNotNull())
    ).select(
        "phrase_id",
        "doc_id",
        start.alias("start"),
        array_max(transform(ranks, get_displacement)).alias("distance"),
    )
