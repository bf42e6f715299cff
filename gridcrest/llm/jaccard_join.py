"""Jaccard similarity self-join on word n-gram sets, with MinHash LSH candidate generation and exact verification."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from gridcrest.llm.batches import slice_text_batches
from gridcrest.llm.components import connected_components
from gridcrest.llm.corpus import (
    deduplicate_documents,
    deduplicate_texts,
    exclude_documents,
)
from gridcrest.llm.execution import ScratchSpace, prefilter_by_bitmap
from gridcrest.llm.shingles import MinHashBanding, ngram_sets, intersection_sizes
from gridcrest.session import checkpoint

SIGNATURE_SCHEMA = "doc_id long, set_id binary, n_ngrams long, buckets array<long>"
SUMMARY_SCHEMA = "node long, root long, n_near long"
LINK_SCHEMA = "left_id long, right_id long, similarity double"
CLASS_COLUMNS = ("doc_id", "class_id")


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of `n`-word n-grams have a Jaccard similarity of at least `threshold`.

    1. Documents with identical sets are duplicates and are represented by their smallest id in later steps.
    2. Band hashes are shuffled into buckets. The smallest id in a bucket with multiple documents is its leader.
       Buckets with the same leader are verified together, so a text is shuffled per leader rather than per band.
    3. Each leader's documents are hash-partitioned into blocks of about `block_docs` documents and `block_ngrams`
       n-grams. Each pair of blocks forms a tile, whose exact similarities are computed with one matrix product.
       Buckets are never truncated and need not fit in a single task. To avoid double counting, a document pair
       is counted only under its smallest shared leader.

    There are no false positives. A pair at the threshold is found with probability `recall`, and more similar
    pairs with higher probability.

    Full texts are compared, ignoring case and punctuation. A text with fewer than `n` words is a single n-gram;
    null texts and texts without words have no links. See `deduplicate_documents` for null and duplicate ids.
    Other columns are never read, and an empty corpus returns no rows.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    max_hashes: int = 256
    block_docs: int = 1024
    block_ngrams: int = 400_000
    crowd_docs: int = 64

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each document's `class_id` (smallest id in its component) and `n_links` (including duplicates).

        Tiles return counts and a spanning forest, so individual links are never materialized as rows. Links within
        a clique (see `_with_cliques`) are derived from its size, so large groups of very similar texts have linear cost.
        """
        texts = deduplicate_texts(docs)
        with ScratchSpace(docs.sparkSession, "jaccard-join") as scratch:
            members, candidates = self._candidates(texts, scratch)
            candidates = self._with_cliques(candidates, texts, scratch)
            cross_clique_summaries = self._summaries(
                _skip_largest_clique_probes(candidates, scratch), texts, scratch
            )
            summaries = cross_clique_summaries.unionByName(
                _summarise_cliques(candidates, scratch)
            )
            degrees = summaries.groupBy(col("node").alias("representative")).agg(
                F.sum("n_near").alias("n_near")
            )
            roots = connected_components(summaries.select("node", "root"), scratch)
            link_counts = members.join(scratch.store(degrees), "representative", "left")
            n_links = (col("n_copies") - 1 + zeroifnull("n_near")).alias("n_links")
            link_counts = scratch.store(
                link_counts.select("doc_id", "representative", n_links)
            )
            return checkpoint(
                _with_root(link_counts, "representative", roots, "class_id").select(
                    *CLASS_COLUMNS, "n_links"
                )
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return the same `class_id` as `classes`, without the link counts that require comparing all candidate pairs.

        Documents are first compared only with their leaders. Only those left outside their leader's class are then
        compared with its other candidates, so large groups of near-duplicates have roughly linear cost.
        """
        texts = deduplicate_texts(docs)
        with ScratchSpace(docs.sparkSession, "jaccard-join") as scratch:
            members, candidates = self._candidates(texts, scratch)
            leader_summaries = self._summaries(
                _restrict_probes_to_leaders(candidates), texts, scratch
            )
            roots = connected_components(
                leader_summaries.select("node", "root"), scratch
            )
            labeled = _with_root(
                _with_root(candidates, "doc_id", roots, "own_class"),
                "leader",
                roots,
                "leader_class",
            )
            second_pass_candidates = scratch.store(
                labeled.withColumn("probes", expr("own_class != leader_class"))
            )
            second_pass_summaries = self._summaries(
                second_pass_candidates, texts, scratch
            )
            roots = connected_components(
                roots.union(second_pass_summaries.select("node", "root")), scratch
            )
            return checkpoint(
                _with_root(members, "representative", roots, "class_id").select(
                    *CLASS_COLUMNS
                )
            )

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the links between representatives and the mapping from each document to its representative.

        Links have the columns `left_id`, `right_id` and `similarity`, with `left_id` < `right_id`.
        """
        texts = deduplicate_texts(docs)
        with ScratchSpace(docs.sparkSession, "jaccard-join") as scratch:
            members, candidates = self._candidates(texts, scratch)
            links = self._links(candidates, texts, scratch)
            return checkpoint(links), checkpoint(
                members.select("doc_id", "representative")
            )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the document with the smallest id in each class, preserving all columns."""
        docs = deduplicate_documents(docs)
        return exclude_documents(docs, self.groups(docs).filter("doc_id != class_id"))

    def _candidates(
        self, texts: DataFrame, scratch: ScratchSpace
    ) -> tuple[DataFrame, DataFrame]:
        """Return the document-to-representative mapping and one candidate row per (representative, leader) pair."""
        compute_signatures = partial(
            self._sign,
            MinHashBanding.for_recall(self.threshold, self.recall, self.max_hashes),
        )
        signatures = scratch.store(
            texts.mapInArrow(compute_signatures, SIGNATURE_SCHEMA)
        )
        sets = signatures.groupBy("set_id").agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("n_copies"),
            *(any_value(name).alias(name) for name in ("n_ngrams", "buckets")),
        )
        sets = scratch.store(sets)
        representatives = sets.select(
            "set_id", col("doc_id").alias("representative"), "n_copies"
        )
        members = signatures.select("doc_id", "set_id").join(representatives, "set_id")

        entries = sets.filter("n_ngrams > 0").select(
            "doc_id", explode("buckets").alias("bucket")
        )
        buckets = entries.groupBy("bucket").agg(
            F.min("doc_id").alias("leader"), count("*").alias("size")
        )
        shared_buckets = scratch.store(buckets.filter("size > 1"))
        doc_leaders = (
            prefilter_by_bitmap(entries, shared_buckets, "bucket")
            .join(shared_buckets.hint("merge"), "bucket")
            .groupBy("doc_id")
            .agg(sort_array(collect_set("leader")).alias("leaders"))
            .join(sets.select("doc_id", "n_ngrams", "n_copies"), "doc_id")
        )
        candidates = doc_leaders.select(
            "*", posexplode("leaders").alias("place", "leader")
        ).withColumns(
            {
                "smaller_leaders": F.slice("leaders", 1, col("place")),
                "probes": lit(True),
                "clique": col("doc_id"),
            }
        )
        return members, scratch.store(candidates.drop("leaders", "place"))

    def _with_cliques(
        self, candidates: DataFrame, texts: DataFrame, scratch: ScratchSpace
    ) -> DataFrame:
        """Assign documents to a leader's `clique` if their distance to it is less than half the maximum allowed.

        Jaccard distance satisfies the triangle inequality, so any two members of a clique are linked. Each document is
        checked against its smallest leader with more than `crowd_docs` candidates; smaller groups are cheaper to
        compare pairwise.
        """
        hot_leaders = scratch.lookup(
            candidates.groupBy("leader").count().filter(col("count") > self.crowd_docs)
        )
        clique_candidates = (
            candidates.join(hot_leaders, "leader", "left_semi")
            .withColumn("tried", F.min("leader").over(Window.partitionBy("doc_id")))
            .filter("leader IN (tried, doc_id)")
        )
        links = self._links(
            scratch.store(_restrict_probes_to_leaders(clique_candidates)),
            texts,
            scratch,
        )
        clique_links = links.filter(
            col("similarity") > (1 + self.threshold) / 2
        ).select("right_id", "left_id")
        return scratch.store(
            _with_root(
                candidates.drop("clique"),
                "doc_id",
                scratch.store(clique_links),
                "clique",
            )
        )

    def _links(
        self, candidates: DataFrame, texts: DataFrame, scratch: ScratchSpace
    ) -> DataFrame:
        return self._tiles(candidates, texts, scratch).applyInArrow(
            lambda tile: self._list(tile), LINK_SCHEMA
        )

    def _summaries(
        self, candidates: DataFrame, texts: DataFrame, scratch: ScratchSpace
    ) -> DataFrame:
        tiles = self._tiles(candidates, texts, scratch)
        return scratch.store(
            tiles.applyInArrow(lambda tile: self._summarize(tile), SUMMARY_SCHEMA)
        )

    def _tiles(
        self, candidates: DataFrame, texts: DataFrame, scratch: ScratchSpace
    ) -> GroupedData:
        """Group candidates into tiles that pair each row flagged `probes` with all candidates of the same leader.

        Non-probe rows are not paired with each other.
        """
        is_probe = col("probes")
        doc_hash = xxhash64("doc_id")

        def count_blocks(condition: Column) -> Column:
            n_ngrams = F.sum(when(condition, col("n_ngrams")))
            return ceil(
                greatest(
                    count_if(condition) / self.block_docs, n_ngrams / self.block_ngrams
                )
            )

        block_counts = candidates.groupBy("leader").agg(
            count_blocks(is_probe).alias("probing"),
            count_blocks(~is_probe).alias("passive"),
        )
        candidates = scratch.store(
            candidates.join(scratch.store(block_counts.filter("probing > 0")), "leader")
        )
        block = when(is_probe, pmod(doc_hash, "probing")).otherwise(
            col("probing") + pmod(doc_hash, "passive")
        )
        n_paired_blocks = col("probing") + when(is_probe, col("passive")).otherwise(0)
        tile_rows = (
            candidates.join(
                prefilter_by_bitmap(texts, candidates, "doc_id").hint("merge"), "doc_id"
            )
            .withColumn("other_block", explode(sequence(lit(0), n_paired_blocks - 1)))
            .select(
                "leader",
                least(block, "other_block").alias("left_block"),
                greatest(block, "other_block").alias("right_block"),
                block.alias("block"),
                "smaller_leaders",
                "clique",
                "doc_id",
                "n_copies",
                "text",
            )
        )
        return tile_rows.groupBy("leader", "left_block", "right_block")

    def _sign(
        self, banding: MinHashBanding, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            sets = ngram_sets(batch["text"], self.n)
            # Key empty sets by document id so that they are not treated as duplicates of each other.
            set_ids = [
                (
                    hashlib.sha256(ngrams).digest()[:16]
                    if len(ngrams)
                    else doc_id.tobytes()
                )
                for ngrams, doc_id in zip(sets, batch["doc_id"].to_numpy())
            ]
            sizes = [len(ngrams) for ngrams in sets]
            buckets = list(banding.buckets(sets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "set_id": set_ids,
                    "n_ngrams": sizes,
                    "buckets": buckets,
                }
            )

    def _verify(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the endpoint row indices and exact similarity of each link assigned to this tile."""
        block = tile["block"].to_numpy()
        clique = tile["clique"].to_numpy()
        left, right = (
            np.flatnonzero(block == tile[side].to_numpy())
            for side in ("left_block", "right_block")
        )
        pair_mask = (
            intersection_sizes(list(tile["smaller_leaders"].to_numpy()), left, right)
            == 0
        )
        pair_mask &= clique[left, None] != clique[right]
        if tile["left_block"][0] == tile["right_block"][0]:
            pair_mask = np.triu(pair_mask, 1)
        rows, columns = np.nonzero(pair_mask)
        if not len(rows):
            return rows, columns, np.empty(0)
        sets = [
            ngrams
            for batch in slice_text_batches(tile.to_batches())
            for ngrams in ngram_sets(batch["text"], self.n)
        ]
        sizes = np.array([len(ngrams) for ngrams in sets])
        n_shared = intersection_sizes(sets, left, right)[rows, columns]
        src = left[rows]
        dst = right[columns]
        similarity = n_shared / (sizes[src] + sizes[dst] - n_shared)
        is_match = similarity >= self.threshold
        return src[is_match], dst[is_match], similarity[is_match]

    def _list(self, tile: pa.Table) -> pa.Table:
        src, dst, similarity = self._verify(tile)
        endpoint_ids = np.sort(tile["doc_id"].to_numpy()[np.stack([src, dst])], axis=0)
        return pa.table(
            {
                "left_id": endpoint_ids[0],
                "right_id": endpoint_ids[1],
                "similarity": similarity,
            }
        )

    def _summarize(self, tile: pa.Table) -> pa.Table:
        """Return each linked document's component root (smallest id) and near-duplicate count within the tile."""
        tile = tile.sort_by("doc_id")
        src, dst, _ = self._verify(tile)
        ids = tile["doc_id"].to_numpy()
        n_copies = tile["n_copies"].to_numpy()
        n_near = np.bincount(src, n_copies[dst], len(ids)) + np.bincount(
            dst, n_copies[src], len(ids)
        )
        roots = ids[_find_component_roots(len(ids), src, dst)]
        return pa.table(
            {"node": ids, "root": roots, "n_near": n_near.astype(np.int64)}
        ).filter(n_near > 0)


def _restrict_probes_to_leaders(candidates: DataFrame) -> DataFrame:
    return candidates.withColumns(
        {
            "probes": expr("doc_id = leader"),
            "smaller_leaders": array().cast("array<long>"),
        }
    )


def _skip_largest_clique_probes(
    candidates: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Disable probing for each leader's largest clique, since its members need not be compared with each other."""
    sizes = candidates.groupBy("leader", "clique").count().filter("count > 1")
    largest = sizes.groupBy("leader").agg(
        max_by("clique", struct("count", "clique")).alias("largest")
    )
    joined = candidates.join(scratch.lookup(largest), "leader", "left")
    return joined.withColumn("probes", ~col("clique").eqNullSafe(col("largest"))).drop(
        "largest"
    )


def _summarise_cliques(candidates: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Summarize the links within cliques, using the same schema as the tile summaries."""
    nodes = candidates.filter(size("smaller_leaders") == 0)
    sizes = nodes.groupBy("clique").agg(
        F.sum("n_copies").alias("n_docs"), count("*").alias("n_sets")
    )
    clique_members = nodes.join(scratch.lookup(sizes.filter("n_sets > 1")), "clique")
    return clique_members.selectExpr(
        "doc_id AS node", "clique AS root", "n_docs - n_copies AS n_near"
    )


def _with_root(
    df: DataFrame, node_col: str, roots: DataFrame, root_col: str
) -> DataFrame:
    return df.join(roots.toDF(node_col, root_col), node_col, "left").withColumn(
        root_col, coalesce(root_col, node_col)
    )


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots
