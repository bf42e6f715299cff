"""Hash-consed segment trees over count vectors, built and compared within a single task."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

# Sentinel count for the leaves that pad a tree to a power of two. They represent no term and score zero.
PADDING = -1

LeafScorer = Callable[[np.ndarray, np.ndarray], np.ndarray]


class SegmentForest:
    """One segment tree per row of `counts`. Identical subtrees share a node, both within and across trees.

    `leaves` holds the count of each leaf node, and `children` holds the two child ids of each internal node, by level.
    """

    def __init__(self, counts: np.ndarray):
        n_trees, n_terms = counts.shape
        padded = np.full(
            (n_trees, 1 << max(n_terms - 1, 0).bit_length()), PADDING, np.int64
        )
        padded[:, :n_terms] = counts
        self.leaves, nodes = _intern(padded.ravel())
        self.children: list[np.ndarray] = []
        while len(nodes) > n_trees:
            child_ids, nodes = _intern_pairs(nodes[0::2], nodes[1::2])
            self.children.append(np.column_stack(child_ids))
        self.roots = nodes

    def compare(self, first: int, second: int, score_leaves: LeafScorer) -> np.ndarray:
        """Traverse two trees together and sum the scores of their corresponding leaves.

        `score_leaves` takes two arrays of leaf nodes and returns a row of scores for each pair. Traversal is level by
        level and memoised, so each distinct pair of nodes is scored only once.
        """

        def score_nodes(level: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
            (left, right), pair_ids = _intern_pairs(left, right)
            if level == 0:
                scores = (
                    score_leaves(left, right) * (self.leaves[left] != PADDING)[:, None]
                )
            else:
                child_scores = score_nodes(
                    level - 1,
                    *(
                        self.children[level - 1][nodes].ravel()
                        for nodes in (left, right)
                    ),
                )
                scores = child_scores[0::2] + child_scores[1::2]
            return scores[pair_ids]

        return score_nodes(
            len(self.children), self.roots[[first]], self.roots[[second]]
        )[0]


def _intern(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode `keys` with a hash table, returning the distinct values and each key's index into them."""
    encoded = pa.array(keys).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)


def _intern_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
    distinct, indices = _intern(left << 32 | right)
    return (distinct >> 32, distinct & 0xFFFFFFFF), indices
