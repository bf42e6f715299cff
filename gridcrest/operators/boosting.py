"""Histogram-based gradient boosting with logistic loss on binned rows.

Uses the same algorithm as MLlib's `GBTClassifier` and produces an MLlib model: the first regression tree fits the
labels, later trees fit the negative gradient of the loss, and all split on weighted variance. The difference is cost.
Rows are cached as one byte per feature, and each tree level builds a histogram only for the child with fewer rows,
deriving its sibling's by subtraction from the parent's. Each task builds partial histograms, whose size is
independent of the row count, and Spark merges them.

All summed values are multiples of one small power of two, which makes their sums exact. The model is therefore
independent of row order and partitioning, and ties between splits go to the first feature and the lowest threshold.
"""

from __future__ import annotations

import gc
import json
import math
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from gridcrest.operators.binning import BinEdges, bin_matrix, max_bin_index
from gridcrest.session import resolve_job_folder, create_local_dataframe

# Each pass copies a block several times, which is cheap as long as it fits in the CPU cache.
BLOCK_ROWS = 1 << 16
BLOCK_BYTES = 2_000_000
# With other storage levels, the JVM would decompress and deserialise every block again on each pass.
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

# The cached margins are updated once per this many trees; in between, each pass reapplies the pending trees.
_TREES_PER_UPDATE = 5
_TREES_PER_CHECKPOINT = 20 * _TREES_PER_UPDATE
# Above this many tasks, partial histograms are reduced on the executors before being collected.
MAX_TASKS_COLLECTED = 4
# GC-tracked object threshold: more than a task allocates, but fewer than the loaded libraries hold.
_MAX_OBJECTS_SEARCHED = 10_000
_MIN_GAIN = np.finfo(float).eps

_SAVED_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, "
    "rawCount: bigint, gain: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


class _Block(NamedTuple):
    """Rows that share a label. `bins` has shape (features, rows); `margins` is half of each row's current log-odds."""

    label: int
    bins: np.ndarray
    margins: np.ndarray


class _Node(NamedTuple):
    """A tree node with its summed `weight`, weighted target `total` and count of `rows`. Leaves have no `children`."""

    weight: float
    total: float
    rows: float
    children: tuple[int, ...] = ()
    feature: int = -1
    threshold: float = 0.0
    gain: float = -1.0


class _Tree(NamedTuple):
    """A regression tree rooted at `nodes[0]`. Each leaf adds its mean target, times `rate`, to its rows' margins."""

    nodes: list[_Node]
    rate: float


@dataclass(frozen=True)
class _Targets:
    """Targets for the next tree, quantised to `unit`. `pending` holds the trees not yet in the cached margins."""

    weights: Sequence[float]
    unit: float
    pending: Sequence[_Tree]
    is_first: bool

    def in_units(self, block: _Block) -> np.ndarray:
        """Return each row's weighted target as a whole number of units."""
        sign = 2 * block.label - 1
        weight = self.weights[block.label] / self.unit
        if self.is_first:
            return np.full(len(block.margins), sign * weight)
        # Compute 4 * sign * weight / (1 + exp(2 * sign * margin)) in place, so the array stays in the CPU cache.
        values = _update_margins(self.pending, block).margins
        values *= 2 * sign
        np.exp(values, out=values)
        values += 1
        return np.rint(np.divide(4 * sign * weight, values, out=values), out=values)


def build_binned_blocks(examples: DataFrame, edges: BinEdges, tasks: int) -> RDD:
    """Bin the `values` of all `examples` and pack them into blocks by `label`, across `tasks` partitions.

    Rows are hash-partitioned by content, so recomputing a lost partition yields the same rows.
    """
    rows = examples.select("label", "values")
    chunks = rows.mapInArrow(
        partial(_pieces, edges, tasks), "task int, label int, bins binary"
    )
    return chunks.repartitionById(tasks, col("task")).rdd.mapPartitions(
        partial(_build_blocks, edges)
    )


def boost(
    blocks: RDD,
    edges: BinEdges,
    class_sizes: Sequence[int],
    positive_weight: float,
    trees: int,
    depth: int,
    learning_rate: float,
) -> list[_Tree]:
    """Fit `trees` trees on `blocks` from `build_binned_blocks`, which hold at most `class_sizes` rows per label."""
    if trees < 1 or depth < 0 or not 0 < learning_rate <= 1:
        raise ValueError(
            f"Can't boost {trees} trees of depth {depth} at a learning rate of {learning_rate}."
        )
    # Targets are bounded by 4, and a double represents integers exactly up to 2 ** 53.
    unit = 2.0 ** (
        math.frexp(4 * (class_sizes[0] + positive_weight * class_sizes[1]))[1] - 52
    )
    weights = 1.0, max(round(positive_weight / unit), 1) * unit
    shape = len(edges), max_bin_index(edges) + 1
    ensemble, n_applied, first_root = [], 0, None
    cached = [blocks.persist(_STORAGE_LEVEL)]
    try:
        while len(ensemble) < trees:
            if len(ensemble) - n_applied == _TREES_PER_UPDATE:
                blocks = blocks.map(
                    partial(_update_margins, ensemble[n_applied:])
                ).persist(_STORAGE_LEVEL)
                cached.append(blocks)
                n_applied = len(ensemble)
                if n_applied % _TREES_PER_CHECKPOINT == 0:
                    blocks.checkpoint()
            histogram_fn = partial(
                _histograms,
                blocks,
                _Targets(weights, unit, ensemble[n_applied:], not ensemble),
                shape,
            )
            [root] = histogram_fn([], [0])
            if len(cached) > 1:
                cached.pop(0).unpersist()
            # Every root covers the same rows, so only the target totals are recomputed.
            first_root = first_root if ensemble else root
            root = np.stack([first_root[0], root[1], first_root[2]])
            ensemble.append(
                _Tree(
                    _grow_tree(root, histogram_fn, depth),
                    learning_rate if ensemble else 1.0,
                )
            )
    finally:
        for rdd in cached:
            rdd.unpersist()
    return ensemble


def to_mllib_model(
    spark: SparkSession, trees: Sequence[_Tree], n_features: int, **params: object
) -> GBTClassificationModel:
    """Convert `trees` to an MLlib model with `params` by writing them in MLlib's model format and loading them."""

    def build_metadata(class_name: str, **fields: object) -> str:
        header = {
            "class": f"org.apache.spark.ml.{class_name}",
            "uid": uuid.uuid4().hex,
            "sparkVersion": spark.version,
        }
        return json.dumps(
            {
                **header,
                "timestamp": 0,
                "defaultParamMap": {"impurity": "variance"},
                **fields,
            }
        )

    folder = resolve_job_folder(spark, "boosted_trees")
    model_metadata = build_metadata(
        "classification.GBTClassificationModel",
        paramMap=params,
        numFeatures=n_features,
        numTrees=len(trees),
    )
    tree_metadata = [
        (
            tree_id,
            build_metadata("regression.DecisionTreeRegressionModel", paramMap={}),
            tree.rate,
        )
        for tree_id, tree in enumerate(trees)
    ]
    nodes = [
        (tree_id, node)
        for tree_id, tree in enumerate(trees)
        for node in _serialise_subtree(tree.nodes)
    ]
    create_local_dataframe(spark, [(model_metadata,)], "value string").write.text(
        f"{folder}/metadata"
    )
    create_local_dataframe(
        spark, tree_metadata, "treeID int, metadata string, weights double"
    ).write.parquet(f"{folder}/treesMetadata")
    create_local_dataframe(spark, nodes, _SAVED_NODE_SCHEMA).write.parquet(
        f"{folder}/data"
    )
    return GBTClassificationModel.load(folder)


def _serialise_subtree(
    nodes: Sequence[_Node], node_idx: int = 0, start_id: int = 0
) -> list[tuple]:
    """Serialise the subtree at `node_idx` with preorder IDs from `start_id`. Variances and row counts aren't kept."""
    node = nodes[node_idx]
    descendants = []
    child_ids = []
    for child in node.children:
        child_ids.append(start_id + 1 + len(descendants))
        descendants += _serialise_subtree(nodes, child, child_ids[-1])
    mean = node.total / node.weight
    split = (node.feature, [node.threshold] if child_ids else [], -1)
    impurity_stats = [node.weight, node.total, node.total * mean]
    return [
        (
            start_id,
            mean,
            0.0,
            impurity_stats,
            -1,
            node.gain,
            *(child_ids or (-1, -1)),
            split,
        ),
        *descendants,
    ]


def _grow_tree(
    root: np.ndarray, histogram_fn: Callable[..., np.ndarray], depth: int
) -> list[_Node]:
    """Grow one tree level by level. Each histogram holds weights, target totals and row counts by feature and bin."""
    nodes, level = [_Node(*root[:, 0].sum(axis=1).tolist())], {0: root}
    for remaining in reversed(range(depth)):
        for node_idx, histogram in level.items():
            _split_node(nodes, node_idx, histogram, root[0])
        parents = [node_idx for node_idx in level if nodes[node_idx].children]
        if not parents or not remaining:
            break
        siblings = [
            sorted(nodes[node_idx].children, key=lambda child: nodes[child].rows)
            for node_idx in parents
        ]
        parent_level, level = level, {}
        for node_idx, (small, large), histogram in zip(
            parents, siblings, histogram_fn(nodes, [small for small, _ in siblings])
        ):
            level |= {small: histogram, large: parent_level[node_idx] - histogram}
    return nodes


def _split_node(
    nodes: list[_Node], node_idx: int, histogram: np.ndarray, root_weights: np.ndarray
) -> None:
    """Apply the split with the largest variance reduction, if any, to the node at `node_idx`. Mutates `nodes`."""
    node = nodes[node_idx]
    left = histogram.cumsum(axis=2)
    right = left[:, :, -1:] - left
    with np.errstate(invalid="ignore"):
        gains = (
            left[0]
            * right[0]
            * ((left[1] / left[0] - right[1] / right[0]) / node.weight) ** 2
        )
    gains[np.isnan(gains)] = 0
    feature, split_bin = divmod(int(gains.argmax()), gains.shape[1])
    if gains[feature, split_bin] > _MIN_GAIN:
        # Place the threshold halfway to the next bin that is non-empty in the training set.
        gap = 1 + int(np.flatnonzero(root_weights[feature, split_bin + 1 :])[0])
        children = len(nodes), len(nodes) + 1
        nodes[node_idx] = _Node(
            *node[:3],
            children,
            feature,
            split_bin + gap / 2,
            float(gains[feature, split_bin]),
        )
        nodes += [
            _Node(*side[:, feature, split_bin].tolist()) for side in (left, right)
        ]


def _histograms(
    blocks: RDD,
    targets: _Targets,
    shape: tuple[int, int],
    nodes: Sequence[_Node],
    wanted: Sequence[int],
) -> np.ndarray:
    """Compute the histograms of the `wanted` leaves in one pass, or the root histogram if `nodes` is empty."""
    partial_histograms = blocks.mapPartitions(
        partial(_build_histograms, targets, shape, nodes, wanted)
    )
    if (tasks := blocks.getNumPartitions()) > MAX_TASKS_COLLECTED:
        partial_histograms = partial_histograms.reduceByKey(
            np.add, math.ceil(len(wanted) * min(tasks / 200, 1))
        )
    sums = np.zeros((len(wanted), 3, *shape))
    for leaf_pos, compressed in partial_histograms.mapValues(_compress).collect():
        sums[leaf_pos] += _decompress(compressed, sums[leaf_pos].shape)
    negatives, positives, totals = sums.swapaxes(0, 1)
    weights = negatives * targets.weights[0] + positives * targets.weights[1]
    return np.stack([weights, totals * targets.unit, negatives + positives], axis=1)


def _compress(sums: np.ndarray) -> bytes:
    """Byte-shuffle and compress integer sums. Grouping bytes by significance lets the high bytes compress very well."""
    return pa.compress(
        sums.astype(np.int64).reshape(-1, 1).view(np.uint8).T.tobytes(),
        "zstd",
        asbytes=True,
    )


def _decompress(compressed: bytes, shape: tuple[int, ...]) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(compressed, 8 * math.prod(shape), "zstd"), np.uint8
    ).reshape(8, -1)
    return byte_planes.T.copy().view(np.int64).reshape(shape)


def _build_histograms(
    targets: _Targets,
    shape: tuple[int, int],
    nodes: Sequence[_Node],
    wanted: Sequence[int],
    blocks: Iterable[_Block],
) -> Iterator[tuple[int, np.ndarray]]:
    """Aggregate a partition's negative count, positive count and target total by `wanted` leaf, feature and bin."""
    _settle_worker()
    width = shape[1]
    sums = np.zeros((len(wanted), 3, *shape))
    if nodes:
        for leaf_pos, block in _group_rows_by_leaf(nodes, wanted, blocks):
            # Complex values give both aggregates in one scan: real parts sum the targets, imaginary parts count rows.
            complex_sums = _sum_by_bin(block.bins, targets.in_units(block) + 1j, width)
            sums[leaf_pos, block.label] += complex_sums.imag
            sums[leaf_pos, 2] += complex_sums.real
    else:
        for block in blocks:
            sums[0, 2] += _sum_by_bin(block.bins, targets.in_units(block), width)
            if targets.is_first:
                sums[0, block.label] += _sum_by_bin(block.bins, None, width)
    return enumerate(sums)


def _group_rows_by_leaf(
    nodes: Sequence[_Node], wanted: Sequence[int], blocks: Iterable[_Block]
) -> Iterator[tuple[int, _Block]]:
    """Yield (position in `wanted`, block) pairs with each leaf's rows, rebatched to about the input block size."""
    buffers, sizes = defaultdict(list), Counter()

    def flush(leaf_pos: int, label: int) -> tuple[int, _Block]:
        del sizes[leaf_pos, label]
        return leaf_pos, _Block(
            label,
            *(
                np.concatenate(parts, axis=-1)
                for parts in zip(*buffers.pop((leaf_pos, label)))
            ),
        )

    for label, bins, margins in blocks:
        leaves = _assign_leaves(nodes, bins)
        for leaf_pos, node_idx in enumerate(wanted):
            if len(rows := np.flatnonzero(leaves == node_idx)):
                buffers[leaf_pos, label].append(
                    (_take_unchecked(bins, rows), _take_unchecked(margins, rows))
                )
                sizes[leaf_pos, label] += len(rows)
                if sizes[leaf_pos, label] >= len(margins):
                    yield flush(leaf_pos, label)
    yield from (flush(*key) for key in list(buffers))


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Take `indices`, which must be valid, along the last axis. Wrap mode is twice as fast as bounds checking."""
    return values.take(indices, axis=-1, mode="wrap")


def _settle_worker() -> None:
    """Exclude loaded libraries from the garbage collection after each task, which can take longer than the pass."""
    if len(gc.get_objects()) > _MAX_OBJECTS_SEARCHED:
        gc.collect()
        gc.freeze()


def _sum_by_bin(bins: np.ndarray, amounts: np.ndarray | None, width: int) -> np.ndarray:
    """Sum `amounts` (or count rows, if None) by feature and bin. One joint histogram gives the sums of two features."""

    def accumulate(indices: np.ndarray, size: int) -> np.ndarray:
        if not is_complex:
            return np.bincount(indices, amounts, size)
        histogram = np.zeros(size, complex)
        np.add.at(histogram, indices.astype(np.intp), amounts)
        return histogram

    n_paired = len(bins) // 2 * 2 if width**2 < min(bins.shape[1], 1 << 16) else 0
    is_complex, sums = np.iscomplexobj(amounts), []
    for first, second in zip(bins[:n_paired:2], bins[1::2]):
        joint_histogram = accumulate(
            first * np.uint16(width) + second, width**2
        ).reshape(width, width)
        sums += joint_histogram.sum(axis=1), joint_histogram.sum(axis=0)
    return np.array(
        [*sums, *(accumulate(unpaired, width) for unpaired in bins[n_paired:])]
    )


def _assign_leaves(
    nodes: Sequence[_Node], bins: np.ndarray, node_idx: int = 0
) -> np.ndarray:
    """Return each row's leaf index under `node_idx`. Branchless byte arithmetic is far faster than per-row branches."""
    node = nodes[node_idx]
    if not node.children:
        return np.min_scalar_type(len(nodes)).type(node_idx)
    goes_right = (bins[node.feature] > int(node.threshold)).view(np.uint8)
    left, right = (_assign_leaves(nodes, bins, child) for child in node.children)
    # Sibling leaves have consecutive node indices.
    if not left.ndim and not right.ndim:
        return left + goes_right
    leaves = goes_right * (left ^ right)
    leaves ^= left
    return leaves


def _update_margins(trees: Sequence[_Tree], block: _Block) -> _Block:
    """Return `block` with the predictions of `trees` added to a copy of its margins."""
    margins = block.margins.copy()
    for nodes, rate in trees:
        margin_deltas = np.array([node.total / node.weight * rate for node in nodes])
        margins += _take_unchecked(
            margin_deltas, _assign_leaves(nodes, block.bins).astype(np.intp)
        )
    return block._replace(margins=margins)


def _pieces(
    edges: BinEdges, tasks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin each batch's rows and serialise them into one binary chunk per task and label."""
    hash_factors = np.random.default_rng(0).integers(
        1 << 32, size=len(edges), dtype=np.uint32
    )
    for batch in filter(len, batches):
        labels = batch["label"].to_numpy(zero_copy_only=False)
        if not np.isin(labels, (0, 1)).all():
            raise ValueError("Every training row must have the label 0 or 1.")
        bins = bin_matrix(batch["values"], edges)
        keys = (2 * ((bins @ hash_factors >> 8) % tasks) + labels).astype(np.int32)
        order = np.argsort(keys)
        keys, starts = np.unique(keys[order], return_index=True)
        chunks = np.split(bins[order], starts[1:])
        yield pa.record_batch(
            {
                "task": keys // 2,
                "label": keys % 2,
                "bins": [chunk.tobytes() for chunk in chunks],
            }
        )


def _build_blocks(edges: BinEdges, pieces: Iterable[Row]) -> Iterator[_Block]:
    bin_dtype = np.min_scalar_type(max_bin_index(edges))
    buffers = (bytearray(), bytearray())
    row_size = len(edges) * bin_dtype.itemsize
    # Keep a block, including its margins, just under a power of two, since the JVM would round a large array up to one.
    block_size = min(BLOCK_ROWS, math.ceil(BLOCK_BYTES / (row_size + 8))) * row_size

    def pop_block(label: int) -> _Block:
        rows = np.frombuffer(buffers[label][:block_size], bin_dtype).reshape(
            -1, len(edges)
        )
        del buffers[label][:block_size]
        return _Block(label, rows.T.copy(), np.zeros(len(rows)))

    for _, label, bins in pieces:
        buffers[label].extend(bins)
        while len(buffers[label]) >= block_size:
            yield pop_block(label)
    yield from (pop_block(label) for label in (0, 1) if buffers[label])
