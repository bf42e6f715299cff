"""The peak classifier: class-weighted gradient-boosted trees, pooled over all series."""

from __future__ import annotations

import math
import re
import uuid
from collections import ChainMap, Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import groupby

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count_if, expr, when

from gridcrest.functions.hour_arrays import hours_or_blank
from gridcrest.functions.parsing import evaluate_once
from gridcrest.operators.binning import (
    BinEdges,
    TrainingSplit,
    bin_indices,
    find_edges,
    find_split_edges,
    downsample_by_label,
)
from gridcrest.operators.boosting import (
    MAX_TASKS_COLLECTED,
    build_binned_blocks,
    boost,
    to_mllib_model,
)
from gridcrest.operators.features import feature_expressions
from gridcrest.session import run_in_parallel, create_local_dataframe, get_shared_folder
from gridcrest.sources.folders import Folder, VersionLog

DECISION_THRESHOLD = 0.5

# Boosting runs one Spark job per tree level. Tasks should be large enough to justify the scheduling overhead, and
# small enough for their rows to stay cached. A cell is one feature of one row, and takes one byte.
_MIN_CELLS_PER_TASK = 1_000_000
_TARGET_CELLS_PER_TASK = 32_000_000
_MAX_CELLS_PER_TASK = 128_000_000
_CACHED_CELLS_PER_CORE = 200_000_000
_ROW_OVERHEAD_CELLS = 8


class SingleClassError(ValueError):
    """Raised when the data has no peak rows or no non-peak rows."""


class FeatureMismatchError(ValueError):
    """Raised when a table's features differ from those the model was trained on."""


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. Peaks lie in the far tail of a feature, so `bins` is higher than usual.

    Each tree level takes one pass over the data. `max_rows` downsamples the pooled classifier's training data to at
    most roughly that many rows, with half the limit allotted to each class. By default, all rows are used.
    """

    trees: int = 75
    depth: int = 4
    learning_rate: float = 0.3
    seed: int = 26
    bins: int = 64
    max_rows: int | None = None


OUTLOOK_SETTINGS = BoostingSettings()
DAILY_VALIDATION_SETTINGS = BoostingSettings(trees=40, depth=6, learning_rate=0.21)


@dataclass(frozen=True)
class ClassCounts:
    positives: int = 0
    negatives: int = 0

    def __add__(self, other: ClassCounts) -> ClassCounts:
        return ClassCounts(
            self.positives + other.positives, self.negatives + other.negatives
        )

    @property
    def rows(self) -> int:
        return self.positives + self.negatives

    @property
    def has_both(self) -> bool:
        return self.positives > 0 and self.negatives > 0

    @property
    def positive_weight(self) -> float:
        """The class weight that balances the rare positive (peak) class against the negative class."""
        return self.negatives / self.positives

    def require_both(self, subject: str) -> None:
        if not self.has_both:
            raise SingleClassError(
                f"{subject} must hold both classes, but has {self.positives} peak and {self.negatives} ordinary rows."
            )


def _label_counts() -> list[Column]:
    """Return aggregate expressions that count the `positives` and `negatives` in the `label` column."""
    return [
        count_if(col("label") == 1).alias("positives"),
        count_if(col("label") == 0).alias("negatives"),
    ]


def count_classes(rows: DataFrame) -> ClassCounts:
    return ClassCounts(*rows.agg(*_label_counts()).first())


def count_classes_by(rows: DataFrame, group: Column | str) -> dict[object, ClassCounts]:
    """Collect class counts by a low-cardinality `group`, such as fold or year."""
    return {
        key: ClassCounts(*counts)
        for key, *counts in rows.groupBy(group).agg(*_label_counts()).collect()
    }


def class_weight(positive_weight: float) -> Column:
    return when(col("label") == 1, positive_weight).otherwise(1.0)


def with_prediction(scored: DataFrame) -> DataFrame:
    """Derive `prediction` and `p0` from the peak probability `p1`."""
    return scored.withColumns(
        {
            "prediction": (col("p1") > DECISION_THRESHOLD).cast("int"),
            "p0": 1 - col("p1"),
        }
    )


@dataclass(frozen=True)
class PeakClassifier:
    """A fitted ensemble and the metadata needed to validate and score new data."""

    trees: GBTClassificationModel
    features: tuple[str, ...]
    edges: BinEdges
    settings: BoostingSettings
    positive_weight: float

    def score(self, rows: DataFrame) -> DataFrame:
        """Add `p1`, `prediction` and `p0`. `rows` must contain the model's features, in the same order."""
        bins = bin_indices(feature_array(rows, self.features), self.edges)
        scored = self.trees.transform(
            rows.withColumn("features", evaluate_once(array_to_vector(bins)))
        )
        return with_prediction(
            scored.select(
                *rows.columns, vector_to_array(col("probability"))[1].alias("p1")
            )
        )

    def splits(self) -> Counter[str]:
        """Count the tree nodes that split on each feature. This measures split frequency, not gain."""
        return Counter(
            self.features[int(i)]
            for i in re.findall(r"If \(feature (\d+) ", self.trees.toDebugString)
        )


def rank_features(
    spark: SparkSession, features: Sequence[str], splits: Counter[str]
) -> DataFrame:
    """Rank `features` by descending split count, breaking ties by name."""
    ranked = sorted(features, key=lambda name: (-splits[name], name))
    rows = [
        (name, splits[name], splits[name] / max(splits.total(), 1), rank)
        for rank, name in enumerate(ranked, 1)
    ]
    return create_local_dataframe(
        spark,
        rows,
        "feature string, n_splits bigint, share double, importance_rank int",
    )


@dataclass(frozen=True)
class Training:
    """The inputs for fitting one model. `positive_weight` defaults to the negative-to-positive ratio in `counts`.

    Bin edges are computed from the rows unless `edges` is provided.
    """

    rows: DataFrame
    counts: ClassCounts
    settings: BoostingSettings
    positive_weight: float | None = None
    edges: BinEdges | None = None

    def is_start_of(self, other: Training) -> bool:
        """Return whether this training's trees are a strict prefix of those that `other` produces."""
        extended = replace(
            self, settings=replace(self.settings, trees=other.settings.trees)
        )
        return (
            self.rows is other.rows
            and 0 < self.settings.trees < other.settings.trees
            and extended == other
        )


@dataclass(frozen=True)
class GroupedRows:
    """Materialized rows with a low-cardinality group column, such as fold or year, used to build training splits."""

    rows: DataFrame
    group: str
    counts: Mapping[int, ClassCounts]

    @classmethod
    def by(cls, rows: DataFrame, group: str) -> GroupedRows:
        return cls(rows, group, count_classes_by(rows, group))

    def counts_without(self, held_out: Collection[int] = ()) -> ClassCounts:
        return sum(
            (counts for group, counts in self.counts.items() if group not in held_out),
            ClassCounts(),
        )

    def trainings(
        self,
        splits: Sequence[Collection[int]],
        features: Sequence[str],
        settings: BoostingSettings,
    ) -> list[Training]:
        """Build one `Training` per set of held-out groups in `splits`, computing all their bin edges together."""
        if not splits:
            return []
        sizes = [self.counts_without(held_out) for held_out in splits]
        group = col(self.group)
        examples = self.rows.select(
            feature_array(self.rows, features).alias("values"),
            "label",
            group.alias("group"),
        )
        specs = [
            TrainingSplit(held_out, (counts.negatives, counts.positives))
            for held_out, counts in zip(splits, sizes)
        ]
        return [
            Training(
                self.rows.filter(~group.isin(list(held_out))),
                counts,
                settings,
                edges=edges,
            )
            for held_out, counts, edges in zip(
                splits, sizes, find_split_edges(examples, specs, settings.bins)
            )
        ]


def fit_classifier(
    rows: DataFrame,
    features: Sequence[str],
    settings: BoostingSettings = OUTLOOK_SETTINGS,
) -> PeakClassifier:
    """Train on all of `rows`. The input is scanned several times, so it should be stored or checkpointed."""
    [model] = fit_classifiers([Training(rows, count_classes(rows), settings)], features)
    return model


def fit_classifiers(
    trainings: Sequence[Training], features: Sequence[str]
) -> list[PeakClassifier]:
    """Fit several models in parallel, limiting concurrency so that their training data fits in executor memory.

    Cluster size affects only parallelism: each model depends solely on its rows and settings. A model that differs
    from another only by having fewer trees reuses the larger model's first trees.
    """
    if not trainings:
        return []
    for training in trainings:
        training.counts.require_both("Training data")
    spark = trainings[0].rows.sparkSession
    # Long fits checkpoint to truncate lineage, so the checkpoint directory must be set before they run concurrently.
    get_shared_folder(spark)
    largest_first = sorted(
        range(len(trainings)), key=lambda index: -trainings[index].settings.trees
    )
    shared_fits: dict[int, list[int]] = {}
    for index in largest_first:
        fit_index = next(
            (
                other
                for other in shared_fits
                if trainings[index].is_start_of(trainings[other])
            ),
            index,
        )
        shared_fits.setdefault(fit_index, []).append(index)
    max_cells = max(_estimate_cells(training, features) for training in trainings)
    cores = spark.sparkContext.defaultParallelism
    workers = min(len(shared_fits), max(cores * _CACHED_CELLS_PER_CORE // max_cells, 1))

    def fit(fit_index: int) -> dict[int, PeakClassifier]:
        tree_counts = [
            trainings[index].settings.trees for index in shared_fits[fit_index]
        ]
        return dict(
            zip(
                shared_fits[fit_index],
                _fit(
                    trainings[fit_index],
                    features,
                    math.ceil(cores / workers),
                    tree_counts,
                ),
            )
        )

    models = ChainMap(*run_in_parallel(spark, fit, list(shared_fits), workers))
    return [models[index] for index in range(len(trainings))]


class ModelStore:
    """A versioned store of classifiers in a folder. A model becomes current only after it is fully written."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._log = VersionLog(self._folder)

    def version(self) -> int:
        """Return the current model version, or 0 if no model has been saved."""
        return self._log.version()

    def save(self, model: PeakClassifier) -> None:
        version = self.version()
        location = f"trees/{uuid.uuid4().hex}"
        model.trees.save(f"{self._folder.path}/{location}")
        record = {
            "trees": location,
            "features": model.features,
            "edges": model.edges,
            "settings": asdict(model.settings),
            "positive_weight": model.positive_weight,
        }
        self._log.commit(record, after=version)

    def load(self, version: int | None = None) -> PeakClassifier:
        record = self._log.read(version or self.version())
        if not record:
            raise FileNotFoundError(f"No model has been saved at {self._folder.path}.")
        return PeakClassifier(
            GBTClassificationModel.load(f"{self._folder.path}/{record['trees']}"),
            tuple(record["features"]),
            record["edges"],
            BoostingSettings(**record["settings"]),
            record["positive_weight"],
        )


def feature_columns(rows: DataFrame, features: Sequence[str]) -> list[str]:
    """Return the columns containing `features`, validating names and order. An hour array counts as 24 features."""
    features_by_column = {
        name: [name] if name in features else list(feature_expressions([name]))
        for name in rows.columns
    }
    columns = [
        name
        for name in rows.columns
        if set(features_by_column[name]).issubset(features)
    ]
    present = [name for column in columns for name in features_by_column[column]]
    if present != list(features):
        missing = [name for name in features if name not in present]
        reason = (
            f"lacks the features {missing}"
            if missing
            else "has its features in another order"
        )
        raise FeatureMismatchError(f"The table {reason}; it doesn't match the model.")
    return columns


def feature_array(rows: DataFrame, features: Sequence[str]) -> Column:
    """Assemble `features` into one array of doubles, validating their names and order in `rows`.

    Hour arrays are concatenated whole, which is several times faster than extracting each element.
    """
    arrays = []
    for is_scalar, names in groupby(
        feature_columns(rows, features), lambda name: name in features
    ):
        if is_scalar:
            arrays.append(
                expr(f"array({', '.join(f'double(`{name}`)' for name in names)})")
            )
        else:
            arrays += map(hours_or_blank, names)
    return concat(*arrays) if len(arrays) > 1 else arrays[0]


def _fit(
    training: Training, features: Sequence[str], cores: int, tree_counts: Sequence[int]
) -> list[PeakClassifier]:
    """Fit one ensemble and return a model of its first n trees for each n in `tree_counts`."""
    counts = training.counts
    settings = training.settings
    positive_weight = training.positive_weight or counts.positive_weight
    rows = training.rows.select(
        feature_array(training.rows, features).alias("values"), "label"
    )
    class_sizes = counts.negatives, counts.positives
    edges = training.edges or find_edges(rows, class_sizes, settings.bins)
    if settings.max_rows:
        fractions = [min(settings.max_rows / 2 / size, 1.0) for size in class_sizes]
        rows, positive_weight = (
            downsample_by_label(rows, fractions),
            positive_weight * fractions[0] / fractions[1],
        )
    blocks = build_binned_blocks(
        rows, edges, _task_count(_estimate_cells(training, features), cores)
    )
    trees = boost(
        blocks,
        edges,
        class_sizes,
        positive_weight,
        settings.trees,
        settings.depth,
        settings.learning_rate,
    )
    params = {
        "seed": settings.seed,
        "maxDepth": settings.depth,
        "stepSize": float(settings.learning_rate),
    }
    models = (
        to_mllib_model(rows.sparkSession, trees[:n], len(features), maxIter=n, **params)
        for n in tree_counts
    )
    return [
        PeakClassifier(
            model, tuple(features), edges, replace(settings, trees=n), positive_weight
        )
        for model, n in zip(models, tree_counts)
    ]


def _estimate_cells(training: Training, features: Sequence[str]) -> int:
    n_rows = min(
        training.counts.rows, training.settings.max_rows or training.counts.rows
    )
    return n_rows * (len(features) + _ROW_OVERHEAD_CELLS)


def _task_count(cells: int, cores: int) -> int:
    """Return a task count that keeps all `cores` busy for a whole pass, capped to limit scheduling overhead."""
    max_tasks_without_shuffle = min(
        MAX_TASKS_COLLECTED, math.ceil(cells / _MIN_CELLS_PER_TASK)
    )
    max_tasks = max(
        max_tasks_without_shuffle, math.ceil(cells / _TARGET_CELLS_PER_TASK)
    )
    return min(max_tasks, cores * math.ceil(cells / _MAX_CELLS_PER_TASK / cores))
