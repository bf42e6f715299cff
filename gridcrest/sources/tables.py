"""Output tables with atomic commits.

Spark's overwrite modes delete old files before the new ones are in place, so an interrupted job loses data.
They also can't overwrite a table that the same job reads. Instead, each change is written to a new folder,
and a manifest listing the table's folders is then committed. Concurrent writers are not supported.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, month, when, year
from pyspark.sql.types import StructType

from gridcrest.session import broadcast_if_small
from gridcrest.sources.folders import Folder, VersionLog

_FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {"header": "true", "enforceSchema": "false", "mode": "FAILFAST"},
}
_PARTITION_COLUMN = "part"

# Number of segments, excluding the latest batch, at which a partition is compacted into one segment.
MERGE_WIDTH = 16
_COMPACTED = -1

MergeFunction = Callable[[DataFrame], DataFrame]


class _Segment(NamedTuple):
    """A folder of data files for one partition of one write."""

    folder: str
    partition: str | None
    batch: int | None


class Table:
    """A Parquet or CSV table that supports overwrite, append and partition-level upsert.

    `partition_by` must produce simple, low-cardinality, non-null values, such as months. If `schema` is omitted,
    the schema of the written data is used, so `Table(spark, path).read()` opens any table. With `merges_once`,
    compaction skips previously compacted segments, so each appended row is written at most twice.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        partition_by: Column | None = None,
        file_format: str = "parquet",
        order_by: str = _PARTITION_COLUMN,
        merges_once: bool = False,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._log = VersionLog(self._folder)
        self._schema = StructType.fromDDL(schema) if schema else None
        self._partition = None if partition_by is None else partition_by.cast("string")
        self._format = file_format
        self._order = order_by
        self._merges_once = merges_once

    def version(self) -> int:
        """Return the number of commits, or 0 if the table has never been written."""
        return self._log.version()

    def holds_batch(self, batch: int) -> bool:
        return any(
            segment.batch == batch
            for segment in _pieces(self._log.read(self.version()))
        )

    def read(
        self, partitions: Collection[str] | None = None, batch: int | None = None
    ) -> DataFrame:
        """Read the current snapshot, optionally filtered by partition or batch. Later commits don't affect it."""
        manifest = self._log.read(self.version())
        if not manifest and self._schema is None:
            raise FileNotFoundError(
                f"No table has been written at {self._folder.path}."
            )
        segments = [
            segment for segment in _pieces(manifest) if batch in (None, segment.batch)
        ]
        return self._load(
            manifest,
            [
                segment
                for segment in segments
                if partitions is None or segment.partition in partitions
            ],
        )

    def overwrite(self, df: DataFrame) -> Self:
        """Replace the entire table with `df`."""
        self._commit(df, outdated=lambda segment: True)
        return self

    def append(
        self, df: DataFrame, batch: int | None, merge_fn: MergeFunction = lambda df: df
    ) -> None:
        """Append a numbered batch. Rewriting the latest batch replaces its rows, so retries are idempotent.

        A single job compacts the earlier batches of fragmented partitions using `merge_fn`, keeping the manifest small.
        """
        self._commit(
            df,
            outdated=lambda segment: batch is not None and segment.batch == batch,
            batch=batch,
        )
        excluded_batches = {batch, _COMPACTED} if self._merges_once else {batch}
        if to_compact := _find_segments_to_compact(
            manifest := self._log.read(self.version()), excluded_batches
        ):
            self._commit(
                merge_fn(self._load(manifest, to_compact)),
                outdated=to_compact.__contains__,
                batch=_COMPACTED,
            )

    def keep_partitions(self, partitions: Collection[str]) -> None:
        """Drop every partition not listed in `partitions` from the table."""
        version = self.version()
        manifest = self._log.read(version)
        retained_segments = [
            segment for segment in _pieces(manifest) if segment.partition in partitions
        ]
        if retained_segments != _pieces(manifest):
            self._log.commit({**manifest, "pieces": retained_segments}, after=version)

    def upsert(self, updates: DataFrame, merge_fn: MergeFunction) -> set[str]:
        """Upsert `updates`, rewriting only the affected partitions and returning their values.

        `merge_fn` reduces existing and new rows to one row per key. `updates` is read twice, so materialize it first.
        """
        return self._rewrite(
            updates,
            lambda existing_df: merge_fn(
                existing_df.unionByName(self.conform(updates))
            ),
        )

    def replace_groups(self, updates: DataFrame, keys: Sequence[str]) -> set[str]:
        """Replace all existing rows for each key in `updates`. Each key must belong to a single partition."""
        updated_keys = broadcast_if_small(updates.select(*keys).distinct())
        return self._rewrite(
            updates,
            lambda existing_df: existing_df.join(
                updated_keys, list(keys), "left_anti"
            ).unionByName(self.conform(updates)),
        )

    def current_folders(self) -> list[str]:
        return [
            f"{self._folder.path}/{segment.folder}"
            for segment in _pieces(self._log.read(self.version()))
        ]

    def obsolete_folders(self) -> list[str]:
        """Return folders referenced only by earlier versions. Deleting them is left to a retention job."""
        *previous_manifests, current_manifest = (
            self._log.read(version) for version in range(self.version() + 1)
        )
        obsolete = {
            segment for manifest in previous_manifests for segment in _pieces(manifest)
        } - set(_pieces(current_manifest))
        return sorted(f"{self._folder.path}/{segment.folder}" for segment in obsolete)

    def conform(self, df: DataFrame) -> DataFrame:
        """Conform `df` to the table's declared schema, if any."""
        return df.to(self._schema) if self._schema else df

    def _load(self, manifest: dict, segments: Sequence[_Segment]) -> DataFrame:
        schema = self._schema or StructType.fromJson(manifest["schema"])
        if not segments:
            return self._spark.createDataFrame([], schema).limit(0)
        paths = [f"{self._folder.path}/{segment.folder}" for segment in segments]
        options = _FORMAT_OPTIONS[manifest["format"]]
        return self._spark.read.load(
            paths, manifest["format"], schema, recursiveFileLookup="true", **options
        )

    def _rewrite(
        self, updates: DataFrame, apply_updates: Callable[[DataFrame], DataFrame]
    ) -> set[str]:
        if not self.version():
            return self._commit(
                apply_updates(self.conform(updates).limit(0)),
                outdated=lambda segment: False,
            )
        affected_partitions = {
            value for (value,) in updates.select(self._partition).distinct().collect()
        }
        if affected_partitions:
            self._commit(
                apply_updates(self.read(affected_partitions)),
                outdated=lambda segment: segment.partition in affected_partitions,
            )
        return affected_partitions

    def _commit(
        self,
        df: DataFrame,
        outdated: Callable[[_Segment], bool],
        batch: int | None = None,
    ) -> set[str]:
        version = self.version()
        df = self.conform(df)
        new_segments = [
            _Segment(folder, partition, batch) for folder, partition in self._write(df)
        ]
        retained_segments = [
            segment
            for segment in _pieces(self._log.read(version))
            if not outdated(segment)
        ]
        manifest = {
            "format": self._format,
            "schema": df.schema.jsonValue(),
            "pieces": retained_segments + new_segments,
        }
        self._log.commit(manifest, after=version)
        return {segment.partition for segment in new_segments}

    def _write(self, df: DataFrame) -> list[tuple[str, str | None]]:
        folder = f"data/{uuid.uuid4().hex}"
        path = f"{self._folder.path}/{folder}"
        options = _FORMAT_OPTIONS[self._format]
        if self._partition is None:
            df.write.options(**options).save(path, self._format)
            return [(folder, None)]
        partitioned_df = self._arrange(
            df.withColumn(_PARTITION_COLUMN, self._partition)
        )
        partitioned_df.write.options(**options).save(
            path, self._format, partitionBy=_PARTITION_COLUMN
        )
        prefix = f"{_PARTITION_COLUMN}="
        partition_dirs = [
            name for name in self._folder.list(folder) if name.startswith(prefix)
        ]
        return [
            (f"{folder}/{name}", name.removeprefix(prefix)) for name in partition_dirs
        ]

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance and sort rows to produce evenly sized files; large partitions are split across tasks."""
        return df.hint("rebalance", _PARTITION_COLUMN).sortWithinPartitions(
            _PARTITION_COLUMN, self._order
        )


class PrepartitionedTable(Table):
    """A table written without a shuffle, for input in which each task covers only a few table partitions."""

    def _arrange(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(_PARTITION_COLUMN, self._order)


class ValidatedTable(Table):
    """A table of accepted and quarantined rows, written in one pass and one commit.

    Rows with a non-null `reason` are quarantined. The two groups are stored in separate partitions.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        validation_status = when(col("reason").isNull(), "accepted").otherwise(
            "quarantine"
        )
        super().__init__(
            spark, path, schema, partition_by=validation_status, merges_once=True
        )

    def accepted(self) -> DataFrame:
        return self.read(["accepted"]).drop("reason", "raw_text")

    def quarantined(self) -> DataFrame:
        return self.read(["quarantine"])

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Skip the shuffle, since each task writes at most two files."""
        return df


def accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed rows that have no rejection `reason`."""
    return parsed_df.filter(col("reason").isNull()).drop("reason", "raw_text")


def month_partition(time_col: str) -> Column:
    """Return a yyyyMM partition value, such as 202507. New data is mostly recent, so it affects few partitions."""
    return year(time_col) * 100 + month(time_col)


def _find_segments_to_compact(
    manifest: dict, excluded_batches: Collection[int | None]
) -> list[_Segment]:
    candidates = [
        segment
        for segment in _pieces(manifest)
        if segment.batch is None or segment.batch not in excluded_batches
    ]
    segment_counts = Counter(segment.partition for segment in candidates)
    return [
        segment
        for segment in candidates
        if segment_counts[segment.partition] >= MERGE_WIDTH
    ]


def _pieces(manifest: dict) -> list[_Segment]:
    return [
        _Segment(folder, partition, batch)
        for folder, partition, batch, *_ in manifest.get("pieces", [])
    ]
