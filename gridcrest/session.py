"""Spark session setup, shared cluster storage and execution helpers."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_BROADCAST_ROWS = 500_000
HOURS_PER_TASK = 1_000_000

# These settings only improve performance; they don't affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.files.openCostInBytes": "262144",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. `master` defaults to the value from spark-submit."""
    builder = SparkSession.builder.appName("gridcrest")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL `settings` for the duration of a block."""
    previous = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        folder = tempfile.mkdtemp(prefix="gridcrest-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_job_folder(
    spark: SparkSession, job_name: str, output_dir: str | None = None
) -> str:
    """Return the job's output path: `output_dir` if set, otherwise a unique path under the shared folder."""
    return output_dir or f"{get_shared_folder(spark)}/{job_name}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet, which is much smaller than a `checkpoint` and supports column pruning."""
    folder = resolve_job_folder(rows.sparkSession, "stored_rows")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Checkpoint a narrow join input and broadcast it if it has at most `max_rows` rows.

    Broadcasting avoids shuffling the other side. Larger inputs use a sort-merge join, where AQE handles skewed keys.
    """
    checkpointed = checkpoint(rows)
    return (
        broadcast(checkpointed)
        if checkpointed.count() <= max_rows
        else checkpointed.hint("merge")
    )


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type).coalesce(1)


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by `key` to one partition per core if it has fewer partitions than cores.

    Downloads compress so well that a single split can take minutes to parse. Large scans are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, key) if df.rdd.getNumPartitions() < cores else df


def estimate_num_partitions(spark: SparkSession, n_hours: int) -> int:
    """Estimate the partition count needed to sort `n_hours` hourly values in memory, with at least one per core.

    AQE sizes partitions by compressed bytes, which understates the size of highly compressible hourly data.
    """
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(n_hours / HOURS_PER_TASK)
    )


def run_in_parallel(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Sequence[Item],
    max_workers: int | None = None,
) -> list[Result]:
    """Run the Spark jobs of `func(item)` concurrently for a few items and return the results in input order."""
    with ThreadPoolExecutor(max_workers=max_workers or len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
