"""Intermediate tables, size-checked broadcasts and global running totals."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    lit,
    octet_length,
    pmod,
    shiftright,
    spark_partition_id,
    to_json,
    xxhash64,
    zeroifnull,
)

from gridcrest.session import resolve_job_folder

MAX_BROADCAST_BYTES = 16 << 20
ROW_OVERHEAD_BYTES = 24
BITMAP_ROWS = 1 << 20


class ScratchSpace:
    """A temporary folder on the cluster's shared storage for intermediate tables, deleted when the `with` block exits.

    The tables survive executor loss. Unlike checkpoints, they have accurate size statistics, which iterative joins
    need. Any result used after the block must be checkpointed inside it.
    """

    def __init__(self, spark: SparkSession, job_name: str):
        self._spark = spark
        self._folder = resolve_job_folder(spark, job_name)
        self._numbers = count()

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info) -> None:
        folder = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        folder.getFileSystem(
            self._spark._jsparkSession.sessionState().newHadoopConf()
        ).delete(folder, True)

    def new_path(self) -> str:
        return f"{self._folder}/{next(self._numbers)}"

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialise `rows` as Parquet and read them back.

        Materialise per-key aggregates before joining them back to their source rows. This gives each side of the
        join its own exchange, which adaptive query execution needs in order to split a skewed key.
        """
        path = self.new_path()
        rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def lookup(self, rows: DataFrame) -> DataFrame:
        """Materialise one side of a join and broadcast it if its measured size is small enough."""
        return broadcast_if_small(self.store(rows))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a stored table if it weighs at most `MAX_BROADCAST_BYTES`, else shuffle it."""
    varlen_cols = [name for name, dtype in df.dtypes if dtype in ("string", "binary")]
    varlen_cols += [
        to_json(name)
        for name, dtype in df.dtypes
        if dtype.startswith(("array", "map", "struct"))
    ]
    fixed_bytes = lit(ROW_OVERHEAD_BYTES + 8 * len(df.columns))
    row_bytes = sum(
        (zeroifnull(octet_length(column)) for column in varlen_cols), fixed_bytes
    )
    estimated_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return broadcast(df) if estimated_bytes <= MAX_BROADCAST_BYTES else df.hint("merge")


def prefilter_by_bitmap(
    rows: DataFrame, join_keys: DataFrame, key_col: str
) -> DataFrame:
    """Use a hash bitmap to drop `rows` whose `key_col` is definitely not in `join_keys` before a shuffle join.

    The bitmap is capped at `BITMAP_ROWS` 64-bit rows to bound the broadcast size. More keys only raise the
    false-positive rate.
    """
    key_hash = xxhash64(key_col)
    bucket = pmod(shiftright(key_hash, 6), lit(BITMAP_ROWS))
    bit = pmod(key_hash, lit(64)).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit)
    bitmap = join_keys.groupBy(bucket.alias("bitmap_row")).agg(
        bit_or(bit_mask).alias("bits")
    )
    return rows.join(
        broadcast(bitmap),
        (bucket == col("bitmap_row")) & (getbit("bits", bit) == 1),
        "left_semi",
    )


def running_totals(
    rows: DataFrame, order_by: Sequence[str], scratch: ScratchSpace, **amounts: Column
) -> DataFrame:
    """Add an inclusive global cumulative sum for each amount. `order_by` must define a total ordering.

    Each range partition is summed in its own task, then offset by the totals of the preceding partitions.
    The offsets have one row per shuffle partition, which bounds their unpartitioned window and broadcast size.
    """
    partitioned = rows.withColumns(amounts).repartitionByRange(*order_by)
    partitioned = scratch.store(
        partitioned.withColumn("range_no", spark_partition_id())
    )
    offset_window = Window.orderBy("range_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset_cols = {name: f"{name}_shift" for name in amounts}
    partition_offsets = partitioned.groupBy("range_no").agg(
        *(
            zeroifnull(F.sum(F.sum(name)).over(offset_window)).alias(offset)
            for name, offset in offset_cols.items()
        )
    )
    running_window = (
        Window.partitionBy("range_no")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(broadcast(partition_offsets), "range_no")
        .withColumns(
            {
                name: col(offset) + F.sum(name).over(running_window)
                for name, offset in offset_cols.items()
            }
        )
        .drop("range_no", *offset_cols.values())
    )
