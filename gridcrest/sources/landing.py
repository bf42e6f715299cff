"""Read and write landing folders of raw downloads, regardless of file name, age or nesting depth.

Download metadata is encoded in the path as `column=value`, for example
`report_year=2025/series_id=17/fetched_at=2025-07-15T09_00_00/demand.csv`. A missing `fetched_at` defaults to the
file's modification time, which copying may change. A missing ID is derived from the fetch time and the path.
A file with `fetched_at` in its path therefore keeps its ID when rewritten; only its `revision` changes.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    translate,
    try_element_at,
    xxhash64,
)
from pyspark.sql.types import StructType

from gridcrest.functions.clock import to_utc_ntz, timestamp_ntz_literal
from gridcrest.sources.file_scan import scan_files, stream_files
from gridcrest.sources.folders import Folder

MAX_PUSHDOWN_FILES = 20_000

_FILE_COLUMNS = ("file_name", "fetched_at", "body")


def read_landed_files(
    spark: SparkSession,
    folder: str,
    schema: str,
    glob: str = "*",
    years: range | None = None,
) -> DataFrame:
    """Read each file under `folder` whose name matches `glob` as one row with the given download `schema`.

    Report folders outside `years` are skipped. If the schema includes them, `path` holds the path relative to `folder`
    and `revision` holds a hash of the file's length and modification time. Filters on any column except `body` are
    pushed down to the file listing, so Spark does not open the non-hidden files they exclude.
    """
    files = scan_files(spark, folder, glob)
    if years:
        files = files.filter(
            ~col("path").rlike(
                rf"/report_(year|month)=(?!{'|'.join(map(str, years))})\d{{4}}"
            )
        )
    return _to_download_schema(files, schema)


def stream_landed_files(
    spark: SparkSession, folder: str, schema: str, glob: str = "*"
) -> DataFrame:
    """Stream `folder` using `stream_files`, with the same output columns as `read_landed_files`."""
    return _to_download_schema(stream_files(spark, folder, glob), schema)


def filter_files(files: DataFrame, file_keys: DataFrame) -> DataFrame:
    """Semi-join `files` to `file_keys`, a materialized table with at least `file_id` and `fetched_at`.

    A join alone would read every file body, so up to `MAX_PUSHDOWN_FILES` IDs are also pushed down to the file listing.
    Above that limit, the earliest fetch time is pushed down instead.
    """
    file_ids = [
        str(file_id)
        for (file_id,) in file_keys.select("file_id")
        .limit(MAX_PUSHDOWN_FILES + 1)
        .collect()
    ]
    if len(file_ids) <= MAX_PUSHDOWN_FILES:
        pushdown_filter = expr(f"file_id IN ({', '.join(file_ids) or 'NULL'})")
    else:
        pushdown_filter = col("fetched_at") >= timestamp_ntz_literal(
            file_keys.agg(F.min("fetched_at")).first()[0]
        )
    return files.filter(pushdown_filter).join(file_keys, file_keys.columns, "left_semi")


def land_files(downloads: DataFrame, folder: str) -> None:
    """Write each stored download to its `landing_path` in a landing folder."""
    write_files(downloads.select(landing_path(downloads).alias("path"), "body"), folder)


def landing_path(downloads: DataFrame) -> Column:
    """Build a path that encodes a download's metadata and that Spark does not treat as hidden."""
    id_col, *partition_cols = (
        name for name in downloads.columns if name not in _FILE_COLUMNS
    )

    def format_key_values(*names: str) -> list[Column]:
        return [
            concat(lit(f"{name}="), translate(col(name).cast("string"), " :.", "T__"))
            for name in names
        ]

    original_name = col("file_name") if "file_name" in downloads.columns else lit("")
    extension = regexp_extract(original_name, r"\.[A-Za-z0-9]{1,8}\z", 0)
    name = concat(concat_ws(",", *format_key_values(id_col, "fetched_at")), extension)
    return concat_ws("/", *format_key_values(*reversed(partition_cols)), name)


def write_files(files: DataFrame, folder: str) -> None:
    """Write each `body`, byte for byte, to its `path` within `folder`.

    Tasks write the files directly because Spark's text writer would append a newline to every body,
    masking truncated downloads. Task retries are idempotent.
    """
    root = Folder(files.sparkSession, folder)
    root.create()
    files.mapInArrow(
        partial(_write_file_batches, root.path), "path string"
    ).write.format("noop").mode("append").save()


def resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop `location` to a PyArrow file system and path for use in a task."""
    return FileSystem.from_uri(quote(re.sub(r"^s3a:", "s3:", location), safe=":/@"))


def _to_download_schema(files: DataFrame, schema: str) -> DataFrame:
    fields = StructType.fromDDL(schema)
    path = col("path")
    path_matches = {
        name: regexp_extract_all(path, lit(f"[/,]{name}=([^/.,]+)"), 1)
        for name in fields.names
    }
    path_values = {
        name: try_element_at(values, lit(-1)) for name, values in path_matches.items()
    }
    timestamp_text = regexp_replace(
        path_values["fetched_at"], r"T(\d\d)_(\d\d)_(\d\d)", "T$1:$2:$3"
    )
    path_values["fetched_at"] = translate(timestamp_text, "_", ".")
    columns = {
        field.name: path_values[field.name].try_cast(field.dataType) for field in fields
    }
    columns["fetched_at"] = coalesce(columns["fetched_at"], to_utc_ntz(col("modified")))
    columns[fields[0].name] = coalesce(
        columns[fields[0].name], xxhash64(path, columns["fetched_at"])
    )
    columns["revision"] = xxhash64("modified", "length")
    columns |= {
        "path": path,
        "file_name": substring_index(path, "/", -1),
        "body": col("content").cast("string"),
    }
    return files.select(*(columns[name].alias(name) for name in fields.names))


def _write_file_batches(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, base_path = resolve_filesystem(root)
    for batch in batches:
        for path, body in zip(batch["path"].to_pylist(), batch["body"]):
            parent = f"{base_path}/{posixpath.dirname(path)}"
            # Write to a temporary file that readers ignore, so they never see a partial write.
            temp_path = f"{parent}/.{uuid.uuid4().hex}.draft"
            fs.create_dir(parent)
            with fs.open_output_stream(temp_path, compression=None) as stream:
                stream.write(body.as_buffer())
            fs.move(temp_path, f"{base_path}/{path}")
        yield batch.select(["path"])
