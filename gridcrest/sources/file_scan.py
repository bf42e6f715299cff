"""Read all files under a folder with Spark's `binaryFile` reader.

The reader silently skips empty files and names such as `_a`, `.a` and `a._COPYING_`. Its file count is therefore
compared with the file system's, and skipped files are looked up only if the counts differ. They are then mounted
under non-hidden aliases with Hadoop ViewFs so the same reader can load them.
"""

from __future__ import annotations

import fnmatch
import hashlib
import posixpath
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    lit,
    regexp_replace,
    replace,
    substr,
    timestamp_millis,
    url_decode,
    xxhash64,
)

from gridcrest.session import create_local_dataframe
from gridcrest.sources.folders import Folder

# File streams skip files over `maxFileAge` (default: a week) older than the newest, and copies can keep old mtimes.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "365000d"}

# Read files as bytes, since the text reader would try to decompress them based on their extension.
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_HIDDEN_FILES_GLOB = "{_*,.*,*._COPYING_}"
# Limit the size of each ViewFs mount table, which is serialized with every task that lists or reads one of its files.
_FILES_PER_VIEW = 256
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# The only files not treated as downloads: Hadoop checksums and incomplete temporary files from `write_files`.
_INTERNAL_FILE_PATTERN = r"\..*\.crc|\.[0-9a-f]{32}\.draft"


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Limit file listing to one task per core. With Spark's default of one per path, task overhead dominates.

    Only the context that lowers the setting restores it, so contexts may overlap.
    """
    previous = spark.conf.get(_LISTING_PARALLELISM_KEY)
    cores = spark.sparkContext.defaultParallelism
    if is_lowered := cores < int(previous):
        spark.conf.set(_LISTING_PARALLELISM_KEY, cores)
    try:
        yield
    finally:
        if is_lowered:
            spark.conf.set(_LISTING_PARALLELISM_KEY, previous)


def scan_files(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Return relative `path`, `modified`, `length` and `content` for files under `folder` whose names match `glob`."""
    return _ScannedFolder(spark, folder).scan(glob)


def stream_files(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Stream files arriving under `folder`, regardless of age, with the same schema as `scan_files`.

    A file stream processes each path only once and skips hidden and empty files; `WatchedFolder` handles those cases.
    """
    root = _ScannedFolder(spark, folder)
    options = {"recursiveFileLookup": "true", "pathGlobFilter": glob}
    with few_listing_tasks(spark):
        return root.shaped(
            spark.readStream.load(
                root.pattern,
                "binaryFile",
                _BINARY_FILE_SCHEMA,
                **options,
                **UNLIMITED_FILE_AGE_OPTIONS,
            )
        )


def fingerprint_files(
    spark: SparkSession, location: str, with_hidden: bool = False
) -> dict[str, object]:
    """Return a folder or table's file count and a digest of paths, mtimes and sizes, without reading file contents."""
    root = _ScannedFolder(spark, location)
    files = root.scan("*") if with_hidden else root.shaped(root.shown("*"))
    n_files, digest = files.agg(
        count("*"), F.hex(bit_xor(xxhash64("path", "modified", "length")))
    ).first()
    return {"location": root.path, "files": n_files, "digest": digest}


class _ScannedFolder(Folder):
    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._spark = spark
        self.pattern = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)

    def shown(self, glob: str) -> DataFrame:
        with few_listing_tasks(self._spark):
            return self._spark.read.load(
                self.pattern,
                "binaryFile",
                recursiveFileLookup="true",
                pathGlobFilter=glob,
            )

    def shaped(self, files: DataFrame) -> DataFrame:
        """Select the output columns, using `_metadata` so that filters are pushed down to the file listing."""
        return files.select(
            self._within(col("_metadata.file_path")).alias("path"),
            col("_metadata.file_modification_time").alias("modified"),
            col("_metadata.file_size").alias("length"),
            "content",
        )

    def scan(self, glob: str) -> DataFrame:
        visible = self.shown(glob)
        if (
            visible.count()
            == self._files.getContentSummary(self._path_type(self.path)).getFileCount()
        ):
            return self.shaped(visible)
        names = {path: posixpath.basename(path) for path in self._passed_over(visible)}
        matched = [
            path for path, name in names.items() if fnmatch.fnmatchcase(name, glob)
        ]
        # Copy tools use a hidden name only until the copy completes, so the file may have been renamed since listing.
        downloads = [
            path
            for path in matched
            if not re.fullmatch(_INTERNAL_FILE_PATTERN, names[path])
            and self.exists(path)
        ]
        return (
            self.shaped(visible).union(self._under_plain_names(downloads))
            if downloads
            else self.shaped(visible)
        )

    def _passed_over(self, visible: DataFrame) -> list[str]:
        """Return the relative paths Spark skipped: listed or hidden files that are missing from `visible`."""
        # Join the paths in the JVM: a string takes one Py4J call, whereas an array takes one per element.
        input_files = self._spark._jvm.scala.Predef.genericWrapArray(
            visible._jdf.inputFiles()
        ).mkString(" ")
        uris = [
            (uri,) for uri in (*input_files.split(" "), *self._hidden_files()) if uri
        ]
        candidates = create_local_dataframe(self._spark, uris, "uri string").select(
            self._within(col("uri"))
        )
        return sorted(
            path
            for (path,) in candidates.subtract(
                self.shaped(visible).select("path")
            ).collect()
        )

    def _hidden_files(self) -> Iterator[str]:
        dir_glob = self.pattern
        while len(self._files.globStatus(self._path_type(f"{dir_glob}/*"))):
            pending = list(
                self._files.globStatus(
                    self._path_type(f"{dir_glob}/{_HIDDEN_FILES_GLOB}")
                )
            )
            while pending:
                if (status := pending.pop()).isDirectory():
                    pending += self._files.listStatus(status.getPath())
                else:
                    yield status.getPath().toUri().toString()
            dir_glob += "/*"

    def _under_plain_names(self, paths: list[str]) -> DataFrame:
        statuses = [self._files.getFileStatus(self._child(path)) for path in paths]
        metadata = [
            (str(i), paths[i], status.getModificationTime(), status.getLen())
            for i, status in enumerate(statuses)
        ]
        files = create_local_dataframe(
            self._spark,
            metadata,
            "alias string, path string, millis bigint, length bigint",
        )
        targets = [
            (alias, statuses[int(alias)].getPath().toUri().toString())
            for alias, *_, length in metadata
            if length
        ]
        if targets:
            contents = reduce(
                DataFrame.union,
                map(self._fetch_through_view, batched(targets, _FILES_PER_VIEW)),
            )
            files = files.join(contents.hint("merge"), "alias", "left")
        content = coalesce("content", lit(b"")) if targets else lit(b"")
        return files.select("path", timestamp_millis("millis"), "length", content)

    def _fetch_through_view(self, targets: Sequence[tuple[str, str]]) -> DataFrame:
        """Read each target URI through ViewFs and return its `alias` and `content`."""
        mount_table = "files" + hashlib.sha256(repr(targets).encode()).hexdigest()[:32]
        links = {
            f"fs.viewfs.mounttable.{mount_table}.link./{alias}": uri
            for alias, uri in targets
        }
        reader = self._spark.read.options(ignoreMissingFiles=True, **links)
        with few_listing_tasks(self._spark):
            files = reader.load(
                [f"viewfs://{mount_table}/{alias}" for alias, _ in targets],
                "binaryFile",
            )
        return files.select(col("_metadata.file_name").alias("alias"), "content")

    def _within(self, uri: Column) -> Column:
        """Return the URL-decoded path relative to this folder. A `+` in a path is literal, not an encoded space."""
        path = url_decode(
            replace(regexp_replace(uri, "^[^:/]+:(//[^/]*)?", ""), lit("+"), lit("%2B"))
        )
        return substr(
            path, lit(len(self._path_type(self.path).toUri().getPath().rstrip("/")) + 1)
        )
