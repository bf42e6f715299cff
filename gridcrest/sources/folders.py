"""Lightweight metadata operations on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or the local disk. Operations never delete or overwrite existing files."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_type(path)
        self._files = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._files.makeQualified(hadoop_path).toString()

    def create(self) -> None:
        self._files.mkdirs(self._path_type(self.path))

    def exists(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def list(self, name: str) -> list[str]:
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._child(name))
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing to a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder, raising `FileExistsError` if the destination exists."""
        self._files.mkdirs(self._child(new_name).getParent())
        if self.exists(new_name) or not self._files.rename(
            self._child(name), self._child(new_name)
        ):
            raise FileExistsError(f"Another writer has created {self.path}/{new_name}.")

    def _child(self, name: str):
        return self._path_type(f"{self.path}/{name}")


class VersionLog:
    """A commit log of numbered JSON records in a folder. Appending a record commits the change it describes."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._seen = 0

    def version(self) -> int:
        """Return the latest committed version, or 0 if the log is empty."""
        while self._folder.exists(self._name(self._seen + 1)):
            step = 1
            while self._folder.exists(self._name(self._seen + 2 * step)):
                step *= 2
            self._seen += step
        return self._seen

    def read(self, version: int) -> dict:
        """Return the record for `version`, or an empty dict for version 0."""
        return (
            json.loads(self._folder.read_text(self._name(version))) if version else {}
        )

    def commit(self, record: dict, after: int) -> None:
        """Commit `record` as version `after + 1`. Fails if a concurrent writer has already committed that version."""
        self._folder.create_text(self._name(after + 1), json.dumps(record))

    @staticmethod
    def _name(version: int) -> str:
        return f"versions/{version:010d}.json"
