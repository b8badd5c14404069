"""Helpers for small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from os import PathLike, fspath
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or folder on local disk, HDFS or an object store, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str | PathLike):
        self.spark = spark
        self.path = fspath(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode("utf-8"))

    def create_bytes(self, content: bytes) -> None:
        """Create this file atomically. Raise ``FileExistsError`` rather than overwrite an existing file."""
        temp_file = self._draft(content)
        if self.exists() or not self._system.rename(temp_file._path, self._path):
            self._system.delete(temp_file._path, False)
            raise FileExistsError(f"another run has already written {self.path}")

    def update_text(self, text: str) -> None:
        """Overwrite this file so that readers never see a partial write."""
        self._draft(text.encode("utf-8")).move_over(self)

    def move_over(self, target: Location) -> None:
        """Move this file to ``target``, overwriting it atomically where the file system supports that."""
        jvm = self.spark._jvm
        rename_enum = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        self._system.mkdirs(target._path.getParent())
        file_context = getattr(jvm, "org.apache.hadoop.fs.FileContext")
        file_context.getFileContext(
            self._system.getUri(), self._system.getConf()
        ).rename(self._path, target._path, options)

    def _draft(self, content: bytes) -> Location:
        temp_file = Location(
            self.spark, f"{self._path.getParent().toString()}/.draft-{uuid4().hex}"
        )
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return temp_file


class RunFolder(Location):
    """A uniquely named folder private to the current run, and so the only location that is safe to delete."""

    def __init__(self, parent: Location, label: str):
        self.name = f"{label}-{uuid4().hex}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}")

    def discard(self) -> None:
        self._system.delete(self._path, True)

    def discard_at_exit(self) -> None:
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)


class Journal:
    """An append-only log of JSON records, one file each, numbered consecutively from 1."""

    def __init__(self, folder: Location):
        self.folder = folder

    def __len__(self) -> int:
        # Use exponential search: a stream appends a record per batch, so listing the folder would get slow.
        low, high = 0, 1
        while self._file(high).exists():
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._file(mid).exists() else (low, mid)
        return low

    def read(self, sequence_number: int) -> dict[str, Any]:
        return json.loads(self._file(sequence_number).read_text())

    def write(self, sequence_number: int, record: dict[str, Any]) -> None:
        """Append a record. Raise ``FileExistsError`` if another run has already used ``sequence_number``."""
        self._file(sequence_number).create_text(json.dumps(record) + "\n")

    def _file(self, sequence_number: int) -> Location:
        return self.folder / f"{sequence_number:010d}.json"
