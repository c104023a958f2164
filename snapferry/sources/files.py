"""Helpers for storing small metadata files alongside the data on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

Record = dict[str, Any]


class Folder:
    """A directory accessed through the Hadoop FileSystem API, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._path_class(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str) -> Any:
        return self._path_class(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._files.makeQualified(self._root).toString()

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def read_record(self, name: str) -> Record:
        return json.loads(self.read_file(name))

    def read_file(self, name: str, start: int = 0) -> bytes:
        """Read from byte offset `start` to the end of the file."""
        stream = self._files.open(self._child(name))
        try:
            stream.seek(start)
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_record(self, name: str, record: Record) -> None:
        self.create_file(name, json.dumps(record).encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically by writing to a temporary file and renaming it."""
        temp_name = f"_unfinished-{uuid.uuid4().hex}"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory within this directory. Never overwrites an existing path."""
        destination = self._child(new_name)
        if "/" in new_name:
            self._files.mkdirs(destination.getParent())
        if self._files.exists(destination) or not self._files.rename(
            self._child(name), destination
        ):
            raise FileExistsError(f"cannot create {self.path}/{new_name}")


class UniqueFolder(Folder):
    """A uniquely named directory under `parent_dir`. This is the only `Folder` type that can be deleted.

    When used as a context manager, the directory is deleted on exit.
    """

    def __init__(self, spark: SparkSession, parent_dir: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent_dir.rstrip('/')}/{self.name}")

    def remove(self) -> None:
        self._files.delete(self._root, True)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()


class Journal:
    """An append-only log of JSON records, one per file, with consecutive sequence numbers starting at 1."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._known = 0

    @staticmethod
    def _name(seq_no: int) -> str:
        return f"{seq_no:010d}.json"

    def last_number(self) -> int:
        """Return the latest sequence number, or 0 if empty. Uses exponential search to avoid listing a large log."""
        latest, step = self._known, 1
        while step:
            if self._folder.has(self._name(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        self._known = latest
        return latest

    def get(self, seq_no: int) -> Record:
        return self._folder.read_record(self._name(seq_no))

    def newest_first(self) -> Iterator[Record]:
        return map(self.get, range(self.last_number(), 0, -1))

    def append(self, record: Record, after: int | None = None) -> None:
        """Append a record. Raise FileExistsError if `after` is given and is no longer the latest sequence number."""
        seq_no = (self.last_number() if after is None else after) + 1
        self._folder.create_record(self._name(seq_no), record)

    def read(self, schema: str) -> DataFrame:
        """Read all records as a DataFrame."""
        return self._spark.read.schema(schema).json(
            [self._folder.path] if self.last_number() else []
        )

    def stream(self, schema: str) -> DataFrame:
        """Read the records as a streaming DataFrame. The journal must already contain at least one record."""
        return self._spark.readStream.schema(schema).json(self._folder.path)
