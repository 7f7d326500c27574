"""Directory listing and JSON metadata helpers for any Hadoop-compatible file system."""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a path as a fully qualified URI, including its scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or [] if the folder is missing."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def existing_child_paths(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> list[str]:
    """Return the paths of the `names` that exist in `folder`, without listing the folder."""
    fs, hadoop_path = _resolve(spark, folder)
    return [
        f"{folder}/{name}"
        for name in names
        if fs.exists(hadoop_path.suffix(f"/{name}"))
    ]


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder under `parent` and delete that folder on exit."""
    folder = f"{parent}/run_{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def write_record(spark: SparkSession, path: str, record: Any) -> None:
    """Write a small JSON file in place, overwriting any existing file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(record, indent=1).encode())
    finally:
        stream.close()


def read_record(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


class RecordLog:
    """An append-only log of small JSON records, indexed from 0 and written atomically.

    The folder is never listed, so access stays fast after years of micro-batches.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._system, self._path = _resolve(spark, folder)
        self._known = 0

    def __len__(self) -> int:
        step = 1
        while not self._lacks(self._known + step - 1):
            step *= 2
        search_range = range(self._known, self._known + step - 1)
        self._known += bisect_left(search_range, True, key=self._lacks)
        return self._known

    def read(self, index: int) -> Any:
        """Return the record at `index`."""
        return read_record(self.spark, self.folder + self._name(index))

    def newest_first(self) -> Iterator[Any]:
        """Iterate lazily over the records, newest first."""
        return map(self.read, reversed(range(len(self))))

    def add(self, record: Any, index: int | None = None) -> None:
        """Append a record. If `index` is given, fail if a concurrent writer has already used it."""
        index = len(self) if index is None else index
        temp_name = f"/_draft-{uuid.uuid4().hex}"
        write_record(self.spark, self.folder + temp_name, record)
        target = self._path.suffix(self._name(index))
        if not (
            self._lacks(index)
            and self._system.rename(self._path.suffix(temp_name), target)
        ):
            raise FileExistsError(
                f"another job has added record {index} to {self.folder}"
            )

    def _lacks(self, index: int) -> bool:
        return not self._system.exists(self._path.suffix(self._name(index)))

    @staticmethod
    def _name(index: int) -> str:
        return f"/{index:010d}.json"


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
