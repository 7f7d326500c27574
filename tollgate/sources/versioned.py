"""A versioned Parquet table with atomic writes.

Overwriting a folder in place loses its data if the write fails. Instead, each write goes to a new
folder under `data/` and is committed only once a small manifest in `versions/` lists that folder.
Readers see a consistent snapshot from either before or after a write.
"""

import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from tollgate.operators.skew import join_lookup
from tollgate.sources.files import (
    RecordLog,
    list_child_names,
    qualify_path,
    get_size_bytes,
)

# The table is merge-on-read, so the newest commits are compacted after this many merges.
MAX_OPEN_MERGES = 32

_REPLACE = "replace"
_APPEND = "append"
_MERGE = "merge"
_CLEARED = "_cleared"
_VERSION = "_version"
_NEWEST = "_newest"
# Folders use partition-style names so that a single scan can identify each row's commit.
_WRITE = "table_write"


class TableCommit(NamedTuple):
    """Metadata for one committed write."""

    kind: str
    folder: str
    tag: str


class VersionedTable:
    """A table at `path` that supports overwrite, append, and upsert by `keys`.

    Only one writer is supported at a time; if two overlap, the later commit fails. A write can
    carry a `tag` so that a restarted job can check whether it was already committed. If the keys
    are `unique`, they cannot be skewed, and reads skip the hot key detection pass.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        keys: Sequence[str] = (),
        unique: bool = False,
    ) -> None:
        self.spark = spark
        self.path = qualify_path(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.unique = unique
        self._versions = RecordLog(spark, f"{path}/versions")

    def writes(self) -> list[TableCommit]:
        """List the commits in the current snapshot, oldest first."""
        return [
            TableCommit(**entry) for entry in next(self._versions.newest_first(), [])
        ]

    def tags(self) -> Iterator[str]:
        """Iterate over the tags of all commits in the table's history, newest first."""
        return (manifest[-1]["tag"] for manifest in self._versions.newest_first())

    def last_tag(self) -> str:
        """Return the latest commit's tag, or an empty string if there is none."""
        return next(self.tags(), "")

    def unused_folders(self) -> list[str]:
        """List the folders of superseded and failed writes, for a retention policy to expire."""
        data_dir = f"{self.path}/data"
        all_folders = {
            f"{data_dir}/{name}" for name in list_child_names(self.spark, data_dir)
        }
        return sorted(all_folders - {commit.folder for commit in self.writes()})

    def adopt(self, folder: str) -> None:
        """Register the Parquet data in `folder` as the table's full contents, without moving it."""
        self._conform(self.spark.read.parquet(folder))
        self._versions.add(
            [TableCommit(_REPLACE, qualify_path(self.spark, folder), "")._asdict()]
        )

    def replace(self, df: DataFrame, tag: str = "") -> None:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        self._write(_REPLACE, self._conform(df), tag)

    def append(self, df: DataFrame, tag: str = "") -> None:
        """Append `df` to the table."""
        self._write(_APPEND, self._conform(df), tag)

    def merge(
        self, df: DataFrame, clear: DataFrame | None = None, tag: str = ""
    ) -> None:
        """Upsert `df`, replacing all rows per key. Existing rows for keys in `clear` are deleted.

        Only the new rows are written. A commit is compacted with later ones once their combined
        size reaches its own, so a row is rewritten only when the data stored with it has doubled.
        """
        if not self.keys:
            raise ValueError("only a table with keys can be merged into")
        df = self._conform(df)
        if clear is not None:
            tombstones = clear.select(*self.keys, F.lit(True).alias(_CLEARED))
            df = df.unionByName(tombstones, allowMissingColumns=True)
        if sum(commit.kind == _MERGE for commit in self.writes()) >= MAX_OPEN_MERGES:
            self._fold_newest(self.writes())
        self._write(_MERGE, df, tag)

    def restore(self, steps: int = 1) -> None:
        """Roll the table back by `steps` versions. The restore itself creates a new version."""
        version = len(self._versions)
        if not 0 < steps < version:
            raise ValueError(f"{self.path} has no version from {steps} changes ago")
        manifest = self._versions.read(version - 1 - steps)
        # Planning a scan fails if any of the folders has expired.
        self._scan([TableCommit(**entry) for entry in manifest])
        self._versions.add(manifest, version)

    def read(self) -> DataFrame:
        """Return the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._resolve(self.writes())

    def read_last_write(self) -> DataFrame:
        """Return the rows written by the latest commit."""
        return self._scan(self.writes()[-1:])

    def _resolve(self, commits: Sequence[TableCommit]) -> DataFrame:
        merges = [commit for commit in commits[1:] if commit.kind == _MERGE]
        if not merges:
            return self._scan(commits)
        latest = (
            self._scan_versions(merges)
            .groupBy(*self.keys)
            .agg(F.max(_VERSION).alias(_NEWEST))
        )
        changes_df = (
            self._scan_versions(commits[1:]).filter(F.isnull(_CLEARED)).drop(_CLEARED)
        )
        df = (
            self._scan(commits[:1])
            .withColumn(_VERSION, F.lit(0))
            .unionByName(changes_df)
        )
        joined_df = join_lookup(
            df, latest, self.keys, "left", hot=[] if self.unique else None
        )
        is_current = F.isnull(_NEWEST) | (F.col(_VERSION) >= F.col(_NEWEST))
        return joined_df.filter(is_current).select(*self.schema.names)

    def _fold_newest(self, commits: Sequence[TableCommit]) -> None:
        sizes = [get_size_bytes(self.spark, commit.folder) for commit in commits]
        candidate_starts = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        start = next(candidate_starts, len(commits) - 2)
        if start == 0 or any(commit.kind != _MERGE for commit in commits[start:]):
            self.replace(self.read(), commits[-1].tag)
            return
        tombstones = (
            self._scan_versions(commits[start:])
            .filter(_CLEARED)
            .drop(_VERSION)
            .distinct()
        )
        df = self._resolve(commits[start:]).unionByName(
            tombstones, allowMissingColumns=True
        )
        self._write(_MERGE, df, commits[-1].tag, keep=start)

    def _conform(self, df: DataFrame) -> DataFrame:
        df = df.select(*self.schema.names)
        if df.schema.simpleString() != self.schema.simpleString():
            raise TypeError(
                f"{self.path} holds {self.schema.toDDL()}, not {df.schema.toDDL()}"
            )
        return df

    def _write(
        self, kind: str, df: DataFrame, tag: str, keep: int | None = None
    ) -> None:
        version = len(self._versions)
        retained_commits = [] if kind == _REPLACE else self.writes()[:keep]
        new = TableCommit(
            kind, f"{self.path}/data/{_WRITE}={version:010d}-{uuid.uuid4().hex}", tag
        )
        df.write.parquet(new.folder)
        self._versions.add(
            [commit._asdict() for commit in (*retained_commits, new)], version
        )

    def _scan(self, commits: Sequence[TableCommit]) -> DataFrame:
        if any(commit.kind == _MERGE for commit in commits):
            return (
                self._scan_versions(commits)
                .filter(F.isnull(_CLEARED))
                .drop(_CLEARED, _VERSION)
            )
        return self.spark.read.schema(self.schema).parquet(
            *[commit.folder for commit in commits]
        )

    def _scan_versions(self, commits: Sequence[TableCommit]) -> DataFrame:
        metadata_fields = [
            StructField(_CLEARED, BooleanType()),
            StructField(_WRITE, StringType()),
        ]
        reader = self.spark.read.schema(StructType([*self.schema, *metadata_fields]))
        df = reader.option("basePath", f"{self.path}/data").parquet(
            *[c.folder for c in commits]
        )
        return df.withColumn(
            _VERSION, F.substring_index(_WRITE, "-", 1).cast("int")
        ).drop(_WRITE)
