"""Versioned Parquet tables made of immutable folders, so an interrupted write never corrupts stored data.

Every write goes to a new numbered folder. It is committed once a file in ``_commits``, named by the version number,
holds the folder's name. Only one writer can create that file. Compaction is size-tiered: small versions are never
merged with a much larger one, so the number of times a row is rewritten is logarithmic in the table's size.
"""

import math
import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cardveil.errors import ConcurrentWriteError
from cardveil.sources import storage
from cardveil.sources.scratch import OwnFolder, StagedTable, write_table

MergeFunction = Callable[[DataFrame], DataFrame]

COMPACT_AFTER = 16

# A version is compacted with the later ones if it is at most this many times their combined size.
_GATHER_RATIO = 2

_FOLDER_NAME = re.compile(r"([0-9]+)-(added|whole|since([0-9]+))-[0-9a-f]+")
_WHOLE = -1


class Version(NamedTuple):
    """A committed write that covers all versions from ``since`` through ``number``."""

    number: int
    since: int
    path: str

    @property
    def whole(self) -> bool:
        """Whether this version is a full snapshot of the table."""
        return self.since == _WHOLE


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from any plan that uses it."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(1).select().to(struct_type.toNullable()).limit(0)


def _next_version_number(versions: list[Version]) -> int:
    return versions[-1].number + 1 if versions else 0


class VersionedTable:
    """A table made of its latest full snapshot and the rows appended since.

    A write may specify its version number, such as a streaming batch ID, and ``has`` then reports whether it is
    committed. Optimistic concurrency control allows one writer at a time: a write fails if its ``base_versions``,
    by default the live versions when it starts, are no longer the latest.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._own: list[OwnFolder] = []
        self._committed: dict[str, Version] = {}

    def versions(self) -> list[Version]:
        """Return the table's live versions, oldest first."""
        commits = (
            name
            for name in storage.list_entry_names(self.spark, f"{self.path}/_commits")
            if name[0].isdigit()
        )
        live_versions, upper_bound = {}, math.inf
        for commit in sorted(commits, reverse=True):
            if int(commit.partition("-")[0]) < upper_bound:
                live_versions[commit] = self._committed.get(
                    commit
                ) or self._read_commit(commit)
                upper_bound = live_versions[commit].since
        self._committed = live_versions
        return sorted(live_versions.values())

    def _read_commit(self, commit: str) -> Version:
        """Parse a commit file. Tables from release 0.1 have empty commit files named after their folders."""
        folder = (
            storage.read_small_text(self.spark, f"{self.path}/_commits/{commit}")
            if commit.isdigit()
            else commit
        )
        number, kind, since = _FOLDER_NAME.fullmatch(folder).groups()
        return Version(
            int(number),
            _WHOLE if kind == "whole" else int(since or number),
            f"{self.path}/{folder}",
        )

    def next_number(self) -> int:
        """Return the version number after the latest commit, or 0 if there is none."""
        return _next_version_number(self.versions())

    def has(self, number: int) -> bool:
        """Return whether this version number, or a later one, is already committed."""
        return number < self.next_number()

    def read(self, versions: list[Version] | None = None) -> DataFrame:
        """Read the given versions, or all live versions by default."""
        paths = [
            storage.literal(version.path)
            for version in (self.versions() if versions is None else versions)
        ]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else empty_dataframe(self.spark, self.schema)
        )

    @property
    def last_written(self) -> str:
        """The folder of the last write committed by this instance."""
        return self._own[-1].path

    def append(
        self,
        rows: DataFrame,
        base_versions: list[Version] | None = None,
        **metrics: Column,
    ) -> StagedTable:
        """Append rows and read them back, including any columns that are not in the table's schema."""
        return self._write(rows, None, None, base_versions, **metrics)

    def replace(
        self,
        rows: DataFrame,
        base_versions: list[Version] | None = None,
        **metrics: Column,
    ) -> StagedTable:
        """Overwrite the table with these rows and read them back. They may be derived from the table itself."""
        return self._write(rows, _WHOLE, None, base_versions, **metrics)

    def gather(self, max_versions: int, **metrics: Column) -> StagedTable | None:
        """If the table exceeds ``max_versions``, compact the small recent versions into one and return it."""
        if len(live_versions := self.versions()) <= max_versions:
            return None
        to_compact = self._small_recent(
            live_versions, at_least=max(len(live_versions) // 4, 2)
        )
        return self._write(
            self.read(to_compact).hint("rebalance"),
            to_compact[0].since,
            None,
            live_versions,
            **metrics,
        )

    def _small_recent(
        self, live_versions: list[Version], at_least: int
    ) -> list[Version]:
        sizes = [
            storage.folder_size_bytes(self.spark, version.path)
            for version in live_versions
        ]
        start = len(live_versions) - at_least
        while start > 0 and sizes[start - 1] <= _GATHER_RATIO * sum(sizes[start:]):
            start -= 1
        return live_versions[start:]

    def _write(
        self,
        rows: DataFrame,
        since: int | None,
        number: int | None,
        base_versions: list[Version] | None,
        **metrics: Column,
    ) -> StagedTable:
        base_versions = self.versions() if base_versions is None else base_versions
        commit = (
            f"{_next_version_number(base_versions) if number is None else number:010d}"
        )
        kind = {None: "added", _WHOLE: "whole"}.get(since, f"since{since}")
        folder = OwnFolder(self.spark, self.path, f"{commit}-{kind}")
        written = write_table(rows, folder.path, **metrics)
        if since is None and number is None and not written.rows:
            folder.remove()
            return StagedTable(
                empty_dataframe(self.spark, rows.schema), 0, written.metrics
            )
        if self.versions() != base_versions or not folder.list_as(
            f"{self.path}/_commits/{commit}"
        ):
            folder.remove()
            raise ConcurrentWriteError(
                f"another job has changed {self.path}; run this one again"
            )

        if since is not None:
            self._remove_own_folders(keep={version.path for version in base_versions})
        self._own.append(folder)
        return written

    def _remove_own_folders(self, keep: set[str]) -> None:
        """Delete folders this instance wrote, except ``keep``: readers may still use the versions just replaced."""
        for folder in self._own:
            if folder.path not in keep:
                folder.remove()
        self._own = [folder for folder in self._own if folder.path in keep]


class MergedTable(VersionedTable):
    """A merge-on-read versioned table whose rows are combined by ``merge``, e.g. to keep the latest row per key.

    An update appends only its own rows, so its cost does not grow with the table, and readers merge the accumulated
    versions. Recent versions are compacted periodically. ``merge`` must give the same result when some of its
    input has already been merged.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: MergeFunction,
        compact_after: int | None = None,
    ):
        super().__init__(spark, path, schema)
        self.merge = merge
        self.compact_after = compact_after or COMPACT_AFTER

    def current(self) -> DataFrame:
        """Return the merged view of the table."""
        return self.merge(self.read())

    def update(
        self, rows: DataFrame, number: int | None = None, **metrics: Column
    ) -> StagedTable | None:
        """Merge rows into the table and return what was written, or None if version ``number`` is already committed."""
        live_versions = self.versions()
        if number is not None and number < _next_version_number(live_versions):
            return None
        if len(live_versions) < self.compact_after:
            return self._write(rows, None, number, live_versions, **metrics)
        to_compact = self._small_recent(
            live_versions, at_least=math.ceil(len(live_versions) / 4)
        )
        return self._write(
            self._merged_with(to_compact, rows),
            to_compact[0].since,
            number,
            live_versions,
            **metrics,
        )

    def _merged_with(self, versions: list[Version], rows: DataFrame) -> DataFrame:
        return self.merge(self.read(versions).unionByName(rows))


class KeyedTable(MergedTable):
    """A merged table in which every version has one row per non-null ``key``, sorted by that key.

    When keys increase over time, updates affect only the end of the key range. Rows with lower keys are read and
    compacted without a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        merge: MergeFunction,
    ):
        super().__init__(
            spark, path, schema, lambda rows: merge(rows).sortWithinPartitions(key)
        )
        self.key = key

    def upsert(self, rows: DataFrame) -> None:
        """Like ``update``, but accepts rows with duplicate keys."""
        self.update(self.merge(rows))

    def current(self) -> DataFrame:
        return self._merged_with(self.versions(), self.read([]))

    def _merged_with(self, versions: list[Version], rows: DataFrame) -> DataFrame:
        base_df = self.read(versions[:1])
        updates_df = self.read(versions[1:]).unionByName(rows)
        min_updated_key = updates_df.agg(F.min(self.key)).first()[0]
        if min_updated_key is None:
            return base_df
        is_unchanged = col(self.key) < min_updated_key
        return base_df.filter(is_unchanged).unionByName(
            self.merge(base_df.filter(~is_unchanged).unionByName(updates_df))
        )
