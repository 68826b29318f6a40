"""The landing zone interface, and an implementation backed by a table with one row per file.

A landing zone exposes its data files as *chunks*: small batches of consecutive lines, each with the file's header.
Chunks can be parsed independently, so one job can handle any file layout and large files are split across tasks.
"""

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    get,
    greatest,
    lit,
    octet_length,
    replace,
    sequence,
)

from cardveil.functions import delimited, names
from cardveil.sources import storage

UNREADABLE, NOT_UTF8 = "unreadable", "not_utf8"

CHUNK_LINES = 256
_PART_LINES = 256 * CHUNK_LINES
_DELIVERY_KEY = ["file_name", "modified_at"]


class Landing(Protocol):
    """A set of files in a landing zone."""

    def files(self) -> DataFrame:
        """Return ``file_name``, ``modified_at`` and ``size_bytes`` for every file."""

    def manifest(self) -> DataFrame:
        """Return the file listing plus a ``line_feeds`` count, which is null for files that were not read."""

    def headers(self) -> DataFrame:
        """Return ``file_name`` and ``header_line`` for every data file with at least one non-blank line."""

    def chunks(self) -> DataFrame:
        """Return ``file_name``, ``modified_at``, ``header_line``, ``part``, ``first_record`` and ``lines`` per chunk.

        A part is a range of chunks small enough for one task. A data file with no records has an empty chunk.
        """

    def faults(self) -> DataFrame | None:
        """Return ``file_name``, ``fault`` and ``detail`` for files with read errors, or None if there were none."""

    def only(self, files: DataFrame) -> "Landing":
        """Return a landing zone filtered to the ``file_name`` values in ``files``."""

    def archive(self, files: DataFrame, folder: str) -> "Landing":
        """Move the given files to an archive folder and return a landing zone with the remaining files."""


def named_in(df: DataFrame, files: DataFrame) -> DataFrame:
    """Filter ``df`` to rows whose ``file_name`` appears in ``files``."""
    return df.join(files.select("file_name"), "file_name", "left_semi")


def with_unread_reason(files: DataFrame, landing: Landing) -> DataFrame:
    """Add an ``unread`` column with the reason to report if a file yields no records: unreadable or empty."""
    if (errors_df := landing.faults()) is None:
        return files.withColumn("unread", lit("empty"))
    unreadable_df = errors_df.filter(col("fault") == UNREADABLE).select(
        "file_name", col("fault").alias("unread")
    )
    return files.join(unreadable_df, "file_name", "left").fillna({"unread": "empty"})


class TableLanding:
    """A landing zone backed by a table with ``file_name``, ``modified_at`` and ``file_text`` columns."""

    def __init__(self, table: DataFrame):
        self._table = table

    def files(self) -> DataFrame:
        return self.manifest().drop("line_feeds")

    def manifest(self) -> DataFrame:
        size = octet_length("file_text").cast("bigint")
        line_feeds = size - octet_length(replace("file_text", lit("\n")))
        return self._table.select(
            "file_name",
            "modified_at",
            size.alias("size_bytes"),
            line_feeds.alias("line_feeds"),
        )

    def headers(self) -> DataFrame:
        header_line = delimited.first_line(col("file_text")).alias("header_line")
        return self._data_files().select("file_name", header_line).dropna()

    def chunks(self) -> DataFrame:
        chunk_starts = sequence(
            lit(1), greatest(F.size("lines") - 1, lit(1)), lit(CHUNK_LINES)
        )
        return (
            self._data_files()
            .select(
                "file_name",
                "modified_at",
                delimited.split_lines(col("file_text")).alias("lines"),
            )
            .withColumn("first_record", explode(chunk_starts))
            .select(
                "file_name",
                "modified_at",
                get("lines", 0).alias("header_line"),
                floor(col("first_record") / _PART_LINES).alias("part"),
                col("first_record").cast("bigint"),
                F.slice("lines", col("first_record") + 1, CHUNK_LINES).alias("lines"),
            )
            .repartition("file_name", "first_record")
        )

    def faults(self) -> None:
        return None

    def only(self, files: DataFrame) -> "TableLanding":
        return TableLanding(named_in(self._table, files))

    def archive(self, files: DataFrame, folder: str) -> "TableLanding":
        """Record the files in the archive and exclude them from the result, since table rows cannot be moved."""
        named_in(self._table, files).select(_DELIVERY_KEY).write.parquet(
            folder, mode="append"
        )
        return self.without_archived(folder)

    def without_archived(self, folder: str) -> "TableLanding":
        """Exclude files already recorded in the archive, matching on file name and modification time."""
        spark = self._table.sparkSession
        if not storage.exists(spark, folder):
            return self
        archived_df = spark.read.schema(
            self._table.select(_DELIVERY_KEY).schema
        ).parquet(storage.literal(folder))
        return TableLanding(self._table.join(archived_df, _DELIVERY_KEY, "left_anti"))

    def _data_files(self) -> DataFrame:
        return self._table.filter(
            names.is_data_file(col("file_name")) & col("file_text").isNotNull()
        )
