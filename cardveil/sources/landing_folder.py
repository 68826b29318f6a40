"""A landing zone backed by a file system folder.

Data files are read once, line by line and without a shuffle, into *line blocks* (``pieces``): small batches of
consecutive lines within one Spark file split. Each split is a *part*. Blocks are converted to chunks by joining
them to a small per-part summary that provides the file's header and the part's line offset.

The number of bytes read is validated against the listed file size. If Spark did not read a file completely, because
of a transient error or a file name that its reader skips or cannot open, the file is retried with a direct read. It
is marked unreadable only if the retry also fails.
"""

import codecs
import re
from collections.abc import Iterator, Sequence
from contextlib import suppress
from copy import copy
from functools import cached_property, reduce
from io import BufferedReader
from itertools import count, pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    expr,
    first,
    format_string,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    url_decode,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardveil.functions import delimited, names
from cardveil.functions.columns import sum_or_zero
from cardveil.settings import get_parallelism, fits_broadcast
from cardveil.sources import storage, transfer
from cardveil.sources.landing import CHUNK_LINES, NOT_UTF8, UNREADABLE, named_in
from cardveil.sources.scratch import StagedTable, stage
from cardveil.sources.versioned import empty_dataframe

_NARROW_ROW_BYTES = 64
_PIECES = (
    "file_name string, part bigint, text binary, filled_before bigint, filled_lines bigint, all_lines bigint, "
    "bytes bigint, undecodable_lines bigint, error string"
)

# File names that Spark's reader treats as hidden or cannot open.
_AWKWARD_NAME = re.compile(r"\A[._]|:")
_DIRECT_PART_BYTES = 16 << 20


class FolderLanding:
    """A landing zone over a single UTF-8 file, all top-level files in a folder, or a named subset of them.

    ``file_names`` may be a DataFrame of distinct ``file_name`` values, which is never collected to the driver.
    Implements :class:`cardveil.sources.landing.Landing`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_names: Sequence[str] | DataFrame | None = None,
    ):
        folder = storage.qualify_path(spark, storage.require_path(spark, path))
        if storage.is_file(spark, folder):
            folder, *file_names = folder.rsplit("/", 1)
        self._spark = spark
        self._snapshot = _Snapshot(spark, folder, file_names)
        self._selections: list[DataFrame] = []

    def files(self) -> DataFrame:
        return self._selected(self._snapshot.listing)

    def manifest(self) -> DataFrame:
        manifest_df = self._selected(self._snapshot.content.manifest.df)
        return manifest_df.select(
            "file_name", "modified_at", "size_bytes", "line_feeds"
        )

    def faults(self) -> DataFrame | None:
        """Return per-file read errors. Invalid UTF-8 bytes are replaced with U+FFFD and also reported here."""
        manifest = self._snapshot.content.manifest
        if not manifest.metrics["faults"]:
            return None
        return (
            self._selected(manifest.df)
            .where(isnotnull("fault"))
            .select("file_name", "fault", "detail")
        )

    def headers(self) -> DataFrame:
        return self._parts().select("file_name", "header_line").dropna().distinct()

    def chunks(self) -> DataFrame:
        parts = stage(
            self._parts(),
            "parts",
            bytes=sum_or_zero(octet_length(concat_ws("", "file_name", "header_line"))),
        )
        can_broadcast = fits_broadcast(
            self._spark, parts.rows + parts.metrics["bytes"] // _NARROW_ROW_BYTES
        )
        offset = col("lines_before") + col("filled_before")
        summaries_df = parts.df.hint("broadcast" if can_broadcast else "merge")
        return self._snapshot.content.pieces.join(
            summaries_df, ["file_name", "part"]
        ).select(
            "file_name",
            "modified_at",
            "header_line",
            "part",
            greatest(offset, lit(1)).alias("first_record"),
            F.slice(
                delimited.split_lines(col("text")),
                (offset == 0).cast("int") + 1,
                CHUNK_LINES,
            ).alias("lines"),
        )

    def only(self, files: DataFrame) -> "FolderLanding":
        subset = copy(self)
        subset._selections = [*self._selections, files]
        return subset

    def archive(self, files: DataFrame, folder: str) -> "FolderLanding":
        """Move each file to ``folder/<modification time>/``, so that files with the same name are not overwritten."""
        source = self._snapshot.folder
        archive_root = storage.qualify_path(self._spark, folder)

        def archive_file(fs: transfer.FileSystemClient, file: dict) -> dict:
            name = file["file_name"]
            candidates = (file["stamp"] + (f"-{n}" if n else "") for n in count())
            if source_exists := fs.exists(f"{source}/{name}"):
                subdir = next(
                    subdir
                    for subdir in candidates
                    if not fs.exists(f"{archive_root}/{subdir}/{name}")
                )
                fs.move(f"{source}/{name}", f"{archive_root}/{subdir}/{name}")
            return {"archived": source_exists}

        # Skip files that were redelivered after the listing, as the new version has not been processed.
        processed_df = named_in(self.files(), files)
        unchanged_df = self._snapshot.list_now().join(
            processed_df, processed_df.columns, "left_semi"
        )
        timestamp = regexp_replace(
            col("modified_at").cast("string"), "[^0-9]", ""
        ).alias("stamp")
        to_archive = stage(unchanged_df.select("file_name", timestamp), "finished")
        if to_archive.rows:
            repartitioned_df = transfer.repartition_files(
                to_archive.df, to_archive.rows, "file_name"
            )
            stage(
                transfer.for_each_file(
                    repartitioned_df,
                    archive_file,
                    "archived boolean",
                    source,
                    archive_root,
                ),
                "archived",
            )

        remaining = copy(self)
        remaining._snapshot = _Snapshot(self._spark, source, self._snapshot.file_names)
        return remaining

    def _selected(self, files: DataFrame) -> DataFrame:
        return reduce(named_in, self._selections, files)

    def _parts(self) -> DataFrame:
        """Return the header and the count of preceding non-blank lines for each part of every fully read file."""
        ordered_window = Window.partitionBy("file_name").orderBy("part")
        file_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return (
            self._snapshot.content.pieces.where(isnotnull("part"))
            .groupBy("file_name", "part")
            .agg(
                F.sum("filled_lines").alias("filled_lines"),
                F.max("opening").alias("opening"),
            )
            .join(self.manifest().dropna(subset="line_feeds"), "file_name")
            .select(
                "file_name",
                "modified_at",
                "part",
                (
                    F.sum("filled_lines").over(ordered_window) - col("filled_lines")
                ).alias("lines_before"),
                first("opening", ignorenulls=True)
                .over(file_window)
                .alias("header_line"),
            )
        )


class _FolderContent(NamedTuple):
    """The line blocks of the data files, and a manifest with each file's line feed count or read error."""

    pieces: DataFrame
    manifest: StagedTable


class _Snapshot:
    """Caches the first listing and read of a folder, so that a run has a consistent view of each file."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        file_names: Sequence[str] | DataFrame | None,
    ):
        self._spark = spark
        self.folder = folder
        self.file_names = file_names

    def list_now(self) -> DataFrame:
        """List the current files, bypassing the cached listing."""
        return (
            transfer.list_folder(self._spark, self.folder, self.file_names)
            .where("is_file")
            .drop("is_file")
        )

    @cached_property
    def listing(self) -> DataFrame:
        """The file listing, staged on first access."""
        return stage(self.list_now(), "listing").df

    @cached_property
    def content(self) -> _FolderContent:
        """The file contents as read by Spark, with a direct read as the fallback for incompletely read files."""
        listing_df = self.listing
        schema = to_arrow_schema(StructType.fromDDL(_PIECES))
        read_blocks = (
            self._read_splits if isinstance(self.file_names, DataFrame) else self._scan
        )
        blocks_df = _stage_line_blocks(read_blocks(schema))
        manifest = _stage_manifest(listing_df, blocks_df)
        if unread_count := manifest.metrics["unread"]:
            unread_df = manifest.df.where(col("fault") == UNREADABLE).select(
                "file_name"
            )
            retried_df = _stage_line_blocks(
                self._read_directly(
                    transfer.repartition_files(unread_df, unread_count, "file_name"),
                    schema,
                )
            )
            blocks_df = blocks_df.join(unread_df, "file_name", "left_anti").unionByName(
                retried_df
            )
            manifest = _stage_manifest(listing_df, blocks_df)
        return _FolderContent(blocks_df, manifest)

    def _scan(self, schema: pa.Schema) -> DataFrame:
        """Read line blocks with Spark's text reader, ignoring missing or corrupt files so the rest are still read."""
        if self.file_names is None:
            paths = [self.folder]
        else:
            paths = [
                f"{self.folder}/{name}"
                for name in self.file_names
                if not _AWKWARD_NAME.search(name)
            ]
        reader = self._spark.read.options(
            ignoreMissingFiles=True, ignoreCorruptFiles=True
        )
        # Spark rejects the entire path list if one of the files has just been removed.
        with suppress(AnalysisException):
            raw_df = reader.text(
                list(map(storage.literal, paths)),
                lineSep="\n",
                pathGlobFilter=f"*{names.DATA_SUFFIX}",
            )
            lines_df = raw_df.selectExpr(
                "_metadata.file_name",
                "_metadata.file_block_start part",
                "binary(value) line",
            )
            blocks_df = lines_df.mapInArrow(
                lambda batches: _group_lines_into_blocks(batches, schema), _PIECES
            )
            return blocks_df.withColumn(
                "file_name", _decode_uri_segment(col("file_name"))
            )
        return empty_dataframe(self._spark, _PIECES)

    def _read_splits(self, schema: pa.Schema) -> DataFrame:
        """Like ``_scan``, but without a path list: divide the listed files into splits that tasks read directly."""
        folder = self.folder
        fs = transfer.get_file_system_client(self._spark, self.folder)
        split_size = _DIRECT_PART_BYTES
        size, start = col("size_bytes"), col("start")
        non_empty_df = self.listing.where(
            names.is_data_file(col("file_name")) & (size > 0)
        )
        offsets_df = non_empty_df.withColumn(
            "start", explode(sequence(lit(0), size - 1, lit(split_size)))
        )
        splits = stage(
            offsets_df,
            "splits",
            bytes=sum_or_zero(least(size - start, lit(split_size))),
        )

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for split in (split for batch in batches for split in batch.to_pylist()):
                # Safe to suppress: the manifest detects the incomplete read and the file is retried.
                with suppress(OSError):
                    yield from _group_lines_into_blocks(
                        _read_split_lines(fs, folder, **split), schema
                    )

        # Leave the last split unbounded to detect files that have grown since the listing.
        bounds_df = splits.df.select(
            "file_name",
            start,
            when(start + split_size < size, start + split_size).alias("end"),
        )
        num_tasks = max(
            min(get_parallelism(self._spark), splits.rows),
            splits.metrics["bytes"] // split_size,
            1,
        )
        return bounds_df.repartition(num_tasks, "file_name", "start").mapInArrow(
            read_partition, _PIECES
        )

    def _read_directly(self, unread: DataFrame, schema: pa.Schema) -> DataFrame:
        """Read files without Spark's reader. Each ends with a sentinel block with no text and the ``error``, if any."""
        folder = self.folder
        fs = transfer.get_file_system_client(self._spark, self.folder)

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for name in (
                name for batch in batches for name in batch["file_name"].to_pylist()
            ):
                sentinel = {"file_name": name, "all_lines": 0, "bytes": 0}
                try:
                    yield from _group_lines_into_blocks(
                        _read_file_lines(fs, folder, name), schema
                    )
                except OSError as error:
                    sentinel["error"] = str(error)
                yield pa.RecordBatch.from_pylist([sentinel], schema)

        return unread.mapInArrow(read_partition, _PIECES)


def _stage_line_blocks(blocks_df: DataFrame) -> DataFrame:
    """Decode and stage line blocks, storing each part's first non-blank line in its block's ``opening`` column."""
    decoded_df = blocks_df.withColumn("text", expr("make_valid_utf8(string(text))"))
    first_line = when(col("filled_before") == 0, delimited.first_line(col("text")))
    return stage(decoded_df.withColumn("opening", first_line), "pieces").df


def _stage_manifest(listing_df: DataFrame, blocks_df: DataFrame) -> StagedTable:
    sums = [
        F.sum(name).alias(name) for name in ("all_lines", "bytes", "undecodable_lines")
    ]
    read_stats_df = blocks_df.groupBy("file_name").agg(
        *sums, F.max("error").alias("error")
    )
    # The byte count assumes a line feed after every line. The file is one byte shorter without a trailing line feed,
    # and three bytes longer with a byte order mark (BOM). Any other difference indicates an incomplete read.
    size_diff = when(isnull("error"), col("size_bytes") - col("bytes"))
    line_feeds = (
        when(col("size_bytes") == 0, 0)
        .when(size_diff.isin(0, 3), col("all_lines"))
        .when(size_diff.isin(-1, 2), col("all_lines") - 1)
    )
    is_unread = names.is_data_file(col("file_name")) & line_feeds.isNull()
    has_invalid_utf8 = col("undecodable_lines") > 0
    reason = coalesce("error", lit("it changed while it was being read"))
    manifest_df = listing_df.join(read_stats_df, "file_name", "left").select(
        *listing_df.columns,
        line_feeds.alias("line_feeds"),
        when(is_unread, UNREADABLE).when(has_invalid_utf8, NOT_UTF8).alias("fault"),
        when(is_unread, reason)
        .when(has_invalid_utf8, format_string("lines: %d", "undecodable_lines"))
        .alias("detail"),
    )
    return stage(
        manifest_df,
        "manifest",
        faults=F.count("fault"),
        unread=count_if(col("fault") == UNREADABLE),
    )


def _read_file_lines(
    files: transfer.FileSystemClient, folder: str, name: str
) -> Iterator[pa.RecordBatch]:
    """Yield a file's lines in the same format as Spark's text reader, one record batch per part."""
    fs, path = files.locate(f"{folder}/{name}")
    with BufferedReader(fs.open_input_stream(path, compression=None)) as stream:
        for part, lines in enumerate(
            iter(lambda: stream.readlines(_DIRECT_PART_BYTES), [])
        ):
            if part == 0:
                lines[0] = lines[0].removeprefix(codecs.BOM_UTF8)
            stripped = [line.removesuffix(b"\n") for line in lines]
            yield pa.record_batch(
                {
                    "file_name": [name] * len(stripped),
                    "part": [part] * len(stripped),
                    "line": stripped,
                }
            )


def _read_split_lines(
    files: transfer.FileSystemClient,
    folder: str,
    file_name: str,
    start: int,
    end: int | None,
) -> Iterator[pa.RecordBatch]:
    """Yield the complete lines that begin in the byte range ``[start, end)`` as a single part."""
    fs, path = files.locate(f"{folder}/{file_name}")
    with BufferedReader(fs.open_input_file(path)) as stream:
        if start:
            stream.seek(start - 1)
            stream.readline()
        if text := stream.read(-1 if end is None else max(end - stream.tell(), 0)):
            text += b"" if text.endswith(b"\n") else stream.readline()
            lines = (
                text.removeprefix(b"" if start else codecs.BOM_UTF8)
                .removesuffix(b"\n")
                .split(b"\n")
            )
            yield pa.record_batch(
                {
                    "file_name": [file_name] * len(lines),
                    "part": [start] * len(lines),
                    "line": lines,
                }
            )


def _is_utf8(text: bytes) -> bool:
    with suppress(UnicodeDecodeError):
        return text.isascii() or bool(text.decode())
    return False


def _group_lines_into_blocks(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group consecutive lines into blocks, preserving the task's read order."""
    current_part, non_blank_offset = None, 0
    for batch in batches:
        is_boundary = pc.or_(
            *[
                pc.not_equal(batch[name][1:], batch[name][:-1])
                for name in ("file_name", "part")
            ]
        )
        part_starts = (
            index + 1 for index in pc.indices_nonzero(is_boundary).to_pylist()
        )
        lines, blocks = batch["line"].to_numpy(zero_copy_only=False), []
        is_blank = pc.match_substring_regex(batch["line"], r"^ *\r?$")
        for start, end in pairwise(
            sorted({*range(0, len(batch), CHUNK_LINES), *part_starts, len(batch)})
        ):
            if current_part != (
                part := {
                    name: batch[name][start].as_py() for name in ("file_name", "part")
                }
            ):
                current_part, non_blank_offset = part, 0
            text = b"\n".join(lines[start:end]) + b"\n"
            non_blank_count = is_blank[start:end].false_count
            counts = {
                "filled_before": non_blank_offset,
                "filled_lines": non_blank_count,
                "all_lines": end - start,
            }
            undecodable = (
                0
                if _is_utf8(text)
                else sum(not _is_utf8(line) for line in lines[start:end])
            )
            blocks.append(
                {
                    **part,
                    "text": text,
                    **counts,
                    "bytes": len(text),
                    "undecodable_lines": undecodable,
                }
            )
            non_blank_offset += non_blank_count
        yield pa.RecordBatch.from_pylist(blocks, schema)


def _decode_uri_segment(uri_segment: Column) -> Column:
    return url_decode(replace(uri_segment, lit("+"), lit("%2B")))
