"""Per-file operations that run inside Spark tasks.

Spark's writers cannot produce dated folder names, empty marker files or a different schema per file, and
doing that work in a driver-side loop would not scale with the number of files. Every function here
is safe to rerun when a task is retried.
"""

import gc
import hashlib
import math
import posixpath
import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from itertools import batched
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import timestamp_millis
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardveil.functions.delimited import NEXT_CELL, NULL_CELL
from cardveil.functions.values import to_utc_ntz
from cardveil.settings import get_parallelism
from cardveil.sources import storage

PART_NAME = "part-%05d.parquet"

_MARKER_SET_ASIDE = "_REPLACING"

_LEAST_FILES_PER_TASK = 32
_MOST_FILES_PER_TASK = 512
_MOST_BYTES_PER_TASK = 1 << 30
_ENTRIES_PER_BATCH = 10_000
_BLOCK_BYTES = 8 << 20
_HIDDEN_FOLDER = re.compile(r"/[._][^/]*/")
_NUMBERED_PART = re.compile(r"part-([0-9]+)\.parquet")
_URI = re.compile(r"([a-z0-9]+):(?://([^/]*))?/(.*)", re.DOTALL)

# The garbage collector traverses this many objects in a few milliseconds. A worker's imports alone create far more.
_FEW_OBJECTS = 10_000

# Hadoop's S3 URI schemes, and a mapping from Arrow's S3 options to Hadoop config keys.
_S3_SCHEMES = ("s3", "s3a", "s3n")
_S3_SETTINGS = {
    "endpoint_override": "fs.s3a.endpoint",
    "region": "fs.s3a.endpoint.region",
    "access_key": "fs.s3a.access.key",
    "secret_key": "fs.s3a.secret.key",
    "session_token": "fs.s3a.session.token",
}


class FileSystemClient:
    """Resolves fully qualified paths, caching one connection per file system for the lifetime of a task."""

    def __init__(self, settings: dict[str, str] | None = None):
        self._settings = settings or {}
        self._stores: dict[tuple[str, str], tuple[fs.FileSystem, str]] = {}

    def locate(self, uri: str) -> tuple[fs.FileSystem, str]:
        """Resolve a URI to its file system and the path within it."""
        scheme, authority, path = _URI.fullmatch(uri).groups(default="")
        if (scheme, authority) not in self._stores:
            self._stores[scheme, authority] = self._connect(scheme, authority)
        filesystem, base_path = self._stores[scheme, authority]
        return filesystem, posixpath.join(base_path, path)

    def _connect(self, scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
        """Connect through the session's Hadoop connector if libhdfs is available, otherwise through Arrow's client."""
        if scheme != "file":
            with suppress(OSError):
                hadoop_conf = self._settings | {
                    "fs.defaultFS": f"{scheme}://{authority}/"
                }
                return fs.HadoopFileSystem("default", 0, extra_conf=hadoop_conf), "/"
        if scheme in _S3_SCHEMES:
            s3_options = {
                name: self._settings.get(conf_key)
                for name, conf_key in _S3_SETTINGS.items()
            }
            return (
                fs.S3FileSystem(
                    **{name: value for name, value in s3_options.items() if value}
                ),
                authority,
            )
        return fs.FileSystem.from_uri(f"{scheme}://{authority}/")

    def entries(
        self, folder: str, names: Sequence[str] | None = None
    ) -> list[fs.FileInfo]:
        """List a folder's direct children or, if ``names`` is given, the named entries that exist."""
        filesystem, path = self.locate(folder)
        selector = (
            fs.FileSelector(path.rstrip("/"))
            if names is None
            else [f"{path}/{name}" for name in names]
        )
        return [
            entry
            for entry in filesystem.get_file_info(selector)
            if entry.type != fs.FileType.NotFound
        ]

    def exists(self, uri: str) -> bool:
        """Return whether a file exists at the URI."""
        filesystem, path = self.locate(uri)
        return filesystem.get_file_info(path).is_file

    def names_below(self, uri: str, hidden_folders: bool = True) -> list[str]:
        """Recursively list the file names under a folder, optionally excluding hidden folders."""
        filesystem, path = self.locate(uri.rstrip("/"))
        entries = filesystem.get_file_info(
            fs.FileSelector(path, allow_not_found=True, recursive=True)
        )
        included = (
            entry
            for entry in entries
            if hidden_folders or not _HIDDEN_FOLDER.search(entry.path, len(path))
        )
        return [entry.base_name for entry in included if entry.is_file]

    def create(self, uri: str) -> pa.NativeFile:
        """Open a file for writing, creating its parent folder if needed."""
        filesystem, path = self.locate(uri)
        filesystem.create_dir(posixpath.dirname(path))
        return filesystem.open_output_stream(path, compression=None)

    def blocks(self, uri: str) -> Iterator[bytes]:
        """Yield a file's bytes one block at a time."""
        filesystem, path = self.locate(uri)
        with filesystem.open_input_stream(path, compression=None) as stream:
            while block := stream.read(_BLOCK_BYTES):
                yield block

    def digest(self, uri: str) -> str:
        """Return a file's MD5 checksum as a hex string."""
        checksum = hashlib.md5(usedforsecurity=False)
        for block in self.blocks(uri):
            checksum.update(block)
        return checksum.hexdigest()

    def move(self, source: str, target: str) -> None:
        """Rename a file within one file system."""
        filesystem, path = self.locate(target)
        filesystem.create_dir(posixpath.dirname(path))
        filesystem.move(self.locate(source)[1], path)

    def copy(self, source: str, target: str) -> None:
        """Copy to a hidden temp file, verify its checksum, then rename it, so readers never see a corrupt file.

        On a checksum mismatch, delete the temp file and raise ``OSError``.
        """
        temp_uri = posixpath.join(posixpath.dirname(target), f".{uuid.uuid4().hex}.tmp")
        source_checksum = hashlib.md5(usedforsecurity=False)
        try:
            with self.create(temp_uri) as stream:
                for block in self.blocks(source):
                    source_checksum.update(block)
                    stream.write(block)
            if self.digest(temp_uri) != source_checksum.hexdigest():
                raise OSError(f"the copy meant for {target} differs from its source")
            self.move(temp_uri, target)
        except OSError:
            filesystem, path = self.locate(temp_uri)
            with suppress(OSError):
                filesystem.delete_file(path)
            raise

    def footer(self, uri: str) -> pq.FileMetaData:
        """Read the footer metadata of a Parquet file."""
        filesystem, path = self.locate(uri)
        return pq.read_metadata(path, filesystem=filesystem)


def get_file_system_client(spark: SparkSession, *paths: str) -> FileSystemClient:
    """Return a client for fully qualified paths, using the session's file system settings unless all are local."""
    return FileSystemClient(
        None
        if all(path.startswith("file:") for path in paths)
        else storage.file_system_settings(spark)
    )


def repartition_files(
    df: DataFrame, file_count: int, *keys: str, size: int = 0
) -> DataFrame:
    """Repartition the rows based on ``file_count`` and the total ``size`` in bytes to be copied."""
    parallelism = min(
        get_parallelism(df.sparkSession), math.ceil(file_count / _LEAST_FILES_PER_TASK)
    )
    required_tasks = max(
        math.ceil(file_count / _MOST_FILES_PER_TASK),
        math.ceil(size / _MOST_BYTES_PER_TASK),
    )
    return df.repartition(max(parallelism, min(required_tasks, file_count), 1), *keys)


def for_each_file(
    df: DataFrame,
    action: Callable[[FileSystemClient, dict], dict[str, Any]],
    added_columns_ddl: str,
    *paths: str,
) -> DataFrame:
    """Run ``action`` on each row on the executors and append the columns it returns. It operates under ``paths``."""
    schema = StructType([*df.schema, *StructType.fromDDL(added_columns_ddl)])
    arrow_schema = to_arrow_schema(schema)
    client = get_file_system_client(df.sparkSession, *paths)

    def apply_action(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [row | action(client, row) for row in batch.to_pylist()], arrow_schema
            )
            # Freeze only at this point, since Arrow imports pandas lazily when it builds its first batch.
            _freeze_imports()

    return df.mapInArrow(apply_action, schema)


def _freeze_imports() -> None:
    """Exclude a Python worker's imports from garbage collection, since they live as long as the worker.

    Spark runs a full collection after every task, and traversing pandas, Arrow and PySpark costs as much as writing
    several hundred small files. Each worker is frozen only once, so objects created afterwards are still collected.
    """
    if len(gc.get_objects()) > _FEW_OBJECTS and gc.get_freeze_count() < _FEW_OBJECTS:
        gc.collect()
        gc.freeze()


def list_folder(
    spark: SparkSession, folder: str, names: Sequence[str] | DataFrame | None = None
) -> DataFrame:
    """Return ``file_name``, ``modified_at``, ``size_bytes`` and ``is_file`` for all or the named entries of a folder.

    Unlike Spark's own listing, this includes hidden and empty files. It runs in a single task or, if ``names``
    is a DataFrame with a ``file_name`` column, in the tasks that read it.
    """
    client = get_file_system_client(spark, folder)
    schema = StructType.fromDDL(
        "file_name string, millis bigint, size_bytes bigint, is_file boolean"
    )
    arrow_schema = to_arrow_schema(schema)

    def list_entries(file_names: Sequence[str] | None) -> Iterator[pa.RecordBatch]:
        for entries in batched(client.entries(folder, file_names), _ENTRIES_PER_BATCH):
            rows = [
                (
                    entry.base_name,
                    (entry.mtime_ns or 0) // 10**6,
                    entry.size,
                    entry.is_file,
                )
                for entry in entries
            ]
            yield pa.record_batch(list(zip(*rows, strict=True)), arrow_schema)

    def list_named_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from list_entries(batch["file_name"].to_pylist())

    if isinstance(names, DataFrame):
        entries_df = names.select("file_name").mapInArrow(list_named_entries, schema)
    else:
        entries_df = spark.range(1, numPartitions=1).mapInArrow(
            lambda _: list_entries(names), schema
        )
    modified_at = to_utc_ntz(timestamp_millis("millis")).alias("modified_at")
    return entries_df.select("file_name", modified_at, "size_bytes", "is_file")


def escapes_root(*relative_paths: str) -> bool:
    """Return whether any path built from a policy or a file name contains a ``..`` path traversal segment."""
    return any(".." in path.split("/") for path in relative_paths)


def place_part(files: FileSystemClient, source: str, target: str) -> int | None:
    """Move a Parquet file unless the target exists. Return the target's row count, or None if it is unreadable."""
    if not files.exists(target) and files.exists(source):
        files.move(source, target)
    with suppress(FileNotFoundError, pa.ArrowInvalid):
        return files.footer(target).num_rows
    return None


def move_part(files: FileSystemClient, source: str, target: str) -> int:
    """Move a Parquet file, overwriting any existing target. Return the target's row count."""
    if files.exists(source):
        files.move(source, target)
    return files.footer(target).num_rows


def write_marker(files: FileSystemClient, marker: str, _parts: int = 0) -> bool:
    """Create an empty marker file if it is missing, and return whether it now exists."""
    if not files.exists(marker):
        files.create(marker).close()
    return files.exists(marker)


def open_folder(files: FileSystemClient, marker: str) -> bool:
    """Rename a folder's marker before its parts change. Skip it and return False if it has unrecognized data files."""
    folder = posixpath.dirname(marker)
    if not all(map(_NUMBERED_PART.fullmatch, _list_data_file_names(files, folder))):
        return False
    if files.exists(marker):
        files.move(marker, f"{folder}/{_MARKER_SET_ASIDE}")
    return True


def close_folder(files: FileSystemClient, marker: str, parts: int) -> bool:
    """Mark an opened folder as complete, with its data in the first ``parts`` numbered part files.

    Any extra part files left by an earlier attempt are first overwritten with empty tables.
    """
    folder = posixpath.dirname(marker)
    for name in _list_data_file_names(files, folder):
        if not (part_match := _NUMBERED_PART.fullmatch(name)):
            return False
        if int(part_match[1]) >= parts:
            schema = files.footer(f"{folder}/{PART_NAME % 0}").schema.to_arrow_schema()
            with files.create(f"{folder}/{name}") as stream:
                pq.write_table(schema.empty_table(), stream)
    if files.exists(renamed_marker := f"{folder}/{_MARKER_SET_ASIDE}"):
        files.move(renamed_marker, marker)
    return write_marker(files, marker)


def _list_data_file_names(files: FileSystemClient, folder: str) -> list[str]:
    return [
        name
        for name in files.names_below(folder, hidden_folders=False)
        if not name.startswith((".", "_"))
    ]


def write_chunks(files: FileSystemClient, folder: str, chunks: pa.Table) -> pa.Table:
    """Write one part's chunks to Parquet, with a string column per header name, and return the file's metadata."""
    names = column_names(chunks["header"][0].as_py())
    non_empty = chunks.filter(pc.cast(chunks["records"], pa.bool_()))
    table = pa.table(
        _unpack_columns(
            non_empty["columns"].take(pc.sort_indices(non_empty["first_record"])),
            len(names),
        ),
        names=names,
    )
    part_path = (
        f"{folder}/part-{chunks['part'][0].as_py():015d}-{uuid.uuid4().hex}.parquet"
    )
    with files.create(part_path) as stream:
        pq.write_table(table, stream, store_schema=False)
    return pa.table(
        {
            "file_name": chunks["file_name"][:1],
            "source": [part_path],
            "rows": [len(table)],
        }
    )


def _unpack_columns(chunks: pa.ChunkedArray, num_columns: int) -> list[pa.ChunkedArray]:
    """Unpack consecutive chunks into full columns in a single split, since most files are small and some are wide."""
    column_major_indices = (
        np.arange(len(chunks) * num_columns).reshape(len(chunks), num_columns).T.ravel()
    )
    values = pc.list_flatten(
        pc.split_pattern(pc.list_flatten(chunks).take(column_major_indices), NEXT_CELL)
    )
    cells = pc.if_else(
        pc.equal(values, pa.scalar(NULL_CELL, values.type)),
        pa.scalar(None, values.type),
        values,
    )
    num_rows = len(cells) // max(num_columns, 1)
    return [cells.slice(index * num_rows, num_rows) for index in range(num_columns)]


def column_names(header: list[str]) -> list[str]:
    """Make empty or duplicate header names unique by appending the column index, as Spark's CSV reader does."""
    name_counts = Counter(name.lower() for name in header)
    names = []
    for index, name in enumerate(header):
        if not name or name_counts[name.lower()] > 1:
            name = f"{name or '_c'}{index}"
            while name.lower() in name_counts:
                name += "_"
            name_counts[name.lower()] = 1
        names.append(name)
    return names
