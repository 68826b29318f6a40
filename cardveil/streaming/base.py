"""Shared streaming support: checkpointing, idempotent writes and incremental reads of a stored table."""

import math
import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, inline, lit, struct
from pyspark.sql.streaming import StreamingQuery

from cardveil.errors import ConfigurationError
from cardveil.operators.lookup import lookup_join
from cardveil.sources import scratch, storage
from cardveil.sources.scratch import StagedTable
from cardveil.sources.versioned import KeyedTable

FILES_PER_BATCH = 1000

# By default, Spark ignores files that are a week older than the newest one it has seen.
UNLIMITED_FILE_AGE = "36500d"

# Late rows must not be dropped, so there is no watermark and state grows without bound. Unless the session overrides
# these settings, state is stored in RocksDB and each checkpoint holds only that batch's changelog.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_start_lock = threading.Lock()

_SLICE_COLUMN = "__slice"


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in one folder and resumes from there on restart.

    Spark may replay a micro-batch after a failure. Every table write therefore uses the batch ID as its version
    number, which makes it idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that precede ``foreachBatch``."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the stored tables."""

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start or resume the query. Without a trigger, it processes the available data and stops."""

        def process_in_scope(batch: DataFrame, batch_id: int) -> None:
            with scratch.scope():
                self.process(batch, batch_id)

        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_in_scope)
        )
        writer = writer.trigger(**(trigger or {"availableNow": True}))
        with _use_rocksdb_state_store(self.spark):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def catch_up(
        self, path: str, columns: Sequence[str] = ("*",), batches: int = 2
    ) -> DataFrame:
        """Incrementally process a Parquet folder or file, reading it in place, and return the result.

        A folder's files are processed oldest first, and more may be added later. A single file is processed in
        slices, one query run each, and must not change; use another job folder to stream a new version of it.
        """
        source_df = self.spark.read.parquet(storage.literal(path))
        if storage.is_file(self.spark, path):
            self._take_slices(
                source_df, storage.file_version(self.spark, path), columns, batches
            )
        else:
            batch_size = min(
                max(math.ceil(storage.count_entries(self.spark, path) / batches), 1),
                FILES_PER_BATCH,
            )
            reader = self.spark.readStream.options(
                maxFilesPerTrigger=batch_size, maxFileAge=UNLIMITED_FILE_AGE
            )
            self.start(
                reader.schema(source_df.schema)
                .parquet(storage.literal(path))
                .select(*columns)
            ).awaitTermination()
        return self.result()

    def _take_slices(
        self, source_df: DataFrame, version: str, columns: Sequence[str], batches: int
    ) -> None:
        """Stream one control file per slice and join it to that slice's source rows, so no raw data is copied."""
        control_dir = f"{self.folder}/tickets"
        prefix = f"{version}-{batches}-"
        control_files = [
            name
            for name in storage.list_entry_names(self.spark, control_dir)
            if not name.startswith("_")
        ]
        if not all(name.startswith(prefix) for name in control_files):
            raise ConfigurationError(
                f"the stream in {self.folder} was fed with another version of its file"
            )
        sliced_df = source_df.select(
            *columns, (col("_metadata.row_index") % batches).alias(_SLICE_COLUMN)
        )
        storage.make_folder(self.spark, control_dir)
        control_df = self.spark.readStream.option(
            "maxFileAge", UNLIMITED_FILE_AGE
        ).text(storage.literal(control_dir))
        stream = sliced_df.join(
            broadcast(
                control_df.select(col("value").cast("bigint").alias(_SLICE_COLUMN))
            ),
            _SLICE_COLUMN,
        )
        for slice_id in range(max(len(control_files) - 1, 0), batches):
            if f"{prefix}{slice_id}" not in control_files:
                storage.create_if_absent(
                    self.spark,
                    f"{control_dir}/{prefix}{slice_id}",
                    str(slice_id),
                    f"{control_dir}/_{uuid4().hex}",
                )
            self.start(stream.drop(_SLICE_COLUMN)).awaitTermination()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Apply the RocksDB defaults temporarily, which is enough because a query copies the session config at startup."""
    with _start_lock:
        missing_conf = {
            name: value
            for name, value in _STATE_STORE_CONF.items()
            if spark.conf.get(name, None) is None
        }
        for name, value in missing_conf.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name in missing_conf:
                spark.conf.unset(name)


def stage_updates(df: DataFrame, key: str) -> StagedTable:
    """Stage a batch's rows, one per ``key``, for :func:`signed_changes`."""
    return scratch.stage(df, "offers", least=F.min(key), greatest=F.max(key))


def signed_changes(
    table: KeyedTable, updates: StagedTable, order_column: str
) -> DataFrame:
    """Return the changelog for applying ``updates`` to a table that keeps the highest ``order_column`` row per key.

    A new or superseding row has ``sign`` 1 and the stored row it replaces has -1, so totals can be updated
    incrementally without re-aggregating the table. Only stored rows whose key is in ``updates`` are shuffled, and
    when keys increase over time, the key range filter lets the scan skip older files.
    """
    key, columns = table.key, updates.df.columns
    in_range_df = table.read().filter(
        col(key).between(updates.metrics["least"], updates.metrics["greatest"])
    )
    existing_df = table.merge(
        lookup_join(in_range_df, updates.df.select(key), key, updates.rows, "left_semi")
    )
    new_df = updates.df.select(key, struct(lit(1).alias("sign"), *columns).alias("new"))
    old_df = existing_df.select(
        key, struct(lit(-1).alias("sign"), *columns).alias("old")
    )
    is_newer = col("old").isNull() | (
        col("new")[order_column] > col("old")[order_column]
    )
    return (
        new_df.join(old_df, key, "left")
        .filter(is_newer)
        .select(inline(array("new", "old")))
        .dropna(subset="sign")
    )
