"""Long-running streaming ingestion of incoming files."""

import math
from collections.abc import Iterator
from time import monotonic

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    col,
    floor,
    lit,
    max_by,
    struct,
    substring_index,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from cardveil.functions import names
from cardveil.jobs.intake import Intake, is_successful
from cardveil.jobs.publish import PUBLISHED
from cardveil.operators.lookup import lookup_join
from cardveil.operators.ordered import running_sum, with_window_measures
from cardveil.operators.queue import reconcile_ledger
from cardveil.operators.routing import data_files
from cardveil.sources import scratch, storage
from cardveil.sources.landing import UNREADABLE, Landing, TableLanding, named_in
from cardveil.sources.landing_folder import FolderLanding
from cardveil.sources.queue_log import DROPPED, PENDING, QueueLog
from cardveil.sources.scratch import StagedTable, stage
from cardveil.sources.transfer import list_folder
from cardveil.sources.versioned import MergedTable
from cardveil.streaming.base import UNLIMITED_FILE_AGE, StreamJob

POLL_SECONDS, RESCAN_SECONDS = 10, 1000
VANISHED = "vanished"

_FILE_VERSION_COLUMNS = ["file_name", "modified_at", "size_bytes"]
_OUTCOMES_SCHEMA = (
    "file_name string, modified_at timestamp_ntz, size_bytes bigint, status string, outcome string, "
    "data_path string, row_count bigint, batch bigint"
)
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def _latest_outcomes(outcomes: DataFrame) -> DataFrame:
    latest = max_by(struct(*outcomes.columns), "batch").alias("latest")
    return outcomes.groupBy("file_name").agg(latest).select("latest.*")


class IntakeStream(StreamJob):
    """Ingests a stream of ``file_name``, ``modified_at`` and ``file_text`` rows, logging every status."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ingestion_job: Intake,
        queue_log: QueueLog,
    ):
        super().__init__(spark, folder)
        self._intake = ingestion_job
        self._log = queue_log
        self._outcomes = MergedTable(
            spark, f"{folder}/outcomes", _OUTCOMES_SCHEMA, _latest_outcomes
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if not self._outcomes.has(batch_id):
            self._take_in(TableLanding(batch), batch_id)

    def result(self) -> DataFrame:
        is_published = (col("outcome") == PUBLISHED).alias("marked")
        return self._outcomes.current().select(
            "file_name", "status", "outcome", "data_path", "row_count", is_published
        )

    def _take_in(self, landing: Landing, batch_id: int) -> None:
        outcomes_df = landing.files().join(
            self._intake.work_off(landing, self._log).drop("keys_added"), "file_name"
        )
        self._outcomes.update(
            outcomes_df.withColumn("batch", lit(batch_id).cast("bigint")), batch_id
        )
        # Clear files only after their outcomes are committed, so a restart still finds any file without one.
        self._intake.clear_finished(landing, outcomes_df)


def stream_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ``file_name`` of each data file in a folder: existing files first, then new arrivals.

    Like any file watcher, it misses some files: hidden files, empty files and names it has already seen.
    """
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    reader = reader.options(
        pathGlobFilter=f"*{names.DATA_SUFFIX}",
        maxFileAge=UNLIMITED_FILE_AGE,
        ignoreMissingFiles=True,
    )
    return reader.load(storage.literal(folder)).select(
        substring_index("path", "/", -1).alias("file_name")
    )


class FolderIntakeStream(IntakeStream):
    """Ingests files from a landing folder, driven by a stream of ``file_name`` notifications and by rescans.

    Notifications are only hints. The folder is the source of truth: a data file is pending if no outcome is stored
    for its name, modification time and size. Nothing is lost if the watcher misses a file, reports one that no longer
    exists, or restarts with a different batch size. Senders must write under a temporary partial-file name first.

    Every ingestion run scans the token map and the destination's inventory, however few files it has. All pending
    files therefore share one run, unless ``files_per_batch`` is set to commit outcomes in smaller batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ingestion_job: Intake,
        queue_log: QueueLog,
        landing_folder: str,
        files_per_batch: int | None = None,
    ):
        super().__init__(spark, folder, ingestion_job, queue_log)
        self._landing_folder = storage.qualify_path(
            spark, storage.require_path(spark, landing_folder)
        )
        self._files_per_batch = files_per_batch
        self._announced = MergedTable(
            spark, f"{folder}/announced", "file_name string", lambda df: df.distinct()
        )
        self._rescan_seconds: float | None = None
        self._rescanned_at = -math.inf
        self._seen_listing = None

    def watch(
        self, poll_seconds: int | None = None, rescan_seconds: float = RESCAN_SECONDS
    ) -> StreamingQuery:
        """Start watching the landing folder, rescanning it immediately and then every ``rescan_seconds``.

        Without ``poll_seconds``, the query processes the available files and stops.
        """
        self._rescan_seconds = rescan_seconds
        # The heartbeat triggers a batch even when no new file is reported, so missed files need not wait for one.
        heartbeat_df = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        trigger = {"processingTime": f"{poll_seconds} seconds"} if poll_seconds else {}
        return self.start(
            stream_arrivals(self.spark, self._landing_folder).union(
                heartbeat_df.select(lit(None))
            ),
            **trigger,
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        notifications = stage(
            data_files(batch).select("file_name").distinct(), "announced"
        )
        listing = self._list()
        is_watching = self._rescan_seconds is not None
        if is_watching and monotonic() >= self._rescanned_at + self._rescan_seconds:
            self.rescan()
        elif is_watching and listing.metrics["digest"] != self._seen_listing:
            self._work_off(listing.df, listing.rows)
        elif notifications.rows:
            self._work_off(named_in(listing.df, notifications.df), notifications.rows)
        self._seen_listing = listing.metrics["digest"]

        if notifications.rows and not self._announced.has(batch_id):
            history_df = self._announced.read().union(
                self._outcomes.read().select("file_name")
            )
            known_df = lookup_join(
                history_df,
                notifications.df,
                "file_name",
                notifications.rows,
                "left_semi",
            )
            self._log.record(
                notifications.df.join(known_df, "file_name", "left_anti"),
                lit([PENDING, DROPPED]),
            )
            self._announced.update(notifications.df, batch_id)

    def rescan(self) -> None:
        """Drop queue entries for missing files and ingest every pending file, with or without a notification."""
        self._rescanned_at = monotonic()
        with scratch.scope():
            listing = self._list()
            missing = stage(
                reconcile_ledger(self._log.events(), listing.df).filter(
                    col("finding") == VANISHED
                ),
                "gone",
            )
            if missing.rows:
                self._log.record(missing.df, lit([DROPPED]))
            self._work_off(listing.df, listing.rows)

    def result(self) -> DataFrame:
        """Return outcomes with ``found_by`` (watcher or rescan). Files reported but never found are ``vanished``."""
        notifications_df = self._announced.current().withColumn(
            "found_by", lit("watcher")
        )
        files_df = super().result().join(notifications_df, "file_name", "full")
        return files_df.fillna(
            {"found_by": "rescan", "status": VANISHED, "marked": False}
        )

    def _list(self) -> StagedTable:
        files_df = data_files(
            list_folder(self.spark, self._landing_folder).filter("is_file")
        ).select(_FILE_VERSION_COLUMNS)
        return stage(
            files_df, "listing", digest=bit_xor(xxhash64(*_FILE_VERSION_COLUMNS))
        )

    def _work_off(self, files_df: DataFrame, file_count: int) -> None:
        """Ingest the pending files in ``files_df``, oldest first. ``file_count`` is an upper bound on its row count."""
        history_df = lookup_join(
            self._outcomes.read(),
            files_df.select("file_name"),
            "file_name",
            file_count,
            "left_semi",
        )
        # An unreadable file has no final outcome yet, and a file that should have been archived was redelivered.
        should_reprocess = (col("outcome") == UNREADABLE) | (
            is_successful() & lit(self._intake.archive is not None)
        )
        unprocessed_df = files_df.join(
            _latest_outcomes(history_df).filter(~should_reprocess),
            _FILE_VERSION_COLUMNS,
            "left_anti",
        )
        pending = stage(unprocessed_df.select("file_name", "modified_at"), "waiting")
        if not pending.rows:
            return
        for batch in self._batches(pending):
            with scratch.scope():
                self._take_in(
                    FolderLanding(self.spark, self._landing_folder, batch),
                    self._outcomes.next_number(),
                )

    def _batches(self, pending: StagedTable) -> Iterator[DataFrame]:
        """Yield one batch of files per run, oldest first. The ingestion job orders the files within each run."""
        if self._files_per_batch is None or pending.rows <= self._files_per_batch:
            yield pending.df
            return
        ranked_df = with_window_measures(
            pending.df, [], ["modified_at", "file_name"], turn=running_sum(lit(1))
        )
        batch_column = floor((col("turn") - 1) / self._files_per_batch).alias("batch")
        batches_df = stage(ranked_df.select("file_name", batch_column), "batches").df
        for batch_index in range(math.ceil(pending.rows / self._files_per_batch)):
            yield batches_df.filter(col("batch") == batch_index)
