"""Streaming jobs that track file arrivals and upload timeouts from directory watcher events."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct, when

from cardveil.functions import names, values
from cardveil.operators.arrivals import UPLOAD_TIMEOUT_SECONDS, is_arrival
from cardveil.operators.lookup import lookup_join
from cardveil.operators.routing import data_files
from cardveil.sources.scratch import stage
from cardveil.sources.versioned import MergedTable
from cardveil.streaming.base import StreamJob

_ARRIVALS_SCHEMA = (
    "file_name string, first_event_id bigint, first_seen timestamp_ntz, event_count bigint, "
    "completed_at timestamp_ntz, size_bytes bigint"
)
_UPLOAD_EVENTS_SCHEMA = "final_name string, upload string, seen_at timestamp_ntz"
_UPLOADS_SCHEMA = "file_name string, final_name string, started_at timestamp_ntz, finished_at timestamp_ntz, batch bigint"

# An upload can use either of two temporary suffixes, each optionally preceded by ".csv".
_UPLOADS_PER_NAME = 4


def _latest_per_file(df: DataFrame, order_column: str) -> DataFrame:
    latest = max_by(struct(*df.drop("file_name").columns), order_column).alias("latest")
    return df.groupBy("file_name").agg(latest).select("file_name", "latest.*")


class ArrivalStream(StreamJob):
    """Maintains one arrival record per data file, regardless of repeated or late watcher events."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._arrivals = MergedTable(
            spark,
            f"{folder}/arrivals",
            _ARRIVALS_SCHEMA,
            lambda df: _latest_per_file(df, "event_count"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        completion = struct(
            "event_id", col("seen_at").alias("completed_at"), "size_bytes"
        )
        return (
            data_files(stream)
            .dropDuplicates(["event_id"])
            .groupBy("file_name")
            .agg(
                F.min("event_id").alias("first_event_id"),
                F.min("seen_at").alias("first_seen"),
                count(lit(1)).alias("event_count"),
                F.max(when(is_arrival(), completion)).alias("last"),
            )
            .select("*", "last.completed_at", "last.size_bytes")
            .drop("last")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self._arrivals.has(batch_id):
            # Spark only commits its state store once the batch is fully consumed, even on replay.
            batch.write.format("noop").mode("append").save()
        else:
            self._arrivals.update(batch, batch_id)

    def result(self) -> DataFrame:
        return self._arrivals.current()


def _compact_upload_events(sightings: DataFrame) -> DataFrame:
    """Keep the earliest timestamp per upload and every distinct move timestamp.

    All moves are retained because a late event can shift an upload's start time before any of them.
    """
    moved_at = when(col("upload").isNull(), col("seen_at")).alias("move")
    return (
        sightings.groupBy("final_name", "upload", moved_at)
        .agg(F.min("seen_at").alias("seen_at"))
        .drop("move")
    )


class UploadTimeoutStream(StreamJob):
    """Reports uploads that were not moved to their final name within the timeout.

    Unfinished uploads are evaluated at ``as_of``, which defaults to the current time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        as_of: datetime | None = None,
        timeout: int = UPLOAD_TIMEOUT_SECONDS,
    ):
        super().__init__(spark, folder)
        self._as_of = as_of
        self._timeout = timeout
        self._sightings = MergedTable(
            spark, f"{folder}/sightings", _UPLOAD_EVENTS_SCHEMA, _compact_upload_events
        )
        self._uploads = MergedTable(
            spark,
            f"{folder}/uploads",
            _UPLOADS_SCHEMA,
            lambda df: _latest_per_file(df, "batch"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        file_name = col("file_name")
        is_upload = names.is_partial_upload(file_name)
        is_move = names.is_data_file(file_name) & (col("event_kind") == "moved_to")
        events = stream.filter(col("seen_at").isNotNull() & (is_upload | is_move))
        upload = when(is_upload, file_name).alias("upload")
        return events.select(
            names.final_name(file_name).alias("final_name"), upload, "seen_at"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new_events = stage(_compact_upload_events(batch), "sightings")
        self._sightings.update(new_events.df, batch_id)
        affected_names = new_events.df.select("final_name").distinct()
        events = lookup_join(
            self._sightings.read(),
            affected_names,
            "final_name",
            new_events.rows,
            "left_semi",
        )
        is_move = col("upload").isNull()
        start_times = (
            events.filter(~is_move)
            .groupBy("upload", "final_name")
            .agg(F.min("seen_at").alias("started_at"))
        )
        finish_times = (
            lookup_join(
                events.filter(is_move).drop("upload"),
                start_times,
                "final_name",
                _UPLOADS_PER_NAME * new_events.rows,
            )
            .filter("seen_at >= started_at")
            .groupBy("upload")
            .agg(F.min("seen_at").alias("finished_at"))
        )
        uploads = start_times.join(finish_times, "upload", "left").withColumnRenamed(
            "upload", "file_name"
        )
        self._uploads.update(
            uploads.withColumn("batch", lit(batch_id).cast("bigint")), batch_id
        )

    def result(self) -> DataFrame:
        end_time = coalesce(
            "finished_at", values.timestamp_literal(self._as_of or datetime.now(UTC))
        )
        is_timed_out = (
            values.seconds_between(col("started_at"), end_time) > self._timeout
        )
        return self._uploads.current().filter(is_timed_out).drop("batch")
