"""Streaming work queue metrics per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from cardveil.functions import names
from cardveil.functions.columns import sum_or_zero, union_all
from cardveil.operators.queue import COUNTERS
from cardveil.sources.queue_log import FAILED, PROCESSED, WAITING_STATUSES
from cardveil.sources.versioned import KeyedTable, MergedTable
from cardveil.streaming.base import StreamJob, signed_changes, stage_updates

_FILE_STATES_SCHEMA = (
    "file_name string, event_id bigint, status string, processed bigint"
)
_COUNTS_SCHEMA = "table_name string, processed bigint, failed bigint, queue_size bigint"


def _file_states(events: DataFrame) -> DataFrame:
    latest = F.max(struct("event_id", "status")).alias("latest")
    states_df = events.groupBy("file_name").agg(
        latest, F.sum("processed").alias("processed")
    )
    return states_df.select("file_name", "latest.*", "processed")


def _aggregate_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("table_name").agg(
        *[sum_or_zero(name).alias(name) for name in COUNTERS]
    )


class QueueMetricsStream(StreamJob):
    """Writes per-table counts of processed, failed and queued files after every micro-batch of status events."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._files = KeyedTable(
            spark, f"{folder}/files", _FILE_STATES_SCHEMA, "file_name", _file_states
        )
        self._counts = MergedTable(
            spark,
            f"{folder}/counts",
            _COUNTS_SCHEMA,
            _aggregate_counts,
            compact_after=1,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        processed = (col("status") == PROCESSED).cast("bigint").alias("processed")
        return stream.select(
            "file_name", "event_id", "status", processed
        ).dropDuplicates(["event_id"])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        updates = stage_updates(_file_states(batch), "file_name")
        status, sign = col("status"), col("sign")
        status_deltas_df = signed_changes(self._files, updates, "event_id").select(
            "file_name",
            when(status == FAILED, sign).alias("failed"),
            when(status.isin(*WAITING_STATUSES), sign).alias("queue_size"),
        )
        deltas_df = union_all(
            [status_deltas_df, updates.df.select("file_name", "processed")]
        )
        # Commit the counts first, since their deltas are computed against the file states from before this batch.
        self._counts.update(
            _aggregate_counts(
                deltas_df.withColumn(
                    "table_name", names.extract_table_name(col("file_name"))
                )
            ),
            batch_id,
        )
        self._files.update(updates.df, batch_id)

    def result(self) -> DataFrame:
        return self._counts.read()
