"""The durable log of status changes from which the state of the work queue is derived."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, monotonically_increasing_id, now

from cardveil.functions.values import to_utc_ntz
from cardveil.sources.versioned import MergedTable

PENDING = "pending"
PROCESSING = "processing"
PROCESSED = "processed"
FAILED = "failed"
DROPPED = "dropped"
WAITING_STATUSES = (PENDING, PROCESSING)
QUEUED_STATUSES = (*WAITING_STATUSES, FAILED)

EVENT_SCHEMA = "event_id bigint, file_name string, event_at timestamp_ntz, status string, reason string"


class QueueLog:
    """An append-only event table. ``adopted`` is an existing log to include as read-only history."""

    def __init__(
        self, spark: SparkSession, path: str, adopted: DataFrame | None = None
    ):
        self._table = MergedTable(
            spark, path, EVENT_SCHEMA, merge=lambda events: events.hint("rebalance")
        )
        self._adopted = adopted
        self._last_id: int | None = None

    def events(self) -> DataFrame:
        """Return all events, including those from ``adopted``."""
        stored_df = self._table.read()
        return (
            stored_df
            if self._adopted is None
            else self._adopted.select(stored_df.columns).unionByName(stored_df)
        )

    def record(
        self, files: DataFrame, statuses: Column, reason: Column | None = None
    ) -> None:
        """Append one event per file and status, in status order, with monotonically increasing event IDs."""
        if self._last_id is None:
            self._last_id = self.events().agg(F.max("event_id")).first()[0] or 0
        reason = lit(None).cast("string") if reason is None else reason
        events = files.select(
            "file_name", explode(statuses).alias("status"), reason.alias("reason")
        )
        metadata = {
            "event_id": monotonically_increasing_id() + self._last_id + 1,
            "event_at": to_utc_ntz(now()),
        }
        result = self._table.update(
            events.withColumns(metadata), last_id=F.max("event_id")
        )
        self._last_id = result.metrics["last_id"] or self._last_id
