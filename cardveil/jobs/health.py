"""Health checks for a running ingestion job: operator alerts and time series metrics for monitoring tools."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from cardveil.functions import names, values
from cardveil.operators import queue
from cardveil.operators.alerts import build_ingestion_alerts
from cardveil.sources.landing import Landing
from cardveil.sources.queue_log import QueueLog
from cardveil.sources.reports import write_json_lines
from cardveil.sources.scratch import StagedTable
from cardveil.sources.versioned import VersionedTable

_OBSERVATIONS_SCHEMA = "file_name string, seen_at timestamp_ntz"
_ALERTS_SCHEMA = "alert string, file_name string, since timestamp_ntz, detail string"

_log = logging.getLogger(__name__)


class HealthCheck:
    """Maintains the ``uploads`` and ``alerts`` tables and the ``metrics`` JSON Lines output under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.alerts = VersionedTable(spark, f"{folder}/alerts", _ALERTS_SCHEMA)
        self._uploads = VersionedTable(spark, f"{folder}/uploads", _OBSERVATIONS_SCHEMA)
        self._metrics_folder = f"{folder}/metrics"

    def run(
        self, landing: Landing, queue_log: QueueLog, now: datetime | None = None
    ) -> StagedTable:
        """Append a metrics record and overwrite the alerts with those active at ``now`` (UTC)."""
        now = now or datetime.now(UTC)
        files = landing.files()
        events = queue_log.events()
        totals = queue.queue_totals(events).withColumn(
            "timestamp", values.timestamp_literal(now)
        )
        counts = (
            write_json_lines(totals, self._metrics_folder)
            .select(*queue.COUNTERS)
            .first()
        )
        _log.info("files processed: %d, failed: %d, queued: %d", *counts)

        alerts = self.alerts.replace(
            build_ingestion_alerts(events, files, self._sight_uploads(files, now), now)
        )
        for alert_type, count in sorted(alerts.df.groupBy("alert").count().collect()):
            _log.warning("%s: %d files", alert_type, count)
        return alerts

    def _sight_uploads(self, files: DataFrame, now: datetime) -> DataFrame:
        """Record when each partial upload was first seen, and drop entries for those that no longer exist."""
        partial_uploads = files.filter(
            names.is_partial_upload(col("file_name"))
        ).select("file_name")
        observations = partial_uploads.join(self._uploads.read(), "file_name", "left")
        return self._uploads.replace(
            observations.withColumn(
                "seen_at", coalesce("seen_at", values.timestamp_literal(now))
            )
        ).df
