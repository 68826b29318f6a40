"""Ingestion monitoring queries over the queue log and file watcher events."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cardveil.operators import alerts, arrivals, queue
from cardveil.plans.warehouse import LISTED_AT, Warehouse
from cardveil.sources.reports import write_json_lines


def current_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's latest status, attempt count and the status it would have after a restart."""
    return queue.current_file_status(Warehouse(spark, data_dir)["queue_events"])


def reconcile_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the queue with the landing directory to find unqueued files and entries whose file is missing."""
    tables = Warehouse(spark, data_dir)
    return queue.reconcile_queue(
        tables["queue_events"], tables.landing().files(), tables["watch_events"]
    )


def unresolved_failures(
    spark: SparkSession, data_dir: str, as_of: datetime = LISTED_AT
) -> DataFrame:
    """List failed files that remain in the landing directory and need manual intervention."""
    tables = Warehouse(spark, data_dir)
    return queue.unresolved_failures(
        tables["queue_events"], tables.landing().files(), as_of
    )


def oldest_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog of pending files in processing order."""
    tables = Warehouse(spark, data_dir)
    return queue.oldest_pending(tables["queue_events"], tables.landing().files())


def ingest_metrics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write a time series of processed, failed and queued file counts as JSON Lines, and read it back."""
    tables = Warehouse(spark, data_dir, work_dir)
    return write_json_lines(
        queue.ingest_metrics(tables["queue_events"]), tables.path("metrics")
    )


def processing_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per file processing attempt, with its wait time, processing time and outcome."""
    return queue.processing_attempts(Warehouse(spark, data_dir)["queue_events"]).drop(
        "event_id"
    )


def approx_processing_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate p50, p95 and p99 processing time per table."""
    return queue.processing_quantiles(Warehouse(spark, data_dir)["queue_events"])


def stale_uploads(
    spark: SparkSession, data_dir: str, as_of: datetime = LISTED_AT
) -> DataFrame:
    """Find partial uploads still in the landing directory more than an hour after they were first seen."""
    tables = Warehouse(spark, data_dir)
    return arrivals.stale_uploads(
        tables["watch_events"], tables.landing().files(), as_of
    )


def intake_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = LISTED_AT
) -> DataFrame:
    """Combine stale uploads, unresolved failures and queue/landing directory mismatches into one alert feed."""
    tables = Warehouse(spark, data_dir)
    return alerts.build_ingestion_alerts(
        tables["queue_events"], tables.landing().files(), tables["watch_events"], as_of
    )


def missing_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges with no delivery for each table."""
    tables = Warehouse(spark, data_dir)
    return arrivals.missing_deliveries(tables["watch_events"], tables["table_policies"])


def delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency from file arrival to completion marker for each published dataset."""
    tables = Warehouse(spark, data_dir)
    return arrivals.delivery_latency(tables["storage_objects"], tables["watch_events"])
