"""Work queue state derived from the event log. A file's status comes from its highest ``event_id``."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    percentile_approx,
    struct,
    when,
)

from cardveil.functions import names, values
from cardveil.functions.columns import sum_or_zero
from cardveil.operators.ordered import (
    lead_row,
    lag_row,
    running_max,
    running_sum,
    with_window_measures,
)
from cardveil.operators.routing import data_files
from cardveil.sources.queue_log import (
    FAILED,
    PENDING,
    PROCESSED,
    PROCESSING,
    QUEUED_STATUSES,
    WAITING_STATUSES,
)

METRICS_PERIOD_SECONDS = 1000
COUNTERS = ("processed", "failed", "queue_size")

_QUANTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
_QUANTILE_ACCURACY = 10_000


def _has_status(*statuses: str) -> Column:
    return col("status").isin(*statuses)


def _count_distinct_events(status: str) -> Column:
    return count_distinct(when(_has_status(status), col("event_id")))


def latest_events(events: DataFrame, **measures: Column) -> DataFrame:
    """Return each file's latest event, plus any additional aggregates over its events."""
    latest = F.max(struct("event_id", "event_at", "status", "reason")).alias("latest")
    aggregates = [measure.alias(name) for name, measure in measures.items()]
    return (
        events.groupBy("file_name")
        .agg(latest, *aggregates)
        .select("file_name", "latest.*", *measures)
    )


def current_file_status(events: DataFrame) -> DataFrame:
    """Return each file's latest event, its number of ``attempts``, and the status it would have after a restart."""
    restart_status = when(_has_status(PROCESSING), PENDING).when(
        ~_has_status(PROCESSED), col("status")
    )
    return latest_events(
        events, attempts=_count_distinct_events(PROCESSING)
    ).withColumn("restart_status", restart_status)


def queue_totals(events: DataFrame) -> DataFrame:
    """Return one row with the cumulative processed count and the current failed and waiting file counts."""
    return latest_events(events, processed=_count_distinct_events(PROCESSED)).agg(
        sum_or_zero("processed").alias("processed"),
        count_if(_has_status(FAILED)).alias("failed"),
        count_if(_has_status(*WAITING_STATUSES)).alias("queue_size"),
    )


def reconcile_ledger(events: DataFrame, files: DataFrame) -> DataFrame:
    """Reconcile the queue with the landing folder's data files. The ``finding`` is known, vanished or new."""
    landed_files = data_files(files).select(
        "file_name", "modified_at", lit(True).alias("landed")
    )
    is_queued = coalesce(_has_status(*QUEUED_STATUSES), lit(False))
    finding = (
        when(col("landed").isNull(), "vanished")
        .when(is_queued, "known")
        .otherwise("new")
    )
    return (
        latest_events(events)
        .join(landed_files, "file_name", "full")
        .filter(is_queued | col("landed"))
        .select(
            "file_name",
            finding.alias("finding"),
            col("status").alias("last_status"),
            "modified_at",
        )
    )


def reconcile_queue(
    events: DataFrame, files: DataFrame, watcher_events: DataFrame
) -> DataFrame:
    """Extend :func:`reconcile_ledger` with ``watched``: whether the folder watcher ever detected the file name."""
    watched_files = (
        watcher_events.select("file_name").distinct().withColumn("watched", lit(True))
    )
    return (
        reconcile_ledger(events, files)
        .join(watched_files, "file_name", "left")
        .fillna({"watched": False})
    )


def recover_queue(events: DataFrame, files: DataFrame) -> DataFrame:
    """Determine each file's ``recovery`` action on restart: dropped, held, reset, kept or enqueued."""
    status = col("last_status")
    recovery = (
        when(col("finding") == "vanished", "dropped")
        .when(status == FAILED, "held")
        .when(status == PROCESSING, "reset")
        .when(status == PENDING, "kept")
        .otherwise("enqueued")
    )
    return reconcile_ledger(events, files).select(
        "file_name", "modified_at", recovery.alias("recovery")
    )


def unresolved_failures(
    events: DataFrame, files: DataFrame, as_of: datetime
) -> DataFrame:
    """Return failed files still in the landing folder, with the whole hours elapsed since each last failed."""
    elapsed_micros = values.micros_between(
        col("event_at"), values.timestamp_literal(as_of)
    )
    elapsed_hours = call_function(
        "div", elapsed_micros, lit(3600 * values.MICROS_PER_SECOND)
    )
    return (
        latest_events(events, failures=_count_distinct_events(FAILED))
        .filter(_has_status(FAILED))
        .join(files.select("file_name"), "file_name", "left_semi")
        .select(
            "file_name",
            col("event_at").alias("failed_at"),
            "reason",
            "failures",
            when(elapsed_micros < 0, 0).otherwise(elapsed_hours).alias("hours_open"),
        )
    )


def oldest_pending(events: DataFrame, files: DataFrame) -> DataFrame:
    """Return pending files with their queue position (oldest first) and the total bytes queued ahead of each."""
    pending = latest_events(events).filter(_has_status(PENDING))
    backlog = (
        data_files(files)
        .join(pending, "file_name", "left_semi")
        .fillna({"size_bytes": 0})
    )
    ranked = with_window_measures(
        backlog,
        [],
        ["modified_at", "file_name"],
        queue_pos=running_sum(lit(1)),
        bytes=running_sum("size_bytes"),
    )
    bytes_ahead = (col("bytes") - col("size_bytes")).alias("bytes_ahead")
    return ranked.select(
        "file_name", "modified_at", "queue_pos", "size_bytes", bytes_ahead
    )


def ingest_metrics(
    events: DataFrame, period_seconds: int = METRICS_PERIOD_SECONDS
) -> DataFrame:
    """Return cumulative processed and current failed and waiting counts at the end of each period with events.

    Each event contributes a delta relative to its file's previous status. Clocks may run backwards, so events
    use their file's running maximum timestamp; events before a file's first non-null timestamp are excluded.
    """
    has_timestamp = col("event_at").isNotNull().cast("int")
    history = with_window_measures(
        events.select("file_name", "event_id", "event_at", "status").distinct(),
        ["file_name"],
        ["event_id"],
        time=running_max("event_at"),
        times=running_sum(has_timestamp),
        before=lag_row("status"),
    )

    def sum_deltas(*statuses: str) -> Column:
        was_in_status = coalesce(
            (col("times") > has_timestamp) & col("before.status").isin(*statuses),
            lit(False),
        )
        return F.sum(_has_status(*statuses).cast("int") - was_in_status.cast("int"))

    deltas = (
        history.filter(col("time").isNotNull())
        .groupBy(values.period_start(col("time"), period_seconds).alias("period_start"))
        .agg(
            array(
                count_if(_has_status(PROCESSED)),
                sum_deltas(FAILED),
                sum_deltas(*WAITING_STATUSES),
            ).alias("changes")
        )
    )
    totals = {
        name: running_sum(col("changes")[index]) for index, name in enumerate(COUNTERS)
    }
    return with_window_measures(deltas, [], ["period_start"], **totals).drop("changes")


def processing_attempts(events: DataFrame) -> DataFrame:
    """Return one row per file processing attempt, with its wait time, processing time and outcome."""
    history = with_window_measures(
        events.select(
            "file_name", "event_id", "event_at", "status", "reason"
        ).distinct(),
        ["file_name"],
        ["event_id"],
        attempt_no=running_sum(_has_status(PROCESSING).cast("int")),
        before=lag_row("status", "event_at"),
        after=lead_row("status", "event_at", "reason"),
    )

    def compute_duration(condition: Column, start: str, end: str) -> Column:
        seconds = values.seconds_between(col(start), col(end))
        return when(condition & (seconds >= 0), seconds)

    next_status = col("after.status")
    is_finished = next_status.isin(PROCESSED, FAILED)
    return history.filter(_has_status(PROCESSING)).select(
        "event_id",
        "file_name",
        col("attempt_no").cast("int"),
        col("event_at").alias("started_at"),
        when(is_finished, next_status)
        .when(next_status.isNull(), "open")
        .otherwise("interrupted")
        .alias("ending"),
        when(next_status == FAILED, col("after.reason")).alias("reason"),
        compute_duration(
            col("before.status") == PENDING, "before.event_at", "event_at"
        ).alias("wait_seconds"),
        compute_duration(is_finished, "event_at", "after.event_at").alias(
            "work_seconds"
        ),
    )


def successful_attempts(events: DataFrame) -> DataFrame:
    """Return successful attempts that have a processing time, with their file's ``table_name``."""
    attempts = processing_attempts(events).filter(
        (col("ending") == PROCESSED) & col("work_seconds").isNotNull()
    )
    table_name = names.extract_table_name(col("file_name")).alias("table_name")
    return attempts.select(
        "event_id", "file_name", table_name, "started_at", "work_seconds"
    )


def processing_quantiles(events: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 processing times per table, using mergeable sketches with a rank error of 0.01%."""
    percentiles = percentile_approx(
        "work_seconds", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    summary = (
        successful_attempts(events)
        .groupBy("table_name")
        .agg(count(lit(1)).alias("runs"), percentiles.alias("at"))
    )
    return summary.select(
        "table_name",
        "runs",
        *[col("at")[i].alias(name) for i, name in enumerate(_QUANTILES)],
    )
