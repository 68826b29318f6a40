"""Streaming jobs that process a whole table in micro-batches. Rerunning with the same work directory resumes them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cardveil.plans.warehouse import LISTED_AT, NOTE_COLUMNS, Warehouse
from cardveil.streaming import spend
from cardveil.streaming.leaks import LeakAlertStream
from cardveil.streaming.queue import QueueMetricsStream
from cardveil.streaming.tokenize import TokenizeStream
from cardveil.streaming.watcher import ArrivalStream, UploadTimeoutStream


def stream_arrivals(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate file watcher events into one arrival record per data file."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    stream = ArrivalStream(spark, warehouse.stream_folder("arrivals", "watch_events"))
    return stream.catch_up(warehouse.location("watch_events"))


def stream_upload_timeouts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    as_of: datetime = LISTED_AT,
) -> DataFrame:
    """Find uploads that were not renamed to their final name within an hour."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    stream = UploadTimeoutStream(
        spark, warehouse.stream_folder("upload_timeouts", "watch_events"), as_of
    )
    return stream.catch_up(warehouse.location("watch_events"))


def stream_queue_metrics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count processed, failed and queued files per table, handling late and duplicate status events."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    stream = QueueMetricsStream(
        spark, warehouse.stream_folder("queue_metrics", "queue_events")
    )
    return stream.catch_up(warehouse.location("queue_events"))


def stream_tokenize_notes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Tokenize the notes' card and text columns, appending new pairs to the token map in each micro-batch."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    schema = warehouse["card_notes"].select("note_id", "card_no", *NOTE_COLUMNS).schema
    stream_dir = warehouse.stream_folder("notes", "card_notes")
    stream = TokenizeStream(
        spark,
        stream_dir,
        schema,
        warehouse.storing_tokenizer(),
        ["card_no"],
        NOTE_COLUMNS,
    )
    return stream.catch_up(warehouse.location("card_notes"), schema.names, batches=3)


def stream_daily_spend(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Aggregate spend per token and day, dropping duplicates, applying corrections and including late rows."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    stream_dir = warehouse.stream_folder("daily_spend", "card_auths")
    stream = spend.DailySpendStream(spark, stream_dir, warehouse.storing_tokenizer())
    return stream.catch_up(warehouse.location("card_auths"), spend.INPUT_COLUMNS)


def stream_leak_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Emit an alert per authorization delivery and column that has raw card numbers but is not in the policy."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    (auths,) = warehouse.extracts("card_auths")
    stream_dir = warehouse.stream_folder("leak_alerts", "card_auths")
    stream = LeakAlertStream(
        spark, stream_dir, auths.policy, "auth_id", warehouse.secret("leak_alerts")
    )
    return stream.catch_up(
        warehouse.location("card_auths"), ["auth_id", "file_name", *auths.roles.scanned]
    )
