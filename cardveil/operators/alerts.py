"""Operational ingestion alerts, combined into a single table for a notifier to consume."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit

from cardveil.operators.arrivals import stale_uploads
from cardveil.operators.queue import reconcile_ledger, unresolved_failures


def build_ingestion_alerts(
    events: DataFrame, files: DataFrame, observations: DataFrame, as_of: datetime
) -> DataFrame:
    """Return one row per ``alert`` and ``file_name``, with its start time (``since``) and ``detail``, if known.

    Alert types are *stale_upload* (incomplete for over an hour), *unresolved_failure* (failed and still in the
    directory), *vanished_file* (queued but missing) and *new_file* (in the directory but not queued).
    """
    stale_df = stale_uploads(observations, files, as_of)
    failed_df = unresolved_failures(events, files, as_of)
    unmatched_df = reconcile_ledger(events, files).filter("finding != 'known'")
    return (
        failed_df.select(lit("unresolved_failure"), "file_name", "failed_at", "reason")
        .union(
            stale_df.select(lit("stale_upload"), "file_name", "first_seen", lit(None))
        )
        .union(
            unmatched_df.select(
                concat("finding", lit("_file")),
                "file_name",
                "modified_at",
                "last_status",
            )
        )
        .toDF("alert", "file_name", "since", "detail")
    )
