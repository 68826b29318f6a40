"""Reports on folder watcher events: stale uploads, missing deliveries and publication latency."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    datediff,
    floor,
    isnull,
    lead,
    when,
)

from cardveil.functions import names, values
from cardveil.functions.columns import union_all
from cardveil.operators.ordered import (
    group_sum,
    running_max,
    running_sum,
    with_window_measures,
)
from cardveil.operators.publication import completion_markers
from cardveil.operators.routing import data_files, parse_file_names

UPLOAD_TIMEOUT_SECONDS = 3600


def is_arrival() -> Column:
    """Return a predicate matching the watcher events that indicate a complete file."""
    return col("event_kind").isin("close_write", "moved_to")


def stale_uploads(
    file_events: DataFrame,
    files: DataFrame,
    as_of: datetime,
    timeout: int = UPLOAD_TIMEOUT_SECONDS,
) -> DataFrame:
    """Return the partial uploads still in the folder more than ``timeout`` seconds after their first event."""
    is_partial = names.is_partial_upload(col("file_name"))
    age = values.seconds_between(col("first_seen"), values.timestamp_literal(as_of))
    return (
        file_events.filter(is_partial)
        .groupBy("file_name")
        .agg(F.min("seen_at").alias("first_seen"))
        .filter(age > timeout)
        .join(files.filter(is_partial).select("file_name"), "file_name", "left_semi")
        .withColumn("age_seconds", floor(age))
    )


def missing_deliveries(file_events: DataFrame, policies: DataFrame) -> DataFrame:
    """Return the date ranges with no file, between the first and last delivery of each table that has a policy."""
    delivery_dates = (
        parse_file_names(data_files(file_events))
        .select("table_name", "name_date")
        .distinct()
        .select("table_name", values.parse_compact_date(col("name_date")).alias("day"))
        .distinct()
        .join(policies.select("table_name"), "table_name", "left_semi")
    )
    # Window partitions stay small: each table has one row per day, regardless of its file count.
    next_date = lead("day").over(Window.partitionBy("table_name").orderBy("day"))
    gaps = delivery_dates.select(
        "table_name",
        date_add("day", 1).alias("gap_start"),
        date_sub(next_date, 1).alias("gap_end"),
        (datediff(next_date, "day") - 1).alias("missing_days"),
    )
    return gaps.filter("missing_days > 0")


def delivery_latency(objects: DataFrame, file_events: DataFrame) -> DataFrame:
    """For each completion marker, compute the time since its file last arrived and the number of later arrivals."""
    markers = completion_markers(objects).select(
        "table_name", "stem", col("marked_at").alias("time")
    )
    arrivals = (
        data_files(file_events)
        .filter(is_arrival() & col("seen_at").isNotNull())
        .select(
            names.extract_stem(col("file_name")).alias("stem"),
            "event_id",
            col("seen_at").alias("time"),
        )
        .distinct()
    )
    is_arrival_row = ~col("is_marker")
    timeline = with_window_measures(
        union_all([arrivals, markers]).withColumn("is_marker", isnull("event_id")),
        ["stem"],
        ["time", "is_marker"],
        arrived_at=running_max(when(is_arrival_row, col("time"))),
        arrivals_so_far=running_sum(is_arrival_row.cast("int")),
        arrivals=group_sum(is_arrival_row.cast("int")),
    )
    return timeline.filter("is_marker").select(
        "table_name",
        "stem",
        col("time").alias("marked_at"),
        "arrived_at",
        values.seconds_between(col("arrived_at"), col("time")).alias("latency_seconds"),
        (col("arrivals") - col("arrivals_so_far")).alias("later_arrivals"),
    )
