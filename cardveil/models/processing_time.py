"""Regression model for file processing time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, concat, lit, log, log2, when

from cardveil.models.linear import LogTermRegressor, step_terms, term
from cardveil.operators.lookup import lookup_join
from cardveil.operators.queue import successful_attempts

# Below this file size, processing time is all fixed overhead.
_SMALL_FILE_BYTES = 1 << 18


def get_timed_runs(events: DataFrame, observations: DataFrame) -> DataFrame:
    """Return successful attempts with a positive duration, joined to each file's maximum observed size."""
    sizes = observations.groupBy("file_name").agg(
        F.max("size_bytes").alias("size_bytes")
    )
    return lookup_join(
        successful_attempts(events).filter("work_seconds > 0"),
        sizes,
        "file_name",
        observations.count(),
    )


class ProcessingTimeModel(LogTermRegressor):
    """Predicts ``work_seconds`` from file size, using a shared curve with small per-table adjustments."""

    penalty = 0.5

    @staticmethod
    def terms() -> Column:
        size = col("size_bytes")
        table_term = term("table", col("table_name"))
        log_size = log2(size / _SMALL_FILE_BYTES)
        size_terms = concat(
            step_terms(lit("size"), 2 * log_size), step_terms(table_term, log_size / 3)
        )
        # Treat a size of zero as unknown: it only means the watcher saw the file being created.
        return array_append(
            when(size > 0, size_terms).otherwise(lit(["no size"])), table_term
        )

    @staticmethod
    def label() -> Column:
        return log("work_seconds")
