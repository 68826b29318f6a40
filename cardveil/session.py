"""A SparkSession tuned for these jobs. They produce the same results in any other session."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Each ingestion batch compiles several hundred classes; caching them lets the next batch reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # All jobs share one session, so there is no need for each stream to reload and recompile its classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every expression triples the time it takes to build a query plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    app_name: str = "cardveil", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``settings`` override the defaults."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=DEFAULTS | dict(settings or {}))
        .getOrCreate()
    )


def map_concurrently[T, R](
    spark: SparkSession, job: Callable[[T], R], items: Sequence[T], max_workers: int = 8
) -> list[R]:
    """Run one independent Spark job per item concurrently, so that straggler tasks do not leave executors idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]
