"""Session settings for performance tuning. None of them affects job results."""

import re

from pyspark.sql import SparkSession

BROADCAST_ROWS_CONF = "spark.cardveil.broadcastRows"
SLICE_ROWS_CONF = "spark.cardveil.sliceRows"

# A broadcast key-token pair takes about 130 bytes, so by default a broadcast stays near 3% of the smallest heap.
_BROADCAST_ROWS_PER_GB = 250_000
_MAX_BROADCAST_ROWS = 2_000_000


def fits_broadcast(spark: SparkSession, row_count: int) -> bool:
    """Return whether ``row_count`` narrow rows, such as key-token pairs, are within the broadcast threshold."""
    if (limit := spark.conf.get(BROADCAST_ROWS_CONF, None)) is not None:
        return row_count <= int(limit)
    memory_keys = ["spark.driver.memory"]
    if spark.sparkContext.master.partition("[")[0] != "local":
        memory_keys.append("spark.executor.memory")
    min_heap_gb = min(
        _parse_gigabytes(spark.conf.get(key, "1g")) for key in memory_keys
    )
    return row_count <= min(min_heap_gb * _BROADCAST_ROWS_PER_GB, _MAX_BROADCAST_ROWS)


def _parse_gigabytes(size: str) -> float:
    match = re.fullmatch(r"([0-9]+)([mg])b?", size.strip().lower())
    return int(match[1]) / (1024 if match[2] == "m" else 1) if match else 1


def fits_hash_join(spark: SparkSession, row_count: int) -> bool:
    """Return whether each shuffle partition fits in memory, given ``row_count`` narrow rows with distinct keys."""
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    return partitions.isdigit() and fits_broadcast(spark, row_count // int(partitions))


def get_skew_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is considered skewed and is split across multiple tasks."""
    return int(spark.conf.get(SLICE_ROWS_CONF, "100000"))


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for work that Spark cannot size by input bytes, such as file copies or encryption."""
    return spark.sparkContext.defaultParallelism
