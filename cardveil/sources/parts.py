"""Bulk writes of deliveries, each to its own Parquet directory.

Rows are written once, as part files in a hidden staging directory on the target file system, and listed in a
manifest with their ``source`` path and ``rows`` count. The part files of complete deliveries are then renamed into
their target directories, verified, and committed with a marker file.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    concat,
    count,
    count_if,
    equal_null,
    format_string,
    lit,
    row_number,
    xxhash64,
)
from pyspark.sql.types import StructType

from cardveil.errors import ValidationError
from cardveil.settings import get_parallelism, get_skew_threshold
from cardveil.sources import storage, transfer
from cardveil.sources.scratch import OwnFolder, StagedTable, stage
from cardveil.sources.transfer import escapes_root, open_folder, write_chunks

DELIVERY = ["table_name", "file_name"]

_TAG = "delivery__"

# Up to this many deliveries, every task can write one part file per delivery without producing small files.
_FEW_DELIVERIES = 4

# Up to this many deliveries, coalescing can give each task enough rows to reach the target or minimum part size.
_MOST_PARTS_PER_TASK = 128
_WANTED_PART_ROWS = 10_000
_LEAST_PART_ROWS = 1_000


class WriteSizeBounds(NamedTuple):
    """Upper bounds for a write: the delivery count, the total row count, and the largest delivery's row count."""

    deliveries: int
    rows: int
    largest: int


def _gathered(tagged: DataFrame, sizes: WriteSizeBounds, shuffled: bool) -> DataFrame:
    """Partition the rows to avoid both small files and oversized tasks."""
    spark = tagged.sparkSession
    if shuffled and _FEW_DELIVERIES < sizes.deliveries <= _MOST_PARTS_PER_TASK:
        avg_rows = sizes.rows // sizes.deliveries
        num_tasks = max(get_parallelism(spark), math.ceil(avg_rows / _WANTED_PART_ROWS))
        if avg_rows >= num_tasks * _LEAST_PART_ROWS:
            return tagged.coalesce(num_tasks)
    if sizes.largest <= get_skew_threshold(spark):
        return tagged.repartition(
            max(
                get_parallelism(spark),
                math.ceil(sizes.rows / get_skew_threshold(spark)),
            ),
            _TAG,
        )
    # Rebalancing writes each small delivery as a single part file and splits skewed ones.
    return (
        tagged
        if sizes.deliveries <= _FEW_DELIVERIES
        else tagged.hint("rebalance", _TAG)
    )


def stage_table_parts(
    df: DataFrame, staging_dir: str, sizes: WriteSizeBounds, shuffled: bool = False
) -> DataFrame:
    """Stage a table partitioned by ``file_name``, then read it back to build a manifest of its part files.

    Rows that are already ``shuffled`` are not shuffled again, unless that is needed to avoid small files.
    """
    spark = df.sparkSession
    partition_key = xxhash64("file_name")
    _gathered(df.withColumn(_TAG, partition_key), sizes, shuffled).write.partitionBy(
        _TAG
    ).parquet(staging_dir)
    return (
        read_folders(spark, staging_dir, "file_name string")
        .groupBy("file_name", col("_metadata.file_name").alias("part"))
        .agg(count(lit(1)).alias("rows"))
        .withColumn(
            "source",
            format_string(f"%s/{_TAG}=%d/%s", lit(staging_dir), partition_key, "part"),
        )
        .drop("part")
    )


def stage_chunk_parts(chunks: DataFrame, staging_dir: str) -> DataFrame:
    """Stage files in one job, each with the schema from its own header, and return a manifest of the part files.

    A ``part`` is a bounded range of one input file. The manifest only includes output from successful tasks.
    """
    fs = transfer.get_file_system_client(chunks.sparkSession, staging_dir)
    manifest = chunks.groupBy("file_name", "part").applyInArrow(
        lambda part: write_chunks(fs, staging_dir, part),
        "file_name string, source string, rows bigint",
    )
    return stage(manifest, "parts").df


def number_complete_parts(parts: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Add a zero-based ``part_no`` within each delivery, and drop those whose row count differs from ``rows_in``."""
    window = Window.partitionBy(*DELIVERY)
    numbered_parts = parts.withColumns(
        {
            "part_no": row_number().over(window.orderBy("source")) - 1,
            "rows_in": F.sum("rows").over(window),
        }
    )
    return numbered_parts.join(deliveries, [*DELIVERY, "rows_in"], "left_semi")


def publish_parts(parts: DataFrame, num_parts: int, root: str) -> StagedTable:
    """Move each part file to ``root/target``, then write ``root/marker_path`` once per delivery.

    ``num_parts`` may be an estimate. An existing target file is verified but not overwritten. Returns each delivery
    with the ``row_count`` read back, or null if it was not committed. The ``marked`` metric counts committed deliveries.
    """
    return _commit_parts(
        parts, num_parts, root, transfer.place_part, transfer.write_marker
    )


@contextmanager
def staging_below(spark: SparkSession, output: str) -> Iterator[str]:
    """Yield a hidden staging directory under ``output``, so part files can be moved into place without a copy."""
    staging_dir = OwnFolder(spark, storage.qualify_path(spark, output), "_staging")
    storage.make_folder(spark, staging_dir.path)
    try:
        yield f"{staging_dir.path}/parts"
    finally:
        staging_dir.remove()


def replace_folders(parts: DataFrame, root: str, deliveries: int) -> None:
    """Move part files to ``root/folder``, overwriting any earlier attempt, and write ``_SUCCESS`` in each directory.

    Part files are numbered, so a retry overwrites the same names and touches no other file. The marker is moved away
    before the first part file moves, so an interrupted run leaves the old rows, the new rows, or no marker.
    """
    path_columns = {
        "target": concat("folder", format_string(transfer.PART_NAME, "part_no")),
        "marker_path": concat("folder", lit("_SUCCESS")),
    }
    root = storage.qualify_path(parts.sparkSession, root)

    def prepare_target_dir(fs: transfer.FileSystemClient, part: dict) -> dict:
        return {
            "foreign": part["part_no"] == 0
            and not open_folder(fs, f"{root}/{part['marker_path']}")
        }

    # Materialize the manifest first: recomputing it after an executor loss would miss the files already moved.
    prepared = transfer.for_each_file(
        parts.withColumns(path_columns), prepare_target_dir, "foreign boolean", root
    )
    manifest = stage(prepared, "moves", foreign=count_if("foreign"))
    moves = manifest.df
    if manifest.metrics["foreign"]:
        moves = moves.join(
            moves.filter(col("foreign")).select(DELIVERY), DELIVERY, "left_anti"
        )
    committed = _commit_parts(
        moves, manifest.rows, root, transfer.move_part, transfer.close_folder
    ).metrics["marked"]
    if committed != deliveries:
        raise ValidationError(
            f"{deliveries - committed} of {deliveries} folders below {root} are not complete: "
            "their rows in and out differ, or they hold files that this job did not write"
        )


def _commit_parts(
    parts: DataFrame,
    num_parts: int,
    root: str,
    move_fn: Callable[[transfer.FileSystemClient, str, str], int | None],
    commit_fn: Callable[[transfer.FileSystemClient, str, int], bool],
) -> StagedTable:
    """Move each part file with ``move_fn``, then call ``commit_fn`` for each delivery whose row counts match."""

    def move_part(fs: transfer.FileSystemClient, part: dict) -> dict:
        if escapes_root(part["target"], part["marker_path"]):
            return {"rows_read": None}
        return {"rows_read": move_fn(fs, part["source"], f"{root}/{part['target']}")}

    def commit_delivery(fs: transfer.FileSystemClient, delivery: dict) -> dict:
        is_committed = delivery["verified"] and commit_fn(
            fs, f"{root}/{delivery['marker_path']}", delivery["parts"]
        )
        return {"row_count": delivery["rows_read"] if is_committed else None}

    pending = transfer.repartition_files(
        parts.select(*DELIVERY, "marker_path", "source", "target", "rows"),
        num_parts,
        "source",
    )
    moved = transfer.repartition_files(
        transfer.for_each_file(pending, move_part, "rows_read bigint", root),
        num_parts,
        *DELIVERY,
    )
    deliveries = moved.groupBy(*DELIVERY, "marker_path").agg(
        count(lit(1)).alias("parts"),
        F.sum("rows_read").alias("rows_read"),
        bool_and(equal_null("rows_read", "rows")).alias("verified"),
    )
    commit_results = transfer.for_each_file(
        deliveries, commit_delivery, "row_count bigint", root
    )
    return stage(
        commit_results.select(*DELIVERY, "row_count"),
        "delivered",
        marked=count("row_count"),
    )


def read_folders(spark: SparkSession, root: str, schema: StructType | str) -> DataFrame:
    """Recursively read all Parquet files under ``root``, resolving columns by name."""
    return (
        spark.read.schema(schema)
        .option("recursiveFileLookup", "true")
        .parquet(storage.literal(root))
    )
