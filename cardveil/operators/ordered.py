"""Skew-resistant cumulative aggregates and lag/lead, for groups that may be too large for one task.

A window function sends each group to a single task. Here a large group is first split into blocks of
consecutive rows. The window runs within each block, and the results are combined with per-block aggregates.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    from_json,
    get,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from cardveil.functions.values import JSON_TIMESTAMP_OPTIONS
from cardveil.settings import get_skew_threshold
from cardveil.sources.scratch import StagedTable, stage

_MAX_BLOCKS = 8192
_SAMPLES_PER_BLOCK = 8
_ROW, _BLOCK = "__scan_row", "__scan_block"


@dataclass(frozen=True)
class WindowMeasure:
    """The expressions needed to compute a window function block by block."""

    within_block: Callable[[WindowSpec], Column]
    block_summary: Callable[[Column], Column]
    from_other_blocks: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _cumulative_measure(
    value: Column | str,
    aggregate: Callable[..., Column],
    combine: Callable[..., Column],
) -> WindowMeasure:
    start = Window.unboundedPreceding
    return WindowMeasure(
        lambda row_window: aggregate(value).over(
            row_window.rowsBetween(start, Window.currentRow)
        ),
        lambda sort_key: aggregate(value),
        lambda summary, block_window: aggregate(summary).over(
            block_window.rowsBetween(start, -1)
        ),
        combine,
    )


def _offset_measure(
    columns: Sequence[str],
    offset_fn: Callable[..., Column],
    boundary_agg: Callable[..., Column],
) -> WindowMeasure:
    value = struct(*columns)
    return WindowMeasure(
        lambda row_window: offset_fn(value).over(row_window),
        lambda sort_key: boundary_agg(value, sort_key),
        lambda summary, block_window: offset_fn(summary).over(block_window),
        coalesce,
    )


def running_sum(value: Column | str) -> WindowMeasure:
    """Return a measure for the group's cumulative sum, including the current row."""
    return _cumulative_measure(
        value,
        F.sum,
        lambda local, preceding: coalesce(local + preceding, local, preceding),
    )


def group_sum(value: Column | str) -> WindowMeasure:
    """Return a measure for the sum over the entire group."""
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowMeasure(
        lambda row_window: F.sum(value).over(row_window.rowsBetween(*full_frame)),
        lambda sort_key: F.sum(value),
        lambda summary, block_window: F.sum(summary).over(
            block_window.rowsBetween(*full_frame)
        ),
        lambda local, total: coalesce(total, local),
    )


def running_max(value: Column | str) -> WindowMeasure:
    """Return a measure for the group's cumulative maximum, including the current row and ignoring nulls."""
    return _cumulative_measure(value, F.max, greatest)


def running_min(value: Column | str) -> WindowMeasure:
    """Return a measure for the group's cumulative minimum, including the current row and ignoring nulls."""
    return _cumulative_measure(value, F.min, least)


def lag_row(*columns: str) -> WindowMeasure:
    """Return a measure for a struct of the previous row's ``columns``; null for a group's first row."""
    return _offset_measure(columns, lag, max_by)


def lead_row(*columns: str) -> WindowMeasure:
    """Return a measure for a struct of the next row's ``columns``; null for a group's last row."""
    return _offset_measure(columns, lead, min_by)


def with_window_measures(
    df: DataFrame,
    partition_by: Sequence[str],
    order: Sequence[str],
    **measures: WindowMeasure
) -> DataFrame:
    """Add one column per measure, computed over each ``partition_by`` group in ascending ``order``.

    If ``partition_by`` is empty, the whole table is one group. Ties are broken in an arbitrary but fixed order.
    """
    staged = stage(df.withColumn(_ROW, monotonically_increasing_id()), "ordered")
    order = [*order, _ROW]
    block_id = _assign_block_id(staged, partition_by, order)
    if block_id is None:
        group_window = Window.partitionBy(*partition_by).orderBy(*order)
        return staged.df.withColumns(
            {n: m.within_block(group_window) for n, m in measures.items()}
        ).drop(_ROW)

    blocked_df = staged.df.withColumn(_BLOCK, block_id)
    summaries = (
        blocked_df.filter(col(_BLOCK).isNotNull())
        .groupBy(*partition_by, _BLOCK)
        .agg(*[m.block_summary(struct(*order)).alias(n) for n, m in measures.items()])
    )
    block_window = Window.partitionBy(*partition_by).orderBy(_BLOCK)
    cross_block_values = summaries.select(
        struct(*partition_by, _BLOCK).alias("__scan_key"),
        struct(
            *[
                m.from_other_blocks(col(n), block_window).alias(n)
                for n, m in measures.items()
            ]
        ).alias("__carried"),
    )
    row_window = Window.partitionBy(*partition_by, _BLOCK).orderBy(*order)
    # The broadcast is bounded: only split groups have summaries, at most two per block boundary.
    return (
        blocked_df.withColumns(
            {n: m.within_block(row_window) for n, m in measures.items()}
        )
        .withColumn(
            "__scan_key", when(isnotnull(_BLOCK), struct(*partition_by, _BLOCK))
        )
        .join(broadcast(cross_block_values), "__scan_key", "left")
        .withColumns(
            {n: m.combine(col(n), col("__carried")[n]) for n, m in measures.items()}
        )
        .drop("__scan_key", "__carried", _BLOCK, _ROW)
    )


def _assign_block_id(
    staged: StagedTable, partition_by: Sequence[str], order: Sequence[str]
) -> Column | None:
    """Return each row's block ID (null for unsplit groups), or None if no group needs to be split.

    Block boundaries come from a bounded sample. They affect only how work is distributed, never the result.
    """
    spark = staged.df.sparkSession
    rows_per_block = get_skew_threshold(spark)
    if not partition_by:
        rows_per_block = min(
            rows_per_block,
            math.ceil(staged.rows / spark.sparkContext.defaultParallelism),
        )
    if staged.rows <= rows_per_block:
        return None

    group_hash = xxhash64(*partition_by) if partition_by else lit(0)
    sort_key = struct(group_hash.alias("__scan_group"), *order)
    rows_per_sample = math.ceil(
        max(rows_per_block, staged.rows / _MAX_BLOCKS) / _SAMPLES_PER_BLOCK
    )
    sample = (
        staged.df.sample(1 / rows_per_sample, seed=0)
        .select(sort_key.alias("position"))
        .orderBy("position")
        .limit(2 * _MAX_BLOCKS * _SAMPLES_PER_BLOCK)
        .select(
            col("position.__scan_group").alias("group"),
            to_json("position", JSON_TIMESTAMP_OPTIONS),
        )
        .collect()
    )
    boundaries = [
        boundary
        for _, group_rows in groupby(sample, key=lambda row: row.group)
        for boundary in list(group_rows)[_SAMPLES_PER_BLOCK::_SAMPLES_PER_BLOCK]
    ]
    if not boundaries:
        return None

    boundary_schema = ArrayType(staged.df.select(sort_key).schema[0].dataType)
    boundary_array = from_json(
        lit("[" + ",".join(key_json for _, key_json in boundaries) + "]"),
        boundary_schema,
    )
    strides = lit([1 << bit for bit in reversed(range(len(boundaries).bit_length()))])
    block_id = F.aggregate(
        strides,
        lit(0),
        lambda low, stride: when(
            get(boundary_array, low + stride - 1) <= sort_key, low + stride
        ).otherwise(low),
    )
    return when(
        group_hash.isin(sorted({boundary.group for boundary in boundaries})), block_id
    )
