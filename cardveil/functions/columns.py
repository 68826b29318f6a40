"""General helpers for building plans over columns whose names come from a file header or a policy."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, transform
from pyspark.sql.types import StringType

# Spark only applies whole-stage code generation to scans with a limited number of columns.
_COLUMNS_PER_SCAN = 24


def quoted(name: str) -> str:
    """Quote an identifier so that Spark treats dots, spaces and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name."""
    return col(quoted(name))


def string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def cast_to_string(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the named columns, cast to string where necessary."""
    string_cols = set(string_columns(df))
    return [
        named(name) if name in string_cols else named(name).cast("string")
        for name in names
    ]


def unpivot_cells(
    df: DataFrame, names: Sequence[str], *id_cols: str | Column
) -> DataFrame:
    """Unpivot the named columns to one row per non-null value: ``id_cols``, ``column_name`` and a string ``cell``.

    Wide tables are read as a union of narrow scans, which adds no I/O for columnar sources.
    """
    if not names:
        return df.select(
            *id_cols, lit("").alias("column_name"), lit("").alias("cell")
        ).filter("false")
    string_cols = set(string_columns(df))
    value_cols = [
        quoted(name) if name in string_cols else named(name).cast("string").alias(name)
        for name in names
    ]
    scans = (
        df.unpivot(list(id_cols), list(batch), "column_name", "cell")
        for batch in batched(value_cols, _COLUMNS_PER_SCAN)
    )
    return union_all(scans).filter("cell is not null")


def listed(spark: SparkSession, column: str, names: Iterable[str]) -> DataFrame:
    """Create a DataFrame with one row per name, so that reports can include tables or columns with no findings."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(names)).cast("array<string>")).alias(column)
    )


def secret_value(spark: SparkSession, secret: bytes) -> Column:
    """Wrap a secret in a scalar subquery. A literal would expose it in query plans and event logs."""
    return spark.createDataFrame(pa.table({"secret": [secret]})).scalar()


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``func``, avoiding per-element evaluation in array functions."""
    return transform(array(value), func)[0]


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
