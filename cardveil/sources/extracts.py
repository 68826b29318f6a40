"""I/O for individual extracts: read a file into a DataFrame and write a DataFrame to a folder."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id

from cardveil.errors import ValidationError
from cardveil.settings import get_parallelism
from cardveil.sources import parts, storage, transfer
from cardveil.sources.policies import DEFAULT_SEPARATOR, Policy, ColumnRoles
from cardveil.sources.scratch import stage, write_table
from cardveil.sources.token_store import as_pairs

# Minimum compressed bytes per task, and the minimum parallelism gain that justifies a shuffle.
_TASK_BYTES = 512 << 10
_MIN_PARALLELISM_GAIN = 4


@dataclass(frozen=True)
class Extract:
    """Rows from one table's source files, distinguished by ``file_name``. ``row_id`` names the row ID column."""

    rows: DataFrame
    policy: Policy
    row_id: str | None = None

    @property
    def name(self) -> str:
        """The table name."""
        return self.policy.table_name

    @cached_property
    def roles(self) -> ColumnRoles:
        """The table's columns, grouped by their role in the policy."""
        return self.policy.roles(self.rows)


def read_extract(
    spark: SparkSession,
    path: str,
    delimiter: str = DEFAULT_SEPARATOR,
    multi_line: bool = False,
) -> DataFrame:
    """Read delimited files that share a header, with all columns as strings to preserve leading zeros.

    ``multi_line`` allows line breaks in quoted fields, but makes the files non-splittable.
    """
    pattern = storage.literal(storage.require_path(spark, path))
    return spark.read.csv(
        pattern, header=True, sep=delimiter, escape='"', multiLine=multi_line
    )


def read_text_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of free text whose first column is the row ID.

    Row groups cannot be split across tasks, so a single file with far fewer row groups than cores is repartitioned.
    The shuffle is cheaper than scanning the text on only a few cores. Large tables are never repartitioned.
    """
    df = spark.read.parquet(storage.literal(path))
    if layout := storage.parquet_layout(spark, path):
        size, row_groups = layout
        if (
            num_tasks := min(get_parallelism(spark), size // _TASK_BYTES)
        ) >= _MIN_PARALLELISM_GAIN * max(row_groups, 1):
            return df.repartition(num_tasks, df[0])
    return df


def read_seed(
    spark: SparkSession,
    path: str,
    key_column: str = "card_key",
    token_column: str = "token",
) -> DataFrame:
    """Read another system's key-token pairs from a CSV with a header as ``card_key`` and ``token``, unmodified."""
    return as_pairs(read_extract(spark, path), key_column, token_column)


def with_stable_row_id(df: DataFrame, id_column: str = "row_id") -> DataFrame:
    """Prepend a unique row ID column. The result is staged because recomputation could change the IDs."""
    return stage(
        df.select(monotonically_increasing_id().alias(id_column), "*"), "numbered"
    ).df


def write_protected(df: DataFrame, path: str, expected_rows: int | None = None) -> None:
    """Write a DataFrame to a Parquet folder, replacing any previous output unless row count validation fails."""
    with parts.staging_below(df.sparkSession, path) as staging_path:
        staged = write_table(df, staging_path)
        if expected_rows not in (None, staged.rows):
            raise ValidationError(
                f"{expected_rows} rows went in, but {staged.rows} came out"
            )
        part_counts_df = transfer.for_each_file(
            storage.list_input_files(staged.df).toDF("source", "part_no"),
            lambda fs, part: {"rows": fs.footer(part["source"]).num_rows},
            "rows bigint",
            staging_path,
        )
        part_files_df = part_counts_df.withColumns(
            {name: lit("") for name in (*parts.DELIVERY, "folder")}
        )
        parts.replace_folders(part_files_df, path, deliveries=1)
