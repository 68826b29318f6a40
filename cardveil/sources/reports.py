"""Append-only audit tables for validation results. They record where card numbers occur, never their raw values.

Column names are redacted too: when a file has no header, its first record is read as the column names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, transform

from cardveil.functions.cards import blank_candidates
from cardveil.functions.values import to_utc_ntz
from cardveil.sources import storage
from cardveil.sources.scratch import StagedTable, new_timestamped_path
from cardveil.sources.versioned import VersionedTable

FINDING_COLUMNS = [
    "table_name",
    "file_name",
    "row_id",
    "column_name",
    "ordinal",
    "masked",
]

_FINDINGS_SCHEMA = (
    "table_name string, file_name string, row_id bigint, column_name string, ordinal int, masked string, "
    "scanned_at timestamp_ntz"
)
_REFUSALS_SCHEMA = "table_name string, file_name string, refusal string, columns array<string>, refused_at timestamp_ntz"
_FAULTS_SCHEMA = "file_name string, fault string, detail string, read_at timestamp_ntz"

_MAX_APPENDS = 64


class Reports:
    """The ``findings``, ``refusals`` and ``faults`` tables under one base directory."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.findings = VersionedTable(spark, f"{base_dir}/findings", _FINDINGS_SCHEMA)
        self.refusals = VersionedTable(spark, f"{base_dir}/refusals", _REFUSALS_SCHEMA)
        self.faults = VersionedTable(spark, f"{base_dir}/faults", _FAULTS_SCHEMA)

    def write_findings(self, findings: DataFrame) -> StagedTable:
        """Append one masked record per leak, with the scan timestamp, and return the written records."""
        redacted_df = findings.withColumn(
            "column_name", blank_candidates(col("column_name"))
        )
        return _append(
            self.findings,
            redacted_df.select(
                *FINDING_COLUMNS, to_utc_ntz(F.now()).alias("scanned_at")
            ),
        )

    def write_refusals(self, validation_results: DataFrame) -> None:
        """Append one record per rejected delivery, with its ``refusal`` reason and the offending ``columns``."""
        rejected_df = validation_results.filter(col("refusal").isNotNull())
        now = to_utc_ntz(F.now()).alias("refused_at")
        redacted_columns = transform("columns", blank_candidates).alias("columns")
        _append(
            self.refusals,
            rejected_df.select(
                "table_name", "file_name", "refusal", redacted_columns, now
            ),
        )

    def write_faults(self, read_errors: DataFrame | None) -> None:
        """Append any errors from reading the landing files."""
        if read_errors is not None:
            _append(self.faults, read_errors.withColumn("read_at", to_utc_ntz(F.now())))


def _append(table: VersionedTable, records: DataFrame) -> StagedTable:
    table.gather(_MAX_APPENDS)
    return table.append(records)


def write_json_lines(df: DataFrame, base_dir: str) -> DataFrame:
    """Write monitoring metrics as JSON Lines to a new directory under ``base_dir``, and read them back."""
    spark = df.sparkSession
    path = new_timestamped_path(spark, base_dir)
    df.write.json(path)
    return spark.read.schema(df.schema).json(storage.literal(path))
