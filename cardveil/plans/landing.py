"""Read-only queries over the landing directory and published datasets."""

from pyspark.sql import DataFrame, SparkSession

from cardveil.operators import guards, publication, records, routing
from cardveil.plans.warehouse import Warehouse


def _read_landing_records(tables: Warehouse) -> DataFrame:
    return records.read_records(tables.landing(), tables["table_policies"])


def _route_landing_files(tables: Warehouse) -> DataFrame:
    return routing.route_files(
        tables.landing().files().select("file_name"), tables["table_policies"]
    )


def landing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each landing file with its size, type and whether it has data to process."""
    return routing.classify_arrivals(Warehouse(spark, data_dir).landing().manifest())


def route_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each data file's table, date, route and destination from its name and the table policies."""
    return _route_landing_files(Warehouse(spark, data_dir))


def read_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each landed extract with its own header and delimiter, and return every cell as a string."""
    return records.read_cells(_read_landing_records(Warehouse(spark, data_dir)))


def ragged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records with more or fewer fields than the header, which would be silently truncated or padded on read."""
    return records.ragged_records(_read_landing_records(Warehouse(spark, data_dir)))


def leak_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each landing file is blocked by raw card numbers in unlisted columns, and list those columns."""
    tables = Warehouse(spark, data_dir)
    chunks_df = records.exclude_token_import(
        records.parse_chunks(tables.landing(), tables["table_policies"])
    )
    return guards.leak_gate(guards.validate_chunks(chunks_df))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift (added, dropped or reordered columns), which can leave card numbers outside the policy."""
    tables = Warehouse(spark, data_dir)
    return records.header_drift(
        records.read_headers(tables.landing(), tables["table_policies"])
    )


def policy_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare policies with delivered headers to find unused entries, unlisted columns and tables without a policy."""
    tables = Warehouse(spark, data_dir)
    policies_df = tables["table_policies"]
    return records.policy_coverage(
        records.read_headers(tables.landing(), policies_df), policies_df
    )


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pending files that must not be published because their data or marker already exists."""
    tables = Warehouse(spark, data_dir)
    duplicates_df = routing.duplicate_deliveries(
        _route_landing_files(tables), tables["storage_objects"]
    )
    return duplicates_df.select(
        "file_name", "data_objects", "has_marker", "last_written"
    )


def unpublished_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pending files with an empty destination, which the next run would process."""
    tables = Warehouse(spark, data_dir)
    unpublished_df = routing.unpublished_files(
        _route_landing_files(tables), tables["storage_objects"]
    )
    return unpublished_df.select("file_name", "table_name", "data_path", "marker_path")


def verify_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the checksums of staged and published files, and report missing or extra files."""
    return publication.verify_publication(Warehouse(spark, data_dir)["storage_objects"])


def audit_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit completion markers to report which published datasets are safe to read and why the others are not."""
    return publication.audit_markers(Warehouse(spark, data_dir)["storage_objects"])
