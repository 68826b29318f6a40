"""Data quality reports and column profiles for the three extracts."""

from pyspark.sql import DataFrame, SparkSession

from cardveil.functions.cards import register_sql_functions
from cardveil.functions.columns import union_all
from cardveil.operators import guards, profiling
from cardveil.plans.warehouse import CARD_COLUMNS, Warehouse


def overlength_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values too long for a card number, by delivery and key column. Any such value fails its file."""
    return union_all(
        map(guards.overlength_report, Warehouse(spark, data_dir).extracts())
    )


def scan_leaks(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append a masked finding for each raw card number in an unlisted column, and return this scan's findings."""
    tables = Warehouse(spark, data_dir, work_dir)
    return (
        tables.reports()
        .write_findings(guards.scan_leaks(tables.extracts()))
        .df.drop("scanned_at")
    )


def reconcile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for each delivery that tokenization preserved every row and mapped no two cards to the same token."""
    tables = Warehouse(spark, data_dir)
    return guards.reconcile_row_counts(
        tables.card_values("card_no"), tables.tokenizer()
    )


def key_column_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the values in the card columns, which are tokenized without card number validation.

    Also registers ``luhn_valid`` as a SQL function in this session, for investigating a class of values.
    """
    register_sql_functions(spark)
    return profiling.key_column_quality(Warehouse(spark, data_dir).card_values())


def merged_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tokens shared by differently formatted raw values, such as padded numbers and placeholders."""
    tables = Warehouse(spark, data_dir)
    return profiling.merged_spellings(tables.card_values(), tables.tokenizer())


def already_tokenized_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect deliveries that are already tokenized. Tokenizing them again would break their joins."""
    tables = Warehouse(spark, data_dir)
    return profiling.already_tokenized_files(
        tables.card_values("card_no"), tables["token_map"]
    )


def audit_skip_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what the leak scan would find in each skipped column: nothing, false positives or stored cards."""
    tables = Warehouse(spark, data_dir)
    return profiling.audit_skip_lists(tables.extracts(), tables.token_map())


def discover_card_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each text column contains candidates and valid card numbers, to help define a policy."""
    tables = Warehouse(spark, data_dir)
    return profiling.discover_card_columns(
        **{table: tables[table] for table in CARD_COLUMNS}
    )
