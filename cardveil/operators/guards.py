"""Validation checks a delivery must pass before it is written. Each returns a report for the jobs to act on."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_join,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    exists,
    explode,
    get,
    length,
    lit,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from cardveil.functions import cards
from cardveil.functions.columns import (
    cast_to_string,
    unpivot_cells,
    named,
    sum_or_zero,
    union_all,
)
from cardveil.operators.records import cells_at, explode_cells, explode_columns
from cardveil.operators.tokenizer import Tokenizer
from cardveil.sources.extracts import Extract
from cardveil.sources.parts import DELIVERY
from cardveil.sources.policies import ColumnRoles
from cardveil.sources.reports import FINDING_COLUMNS

# Rejection reasons in order of precedence, each mapped to the report column that lists the offending columns.
REJECTION_REASONS = {
    "missing_column": "missing_columns",
    "overlength": "overlong_columns",
    "leak": "leaking_columns",
}


def _count_leaks(text: Column) -> Column:
    return array_size(F.filter(cards.extract_candidates(text), cards.is_leak))


def _build_violations(**columns: Column) -> Column:
    """Combine ``reason=column_names`` arguments into one array, with an entry per reason and column name."""

    def tag_with_reason(reason: str) -> Column:
        return transform(
            columns[reason],
            lambda name: struct(lit(reason).alias("refusal"), name.alias("name")),
        )

    return concat(*map(tag_with_reason, columns)).alias("faults")


def _aggregate_checks(
    checks: DataFrame, group_by: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    """Aggregate partial counts and ``faults`` per delivery, deduplicating each list of offending columns."""

    def get_failed_columns(reason: str) -> Column:
        return F.filter("faults", lambda violation: violation["refusal"] == reason)[
            "name"
        ]

    is_first_entry = coalesce("place", lit(0)) == 0
    is_violated = {
        reason: size(column) > 0 for reason, column in REJECTION_REASONS.items()
    }
    return (
        checks.select(
            *group_by,
            *count_columns,
            posexplode_outer("faults").alias("place", "fault"),
        )
        .groupBy(*group_by)
        .agg(
            *[
                sum_or_zero(when(is_first_entry, col(column))).alias(column)
                for column in count_columns
            ],
            sort_array(collect_set("fault")).alias("faults"),
        )
        .select(
            *group_by,
            *count_columns,
            *[
                get_failed_columns(reason).alias(column)
                for reason, column in REJECTION_REASONS.items()
            ],
        )
        .withColumns(
            {
                "refusal": coalesce(
                    *[when(is_violated[reason], reason) for reason in REJECTION_REASONS]
                ),
                "columns": coalesce(
                    *[
                        when(is_violated[reason], col(column))
                        for reason, column in REJECTION_REASONS.items()
                    ]
                ),
            }
        )
    )


def _check_lengths(
    df: DataFrame, key_columns: Sequence[str], *group_by: Column | str
) -> DataFrame:
    values = zip(key_columns, cast_to_string(df, key_columns))
    overlong = array(
        *[when(bool_or(cards.is_overlong(value)), name) for name, value in values]
    )
    stats = df.groupBy(*group_by).agg(
        count(lit(1)).alias("rows_in"), overlong.cast("array<string>").alias("names")
    )
    return stats.withColumn(
        "faults", _build_violations(overlength=array_compact("names"))
    )


def _check_leaks(leaks: DataFrame, *group_by: str) -> DataFrame:
    return (
        leaks.select(*group_by, "column_name")
        .distinct()
        .select(*group_by, _build_violations(leak=array("column_name")))
    )


def validate_table(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Return one validation result for a table: ``rows_in``, the ``refusal`` if any, and the offending ``columns``."""
    checks = [
        _check_lengths(df, roles.keys),
        _check_leaks(find_leaks(df, roles.scanned)),
    ]
    return _aggregate_checks(union_all(checks), [], ["rows_in"])


def screen_extracts(extracts: Sequence[Extract], findings: DataFrame) -> DataFrame:
    """Return a validation result per delivery, based on its key columns and the findings of :func:`scan_leaks`."""
    length_checks = [
        _check_lengths(
            e.rows, e.roles.keys, lit(e.name).alias("table_name"), "file_name"
        )
        for e in extracts
    ]
    return _aggregate_checks(
        union_all([*length_checks, _check_leaks(findings, *DELIVERY)]),
        DELIVERY,
        ["rows_in"],
    )


def validate_chunks(chunks: DataFrame) -> DataFrame:
    """Return a validation result per landed file, including its ``scanned_columns`` and ``leaks`` counts."""

    def is_overlong(column_index: Column) -> Column:
        return exists(cells_at(column_index), cards.is_overlong)

    def get_column_names(column_indices: Column) -> Column:
        return transform(column_indices, lambda index: get("header", index))

    leak_counts = transform(
        "scan_slots", lambda index: _count_leaks(get("columns", index))
    )
    checks = chunks.withColumn("slot_leaks", leak_counts).select(
        *DELIVERY,
        col("records").alias("rows_in"),
        size("scan_slots").alias("scanned_columns"),
        aggregate("slot_leaks", lit(0), lambda acc, x: acc + x).alias("leaks"),
        _count_leaks(array_join("header", cards.CELL_SEPARATOR)).alias("header_leaks"),
        _build_violations(
            missing_column=col("missing_columns"),
            overlength=get_column_names(F.filter("key_slots", is_overlong)),
            leak=get_column_names(
                F.filter(
                    "scan_slots", lambda _, position: get("slot_leaks", position) > 0
                )
            ),
        ),
    )
    return _aggregate_checks(
        checks, [*DELIVERY, "scanned_columns"], ["rows_in", "leaks", "header_leaks"]
    )


def leak_gate(results: DataFrame) -> DataFrame:
    """Report whether each non-empty landed file is blocked by raw card numbers, and which columns contain them."""
    is_blocked = (col("leaks") > 0).alias("blocked")
    return results.filter("rows_in > 0").select(
        "file_name", "scanned_columns", "leaks", "leaking_columns", is_blocked
    )


def overlength_report(extract: Extract) -> DataFrame:
    """Count the values too long to be a card number, per delivery and key column, without exposing them."""
    return (
        unpivot_cells(
            extract.rows,
            extract.roles.keys,
            lit(extract.name).alias("table_name"),
            "file_name",
        )
        .filter(cards.is_overlong(col("cell")))
        .groupBy(*DELIVERY, "column_name")
        .agg(
            count(lit(1)).alias("overlong_values"),
            F.max(length("cell")).alias("max_length"),
        )
    )


def _find_cell_leaks(cells: DataFrame) -> DataFrame:
    cell = col("cell")
    candidate = col("candidate")
    return (
        cells.filter(cards.is_long_enough(cell))
        .select(
            "*",
            posexplode(cards.extract_candidates(cell)).alias("ordinal", "candidate"),
        )
        .filter(cards.is_leak(candidate))
        .withColumns(
            {"ordinal": col("ordinal") + 1, "card_key": cards.candidate_key(candidate)}
        )
        .withColumn("digits", cards.candidate_digits(candidate))
        .drop("cell", "candidate")
    )


def find_leaks(df: DataFrame, columns: Sequence[str], *keep: str | Column) -> DataFrame:
    """Return one row per leak in ``columns``: ``keep``, ``column_name``, ``ordinal``, ``card_key`` and ``digits``."""
    return _find_cell_leaks(unpivot_cells(df, columns, *keep))


def extract_leaks(extract: Extract) -> DataFrame:
    """Return the deduplicated leaks in an extract's scanned columns, identified by delivery and ``row_id``."""
    row_id = named(extract.row_id) if extract.row_id else lit(None)
    id_columns = [
        lit(extract.name).alias("table_name"),
        "file_name",
        row_id.try_cast("bigint").alias("row_id"),
    ]
    return (
        find_leaks(extract.rows, extract.roles.scanned, *id_columns)
        .drop("digits")
        .distinct()
    )


def find_chunk_leaks(chunks: DataFrame) -> DataFrame:
    """Return the leaks in the scanned columns of landed files, using the record number as ``row_id``."""
    needs_scan = array_contains("scan_slots", col("slot")) & cards.has_candidate(
        col("packed")
    )
    cells = explode_cells(explode_columns(chunks).filter(needs_scan), "table_name")
    return _find_cell_leaks(cells.withColumnRenamed("record_no", "row_id"))


def header_leaks(chunks: DataFrame) -> DataFrame:
    """Return the leaks in landed files' column names, as ``row_id`` 0. These can occur if the header row is missing."""
    headers = chunks.select(*DELIVERY, "header").distinct()
    cells = headers.select(
        *DELIVERY,
        lit(0).cast("bigint").alias("row_id"),
        explode("header").alias("column_name"),
    )
    return _find_cell_leaks(cells.withColumn("cell", col("column_name")))


def with_masked_header(chunks: DataFrame) -> DataFrame:
    """Mask the numbers with asterisks in every column name that contains a leak."""

    def mask_name(name: Column) -> Column:
        return when(_count_leaks(name) > 0, cards.blank_candidates(name)).otherwise(
            name
        )

    return chunks.withColumn("header", transform("header", mask_name))


def to_masked_findings(leaks: DataFrame) -> DataFrame:
    """Convert leaks to findings that are safe to report by masking their card numbers."""
    return leaks.withColumn("masked", cards.mask(col("card_key"))).select(
        FINDING_COLUMNS
    )


def scan_leaks(extracts: Sequence[Extract]) -> DataFrame:
    """Return masked findings for the raw card numbers in all columns that are neither tokenized nor skipped."""
    return to_masked_findings(union_all(map(extract_leaks, extracts)))


def reconcile_row_counts(keyed_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Count each delivery's rows, keys and tokens before and after its ``card_key`` is tokenized."""

    def compute_counts(df: DataFrame, column: str, aliases: Sequence[str]) -> DataFrame:
        value_counts = df.groupBy(*DELIVERY, column).agg(count(lit(1)).alias("uses"))
        measures = [
            F.sum("uses"),
            sum_or_zero(when(col(column).isNotNull(), col("uses"))),
            count(column),
        ]
        return value_counts.groupBy(DELIVERY).agg(
            *[measure.alias(name) for measure, name in zip(measures, aliases)]
        )

    in_columns = ("rows_in", "keyed_in", "distinct_keys")
    out_columns = ("rows_out", "keyed_out", "distinct_tokens")
    before = compute_counts(keyed_df, "card_key", in_columns)
    after = compute_counts(
        tokenizer.attach(keyed_df, {"token": col("card_key")}), "token", out_columns
    )
    report = before.join(after, DELIVERY, "full").fillna(0)
    is_balanced = (array(*in_columns) == array(*out_columns)).alias("balanced")
    return report.select(
        *DELIVERY,
        *[name for pair in zip(in_columns, out_columns) for name in pair],
        is_balanced,
    )
