"""Audit output data for card numbers using only the Parquet folders, the policies and the token map."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    element_at,
    get,
    isnotnull,
    lit,
    rand,
    sort_array,
    split,
    struct,
    when,
)
from pyspark.sql.types import IntegralType

from cardveil.functions import cards
from cardveil.functions.columns import (
    cast_to_string,
    unpivot_cells,
    named,
    sum_or_zero,
    union_all,
)
from cardveil.operators.guards import find_leaks
from cardveil.operators.lookup import estimate_key_counts, lookup_join
from cardveil.settings import fits_broadcast, get_skew_threshold
from cardveil.sources import scratch, storage
from cardveil.sources.extracts import Extract
from cardveil.sources.parts import DELIVERY
from cardveil.sources.policies import Policy, get_table_policies
from cardveil.sources.reports import Reports

_ROW_ID = "__audited_row"

# Approximate number of times a key column value is sampled if its frequency equals the skew threshold.
_DRAWS_PER_SLICE = 100


def audit_output(
    folders: Mapping[str, str],
    policies: DataFrame,
    token_map: DataFrame,
    reports: Reports,
) -> DataFrame:
    """Audit all Parquet files under each table's folder and write masked findings.

    The *checked values* are all key column values, plus card-like numbers in text columns and in columns that the
    policy does not skip. Each is a finding unless it is a token from ``token_map`` in a key or text column.
    No data is modified and no tokens are generated. Returns one row per table and delivery: ``row_count``,
    ``checked_values``, ``findings``, the sorted ``finding_columns``, and a ``clean`` flag.
    """
    spark = token_map.sparkSession
    tables = [
        _read_output(spark, folders[name], policy)
        for name, policy in get_table_policies(policies, *folders).items()
    ]

    def run_audit() -> DataFrame:
        tokens = (
            token_map.select(col("token").alias("value"))
            .distinct()
            .withColumn("is_token", lit(True))
        )
        keys, detected_numbers = (
            union_all(dfs) for dfs in zip(*map(_extract_audit_values, tables))
        )
        if fits_broadcast(spark, token_count := token_map.count()):
            row_counts, key_counts = _count_rows(tables), None
        else:
            # Too large to broadcast, so the join needs hot keys up front. Estimate them from scans that run anyway.
            row_counts = scratch.stage(_count_rows_and_sample_keys(tables), "sizes").df
            detected_numbers = scratch.stage(detected_numbers, "found").df
            key_counts = union_all(
                [
                    row_counts.filter(isnotnull("value")),
                    estimate_key_counts(detected_numbers.select("value")),
                ]
            )
        values = lookup_join(
            union_all([keys, detected_numbers]),
            tokens,
            "value",
            token_count,
            key_uses=key_counts,
        )
        details = struct(
            "row_id", "column_name", "ordinal", cards.mask(col("value")).alias("masked")
        )
        finding = when(~(col("may_be_token") & isnotnull("is_token")), details).alias(
            "finding"
        )
        # Valid values aggregate to one row per delivery, so only findings are shuffled and staged individually.
        value_counts = scratch.stage(
            values.groupBy(*DELIVERY, finding).agg(count("*").alias("values")),
            "audited",
        ).df
        reports.write_findings(
            value_counts.filter(isnotnull("finding")).select(*DELIVERY, "finding.*")
        )

        by_delivery = union_all(
            [value_counts, row_counts.select(*DELIVERY, "rows")]
        ).groupBy(DELIVERY)
        return by_delivery.agg(
            sum_or_zero("rows").alias("row_count"),
            sum_or_zero("values").alias("checked_values"),
            sum_or_zero(when(isnotnull("finding"), col("values"))).alias("findings"),
            sort_array(
                collect_set(cards.blank_candidates(col("finding.column_name")))
            ).alias("finding_columns"),
            (count("finding") == 0).alias("clean"),
        )

    return scratch.materialize_result(spark, run_audit, "audit")


def _read_output(spark: SparkSession, folder: str, policy: Policy) -> Extract:
    """Read a table's output, using the parent folder if ``file_name`` is missing and the row number if a leading ID is."""
    df = spark.read.options(recursiveFileLookup=True, mergeSchema=True).parquet(
        storage.literal(storage.require_path(spark, folder))
    )
    first_field = df.schema[0]
    metadata = df.metadataColumn("_metadata")
    has_id = (
        isinstance(first_field.dataType, IntegralType)
        and first_field.name not in policy.key_columns + policy.text_columns
    )
    parent_folder = element_at(split(metadata["file_path"], "/"), -2)
    lineage_cols = {
        _ROW_ID: (
            named(first_field.name).cast("bigint")
            if has_id
            else metadata["row_index"] + 1
        ),
        "file_name": (
            coalesce("file_name", parent_folder)
            if "file_name" in df.columns
            else parent_folder
        ),
    }
    return Extract(df.withColumns(lineage_cols), policy, _ROW_ID)


def _delivery_key_columns(table: Extract) -> list[Column | str]:
    return [lit(table.name).alias("table_name"), "file_name"]


def _count_rows(tables: Sequence[Extract]) -> DataFrame:
    df = union_all(table.rows.select(_delivery_key_columns(table)) for table in tables)
    return df.groupBy(DELIVERY).agg(count("*").alias("rows"))


def _count_rows_and_sample_keys(tables: Sequence[Extract]) -> DataFrame:
    """Count rows and sample keys in a single pass. The ``rows`` counts sum to each delivery's total.

    Sampled rows are grouped by the ``value`` of a random key column, with its estimated frequency in ``uses``.
    """

    def sample_keys(table: Extract) -> DataFrame:
        sample_weight = max(
            get_skew_threshold(table.rows.sparkSession) // _DRAWS_PER_SLICE,
            len(table.roles.keys),
        )
        key_values = array(*cast_to_string(table.rows, table.roles.keys)).cast(
            "array<string>"
        )
        # Most random indexes are out of bounds and return null, leaving the row unsampled.
        value = get(key_values, (rand(seed=0) * sample_weight).cast("int"))
        return table.rows.select(
            *_delivery_key_columns(table),
            value.alias("value"),
            lit(sample_weight).alias("uses"),
        )

    df = union_all(map(sample_keys, tables))
    return df.groupBy(*DELIVERY, "value").agg(
        count("*").alias("rows"), F.sum("uses").alias("uses")
    )


def _extract_audit_values(table: Extract) -> tuple[DataFrame, DataFrame]:
    """Return the key column values and the card-like numbers detected in the text and scanned columns."""
    id_cols = [*_delivery_key_columns(table), col(_ROW_ID).alias("row_id")]
    keys = unpivot_cells(table.rows, table.roles.keys, *id_cols).withColumns(
        {"ordinal": lit(1), "digits": col("cell")}
    )
    detected_numbers = find_leaks(
        table.rows, table.roles.texts + table.roles.scanned, *id_cols
    )
    may_be_token = (
        col("column_name")
        .isin(table.roles.keys + table.roles.texts)
        .alias("may_be_token")
    )
    columns = [
        *DELIVERY,
        "row_id",
        "column_name",
        "ordinal",
        col("digits").alias("value"),
        may_be_token,
    ]
    return keys.select(columns), detected_numbers.select(columns)
