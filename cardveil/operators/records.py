"""Parse landed files into headers, records and cells. Layouts are held as data, so one query plan fits all files.

Validation and tokenization apply to whole columns, so a chunk's records are transposed into packed ``columns``.
This makes pass-through columns very cheap and lets a scanned column be searched in a single pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_position,
    array_remove,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    explode,
    flatten,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    transform,
    when,
)

from cardveil.functions import cards, delimited, names
from cardveil.functions.columns import once
from cardveil.operators.bundles import PROTECTED_CELLS_COLUMN, Bundles, CardCells
from cardveil.operators.ordered import lag_row, with_window_measures
from cardveil.operators.routing import parse_file_names, with_policy
from cardveil.operators.tokenizer import TokenLookup
from cardveil.sources.landing import Landing
from cardveil.sources.policies import (
    COLUMN_LISTS,
    DEFAULT_SEPARATOR,
    normalize_policies,
)
from cardveil.sources.scratch import StagedTable, stage

_LAYOUT_COLUMNS = [
    "table_name",
    "header",
    "key_slots",
    "text_slots",
    "scan_slots",
    "missing_columns",
]


def _with_layout(files: DataFrame, policies: DataFrame) -> DataFrame:
    """Split ``header_line`` on the table's separator and find the header positions (slots) for each column role."""
    defaults = {field: coalesce(field, array()) for field in COLUMN_LISTS}

    def find_slots(column_names: Column, include: bool = True) -> Column:
        matching_slots = transform(
            "header",
            lambda name, slot: when(
                array_contains(column_names, name) == include, slot
            ),
        )
        return array_compact(matching_slots)

    return (
        with_policy(parse_file_names(files), policies)
        .withColumns(
            defaults | {"field_sep": coalesce("field_sep", lit(DEFAULT_SEPARATOR))}
        )
        .withColumn("sep_pattern", delimited.separator_pattern(col("field_sep")))
        .withColumn("header", coalesce(_split_line(col("header_line")), array()))
        .withColumns(
            {
                "key_slots": find_slots(col("key_columns")),
                "text_slots": find_slots(col("text_columns")),
                "scan_slots": once(
                    concat(*COLUMN_LISTS),
                    lambda policy_columns: find_slots(policy_columns, include=False),
                ),
                "missing_columns": array_except(
                    concat("key_columns", "text_columns"), "header"
                ),
            }
        )
    )


def _split_line(line: Column) -> Column:
    return delimited.split_fields(line, col("field_sep"), col("sep_pattern"))


def exclude_token_import(df: DataFrame) -> DataFrame:
    """Filter out rows from the token import file."""
    return df.filter(col("file_name") != names.IMPORT_FILE)


def read_headers(landing: Landing, policies: DataFrame) -> DataFrame:
    """Return ``file_name``, ``table_name``, ``name_date`` and the ``header`` names for every extract."""
    headers = _with_layout(exclude_token_import(landing.headers()), policies)
    return headers.select("file_name", "table_name", "name_date", "header")


def read_records(landing: Landing, policies: DataFrame) -> DataFrame:
    """Return one row per extract record, with ``file_name``, ``record_no``, ``header`` and all its ``fields``."""
    chunks = _with_layout(exclude_token_import(landing.chunks()), policies)
    # An inner explode would make Spark add a filter for empty arrays, which splits the text a second time.
    lines = chunks.select("*", posexplode_outer("lines").alias("place", "line")).filter(
        "line is not null"
    )
    return lines.select(
        "file_name", _record_no(), "header", _split_line(col("line")).alias("fields")
    )


def read_cells(records: DataFrame) -> DataFrame:
    """Return one row per record and header position. Empty and missing fields are null; extra fields are dropped."""
    exploded = records.select(
        "*", posexplode_outer("header").alias("slot", "column_name")
    )
    cell = delimited.get_field_at(col("fields"), col("slot")).alias("cell")
    return exploded.select(
        "file_name",
        "record_no",
        (col("slot") + 1).alias("column_no"),
        "column_name",
        cell,
    )


def _record_no() -> Column:
    return (col("first_record") + col("place")).alias("record_no")


def parse_chunks(landing: Landing, policies: DataFrame) -> DataFrame:
    """Parse each data file chunk into its layout, its ``records`` count and one packed column per header name."""

    def pack_columns(records: Column) -> Column:
        return transform("header", lambda _, slot: delimited.pack_column(records, slot))

    columns = once(transform("lines", _split_line), pack_columns).alias("columns")
    return _with_layout(landing.chunks(), policies).select(
        "file_name",
        "modified_at",
        "part",
        "first_record",
        *_LAYOUT_COLUMNS,
        size("lines").alias("records"),
        columns,
    )


def stage_chunks(chunks: DataFrame, **metrics: Column) -> StagedTable:
    """Materialize chunks to avoid reparsing in later passes, adding a ``chunk_id`` as the join key for tokens."""
    return stage(
        chunks.withColumn("chunk_id", monotonically_increasing_id()),
        "chunks",
        **metrics,
    )


def cells_at(slot: Column) -> Column:
    """Return the array of a chunk's cells at the given header position."""
    return transform(
        delimited.split_packed(get("columns", slot), col("records")), delimited.unpacked
    )


def explode_columns(chunks: DataFrame) -> DataFrame:
    """Return one row per chunk and ``slot``, with its ``column_name`` and ``packed`` cells."""
    columns = chunks.select("*", posexplode_outer("columns").alias("slot", "packed"))
    return columns.withColumn("column_name", get("header", "slot"))


def explode_cells(columns_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode the output of :func:`explode_columns` into cells, in the same format as :func:`read_cells`."""
    encoded_cells = posexplode(
        delimited.split_packed(col("packed"), col("records"))
    ).alias("place", "piece")
    column_no = (col("slot") + 1).alias("column_no")
    cell = delimited.unpacked(col("piece")).alias("cell")
    return columns_df.select("*", encoded_cells).select(
        *passthrough_columns, "file_name", _record_no(), column_no, "column_name", cell
    )


def select_by_name(
    chunks: DataFrame, columns: Sequence[str], *passthrough_columns: str | Column
) -> DataFrame:
    """Return one row per record, aligning different layouts by the given header names. Missing columns are null."""

    def get_encoded_cells(name: str) -> Column:
        packed = delimited.get_column_by_name(col("columns"), col("header"), name)
        null_cells = array_repeat(lit(delimited.NULL_CELL), col("records"))
        return coalesce(
            delimited.split_packed(packed, col("records")), null_cells
        ).alias(name)

    records = chunks.select(
        "*",
        posexplode(arrays_zip(*map(get_encoded_cells, columns))).alias(
            "place", "record"
        ),
    )
    cells = [delimited.unpacked(col("record")[name]).alias(name) for name in columns]
    return records.select("file_name", _record_no(), *passthrough_columns, *cells)


def build_chunk_key_bundles(chunks: DataFrame, *passthrough_columns: str) -> Bundles:
    """Bundle the card keys in staged chunks: each key column's keys in order, then those in the text columns."""
    keys = transform(flatten(transform("key_slots", cells_at)), cards.normalize_key)
    texts = transform("text_slots", lambda slot: get("columns", slot))
    return Bundles(
        chunks, CardCells(keys, texts), row_id="chunk_id", keep=passthrough_columns
    )


def tokenize_chunks(
    chunks: DataFrame, bundles: Bundles, token_lookup: TokenLookup
) -> DataFrame:
    """Replace card numbers with tokens in the chunks' key and text columns."""
    record_count = col("records")

    def rebuild_columns(protected_cells: Column) -> Column:
        def rebuild_column(original: Column, slot: Column) -> Column:
            key_index, text_index = (
                array_position(slots, slot).cast("int") - 1
                for slots in ("key_slots", "text_slots")
            )
            return (
                when(
                    key_index >= 0,
                    delimited.pack(
                        F.slice(
                            protected_cells, key_index * record_count + 1, record_count
                        )
                    ),
                )
                .when(
                    text_index >= 0,
                    get(protected_cells, size("key_slots") * record_count + text_index),
                )
                .otherwise(original)
            )

        return transform("columns", rebuild_column)

    protected_chunks = bundles.protect(chunks, token_lookup).withColumn(
        "columns", once(col(PROTECTED_CELLS_COLUMN), rebuild_columns)
    )
    return protected_chunks.select(
        "file_name", "part", "first_record", "header", "records", "columns"
    )


def ragged_records(records: DataFrame) -> DataFrame:
    """Find records that are padded or truncated on read, and count the non-empty fields lost to truncation."""
    header_size = size("header")
    record_size = size("fields")
    lost_count = size(
        array_remove(F.slice("fields", header_size + 1, record_size), "")
    ).alias("lost_values")
    ragged = records.filter(header_size != record_size)
    return ragged.select(
        "file_name",
        "record_no",
        header_size.alias("header_fields"),
        record_size.alias("record_fields"),
        lost_count,
    )


def header_drift(headers: DataFrame) -> DataFrame:
    """Detect schema drift by comparing each dated file's header with that of its table's previous delivery."""
    dated_headers = headers.filter(col("name_date").isNotNull())
    history = with_window_measures(
        dated_headers,
        ["table_name"],
        ["name_date", "file_name"],
        before=lag_row("file_name", "header"),
    )
    current = col("header")
    previous = col("before.header")
    return history.filter(current != previous).select(
        "file_name",
        "table_name",
        col("before.file_name").alias("previous_file"),
        sort_array(array_except(current, previous)).alias("added_columns"),
        sort_array(array_except(previous, current)).alias("removed_columns"),
        (
            array_intersect(current, previous) != array_intersect(previous, current)
        ).alias("reordered"),
    )


def policy_coverage(headers: DataFrame, policies: DataFrame) -> DataFrame:
    """Return every column found in a header or a policy, with its role and the number of files that contain it."""
    column_key = ["table_name", "column_name"]
    normalized_policies = normalize_policies(policies)
    layouts = headers.groupBy("table_name", "header").agg(count(lit(1)).alias("files"))
    delivered_columns = layouts.select(
        "table_name", explode(array_distinct("header")).alias("column_name"), "files"
    )
    policy_columns = normalized_policies.select(
        "table_name", explode(concat(*COLUMN_LISTS)).alias("column_name")
    )
    name = col("column_name")
    role = (
        when(array_contains("key_columns", name), "key")
        .when(array_contains("text_columns", name), "text")
        .when(array_contains("skip_columns", name), "skipped")
        .otherwise("scanned")
    )
    return (
        delivered_columns.unionByName(policy_columns.withColumn("files", lit(0)))
        .groupBy(column_key)
        .agg(F.sum("files").alias("files_with_column"))
        .join(
            layouts.groupBy("table_name").agg(F.sum("files").alias("table_files")),
            "table_name",
            "left",
        )
        .join(normalized_policies, "table_name", "left")
        .select(
            *column_key,
            role.alias("column_role"),
            col("field_sep").isNotNull().alias("has_policy"),
            coalesce("table_files", lit(0)).alias("table_files"),
            "files_with_column",
        )
    )
