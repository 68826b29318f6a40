"""Explode free text into long format, with one row per candidate or segment, for occurrence-level analysis."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    arrays_zip,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    get,
    length,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from cardveil.functions import cards
from cardveil.functions.columns import cast_to_string, unpivot_cells, named, once
from cardveil.operators.tokenizer import Tokenizer


def extract_text_keys(
    df: DataFrame, columns: Sequence[str], *keep_columns: str | Column
) -> DataFrame:
    """Return one row per input row and distinct ``card_key`` found in its text columns."""
    candidates = cards.extract_candidates(
        concat_ws(cards.CELL_SEPARATOR, *cast_to_string(df, columns))
    )
    keys = df.select(
        *keep_columns,
        explode(array_distinct(cards.card_keys(candidates))).alias("card_key")
    )
    return keys.filter(col("card_key").isNotNull())


def _prefix_sums(numbers: Column) -> Column:
    """Compute an array's prefix sums in O(log n) passes to keep long texts cheap to process."""

    def add_shifted(acc: Column, step: Column) -> Column:
        offset = call_function("shiftleft", lit(1), step)
        return transform(acc, lambda x, i: x + coalesce(get(acc, i - offset), lit(0)))

    def compute_sums(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), length(F.bin(size(values))) - 1), values, add_shifted
        )

    return once(numbers, compute_sums)


def list_candidates(df: DataFrame, row_key: str, columns: Sequence[str]) -> DataFrame:
    """Return one row per candidate, with its ordinal and position in the cell, Luhn result and card key if valid."""
    cell = col("cell")
    lengths = zip_with(
        cards.split_around_candidates(cell),
        "candidates",
        lambda gap, match: length(gap) + length(match),
    )
    matches = arrays_zip(
        col("candidates").alias("text"), _prefix_sums(lengths).alias("end")
    )
    candidate = col("found.text")
    key = cards.candidate_key(candidate)
    return (
        unpivot_cells(df, columns, row_key)
        .filter(cards.has_candidate(cell))
        .withColumn("candidates", cards.extract_candidates(cell))
        .select(row_key, "column_name", posexplode(matches).alias("place", "found"))
        .filter(candidate.isNotNull())
        .select(
            row_key,
            "column_name",
            (col("place") + 1).alias("ordinal"),
            (col("found.end") - length(candidate) + 1).alias("start_pos"),
            candidate.alias("candidate"),
            cards.luhn_valid(key).alias("luhn_valid"),
            when(cards.luhn_valid(key), key).alias("card_key"),
        )
    )


def segment_text(text: Column) -> Column:
    """Split text into an array of (``gap``, ``candidate``) structs. Trailing text has a null candidate."""
    return arrays_zip(
        cards.split_around_candidates(text).alias("gap"),
        cards.extract_candidates(text).alias("candidate"),
    )


def number_segments(df: DataFrame, row_key: str, columns: Sequence[str]) -> DataFrame:
    """Return one row per segment, numbered from 1 within its cell. Concatenating them in order restores the cell."""
    gap = col("segment.gap")
    candidate = col("segment.candidate")
    return (
        unpivot_cells(df, columns, row_key)
        .select(
            row_key,
            "column_name",
            posexplode(segment_text(col("cell"))).alias("place", "segment"),
        )
        .filter(candidate.isNotNull() | (gap != "") | (col("place") == 0))
        .select(
            row_key,
            "column_name",
            (col("place") + 1).alias("ordinal"),
            gap.alias("gap"),
            coalesce(candidate, lit("")).alias("candidate"),
        )
    )


def attach_segment_tokens(segments: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add a ``token`` to each segment with a valid card number. Other segments are kept with a null token."""
    key = cards.candidate_key(col("candidate"))
    return tokenizer.attach(
        segments, {"token": when((col("candidate") != "") & cards.luhn_valid(key), key)}
    )


def reassemble_text(segments: DataFrame, row_key: str) -> DataFrame:
    """Group segments by cell and concatenate them, sorted by ordinal, into the tokenized ``text``."""
    piece = concat("gap", coalesce("token", "candidate")).alias("piece")
    sorted_pieces = sort_array(collect_list(struct("ordinal", piece)))["piece"]
    return segments.groupBy(row_key, "column_name").agg(
        array_join(sorted_pieces, "").alias("text")
    )


def attach_text_columns(
    df: DataFrame, texts: DataFrame, row_key: str, columns: Sequence[str]
) -> DataFrame:
    """Pivot reassembled texts and join them back to the table, preserving column names and order."""
    pivot_columns = [
        F.max(when(col("column_name") == name, col("text"))).alias(name)
        for name in columns
    ]
    return (
        df.drop(*columns)
        .join(texts.groupBy(row_key).agg(*pivot_columns), row_key, "left")
        .select(*map(named, df.columns))
    )
