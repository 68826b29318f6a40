"""Detect known card numbers left readable in protected text because they fail the card pattern or the Luhn check."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    overlay,
    posexplode,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from cardveil.functions import cards
from cardveil.functions.columns import unpivot_cells, once, union_all
from cardveil.operators.lookup import lookup_join
from cardveil.operators.tokenizer import TokenLookup
from cardveil.settings import get_parallelism, get_skew_threshold
from cardveil.sources.scratch import stage

_ASCII_DIGITS = "0123456789"
_FULL_WIDTH_DIGITS = "０１２３４５６７８９"
_CARD_LENGTHS = range(cards.MIN_CARD_DIGITS, cards.KEY_DIGITS + 1)

# Common separators between digit groups: whitespace, hyphens, dots, slashes,
# no-break spaces and ideographic spaces, up to three in a row.
_DIGIT_SEPARATOR_PATTERN = r"[-\s./\x{A0}\x{3000}]{0,3}+"
_DIGIT_SEQUENCE_PATTERN = (
    rf"[0-9０-９](?:{_DIGIT_SEPARATOR_PATTERN}[0-9０-９]){{{min(_CARD_LENGTHS) - 1},}}+"
)


def _build_digit_groups_pattern(num_digits: int) -> str:
    """Build a regex capturing digit groups that total ``num_digits``. It uses a lookahead, so matches may overlap."""
    return rf"(?<![0-9])(?=([0-9](?:{_DIGIT_SEPARATOR_PATTERN}[0-9]){{{num_digits - 1}}})(?![0-9]))"


def scan_blind_spots(
    df: DataFrame, row_key: str, columns: Sequence[str], lookup: TokenLookup
) -> DataFrame:
    """Count stored card numbers written with non-standard grouping, separators or digits, per cell and token."""
    cell = col("cell")

    def mask_cards(candidates: Column) -> Column:
        placeholders = transform(
            cards.card_keys(candidates), lambda key: when(key.isNotNull(), "X")
        )
        return cards.replace_candidates(cell, candidates, placeholders)

    sequences = regexp_extract_all(
        once(cards.extract_candidates(cell), mask_cards),
        lit(_DIGIT_SEQUENCE_PATTERN),
        0,
    )
    matches = concat(
        *[
            regexp_extract_all("chain", lit(_build_digit_groups_pattern(n)), 1)
            for n in _CARD_LENGTHS
        ]
    )
    numbers = (
        unpivot_cells(df, columns, row_key)
        .filter(cell.rlike(_DIGIT_SEQUENCE_PATTERN))
        .select(row_key, "column_name", explode(sequences).alias("chain"))
        .withColumn("chain", translate("chain", _FULL_WIDTH_DIGITS, _ASCII_DIGITS))
        .select(row_key, "column_name", explode(matches).alias("number"))
    )
    return (
        lookup.attach(
            numbers,
            {"token": cards.normalize_key(cards.digits_of(col("number")))},
            costly=True,
        )
        .filter(col("token").isNotNull())
        .groupBy(row_key, "column_name", "token")
        .agg(count(lit(1)).alias("misses"))
    )


def _with_luhn_corrections(df: DataFrame, column: str) -> DataFrame:
    """For each of a number's 16 positions, emit the Luhn-valid ``repaired`` number obtained by replacing that digit."""
    return (
        df.repartition(get_parallelism(df.sparkSession), xxhash64(column))
        .withColumn("position", explode(sequence(lit(1), lit(cards.KEY_DIGITS))))
        .withColumn("digit", explode(lit(list(_ASCII_DIGITS))))
        .withColumn("repaired", overlay(column, col("digit"), col("position")))
        .filter(call_function("luhn_check", col("repaired")))
        .drop("digit")
    )


def mistyped_cards(
    df: DataFrame, row_key: str, columns: Sequence[str], lookup: TokenLookup
) -> DataFrame:
    """Find the candidates that fail the Luhn check but differ from a stored key in exactly one digit.

    Two numbers differ at only one position if and only if Luhn-correcting both at that position gives the same
    number. Correction leaves a Luhn-valid stored key unchanged at every position, so nearly all of the token map
    is joined directly, without generating variants.
    """
    exploded = posexplode(cards.extract_candidates(col("cell"))).alias(
        "place", "candidate"
    )
    candidates = unpivot_cells(df, columns, row_key).select(
        row_key, "column_name", exploded
    )
    candidate_keys = candidates.withColumn(
        "typed", cards.candidate_key(col("candidate"))
    ).drop("candidate")
    luhn_failures = stage(
        candidate_keys.filter(~call_function("luhn_check", col("typed"))), "mistyped"
    )

    stored_keys = lookup.pairs.filter(cards.is_valid_key(col("card_key")))
    is_luhn_valid = cards.luhn_valid(col("card_key"))
    correction_index = union_all(
        [
            stored_keys.filter(is_luhn_valid).withColumn("repaired", col("card_key")),
            _with_luhn_corrections(
                stored_keys.filter(~is_luhn_valid), "card_key"
            ).withColumnRenamed("position", "only_at"),
        ]
    )
    # Spark's size estimate ignores the explode, so it would broadcast the corrections or use too few partitions.
    num_partitions = max(
        get_parallelism(df.sparkSession),
        math.ceil(
            (luhn_failures.rows + lookup.rows) / get_skew_threshold(df.sparkSession)
        ),
    )
    matches = (
        _with_luhn_corrections(luhn_failures.df.select("typed").distinct(), "typed")
        .repartition(num_partitions, "repaired")
        .join(
            correction_index.repartition(num_partitions, "repaired").hint("merge"),
            "repaired",
        )
        .filter(
            (coalesce("only_at", "position") == col("position"))
            & (col("card_key") != col("typed"))
        )
        .groupBy("typed")
        .agg(
            count(lit(1)).alias("neighbours"),
            F.min(struct("card_key", "token", "position")).alias("least"),
        )
    )
    return lookup_join(
        luhn_failures.df, matches, "typed", luhn_failures.rows, "inner"
    ).select(
        row_key,
        "column_name",
        (col("place") + 1).alias("ordinal"),
        col("neighbours").cast("int"),
        "least.token",
        col("least.position").alias("wrong_pos"),
    )
