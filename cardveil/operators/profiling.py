"""Data profiling of extract columns, used to write and audit policies.

Several functions take *card values*: one row per value of a card column, as returned by :func:`card_values`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    isnotnull,
    length,
    lit,
    posexplode,
    size,
    try_divide,
    when,
)

from cardveil.functions import cards
from cardveil.functions.columns import (
    cast_to_string,
    unpivot_cells,
    listed,
    string_columns,
    sum_or_zero,
    union_all,
)
from cardveil.operators.guards import find_leaks
from cardveil.operators.lookup import broadcast_if_small
from cardveil.operators.tokenizer import Tokenizer, TokenLookup
from cardveil.settings import fits_broadcast
from cardveil.sources.extracts import Extract
from cardveil.sources.parts import DELIVERY

COLUMN_KEY = ["table_name", "column_name"]


def card_values(table: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to ``table_name``, ``file_name``, ``column_name``, ``value`` and ``card_key``, keeping nulls."""
    values = union_all(
        df.select(
            lit(table).alias("table_name"),
            "file_name",
            lit(name).alias("column_name"),
            value.alias("value"),
        )
        for name, value in zip(columns, cast_to_string(df, columns))
    )
    return values.withColumn("card_key", cards.normalize_key(col("value")))


def list_columns(table: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column, with ``table_name`` and ``column_name``."""
    return listed(df.sparkSession, "column_name", columns).withColumn(
        "table_name", lit(table)
    )


def _count_by(df: DataFrame, *group_columns: str) -> DataFrame:
    return df.groupBy(*group_columns).agg(count(lit(1)).alias("uses"))


def key_column_quality(values: DataFrame) -> DataFrame:
    """Count each card column's total and distinct values, grouped by the first quality check they fail."""
    value = col("value")
    digits = cards.digits_of(value)
    value_class = (
        when(value.isNull(), "missing")
        .when(cards.is_overlong(value), "overlength")
        .when(digits == "", "no_digits")
        .when(length(digits) < cards.MIN_CARD_DIGITS, "too_short")
        .when(~cards.luhn_valid(digits), "luhn_failed")
        .when(digits != value, "decorated")
        .otherwise("clean")
    )
    return (
        _count_by(values, *COLUMN_KEY, "value")
        .groupBy(*COLUMN_KEY, value_class.alias("value_class"))
        .agg(F.sum("uses").alias("value_count"), count(value).alias("distinct_values"))
    )


def merged_spellings(values: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Find keys that multiple distinct raw values normalize to, and report them as tokens."""
    keys = (
        _count_by(values.filter(~cards.is_overlong(col("value"))), "value")
        .groupBy(cards.normalize_key(col("value")).alias("card_key"))
        .agg(count(lit(1)).alias("spellings"), F.sum("uses").alias("value_count"))
        .filter("spellings > 1")
    )
    is_zero_key = (col("card_key") == cards.ZERO_KEY).alias("zero_key")
    tokens = tokenizer.attach(keys, {"token": col("card_key")}, costly=True)
    return tokens.select("token", "spellings", "value_count", is_zero_key)


def map_coverage(
    values: DataFrame, columns: DataFrame, token_lookup: TokenLookup
) -> DataFrame:
    """Count how many of each listed column's values and distinct keys are already in the stored token map."""
    key_counts = _count_by(
        values.filter(~cards.is_overlong(col("value"))), *COLUMN_KEY, "card_key"
    )
    is_stored = col("token").isNotNull()
    return (
        union_all(
            [
                token_lookup.attach(
                    key_counts, {"token": col("card_key")}, costly=True
                ),
                columns,
            ]
        )
        .groupBy(COLUMN_KEY)
        .agg(
            sum_or_zero("uses").alias("keyed_values"),
            sum_or_zero(when(is_stored, col("uses"))).alias("stored_values"),
            count("card_key").alias("distinct_keys"),
            count_if(is_stored).alias("distinct_stored_keys"),
        )
        .withColumn("hit_rate", try_divide("stored_values", "keyed_values"))
    )


def already_tokenized_files(values: DataFrame, token_map: DataFrame) -> DataFrame:
    """Flag deliveries whose distinct card values match more tokens than keys in the token map."""
    # Every key has exactly 16 digits, so shuffle it as a bigint, which is much smaller than the string.
    numeric_key = col("card_key").try_cast("bigint").alias("number")
    unpivoted_map = token_map.select(
        posexplode(array("card_key", "token")).alias("side", "card_key")
    )
    known_numbers = (
        # Malformed map entries must not match a key, even if they cast to the same number.
        unpivoted_map.filter(cards.is_valid_key(col("card_key")))
        .groupBy(numeric_key)
        .agg(
            (F.min("side") == 0).alias("as_key"), (F.max("side") == 1).alias("as_token")
        )
    )
    spark = values.sparkSession
    estimated_rows = 2 * token_map.count()
    # Deduplicate to limit skew: even a hot key has only one row per delivery.
    keys = values.select(numeric_key, *DELIVERY).distinct()
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    if shuffle_partitions.isdigit() and not fits_broadcast(spark, estimated_rows):
        # Otherwise AQE would coalesce the join's partitions by size, giving each task many narrow rows to sort.
        keys = keys.repartition(int(shuffle_partitions), "number")
    return (
        keys.join(broadcast_if_small(known_numbers, estimated_rows), "number", "left")
        .groupBy(DELIVERY)
        .agg(
            count("number").alias("distinct_keys"),
            count_if("as_key").alias("known_as_key"),
            count_if("as_token").alias("known_as_token"),
            # Leading zeros lost in the cast do not affect the Luhn checksum.
            count_if(cards.luhn_valid(col("number").cast("string"))).alias(
                "luhn_valid_keys"
            ),
        )
        .withColumn("suspect", col("known_as_token") > col("known_as_key"))
    )


def _count_non_null_cells(
    table: str, df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return rows whose ``filled_cells`` sum to each column's non-null count, with at least one row per column."""
    counts = (
        unpivot_cells(df, columns)
        .groupBy("column_name")
        .agg(count(lit(1)).alias("filled_cells"))
    )
    return union_all(
        [counts.withColumn("table_name", lit(table)), list_columns(table, df, columns)]
    )


def audit_skip_lists(
    extracts: Sequence[Extract], token_lookup: TokenLookup
) -> DataFrame:
    """Classify each skip-only column as quiet (no matches), noisy (false positives) or exposed (known cards)."""
    non_null_counts = [
        _count_non_null_cells(e.name, e.rows, e.roles.skipped) for e in extracts
    ]
    leaks = union_all(
        find_leaks(e.rows, e.roles.skipped, lit(e.name).alias("table_name"))
        for e in extracts
    )
    verdict = (
        when(col("known_cards") > 0, "exposed")
        .when(col("leaks") > 0, "noisy")
        .otherwise("quiet")
    )
    return (
        union_all(
            [
                token_lookup.attach(leaks, {"token": col("card_key")}, costly=True),
                *non_null_counts,
            ]
        )
        .groupBy(COLUMN_KEY)
        .agg(
            sum_or_zero("filled_cells").alias("filled_cells"),
            count("card_key").alias("leaks"),
            count("token").alias("known_cards"),
        )
        .withColumn("verdict", verdict)
    )


def discover_card_columns(**tables: DataFrame) -> DataFrame:
    """Profile every string column of the given tables for card numbers, without using a policy.

    Full-cell matches suggest a key column, and cards embedded in other text suggest a text column. A Luhn
    pass rate of about 10% among the candidates suggests a column to skip.
    """
    columns = {
        table: [name for name in string_columns(df) if name != "file_name"]
        for table, df in tables.items()
    }
    cells = union_all(
        unpivot_cells(df, columns[table], lit(table).alias("table_name"))
        for table, df in tables.items()
    )
    cell = col("cell")
    first_candidate = get("found", 0)
    # Array functions are slow and few cells have multiple candidates, so pre-aggregate on the first
    # candidate's classification and validate the rare extra candidates afterwards.
    extra_candidates = when(size("found") > 1, F.slice("found", 2, size("found")))
    extra_card_count = size(array_compact(cards.card_keys(col("further"))))
    cell_counts = (
        cells.withColumn(
            "found", when(cards.is_long_enough(cell), cards.extract_candidates(cell))
        )
        .groupBy(
            *COLUMN_KEY,
            call_function("luhn_check", cards.candidate_digits(first_candidate)).alias(
                "first_is_card"
            ),
            (first_candidate == cell).alias("is_whole"),
            coalesce(extra_candidates, array()).alias("further"),
        )
        .agg(count(lit(1)).alias("cells"))
        .withColumns(
            {
                "candidates": when(isnotnull("first_is_card"), size("further") + 1),
                "cards": col("first_is_card").cast("int") + extra_card_count,
            }
        )
    )
    return (
        union_all(
            [
                cell_counts,
                *(
                    list_columns(table, df, columns[table])
                    for table, df in tables.items()
                ),
            ]
        )
        .groupBy(COLUMN_KEY)
        .agg(
            sum_or_zero("cells").alias("filled_cells"),
            sum_or_zero(expr("if(candidates > 0, cells, 0)")).alias("candidate_cells"),
            sum_or_zero(expr("if(cards > 0, cells, 0)")).alias("card_cells"),
            sum_or_zero(expr("if(cards > 0 and is_whole, cells, 0)")).alias(
                "whole_card_cells"
            ),
            expr("try_divide(sum(cells * cards), sum(cells * candidates))").alias(
                "luhn_share"
            ),
        )
    )
