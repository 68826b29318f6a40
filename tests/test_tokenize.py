"""Tests for table tokenization. All card numbers are public test numbers or synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, rand, reverse, when

from cardveil.errors import ConfigurationError, TokenMapError, TokenServiceError
from cardveil.operators.tokenize import tokenize_columns, tokenize_table, tokenize_text
from cardveil.operators.tokenizer import Tokenizer, unseen_keys
from cardveil.services import ExpressionService
from cardveil.services.rehearsal import REHEARSAL_SERVICE
from cardveil.sources.extracts import with_stable_row_id
from cardveil.sources.token_store import PAIR_SCHEMA
from tests.support import (
    AMEX,
    MASTERCARD,
    VISA,
    protected_text,
    rows,
    table,
    expected_token,
    append_check_digit,
)


class RecordingService:
    """Test spy that records requests and applies ``change`` to each ``REHEARSAL_SERVICE`` response."""

    def __init__(self, change=lambda response: response):
        self.requests: list[list[str]] = []
        self._change = change

    def mint(self, keys: DataFrame) -> DataFrame:
        self.requests.append([key for (key,) in rows(keys)])
        return self._change(REHEARSAL_SERVICE.mint(keys))


def test_each_new_key_is_minted_once_across_columns(spark, store, either_size):
    store.append(
        table(
            spark,
            PAIR_SCHEMA,
            (VISA, "2"),
            (VISA, "1"),
            (VISA, "1"),
            (AMEX, "unpadded"),
            (None, "x"),
        )
    )
    service = RecordingService()
    df = table(
        spark,
        "a string, b string, memo string",
        *[(VISA, AMEX, f"{MASTERCARD} {AMEX} {VISA}")] * 3,
    )

    first_run = tokenize_table(df, Tokenizer(store, service), ["a", "b"], ["memo"])
    assert (
        rows(first_run.rows)
        == [
            (
                "1",
                expected_token(AMEX),
                f"{expected_token(MASTERCARD)} {expected_token(AMEX)} 1",
            )
        ]
        * 3
    )
    assert rows(first_run.new_pairs) == [
        (f"0{AMEX}", expected_token(AMEX)),
        (MASTERCARD, expected_token(MASTERCARD)),
    ]

    second_run = tokenize_table(df, Tokenizer(store, service), ["a", "b"], ["memo"])
    assert (
        rows(second_run.rows) == rows(first_run.rows)
        and rows(second_run.new_pairs) == []
    )
    assert service.requests == [[f"0{AMEX}", MASTERCARD]]


def test_preserves_column_names_order_and_passthrough_types(
    spark, tokenizer, either_size
):
    schema = "token date, `card.no` bigint, card_key decimal(5,2), `a ``memo``` string, uses array<int>"
    df = table(
        spark,
        schema,
        (date(2025, 1, 1), int(AMEX), Decimal("1.50"), f"<{VISA}>", [1]),
        (None,) * 5,
    )
    tokenized_df = tokenize_table(
        df, tokenizer, ["card.no"], ["a `memo`", "card.no"]
    ).rows
    assert tokenized_df.columns == df.columns
    assert rows(tokenized_df) == [
        (None,) * 5,
        (
            date(2025, 1, 1),
            expected_token(AMEX),
            Decimal("1.50"),
            f"<{expected_token(VISA)}>",
            [1],
        ),
    ]


@pytest.mark.parametrize("key_columns", [["card"], []])
def test_preserves_passthrough_columns_in_wide_table(
    spark, tokenizer, either_size, key_columns
):
    passthrough = [(col("id") + i).alias(f"c.{i} `") for i in range(60)]
    df = table(
        spark, "id int, card string, memo string", (1, VISA, AMEX), (None, None, "x")
    ).select("*", *passthrough)
    tokenized_df = tokenize_table(df, tokenizer, key_columns, ["memo", "card"]).rows
    assert tokenized_df.columns == df.columns
    assert rows(tokenized_df) == [
        (None, None, "x", *[None] * 60),
        (1, expected_token(VISA), expected_token(AMEX), *range(1, 61)),
    ]


def test_column_names_are_case_sensitive(spark, tokenizer):
    with pytest.raises(ConfigurationError):
        tokenize_text(table(spark, "Memo string", (VISA,)), "memo", tokenizer)


def test_join_on_tokens_matches_join_on_card_numbers(spark, tokenizer, either_size):
    skewed_key = expr("string(if(id % 3 = 0, 7, id % 40))")
    left = spark.range(120, numPartitions=5).select(
        col("id").alias("left"), skewed_key.alias("card")
    )
    right = spark.range(50, numPartitions=2).select(
        col("id").alias("right"), skewed_key.alias("card")
    )
    tokenized_dfs = [
        tokenize_columns(df, ["card"], tokenizer).rows for df in (left, right)
    ]
    assert rows(
        tokenized_dfs[0].join(tokenized_dfs[1], "card"), "left", "right"
    ) == rows(left.join(right, "card").drop("card"))


def test_long_text_is_fully_tokenized(spark, tokenizer):
    text = "".join(
        f"line {n} {'é' * 60} {append_check_digit(f'99{n:013}')}\n" for n in range(5000)
    )
    tokenized_df = tokenize_text(
        table(spark, "text string", (text,)), "text", tokenizer
    ).rows
    assert rows(tokenized_df) == [(protected_text(text), 5000)]


@pytest.mark.parametrize(
    "service",
    [
        RecordingService(lambda response: response.filter(col("card_key") != VISA)),
        RecordingService(lambda response: response.union(response)),
        ExpressionService(lambda key: when(key != VISA, reverse(key))),
        ExpressionService(lambda key: lit("")),
    ],
    ids=["short", "twice", "null", "empty"],
)
def test_invalid_service_response_raises_and_stores_nothing(spark, store, service):
    with pytest.raises(TokenServiceError) as exc_info:
        tokenize_columns(
            table(spark, "card string", (VISA,), (MASTERCARD,)),
            ["card"],
            Tokenizer(store, service),
        )
    assert VISA not in str(exc_info.value) and rows(store.pairs()) == []


def test_null_token_in_map_raises_even_if_key_has_valid_token(spark):
    tokenizer = Tokenizer(
        table(spark, PAIR_SCHEMA, (VISA, "1"), (VISA, None)), REHEARSAL_SERVICE
    )
    with pytest.raises(TokenMapError):
        tokenize_columns(
            table(spark, "card string", (MASTERCARD,)), ["card"], tokenizer
        )


def test_unseen_keys_deduplicates_and_uses_exact_string_match(spark):
    keys = table(
        spark, "card_key string", (VISA,), (f"0{AMEX}",), (f"0{AMEX}",), (None,)
    )
    assert rows(
        unseen_keys(
            keys, table(spark, PAIR_SCHEMA, (VISA, "1"), (AMEX, "2"), (None, "3"))
        )
    ) == [(f"0{AMEX}",)]


def test_row_ids_are_unique_and_stable_for_duplicate_rows(spark):
    df = (
        spark.range(300, numPartitions=4)
        .selectExpr("nullif(id % 3, 0) as value")
        .orderBy(rand())
    )
    df_with_ids = with_stable_row_id(df)
    assert len(set(rows(df_with_ids, "row_id"))) == 300
    assert rows(df_with_ids.repartition(3)) == rows(df_with_ids) and rows(
        df_with_ids, "value"
    ) == rows(df)
