"""Tests for detecting already tokenized deliveries. All card numbers are public test numbers or synthetic."""

import re

from cardveil.operators.profiling import already_tokenized_files, card_values
from tests.support import (
    AMEX,
    MASTERCARD,
    VISA,
    get_query_plan,
    rows,
    session_settings,
    table,
)


def find_tokenized_files(spark, card_rows: list[tuple], token_pairs: list[tuple]):
    values_df = card_values(
        "pay", table(spark, "file_name string, card string", *card_rows), ["card"]
    )
    return already_tokenized_files(
        values_df, table(spark, "card_key string, token string", *token_pairs)
    ).drop("table_name")


def test_keys_are_shuffled_as_numbers_after_map_side_deduplication(spark, as_if_large):
    result_df = find_tokenized_files(
        spark, [("a.csv", VISA), ("b.csv", AMEX)], [(VISA, MASTERCARD)]
    )
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput (.*)", get_query_plan(result_df, "formatted")
    )
    assert shuffle_inputs and not any(
        "card_key" in columns for columns in shuffle_inputs
    )
    assert set(re.findall(r"Exchange .*\n\W*(\w+)", get_query_plan(result_df))) == {
        "HashAggregate"
    }


def test_join_uses_configured_partition_count_without_extra_shuffle(spark, as_if_large):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "23"}):
        plan = get_query_plan(
            find_tokenized_files(
                spark,
                [("a.csv", VISA), ("b.csv", AMEX)],
                [(VISA, MASTERCARD), (AMEX, VISA)],
            )
        )
    assert plan.count("Exchange") == 4 and re.search(
        r"\(number#\d+L, 23\), REPARTITION_BY_NUM", plan
    )


def test_malformed_map_entries_do_not_match_numerically_equal_keys(spark, either_size):
    # Synthetic, deliberately malformed keys.
    malformed_keys = [
        AMEX,
        f"00{AMEX}",
        f"+{AMEX}",
        f" {AMEX}",
        f"0{AMEX}\n",
        f"0{AMEX}.0",
        f"０{AMEX}",
        "9" * 30,
        "0",
        "",
    ]
    result_df = find_tokenized_files(
        spark,
        [("a.csv", AMEX), ("a.csv", "N/A")],
        [(key, key) for key in malformed_keys],
    )
    assert rows(result_df) == [("a.csv", 2, 0, 0, 2, False)]


def test_handles_null_duplicate_padded_and_overlength_values(spark, either_size):
    card_rows = [
        *[
            ("cards.csv", value)
            for value in (VISA, VISA, AMEX, f"0{AMEX}", "", "N/A", "9" * 16, None)
        ],
        *[("tokens.csv", value) for value in (MASTERCARD, "17", VISA)],
        *[("keyless.csv", value) for value in (None, f"0{VISA}")],
        (None, VISA),
    ]
    token_pairs = [
        (VISA, MASTERCARD),
        (f"0{AMEX}", VISA),
        (None, "17".zfill(16)),
        ("0" * 16, None),
    ] * 2
    assert rows(find_tokenized_files(spark, card_rows, token_pairs)) == [
        (None, 1, 1, 1, 1, False),
        ("cards.csv", 4, 3, 1, 3, False),
        ("keyless.csv", 0, 0, 0, 0, False),
        ("tokens.csv", 3, 1, 3, 2, True),
    ]


def test_handles_empty_token_map_and_empty_input(spark, either_size):
    assert rows(find_tokenized_files(spark, [("a.csv", VISA)], [])) == [
        ("a.csv", 1, 0, 0, 1, False)
    ]
    assert rows(find_tokenized_files(spark, [], [(VISA, MASTERCARD)])) == []
