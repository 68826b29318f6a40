"""Tests for card number detection and tokenization. All card numbers are public test numbers or synthetic."""

import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit, regexp_extract_all, size

from cardveil.functions import cards
from cardveil.operators import guards, near_misses, segments
from cardveil.operators.tokenize import tokenize_columns, tokenize_text
from cardveil.operators.tokenizer import Tokenizer, read_token_map
from cardveil.services.rehearsal import REHEARSAL_SERVICE
from cardveil.sources.token_store import PAIR_SCHEMA
from tests.support import (
    AMEX,
    CARD_CANDIDATE_PATTERN,
    MASTERCARD,
    VISA,
    key_of,
    is_luhn_valid,
    protected_text,
    rows,
    table,
)

KEY_CASES = [
    ("4111111111111111", "9123456779012260"),
    ("378282246310005", "3646744287757322"),
    ("4111111111111112", "9123456779013033"),
    ("12-34", "1234567891077339"),
    ("N/A", "1234567890123457"),
    ("", "1234567890123457"),
    ("４１１１", "1234567890123457"),
    ("4111-1111-1111-1111", None),
    (None, None),
]

# (input text, tokenized text, replacement count, leak count if the input were in a scanned column)
TEXT_CASES = [
    ("paid 4111111111111111 today", "paid 9123456779012260 today", 1, 1),
    ("4111-1111 1111-1111", "9123456779012260", 1, 1),
    ("x378282246310005y", "x3646744287757322y", 1, 1),
    ("3056 9309 0259 04", "4864643767147249", 1, 1),
    ("4111111111111111,5555555555554444", "9123456779012260,5679012333708669", 2, 2),
    ("004111111111111111", "9123456779012260", 1, 0),
    ("a\n4111111111111111\r\nb", "a\n9123456779012260\r\nb", 1, 1),
    ("00000000000000", "1234567890123457", 1, 1),
    ("😀$1\\4111111111111111%s", "😀$1\\9123456779012260%s", 1, 1),
]
UNCHANGED_TEXTS = [
    "4111-1111-1111-1112",
    "94111111111111111",
    "4222222222222",
    "3782 822463 10005",
    "1234 4111 1111 1111 1111",
    "4111.1111.1111.1111",
    "",
    None,
]

TEXT_FRAGMENTS = [
    VISA,
    AMEX,
    MASTERCARD,
    "4111 1111",
    "1111",
    "0",
    "00",
    "-",
    " ",
    "\n",
    "\x0b",
    "\xa0",
    "|",
    "é",
    "😀",
    "７",
]
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text("0123456789", max_size=18), max_size=14
).map("".join)
BATCH_HYPOTHESIS_SETTINGS = settings(
    max_examples=4, deadline=None, database=None, derandomize=True
)


def numbered(spark, texts):
    return table(spark, "id int, text string", *enumerate(texts))


def test_tokenizes_key_column_by_normalized_digits(spark, tokenizer):
    values, tokens = zip(*KEY_CASES)
    assert rows(
        tokenize_columns(numbered(spark, values), ["text"], tokenizer).rows
    ) == list(enumerate(tokens))


def test_tokenize_text_replaces_only_card_numbers(spark, tokenizer, either_size):
    cases = TEXT_CASES + [(text, text, 0, 0) for text in UNCHANGED_TEXTS]
    tokenized_df = tokenize_text(
        numbered(spark, [case[0] for case in cases]), "text", tokenizer
    ).rows
    assert rows(tokenized_df) == [
        (row_id, text, num_replaced)
        for row_id, (_, text, num_replaced, _) in enumerate(cases)
    ]


def test_find_leaks_reports_cards_of_at_most_sixteen_digits(spark):
    texts_df = numbered(spark, [case[0] for case in TEXT_CASES] + UNCHANGED_TEXTS)
    leak_counts_df = guards.find_leaks(texts_df, ["text"], "id").groupBy("id").count()
    assert rows(leak_counts_df) == [
        (row_id, case[3]) for row_id, case in enumerate(TEXT_CASES) if case[3]
    ]


def test_blind_spot_scan_finds_stored_cards_regardless_of_digit_grouping(spark):
    token_map = read_token_map(
        table(spark, PAIR_SCHEMA, ("0030569309025904", "short"), (VISA, "long"))
    )
    missed_texts = [
        "3056 930902 5904",
        "3056930.9025904",
        "４１１１１１１１１１１１１１１１",
        "1234 4111 1111 1111 1111",
    ]
    control_texts = ["30569309025904", "3056    930902 5904", "13056 930902 5904"]
    findings_df = near_misses.scan_blind_spots(
        numbered(spark, missed_texts + control_texts), "id", ["text"], token_map
    )
    assert rows(findings_df, "id", "token", "misses") == [
        (0, "short", 1),
        (1, "short", 1),
        (2, "long", 1),
        (3, "long", 1),
    ]


@pytest.mark.parametrize("from_sql", [False, True])
def test_luhn_check_returns_false_for_non_digit_input(spark, from_sql):
    cards.register_sql_functions(spark)
    values = [
        VISA,
        "0",
        "4111111111111112",
        "",
        None,
        "4111 1111 1111 1111",
        "-0",
        "００",
        "١٨",
    ]
    luhn_expr = expr("luhn_valid(text)") if from_sql else cards.luhn_valid(col("text"))
    assert [
        valid for _, valid in rows(numbered(spark, values).select("id", luhn_expr))
    ] == [True, True] + [False] * 7


def test_extract_candidates_matches_reference_regex_for_all_number_formats(spark):
    groups = ["", "1", "12", "123", "1234", "12345"]
    prefixes = ["", "0", "00", "000", "x", "1234 "]
    grouped = [
        prefix + sep.join(parts)
        for prefix in prefixes
        for sep in " ."
        for parts in product(groups, repeat=4)
    ]
    ungrouped = [
        prefix + "7" * length for prefix in prefixes for length in range(10, 22)
    ]
    texts_df = numbered(
        spark,
        [number + suffix for number in grouped + ungrouped for suffix in ("", "-1234")],
    )
    expected = regexp_extract_all("text", lit(cards.CANDIDATE_PATTERN), 0)
    assert (
        rows(texts_df.filter(cards.extract_candidates(col("text")) != expected)) == []
    )
    assert texts_df.filter(size(expected) > 0).count() > 50


@BATCH_HYPOTHESIS_SETTINGS
@given(st.lists(TEXTS, min_size=25, max_size=40))
def test_column_functions_match_python_reference(spark, texts):
    text_col = col("text")
    actual_df = numbered(spark, texts).select(
        "id",
        cards.extract_candidates(text_col),
        cards.normalize_key(text_col),
        cards.luhn_valid(text_col),
    )
    assert rows(actual_df) == [
        (
            row_id,
            CARD_CANDIDATE_PATTERN.findall(text),
            key_of(text),
            bool(re.fullmatch("[0-9]+", text)) and is_luhn_valid(text),
        )
        for row_id, text in enumerate(texts)
    ]


@BATCH_HYPOTHESIS_SETTINGS
@given(st.lists(TEXTS, min_size=25, max_size=40))
def test_candidate_positions_are_counted_in_code_points(spark, texts):
    candidates_df = segments.list_candidates(numbered(spark, texts), "id", ["text"])
    assert rows(candidates_df, "id", "ordinal", "start_pos", "candidate") == [
        (row_id, ordinal, match.start() + 1, match[0])
        for row_id, text in enumerate(texts)
        for ordinal, match in enumerate(CARD_CANDIDATE_PATTERN.finditer(text), 1)
    ]


@BATCH_HYPOTHESIS_SETTINGS
@given(st.lists(TEXTS, min_size=25, max_size=40))
def test_segments_reassemble_into_raw_and_tokenized_text(spark, texts):
    df = numbered(spark, texts)
    tokenizer = Tokenizer(table(spark, PAIR_SCHEMA), REHEARSAL_SERVICE)
    segments_df = segments.number_segments(df, "id", ["text"])
    raw_df = segments.reassemble_text(segments_df.withColumn("token", lit(None)), "id")
    assert rows(raw_df, "id", "text") == list(enumerate(texts))

    expected = list(enumerate(map(protected_text, texts)))
    tokenized_df = segments.reassemble_text(
        segments.attach_segment_tokens(segments_df, tokenizer), "id"
    )
    assert rows(tokenized_df, "id", "text") == expected
    assert rows(tokenize_text(df, "text", tokenizer).rows, "id", "text") == expected
