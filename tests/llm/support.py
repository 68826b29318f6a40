"""Synthetic text, edge-case rows and helpers for the corpus operator tests."""

import random
from collections import Counter
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

_SYLLABLES = "ba ke li mo nu ra se ti vo zu é ñe".split()
VOCABULARY = ["the", "of", "and", "to", "in"] + [
    "".join(s) for n in (2, 3) for s in product(_SYLLABLES, repeat=n)
]
_WORD_WEIGHTS = [1 / rank for rank in range(2, len(VOCABULARY) + 2)]

# The operators' intermediate and output column names, plus one name that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "row row_key precedence signature fingerprint kept size first node line position spans label features "
    "probability prediction score ids host blocks part origin similarity one_stays a.b"
).split()


def generate_prose(seed: int, words: int = 80) -> str:
    """Generate sentences of synthetic words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    sampled_words = rng.choices(VOCABULARY, _WORD_WEIGHTS, k=words)
    return " ".join(
        " ".join(sampled_words[start : start + 9]).capitalize() + "."
        for start in range(0, words, 9)
    )


def generate_low_quality_text(seed: int) -> str:
    """Generate prose corrupted with all caps, symbol noise, pipe delimiters or repeated words."""
    words = generate_prose(seed).split()
    return [
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(f"{word}###" for word in words),
        " | ".join(words),
        " ".join(word for word in words[:10] for _ in range(8)),
    ][seed % 4]


LONG_TEXT = generate_prose(-1, words=120_000)

# Null and empty texts, null ids, a duplicate row, one id with two texts, non-Latin scripts, and a very long text.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\v\f\r"),
    (None, generate_prose(9004)),
    (None, None),
    (9005, generate_prose(9005)),
    (9005, generate_prose(9005)),
    (9006, generate_prose(9006)),
    (9006, generate_prose(9007)),
    (-9008, "ÉTÉ\u00a0Été \U0001f600 日本語 x\x00y \ufeff"),
    (9009, LONG_TEXT),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def documents(spark: SparkSession, *values: tuple) -> DataFrame:
    """Create a DataFrame of ``(doc_id, text)`` rows, with extra columns to expose column name collisions."""
    return with_conflicting_columns(table(spark, "doc_id bigint, text string", *values))


def count_rows(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row, converting arrays to tuples."""
    rows = (df.select(*columns) if columns else df).collect()
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def assert_kept_rows(actual: DataFrame, docs: DataFrame, expected: list[tuple]) -> None:
    assert actual.dtypes == docs.dtypes
    assert count_rows(actual) == Counter(
        (*row, *CONFLICTING_COLUMN_NAMES) for row in expected
    )


def min_doc_id(ids) -> int | None:
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)
