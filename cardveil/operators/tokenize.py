"""Tokenize card numbers in a table's key columns and free-text columns."""

from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    explode_outer,
    get,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from cardveil.errors import ConfigurationError
from cardveil.functions import cards
from cardveil.functions.columns import cast_to_string, named, quoted
from cardveil.operators.bundles import (
    PROTECTED_CELLS_COLUMN,
    BUNDLE_TOKENS_COLUMN,
    Bundles,
    CardCells,
)
from cardveil.operators.tokenizer import Tokenizer, TokenLookup, select_card_keys
from cardveil.settings import fits_broadcast
from cardveil.sources.scratch import stage

# Spark rebuilds each row field by field at every step, which is slow for wide tables. Above this threshold,
# pass-through columns are packed into one struct, which is copied as a single block of bytes.
_WIDE_TABLE_THRESHOLD = 48
_COPIED, _MENTIONS = "__copied", "__mentions"


class TableTokenization:
    """Separates key extraction from token replacement so that multiple tables can share one minting step."""

    def __init__(
        self, df: DataFrame, key_columns: Sequence[str], text_columns: Sequence[str]
    ):
        self._names = df.columns
        self._key_columns = list(dict.fromkeys(key_columns))
        self._text_columns = [
            name for name in dict.fromkeys(text_columns) if name not in key_columns
        ]
        self._tokenized = self._key_columns + self._text_columns
        if missing := [name for name in self._tokenized if name not in self._names]:
            raise ConfigurationError(
                f"the table has no columns named exactly {missing}"
            )
        passthrough = [
            quoted(name) for name in self._names if name not in self._tokenized
        ]
        self._is_wide = len(passthrough) > _WIDE_TABLE_THRESHOLD
        self._df = (
            df.select(struct(passthrough).alias(_COPIED), *map(quoted, self._tokenized))
            if self._is_wide
            else df
        )
        self._keys = [
            cards.normalize_key(value)
            for value in cast_to_string(df, self._key_columns)
        ]
        self._texts = cast_to_string(df, self._text_columns)

    def _rows(self, mentioning: bool) -> DataFrame:
        """Return the rows whose text contains a candidate, or the remaining rows if ``mentioning`` is false.

        The explode prevents predicate pushdown below a repartition intended to parallelize the search.
        """
        has_candidate = cards.has_candidate(
            concat_ws(cards.CELL_SEPARATOR, *self._texts)
        )
        flagged = self._df.withColumn(_MENTIONS, explode_outer(array(has_candidate)))
        return flagged.filter(col(_MENTIONS) == mentioning).drop(_MENTIONS)

    @cached_property
    def _with_numbers(self) -> DataFrame:
        """The rows that need tokens. Candidates are rare in free text, so text-only matches are staged once."""
        return (
            self._df
            if self._keys
            else stage(self._rows(mentioning=True), "mentioning").df
        )

    @cached_property
    def _bundles(self) -> Bundles:
        keys = array(*self._keys).cast("array<string>")
        return Bundles(
            self._with_numbers,
            CardCells(keys, array(*self._texts) if self._texts else None),
        )

    def keys(self) -> DataFrame:
        """Return every ``card_key`` in the table, possibly with duplicates."""
        return (
            self._bundles.keys()
            if self._texts
            else select_card_keys(self._df, *self._keys)
        )

    def apply(self, lookup: TokenLookup, count_column: str | None = None) -> DataFrame:
        """Replace card numbers with tokens, optionally adding a per-row replacement count."""
        if not count_column and self._joins_by_column(lookup):
            joined = lookup.attach(self._df, dict(zip(self._key_columns, self._keys)))
            return joined.select(
                self._in_order([named(name) for name in self._key_columns])
            )
        tokenized = self._through_bundles(self._with_numbers, lookup, count_column)
        if self._keys:
            return tokenized
        unchanged_columns = self._in_order(self._texts) + (
            [lit(0).alias(count_column)] if count_column else []
        )
        return tokenized.union(self._rows(mentioning=False).select(unchanged_columns))

    def shuffles_rows(self, lookup: TokenLookup) -> bool:
        """Return whether the token join shuffles every row because the lookup is too large to broadcast."""
        lookup_size = (
            lookup.rows if self._joins_by_column(lookup) else self._bundles.entries
        )
        return bool(self._keys) and not fits_broadcast(
            self._df.sparkSession, lookup_size
        )

    def _joins_by_column(self, lookup: TokenLookup) -> bool:
        """Return whether to join once per key column, which requires no text columns and at most one shuffle."""
        return not self._texts and (
            len(self._keys) < 2 or fits_broadcast(self._df.sparkSession, lookup.rows)
        )

    def _through_bundles(
        self, df: DataFrame, lookup: TokenLookup, count_column: str | None
    ) -> DataFrame:
        columns = self._in_order(
            [get(PROTECTED_CELLS_COLUMN, i) for i in range(len(self._tokenized))]
        )
        if count_column:
            columns.append(
                size(array_compact(BUNDLE_TOKENS_COLUMN)).alias(count_column)
            )
        return self._bundles.protect(df, lookup).select(columns)

    def _in_order(self, values: Sequence[Column]) -> list[Column | str]:
        """Build a projection with the original names and order, using ``values`` for the key, then text, columns."""
        replacements = {
            name: value.alias(name) for name, value in zip(self._tokenized, values)
        }
        prefix = f"{_COPIED}." if self._is_wide else ""
        return [replacements.get(name, prefix + quoted(name)) for name in self._names]


def protected_schema(schema: StructType, token_columns: Sequence[str]) -> StructType:
    """Return the schema after tokenization, in which the tokenized columns are always strings."""
    return StructType(
        [
            (
                StructField(field.name, StringType())
                if field.name in token_columns
                else field
            )
            for field in schema
        ]
    )


class TokenizationResult(NamedTuple):
    """The tokenized rows and the pairs that are new to the token map."""

    rows: DataFrame
    new_pairs: DataFrame


def tokenize_table(
    df: DataFrame,
    tokenizer: Tokenizer,
    key_columns: Sequence[str] = (),
    text_columns: Sequence[str] = (),
    count_column: str | None = None,
) -> TokenizationResult:
    """Tokenize key and text columns together so that a card number gets the same token everywhere.

    Each key column value is replaced by the token for its key, or null if it has no key. In text columns, each
    card number, including separators, is replaced by its token and all other characters are unchanged. Rows,
    column names and column order are preserved.
    """
    tokenization = TableTokenization(df, key_columns, text_columns)
    resolution = tokenizer.resolve(tokenization.keys())
    return TokenizationResult(
        tokenization.apply(resolution, count_column), resolution.new_pairs
    )


def tokenize_columns(
    df: DataFrame, columns: Sequence[str], tokenizer: Tokenizer
) -> TokenizationResult:
    """Tokenize card columns, replacing each entire value with its token."""
    return tokenize_table(df, tokenizer, key_columns=columns)


def tokenize_text(
    df: DataFrame, column: str, tokenizer: Tokenizer
) -> TokenizationResult:
    """Tokenize the card numbers in one text column and count the replacements in ``cards_replaced``."""
    return tokenize_table(
        df, tokenizer, text_columns=[column], count_column="cards_replaced"
    )


def tokenize_text_columns(
    df: DataFrame, columns: Sequence[str], tokenizer: Tokenizer
) -> TokenizationResult:
    """Tokenize the card numbers in multiple text columns."""
    return tokenize_table(df, tokenizer, text_columns=columns)


def tokenize_with_origins(
    df: DataFrame, tokenizer: Tokenizer, **columns: str
) -> TokenizationResult:
    """For each ``name=column``, replace the column with ``name_token`` and ``name_origin`` (stored or minted)."""
    tokenization = TableTokenization(df, list(columns.values()), [])
    resolution = tokenizer.resolve(tokenization.keys())
    origin = when(col("is_new"), "minted").otherwise("stored").alias("origin")
    lookup = TokenLookup(
        resolution.pairs.withColumn("token", struct("token", origin)), resolution.rows
    )
    passthrough = [
        quoted(column) for column in df.columns if column not in columns.values()
    ]
    fields = ("token", "origin")
    new_columns = [
        named(column)[field].alias(f"{name}_{field}")
        for name, column in columns.items()
        for field in fields
    ]
    return TokenizationResult(
        tokenization.apply(lookup).select(*passthrough, *new_columns),
        resolution.new_pairs,
    )
