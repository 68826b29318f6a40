"""Look up all tokens for a row with a single join, regardless of its number of card columns and mentions.

A row's *bundle* is the ordered array of its keys: one entry per key cell, then one per candidate in its text cells,
with null where there is no key. Only the narrow bundles are exploded, looked up and re-aggregated, so rows need no
ID and their text is shuffled at most once.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    raise_error,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from cardveil.functions import cards
from cardveil.functions.columns import sum_or_zero
from cardveil.operators.lookup import lookup_join
from cardveil.operators.tokenizer import TokenLookup
from cardveil.sources.scratch import stage

# Output columns: the key cells' tokens followed by the tokenized texts, and the token for each bundle entry.
PROTECTED_CELLS_COLUMN = "__protected_cells"
BUNDLE_TOKENS_COLUMN = "__bundle_tokens"

_FOUND = "__candidates"
_KEYS = "__bundle_keys"
_BUNDLE = "__bundle"

# Bundles up to this size use their string form as the join key; larger ones use its SHA-256 digest.
_MAX_UNHASHED_BUNDLE_SIZE = 4


class CardCells(NamedTuple):
    """Array expressions for a row's card data: the keys of its key cells, and its text cells, if any."""

    keys: Column
    texts: Column | None

    def with_bundle_keys(self, df: DataFrame) -> DataFrame:
        """Add columns for each row's bundle and the candidates in each of its text cells."""
        if self.texts is None:
            return df.withColumn(_KEYS, self.keys)
        candidates = transform(
            self.texts, lambda text: cards.extract_candidates(coalesce(text, lit("")))
        )
        keys = concat(self.keys, cards.card_keys(flatten(_FOUND)))
        return df.withColumn(_FOUND, candidates).withColumn(_KEYS, keys)

    def protected(self) -> Column:
        """Return the key cells' tokens followed by the tokenized texts. Requires ``BUNDLE_TOKENS_COLUMN``."""
        tokens = col(BUNDLE_TOKENS_COLUMN)
        if self.texts is None:
            return tokens
        num_key_cells = size(tokens) - size(flatten(_FOUND))

        def tokenize_text(text: Column, index: Column) -> Column:
            candidates = get(_FOUND, index)
            start = num_key_cells + size(flatten(F.slice(_FOUND, 1, index))) + 1
            return cards.replace_candidates(
                text, candidates, F.slice(tokens, start, size(candidates))
            )

        return concat(
            F.slice(tokens, 1, num_key_cells), transform(self.texts, tokenize_text)
        )


class Bundles:
    """The bundles of a table, extracted in a single pass.

    Bundles are deduplicated by default. If rows have a unique ``row_id`` and rarely share a bundle, one bundle is
    stored per row under that ID instead, along with the ``keep`` columns.
    """

    def __init__(
        self,
        df: DataFrame,
        cells: CardCells,
        row_id: str | None = None,
        keep: Sequence[str] = (),
    ):
        self._cells = cells
        self._keep = keep
        self._id = _bundle_id() if row_id is None else col(row_id).cast("string")
        keyed_df = cells.with_bundle_keys(df)
        if row_id is None:
            bundle_counts = keyed_df.groupBy(_KEYS).agg(count(lit(1)).alias("uses"))
        else:
            bundle_counts = keyed_df.withColumn("uses", lit(1))
        bundles = bundle_counts.select(self._id.alias(_BUNDLE), _KEYS, "uses", *keep)
        staged = stage(
            bundles, "bundles", entries=sum_or_zero(greatest(size(_KEYS), lit(1)))
        )
        self._df = staged.df
        self.entries: int = staged.metrics["entries"]

    def keys(self) -> DataFrame:
        """Explode the bundles into one row per non-null ``card_key`` entry, with the ``keep`` columns."""
        exploded = self._df.select(explode(_KEYS).alias("card_key"), *self._keep)
        return exploded.filter(col("card_key").isNotNull())

    def protect(self, df: DataFrame, lookup: TokenLookup) -> DataFrame:
        """Add ``PROTECTED_CELLS_COLUMN`` and ``BUNDLE_TOKENS_COLUMN`` to any subset of the bundles' source rows."""
        entries = self._df.select(
            _BUNDLE, posexplode_outer(_KEYS).alias("place", "card_key")
        )
        entry = when(isnotnull("place"), struct("place", "token"))
        tokens = (
            lookup.attach(entries, {"token": col("card_key")})
            .groupBy(_BUNDLE)
            .agg(sort_array(collect_list(entry))["token"].alias(BUNDLE_TOKENS_COLUMN))
        )
        keyed_df = (
            self._cells.with_bundle_keys(df).withColumn(_BUNDLE, self._id).drop(_KEYS)
        )
        joined = lookup_join(keyed_df, tokens, _BUNDLE, self.entries, key_uses=self._df)
        error = raise_error(lit("the input changed while it was being tokenized"))
        return joined.withColumn(
            PROTECTED_CELLS_COLUMN,
            when(isnull(BUNDLE_TOKENS_COLUMN), error).otherwise(
                self._cells.protected()
            ),
        )


def _bundle_id() -> Column:
    serialized = array_join(_KEYS, ",", "-")
    return when(size(_KEYS) <= _MAX_UNHASHED_BUNDLE_SIZE, serialized).otherwise(
        sha2(serialized, 256)
    )
