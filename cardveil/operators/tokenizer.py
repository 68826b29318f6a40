"""Resolve card keys to tokens from the token map, falling back to the token service."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    nullif,
)

from cardveil.errors import TokenServiceError
from cardveil.operators.lookup import estimate_key_counts, lookup_join
from cardveil.services import ExpressionService, TokenService
from cardveil.settings import fits_broadcast
from cardveil.sources.scratch import stage
from cardveil.sources.token_store import TokenStore, count_sound_pairs, dedup_token_map

_KEY, _TOKEN = "__lookup_key", "__lookup_token"


@dataclass(frozen=True)
class TokenLookup:
    """A lookup table with one row per ``card_key``, and a measured upper bound on its row count.

    ``otherwise`` optionally computes a fallback token for keys missing from the table.
    """

    pairs: DataFrame
    rows: int
    otherwise: Callable[[Column], Column] | None = None

    def attach(
        self, df: DataFrame, keys: dict[str, Column], costly: bool = False
    ) -> DataFrame:
        """Set each named column to the token for its key expression, or null. No rows are added or dropped.

        A large lookup scans the input a second time to detect hot keys. Set ``costly`` when the input is the narrow
        result of an expensive step, such as a search or aggregation, to stage it instead of recomputing it.
        """
        if costly and not fits_broadcast(df.sparkSession, self.rows):
            df = stage(df, "found").df
        lookup_table = self.pairs.select(
            col("card_key").alias(_KEY), col("token").alias(_TOKEN)
        )
        token = (
            coalesce(_TOKEN, self.otherwise(col(_KEY)))
            if self.otherwise
            else col(_TOKEN)
        )
        result = df
        for name, key in keys.items():
            key_counts = estimate_key_counts(df.select(key.alias(_KEY)))
            joined = lookup_join(
                result.withColumn(_KEY, key),
                lookup_table,
                _KEY,
                self.rows,
                key_uses=key_counts,
            )
            result = joined.withColumn(name, token).drop(_KEY, _TOKEN)
        return result


@dataclass(frozen=True)
class TokenResolution(TokenLookup):
    """A lookup with a token for every requested key. ``pairs.is_new`` flags keys that were not in the token map."""

    @property
    def new_pairs(self) -> DataFrame:
        """The pairs that must be stored before any data that uses them."""
        return self.pairs.filter("is_new").select("card_key", "token")


def read_token_map(pairs: DataFrame) -> TokenLookup:
    """Build a deduplicated lookup from stored pairs, all of which must have a token."""
    return TokenLookup(dedup_token_map(pairs), count_sound_pairs(pairs))


def select_card_keys(df: DataFrame, *keys: Column) -> DataFrame:
    """Explode key expressions into a single ``card_key`` column, keeping duplicates and nulls."""
    return df.select(explode(array(*keys).cast("array<string>")).alias("card_key"))


def distinct_keys(keys: DataFrame) -> DataFrame:
    """Return the distinct non-null ``card_key`` values."""
    return keys.select("card_key").filter(col("card_key").isNotNull()).distinct()


def unseen_keys(keys: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the distinct keys missing from ``pairs``."""
    return distinct_keys(keys).join(distinct_keys(pairs), "card_key", "left_anti")


def mint_tokens(keys: DataFrame, key_count: int, service: TokenService) -> DataFrame:
    """Add a ``token`` to ``key_count`` rows with distinct keys, calling the service once and staging its response.

    Raises :class:`TokenServiceError` unless each key gets exactly one token.
    """
    joined = keys.join(service.mint(keys.select("card_key")), "card_key", "left")
    response = stage(joined, "minted", tokens=count_if(col("token") != ""))
    if not key_count == response.rows == response.metrics["tokens"]:
        raise TokenServiceError(
            f"the token service gave {response.metrics['tokens']} tokens for {key_count} keys"
        )
    return response.df


class Tokenizer:
    """Resolves tokens from a token map and calls the token service for missing keys.

    Given a :class:`TokenStore`, new pairs are stored before they are returned. Given a DataFrame of pairs,
    the map is read-only and the caller is responsible for storing new pairs.
    """

    def __init__(self, token_map: TokenStore | DataFrame, service: TokenService):
        self.store = token_map if isinstance(token_map, TokenStore) else None
        self.service = service
        self._token_map = token_map

    def resolve(self, keys: DataFrame) -> TokenResolution:
        """Look up or mint a token for every ``card_key``. Only distinct new keys are sent to the service."""
        return self.resolve_claims(
            distinct_keys(keys).withColumn("offered", lit(None).cast("string"))
        )

    def resolve_claims(self, keys: DataFrame) -> TokenResolution:
        """Resolve tokens for rows with distinct keys, preserving their other columns.

        A new key uses the token in ``offered``, if present, instead of a minted one.
        """
        # An expression service runs inline in the same pass. Other services are called afterwards for unresolved keys.
        inline_token = (
            self.service.token(col("card_key"))
            if isinstance(self.service, ExpressionService)
            else lit("")
        )
        token = coalesce("token", "offered", nullif(inline_token, lit("")))
        joined = self._with_stored_tokens(keys).withColumns(
            {"is_new": isnull("token"), "token": token}
        )
        staged = stage(
            joined.drop("offered"),
            "keys",
            new=count_if("is_new"),
            answered=count("token"),
        )
        pairs = staged.df
        if unresolved_count := staged.rows - staged.metrics["answered"]:
            minted = mint_tokens(
                pairs.filter(col("token").isNull()).drop("token"),
                unresolved_count,
                self.service,
            )
            pairs = pairs.filter(col("token").isNotNull()).unionByName(minted)
        resolution = TokenResolution(pairs, staged.rows)
        if self.store and staged.metrics["new"]:
            self.store.append(resolution.new_pairs)
        return resolution

    def attach(
        self, df: DataFrame, keys: dict[str, Column], costly: bool = False
    ) -> DataFrame:
        """Add token columns like :meth:`TokenLookup.attach`, but guarantee a token for every non-null key."""
        if not self.store and isinstance(self.service, ExpressionService):
            # With no pairs to store and no service calls to minimize, compute missing tokens inline in the same pass.
            return replace(self._fixed_map, otherwise=self.service.token).attach(
                df, keys, costly
            )
        df = stage(df, "found").df if costly else df
        return self.resolve(select_card_keys(df, *keys.values())).attach(df, keys)

    @cached_property
    def _fixed_map(self) -> TokenLookup:
        return read_token_map(self._token_map)

    def _with_stored_tokens(self, keys: DataFrame) -> DataFrame:
        """Left-join keys to their stored tokens. Both sides have one row per key, so the join is not skewed."""
        spark = keys.sparkSession
        pairs, stored_count = (
            self.store.checked_pairs()
            if self.store
            else (self._token_map, self._fixed_map.rows)
        )
        if not fits_broadcast(spark, stored_count):
            staged_keys = stage(keys, "claims")
            keys = staged_keys.df
            if fits_broadcast(spark, staged_keys.rows):
                # Prefilter the large map with a broadcast semi-join so that unmatched rows are never shuffled.
                pairs = pairs.join(
                    broadcast(keys.select("card_key")), "card_key", "left_semi"
                )
        return keys.join(dedup_token_map(pairs), "card_key", "left")
