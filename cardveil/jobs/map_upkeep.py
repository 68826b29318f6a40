"""Maintenance jobs for the stored token map. None of them changes the token of an existing key."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit

from cardveil.operators import minting, token_map
from cardveil.operators.tokenizer import mint_tokens, unseen_keys
from cardveil.services import TokenService
from cardveil.sources import scratch
from cardveil.sources.reports import Reports
from cardveil.sources.token_store import DEFAULT_FILES, TokenStore

_log = logging.getLogger(__name__)


class MergeResult(NamedTuple):
    """The merged map as stored, with the ``delivery_id`` that added each key, and the count of rejected deliveries."""

    pairs: DataFrame
    refused: int


def merge_token_map(
    store: TokenStore, imports: DataFrame, reports: Reports, files: int = DEFAULT_FILES
) -> MergeResult:
    """Run an insert-only merge of imported key-token pairs into the map, in ``delivery_id`` order.

    A delivery containing a null token is reported and rejected in full.
    """
    pairs, _ = store.checked_pairs()
    accepted, rejected = token_map.split_imports(imports)
    if rejected.rows:
        _log.warning("%d imports hold null tokens and were refused", rejected.rows)
        reports.write_refusals(
            _to_rejections(rejected.df, "map_imports", "delivery_id", lit("null_token"))
        )
        if accepted.isEmpty():
            return MergeResult(
                token_map.extend_token_map(pairs, accepted), rejected.rows
            )
    return MergeResult(
        store.rewrite(token_map.extend_token_map(pairs, accepted), files).df,
        rejected.rows,
    )


def compact_token_map(store: TokenStore, files: int = DEFAULT_FILES) -> DataFrame:
    """Rewrite the map with one row per key and read it back, including each key's pre-compaction statistics."""
    pairs, _ = store.checked_pairs()
    return store.rewrite(token_map.compact_pairs(pairs), files).df


def grow_token_map(
    store: TokenStore, keys: DataFrame, service: TokenService
) -> DataFrame:
    """Mint a token for every ``card_key`` missing from the map, then append the new pairs and read them back."""
    pairs, _ = store.checked_pairs()
    with scratch.scope():
        new_keys = scratch.stage(unseen_keys(keys, pairs), "unseen")
        return store.append(mint_tokens(new_keys.df, new_keys.rows, service)).df


def append_minted_pairs(
    store: TokenStore, requests: DataFrame, reports: Reports
) -> DataFrame:
    """Append and return the new pairs from complete token service responses. Report all other requests as rejected."""
    rejected = minting.mint_completeness(requests).filter(
        col("verdict") != minting.COMPLETE
    )
    reports.write_refusals(
        _to_rejections(rejected, "mint_batches", "request_id", col("verdict"))
    )
    return store.append(minting.recover_pairs(requests, store.pairs())).df


def _to_rejections(
    df: DataFrame, table_name: str, id_column: str, reason: Column
) -> DataFrame:
    return df.select(
        lit(table_name).alias("table_name"),
        concat(lit(f"{id_column}="), col(id_column).cast("string")).alias("file_name"),
        reason.alias("refusal"),
        lit(["token"]).alias("columns"),
    )
