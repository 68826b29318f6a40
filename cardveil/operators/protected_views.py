"""Typed views of the extracts for analytics, with card numbers replaced by tokens."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct

from cardveil.functions import cards, values
from cardveil.functions.columns import union_all
from cardveil.operators.segments import extract_text_keys
from cardveil.operators.tokenizer import Tokenizer


def with_tokens(df: DataFrame, tokenizer: Tokenizer, **columns: str) -> DataFrame:
    """For each ``name=column``, replace the card column with a token column called ``name``."""
    keys = {name: cards.normalize_key(col(column)) for name, column in columns.items()}
    return tokenizer.attach(df, keys).drop(*columns.values())


def replace_keys_with_tokens(
    df: DataFrame, tokenizer: Tokenizer, token_column: str = "card_token"
) -> DataFrame:
    """Replace ``card_key`` with its token in a search or aggregation result."""
    return tokenizer.attach(df, {token_column: col("card_key")}, costly=True).drop(
        "card_key"
    )


def parse_auths(auths: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns plus parsed ``auth_time`` and ``amount``. Malformed values become null."""
    return auths.select(
        *columns,
        values.parse_time(col("auth_time")).alias("auth_time"),
        values.parse_amount(col("amount")).alias("amount"),
    )


def tokenize_auths(auths: DataFrame, tokenizer: Tokenizer, *columns: str) -> DataFrame:
    """Return typed authorizations with ``card_token`` and the given columns."""
    return with_tokens(
        parse_auths(auths, "card_no", *columns), tokenizer, card_token="card_no"
    )


def aggregate_merchant_spend(auths: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Aggregate ``auth_rows`` and ``amount`` by key and merchant, then look up ``token`` for the totals only."""
    totals = auths.groupBy(
        cards.normalize_key(col("card_no")).alias("card_key"), "merchant_code"
    ).agg(
        count(lit(1)).alias("auth_rows"),
        F.sum(values.parse_amount(col("amount"))).alias("amount"),
    )
    return replace_keys_with_tokens(totals, tokenizer, "token")


def tokenize_card_master(
    card_master: DataFrame, tokenizer: Tokenizer, *columns: str, parents: bool = False
) -> DataFrame:
    """Return card records with ``card_token``, the given columns and, if ``parents`` is set, ``parent_token``."""
    card_columns = {"card_token": "card_no"} | (
        {"parent_token": "parent_card_no"} if parents else {}
    )
    return with_tokens(
        card_master.select(
            "record_id", "updated_stamp", *card_columns.values(), *columns
        ),
        tokenizer,
        **card_columns,
    )


def tokenize_mentions(
    notes: DataFrame, text_columns: Sequence[str], tokenizer: Tokenizer
) -> DataFrame:
    """Return ``note_id``, ``logged_at`` and ``card_token`` for every card found in a note's text columns."""
    logged_at = values.parse_compact_timestamp(col("logged_stamp")).alias("logged_at")
    return replace_keys_with_tokens(
        extract_text_keys(notes, text_columns, "note_id", logged_at), tokenizer
    )


def latest_deliveries(auths: DataFrame) -> DataFrame:
    """Deduplicate authorizations by ``auth_id``, keeping the latest delivery (the greatest ``file_name``)."""
    value_columns = [
        name for name in auths.columns if name not in ("auth_id", "file_name")
    ]
    latest = F.max(struct("file_name", *value_columns)).alias("latest")
    return auths.groupBy("auth_id").agg(latest).select("auth_id", "latest.*")


def count_key_occurrences(tokenizer: Tokenizer, **sources: DataFrame) -> DataFrame:
    """Return one row per key with its ``token`` and its row count in each named single-column source.

    Rows are aggregated before the lookup, so each key is looked up only once.
    """
    combined = union_all(
        df.toDF("value").withColumn("source", lit(index))
        for index, df in enumerate(sources.values())
    )
    counts = [
        count_if(col("source") == index).alias(name)
        for index, name in enumerate(sources)
    ]
    value = col("value")
    key_counts = (
        combined.filter(~cards.is_overlong(value))
        .groupBy(cards.normalize_key(value).alias("card_key"))
        .agg(*counts)
    )
    return replace_keys_with_tokens(key_counts, tokenizer, "token")
