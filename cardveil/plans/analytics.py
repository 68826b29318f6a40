"""Analytics on tokenized data: joins, histories and aggregates that never expose a card number."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cardveil.functions.columns import union_all
from cardveil.jobs.upserts import AuthTable, CardTable
from cardveil.operators import analytics, guards
from cardveil.operators import protected_views as views
from cardveil.plans.warehouse import NOTE_COLUMNS, Warehouse

# Joins between the extracts, each defined by the two card columns used as join keys.
_LINKS = {
    "auths_master": ("auths", "master"),
    "auths_notes": ("auths", "notes"),
    "accounts_parents": ("accounts", "parents"),
}
_SOURCES = {
    "auths": ("card_auths", "card_no"),
    "accounts": ("card_auths", "account_no"),
    "notes": ("card_notes", "card_no"),
    "master": ("card_master", "card_no"),
    "parents": ("card_master", "parent_card_no"),
}


def _key_usage(tables: Warehouse, *sources: str) -> DataFrame:
    columns = {
        name: tables[table].select(column)
        for name, (table, column) in _SOURCES.items()
        if name in sources
    }
    return views.count_key_occurrences(tables.tokenizer(), **columns)


def _load_then_upsert(
    target: AuthTable | CardTable, deliveries: DataFrame
) -> DataFrame:
    """Backfill all earlier deliveries in one batch, then upsert the latest as a daily run would."""
    latest_file = lit(deliveries.agg(F.max("file_name")).first()[0]).cast("string")
    target.upsert(deliveries.filter(col("file_name") < latest_file))
    target.upsert(deliveries.filter(col("file_name") == latest_file))
    return target.read()


def spend_per_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate authorization count, total spend and merchant count per card token."""
    tables = Warehouse(spark, data_dir)
    return analytics.spend_per_token(
        views.aggregate_merchant_spend(tables["card_auths"], tables.tokenizer())
    )


def approx_hot_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter tokens in the authorizations, such as shared or placeholder numbers."""
    return analytics.find_hot_cards(_key_usage(Warehouse(spark, data_dir), "auths"))


def tokens_without_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tokens in authorizations or notes that have no card master record."""
    return analytics.tokens_without_master(
        _key_usage(Warehouse(spark, data_dir), "auths", "notes", "master", "parents")
    )


def check_join_preservation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that joining the extracts on tokens gives the same row count as joining on card numbers."""
    return analytics.check_join_preservation(
        _key_usage(Warehouse(spark, data_dir), *_SOURCES), _LINKS
    )


def upsert_auths(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert one tokenized, typed row per authorization, handling duplicates and corrections from senders."""
    tables = Warehouse(spark, data_dir, work_dir)
    return _load_then_upsert(
        AuthTable(spark, tables.path("auths"), tables.storing_tokenizer()),
        tables["card_auths"],
    )


def upsert_card_master(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the latest record for each card token, even when deliveries contain stale records."""
    tables = Warehouse(spark, data_dir, work_dir)
    return _load_then_upsert(
        CardTable(spark, tables.path("cards"), tables.storing_tokenizer()),
        tables["card_master"],
    )


def card_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each card token's status history as validity periods."""
    tables = Warehouse(spark, data_dir)
    master = views.tokenize_card_master(
        tables["card_master"], tables.tokenizer(), "card_status"
    )
    return analytics.card_status_history(master)


def card_family_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each card token to its root card by following parent and reissue links."""
    tables = Warehouse(spark, data_dir)
    return analytics.card_family_roots(
        views.tokenize_card_master(
            tables["card_master"], tables.tokenizer(), parents=True
        )
    )


def spend_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly spend by each card's product as of the authorization time, joining on tokens."""
    tables = Warehouse(spark, data_dir)
    tokenizer = tables.tokenizer()
    master = views.tokenize_card_master(tables["card_master"], tokenizer, "product")
    return analytics.spend_by_product(
        views.tokenize_auths(tables["card_auths"], tokenizer), master
    )


def auths_before_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each card mentioned in a note, aggregate its authorizations in the preceding week, joining on tokens."""
    tables = Warehouse(spark, data_dir)
    tokenizer = tables.tokenizer()
    mentions = views.tokenize_mentions(
        tables.to_search("card_notes"), NOTE_COLUMNS, tokenizer
    )
    return analytics.auths_before_mentions(
        mentions, views.tokenize_auths(tables["card_auths"], tokenizer)
    )


def leak_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the token and status of cards exposed in plaintext in unlisted columns, so they can be reissued."""
    tables = Warehouse(spark, data_dir)
    tokenizer = tables.tokenizer()
    leaks = views.replace_keys_with_tokens(
        union_all(map(guards.extract_leaks, tables.extracts())), tokenizer
    )
    return analytics.leak_exposure(
        leaks,
        views.tokenize_card_master(tables["card_master"], tokenizer, "card_status"),
    )
