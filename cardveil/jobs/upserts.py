"""Protected tables with idempotent, order-independent upserts.

An upsert writes only the incoming rows; the tables are merged on read and compacted periodically.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    collect_set,
    flatten,
    size,
    struct,
)

from cardveil.operators.analytics import get_latest_records
from cardveil.operators.protected_views import (
    tokenize_card_master,
    parse_auths,
    with_tokens,
)
from cardveil.operators.tokenizer import Tokenizer
from cardveil.sources.versioned import KeyedTable

_AUTH_VALUE_COLUMNS = ["auth_time", "card_token", "account_token", "amount"]
_AUTH_SCHEMA = (
    "auth_id bigint, file_name string, auth_time timestamp_ntz, card_token string, account_token string, "
    "amount bigint, delivered_in array<string>"
)
_CARD_VALUE_COLUMNS = ["parent_token", "product", "card_status"]
_CARD_SCHEMA = (
    "card_token string, record_id bigint, parent_token string, product string, card_status string, "
    "updated_stamp string"
)


def _merge_auths(rows: DataFrame) -> DataFrame:
    """Keep the latest record per ``auth_id``, tracking distinct source files so that replays are not counted twice."""
    merged = rows.groupBy("auth_id").agg(
        F.max(struct("file_name", *_AUTH_VALUE_COLUMNS)).alias("latest"),
        array_distinct(flatten(collect_set("delivered_in"))).alias("delivered_in"),
    )
    return merged.select("auth_id", "latest.*", "delivered_in")


def _merge_cards(rows: DataFrame) -> DataFrame:
    return get_latest_records(rows, *_CARD_VALUE_COLUMNS)


class AuthTable:
    """One tokenized, typed row per authorization, taken from the last file (by name) that contains it."""

    def __init__(self, spark: SparkSession, path: str, tokenizer: Tokenizer):
        self._table = KeyedTable(spark, path, _AUTH_SCHEMA, "auth_id", _merge_auths)
        self._tokenizer = tokenizer

    def upsert(self, auths: DataFrame) -> None:
        """Parse, tokenize and upsert raw authorization records."""
        parsed = parse_auths(auths, "auth_id", "file_name", "card_no", "account_no")
        protected = with_tokens(
            parsed, self._tokenizer, card_token="card_no", account_token="account_no"
        )
        self._table.upsert(protected.withColumn("delivered_in", array("file_name")))

    def read(self) -> DataFrame:
        """Return the current snapshot, with the number of ``deliveries`` that contained each authorization."""
        delivery_count = size("delivered_in").cast("bigint").alias("deliveries")
        return self._table.current().select(
            "auth_id", "file_name", delivery_count, *_AUTH_VALUE_COLUMNS
        )


class CardTable:
    """The current record of every card, keyed by token. An outdated record never replaces a newer one."""

    def __init__(self, spark: SparkSession, path: str, tokenizer: Tokenizer):
        self._table = KeyedTable(spark, path, _CARD_SCHEMA, "card_token", _merge_cards)
        self._tokenizer = tokenizer

    def upsert(self, card_master: DataFrame) -> None:
        """Tokenize and upsert raw card master records."""
        protected = tokenize_card_master(
            card_master, self._tokenizer, "product", "card_status", parents=True
        )
        self._table.upsert(protected)

    def read(self) -> DataFrame:
        """Return the current snapshot."""
        return self._table.current()
