"""Validate logged token service responses and forecast request volume."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from cardveil.functions import cards
from cardveil.functions.columns import cast_to_string, union_all
from cardveil.operators.ordered import running_sum, with_window_measures
from cardveil.operators.tokenizer import distinct_keys
from cardveil.services.remote import REQUEST_KEYS

COMPLETE = "complete"


def _classify_requests(requests: DataFrame) -> DataFrame:
    tokens = F.slice("batch_results.encoded_value", 1, size("batch_input"))
    with_counts = requests.withColumns(
        {
            "keys_sent": size("batch_input"),
            "items_returned": array_size("batch_results"),
            "missing_values": coalesce(
                array_size(F.filter(tokens, lambda token: token.isNull())), lit(0)
            ),
        }
    )
    status = (
        when(col("batch_results").isNull(), "no_reply")
        .when(col("missing_values") > 0, "missing_value")
        .when(col("items_returned") < col("keys_sent"), "short_reply")
        .otherwise(COMPLETE)
    )
    return with_counts.withColumn("verdict", status)


def mint_completeness(requests: DataFrame) -> DataFrame:
    """Report whether each logged request received a token for every key, without exposing the keys."""
    return _classify_requests(requests).select(
        "request_id", "keys_sent", "items_returned", "missing_values", "verdict"
    )


def recover_pairs(requests: DataFrame, token_map: DataFrame) -> DataFrame:
    """Recover unmapped keys from complete responses, each with its earliest token and that token's ``request_id``."""
    pairs = arrays_zip(
        col("batch_input").alias("card_key"),
        col("batch_results.encoded_value").alias("token"),
    )
    return (
        _classify_requests(requests)
        .filter(col("verdict") == COMPLETE)
        .select("sent_at", "request_id", posexplode(pairs).alias("place", "answer"))
        .filter(col("answer.card_key").isNotNull())
        .groupBy("answer.card_key")
        .agg(
            F.min(struct("sent_at", "request_id", "place", "answer.token")).alias(
                "first"
            )
        )
        .join(distinct_keys(token_map), "card_key", "left_anti")
        .select("card_key", "first.token", "first.request_id")
    )


def mint_demand(
    deliveries: DataFrame, key_columns: Sequence[str], token_map: DataFrame
) -> DataFrame:
    """Count stored, previously delivered and new keys per delivery, in file name order, with the resulting map size."""
    keys = array(*map(cards.normalize_key, cast_to_string(deliveries, key_columns)))
    stored_keys = distinct_keys(token_map)
    # After deduplication, even the hottest key has only one row per delivery.
    file_keys = deliveries.select(
        "file_name", explode(keys).alias("card_key")
    ).distinct()
    file_keys = file_keys.join(
        stored_keys.withColumn("stored", lit(True)), "card_key", "left"
    )
    is_unmapped = col("card_key").isNotNull() & col("stored").isNull()
    first_seen = (
        file_keys.groupBy("card_key")
        .agg(F.min(when(is_unmapped, col("file_name"))).alias("file_name"))
        .dropna()
    )
    counts = (
        union_all(
            [
                file_keys.withColumn("unseen", is_unmapped),
                first_seen.withColumn("new", lit(True)),
            ]
        )
        .groupBy("file_name")
        .agg(
            *[
                count_if(flag).alias(f"{flag}_keys")
                for flag in ("stored", "unseen", "new")
            ]
        )
    )
    return with_window_measures(
        counts, [], ["file_name"], grown_by=running_sum("new_keys")
    ).select(
        "file_name",
        "stored_keys",
        (col("unseen_keys") - col("new_keys")).alias("reused_keys"),
        "new_keys",
        ceil(col("new_keys") / REQUEST_KEYS).alias("requests"),
        (col("grown_by") + stored_keys.agg(count(lit(1))).scalar()).alias("map_size"),
    )
