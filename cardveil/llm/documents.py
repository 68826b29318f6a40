"""Helpers for keying and filtering document rows in tables whose ids may be null or duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
)

from cardveil.operators.lookup import estimate_key_counts, lookup_join
from cardveil.sources.scratch import stage


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def row_key() -> Column:
    """Build the key for joining results back to documents. Unlike the id alone, it is non-null and varies by text."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash")).alias(
        "row_key"
    )


def precedence() -> Column:
    """Build a sort key that orders by id with nulls last and is unique per row once the table has been staged."""
    tiebreaker = monotonically_increasing_id().alias("serial")
    return struct(isnull("doc_id").alias("no_id"), row_key(), tiebreaker).alias(
        "precedence"
    )


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Pack each row into a ``row`` struct next to its ``row_key`` to avoid name collisions with temporary columns."""
    return docs.select(row_key(), struct("*").alias("row"))


def filter_retained_docs(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the rows marked ``kept`` in ``keep_flags``, which has one row per input row and at most one kept per key.

    Only keys with a dropped row are joined to the documents, so no text is shuffled as long as those keys are few.
    """
    flags_by_key = keep_flags.groupBy("row_key").agg(
        bool_or("kept").alias("one_stays"), bool_and("kept").alias("all_stay")
    )
    affected_keys = stage(
        flags_by_key.filter("not all_stay").drop("all_stay"),
        "losing",
        repeated=count_if("one_stays"),
    )
    key_counts = estimate_key_counts(keep_flags.select("row_key"))
    joined = lookup_join(
        keyed_rows(docs),
        affected_keys.df,
        "row_key",
        affected_keys.rows,
        key_uses=key_counts,
    )
    retained_rows = joined.filter(isnull("one_stays")).select("row")
    if affected_keys.metrics["repeated"]:
        first_row = min_by("row", to_json("row")).alias("row")
        retained_rows = retained_rows.union(
            joined.filter("one_stays").groupBy("row_key").agg(first_row).select("row")
        )
    return retained_rows.select("row.*")
