"""Publish deliveries from loaded extracts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif, when

from cardveil.functions.columns import union_all
from cardveil.jobs.destination import FREE, TAKEN, Destination
from cardveil.jobs.protect import (
    filter_deliveries,
    require_private_store,
    validate_extracts,
    stage_extracts,
)
from cardveil.operators.routing import destination_paths
from cardveil.operators.tokenizer import Tokenizer
from cardveil.sources.extracts import Extract
from cardveil.sources.parts import DELIVERY
from cardveil.sources.reports import Reports

PUBLISHED = "published"


def with_outcome(
    deliveries: DataFrame, validation_df: DataFrame, published: DataFrame
) -> DataFrame:
    """Add each delivery's ``outcome`` (published, or the first reason it was not) and the offending ``columns``.

    A delivery that passed all checks but whose copy could not be verified is ``unverified`` and has no marker.
    """
    is_published = col("row_count").isNotNull()
    outcome = coalesce(
        when(is_published, PUBLISHED),
        nullif("route", lit("protect")),
        when(col("standing") == TAKEN, "duplicate"),
        "refusal",
        lit("unverified"),
    )
    path_columns = {
        name: when(is_published, col(name)) for name in ("data_path", "marker_path")
    }
    return (
        deliveries.join(
            validation_df.select(*DELIVERY, "refusal", "columns"), DELIVERY, "left"
        )
        .join(published, DELIVERY, "left")
        .withColumns({"outcome": outcome} | path_columns)
    )


def publish_extracts(
    extracts: Sequence[Extract],
    policies: DataFrame,
    tokenizer: Tokenizer,
    destination: Destination,
    reports: Reports,
) -> DataFrame:
    """Protect and publish all unpublished deliveries, minting once for all tables. Return one outcome per delivery."""
    require_private_store(tokenizer, destination.root)
    delivery_keys = union_all(
        e.rows.select(lit(e.name).alias("table_name"), "file_name") for e in extracts
    ).distinct()
    routed = destination_paths(
        delivery_keys.withColumn("version", lit(None).cast("string")), policies
    )
    deliveries = destination.with_standing(routed)

    eligible = deliveries.df.filter(col("standing") == FREE)
    validation = validate_extracts(
        filter_deliveries(extracts, eligible, deliveries.rows), reports
    )
    staging = destination.new_staging_folder()
    staged = stage_extracts(extracts, validation, tokenizer, staging.path)
    outcomes = with_outcome(
        deliveries.df, validation.df, destination.publish(deliveries, staged, staging)
    )
    return outcomes.select(
        *DELIVERY, "outcome", "data_path", "marker_path", "row_count"
    )
