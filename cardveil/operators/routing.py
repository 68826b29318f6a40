"""Classify landed files and resolve their routes and destination paths."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    regexp_count,
    sequence,
    when,
)

from cardveil.functions import names
from cardveil.operators.lookup import lookup_join
from cardveil.sources.policies import normalize_policies

# container/table/yyyy/mm/stem
_DATA_FOLDER_DEPTH = 5

# For broadcast sizing: a policy row with its column lists can be as large as this many narrow rows.
_POLICY_WEIGHT = 20


def classify_arrivals(manifest: DataFrame) -> DataFrame:
    """Add each file's ``kind`` and a ``ready`` flag, true for data files with a header and at least one more line."""
    name = col("file_name")
    is_ready = coalesce(names.is_data_file(name) & (col("line_feeds") >= 2), lit(False))
    return manifest.withColumns({"kind": names.file_kind(name), "ready": is_ready})


def data_files(files: DataFrame) -> DataFrame:
    """Filter to rows whose ``file_name`` ends in ``.csv``."""
    return files.filter(names.is_data_file(col("file_name")))


def parse_file_names(files: DataFrame) -> DataFrame:
    """Add ``table_name`` and ``name_date``, parsed from ``file_name``."""
    name = col("file_name")
    return files.withColumns(
        {
            "table_name": names.extract_table_name(name),
            "name_date": names.name_date(name),
        }
    )


def with_policy(files: DataFrame, policies: DataFrame) -> DataFrame:
    """Join policy fields on ``table_name``. They are null for tables without a policy and for the token import file."""
    keyed_files = files.withColumn(
        "policy", when(col("file_name") != names.IMPORT_FILE, col("table_name"))
    )
    normalized_policies = normalize_policies(policies).withColumnRenamed(
        "table_name", "policy"
    )
    return lookup_join(
        keyed_files, normalized_policies, "policy", policies.count() * _POLICY_WEIGHT
    ).drop("policy")


def destination_paths(deliveries: DataFrame, policies: DataFrame) -> DataFrame:
    """Assign each ``table_name`` and ``file_name`` a ``route``: undated, no_container or protect.

    ``field_sep``, ``data_path`` and ``marker_path`` are set for the ``protect`` route and null otherwise.
    """
    name = col("file_name")
    table = col("table_name")
    container = col("container")
    route = when(names.name_date(name).isNull(), "undated").when(
        container.isNull(), "no_container"
    )
    should_protect = col("route") == "protect"
    return (
        with_policy(deliveries, policies)
        .withColumn("route", route.otherwise("protect"))
        .select(
            *deliveries.columns,
            "route",
            when(should_protect, col("field_sep")).alias("field_sep"),
            when(should_protect, names.data_path(container, table, name)).alias(
                "data_path"
            ),
            when(should_protect, names.marker_path(table, name)).alias("marker_path"),
        )
    )


def route_files(files: DataFrame, policies: DataFrame) -> DataFrame:
    """Route every data file by its name alone. The token import file gets the ``merge`` route."""
    route = when(col("file_name") == names.IMPORT_FILE, "merge").otherwise(col("route"))
    return destination_paths(parse_file_names(data_files(files)), policies).withColumn(
        "route", route
    )


def with_destination_stats(routed_files: DataFrame, objects: DataFrame) -> DataFrame:
    """Add each file's ``data_objects``, ``has_marker`` and ``last_written`` from the destination listing.

    Objects are counted under each ancestor folder, which turns a prefix match into an equi-join.
    """
    path = col("object_path")
    depth = regexp_count(path, lit("/"))
    folder_stats = (
        objects.filter(depth >= _DATA_FOLDER_DEPTH)
        .withColumn("depth", explode(sequence(lit(_DATA_FOLDER_DEPTH), depth)))
        .groupBy(
            expr("concat(substring_index(object_path, '/', depth), '/')").alias(
                "folder"
            )
        )
        .agg(
            count(lit(1)).alias("data_objects"),
            F.max("written_at").alias("data_written"),
        )
    )
    is_marker = path.startswith(f"{names.MARKER_FOLDER}/") & path.endswith(
        names.MARKER_SUFFIX
    )
    markers = objects.filter(is_marker).select(
        path.alias("marker"), col("written_at").alias("marker_written")
    )
    # Avoid skew: give files without a destination a non-matching join key, as null keys all shuffle to one task.
    placeholder_key = concat("file_name", lit("?"))
    return (
        routed_files.join(
            folder_stats,
            coalesce("data_path", placeholder_key) == col("folder"),
            "left",
        )
        .join(
            markers, coalesce("marker_path", placeholder_key) == col("marker"), "left"
        )
        .select(
            *routed_files.columns,
            coalesce("data_objects", lit(0)).alias("data_objects"),
            isnotnull("marker").alias("has_marker"),
            greatest("data_written", "marker_written").alias("last_written"),
        )
    )


def duplicate_deliveries(routed_files: DataFrame, objects: DataFrame) -> DataFrame:
    """Return routed files whose data or marker already exists at the destination, with their destination stats."""
    return with_destination_stats(
        routed_files.filter("route = 'protect'"), objects
    ).filter("data_objects > 0 or has_marker")


def unpublished_files(routed_files: DataFrame, objects: DataFrame) -> DataFrame:
    """Return routed files that have a destination with no data or marker yet."""
    files_with_stats = with_destination_stats(
        routed_files.filter("route = 'protect'"), objects
    )
    return files_with_stats.filter("data_objects = 0 and not has_marker").select(
        routed_files.columns
    )
