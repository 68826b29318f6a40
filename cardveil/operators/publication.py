"""Audits of published data, based on an object listing of the staging area and the destination."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    get,
    isnull,
    left,
    length,
    lit,
    lower,
    size,
    split,
    struct,
    substring,
    when,
)

from cardveil.functions import names
from cardveil.functions.columns import sum_or_zero, union_all
from cardveil.operators.lookup import lookup_join


def _parse_path_segments(objects: DataFrame, *segment_names: str) -> DataFrame:
    """Split each object path into the named columns, dropping paths with a different number of segments."""
    segments = split("object_path", "/", -1)
    columns = {name: get(segments, index) for index, name in enumerate(segment_names)}
    return objects.filter(size(segments) == len(segment_names)).withColumns(columns)


def _is_under_folder(folder: str) -> Column:
    return col("object_path").startswith(f"{folder}/")


def published_objects(objects: DataFrame) -> DataFrame:
    """Return the objects at ``container/table_name/year/month/stem/object_name``."""
    destination_objects = objects.filter(
        ~_is_under_folder(names.STAGING_FOLDER) & ~_is_under_folder(names.MARKER_FOLDER)
    )
    return _parse_path_segments(
        destination_objects,
        "container",
        "table_name",
        "year",
        "month",
        "stem",
        "object_name",
    )


def staged_objects(objects: DataFrame) -> DataFrame:
    """Return the objects at ``staging/stem/object_name``."""
    return _parse_path_segments(
        objects.filter(_is_under_folder(names.STAGING_FOLDER)),
        "folder",
        "stem",
        "object_name",
    )


def completion_markers(objects: DataFrame) -> DataFrame:
    """Return ``table_name``, ``stem`` and ``marked_at`` for every completion marker."""
    is_marker = _is_under_folder(names.MARKER_FOLDER) & col("object_path").endswith(
        names.MARKER_SUFFIX
    )
    stem = left("name", length("name") - len(names.MARKER_SUFFIX))
    markers = _parse_path_segments(
        objects.filter(is_marker), "folder", "table_name", "name"
    )
    return markers.select(
        "table_name", stem.alias("stem"), col("written_at").alias("marked_at")
    )


def verify_publication(objects: DataFrame) -> DataFrame:
    """Reconcile each stem's staged data files with the published files and compare their MD5 checksums."""
    name = col("object_name")
    is_data = (name != "_SUCCESS") & ~name.endswith(".crc")
    join_key = concat_ws("/", "stem", name).alias("place")
    staged = (
        staged_objects(objects)
        .filter(is_data)
        .select("stem", name, join_key, lower("md5").alias("md5"))
    )
    published = (
        published_objects(objects)
        .filter(is_data)
        .select("stem", name, join_key, "object_path", "md5")
    )
    missing = staged.join(published.select("place").distinct(), "place", "left_anti")

    staged_count = staged.count()
    to_verify = lookup_join(
        published, staged.select("stem").distinct(), "stem", staged_count, "left_semi"
    )
    md5_matches = col("staged.md5") == lower("md5")
    verdict = (
        when(isnull("staged"), "extra")
        .when(md5_matches, "match")
        .when(~md5_matches, "differs")
        .otherwise("unverified")
    )
    compared = lookup_join(
        to_verify,
        staged.select("place", struct("md5").alias("staged")),
        "place",
        staged_count,
    ).select(
        "stem",
        name,
        col("object_path").alias("published_path"),
        verdict.alias("verdict"),
    )
    return union_all(
        [compared, missing.select("stem", name, lit("missing").alias("verdict"))]
    )


def audit_markers(objects: DataFrame) -> DataFrame:
    """Validate every dataset that has data or a marker. Only those with verdict ``complete`` are safe to read."""
    date = names.name_date(col("stem"))
    in_expected_partition = (col("year") == substring(date, 1, 4)) & (
        col("month") == substring(date, 5, 2)
    )
    data_objects = published_objects(objects).select(
        "table_name",
        "stem",
        "size_bytes",
        "written_at",
        (~coalesce(in_expected_partition, lit(False))).alias("misplaced"),
    )
    verdict = (
        when(count("misplaced") == 0, "no_data")
        .when(F.max("marked_at").isNull(), "no_marker")
        .when(bool_or("misplaced"), "misplaced")
        .when(F.max("written_at") > F.max("marked_at"), "early_marker")
        .otherwise("complete")
    )
    return (
        union_all([data_objects, completion_markers(objects)])
        .groupBy("table_name", "stem")
        .agg(
            count("misplaced").alias("data_objects"),
            sum_or_zero("size_bytes").alias("data_bytes"),
            F.max("marked_at").alias("marked_at"),
            verdict.alias("verdict"),
        )
    )
