"""Parse file names of the form ``table[_sequence]_yyyymmdd.csv`` and derive their output paths."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    length,
    lit,
    regexp_replace,
    regexp_substr,
    sha1,
    substring,
    url_encode,
    when,
)

DATA_SUFFIX = ".csv"
IMPORT_FILE = "token_map.csv"
MARKER_FOLDER = "trigger"
MARKER_SUFFIX = ".trigger"
STAGING_FOLDER = "staging"

# Temporary suffixes that senders use while an upload is in progress.
_PARTIAL_SUFFIX_PATTERN = r"\.(?:tmp|filepart)\z"

_MAX_FOLDER_NAME_LENGTH = 200


def is_data_file(name: Column) -> Column:
    """Return whether a file name ends in ``.csv`` (case-sensitive)."""
    return name.endswith(DATA_SUFFIX)


def is_partial_upload(name: Column) -> Column:
    """Return whether a file name ends in ``.tmp`` or ``.filepart`` (case-sensitive)."""
    return name.rlike(_PARTIAL_SUFFIX_PATTERN)


def file_kind(name: Column) -> Column:
    """Classify a file name as ``data``, ``partial`` or ``ignored``."""
    return (
        when(is_data_file(name), "data")
        .when(is_partial_upload(name), "partial")
        .otherwise("ignored")
    )


def extract_stem(name: Column) -> Column:
    """Strip a trailing ``.csv`` from a file name."""
    return regexp_replace(name, r"\.csv\z", "")


def final_name(upload_name: Column) -> Column:
    """Return the name that a partial upload is renamed to on completion."""
    return concat(
        extract_stem(regexp_replace(upload_name, _PARTIAL_SUFFIX_PATTERN, "")),
        lit(DATA_SUFFIX),
    )


def extract_table_name(name: Column) -> Column:
    """Extract the table name by stripping the stem's trailing sequence number and date, then any trailing date."""
    base_name = regexp_replace(extract_stem(name), r"_[0-9]+_[0-9]{8}\z", "")
    return regexp_replace(base_name, r"_[0-9]{8}\z", "")


def name_date(name: Column) -> Column:
    """Return the first eight consecutive digits as a string, or null. They are not validated as a date."""
    return regexp_substr(name, lit("[0-9]{8}"))


def data_path(container: Column, table: Column, name: Column) -> Column:
    """Build ``container/table/yyyy/mm/stem/`` using the date in the file name; null if any component is null."""
    date, slash = name_date(name), lit("/")
    year = substring(date, 1, 4)
    month = substring(date, 5, 2)
    return concat(
        container,
        slash,
        table,
        slash,
        year,
        slash,
        month,
        slash,
        extract_stem(name),
        slash,
    )


def marker_path(table: Column, name: Column) -> Column:
    """Build ``trigger/table/stem.trigger``, the path of the empty marker that tells consumers a dataset is complete."""
    return concat(
        lit(f"{MARKER_FOLDER}/"),
        table,
        lit("/"),
        extract_stem(name),
        lit(MARKER_SUFFIX),
    )


def output_folder(name: Column) -> Column:
    """Build a delivery's folder name by percent-encoding its stem into a single, non-hidden path segment.

    Names without a usable stem are encoded in full and suffixed with ``~`` to avoid collisions.
    Results too long for the file system are truncated and suffixed with a hash of the file name.
    """
    has_stem = is_data_file(name) & (name != DATA_SUFFIX)
    folder = when(has_stem, url_encode(extract_stem(name))).otherwise(
        concat(url_encode(name), lit("~"))
    )
    escaped = regexp_replace(regexp_replace(folder, r"\A\.", "%2E"), r"\A_", "%5F")
    digest = when(length(escaped) > _MAX_FOLDER_NAME_LENGTH, sha1(name))
    return concat_ws("~", substring(escaped, 1, _MAX_FOLDER_NAME_LENGTH), digest)
