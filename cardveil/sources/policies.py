"""Column policies: which columns of a table hold card numbers, hold free text, or are excluded from leak scans."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    nullif,
)

from cardveil.errors import ConfigurationError
from cardveil.functions.columns import string_columns
from cardveil.sources import storage

DEFAULT_SEPARATOR = ","
COLUMN_LISTS = ("key_columns", "text_columns", "skip_columns")
POLICY_SCHEMA = (
    "table_name string, container string, key_columns array<string>, text_columns array<string>, "
    "skip_columns array<string>, field_sep string"
)

# Alternative field names used by existing policy files.
_FIELD_ALIASES = {
    "cc_columns": "key_columns",
    "free_text_columns": "text_columns",
    "skip_check_columns": "skip_columns",
    "delimiter": "field_sep",
}


class ColumnRoles(NamedTuple):
    """The columns present in a table, grouped by how they are processed."""

    keys: list[str]
    texts: list[str]
    skipped: list[str]
    scanned: list[str]


@dataclass(frozen=True)
class Policy:
    """The column policy for one table. Unlisted columns are passed through and scanned for leaks."""

    table_name: str
    container: str | None = None
    key_columns: tuple[str, ...] = ()
    text_columns: tuple[str, ...] = ()
    skip_columns: tuple[str, ...] = ()
    field_sep: str = DEFAULT_SEPARATOR

    def missing_columns(self, df: DataFrame) -> list[str]:
        """Return the key and text columns missing from ``df``."""
        return [
            name
            for name in self.key_columns + self.text_columns
            if name not in df.columns
        ]

    def roles(
        self,
        df: DataFrame,
        ignore: Sequence[str] = ("file_name",),
        any_type: bool = False,
    ) -> ColumnRoles:
        """Classify the columns of ``df`` by role. Delivery metadata columns in ``ignore`` are not processed.

        Source data is always text, so non-string columns such as row numbers are only scanned if ``any_type`` is set.
        """
        present = set(df.columns) - set(ignore)
        tokenized = self.key_columns + self.text_columns
        passthrough = [
            name
            for name in (df.columns if any_type else string_columns(df))
            if name not in tokenized
        ]
        return ColumnRoles(
            keys=[name for name in self.key_columns if name in present],
            texts=[name for name in self.text_columns if name in present],
            skipped=[name for name in passthrough if name in self.skip_columns],
            scanned=[
                name
                for name in passthrough
                if name in present and name not in self.skip_columns
            ],
        )


def normalize_policies(policies: DataFrame) -> DataFrame:
    """Fill in defaults, deduplicate the column lists, and remove key columns from the text columns."""
    key_columns, text_columns, skip_columns = (
        array_distinct(array_compact(coalesce(field, array())))
        for field in COLUMN_LISTS
    )
    return policies.select(
        "table_name",
        nullif("container", lit("")).alias("container"),
        key_columns.alias("key_columns"),
        array_except(text_columns, key_columns).alias("text_columns"),
        skip_columns.alias("skip_columns"),
        coalesce(nullif("field_sep", lit("")), lit(DEFAULT_SEPARATOR)).alias(
            "field_sep"
        ),
    )


def get_table_policies(policies: DataFrame, *tables: str) -> dict[str, Policy]:
    """Return the policy for each of the given tables, defaulting to an empty policy."""
    policy_by_table = {table: Policy(table) for table in tables}
    for row in normalize_policies(
        policies.filter(col("table_name").isin(*tables))
    ).take(len(tables)):
        column_lists = {field: tuple(row[field]) for field in COLUMN_LISTS}
        policy_by_table[row.table_name] = Policy(**(row.asDict() | column_lists))
    return policy_by_table


def read_policies(spark: SparkSession, path: str) -> DataFrame:
    """Load policies from a JSON file keyed by table. Raises ``ConfigurationError`` if it is missing or invalid."""
    try:
        return policies_from_json(
            spark, json.loads(storage.read_small_text(spark, path))
        )
    except json.JSONDecodeError as error:
        raise ConfigurationError(
            f"the policy file {path} is not valid JSON: {error}"
        ) from error


def policies_from_json(spark: SparkSession, document: Any) -> DataFrame:
    """Convert a parsed JSON object keyed by table to a DataFrame of policies."""
    if not isinstance(document, dict):
        raise ConfigurationError("policies must be a JSON object keyed by table")
    rows_json = json.dumps(
        [_parse_policy_entry(table, entry) for table, entry in document.items()]
    )
    parsed = from_json(lit(rows_json), f"array<struct<{POLICY_SCHEMA}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))


def _parse_policy_entry(table: str, entry: Any) -> dict[str, Any]:
    """Parse and validate one entry. Unknown fields are rejected, since a typo would leave a column unprotected."""
    if not isinstance(entry, dict):
        raise ConfigurationError(f"the policy of {table} must be a JSON object")
    row = {"table_name": table}
    for raw_field, value in entry.items():
        field = _FIELD_ALIASES.get(raw_field, raw_field)
        if field in COLUMN_LISTS:
            is_valid = isinstance(value, list) and all(
                isinstance(name, str | None) for name in value
            )
        elif field in ("container", "field_sep"):
            is_valid = isinstance(value, str)
        else:
            raise ConfigurationError(
                f"the policy of {table} has the unknown field {raw_field}"
            )
        if field in row or not (is_valid or value is None):
            raise ConfigurationError(
                f"the policy of {table} has an invalid or repeated {raw_field}"
            )
        row[field] = value
    return row
