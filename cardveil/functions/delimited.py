"""Parse delimited text whose separator and field count vary by row, which Spark's CSV reader does not support."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    concat,
    get,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    trim,
    when,
)

# Matches a quoted field (inner quotes escaped by doubling), or the shortest text up to the separator that is
# appended to this pattern. Possessive quantifiers prevent a stack overflow on very long fields.
_FIELD = r'(?s)\G("[^"]*+(?:""[^"]*+)*+"|.*?)'

# A *packed column* serializes consecutive cells of a column into one string, to be stored, shuffled and searched
# without per-cell processing. Cells never contain line feeds, and no card number can span either sentinel.
NEXT_CELL = "\n;"
NULL_CELL = "\n!"


def is_filled_line(line: Column) -> Column:
    """Return whether a line is non-blank, meaning neither empty nor all spaces."""
    return trim(line) != ""


def split_lines(text: Column) -> Column:
    """Split text into non-blank lines. LF or CRLF ends a line, even inside quotes."""
    lines = split(replace(text, lit("\r\n"), lit("\n")), "\n", -1)
    return F.filter(lines, is_filled_line)


def first_line(text: Column) -> Column:
    """Return the first non-blank line, or null, without splitting the whole text."""
    line = regexp_extract(text, r"\A(?: *+\r?\n)*+(?! *+\z)([^\n]+?)(?:\r?\n|\z)", 1)
    return nullif(line, lit(""))


def separator_pattern(separator: Column) -> Column:
    """Escape a separator for use as a literal in a regular expression."""
    return regexp_replace(separator, "[^A-Za-z0-9]", r"\\$0")


def split_fields(line: Column, separator: Column, pattern: Column) -> Column:
    """Split a line into unquoted, untrimmed fields. ``pattern`` is the regex that matches the separator."""
    raw_fields = regexp_extract_all(
        concat(line, separator), concat(lit(_FIELD), pattern), 1
    )
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, pattern, -1)
    )


def _unquote(field: Column) -> Column:
    inner = substring(field, lit(2), length(field) - 2)
    return when(field.like('"%"'), replace(inner, lit('""'), lit('"'))).otherwise(field)


def get_field_at(fields: Column, index: Column) -> Column:
    """Return the field at a zero-based index, or null if it is empty or missing."""
    field = get(fields, index)
    return when(field != "", field)


def pack_column(records: Column, index: Column) -> Column:
    """Build a packed column from the field at ``index`` of each record in an array."""
    return pack(transform(records, lambda fields: get_field_at(fields, index)))


def pack(cells: Column) -> Column:
    """Serialize an array of cells into a packed column."""
    return array_join(cells, NEXT_CELL, NULL_CELL)


def split_packed(column: Column, count: Column) -> Column:
    """Split a packed column into ``count`` encoded cells, to be decoded with :func:`unpacked`."""
    return F.slice(split(column, NEXT_CELL, -1), 1, count)


def unpacked(piece: Column) -> Column:
    """Decode one cell of a packed column, converting the null sentinel back to null."""
    return when(piece != NULL_CELL, piece)


def get_column_by_name(columns: Column, header: Column, name: str) -> Column:
    """Return the first column whose header exactly matches ``name``, or null if there is none."""
    return get(columns, (array_position(header, name) - 1).cast("int"))
