"""Column expressions for text spans: arrays of structs with ``start`` and ``end`` offsets in code points.

All functions run in subquadratic time in both the text length and the number of spans.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    call_function,
    coalesce,
    concat,
    decode,
    encode,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from cardveil.functions.columns import once

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of an array of non-negative integers, doubling the stride on each pass."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc,
            lambda value, index: combine(
                value, element_at_or_zero(acc, index - stride)
            ),
        )

    def build_steps(array: Column) -> Column:
        return sequence(lit(0), log2(greatest(size(array), lit(1))).cast("int"))

    return once(values, lambda array: aggregate(build_steps(array), array, scan_step))


def element_at_or_zero(values: Column, index: Column) -> Column:
    """Return the element of an integer array at a zero-based index, or zero if the index is out of bounds."""
    return coalesce(get(values, index), lit(0))


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return ``start``, ``end`` and ``value`` of the leftmost non-overlapping matches, which must be non-empty."""

    def build_span(value: Column, end: Column) -> Column:
        return struct(
            (end - length(value)).alias("start"), end.alias("end"), value.alias("value")
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        end_deltas = zip_with(
            gaps, matches, lambda gap, value: length(gap) + length(value)
        )
        return zip_with(matches, prefix_scan(end_deltas, add), build_span)

    return once(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def with_text_slicer(
    text: Column, callback: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Call ``callback`` with a function that slices ``text`` by code point offsets without scanning from the start."""

    def apply_callback(utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            byte_slice = substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(_BYTE_ORDER_MARK), byte_slice), "UTF-32")

        return callback(slice_text)

    return once(encode(text, "UTF-32"), apply_callback)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace spans, which must be sorted by start. They may overlap; any fully covered by earlier ones are skipped."""

    def rewrite(
        slice_text: Callable[[Column, Column], Column], max_ends: Column
    ) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            prev_end = element_at_or_zero(max_ends, index - 1)
            return when(
                span["end"] > prev_end,
                concat(slice_text(prev_end, span["start"]), replacement(span)),
            )

        tail = slice_text(
            element_at_or_zero(max_ends, size(max_ends) - 1), length(text)
        )
        return concat(array_join(transform(spans, build_segment), ""), tail)

    max_ends_expr = prefix_scan(spans["end"], greatest)
    return with_text_slicer(
        text,
        lambda slice_text: once(
            max_ends_expr, lambda max_ends: rewrite(slice_text, max_ends)
        ),
    )
