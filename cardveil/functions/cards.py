"""Column expressions for detecting, normalizing and masking card numbers.

A *key* is a normalized number: 16 ASCII digits, left-padded with zeros. A *candidate* is a substring matching
the card number pattern, a *card* is a candidate that passes the Luhn check, and a *leak* is a card of at
most 16 digits in a column that should not contain card numbers.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    concat_ws,
    length,
    lit,
    lpad,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    substring,
    transform,
    when,
    zip_with,
)

KEY_DIGITS = 16
MIN_CARD_DIGITS = 14
ZERO_KEY = "0" * KEY_DIGITS

# Up to two leading zeros followed by 14 to 16 digits, either contiguous or in groups of four.
CANDIDATE_PATTERN = (
    r"(?<![0-9])0{0,2}(?:[0-9]{14,16}|(?:[0-9]{4}[-\s]){3}[0-9]{2,4})(?![0-9])"
)
_MAX_CANDIDATE_DIGITS = 18

# Equivalent to CANDIDATE_PATTERN but several times faster on free text: match four digits first, then check that
# a candidate starts there, then consume its remaining digits or groups.
_SEARCH = (
    rf"\d\d\d\d(?<=(?={CANDIDATE_PATTERN})\d{{4}})(?:\d{{10,}}|\d*(?:[-\s]\d+){{3}})"
)

# Candidates never contain this character, so cells concatenated with it can be scanned in a single pass.
CELL_SEPARATOR = "|"


def digits_of(value: Column) -> Column:
    """Strip all characters except ASCII digits."""
    return regexp_replace(value, "[^0-9]+", "")


def is_valid_key(value: Column) -> Column:
    """Return whether the value is exactly 16 ASCII digits; false for null."""
    return coalesce(value.rlike(rf"\A[0-9]{{{KEY_DIGITS}}}\z"), lit(False))


def is_overlong(value: Column) -> Column:
    """Return whether the value exceeds the key length, including any non-digit characters."""
    return length(value) > KEY_DIGITS


def normalize_key(value: Column) -> Column:
    """Normalize a card column value to a key, returning null if it is null or too long.

    No Luhn check is applied, and values without digits map to the all-zero key, so that no value in a card
    column is left in plaintext.
    """
    padded = lpad(digits_of(value), KEY_DIGITS, "0")
    return when(is_valid_key(value), value).when(~is_overlong(value), padded)


def luhn_valid(value: Column) -> Column:
    """Validate the Luhn (mod 10) checksum; false for nulls, empty strings and anything but ASCII digits."""
    is_ascii = octet_length(value) == length(value)
    return coalesce(call_function("luhn_check", value) & is_ascii, lit(False))


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``luhn_valid(value)`` as a temporary SQL function in this session."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION luhn_valid(value STRING) RETURNS BOOLEAN "
        "RETURN coalesce(luhn_check(value) AND octet_length(value) = length(value), false)"
    )


def is_long_enough(text: Column) -> Column:
    """Check the minimum candidate length. This prefilter skips the regex for most cells of a wide table."""
    return octet_length(text) >= MIN_CARD_DIGITS


def has_candidate(text: Column) -> Column:
    """Return whether the text contains a candidate, or null for null input."""
    return text.rlike(_SEARCH)


def extract_candidates(text: Column) -> Column:
    """Extract non-overlapping candidates from left to right, preserving their formatting."""
    return regexp_extract_all(text, lit(_SEARCH), 0)


def split_around_candidates(text: Column) -> Column:
    """Split the text on candidates, always returning n + 1 segments for n candidates."""
    return split(text, _SEARCH, -1)


def candidate_digits(candidate: Column) -> Column:
    """Strip separators from a candidate. Only candidates longer than a key can contain them."""
    return when(octet_length(candidate) <= KEY_DIGITS, candidate).otherwise(
        digits_of(candidate)
    )


def candidate_key(candidate: Column) -> Column:
    """Return a candidate's last 16 digits, zero-padded, so that leading zeros do not change its key."""
    padded = lpad(candidate_digits(candidate), _MAX_CANDIDATE_DIGITS, "0")
    return substring(padded, -KEY_DIGITS, KEY_DIGITS)


def card_keys(candidates: Column) -> Column:
    """Map an array of candidates to their keys, with null for those that fail the Luhn check."""
    keys = transform(candidates, candidate_key)
    return transform(keys, lambda key: when(call_function("luhn_check", key), key))


def is_leak(candidate: Column) -> Column:
    """Return whether a candidate has at most 16 digits and passes the Luhn check."""
    digits = candidate_digits(candidate)
    return call_function("luhn_check", digits) & (length(digits) <= KEY_DIGITS)


def mask(key: Column) -> Column:
    """Mask all but the last four digits, which are the only ones allowed in reports."""
    return lpad(substring(key, -4, 4), KEY_DIGITS, "*")


def blank_candidates(text: Column) -> Column:
    """Redact every candidate in the text with asterisks."""
    return regexp_replace(text, _SEARCH, "*" * KEY_DIGITS)


def replace_candidates(
    text: Column, candidates: Column, replacements: Column
) -> Column:
    """Replace each candidate with the replacement at the same index; a null replacement leaves it unchanged."""
    substitutions = zip_with(
        replacements, candidates, lambda new, old: coalesce(new, old)
    )
    segments = zip_with(
        split_around_candidates(text),
        substitutions,
        lambda prefix, value: concat_ws("", prefix, value),
    )
    return when(size(candidates) > 0, array_join(segments, "")).otherwise(text)
