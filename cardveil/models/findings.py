"""Classify Luhn-valid numbers as real card numbers or false positives, based on the surrounding words."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    least,
    lit,
    lower,
    regexp_extract_all,
    transform,
    when,
)

from cardveil.models.linear import TermClassifier, term

# Context words are tagged with their distance from the number, capped at this value.
_FAR = 2


def _words(side: str, text_col: str, reverse: bool) -> Column:
    words = regexp_extract_all(
        lower(coalesce(text_col, lit(""))), lit(r"[\p{L}\p{N}]+"), 0
    )
    by_distance = F.reverse(words) if reverse else words
    return transform(
        by_distance,
        lambda word, dist: concat_ws(":", lit(side), least(dist, lit(_FAR)), word),
    )


class FindingClassifier(TermClassifier):
    """Scores masked findings. Trained on rows where ``is_card`` is 0 or 1."""

    penalty = 1.0

    @staticmethod
    def terms() -> Column:
        base_terms = array(
            term("column", lower("column_name")),
            term("digits", col("digit_count")),
            term("last_four", lower("last_four")),
        )
        return concat(
            base_terms,
            _words("before", "text_before", True),
            _words("after", "text_after", False),
        )

    @staticmethod
    def label() -> Column:
        return when(col("is_card").isin(0, 1), col("is_card"))
