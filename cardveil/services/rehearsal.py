"""A mock token service for test runs on synthetic data. It is used only when explicitly requested.

The formula is one-to-one but it is not encryption: anyone can invert it. Never use it on real card numbers.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lpad

from cardveil.functions.cards import KEY_DIGITS
from cardveil.services import ExpressionService

# token = (key * FACTOR + OFFSET) mod MODULUS, which stays within a signed 64-bit integer.
FACTOR = 773
OFFSET = 1234567890123457
MODULUS = 10**KEY_DIGITS


def rehearsal_token(key: Column) -> Column:
    """Compute the mock token for a key."""
    return lpad(
        ((key.try_cast("bigint") * FACTOR + OFFSET) % MODULUS).cast("string"),
        KEY_DIGITS,
        "0",
    )


REHEARSAL_SERVICE = ExpressionService(rehearsal_token)
