"""Format-preserving encryption with FF1 (NIST SP 800-38G, radix 10), using Spark's built-in AES function."""

import math
import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aes_encrypt,
    col,
    concat,
    conv,
    lit,
    lpad,
    substring,
    unhex,
)

from cardveil.errors import ConfigurationError
from cardveil.functions.cards import KEY_DIGITS
from cardveil.functions.columns import secret_value
from cardveil.settings import get_parallelism
from cardveil.sources import storage

_RADIX = 10
_FEISTEL_ROUNDS = 10
_AES_BLOCK_BYTES = 16
# The minimum length the standard allows, and the maximum at which each half still fits in four bytes.
_MIN_DIGITS, _MAX_DIGITS = 6, 18


@dataclass(frozen=True)
class FF1Service:
    """Encrypts keys into same-length tokens without an external service. The secret never appears in query plans."""

    secret: bytes = field(repr=False)
    tweak: bytes = b""
    digits: int = KEY_DIGITS

    def __post_init__(self) -> None:
        if len(self.secret) not in (16, 24, 32):
            raise ConfigurationError("an FF1 secret has 16, 24 or 32 bytes")
        if not _MIN_DIGITS <= self.digits <= _MAX_DIGITS:
            raise ConfigurationError(
                f"FF1 takes numbers of {_MIN_DIGITS} to {_MAX_DIGITS} digits"
            )

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> "FF1Service":
        """Create the service from a file containing a hex-encoded secret."""
        hex_secret = storage.read_small_text(spark, path).strip()
        if not re.fullmatch("(?:[0-9A-Fa-f]{2})+", hex_secret):
            raise ConfigurationError(
                f"the secret file {path} does not hold hexadecimal bytes"
            )
        return cls(bytes.fromhex(hex_secret))

    def mint(self, keys_df: DataFrame) -> DataFrame:
        """Tokenize a DataFrame of distinct ``card_key`` values, returning ``card_key`` and ``token``."""
        secret = secret_value(keys_df.sparkSession, self.secret)
        left_digits = self.digits // 2
        right_digits = self.digits - left_digits
        state_df = keys_df.repartition(
            get_parallelism(keys_df.sparkSession), "card_key"
        ).select(
            "card_key",
            secret.alias("secret"),
            substring("card_key", 1, left_digits).try_cast("bigint").alias("left"),
            substring("card_key", left_digits + 1, right_digits)
            .try_cast("bigint")
            .alias("right"),
        )
        for round_index in range(_FEISTEL_ROUNDS):
            modulus = _RADIX ** (right_digits if round_index % 2 else left_digits)
            next_right = (
                col("left") + self._scramble(round_index, right_digits, modulus)
            ) % modulus
            state_df = state_df.select(
                "card_key",
                "secret",
                col("right").alias("left"),
                next_right.alias("right"),
            )
        token = col("left") * _RADIX**right_digits + col("right")
        return state_df.select(
            "card_key", lpad(token.cast("string"), self.digits, "0").alias("token")
        )

    def _scramble(self, round_index: int, right_digits: int, modulus: int) -> Column:
        """Compute the Feistel round function.

        Takes the first eight bytes of the CBC-MAC over the parameters, round index and right half, modulo ``modulus``.
        """
        half_bytes = math.ceil((_RADIX**right_digits).bit_length() / 8)
        prefix = (
            bytes([1, 2, 1])
            + _RADIX.to_bytes(3)
            + bytes([_FEISTEL_ROUNDS, self.digits // 2])
            + self.digits.to_bytes(4)
            + len(self.tweak).to_bytes(4)
            + self.tweak
            + bytes(-(len(self.tweak) + half_bytes + 1) % _AES_BLOCK_BYTES)
            + bytes([round_index])
        )
        message = concat(lit(prefix), unhex(lpad(F.hex("right"), 2 * half_bytes, "0")))
        encrypted = aes_encrypt(
            message,
            col("secret"),
            lit("CBC"),
            lit("PKCS"),
            lit(bytes(_AES_BLOCK_BYTES)),
        )
        # Spark prepends the IV, so the message's last block starts at an offset equal to the message length.
        mac = substring(encrypted, len(prefix) + half_bytes + 1, 8)
        return (conv(F.hex(mac), 16, 10).cast("decimal(20,0)") % modulus).cast("bigint")
