"""Token services, which map a DataFrame of card keys to key-token pairs."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


class TokenService(Protocol):
    """Maps distinct keys to distinct tokens. Spark retries tasks, so a key may be requested more than once."""

    def mint(self, keys: DataFrame) -> DataFrame:
        """Return ``card_key`` and ``token`` for a DataFrame of distinct ``card_key`` values."""


@dataclass(frozen=True)
class ExpressionService:
    """Derives each token from its key using a cheap, deterministic Spark expression."""

    token: Callable[[Column], Column]

    def mint(self, keys: DataFrame) -> DataFrame:
        """Return ``card_key`` and ``token`` for a DataFrame of distinct ``card_key`` values."""
        return keys.select("card_key", self.token(col("card_key")).alias("token"))
