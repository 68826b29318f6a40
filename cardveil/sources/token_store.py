"""The persistent key-to-token map. It contains raw card numbers and must stay out of published directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from cardveil.errors import TokenMapError
from cardveil.functions.columns import named
from cardveil.sources import storage
from cardveil.sources.scratch import StagedTable
from cardveil.sources.versioned import Version, VersionedTable

PAIR_SCHEMA = "card_key string, token string"
DEFAULT_FILES = 24

# Streaming appends on nearly every micro-batch, so compact the small appends once there are this many.
_MAX_APPENDS = 64

_ADOPTED = "adopted"


def as_pairs(
    df: DataFrame, key_column: str = "card_key", token_column: str = "token"
) -> DataFrame:
    """Select the key and token columns as ``card_key`` and ``token``, cast to string."""
    if missing := [
        name for name in (key_column, token_column) if name not in df.columns
    ]:
        raise TokenMapError(f"the pairs lack the columns {missing}")
    return df.select(
        named(key_column).cast("string").alias("card_key"),
        named(token_column).cast("string").alias("token"),
    )


def read_pairs(
    spark: SparkSession,
    path: str,
    key_column: str = "card_key",
    token_column: str = "token",
) -> DataFrame:
    """Read the pairs of an external token map stored as plain Parquet."""
    return as_pairs(
        spark.read.parquet(storage.literal(storage.require_path(spark, path))),
        key_column,
        token_column,
    )


def dedup_token_map(pairs: DataFrame) -> DataFrame:
    """Drop null keys and deduplicate by key, keeping the smallest token so that all readers get the same result."""
    return (
        pairs.filter(col("card_key").isNotNull())
        .groupBy("card_key")
        .agg(F.min("token").alias("token"))
    )


def count_sound_pairs(pairs: DataFrame) -> int:
    """Count the pairs. Raises ``TokenMapError`` on null tokens, which deduplication could otherwise hide."""
    row_count, token_count = pairs.agg(count(lit(1)), count("token")).first()
    if token_count < row_count:
        raise TokenMapError(
            f"the token map holds {row_count - token_count} pairs without a token"
        )
    return row_count


class TokenStore:
    """A versioned token map that supports appends and rewrites without overwriting stored pairs in place.

    ``adopted`` is an existing map that is read in place, never modified, and copied in by the first rewrite.
    Opening an empty store without ``adopted`` raises an error unless ``create`` is set, since a mistyped
    path would otherwise give every card a new token. A write fails if another job has modified the map since it was
    read, since concurrent writers might have assigned different tokens to the same key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        adopted: DataFrame | None = None,
        create: bool = False,
    ):
        self.spark = spark
        self.path = storage.qualify_path(spark, path)
        self._table = VersionedTable(spark, self.path, PAIR_SCHEMA)
        self._adopted = adopted
        self._last_read: list[Version] | None = None
        self._sound_rows: dict[str, int] = {}
        if adopted is None and not create and not self._table.versions():
            raise TokenMapError(f"there is no token map at {self.path}")

    def pairs(self) -> DataFrame:
        """Return all stored pairs, including duplicates."""
        self._last_read = self._table.versions()
        return self._read(self._sources(self._last_read))

    def checked_pairs(self) -> tuple[DataFrame, int]:
        """Return all stored pairs and an upper bound on their count. Raises ``TokenMapError`` on null tokens.

        Each version is validated once, and versions written by this instance are validated on write. A long-running
        job therefore only reads the map for key lookups.
        """
        pairs = self.pairs()
        sources = self._sources(self._last_read)
        if unvalidated := [
            source for source in sources if source not in self._sound_rows
        ]:
            row_count = count_sound_pairs(self._read(unvalidated))
            self._sound_rows |= dict.fromkeys(unvalidated, 0) | {
                unvalidated[0]: row_count
            }
        self._sound_rows = {source: self._sound_rows[source] for source in sources}
        return pairs, sum(self._sound_rows.values())

    def append(self, new_pairs: DataFrame) -> StagedTable:
        """Atomically append pairs and read them back. Their keys must not already be in the map."""
        result = self._note(
            self._table.append(new_pairs, self._take_last_read(), tokens=count("token"))
        )
        self._note(self._table.gather(_MAX_APPENDS, tokens=count("token")))
        return result

    def rewrite(self, pairs: DataFrame, files: int = DEFAULT_FILES) -> StagedTable:
        """Replace the map with ``pairs`` and read them back. Readers see the previous map until the write commits."""
        partitioned_df = pairs.repartition(files, "card_key").sortWithinPartitions(
            "card_key"
        )
        return self._note(
            self._table.replace(
                partitioned_df, self._take_last_read(), tokens=count("token")
            )
        )

    def _sources(self, versions: list[Version]) -> list[str]:
        uses_adopted = self._adopted is not None and not any(
            version.whole for version in versions
        )
        return [_ADOPTED] * uses_adopted + [version.path for version in versions]

    def _read(self, sources: list[str]) -> DataFrame:
        stored_df = self._table.read(
            [version for version in self._last_read if version.path in sources]
        )
        return (
            as_pairs(self._adopted).unionByName(stored_df)
            if _ADOPTED in sources
            else stored_df
        )

    def _note(self, result: StagedTable | None) -> StagedTable | None:
        if result and result.rows == result.metrics["tokens"] > 0:
            self._sound_rows[self._table.last_written] = result.rows
        return result

    def _take_last_read(self) -> list[Version] | None:
        last_read, self._last_read = self._last_read, None
        return last_read
