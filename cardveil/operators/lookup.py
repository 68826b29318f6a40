"""Many-to-one joins that handle data skew by broadcasting the lookup table or salting hot keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from cardveil.settings import fits_broadcast, fits_hash_join, get_skew_threshold
from cardveil.sources.scratch import stage

# Only the hottest keys are salted, which bounds the size of their broadcast. Any other key accounts for less
# than 1 / _MAX_HOT_KEYS of the rows and is joined unsalted.
_MAX_HOT_KEYS = 100_000
_MAX_SALT_BUCKETS = 10_000

# Expected number of sampled rows, during hot key detection, for a key that fills one salt bucket.
_SAMPLES_PER_SALT_BUCKET = 100

_HASH = "__hot_hash"
_SLICES = "__hot_slices"
_SALT = "__hot_salt"


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    max_lookup_rows: int,
    how: str = "left",
    key_uses: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with one or a few rows per key. ``how`` is left, inner, left_semi or left_anti.

    ``max_lookup_rows`` is a measured upper bound on the lookup table's size. A small table is broadcast. Otherwise
    the rows of each hot key, including null, are spread over salt buckets, and its lookup rows are replicated to each.
    Hot keys are detected from precomputed counts in ``key_uses`` (``on`` and ``uses``) if given, else from a sample.
    They affect only the partitioning, never the result.
    """
    spark = df.sparkSession
    if fits_broadcast(spark, max_lookup_rows):
        joined = df.join(broadcast(lookup_df), on, how)
    else:
        # A hash join built on the narrow lookup table avoids sorting the wide rows.
        strategy = "shuffle_hash" if fits_hash_join(spark, max_lookup_rows) else "merge"
        hot_keys = stage(
            _find_hot_keys(
                estimate_key_counts(df.select(on)) if key_uses is None else key_uses, on
            ),
            "hot",
        )
        if hot_keys.rows:
            salted, replicated = _salt_hot_keys(df, lookup_df, on, hot_keys.df)
            joined = salted.join(replicated.hint(strategy), [on, _SALT], how).drop(
                _SALT
            )
        else:
            joined = df.join(lookup_df.hint(strategy), on, how)
    # Joining moves the join key to the front; semi and anti joins should preserve the original column order.
    return joined.to(df.schema) if how in ("left_semi", "left_anti") else joined


def broadcast_if_small(df: DataFrame, num_rows: int) -> DataFrame:
    """Add a broadcast hint if ``num_rows`` is small enough. Intended for joins that cannot have hot keys."""
    return broadcast(df) if fits_broadcast(df.sparkSession, num_rows) else df


def estimate_key_counts(keys: DataFrame) -> DataFrame:
    """Return a small sample of rows, each with its sampling weight as ``uses``."""
    sample_weight = max(
        get_skew_threshold(keys.sparkSession) // _SAMPLES_PER_SALT_BUCKET, 1
    )
    return keys.sample(1 / sample_weight, seed=0).withColumn("uses", lit(sample_weight))


def _find_hot_keys(key_uses: DataFrame, join_key: str) -> DataFrame:
    skew_threshold = get_skew_threshold(key_uses.sparkSession)
    counts = key_uses.groupBy(xxhash64(join_key).alias(_HASH)).agg(
        F.sum("uses").alias("uses")
    )
    hot_keys = (
        counts.filter(col("uses") > skew_threshold)
        .orderBy(desc("uses"), _HASH)
        .limit(_MAX_HOT_KEYS)
    )
    num_buckets = least(
        ceil(col("uses") / skew_threshold), lit(_MAX_SALT_BUCKETS)
    ).cast("int")
    return hot_keys.select(_HASH, num_buckets.alias(_SLICES))


def _salt_hot_keys(
    df: DataFrame, lookup_df: DataFrame, join_key: str, hot_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    def with_bucket_count(side: DataFrame) -> DataFrame:
        return (
            side.withColumn(_HASH, xxhash64(join_key))
            .join(broadcast(hot_keys), _HASH, "left")
            .drop(_HASH)
        )

    num_buckets = coalesce(_SLICES, lit(1))
    # Salting by partition ID distributes even identical rows, and is deterministic across task retries.
    salted = with_bucket_count(df).withColumn(
        _SALT, pmod(spark_partition_id(), num_buckets)
    )
    replicated = with_bucket_count(lookup_df).withColumn(
        _SALT, explode(sequence(lit(0), num_buckets - 1))
    )
    return salted.drop(_SLICES), replicated.drop(_SLICES)
