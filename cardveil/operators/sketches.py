"""HyperLogLog sketches and Bloom filters, which can be stored and queried without the original keys."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from cardveil.functions.columns import sum_or_zero, union_all
from cardveil.operators.tokenizer import distinct_keys
from cardveil.sources.parts import DELIVERY

# 2^14 registers give a standard error of 0.8% and use at most about 16 KB per delivery.
_HLL_PRECISION = 14

# At 16 bytes per stored word, this uses 3.4 bytes per key for a false positive rate of about 0.7%.
_KEYS_PER_WORD = 4.7
_BITS_PER_KEY = 6
_SPARE_WORDS = 1024


def delivery_sketches(card_values: DataFrame) -> DataFrame:
    """Count the rows with a ``card_key`` and build a HyperLogLog sketch of the keys for each delivery."""
    return card_values.groupBy(DELIVERY).agg(
        count("card_key").alias("keyed_rows"),
        hll_sketch_agg("card_key", _HLL_PRECISION).alias("sketch"),
    )


def distinct_cards(sketches: DataFrame, tables: DataFrame) -> DataFrame:
    """Merge stored sketches to estimate distinct card counts per delivery, per listed table and overall."""
    merged = (
        union_all([sketches, tables])
        .rollup(*DELIVERY)
        .agg(
            sum_or_zero("keyed_rows").alias("keyed_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_cards"),
            (grouping("file_name") == 1).alias("is_total"),
        )
    )
    return merged.filter(col("is_total") | col("file_name").isNotNull()).drop(
        "is_total"
    )


def _bloom_word_index(word_count: Column) -> Column:
    return pmod(xxhash64("card_key"), word_count).alias("word")


def _bloom_bit_mask() -> Column:
    """Build the key's bit mask within its word, taking each bit position from a 6-bit slice of a second hash."""
    key_hash = xxhash64(lit("bits"), "card_key")
    positions = [
        shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    ]
    bits = [
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in positions
    ]
    return reduce(lambda left, right: left.bitwiseOR(right), bits)


def build_bloom_filter(pairs: DataFrame) -> DataFrame:
    """Build a Bloom filter of the stored keys as a table of 64-bit words, so it need not fit on one machine.

    All bits for a key are in the same word, so a probe is a single equi-join. A sentinel row with word index -1
    stores the word count.
    """
    keys = pairs.filter(col("card_key").isNotNull())
    approx_key_count = keys.agg(
        hll_sketch_estimate(hll_sketch_agg("card_key", _HLL_PRECISION))
    ).first()[0]
    word_count = lit(math.ceil(approx_key_count / _KEYS_PER_WORD) + _SPARE_WORDS).cast(
        "bigint"
    )
    sentinel = pairs.sparkSession.range(-1, 0, numPartitions=1).select(
        col("id").alias("word"), word_count.alias("bits")
    )
    return (
        keys.groupBy(_bloom_word_index(word_count))
        .agg(bit_or(_bloom_bit_mask()).alias("bits"))
        .unionByName(sentinel)
    )


def probe_bloom_filter(keys: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Check whether each distinct key may be stored, with no false negatives and a false positive rate under 1%."""
    word_count = lit(bloom_filter.filter(col("word") == -1).first().bits).cast("bigint")
    mask = _bloom_bit_mask()
    maybe_stored = coalesce(col("bits").bitwiseAND(mask) == mask, lit(False))
    probes = distinct_keys(keys).select("card_key", _bloom_word_index(word_count))
    return probes.join(bloom_filter, "word", "left").select(
        "card_key", maybe_stored.alias("maybe_stored")
    )
