"""Exact deduplication by a tree merge of sorted digest runs.

Every input partition is a leaf of a binomial tree and starts with its digests in sorted runs. At each level a
node sends its runs to its parent (its id with the next low bits cleared), which merges them with its own and
keeps one entry per text. Digests are range-partitioned and the ranges merge in parallel, so even the root is spread
across tasks, and a text with a billion duplicates takes one entry per run. Texts are never shuffled.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    collect_list,
    conv,
    count,
    flatten,
    floor,
    get,
    inline,
    lit,
    lower,
    octet_length,
    regexp_replace,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from cardveil.functions.columns import once
from cardveil.llm.documents import filter_retained_docs, precedence, text_or_empty
from cardveil.operators.lookup import lookup_join
from cardveil.sources.scratch import stage

# Partitions beyond this limit share leaves, which bounds the tree depth.
_MAX_LEAVES = 256

# Matches any run of ASCII whitespace except a single space, where replacement would be a no-op.
_WHITE_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def find_exact_duplicates(
    docs: DataFrame, fan_in: int = 4, run_length: int = 1024
) -> DataFrame:
    """Group texts that are identical after collapsing each run of ASCII whitespace to a single space.

    Returns one row per input row: ``doc_id``, the group's smallest id as ``keep_id``, ``group_size``, ``kept`` and the
    ``text_sha256`` of the normalised text. Each merge combines up to ``fan_in`` runs of at most roughly ``run_length``
    entries; neither setting affects the result.

    Null texts are treated as empty, and texts are never truncated. Exactly one row per group is kept, even among
    identical rows; a row with a null id is kept only if all ids in its group are null. Other columns are ignored,
    and empty input gives an empty result.
    """
    return _mark_duplicates(docs, fan_in, run_length).drop("row_key")


def drop_exact_duplicates(
    docs: DataFrame, fan_in: int = 4, run_length: int = 1024
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all columns unchanged."""
    return filter_retained_docs(docs, _mark_duplicates(docs, fan_in, run_length))


def _mark_duplicates(docs: DataFrame, fan_in: int, run_length: int) -> DataFrame:
    normalised = regexp_replace(text_or_empty(), _WHITE_SPACE, " ")
    leaf_id = (spark_partition_id() % _MAX_LEAVES).alias("node")
    signatures = docs.select(
        once(normalised, _signature).alias("signature"), precedence(), leaf_id
    )
    staged = stage(signatures, "digests", last_leaf=F.max("node"))
    num_leaves = (staged.metrics["last_leaf"] or 0) + 1
    num_ranges = max(math.ceil(staged.rows / run_length), 1)
    duplicate_groups = stage(
        merge_tree(staged.df, num_leaves, num_ranges, fan_in).filter("size > 1"),
        "copies",
    )

    canonical = coalesce("first", "precedence")
    return lookup_join(
        staged.df, duplicate_groups.df, "signature", duplicate_groups.rows
    ).select(
        "precedence.row_key",
        "precedence.row_key.doc_id",
        canonical["row_key"]["doc_id"].alias("keep_id"),
        coalesce("size", lit(1)).alias("group_size"),
        (canonical["serial"] == col("precedence.serial")).alias("kept"),
        lower(F.hex("signature.digest")).alias("text_sha256"),
    )


def _signature(text: Column) -> Column:
    """Build a struct of the digest used as sort key, plus a length and checksum to guard against digest collisions."""
    return struct(
        unhex(sha2(text, 256)).alias("digest"),
        octet_length(text).alias("length"),
        xxhash64(text).alias("checksum"),
    )


def merge_tree(
    rows: DataFrame, num_leaves: int, num_ranges: int, fan_in: int
) -> DataFrame:
    """Reduce rows of ``node``, ``signature`` and ``precedence`` to each signature's ``first`` row and ``size``."""
    if fan_in < 2:
        raise ValueError("a merge needs a fan_in of at least 2")
    entries = rows.groupBy("node", "signature").agg(
        F.min("precedence").alias("first"), count("*").alias("size")
    )
    leading_bits = conv(F.hex(substring("signature.digest", 1, 6)), 16, 10).cast(
        "bigint"
    )
    runs = entries.groupBy(
        "node", floor(leading_bits * (num_ranges / 2**48)).alias("range")
    ).agg(sort_array(collect_list(struct("signature", "first", "size"))).alias("run"))
    leaves_per_node = 1
    while leaves_per_node < num_leaves:
        leaves_per_node *= fan_in
        parent_id = (col("node") - col("node") % leaves_per_node).alias("node")
        runs = runs.groupBy(parent_id, "range").agg(
            _merge_sorted_runs(collect_list("run"), fan_in).alias("run")
        )
    return runs.select(inline("run"))


def _merge_sorted_runs(runs: Column, fan_in: int) -> Column:
    """Merge sorted runs, keeping the first entry for each signature and summing the sizes into it."""

    def deduplicate(merged: Column) -> Column:
        def aggregate_if_first(entry: Column, index: Column) -> Column:
            def has_same_signature(offset: int) -> Column:
                return get(merged, index + offset)["signature"].eqNullSafe(
                    entry["signature"]
                )

            duplicate_sizes = [
                when(
                    has_same_signature(offset), merged[index + offset]["size"]
                ).otherwise(0)
                for offset in range(1, fan_in)
            ]
            return when(
                ~has_same_signature(-1),
                entry.withField("size", sum(duplicate_sizes, entry["size"])),
            )

        return array_compact(transform(merged, aggregate_if_first))

    # Spark sorts struct arrays with an adaptive merge sort, which takes advantage of the presorted runs.
    return once(sort_array(flatten(runs)), deduplicate)
