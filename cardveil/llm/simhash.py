"""SimHash near-duplicate detection, with candidate pairs from a grid over per-segment popcounts.

Counting the set bits in each segment maps a fingerprint to a point on an integer grid. Flipping a bit changes one
count by one, so the Manhattan distance between points is a lower bound on the Hamming distance. Each fingerprint is
replicated to the cells within half the maximum distance of its point, so every matching pair shares a cell,
where its exact Hamming distance is checked.

Identical fingerprints are deduplicated first. Fingerprints in an oversized cell are reassigned to a finer grid with
segments half as long. With one-bit segments a cell can only contain its neighbouring fingerprints (65 for
a distance of 2), so cell size is bounded for any input and no match is missed.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    isnull,
    lit,
    lower,
    lpad,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
)
from xxhash import xxh64_intdigest

from cardveil.functions.columns import union_all
from cardveil.llm.documents import filter_retained_docs, precedence, text_or_empty
from cardveil.llm.tasks import make_sliced_arrow_udf
from cardveil.operators.graph import connected_components
from cardveil.operators.lookup import lookup_join
from cardveil.sources.scratch import stage

_BITS = 64
_HASH_SEED = 42
_SHINGLES_AT_ONCE = 1 << 15

# Segment length per grid level, from coarse to fine, and the maximum number of fingerprints compared in a coarse cell.
_SEGMENT_BITS = (4, 2, 1)
_CELL_CAPACITY = 64


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Cluster documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: ``doc_id``, the hex ``fingerprint``, the cluster's smallest id as ``component_id``,
    and ``kept``. The cost rises steeply with every two-bit increase in ``max_distance``.

    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``shingle_words`` words is one
    shingle, null or empty text has fingerprint zero, and long texts are not truncated. Exactly one row per cluster
    is kept, even among duplicate rows; a row with a null id is kept only if all ids in its cluster are null. Other
    columns are ignored, and empty input produces an empty result.
    """
    return _mark_near_duplicates(docs, shingle_words, max_distance).drop("row_key")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with all their columns unchanged."""
    return filter_retained_docs(
        docs, _mark_near_duplicates(docs, shingle_words, max_distance)
    )


def _mark_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprint = make_sliced_arrow_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )(text_or_empty())
    hashed = docs.select("doc_id", "text", fingerprint.alias("fingerprint"))
    doc_fingerprints = stage(
        hashed.select(precedence(), "fingerprint"), "fingerprints"
    ).df

    edges = link_fingerprints(doc_fingerprints.select("fingerprint"), max_distance)
    roots = stage(
        connected_components(edges).withColumnRenamed("node", "fingerprint"), "roots"
    )
    clustered = lookup_join(doc_fingerprints, roots.df, "fingerprint", roots.rows)
    clustered = clustered.withColumn("root", coalesce("root", "fingerprint"))
    clusters = clustered.groupBy("root").agg(
        F.min("precedence").alias("first"), F.count("*").alias("size")
    )
    representatives = stage(clusters.filter("size > 1").drop("size"), "near-copies")

    representative = coalesce("first", "precedence")
    return lookup_join(
        clustered, representatives.df, "root", representatives.rows
    ).select(
        "precedence.row_key",
        "precedence.row_key.doc_id",
        lpad(lower(F.hex("fingerprint")), _BITS // 4, "0").alias("fingerprint"),
        representative["row_key"]["doc_id"].alias("component_id"),
        (representative["serial"] == col("precedence.serial")).alias("kept"),
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute each text's 64-bit SimHash. A bit is set if it is set in more than half of the shingle hashes."""
    fingerprint_bits = np.zeros((len(texts), _BITS), bool)
    for row_bits, text in zip(
        fingerprint_bits, texts.cast(pa.large_binary()).to_pylist(), strict=True
    ):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(words[i:] for i in range(min(shingle_words, len(words)))),
                strict=False,
            ),
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
        )
        bit_counts = np.zeros(_BITS, np.int64)
        for start in range(0, len(hashes), _SHINGLES_AT_ONCE):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLES_AT_ONCE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
        row_bits[:] = 2 * bit_counts > len(hashes)
    return pa.array(np.packbits(fingerprint_bits).view(np.int64))


def link_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return ``high`` to ``low`` edges with the same connected components as all pairs within ``max_distance`` bits."""
    edge_dfs = []
    for segment_bits in _SEGMENT_BITS:
        assignments = _explode_neighbour_cells(
            fingerprints.distinct(), segment_bits, math.ceil(max_distance / 2)
        )
        candidates = assignments.withColumn(
            "visitors", F.count("*").over(Window.partitionBy("cell"))
        ).filter("visitors > 1")
        is_oversized = (col("visitors") > _CELL_CAPACITY) & lit(segment_bits > 1)
        # Keep one row per fingerprint for oversized cells instead of collecting them into one array.
        grouped = candidates.groupBy(
            "cell", when(is_oversized, col("fingerprint")).alias("passed_on")
        ).agg(collect_list("fingerprint").alias("members"))
        cells = stage(grouped.drop("cell"), "cells", passed_on=F.count("passed_on"))
        small_cells = cells.df.filter(isnull("passed_on")).select("members")
        edge_dfs.append(
            small_cells.mapInArrow(
                partial(_verify_candidate_pairs, max_distance=max_distance),
                "high bigint, low bigint",
            )
        )
        if not cells.metrics["passed_on"]:
            break
        fingerprints = cells.df.select(col("passed_on").alias("fingerprint")).dropna()
    return union_all(edge_dfs)


def _segment_counts(fingerprint: Column, segment_bits: int) -> Column:
    """Pack a fingerprint's grid coordinates into one integer by replacing each segment with its popcount."""
    top_shift = _BITS - segment_bits
    low_bit_mask = sum(1 << shift for shift in range(0, top_shift, segment_bits))
    counts = sum(
        shiftrightunsigned(fingerprint, bit).bitwiseAND(low_bit_mask)
        for bit in range(segment_bits)
    )
    # Count the top segment separately, because adding into the sign bit would overflow.
    return counts.bitwiseOR(
        shiftleft(
            bit_count(shiftrightunsigned(fingerprint, top_shift)).cast("bigint"),
            top_shift,
        )
    )


def _explode_neighbour_cells(
    fingerprints: DataFrame, segment_bits: int, radius: int
) -> DataFrame:
    """Pair each ``fingerprint`` with every ``cell`` within Manhattan distance ``radius`` of its grid point."""
    offsets = [(0, 0)] + [
        (shift, delta) for shift in range(0, _BITS, segment_bits) for delta in (-1, 1)
    ]
    offsets_col = array(
        *(
            struct(lit(shift).alias("shift"), lit(delta).alias("change"))
            for shift, delta in offsets
        )
    )
    count = expr("shiftrightunsigned(cell, shift)").bitwiseAND((1 << segment_bits) - 1)
    new_count = count + col("change")
    new_cell = col("cell").bitwiseXOR(
        call_function("shiftleft", count.bitwiseXOR(new_count), col("shift"))
    )

    assignments = fingerprints.withColumn(
        "cell", _segment_counts(col("fingerprint"), segment_bits)
    )
    for step in range(radius):
        neighbours = assignments.select("*", inline(offsets_col)).filter(
            new_count.between(0, segment_bits)
        )
        assignments = neighbours.select("fingerprint", new_cell.alias("cell"))
        if step:
            assignments = assignments.distinct()
    return assignments


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Check Hamming distances within each cell, yielding one edge per non-root fingerprint instead of every pair."""
    for batch in batches:
        cells = batch.column(0)
        members = cells.flatten().to_numpy()
        sizes = cells.value_lengths().to_numpy()
        fingerprints, nodes = np.unique(members, return_inverse=True)
        roots = np.arange(len(fingerprints))
        indices = np.arange(len(members))
        cell_ends = np.repeat(np.cumsum(sizes), sizes)
        for offset in range(1, sizes.max(initial=0)):
            indices = indices[indices + offset < cell_ends[indices]]
            distances = np.bitwise_count(
                (members[indices] ^ members[indices + offset]).view(np.uint64)
            )
            match_indices = indices[distances <= max_distance]
            roots = _union_components(
                roots, nodes[match_indices], nodes[match_indices + offset]
            )
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        yield pa.record_batch(
            {"high": fingerprints[non_roots], "low": fingerprints[roots[non_roots]]}
        )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each pair of ``left`` and ``right`` nodes, and return the smallest node in each node's component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots
