"""Detect exact and approximate benchmark contamination in training documents by n-gram seeding and local alignment.

The first pass counts the benchmark's words across the corpus. An item's *seeds* are its word trigrams that are
improbable under those unigram counts, so a seed stays rare even when the item has leaked into a third of all
documents. The second pass joins every trigram in the corpus to the broadcast seeds. The passage around each hit
is then aligned with the item using word-level Smith-Waterman.

Words are runs of letters and digits, compared case-insensitively, so matching tolerates punctuation and spacing edits.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    inline_outer,
    isnotnull,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from cardveil.functions.columns import sum_or_zero, union_all
from cardveil.llm.documents import keyed_rows, row_key, text_or_empty
from cardveil.llm.tasks import (
    build_binary_array,
    make_sliced_arrow_udf,
    flatten_binary_array,
    cache_per_worker,
    iter_batch_slices,
)
from cardveil.operators.lookup import lookup_join
from cardveil.sources.scratch import stage

_SEED_WORDS = 3
_BLOCK_BYTES = 32 << 20

# An n-gram is rare if its unigram frequencies predict at most one occurrence in this many positions.
_MIN_SEED_RARITY = 2**24

# Alignment score for a matching word, and penalty for a substitution, insertion or deletion.
_MATCH, _EDIT = 2, 1

_ASCII_SEPARATOR_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7f\pL\pM\pN]"
_MATCHES_TYPE = pa.list_(
    pa.struct([("item_id", pa.int64()), ("similarity", pa.float64())])
)


@dataclass(frozen=True)
class ContaminationRule:
    """Threshold on the alignment score, measured as matching words minus half a word per edit.

    The threshold is ``min_similarity`` times the item's word count, clamped between ``least_words`` and
    ``enough_words``. It never exceeds the item's word count.
    """

    min_similarity: float = 0.5
    least_words: int = 8
    enough_words: int = 13

    def words_needed(self, item_length: int) -> float:
        """Return the minimum alignment score for an item of ``item_length`` words."""
        return min(
            max(self.min_similarity * item_length, self.least_words),
            self.enough_words,
            item_length,
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Find the items of ``benchmark`` (``item_id``, ``text``) that each document contains.

    Returns one row per input row: ``doc_id``, ``contaminated``, the sorted ``item_ids``, and the best ``similarity``,
    which is 1 for a complete, exact match and 0 for a clean document. The benchmark is broadcast in blocks of about
    ``block_bytes``, and the corpus is scanned twice per block.

    Null texts are treated as empty, and texts are never truncated. Items shorter than three words never match.
    Items with identical texts are all listed; an item with a null id flags the document but is not listed. Rows with
    null or duplicate ids are evaluated on their own text. Other columns are ignored, an empty benchmark leaves all
    documents clean, and empty input gives an empty result.
    """
    matches_by_key = _find_benchmark_matches(
        docs, benchmark, rule, block_bytes
    ).groupBy("row_key")
    summary = matches_by_key.agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("similarity").alias("best"),
    )
    contaminated = stage(
        summary, "contaminated", entries=sum_or_zero(size("item_ids") + 1)
    )
    return lookup_join(
        docs.select(row_key()),
        contaminated.df,
        "row_key",
        contaminated.metrics["entries"],
    ).select(
        "row_key.doc_id",
        isnotnull("best").alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("best", lit(0.0)).alias("similarity"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Return the rows that ``find_contamination`` reports as clean, with all columns unchanged."""
    contaminated = stage(
        _find_benchmark_matches(docs, benchmark, rule, block_bytes)
        .select("row_key")
        .distinct(),
        "contaminated",
    )
    return lookup_join(
        keyed_rows(docs), contaminated.df, "row_key", contaminated.rows, "left_anti"
    ).select("row.*")


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule, block_bytes: int
) -> DataFrame:
    """Return the ``row_key``, ``item_id`` and ``similarity`` of every match that satisfies the rule."""
    distinct_items = benchmark.select(
        col("item_id").cast("bigint"), text_or_empty().alias("text")
    ).distinct()
    items = stage(
        distinct_items, "benchmark", size=sum_or_zero(octet_length("text") + 8)
    )
    num_blocks = max(math.ceil(items.metrics["size"] / block_bytes), 1)
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return union_all(
        _find_block_matches(texts, items.df.where(block_id == i).toArrow(), rule)
        for i in range(num_blocks)
    )


def _find_block_matches(
    texts: DataFrame, items: pa.Table, rule: ContaminationRule
) -> DataFrame:
    spark = texts.sparkSession
    words, offsets = _split_words(items["text"].combine_chunks())
    vocabulary = pc.unique(words)

    count_words = partial(
        _count_words,
        vocabulary=cache_per_worker(spark, lambda value: value, vocabulary),
    )
    counts_df = (
        texts.select("text")
        .mapInArrow(count_words, "word bigint, uses bigint")
        .groupBy("word")
        .sum("uses")
    )
    smoothed_counts = np.ones(len(vocabulary) + 1)
    observed_ids, observed_counts = counts_df.toArrow().columns
    smoothed_counts[observed_ids.to_numpy()] += observed_counts.to_numpy()

    word_ids = _encode_words(words, vocabulary)
    seeds = _select_rare_seeds(
        word_ids, offsets, np.log2(smoothed_counts.sum() / smoothed_counts)
    )
    get_index = cache_per_worker(
        spark,
        _SeedIndex,
        items["item_id"].to_pylist(),
        vocabulary,
        word_ids,
        offsets,
        seeds,
    )
    search_udf = make_sliced_arrow_udf(
        lambda texts: get_index().search(texts, rule), from_arrow_type(_MATCHES_TYPE)
    )
    # Use an outer explode: a plain one adds an implicit filter that would evaluate the search UDF twice.
    matches = texts.select(row_key(), inline_outer(search_udf("text")))
    return stage(matches.where(isnotnull("similarity")), "leaks").df


def _split_words(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Tokenize texts, returning a flat array of lowercase words and each text's offsets into it."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts.cast(pa.string())), _NON_ASCII_SEPARATOR_PATTERN, " "
    )
    data, byte_offsets = flatten_binary_array(normalised, np.uint8)
    space_delimited = build_binary_array(
        np.frombuffer(data.tobytes().translate(_ASCII_SEPARATOR_TABLE), np.uint8),
        byte_offsets,
    )
    words = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(space_delimited.view(pa.string()))
    )
    return words.values, words.offsets.to_numpy()


def _encode_words(words: pa.StringArray, vocabulary: pa.StringArray) -> np.ndarray:
    """Map each word to its 1-based index in the benchmark vocabulary, or 0 if it is out of vocabulary."""
    return pc.index_in(words, vocabulary).fill_null(-1).to_numpy() + 1


def _count_words(
    batches: Iterator[pa.RecordBatch], vocabulary: Callable[[], pa.Array]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(vocabulary()) + 1, np.int64)
    for batch in batches:
        for row_slice in iter_batch_slices(batch["text"]):
            counts += np.bincount(
                _encode_words(_split_words(batch["text"][row_slice])[0], vocabulary()),
                minlength=len(counts),
            )
    yield pa.record_batch({"word": np.flatnonzero(counts), "uses": counts[counts > 0]})


def _select_rare_seeds(
    word_ids: np.ndarray, offsets: np.ndarray, word_surprisal: np.ndarray
) -> np.ndarray:
    """Return the start positions in ``word_ids`` of the n-grams selected as seeds.

    Rarity is divided by the n-gram's frequency across items. Each item keeps at least the rarer half of its n-grams.
    """
    starts = np.arange(max(len(word_ids) - _SEED_WORDS + 1, 0))
    _, ngram_ids, ngram_counts = np.unique(
        _hash_ngrams(word_ids, starts), return_inverse=True, return_counts=True
    )
    surprisal = sum(
        word_surprisal[word_ids[starts + i]] for i in range(_SEED_WORDS)
    ) - np.log2(ngram_counts[ngram_ids])
    seeds = [starts[:0]]
    for start, end in pairwise(offsets):
        if len(candidates := np.arange(start, end - _SEED_WORDS + 1)):
            seeds.append(
                candidates[
                    surprisal[candidates]
                    >= min(
                        math.log2(_MIN_SEED_RARITY), np.median(surprisal[candidates])
                    )
                ]
            )
    return np.concatenate(seeds)


def _hash_ngrams(word_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash the n-gram at each start position. A collision only costs an extra alignment."""
    return sum(
        word_ids[starts + i].astype(np.int64) << 21 * i for i in range(_SEED_WORDS)
    )


class _SeedIndex:
    """Index of one benchmark block, with items encoded as word ids and seeds sorted by hash."""

    def __init__(
        self,
        item_ids: list,
        vocabulary: pa.Array,
        word_ids: np.ndarray,
        offsets: np.ndarray,
        seeds: np.ndarray,
    ):
        self._item_ids = item_ids
        self._vocabulary = vocabulary
        self._items = np.split(word_ids, offsets[1:-1])
        item_indices = np.searchsorted(offsets, seeds, "right") - 1
        self._keys, self._owners = np.unique(
            np.stack([_hash_ngrams(word_ids, seeds), item_indices]), axis=1
        ).copy()

    def search(self, texts: pa.Array, rule: ContaminationRule) -> pa.Array:
        """Return each text's ``(item_id, similarity)`` matches that satisfy the rule."""
        words, offsets = _split_words(texts)
        word_ids = _encode_words(words, self._vocabulary)
        matches = [[] for _ in range(len(texts))]
        for (text_idx, item_idx), hits in self._hits(word_ids, offsets).items():
            item, text_word_ids = (
                self._items[item_idx],
                word_ids[offsets[text_idx] : offsets[text_idx + 1]],
            )
            min_score = rule.words_needed(len(item))
            # Prune by word overlap with the item, which is an upper bound on a passage's score.
            candidates = (
                p
                for p in _iter_candidate_passages(text_word_ids, hits, len(item))
                if np.isin(item, p, kind="table").sum() >= min_score
            )
            score = (
                max(
                    (smith_waterman(item, passage) for passage in candidates), default=0
                )
                / _MATCH
            )
            if score >= min_score:
                matches[text_idx].append((self._item_ids[item_idx], score / len(item)))
        return pa.array(matches, _MATCHES_TYPE)

    def _hits(
        self, word_ids: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int], list[int]]:
        """Join n-grams to seeds, mapping each (text index, item index) to its ascending hit positions in the text."""
        starts = np.flatnonzero(word_ids[: max(len(word_ids) - _SEED_WORDS + 1, 0)])
        for i in range(1, _SEED_WORDS):
            starts = starts[word_ids[starts + i] > 0]
        keys = _hash_ngrams(word_ids, starts)
        lower_bounds = np.searchsorted(self._keys, keys, "left")
        upper_bounds = np.searchsorted(self._keys, keys, "right")
        is_hit = lower_bounds < upper_bounds
        text_indices = np.searchsorted(offsets, starts[is_hit], "right") - 1
        hits = {}
        for text_idx, start, lo, hi in np.stack(
            [text_indices, starts[is_hit], lower_bounds[is_hit], upper_bounds[is_hit]],
            1,
        ).tolist():
            if start + _SEED_WORDS <= offsets[text_idx + 1]:
                for item_idx in self._owners[lo:hi].tolist():
                    hits.setdefault((text_idx, item_idx), []).append(
                        start - offsets[text_idx]
                    )
        return hits


def _iter_candidate_passages(
    word_ids: np.ndarray, hits: list[int], item_length: int
) -> Iterator[np.ndarray]:
    """Yield merged windows around the hits, wide enough for any alignment: one match offsets two insertions."""
    radius = item_length * (1 + _MATCH // _EDIT)
    first_hit = hits[0]
    for hit, next_hit in pairwise([*hits, math.inf]):
        if next_hit - hit > 2 * radius:
            yield word_ids[max(first_hit - radius, 0) : hit + radius]
            first_hit = next_hit


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> int:
    """Return the best local alignment score, computed row by row with a running maximum for gaps within a row."""
    gap_penalties = _EDIT * np.arange(len(passage))
    row = np.zeros(len(passage) + 1, np.int64)
    best_score = 0
    for word in item:
        from_prev_row = (
            np.maximum(row[:-1] + (_MATCH + _EDIT) * (passage == word), row[1:]) - _EDIT
        )
        row[1:] = (
            np.maximum.accumulate(np.maximum(from_prev_row, 0) + gap_penalties)
            - gap_penalties
        )
        best_score = max(best_score, int(row.max()))
    return best_score
