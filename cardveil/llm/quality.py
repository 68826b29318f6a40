"""A k-nearest-neighbours text quality classifier over latent semantic analysis (LSA) embeddings.

Each text is converted to a TF-IDF vector of words and *word shapes*. Shapes capture only case, digits,
punctuation and immediate repetition, so low-quality text is recognised even in unseen words. A truncated SVD of
the training examples defines the latent space. Their embeddings are broadcast, and documents are compared
with all of them in batches.
"""

import struct
from dataclasses import astuple, dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from cardveil.llm.documents import text_or_empty
from cardveil.llm.examples import sample_labelled_examples
from cardveil.llm.tasks import (
    build_binary_array,
    make_sliced_arrow_udf,
    flatten_binary_array,
    cache_per_worker,
)
from cardveil.llm.words import WordCache, bounds_to_text_indices
from cardveil.sources import scratch

# Feature hashing layout: word buckets, then shape buckets. The last bucket is reserved for repeated words.
_WORD_BUCKETS, _FORM_BUCKETS = 768, 256
_NUM_FEATURES = _WORD_BUCKETS + _FORM_BUCKETS
_WORD_DTYPE = np.dtype([("hash", "<u4"), ("bucket", "<u2"), ("form", "<u2")])
_WORD_SHAPE_PATTERN = regex.compile(
    r"(\p{Lu}+)|([\p{L}\p{M}]+)|(\p{N}+)|([.,;:]+)|([!?]+)|(['\"()\p{Pd}\p{Pi}\p{Pf}]+)|(.)"
)
_RUNS_PER_SHAPE = 6

_DOCUMENTS_PER_BLOCK = 128

# Quantizing to this step makes dot products exact, so cosine similarities do not depend on batching.
_QUANTIZATION_STEP = 2.0**-11

# Weight of the prior (the mean training label), which matters only when no neighbour is similar.
_PRIOR_WEIGHT = 1e-9


@dataclass(frozen=True)
class _KnnIndex:
    """IDF weights, the latent basis, and the unit vectors and labels of the training examples."""

    term_weights: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def vote(self, counts: np.ndarray, neighbours: int, sharpness: float) -> np.ndarray:
        """Score a batch of texts from their term counts by weighted nearest-neighbour vote."""
        similarities = _embed(counts, self.term_weights, self.basis) @ self.vectors.T
        kth = -min(neighbours, len(self.labels))
        is_neighbour = similarities >= np.maximum(
            np.partition(similarities, kth, axis=1)[:, [kth]], _QUANTIZATION_STEP
        )
        text_indices, example_indices = np.divmod(
            np.flatnonzero(is_neighbour), len(self.labels)
        )
        weights = (
            similarities[text_indices, example_indices].astype(np.float64) ** sharpness
        )
        weighted_label_sums = (
            np.bincount(
                text_indices, weights * self.labels[example_indices], len(counts)
            )
            + _PRIOR_WEIGHT * self.labels.mean()
        )
        return weighted_label_sums / (
            np.bincount(text_indices, weights, len(counts)) + _PRIOR_WEIGHT
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted k-NN model for scoring document quality."""

    electorate: _KnnIndex

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 10_000,
        dimensions: int = 64,
    ):
        """Fit the model on ``labels`` (``doc_id``, and a ``label`` of 1 for good or 0 for bad; nulls are ignored).

        ``max_examples`` caps the sample size, and therefore the amount of data collected and broadcast.
        """
        get_word_cache = cache_per_worker(
            docs.sparkSession, lambda: WordCache(_describe)
        )

        def pack_term_counts(texts: pa.Array) -> pa.Array:
            return build_binary_array(
                _count_terms(get_word_cache(), texts).ravel(),
                np.arange(len(texts) + 1) * _NUM_FEATURES,
            )

        with scratch.scope():
            examples = sample_labelled_examples(docs, labels, max_examples).df
            counts_col = make_sliced_arrow_udf(pack_term_counts, "binary")(
                "text"
            ).alias("counts")
            sample = (
                examples.select(xxhash64("text").alias("order"), "label", counts_col)
                .toArrow()
                .sort_by("order")
            )
        counts = np.frombuffer(
            b"".join(sample["counts"].to_pylist()), np.float32
        ).reshape(-1, _NUM_FEATURES)

        idf = 1 + np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0)))
        gram = np.zeros((_NUM_FEATURES, _NUM_FEATURES))
        batches = np.array_split(counts, len(counts) // _NUM_FEATURES + 1)
        for batch in batches:
            tf_idf = _compute_tf_idf(batch, idf)
            gram += tf_idf.T @ tf_idf
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        basis = (eigenvectors * (eigenvalues > 1e-9))[:, -dimensions:].copy()
        vectors = np.concatenate([_embed(batch, idf, basis) for batch in batches])
        return cls(_KnnIndex(idf, basis, vectors, sample["label"].to_numpy()))

    def score(
        self, docs: DataFrame, neighbours: int = 15, sharpness: float = 8
    ) -> DataFrame:
        """Add a ``score`` from 0 to 1: the mean label of the nearest examples, weighted by cosine ** ``sharpness``.

        Examples tied at the ``neighbours`` cutoff are all included. Null texts are treated as empty, texts are never
        truncated, and a text with no similar example gets the mean label. A model with no examples scores 1, so
        nothing is rejected without evidence. All rows and columns are preserved, including duplicates and null ids,
        but an existing ``score`` column is overwritten. Empty input gives an empty result.
        """
        if not len(self.electorate.labels):
            return docs.withColumn("score", lit(1.0))
        get_index = cache_per_worker(
            docs.sparkSession, _KnnIndex, *astuple(self.electorate)
        )
        get_word_cache = cache_per_worker(
            docs.sparkSession, lambda: WordCache(_describe)
        )

        def score_texts(texts: pa.Array) -> pa.Array:
            batches = (
                texts[start : start + _DOCUMENTS_PER_BLOCK]
                for start in range(0, len(texts), _DOCUMENTS_PER_BLOCK)
            )
            batch_scores = [
                get_index().vote(
                    _count_terms(get_word_cache(), batch), neighbours, sharpness
                )
                for batch in batches
            ]
            return pa.array(np.concatenate(batch_scores))

        return docs.withColumn(
            "score", make_sliced_arrow_udf(score_texts, "double")(text_or_empty())
        )

    def keep_good(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score at least ``threshold``, with all columns unchanged."""
        packed = docs.select("text", F.struct("*").alias("row"))
        return self.score(packed).filter(col("score") >= threshold).select("row.*")


def _describe(words: list[str]) -> list[bytes]:
    packed_features = []
    for word in words:
        word_hash = crc32(word.lower().strip(".,;:!?").encode())
        shape = bytes(
            [match.lastindex for match in _WORD_SHAPE_PATTERN.finditer(word)]
        )[-_RUNS_PER_SHAPE:]
        shape_bucket = _WORD_BUCKETS + crc32(shape) % (_FORM_BUCKETS - 1)
        packed_features.append(
            struct.pack("<IHH", word_hash, word_hash % _WORD_BUCKETS, shape_bucket)
        )
    return packed_features


def _count_terms(cache: WordCache, texts: pa.Array) -> np.ndarray:
    words, offsets = flatten_binary_array(cache.describe_texts(texts), _WORD_DTYPE)
    is_repeat = words["hash"] == np.roll(words["hash"], 1)
    is_repeat[offsets[:-1]] = False
    row_starts = bounds_to_text_indices(offsets) * _NUM_FEATURES
    flat_indices = np.concatenate(
        [
            row_starts + words["bucket"],
            row_starts + np.where(is_repeat, _NUM_FEATURES - 1, words["form"]),
        ]
    )
    return (
        np.bincount(flat_indices, minlength=len(texts) * _NUM_FEATURES)
        .reshape(-1, _NUM_FEATURES)
        .astype(np.float32)
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)


def _compute_tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute TF-IDF with square-root term frequencies, L2-normalising the word and shape features separately."""
    return np.hstack(
        [
            _l2_normalize(features)
            for features in np.hsplit(np.sqrt(counts) * idf, [_WORD_BUCKETS])
        ]
    )


def _embed(counts: np.ndarray, idf: np.ndarray, basis: np.ndarray) -> np.ndarray:
    return (
        np.round(
            _l2_normalize(_compute_tf_idf(counts, idf) @ basis) / _QUANTIZATION_STEP
        )
        * _QUANTIZATION_STEP
    ).astype(np.float32)
