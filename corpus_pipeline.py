"""Corpus pipeline: quality filtering, exact and near deduplication, benchmark decontamination and BPE encoding.

Each stage is a function of ``(spark, docs, sf_dir)``, where the directory ``sf_dir`` contains the ``documents``,
``labels`` and ``benchmark`` tables. Every stage but the last filters rows and preserves all input columns, regardless
of their names. All stages treat null text as empty, never truncate text, process rows with null ids like any other,
and return an empty result for empty input. Deduplication keeps one copy of identical rows.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cardveil.llm import queries
from cardveil.llm.decontaminate import drop_contaminated
from cardveil.llm.exact_dedup import drop_exact_duplicates
from cardveil.llm.simhash import drop_near_duplicates
from cardveil.sources import scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality classifier, or all documents if none are labelled."""
    return queries.train_quality_model(docs, sf_dir).keep_good(
        docs, queries.QUALITY_THRESHOLD
    )


def dedup_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the document with the smallest id."""
    return drop_exact_duplicates(docs)


def dedup_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each connected component of SimHash near-duplicates."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's byte-level BPE ``ids``, token count, and digests of the ids and the decoded text."""
    return queries.encode_and_decode(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", dedup_exact),
    ("simhash_near_dedup", dedup_near),
    ("benchmark_decontamination", decontaminate),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared checkpoint directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        docs = scratch.materialize_result(
            spark, partial(stage_fn, spark, docs, sf_dir), stage_name
        )
    return docs
