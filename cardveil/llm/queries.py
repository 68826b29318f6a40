"""Each operator with its production settings, as a function of ``(spark, data_dir)`` over a directory of tables.

The directory contains ``documents``, ``pages``, ``labels`` and ``benchmark`` as ``name.parquet``. Large values are
reported as digests; call the operators directly to get the full texts and token ids.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    sha2,
    size,
    transform,
)

from cardveil.errors import ConfigurationError
from cardveil.llm.byte_bpe import ByteBpe
from cardveil.llm.decontaminate import find_contamination
from cardveil.llm.exact_dedup import find_exact_duplicates
from cardveil.llm.line_dedup import drop_common_lines
from cardveil.llm.quality import QualityModel
from cardveil.llm.sanitise import ENTITY_KINDS, sanitise
from cardveil.llm.simhash import find_near_duplicates
from cardveil.llm.site_templates import extract_main_text
from cardveil.llm.token_files import read_token_files, write_token_files
from cardveil.llm.toxicity import ToxicityModel
from cardveil.sources.extracts import read_text_table
from cardveil.sources.scratch import new_scratch_path

BYTE_BPE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_BPE = "word_bpe_49k.json"
END_ID = 2
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
QUALITY_THRESHOLD, TOXICITY_THRESHOLD = 0.7, 0.5

# Labels excluded from training and reserved for evaluation, as (number of folds, held-out fold).
QUALITY_HOLD_OUT = (4, 2)
TOXICITY_HOLD_OUT = (5, 0)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return read_text_table(spark, f"{data_dir}/{name}.parquet")


def resolve_tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the file's path in ``tokenizer_dir``, falling back to the local directory in ``$TOKENIZER_DIR``."""
    if tokenizer_dir:
        return f"{tokenizer_dir}/{name}"
    if env_dir := os.environ.get("TOKENIZER_DIR"):
        return f"file:{os.path.abspath(env_dir)}/{name}"
    raise ConfigurationError(
        "pass the folder of the tokenizer files, or name it in TOKENIZER_DIR"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its cluster, linked at Hamming distance <= 2."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score from 0 to 1, its predicted label and its hold-out flag."""
    docs = read_table(spark, data_dir, "documents")
    return _to_predictions(
        train_quality_model(docs, data_dir).score(docs),
        QUALITY_HOLD_OUT,
        QUALITY_THRESHOLD,
    )


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the model used by ``quality_scores`` on ``docs`` and the labels in ``data_dir``."""
    return QualityModel.fit(
        docs,
        _read_training_labels(docs.sparkSession, data_dir, "quality", QUALITY_HOLD_OUT),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, its predicted label and its hold-out flag."""
    docs = read_table(spark, data_dir, "documents")
    model = ToxicityModel.fit(
        docs, _read_training_labels(spark, data_dir, "toxic", TOXICITY_HOLD_OUT)
    )
    return _to_predictions(model.score(docs), TOXICITY_HOLD_OUT, TOXICITY_THRESHOLD)


def _is_held_out(num_folds: int, held_out_fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(held_out_fold)


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, hold_out: tuple[int, int]
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out(*hold_out))
    return labels.select("doc_id", col(label_col).alias("label"))


def _to_predictions(
    scored: DataFrame, hold_out: tuple[int, int], threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out(*hold_out).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind and its redacted spans, formatted as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return sanitise(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in ENTITY_KINDS
        ),
        sha2(format_spans(filter_spans(*ENTITY_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        sha2("text", 256).alias("sanitised_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after keeping lines of 40+ code points shared by 5+ documents in only one of them."""
    deduplicated = drop_common_lines(
        read_table(spark, data_dir, "documents"), min_documents=5, min_length=40
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and the digests of its token ids and decoded text."""
    return encode_and_decode(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def encode_and_decode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the ``byte_bpe_round_trip`` columns for ``docs``, followed by the token ``ids``."""
    bpe = ByteBpe(
        docs.sparkSession, resolve_tokenizer_file(BYTE_BPE_RANKS, tokenizer_dir)
    )
    return bpe.decode(bpe.encode(docs).select("doc_id", "ids")).select(
        "doc_id",
        expr("length(ids) div 4").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group after whitespace normalisation, and which member is retained."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write all documents as token files to ``output`` or a scratch path, then read them back and return an index."""
    path = output or new_scratch_path(spark, "token-files")
    docs = read_table(spark, data_dir, "documents")
    write_token_files(
        docs,
        path,
        resolve_tokenizer_file(WORD_BPE, tokenizer_dir),
        END_ID,
        by_word=True,
    )
    return read_token_files(spark, path).selectExpr(
        "doc_id", "start", "length(ids) div 4 as n_tokens", "crc32(ids) as ids_crc32"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains verbatim or edited benchmark items, and which ones."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
