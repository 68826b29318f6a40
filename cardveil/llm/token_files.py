"""Read and write a corpus as compressed token id files, sorted by ascending ``doc_id``.

Documents are range-partitioned by id, and each task writes its partition (``part``) as shards (see
``token_shards``). The output directory contains ``shards/``, ordered by file name, and ``manifest/``, a small table
of each partition's offset in the token stream. The manifest is written last and acts as the completion marker.
Both use Spark's built-in writers, so any file system is supported and task retries leave no duplicates.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, chain
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    conv,
    count,
    spark_partition_id,
    substring,
    xxhash64,
)
from tokenizers import Tokenizer

from cardveil.functions.columns import sum_or_zero
from cardveil.llm.documents import text_or_empty
from cardveil.llm.tasks import (
    build_binary_array,
    flatten_binary_array,
    cache_per_worker,
    iter_batch_slices,
)
from cardveil.llm.token_shards import (
    IDS_FIELD,
    PART_FIELD,
    CorruptTokenFileError,
    Shard,
)
from cardveil.llm.words import WordCache
from cardveil.operators import ordered
from cardveil.operators.lookup import lookup_join
from cardveil.sources import storage

_WORDS_PER_CALL = 200


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    by_word: bool = False,
    shard_ids: int = 8 << 20,
) -> None:
    """Tokenize each text in full with a ``tokenizers`` file, append ``end_id``, and write to a new directory.

    No other special tokens are added. ``by_word`` encodes each distinct word only once, which is several times
    faster; use it only with a tokenizer that discards whitespace. A shard is flushed once it reaches ``shard_ids``
    tokens, and the session's shuffle partition count determines the number of partitions.

    Null or empty text produces only ``end_id``, and a document never spans shards. Null ids sort last, and rows
    with duplicate ids are all written, ordered by text hash. Other columns are ignored, and empty input produces
    a directory with no shards.
    """
    spark = docs.sparkSession
    encoder = cache_per_worker(
        spark,
        _build_text_encoder,
        storage.read_small_text(spark, tokenizer_file),
        by_word,
    )
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    # Salt with the source partition id so that even a heavily duplicated row can be spread across partitions.
    texts = texts.withColumn("origin", spark_partition_id())
    sorted_df = texts.repartitionByRange(*sort_keys, "origin").sortWithinPartitions(
        *sort_keys
    )
    pack = partial(_pack_partition, encoder=encoder, end_id=end_id, shard_ids=shard_ids)
    shards = sorted_df.select(
        "doc_id", "text", spark_partition_id().alias("part")
    ).mapInArrow(pack, "content binary")
    # The text writer copies bytes unchanged and appends a newline, which the shard format ignores.
    shards.select(col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    ).text(f"{path}/shards", "none")

    sizes = (
        _read_shard_files(spark, path)
        .groupBy("part")
        .agg(count("*").alias("shards"), F.sum("size").alias("size"))
    )
    offsets_df = ordered.with_window_measures(
        sizes, [], ["part"], end=ordered.running_sum("size")
    )
    offsets_df.selectExpr(
        "part", "shards", "end - size as start", "size"
    ).write.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files into one row per document: ``doc_id``, global token offset ``start``, and token ``ids``.

    Token ids are packed as 4-byte little-endian integers. A missing file or a checksum mismatch fails the job.
    """
    manifest = spark.read.parquet(storage.literal(f"{path}/manifest"))
    num_partitions, expected_shards = manifest.agg(
        count("*"), sum_or_zero("shards")
    ).first()
    files = _read_shard_files(spark, path)
    if (actual_shards := files.count()) != expected_shards:
        raise CorruptTokenFileError(
            f"the manifest lists {expected_shards} token files, but there are {actual_shards}"
        )
    joined_df = lookup_join(
        files.select("part", "content"),
        manifest.select("part", "start"),
        "part",
        num_partitions,
    )
    return joined_df.mapInArrow(
        _unpack_shards, "doc_id bigint, start bigint, ids binary"
    )


def _read_shard_files(spark: SparkSession, path: str) -> DataFrame:
    def parse_header(field: tuple[int, int]) -> Column:
        return conv(F.hex(substring("content", *field)), 16, 10).try_cast("bigint")

    files = (
        spark.read.format("binaryFile")
        .load(storage.literal(f"{path}/shards"))
        .filter("length > 0")
    )
    return files.select(
        "content",
        parse_header(PART_FIELD).alias("part"),
        parse_header(IDS_FIELD).alias("size"),
    )


def _build_text_encoder(
    definition: str, by_word: bool
) -> Callable[[pa.Array], pa.BinaryArray]:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: pa.Array) -> pa.BinaryArray:
        rows = [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return build_binary_array(
            np.fromiter(chain.from_iterable(rows), "<u4"),
            np.cumsum([0, *map(len, rows)]),
        )

    def encode_word_batch(words: tuple[str, ...]) -> pa.BinaryArray:
        encoding = tokenizer.encode(" ".join(words), add_special_tokens=False)
        word_ends = np.cumsum([-1, *(len(word) + 1 for word in words)])
        offsets = np.searchsorted([start for start, _ in encoding.offsets], word_ends)
        return build_binary_array(np.array(encoding.ids, "<u4"), offsets)

    def encode_words(words: list[str]) -> pa.BinaryArray:
        return pa.concat_arrays(
            list(map(encode_word_batch, batched(words, _WORDS_PER_CALL)))
        )

    if not by_word:
        return encode_texts
    added = [
        f" {token.content}" for token in tokenizer.get_added_tokens_decoder().values()
    ]
    cache = WordCache(encode_words)
    probes = pa.array([f" {c.upper()}{c}. {c},{c}" for c in ascii_lowercase] + added)
    if encode_texts(probes) == encode_texts(_normalize_texts(probes)):
        return lambda texts: cache.describe_texts(_normalize_texts(texts))
    return cache.describe_texts


def _normalize_texts(texts: pa.Array) -> pa.StringArray:
    """Lowercase capitalised words and insert a space before periods and commas to reduce word cardinality.

    Only applied when probing shows that the tokenizer already does both, so token ids are unchanged.
    """
    data, offsets = flatten_binary_array(texts.cast(pa.string()), np.uint8)
    is_lower = data - ord("a") < len(ascii_lowercase)
    is_upper = data - ord("A") < len(ascii_lowercase)
    lowered = data.copy()
    lowered[
        1 + np.flatnonzero((data[:-2] <= ord(" ")) & is_upper[1:-1] & is_lower[2:])
    ] += ord("a") - ord("A")
    punct_idx = 1 + np.flatnonzero(
        is_lower[:-1] & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
    )
    return build_binary_array(
        np.insert(lowered, punct_idx, ord(" ")),
        offsets + np.searchsorted(punct_idx, offsets),
    ).view(pa.string())


def _pack_partition(
    batches: Iterator[pa.RecordBatch],
    encoder: Callable[[], Callable],
    end_id: int,
    shard_ids: int,
) -> Iterator[pa.RecordBatch]:
    doc_ids, lengths, token_ids = [], [], []
    part = num_written = num_buffered = 0

    def flush_shard() -> pa.RecordBatch:
        shard = Shard(
            part,
            num_written,
            pa.concat_arrays(doc_ids),
            np.concatenate(lengths),
            np.concatenate(token_ids),
        )
        for buffer in (doc_ids, lengths, token_ids):
            buffer.clear()
        return pa.record_batch({"content": [shard.to_bytes()]})

    for batch in batches:
        for row_slice in iter_batch_slices(batch["text"]):
            flat_ids, offsets = flatten_binary_array(
                encoder()(batch["text"][row_slice]), "<u4"
            )
            part = batch["part"][0].as_py()
            doc_ids.append(batch["doc_id"][row_slice])
            lengths.append(np.diff(offsets) + 1)
            token_ids.append(np.insert(flat_ids, offsets[1:], end_id))
            num_buffered += len(token_ids[-1])
            if num_buffered >= shard_ids:
                yield flush_shard()
                num_written, num_buffered = num_written + num_buffered, 0
    if num_buffered:
        yield flush_shard()


def _unpack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content, part_start in zip(
            batch["content"], batch["start"].to_pylist(), strict=True
        ):
            shard = Shard.from_bytes(content.as_py())
            offsets = np.concatenate([[0], shard.lengths.cumsum()])
            starts = part_start + shard.ids_before + offsets[:-1]
            token_ids = build_binary_array(shard.ids, offsets)
            documents = pa.record_batch(
                {"doc_id": shard.doc_ids, "start": starts, "ids": token_ids}
            )
            yield from (
                documents[row_slice]
                for row_slice in iter_batch_slices(documents["ids"])
            )
