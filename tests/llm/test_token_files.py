import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from cardveil.llm import token_shards
from cardveil.llm.queries import resolve_tokenizer_file
from cardveil.llm.range_coder import BLOCK_LENGTH
from cardveil.llm.token_files import read_token_files, write_token_files
from cardveil.llm.token_shards import CorruptTokenFileError, Shard
from cardveil.sources import storage
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_prose
from tests.support import rows, session_settings

TEXT_FRAGMENTS = [
    *" \n\x1c\x85\xa0'.,!-_ΣİJß\u030c\u0301\u0338=<é日²",
    "'s",
    "'LL",
    "The",
    "ing",
    "12",
    "<|endoftext|>",
]


def make_shard(ids) -> Shard:
    return Shard(
        3,
        7,
        pa.array([None, -5], pa.int64()),
        np.array([0, len(ids)]),
        np.array(ids, "<u4"),
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_round_trip_matches_reference_tokenizer_in_doc_id_order(
    spark, tmp_path, as_if_large, name, by_word
):
    rng = random.Random(0)
    corpus = [
        (n, generate_prose(n, 30) + "".join(rng.choices(TEXT_FRAGMENTS, k=60)))
        for n in range(400, 0, -1)
    ] + EDGE_CASE_ROWS
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        with session_settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "30"}
        ):
            write_token_files(
                documents(spark, *corpus),
                str(tmp_path),
                resolve_tokenizer_file(name),
                2,
                by_word,
                shard_ids=1,
            )
    token_rows = rows(read_token_files(spark, str(tmp_path)), "start", "doc_id", "ids")

    tokenizer = Tokenizer.from_str(
        storage.read_small_text(spark, resolve_tokenizer_file(name))
    )
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in corpus
    ]
    actual = [
        (doc_id, np.frombuffer(ids, "<u4").tolist()) for _, doc_id, ids in token_rows
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert [doc_id for doc_id, _ in actual] == sorted(
        (doc_id for doc_id, _ in corpus), key=lambda n: (n is None, n)
    )
    assert [start for start, _, _ in token_rows] == list(
        accumulate((len(ids) for _, ids in actual[:-1]), initial=0)
    )

    shard_files = sorted((tmp_path / "shards").glob("part-*"))
    first_shard = Shard.from_bytes(shard_files[0].read_bytes())
    assert len(shard_files) > 8 and first_shard.doc_ids[0].as_py() == actual[0][0]
    shard_files[3].write_bytes(b"")
    with pytest.raises(CorruptTokenFileError):
        read_token_files(spark, str(tmp_path))


def test_by_word_mode_preserves_tokenizer_case_and_punctuation_sensitivity(
    spark, tmp_path
):
    tokenizer = Tokenizer(
        models.WordLevel({"end": 0, "go": 1, "Go": 2, "go.": 3, "?": 4}, unk_token="?")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(f"{tmp_path}/cased.json")
    write_token_files(
        documents(spark, (1, "go Go go.")),
        f"{tmp_path}/out",
        f"{tmp_path}/cased.json",
        0,
        by_word=True,
    )
    assert rows(read_token_files(spark, f"{tmp_path}/out")) == [
        (1, 0, np.array([1, 2, 3, 0], "<u4").tobytes())
    ]


def test_empty_input_round_trips_as_empty(spark, tmp_path):
    write_token_files(
        documents(spark), str(tmp_path), resolve_tokenizer_file("word_bpe_49k.json"), 2
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_varied_blocks_round_trip_in_batches_and_individually(monkeypatch):
    rng = np.random.default_rng(0)
    blocks = [
        rng.integers(0, vocab_size, BLOCK_LENGTH)
        for vocab_size in (1, 2, 3, 50, 1 << 20)
        for _ in range(6)
    ]
    blocks += [
        np.arange(BLOCK_LENGTH)[::-1],
        np.arange(BLOCK_LENGTH) % 999 == 998,
        rng.zipf(1.5, 77) % 9999,
    ]
    shard = make_shard(np.concatenate(blocks))
    encoded = shard.to_bytes()
    monkeypatch.setattr(token_shards, "_BLOCKS_AT_ONCE", len(blocks) - 1)
    decoded = Shard.from_bytes(encoded)
    assert np.array_equal(decoded.ids, shard.ids) and np.array_equal(
        decoded.lengths, shard.lengths
    )
    assert (decoded.part, decoded.ids_before, decoded.doc_ids) == (3, 7, shard.doc_ids)


@pytest.mark.parametrize(
    ("ids", "most_bits"),
    [
        (
            np.random.default_rng(0).choice(16, BLOCK_LENGTH, p=[0.85] + [0.01] * 15),
            2.0,
        ),
        (
            np.random.default_rng(0).integers(0, 32, BLOCK_LENGTH // 2).repeat(2)
            + [0, 32] * (BLOCK_LENGTH // 2),
            4.6,
        ),
        (np.resize([0, 0, 1, 0, 2, 1, 1, 2, 2], BLOCK_LENGTH), 0.5),
    ],
    ids=["order 0", "order 1", "order 2"],
)
def test_each_context_order_meets_compression_target(ids, most_bits):
    assert 8 * len(make_shard(ids).to_bytes()) < most_bits * len(ids)


def test_detects_corruption_and_truncation_at_every_offset():
    encoded = make_shard([5, 9, 5, 1000]).to_bytes()
    for offset in range(len(encoded)):
        for corrupted in (
            encoded[:offset],
            encoded[:offset] + bytes([encoded[offset] ^ 1]) + encoded[offset + 1 :],
        ):
            with pytest.raises(CorruptTokenFileError):
                Shard.from_bytes(corrupted)
