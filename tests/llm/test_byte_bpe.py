import base64
import random
import struct
import unicodedata
from collections import Counter

import pytest
import tiktoken

from cardveil.errors import ConfigurationError
from cardveil.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, read_ranks
from cardveil.llm.queries import resolve_tokenizer_file
from cardveil.sources import storage
from tests.llm.support import EDGE_CASE_ROWS, count_rows, documents
from tests.support import rows, table

CHARACTERS = [
    chr(code)
    for code in range(0x20000)
    if unicodedata.category(chr(code)) not in ("Cs", "Cn")
]
TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x1f\x85\xa0▁'",
    "'s",
    "'LL",
    "aaa",
    "12",
    "<unk>",
    "<s>",
    "<|endoftext|>",
    " the",
    "ing",
]


@pytest.mark.parametrize(
    "name", ["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"]
)
def test_encoding_matches_tiktoken_and_round_trips(spark, name):
    tokens = read_ranks(storage.read_small_text(spark, resolve_tokenizer_file(name)))
    ranks = {token: rank for rank, token in enumerate(tokens)}
    encode = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS + rng.sample(CHARACTERS, 6), k=60))
        for _ in range(300)
    ]
    texts += [
        "".join(CHARACTERS),
        "ab" * 20_000,
        " " * 5000,
        "\n".join(t.decode(errors="ignore") for t in tokens),
    ]
    corpus = [*enumerate(texts), *EDGE_CASE_ROWS]

    def encode_and_pack(text: str | None) -> bytes:
        return b"".join(struct.pack("<I", rank) for rank in encode(text or ""))

    bpe = ByteBpe(spark, resolve_tokenizer_file(name))
    docs = documents(spark, *corpus).coalesce(2)
    result = bpe.decode(bpe.encode(docs))
    assert result.columns == [*docs.columns, "decoded"]
    expected = Counter(
        (doc_id, encode_and_pack(text), (text or "").encode())
        for doc_id, text in corpus
    )
    assert not count_rows(result, "doc_id", "ids", "decoded").items() ^ expected.items()


def test_empty_input_and_null_token_ids_decode_to_empty_output(spark):
    bpe = ByteBpe(spark, resolve_tokenizer_file("byte_bpe_50k.tiktoken"))
    assert bpe.decode(bpe.encode(documents(spark))).collect() == []
    assert rows(bpe.decode(table(spark, "ids binary", (None,))), "decoded") == [(b"",)]


@pytest.mark.parametrize(
    "ranks", [range(255), range(1, 257)], ids=["a byte is missing", "a rank is missing"]
)
def test_rejects_invalid_vocabulary(ranks):
    lines = [
        f"{base64.b64encode(bytes([byte])).decode()} {rank}"
        for byte, rank in enumerate(ranks)
    ]
    with pytest.raises(ConfigurationError):
        read_ranks("\n".join(lines))
