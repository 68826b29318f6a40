"""Byte-level BPE on the sentencepiece runtime.

A rank file lists byte strings in merge order. Mapping each byte to one character and scoring each token by its
negated rank yields a sentencepiece BPE model, where the highest-scoring merge is the one with the lowest rank.
The model is serialised directly from the vocabulary, with all normalisation disabled. No training is involved.

Token ids are packed as little-endian uint32 values and can be read directly with ``numpy.frombuffer(ids, "<u4")``.
"""

import base64
import struct

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from sentencepiece import SentencePieceProcessor

from cardveil.errors import ConfigurationError
from cardveil.llm.documents import text_or_empty
from cardveil.llm.tasks import make_sliced_arrow_udf, join_bytes, cache_per_worker
from cardveil.sources import storage

# Standard byte-level BPE pre-tokenization pattern: contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map byte b to code point U+0100 + b, a range with no special meaning to sentencepiece.
_BYTE_TO_CODEPOINT = {byte: 0x100 + byte for byte in range(256)}
_CODEPOINT_TO_BYTE = {codepoint: byte for byte, codepoint in _BYTE_TO_CODEPOINT.items()}

# Enum values from sentencepiece's model format.
_UNKNOWN_PIECE, _BPE_MODEL = 2, 2

_CACHED_PRE_TOKENS, _CACHED_LENGTH = 400_000, 32


class ByteBpe:
    """Encodes and decodes text using a rank file, which has one base64-encoded token and its rank per line."""

    def __init__(
        self, spark: SparkSession, rank_file: str, pattern: str = SPLIT_PATTERN
    ):
        model = serialise_model(read_ranks(storage.read_small_text(spark, rank_file)))
        self._codec = cache_per_worker(spark, _Codec, model, pattern)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Encode ``text`` into an ``ids`` column, without truncation or special token handling.

        Null or empty text produces no ids. All rows are preserved, including duplicates and rows with a null id.
        An existing ``ids`` column is replaced and other columns are unchanged. Empty input gives an empty result.
        """
        get_codec = self._codec
        return docs.withColumn(
            "ids",
            make_sliced_arrow_udf(lambda texts: get_codec().encode(texts), "binary")(
                text_or_empty()
            ),
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode ``ids`` into a binary ``decoded`` column, replacing any existing column of that name.

        Null ids decode to empty bytes. An out-of-vocabulary id raises an error.
        """
        get_codec = self._codec
        decode_udf = make_sliced_arrow_udf(
            lambda ids: get_codec().decode(ids), "binary"
        )
        return encoded.withColumn("decoded", decode_udf(coalesce("ids", lit(b""))))


def read_ranks(content: str) -> list[bytes]:
    """Parse the contents of a rank file and return its tokens in rank order."""
    entries = sorted(
        (int(rank), base64.b64decode(token))
        for token, rank in map(str.split, content.splitlines())
    )
    tokens = [token for _, token in entries]
    if [rank for rank, _ in entries] != list(range(len(entries))):
        raise ConfigurationError(
            "the ranks of a vocabulary must count up from zero without gaps"
        )
    if len({token for token in tokens if len(token) == 1}) < 256:
        raise ConfigurationError("a byte-level vocabulary must hold every single byte")
    return tokens


def serialise_model(tokens: list[bytes]) -> bytes:
    """Serialise the vocabulary as a sentencepiece ``ModelProto`` in which each token's id is its rank."""
    pieces = [
        _encode_bytes_field(1, _token_to_piece(token).encode())
        + _encode_float_field(2, -rank)
        for rank, token in enumerate(tokens)
    ]
    # The format requires an unknown piece. It comes last and is never used, since every byte has a piece.
    pieces.append(
        _encode_bytes_field(1, b"<unk>") + _encode_varint_field(3, _UNKNOWN_PIECE)
    )
    trainer_spec = _encode_varint_field(3, _BPE_MODEL)
    # Disable fields 3 to 5, which would add a leading space, collapse repeated spaces and escape them.
    normaliser_spec = _encode_bytes_field(1, b"identity") + b"".join(
        _encode_varint_field(field, 0) for field in (3, 4, 5)
    )
    return (
        b"".join(_encode_bytes_field(1, piece) for piece in pieces)
        + _encode_bytes_field(2, trainer_spec)
        + _encode_bytes_field(3, normaliser_spec)
    )


def _encode_varint(number: int) -> bytes:
    return (
        bytes([number])
        if number < 0x80
        else bytes([number & 0x7F | 0x80]) + _encode_varint(number >> 7)
    )


def _encode_varint_field(field: int, value: int) -> bytes:
    return _encode_varint(field << 3) + _encode_varint(value)


def _encode_bytes_field(field: int, value: bytes) -> bytes:
    return _encode_varint(field << 3 | 2) + _encode_varint(len(value)) + value


def _encode_float_field(field: int, value: float) -> bytes:
    return _encode_varint(field << 3 | 5) + struct.pack("<f", value)


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CODEPOINT)


def _piece_to_token(piece: str) -> bytes:
    return piece.translate(_CODEPOINT_TO_BYTE).encode("latin-1")


class _PreTokenCache(dict):
    """A bounded, lazily populated cache that maps pre-tokens to their packed ids."""

    def __init__(self, processor: SentencePieceProcessor):
        super().__init__()
        self._processor = processor
        self._unknown = processor.unk_id()

    def __missing__(self, pre_token: str) -> bytes:
        piece = _token_to_piece(pre_token.encode())
        # A pre-token in the vocabulary maps to a single id, even if no sequence of merges produces it.
        piece_id = self._processor.piece_to_id(piece)
        ids = self._processor.encode(piece) if piece_id == self._unknown else [piece_id]
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) >= _CACHED_PRE_TOKENS:
            self.clear()
        if len(pre_token) <= _CACHED_LENGTH:
            self[pre_token] = packed
        return packed


class _Codec:
    def __init__(self, model: bytes, pattern: str):
        processor = SentencePieceProcessor(model_proto=model, num_threads=1)
        self._split = regex.compile(pattern).findall
        self._ids_of = _PreTokenCache(processor).__getitem__
        self._tokens = pa.array(
            [
                _piece_to_token(processor.id_to_piece(rank))
                for rank in range(processor.unk_id())
            ]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                b"".join(map(self._ids_of, self._split(text)))
                for text in texts.to_pylist()
            ],
            pa.binary(),
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        id_arrays = [np.frombuffer(packed, "<u4") for packed in ids.to_pylist()]
        return join_bytes(
            self._tokens.take(np.concatenate(id_arrays)),
            np.cumsum([0, *map(len, id_arrays)]),
        )
