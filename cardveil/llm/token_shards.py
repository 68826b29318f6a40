"""Binary file format for token ids. A *shard* contains whole documents; all integers are big-endian.

    header   "CVT1", partition id (4 bytes), token offset in the partition (8), token count (8), document count (4)
    index    per document: doc_id (8), doc_id validity flag (1), token count (4)
    CRC-32 of header and index (4)
    blocks   each: CRC-32 of the block body (4), token count (2), alphabet bytes (2), code bytes (2), alphabet, code

The documents' token ids are concatenated and split into blocks, each range-coded and checksummed independently.
The alphabet is a block's distinct ids in ascending order, delta-encoded, split into byte planes and deflated.
"""

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa

from cardveil.errors import CardveilError
from cardveil.llm import range_coder

_MAGIC = b"CVT1"
_HEADER = ">4sIQQI"
_CHECKSUM = ">I"
_BLOCK_HEADER = ">HHH"
_HEADER_BYTES, _CHECKSUM_BYTES, _BLOCK_HEADER_BYTES = map(
    struct.calcsize, (_HEADER, _CHECKSUM, _BLOCK_HEADER)
)
_INDEX = np.dtype([("doc_id", ">i8"), ("has_id", "?"), ("length", ">u4")])

# (1-based byte position, length) of the header fields used to build the manifest.
PART_FIELD, IDS_FIELD = (5, 4), (17, 8)

_BLOCKS_AT_ONCE = 2560


class CorruptTokenFileError(CardveilError):
    """Raised when a token file is missing, truncated, or fails a checksum."""


@dataclass(frozen=True)
class Shard:
    """Consecutive documents of one partition: ``doc_ids``, token counts (``lengths``) and concatenated ``ids``."""

    part: int
    ids_before: int
    doc_ids: pa.Array
    lengths: np.ndarray
    ids: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialize the shard."""
        index = np.zeros(len(self.lengths), _INDEX)
        index["doc_id"], index["length"] = self.doc_ids.fill_null(0), self.lengths
        index["has_id"] = self.doc_ids.is_valid()
        metadata = (
            struct.pack(
                _HEADER, _MAGIC, self.part, self.ids_before, len(self.ids), len(index)
            )
            + index.tobytes()
        )
        return b"".join([metadata, _checksum(metadata), *_encode_blocks(self.ids)])

    @classmethod
    def from_bytes(cls, content: bytes) -> "Shard":
        """Deserialize a shard, ignoring any trailing bytes."""
        magic, part, ids_before, num_tokens, num_docs = struct.unpack(
            _HEADER, _read_bytes(content, 0, _HEADER_BYTES)
        )
        metadata = _read_bytes(content, 0, _HEADER_BYTES + num_docs * _INDEX.itemsize)
        if magic != _MAGIC or _read_bytes(
            content, len(metadata), _CHECKSUM_BYTES
        ) != _checksum(metadata):
            raise CorruptTokenFileError("the index of a token file fails its checksum")
        index = np.frombuffer(metadata, _INDEX, offset=_HEADER_BYTES)
        doc_ids = pa.array(index["doc_id"].astype(np.int64), mask=~index["has_id"])
        ids = _decode_blocks(content, len(metadata) + _CHECKSUM_BYTES, num_tokens)
        return cls(part, ids_before, doc_ids, index["length"].astype(np.int64), ids)


def _checksum(content: bytes) -> bytes:
    return struct.pack(_CHECKSUM, zlib.crc32(content))


def _read_bytes(content: bytes, start: int, size: int) -> bytes:
    if start + size > len(content):
        raise CorruptTokenFileError("a token file is cut short")
    return content[start : start + size]


def _encode_blocks(ids: np.ndarray) -> Iterator[bytes]:
    id_to_symbol = np.zeros(int(ids.max(initial=0)) + 1, np.int16)
    for starts in batched(
        range(0, len(ids), range_coder.BLOCK_LENGTH), _BLOCKS_AT_ONCE
    ):
        alphabets, blocks = [], []
        for start in starts:
            sorted_ids = np.sort(block := ids[start : start + range_coder.BLOCK_LENGTH])
            alphabets.append(
                alphabet := np.append(
                    sorted_ids[:1], sorted_ids[1:][sorted_ids[1:] != sorted_ids[:-1]]
                )
            )
            id_to_symbol[alphabet] = np.arange(len(alphabet))
            blocks.append(id_to_symbol.take(block))
        codes = range_coder.encode(blocks, list(map(len, alphabets)))
        for alphabet, block, code in zip(alphabets, blocks, codes, strict=True):
            planes = (
                np.diff(alphabet, prepend=0)
                .astype(">u4")
                .view(np.uint8)
                .reshape(-1, 4)
                .T
            )
            deflated = zlib.compress(planes.tobytes(), 1)
            body = (
                struct.pack(_BLOCK_HEADER, len(block), len(deflated), len(code))
                + deflated
                + code
            )
            yield _checksum(body) + body


def _iter_verified_blocks(
    content: bytes, pos: int, size: int
) -> Iterator[tuple[bytes, int, np.ndarray]]:
    """Verify each block's checksum and yield its code, length and alphabet, until ``size`` tokens are covered."""
    while size > 0:
        checksum = _read_bytes(content, pos, _CHECKSUM_BYTES)
        pos = pos + _CHECKSUM_BYTES
        length, alphabet_bytes, code_bytes = struct.unpack(
            _BLOCK_HEADER, _read_bytes(content, pos, _BLOCK_HEADER_BYTES)
        )
        body = _read_bytes(
            content, pos, _BLOCK_HEADER_BYTES + alphabet_bytes + code_bytes
        )
        if checksum != _checksum(body):
            raise CorruptTokenFileError(
                f"the block at byte {pos} of a token file fails its checksum"
            )
        planes = np.frombuffer(
            zlib.decompress(body[_BLOCK_HEADER_BYTES:-code_bytes]), np.uint8
        ).reshape(4, -1)
        yield body[-code_bytes:], length, np.frombuffer(
            planes.T.tobytes(), ">u4"
        ).cumsum(dtype="<u4")
        pos, size = pos + len(body), size - length


def _decode_blocks(content: bytes, pos: int, size: int) -> np.ndarray:
    ids, num_decoded = np.empty(size, "<u4"), 0
    for batch in batched(_iter_verified_blocks(content, pos, size), _BLOCKS_AT_ONCE):
        codes, lengths, alphabets = zip(*batch, strict=True)
        blocks = range_coder.decode(codes, lengths, list(map(len, alphabets)))
        for alphabet, symbols in zip(alphabets, blocks, strict=True):
            ids[num_decoded : num_decoded + len(symbols)] = alphabet.take(symbols)
            num_decoded += len(symbols)
    return ids
