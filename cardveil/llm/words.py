"""Vectorized word processing. Python code runs once per distinct word; Arrow and NumPy handle the rest."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardveil.llm.tasks import flatten_binary_array, join_bytes

# A key is the word's zero-padded bytes followed by its length. Words that do not fit are never cached.
_KEY_BYTES = 24
_KEY_MASKS = np.tril(np.full((_KEY_BYTES + 1, _KEY_BYTES), 0xFF, np.uint8), -1)
_HASH_FACTORS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)
_SLOT_BITS = 22


class WordCache:
    """Caches the bytes that ``encode_words`` returns for each word, clearing itself once it exceeds ``max_bytes``.

    Implemented as a NumPy-backed hash table: for millions of words, a dict takes several times the time and memory.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], pa.BinaryArray | list[bytes]],
        max_bytes: int = 96 << 20,
    ):
        self._describe = encode_words
        self._max_bytes = max_bytes
        self._clear()

    def _clear(self) -> None:
        # Entry 0 is the empty-slot sentinel; its key cannot match any word.
        self._slots = np.zeros(1 << _SLOT_BITS, np.int32)
        self._keys, self._ends, self._pool = (
            bytearray(b"\xff" * _KEY_BYTES),
            bytearray(8),
            bytearray(),
        )

    def describe_texts(self, texts: pa.Array) -> pa.BinaryArray:
        """Return the concatenated word encodings for each text.

        Texts are split on ASCII whitespace, and a blank text is treated as a single empty word.
        """
        words = pc.ascii_split_whitespace(
            pc.ascii_trim_whitespace(texts.cast(pa.string()))
        )
        return join_bytes(self._describe_words(words.values), words.offsets.to_numpy())

    def _describe_words(self, words: pa.StringArray) -> pa.BinaryArray:
        if len(self._keys) + len(self._pool) > self._max_bytes:
            self._clear()
        entries = self._find(_compute_word_keys(words))
        if len(misses := np.flatnonzero(entries == 0)):
            uncached = words.take(misses).dictionary_encode()
            entries[misses] = self._add(uncached.dictionary)[
                uncached.indices.to_numpy()
            ]
        buffers = [None, pa.py_buffer(self._ends), pa.py_buffer(self._pool)]
        return pa.Array.from_buffers(
            pa.binary(), len(self._keys) // _KEY_BYTES, buffers
        ).take(entries)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's entry index, or 0 on a cache miss. Collisions are resolved by linear probing."""
        stored_keys = np.frombuffer(self._keys, np.uint64).reshape(-1, keys.shape[1])
        result = np.empty(len(keys), np.int32)
        pending = np.arange(len(keys))
        slots = _hash_to_slots(keys)
        while len(pending):
            result[pending] = entries = self._slots.take(slots, mode="wrap")
            mismatch = (stored_keys.take(entries, axis=0) != keys).T
            collisions = np.flatnonzero(
                (mismatch[0] | mismatch[1] | mismatch[2]) & (entries > 0)
            )
            pending = pending[collisions]
            slots = slots[collisions] + 1
            keys = keys.take(collisions, axis=0)
        return result

    def _add(self, words: pa.StringArray) -> np.ndarray:
        """Encode and insert distinct, uncached words, and return their entry indices."""
        encoded = self._describe(words.to_numpy(zero_copy_only=False).tolist())
        data, offsets = flatten_binary_array(pa.array(encoded, pa.binary()), np.uint8)
        keys = _compute_word_keys(words)
        entries = len(self._keys) // _KEY_BYTES + np.arange(len(words))
        self._keys += keys.tobytes()
        self._ends += (offsets[1:] + len(self._pool)).tobytes()
        self._pool += data.tobytes()

        is_cacheable = (pc.binary_length(words).to_numpy() < _KEY_BYTES) & (
            entries < len(self._slots) // 2
        )
        pending = entries[is_cacheable]
        slots = _hash_to_slots(keys[is_cacheable])
        while len(pending):
            is_free = self._slots[slots] == 0
            self._slots[slots[is_free]] = pending[is_free]
            collided = self._slots[slots] != pending
            pending = pending[collided]
            slots = (slots[collided] + 1) % len(self._slots)
        return entries


def _compute_word_keys(words: pa.StringArray) -> np.ndarray:
    data, offsets = flatten_binary_array(words, np.uint8)
    padded = np.concatenate([data, np.zeros(_KEY_BYTES, np.uint8)])
    sliding_windows = np.ndarray(len(data) + 1, f"V{_KEY_BYTES}", padded, strides=(1,))
    lengths = np.minimum(np.diff(offsets), _KEY_BYTES)
    keys = sliding_windows[offsets[:-1]].view(np.uint8).reshape(-1, _KEY_BYTES)
    keys &= _KEY_MASKS.take(lengths, axis=0)
    keys[:, -1] = lengths
    return keys.view(np.uint64)


def _hash_to_slots(keys: np.ndarray) -> np.ndarray:
    return (keys @ _HASH_FACTORS >> 64 - _SLOT_BITS).view(np.int64)


def bounds_to_text_indices(offsets: np.ndarray) -> np.ndarray:
    """Map each word to the index of its text, given the texts' word offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
