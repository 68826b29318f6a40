"""Dense text features for the toxicity classifier."""

import re
import struct
from collections.abc import Mapping
from string import punctuation

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from cardveil.llm.tasks import flatten_binary_array
from cardveil.llm.words import WordCache, bounds_to_text_indices

# Common abusive English words by category. Terms in other languages are learned from the labels.
SEED_LEXICONS = {
    "insult": "clown disgusting dumb fool idiot imbecile jerk loser moron pathetic scum stupid trash ugly worthless",
    "profanity": "asshole bastard bitch bullshit crap damn fuck fucking shit",
    "threat": "destroy die hate hurt kill punch stab",
}

# Second-person words in English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself you're du dich dir dein deine euch tu toi ton vous votre tú usted eres"

FEATURES = (
    *(f"{category}_density" for category in SEED_LEXICONS),
    "second_person_density",
    "shouted_word_rate",
    "obfuscation_rate",
    "exclamation_rate",
    "punctuation_rate",
    "learned_word_density",
    "learned_stem_density",
    "strongest_word",
    "strongest_stem",
    "second_person_proximity",
)

# One bit flag for each of the first eight features, followed by the word's weights in the learned lexicon.
_WORD_DTYPE = np.dtype(
    [("flags", "u1"), ("word_weight", "<f4"), ("stem_weight", "<f4")]
)
_ABUSIVE = 0b111
_ADDRESSES = 8
_SHOUTED = 16
_OBFUSCATED = 32
_EXCLAIMS = 64
_PUNCTUATED = 128
_LEXICON_FLAGS = {
    word: 1 << bit
    for bit, words in enumerate([*SEED_LEXICONS.values(), SECOND_PERSON])
    for word in words.split()
}
_FLAG_BITS = np.arange(256)[:, None] >> np.arange(8) & 1

# Sliding window size in words. Abuse is measured in the densest window so that long texts do not dilute it.
_PASSAGE_WORDS = 100

_STEM_LENGTH = 5
_STRIP_CHARS = punctuation + "¡¿«»“”„‘’…"
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi", "*._-")
_OBFUSCATION_PATTERN = re.compile(
    r"[^\W\d_][013457@$!*]{1,3}[^\W\d_]|([^\W\d_])\1\1|^(?:[^\W\d_][._-]){3}"
)
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1{2,}")


def _read(word: str) -> tuple[str, int]:
    """Return a word's normalized term (lowercased, deobfuscated, outer punctuation stripped) and its bit flags."""
    stripped = word.strip(_STRIP_CHARS)
    term = stripped.lower()
    flags = (
        _SHOUTED * (len(stripped) > 1 and stripped.isupper())
        | _EXCLAIMS * ("!" in word)
        | _PUNCTUATED * (stripped != word)
    )
    if _OBFUSCATION_PATTERN.search(term):
        term = _REPEATED_CHAR_PATTERN.sub(r"\1", term.translate(_LEETSPEAK_TABLE))
        flags = flags | _OBFUSCATED
    return term, flags | _LEXICON_FLAGS.get(term, 0)


def _lexicon_keys(term: str) -> tuple[int, int]:
    """Hash a term and its stem into lookup keys for the learned lexicon."""
    return (
        xxh64_intdigest(term.encode()) >> 1,
        xxh64_intdigest(term[:_STEM_LENGTH].encode(), 1) >> 1,
    )


class LexiconKeyExtractor:
    """Extracts the distinct word and stem keys from each text."""

    def __init__(self):
        self._words = WordCache(
            lambda words: [
                struct.pack("<qq", *_lexicon_keys(_read(word)[0])) for word in words
            ]
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        keys, offsets = flatten_binary_array(self._words.describe_texts(texts), "<i8")
        return pa.array(
            [np.unique(text_keys) for text_keys in np.split(keys, offsets[1:-1])],
            pa.list_(pa.int64()),
        )


class Featurizer:
    """Computes ``FEATURES`` for each text, using a learned lexicon that maps keys to weights."""

    def __init__(self, lexicon: Mapping[int, float], cache_bytes: int = 64 << 20):
        self._lexicon = lexicon
        self._words = WordCache(
            lambda words: list(map(self._describe, words)), cache_bytes
        )

    def _describe(self, word: str) -> bytes:
        term, flags = _read(word)
        word_key, stem_key = _lexicon_keys(term)
        return struct.pack(
            "<Bff",
            flags,
            self._lexicon.get(word_key, 0),
            self._lexicon.get(stem_key, 0),
        )

    def __call__(self, texts: pa.Array) -> np.ndarray:
        words, offsets = flatten_binary_array(
            self._words.describe_texts(texts), _WORD_DTYPE
        )
        text_idx = bounds_to_text_indices(offsets)
        flags = words["flags"]
        weights = np.stack([words["word_weight"], words["stem_weight"]])
        flagged_idx = np.flatnonzero(flags)
        flag_counts = np.bincount(
            text_idx[flagged_idx] * 256 + flags[flagged_idx], minlength=len(texts) * 256
        )
        style_counts = (
            flag_counts.reshape(-1, 256) @ _FLAG_BITS[:, len(SEED_LEXICONS) :]
        )
        is_abusive = (flags & _ABUSIVE > 0) | (weights[0] > 0)
        return np.column_stack(
            [
                *(
                    _peak_density(flags >> bit & 1, text_idx, offsets)
                    for bit in range(len(SEED_LEXICONS))
                ),
                style_counts / np.diff(offsets)[:, None],
                *(
                    _peak_density(weight_row, text_idx, offsets)
                    for weight_row in weights
                ),
                np.maximum.reduceat(weights, offsets[:-1], axis=1).T,
                _proximity(
                    np.flatnonzero(is_abusive),
                    np.flatnonzero(flags & _ADDRESSES),
                    text_idx,
                ),
            ]
        )


def _peak_density(
    values: np.ndarray, text_idx: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each text's maximum sliding-window mean of word values; shorter texts form a single window."""
    starts = np.flatnonzero(values > 0)
    prefix_sums = np.concatenate([[0], values[starts].cumsum(dtype=np.float64)])
    ends = np.searchsorted(
        starts, np.minimum(starts + _PASSAGE_WORDS, offsets[text_idx[starts] + 1])
    )
    max_sums = np.zeros(len(offsets) - 1)
    np.maximum.at(max_sums, text_idx[starts], prefix_sums[ends] - prefix_sums[:-1])
    return max_sums / np.minimum(np.diff(offsets), _PASSAGE_WORDS)


def _proximity(
    abusive_idx: np.ndarray, second_person_idx: np.ndarray, text_idx: np.ndarray
) -> np.ndarray:
    """Return each text's inverse minimum distance between abusive and second-person words, or 0 if either is absent."""
    max_proximity = np.zeros(text_idx[-1] + 1)
    if len(second_person_idx):
        right = np.searchsorted(second_person_idx, abusive_idx)
        for nearest in (
            second_person_idx.take(right - 1, mode="clip"),
            second_person_idx.take(right, mode="clip"),
        ):
            proximity = (text_idx[nearest] == text_idx[abusive_idx]) / np.maximum(
                np.abs(nearest - abusive_idx), 1
            )
            np.maximum.at(max_proximity, text_idx[abusive_idx], proximity)
    return max_proximity
