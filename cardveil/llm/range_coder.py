"""An adaptive context-mixing range coder for blocks of token ids.

Three models predict each id: the id frequencies so far (order 0), and the most recent successor of the previous
id (order 1) and of the previous two (order 2). The coder uses their mixture. Mixing weights are learned online,
separately for each state: the hit streaks of the two predictions and whether the predictions agree.

Every block starts with empty models, so it can be decoded independently. This also lets NumPy vectorise over
thousands of blocks: each is a *lane* of the arrays below, and a step codes one id per block. All arithmetic is exact.
Within a block, ids are mapped to *symbols*: their indices in the sorted list of the block's distinct ids.
"""

from collections.abc import Sequence

import numpy as np

BLOCK_LENGTH = 4096

# Probabilities are multiples of 2 ** -18. Enough mass is reserved for order 0 to keep every symbol's above zero.
_PRECISION = 18
_MAX_PREDICTED_FREQUENCY = (1 << _PRECISION) - 2 * BLOCK_LENGTH
_MAX_STREAK = 3
_NUM_STATES = 2 * (_MAX_STREAK + 1) ** 2

# Symbol pairs are hashed into this many slots, which keeps the tables of all lanes in the CPU cache.
_PAIR_SLOTS, _PAIR_FACTOR = 1024, 421

# Once per period, the weights move towards their models' hit rates with a learning rate of 2 ** -shift.
_LEARNING_PERIOD, _LEARNING_SHIFT = 5, 4

# Before each of these steps, the order-0 counts are updated with the symbols seen since the last update.
_RECOUNT_STEPS = frozenset({0, 128, 512, 1280, 2560})

# The range is renormalised by one word when it gets too narrow. Within 53 bits, floating-point division is exact.
_FULL_RANGE = 1 << 53
_LEAST_RANGE = 1 << 21
_WORD_BITS = 32


class _ContextMixer:
    """Context models for all lanes. Each step calls ``predict``, ``locate`` (decoding only), and then ``observe``.

    In two-row arrays, row 0 is the order-1 model and row 1 is the order-2 model.
    """

    def __init__(self, symbols: np.ndarray, alphabet_sizes: np.ndarray):
        lanes = np.arange(len(alphabet_sizes))
        self._sizes = alphabet_sizes
        self._symbols, self._counted = symbols, 0
        self._counts = np.ones(alphabet_sizes.sum(), np.int32)
        self._row, pair_offset = alphabet_sizes.cumsum() - alphabet_sizes, 4 * len(
            self._counts
        )
        self._pair_row = pair_offset + lanes * _PAIR_SLOTS
        # Each context's entry packs its most recent successor in the high bits and its streak in the low two bits.
        # A symbol's order-0 interval is stored next to its successor, so one memory access fetches both.
        self._followers = np.zeros(pair_offset + len(lanes) * _PAIR_SLOTS, np.int16)
        self._shares = self._followers[:pair_offset].view(np.int32)[1::2]
        self._slots = np.stack([self._row << 2, self._pair_row])
        self._previous = np.zeros(len(lanes), np.int16)
        states = np.tile(np.arange(_NUM_STATES, dtype=np.int32), len(lanes))
        self._state_row = lanes * _NUM_STATES
        self._weights_by_state = np.stack([states & 3, states >> 2 & 3]) ** 2 * (
            _MAX_PREDICTED_FREQUENCY // 24
        )

    def predict(self, step: int) -> None:
        if step in _RECOUNT_STEPS:
            self._recount(step)
        entries = self._followers[self._slots]
        self._guesses, self._streaks = predicted, streaks = entries >> 2, entries & 3
        self._state = self._state_row + (
            streaks[0]
            + (streaks[1] << 2)
            + (predicted[0] == predicted[1]) * np.int16(16)
        )
        self._weights = weights = self._weights_by_state.take(self._state, axis=1)
        self._per_count = (
            ((1 << _PRECISION) - weights[0] - weights[1]) / self._totals
        ).astype(np.int32)

    def _recount(self, step: int) -> None:
        seen_indices = np.add(
            self._symbols[self._counted : step].T, self._row[:, None], order="C"
        )
        self._counts += np.bincount(seen_indices.ravel(), minlength=len(self._counts))
        self._counted, self._totals, self._owners = (
            step,
            self._sizes + float(step),
            None,
        )
        cum_counts = self._counts.cumsum(dtype=np.int32) - self._counts
        self._owner_row = cum_counts[self._row].astype(np.intp)
        self._shares[:] = (
            cum_counts - cum_counts[self._row].repeat(self._sizes) << 16 | self._counts
        )

    def locate(self, target: np.ndarray) -> np.ndarray:
        """Find the symbol whose interval contains ``target``: subtract both predictions' mass, then look up order 0."""
        if self._owners is None:
            symbols = np.arange(len(self._counts)) - self._row.repeat(self._sizes)
            self._owners = symbols.astype(np.int16).repeat(self._counts)
        predicted, weights = self._guesses, self._weights
        offsets = target - (self._shares[self._row + predicted] >> 16) * self._per_count
        offsets[0] -= weights[1] * (predicted[1] < predicted[0])
        offsets[1] -= weights[0] * (predicted[0] <= predicted[1])
        mass = np.minimum(np.maximum(offsets, 0, out=offsets), weights, out=offsets)
        return self._owners.take(
            self._owner_row
            + ((target - mass[0] - mass[1]) / self._per_count).astype(np.intp)
        )

    def observe(self, step: int, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute the start and width of the symbol's interval in the mixed distribution, then update the models."""
        index = self._row + symbol
        weights = self._weights
        hits = self._guesses == symbol
        packed_interval = self._shares[index]
        mass_below = weights * (self._guesses < symbol)
        hit_mass = weights * hits
        start = (
            (packed_interval >> 16) * self._per_count + mass_below[0] + mass_below[1]
        )
        width = (packed_interval & 0xFFFF) * self._per_count + hit_mass[0] + hit_mass[1]

        self._followers[self._slots] = np.minimum(
            self._streaks, hits * np.int16(_MAX_STREAK - 1)
        ) + (symbol << 2 | 1)
        np.left_shift(index, 2, out=self._slots[0])
        np.add(
            self._pair_row,
            self._previous * _PAIR_FACTOR + symbol & _PAIR_SLOTS - 1,
            out=self._slots[1],
        )
        self._previous = symbol
        if step % _LEARNING_PERIOD == 0:
            # When both predictions hit, credit only order 2 so the combined weight stays within its limit.
            hits[0] &= ~hits[1]
            new_weights = weights + (
                np.int32(_MAX_PREDICTED_FREQUENCY) * hits - weights >> _LEARNING_SHIFT
            )
            for state_weights, row in zip(
                self._weights_by_state, new_weights, strict=True
            ):
                state_weights[self._state] = row
        return start, width


def encode(blocks: Sequence[np.ndarray], alphabet_sizes: Sequence[int]) -> list[bytes]:
    """Encode each block of 1 to ``BLOCK_LENGTH`` symbols as bytes."""
    num_lanes = len(blocks)
    lengths = np.array([len(block) for block in blocks])
    max_length = int(lengths.max())
    min_length = int(lengths.min())
    padded = np.zeros((num_lanes, max_length), np.int16)
    for row, block in zip(padded, blocks, strict=True):
        row[: len(block)] = block
    symbols = np.ascontiguousarray(padded.T)
    mixer = _ContextMixer(symbols, np.array(alphabet_sizes))

    # Store the full sum added to the lower bound between renormalisations, and propagate carries at the end.
    capacity = max_length * _PRECISION // _WORD_BITS + 3
    sums = np.zeros(num_lanes * capacity, np.int64)
    lane_starts = np.arange(num_lanes) * capacity
    low = np.zeros(num_lanes, np.int64)
    range_size = np.full(num_lanes, _FULL_RANGE)
    cursor = lane_starts.copy()
    for step in range(max_length):
        mixer.predict(step)
        start, width = mixer.observe(step, symbols[step])
        scale = range_size >> _PRECISION
        low += scale * start
        range_size = scale * width
        if step >= min_length:
            # Finished lanes are padded with symbol 0, which leaves their lower bound unchanged.
            range_size[lengths <= step] = _FULL_RANGE
        renorm_lanes = (range_size < _LEAST_RANGE).nonzero()[0]
        positions = cursor[renorm_lanes]
        sums[positions], cursor[renorm_lanes], low[renorm_lanes] = (
            low[renorm_lanes],
            positions + 1,
            0,
        )
        range_size[renorm_lanes] <<= _WORD_BITS
    sums[cursor] = low
    return [
        _propagate_carries(sums[start : last + 1])
        for start, last in zip(lane_starts, cursor, strict=True)
    ]


def _propagate_carries(sums: np.ndarray) -> bytes:
    upper, lower = (
        int.from_bytes(half.astype(">u4").tobytes())
        for half in (sums >> _WORD_BITS, sums)
    )
    return ((upper << _WORD_BITS) + lower).to_bytes(4 * len(sums) + 4)


def decode(
    encoded_blocks: Sequence[bytes],
    lengths: Sequence[int],
    alphabet_sizes: Sequence[int],
) -> list[np.ndarray]:
    """Decode the symbols of each block, given its encoded bytes, length and alphabet size."""
    block_lengths = np.array(lengths)
    max_length = int(block_lengths.max())
    min_length = int(block_lengths.min())
    words = np.frombuffer(b"".join(encoded_blocks), ">u4").astype(np.uint32)
    cursor = np.cumsum([0, *(len(block) // 4 for block in encoded_blocks[:-1])]) + 2
    offset = words[cursor - 2].astype(np.int64) << _WORD_BITS | words[cursor - 1]
    range_size = np.full(len(encoded_blocks), _FULL_RANGE)
    symbols = np.zeros((max_length, len(encoded_blocks)), np.int16)
    mixer = _ContextMixer(symbols, np.array(alphabet_sizes))

    for step in range(max_length):
        if step >= min_length:
            finished = block_lengths <= step
            offset[finished], range_size[finished] = 0, _FULL_RANGE
        mixer.predict(step)
        scale = range_size >> _PRECISION
        symbols[step] = symbol = mixer.locate((offset / scale).astype(np.int32))
        start, width = mixer.observe(step, symbol)
        offset -= scale * start
        range_size = scale * width
        renorm_lanes = (range_size < _LEAST_RANGE).nonzero()[0]
        positions = cursor[renorm_lanes]
        offset[renorm_lanes] = offset[renorm_lanes] << _WORD_BITS | words.take(
            positions
        )
        range_size[renorm_lanes] <<= _WORD_BITS
        cursor[renorm_lanes] = positions + 1
    return [
        row[:length]
        for row, length in zip(np.ascontiguousarray(symbols.T), lengths, strict=True)
    ]
