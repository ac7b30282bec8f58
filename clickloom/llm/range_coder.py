"""An adaptive context-mixing range coder for blocks of token ids.

Every block starts from an empty model and can be decoded independently. Coding a block is sequential, so the work
is vectorized across blocks, with one array element (lane) per block. All arithmetic is integer-valued.

Frame layout, little-endian: CRC-32 of the body, CRC-32 of the ids, id count, alphabet size in bytes, the alphabet
(delta-encoded distinct ids, with 255 as a continuation byte) and the code words.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Sequence
from functools import partial

import numpy as np

from clickloom.llm.arrays import TOKEN_ID, lengths_to_bounds, run_bounds

BLOCK_IDS = 4096
ID_LIMIT = 1 << 24

_HEADER = "<IHI"
_CHECKSUM_BYTES = 4
_HEADER_BYTES = struct.calcsize(_HEADER)

# NumPy converts Python scalars on every operation, which costs as much as the operation itself. Constants used in
# the hot loop are therefore stored as 0-d arrays.
_int32 = partial(np.array, dtype=np.int32)
_int64 = partial(np.array, dtype=np.int64)

# The mixed probabilities sum to at most _TOTAL: a 12-bit weight times a 16-bit probability.
_TOTAL_BITS, _TOTAL = _int64(28), _int32(1 << 28)
# When the range falls below _LEAST_RANGE, the coder renormalizes by shifting out one word.
_RANGE_BITS = 31
_LEAST_RANGE = _int64(1 << 31)
_WORD_BITS = _int64(32)

# Each id moves 1/32 of the weight to the order that predicted it. The reward is sized to keep order 0's weight nonzero.
_RATE_BITS = _int32(5)
_BOTH_DECAYS = _int32(0x07FF07FF)
_REWARD = 125
_ORDER2_SLOTS = 512
_ORDER2_MASK = _int32(511)
_ORDER2_STIR = _int32(797)
_RECOUNT_POSITIONS = (128, 512, 1536)

_HALF_BITS = _int32(16)
_LOW_HALF = _int32(0xFFFF)
_HIGH_HALF = _int32(~0xFFFF)
_CONFIDENCE_BITS = _int32(4)
_CONFIDENCES = _int32(0b1111)
_DISAGREEMENT = _int32(0b10000)
_ONE = _int32(1)
_SIGN_BIT = _int32(31)
_SPARE_SHARE_BITS = _int32(2)
_LANES_PER_STRIP = 32


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation."""


def encode_blocks(blocks: Sequence[np.ndarray]) -> list[bytes]:
    """Compress blocks of 1 to ``BLOCK_IDS`` ids below ``ID_LIMIT``."""
    alphabets, symbols = _to_symbols(blocks)
    lengths = np.array([len(block) for block in blocks])
    lanes_by_length = {
        length: np.flatnonzero(lengths == length) for length in set(lengths.tolist())
    }
    model = _MixtureModel(alphabets, symbols)
    encoder = _Encoder(len(blocks))
    for step, symbol in enumerate(symbols):
        model.predict(step)
        encoder.narrow(*model.learn(symbol))
        if step + 1 in lanes_by_length:
            encoder.finish(lanes_by_length[step + 1])
    return [_build_frame(*parts) for parts in zip(blocks, alphabets, encoder.words())]


def decode_blocks(frames: Sequence[bytes]) -> list[np.ndarray]:
    """Decompress frames into blocks of ids. Raise ``CorruptBlockError`` on a checksum mismatch."""
    checksums, lengths, alphabets, words = zip(*map(_parse_frame, frames))
    symbols = np.zeros((max(lengths), len(frames)), np.int16)
    model = _MixtureModel(alphabets, symbols)
    decoder = _Decoder(words)
    for step in range(len(symbols)):
        model.predict(step)
        symbols[step] = symbol = model.symbol_at(decoder.point())
        decoder.narrow(*model.learn(symbol))
    blocks = [
        alphabet.take(row[:length])
        for alphabet, row, length in zip(
            alphabets, _transpose_blocked(symbols), lengths
        )
    ]
    if tuple(map(zlib.crc32, blocks)) != checksums:
        raise CorruptBlockError("decoded ids do not match their checksum")
    return blocks


class _MixtureModel:
    """A weighted mixture of three context models that predicts each block's next symbol.

    Order 0 uses the symbol frequencies seen so far. Orders 1 and 2 predict the symbol that last followed the same one-
    or two-symbol context, with a confidence that counts consecutive occurrences and saturates at 3. The weights are
    learned separately for every combination of the two confidences and whether the orders agree.

    Memory access is the bottleneck, so the state is laid out for cache locality. Each symbol has two adjacent cells:
    its order-0 interval (start, count) and its order-1 prediction. A prediction packs the start of its symbol's
    interval, the symbol and the confidence, with a separate two-bit field for each order. The order-2 predictions
    are stored after those cells, hashed by context.
    """

    def __init__(self, alphabets: Sequence[np.ndarray], history: np.ndarray) -> None:
        lanes = np.arange(len(alphabets))
        self._history, self._counted = history, 0
        self._sizes = np.array([len(alphabet) for alphabet in alphabets])
        self._bounds = lengths_to_bounds(self._sizes)
        self._counts = np.ones(self._bounds[-1], np.int32)
        self._symbols = (
            np.arange(len(self._counts)) - np.repeat(self._bounds[:-1], self._sizes)
        ).astype(np.int16)

        def repeat_per_lane(order1: int, order2: int) -> np.ndarray:
            return np.repeat(_int32([[order1], [order2]]), len(lanes), axis=1)

        self._cells = np.full(
            2 * len(self._counts) + len(lanes) * _ORDER2_SLOTS, 0, np.int32
        )
        self._first_cell, self._first_slot = (
            2 * self._bounds[:-1],
            2 * len(self._counts) + lanes * _ORDER2_SLOTS,
        )
        self._slots = self._first_slots = np.stack(
            [self._first_cell + 1, self._first_slot]
        )
        self._contexts = repeat_per_lane(0, 0)
        self._masses = repeat_per_lane(0, 0)
        self._nothing = repeat_per_lane(0, 0)
        self._least_confidence = repeat_per_lane(1, 1 << 2)
        self._most_added = repeat_per_lane(2, 2 << 2)
        self._rewards = repeat_per_lane(_REWARD, _REWARD << 16)
        self._tie_break = repeat_per_lane(0, 1)
        self._previous = np.zeros(len(lanes), np.int32)

        _, order2_confidence, order1_confidence = np.indices(
            (2, 4, 4), np.int32
        ).reshape(3, -1)
        self._weights = np.tile(
            (order2_confidence << 16 | order1_confidence) << 8, len(lanes)
        )
        self._first_case = _int32(lanes * len(order1_confidence))

    def predict(self, step: int) -> None:
        """Compute the distribution of the symbol at ``step``."""
        if step == 0 or step in _RECOUNT_POSITIONS:
            self._recount(step)
        self._forecasts = predictions = self._cells.take(self._slots, mode="wrap")
        self._named = predictions >> _HALF_BITS
        diff_bits = predictions[0] ^ predictions[1]
        weight_index = np.minimum(diff_bits, diff_bits & _CONFIDENCES | _DISAGREEMENT)
        self._case = (self._first_case + weight_index).astype(np.intp)
        self._both = self._weights[self._case]
        order1_mass = np.left_shift(self._both, _HALF_BITS, self._masses[0])
        order2_mass = np.bitwise_and(self._both, _HIGH_HALF, self._masses[1])
        self._unit = (
            _TOTAL - order1_mass - order2_mass >> _HALF_BITS
        ) * self._share >> _SPARE_SHARE_BITS

    def symbol_at(self, point: np.ndarray) -> np.ndarray:
        """Return the symbol whose interval contains ``point`` by subtracting the two predictions' probability mass."""
        if self._symbol_of_count is None:
            self._symbol_of_count = np.repeat(self._symbols, self._counts)
        earlier_mask = self._named - self._named[::-1] - self._tie_break >> _SIGN_BIT
        starts = self._named * self._unit + (self._masses & earlier_mask)[::-1]
        mass_before = np.minimum(
            np.maximum(point - starts, self._nothing), self._masses
        )
        cumulative_count = (point - mass_before[0] - mass_before[1]).astype(
            np.float64
        ) / self._unit.astype(np.float64)
        index = self._first_count + np.minimum(
            cumulative_count.astype(np.int32), self._last_count
        )
        return self._symbol_of_count[index.astype(np.intp)]

    def learn(self, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of the symbol's predicted interval, and update the model with the symbol."""
        symbol = symbol.astype(np.int32)
        cell_offsets = np.add(symbol, symbol, self._contexts[0])
        np.bitwise_and(
            self._previous * _ORDER2_STIR + symbol, _ORDER2_MASK, self._contexts[1]
        )
        interval = self._cells[self._first_cell + cell_offsets.astype(np.intp)]
        cumulative_count = interval >> _HALF_BITS
        distance = self._named - cumulative_count
        # Represent conditions as all-ones or all-zeros bitmasks to keep every operation in one integer dtype.
        earlier_mask = distance >> _SIGN_BIT
        hit_mask = distance - _ONE >> _SIGN_BIT ^ earlier_mask
        mass_before = self._masses & earlier_mask
        hit_mass = self._masses & hit_mask
        rewards = self._rewards & hit_mask
        start = cumulative_count * self._unit + mass_before[0] + mass_before[1]
        width = (interval & _LOW_HALF) * self._unit + hit_mass[0] + hit_mass[1]

        decayed = self._both - (self._both >> _RATE_BITS & _BOTH_DECAYS)
        self._weights[self._case] = decayed + np.maximum(rewards[0], rewards[1])
        confidence = self._least_confidence + np.minimum(
            self._forecasts & _CONFIDENCES, self._most_added & hit_mask
        )
        self._cells[self._slots.ravel()] = (
            interval & _HIGH_HALF | symbol << _CONFIDENCE_BITS | confidence
        ).ravel()
        self._slots, self._previous = (
            self._first_slots + self._contexts.astype(np.intp),
            symbol,
        )
        return start.astype(np.int64), width.astype(np.int64)

    def _recount(self, step: int) -> None:
        """Rebuild the order-0 frequency tables. Doing so only a few times per block allows constant-time lookups."""
        totals = (self._sizes + step).astype(np.int32)
        self._first_count, self._last_count = (
            _int32(lengths_to_bounds(totals)[:-1]),
            totals - 1,
        )
        self._share = (1 << _HALF_BITS + _SPARE_SHARE_BITS) // totals
        for lane in range(0, len(totals), _LANES_PER_STRIP):
            self._recount_strip(slice(lane, lane + _LANES_PER_STRIP), step)
        self._counted, self._symbol_of_count = step, None

    def _recount_strip(self, lanes: slice, step: int) -> None:
        sizes = self._sizes[lanes]
        base = self._bounds[lanes.start]
        lane_offsets = lengths_to_bounds(sizes)[:-1]
        counts = self._counts[base : base + sizes.sum()]
        counts += np.bincount(
            (self._history[self._counted : step, lanes] + lane_offsets).ravel(),
            minlength=len(counts),
        )
        cumulative_counts = counts.cumsum(dtype=np.int32) - counts
        starts = (
            cumulative_counts - np.repeat(cumulative_counts[lane_offsets], sizes)
            << _HALF_BITS
        )
        intervals, order1 = (
            self._cells[2 * base : 2 * (base + len(counts))].reshape(-1, 2).T
        )
        order2 = self._cells[self._first_slot[lanes.start] :][
            : len(sizes) * _ORDER2_SLOTS
        ].reshape(len(sizes), -1)
        intervals[:] = starts | counts
        for predictions, offsets in (
            (order1, np.repeat(lane_offsets, sizes)),
            (order2, lane_offsets[:, None]),
        ):
            predictions &= _LOW_HALF
            predictions |= starts.take(offsets + (predictions >> _CONFIDENCE_BITS))


class _Encoder:
    """A range encoder with one interval per block. Words are emitted with their carry, which is propagated last."""

    def __init__(self, num_lanes: int) -> None:
        self._low = np.zeros(num_lanes, np.int64)
        self._range = np.full(num_lanes, np.iinfo(np.int64).max)
        self._open = np.ones(num_lanes, bool)
        self._lanes, self._words = [], []

    def narrow(self, start: np.ndarray, width: np.ndarray) -> None:
        unit = self._range >> _TOTAL_BITS
        self._low += unit * start
        self._range = unit * width
        self._shift(((self._range < _LEAST_RANGE) & self._open).nonzero()[0])

    def finish(self, lanes: np.ndarray) -> None:
        self._shift(lanes)
        self._shift(lanes)
        self._open[lanes] = False

    def words(self) -> list[np.ndarray]:
        lanes = np.concatenate(self._lanes)
        words = np.concatenate(self._words).view(np.uint64)[
            np.argsort(lanes, kind="stable")
        ]
        words >>= _RANGE_BITS
        carry = 1 << int(_WORD_BITS)
        carry_indices = np.flatnonzero(words >= carry)
        while len(carry_indices):
            words[carry_indices] -= carry
            words[carry_indices - 1] += 1
            carry_indices = carry_indices[words[carry_indices - 1] >= carry] - 1
        return np.split(words.astype("<u4"), np.cumsum(np.bincount(lanes))[:-1])

    def _shift(self, lanes: np.ndarray) -> None:
        low = self._low[lanes]
        self._lanes.append(lanes.astype(np.min_scalar_type(len(self._low))))
        self._words.append(low)
        self._low[lanes] = (low & (1 << _RANGE_BITS) - 1) << _WORD_BITS
        self._range[lanes] <<= _WORD_BITS


class _Decoder:
    """A range decoder that mirrors the encoder's intervals. Symbols past the end of a short block are discarded."""

    def __init__(self, blocks: Sequence[np.ndarray]) -> None:
        words = np.concatenate(blocks)
        # The coder's window is 63 bits wide, so input words are offset by one bit.
        self._feed = words[:-1] << _RANGE_BITS | words[1:] >> 1
        starts = lengths_to_bounds([len(block) for block in blocks])[:-1]
        self._code = (
            words[starts].astype(np.int64) << _RANGE_BITS | words[starts + 1] >> 1
        )
        self._next = starts + 1
        self._last_point = _int32(_TOTAL - 1)
        self._range = np.full(len(blocks), np.iinfo(np.int64).max)

    def point(self) -> np.ndarray:
        self._unit = self._range >> _TOTAL_BITS
        return (self._code.view(np.uint64) // self._unit.view(np.uint64)).astype(
            np.int32
        ) & self._last_point

    def narrow(self, start: np.ndarray, width: np.ndarray) -> None:
        self._code -= self._unit * start
        self._range = self._unit * width
        lanes = (self._range < _LEAST_RANGE).nonzero()[0]
        positions = self._next[lanes]
        self._code[lanes] = self._code[lanes] << _WORD_BITS | self._feed.take(
            positions, mode="clip"
        )
        self._range[lanes] <<= _WORD_BITS
        self._next[lanes] = positions + 1


def _to_symbols(blocks: Sequence[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Dictionary-encode the blocks, returning each block's distinct ids and one column of indices per block."""
    alphabets = [ids[run_bounds(ids)[:-1]] for ids in map(np.sort, blocks)]
    max_id = max(int(alphabet[-1]) for alphabet in alphabets)
    max_length = max(map(len, blocks))
    if max_id >= ID_LIMIT or max_length > BLOCK_IDS:
        raise ValueError(
            f"a block holds at most {BLOCK_IDS} ids, each below {ID_LIMIT}"
        )
    id_to_symbol = np.empty(max_id + 1, np.int16)
    indices = np.arange(max_length, dtype=np.int16)
    symbols = np.zeros((len(blocks), max_length), np.int16)
    for row, block, alphabet in zip(symbols, blocks, alphabets):
        id_to_symbol[alphabet] = indices[: len(alphabet)]
        row[: len(block)] = id_to_symbol.take(block)
    return alphabets, _transpose_blocked(symbols)


def _transpose_blocked(matrix: np.ndarray) -> np.ndarray:
    """Transpose a matrix in strips that fit in the CPU cache."""
    transposed = np.empty(matrix.shape[::-1], matrix.dtype)
    for row in range(0, len(matrix), _LANES_PER_STRIP):
        transposed[:, row : row + _LANES_PER_STRIP] = matrix[
            row : row + _LANES_PER_STRIP
        ].T
    return transposed


def _build_frame(block: np.ndarray, alphabet: np.ndarray, words: np.ndarray) -> bytes:
    deltas = alphabet.astype(np.int64)
    deltas[1:] -= alphabet[:-1]
    ends = (deltas // 255 + 1).cumsum()
    encoded_alphabet = np.full(ends[-1], 255, np.uint8)
    encoded_alphabet[ends - 1] = deltas % 255
    checksum = zlib.crc32(np.ascontiguousarray(block, TOKEN_ID))
    body = (
        struct.pack(_HEADER, checksum, len(block), len(encoded_alphabet))
        + encoded_alphabet.tobytes()
        + words.tobytes()
    )
    return zlib.crc32(body).to_bytes(_CHECKSUM_BYTES, "little") + body


def _parse_frame(frame: bytes) -> tuple[int, int, np.ndarray, np.ndarray]:
    body = memoryview(frame)[_CHECKSUM_BYTES:]
    if len(body) < _HEADER_BYTES or zlib.crc32(body) != int.from_bytes(
        frame[:_CHECKSUM_BYTES], "little"
    ):
        raise CorruptBlockError("stored bytes do not match their checksum")
    checksum, length, alphabet_bytes = struct.unpack_from(_HEADER, body)
    encoded_alphabet = np.frombuffer(body, np.uint8, alphabet_bytes, _HEADER_BYTES)
    alphabet = encoded_alphabet.cumsum(dtype=TOKEN_ID)[encoded_alphabet != 255]
    return (
        checksum,
        length,
        alphabet,
        np.frombuffer(body, "<u4", offset=_HEADER_BYTES + alphabet_bytes),
    )
