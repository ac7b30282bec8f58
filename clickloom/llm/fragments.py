"""Split a batch of texts into word-sized fragments so that each distinct fragment is processed only once."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from clickloom.llm.arrays import RaggedArray, lengths_to_bounds, row_ranges

# Maximum bytes of text per fragment dictionary, and maximum number of values per array operation.
DICTIONARY_BYTES = 40 << 20
_STEP = 1 << 18

_ALPHANUMERIC = set((string.ascii_letters + string.digits).encode())
_VISIBLE = set(range(0x21, 0x7F))
# UTF-8 lead bytes of non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = {0xC2, 0xE1, 0xE2, 0xE3}

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def build_boundary_table(*rules: tuple[Iterable[int], Iterable[int]]) -> np.ndarray:
    """Build a lookup table that flags each byte pair split by a (bytes before, bytes after) rule."""
    table = np.zeros((256, 256), bool)
    for before, after in rules:
        table[np.ix_(list(before), list(after))] = True
    return table.ravel()


# Boundaries that no run of letters, digits, symbols or whitespace can span, even with a leading space.
WORD_BOUNDARIES = build_boundary_table(
    (_ALPHANUMERIC, set(range(0x80)) - _ALPHANUMERIC),
    (_VISIBLE, b" \t\n\r"),
)
_WORD_START_BYTES = np.isin(
    np.arange(256), [*_VISIBLE, *(set(range(0xC2, 0xF5)) - _MULTIBYTE_SPACE_LEAD_BYTES)]
)
# Boundaries at the start of a run of spaces.
SPACE_BOUNDARIES = build_boundary_table((set(range(256)) - {0x20}, b" "))


def word_cuts(data: np.ndarray) -> np.ndarray:
    """Return offsets at which a BPE pre-tokenizer always splits, regardless of the bytes surrounding ``data``."""
    is_boundary = _lookup_boundaries(data, WORD_BOUNDARIES)
    ambiguous_idx = np.flatnonzero((data[1:-1] == 0x20) & ~is_boundary[:-1])
    is_boundary[ambiguous_idx] = _WORD_START_BYTES[data[ambiguous_idx + 2]]
    return np.flatnonzero(is_boundary) + 1


def space_cuts(data: np.ndarray) -> np.ndarray:
    """Return the offsets at which a run of spaces begins."""
    return np.flatnonzero(_lookup_boundaries(data, SPACE_BOUNDARIES)) + 1


def _lookup_boundaries(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table.take(data[:-1].astype(np.uint16) << 8 | data[1:])


class Fragments(NamedTuple):
    """Dictionary-encoded texts: the ``distinct`` fragments and, per text, a row of ``codes`` that index them."""

    distinct: pa.BinaryArray
    codes: RaggedArray

    @classmethod
    def of(cls, texts: pa.Array, find_boundaries=word_cuts) -> Fragments:
        text_bytes = RaggedArray.of(texts)
        chunks, counts = [], []
        for start, end in row_ranges(text_bytes.bounds, _STEP):
            data, bounds = text_bytes.part(start, end)
            splits = np.zeros(len(data) + 1, bool)
            splits[find_boundaries(data)] = splits[bounds] = True
            splits = np.flatnonzero(splits)
            chunks.append(RaggedArray(data, splits).to_binary())
            counts.append(np.diff(np.searchsorted(splits, bounds)))
        encoded = pa.chunked_array(chunks).dictionary_encode().combine_chunks()
        return cls(
            encoded.dictionary,
            RaggedArray(
                encoded.indices.to_numpy(), lengths_to_bounds(np.concatenate(counts))
            ),
        )

    def parts(self) -> Iterator[tuple[slice, RaggedArray]]:
        """Yield the row slice and fragment codes for each chunk of rows."""
        for start, end in row_ranges(self.codes.bounds, _STEP):
            yield slice(start, end), self.codes.part(start, end)

    def in_byte_order(self) -> Fragments:
        """Sort the distinct fragments so that those with a common prefix are adjacent."""
        order = pc.sort_indices(self.distinct).to_numpy()
        new_codes = np.empty(len(order), np.int32)
        new_codes[order] = np.arange(len(order))
        return Fragments(
            self.distinct.take(order),
            RaggedArray(new_codes[self.codes.values], self.codes.bounds),
        )

    def pages(self) -> Iterator[pa.BinaryArray]:
        """Yield the distinct fragments in order, in chunks of bounded size."""
        if len(self.distinct):
            for start, end in row_ranges(RaggedArray.of(self.distinct).bounds, _STEP):
                yield self.distinct[start:end]


def word_hashes(texts: pa.Array) -> RaggedArray:
    """Return 64-bit hashes of each text's words, after lowercasing A-Z and splitting on ASCII whitespace."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = words.flatten().dictionary_encode()
    distinct = encoded.dictionary.cast(pa.binary())
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct.to_numpy(False)),
        np.uint64,
        len(distinct),
    )
    codes = encoded.indices.to_numpy()
    is_nonempty = codes != distinct.index(b"").as_py()
    return RaggedArray(
        hashes[codes[is_nonempty]],
        lengths_to_bounds(is_nonempty)[words.offsets.to_numpy()],
    )


def extend_hash(hashes: np.ndarray, next_word_hashes: np.ndarray) -> np.ndarray:
    """Combine the hash of each word sequence with the hash of its next word."""
    mixed = hashes * _GOLDEN_RATIO
    return (mixed ^ (mixed >> np.uint64(29))) + next_word_hashes
