"""Byte-level BPE by dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair re-encodes to itself. Of all
tokens ending at a given byte, exactly one is therefore compatible with the last token of the preceding prefix.
Storing that token per prefix gives the encoding of every prefix, so bytes can be appended, or a suffix replaced,
without reprocessing earlier bytes. The ids match those from merging pairs by rank, as tiktoken does.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator, Sequence
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from clickloom.llm.arrays import TOKEN_ID, RaggedArray, lengths_to_bounds, iter_chunks
from clickloom.llm.fragments import DICTIONARY_BYTES, Fragments, word_cuts
from clickloom.llm.tables import select_texts, sanitize_text
from clickloom.llm.vocabulary import AhoCorasickState

# Pre-tokenizer for byte-level vocabularies: matches contractions and runs of letters, digits, symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_RANK = 1 << 32
_PAIR_CACHE_SIZE = 1 << 18
_DECODE_BYTES = 4 << 20


class BytePairTokenizer:
    """Encodes and decodes DataFrames using the merge ranks in a ``.tiktoken`` file.

    Every input row produces an output row, even if its ``doc_id`` is duplicated or null. ``ids`` is a binary column of
    little-endian 32-bit integers. The ``_batches`` methods run the same steps on Arrow batches, to chain in one task.
    """

    def __init__(self, ranks_path: str) -> None:
        self._listing = Path(ranks_path).read_bytes()

    def __getstate__(self) -> dict:
        return {"_listing": self._listing}

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and token ``ids``. There are no special tokens, and null or empty text produces no ids.

        Runs in time linear in the text length, regardless of word length.
        """
        return select_texts(docs).mapInArrow(
            self.encode_batches, "doc_id long, ids binary"
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``ids`` and the ``decoded`` bytes. Null ids are treated as empty; unknown ids raise."""
        return _select_token_ids(encoded_df).mapInArrow(
            self.decode_batches, "doc_id long, ids binary, decoded binary"
        )

    def reencode(self, edited_df: DataFrame) -> DataFrame:
        """Incrementally ``encode`` rows that contain an updated ``text`` and the ``ids`` of its previous version.

        Only words from the first to the last changed byte are encoded; for an append, the last word and any new ones.
        """
        df = _select_token_ids(edited_df, sanitize_text().alias("text"))
        return df.mapInArrow(self.reencode_batches, "doc_id long, ids binary")

    def encode_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches, "text", DICTIONARY_BYTES):
            for row_slice, ids in self._coder.encode(batch["text"]):
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "ids": ids.to_binary()}
                )

    def decode_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches, "ids", _DECODE_BYTES):
            yield batch.append_column(
                "decoded",
                self._coder.decode(RaggedArray.of(batch["ids"], TOKEN_ID)).to_binary(),
            )

    def reencode_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches, "text", _DECODE_BYTES):
            ids = self._coder.reencode(
                RaggedArray.of(batch["ids"], TOKEN_ID), batch["text"]
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    @cached_property
    def _coder(self) -> BytePairCoder:
        return BytePairCoder(self._listing)


class BytePairCoder:
    """Lookup tables for one vocabulary, built in each task from the contents of a ``.tiktoken`` file."""

    def __init__(self, ranks_data: bytes) -> None:
        fields = ranks_data.split()
        self.ranks = dict(
            zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]))
        )
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self._tokens[rank] = token
        self._table = RaggedArray.of(pa.array(self._tokens, pa.binary()))
        self._history = lru_cache(None)(self._merge_history)
        self.may_follow = lru_cache(_PAIR_CACHE_SIZE)(self._may_follow)

    @cached_property
    def start(self) -> AhoCorasickState:
        return AhoCorasickState.start(self.ranks)

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, RaggedArray]]:
        """Encode each distinct word once, in byte order so that the prefix shared with the previous word is reused."""
        fragments = Fragments.of(texts).in_byte_order()
        prefixes = PrefixTable(self)
        split = regex.compile(SPLIT_PATTERN).findall
        get_rank = self.ranks.get
        ids, bounds = array("I"), array("q", [0])
        for page in fragments.pages():
            for fragment in page.view(pa.string()).to_numpy(False):
                for pre_token in (
                    (fragment,)
                    if fragment.removeprefix(" ").isalpha()
                    else split(fragment)
                ):
                    data = pre_token.encode()
                    if (rank := get_rank(data)) is None:
                        prefixes.become(data)
                        ids.extend(prefixes.ids())
                    else:
                        ids.append(rank)
                bounds.append(len(ids))
        ids_by_fragment = RaggedArray(np.asarray(ids, TOKEN_ID), np.asarray(bounds))
        for row_slice, codes in fragments.parts():
            yield row_slice, codes.expand(ids_by_fragment)

    def decode(self, ids: RaggedArray) -> RaggedArray:
        """Decode each row of token ids to bytes."""
        if (
            ids.values.max(initial=0) >= len(self._tokens)
            or not self._table.lengths.take(ids.values).all()
        ):
            raise ValueError("an id is not in the vocabulary")
        return ids.expand(self._table)

    def reencode(self, old_ids: RaggedArray, texts: pa.Array) -> pa.Array:
        """Re-encode each row's changed span, widened to word boundaries, and reuse the ids on either side."""
        old_texts = self.decode(old_ids)
        new_texts = RaggedArray.of(texts)
        token_lengths = self._table.lengths
        prefix_ids, edits, suffix_ids = [], [], []
        for row in range(len(texts)):
            ids, old, new = (
                rows.part(row, row + 1).values
                for rows in (old_ids, old_texts, new_texts)
            )
            prefix_len = _common_prefix_length(old, new)
            suffix_len = _common_prefix_length(
                old[prefix_len:][::-1], new[prefix_len:][::-1]
            )
            head_len = word_cuts(new[:prefix_len]).max(initial=0)
            tail_len = suffix_len - word_cuts(new[len(new) - suffix_len :]).min(
                initial=suffix_len
            )
            start, end = np.searchsorted(
                lengths_to_bounds(token_lengths[ids]), [head_len, len(old) - tail_len]
            )
            prefix_ids.append(ids[:start].tobytes())
            edits.append(new[head_len : len(new) - tail_len].tobytes())
            suffix_ids.append(ids[end:].tobytes())
        encoded = (
            row
            for _, ids in self.encode(pa.array(edits, pa.binary()))
            for row in ids.to_binary().to_pylist()
        )
        return pa.array(
            map(b"".join, zip(prefix_ids, encoded, suffix_ids)), pa.binary()
        )

    def _may_follow(self, left: int | None, right: int) -> bool:
        """Replay both tokens' merges and return whether no merge across their boundary takes priority."""
        right_merges = self._history(right)
        if left is None or not right_merges:
            return bool(right_merges)
        left_merges = self._history(left)
        left_idx = 0
        right_idx = 0
        while True:
            (left_rank, _, left_part), (right_rank, right_part, _) = (
                left_merges[left_idx],
                right_merges[right_idx],
            )
            boundary_rank = self.ranks.get(left_part + right_part, _NO_RANK)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if right_rank < left_rank:
                right_idx += 1
            elif left_rank < _NO_RANK:
                left_idx += 1
            else:
                return True

    def _merge_history(self, token: int) -> Sequence[tuple[int, bytes, bytes]]:
        """Return (next rank, first part, last part) for each merge step, or ``()`` if the token is unreachable."""
        parts = [bytes([byte]) for byte in self._tokens[token]]
        steps = []
        while len(parts) > 1:
            rank, i = min(
                (self.ranks.get(parts[i] + parts[i + 1], _NO_RANK), i)
                for i in range(len(parts) - 1)
            )
            if rank == _NO_RANK:
                return ()
            steps.append((rank, parts[0], parts[-1]))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return (*steps, (_NO_RANK, parts[0], parts[0]))


class PrefixTable:
    """Stores the last token, its length and the Aho-Corasick state for each prefix of one pre-token."""

    def __init__(self, coder: BytePairCoder) -> None:
        self._may_follow = coder.may_follow
        self._data = b""
        self._prefixes = [(None, 0, coder.start)]

    def append(self, data: bytes) -> None:
        """Append bytes to the pre-token."""
        prefixes = self._prefixes
        may_follow = self._may_follow
        state = prefixes[-1][2]
        for byte in data:
            state = state[byte]
            for token, length in state.tokens:
                if length == 1 or may_follow(prefixes[-length][0], token):
                    prefixes.append((token, length, state))
                    break
        self._data += data

    def become(self, data: bytes) -> None:
        """Replace the pre-token, reusing the entries for the common prefix."""
        prefix_len = 0
        for old, new in zip(self._data, data):
            if old != new:
                break
            prefix_len += 1
        del self._prefixes[prefix_len + 1 :]
        self._data = data[:prefix_len]
        self.append(data[prefix_len:])

    def ids(self) -> list[int]:
        """Return the token ids by backtracking from the last token."""
        ids = []
        prefixes = self._prefixes
        end = len(self._data)
        while end:
            token, length, _ = prefixes[end]
            ids.append(token)
            end -= length
        ids.reverse()
        return ids


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_len = min(len(left), len(right))
    return int(np.append(left[:min_len] != right[:min_len], True).argmax())


def _select_token_ids(df: DataFrame, *cols: Column) -> DataFrame:
    return df.select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce("ids", lit(b"")).alias("ids"),
        *cols,
    )
