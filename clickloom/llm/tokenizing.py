"""Encode documents as token ids using the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from clickloom.llm.arrays import TOKEN_ID, RaggedArray, lengths_to_bounds, iter_chunks
from clickloom.llm.fragments import DICTIONARY_BYTES, Fragments
from clickloom.llm.tables import select_texts

# The split pattern of vocabularies with an end-of-word suffix, and the normalizers that never cross a word boundary.
_WORD_PATTERN = {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}
_WORD_SPLIT = {
    "type": "Split",
    "pattern": _WORD_PATTERN,
    "behavior": "Removed",
    "invert": True,
}
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# Represents byte 0 in byte-level vocabularies. That byte never occurs in an alphabetic word.
_WORD_SEPARATOR = "\u0100"
_RUN_WORDS = 48


class DocumentTokenizer:
    """Encodes full texts and appends ``end_id``. Adds no special tokens and treats their strings as ordinary text.

    If the tokenizer is guaranteed to encode words independently, each distinct word in a batch is encoded only once,
    and words from the previous batch are served from a cache.
    """

    def __init__(self, path: str, end_id: int) -> None:
        self._definition = Path(path).read_text("utf-8")
        self._end_id = end_id
        self._encoder = (
            _WordEncoder
            if _can_split_at_word_boundaries(json.loads(self._definition))
            else _TextEncoder
        )

    def __call__(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, RaggedArray]]:
        """Yield document ids and token ids in small chunks, preserving row order."""
        encoder = None
        for batch in iter_chunks(batches, "text", self._encoder.chunk_bytes):
            encoder = encoder or self._encoder(self._definition)
            for rows, ids in encoder.encode(batch["text"]):
                terminated_ids = np.insert(ids.values, ids.bounds[1:], self._end_id)
                yield batch["doc_id"][rows], RaggedArray(
                    terminated_ids, ids.bounds + np.arange(len(ids.bounds))
                )


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Return ``doc_id`` and ``ids`` (little-endian 32-bit) for every row. A null text yields just ``end_id``."""
    tokenizer = DocumentTokenizer(tokenizer_path, end_id)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids in tokenizer(batches):
            yield pa.record_batch({"doc_id": doc_ids, "ids": ids.to_binary()})
        # The worker is reused across tasks, and its allocators would otherwise retain the vocabulary's memory.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return select_texts(docs).mapInArrow(encode, "doc_id long, ids binary")


class _TextEncoder:
    chunk_bytes = 1 << 18

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, RaggedArray]]:
        yield slice(None), self._each(texts.to_pylist())

    def _each(self, texts: Iterable[str]) -> RaggedArray:
        rows = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return RaggedArray(
            np.fromiter(chain.from_iterable(rows), TOKEN_ID),
            lengths_to_bounds(list(map(len, rows))),
        )


class _WordEncoder(_TextEncoder):
    chunk_bytes = DICTIONARY_BYTES

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        self._known = pa.array([b""])
        self._known_ids = pa.array([b""])
        self._bare_model, self._fence_id = Tokenizer(self._tokenizer.model), _fence_id(
            self._tokenizer
        )

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, RaggedArray]]:
        fragments = Fragments.of(texts)
        self._learn(fragments)
        lookup_table = RaggedArray.of(self._known_ids, TOKEN_ID)
        for rows, codes in fragments.parts():
            yield rows, codes.expand(lookup_table)

    def _learn(self, fragments: Fragments) -> None:
        """Replace the cache contents with ``fragments``, encoding only the cache misses."""
        indices = (
            pc.index_in(fragments.distinct, self._known)
            .fill_null(-1)
            .to_numpy(False, writable=True)
        )
        is_new = indices < 0
        indices[is_new] = len(self._known) + np.arange(is_new.sum())
        pages = fragments._replace(distinct=fragments.distinct.filter(is_new)).pages()
        ids = pa.concat_arrays(
            [
                self._known_ids,
                *(self._encode_page(page.view(pa.string())) for page in pages),
            ]
        )
        self._known, self._known_ids = fragments.distinct, ids.take(indices)

    def _encode_page(self, fragments: pa.Array) -> pa.Array:
        is_word = pc.and_(
            pc.starts_with(fragments, " "),
            pc.utf8_is_alpha(pc.utf8_slice_codeunits(fragments, 1)),
        )
        is_word = is_word.to_numpy(False)
        encoded = self._plain_words(fragments.filter(is_word)), self._each(
            fragments.filter(~is_word).to_numpy(False)
        )
        indices = (
            np.where(is_word, is_word.cumsum(), is_word.sum() + (~is_word).cumsum()) - 1
        )
        return pa.concat_arrays([ids.to_binary() for ids in encoded]).take(indices)

    def _plain_words(self, words: pa.Array) -> RaggedArray:
        """Encode alphabetic words directly with the model, provided the pre-tokenizer would not split any of them."""
        tokenizer = self._tokenizer
        words = words.to_numpy(False)
        text = (
            tokenizer.normalizer.normalize_str("".join(words))
            if tokenizer.normalizer
            else "".join(words)
        )
        letters = set(text) - {" "}
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        if len(pre_tokenize("".join(["a", *letters]))) > 1:
            return self._each(words)
        byte_level_map = {ord(letter): pre_tokenize(letter)[0][0] for letter in letters}
        byte_level_map[ord(" ")] = " " + pre_tokenize(" a")[0][0].removesuffix("a")
        pre_tokens = text.translate(byte_level_map).split(" ")[1:]
        return (
            self._merged_singly(pre_tokens)
            if self._fence_id is None
            else self._merged_in_runs(pre_tokens)
        )

    def _merged_singly(self, words: list[str]) -> RaggedArray:
        ids, bounds = [], [0]
        for tokens in map(self._tokenizer.model.tokenize, words):
            ids += [token.id for token in tokens]
            bounds.append(len(ids))
        return RaggedArray(np.array(ids, TOKEN_ID), np.array(bounds))

    def _merged_in_runs(self, words: list[str]) -> RaggedArray:
        """Encode many separator-terminated words per call, as call overhead exceeds the cost of one word's merges."""
        chunks = (
            _WORD_SEPARATOR.join([*words[start : start + _RUN_WORDS], ""])
            for start in range(0, len(words), _RUN_WORDS)
        )
        rows = (
            self._bare_model.encode_batch_fast([chunk], add_special_tokens=False)[0].ids
            for chunk in chunks
        )
        ids = np.fromiter(chain.from_iterable(rows), TOKEN_ID)
        is_separator = ids == self._fence_id
        return RaggedArray(
            ids[~is_separator],
            np.r_[0, np.flatnonzero(is_separator) - np.arange(len(words))],
        )


def _fence_id(tokenizer: Tokenizer) -> int | None:
    """Return the separator's token id if no merge includes it and the model does not special-case word boundaries."""
    model = tokenizer.model
    if (
        model.end_of_word_suffix
        or model.continuing_subword_prefix
        or model.ignore_merges
    ):
        return None
    separator_tokens = [
        token
        for token in tokenizer.get_vocab(with_added_tokens=False)
        if _WORD_SEPARATOR in token
    ]
    return (
        model.token_to_id(_WORD_SEPARATOR)
        if separator_tokens == [_WORD_SEPARATOR]
        else None
    )


def _can_split_at_word_boundaries(definition: dict) -> bool:
    normalizers = _get_component_steps(definition.get("normalizer"), "normalizers")
    *splits, last_step = _get_component_steps(
        definition.get("pre_tokenizer"), "pretokenizers"
    ) or [{}]
    return (
        all(step in _LOCAL_NORMALIZERS for step in normalizers)
        and all(token["special"] for token in definition["added_tokens"])
        and definition["model"].get("type") == "BPE"
        and not definition["model"].get("dropout")
        and last_step.get("type") == "ByteLevel"
        and not last_step["add_prefix_space"]
        and splits == ([] if last_step.get("use_regex", True) else [_WORD_SPLIT])
    )


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []
