"""Tokenizer path resolution and Aho-Corasick matching of the vocabulary tokens that end at each byte of a text."""

from __future__ import annotations

import os
from collections.abc import Mapping
from pathlib import Path


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a file in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable.

    Operators read the file on the submitting machine and ship its contents, so executors need no local copy.
    """
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


class AhoCorasickState(dict):
    """A state of an Aho-Corasick automaton. ``state[byte]`` returns the next state, computed lazily and cached.

    ``tokens`` holds the id and length of every token that ends with the last byte read, longest first.
    """

    __slots__ = ("_ids", "_states", "_text", "tokens")

    def __init__(
        self,
        text: bytes,
        ids: Mapping[bytes, int],
        states: dict[bytes, AhoCorasickState | None],
    ) -> None:
        self._text = text
        self._ids = ids
        self._states = states
        suffixes = (text[start:] for start in range(len(text)))
        self.tokens = tuple(
            (ids[suffix], len(suffix)) for suffix in suffixes if suffix in ids
        )

    @classmethod
    def start(cls, ids: Mapping[bytes, int]) -> AhoCorasickState:
        """Return the root state of a new automaton."""
        states = dict.fromkeys(
            token[:end] for token in ids for end in range(1, len(token) + 1)
        )
        states[b""] = cls(b"", ids, states)
        return states[b""]

    def __missing__(self, byte: int) -> AhoCorasickState:
        text = self._text + bytes([byte])
        while text not in self._states:
            text = text[1:]
        if self._states[text] is None:
            self._states[text] = AhoCorasickState(text, self._ids, self._states)
        self[byte] = self._states[text]
        return self[byte]
