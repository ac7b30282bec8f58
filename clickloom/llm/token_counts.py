"""Token counts under a unigram model, computed by dynamic programming on a trie of the distinct pre-tokens.

A pre-token is a word with its leading spaces. It is segmented into the vocabulary pieces with the highest total
log-probability, with ties broken by fewest tokens. The best score of a prefix is independent of what follows,
so it is computed once per trie node and reused for all words with that prefix.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, when

from clickloom.llm.arrays import iter_chunks
from clickloom.llm.fragments import DICTIONARY_BYTES, Fragments, space_cuts
from clickloom.llm.tables import select_texts
from clickloom.llm.vocabulary import AhoCorasickState

# Scores are quantized to multiples of this step so that sums and tie comparisons are exact.
SCORE_STEP = 2.0**-16

# Log-probability penalty for a byte-fallback token, relative to the rarest piece.
_FALLBACK_PENALTY = 10.0
_COUNT_BITS = 32
_SPACE_MARK = "▁"


@dataclass(frozen=True)
class UnigramModel:
    """Log-probabilities of vocabulary pieces. Out-of-vocabulary text falls back to one token per byte."""

    log_probabilities: Mapping[str, float]
    leading_space: bool = True

    @classmethod
    def from_sentencepiece(cls, path: str) -> UnigramModel:
        """Load the vocabulary from a SentencePiece model file. Its Unicode normalization, if any, is not applied.

        Unigram scores are used unchanged. BPE models store merge ranks instead, which are converted to probabilities
        using Zipf's law; the resulting counts approximate that tokenizer's but may not match exactly.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            piece
            for piece in range(model.get_piece_size())
            if not any(check(piece) for check in reserved_checks)
        ]
        scores = {
            model.id_to_piece(piece).replace(_SPACE_MARK, " "): model.get_score(piece)
            for piece in ids
        }
        if all(score.is_integer() for score in scores.values()):
            ranked = sorted(scores, key=scores.get, reverse=True)
            total = sum(1 / rank for rank in range(1, len(ranked) + 1))
            scores = {
                piece: -math.log(rank * total) for rank, piece in enumerate(ranked, 1)
            }
        return cls(scores, model.encode("a", out_type=str)[0].startswith(_SPACE_MARK))

    def costs(self) -> dict[bytes, int]:
        """Return the negative log-probability of every piece and every single byte, in units of ``SCORE_STEP``."""
        fallback = min(self.log_probabilities.values(), default=0.0) - _FALLBACK_PENALTY
        scores = {bytes([byte]): fallback for byte in range(256)}
        scores |= {
            piece.encode(): score
            for piece, score in self.log_probabilities.items()
            if piece
        }
        return {piece: round(-score / SCORE_STEP) for piece, score in scores.items()}

    def matcher(self) -> AhoCorasickState:
        """Return an automaton that maps each piece to its cost and a token count of 1, packed like a forward score."""
        return AhoCorasickState.start(
            {piece: (cost << _COUNT_BITS) + 1 for piece, cost in self.costs().items()}
        )


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Return ``doc_id``, ``n_pre_tokens``, ``n_tokens`` and the tokens' ``log_probability`` for every row.

    Duplicate rows and rows with a null id are preserved; a null or empty text yields zeros.
    Each task builds tries from the words in its own batches, so no shuffle is needed.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = None
        for batch in iter_chunks(batches, "text", DICTIONARY_BYTES):
            if start is None:
                start = model.matcher()
            # Once words are sorted bytewise, pages share almost no prefixes, so each page can use its own trie.
            words = Fragments.of(batch["text"], space_cuts).in_byte_order()
            page_scores = (
                ScoreTrie(start).terminals(page.to_numpy(False))
                for page in words.pages()
            )
            word_costs, word_tokens = np.concatenate(
                [np.empty((2, 0), np.int64), *page_scores], axis=1
            )
            for rows, codes in words.parts():
                totals = [
                    codes.lengths,
                    codes.totals(word_tokens),
                    -codes.totals(word_costs) * SCORE_STEP,
                ]
                yield pa.record_batch([batch["doc_id"][rows], *totals], output_cols)

    output_cols = ["doc_id", "n_pre_tokens", "n_tokens", "log_probability"]
    texts = select_texts(docs)
    if model.leading_space:
        texts = texts.withColumn(
            "text", concat(when(col("text") != "", " ").otherwise(""), "text")
        )
    return texts.mapInArrow(
        count_partition,
        "doc_id long, n_pre_tokens long, n_tokens long, log_probability double",
    )


class ScoreTrie:
    """A byte trie whose nodes store the forward score of their prefix: its minimum cost, then its token count.

    Both are packed into one integer, with the count in the low bits. ``start`` comes from ``UnigramModel.matcher``.
    """

    def __init__(self, start: AhoCorasickState) -> None:
        self._children: dict[int, int] = {}
        self._forward, self._start = [0], start

    def __len__(self) -> int:
        return len(self._children)

    def insert(self, word: bytes) -> int:
        """Insert ``word``, creating any missing nodes, and return the score of its terminal node."""
        children = self._children
        forward_scores = self._forward
        state = self._start
        node, prefix_scores = 0, [0]
        for byte in word:
            state, new_node = state[byte], len(forward_scores)
            node = children.setdefault(node << 8 | byte, new_node)
            if node == new_node:
                best = None
                for piece_score, length in state.tokens:
                    score = prefix_scores[-length] + piece_score
                    if best is None or score < best:
                        best = score
                forward_scores.append(best)
            prefix_scores.append(forward_scores[node])
        return prefix_scores[-1]

    def terminals(self, words: Iterable[bytes]) -> np.ndarray:
        """Insert ``words`` and return an array with two rows: their costs and their token counts."""
        scores = np.array(list(map(self.insert, words)), object)
        return np.stack(
            [scores >> _COUNT_BITS, scores & (1 << _COUNT_BITS) - 1]
        ).astype(np.int64)
