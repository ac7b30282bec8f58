"""Tests for unigram token counts against an exhaustive search over segmentations."""

from collections import Counter

import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st

from clickloom.llm import queries
from clickloom.llm.token_counts import SCORE_STEP, ScoreTrie, UnigramModel, count_tokens
from clickloom.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpora import deterministic_settings
from tests.support import collect_rows

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


def enumerate_segmentations(data, costs):
    """Yield the cost and token count of every segmentation."""
    if not data:
        yield 0, 0
    for end in range(1, len(data) + 1):
        if data[:end] in costs:
            yield from (
                (cost + costs[data[:end]], count + 1)
                for cost, count in enumerate_segmentations(data[end:], costs)
            )


def reference_viterbi(data, costs):
    """Run one Viterbi pass over the whole text, without word splitting or prefix sharing."""
    best = [(0, 0)]
    max_piece_length = max(map(len, costs))
    for end in range(1, len(data) + 1):
        starts = (
            start
            for start in range(max(0, end - max_piece_length), end)
            if data[start:end] in costs
        )
        best.append(
            min(
                (best[start][0] + costs[data[start:end]], best[start][1] + 1)
                for start in starts
            )
        )
    return best[-1]


@deterministic_settings
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=3),
        st.sampled_from([-1.0, -2.0, -3.0, -4.5]),
    ),
    st.lists(st.text("abéz", max_size=7), min_size=1, max_size=6),
)
def test_trie_terminals_match_lowest_cost_segmentation(pieces, words):
    model, words = UnigramModel(pieces), [word.encode() for word in words]
    actual = ScoreTrie(model.matcher()).terminals(words)
    assert list(zip(*actual.tolist())) == [
        min(enumerate_segmentations(word, model.costs())) for word in words
    ]


def test_shared_prefix_is_scored_once():
    trie = ScoreTrie(UnigramModel({"walk": -1.0}).matcher())
    trie.terminals([b"walked", b"walking", b"walk", b"walked"])
    assert len(trie) == len("walk" + "ed" + "ing")


def test_edge_case_token_counts_match_reference_viterbi(odd_docs, odd_rows, no_docs):
    model = UnigramModel.from_sentencepiece(resolve_tokenizer_path(SENTENCEPIECE_MODEL))
    costs = model.costs()
    expected = (
        (doc_id, *reference_viterbi(f" {text}".encode() if text else b"", costs))
        for doc_id, text in odd_rows
    )
    actual_df = count_tokens(odd_docs, model).select(
        "doc_id", "log_probability", "n_tokens"
    )
    assert Counter(collect_rows(actual_df)) == Counter(
        (doc_id, -cost * SCORE_STEP, count) for doc_id, cost, count in expected
    )
    assert count_tokens(no_docs, model).collect() == []


def test_job_approximates_sentencepiece_token_counts(spark, small_data, delivered):
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_MODEL)
    )
    actual = dict(
        collect_rows(
            queries.unigram_token_counts(spark, small_data).select("doc_id", "n_tokens")
        )
    )
    expected = {
        row["doc_id"]: len(tokenizer.encode(row["text"] or "")) for row in delivered
    }
    assert actual.keys() == expected.keys()
    assert sum(actual.values()) == pytest.approx(sum(expected.values()), rel=0.05)
