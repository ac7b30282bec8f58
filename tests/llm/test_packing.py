"""Tests for library-based tokenization, sequence planning and sequence packing."""

import json
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from clickloom.llm import queries
from clickloom.llm.packing import assemble_sequences, split_into_pieces, pack
from clickloom.llm.packing_plan import plan_sequences
from clickloom.llm.tokenizing import DocumentTokenizer
from clickloom.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_FRAGMENTS,
    unpack_token_ids,
    make_reference_encoder,
    deterministic_settings,
)
from tests.support import collect_rows


def tokenize_texts(path, texts):
    batches = DocumentTokenizer(path, 1)(
        [pa.record_batch({"doc_id": range(len(texts)), "text": texts})]
    )
    return [
        unpack_token_ids(row)
        for _, ids in batches
        for row in ids.to_binary().to_pylist()
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_distinct_words_equals_encoding_whole_texts(name):
    rng = random.Random(3)
    encode = make_reference_encoder(name, 1)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(30)))
        for _ in range(4_000)
    ]
    for batch in (texts, [""], [" a\u0958 b", " İx"]):
        assert tokenize_texts(resolve_tokenizer_path(name), batch) == list(
            map(encode, batch)
        )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_repeated_words_keep_token_ids_across_batches(name):
    texts = [
        "one two three",
        "three two größer\x00",
        "",
        "two three",
        "two three",
        "four",
    ]
    batches = (
        pa.record_batch({"doc_id": [doc_id], "text": [text]})
        for doc_id, text in enumerate(texts)
    )
    actual = [
        ids.values.tolist()
        for _, ids in DocumentTokenizer(resolve_tokenizer_path(name), 1)(batches)
    ]
    assert actual == list(map(make_reference_encoder(name, 1), texts))


def test_mergeable_byte_is_not_used_as_word_separator(tmp_path):
    definition = json.loads(
        Path(resolve_tokenizer_path("byte_bpe_50k.json")).read_text()
    )
    model = definition["model"]
    model["vocab"]["o\u0100"] = max(model["vocab"].values()) + 2
    model["merges"].insert(
        0, "o \u0100" if isinstance(model["merges"][0], str) else ["o", "\u0100"]
    )
    path = tmp_path / "merging.json"
    texts = ["one two go\x00 so"]
    path.write_text(json.dumps(definition))
    assert tokenize_texts(path, texts) == list(
        map(make_reference_encoder(path, 1), texts)
    )


def test_context_dependent_tokenizer_encodes_whole_texts(tmp_path):
    definition = json.loads(
        Path(resolve_tokenizer_path("byte_bpe_50k.json")).read_text()
    )
    definition["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "spaced.json"
    texts = ["one,two. three", ""]
    path.write_text(json.dumps(definition))
    assert tokenize_texts(path, texts) == list(
        map(make_reference_encoder(path, 1), texts)
    )


@deterministic_settings
@given(
    st.dictionaries(
        st.integers(1, 40), st.one_of(st.integers(1, 4), st.integers(1, 10**12))
    )
)
def test_plan_assigns_each_piece_once_within_capacity(counts):
    assigned_counts = Counter()
    for runs, num_sequences in plan_sequences(counts, 40):
        assert (
            num_sequences > 0
            and 0 < sum(length * repeats for length, repeats in runs) <= 40
        )
        for length, repeats in runs:
            assigned_counts[length] += repeats * num_sequences
    assert assigned_counts == counts


@pytest.mark.parametrize(
    ("lengths", "sequences"),
    [
        ([60, 40, 70, 30], 2),
        ([40, 40, 30, 30, 30, 30], 2),
        ([37, 37, 22, 22, 21, 21, 20, 20], 2),
        ([50, 25, 26], 2),
    ],
    ids=[
        "singles",
        "pairs-that-best-fit-misses",
        "triples-that-best-fit-misses",
        "one-piece-cannot-be-its-own-pair",
    ],
)
def test_plan_finds_exact_fits(lengths, sequences):
    assert (
        sum(pattern.sequences for pattern in plan_sequences(Counter(lengths), 100))
        == sequences
    )


def test_packing_preserves_token_ids_of_edge_case_documents(odd_docs):
    packed_df = pack(
        split_into_pieces(odd_docs, resolve_tokenizer_path("word_bpe_49k.json"), 1, 64),
        64,
    )
    sequences = {
        sequence_id: unpack_token_ids(ids)
        for sequence_id, ids, *_ in collect_rows(assemble_sequences(packed_df))
    }
    restored = [[] for _ in EDGE_CASE_TEXTS]
    for doc_id, piece, start, length, _, sequence_id, offset in collect_rows(
        packed_df, "doc_id", "piece"
    ):
        assert start == 64 * piece == len(restored[doc_id])
        restored[doc_id] += sequences[sequence_id][offset : offset + length]
    assert restored == list(
        map(make_reference_encoder("word_bpe_49k.json", 1), EDGE_CASE_TEXTS)
    )
    assert max(map(len, sequences.values())) == 64
    assert sum(map(len, sequences.values())) == sum(map(len, restored))


def test_pack_handles_empty_input_and_rejects_oversized_pieces(spark, no_docs):
    assert pack(queries.training_pieces(no_docs), 4096).collect() == []
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack(
            spark.createDataFrame([(1, 0, 9)], "doc_id long, piece int, length long"), 8
        )


def test_job_uses_at_most_one_sequence_above_lower_bound(spark, small_data, delivered):
    actual = queries.packed_pieces(spark, small_data).toArrow().to_pandas()
    encode = make_reference_encoder("word_bpe_49k.json", 1)
    expected = []
    for row in delivered:
        ids = np.array(encode(row["text"]), "<u4")
        pieces = enumerate(np.split(ids, range(4096, len(ids), 4096)))
        expected += [
            (row["doc_id"], index, 4096 * index, len(piece), zlib.crc32(piece))
            for index, piece in pieces
        ]
    assert sorted(map(tuple, actual.iloc[:, :5].values.tolist())) == sorted(expected)
    for _, pieces in actual.sort_values("offset").groupby("sequence_id"):
        assert (pieces.length.cumsum() - pieces.length).equals(
            pieces.offset
        ) and pieces.length.sum() <= 4096
    assert actual.sequence_id.nunique() <= -(-actual.length.sum() // 4096) + 1
