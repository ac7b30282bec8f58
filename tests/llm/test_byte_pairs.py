"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import base64
import hashlib
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from clickloom.llm import queries
from clickloom.llm.arrays import TOKEN_ID, RaggedArray
from clickloom.llm.byte_pairs import (
    SPLIT_PATTERN,
    BytePairCoder,
    BytePairTokenizer,
    PrefixTable,
)
from clickloom.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpora import (
    unpack_token_ids,
    deterministic_settings,
    edge_case_text_strategy,
)
from tests.support import collect_rows

RANKS_FILE = "byte_bpe_50k.tiktoken"


def make_tiktoken_encoder(coder):
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=coder.ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def encoded(coder, texts):
    chunks = coder.encode(pa.array(texts, pa.string()))
    return [
        unpack_token_ids(row)
        for _, ids in chunks
        for row in ids.to_binary().to_pylist()
    ]


@pytest.fixture(scope="module")
def coder():
    return BytePairCoder(Path(resolve_tokenizer_path(RANKS_FILE)).read_bytes())


@pytest.fixture(scope="module")
def expected(coder):
    return make_tiktoken_encoder(coder)


@deterministic_settings
@given(st.lists(edge_case_text_strategy, min_size=1, max_size=5))
def test_encode_matches_tiktoken(coder, expected, texts):
    assert encoded(coder, texts) == list(map(expected, texts))


def test_encode_matches_tiktoken_with_alternate_vocabulary(odd_rows):
    coder = BytePairCoder(
        Path(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken")).read_bytes()
    )
    texts = [text for _, text in odd_rows if text]
    assert encoded(coder, texts) == list(map(make_tiktoken_encoder(coder), texts))


@pytest.mark.parametrize("seed", range(8))
def test_encode_supports_arbitrary_merge_ranks(seed):
    rng = random.Random(seed)
    merged_tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25)
    )
    tokens = [*(bytes([byte]) for byte in range(256)), *merged_tokens]
    coder = BytePairCoder(
        b"\n".join(
            b"%s %d" % (base64.b64encode(token), rank)
            for rank, token in enumerate(tokens)
        )
    )
    texts = ["".join(rng.choices("ab", k=rng.randrange(30))) for _ in range(300)]
    assert encoded(coder, texts) == list(map(make_tiktoken_encoder(coder), texts))


def test_prefix_table_matches_tiktoken_after_each_append(coder, expected):
    table = PrefixTable(coder)
    word = " internationalizationsofaaaaaaaardvarks"
    for end, char in enumerate(word, 1):
        table.append(char.encode())
        assert table.ids() == expected(word[:end])


@deterministic_settings
@given(
    edge_case_text_strategy,
    edge_case_text_strategy,
    edge_case_text_strategy,
    edge_case_text_strategy,
)
def test_incremental_reencode_matches_full_encode(
    coder, expected, prefix, old, new, suffix
):
    ids = np.array(expected(prefix + old + suffix), TOKEN_ID)
    [reencoded] = coder.reencode(
        RaggedArray(ids, np.array([0, len(ids)])), pa.array([prefix + new + suffix])
    ).to_pylist()
    assert unpack_token_ids(reencoded) == expected(prefix + new + suffix)


def test_decode_rejects_unknown_token_ids(coder):
    with pytest.raises(ValueError, match="not in the vocabulary"):
        coder.decode(RaggedArray(np.array([60_000], TOKEN_ID), np.array([0, 1])))


def test_edge_case_rows_round_trip(odd_docs, odd_rows, no_docs, expected):
    tokenizer = BytePairTokenizer(resolve_tokenizer_path(RANKS_FILE))
    actual = collect_rows(tokenizer.decode(tokenizer.encode(odd_docs)))
    assert Counter(
        (doc_id, tuple(unpack_token_ids(ids)), decoded)
        for doc_id, ids, decoded in actual
    ) == Counter(
        (doc_id, tuple(expected(text or "")), (text or "").encode())
        for doc_id, text in odd_rows
    )
    assert tokenizer.decode(tokenizer.encode(no_docs)).collect() == []


def test_reencodes_dataframe_with_appended_text(spark, expected):
    previous_ids = np.array(expected("they said that it"), TOKEN_ID).tobytes()
    df = spark.createDataFrame(
        [(1, previous_ids), (2, None)], "doc_id long, ids binary"
    )
    reencoded_df = BytePairTokenizer(resolve_tokenizer_path(RANKS_FILE)).reencode(
        df.withColumn("text", lit("they said that items fell"))
    )
    assert [unpack_token_ids(ids) for _, ids in collect_rows(reencoded_df)] == [
        expected("they said that items fell")
    ] * 2


def test_round_trip_query_returns_digests_of_ids_and_decoded_bytes(
    spark, small_data, delivered, expected
):
    def compute_count_and_digests(text):
        ids = expected(text)
        return len(ids), *(
            hashlib.sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), text)
        )

    actual = collect_rows(queries.byte_pair_round_trip(spark, small_data), "doc_id")
    assert actual == sorted(
        (row["doc_id"], *compute_count_and_digests(row["text"] or ""))
        for row in delivered
    )
