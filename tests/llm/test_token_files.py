"""Tests for the range coder and token files: lossless round trips, adaptive coding and corruption detection."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from clickloom.llm import queries, token_files
from clickloom.llm.range_coder import (
    BLOCK_IDS,
    ID_LIMIT,
    CorruptBlockError,
    decode_blocks,
    encode_blocks,
)
from clickloom.llm.token_files import read_token_files, write_token_files
from clickloom.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    unpack_token_ids,
    make_reference_encoder,
    deterministic_settings,
)
from tests.support import collect_rows

TOKENIZER = "byte_bpe_50k.json"


def round_trip(blocks):
    frames = encode_blocks([np.array(block, "<u4") for block in blocks])
    assert [block.tolist() for block in decode_blocks(frames)] == [
        list(block) for block in blocks
    ]
    return frames


def bits_per_id(ids):
    return 8 * len(round_trip([ids])[0]) / len(ids)


@deterministic_settings
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 2, 254, 255, 510, 50_256]), min_size=1),
        min_size=1,
        max_size=5,
    )
)
def test_short_blocks_round_trip(blocks):
    round_trip(blocks)


def test_varied_blocks_are_encoded_independently():
    rng = np.random.default_rng(4)
    lengths = [BLOCK_IDS, 1, *rng.integers(1, BLOCK_IDS, 200)]
    blocks = [
        rng.zipf(1.1 + index % 9 / 4, length) % ID_LIMIT
        for index, length in enumerate(lengths)
    ]
    blocks += [
        rng.permutation(BLOCK_IDS),
        [7] * (BLOCK_IDS - 1) + [8],
        [ID_LIMIT - 1] * BLOCK_IDS,
    ]
    frames = round_trip(blocks)
    assert round_trip(blocks[5:6]) == frames[5:6]


def test_coder_compresses_patterns_at_each_context_order():
    rng = np.random.default_rng(5)
    assert bits_per_id(rng.integers(0, 16, BLOCK_IDS)) > 4
    assert bits_per_id(rng.choice(16, BLOCK_IDS, p=[0.43] * 2 + [0.01] * 14)) < 2.5
    assert (
        bits_per_id(
            np.repeat(rng.integers(0, 16, BLOCK_IDS // 2), 2)
            + np.arange(BLOCK_IDS) % 2 * 16
        )
        < 3.3
    )
    second_order_ids = [0, 1]
    while len(second_order_ids) < BLOCK_IDS:
        second_order_ids.append((second_order_ids[-1] + 3 * second_order_ids[-2]) % 11)
    assert bits_per_id(second_order_ids) < 1


@pytest.mark.parametrize("place", [0, 5, 9, 16, -1])
def test_flipped_bit_raises_corrupt_block_error(place):
    # Simulate corruption by flipping one bit.
    frame = bytearray(round_trip([range(100)])[0])
    frame[place] ^= 1
    with pytest.raises(CorruptBlockError):
        decode_blocks([bytes(frame)])


def test_rejects_out_of_range_ids():
    with pytest.raises(ValueError, match="each below"):
        round_trip([[ID_LIMIT]])


@pytest.fixture(scope="module")
def written(odd_docs, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "odd"
    write_token_files(odd_docs, str(path), resolve_tokenizer_path(TOKENIZER), 2)
    return path


def test_edge_case_documents_round_trip_in_order(spark, written):
    ids = list(map(make_reference_encoder(TOKENIZER, 2), EDGE_CASE_TEXTS))
    all_rows = list(zip(range(len(ids)), accumulate(map(len, ids), initial=0), ids))
    for id_range, expected in ((None, all_rows), ((3, 7), all_rows[3:8])):
        actual = collect_rows(read_token_files(spark, str(written), id_range), "doc_id")
        assert [
            (doc_id, start, unpack_token_ids(data)) for doc_id, start, data in actual
        ] == expected
    segments = pa.concat_tables(map(pq.read_table, sorted(written.glob("part-*"))))
    assert segments["doc_ids"].combine_chunks().flatten().to_pylist() == list(
        range(len(ids))
    )


def test_empty_input_writes_empty_dataset(spark, no_docs, tmp_path):
    write_token_files(
        no_docs, str(tmp_path / "none"), resolve_tokenizer_path(TOKENIZER), 2
    )
    assert read_token_files(spark, str(tmp_path / "none")).collect() == []


def test_job_reports_stored_offsets_lengths_and_checksums(spark, small_data, delivered):
    encode = make_reference_encoder(TOKENIZER, 2)
    expected = []
    start = 0
    for row in sorted(delivered, key=lambda row: row["doc_id"]):
        ids = np.array(encode(row["text"]), "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        collect_rows(queries.token_file_round_trip(spark, small_data), "doc_id")
        == expected
    )


def test_file_count_scales_with_text_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "_TEXT_BYTES_PER_FILE", 1_000)
    file_count = spark.sparkContext.defaultParallelism + 2
    docs_df = spark.range(2 * file_count).selectExpr(
        "id AS doc_id", "repeat('word ', 100) AS text"
    )
    write_token_files(
        docs_df, str(tmp_path / "long"), resolve_tokenizer_path(TOKENIZER), 2
    )
    assert len(list((tmp_path / "long").glob("part-*"))) == file_count
    tokens_per_doc = len(make_reference_encoder(TOKENIZER, 2)("word " * 100))
    actual = collect_rows(
        read_token_files(spark, str(tmp_path / "long")).select("doc_id", "start"),
        "doc_id",
    )
    assert actual == [
        (doc_id, doc_id * tokens_per_doc) for doc_id in range(2 * file_count)
    ]
