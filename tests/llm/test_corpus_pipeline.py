"""Tests for the pipeline stages, each run on the previous stage's output. The injected documents are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from clickloom.llm.queries import documents
from clickloom.runtime import materialize
from tests.llm.corpora import CONFLICTING_COLUMNS, make_reference_encoder
from tests.support import collect_rows, session_settings

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture(autouse=True)
def large_batches(spark):
    with session_settings(spark, {BATCH_BYTES_SETTING: "64m"}):
        yield


def test_pipeline_applies_all_stages_and_preserves_clean_documents(
    spark, delivered, tmp_path
):
    docs_by_text = {row["text"]: row for row in delivered if row["n_chars"] > 1_500}
    long_docs = sorted(docs_by_text.values(), key=lambda row: row["doc_id"])
    word_lists = [
        [word for word in row["text"].split() if word.isalpha()]
        for row in long_docs[:20]
    ]
    clean = {
        doc_id: " ".join(words[::-1][doc_id::2])
        for doc_id, words in enumerate(word_lists)
    }
    clean[20] = " ".join(sum(word_lists, []) * 3)
    rejected = {
        30: None,
        31: "",
        32: "404 -- 500",
        33: "Съешь же ещё этих мягких булок",
    }
    duplicates = {
        40: clean[0],
        41: f"{clean[1]} indeed",
        42: clean[20].upper().lower() + "\n",
    }
    with_pii = {50: f"{' '.join(word_lists[2][:40])} ann@example.com"}
    texts = [
        *(clean | rejected | duplicates | with_pii).items(),
        (3, clean[3]),
        (None, clean[4][::-1]),
    ]
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": long_docs[doc_id]["lang"] if doc_id in range(20) else None,
        }
        | {
            "n_chars": text and len(text) or None,
            "odd.name": 1,
            **dict.fromkeys(CONFLICTING_COLUMNS, "extra"),
        }
        for doc_id, text in texts
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")

    results = [documents(spark, str(tmp_path))]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))
    source_df, filtered_df, deduplicated_df, redacted_df, packed_df = results
    assert (
        source_df.dtypes
        == filtered_df.dtypes
        == deduplicated_df.dtypes
        == redacted_df.dtypes
    )
    assert {row.doc_id for row in filtered_df.collect()} - {None} == {
        *clean,
        *duplicates,
        *with_pii,
    }
    assert sorted(collect_rows(deduplicated_df.select("doc_id", "text"))) == list(
        (clean | with_pii).items()
    )
    expected_texts = clean | {50: with_pii[50].replace("ann@example.com", "[EMAIL]")}
    expected = [(doc_id, text, len(text)) for doc_id, text in expected_texts.items()]
    assert (
        collect_rows(redacted_df.select("doc_id", "text", "n_chars"), "doc_id")
        == expected
    )
    encode = make_reference_encoder("word_bpe_49k.json", 1)
    expected = []
    for doc_id, text in expected_texts.items():
        ids = np.array(encode(text), "<u4")
        expected += [
            (doc_id, start, zlib.crc32(ids[start : start + 4096]))
            for start in range(0, len(ids), 4096)
        ]
    assert (
        sorted(collect_rows(packed_df.select("doc_id", "start", "ids_crc32")))
        == expected
    )


def test_run_handles_empty_corpus_and_restores_batch_size(spark, small_data, tmp_path):
    pq.write_table(
        pq.read_table(f"{small_data}/documents.parquet")[:0],
        tmp_path / "documents.parquet",
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    assert spark.conf.get(BATCH_BYTES_SETTING) == "64m"


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_limits_arrow_batch_size(spark, small_data, name):
    dict(corpus_pipeline.STAGES)[name](
        spark, documents(spark, small_data).limit(0), small_data
    )
    texts_df = spark.range(0, 3_000, 1, 1).selectExpr(
        "repeat(lpad(id, 10), 1000) AS text"
    )
    sizes_df = texts_df.mapInArrow(
        lambda batches: (
            pa.record_batch({"size": [batch.nbytes]}) for batch in batches
        ),
        "size long",
    )
    assert max(row.size for row in sizes_df.collect()) < 9_000_000
