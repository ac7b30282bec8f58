"""Tests for language identification against a reference implementation and on held-out documents."""

import unicodedata
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from clickloom.llm import queries
from clickloom.llm.language import (
    identify_language,
    keep_known_languages,
    learn_profiles,
)
from tests.llm.corpora import make_corpus_df
from tests.support import collect_rows


def count_ngrams(text):
    normalized_chars = (
        char if unicodedata.category(char)[0] in "LM" else " "
        for char in (text or "").lower()
    )
    words = [f" {word} " for word in "".join(normalized_chars).split(" ") if word]
    ngrams = (
        word[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    return Counter(ngram for ngram in ngrams if ngram != " ")


def build_ngram_profile(counts, size):
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]


def nearest_language(text, profiles, size):
    doc_profile = build_ngram_profile(count_ngrams(text), size)
    if not doc_profile:
        return "und", 0.0
    distance, language = min(
        (
            sum(
                abs(ngrams.index(ngram) - rank) if ngram in ngrams else size
                for rank, ngram in enumerate(doc_profile)
            ),
            language,
        )
        for language, ngrams in profiles.items()
    )
    return language, 1 - distance / (len(doc_profile) * size)


@pytest.fixture(scope="module")
def profiles(spark, small_data):
    return learn_profiles(queries.documents(spark, small_data))


def test_profiles_rank_ngram_counts_across_all_labelled_rows(profiles, delivered):
    counts = {row["lang"]: Counter() for row in delivered if row["lang"]}
    for row in delivered:
        counts.get(row["lang"], Counter()).update(count_ngrams(row["text"]))
    assert profiles == {
        language: build_ngram_profile(ngram_counts, 400)
        for language, ngram_counts in counts.items()
    }


def test_predictions_match_reference_out_of_place_distance(
    spark, profiles, odd_rows, delivered
):
    cjk_text = "".join(map(chr, range(0x4E00, 0x6000)))
    rows = [
        *odd_rows,
        (99, cjk_text),
        *((row["doc_id"], row["text"]) for row in delivered[:30]),
    ]
    actual = collect_rows(identify_language(make_corpus_df(spark, rows), profiles))
    assert Counter(actual) == Counter(
        (doc_id, *nearest_language(text, profiles, 400)) for doc_id, text in rows
    )


def test_ties_are_broken_by_language_name(spark):
    assert collect_rows(
        identify_language(make_corpus_df(spark, [(1, "a")]), {"y": [" a"], "x": [" a"]})
    ) == [(1, "x", 1.0)]


def test_filter_drops_only_documents_matching_no_known_language(
    spark, profiles, delivered
):
    unknown_rows = [
        (-1, None),
        (-2, "12 %% 34"),
        (-3, "Съешь же ещё этих мягких булок"),
        (-4, "日本語のテキスト"),
    ]
    docs_df = make_corpus_df(
        spark, [*unknown_rows, *((row["doc_id"], row["text"]) for row in delivered)]
    )
    filtered_df = keep_known_languages(docs_df, profiles)
    assert filtered_df.schema == docs_df.schema
    assert {row.doc_id for row in filtered_df.collect()} == {
        row["doc_id"] for row in delivered if count_ngrams(row["text"])
    }


def test_handles_missing_labels_and_empty_input(odd_docs, odd_rows, no_docs, profiles):
    assert learn_profiles(odd_docs.withColumn("lang", lit(None))) == {}
    assert set(collect_rows(identify_language(odd_docs, {}).drop("doc_id"))) == {
        ("und", 0.0)
    }
    assert keep_known_languages(odd_docs, {}).count() == sum(
        bool(count_ngrams(text)) for _, text in odd_rows
    )
    assert identify_language(no_docs, profiles).collect() == []


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium_data, tmp_path
):
    docs = pq.read_table(f"{medium_data}/documents.parquet").to_pandas()
    predictions = (
        queries.predicted_languages(spark, medium_data)
        .orderBy("doc_id")
        .toArrow()
        .to_pandas()
    )
    held_out = predictions[predictions.held_out].merge(docs, on="doc_id")
    assert (
        held_out.lang_pred == held_out.lang
    ).mean() > 0.95 and predictions.score.between(0, 1).all()

    docs.loc[docs.doc_id.isin(held_out.doc_id), "lang"] = "xx"
    docs.to_parquet(tmp_path / "documents.parquet")
    assert (
        queries.predicted_languages(spark, str(tmp_path))
        .orderBy("doc_id")
        .toArrow()
        .to_pandas()
        .equals(predictions)
    )
