"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm import queries
from clickloom.llm.identifiers import (
    KINDS,
    find_candidate_spans,
    find_adjacent_number_spans,
    find_formatted_spans,
)
from clickloom.llm.personal_data import find_personal_data, redact
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus_df, deterministic_settings
from tests.support import collect_rows

TEXT_FRAGMENTS = [
    *"a@.+- (é01",
    "b.c",
    "1.2.",
    "256",
    "0255",
    "4111 1111 1111 1111",
    "+1 555",
]


def digits(value):
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(card_digits):
    return (
        sum(card_digits[::-2])
        + sum(2 * digit - 9 * (digit > 4) for digit in card_digits[-2::-2])
    ) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(digits(value)) <= 19 and passes_luhn(digits(value)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 8 <= len(digits(value)) <= 15),
}


def reference_pii_spans(text):
    matches = (
        (kind, match)
        for kind, (pattern, _) in PII_RULES.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if PII_RULES[kind][1](match[0])
    ]


@settings(deterministic_settings, max_examples=1_500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=16))
def test_formatted_spans_match_reference_and_do_not_overlap_candidates(fragments):
    text = "".join(fragments)
    spans = find_formatted_spans(text)
    assert spans == reference_pii_spans(text)
    for start, end in find_candidate_spans(text, spans):
        assert not any(
            start < span_end and span_start < end for _, span_start, span_end in spans
        )


@pytest.mark.parametrize(
    "unit", ["a", "7", "a@", "1.", "1 ", "+1(", "a.", "1-1a ", "(", "a/"]
)
def test_repetitive_text_is_scanned_in_linear_time(unit):
    text = unit * 100_000 + "1a@"
    start_time = time.process_time()
    list(
        find_candidate_spans(
            text, find_adjacent_number_spans(text, find_formatted_spans(text))
        )
    )
    assert time.process_time() - start_time < 10


def test_adjacent_numbers_are_split_into_separate_spans():
    text = "+1 (555) 010-0199 4111111111111111 5500005555555559 10.0.0.123 4111111111111112"
    adjacent_spans = find_adjacent_number_spans(text, find_formatted_spans(text))
    assert [text[start:end] for _, start, end in adjacent_spans] == [
        *text.split()[3:5],
        "+1 (555) 010-0199",
    ]


def test_patterns_and_identifiers_are_bootstrapped_iteratively(spark):
    seed_texts = [
        f"Please ring me on +44 20 7946 0{number:03} any day" for number in range(20)
    ]
    local_numbers = [f"020 7946 09{number:02}" for number in range(5)]
    texts = [
        *seed_texts,
        *(f"Just ring ME on {number}, then" for number in local_numbers[:4]),
        *(f"Zoë's fax: {number}" for number in local_numbers),
        *(
            f"{word} key = KX{number}9911"
            for number, word in enumerate(["api", "our", "his", "new"])
        ),
        *(f"We sold {100_000 + number} any day" for number in range(40)),
    ]
    seed_keys_df = spark.createDataFrame(
        [("secret", f"KX{number}9911") for number in range(3)], ["kind", "value"]
    )
    findings = find_personal_data(
        make_corpus_df(spark, list(enumerate(texts))), seed_keys_df
    )
    inferred = findings.spans.filter("NOT by_format").collect()
    assert {
        (span.kind, texts[span.doc_id][span.start : span.end]) for span in inferred
    } == {
        *(("phone", number) for number in local_numbers),
        *(("secret", f"KX{number}9911") for number in range(4)),
    }
    learned_patterns = {row.pattern for row in findings.patterns.collect()}
    assert {
        "me on _",
        "fax: _",
    } <= learned_patterns and "_ any day" not in learned_patterns


def test_duplicate_documents_do_not_promote_common_word_to_pattern(spark):
    texts = [
        *(
            f"word{number} the user{number}@example.com of word{number}"
            for number in range(3)
        ),
        *["word0 the user0@example.com of word0"] * 300,
        *(f"all the word{number} here" for number in range(20)),
        "we counted the 250000 sheep",
    ]
    findings = find_personal_data(make_corpus_df(spark, list(enumerate(texts))))
    assert findings.patterns.collect() == []
    assert sorted(span.doc_id for span in findings.spans.collect()) == list(range(303))


def test_confidence_stays_below_one_for_identifiers_in_same_word(spark):
    emails = ",".join(f"user{number}@example.com" for number in range(8))
    findings = find_personal_data(
        make_corpus_df(spark, [(1, f"cc: {emails},ann@intranet")])
    )
    (inferred,) = findings.spans.filter("NOT by_format").collect()
    # Each of the three patterns counts eight known values, one unknown value and one negative pseudocount.
    assert (inferred.kind, inferred.confidence) == ("email", pytest.approx(1 - 0.2**3))
    rescored_confidence = pytest.approx((8 + inferred.confidence) / 10)
    assert [row.confidence for row in findings.patterns.collect()] == [
        rescored_confidence
    ] * 3


def test_redaction_changes_only_detected_spans(spark, odd_rows):
    pii_text = "é 10.0.0.1@example.com, +1 (555) 010-0199 or 4111-1111-1111-1111; not 4111-1111-1111-1112 or 1.2.3.256"
    docs_df = make_corpus_df(spark, [*odd_rows, (50, pii_text), (50, pii_text)])
    redacted_df = redact(docs_df, find_personal_data(docs_df).spans)
    assert redacted_df.dtypes == docs_df.dtypes
    assert collect_rows(redacted_df.select("doc_id", "text"), "doc_id") == [
        *enumerate(EDGE_CASE_TEXTS),
        (50, "é [EMAIL], [PHONE] or [CARD]; not 4111-1111-1111-1112 or 1.2.3.256"),
    ]


def test_empty_input_returns_no_rows(no_docs):
    assert redact(no_docs, find_personal_data(no_docs).spans).collect() == []


def test_job_counts_and_lists_formatted_spans(spark, small_data, delivered):
    texts = {row["doc_id"]: row["text"] or "" for row in delivered}
    actual = collect_rows(queries.personal_data_spans(spark, small_data), "doc_id")
    assert [row[0] for row in actual] == sorted(texts) and any(
        row[-1] for row in actual
    )
    for doc_id, *counts, digest, serialized_spans in actual:
        spans = reference_pii_spans(texts[doc_id])
        expected = [":".join(map(str, span)) for span in spans]
        assert counts == [sum(span[0] == kind for span in spans) for kind in KINDS]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [
            span for span in serialized_spans.split(",") if span in expected
        ] == expected
