"""Detect personal data (PII) by bootstrapping (based on Agichtein and Gravano, "Snowball", 2000).

Identifiers with a verifiable format are the seeds. Their context words form patterns, such as ``phone number: _``.
Patterns and identifiers make up a bipartite graph and are scored alternately: a pattern by the fraction of its corpus
occurrences that contain known identifiers of one kind, and an unknown identifier by the confidence of the trusted
patterns it appears in. Newly trusted identifiers add support to further patterns in the next round. Each distinct
identifier counts once towards a pattern's support, regardless of duplicates.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    product,
    shiftright,
    shiftrightunsigned,
    struct,
    udf,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from clickloom.functions.columns import named
from clickloom.llm.arrays import RaggedArray, iter_chunks
from clickloom.llm.fragments import extend_hash, word_hashes
from clickloom.llm.identifiers import (
    PREFILTER_PATTERN,
    find_candidate_spans,
    find_adjacent_number_spans,
    find_formatted_spans,
)
from clickloom.llm.tables import deduplicate_documents, deduplicate_texts, sanitize_text
from clickloom.runtime import materialize

# A pattern is the two words at these offsets from the identifier; out-of-range positions count as empty words.
_TEMPLATES = {"{} {} _": (-2, -1), "_ {} {}": (1, 2), "{} _": (-1, -1)}
_WORD = re.compile(r"[^\x20\x09-\x0D]+")

_CHUNK_BYTES = 2 << 20
# Log2 size of the bitmap that tasks use to prefilter word pairs before counting. Saturation only affects performance.
_FILTER_BITS = 24
_PATTERN = pa.struct({"pattern_id": pa.int64(), "pattern": pa.string()})
_MENTION = pa.schema(
    {
        "doc_id": pa.int64(),
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "by_format": pa.bool_(),
        "value": pa.string(),
        "patterns": pa.list_(_PATTERN),
    }
)


@dataclass(frozen=True)
class BootstrapSettings:
    """Bootstrapping limits. A trusted pattern needs ``min_support`` distinct known values and ``min_confidence``."""

    min_support: int = 3
    min_confidence: float = 0.6
    rounds: int = 5


class Findings(NamedTuple):
    """The result of ``find_personal_data``.

    ``spans``: ``doc_id``, ``kind``, ``start``, ``end`` (code points, exclusive), ``confidence``, and ``by_format``,
    which is true if the basic format rules alone detect the span.
    ``patterns``: the trusted patterns, with ``pattern``, ``kind``, ``support`` and ``confidence``.
    """

    spans: DataFrame
    patterns: DataFrame


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> Findings:
    """Find email and IP addresses, card and phone numbers, and other identifiers that appear in similar contexts.

    ``seeds`` may add known identifiers (``kind``, ``value``), including new kinds. Every occurrence of a discovered
    value is reported. Null and empty texts yield no spans. Rows with a null id are dropped, and duplicate ids keep
    the maximum text. Ties between kinds for a value are broken by name.
    """
    texts = deduplicate_texts(docs)
    mentions = materialize(
        texts.mapInArrow(_find_mentions, from_arrow_schema(_MENTION))
    )
    format_matches = mentions.where(isnotnull("kind"))
    known_values = format_matches.select("value", "kind")
    if seeds is not None:
        known_values = known_values.union(seeds.select("value", "kind").dropna())
    known_values = materialize(
        known_values.groupBy("value").agg(
            F.min("kind").alias("kind"), lit(1.0).alias("confidence")
        )
    )

    graph = _pattern_graph(texts, mentions, settings.min_support)
    trusted_patterns = materialize(_score_patterns(graph, known_values, settings))
    for _ in range(settings.rounds):
        if (
            trusted_patterns.isEmpty()
            or (
                new_values := materialize(
                    _score_values(graph, trusted_patterns, known_values)
                )
            ).isEmpty()
        ):
            break
        known_values = known_values.unionByName(new_values)
        trusted_patterns = materialize(_score_patterns(graph, known_values, settings))

    span_columns = ("doc_id", "kind", "start", "end")
    format_spans = format_matches.select(
        *span_columns, lit(1.0).alias("confidence"), "by_format"
    )
    inferred_spans = (
        mentions.where(isnull("kind")).drop("kind").join(known_values, "value")
    )
    return Findings(
        format_spans.union(
            inferred_spans.select(*span_columns, "confidence", lit(False))
        ),
        trusted_patterns.drop("pattern_id"),
    )


def redact(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Replace each span of ``text`` with a placeholder for its kind, such as ``[EMAIL]``, merging overlapping spans.

    Texts without spans (including nulls) and all other columns are unchanged. Rows are deduplicated as in
    ``find_personal_data``.
    """
    sorted_spans = array_sort(
        collect_list(struct("start", (-col("end")).alias("shortness"), "end", "kind"))
    )
    spans_by_doc = materialize(spans.groupBy("doc_id").agg(sorted_spans.alias("spans")))
    docs = deduplicate_documents(docs)
    rows = docs.select("doc_id", struct(*map(named, docs.columns)).alias("row")).join(
        spans_by_doc, "doc_id", "left"
    )

    @udf("string", useArrow=True)
    def replace_spans(text: str | None, doc_spans: list | None) -> str | None:
        parts, cursor = [], 0
        for start, _, end, kind in doc_spans or ():
            if start >= cursor:
                parts += text[cursor:start], f"[{kind.upper()}]"
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]]) if parts else None

    text = coalesce(
        replace_spans(when(isnotnull("spans"), sanitize_text("row.text")), "spans"),
        "row.text",
    )
    return rows.select(col("row").withField("text", text).alias("row")).select("row.*")


def _find_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_chunks(batches, "text", _CHUNK_BYTES):
        batch = batch.filter(pc.match_substring_regex(batch["text"], PREFILTER_PATTERN))
        mentions = []
        hashes = word_hashes(batch["text"])
        pattern_ids = _pattern_ids(hashes)
        for doc_id, text, first_word in zip(
            batch["doc_id"].to_pylist(), batch["text"].to_pylist(), hashes.bounds
        ):
            format_spans = find_formatted_spans(text)
            spans = format_spans + find_adjacent_number_spans(text, format_spans)
            spans += [(None, *span) for span in find_candidate_spans(text, spans)]
            words = list(_WORD.finditer(text)) if spans else []
            for span_index, (kind, start, end) in enumerate(spans):
                first = bisect_right(words, start, key=re.Match.end)
                last = bisect_left(words, end, key=re.Match.end)
                patterns = []
                for (template, offsets), ids in zip(_TEMPLATES.items(), pattern_ids):
                    anchor = first if offsets[0] < 0 else last
                    context = (
                        (
                            words[anchor + offset][0]
                            if 0 <= anchor + offset < len(words)
                            else ""
                        )
                        for offset in offsets
                    )
                    patterns.append(
                        (ids[first_word + anchor], template.format(*context).lower())
                    )
                mention = (
                    doc_id,
                    kind,
                    start,
                    end,
                    span_index < len(format_spans),
                    text[start:end],
                    patterns,
                )
                mentions.append(dict(zip(_MENTION.names, mention)))
        yield pa.RecordBatch.from_pylist(mentions, _MENTION)


def _pattern_ids(words: RaggedArray) -> list[np.ndarray]:
    """Return one array per template with the hash of each word's context pattern."""
    positions = np.arange(len(words.values)) + 2 * (words.owners() + 1)
    padded = np.zeros(len(words.values) + 2 * len(words.bounds), np.uint64)
    padded[positions] = words.values
    return [
        (
            extend_hash(
                padded[positions + first_offset], padded[positions + second_offset]
            )
            + np.uint64(index)
        ).view(np.int64)
        for index, (first_offset, second_offset) in enumerate(_TEMPLATES.values())
    ]


def _pattern_graph(
    texts: DataFrame, mentions: DataFrame, min_support: int
) -> DataFrame:
    """Return one edge per pattern and value, with the value's ``share`` of the pattern's occurrences.

    Each value counts once per pattern, so duplicates of one document cannot dominate the scores.
    """
    edges = mentions.select("value", inline("patterns")).groupBy("pattern_id", "value")
    edges = materialize(
        edges.agg(F.min("pattern").alias("pattern"), count("*").alias("mentions"))
    )
    supported = edges.groupBy("pattern_id").agg(
        count("*").alias("values"), F.sum("mentions").alias("mentions")
    )
    supported = materialize(supported.where(col("values") >= min_support))

    bit_index = shiftrightunsigned("pattern_id", 64 - _FILTER_BITS)
    mask = call_function("shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int"))
    bitmap_words = (
        supported.groupBy(shiftright(bit_index, 6)).agg(bit_or(mask)).toArrow()
    )
    word_indices, masks = (column.to_numpy() for column in bitmap_words.columns)

    def count_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = np.zeros(1 << _FILTER_BITS - 6, np.int64)
        bitmap[word_indices] = masks
        for batch in iter_chunks(batches, "text", _CHUNK_BYTES):
            for ids in _pattern_ids(word_hashes(batch["text"])):
                bit_indices = ids >> 64 - _FILTER_BITS & (1 << _FILTER_BITS) - 1
                candidate_ids = ids[
                    (bitmap.take(bit_indices >> 6) >> (bit_indices & 63) & 1).astype(
                        bool
                    )
                ]
                yield pa.record_batch(
                    list(np.unique(candidate_ids, return_counts=True)),
                    ["pattern_id", "occurrences"],
                )

    partial_counts = texts.where(lit(bitmap_words.num_rows > 0)).mapInArrow(
        count_patterns, "pattern_id long, occurrences long"
    )
    totals = partial_counts.groupBy("pattern_id").agg(
        F.sum("occurrences").alias("occurrences")
    )
    # Clamp at zero, as a word may contain several mentions. Add-one smoothing keeps rare patterns from scoring 1.0.
    misses = greatest(col("occurrences") - col("mentions"), lit(0)) + 1
    shares = totals.join(supported, "pattern_id").select(
        "pattern_id", (1 / (col("values") + misses)).alias("share")
    )
    return materialize(
        edges.join(materialize(shares), "pattern_id").select(
            "pattern_id", "pattern", "value", "share"
        )
    )


def _score_patterns(
    graph: DataFrame, known_values: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    confidence = F.round(F.sum(col("share") * col("confidence")), 9).alias("confidence")
    scored = graph.join(known_values, "value").groupBy("pattern_id", "kind")
    scored = scored.agg(
        F.min("pattern").alias("pattern"), count("*").alias("support"), confidence
    )
    return scored.where(
        (col("support") >= settings.min_support)
        & (col("confidence") >= settings.min_confidence)
    )


def _score_values(
    graph: DataFrame, trusted_patterns: DataFrame, known_values: DataFrame
) -> DataFrame:
    """Assign each unknown value the kind with the highest noisy-OR confidence across its trusted patterns."""
    candidates = (
        graph.join(trusted_patterns, "pattern_id")
        .join(known_values, "value", "left_anti")
        .groupBy("value", "kind")
    )
    scored = candidates.agg(
        F.round(1 - product(1 - col("confidence")), 9).alias("confidence")
    )
    return (
        scored.groupBy("value")
        .agg(F.max(struct("confidence", "kind")).alias("best"))
        .select("value", "best.*")
    )
