"""Language identification by rank-order profiles (Cavnar and Trenkle, "N-gram-based text categorization", 1994).

A profile lists the most frequent character n-grams (n = 1 to 3) by descending frequency, with ties broken
lexicographically. Text is lowercased, and each run of characters other than letters and marks counts as one space.
A document is assigned the language whose profile has the smallest out-of-place distance from its own.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    isnotnull,
    lit,
    row_number,
    struct,
)

from clickloom.llm.arrays import (
    RaggedArray,
    lengths_to_bounds,
    iter_chunks,
    row_ranges,
    run_bounds,
)
from clickloom.llm.tables import sanitize_text

# Each language's n-grams, most frequent first. Uses plain types so it is JSON-serializable.
Profiles = Mapping[str, Sequence[str]]

UNDETERMINED = "und"
PROFILE_SIZE = 400
MAX_LANGUAGES = 2000

_SPACE = ord(" ")
_CODE_POINT_BITS = 21
# Chunks are small enough that a text's index and any n-gram in the chunk fit in one 64-bit key.
_CHUNK_BYTES, _CHUNK_ROWS = 1 << 17, 1024
_MAX_BUFFERED_COUNTS = 1 << 20


def learn_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> Profiles:
    """Return the ``size`` most frequent n-grams per language, counted over rows with a non-null ``lang``.

    Counts are pre-aggregated before the shuffle. Rows are not deduplicated. The result is empty without labelled text.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for batch in iter_chunks(batches, "text", 4 * _CHUNK_BYTES, _CHUNK_ROWS):
            languages = batch["lang"].dictionary_encode()
            grams = _count_ngrams(batch["text"], languages.indices.to_numpy())
            buffer.append(
                pa.table(
                    [
                        languages.dictionary.take(grams.owners),
                        grams.packed(),
                        grams.counts,
                    ],
                    names,
                )
            )
            buffered_rows += len(grams.counts)
            if buffered_rows > _MAX_BUFFERED_COUNTS:
                yield from _sum_counts(buffer)
                buffer, buffered_rows = [], 0
        yield from _sum_counts(buffer) if buffer else ()

    names = ["lang", "gram", "count"]
    labelled = (
        docs.where(isnotnull("lang"))
        .select(col("lang").cast("string"), sanitize_text())
        .toDF("lang", "text")
    )
    partial_counts = labelled.mapInArrow(
        count_batches, "lang string, gram long, count long"
    )
    totals = partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "gram"))
    top_grams = totals.select("lang", rank.alias("rank"), "gram").where(
        col("rank") <= size
    )
    profiles: dict[str, list[str]] = {}
    for row in top_grams.orderBy("lang", "rank").take(MAX_LANGUAGES * size + 1):
        profiles.setdefault(row.lang, []).append(_unpack(row.gram))
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values; is it a language column?"
        )
    return profiles


def predict_language(text_col: str, profiles: Profiles) -> Column:
    """Return a struct of ``lang_pred`` and ``score``, computed from the full text in ``text_col``.

    The score is 1 minus the normalized out-of-place distance; n-grams missing from a language's profile get the
    maximum penalty. Ties go to the language that sorts first. Returns ``und`` with score 0 if the text is null or
    has no letters, or if there are no profiles.
    """
    languages = sorted(profiles)
    if not languages:
        return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    size = max(map(len, profiles.values()))
    vocabulary = np.unique(
        [_pack(gram) for grams in profiles.values() for gram in grams]
    )
    # The extra last column is for out-of-vocabulary n-grams. The default rank of 2 * size gives the maximum penalty.
    ranks = np.full(
        (len(languages), len(vocabulary) + 1),
        2 * size,
        np.min_scalar_type(-2 * size - 1),
    )
    for row, language in zip(ranks, languages):
        row[np.searchsorted(vocabulary, list(map(_pack, profiles[language])))] = (
            np.arange(len(profiles[language]))
        )

    @arrow_udf("lang_pred string, score double")
    def predict_batch(texts: pa.Array) -> pa.Array:
        index = pd.Index(vocabulary)
        lang_indices = np.full(len(texts), len(languages))
        scores = np.zeros(len(texts))
        for start, end in row_ranges(
            RaggedArray.of(texts).bounds, _CHUNK_BYTES, _CHUNK_ROWS
        ):
            grams, doc_ranks = _count_ngrams(
                texts[start:end], np.arange(end - start)
            ).most_frequent(size)
            if len(doc_ranks):
                bounds, columns = run_bounds(grams.owners), index.get_indexer(
                    grams.packed()
                )
                out_of_place = (
                    np.minimum(np.abs(row[columns] - doc_ranks), size) for row in ranks
                )
                distances = np.array(
                    [
                        np.add.reduceat(penalties, bounds[:-1])
                        for penalties in out_of_place
                    ]
                )
                rows = start + grams.owners[bounds[:-1]]
                lang_indices[rows] = distances.argmin(axis=0)
                scores[rows] = 1 - distances.min(axis=0) / (np.diff(bounds) * size)
        predictions = pa.array([*languages, UNDETERMINED]).take(lang_indices)
        return pa.StructArray.from_arrays([predictions, scores], ["lang_pred", "score"])

    return predict_batch(sanitize_text(text_col))


def identify_language(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for every row, including rows with duplicate or null ids."""
    return docs.select(
        "doc_id", predict_language("text", profiles).alias("found")
    ).select("doc_id", "found.*")


def keep_known_languages(
    docs: DataFrame, profiles: Profiles, min_score: float = 0.1
) -> DataFrame:
    """Keep rows that contain letters and score at least ``min_score`` for some language, preserving all columns.

    If there are no profiles to score against, only texts without letters are dropped.
    """
    if not profiles:
        return docs.where(sanitize_text().rlike(r"\p{L}"))
    prediction = predict_language("text", profiles)
    return docs.where(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


class _NgramCounts(NamedTuple):
    """Counts by owner (text or language) and n-gram. N-grams are three ``alphabet`` digits, right-padded with zeros."""

    owners: np.ndarray
    digits: np.ndarray
    counts: np.ndarray
    alphabet: np.ndarray

    def packed(self) -> np.ndarray:
        """Pack each n-gram's code points into an integer that is independent of the alphabet."""
        rest, third = np.divmod(self.digits, len(self.alphabet))
        first, second = np.divmod(rest, len(self.alphabet))
        code_points = self.alphabet
        return (
            code_points[first] << _CODE_POINT_BITS | code_points[second]
        ) << _CODE_POINT_BITS | code_points[third]

    def most_frequent(self, size: int) -> tuple[_NgramCounts, np.ndarray]:
        """Return each owner's ``size`` most frequent n-grams and their ranks."""
        n_entries = len(self.counts)
        max_count = self.counts.max(initial=0)
        index_bits = n_entries.bit_length()
        sorted_keys = np.sort(
            (self.owners * max_count + max_count - self.counts) << index_bits
            | np.arange(n_entries)
        )
        bounds = run_bounds(self.owners)
        ranks = np.arange(n_entries) - np.repeat(bounds[:-1], np.diff(bounds))
        top_idx = sorted_keys[ranks < size] & (1 << index_bits) - 1
        return (
            _NgramCounts(
                self.owners[top_idx],
                self.digits[top_idx],
                self.counts[top_idx],
                self.alphabet,
            ),
            ranks[ranks < size],
        )


def _count_ngrams(texts: pa.Array, owner_ids: np.ndarray) -> _NgramCounts:
    """Count the n-grams within each word, including its surrounding spaces. Texts without letters have none."""
    padded = [
        f" {text.lower()} " if any(map(str.isalpha, text)) else "  "
        for text in texts.to_pylist()
    ]
    code_points = np.frombuffer(
        "".join([*padded, "  "]).encode("utf-32-le"), "<u4"
    ).astype(np.intp)
    distinct_points = np.flatnonzero(np.bincount(code_points))
    letters = [
        point
        for point in distinct_points.tolist()
        if unicodedata.category(chr(point))[0] in "LM"
    ]
    alphabet = np.array([0, _SPACE, *letters], np.int64)
    base = len(alphabet)
    key_type = np.int32 if base**3 * (int(owner_ids.max()) + 1) < 1 << 31 else np.int64
    digit_lookup = np.ones(distinct_points[-1] + 1, key_type)
    digit_lookup[letters] = np.arange(2, base)
    digits = digit_lookup.take(code_points)

    owners = np.repeat(owner_ids.astype(key_type) * base**3, list(map(len, padded)))
    unigrams = owners + digits[:-2] * base**2
    bigrams = unigrams + digits[1:-1] * base
    first_is_letter = digits[:-2] > 1
    second_is_letter = digits[1:-1] > 1
    # Invalid n-grams map to sentinel key 0, which is dropped after sorting. Padding guarantees it is present.
    keys = np.concatenate(
        [
            unigrams * first_is_letter,
            bigrams * (first_is_letter | second_is_letter),
            (bigrams + digits[2:]) * second_is_letter,
        ]
    )
    keys.sort()
    bounds = run_bounds(keys)[1:]
    owners, grams = np.divmod(keys[bounds[:-1]], base**3)
    return _NgramCounts(owners.astype(np.int64), grams, np.diff(bounds), alphabet)


def _sum_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
    totals = (
        pa.concat_tables(tables)
        .group_by(["lang", "gram"], use_threads=False)
        .aggregate([("count", "sum")])
    )
    return (
        totals.select(["lang", "gram", "count_sum"])
        .rename_columns(["lang", "gram", "count"])
        .to_batches()
    )


def _pack(gram: str) -> int:
    return sum(ord(char) << _CODE_POINT_BITS * (2 - i) for i, char in enumerate(gram))


def _unpack(packed: int) -> str:
    code_points = (
        packed >> _CODE_POINT_BITS * i & (1 << _CODE_POINT_BITS) - 1 for i in (2, 1, 0)
    )
    return "".join(chr(point) for point in code_points if point)
