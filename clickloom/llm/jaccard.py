"""An exact Jaccard similarity self-join of documents on their word shingles, using prefix trees.

1. Deduplicate identical shingle sets, keeping the smallest document id as the representative.
2. Prune sets that provably have too many unique shingles to match any other set. This removes most sets.
3. Apply prefix filtering: with shingles in one global order, rarest first, similar sets must share a prefix shingle.
   Route each set to the *hub* (blocking key) of each prefix shingle: the smallest id with it in its indexed prefix.
4. Within each hub, index the sets in a trie and probe it (``set_trie``). Large hubs are hash-partitioned into slices.

Shingles are compared by 57-bit hashes, which is the only approximation.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    max_by,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from clickloom.functions.columns import named
from clickloom.llm.arrays import (
    RaggedArray,
    lengths_to_bounds,
    iter_chunks,
    iter_key_groups,
    run_bounds,
)
from clickloom.llm.components import connected_components
from clickloom.llm.fragments import extend_hash, word_hashes
from clickloom.llm.set_trie import SetTrie
from clickloom.llm.tables import deduplicate_documents, deduplicate_texts
from clickloom.operators.joins import lookup
from clickloom.runtime import materialize, passing_scratch

_HASH_BITS = 57
_CHUNK_BYTES = 2 << 20
# Step 2 samples this multiple of (1 - threshold), the largest fraction of unique shingles a matching set can have.
_WITNESS_FACTOR = 1.6
# Sets per slice. Small slices are cheapest for self-joins; large slices are cheapest when all pairs are joined.
_FIRST_SLICE_SETS, _GRID_SLICE_SETS = 64, 1024


class ShingleJoin:
    """Matches documents whose sets of ``words``-word shingles have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``words`` words forms one shingle;
    null or blank text has none and never matches. Rows with a null id are dropped, and duplicate ids keep the
    greatest text. A task holds about two slices of ``slice_shingles`` shingles, however large a duplicate group is.
    """

    def __init__(
        self,
        docs: DataFrame,
        words: int = 5,
        threshold: float = 0.8,
        slice_shingles: int = 1 << 19,
    ) -> None:
        if words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "words must be at least 1, and threshold above 0 and at most 1"
            )
        self._words = words
        self._slice_shingles = slice_shingles
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        texts = deduplicate_texts(docs)
        with passing_scratch(docs.sparkSession) as persist:
            summaries = materialize(
                self._shingled(texts, _WITNESS_FACTOR * (1 - threshold))
            )
            self._sizes = persist(summaries.select("doc_id", "n_shingles"))
            summaries = summaries.filter(col("n_shingles") > 0)
            self._copies = persist(
                _find_exact_duplicates(summaries.select("doc_id", "digest"))
            )
            candidates = persist(
                self._hopeful_ids(
                    _filter_by_ids(
                        summaries, self._copies.select("doc_id"), "left_anti"
                    )
                )
            )
        with passing_scratch(docs.sparkSession) as persist:
            self._members = persist(
                self._send_to_hubs(
                    self._ordered_sets(_filter_by_ids(texts, candidates))
                )
            )

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the connected component.

        A large hub is first self-joined in small slices, each including the hub's most typical set. Only sets left
        outside its largest component are then compared with the whole hub, so near-duplicates of one text take
        linear time.
        """
        with passing_scratch(self._members.sparkSession) as persist:
            components = persist(self._components(self._members))
        joined = self.membership().join(
            components.toDF("set_id", "component_id"), "set_id", "left"
        )
        return joined.select(
            "doc_id",
            "n_shingles",
            coalesce("component_id", "set_id").alias("component_id"),
        )

    def membership(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``set_id``, the smallest id with the same non-empty shingle set."""
        joined = self._sizes.join(self._copies, "doc_id", "left")
        return joined.withColumn("set_id", coalesce("set_id", "doc_id"))

    def pairs(self) -> DataFrame:
        """Return each matching pair of distinct sets once: ``set_id``, the greater ``other_id`` and ``similarity``."""
        return self._join_tiles(
            self._grid(self._members, self._members), spanning=False
        ).distinct()

    def link_counts(self) -> DataFrame:
        """Return ``doc_id`` and ``n_links``, the number of other documents it matches, including exact duplicates."""
        membership = self.membership()
        sizes = materialize(membership.groupBy("set_id").count())
        edges = self.pairs().selectExpr(
            "stack(2, set_id, other_id, other_id, set_id) AS (own_id, set_id)"
        )
        neighbour_sizes = edges.join(sizes, "set_id").select("own_id", "count")
        totals = (
            sizes.union(neighbour_sizes)
            .groupBy("set_id")
            .agg((F.sum("count") - 1).alias("n_links"))
        )
        return membership.join(materialize(totals), "set_id").select(
            "doc_id", "n_links"
        )

    def _shingled(self, texts: DataFrame, sample_fraction: float) -> DataFrame:
        """Return each set's size, digest and the ``shingles`` in the lowest ``sample_fraction`` of the hash range."""
        words = self._words
        hash_limit = int(min(sample_fraction, 1) * (1 << _HASH_BITS))

        def shingle_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in iter_chunks(batches, "text", _CHUNK_BYTES):
                sets = shingle_sets(batch["text"], words)
                digests = pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())
                samples = [hashes[: hashes.searchsorted(hash_limit)] for hashes in sets]
                shingles = pa.ListArray.from_arrays(
                    lengths_to_bounds(list(map(len, samples))), np.concatenate(samples)
                )
                yield pa.record_batch(
                    [
                        batch["doc_id"],
                        pa.array(map(len, sets), pa.int64()),
                        digests,
                        shingles,
                    ],
                    names,
                )

        names = ["doc_id", "n_shingles", "digest", "shingles"]
        return texts.mapInArrow(
            shingle_batches,
            "doc_id long, n_shingles long, digest binary, shingles array<long>",
        )

    def _hopeful_ids(self, sets: DataFrame) -> DataFrame:
        """Return the ids of sets that may have a match. All sets sample the same hash range, so counts are exact."""
        by_shingle = sets.select(
            "doc_id", explode("shingles").alias("shingle")
        ).groupBy("shingle")
        unique = by_shingle.agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("sets")
        ).filter(col("sets") == 1)
        counts = sets.select("doc_id", "n_shingles").join(
            unique.groupBy("doc_id").count(), "doc_id", "left"
        )
        return counts.filter(
            col("n_shingles") - zeroifnull("count")
            >= _min_shingle_count(self._threshold)
        ).select("doc_id")

    def _ordered_sets(self, texts: DataFrame) -> DataFrame:
        """Keep shingles that occur in multiple sets, encoded to sort by floor(log2) of their document frequency."""
        sets = materialize(self._shingled(texts, 1).drop("digest"))
        exploded = sets.select(
            "doc_id", "n_shingles", explode("shingles").alias("shingle")
        )
        counts = exploded.groupBy("shingle").count().filter(col("count") > 1)
        levels = materialize(
            counts.select("shingle", floor(log2("count")).alias("level"))
        )
        sorted_shingles = sort_array(
            collect_list(shiftleft("level", _HASH_BITS) + col("shingle"))
        )
        sets = exploded.join(levels, "shingle").groupBy("doc_id", "n_shingles")
        sets = sets.agg(
            sorted_shingles.alias("shingles"),
            (F.sum("level") / col("n_shingles")).alias("typicality"),
        )
        return materialize(
            sets.filter(size("shingles") >= _min_shingle_count(self._threshold))
        )

    def _send_to_hubs(self, sets: DataFrame) -> DataFrame:
        """Replicate each set once per hub, marking it ``stored`` (indexed) where it can be the smaller set of a pair.

        Matching a set of equal or greater size requires more overlap, so a shorter prefix suffices for indexing.
        """

        def prefix_length(min_overlap: Fraction) -> Column:
            return (size("shingles") - _min_shingle_count(min_overlap) + 1).cast("int")

        prefix_cols = posexplode(
            F.slice("shingles", 1, prefix_length(self._threshold))
        ).alias("place", "shingle")
        is_stored = col("place") < prefix_length(
            2 * self._threshold / (1 + self._threshold)
        )
        prefixes = sets.select("*", prefix_cols).select(
            "doc_id", "shingle", is_stored.alias("stored")
        )
        min_stored_id = F.min(when(col("stored"), col("doc_id")))
        hubs = prefixes.groupBy("shingle").agg(
            min_stored_id.alias("hub"), F.count("*").alias("sets")
        )
        hubs = materialize(hubs.filter(isnotnull("hub") & (col("sets") > 1)))
        assignments = (
            prefixes.join(hubs, "shingle")
            .groupBy("doc_id", "hub")
            .agg(F.max("stored").alias("stored"))
        )
        return sets.join(assignments, "doc_id")

    def _components(self, members: DataFrame) -> DataFrame:
        anchor_id = max_by("doc_id", struct("typicality", "doc_id")).alias("anchor")
        hubs = materialize(
            members.groupBy("hub").agg(
                self._slices(_FIRST_SLICE_SETS).alias("slices"), anchor_id
            )
        )
        large_hubs = hubs.filter(col("slices") > 1)
        tiles = members.join(hubs, "hub").select(
            *members.columns, _hash_bucket("slices").alias("tile")
        )
        if large_hubs.isEmpty():
            return connected_components(
                self._spanning_links(tiles.withColumn("probes", lit(True)))
            )

        anchors = members.join(
            large_hubs.select("hub", col("anchor").alias("doc_id")), ["hub", "doc_id"]
        )
        tile_keys = materialize(
            tiles.select("hub", "tile").join(large_hubs, "hub", "left_semi").distinct()
        )
        tiles = tiles.unionByName(
            tile_keys.join(anchors.withColumn("stored", lit(True)), "hub")
        )
        components = connected_components(
            self._spanning_links(tiles.withColumn("probes", lit(True)))
        )

        labelled = members.join(large_hubs, "hub", "left_semi").join(
            components, "doc_id", "left"
        )
        labelled = labelled.withColumn(
            "component_id", coalesce("component_id", "doc_id")
        )
        sizes = labelled.groupBy("hub", "component_id").count()
        largest_components = materialize(
            sizes.groupBy("hub").agg(max_by("component_id", "count").alias("main"))
        )
        outliers = labelled.join(largest_components, "hub").filter(
            col("component_id") != col("main")
        )
        outliers = materialize(outliers.select(*members.columns))
        if outliers.isEmpty():
            return components
        return connected_components(
            components.union(self._spanning_links(self._grid(outliers, members)))
        )

    def _spanning_links(self, tiles: DataFrame) -> DataFrame:
        return self._join_tiles(tiles, spanning=True).drop("similarity")

    def _slices(self, max_sets: int) -> Column:
        slices_by_size = least(
            ceil(F.sum("n_shingles") / self._slice_shingles), F.count("*")
        )
        return greatest(slices_by_size, ceil(F.count("*") / max_sets))

    def _grid(self, stored: DataFrame, probes: DataFrame) -> DataFrame:
        """Replicate rows into one tile for each pair of a ``stored`` slice and a ``probes`` slice in the same hub."""
        row_counts, col_counts = (
            side.groupBy("hub").agg(self._slices(_GRID_SLICE_SETS))
            for side in (stored, probes)
        )
        shape = materialize(
            row_counts.toDF("hub", "rows").join(
                col_counts.toDF("hub", "columns"), "hub"
            )
        )
        n_rows, n_cols = col("rows"), col("columns")
        row_tiles = sequence(
            _hash_bucket("rows") * n_cols, (_hash_bucket("rows") + 1) * n_cols - 1
        )
        col_tiles = sequence(_hash_bucket("columns"), n_rows * n_cols - 1, n_cols)
        sides = (
            side.join(shape, "hub").withColumns(
                {"stored": lit(is_stored), "probes": lit(not is_stored)}
            )
            for side, is_stored in ((stored, True), (probes, False))
        )
        left, right = (
            side.withColumn("tile", explode(tiles))
            for side, tiles in zip(sides, (row_tiles, col_tiles))
        )
        return left.unionByName(right)

    def _join_tiles(self, tiles: DataFrame, spanning: bool) -> DataFrame:
        """Return the matching pairs in each tile or, if ``spanning``, only enough edges to preserve connectivity."""
        threshold = self._threshold

        def join_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, tile_batches in iter_key_groups(batches, "hub", "tile"):
                links = list(
                    _compute_tile_links(
                        pa.concat_batches(list(tile_batches)), threshold, spanning
                    )
                )
                if links:
                    yield pa.record_batch(
                        list(map(np.concatenate, zip(*links))),
                        ["set_id", "other_id", "similarity"],
                    )

        tiles = tiles.select(
            "hub", "tile", "doc_id", "n_shingles", "shingles", "stored", "probes"
        )
        sorted_tiles = tiles.repartition("hub", "tile").sortWithinPartitions(
            "hub", "tile", "doc_id"
        )
        return sorted_tiles.mapInArrow(
            join_batches, "set_id long, other_id long, similarity double"
        )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each ``ShingleJoin`` group, preserving all columns."""
    with passing_scratch(docs.sparkSession) as persist:
        groups = ShingleJoin(docs, words, threshold).groups()
        duplicate_ids = persist(
            groups.filter(col("doc_id") != col("component_id")).select("doc_id")
        )
    return _filter_by_ids(deduplicate_documents(docs), duplicate_ids, "left_anti")


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order."""
    hashed = word_hashes(texts)
    remaining = np.repeat(hashed.bounds[1:], hashed.lengths) - np.arange(
        len(hashed.values)
    )
    padded, shingles = (
        np.append(hashed.values, np.zeros(words, np.uint64)),
        hashed.values,
    )
    for offset in range(1, words):
        shingles = extend_hash(
            shingles, padded[offset : offset + len(shingles)] * (remaining > offset)
        )
    shingles = RaggedArray(
        (shingles >> np.uint64(64 - _HASH_BITS)).view(np.int64), hashed.bounds
    )
    counts = np.minimum(shingles.lengths, np.maximum(shingles.lengths - words + 1, 1))
    sorted_hashes = (
        np.sort(shingles.values[start : start + count])
        for start, count in zip(shingles.bounds, counts)
    )
    return [hashes[run_bounds(hashes)[:-1]] for hashes in sorted_hashes]


def _compute_tile_links(
    tile: pa.RecordBatch, threshold: Fraction, spanning: bool
) -> Iterator[tuple[np.ndarray, ...]]:
    stored_rows, probe_rows = (
        np.flatnonzero(tile[side].to_numpy(False)) for side in ("stored", "probes")
    )
    if not len(stored_rows) or not len(probe_rows):
        return
    ids, sizes, sets = (
        tile[name].to_numpy(False) for name in ("doc_id", "n_shingles", "shingles")
    )
    labels = ids.copy()
    trie = SetTrie(sets[stored_rows], sizes[stored_rows])
    for index, matched, overlaps in trie.matches(
        sets[probe_rows], sizes[probe_rows], threshold
    ):
        row = stored_rows[index]
        matched_rows = probe_rows[matched]
        if not spanning:
            has_greater_id = ids[matched_rows] > ids[row]
            similarity = overlaps / (sizes[row] + sizes[matched_rows] - overlaps)
            yield np.full(has_greater_id.sum(), ids[row]), ids[matched_rows][
                has_greater_id
            ], similarity[has_greater_id]
        elif (labels[matched_rows] != labels[row]).any():
            merged_labels = np.unique(np.append(labels[matched_rows], labels[row]))
            labels[np.isin(labels, merged_labels)] = merged_labels[0]
    if (is_relabelled := labels != ids).any():
        yield labels[is_relabelled], ids[is_relabelled], np.full(
            is_relabelled.sum(), np.nan
        )


def _find_exact_duplicates(digests: DataFrame) -> DataFrame:
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("set_id"), F.count("*").alias("copies")
    )
    duplicates = digests.join(materialize(groups.filter(col("copies") > 1)), "digest")
    return duplicates.filter(col("doc_id") != col("set_id")).select("doc_id", "set_id")


def _min_shingle_count(fraction: Fraction) -> Column:
    """Return ``ceil(n_shingles * fraction)`` using integer arithmetic."""
    scaled = col("n_shingles") * fraction.numerator + (fraction.denominator - 1)
    return call_function("div", scaled, lit(fraction.denominator))


def _hash_bucket(n_buckets_col: str) -> Column:
    return pmod(xxhash64("doc_id"), col(n_buckets_col))


def _filter_by_ids(df: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Semi- or anti-join documents with ``ids``. Texts are shuffled only if ``ids`` is too large to broadcast."""
    packed = df.select("doc_id", struct(*map(named, df.columns)).alias("row"))
    return packed.transform(
        lookup(packed, ids, ["doc_id"], ["doc_id"], how=how)
    ).select("row.*")
