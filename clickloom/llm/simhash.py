"""SimHash fingerprinting and near-duplicate search by Hamming distance, using native Spark expressions.

See Charikar, "Similarity estimation techniques from rounding algorithms", 2002, and Manku, Jain and Das Sarma,
"Detecting near-duplicates for web crawling", 2007.
"""

from __future__ import annotations

from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    array_remove,
    bit_count,
    ceil,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    greatest,
    inline,
    isnotnull,
    least,
    length,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from clickloom.functions.columns import sum_columns, indicator
from clickloom.llm.tables import deduplicate_texts
from clickloom.runtime import materialize

BITS = 64

_TERM_SEPARATOR = r"[^\p{L}\p{M}\p{N}]+"
# Each sum packs the weights of two bits, 32 positions apart. No text has 2**31 characters, so neither half overflows.
_HALF_BITS = BITS // 2
_BOTH_HALVES = 1 << _HALF_BITS | 1


def fingerprint(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the 64-bit ``fingerprint`` of each document's full text.

    Terms are the distinct lower-cased runs of letters and digits, weighted by length because longer terms are rarer.
    A bit is set if the terms whose hash has that bit set account for more than half of the total weight.
    A text without terms is treated as a single term; a null or empty text has fingerprint 0. Rows with a null id are
    dropped, and duplicate ids keep the row with the greatest text.
    """
    return fingerprint_texts(deduplicate_texts(docs))


def fingerprint_texts(texts: DataFrame) -> DataFrame:
    """Like ``fingerprint``, but skip deduplication. The input must already have unique ids."""
    terms = array_remove(array_distinct(split(lower("text"), _TERM_SEPARATOR)), "")
    terms = when(col("text").rlike(r"[\p{L}\p{N}]"), terms).otherwise(array("text"))
    features = texts.select("doc_id", explode_outer(terms).alias("term"))
    features = features.select(
        "doc_id",
        xxhash64("term").alias("hash"),
        length("term").cast("long").alias("weight"),
    )
    bit_weight_sums = (
        F.sum(
            shiftrightunsigned("hash", bit).bitwiseAND(_BOTH_HALVES) * col("weight")
        ).alias(f"for{bit}")
        for bit in range(_HALF_BITS)
    )
    totals = features.groupBy("doc_id").agg(
        F.sum("weight").alias("weight"), *bit_weight_sums
    )

    def compute_bit(bit: int) -> Column:
        bit_weight = shiftrightunsigned(
            f"for{bit % _HALF_BITS}", bit - bit % _HALF_BITS
        ).bitwiseAND((1 << _HALF_BITS) - 1)
        return when(
            bit_weight > col("weight") - bit_weight, _signed_long_literal(1 << bit)
        ).otherwise(0)

    return totals.select(
        "doc_id", sum_columns(map(compute_bit, range(BITS))).alias("fingerprint")
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints: 1 for equal texts, about 0.5 for unrelated ones."""
    return 1 - bit_count(left.bitwiseXOR(right)) / BITS


def as_hex(value: Column) -> Column:
    """Format a fingerprint as 16 hexadecimal digits."""
    return lower(lpad(F.hex(value), BITS // 4, "0"))


def find_near_duplicates(
    df: DataFrame, radius: int = 3, key_blocks: int = 2, slice_size: int = 1024
) -> DataFrame:
    """Return each ``doc_id`` and ``fingerprint`` with a summary of other documents within Hamming distance ``radius``.

    ``n_near`` counts them, and ``first_near_id`` is the smallest id among them and the document itself. Each distinct
    fingerprint is searched once, and pairs are never exploded into rows. Rows with a null fingerprint are dropped.
    """
    df = df.select("doc_id", "fingerprint").filter(isnotnull("fingerprint"))
    groups = _group_by_fingerprint(df)
    matches = _find_neighbours(groups, radius, key_blocks, slice_size)
    near_count = aggregate(
        "near.copies", _signed_long_literal(0), lambda acc, x: acc + x
    )
    near_stats = matches.select(
        "fingerprint",
        array_min("near.first_id").alias("first_id"),
        near_count.alias("copies"),
    )
    totals = groups.unionByName(near_stats).groupBy("fingerprint")
    totals = totals.agg(
        (F.sum("copies") - 1).alias("n_near"), F.min("first_id").alias("first_near_id")
    )
    # Materialize the summary so adaptive query execution can split the join when a fingerprint is skewed.
    return df.join(materialize(totals), "fingerprint").select(
        "doc_id", "fingerprint", "n_near", "first_near_id"
    )


def find_near_pairs(
    df: DataFrame, radius: int = 3, key_blocks: int = 2, slice_size: int = 1024
) -> DataFrame:
    """Return ``fingerprint``, ``other`` and ``distance`` once per pair of distinct fingerprints within ``radius``."""
    matches = _find_neighbours(
        _group_by_fingerprint(df.filter(isnotnull("fingerprint"))),
        radius,
        key_blocks,
        slice_size,
    )
    left, right = col("fingerprint"), col("other")
    pairs = matches.select(left, explode("near.fingerprint").alias("other")).filter(
        left < right
    )
    return pairs.withColumn("distance", bit_count(left.bitwiseXOR(right)))


def _group_by_fingerprint(df: DataFrame) -> DataFrame:
    grouped = df.groupBy("fingerprint")
    return materialize(
        grouped.agg(F.min("doc_id").alias("first_id"), count("*").alias("copies"))
    )


def _find_neighbours(
    groups: DataFrame, radius: int, key_blocks: int, slice_size: int
) -> DataFrame:
    """Return each ``fingerprint`` with the groups ``near`` it, possibly over several rows, listing each exactly once.

    The bits are split into ``radius + key_blocks`` blocks, so near fingerprints match on at least ``key_blocks``.
    Each combination of that many blocks keys one hash table, and only fingerprints in the same bucket are compared.
    Buckets larger than ``slice_size`` are hash-partitioned into slices, and each pair of slices is compared separately.
    """
    if radius < 0 or not 1 <= key_blocks <= BITS - radius:
        raise ValueError(
            f"radius and key_blocks must leave every block at least one of the {BITS} bits"
        )
    block_count = radius + key_blocks
    bounds = [BITS * block // block_count for block in range(block_count + 1)]
    block_masks = [(1 << high) - (1 << low) for low, high in pairwise(bounds)]
    key_masks = array(
        *(
            _signed_long_literal(sum(selected))
            for selected in combinations(block_masks, key_blocks)
        )
    )
    entries = groups.select(
        struct(*groups.columns).alias("entry"), explode(key_masks).alias("mask")
    )
    entries = entries.withColumn(
        "key", col("entry.fingerprint").bitwiseAND(col("mask"))
    )

    sizes = entries.groupBy("mask", "key").count().filter(col("count") > 1)
    buckets = materialize(
        sizes.select("mask", "key", ceil(col("count") / slice_size).alias("slices"))
    )
    slice_id = pmod(xxhash64("entry.fingerprint"), "slices").alias("home")
    replicated = entries.join(buckets, ["mask", "key"])
    replicated = replicated.select(
        "*", slice_id, explode(sequence(lit(0), col("slices") - 1)).alias("away")
    )
    slice_pairs = replicated.groupBy(
        "mask", "key", least("home", "away"), greatest("home", "away")
    )
    slice_pairs = slice_pairs.agg(
        collect_list(struct("entry.*", "home", "away")).alias("members")
    )

    def is_near(entry: Column, other: Column) -> Column:
        """Match a near pair only in the table keyed by its first matching blocks, to avoid duplicates."""
        diff_bits = entry["fingerprint"].bitwiseXOR(other["fingerprint"])
        mask = col("mask")
        skipped = (
            indicator(
                (diff_bits.bitwiseOR(mask).bitwiseAND(_signed_long_literal(block)) == 0)
                & (shiftrightunsigned(mask, low) != 0)
            )
            for block, low in zip(block_masks, bounds)
        )
        return (
            bit_count(diff_bits).between(1, radius)
            & (entry["away"] == other["home"])
            & (sum_columns(skipped) == 0)
        )

    def attach_neighbours(entry: Column) -> Column:
        neighbours = F.filter("members", lambda other: is_near(entry, other))
        return struct(
            entry["fingerprint"].alias("fingerprint"), neighbours.alias("near")
        )

    return slice_pairs.select(inline(transform("members", attach_neighbours))).filter(
        size("near") > 0
    )


def _signed_long_literal(bits: int) -> Column:
    return lit(bits - (1 << BITS) if bits >> BITS - 1 else bits).cast("long")
