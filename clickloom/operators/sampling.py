"""Stratified samples, holdouts and cross-validation folds with exact sizes.

Each row ID is hashed with a seed. Sampling ``k`` rows of a class selects those whose hash is at most the
k-th smallest, a threshold found by counting hash prefixes. The result is a plain column expression: it
shuffles no rows and is deterministic regardless of row order, partitioning and task retries.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnull,
    lit,
    shiftright,
    try_divide,
    when,
    xxhash64,
)

from clickloom.functions.columns import sum_columns
from clickloom.schema import DEFAULT_SEED, LABEL

DEFAULT_POSITIVE_SHARE = 0.2
DEFAULT_HOLDOUT_SHARE = 0.1
DEFAULT_FOLDS = 3

# Each counting pass extends the hash prefix by this many bits, which bounds what the driver collects.
_BITS_PER_PASS = 12

# Number of rows to sample for each class label.
ClassQuotas = Mapping[bool, int]


class StratifiedSampler:
    """Samples labelled rows using a deterministic pseudorandom order within each class.

    Samplers with different ``salt`` values are independent, even with the same seed.
    """

    def __init__(
        self,
        df: DataFrame,
        id_col: str,
        salt: str,
        seed: int = DEFAULT_SEED,
        label_col: str = LABEL,
    ) -> None:
        self._label = col(label_col)
        self._ticket = _ticket(id_col, salt, seed)
        self._rows = df.filter(self._label.isNotNull())
        self._coarse_counts = self._count_prefixes(self._rows, 64 - _BITS_PER_PASS)
        self.sizes = {
            label: sum(counts.values()) for label, counts in self._coarse_counts.items()
        }

    def winners(self, quotas: Sequence[ClassQuotas]) -> list[Column]:
        """Return one boolean column per quota that flags the selected rows; null for unlabelled rows."""
        ranks = {
            (label, rank)
            for quota in quotas
            for label, rank in quota.items()
            if 0 < rank < self.sizes[label]
        }
        thresholds = self._tickets_at(ranks)

        def is_selected(label: bool, rank: int) -> Column:
            return (
                self._ticket <= thresholds[label, rank]
                if (label, rank) in ranks
                else lit(rank > 0)
            )

        return [
            when(self._label, is_selected(True, quota[True])).when(
                ~self._label, is_selected(False, quota[False])
            )
            for quota in quotas
        ]

    def _tickets_at(
        self, ranks: Iterable[tuple[bool, int]]
    ) -> dict[tuple[bool, int], int]:
        """Find the hash at each (label, rank) using radix selection on its leading bits."""
        shift = 64 - _BITS_PER_PASS
        buckets = {
            (label, rank): _locate_rank(self._coarse_counts[label], rank)
            for label, rank in ranks
        }
        while buckets and shift:
            can_collect_all = all(
                count <= 2**_BITS_PER_PASS for _, _, count in buckets.values()
            )
            step = shift if can_collect_all else min(shift, _BITS_PER_PASS)
            prefixes = [prefix for prefix, _, _ in buckets.values()]
            candidates_df = self._rows.filter(
                shiftright(self._ticket, shift).isin(prefixes)
            )
            shift -= step
            counts = self._count_prefixes(candidates_df, shift)
            for (label, rank), (prefix, rank_in_bucket, _) in buckets.items():
                child_counts = {
                    child: count
                    for child, count in counts[label].items()
                    if child >> step == prefix
                }
                buckets[label, rank] = _locate_rank(child_counts, rank_in_bucket)
        return {
            label_rank: hash_value for label_rank, (hash_value, _, _) in buckets.items()
        }

    def _count_prefixes(self, df: DataFrame, shift: int) -> dict[bool, dict[int, int]]:
        counts = {True: {}, False: {}}
        for label, prefix, count in (
            df.groupBy(self._label, shiftright(self._ticket, shift)).count().collect()
        ):
            counts[label][prefix] = count
        return counts


def class_counts(df: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Return the class sizes, the positive rate, and the positive weight that would balance the classes."""
    positives = count_if(col(label_col))
    negatives = count_if(~col(label_col))
    return df.agg(
        F.count("*").alias("clicks"),
        positives.alias("positives"),
        negatives.alias("negatives"),
        count_if(isnull(label_col)).alias("unlabelled"),
        try_divide(positives, positives + negatives).alias("positive_rate"),
        try_divide(negatives, positives).alias("positive_weight"),
    )


def downsample_flags(
    df: DataFrame,
    id_col: str,
    shares: Sequence[float],
    seed: int = DEFAULT_SEED,
    label_col: str = LABEL,
) -> list[Column]:
    """For each target positive share, flag all positives and the negatives needed to reach it.

    Shares outside the open interval (0, 1) fall back to the default. Smaller samples are subsets of larger ones.
    """
    sampler = StratifiedSampler(df, id_col, "downsample", seed, label_col)
    positives = sampler.sizes[True]
    return sampler.winners(
        [
            {True: positives, False: required_negative_count(positives, share)}
            for share in shares
        ]
    )


def downsample_flag(
    df: DataFrame,
    id_col: str,
    share: float = DEFAULT_POSITIVE_SHARE,
    seed: int = DEFAULT_SEED,
    label_col: str = LABEL,
) -> Column:
    """Flag the rows of one exact downsample; a share of 0.5 gives a balanced sample."""
    return downsample_flags(df, id_col, [share], seed, label_col)[0]


def approximate_downsample_flag(
    df: DataFrame,
    id_col: str,
    share: float = DEFAULT_POSITIVE_SHARE,
    seed: int = DEFAULT_SEED,
    label_col: str = LABEL,
) -> Column:
    """Flag all positives and a Bernoulli sample of the negatives, using one counting pass over the label column."""
    counts = class_counts(df, label_col).first()
    target_negatives = required_negative_count(counts.positives, share)
    if target_negatives >= counts.negatives:
        return when(col(label_col).isNotNull(), True)
    threshold = 2**64 * target_negatives // counts.negatives - 2**63
    return when(col(label_col), True).when(
        ~col(label_col), _ticket(id_col, "downsample", seed) < threshold
    )


def holdout_flag(
    df: DataFrame,
    id_col: str,
    share: float = DEFAULT_HOLDOUT_SHARE,
    seed: int = DEFAULT_SEED,
    label_col: str = LABEL,
) -> Column:
    """Flag exactly ``share`` of each class, rounded up."""
    if not 0 < share < 1:
        raise ValueError("the holdout share must lie strictly between 0 and 1")
    sampler = StratifiedSampler(df, id_col, "holdout", seed, label_col)
    return sampler.winners(
        [
            {
                label: math.ceil(size * _to_fraction(share))
                for label, size in sampler.sizes.items()
            }
        ]
    )[0]


def fold_number(
    df: DataFrame,
    id_col: str,
    num_folds: int = DEFAULT_FOLDS,
    seed: int = DEFAULT_SEED,
    label_col: str = LABEL,
) -> Column:
    """Assign zero-based stratified fold numbers; fold sizes differ by at most one within each class."""
    if num_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    sampler = StratifiedSampler(df, id_col, "folds", seed, label_col)
    boundaries = [
        {label: size * fold // num_folds for label, size in sampler.sizes.items()}
        for fold in range(1, num_folds)
    ]
    return sum_columns(
        (~is_before_boundary).cast("int")
        for is_before_boundary in sampler.winners(boundaries)
    )


def filter_by_ids(df: DataFrame, ids_df: DataFrame, id_col: str) -> DataFrame:
    """Keep the rows whose ID appears in ``ids_df``; duplicates in ``ids_df`` have no effect."""
    return df.join(ids_df.select(id_col).distinct(), id_col, "left_semi")


def required_negative_count(positives: int, share: float) -> int:
    """Return the number of negatives needed for positives to make up ``share`` of the sample."""
    share = share if 0 < share < 1 else DEFAULT_POSITIVE_SHARE
    return math.ceil(positives * (1 / _to_fraction(share) - 1))


def _to_fraction(share: float) -> Fraction:
    """Convert a share to a fraction without floating-point error, so that 0.1 of 30 is exactly 3."""
    return Fraction(share).limit_denominator(10**9)


def _ticket(id_col: str, salt: str, seed: int) -> Column:
    """Hash the row ID. The hash is a bijection for a single 64-bit input, so distinct IDs never collide."""
    return xxhash64(lit(f"{salt}:{seed}"), col(id_col).cast("long"))


def _locate_rank(counts: Mapping[int, int], rank: int) -> tuple[int, int, int]:
    """Return (prefix, rank within bucket, row count) for the hash bucket that contains ``rank``."""
    for prefix in sorted(counts):
        if rank <= counts[prefix]:
            return prefix, rank, counts[prefix]
        rank -= counts[prefix]
    raise RuntimeError("the rows changed while a sample was being drawn")
