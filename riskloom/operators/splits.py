"""Random splits, folds and samples that depend on the keys and a seed, never on row order.

Each key is hashed with the seed. The stable variants compare the hash with fixed thresholds, so a
key's assignment never changes as the data grows, but sizes are only approximate. The exact variants
search for the thresholds that give exact sizes, using a few histograms of the key hashes. In both
cases the assignment is a plain expression, so the table itself is neither sorted nor shuffled.

Rows with the same key are assigned to the same split, so sizes are exact when keys are unique.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright

from riskloom.functions.scalar import equals
from riskloom.functions.sql import quote, text
from riskloom.operators.columns import with_sql_columns
from riskloom.runtime.local import collect_at_most

FOLD_COL = "fold"
ROLE, FIT, HOLDOUT = "role", "fit", "holdout"

HOLDOUT_FRACTION = 0.25
HOLDOUT_SEED = 0
FOLD_SEED = 47
SAMPLE_SEED = 101

_HASH_BITS = 60
_BITS_PER_PASS = 10
_MAX_STRATA = 256
_MAX_HISTOGRAM_CELLS = _MAX_STRATA << _BITS_PER_PASS

_Histograms = Mapping[Hashable, Sequence[tuple[int, int]]]
_SplitRanksFn = Callable[[Sequence[int]], Sequence[Sequence[int]]]


def hash_sample_sql(key: str, fraction: float, seed: int) -> str:
    """Return a SQL predicate that selects approximately ``fraction`` of the keys."""
    return f"{_draw(key, seed)} < {int(_to_exact_fraction(fraction) * 2**_HASH_BITS)}"


def hash_fold_sql(key: str, folds: int, seed: int = FOLD_SEED) -> str:
    """Return SQL that assigns each key a fold from 1 to ``folds``, approximately uniformly."""
    return f"int({_draw(key, seed)} % {folds} + 1)"


def with_holdout(
    df: DataFrame,
    key: str,
    fraction: float = HOLDOUT_FRACTION,
    seed: int = HOLDOUT_SEED,
) -> DataFrame:
    """Add ``role``: "holdout" for exactly ``ceil(fraction * rows)`` rows, "fit" for the rest."""
    exact_fraction = _to_exact_fraction(fraction)
    split_sql = _build_split_sql(
        df,
        key,
        seed,
        lambda sizes: [[math.ceil(exact_fraction * size)] for size in sizes],
    )
    return with_sql_columns(
        df, {ROLE: f"if({split_sql} = 0, {text(HOLDOUT)}, {text(FIT)})"}
    )


def exact_sample_sql(
    df: DataFrame, key: str, fraction: float, seed: int = SAMPLE_SEED
) -> str:
    """Return a SQL predicate that selects exactly ``floor(fraction * rows)`` keys from ``df``.

    The predicate depends only on the key, so it can also sample any table joined to ``df``.
    """
    exact_fraction = _to_exact_fraction(fraction)
    split_sql = _build_split_sql(
        df,
        key,
        seed,
        lambda sizes: [[math.floor(exact_fraction * size)] for size in sizes],
    )
    return f"{split_sql} = 0"


def with_folds(
    df: DataFrame,
    key: str,
    folds: int,
    seed: int = FOLD_SEED,
    stratify_by: str | None = None,
) -> DataFrame:
    """Add ``fold``, from 1 to ``folds``. Fold sizes differ by at most one, with larger folds first.

    If ``stratify_by`` names a low-cardinality column such as a class label, the per-fold counts of
    each of its values also differ by at most one.
    """
    if folds < 2:
        raise ValueError(f"need at least two folds, not {folds}")
    split_sql = _build_split_sql(
        df, key, seed, partial(_compute_fold_boundaries, folds), stratify_by
    )
    return with_sql_columns(df, {FOLD_COL: f"{split_sql} + 1"})


@dataclass
class _ThresholdSearch:
    """Search state for a threshold that lies ``rows_left`` rows past the hash value ``low``."""

    stratum: Hashable
    rows_left: int
    low: int = 0

    def advance(self, histogram: Sequence[tuple[int, int]], shift: int) -> None:
        """Advance ``low`` past every bucket that lies entirely below the threshold."""
        for bucket, row_count in histogram:
            if bucket << shift < self.low:
                continue
            if row_count > self.rows_left:
                self.low = bucket << shift
                return
            self.rows_left -= row_count
            self.low = (bucket + 1) << shift
            if not self.rows_left:
                return


def _draw(key: str, seed: int) -> str:
    return (
        f"shiftrightunsigned(xxhash64(bigint({seed}), {quote(key)}), {64 - _HASH_BITS})"
    )


def _to_exact_fraction(fraction: float) -> Fraction:
    """Convert a float to a ``Fraction``, treating 0.1 as 1/10 rather than the nearest double."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a fraction must be from 0 to 1, not {fraction}")
    return Fraction(fraction).limit_denominator(10**9)


def _compute_fold_boundaries(folds: int, sizes: Sequence[int]) -> list[list[int]]:
    """Return the fold boundary ranks for each stratum, assigning remainder rows round-robin."""
    boundaries, num_assigned = [], 0
    for size in sizes:
        base_size, remainder = divmod(size, folds)
        fold_sizes = [
            base_size + ((fold - num_assigned) % folds < remainder)
            for fold in range(folds)
        ]
        boundaries.append(list(accumulate(fold_sizes[:-1])))
        num_assigned += size
    return boundaries


def _build_split_sql(
    df: DataFrame,
    key: str,
    seed: int,
    split_ranks_fn: _SplitRanksFn,
    stratify_by: str | None = None,
) -> str:
    """Build SQL for each row's zero-based split index.

    Each stratum is split, in key hash order, at the ranks returned by ``split_ranks_fn``.
    """
    hash_sql = _draw(key, seed)
    stratum_sql = "0" if stratify_by is None else quote(stratify_by)
    # The search takes several passes, so cache this projection to decode wide rows only once.
    hashes_df = df.selectExpr(
        f"{stratum_sql} AS stratum", f"{hash_sql} AS draw"
    ).persist()
    try:
        thresholds = _find_thresholds(hashes_df, split_ranks_fn)
    finally:
        hashes_df.unpersist()
    indicators = [
        f"int({equals(stratum_sql, threshold.stratum)} AND {hash_sql} >= {threshold.low})"
        for threshold in thresholds
    ]
    return f"({' + '.join(indicators) or 0})"


def _find_thresholds(
    hashes_df: DataFrame, split_ranks_fn: _SplitRanksFn
) -> list[_ThresholdSearch]:
    """Resolve the hash thresholds ten bits per pass. A billion rows take three or four passes."""
    shift = _HASH_BITS - _BITS_PER_PASS
    histograms = _collect_histograms(hashes_df, shift)
    strata = sorted(histograms, key=repr)
    sizes = [
        sum(row_count for _, row_count in histograms[stratum]) for stratum in strata
    ]
    searches = [
        _ThresholdSearch(stratum, rank)
        for stratum, ranks in zip(strata, split_ranks_fn(sizes), strict=True)
        for rank in ranks
    ]
    pending = searches
    while True:
        for search in pending:
            search.advance(histograms[search.stratum], shift)
        pending = [search for search in pending if search.rows_left]
        if not pending or not shift:
            return searches
        in_pending_bucket = shiftright("draw", shift).isin(
            [search.low >> shift for search in pending]
        )
        shift -= _BITS_PER_PASS
        histograms = _collect_histograms(hashes_df.where(in_pending_bucket), shift)


def _collect_histograms(hashes_df: DataFrame, shift: int) -> _Histograms:
    """Collect each stratum's ``(draw >> shift, row_count)`` pairs in ascending order."""
    counts_df = hashes_df.groupBy("stratum", shiftright("draw", shift)).count()
    histograms = defaultdict(list)
    for stratum, bucket, row_count in collect_at_most(
        counts_df, _MAX_HISTOGRAM_CELLS, "cells of strata"
    ):
        histograms[stratum].append((bucket, row_count))
    return {stratum: sorted(buckets) for stratum, buckets in histograms.items()}
