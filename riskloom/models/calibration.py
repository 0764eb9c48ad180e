"""Convert model margins to calibrated probabilities."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, exp, greatest, least, lit, try_divide

from riskloom.runtime.compilation import compilable_stages

_MAX_CALIBRATION_BINS = 20
# Limit the bin count so that bins average at least this many minority-class rows.
_MINORITY_ROWS_PER_BIN = 12
# Added to the slope everywhere, so that calibration preserves the ranking by margin.
_MIN_SLOPE = 0.01


class _CalibrationBin(NamedTuple):
    rows: int
    positives: float
    margin_sum: float = 0.0

    @property
    def log_odds(self) -> float:
        return math.log((self.positives + 0.5) / (self.rows - self.positives + 0.5))


@dataclass(frozen=True)
class Calibration:
    """An increasing piecewise linear map from margin to log-odds, defined by ``knots``.

    Spark fits the first tree directly to the labels and the rest to the logistic loss, so linear
    calibration is a poor fit for its margins.
    """

    knots: Sequence[Sequence[float]] = ((0.0, 0.0), (1.0, 2.0))

    @classmethod
    def fit(cls, df: DataFrame, margin: str, label: str) -> "Calibration":
        """Fit on quantile bins of the margin, pooling adjacent bins that violate monotonicity."""
        count, positives = df.agg(F.count("*"), count_if(col(label) == 1)).first()
        if not count:
            return cls()
        num_bins = min(
            _MAX_CALIBRATION_BINS,
            max(2, min(positives, count - positives) // _MINORITY_ROWS_PER_BIN),
        )
        edges = df.approxQuantile(
            margin, [i / num_bins for i in range(1, num_bins)], 1e-4
        )
        bin_index = sum((col(margin) > edge).cast("int") for edge in edges).alias(
            "band"
        )
        with compilable_stages(df.sparkSession):
            bin_stats = (
                df.groupBy(bin_index)
                .agg(F.count("*"), F.sum(label), F.sum(margin))
                .collect()
            )
        bins: list[_CalibrationBin] = []
        for _, *totals in sorted(bin_stats):
            current_bin = _CalibrationBin(*totals)
            while bins and bins[-1].log_odds >= current_bin.log_odds:
                current_bin = _CalibrationBin(*map(sum, zip(bins.pop(), current_bin)))
            bins.append(current_bin)
        initial_fit = cls(
            [[bin_.margin_sum / bin_.rows, bin_.log_odds] for bin_ in bins]
        )
        # Variation within a bin biases the mean score; shift the log-odds to the observed rate.
        expected_positives = df.agg(
            F.sum(initial_fit.probability(col(margin)))
        ).first()[0]
        shift = (
            _CalibrationBin(count, positives).log_odds
            - _CalibrationBin(count, expected_positives).log_odds
        )
        return cls(
            [
                [knot_margin, log_odds + shift]
                for knot_margin, log_odds in initial_fit.knots
            ]
        )

    def probability(self, margin: Column) -> Column:
        """Return the positive-class probability for ``margin``."""
        log_odds = self.knots[0][1] + _MIN_SLOPE * (margin - self.knots[0][0])
        for (x0, y0), (x1, y1) in zip(self.knots, self.knots[1:]):
            fraction = try_divide(margin - x0, lit(x1 - x0))
            log_odds += (y1 - y0) * least(greatest(fraction, lit(0.0)), lit(1.0))
        return 1 / (1 + exp(-log_odds))
