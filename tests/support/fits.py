"""Track the number of concurrent model fits."""

import pytest
from pyspark.ml import Estimator


def track_concurrent_fits(monkeypatch: pytest.MonkeyPatch) -> list[int]:
    """Return a list that records the number of active fits each time a fit starts."""
    active_fits = []
    counts = []
    original_fit = Estimator.fit

    def count_and_fit(estimator, df):
        active_fits.append(estimator)
        counts.append(len(active_fits))
        try:
            return original_fit(estimator, df)
        finally:
            active_fits.remove(estimator)

    monkeypatch.setattr(Estimator, "fit", count_and_fit)
    return counts
