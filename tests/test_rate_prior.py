"""The prior of reporting rates is found again in counts drawn from a known one."""

from __future__ import annotations

import numpy as np

from pharmacdm.plans.analytics import fit_rate_prior


def test_prior_of_drawn_counts(spark):
    rng = np.random.default_rng(11)
    expected = rng.lognormal(0, 1.2, 20000)
    counts = rng.poisson(rng.gamma(2.0, 1 / 1.5, 20000) * expected)
    pairs = [(int(n), float(e)) for n, e in zip(counts, expected) if n]
    shape, rate = fit_rate_prior(spark.createDataFrame(pairs, "n bigint, expected double"))
    assert abs(shape - 2.0) < 0.25 and abs(rate - 1.5) < 0.25
