"""Calibrated quality scores keep the order of the raw ones."""

import numpy as np

from spanfold.llm.quality_classifier import isotonic_steps


def test_frequencies_never_fall():
    rng = np.random.default_rng(3)
    for _ in range(200):
        raw = rng.normal(size=rng.integers(1, 60)).round(1)
        at, frequency = isotonic_steps(raw, (rng.random(len(raw)) < 0.1 + 0.2 * (raw > 0)).astype(float))
        assert (np.diff(at) >= 0).all()
        assert (np.diff(frequency) >= 0).all()
        assert ((0 <= frequency) & (frequency <= 1)).all()
