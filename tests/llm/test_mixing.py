"""Entropy balancing against a plain root search, on made-up sizes."""

from __future__ import annotations

import numpy as np
import pytest

from epipanel.llm import mixing


def test_rates_meet_each_target_with_one_tilt(spark):
    draw = np.random.default_rng(8)
    shares = {"a": 0.4, "b": 1.0, None: 2.6, "d": 2.9999, "e": 0.001, "full": 3.0, "none": 0.0}
    rows, sizes = [], {}
    for source, share in shares.items():
        size = np.unique(draw.gamma(1, 300, 40).astype(int) + 1)
        n = draw.integers(1, 50, len(size))
        sizes[source] = (size, n, share * float(size @ n))
        rows += [(source, int(s), int(k), sizes[source][2]) for s, k in zip(size, n)]
    cells = spark.createDataFrame(rows, "source string, size long, n long, target double")
    got = mixing.with_balanced_rates(cells).toPandas()
    assert len(got) == len(rows)
    for source, (size, n, target) in sizes.items():
        own = got[got.source.isna() if source is None else got.source == source].sort_values("size")
        assert (own.rate * size * n).sum() == pytest.approx(target, rel=1e-6, abs=1e-6)
        if 0 < target < 3 * size @ n:
            # One tilt for all sizes: the log odds of the rate grow in proportion to the size.
            odds = np.log(2 * own.rate / (3 - own.rate))
            sure = (own.rate < 3 - 1e-9).to_numpy()
            tilts = (odds / size)[sure]
            assert np.ptp(tilts) <= 1e-5 * np.abs(tilts).max() + 1e-12


def test_without_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix_sources(docs).collect() == []
