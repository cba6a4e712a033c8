"""Limits on made-up word frequencies: never more words than allowed, and as many as one limit can let through."""

from __future__ import annotations

import numpy as np
import pytest

from monthcast.llm.vocabulary import lowest_frequency

FREQUENCIES = [*np.random.default_rng(1).zipf(1.3, 3000).clip(1, 10**12).tolist(), *[10**9] * 50]


@pytest.mark.parametrize("most", [0, 20, 60, 500, 2999, 5000])
def test_limit_is_exact(spark, most):
    counts = spark.createDataFrame([(n,) for n in FREQUENCIES], "n long")
    low = lowest_frequency(counts, most)
    assert sum(n >= low for n in FREQUENCIES) <= most
    assert low == 1 or sum(n >= low - 1 for n in FREQUENCIES) > most
