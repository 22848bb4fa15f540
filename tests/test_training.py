"""Centres trained in batches against plain NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from quiver.functions.scoring import nearest_rows
from quiver.session import materialize


def _rows(spark, m):
    return materialize(spark.createDataFrame([(x.tolist(),) for x in m], "embedding array<double>").repartition(3))


def _distances(m, c):
    return ((m[:, None] - c[None]) ** 2).sum(axis=2)


def test_nearest_rows_settle_ties_and_near_ties_exactly():
    m = np.random.default_rng(1).random((500, 8)) + 100
    c = m[:40].copy()
    c[7], c[9] = c[3], c[3] + 1e-7
    m[50] = c[9]
    assert nearest_rows(m, c).tolist() == _distances(m, c).argmin(axis=1).tolist()
