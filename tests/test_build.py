"""Index builds obey the build laws; readers only see complete builds."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from quiver.operators.ivf import cell_count_defaults, codewords_for


def _mat(rows, col):
    return np.array([r[col] for r in rows], dtype=np.float64)


def test_cell_count_tiers():
    assert cell_count_defaults(1_000_000) == 1000
    assert cell_count_defaults(1_000_001) == 408
    assert cell_count_defaults(10_000_000) == 1290
    assert cell_count_defaults(10_000_001) == 745
    assert cell_count_defaults(1000) == 31
    assert cell_count_defaults(3) == 1
    assert cell_count_defaults(0) == 0
    assert codewords_for(1000, 1000) == min(1000, math.isqrt(16 * 1000))


def test_open_index_failures_and_warnings(spark, sf0001, tmp_path):
    from quiver.plans import model
    from quiver.sources.tables import SCHEMAS

    with pytest.raises(FileNotFoundError):
        model.open_index(spark, str(tmp_path))
    spark.createDataFrame([], SCHEMAS["ivf_centroids"]).write.parquet(str(tmp_path / "ivf_centroids.parquet"))
    with pytest.raises(ValueError):
        model.open_index(spark, str(tmp_path))
    with pytest.warns(UserWarning, match="no codebook"):
        rows = model.open_index(spark, sf0001).collect()
    assert any(r["zero_centroid"] for r in rows)
