"""Seeded generation and collection creation."""

from __future__ import annotations

import hashlib

import pytest
from quiver.sources.generate import generate_vectors


def test_element_formula(spark):
    row = generate_vectors(spark, 8, seed=42).where("vec_id = 7").first()
    want = int(hashlib.md5(b"42:7:3").hexdigest()[:6], 16) / 2 ** 24
    assert int(hashlib.md5(b"42:7:3").hexdigest()[:6], 16) == 14_711_905
    assert row["embedding"][3] == pytest.approx(want, abs=1e-7)
    assert round(row["embedding"][3], 6) == 0.876898


def test_same_under_any_partitioning(spark):
    a = generate_vectors(spark, 300, seed=5, partitions=1).orderBy("vec_id").collect()
    b = generate_vectors(spark, 300, seed=5, partitions=7).orderBy("vec_id").collect()
    assert a == b
    assert all(len(r["embedding"]) == 70 and all(0.0 <= x < 1.0 for x in r["embedding"]) for r in a)
