"""Cells that move between builds, and searches after an insert, against plain NumPy."""

from __future__ import annotations

from collections import Counter

import numpy as np

from quiver.plans import model
from quiver.plans.context import Collection


def _unit(rows):
    m = np.array([list(r) for r in rows], dtype=np.float64)
    return m / np.maximum(np.linalg.norm(m, axis=1, keepdims=True), 1e-300)


def test_rebuild_drift(spark, sf001):
    c = Collection(spark, sf001)
    vectors = _unit(c.valid.toPandas().embedding)
    cells = []
    for name in ("ivf_centroids", "ivf_rebuilt_centroids"):
        t = c.table(name).toPandas().sort_values("cell_id")
        cosine = vectors @ _unit(t.centroid).T
        cosine[:, [not any(x) for x in t.centroid]] = -np.inf
        cells.append(t.cell_id.to_numpy()[cosine.argmax(1)])
    n = Counter(zip(*cells))
    got = {r["cell_id"]: r for r in model.rebuild_drift_report(spark, sf001).collect()}
    assert set(got) == set(t.cell_id)
    for new, row in got.items():
        mine = {o: k for (o, x), k in n.items() if x == new}
        old = min(mine, key=lambda o: (-mine[o], o), default=None)
        if old is not None and min((x for o, x in n if o == old), key=lambda x: (-n[old, x], x)) != new:
            old = None
        members = sum(mine.values())
        assert (row["members"], row["previous_cell"], row["changed"]) == (members, old, members - mine.get(old, 0))
        assert row["changed_share"] == (row["changed"] / members if members else 0)
