"""Comparison helpers: DuckDB over a data folder, and order-insensitive row sets."""

from __future__ import annotations

import datetime as dt
import math
import os


def duck(data_dir: str):
    """A DuckDB connection with every table of ``data_dir`` as a view under its name."""
    import duckdb

    con = duckdb.connect()
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    return con


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, places) + 0.0
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def rows(seq, places: int = 6):
    """Rows as a sorted list of tuples with floats rounded, for comparing result sets."""
    return sorted((tuple(_norm(x, places) for x in r) for r in seq), key=repr)
