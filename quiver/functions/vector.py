"""Column expressions over vector columns (``ARRAY<FLOAT>`` / ``ARRAY<DOUBLE>``).

All arithmetic is in double.  Sums are left folds from 0.0 in element order,
the same order the Arrow kernels in :mod:`quiver.functions.scoring` use, so an
expression and a kernel give bit-identical scores for the same pair.  That is
what keeps "ties go to the lowest id" stable when identical vectors are scored
on different code paths.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dimension of every vector in a collection.
DIM = 70

_INF = float("inf")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def n_elements(col) -> Column:
    """Element count, NULL for a NULL array."""
    c = _c(col)
    return F.when(c.isNull(), F.lit(None).cast("int")).otherwise(F.size(c))


def all_finite(col) -> Column:
    """True when no element is NULL, NaN or infinite."""
    return F.forall(_c(col), lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < F.lit(_INF)), F.lit(False)))


def sum_squares(col) -> Column:
    """Sum of squared elements, in double."""
    return F.aggregate(
        _c(col), F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")
    )


def l2_norm(col) -> Column:
    """Euclidean length, in double."""
    return F.sqrt(sum_squares(col))


def dot(a, b) -> Column:
    """Sum of element-wise products, in double (NULL-padded if lengths differ)."""
    return F.aggregate(
        F.zip_with(_c(a), _c(b), lambda x, y: x.cast("double") * y.cast("double")),
        F.lit(0.0),
        lambda acc, p: acc + p,
    )


def squared_distance(a, b) -> Column:
    """Squared Euclidean distance, in double."""
    return F.aggregate(
        F.zip_with(_c(a), _c(b), lambda x, y: x.cast("double") - y.cast("double")),
        F.lit(0.0),
        lambda acc, d: acc + d * d,
    )


def cosine(a, b, norm_a=None, norm_b=None) -> Column:
    """Cosine similarity; NULL when either norm is 0.

    Pass precomputed norm columns to avoid recomputing them per pair.
    """
    na = l2_norm(a) if norm_a is None else _c(norm_a)
    nb = l2_norm(b) if norm_b is None else _c(norm_b)
    return F.try_divide(dot(a, b), na * nb)


def is_valid(col, dim: int = DIM) -> Column:
    """Searchable: non-NULL, exactly ``dim`` finite elements and norm above 0."""
    c = _c(col)
    return F.coalesce(
        c.isNotNull() & (F.size(c) == dim) & all_finite(c) & (sum_squares(c) > 0),
        F.lit(False),
    )


def out_of_range(col, lo: float = 0.0, hi: float = 1.0) -> Column:
    """True when some element lies outside ``[lo, hi)``."""
    return F.exists(_c(col), lambda x: (x < F.lit(lo)) | (x >= F.lit(hi)))


def invalid_reason(col, dim: int = DIM, check_range: bool = True) -> Column:
    """First failing check: null, wrong_length, non_finite, zero, out_of_range.

    NULL when the vector passes every check.  ``out_of_range`` rows stay
    searchable; the other reasons make a row unsearchable.
    """
    c = _c(col)
    reason = (
        F.when(c.isNull(), F.lit("null"))
        .when(F.size(c) != dim, F.lit("wrong_length"))
        .when(~all_finite(c), F.lit("non_finite"))
        .when(sum_squares(c) <= 0, F.lit("zero"))
    )
    if check_range:
        reason = reason.when(out_of_range(c), F.lit("out_of_range"))
    return reason


def to_double(col) -> Column:
    """Cast an array column to ``ARRAY<DOUBLE>``."""
    return _c(col).cast("array<double>")


def normalize(col, norm=None) -> Column:
    """Each element divided by the vector's norm (NULL elements for norm 0)."""
    n = l2_norm(col) if norm is None else _c(norm)
    return F.transform(_c(col), lambda x: F.try_divide(x.cast("double"), n))


def quantize(col, lo: float = 0.0, hi: float = 1.0) -> Column:
    """One byte per element: ``floor((x-lo)/(hi-lo)*255)`` clamped to 0..255.

    With ``lo == hi`` every code is 0.  Codes are SMALLINT because Spark's
    byte is signed.
    """
    if hi == lo:
        return F.transform(_c(col), lambda x: F.lit(0).cast("smallint"))
    return F.transform(
        _c(col),
        lambda x: F.least(
            F.greatest(
                F.floor((x.cast("double") - F.lit(lo)) / F.lit(hi - lo) * F.lit(255.0)),
                F.lit(0),
            ),
            F.lit(255),
        ).cast("smallint"),
    )


def dequantize(col, lo: float = 0.0, hi: float = 1.0) -> Column:
    """Inverse of :func:`quantize`: ``lo + code/255*(hi-lo)`` in double."""
    return F.transform(
        _c(col), lambda c: F.lit(lo) + c.cast("double") / F.lit(255.0) * F.lit(hi - lo)
    )
