"""Column functions over vector columns: validity, reasons, norms, quantization."""

from __future__ import annotations

import math

import pytest

from quiver.functions import vector as V


@pytest.mark.parametrize("value,lo,hi,code,decoded", [
    (0.5, 0.0, 1.0, 127, 0.498039),
    (0.999, 0.0, 1.0, 254, 0.996078),
    (1.0, 0.0, 1.0, 255, 1.0),
    (-0.5, -1.0, 1.0, 63, -0.505882),
])
def test_quantize_truncates(spark, value, lo, hi, code, decoded):
    df = spark.createDataFrame([([value],)], "x array<double>")
    row = df.select(V.quantize("x", lo, hi).alias("c")).select("c", V.dequantize("c", lo, hi).alias("d")).first()
    assert row["c"][0] == code
    assert row["d"][0] == pytest.approx(decoded, abs=1e-6)


def test_quantize_equal_bounds_gives_zero(spark):
    df = spark.createDataFrame([([0.3, 7.0],)], "x array<double>")
    assert df.select(V.quantize("x", 0.5, 0.5)).first()[0] == [0, 0]


def test_reasons_in_order(spark):
    rows = [(0, None), (1, [0.5] * 69), (2, [float("nan")] + [0.5] * 69), (3, [float("inf")] * 70),
            (4, [0.0] * 70), (5, [1.5] + [0.5] * 69), (6, [0.5] * 70), (7, [])]
    df = spark.createDataFrame(rows, "id int, e array<float>")
    got = {r["id"]: (r["reason"], r["valid"]) for r in
           df.select("id", V.invalid_reason("e").alias("reason"), V.is_valid("e").alias("valid")).collect()}
    assert got == {0: ("null", False), 1: ("wrong_length", False), 2: ("non_finite", False),
                   3: ("non_finite", False), 4: ("zero", False), 5: ("out_of_range", True), 6: (None, True),
                   7: ("wrong_length", False)}


def test_cosine_and_norm(spark):
    df = spark.createDataFrame([([3.0, 4.0], [4.0, 3.0])], "a array<double>, b array<double>")
    row = df.select(V.l2_norm("a").alias("n"), V.cosine("a", "b").alias("c"), V.dot("a", "b").alias("d")).first()
    assert row["n"] == 5.0 and row["d"] == 24.0 and math.isclose(row["c"], 0.96)


def test_normalize_has_unit_length(spark):
    df = spark.createDataFrame([([3.0, 4.0],)], "a array<double>")
    assert df.select(V.l2_norm(V.normalize("a"))).first()[0] == pytest.approx(1.0)
