import math

import pytest
from pyspark.sql import functions as F

from candela import functions as fn


def one_col(spark, values, expr, dtype="double"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_rounding_modes_on_ties(spark):
    xs = [0.125, -0.125, 2.5, -2.5, 1.005, 0.0]
    assert one_col(spark, xs, lambda c: fn.round_half_away(c, 2)) == [0.13, -0.13, 2.5, -2.5, 1.0, 0.0]
    assert one_col(spark, xs, lambda c: fn.round_half_even(c, 2)) == [0.12, -0.12, 2.5, -2.5, 1.0, 0.0]
    assert one_col(spark, [2.5, -2.5, 3.5, 0.49999999999999994], lambda c: fn.round_half_away(c, 0)) == [
        3.0, -3.0, 4.0, 0.0,
    ]


def test_rounding_never_gives_negative_zero(spark):
    out = one_col(spark, [-0.00001], lambda c: fn.round_half_away(c, 4))
    assert out == [0.0] and math.copysign(1.0, out[0]) == 1.0


def test_rounding_matches_the_scaled_definition(spark):
    import numpy as np

    rng = np.random.default_rng(7)
    xs = [float(round(v, 5)) for v in rng.uniform(-1000, 1000, 2000)]
    away = one_col(spark, xs, lambda c: fn.round_half_away(c, 4))
    even = one_col(spark, xs, lambda c: fn.round_half_even(c, 4))
    for x, a, e in zip(xs, away, even):
        y = x * 1e4
        assert a == math.copysign(math.floor(abs(y) + 0.5), y) / 1e4 or abs(y - math.trunc(y)) != 0.5
        assert e == float(np.rint(y)) / 1e4


def test_safe_division_and_percent_change(spark):
    df = spark.createDataFrame([(5.0, 0.0), (5.0, None), (11.0, 10.0)], "v double, b double")
    out = [r[0] for r in df.select(fn.pct_change("v", "b")).collect()]
    assert out[0] is None and out[1] is None and out[2] == pytest.approx(10.0)


def test_clip_keeps_null(spark):
    assert one_col(spark, [-1.0, None, 3.0], lambda c: fn.clip(c, lower=0.0)) == [0.0, None, 3.0]


def test_whole_shares(spark):
    out = one_col(spark, [2.5, -2.5, 1.4, float("nan"), None, 7.0], fn.whole_shares)
    assert out == [3, -3, 1, None, None, 7]


def test_nan_to_null(spark):
    assert one_col(spark, [float("nan"), None, 1.5], fn.nan_to_null) == [None, None, 1.5]


def test_labels(spark):
    df = spark.createDataFrame(
        [(2.675, 10.0, 0.125, 1234567.6), (None, -4.55, None, None), (3.0, -0.0, 7.444, 0.4)],
        "p double, r double, v double, n double",
    )
    rows = df.select(
        fn.price_label("p"), fn.return_label("r"), fn.percent_label("v"), fn.volume_label("n")
    ).collect()
    assert tuple(rows[0]) == ("$2.67", "10.0%", "0.12%", "1,234,568")
    assert tuple(rows[1]) == ("$nan", "-4.55%", "nan%", "nan")
    assert tuple(rows[2]) == ("$3.00", "-0.0%", "7.44%", "0")


def test_large_return_label_has_no_exponent(spark):
    df = spark.createDataFrame([(123456789.5,), (20000000.0,)], "r double")
    assert [r[0] for r in df.select(fn.return_label("r")).collect()] == ["123456789.5%", "20000000.0%"]
