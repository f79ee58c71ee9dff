"""The column transforms on ties, missing values, NaN, signs, empty texts and characters outside the basic plane."""

import math
import random
from fractions import Fraction

from pyspark.sql import functions as F

from tablecheck.operators.transforms import (
    filter_above, filter_max_length, flag_odd, parse_integers, product_by, render_template, round_by, square_round,
)
from tablecheck.operators.zip import zip_tables


def positions(spark, values, dtype):
    return spark.createDataFrame(list(enumerate(values)), f"pos bigint, value {dtype}")


def test_filter_above(spark):
    df = positions(spark, [75.0, 75.00000000000001, None, float("nan"), float("inf"), -80.0], "double")
    assert [r.pos for r in filter_above(df, "value", 75).orderBy("pos").collect()] == [1, 4]


def test_filter_max_length(spark):
    df = positions(spark, ["", "\U0001f600" * 3, "\U0001f600" * 4, None, "e\u0301e\u0301", "  x"], "string")
    assert [r.pos for r in filter_max_length(df, "value", 3).orderBy("pos").collect()] == [0, 1, 5]


def test_square_round(spark):
    values = [0.25, -1.5, 0.0, 1.0005, 1234.5678, -0.0125]
    df = positions(spark, values, "double")
    got = [r.squared for r in square_round(df, "value").orderBy("pos").collect()]
    assert got == [round(v * v, 3) for v in values]
    assert got[0] == 0.062  # a tie goes to the even digit


def test_flag_odd(spark):
    df = positions(spark, [0, -1, -2, 2**63 - 1, -(2**63), None], "bigint")
    assert [r.is_odd for r in flag_odd(df, "value").orderBy("pos").collect()] == [
        False, True, False, True, False, None
    ]


def test_round_by_position(spark):
    vals = [0.25, 2.675, -1.0005, 1e17, 7.0, -0.0000005]
    df = positions(spark, vals, "double")
    got = [r.rounded for r in round_by(df, "value", F.col("pos") + 1).orderBy("pos").collect()]
    assert got == [round(v, i + 1) for i, v in enumerate(vals)]


def test_zip_stops_at_shorter(spark):
    left = spark.createDataFrame([(i, c) for i, c in enumerate(["x", None, "z"])], "k bigint, letter string")
    right = spark.createDataFrame([(9 - i, i * i) for i in range(5)], "k2 bigint, number bigint")
    z = zip_tables(left, right, ["k"], ["k2"]).orderBy("row_idx").collect()
    assert [(r.letter, r.number) for r in z] == [("x", 16), (None, 9), ("z", 4)]


def test_render_template(spark):
    df = spark.createDataFrame([("100%", -4), ("", 0)], "part string, n int")
    assert [r.message for r in render_template(df, "<%s> %d%%", ["part", "n"]).collect()] == ["<100%> -4%", "<> 0%"]


def test_parse_integers(spark):
    texts = [" 12 ", "+7", "1_000", "1.0", "", "9" * 20, None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [(r.parsed, r.status) for r in parse_integers(df, "s").collect()]
    assert got == [(12, "ok"), (7, "ok"), (1000, "ok"), (None, "invalid"), (None, "invalid"), (None, "overflow"), (None, "missing")]


def exact_product(values):
    exact = math.prod(map(Fraction, values))
    try:
        return float(exact)
    except OverflowError:
        return math.inf if exact > 0 else -math.inf


def test_product(spark):
    df = spark.createDataFrame([(1, v) for v in [-2.5, 8.0, 0.125, 3.0]] + [(2, None)], "g int, v double")
    assert {r.g: (r.n_values, r.product) for r in product_by(df, "v", ["g"]).collect()} == {1: (4, -7.5), 2: (0, 1.0)}
    assert [tuple(r) for r in product_by(df, "v").collect()] == [(4, -7.5)]
    assert [tuple(r) for r in product_by(df.limit(0), "v").collect()] == [(0, 1.0)]


def test_product_is_rounded_once(spark):
    """Groups of many factors, results half way between two doubles, and results at both ends of the range."""
    rng = random.Random(5)
    groups = [[rng.uniform(0.5, 100) for _ in range(n)] for n in (2, 3, 40, 900)]
    groups += [[rng.choice([0.1, 3.0, 7.5, -0.3]) for _ in range(n)] for n in (5, 300)]
    # 54-bit products of odd numbers lie half way between two doubles.
    groups += [[3.0, 3.0], [5.0], [3.0, 5.0, 600479950316065.0], [2.0**52 + 1, 3.0], [2.0**53 - 1, 2.0**53 - 1], [3.0, 4503599627370497.0, 2.0**-60]]
    groups += [[1e200, 1e200, 1e-300], [1e300, 1e300], [-1e300, 1e300], [1e-160, 3.3e-160], [7e-170, 3e-155], [5e-324, 0.5], [5e-324, 0.75], [5e-324] * 3, [1.7976931348623157e308, 1.0000000000000002]]
    rows = [(g, v) for g, values in enumerate(groups) for v in values]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "g int, v double").repartition(7)
    got = {r.g: r.product for r in product_by(df, "v", ["g"]).collect()}
    assert got == {g: exact_product(values) for g, values in enumerate(groups)}


def test_product_of_zero_and_endless_values(spark):
    inf = float("inf")
    df = spark.createDataFrame([(1, -2.0), (1, 0.0), (2, -1e-300), (2, 1e-300), (3, inf), (3, -1.0), (4, inf), (4, 0.0), (5, float("nan"))], "g int, v double")
    got = {r.g: (r.n_values, str(r.product)) for r in product_by(df, "v", ["g"]).collect()}
    assert got == {1: (2, "0.0"), 2: (2, "-0.0"), 3: (2, "-inf"), 4: (2, "0.0"), 5: (0, "1.0")}
