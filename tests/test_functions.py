"""Scalar column functions on hand-written edge cases."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from skytrace.functions import clean_callsign, round_exact, safe_long
from skytrace.functions.display import fixed, knots, whole


def _values(spark, values, expr, dtype="double"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_round_exact_matches_binary_rounding(spark):
    got = _values(spark, [2.675, 2.665, 0.125, 0.375, None, float("nan"), -0.001, 1e300], round_exact)
    assert got[:5] == [2.67, 2.67, 0.12, 0.38, None]
    assert got[5] is None
    assert got[6] == 0.0 and math.copysign(1.0, got[6]) == 1.0
    assert got[7] == 1e300


def test_round_exact_against_python(spark):
    import random

    rng = random.Random(7)
    values = [round(rng.uniform(-1000, 1000), rng.randint(1, 4)) + rng.choice([0, 0.005, -0.005]) for _ in range(3000)]
    values += [k / 8 for k in range(-400, 400)]
    got = _values(spark, values, round_exact)
    assert got == [round(v, 2) + 0.0 for v in values]


def test_safe_long(spark):
    assert _values(spark, [100.9, float("nan"), None], safe_long) == [100, None, None]


def test_whole_and_knots(spark):
    assert _values(spark, [2.5, -2.5, -0.4, 359.5, None], whole) == ["3", "-2", "0", "360", None]
    assert _values(spark, [100.0, 0.0, None], knots) == ["194", "0", None]


def test_fixed_text(spark):
    one = _values(spark, [0.15, 0.25, -0.25, -0.04, None], lambda c: fixed(c, 1))
    assert one == ["0.1", "0.3", "-0.3", "-0.0", None]
    # 126.99995 is stored just below the tie; 1/32 is an exact tie at 4 places.
    four = _values(spark, [37.45678, 126.99995, 126.99996, 0.03125, -0.03125, 0.0], lambda c: fixed(c, 4))
    assert four == ["37.4568", "126.9999", "127.0000", "0.0313", "-0.0313", "0.0000"]


def test_clean_callsign(spark):
    # Made-up callsigns with edge and inner white space.
    got = _values(spark, ["\tKAL101  ", "        ", None, "　A B​\n", "x\x1f"], clean_callsign, "string")
    assert got == ["KAL101", "", "", "A B​", "x"]
