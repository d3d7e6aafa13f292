"""Exact decimal rounding of doubles, done on their binary value.

Spark's ``round`` and ``bround`` round the shortest decimal text of a double,
so ``round(2.675, 2)`` gives 2.68 although the stored value is
2.67499999999999982236431605997495353221893310546875.  Display values must
round the exact binary value instead.  The product ``x * 10**d`` is formed
with Dekker's exact multiplication (1971): ``y`` is the rounded product and
``err`` the exact remainder, so a product that lands on ``.5`` can be told
apart from a true tie.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Veltkamp splitting constant 2**27 + 1 for IEEE doubles.
_SPLITTER = 134217729.0
# Beyond 2**52 every double is an integer, so there is nothing to round.
_INTEGRAL_LIMIT = 4503599627370496.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_double(c: Column | str) -> Column:
    """The value as a double, with NaN turned into null."""
    x = _col(c).cast("double")
    return F.when(~F.isnan(x), x)


def _scaled(x: Column, digits: int):
    p = float(10**digits)
    y = x * F.lit(p)
    c = x * F.lit(_SPLITTER)
    hi = c - (c - x)
    err = (hi * F.lit(p) - y) + (x - hi) * F.lit(p)
    fl = F.floor(y).cast("double")
    return p, y, fl, err


def _round_scaled(x: Column, digits: int, tie_up: bool) -> Column:
    """Nearest integer to x * 10**digits computed on the exact product.

    Exact ties go to even (``tie_up`` false) or upwards (``tie_up`` true).
    """
    p, y, fl, err = _scaled(x, digits)
    tie = y - fl == F.lit(0.5)
    exact_tie = F.rint(y) if not tie_up else fl + F.lit(1.0)
    return (
        F.when(~tie, F.rint(y))
        .when(err > 0, fl + F.lit(1.0))
        .when(err < 0, fl)
        .otherwise(exact_tie)
    )


def round_exact(c: Column | str, digits: int = 2) -> Column:
    """Round to ``digits`` places on the exact binary value, ties to even.

    Null and NaN give null, infinities pass through, -0.0 becomes 0.0.
    """
    x = valid_double(c)
    p = float(10**digits)
    small = F.abs(x * F.lit(p)) < F.lit(_INTEGRAL_LIMIT)
    rounded = F.when(small, _round_scaled(x, digits, tie_up=False) / F.lit(p)).otherwise(x)
    return rounded + F.lit(0.0)


def fixed_digits(c: Column | str, digits: int) -> Column:
    """Fixed-point text with ``digits`` places; exact ties away from zero.

    The magnitude is rounded on its exact binary value and ``-`` is put in
    front of any negative input, so -0.04 gives ``-0.0``.  Null or NaN give
    null.
    """
    x = valid_double(c)
    a = F.abs(x)
    p = 10**digits
    n = _round_scaled(a, digits, tie_up=True).cast("long")
    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit(""))
    body = F.concat(
        F.floor(n / F.lit(p)).cast("string"),
        F.lit("."),
        F.lpad((n % F.lit(p)).cast("string"), digits, "0"),
    )
    small = a * F.lit(float(p)) < F.lit(_INTEGRAL_LIMIT)
    fallback = F.format_string(f"%.{digits}f", x)
    return F.when(x.isNull(), F.lit(None).cast("string")).when(
        small, F.concat(sign, body)
    ).otherwise(fallback)


def safe_long(c: Column | str) -> Column:
    """Truncate to an integer; null, NaN or unparsable give null."""
    return valid_double(c).try_cast("bigint")
