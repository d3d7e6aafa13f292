"""Display text of the viewer: whole numbers, units, fixed decimals, labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skytrace.functions.numeric import fixed_digits, valid_double

# Shown where a value is missing: EM DASH, U+2014.
DASH = "—"
# Knots per metre per second, as the viewer multiplies it.
KNOTS_PER_MS = 1.944
# Status words of the detail card.
ON_GROUND_TEXT = "ON GROUND"
AIRBORNE_TEXT = "AIRBORNE"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole(c: Column | str) -> Column:
    """Nearest integer with ties towards +infinity, as text; null stays null.

    ``floor(x + 0.5)`` in double precision: 2.5 gives 3, -2.5 gives -2,
    -0.4 gives 0 and 359.5 gives 360.
    """
    x = valid_double(c)
    r = F.floor(x + F.lit(0.5))
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.abs(x) < F.lit(1e18), r.cast("string"))
        .otherwise(F.format_string("%.0f", x))
    )


def knots(c: Column | str) -> Column:
    """Speed in m/s converted to whole knots, as text."""
    return whole(valid_double(c) * F.lit(KNOTS_PER_MS))


def fixed(c: Column | str, digits: int) -> Column:
    """Fixed-point text, rounding the exact value with ties away from zero."""
    return fixed_digits(c, digits)


def or_dash(text: Column, value: Column | None = None) -> Column:
    """``text``, or the dash when ``value`` (default: the text) is null."""
    guard = text if value is None else value
    return F.when(guard.isNull(), F.lit(DASH)).otherwise(text)


def with_unit(value: Column | str, text: Column, unit: str) -> Column:
    """``text`` followed by ``unit``, or the dash when the value is null."""
    v = _col(value)
    return F.when(v.isNull(), F.lit(DASH)).otherwise(F.concat(text, F.lit(unit)))


def label(callsign: Column | str, icao24: Column | str) -> Column:
    """The callsign, or the aircraft address when the callsign is empty."""
    cs = _col(callsign)
    return F.coalesce(F.nullif(cs, F.lit("")), _col(icao24))


def country_text(c: Column | str) -> Column:
    """The country, or the dash when it is empty or null."""
    return F.coalesce(F.nullif(_col(c), F.lit("")), F.lit(DASH))


def ground_status(c: Column | str) -> Column:
    return F.when(_col(c), F.lit(ON_GROUND_TEXT)).otherwise(F.lit(AIRBORNE_TEXT))
