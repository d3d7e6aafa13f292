"""Viewer operations on the live view: ground filter, search, lookup, order.

They all act on the display records of :func:`skytrace.operators.latest.live_flights`,
after the latest row is chosen, so an aircraft that landed disappears rather
than falling back to an older airborne row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.operators.ranking import global_rank
from skytrace.schema import FLIGHT_NAMES


def hide_grounded(flights: DataFrame, enabled: bool = True) -> DataFrame:
    """Drop aircraft on the ground (an unknown flag was already made false)."""
    return flights.where(~F.col("on_ground")) if enabled else flights


def search_match(query: Column | str, callsign: str = "callsign", icao24: str = "icao24") -> Column:
    """Literal substring match: lower-cased callsign or icao24 as stored.

    The query is lower-cased but not trimmed; an empty query matches all.
    ``contains`` is a plain substring test, so ``%``, ``.``, ``_`` and ``*``
    only match themselves.
    """
    q = F.lit(query) if isinstance(query, str) else query
    p = F.lower(q)
    return (
        (q == F.lit(""))
        | F.lower(F.col(callsign)).contains(p)
        | F.col(icao24).contains(p)
    )


def search(flights: DataFrame, query: str) -> DataFrame:
    """Live aircraft whose callsign (any case) or icao24 contains the text."""
    if query == "":
        return flights
    return flights.where(search_match(query))


def find_flight(flights: DataFrame, icao24: str) -> DataFrame:
    """Exact, case-sensitive key lookup in the unfiltered live view."""
    return flights.where(F.col("icao24") == F.lit(icao24))


def recency_order() -> list[Column]:
    """Newest position first, then the text and coordinate fields."""
    return [
        F.col("time_position").desc_nulls_last(),
        F.col("icao24").asc_nulls_first(),
        F.col("callsign").asc_nulls_first(),
        F.col("origin_country").asc_nulls_first(),
        F.col("lat").asc_nulls_first(),
        F.col("lon").asc_nulls_first(),
    ]


def payload_order() -> list[Column]:
    """Recency order extended by every display field, so only identical records tie."""
    rest = [c for c in FLIGHT_NAMES if c not in ("time_position", "icao24", "callsign", "origin_country", "lat", "lon")]
    return recency_order() + [F.col(c).asc_nulls_first() for c in rest]


def by_recency(flights: DataFrame, name: str = "rank", order: list[Column] | None = None) -> DataFrame:
    """Live aircraft with their 1-based position in recency order."""
    return global_rank(flights, order or recency_order(), name=name)


def aircraft_count(flights: DataFrame) -> DataFrame:
    """Rows of the live view, 0 when it is empty."""
    return flights.agg(F.count(F.lit(1)).cast("bigint").alias("count"))


def within_box(lat: Column | str, lon: Column | str, lamin, lomin, lamax, lomax) -> Column:
    """Inclusive box test with no antimeridian wrap.

    The bounds may be numbers or columns.  When any bound is null the box is
    open and every row passes; an inverted box holds nothing; null or NaN
    coordinates fail a closed box.
    """
    y = F.col(lat) if isinstance(lat, str) else lat
    x = F.col(lon) if isinstance(lon, str) else lon
    b = [F.lit(v) if not isinstance(v, Column) else v for v in (lamin, lomin, lamax, lomax)]
    open_box = b[0].isNull() | b[1].isNull() | b[2].isNull() | b[3].isNull()
    inside = (y >= b[0]) & (y <= b[2]) & (x >= b[1]) & (x <= b[3]) & ~F.isnan(y) & ~F.isnan(x)
    return open_box | F.coalesce(inside, F.lit(False))


def in_area(flights: DataFrame, lamin, lomin, lamax, lomax) -> DataFrame:
    """Live aircraft inside a bounding box such as the map's viewport."""
    if any(v is None for v in (lamin, lomin, lamax, lomax)):
        return flights
    return flights.where(within_box("lat", "lon", lamin, lomin, lamax, lomax))
