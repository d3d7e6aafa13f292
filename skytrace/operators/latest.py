"""Latest known position per aircraft: the core of the live view.

Each aircraft keeps the one row that ranks highest by :data:`RANK_ORDER`,
every column descending with nulls last.  The ranking is a single
``max(struct(...))`` per key: Spark's struct ordering compares field by field
with nulls lowest, which is exactly "descending, nulls last" for a maximum
(a NaN measure sorts above every number, as in SQL engines that order NaN
last ascending).  Being an ordinary aggregate it gets a map-side partial aggregation, so a hot
aircraft (say a ground transmitter with a third of all rows) is reduced to one
row per input partition before the shuffle instead of landing whole on one
task, and the same expression runs unchanged as a streaming aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.functions.numeric import round_exact
from skytrace.functions.text import clean_callsign, flag_or_false, text_or_empty
from skytrace.schema import FLIGHT_NAMES

KEY = "icao24"

# Columns that decide which row of an aircraft is its latest, most
# significant first; each is compared descending with nulls last.
RANK_ORDER = [
    "time_position",
    "last_contact",
    "latitude",
    "longitude",
    "baro_altitude",
    "geo_altitude",
    "velocity",
    "true_track",
    "vertical_rate",
    "on_ground",
    "callsign",
    "origin_country",
]
# Further columns that make the winner unique when rows agree on RANK_ORDER
# (producer resends differ only here); the newest ingestion wins.
TIE_ORDER = ["ingest_ts", "sensors", "squawk", "spi", "position_source", "category"]


def has_position(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Both coordinates present and not NaN.  Zero is a valid coordinate."""
    lat, lon = F.col(latitude), F.col(longitude)
    return lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)


def positioned(states: DataFrame) -> DataFrame:
    """Rows that carry a usable position.

    The null checks reach the Parquet scan as pushed filters; the NaN checks
    are evaluated right after it.
    """
    return states.where(has_position())


def rank_struct(columns: list[str]) -> Column:
    """Struct whose ordering is the latest-row ordering over ``columns``."""
    order = [c for c in RANK_ORDER if c in columns]
    order += [c for c in TIE_ORDER if c in columns]
    order += [c for c in columns if c not in order and c != KEY]
    return F.struct(*[F.col(c) for c in order])


def latest_rows(states: DataFrame) -> DataFrame:
    """For each ``icao24`` (null keys form one group) its highest-ranked row.

    The input is taken as is; callers filter positions first so that a newer
    row without coordinates never hides an older fix.
    """
    columns = states.columns
    best = (
        states.groupBy(KEY)
        .agg(F.max(rank_struct(columns)).alias("_best"))
        .select(KEY, "_best.*")
    )
    return best.select(*columns)


def latest_per_aircraft(states: DataFrame) -> DataFrame:
    """Whole history row with the newest position fix, per aircraft."""
    return latest_rows(positioned(states))


def flight_columns(latest: DataFrame) -> list[Column]:
    """Display projection of latest rows: cleaned text, rounded measures."""
    return [
        text_or_empty("icao24").alias("icao24"),
        clean_callsign("callsign").alias("callsign"),
        text_or_empty("origin_country").alias("origin_country"),
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"),
        round_exact("baro_altitude").alias("altitude"),
        round_exact("geo_altitude").alias("geo_altitude"),
        round_exact("velocity").alias("velocity"),
        round_exact("true_track").alias("heading"),
        round_exact("vertical_rate").alias("vertical_rate"),
        flag_or_false("on_ground").alias("on_ground"),
        F.col("time_position").cast("bigint").alias("time_position"),
    ]


def to_flights(latest: DataFrame) -> DataFrame:
    """Project latest rows to the twelve-field display record."""
    return latest.select(*flight_columns(latest))


def live_flights(states: DataFrame) -> DataFrame:
    """The live view: one display record per aircraft at its latest fix.

    Only the twelve ranking columns reach the aggregation; the scan reads
    just the columns they need.
    """
    needed = [KEY] + RANK_ORDER
    slim = states.select(*[c for c in needed if c in states.columns])
    return to_flights(latest_rows(positioned(slim))).select(*FLIGHT_NAMES)
