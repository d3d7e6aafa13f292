"""Watch-area jobs: live aircraft and history reports inside named boxes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.operators import areas as A
from skytrace.operators import latest as L
from skytrace.operators import visits as V
from skytrace.plans import sqltext as S
from skytrace.schema import FLIGHT_NAMES
from skytrace.sources.tables import history, read_table


def watch_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "watch_areas")


def area_live_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (watch area, live aircraft inside it)."""
    areas = watch_areas(spark, data_dir).select("area_id", *A.BOUNDS)
    flights = L.live_flights(history(spark, data_dir))
    return A.points_in_areas(flights, areas, "lat", "lon").select("area_id", *FLIGHT_NAMES)


_BOX = (
    "(a.lamin IS NULL OR a.lomin IS NULL OR a.lamax IS NULL OR a.lomax IS NULL OR "
    "({lat} >= a.lamin AND {lat} <= a.lamax AND {lon} >= a.lomin AND {lon} <= a.lomax "
    "AND NOT isnan({lat}) AND NOT isnan({lon})))"
)
AREA_LIVE_FLIGHTS_SQL = (
    f"SELECT a.area_id, f.* FROM watch_areas a JOIN ({S.LIVE}) f ON {_BOX.format(lat='f.lat', lon='f.lon')}"
)


def area_live_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live and airborne aircraft inside each watch area, empty areas included."""
    all_areas = watch_areas(spark, data_dir)
    areas = all_areas.select("area_id", *A.BOUNDS)
    flights = L.live_flights(history(spark, data_dir)).select("lat", "lon", "on_ground")
    counts = (
        A.points_in_areas(flights, areas, "lat", "lon")
        .groupBy("area_id")
        .agg(F.count(F.lit(1)).alias("aircraft"), F.count(F.when(~F.col("on_ground"), 1)).alias("airborne"))
    )
    return all_areas.select("area_id", "area_name").join(counts, "area_id", "left").select(
        "area_id",
        "area_name",
        F.coalesce("aircraft", F.lit(0)).cast("bigint").alias("aircraft"),
        F.coalesce("airborne", F.lit(0)).cast("bigint").alias("airborne"),
    )


AREA_LIVE_COUNTS_SQL = (
    f"WITH f AS ({S.LIVE}) SELECT a.area_id, a.area_name, count(f.icao24) AS aircraft, "
    "count(f.icao24) FILTER (WHERE NOT f.on_ground) AS airborne "
    f"FROM watch_areas a LEFT JOIN f ON {_BOX.format(lat='f.lat', lon='f.lon')} GROUP BY a.area_id, a.area_name"
)


def area_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """History reports and distinct aircraft inside each area over all time."""
    areas = watch_areas(spark, data_dir).select("area_id", *A.BOUNDS)
    states = L.positioned(history(spark, data_dir).select("icao24", "latitude", "longitude"))
    counts = (
        A.points_in_areas(states, areas, "latitude", "longitude")
        .groupBy("area_id")
        .agg(F.count(F.lit(1)).alias("states"), F.count_distinct("icao24").alias("aircraft"))
    )
    return watch_areas(spark, data_dir).select("area_id").join(counts, "area_id", "left").select(
        "area_id",
        F.coalesce("states", F.lit(0)).cast("bigint").alias("states"),
        F.coalesce("aircraft", F.lit(0)).cast("bigint").alias("aircraft"),
    )


AREA_STATE_COUNTS_SQL = (
    f"WITH s AS (SELECT icao24, latitude, longitude FROM flight_states WHERE {S.POSITIONED}) "
    "SELECT a.area_id, count(s.latitude) AS states, count(DISTINCT s.icao24) AS aircraft "
    f"FROM watch_areas a LEFT JOIN s ON {_BOX.format(lat='s.latitude', lon='s.longitude')} GROUP BY a.area_id"
)


def area_visits(spark: SparkSession, data_dir: str, max_gap: int = V.MAX_GAP_SECONDS) -> DataFrame:
    """Every stay of every aircraft inside each area, and whether entry and exit were seen."""
    return V.visits(history(spark, data_dir), watch_areas(spark, data_dir), max_gap)


AREA_VISITS_SQL = (
    f"WITH f AS (SELECT icao24, time_position AS t, latitude, longitude FROM ({S.FIXES}) "
    "WHERE time_position IS NOT NULL AND icao24 <> ''), "
    f"h AS (SELECT a.area_id, f.icao24, f.t, {_BOX.format(lat='f.latitude', lon='f.longitude')} AS held "
    "FROM watch_areas a, f), "
    "n AS (SELECT *, coalesce(t - lag(t) OVER w <= 7200, false) AS near, lag(held) OVER w AS was, "
    "coalesce(lead(t) OVER w - t <= 7200, false) AS near_next, lead(held) OVER w AS next "
    "FROM h WINDOW w AS (PARTITION BY area_id, icao24 ORDER BY t)), "
    "v AS (SELECT *, sum(CASE WHEN near AND was THEN 0 ELSE 1 END) OVER (PARTITION BY area_id, icao24 ORDER BY t) "
    "AS visit FROM n WHERE held) "
    "SELECT area_id, icao24, min(t) AS first_time, max(t) AS last_time, count(*) AS fixes, "
    "bool_or(near AND NOT was) AS entered, bool_or(near_next AND NOT next) AS left_area "
    "FROM v GROUP BY area_id, icao24, visit"
)
