"""Jobs over whole position histories: moves, flights and a history without repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.operators import encounters, fixes
from skytrace.plans import sqltext as S
from skytrace.schema import STATE_NAMES
from skytrace.settings import fresh_dir
from skytrace.sources.tables import history

def live_view_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each live aircraft moved and turned since its previous fix."""
    return fixes.moves(history(spark, data_dir))


_ON_SPHERE = "{0}latitude BETWEEN -90 AND 90 AND isfinite({0}longitude)"
_TURN = f"round({S.round2('n.true_track')} - {S.round2('p.true_track')}, 2)"

LIVE_VIEW_MOVES_SQL = (
    f"WITH f AS ({S.FIXES}), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY icao24 ORDER BY time_position DESC NULLS LAST) AS place FROM f) "
    "SELECT n.icao24, n.time_position, n.latitude AS lat, n.longitude AS lon, "
    "p.time_position AS prev_time, p.latitude AS prev_lat, p.longitude AS prev_lon, "
    f"CASE WHEN {_ON_SPHERE.format('n.')} AND {_ON_SPHERE.format('p.')} THEN "
    "2 * 6371000 * asin(sqrt(least(1.0, pow(sin(radians(n.latitude - p.latitude) / 2), 2) "
    "+ cos(radians(p.latitude)) * cos(radians(n.latitude)) "
    "* pow(sin(radians(n.longitude - p.longitude) / 2), 2)))) END AS distance_m, "
    f"round({_TURN} - 360 * ceil(({_TURN} - 180) / 360), 2) AS turn "
    "FROM r n LEFT JOIN r p ON n.icao24 IS NOT DISTINCT FROM p.icao24 AND p.place = 2 "
    "AND p.time_position IS NOT NULL WHERE n.place = 1"
)


def flight_legs(spark: SparkSession, data_dir: str, max_gap: int = fixes.MAX_GAP_SECONDS) -> DataFrame:
    """The flights each aircraft made, and whether take-off and landing were seen."""
    return fixes.legs(history(spark, data_dir), max_gap)


FLIGHT_LEGS_SQL = (
    f"WITH f AS (SELECT icao24, time_position AS t, latitude, longitude, coalesce(on_ground, false) AS g "
    f"FROM ({S.FIXES}) WHERE time_position IS NOT NULL AND icao24 <> ''), "
    "n AS (SELECT *, lag(g) OVER w AS pg, t - lag(t) OVER w AS before, lead(g) OVER w AS ng, "
    "lead(t) OVER w - t AS after FROM f WINDOW w AS (PARTITION BY icao24 ORDER BY t)), "
    "l AS (SELECT *, sum(CASE WHEN pg IS NULL OR pg OR before > 7200 THEN 1 ELSE 0 END) "
    "OVER (PARTITION BY icao24 ORDER BY t) AS leg FROM n WHERE NOT g) "
    "SELECT icao24, min(t) AS start_time, arg_min(latitude, t) AS start_lat, arg_min(longitude, t) AS start_lon, "
    "max(t) AS end_time, arg_max(latitude, t) AS end_lat, arg_max(longitude, t) AS end_lon, count(*) AS fixes, "
    "bool_or(coalesce(pg AND before <= 7200, false)) AS took_off, "
    "bool_or(coalesce(ng AND after <= 7200, false)) AS landed FROM l GROUP BY icao24, leg"
)


def history_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct state with its first ingestion time and number of copies.

    The clean copy is written as a table of its own and read from there.
    """
    clean = (
        history(spark, data_dir)
        .groupBy(*STATE_NAMES)
        .agg(F.min("ingest_ts").alias("ingest_ts"), F.count(F.lit(1)).alias("copies"))
    )
    path = fresh_dir(spark, "history-clean")
    clean.write.parquet(path)
    return spark.read.schema(clean.schema).parquet(path)


HISTORY_WITHOUT_REPEATS_SQL = (
    f"SELECT {', '.join(STATE_NAMES)}, min(ingest_ts) AS ingest_ts, count(*) AS copies "
    f"FROM flight_states GROUP BY {', '.join(STATE_NAMES)}"
)


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aircraft that came closer to each other than the usual separation, over the whole history."""
    return encounters.close_pairs(history(spark, data_dir))


_AIRBORNE = (
    "SELECT DISTINCT lower(icao24) AS icao24, time_position AS t, latitude AS lat, longitude AS lon, baro_altitude AS h "
    f"FROM flight_states WHERE {S.POSITIONED} AND NOT coalesce(on_ground, false) AND latitude BETWEEN -90 AND 90 "
    "AND isfinite(longitude) AND isfinite(baro_altitude) AND time_position IS NOT NULL AND icao24 <> ''"
)

CLOSE_ENCOUNTERS_SQL = (
    f"WITH r AS ({_AIRBORNE}), p AS (SELECT a.icao24 AS icao24_a, b.icao24 AS icao24_b, a.t AS t_a, b.t AS t_b, "
    "2 * 6371000 * asin(sqrt(least(1.0, pow(sin(radians(b.lat - a.lat) / 2), 2) "
    "+ cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS apart "
    "FROM r a JOIN r b ON b.t BETWEEN a.t - 10 AND a.t + 10 AND a.icao24 < b.icao24 AND abs(a.h - b.h) < 304.8) "
    "SELECT icao24_a, icao24_b, min(least(t_a, t_b)) AS first_time, max(greatest(t_a, t_b)) AS last_time, "
    "min(apart) AS min_distance_m FROM p WHERE apart < 9260 GROUP BY ALL"
)
