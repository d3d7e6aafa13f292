"""Live-view jobs over the history table.

"Where was each aircraft last seen?" and everything the viewer derives from
it: the ground filter, search, lookup, recency order, counts, the list and
detail text, the flights payload, per-country and per-box views, time travel
and the diff between two snapshots.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.functions.display import country_text, ground_status, knots, label, whole, with_unit
from skytrace.functions.display import fixed as fixed_text
from skytrace.functions.times import iso_utc, wall_clock
from skytrace.operators import latest as L
from skytrace.operators import view as V
from skytrace.plans import sqltext as S
from skytrace.schema import FLIGHT_NAMES
from skytrace.settings import DEFAULT_BOX
from skytrace.sources.tables import history

DEFAULT_AIRCRAFT = "e3a5c1"
DEFAULT_SEARCH = "hnx"
DEFAULT_COUNTRY = "Japan"
DEFAULT_MOMENT = dt.datetime(2026, 3, 5, 0, 0, 0)

FLIGHT_LIST = ", ".join(FLIGHT_NAMES)


# -- the live view -----------------------------------------------------------

def positioned_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows with both coordinates present and not NaN."""
    return L.positioned(history(spark, data_dir))


POSITIONED_STATES_SQL = f"SELECT * FROM flight_states WHERE {S.POSITIONED}"


def latest_per_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each aircraft's whole history row with the newest position fix."""
    return L.latest_per_aircraft(history(spark, data_dir))


LATEST_PER_AIRCRAFT_SQL = S.latest("flight_states")


def live_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """One display record per aircraft at its latest position."""
    return L.live_flights(history(spark, data_dir))


LIVE_FLIGHTS_SQL = S.LIVE


def aircraft_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aircraft in the live view, before any ground filter or search."""
    return V.aircraft_count(L.live_flights(history(spark, data_dir)))


AIRCRAFT_COUNT_SQL = f"SELECT count(*) AS count FROM ({S.LIVE})"


def airborne_flights(spark: SparkSession, data_dir: str, enabled: bool = True) -> DataFrame:
    """Live aircraft not on the ground (the viewer's default filter)."""
    return V.hide_grounded(L.live_flights(history(spark, data_dir)), enabled)


AIRBORNE_FLIGHTS_SQL = f"SELECT * FROM ({S.LIVE}) WHERE NOT on_ground"


def search_flights(
    spark: SparkSession, data_dir: str, q: str = DEFAULT_SEARCH, hide_ground: bool = True
) -> DataFrame:
    """Live aircraft whose callsign (any case) or icao24 contains ``q``."""
    flights = V.hide_grounded(L.live_flights(history(spark, data_dir)), hide_ground)
    return V.search(flights, q)


SEARCH_FLIGHTS_SQL = (
    f"SELECT * FROM ({S.LIVE}) WHERE NOT on_ground AND "
    f"(contains(lower(callsign), lower('{DEFAULT_SEARCH}')) "
    f"OR contains(icao24, lower('{DEFAULT_SEARCH}')))"
)


def find_flight(spark: SparkSession, data_dir: str, icao24: str = DEFAULT_AIRCRAFT) -> DataFrame:
    """One aircraft by exact icao24 in the unfiltered live view."""
    return V.find_flight(L.live_flights(history(spark, data_dir)), icao24)


FIND_FLIGHT_SQL = f"SELECT * FROM ({S.LIVE}) WHERE icao24 = '{DEFAULT_AIRCRAFT}'"


RECENCY_SQL_ORDER = (
    "time_position DESC NULLS LAST, icao24 ASC NULLS FIRST, callsign ASC NULLS FIRST, "
    "origin_country ASC NULLS FIRST, lat ASC NULLS FIRST, lon ASC NULLS FIRST"
)


def recent_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live aircraft ranked newest position first."""
    ranked = V.by_recency(L.live_flights(history(spark, data_dir)))
    return ranked.select("rank", *FLIGHT_NAMES)


RECENT_FLIGHTS_SQL = (
    f"SELECT row_number() OVER (ORDER BY {RECENCY_SQL_ORDER}) AS rank, {FLIGHT_LIST} "
    f"FROM ({S.LIVE})"
)


def flight_list(spark: SparkSession, data_dir: str, q: str = "") -> DataFrame:
    """The viewer's side list: visible aircraft newest first, as text."""
    visible = V.search(V.hide_grounded(L.live_flights(history(spark, data_dir))), q)
    ranked = V.by_recency(visible)
    return ranked.select(
        "rank",
        label("callsign", "icao24").alias("label"),
        "icao24",
        country_text("origin_country").alias("country"),
        with_unit("altitude", whole("altitude"), "m").alias("altitude_text"),
        with_unit("velocity", knots("velocity"), "kt").alias("speed_text"),
    )


FLIGHT_LIST_SQL = (
    f"SELECT row_number() OVER (ORDER BY {RECENCY_SQL_ORDER}) AS rank, "
    "coalesce(nullif(callsign, ''), icao24) AS label, icao24, "
    "coalesce(nullif(origin_country, ''), '—') AS country, "
    f"CASE WHEN altitude IS NULL THEN '—' ELSE {S.whole('altitude')} || 'm' END AS altitude_text, "
    f"CASE WHEN velocity IS NULL THEN '—' ELSE {S.whole('velocity * 1.944')} || 'kt' END AS speed_text "
    f"FROM ({S.LIVE}) WHERE NOT on_ground"
)


def detail_columns() -> list:
    return [
        label("callsign", "icao24").alias("label"),
        F.col("icao24"),
        country_text("origin_country").alias("country"),
        with_unit("altitude", whole("altitude"), " m").alias("baro_text"),
        with_unit("geo_altitude", whole("geo_altitude"), " m").alias("geo_text"),
        with_unit("velocity", knots("velocity"), " kt").alias("speed_text"),
        with_unit("heading", whole("heading"), "°").alias("heading_text"),
        with_unit("vertical_rate", fixed_text("vertical_rate", 1), " m/s").alias("vrate_text"),
        ground_status("on_ground").alias("status"),
        fixed_text("lat", 4).alias("lat_text"),
        fixed_text("lon", 4).alias("lon_text"),
    ]


def flight_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail card text of every live aircraft."""
    return L.live_flights(history(spark, data_dir)).select(*detail_columns())


def _dash(col: str, text: str) -> str:
    return f"CASE WHEN {col} IS NULL THEN '—' ELSE {text} END"


FLIGHT_DETAIL_SQL = (
    "SELECT coalesce(nullif(callsign, ''), icao24) AS label, icao24, "
    "coalesce(nullif(origin_country, ''), '—') AS country, "
    f"{_dash('altitude', S.whole('altitude') + ' || ' + repr(' m'))} AS baro_text, "
    f"{_dash('geo_altitude', S.whole('geo_altitude') + ' || ' + repr(' m'))} AS geo_text, "
    f"{_dash('velocity', S.whole('velocity * 1.944') + ' || ' + repr(' kt'))} AS speed_text, "
    f"{_dash('heading', S.whole('heading') + ' || ' + repr('°'))} AS heading_text, "
    f"{_dash('vertical_rate', S.fixed('vertical_rate', 1) + ' || ' + repr(' m/s'))} AS vrate_text, "
    "CASE WHEN on_ground THEN 'ON GROUND' ELSE 'AIRBORNE' END AS status, "
    f"{S.fixed('lat', 4)} AS lat_text, {S.fixed('lon', 4)} AS lon_text "
    f"FROM ({S.LIVE})"
)


def flights_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flights payload: records in recency order with count, time, error."""
    flights = L.live_flights(history(spark, data_dir))
    ranked = V.global_rank(flights, V.payload_order(), name="seq", total="count")
    return ranked.select(
        F.col("seq").cast("int").alias("seq"),
        *FLIGHT_NAMES,
        F.col("count").cast("bigint").alias("count"),
        F.lit(None).cast("string").alias("error"),
        iso_utc(F.current_timestamp()).alias("updated_at"),
    )


# -- narrower views ----------------------------------------------------------

def live_flights_for_country(
    spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Live aircraft whose latest row names ``country`` ('' also selects null).

    An aircraft's newest row may name another country, so the view comes first.
    """
    return L.live_flights(history(spark, data_dir)).where(F.col("origin_country") == F.lit(country))


LIVE_FLIGHTS_FOR_COUNTRY_SQL = f"SELECT * FROM ({S.LIVE}) WHERE origin_country = '{DEFAULT_COUNTRY}'"


def live_flights_in_area(
    spark: SparkSession,
    data_dir: str,
    lamin: float | None = DEFAULT_BOX[0],
    lomin: float | None = DEFAULT_BOX[1],
    lamax: float | None = DEFAULT_BOX[2],
    lomax: float | None = DEFAULT_BOX[3],
) -> DataFrame:
    """Live aircraft inside a box; the box applies after the latest row is chosen."""
    return V.in_area(L.live_flights(history(spark, data_dir)), lamin, lomin, lamax, lomax)


LIVE_FLIGHTS_IN_AREA_SQL = (
    f"SELECT * FROM ({S.LIVE}) WHERE lat BETWEEN {DEFAULT_BOX[0]} AND {DEFAULT_BOX[2]} "
    f"AND lon BETWEEN {DEFAULT_BOX[1]} AND {DEFAULT_BOX[3]}"
)


def live_view_as_of(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_MOMENT
) -> DataFrame:
    """The live view over only the rows ingested up to ``as_of`` (UTC)."""
    states = history(spark, data_dir).where(F.col("ingest_ts") <= wall_clock(as_of))
    return L.live_flights(states)


LIVE_VIEW_AS_OF_SQL = S.flights(
    "(SELECT * FROM flight_states WHERE ingest_ts <= TIMESTAMP '2026-03-05 00:00:00')"
)


def aircraft_track(spark: SparkSession, data_dir: str, icao24: str = DEFAULT_AIRCRAFT) -> DataFrame:
    """Every positioned report of one aircraft, repeats included."""
    rows = L.positioned(history(spark, data_dir)).where(F.col("icao24") == F.lit(icao24))
    return rows.select(
        "time_position", "last_contact", "latitude", "longitude", "baro_altitude",
        "on_ground", "velocity", "true_track", "ingest_ts",
    )


AIRCRAFT_TRACK_SQL = (
    "SELECT time_position, last_contact, latitude, longitude, baro_altitude, on_ground, "
    f"velocity, true_track, ingest_ts FROM flight_states WHERE {S.POSITIONED} "
    f"AND icao24 = '{DEFAULT_AIRCRAFT}'"
)


def country_live_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live and airborne aircraft per displayed origin country."""
    flights = L.live_flights(history(spark, data_dir))
    return flights.groupBy(F.col("origin_country").alias("country")).agg(
        F.count(F.lit(1)).alias("aircraft"),
        F.count(F.when(~F.col("on_ground"), 1)).alias("airborne"),
    )


COUNTRY_LIVE_COUNTS_SQL = (
    "SELECT origin_country AS country, count(*) AS aircraft, "
    f"count(*) FILTER (WHERE NOT on_ground) AS airborne FROM ({S.LIVE}) GROUP BY 1"
)


# -- estimates ---------------------------------------------------------------

# Relative standard deviation asked of the HyperLogLog++ sketches; a 1%
# standard error keeps estimates well within a 5% error bound.
SKETCH_RSD = 0.01


def approx_live_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated aircraft in the live view, from one sketch over the history.

    Null keys are one aircraft of the live view, so one is added when any
    positioned row has no key.
    """
    rows = L.positioned(history(spark, data_dir).select("icao24", "latitude", "longitude"))
    return rows.agg(
        (
            F.approx_count_distinct("icao24", SKETCH_RSD)
            + F.max(F.when(F.col("icao24").isNull(), 1).otherwise(0))
        ).cast("double").alias("aircraft_estimate")
    ).select(F.coalesce("aircraft_estimate", F.lit(0.0)).alias("aircraft_estimate"))


def approx_country_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct aircraft per stored origin country."""
    rows = L.positioned(history(spark, data_dir).select("origin_country", "icao24", "latitude", "longitude"))
    return rows.groupBy("origin_country").agg(
        F.approx_count_distinct("icao24", SKETCH_RSD).cast("double").alias("aircraft_estimate")
    )


# -- snapshot diff -----------------------------------------------------------

def snapshot_changes(
    spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_MOMENT
) -> DataFrame:
    """Aircraft added, removed or updated between two visible snapshots.

    ``before`` is the visible set over rows ingested before ``cutoff`` and
    ``after`` over all rows.  Both latest rows of an aircraft come from one
    aggregation (the second maximum only looks at the earlier rows), so the
    history is scanned and shuffled once; a second, small grouping by the
    displayed key then classifies each aircraft.
    """
    states = history(spark, data_dir).select(L.KEY, *L.RANK_ORDER, "ingest_ts")
    rows = L.positioned(states)
    rank = F.struct(*L.RANK_ORDER)
    early = F.col("ingest_ts") < wall_clock(cutoff)
    best = rows.groupBy(L.KEY).agg(F.max(rank).alias("_after"), F.max(F.when(early, rank)).alias("_before"))

    def airborne(c: str):
        return F.col(c).isNotNull() & ~F.coalesce(F.col(c)["on_ground"], F.lit(False))

    per_key = best.groupBy(F.coalesce(F.col(L.KEY), F.lit("")).alias("icao24")).agg(
        F.max(airborne("_before")).alias("_b"), F.max(airborne("_after")).alias("_a")
    )
    return per_key.where(F.col("_b") | F.col("_a")).select(
        "icao24",
        F.when(~F.col("_b"), "added").when(~F.col("_a"), "removed").otherwise("updated").alias("change"),
    )


_BEFORE = S.flights("(SELECT * FROM flight_states WHERE ingest_ts < TIMESTAMP '2026-03-05 00:00:00')")
SNAPSHOT_CHANGES_SQL = (
    f"WITH b AS (SELECT DISTINCT icao24 FROM ({_BEFORE}) WHERE NOT on_ground), "
    f"a AS (SELECT DISTINCT icao24 FROM ({S.LIVE}) WHERE NOT on_ground) "
    "SELECT coalesce(a.icao24, b.icao24) AS icao24, "
    "CASE WHEN b.icao24 IS NULL THEN 'added' WHEN a.icao24 IS NULL THEN 'removed' "
    "ELSE 'updated' END AS change FROM b FULL OUTER JOIN a ON a.icao24 = b.icao24"
)


# -- ingestion delay ------------------------------------------------------------

# A row counts as late when it is ingested more than this many seconds after
# its last contact.
LATE_SECONDS = 3600


def ingest_delay_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour of ingestion, how far ingestion trails the last contact.

    The delay of a row is ``ingest_ts - last_contact`` in seconds (rows
    without a contact time are counted but have no delay).  Each hour gives
    its rows, the median and 95th percentile delay (approximate, from
    mergeable sketches), the largest delay and the rows later than an hour.
    Resent and late rows show up here as a long tail, which is what the live
    view's staleness comes from.
    """
    rows = history(spark, data_dir).select("ingest_ts", "last_contact")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    ingested = F.timestamp_diff("MICROSECOND", epoch, F.col("ingest_ts")) / F.lit(1e6)
    delay = ingested - F.col("last_contact").cast("double")
    timed = rows.select(F.date_trunc("hour", "ingest_ts").alias("hour"), delay.alias("delay"))
    return timed.groupBy("hour").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("delay").alias("timed"),
        F.percentile_approx("delay", 0.5, 10000).alias("median_delay"),
        F.percentile_approx("delay", 0.95, 10000).alias("p95_delay"),
        F.max("delay").alias("max_delay"),
        F.count(F.when(F.col("delay") > F.lit(float(LATE_SECONDS)), 1)).alias("late_rows"),
    )
