"""Jobs over the live-map viewer's action log, against the current live view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.functions.display import label
from skytrace.operators import latest as L
from skytrace.operators.scan import RunningLast, RunningSum, running
from skytrace.operators.search_index import match_counts
from skytrace.plans import sqltext as S
from skytrace.sources.tables import history, read_table


def actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "viewer_actions")


def _counts(flights: DataFrame, texts: DataFrame) -> DataFrame:
    return match_counts(flights, texts)


def search_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every search typed, the live airborne aircraft it shows."""
    searches = actions(spark, data_dir).where(F.col("kind") == "search").select(
        "action_id", "session_id", F.coalesce("arg", F.lit("")).alias("q")
    ).withColumn("p", F.lower("q"))
    counts = _counts(L.live_flights(history(spark, data_dir)), searches)
    return searches.join(counts, "p", "left").select(
        "action_id", "session_id", "q", F.coalesce("airborne", F.lit(0)).cast("bigint").alias("matches")
    )


SEARCH_HIT_COUNTS_SQL = (
    f"WITH f AS ({S.LIVE}) SELECT a.action_id, a.session_id, coalesce(a.arg, '') AS q, "
    "(SELECT count(*) FROM f WHERE NOT f.on_ground AND (coalesce(a.arg, '') = '' "
    "OR contains(lower(f.callsign), lower(coalesce(a.arg, ''))) "
    "OR contains(f.icao24, lower(coalesce(a.arg, ''))))) AS matches "
    "FROM viewer_actions a WHERE a.kind = 'search'"
)


def selection_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every aircraft selection resolved against the unfiltered live view."""
    selects = actions(spark, data_dir).where(F.col("kind") == "select").select("action_id", "arg")
    flights = L.live_flights(history(spark, data_dir)).where(F.col("icao24") != "").select(
        "icao24", label("callsign", "icao24").alias("label"), "lat", "lon"
    )
    joined = selects.join(flights, selects["arg"] == flights["icao24"], "left")
    return joined.select(
        "action_id",
        F.col("arg").alias("icao24"),
        flights["icao24"].isNotNull().alias("found"),
        "label",
        "lat",
        "lon",
    )


SELECTION_DETAILS_SQL = (
    f"WITH f AS ({S.LIVE}) SELECT a.action_id, a.arg AS icao24, f.icao24 IS NOT NULL AS found, "
    "coalesce(nullif(f.callsign, ''), f.icao24) AS label, f.lat, f.lon "
    "FROM viewer_actions a LEFT JOIN f ON f.icao24 = a.arg AND f.icao24 <> '' WHERE a.kind = 'select'"
)


def session_view_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The viewer's filter state and visible count after every action.

    The state is a running scan per session (toggles counted, latest search,
    latest selection or close) that stays parallel even when one session
    holds a large share of all actions.
    """
    acts = actions(spark, data_dir)
    kind, arg = F.col("kind"), F.col("arg")
    state = running(
        acts,
        key=["session_id"],
        order=["acted_at", "action_id"],
        steps=[
            RunningSum("_toggles", F.when(kind == "toggle_ground", 1).otherwise(0)),
            RunningLast("_query", F.when(kind == "search", F.coalesce(arg, F.lit("")))),
            RunningLast(
                "_selection",
                F.when(kind.isin("select", "close"), F.struct(F.when(kind == "select", arg).alias("sel"))),
            ),
        ],
    )
    replay = state.select(
        "action_id",
        "session_id",
        (F.col("_toggles") % 2 == 0).alias("hide_ground"),
        F.coalesce("_query", F.lit("")).alias("query"),
        F.col("_selection")["sel"].alias("selected"),
    ).withColumn("p", F.lower("query"))
    counts = _counts(L.live_flights(history(spark, data_dir)), replay.select("p"))
    return replay.join(counts, "p", "left").select(
        "action_id",
        "session_id",
        "hide_ground",
        "query",
        "selected",
        F.coalesce(
            F.when(F.col("hide_ground"), F.col("airborne")).otherwise(F.col("aircraft")), F.lit(0)
        ).cast("bigint").alias("visible"),
    )


SESSION_VIEW_REPLAY_SQL = (
    f"WITH f AS ({S.LIVE}), s AS (SELECT action_id, session_id, "
    "sum(CASE WHEN kind = 'toggle_ground' THEN 1 ELSE 0 END) OVER w % 2 = 0 AS hide_ground, "
    "coalesce(last(CASE WHEN kind = 'search' THEN coalesce(arg, '') END IGNORE NULLS) OVER w, '') AS query, "
    "last(CASE WHEN kind IN ('select', 'close') THEN {'sel': CASE WHEN kind = 'select' THEN arg END} END IGNORE NULLS) OVER w AS sel "
    "FROM viewer_actions WINDOW w AS (PARTITION BY session_id ORDER BY acted_at, action_id "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) "
    "SELECT action_id, session_id, hide_ground, query, sel.sel AS selected, "
    "(SELECT count(*) FROM f WHERE (NOT s.hide_ground OR NOT f.on_ground) AND (s.query = '' "
    "OR contains(lower(f.callsign), lower(s.query)) OR contains(f.icao24, lower(s.query)))) AS visible FROM s"
)
