"""Position fixes in time order: the last move of each aircraft, and the flights it made.

A fix is the best row of one aircraft and one ``time_position``.  Grouping by
both spreads a hot aircraft over all tasks, and the steps that need the order
of fixes use the parallel scan of :mod:`skytrace.operators.scan`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.functions.numeric import round_exact
from skytrace.functions.text import flag_or_false
from skytrace.operators.latest import KEY, RANK_ORDER, positioned, rank_struct
from skytrace.operators.scan import RunningLast, RunningSum, running

EARTH_RADIUS_M = 6_371_000
MAX_GAP_SECONDS = 7200
TIME = "time_position"


def fixes(states: DataFrame) -> DataFrame:
    """Per aircraft and ``time_position`` the row that the live view would choose."""
    rows = positioned(states.select(KEY, *RANK_ORDER))
    best = rows.groupBy(KEY, F.col(TIME).alias("_time")).agg(F.max(rank_struct(rows.columns)).alias("_best"))
    return best.select(KEY, "_best.*")


def timed_fixes(states: DataFrame) -> DataFrame:
    """The fixes that have a time and an address."""
    return fixes(states.where(F.col(TIME).isNotNull() & (F.col(KEY) != "")))


def close_in_time(earlier: Column, later: Column, max_gap: int) -> Column:
    """Whether two fixes are at most ``max_gap`` seconds apart; false if one is missing."""
    return F.coalesce(F.try_subtract(later, earlier) <= max_gap, F.lit(False))


def on_sphere(lat: Column, lon: Column) -> Column:
    return lat.between(-90, 90) & (F.abs(lon) < float("inf"))


def distance_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance in metres; null where a coordinate is not on the globe."""
    north = F.sin(F.radians(lat_b - lat_a) / 2)
    east = F.sin(F.radians(lon_b - lon_a) / 2)
    half = north * north + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * east * east
    length = 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(half, F.lit(1.0))))
    return F.when(on_sphere(lat_a, lon_a) & on_sphere(lat_b, lon_b), length)


def turn(before: Column, after: Column) -> Column:
    """Change of heading in degrees, above -180 and up to 180; clockwise is positive."""
    change = F.round(round_exact(after) - round_exact(before), 2)
    return F.round(change - 360 * F.ceil((change - 180) / 360), 2)


def moves(states: DataFrame) -> DataFrame:
    """Each live aircraft's current fix, the one before, and the way between them.

    An aircraft with a single fix has nulls for the fix before, distance and
    turn.  A fix without a time is never the one before.
    """
    last = F.when(F.col(TIME).isNotNull(), F.struct(TIME, "latitude", "longitude", "true_track"))
    ordered = running(fixes(states), [KEY], [TIME], [RunningLast("_before", last, inclusive=False)])
    newest = ordered.groupBy(KEY).agg(
        F.max(F.struct(TIME, "latitude", "longitude", "true_track", "_before")).alias("_now")
    )
    now, before = F.col("_now"), F.col("_now._before")
    return newest.select(
        KEY,
        now[TIME].alias(TIME),
        now["latitude"].alias("lat"),
        now["longitude"].alias("lon"),
        before[TIME].alias("prev_time"),
        before["latitude"].alias("prev_lat"),
        before["longitude"].alias("prev_lon"),
        distance_m(before["latitude"], before["longitude"], now["latitude"], now["longitude"]).alias("distance_m"),
        turn(before["true_track"], now["true_track"]).alias("turn"),
    )


def legs(states: DataFrame, max_gap: int = MAX_GAP_SECONDS) -> DataFrame:
    """The flights of each aircraft: longest runs of airborne fixes at most ``max_gap`` seconds apart.

    ``took_off`` and ``landed`` say whether the fix just before or after the
    flight is on the ground and as close in time.  Fixes without a time or an
    address belong to no flight.
    """
    points = timed_fixes(states).select(KEY, TIME, "latitude", "longitude", flag_or_false("on_ground").alias("_ground"))
    paired = running(points, [KEY], [TIME], [RunningLast("_before", F.struct(TIME, "_ground"), inclusive=False)])
    close = close_in_time(F.col(f"_before.{TIME}"), F.col(TIME), max_gap)
    after_ground = F.coalesce(F.col("_before._ground"), F.lit(False))
    marked = paired.select(
        KEY, TIME, "latitude", "longitude", "_ground",
        (~F.col("_ground") & (~close | after_ground)).alias("_starts"),
        (~F.col("_ground") & close & after_ground).alias("_took_off"),
        (F.col("_ground") & close & ~after_ground).alias("_landed"),
    )
    numbered = running(marked, [KEY], [TIME], [RunningSum("_leg", F.col("_starts").cast("int"))])
    point = F.when(~F.col("_ground"), F.struct(TIME, "latitude", "longitude"))
    return (
        # the fix on the ground right after a flight still carries the flight's number
        numbered.where(~F.col("_ground") | F.col("_landed"))
        .groupBy(KEY, "_leg")
        .agg(
            F.min(point).alias("_first"),
            F.max(point).alias("_last"),
            F.count(point).alias("fixes"),
            F.max("_took_off").alias("took_off"),
            F.max("_landed").alias("landed"),
        )
        .select(
            KEY,
            F.col(f"_first.{TIME}").alias("start_time"),
            F.col("_first.latitude").alias("start_lat"),
            F.col("_first.longitude").alias("start_lon"),
            F.col(f"_last.{TIME}").alias("end_time"),
            F.col("_last.latitude").alias("end_lat"),
            F.col("_last.longitude").alias("end_lon"),
            "fixes", "took_off", "landed",
        )
    )
