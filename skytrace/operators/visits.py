"""Stays of aircraft in watch areas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.operators.areas import BOUNDS, points_in_areas
from skytrace.operators.fixes import MAX_GAP_SECONDS, TIME, close_in_time, timed_fixes
from skytrace.operators.latest import KEY
from skytrace.operators.scan import Following, RunningLast, RunningSum, running
from skytrace.operators.view import within_box


def visits(states: DataFrame, areas: DataFrame, max_gap: int = MAX_GAP_SECONDS) -> DataFrame:
    """Per area and aircraft the longest runs of consecutive fixes inside, at most ``max_gap`` seconds apart.

    ``entered`` and ``left_area`` say whether the fix just before or after the
    visit is outside the area and as close in time.  An area with a null bound
    holds every fix, an inverted one holds none.

    Each fix carries its neighbours and its number, so a row alone tells whether a
    visit starts or ends there.  Only these rows are shuffled by area.
    """
    place = F.struct(TIME, "latitude", "longitude")
    points = running(
        timed_fixes(states).select(KEY, TIME, "latitude", "longitude"),
        [KEY],
        [TIME],
        [RunningLast("_before", place, inclusive=False), Following("_after", place), RunningSum("_number", F.lit(1))],
    )
    held = points_in_areas(points, areas.select("area_id", *BOUNDS), "latitude", "longitude")

    def inside(neighbour: str) -> Column:
        return within_box(F.col(f"{neighbour}.latitude"), F.col(f"{neighbour}.longitude"), *[F.col(b) for b in BOUNDS])

    after_close = close_in_time(F.col(f"_before.{TIME}"), F.col(TIME), max_gap)
    before_close = close_in_time(F.col(TIME), F.col(f"_after.{TIME}"), max_gap)
    edges = held.select(
        "area_id", KEY, TIME, "_number",
        (~(after_close & inside("_before"))).alias("_starts"),
        (after_close & ~inside("_before")).alias("entered"),
        (~(before_close & inside("_after"))).alias("_ends"),
        (before_close & ~inside("_after")).alias("left_area"),
    ).where("_starts OR _ends")
    start = F.when(F.col("_starts"), F.struct(TIME, "_number", "entered"))
    paired = running(edges, ["area_id", KEY], [TIME], [RunningLast("_start", start)])
    return paired.where("_ends").select(
        "area_id",
        KEY,
        F.col(f"_start.{TIME}").alias("first_time"),
        F.col(TIME).alias("last_time"),
        (F.col("_number") - F.col("_start._number") + 1).alias("fixes"),
        F.col("_start.entered").alias("entered"),
        "left_area",
    )
