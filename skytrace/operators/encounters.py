"""Pairs of aircraft that came close to each other in space and time.

Reports are joined by cells of a grid in five dimensions: height, time and the
three axes of a globe, on which neither poles nor the date line are special.
Each report lies in one cell, and visits the neighbouring cells that its limits
reach.  Cells are four times as wide as the limits, so most reports visit few.
Crowded cells are split into parts, and every visitor comes to each part.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.operators.fixes import EARTH_RADIUS_M, distance_m, on_sphere
from skytrace.operators.latest import positioned

#: usual separation: 5 nautical miles and 1,000 feet
NEAR_M = 9260.0
LEVEL_M = 304.8
SECONDS = 10
#: width of a cell in limits
WIDTH = 4
#: reports in one part of a cell
CROWD = 1024


def airborne_reports(states: DataFrame) -> DataFrame:
    """Distinct reports of aircraft in the air with a place, a height and a time."""
    rows = positioned(states.select("icao24", "time_position", "latitude", "longitude", "baro_altitude", "on_ground"))
    usable = (
        ~F.coalesce("on_ground", F.lit(False))
        & on_sphere(F.col("latitude"), F.col("longitude"))
        & (F.abs("baro_altitude") < float("inf"))
        & F.col("time_position").isNotNull()
        & (F.col("icao24") != "")
    )
    return rows.where(usable).select(
        F.lower("icao24").alias("icao24"),
        F.col("time_position").alias("time"),
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"),
        F.col("baro_altitude").alias("height"),
    ).distinct()


def axes(near_m: float, level_m: float) -> dict[str, tuple[Column, float]]:
    """Each axis but time with a report's place on it and the limit there."""
    lat, lon = F.radians("lat"), F.radians("lon")
    return {
        "x": (F.cos(lat) * F.cos(lon) * EARTH_RADIUS_M, near_m),
        "y": (F.cos(lat) * F.sin(lon) * EARTH_RADIUS_M, near_m),
        "z": (F.sin(lat) * EARTH_RADIUS_M, near_m),
        "level": (F.col("height"), level_m),
    }


def close_pairs(
    states: DataFrame, near_m: float = NEAR_M, level_m: float = LEVEL_M, seconds: int = SECONDS, crowd: int = CROWD
) -> DataFrame:
    """Pairs of aircraft with reports closer than the limits, at most ``seconds`` apart.

    One row per pair, the smaller address first: the first and last time among the
    reports of their encounters, and the smallest distance of one.  Addresses count in lower
    case; reports without address, place, height or time, or on the ground, are left out.
    """
    reports = airborne_reports(states)
    places = axes(near_m, level_m)
    cells = ["period", *places]
    span = WIDTH * seconds
    # whole numbers throughout, so that no time however odd overflows
    period = F.expr(f"time div {span}") - (F.col("time") % span < 0).cast("long")
    within = F.pmod("time", F.lit(span))
    home = reports.select(
        "*", period.alias("period"), *(F.floor(at / (WIDTH * limit)).alias(name) for name, (at, limit) in places.items())
    )
    visits = reports.select(
        *(F.col(name).alias(f"{name}_b") for name in reports.columns),
        F.explode(
            F.sequence(period - (within < seconds).cast("long"), period + (within >= span - seconds).cast("long"))
        ).alias("period"),
        *(
            F.sequence(F.floor((at - limit) / (WIDTH * limit)), F.floor((at + limit) / (WIDTH * limit))).alias(name)
            for name, (at, limit) in places.items()
        ),
    )
    visits = reduce(lambda frame, name: frame.withColumn(name, F.explode(name)), places, visits)

    parts = F.ceil(F.count(F.lit(1)) / crowd).cast("int")
    crowded = home.groupBy(cells).agg(parts.alias("parts")).where("parts > 1")
    several = F.coalesce("parts", F.lit(1))
    home = home.join(crowded, cells, "left").withColumn("part", F.pmod(F.xxhash64("icao24", "time", "lat", "lon"), several))
    visits = visits.join(crowded, cells, "left").withColumn("part", F.explode(F.sequence(F.lit(0), several - 1)))

    apart = distance_m(F.col("lat"), F.col("lon"), F.col("lat_b"), F.col("lon_b"))
    met = (
        home.drop("parts")
        .join(visits.drop("parts").withColumn("part", F.col("part").cast("long")), [*cells, "part"])
        .where(F.col("icao24") < F.col("icao24_b"))
        .where(F.abs(F.col("time") - F.col("time_b")) <= seconds)
        .where(F.abs(F.col("height") - F.col("height_b")) < level_m)
        .withColumn("apart", apart)
        .where(F.col("apart") < near_m)
    )
    return met.groupBy(F.col("icao24").alias("icao24_a"), "icao24_b").agg(
        F.min(F.least("time", "time_b")).alias("first_time"),
        F.max(F.greatest("time", "time_b")).alias("last_time"),
        F.min("apart").alias("min_distance_m"),
    )
