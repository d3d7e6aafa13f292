"""Layers of the map: where traffic is dense, and the trails of aircraft."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytrace.operators import tiles
from skytrace.plans import sqltext as S
from skytrace.sources.tables import history


def traffic_heatmap(spark: SparkSession, data_dir: str, min_zoom: int = 0, max_zoom: int = 12) -> DataFrame:
    """Reports and aircraft of the whole history in each map tile, at every zoom level."""
    return tiles.heatmap(history(spark, data_dir), min_zoom, max_zoom)


_NORTH = "radians(greatest(least(latitude, 85.0511287798), -85.0511287798))"

TRAFFIC_HEATMAP_SQL = (
    "SELECT CAST(zoom AS INTEGER) AS zoom, "
    "CAST(greatest(least(floor(pow(2, zoom) * (longitude + 180) / 360), pow(2, zoom) - 1), 0) AS BIGINT) AS x, "
    f"CAST(greatest(least(floor(pow(2, zoom) * (1 - ln(tan({_NORTH}) + 1 / cos({_NORTH})) / pi()) / 2), "
    "pow(2, zoom) - 1), 0) AS BIGINT) AS y, count(*) AS reports, count(DISTINCT icao24) AS aircraft "
    f"FROM flight_states, range(0, 13) z(zoom) WHERE {S.POSITIONED} "
    "AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 GROUP BY ALL"
)


def map_trails(spark: SparkSession, data_dir: str, zoom: int = 8) -> DataFrame:
    """Each aircraft's path of each day with only the points that the map needs to draw it."""
    return tiles.trails(history(spark, data_dir), zoom)
