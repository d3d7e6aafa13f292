"""Moves, flights and the clean history agree with their SQL statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skytrace.operators import fixes
from skytrace.plans import tracks
from skytrace.schema import HISTORY_SCHEMA
from tests.conftest import assert_same_rows, duck

NAMES = ["live_view_moves", "flight_legs", "history_without_repeats", "close_encounters"]


def compare(spark, name, data_dir):
    got, sql = getattr(tracks, name)(spark, data_dir), getattr(tracks, name.upper() + "_SQL")
    if name == "live_view_moves":
        # sines differ in their last digits between engines, so distances are compared to the metre
        got = got.withColumn("distance_m", F.round("distance_m"))
        sql = f"SELECT * REPLACE (round(distance_m) AS distance_m) FROM ({sql})"
    if name == "close_encounters":
        got = got.withColumn("min_distance_m", F.round("min_distance_m", 2))
        sql = f"SELECT * REPLACE (round(min_distance_m, 2) AS min_distance_m) FROM ({sql})"
    assert_same_rows(got, duck(data_dir), sql)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf001, name):
    compare(spark, name, sf001)


@pytest.mark.parametrize("name", NAMES)
def test_odd_rows_match_sql(spark, odd_dir, name):
    compare(spark, name, odd_dir)


def states(spark, rows):
    """History rows made up for the test from key, time, longitude, heading and ground flag."""
    empty = dict.fromkeys(HISTORY_SCHEMA.fieldNames())
    names = ("icao24", "time_position", "longitude", "true_track", "on_ground")
    made = [{**empty, "latitude": 0.0, **dict(zip(names, row, strict=True))} for row in rows]
    return spark.createDataFrame([tuple(row.values()) for row in made], HISTORY_SCHEMA)


def test_turns_take_the_short_way(spark):
    rows = [("a", 1, 0.0, 350.0, None), ("a", 2, 1.0, 10.0, None), ("b", 1, 0.0, 180.0, None), ("b", 2, 0.0, 0.0, None)]
    got = {r.icao24: r for r in fixes.moves(states(spark, [*rows, ("c", None, 5.0, 1.0, None)])).collect()}
    assert got["a"].turn == 20 and abs(got["a"].distance_m - 111194.93) < 0.01
    assert got["b"].turn == 180 and got["b"].distance_m == 0
    assert got["c"].prev_time is None and got["c"].turn is None and got["c"].distance_m is None


def test_legs_end_on_the_ground_or_at_a_gap(spark):
    ground = [(10, True), (20, False), (30, None), (40, True), (50, False), (9000, False), (20000, True)]
    got = fixes.legs(states(spark, [("a", t, float(t % 100), 0.0, g) for t, g in ground])).orderBy("start_time")
    assert [(r.start_time, r.end_time, r.fixes, r.took_off, r.landed) for r in got.collect()] == [
        (20, 30, 2, True, True), (50, 50, 1, True, False), (9000, 9000, 1, False, False),
    ]


def test_times_extremely_far_apart_are_a_gap(spark):
    far = 9 * 10**18
    got = fixes.legs(states(spark, [("a", -far, 0.0, 0.0, False), ("a", far, 0.0, 0.0, False)])).orderBy("start_time")
    assert [(r.start_time, r.fixes) for r in got.collect()] == [(-far, 1), (far, 1)]
