"""Visits of areas, the heat layer, trails and emergency alerts."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skytrace.operators import tiles
from skytrace.plans import areas, maps, streams
from skytrace.schema import HISTORY_SCHEMA
from skytrace.streaming import alerts
from tests.conftest import assert_same_rows, duck, normalized

JOBS = {
    "area_visits": (areas.area_visits, areas.AREA_VISITS_SQL),
    "traffic_heatmap": (maps.traffic_heatmap, maps.TRAFFIC_HEATMAP_SQL),
    "stream_emergency_alerts": (streams.stream_emergency_alerts, streams.STREAM_EMERGENCY_ALERTS_SQL),
}


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql(spark, sf001, odd_dir, name):
    job, sql = JOBS[name]
    for data_dir in (sf001, odd_dir):
        assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


def far_off(x, y, a, b):
    """The greatest distance of the points between two places from the segment that joins them."""
    worst = 0.0
    for i in range(a + 1, b):
        dx, dy = x[b] - x[a], y[b] - y[a]
        square = dx * dx + dy * dy
        along = min(1, max(0, ((x[i] - x[a]) * dx + (y[i] - y[a]) * dy) / square)) if square else 0
        worst = max(worst, math.dist((x[i], y[i]), (x[a] + along * dx, y[a] + along * dy)))
    return worst


def check_line(x, y, kept):
    assert kept[0] == 0 and kept[-1] == len(x) - 1
    for a, b in zip(kept, kept[1:], strict=False):
        assert far_off(x, y, a, b) < 1.001
    for a, b in zip(kept, kept[2:], strict=False):
        assert far_off(x, y, a, b) > 0.999


def test_lines_keep_what_they_need_and_no_more():
    dice = random.Random(3)
    for length in [1, 2, 3, 5, 40, 300]:
        for step in [0.0, 0.2, 1.0, 5.0]:
            walk = np.cumsum([[dice.gauss(step, step), dice.gauss(0, step)] for _ in range(length)], axis=0)
            check_line(walk[:, 0], walk[:, 1], tiles.needed(walk[:, 0], walk[:, 1]))


def test_trails_stay_within_a_pixel(spark, odd_dir):
    x, y = tiles.on_grid(F.col("latitude"), F.col("longitude"), 8)
    day = F.floor(F.col("time_position") / 86400)
    fixes = tiles.on_globe(tiles.timed_fixes(spark.read.parquet(f"{odd_dir}/flight_states.parquet")))
    paths = {}
    for row in fixes.select("icao24", day, "time_position", x * 256, y * 256).collect():
        paths.setdefault(row[:2], []).append(row[2:])
    kept = {}
    for row in maps.map_trails(spark, odd_dir).collect():
        kept.setdefault((row.icao24, row.time_position // 86400), []).append(row.time_position)
    assert kept.keys() == paths.keys() and len(kept) > 5
    for trail, points in paths.items():
        times, xs, ys = zip(*sorted(points), strict=True)
        check_line(xs, ys, [times.index(t) for t in sorted(kept[trail])])


def test_trails_go_on_in_the_next_batch():
    """Short and long trails, cut into batches of any size, some of them empty."""
    dice = np.random.default_rng(4)
    lengths = [1, 3, 70, 2, 1, 400, 5]
    day = np.repeat([1, 2, 2, 3, 1, 1, 2], lengths)
    key = np.repeat(["a", "a", "b", "b", "c", "d", "d"], lengths)
    x, y = dice.normal(0, 0.7, (2, len(key))).cumsum(axis=1)
    rows = pa.table({"icao24": key, "time_position": np.arange(len(key)), "lat": y, "lon": x, "_x": x, "_y": y, "_day": day})
    first = np.cumsum([0, *lengths])
    expected = [a + i for a, b in zip(first, first[1:], strict=False) for i in tiles.needed(x[a:b], y[a:b])]
    for size in (1, 7, 100, 1000):
        batches = [part for batch in rows.to_batches(max_chunksize=size) for part in (batch, batch.slice(0, 0))]
        kept = pa.Table.from_batches(tiles.thinned(iter(batches)))
        assert kept.column("time_position").to_pylist() == expected


def test_trails_are_not_started_one_by_one(spark, odd_dir):
    plan = maps.map_trails(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "FlatMapGroups" not in plan


def test_heat_layer_counts_aircraft_before_it_spreads_to_all_levels(spark):
    dice = random.Random(6)
    rows = [(dice.choice(["a", "b", "", None]), dice.uniform(-90, 90), dice.uniform(-180, 180)) for _ in range(300)]
    layer = tiles.heatmap(spark.createDataFrame(rows + rows[:50], "icao24 string, latitude double, longitude double"), 1, 9)
    tile = {}
    for key, lat, lon in rows + rows[:50]:
        north = math.radians(min(max(lat, -tiles.EDGE), tiles.EDGE))
        down = (1 - math.log(math.tan(north) + 1 / math.cos(north)) / math.pi) / 2
        for zoom in range(1, 10):
            place = (min(max(math.floor(2**zoom * part), 0), 2**zoom - 1) for part in ((lon + 180) / 360, down))
            tile.setdefault((zoom, *place), []).append(key)
    expected = {at: (len(keys), len({*keys} - {None})) for at, keys in tile.items()}
    assert {tuple(row[:3]): tuple(row[3:]) for row in layer.collect()} == expected
    spread = layer._jdf.queryExecution().optimizedPlan().toString()
    assert spread.index("Generate") < spread.index("Window")


def emergencies(spark, rows):
    """History rows made up for the test from key, code, time and latitude."""
    empty = dict.fromkeys(HISTORY_SCHEMA.fieldNames())
    names = ("icao24", "squawk", "last_contact", "latitude")
    made = [{**empty, "longitude": 1.0, "callsign": " X ", **dict(zip(names, row, strict=True))} for row in rows]
    return spark.createDataFrame([tuple(row.values()) for row in made], HISTORY_SCHEMA)


def test_late_reports_join_alerts_and_restarts_change_nothing(spark, tmp_path):
    root = str(tmp_path / "alerts")
    far = 2**63 - 1
    first = [("a", "7700", 0, 1.0), ("a", "7700", 3000, None), ("a", "7600", 10, None), (None, "7700", 5, 2.0), ("b", "1000", 5, 2.0)]
    late = [("a", "7700", 1500, 3.0), ("", "7700", -far, 4.0), ("", "7700", far, 5.0)]
    alerts.raise_alerts(root)(emergencies(spark, first), 0)
    raised = normalized(alerts.read_alerts(spark, root).collect())
    assert raised == normalized(
        [("a", "7700", 0, 0, "X", 1.0, 1.0), ("a", "7700", 3000, 3000, None, None, None),
         ("a", "7600", 10, 10, None, None, None), (None, "7700", 5, 5, "X", 2.0, 1.0)]
    )
    for _ in range(2):
        alerts.raise_alerts(root)(emergencies(spark, late), 1)
        assert normalized(alerts.read_alerts(spark, root).collect()) == normalized(
            [("a", "7700", 0, 3000, "X", 3.0, 1.0), ("a", "7600", 10, 10, None, None, None),
             (None, "7700", 5, 5, "X", 2.0, 1.0), ("", "7700", -far, -far, "X", 4.0, 1.0), ("", "7700", far, far, "X", 5.0, 1.0)]
        )
    alerts.raise_alerts(root)(emergencies(spark, []), 2)
    assert alerts.read_alerts(spark, root).count() == 5
