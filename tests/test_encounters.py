"""Close encounters against a comparison of all reports, at the odd places of the globe too."""

from __future__ import annotations

import math
import random

import pytest

from skytrace.operators.encounters import close_pairs

SCHEMA = (
    "icao24 string, time_position bigint, latitude double, longitude double, baro_altitude double, on_ground boolean"
)


def apart(a, b):
    lat_a, lon_a, lat_b, lon_b = (math.radians(v) for v in (a[2], a[3], b[2], b[3]))
    half = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6371000 * math.asin(math.sqrt(min(1, half)))


def all_pairs(reports):
    out = {}
    good = [r for r in reports if None not in r[:5] and r[0] and not r[5] and all(map(math.isfinite, r[2:5])) and abs(r[2]) <= 90]
    for a in good:
        for b in good:
            one, two = a[0].lower(), b[0].lower()
            if one < two and abs(a[1] - b[1]) <= 10 and abs(a[4] - b[4]) < 304.8 and apart(a, b) < 9260:
                low, high, least = out.get((one, two), (a[1], a[1], math.inf))
                out[one, two] = (min(low, a[1], b[1]), max(high, a[1], b[1]), min(least, apart(a, b)))
    return out


def made_up_reports():
    """Random reports around the date line, the poles, the equator and one crowded place, with odd rows."""
    dice = random.Random(5)
    places = [(0, 180), (10, -180), (90, 0), (-90, 50), (0, 0), (47, 8)]
    rows = []
    for lat, lon in places:
        for _ in range(70):
            at = min(90.0, max(-90.0, lat + dice.gauss(0, 0.08)))
            along = lon + dice.gauss(0, 0.08) if abs(lat) < 90 else dice.uniform(-180, 180)
            along = (along + 180) % 360 - 180
            name = dice.choice(["a1", "A1", "b2", "c3", "d4", "e5", "f6"])
            rows.append((name, dice.randrange(-30, 60), at, along, dice.gauss(3000, 300), dice.choice([None, False, False, True])))
    odd = [None, "", "zz"]
    far = 2**63 - 1
    rows += [(name, 0, 47.0, 8.0, 3000.0, False) for name in odd]
    rows += [("zz", None, 47.0, 8.0, 3000.0, False), ("zz", 0, 91.0, 8.0, 3000.0, False), ("zz", 0, math.nan, 8.0, 3000.0, False)]
    rows += [("zz", 0, 47.0, 8.0, h, False) for h in (None, math.nan, math.inf)] + [("zz", 0, 47.0, math.inf, 1.0, False)]
    rows += [("a1", far, 1.0, 1.0, 1.0, False), ("b2", far - 10, 1.0, 1.0, 1.0, False), ("b2", -far - 1, 1.0, 1.0, 1.0, False)]
    return rows + rows[:20]


@pytest.mark.parametrize("crowd", [1024, 5])
def test_encounters_are_those_of_all_pairs(spark, crowd):
    rows = made_up_reports()
    found = close_pairs(spark.createDataFrame(rows, SCHEMA).repartition(3), crowd=crowd).collect()
    expected = all_pairs(rows)
    assert len(found) == len(expected) and len(expected) > 10
    for a, b, first, last, least in found:
        assert expected[a, b][:2] == (first, last)
        assert abs(expected[a, b][2] - least) < 1e-3
