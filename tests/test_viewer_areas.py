"""Viewer-log and watch-area jobs agree with their SQL statements."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from skytrace.operators.scan import RunningLast, RunningSum, running
from skytrace.operators.search_index import match_counts
from skytrace.plans import areas as A
from skytrace.plans import viewer as V
from tests.conftest import assert_same_rows, duck

COMPARED = [
    (V, "search_hit_counts"),
    (V, "selection_details"),
    (V, "session_view_replay"),
    (A, "area_live_flights"),
    (A, "area_live_counts"),
    (A, "area_state_counts"),
]


@pytest.mark.parametrize("mod,name", COMPARED, ids=[n for _, n in COMPARED])
def test_matches_sql(spark, sf001, mod, name):
    assert_same_rows(getattr(mod, name)(spark, sf001), duck(sf001), getattr(mod, name.upper() + "_SQL"))


@pytest.mark.parametrize("mod,name", COMPARED, ids=[n for _, n in COMPARED])
def test_odd_rows_match_sql(spark, odd_dir, mod, name):
    assert_same_rows(getattr(mod, name)(spark, odd_dir), duck(odd_dir), getattr(mod, name.upper() + "_SQL"))


def test_running_scan_equals_window(spark):
    """The partitioned scan gives what a per-key window gives, hot key included."""
    # Made-up keyed rows; key 0 holds most of them.
    rng = random.Random(3)
    rows = [(rng.choice([0, 0, 0, 0, 1, 2, None]), i, rng.choice([None, "a", "b"]), rng.randint(0, 3)) for i in range(4000)]
    df = spark.createDataFrame(rows, "k int, t int, s string, x int")
    got = running(
        df, ["k"], ["t"],
        [RunningSum("cs", F.col("x")), RunningSum("cx", F.col("x"), inclusive=False), RunningLast("ls", F.col("s"))],
    )
    w = Window.partitionBy("k").orderBy("t")
    ref = df.select(
        "*",
        F.sum("x").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cs"),
        F.coalesce(F.sum("x").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("cx"),
        F.last("s", True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("ls"),
    )
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, ref.collect()), key=str)


def test_match_counts_brute_force(spark):
    # Made-up flights and search texts, including wildcard characters.
    flights = spark.createDataFrame(
        [("71c001", "KAL101", False), ("71BE02", "", False), ("8400aa", "ANA71", True), ("", "K%L", False)],
        "icao24 string, callsign string, on_ground boolean",
    )
    texts = ["", "kal", "KAL", "71", "BE", "be", "kal ", "%", ".", "k%l", "a71", "anA71", "zzzz"]
    got = {r.p: (r.aircraft, r.airborne) for r in match_counts(flights, spark.createDataFrame([(t.lower(),) for t in texts], "p string")).collect()}
    for t in texts:
        p = t.lower()
        hits = [f for f in flights.collect() if p == "" or p in f.callsign.lower() or p in f.icao24]
        expect = (len(hits), sum(1 for f in hits if not f.on_ground))
        assert got.get(p, (0, 0)) == expect, t
