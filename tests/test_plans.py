"""Physical plans: one shuffle for the live view, no Python, pushed filters."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from skytrace.operators.latest import latest_rows, live_flights, positioned
from skytrace.plans import live as P
from skytrace.sources.tables import history


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_live_view_plan(spark, sf001):
    plan = _plan(P.live_flights(spark, sf001))
    assert plan.count("Exchange") == 1
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "PushedFilters: [IsNotNull(latitude), IsNotNull(longitude)]" in plan
    assert "sensors" not in plan.split("ReadSchema:")[1].split("\n")[0]
    # Rows are reduced per key before the shuffle, so a hot key is one row
    # per map partition there.
    assert plan.index("partial_max") > plan.index("Exchange")


def test_snapshot_changes_single_scan(spark, sf001):
    plan = _plan(P.snapshot_changes(spark, sf001))
    assert plan.count("FileScan") == 1


def test_latest_rows_ignore_order_and_repeats(spark, sf001):
    rows = positioned(history(spark, sf001)).collect()
    rng = random.Random(11)
    shuffled = rows + rng.sample(rows, 200)
    rng.shuffle(shuffled)
    schema = history(spark, sf001).schema
    a = latest_rows(spark.createDataFrame(rows, schema))
    b = latest_rows(spark.createDataFrame(shuffled, schema).repartition(5))
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    again = latest_rows(a)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, a.collect()), key=str)


def test_changes_turn_before_into_after(spark, sf001):
    states = history(spark, sf001)
    cutoff = F.lit("2026-03-05 00:00:00").cast("timestamp_ntz")

    def visible(df):
        return {r.icao24 for r in live_flights(df).where(~F.col("on_ground")).select("icao24").collect()}

    before = visible(states.where(F.col("ingest_ts") < cutoff))
    after = visible(states)
    changes = {r.icao24: r.change for r in P.snapshot_changes(spark, sf001).collect()}
    added = {k for k, c in changes.items() if c == "added"}
    removed = {k for k, c in changes.items() if c == "removed"}
    updated = {k for k, c in changes.items() if c == "updated"}
    assert (before - removed) | added == after
    assert updated == before & after


def test_moment_key_and_country_filters_reach_the_scan(spark, sf001):
    as_of = _plan(P.live_view_as_of(spark, sf001))
    assert "LessThanOrEqual(ingest_ts," in as_of.split("PushedFilters: ")[1].split("]")[0]
    track = _plan(P.aircraft_track(spark, sf001))
    assert "EqualTo(icao24,e3a5c1)" in track
    country = _plan(P.live_flights_for_country(spark, sf001))
    # An aircraft's newest row decides on its country: one scan, one shuffle.
    assert country.count("FileScan parquet") == 1 and country.count("Exchange hashpartitioning") == 1
