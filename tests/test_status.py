"""Poller-log status records agree with their SQL statements."""

from __future__ import annotations

import random

import numpy as np
import pytest

from skytrace.operators import comparison
from skytrace.plans import status as ST
from tests.conftest import assert_same_rows, duck

NAMES = ["snapshot_status", "refresh_status_series", "snapshot_changes_series"]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf001, name):
    assert_same_rows(getattr(ST, name)(spark, sf001), duck(sf001), getattr(ST, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", NAMES)
def test_odd_rows_match_sql(spark, odd_dir, name):
    assert_same_rows(getattr(ST, name)(spark, odd_dir), duck(odd_dir), getattr(ST, name.upper() + "_SQL"))


def test_changed_keys_equal_a_count_by_hand(spark, monkeypatch):
    """Few and many turns, short and long windows, and a stretch divided by key."""
    monkeypatch.setattr(comparison, "TURNS", 300)
    dice = random.Random(5)
    hour = 3_600_000_000
    turns = {f"k{k}": sorted(dice.sample(range(-hour, 9 * hour), dice.choice([1, 2, 5, 16, 17, 60]))) for k in range(60)}
    rows = [(key, t, -1 if i % 2 else 1) for key, times in turns.items() for i, t in enumerate(times)]
    lows = [dice.choice([dice.randrange(-hour, 9 * hour), dice.choice(rows)[1]]) for _ in range(200)]
    windows = [(i, low, low + dice.choice([1, hour // 60, hour, 7 * hour])) for i, low in enumerate(lows)]

    def on(time):
        return {key for key, times in turns.items() if np.searchsorted(times, time, "right") % 2}

    found = comparison.changed_keys(
        spark.createDataFrame(rows, "key string, time bigint, delta int"),
        spark.createDataFrame(windows, "id bigint, low bigint, high bigint"),
    )
    counts = {row.id: (row.off, row.on) for row in found.collect()}
    for i, low, high in windows:
        assert counts.get(i, (0, 0)) == (len(on(low) - on(high)), len(on(high) - on(low)))


def test_work_grows_with_turns_and_windows_not_their_product(spark):
    """A thousand turns within each of a thousand windows are never matched one by one."""
    turns = spark.range(1000).selectExpr("cast(id as string) key", "id + 1 time", "1 delta")
    windows = spark.range(1000).selectExpr("id", "-id low", "2000 + id high")
    found = comparison.changed_keys(turns, windows)
    assert {(row.off, row.on) for row in found.collect()} == {(0, 1000)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "CoGroupInArrow" in plan or "FlatMapCoGroups" in plan
