"""The live view and viewer queries agree with their SQL statements."""

from __future__ import annotations

import pytest

from skytrace.plans import live as P
from tests.conftest import assert_same_rows, duck

COMPARED = [
    "positioned_states",
    "latest_per_aircraft",
    "live_flights",
    "aircraft_count",
    "airborne_flights",
    "search_flights",
    "find_flight",
    "recent_flights",
    "flight_list",
    "flight_detail",
    "live_flights_for_country",
    "live_flights_in_area",
    "live_view_as_of",
    "aircraft_track",
    "country_live_counts",
    "snapshot_changes",
]


@pytest.mark.parametrize("name", COMPARED)
def test_matches_sql(spark, sf001, name):
    df = getattr(P, name)(spark, sf001)
    assert_same_rows(df, duck(sf001), getattr(P, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["live_flights", "latest_per_aircraft", "snapshot_changes", "flight_detail"])
def test_odd_rows_match_sql(spark, odd_dir, name):
    df = getattr(P, name)(spark, odd_dir)
    assert_same_rows(df, duck(odd_dir), getattr(P, name.upper() + "_SQL"))


def test_flights_response_payload(spark, sf001):
    rows = P.flights_response(spark, sf001).collect()
    live = P.live_flights(spark, sf001).count()
    assert len(rows) == live
    assert sorted(r.seq for r in rows) == list(range(1, live + 1))
    assert {r["count"] for r in rows} == {live}
    assert all(r.error is None for r in rows)
    by_seq = sorted(rows, key=lambda r: r.seq)
    times = [r.time_position for r in by_seq if r.time_position is not None]
    assert times == sorted(times, reverse=True)
    assert all(r.time_position is not None for r in by_seq[: len(times)])
    assert len({r.updated_at for r in rows}) == 1
    assert by_seq[0].updated_at.endswith("+00:00")


def test_estimates_within_bound(spark, sf001):
    con = duck(sf001)
    exact = con.execute(
        "SELECT count(DISTINCT coalesce(icao24, chr(0) || 'null')) FROM flight_states "
        "WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)"
    ).fetchall()[0][0]
    est = P.approx_live_count(spark, sf001).collect()[0][0]
    assert abs(est - exact) <= 0.05 * exact
    per_country = dict(
        con.execute(
            "SELECT origin_country, count(DISTINCT icao24) FROM flight_states "
            "WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) "
            "AND NOT isnan(longitude) GROUP BY 1"
        ).fetchall()
    )
    got = {r.origin_country: r.aircraft_estimate for r in P.approx_country_aircraft(spark, sf001).collect()}
    assert set(got) == set(per_country)
    for k, v in per_country.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_ingest_delay_by_hour_brute_force(spark, sf001):
    import pandas as pd

    got = {r.hour: r for r in P.ingest_delay_by_hour(spark, sf001).collect()}
    pdf = pd.read_parquet(f"{sf001}/flight_states.parquet", columns=["ingest_ts", "last_contact"])
    pdf["hour"] = pdf["ingest_ts"].dt.floor("h")
    epoch = pd.Timestamp("1970-01-01")
    pdf["delay"] = (pdf["ingest_ts"] - epoch).dt.total_seconds() - pdf["last_contact"]
    assert set(got) == {h.to_pydatetime() for h in pdf["hour"].unique()}
    for hour, grp in pdf.groupby("hour"):
        r = got[hour.to_pydatetime()]
        d = grp["delay"].dropna().sort_values().reset_index(drop=True)
        assert r.rows == len(grp) and r.timed == len(d)
        assert r.late_rows == int((d > P.LATE_SECONDS).sum())
        if len(d):
            assert abs(r.max_delay - d.iloc[-1]) < 1e-6
            for q, value in ((0.5, r.median_delay), (0.95, r.p95_delay)):
                rank = (d <= value + 1e-9).sum()
                assert abs(rank - q * len(d)) <= max(1, 0.01 * len(d)) + 1
