"""The served payload and the backfill: last good snapshots, restarts, exact counts."""

from __future__ import annotations

from skytrace.plans import serving
from skytrace.settings import Settings
from skytrace.sources import history as H
from skytrace.sources.tables import read_table
from skytrace.streaming.backfill import backfill
from skytrace.streaming.sources import table_options
from tests.conftest import assert_same_rows, duck


def test_response_after_a_failed_attempt(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        got = serving.served_flights_response(spark, folder)
        assert_same_rows(got, duck(folder), serving.SERVED_FLIGHTS_RESPONSE_SQL)


def test_response_after_a_success_and_for_an_unknown_attempt(spark, sf001):
    log = read_table(spark, sf001, "refresh_attempts")
    good = log.where("succeeded AND finished_at IS NOT NULL").orderBy("started_at").first()
    rows = serving.served_flights_response(spark, sf001, good.attempt_id).collect()
    assert rows and {r.error for r in rows} == {None} and {r["count"] for r in rows} == {len(rows)}
    assert serving.served_flights_response(spark, sf001, -5).count() == 0


def own(spark, tmp_path, data_dir):
    name = f"served_{abs(hash(str(tmp_path)))}"
    return Settings(root=str(tmp_path), table=name, stream_options=table_options(spark, data_dir, "state_messages"))
