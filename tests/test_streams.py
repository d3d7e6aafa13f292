"""Ingest, streamed live view, refresh, producer stream and upserts."""

from __future__ import annotations

import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from skytrace.operators.latest import latest_per_aircraft, live_flights
from skytrace.plans import producer as PR
from skytrace.plans import streams as S
from skytrace.schema import FLIGHT_NAMES, HISTORY_NAMES, STATE_NAMES
from skytrace.settings import Settings
from skytrace.sources import published as P
from skytrace.sources.tables import history
from skytrace.streaming import ingest as I
from skytrace.streaming import live as LV
from skytrace.streaming.refresh import refresh_snapshot
from skytrace.streaming.sources import MESSAGE_TABLE_SCHEMA, stream_parquet
from tests.conftest import assert_same_rows, duck


def rows(df, cols=None):
    return sorted((tuple(r) for r in (df.select(*cols) if cols else df).collect()), key=str)


def own_settings(tmp_path, **names):
    """Settings with a folder and a history table that no other test uses."""
    return Settings(root=str(tmp_path), table=f"states_{uuid.uuid4().hex[:8]}", **names)


def country_as_stored(df):
    """An empty country partition reads back as null; compare them alike."""
    return df.withColumn(
        "origin_country", F.when(F.col("origin_country") == "", None).otherwise(F.col("origin_country"))
    )


def test_ensure_history_table_is_idempotent(spark, sf001, tmp_path):
    settings = Settings(database="db_ensure", root=str(tmp_path))
    first = rows(S.ensure_history_table(spark, sf001, settings))
    assert len(first) == 19
    assert {r[0]: r[2] for r in first}["origin_country"] is True
    assert sum(1 for r in first if r[2]) == 1
    assert {r[0]: r[1] for r in first}["ingest_ts"] == "timestamp_ntz"
    spark.createDataFrame([("x", "Y")], "icao24 string, origin_country string").select(
        *[F.col(c) if c in ("icao24", "origin_country") else F.lit(None).cast(t).alias(c)
          for c, t in [(f.name, f.dataType) for f in S.H.HISTORY_SCHEMA.fields]]
    ).write.mode("append").partitionBy("origin_country").parquet(settings.history_path)
    again = rows(S.ensure_history_table(spark, sf001, settings))
    assert again == first
    assert spark.read.parquet(settings.history_path).count() == 1
    assert_same_rows(S.ensure_history_table(spark, sf001, settings), duck(sf001), S.ENSURE_HISTORY_TABLE_SQL)


def test_snapshot_ingest_equals_capped_states(spark, sf001, tmp_path):
    settings = own_settings(tmp_path)
    out = S.ingest_snapshots_to_history(spark, sf001, settings)
    capped = PR.capped_states(spark, sf001)
    norm = [F.when(F.col("origin_country") == "", None).otherwise(F.col("origin_country")).alias("origin_country")]
    cols = [c for c in STATE_NAMES if c != "origin_country"]
    assert rows(out.select(*cols, *norm)) == rows(capped.select(*cols, *norm))
    assert S.ingest_snapshots_to_history(spark, sf001, settings).count() == capped.count()


def _write_messages(spark, folder, name, records, start_seq):
    # Made-up state messages for the streaming scenario.
    data = [
        (start_seq + i, "shard-0", icao, None, json.dumps({"icao24": icao, "time_position": t, "latitude": 37.0, "longitude": 127.0}))
        for i, (icao, t) in enumerate(records)
    ]
    df = spark.createDataFrame(data, MESSAGE_TABLE_SCHEMA)
    df.coalesce(1).write.parquet(os.path.join(folder, name))


def test_stream_restart_late_rows_and_duplicates(spark, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    settings = Settings(root=str(tmp_path / "run"))

    def run():
        messages = stream_parquet(spark, landing + "/*", MESSAGE_TABLE_SCHEMA)
        S._await(I.start_ingest(messages, settings.history_path, settings.checkpoint("ingest"), available_now=True))
        S._await(LV.start_live_view(stream_parquet(spark, landing + "/*", MESSAGE_TABLE_SCHEMA), settings.live_root,
                                    settings.checkpoint("live"), available_now=True))
        latest = {r.icao24: r.time_position for r in P.read_current(spark, settings.live_root).collect()}
        return spark.read.parquet(settings.history_path).count(), latest

    _write_messages(spark, landing, "m1", [("a", 5), ("b", None)], 0)
    assert run() == (2, {"a": 5, "b": None})
    _write_messages(spark, landing, "m2", [("a", 3), ("b", 1)], 2)
    assert run() == (4, {"a": 5, "b": 1})
    assert run() == (4, {"a": 5, "b": 1})
    _write_messages(spark, landing, "m3", [("a", 5)], 4)
    assert run() == (5, {"a": 5, "b": 1})

    def failing():
        raise RuntimeError("made-up failure for the test")

    before = P.current_status(spark, settings.live_root)
    assert refresh_snapshot(spark, failing, settings.live_root) is False
    after = P.current_status(spark, settings.live_root)
    assert after["error"] and after["updated_at"] == before["updated_at"] and after["count"] == before["count"]
    assert {r.icao24 for r in P.read_current(spark, settings.live_root).collect()} == {"a", "b"}
    def good():
        return spark.read.parquet(settings.history_path)

    assert refresh_snapshot(spark, good, settings.live_root) is True
    assert P.current_status(spark, settings.live_root)["error"] is None


def test_refresh_live_snapshot(spark, sf001, tmp_path):
    settings = own_settings(tmp_path)
    assert P.current_status(spark, settings.live_root) is None
    out = S.refresh_live_snapshot(spark, sf001, settings)
    assert rows(out) == rows(live_flights(history(spark, sf001)).select(*FLIGHT_NAMES))
    status = P.current_status(spark, settings.live_root)
    assert status["count"] == out.count() and status["pull_interval"] == 30


def test_stream_publish_equals_batch(spark, sf001, tmp_path):
    settings = own_settings(tmp_path)
    out = S.stream_publish_snapshots(spark, sf001, settings)
    batch = PR.publish_snapshot_messages(spark, sf001)
    def parse(df):
        return sorted(
            (r.snapshot_id, r.pos, r.key, json.dumps(json.loads(r.value), sort_keys=True)) for r in df.collect()
        )

    assert parse(out) == parse(batch)
    again = S.stream_publish_snapshots(spark, sf001, settings)
    assert again.count() == batch.count()


def test_upsert_equals_full_recompute(spark, sf001, tmp_path):
    settings = own_settings(tmp_path)
    out = S.upsert_live_positions(spark, sf001, settings=settings)
    full = latest_per_aircraft(history(spark, sf001))
    assert rows(out, HISTORY_NAMES) == rows(full, HISTORY_NAMES)


def test_scan_history_reads_live_columns(spark, sf001, tmp_path):
    from skytrace.sources.history import LIVE_COLUMNS, append_history, scan_history

    settings = Settings(database="db_scan", table="history_scan", root=str(tmp_path))
    S.ensure_history_table(spark, sf001, settings)
    assert scan_history(spark, settings).count() == 0
    append_history(history(spark, sf001).limit(20), settings.history_path)
    scanned = scan_history(spark, settings)
    assert scanned.columns == LIVE_COLUMNS
    assert scanned.count() == 20


@pytest.mark.parametrize(
    "name",
    ["refresh_live_snapshot", "stream_live_flights", "ingest_from_latest", "upsert_live_positions", "stream_map_updates"],
)
def test_matches_sql(spark, sf001, tmp_path, name):
    out = getattr(S, name)(spark, sf001, settings=own_settings(tmp_path))
    assert_same_rows(out, duck(sf001), getattr(S, name.upper() + "_SQL"))


def test_merging_a_batch_twice_changes_nothing(spark, sf001):
    from skytrace.operators.upsert import merge_latest

    states = history(spark, sf001)
    cut = F.lit("2026-03-05 00:00:00").cast("timestamp_ntz")
    target = latest_per_aircraft(states.where(F.col("ingest_ts") < cut))
    batch = states.where(F.col("ingest_ts") >= cut)
    once = merge_latest(target, batch)
    twice = merge_latest(once, batch)
    assert rows(twice, HISTORY_NAMES) == rows(once, HISTORY_NAMES)
    # A late, older copy of a row never replaces the newer winner.
    older = states.withColumn("time_position", F.col("time_position") - F.lit(10**6))
    assert rows(merge_latest(once, older), HISTORY_NAMES) == rows(once, HISTORY_NAMES)


@pytest.fixture(scope="module")
def folder_tables(spark, sf001, tmp_path_factory):
    """The landed tables as folders of several files."""
    root = str(tmp_path_factory.mktemp("folders"))
    for name in ("state_messages", "landed_snapshots"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


def test_streams_read_tables_of_several_files(spark, sf001, folder_tables, tmp_path):
    columns = {
        "ingest_state_stream": STATE_NAMES,
        "ingest_from_latest": None,
        "ingest_snapshots_to_history": STATE_NAMES,
        "stream_live_flights": None,
        "stream_publish_snapshots": ["snapshot_id", "pos", "key"],
        "stream_map_updates": ["icao24", "change", "lat", "lon"],
        "stream_refresh_status": ["count", "error"],
    }
    for name, chosen in columns.items():
        one, several = (
            rows(getattr(S, name)(spark, folder, settings=own_settings(tmp_path / name / str(i))), chosen)
            for i, folder in enumerate((sf001, folder_tables))
        )
        assert one and one == several, name
    with pytest.raises(FileNotFoundError):
        S.ingest_state_stream(spark, str(tmp_path), own_settings(tmp_path))


@pytest.mark.parametrize("listed", [False, True])
def test_ingest_compact_restart_keeps_every_row(spark, tmp_path, monkeypatch, listed):
    if listed:
        # a table as made elsewhere, whose partitions the catalog holds
        spark.conf.set("spark.skytrace.other", "x")
        monkeypatch.setattr(S.H, "TRACKED", "spark.skytrace.other")
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    settings = own_settings(tmp_path / "run")
    elsewhere = str(tmp_path / "elsewhere" / "it's here")
    S.H.ensure_history(spark, settings, location=elsewhere)
    assert S.H.lists_partitions(spark, settings) == listed

    def ingest():
        stream = stream_parquet(spark, landing + "/*", MESSAGE_TABLE_SCHEMA)
        S.run_ingest(spark, stream, settings)
        return sorted(r.icao24 for r in spark.table(f"{settings.database}.{settings.table}").collect())

    _write_messages(spark, landing, "m1", [("a", 5), ("b", 6)], 0)
    assert ingest() == ["a", "b"]
    S.H.append_history(S.H.table_rows(spark, settings).withColumn("origin_country", F.lit("Cote d'Azur/%")), elsewhere)
    assert S.H.table_rows(spark, settings).count() == 4
    S.H.compact_table(spark, settings, str(tmp_path / "compacted"))
    assert S.H.table_rows(spark, settings).count() == 4
    assert all("compacted" in name for name in S.H.table_rows(spark, settings).inputFiles())
    _write_messages(spark, landing, "m2", [("c", 7)], 2)
    assert ingest() == ["a", "a", "b", "b", "c"]
    assert ingest() == ["a", "a", "b", "b", "c"]


def _state(spark, places):
    """Made-up latest rows: key and latitude."""
    from skytrace.operators.latest import KEY, RANK_ORDER

    types = {f.name: f.dataType.simpleString() for f in S.H.HISTORY_SCHEMA.fields}
    frame = spark.createDataFrame(places, "icao24 string, latitude double")
    given = {"latitude": F.col("latitude"), "longitude": F.lit(1.0), "time_position": F.lit(1)}
    return frame.select(KEY, *[given.get(n, F.lit(None)).cast(types[n]).alias(n) for n in RANK_ORDER])


def test_repeated_batch_changes_nothing(spark, tmp_path):
    root = str(tmp_path / "live")
    publish = LV.publish_batch(root, 30)
    first = _state(spark, [("a", 1.0), (None, 2.0), ("", 3.0)])
    publish(first, 0)
    publish(first, 1)
    assert LV.read_updates(spark, root).where("batch_id = 1").isEmpty()
    moved = _state(spark, [("a", 5.0), (None, 2.0), ("", 3.0)])
    for _ in range(2):
        publish(moved, 2)
        assert [tuple(r)[1:3] for r in LV.read_updates(spark, root).where("batch_id = 2").collect()] == [("a", "moved")]
        assert sorted(r.seq for r in P.status_records(spark, root).collect()) == [0, 1, 2]
    served, status = P.read_served(spark, root)
    assert served.count() == status["count"] == 3 and status["error"] is None


def test_failed_batch_keeps_the_view_and_is_recorded_once(spark, tmp_path):
    root = str(tmp_path / "live")
    publish = LV.publish_batch(root, 30)
    publish(_state(spark, [("a", 1.0)]), 0)
    with pytest.raises(Exception, match="latitude"):
        publish(_state(spark, [("a", 2.0)]).drop("latitude"), 1)
    served, status = P.read_served(spark, root)
    assert [r.lat for r in served.collect()] == [1.0] and status["error"] and status["count"] == 1
    publish(_state(spark, [("a", 2.0)]), 1)
    served, status = P.read_served(spark, root)
    assert [r.lat for r in served.collect()] == [2.0] and status["error"] is None
    assert P.status_records(spark, root).count() == 2
    assert [r.change for r in LV.read_updates(spark, root).where("batch_id = 1").collect()] == ["moved"]


def test_batches_cut_off_halfway_are_completed(spark, tmp_path):
    """A batch that ended after some or all of its rows were written is run again."""
    landing, marks = str(tmp_path / "landing"), tmp_path / "run" / "checkpoints" / "ingest" / "commits"
    os.makedirs(landing)
    settings = own_settings(tmp_path / "run")

    def ingest():
        S.run_ingest(spark, stream_parquet(spark, landing + "/*", MESSAGE_TABLE_SCHEMA), settings)
        return rows(S.H.table_rows(spark, settings))

    _write_messages(spark, landing, "m1", [("a", 5), ("a", 5), ("b", 6)], 0)
    ingest()
    _write_messages(spark, landing, "m2", [("a", 5), ("c", 7), ("c", 7)], 3)
    whole = ingest()
    assert [r[0] for r in whole] == ["a", "a", "a", "b", "c", "c"]
    for mark in marks.glob("*1*"):
        mark.unlink()
    assert ingest() == whole

    path = str(tmp_path / "half")
    batch = S.H.table_rows(spark, settings).withColumn("ingest_ts", F.lit("2026-03-02 01:02:03.004").cast("timestamp_ntz"))
    S.H.append_history(batch.where("icao24 = 'c'").limit(1), path)
    I.appender(path)(batch, 0)
    assert rows(S.H.read_history(spark, path)) == rows(batch)
