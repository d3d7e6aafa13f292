"""Snapshot decoding, producer messages, batch delivery and receipts."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from skytrace.operators import producer as PR
from skytrace.plans import producer as P
from skytrace.sources import snapshots as SN
from tests.conftest import assert_same_rows, duck


def _envelope_rows(spark, bodies):
    return spark.createDataFrame(list(enumerate(bodies)), "snapshot_id long, body string")


def test_envelope_edge_cases(spark):
    # Made-up snapshot responses, one deliberately cut off.
    vec17 = '["a1","KAL1 ","Korea",1,2,126.5,37.0,100.0,false,10.0,90.0,1.5,null,110.0,"0421",false,0]'
    vec19 = vec17[:-1] + ',7,"extra"]'
    many = "[" + ",".join(f'["k{i}",null,null,{i},{i},127.0,37.0]' for i in range(51)) + "]"
    bodies = [
        '{"time":5}',  # states missing
        '{"time":5,"states":null}',
        '{"time":5,"states":[]}',
        '{"states":[' + vec17 + "]}",  # time missing: the clock is used
        '{"time":null,"states":[' + vec17 + "]}",
        '{"time":5,"states":[' + vec19 + "]}",
        '{"time":5,"states":' + many + "}",
        '{"time":5,"states":[null,[],' + vec17 + "]}",
        '{"time":5,"states":[' + vec17,  # cut off
    ]
    rows = SN.decode_snapshots(_envelope_rows(spark, bodies), now=99).collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r.snapshot_id, []).append(r)
    assert set(by_id) == {3, 4, 5, 6, 7}
    assert by_id[3][0].request_time == 99 and by_id[3][0].category is None
    assert by_id[4][0].request_time is None
    assert by_id[5][0].category == 7
    assert by_id[7][0].pos == 2 and len(by_id[7]) == 1
    capped = SN.decode_snapshots(_envelope_rows(spark, bodies), now=99, cap=50).where("snapshot_id = 6").collect()
    assert sorted(r.pos for r in capped) == list(range(50))
    first = SN.decode_snapshots(_envelope_rows(spark, bodies), now=99, cap=1).where("snapshot_id = 6").collect()
    assert [r.icao24 for r in first] == ["k0"]


def test_box_counts_before_cap(spark):
    # Made-up vectors inside and outside the box.
    inside = '["in{0}",null,null,1,1,127.0,37.0]'
    outside = '["out{0}",null,null,1,1,10.0,10.0]'
    vecs = [outside.format(i) for i in range(3)] + [inside.format(i) for i in range(3)]
    body = '{"time":1,"states":[' + ",".join(vecs) + "]}"
    rows = SN.decode_snapshots(_envelope_rows(spark, [body]), box=(36.0, 126.0, 38.0, 128.5), cap=2).collect()
    assert [r.icao24 for r in sorted(rows, key=lambda r: r.pos)] == ["in0", "in1"]
    assert [r.pos for r in sorted(rows, key=lambda r: r.pos)] == [3, 4]


def test_older_producer_keeps_null_keys(spark, sf001):
    all_msgs = P.publish_all_states(spark, sf001)
    assert all_msgs.count() == P.decode_snapshots(spark, sf001).count()
    nulls = all_msgs.where(F.col("key").isNull()).collect()
    for r in nulls:
        assert json.loads(r.value)["icao24"] is None


def test_batches_cut_in_feed_order(spark):
    # Made-up vectors of one response.
    vec = '["a{0}",null,null,1,1,127.0,37.0]'
    body = '{"time":1,"states":[' + ",".join(vec.format(i) for i in range(7)) + "]}"
    rows = P.snapshot_batches(_envelope_rows(spark, [body]), batch_size=3).collect()
    assert [(r.batch_no, r.pos) for r in rows] == [(0, 0), (0, 1), (0, 2), (1, 3), (1, 4), (1, 5), (2, 6)]
    assert [json.loads(r.value)["icao24"] for r in rows if r.batch_no == 1] == ["a3", "a4", "a5"]


class RuleSender:
    """Test sink: fails every record whose key ends in 1 and counts calls."""

    def __call__(self, snapshot_id, batch_no, records):
        return sum(1 for k, _ in records if k.endswith("1"))


def test_receipts_and_tally(spark, sf001):
    messages = P.snapshot_batches(P.landed(spark, sf001), batch_size=3)
    receipts = P.delivered(PR.deliver(messages, RuleSender)).collect()
    expected = {}
    for m in messages.collect():
        attempted, failed = expected.get((m.snapshot_id, m.batch_no), (0, 0))
        expected[(m.snapshot_id, m.batch_no)] = (attempted + 1, failed + int(m.key.endswith("1")))
    assert {(r.snapshot_id, r.batch_no): (r.attempted, r.failed) for r in receipts} == expected
    assert all(a <= 3 for a, _ in expected.values())
    total = PR.delivered_count(spark.createDataFrame(receipts)).first()
    assert total.attempted == sum(a for a, _ in expected.values())
    assert total.delivered == sum(a - f for a, f in expected.values())


def test_receipts_match_sql(spark, sf001, tmp_path):
    receipts = P.deliver_message_batches(spark, sf001, sink=str(tmp_path / "sink"))
    assert_same_rows(receipts, duck(sf001), P.DELIVER_MESSAGE_BATCHES_SQL)


def test_folder_sink_writes_each_batch_once(spark, sf001, tmp_path):
    receipts = P.deliver_message_batches(spark, sf001, sink=str(tmp_path / "sink"))
    n = receipts.count()
    assert n == receipts.count()
    files = list((tmp_path / "sink").glob("batch-*.jsonl"))
    assert len(files) == n
    total = sum(len(f.read_text().splitlines()) for f in files)
    assert total == P.publish_snapshot_messages(spark, sf001).count()


def test_read_landed_files(spark, tmp_path):
    # Made-up landed responses: one good file, one cut off.
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "a.json").write_text('{"time":7,"states":[["a1","KAL1 ","Korea",1,2,127.0,37.0]]}')
    (folder / "b.json").write_text('{"time":8,"states":[["b1"')
    landed = SN.read_landed_files(spark, str(folder))
    assert landed.count() == 2
    rows = SN.decode_snapshots(landed).collect()
    assert [(r.icao24, r.request_time, r.pos) for r in rows] == [("a1", 7, 0)]


def test_keyed_sink_round_trip(spark, sf001, tmp_path):
    from skytrace.sources.sinks import read_messages, write_messages

    msgs = PR.to_messages(P.capped_states(spark, sf001))
    target = str(tmp_path / "out")
    write_messages(msgs, target, "json")
    back = read_messages(spark, target, "json").select("snapshot_id", "pos", "key", "value")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, msgs.collect()))


def test_landed_files_as_a_stream(spark, tmp_path):
    from skytrace.streaming.publish import start_publish

    # Made-up landed responses, one file each.
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "a.json").write_text('{"time":7,"states":[["a1",null,null,1,1,127.0,37.0],["a2",null,null,1,1,1.0,1.0]]}')
    (landing / "b.json").write_text('{"time":8,"states":[["b1",null,null,1,1,127.5,37.5]]}')
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "ck")

    def run():
        stream = SN.read_landed_files(spark, str(landing), streaming=True)
        query = start_publish(stream, sink, checkpoint, available_now=True)
        query.awaitTermination()
        return sorted(json.loads(r.value)["icao24"] for r in spark.read.parquet(sink).collect())

    assert run() == ["a1", "b1"]
    (landing / "c.json").write_text('{"time":9,"states":[["c1",null,null,1,1,127.1,37.1]]}')
    assert run() == ["a1", "b1", "c1"]


def test_quarantine_holds_unparsable_bodies(spark, sf001, tmp_path):
    target = str(tmp_path / "quarantine")
    result = P.snapshot_quality(spark, sf001, quarantine=target)
    unparsed = {r.snapshot_id for r in result.where("NOT parsed").collect()}
    held = spark.read.parquet(target)
    assert {r.snapshot_id for r in held.collect()} == unparsed
    bodies = {r.snapshot_id: r.body for r in P.landed(spark, sf001).collect()}
    assert all(bodies[r.snapshot_id] == r.body for r in held.collect())
