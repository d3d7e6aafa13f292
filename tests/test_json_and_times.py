"""Strict JSON objects, and UTC times in a session whose clocks change."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from skytrace.functions.jsonvalues import is_single_object
from skytrace.functions.times import iso_utc
from skytrace.streaming.ingest import from_position

# Made-up texts, some deliberately corrupted.
OBJECTS = ['{"a":"x"}', ' {"a":{"b":[1,-2.5e3,true,false,null]}} \n', '{}', '{"a":"it\'s \\"q\\" [{,"}', '{"é":"\\u00e9 ü"}']
OTHERS = [
    "{'a':'x'}", '{"a":"x"},5]', '{"a":1},0],[{}', '{"a":"x\ny"}', '{"a":"x\ty"}', '{"a":1}{', '{"a":1', "[]", "7",
    "null", "", "{oops", '\ufeff{"a":1}', '{"a":NaN}', '{"a":1} x', '{"a":1},{"b":2}',
]


def test_only_real_objects_pass(spark):
    rows = spark.createDataFrame([(t, True) for t in OBJECTS] + [(t, False) for t in OTHERS] + [(None, False)], "t string, ok boolean")
    assert rows.where(is_single_object(F.col("t")) != F.col("ok")).collect() == []


def test_times_on_both_sides_of_the_clock_change(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        moments = [dt.datetime(2026, m, d, h, 30, 0, 250, tzinfo=dt.timezone.utc) for m, d in ((11, 1), (3, 8)) for h in range(4, 9)]
        micros = [(m - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1) for m in moments]
        rows = spark.createDataFrame([(m,) for m in micros], "m long").select("m", F.timestamp_micros("m").alias("arrived_at"))
        found = {r.m: r.t for r in rows.select("m", iso_utc("arrived_at").alias("t")).collect()}
        assert found == {n: m.strftime("%Y-%m-%dT%H:%M:%S.%f+00:00") for n, m in zip(micros, moments, strict=True)}
        assert from_position(rows, moments[2]).count() == sum(m > moments[2] for m in moments)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_start_filter_reaches_the_scan(spark, sf001, capsys):
    messages = spark.read.parquet(f"{sf001}/state_messages.parquet")
    from_position(messages, dt.datetime(2026, 3, 5)).explain()
    assert "GreaterThan(arrived_at" in capsys.readouterr().out
