"""Timestamps: ingestion time and ISO-8601 refresh time text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 text of a UTC instant with microseconds, as Python's isoformat().
ISO_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"


def utc_wall_clock(ts: Column) -> Column:
    """An instant (TIMESTAMP) as its UTC wall clock (TIMESTAMP_NTZ).

    Counted from the epoch: the session's own wall clock shows an hour twice
    when clocks go back.
    """
    seconds = F.unix_micros(ts).cast("decimal(38,6)") / F.lit(1_000_000).cast("decimal(7,0)")
    passed = F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))
    return (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + passed).cast("timestamp_ntz")


def ingest_time(now: Column | None = None) -> Column:
    """UTC wall clock truncated to milliseconds, as TIMESTAMP_NTZ.

    ``now`` lets a caller pin the clock; by default it is the query's
    current timestamp, one value per micro-batch.
    """
    clock = now if now is not None else F.current_timestamp()
    return F.date_trunc("millisecond", utc_wall_clock(clock)).cast("timestamp_ntz")


def iso_utc(c: Column | str) -> Column:
    """A TIMESTAMP as ``yyyy-MM-ddTHH:mm:ss.ffffff+00:00`` in UTC."""
    ts = F.col(c) if isinstance(c, str) else c
    return F.date_format(utc_wall_clock(ts), ISO_UTC_FORMAT)


def wall_clock(moment) -> Column:
    """A Python datetime as a TIMESTAMP_NTZ literal of its UTC wall clock.

    Aware datetimes are converted to UTC first; naive ones are taken as UTC.
    Built from text, so neither the Python nor the session time zone moves it.
    """
    import datetime as dt

    if moment.tzinfo is not None:
        moment = moment.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def period(seconds: Column, length: int) -> Column:
    """Number of the period of ``length`` seconds that an epoch time lies in, exact for every BIGINT."""
    return F.call_function("div", seconds, F.lit(length)) - (seconds % length < 0).cast("bigint")


def epoch_seconds(wall: Column) -> Column:
    """A UTC wall clock (TIMESTAMP_NTZ) as epoch seconds, rounded down."""
    passed = (wall - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).cast("interval second")
    return F.floor(passed.cast("decimal(18,6)"))
