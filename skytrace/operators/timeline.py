"""Counts of events at or before many probe times, in one ordered pass.

Answering "how many aircraft had been seen by time t" for many probe times t
by filtering the history once per probe repeats the work per probe, and
joining probes to events on ``event <= probe`` pairs them all.  Instead the
event times (pre-aggregated per distinct time) and the probe times are merged
into one timeline and a running count is taken along it with the parallel
scan of :mod:`skytrace.operators.scan`; at each probe the running count is
the answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.operators.scan import RunningSum, running


def count_seen_by(
    event_times: DataFrame, probes: DataFrame, time: str = "t", out: str = "seen", weight: str | None = None
) -> DataFrame:
    """Add ``out`` to ``probes``: events whose ``time`` is at or before the probe's.

    ``event_times`` has one row per event with column ``time`` (and, with
    ``weight``, a column of that name to add up instead of counting);
    ``probes`` has a column ``time`` and any others.  A null probe time
    counts nothing.
    """
    amount = F.sum(weight) if weight else F.count(F.lit(1))
    events = event_times.where(F.col(time).isNotNull()).groupBy(time).agg(amount.cast("bigint").alias("_w"))
    probe_cols = [c for c in probes.columns if c != time]
    ev = events.select(
        F.col(time), F.lit(0).alias("_kind"), F.col("_w"),
        *[F.lit(None).cast(probes.schema[c].dataType).alias(c) for c in probe_cols],
    )
    pr = probes.select(F.col(time), F.lit(1).alias("_kind"), F.lit(0).cast("bigint").alias("_w"), *probe_cols)
    merged = ev.unionByName(pr).withColumn("_g", F.lit(0))
    scanned = running(merged, ["_g"], [time, "_kind"], [RunningSum(out, F.col("_w"))])
    return scanned.where(F.col("_kind") == 1).select(
        F.col(time), *probe_cols, F.when(F.col(time).isNotNull(), F.col(out)).otherwise(F.lit(0)).alias(out)
    )
