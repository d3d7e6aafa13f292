"""When each aircraft enters or leaves the default visible set.

An aircraft is visible at time t when the latest positioned row among those
ingested by t is airborne.  Replaying the history in ingestion order with a
running maximum of the latest-row ordering gives, for every aircraft, the
moments its visibility flips.  Those flips are few compared with the rows,
and from them the visible set at any time, and the difference between two
times, follow without rebuilding the view per time.

Aircraft are shown by their displayed key (a null address shows as ''), so
an '' key is visible while any of the groups shown as '' is visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.operators.latest import KEY, RANK_ORDER, positioned
from skytrace.operators.scan import RunningMax, RunningSum, running


def _airborne(best) -> F.Column:
    return F.coalesce(~F.coalesce(best["on_ground"], F.lit(False)), F.lit(False))


def group_flips(states: DataFrame) -> DataFrame:
    """``icao24, t, visible``: each flip of one stored key's visibility."""
    # rows that agree up to on_ground are alike here
    deciding = RANK_ORDER[: RANK_ORDER.index("on_ground") + 1]
    rows = positioned(states.select(KEY, *deciding, "ingest_ts"))
    per_time = rows.groupBy(KEY, "ingest_ts").agg(F.max(F.struct(*deciding)).alias("_best"))
    scanned = running(
        per_time, key=[KEY], order=["ingest_ts"], steps=[RunningMax("_before", F.col("_best"), inclusive=False)]
    )
    now = _airborne(F.greatest("_before", "_best"))
    before = F.when(F.col("_before").isNull(), F.lit(False)).otherwise(_airborne(F.col("_before")))
    return scanned.where(now != before).select(KEY, F.col("ingest_ts").alias("t"), now.alias("visible"))


def displayed_flips(states: DataFrame) -> DataFrame:
    """``d, t, g, visible, delta``: flips of displayed keys, in (t, g) order.

    ``delta`` is +1 when the key becomes visible and -1 when it stops.
    """
    flips = group_flips(states).select(
        F.coalesce(F.col(KEY), F.lit("")).alias("d"), F.col(KEY).alias("g"), "t", "visible"
    )
    # Only '' can be shown for two stored groups (a null and an empty key);
    # every other key's flips are already the displayed key's flips.
    merged = F.col("g").isNull() | (F.col("g") == "")
    delta = F.when(F.col("visible"), 1).otherwise(-1).alias("delta")
    single = flips.where(~merged).select("d", "t", "g", "visible", delta)
    scanned = running(
        flips.where(merged),
        key=["d"],
        order=["t", "g"],
        steps=[
            RunningSum("_n", F.when(F.col("visible"), 1).otherwise(-1)),
            RunningSum("_n0", F.when(F.col("visible"), 1).otherwise(-1), inclusive=False),
        ],
    )
    now, before = F.col("_n") > 0, F.col("_n0") > 0
    shared = scanned.where(now != before).select(
        "d", "t", "g", now.alias("visible"), F.when(now, 1).otherwise(-1).alias("delta")
    )
    return single.unionByName(shared)
