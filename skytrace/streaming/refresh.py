"""The live-view refresh job: rebuild, publish, keep the last good snapshot."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skytrace.operators.latest import live_flights
from skytrace.schema import FLIGHT_NAMES
from skytrace.sources import published as P


def refresh_snapshot(
    spark: SparkSession,
    states: Callable[[], DataFrame],
    root: str,
    pull_interval: int = 30,
    seq: int | None = None,
    updated_at: str | None = None,
) -> bool:
    """One refresh: live view of ``states()`` published as a new version.

    On success the rows, time and count are replaced together and the error
    is cleared.  On failure only the error is recorded and the previous
    snapshot stays current.  Returns whether the refresh succeeded.  Its time is
    the clock's unless ``updated_at`` names another one.
    """
    order = seq if seq is not None else time.time_ns() // 1000
    try:
        version = f"{order:020d}-{uuid.uuid4().hex[:8]}"
        flights = live_flights(states()).select(*FLIGHT_NAMES)
        flights.write.mode("overwrite").parquet(P.version_path(root, version))
        count = spark.read.parquet(P.version_path(root, version)).count()
        P.append_status(
            spark,
            root,
            {"seq": order, "version": version, "updated_at": updated_at or P.iso_now(), "count": count,
             "pull_interval": pull_interval, "error": None},
        )
        return True
    except Exception as exc:
        record_failure(spark, root, str(exc), pull_interval, order)
        return False


def record_failure(
    spark: SparkSession, root: str, error: str | None, pull_interval: int = 30, seq: int | None = None
) -> None:
    """Record a failed refresh: the last good rows, time and count stay, only the error is new."""
    last = P.current_status(spark, root) or {"version": None, "updated_at": None, "count": 0}
    kept = {name: last[name] for name in ("version", "updated_at", "count")}
    order = seq if seq is not None else time.time_ns() // 1000
    P.append_status(spark, root, {"seq": order, **kept, "pull_interval": pull_interval, "error": error})


def refresh_forever(
    spark: SparkSession,
    states: Callable[[], DataFrame],
    root: str,
    pull_interval: int = 30,
    rounds: int | None = None,
) -> None:
    """Refresh, wait ``pull_interval`` seconds, repeat (``rounds`` times if given)."""
    done = 0
    while rounds is None or done < rounds:
        refresh_snapshot(spark, states, root, pull_interval)
        done += 1
        if rounds is None or done < rounds:
            time.sleep(pull_interval)
