"""What a viewer back end serves: the published live view with its time, count and error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.functions.times import iso_utc, utc_wall_clock
from skytrace.operators import view as V
from skytrace.plans import sqltext as S
from skytrace.plans.status import attempts, is_success
from skytrace.plans.streams import run_ingest, run_settings
from skytrace.schema import FLIGHT_NAMES
from skytrace.settings import Settings
from skytrace.sources import history as H
from skytrace.sources.published import read_served
from skytrace.sources.tables import history
from skytrace.streaming.refresh import record_failure, refresh_snapshot
from skytrace.streaming.sources import message_stream


def payload(spark: SparkSession, root: str) -> DataFrame:
    """The records last published under ``root``, newest position first.

    Every row also has the status of the refresh that published them, and the
    error if a later one failed.  Nothing is computed anew.
    """
    flights, status = read_served(spark, root)
    ranked = V.global_rank(flights, V.payload_order(), name="seq")
    return ranked.select(
        F.col("seq").cast("int").alias("seq"),
        *FLIGHT_NAMES,
        F.lit(status["count"]).cast("bigint").alias("count"),
        F.lit(status["error"]).cast("string").alias("error"),
        F.lit(status["updated_at"]).cast("string").alias("updated_at"),
    )


def attempt_and_last_success(log: DataFrame, attempt_id: int | None) -> DataFrame:
    """One row with a refresh attempt and the finish time of its back end's last success up to it.

    The attempt is the latest failed one unless ``attempt_id`` names another.
    """
    order = F.struct("started_at", "attempt_id")
    marked = log.withColumn("good", is_success())
    wanted = ~F.col("good") if attempt_id is None else F.col("attempt_id") == attempt_id
    fields = F.struct("instance_id", "pull_interval", "error", "good", order.alias("place"))
    chosen = marked.where(wanted).agg(F.max_by(fields, order).alias("chosen")).where("chosen IS NOT NULL")
    successes = marked.where("good").select("instance_id", "finished_at", order.alias("at"))
    up_to = (F.col("instance_id") == F.col("chosen.instance_id")) & (F.col("at") <= F.col("chosen.place"))
    return (
        chosen.join(successes, up_to, "left")
        .groupBy("chosen")
        .agg(F.max_by("finished_at", "at").alias("finished_at"))
        .select("chosen.*", F.unix_micros("finished_at").alias("micros"), iso_utc("finished_at").alias("updated_at"))
    )


def served_flights_response(
    spark: SparkSession, data_dir: str, attempt_id: int | None = None, settings: Settings | None = None
) -> DataFrame:
    """The payload that a back end serves after a refresh attempt of the poller log.

    The back end's last good refresh is published as it was then, from the history
    ingested up to its end.  If the attempt failed, that leaves the snapshot as it
    is and adds its error.  Without a good refresh there are no rows.
    """
    root = (settings or run_settings(spark, "served")).live_root
    found = attempt_and_last_success(attempts(spark, data_dir), attempt_id).first()
    if found and found.micros is not None:
        as_of = utc_wall_clock(F.timestamp_micros(F.lit(found.micros)))
        states = history(spark, data_dir).where(F.col("ingest_ts") <= as_of)
        if not refresh_snapshot(spark, lambda: states, root, found.pull_interval, updated_at=found.updated_at):
            raise RuntimeError(f"the live view could not be published under {root}")
        if not found.good:
            record_failure(spark, root, found.error, found.pull_interval)
    return payload(spark, root)


_ATTEMPT = (
    "WITH log AS (SELECT *, coalesce(succeeded AND finished_at IS NOT NULL, false) AS good FROM refresh_attempts), "
    "chosen AS (SELECT * FROM log WHERE NOT good ORDER BY started_at DESC, attempt_id DESC LIMIT 1), "
    "last AS (SELECT l.finished_at, c.error FROM log l JOIN chosen c USING (instance_id) WHERE l.good "
    "AND (l.started_at, l.attempt_id) <= (c.started_at, c.attempt_id) ORDER BY l.started_at DESC, l.attempt_id DESC LIMIT 1) "
)
_SERVED = S.flights(
    "(SELECT * FROM flight_states WHERE ingest_ts <= (SELECT timezone('UTC', finished_at) FROM last))"
)
_PLACE = ", ".join(
    ["time_position DESC NULLS LAST", *(f"{name} NULLS FIRST" for name in FLIGHT_NAMES if name != "time_position")]
)
SERVED_FLIGHTS_RESPONSE_SQL = (
    f"{_ATTEMPT} SELECT CAST(row_number() OVER (ORDER BY {_PLACE}) AS INTEGER) AS seq, {', '.join(FLIGHT_NAMES)}, "
    "count(*) OVER () AS count, (SELECT error FROM last) AS error, "
    "(SELECT strftime(timezone('UTC', finished_at), '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' FROM last) AS updated_at "
    f"FROM ({_SERVED})"
)


def ingest_and_serve_flights(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """The whole tracker in one run, from the message stream to the served payload.

    Messages are appended to the history table, each once; the live view is rebuilt from
    that table and published; the payload is read from what was published.  A
    second run with the same ``settings`` goes on where the first one ended.
    """
    settings = settings or run_settings(spark, "tracker", data_dir)
    run_ingest(spark, message_stream(spark, settings), settings)
    refresh_snapshot(spark, lambda: H.table_rows(spark, settings), settings.live_root, settings.pull_interval)
    return payload(spark, settings.live_root)
