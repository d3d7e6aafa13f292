"""Status records of the live-view back ends, replayed from the poller log.

A refresh attempt succeeds when ``succeeded`` is true and it finished.  After
each attempt a back end shows: the finish time of its last success, the
number of aircraft the live view held then (history ingested up to that
moment), its poll interval and the error of the attempt if it failed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.functions.times import iso_utc, utc_wall_clock
from skytrace.operators import latest as L
from skytrace.operators.comparison import changed_keys
from skytrace.operators.scan import RunningLast, running
from skytrace.operators.timeline import count_seen_by
from skytrace.operators.visibility import displayed_flips
from skytrace.plans import sqltext as S
from skytrace.sources.tables import history, read_table


def attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "refresh_attempts")


def is_success() -> Column:
    return F.coalesce(F.col("succeeded") & F.col("finished_at").isNotNull(), F.lit(False))


def first_seen(states: DataFrame) -> DataFrame:
    """First ingestion time of each aircraft's positioned rows (null key: one)."""
    return (
        L.positioned(states.select("icao24", "latitude", "longitude", "ingest_ts"))
        .groupBy("icao24")
        .agg(F.min("ingest_ts").alias("t"))
        .select("t")
    )


def snapshot_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current status record of each back end."""
    att = attempts(spark, data_dir).withColumn("_ok", is_success())
    order = F.struct("started_at", "attempt_id")
    per = att.groupBy("instance_id").agg(
        F.max_by(F.struct("pull_interval", "error", "_ok"), order).alias("_last"),
        F.max_by(F.col("finished_at"), F.when(F.col("_ok"), order)).alias("_good"),
    )
    probes = per.select("instance_id", "_last", "_good", utc_wall_clock(F.col("_good")).alias("t"))
    counted = count_seen_by(first_seen(history(spark, data_dir)), probes)
    return counted.select(
        "instance_id",
        iso_utc(F.col("_good")).alias("updated_at"),
        F.coalesce(F.col("seen"), F.lit(0)).cast("bigint").alias("count"),
        F.col("_last.pull_interval").alias("pull_interval"),
        F.when(~F.col("_last._ok"), F.col("_last.error")).alias("error"),
    )


_SEEN = (
    f"p AS (SELECT icao24, min(ingest_ts) AS first_seen FROM flight_states WHERE {S.POSITIONED} GROUP BY icao24)"
)
_ISO = "strftime(timezone('UTC', {t}), '%Y-%m-%dT%H:%M:%S.%f') || '+00:00'"
_COUNT_AT = "CASE WHEN {t} IS NULL THEN 0 ELSE (SELECT count(*) FROM p WHERE p.first_seen <= timezone('UTC', {t})) END"

SNAPSHOT_STATUS_SQL = (
    "WITH a AS (SELECT *, coalesce(succeeded AND finished_at IS NOT NULL, false) AS ok FROM refresh_attempts), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY instance_id ORDER BY started_at DESC, attempt_id DESC) AS rn FROM a), "
    "s AS (SELECT instance_id, finished_at, row_number() OVER (PARTITION BY instance_id ORDER BY started_at DESC, attempt_id DESC) AS rn "
    f"FROM a WHERE ok), {_SEEN} "
    f"SELECT r.instance_id, {_ISO.format(t='s.finished_at')} AS updated_at, {_COUNT_AT.format(t='s.finished_at')} AS count, "
    "r.pull_interval, CASE WHEN r.ok THEN NULL ELSE r.error END AS error "
    "FROM r LEFT JOIN s ON s.instance_id = r.instance_id AND s.rn = 1 WHERE r.rn = 1"
)


def status_series(att: DataFrame) -> DataFrame:
    """Per attempt, the finish time of the back end's last success so far."""
    return running(
        att.withColumn("_ok", is_success()),
        key=["instance_id"],
        order=["started_at", "attempt_id"],
        steps=[RunningLast("_good", F.when(F.col("_ok"), F.col("finished_at")))],
    )


def refresh_status_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status record each back end showed after every refresh attempt."""
    series = status_series(attempts(spark, data_dir))
    probe_times = series.select(utc_wall_clock(F.col("_good")).alias("t")).distinct()
    counts = count_seen_by(first_seen(history(spark, data_dir)), probe_times)
    rows = series.select("attempt_id", "instance_id", "_ok", "error", "_good", utc_wall_clock(F.col("_good")).alias("t"))
    return rows.join(counts, "t", "left").select(
        "attempt_id",
        "instance_id",
        iso_utc(F.col("_good")).alias("updated_at"),
        F.coalesce(F.col("seen"), F.lit(0)).cast("bigint").alias("count"),
        F.when(~F.col("_ok"), F.col("error")).alias("error"),
    )


REFRESH_STATUS_SERIES_SQL = (
    "WITH a AS (SELECT *, coalesce(succeeded AND finished_at IS NOT NULL, false) AS ok FROM refresh_attempts), "
    "g AS (SELECT *, last(CASE WHEN ok THEN finished_at END IGNORE NULLS) OVER (PARTITION BY instance_id "
    "ORDER BY started_at, attempt_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS good FROM a), "
    f"{_SEEN} SELECT attempt_id, instance_id, {_ISO.format(t='good')} AS updated_at, {_COUNT_AT.format(t='good')} AS count, "
    "CASE WHEN ok THEN NULL ELSE error END AS error FROM g"
)


def _micros(wall: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), wall)


def snapshot_changes_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per success after the first, visible aircraft added, removed, updated.

    ``before`` is the visible set as of the back end's previous success and
    ``after`` as of this one.  Only aircraft whose visibility flipped an odd
    number of times in between are added or removed.  The visible count at the
    window's start comes from a running count of flips, and updated = visible
    before - removed.
    """
    att = attempts(spark, data_dir).withColumn("_ok", is_success()).where("_ok")
    pairs = running(
        att,
        key=["instance_id"],
        order=["started_at", "attempt_id"],
        steps=[RunningLast("_prev", F.col("finished_at"), inclusive=False)],
    ).where(F.col("_prev").isNotNull())
    prev_t, this_t = utc_wall_clock(F.col("_prev")), utc_wall_clock(F.col("finished_at"))
    windows = pairs.select(
        "attempt_id",
        "instance_id",
        F.least(prev_t, this_t).alias("lo"),
        F.greatest(prev_t, this_t).alias("hi"),
        (prev_t > this_t).alias("swapped"),
    )
    flips = displayed_flips(history(spark, data_dir)).select("d", "t", "delta").checkpoint()
    # Visible aircraft at each window's start: a running sum of flip deltas.
    start_counts = count_seen_by(
        flips.select("t", "delta"), windows.select("attempt_id", F.col("lo").alias("t")), weight="delta", out="visible"
    ).select("attempt_id", "visible")
    moved = changed_keys(
        flips.select(F.col("d").alias("key"), _micros(F.col("t")).alias("time"), "delta"),
        windows.where(F.col("lo") < F.col("hi")).select(
            F.col("attempt_id").alias("id"), _micros(F.col("lo")).alias("low"), _micros(F.col("hi")).alias("high")
        ),
    ).select(F.col("id").alias("attempt_id"), F.col("off").alias("_gone"), F.col("on").alias("_came"))
    result = windows.join(start_counts, "attempt_id", "left").join(moved, "attempt_id", "left")
    gone = F.coalesce(F.col("_gone"), F.lit(0))
    came = F.coalesce(F.col("_came"), F.lit(0))
    start = F.coalesce(F.col("visible"), F.lit(0))
    return result.select(
        "attempt_id",
        "instance_id",
        F.when(F.col("swapped"), gone).otherwise(came).cast("bigint").alias("added"),
        F.when(F.col("swapped"), came).otherwise(gone).cast("bigint").alias("removed"),
        (start - gone).cast("bigint").alias("updated"),
    )


SNAPSHOT_CHANGES_SERIES_SQL = (
    "WITH a AS (SELECT *, coalesce(succeeded AND finished_at IS NOT NULL, false) AS ok FROM refresh_attempts), "
    "s AS (SELECT attempt_id, instance_id, timezone('UTC', finished_at) AS f, "
    "lag(timezone('UTC', finished_at)) OVER (PARTITION BY instance_id ORDER BY started_at, attempt_id) AS pf "
    "FROM a WHERE ok), times AS (SELECT DISTINCT f AS t FROM s), "
    f"r AS (SELECT * FROM flight_states WHERE {S.POSITIONED}), "
    "lv AS (SELECT times.t, r.icao24, r.on_ground, row_number() OVER (PARTITION BY times.t, r.icao24 "
    f"ORDER BY {S.LATEST_ORDER}) AS rn FROM times JOIN r ON r.ingest_ts <= times.t), "
    "vis AS (SELECT DISTINCT t, coalesce(icao24, '') AS d FROM lv WHERE rn = 1 AND NOT coalesce(on_ground, false)) "
    "SELECT s.attempt_id, s.instance_id, "
    "(SELECT count(*) FROM vis va WHERE va.t = s.f AND NOT EXISTS "
    "(SELECT 1 FROM vis vb WHERE vb.t = s.pf AND vb.d = va.d)) AS added, "
    "(SELECT count(*) FROM vis vb WHERE vb.t = s.pf AND NOT EXISTS "
    "(SELECT 1 FROM vis va WHERE va.t = s.f AND va.d = vb.d)) AS removed, "
    "(SELECT count(*) FROM vis va WHERE va.t = s.f AND EXISTS "
    "(SELECT 1 FROM vis vb WHERE vb.t = s.pf AND vb.d = va.d)) AS updated "
    "FROM s WHERE s.pf IS NOT NULL"
)
