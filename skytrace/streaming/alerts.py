"""Alerts for aircraft that signal an emergency by their squawk code.

Each micro-batch adds its emergency reports to a folder and rewrites the alerts of
the aircraft that it names, so a late report can extend an alert or join two.
Batches write to folders of their own number: a repeated batch changes nothing,
and a restart goes on from what is stored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skytrace.functions.text import clean_callsign
from skytrace.functions.times import epoch_seconds, period
from skytrace.operators.latest import KEY, RANK_ORDER, has_position, rank_struct

#: squawk codes for hijacking, radio failure and any other emergency
EMERGENCY_CODES = ["7500", "7600", "7700"]
QUIET_SECONDS = 1800
SIGNAL = [KEY, "squawk"]


def emergency_reports(states: DataFrame) -> DataFrame:
    """Reports with an emergency code: their time, and their rank if they have a position."""
    time = F.coalesce("last_contact", epoch_seconds(F.col("ingest_ts")))
    return states.where(F.col("squawk").isin(EMERGENCY_CODES)).select(
        *SIGNAL, time.alias("first_time"), time.alias("last_time"), F.when(has_position(), rank_struct(RANK_ORDER)).alias("best")
    )


def summed_up(reports: DataFrame, quiet: int) -> DataFrame:
    """At most one row per signal and ``quiet`` seconds: reports that close belong to one alert."""
    return (
        reports.groupBy(*SIGNAL, period(F.col("first_time"), max(quiet, 1)).alias("_period"))
        .agg(F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"), F.max("best").alias("best"))
        .drop("_period")
    )


def alerts(reports: DataFrame, quiet: int = QUIET_SECONDS) -> DataFrame:
    """One row per alert: reports of one aircraft and code, each at most ``quiet`` seconds after the one before.

    Callsign and position are those of the latest report with a usable
    position, else null.  Missing addresses count as one aircraft.
    """
    ordered = Window.partitionBy(*SIGNAL).orderBy("first_time")
    until = F.max("last_time").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    goes_on = F.coalesce(F.try_subtract(F.col("first_time"), until) <= quiet, F.lit(False))
    return (
        summed_up(reports, quiet)
        .withColumn("_new", (~goes_on).cast("int"))
        .withColumn("_alert", F.sum("_new").over(ordered))
        .groupBy(*SIGNAL, "_alert")
        .agg(F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"), F.max("best").alias("best"))
        .select(
            *SIGNAL,
            "first_time",
            "last_time",
            F.when(F.col("best").isNotNull(), clean_callsign("best.callsign")).alias("callsign"),
            F.col("best.latitude").alias("lat"),
            F.col("best.longitude").alias("lon"),
        )
    )


def raise_alerts(root: str, quiet: int = QUIET_SECONDS) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that keeps the alerts under ``root`` up to date."""

    def update(batch: DataFrame, batch_id: int) -> None:
        found = summed_up(emergency_reports(batch), quiet)
        found.write.mode("overwrite").parquet(f"{root}/reports/batch={batch_id}")
        known = batch.sparkSession.read.schema(found.schema).parquet(f"{root}/reports").where(F.col("batch") <= batch_id)
        named = known.where(F.col("batch") == batch_id).select(*[F.col(c).alias(f"_{c}") for c in SIGNAL]).distinct()
        same = F.col(KEY).eqNullSafe(F.col(f"_{KEY}")) & (F.col("squawk") == F.col("_squawk"))
        alerts(known.join(named, same, "left_semi"), quiet).write.mode("overwrite").parquet(f"{root}/alerts/batch={batch_id}")

    return update


def start_alerts(
    states: DataFrame, root: str, checkpoint: str, quiet: int = QUIET_SECONDS, interval: str = "30 seconds",
    available_now: bool = False,
) -> StreamingQuery:
    """Start raising alerts from a stream of history rows."""
    writer = states.writeStream.option("checkpointLocation", checkpoint).foreachBatch(raise_alerts(root, quiet))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts as they stand: for each aircraft and code those of the last batch that named it."""
    newest = F.rank().over(Window.partitionBy(*SIGNAL).orderBy(F.desc("batch")))
    return spark.read.parquet(f"{root}/alerts").withColumn("_rank", newest).where("_rank = 1").drop("_rank", "batch")
