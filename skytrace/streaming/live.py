"""The live view maintained continuously from the message stream.

State is one row per aircraft: the highest-ranked positioned row seen so far,
kept by a streaming ``max(struct(...))`` aggregation.  Keys never expire and
there is no watermark, so nothing is dropped for lateness, and a late older
row never displaces a newer one because the maximum ignores it.  The state
store survives a stop and restart through the checkpoint.

At each trigger the complete state is published as a new snapshot version
with its status record; the map updates (aircraft added, removed or moved
since the previous snapshot) are written beside it.  Versions are keyed by
the micro-batch id, so a replayed batch rewrites the same version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skytrace.operators.latest import KEY, RANK_ORDER, positioned, rank_struct, to_flights
from skytrace.schema import FLIGHT_NAMES, FLIGHT_SCHEMA
from skytrace.sources import published as P
from skytrace.sources.messages import parse_messages


def latest_state(messages: DataFrame) -> DataFrame:
    """Streaming aggregate: per aircraft, its highest-ranked positioned row."""
    states = parse_messages(messages).select(KEY, *RANK_ORDER)
    slim = positioned(states)
    return slim.groupBy(KEY).agg(F.max(rank_struct(slim.columns)).alias("_best")).select(KEY, "_best.*")


def map_updates(before: DataFrame, after: DataFrame) -> DataFrame:
    """Aircraft added, removed or moved between two snapshots of the view.

    Aircraft are matched on their displayed key; one that kept its position
    is not reported.  A null and an empty key are displayed alike; rows with
    the same key are matched in the order of their fields.
    """
    number = F.row_number().over(Window.partitionBy("icao24").orderBy("lat", "lon", "time_position"))
    b = before.select(
        F.col("icao24").alias("_k"), F.col("lat").alias("_blat"), F.col("lon").alias("_blon"), number.alias("_n")
    )
    a = after.select(F.col("icao24").alias("_k2"), "lat", "lon", number.alias("_n2"))
    joined = b.join(a, (F.col("_k") == F.col("_k2")) & (F.col("_n") == F.col("_n2")), "full_outer")
    change = (
        F.when(F.col("_k").isNull(), F.lit("added"))
        .when(F.col("_k2").isNull(), F.lit("removed"))
        .when(~F.col("_blat").eqNullSafe(F.col("lat")) | ~F.col("_blon").eqNullSafe(F.col("lon")), F.lit("moved"))
    )
    return joined.select(
        F.coalesce("_k2", "_k").alias("icao24"), change.alias("change"), "lat", "lon"
    ).where(F.col("change").isNotNull())


def publish_batch(root: str, pull_interval: int):
    """``foreachBatch`` function publishing each micro-batch's complete state."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = P.current_status(spark, root)
        version = f"{batch_id:020d}"
        # a repeated batch is compared with what it was compared with before
        repeated = previous is not None and previous["seq"] == batch_id
        base = previous["base"] if repeated else previous["version"] if previous else None
        try:
            flights = to_flights(batch).select(*FLIGHT_NAMES)
            flights.write.mode("overwrite").parquet(P.version_path(root, version))
            current = spark.read.schema(FLIGHT_SCHEMA).parquet(P.version_path(root, version))
            if base is not None:
                before = spark.read.schema(FLIGHT_SCHEMA).parquet(P.version_path(root, base))
            else:
                before = spark.createDataFrame([], FLIGHT_SCHEMA)
            map_updates(before, current).write.mode("overwrite").parquet(
                f"{root}/updates/batch={batch_id:020d}"
            )
            P.append_status(
                spark,
                root,
                {"seq": batch_id, "version": version, "updated_at": P.iso_now(), "count": current.count(),
                 "pull_interval": pull_interval, "error": None, "base": base},
            )
        except Exception as exc:
            P.append_status(
                spark,
                root,
                {
                    "seq": batch_id,
                    "version": previous["version"] if previous else None,
                    "updated_at": previous["updated_at"] if previous else None,
                    "count": previous["count"] if previous else 0,
                    "pull_interval": pull_interval,
                    "error": str(exc),
                    "base": base,
                },
            )
            # Stop the query; a restart replays this batch id.
            raise

    return publish


def start_live_view(
    messages: DataFrame,
    root: str,
    checkpoint: str,
    interval: str = "30 seconds",
    pull_interval: int = 30,
    available_now: bool = False,
) -> StreamingQuery:
    """Start maintaining and publishing the live view."""
    writer = (
        latest_state(messages)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish_batch(root, pull_interval))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_updates(spark: SparkSession, root: str) -> DataFrame:
    """All map updates published so far, with their micro-batch id."""
    return spark.read.parquet(f"{root}/updates").select(
        F.col("batch").cast("bigint").alias("batch_id"), "icao24", "change", "lat", "lon"
    )
