"""The ingest job: keyed messages to the partitioned history table.

Messages are parsed leniently (malformed ones are skipped and never stop the
job), stamped with the micro-batch's processing time, and appended batch by
batch: every state lands exactly once, duplicates sent by the producer
included, and a restart resumes from the checkpoint.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skytrace.functions.times import wall_clock
from skytrace.schema import HISTORY_NAMES
from skytrace.sources.history import append_history, read_history, to_history
from skytrace.sources.messages import parse_messages
from skytrace.streaming.backfill import shortfall


def ingest_rows(messages: DataFrame) -> DataFrame:
    """History rows of the kept messages: 18 fields plus ``ingest_ts``."""
    return to_history(parse_messages(messages)).select(*HISTORY_NAMES)


def start_ingest(
    messages: DataFrame,
    history_path: str,
    checkpoint: str,
    interval: str = "60 seconds",
    available_now: bool = False,
) -> StreamingQuery:
    """Start appending parsed messages to the history folder."""
    return start_append(ingest_rows(messages), history_path, checkpoint, interval, available_now)


def appender(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that appends history rows to ``path``, each exactly once.

    Only the first batch after a start can be a repeated one: it was cut off
    before the checkpoint noted its end.  Spark keeps a batch's clock in the
    checkpoint, so its rows carry the same ``ingest_ts`` again.  Of such a batch
    only those rows are added that the table lacks at that time.  This needs one
    stream per table, as another one could add equal states in the same millisecond.
    """
    started = False

    def append(batch: DataFrame, batch_id: int) -> None:
        nonlocal started
        stamp = None if started else batch.agg(F.max("ingest_ts")).first()[0]
        if stamp is not None:
            # the table's folder may not exist before its first rows
            append_history(batch.limit(0), path)
            held = read_history(batch.sparkSession, path).where(F.col("ingest_ts") == wall_clock(stamp))
            if not held.isEmpty():
                batch = shortfall(batch, held).withColumn("ingest_ts", wall_clock(stamp))
        append_history(batch, path)
        started = True

    return append


def start_append(
    rows: DataFrame, history_path: str, checkpoint: str, interval: str = "60 seconds", available_now: bool = False
) -> StreamingQuery:
    """Start appending a stream of history rows to the history folder, each exactly once."""
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(appender(history_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def start_position(spark: SparkSession, marker: str, default: dt.datetime) -> dt.datetime:
    """The saved start moment of a job, saved on its first run.

    A restart reads the saved value, so the start does not move.
    """
    try:
        saved = spark.read.json(marker).first()
    except Exception:
        saved = None
    if saved is not None:
        return dt.datetime.fromisoformat(saved["start"])
    spark.createDataFrame([(default.isoformat(),)], "start string").coalesce(1).write.mode(
        "errorifexists"
    ).json(marker)
    return default


def from_position(messages: DataFrame, start: dt.datetime) -> DataFrame:
    """Messages that arrived strictly after ``start`` (a UTC moment)."""
    aware = start if start.tzinfo else start.replace(tzinfo=dt.timezone.utc)
    micros = (aware - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    return messages.where(F.col("arrived_at") > F.timestamp_micros(F.lit(micros)))
