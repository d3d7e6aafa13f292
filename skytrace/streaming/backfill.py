"""Backfill: the states that the message stream has and the history table lacks.

An ingest that starts at the latest position skips what arrived while it was
down.  The backfill needs no record of the outage: it counts every state in the
stream and in the table and appends the shortfall, so running it again adds nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.schema import HISTORY_NAMES, PARTITION_COLUMN, STATE_NAMES
from skytrace.settings import Settings
from skytrace.sources import history as H
from skytrace.sources.messages import parse_messages


def shortfall(states: DataFrame, held: DataFrame) -> DataFrame:
    """The rows of ``states`` that ``held`` lacks, each as often as it lacks it.

    States are equal if all fields are, nulls included.  An empty country equals a
    null one, as tables keep both alike.  One aggregation counts both sides, so a
    state that is repeated very often is summed up before it travels.
    """
    country = F.nullif(PARTITION_COLUMN, F.lit("")).alias(PARTITION_COLUMN)
    fields = [country if name == PARTITION_COLUMN else F.col(name) for name in STATE_NAMES]
    both = states.select(*fields, F.lit(1).alias("more")).unionAll(held.select(*fields, F.lit(-1).alias("more")))
    lacking = both.groupBy(*STATE_NAMES).agg(F.sum("more").alias("more")).where("more > 0")
    return lacking.withColumn("copy", F.explode(F.sequence(F.lit(1), "more"))).select(*STATE_NAMES)


def backfill(spark: SparkSession, messages: DataFrame, settings: Settings) -> DataFrame:
    """Append to the history table what a full read of ``messages`` would add; returns the added rows.

    Malformed messages are skipped, and rows already in the table stay as they
    are.  Run it while no ingest appends, so that a message isn't added by both.  After a
    failure in between, the next run adds what is still missing.
    """
    found = H.to_history(shortfall(parse_messages(messages), H.table_rows(spark, settings))).select(*HISTORY_NAMES)
    kept = f"{settings.sink('backfill')}/{uuid.uuid4().hex}"
    found.write.parquet(kept)
    added = spark.read.schema(found.schema).parquet(kept)
    H.append_history(added, H.table_location(spark, settings))
    return added
