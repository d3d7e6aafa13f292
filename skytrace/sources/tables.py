"""Reading the input tables by name from a data folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: session setting with the number of tasks that parse a small table
SPREAD = "spark.skytrace.spread"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table (a file or a partitioned folder) by name."""
    return spark.read.parquet(table_path(data_dir, name))


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The append-only history table of state rows."""
    return read_table(spark, data_dir, "flight_states")


def spread_setting(spark: SparkSession) -> int | None:
    """Tasks to spread small tables over before parsing, as ``SPREAD`` says; None: as read."""
    value = spark.conf.get(SPREAD, None)
    return int(value) if value else None


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread a scan over more tasks before CPU-bound work, if asked to.

    Per-row JSON decoding is slow on one core, and a table stored as one small
    file is read by one task.  Only ``partitions`` or the session setting
    ``SPREAD`` turns this on; otherwise nothing is shuffled.  The rows read are
    counted as an observed metric (``rows_read_*``), which also keeps the
    row-level checks that follow on the spread side of the exchange.
    """
    partitions = partitions or spread_setting(df.sparkSession)
    if not partitions:
        return df
    name = f"rows_read_{uuid.uuid4().hex[:8]}"
    return df.repartition(partitions).observe(name, F.count(F.lit(1)).alias("rows"))
