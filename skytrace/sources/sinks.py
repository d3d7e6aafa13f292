"""Keyed message sinks: a folder of files, or a message bus.

Messages are ``key, value`` text pairs (plus whatever columns the caller
keeps, such as ``snapshot_id`` and ``pos``).  A folder sink writes them as
Parquet or JSON lines, sorted by key within each file so one aircraft's
messages sit together; a Kafka sink (when the connector is on the classpath)
takes ``key`` and ``value`` as they are.  No shuffle is added: each task
writes the messages it produced, so a busy aircraft does not pile onto one
writer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FOLDER_FORMATS = ("parquet", "json")


def write_messages(messages: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Append keyed messages to a folder (``parquet``/``json``) or a bus."""
    options = options or {}
    if fmt in FOLDER_FORMATS:
        messages.sortWithinPartitions("key").write.mode("append").options(**options).format(fmt).save(target)
    else:
        messages.select("key", "value").write.format(fmt).options(**options).save()


def read_messages(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    """Messages written by :func:`write_messages` to a folder."""
    return spark.read.format(fmt).load(target)
