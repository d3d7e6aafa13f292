"""The streaming producer: landed responses to keyed state messages.

Landed response files are read as a stream, each exactly once; each response
is decoded, boxed and capped in place, and its messages are appended to a
keyed message folder through the file sink.  The checkpoint records which
files were processed, so a restart neither repeats nor skips a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skytrace.operators.producer import to_messages
from skytrace.settings import DEFAULT_BOX, DEFAULT_CAP, DEFAULT_NOW
from skytrace.sources.snapshots import decode_snapshots


def snapshot_messages(landed: DataFrame, box=DEFAULT_BOX, cap=DEFAULT_CAP, now: int = DEFAULT_NOW) -> DataFrame:
    """``snapshot_id, pos, key, value`` of every kept vector."""
    return to_messages(decode_snapshots(landed, now, box=box, cap=cap), none_key=True)


def start_publish(
    landed: DataFrame,
    sink: str,
    checkpoint: str,
    box=DEFAULT_BOX,
    cap=DEFAULT_CAP,
    now: int = DEFAULT_NOW,
    interval: str = "30 seconds",
    available_now: bool = False,
) -> StreamingQuery:
    """Start writing keyed messages of landed responses to ``sink``."""
    writer = (
        snapshot_messages(landed, box, cap, now)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
