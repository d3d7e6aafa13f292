"""The producer: keyed JSON messages from decoded vectors, sent in batches.

Messages carry the 18 state fields in order plus the snapshot's
``request_time``, with nulls written out, keyed by the aircraft address.
Delivery runs on the executors: each response's messages are cut into
fixed-size batches and handed to a caller-supplied sender, and one receipt
per batch records how many records were attempted and how many failed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytrace.functions.records import encode_record, json_safe, message_key
from skytrace.schema import STATE_FIELDS
from skytrace.settings import ship_code

RECEIPT_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType(), True),
        T.StructField("batch_no", T.IntegerType(), True),
        T.StructField("attempted", T.IntegerType(), True),
        T.StructField("failed", T.IntegerType(), True),
    ]
)


def message_value(with_request_time: bool = True, field: Callable[[str], Column] = F.col) -> Column:
    """JSON text of one state row: the 18 fields in order, then request_time.

    ``field`` resolves a field name to a column, so the same encoding works on
    top-level columns and on struct elements inside an array.
    """
    fields = [(name, json_safe(field(name), dtype)) for name, dtype in STATE_FIELDS]
    if with_request_time:
        fields.append(("request_time", field("request_time")))
    return encode_record(fields)


def to_messages(decoded: DataFrame, none_key: bool = True) -> DataFrame:
    """``snapshot_id, pos, key, value`` for each decoded vector.

    ``none_key`` writes a missing address as the text ``None`` (the current
    producer); otherwise the key stays null (the older producer).
    """
    key = message_key("icao24") if none_key else F.col("icao24")
    return decoded.select("snapshot_id", "pos", key.alias("key"), message_value().alias("value"))


def history_messages(states: DataFrame) -> DataFrame:
    """``key, value`` for history rows: the 18 fields, no request time."""
    return states.select(message_key("icao24").alias("key"), message_value(False).alias("value"))


Sender = Callable[[int, int, list], "int | None"]


def deliver(messages: DataFrame, sender_factory: Callable[[], Sender]) -> DataFrame:
    """Send every batch once through the sender built on each executor.

    ``messages`` has ``snapshot_id``, ``batch_no``, ``key`` and ``value``,
    with the rows of one batch next to each other in feed order (as
    :func:`skytrace.plans.producer.snapshot_batches` produces them).
    ``sender_factory`` returns a callable ``send(snapshot_id, batch_no,
    records) -> failed count or None``.  Failed records are not retried.  The
    result is evaluated lazily: callers must materialise it once (see
    :func:`skytrace.plans.producer.delivered`), since evaluating it again
    sends again.
    """
    ship_code(messages.sparkSession)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        send = sender_factory()
        current, records = None, []
        out = []

        def flush():
            if current is not None:
                failed = send(int(current[0]), int(current[1]), records)
                out.append((current[0], current[1], len(records), failed))

        for pdf in frames:
            for sid, bno, key, value in zip(pdf["snapshot_id"], pdf["batch_no"], pdf["key"], pdf["value"]):
                if (sid, bno) != current:
                    flush()
                    current, records = (sid, bno), []
                records.append((key, value))
            if out:
                yield _receipts(out)
                out = []
        flush()
        if out:
            yield _receipts(out)

    return messages.select("snapshot_id", "batch_no", "key", "value").mapInPandas(run, RECEIPT_SCHEMA)


def _receipts(rows: list) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["snapshot_id", "batch_no", "attempted", "failed"]).astype(
        {"snapshot_id": "int64", "batch_no": "int32", "attempted": "int32", "failed": "Int32"}
    )


class FolderSender:
    """A keyed sink writing each batch to its own JSON-lines file.

    ``folder`` is a local path or a filesystem URI (``hdfs://``, ``s3://``,
    ... as far as the executors' Arrow build supports it).  The file name is
    fixed by ``(snapshot_id, batch_no)``, so a task that is retried after a
    lost executor overwrites the same file instead of adding a copy.  Reports
    no failure count (None), like a sink without one.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def _filesystem(self):
        from pyarrow import fs as pafs

        if self.folder.startswith("file:") or "://" not in self.folder:
            path = self.folder[len("file:"):] if self.folder.startswith("file:") else self.folder
            while path.startswith("//"):
                path = path[1:]
            return pafs.LocalFileSystem(), path
        return pafs.FileSystem.from_uri(self.folder)

    def __call__(self, snapshot_id: int, batch_no: int, records: list) -> int | None:
        import json

        filesystem, base = self._filesystem()
        filesystem.create_dir(base, recursive=True)
        lines = "".join(json.dumps({"key": k, "value": v}, ensure_ascii=False) + "\n" for k, v in records)
        with filesystem.open_output_stream(f"{base}/batch-{snapshot_id:020d}-{batch_no:06d}.jsonl") as out:
            out.write(lines.encode("utf-8"))
        return None


def delivered_count(receipts: DataFrame) -> DataFrame:
    """Records attempted and delivered over the receipts of one delivery run.

    Delivered is attempted minus failed per batch, a missing failure count
    counting as 0; both are 0 when nothing was sent.
    """
    delivered = F.col("attempted") - F.coalesce(F.col("failed"), F.lit(0))
    return receipts.agg(
        F.coalesce(F.sum("attempted"), F.lit(0)).cast("bigint").alias("attempted"),
        F.coalesce(F.sum(delivered), F.lit(0)).cast("bigint").alias("delivered"),
    )


def delivery_tally(receipts: DataFrame) -> DataFrame:
    """Per producer run: batches, attempted and delivered records.

    Receipts shipped twice share a ``receipt_id`` and count once.  A missing
    failure count counts as 0.  ``reported`` is what each producer logs:
    delivered records for ``capped`` runs, attempts for ``bulk`` runs.
    """
    once = receipts.dropDuplicates(["receipt_id"])
    delivered = F.col("attempted") - F.coalesce(F.col("failed"), F.lit(0))
    tally = once.groupBy("run_id").agg(
        F.max("producer").alias("producer"),
        F.max("request_time").alias("request_time"),
        F.count_distinct("batch_no").alias("batches"),
        F.coalesce(F.sum("attempted"), F.lit(0)).cast("bigint").alias("attempted"),
        F.coalesce(F.sum(delivered), F.lit(0)).cast("bigint").alias("delivered"),
    )
    return tally.select(
        "run_id",
        "producer",
        "request_time",
        F.col("batches").cast("bigint").alias("batches"),
        "attempted",
        "delivered",
        F.when(F.col("producer") == "bulk", F.col("attempted"))
        .otherwise(F.col("delivered"))
        .alias("reported"),
    )
