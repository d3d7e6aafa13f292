"""Dealing numpy columns out to buckets: few large shuffled rows instead of many small ones.

A job with tens of entries per sentence would drown Spark in rows.  Here each
task sorts the entries of a few megabytes of text by bucket and packs those of
a bucket into one compressed value, so a shuffle moves blocks and the work on
both sides stays in numpy.  The number of buckets grows with the input, which
bounds what one task holds.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.llm.rows import quoted

SCHEMA = "bucket int, kind int, block binary"
ROWS = pa.schema([("bucket", pa.int32()), ("kind", pa.int32()), ("block", pa.binary())])
#: zstandard level of the blocks; a higher one saves shuffle bytes for more time
LEVEL = 6


def bucket_count(docs: DataFrame, text: str, bytes_each: int) -> int:
    """Buckets of about ``bytes_each`` bytes of text, at least one per shuffle partition."""
    total = docs.agg(F.sum(F.octet_length(quoted([text])[0]))).first()[0] or 0
    least = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, math.ceil(total / bytes_each))


def deal(
    bucket: np.ndarray, kind: int, columns: Callable[[np.ndarray], dict[str, object]]
) -> Iterator[pa.RecordBatch]:
    """One row per bucket that has entries; ``columns`` gives the entries at some places."""
    if not len(bucket):
        return
    order = np.argsort(bucket, kind="stable")
    table = pa.RecordBatch.from_pydict(columns(order))
    packed = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=LEVEL))
    ordered = bucket[order]
    cuts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1], [True]])).tolist()
    blocks = []
    for low, high in zip(cuts[:-1], cuts[1:], strict=True):
        sink = pa.BufferOutputStream()
        part = pa.Table.from_batches([table.slice(low, high - low)]).take(np.arange(high - low))
        with pa.ipc.new_stream(sink, part.schema, options=packed) as writer:
            writer.write_table(part)
        blocks.append(sink.getvalue().to_pybytes())
    kinds = np.full(len(blocks), kind, dtype=np.int32)
    yield pa.RecordBatch.from_arrays(
        [pa.array(ordered[cuts[:-1]].astype(np.int32)), pa.array(kinds), pa.array(blocks, pa.binary())],
        schema=ROWS,
    )


def opened(group: pa.Table, kind: int) -> Iterator[pa.Table]:
    """The blocks of one kind that a bucket got, each as a table."""
    for block, of in zip(group.column("block"), group.column("kind").to_pylist(), strict=True):
        if of == kind:
            yield pa.ipc.open_stream(block.as_buffer()).read_all()


def joined(tables: Iterable[pa.Table], names: list[str]) -> dict[str, np.ndarray]:
    """Numeric columns of several tables as one array each."""
    parts: dict[str, list[np.ndarray]] = {name: [] for name in names}
    for table in tables:
        for name in names:
            parts[name].append(table.column(name).to_numpy())
    return {name: np.concatenate(part) if part else np.zeros(0, np.int64) for name, part in parts.items()}


def in_buckets(
    dealt: DataFrame, work: Callable[[pa.Table], Iterator[pa.RecordBatch]], schema: str, types: pa.Schema
) -> DataFrame:
    """Apply ``work`` to what each bucket got."""

    def worked(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(list(work(group)), schema=types)

    return dealt.groupBy("bucket").applyInArrow(worked, schema)
