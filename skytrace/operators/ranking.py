"""Global row numbers over a total order without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned and sorted by the order instead; each row
takes its position inside its partition from ``monotonically_increasing_id``
(partition index in the upper bits, row index in the lower 33 bits), and the
row counts of all earlier partitions are added.  Those counts form a table
with one row per partition, so its size is bounded by the partition count
and it is safe to broadcast.  This is ``zipWithIndex`` in DataFrame form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytrace.settings import work_root

_ROW_BITS = 33


def global_rank(
    df: DataFrame,
    order: list[Column],
    name: str = "rank",
    num_partitions: int | None = None,
    total: str | None = None,
) -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order`` across the whole frame.

    With ``total``, also add a column of that name holding the row count of
    the whole frame, taken from the same per-partition counts.
    """
    spark = df.sparkSession
    # Range bounds come from a sample that may differ between evaluations,
    # so the sorted rows are written once to the shared checkpoint folder and
    # both the counts and the numbering read that one copy.
    work_root(spark)
    # Without an explicit count, adaptive execution sizes the ranges from the
    # data; merging neighbouring ranges keeps them contiguous and ordered.
    split = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    ordered = (
        split.sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), _ROW_BITS))
        .checkpoint(eager=True)
    )
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offset_cols = [
        "_part",
        (
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, 0))
            - F.col("_n")
        ).alias("_offset"),
    ]
    if total:
        offset_cols.append(F.sum("_n").over(Window.partitionBy()).alias(total))
    offsets = counts.select(*offset_cols)
    local = F.col("_mid") - F.shiftleft(F.col("_part"), _ROW_BITS)
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local + F.lit(1)).cast("bigint"))
        .drop("_mid", "_part", "_offset")
    )
