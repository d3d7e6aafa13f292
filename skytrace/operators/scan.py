"""Running state along an order, per key, that survives a hot key.

``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one task,
so a key holding a third of all rows would run on one core.  Here the rows
are range-partitioned by ``(key, order)`` instead, which splits a hot key
across many partitions.  Each partition computes its running values locally,
and the values carried in from earlier partitions of the same key come from a
small summary table (one row per partition and key).  This is the usual
parallel prefix scan, so it needs associative steps: sums, maxima and the
latest non-null value so far.  The row just after comes from the next
partition in the same way.

With a constant key the same code gives a running total over one global
order, spread over all partitions instead of one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytrace.settings import work_root


@dataclass(frozen=True)
class RunningSum:
    """Running sum of ``value`` (null counts as 0)."""

    name: str
    value: Column
    inclusive: bool = True


@dataclass(frozen=True)
class RunningLast:
    """Latest non-null ``value`` so far (up to the current row, or before it)."""

    name: str
    value: Column
    inclusive: bool = True


@dataclass(frozen=True)
class RunningMax:
    """Greatest ``value`` so far (up to the current row, or before it)."""

    name: str
    value: Column
    inclusive: bool = True


@dataclass(frozen=True)
class Following:
    """``value`` of the row just after, null behind the last row; ``value`` itself is never null."""

    name: str
    value: Column


def running(
    df: DataFrame,
    key: list[str],
    order: list[str],
    steps: list,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add each step's running value, following ``order`` within ``key``.

    ``order`` must make rows unique within a key for the result to be
    deterministic.
    """
    spark = df.sparkSession
    # Materialise step inputs first so later column names stay stable.
    inputs = [F.col(c) for c in df.columns]
    for i, s in enumerate(steps):
        if isinstance(s, RunningSum):
            inputs.append(F.coalesce(s.value, F.lit(0)).cast("bigint").alias(f"_in{i}"))
        else:
            inputs.append(s.value.alias(f"_in{i}"))
    keyed = [F.col(k) for k in key]
    sort = keyed + [F.col(c) for c in order]
    # Range bounds come from a sample, and two evaluations of the same plan
    # may sample differently.  The partitioned rows are therefore written
    # once to the shared checkpoint folder, so the local scans and the
    # partition summaries see one and the same assignment.
    work_root(spark)
    # Without an explicit count, adaptive execution sizes the ranges from the
    # data; merging neighbouring ranges keeps them contiguous and ordered.
    selected = df.select(*inputs)
    split = selected.repartitionByRange(num_partitions, *sort) if num_partitions else selected.repartitionByRange(*sort)
    ranged = (
        split
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local_w = Window.partitionBy("_part", *key).orderBy(*[F.col(c) for c in order])
    upto = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = local_w.rowsBetween(Window.unboundedPreceding, -1)
    local_cols = []
    summary_aggs = []
    for i, s in enumerate(steps):
        src = F.col(f"_in{i}")
        if isinstance(s, RunningSum):
            frame = upto if s.inclusive else before
            local_cols.append(F.coalesce(F.sum(src).over(frame), F.lit(0)).alias(f"_loc{i}"))
            summary_aggs.append(F.sum(src).alias(f"_tot{i}"))
        elif isinstance(s, RunningMax):
            frame = upto if s.inclusive else before
            local_cols.append(F.max(src).over(frame).alias(f"_loc{i}"))
            summary_aggs.append(F.max(src).alias(f"_tot{i}"))
        elif isinstance(s, Following):
            local_cols.append(F.lead(src).over(local_w).alias(f"_loc{i}"))
            summary_aggs.append(F.min_by(src, F.struct(*[F.col(c) for c in order])).alias(f"_tot{i}"))
        else:
            frame = upto if s.inclusive else before
            local_cols.append(F.last(src, ignorenulls=True).over(frame).alias(f"_loc{i}"))
            # The latest non-null value of the partition: max_by ignores
            # rows whose ordering value is null.
            summary_aggs.append(
                F.max_by(src, F.when(src.isNotNull(), F.struct(*[F.col(c) for c in order]))).alias(f"_tot{i}")
            )
    local = ranged.select("*", *local_cols)
    # One row per (partition, key): what each partition adds to the running
    # state.  Its size is bounded by the number of partitions plus keys.
    summary = ranged.groupBy("_part", *key).agg(*summary_aggs)
    parts_w = Window.partitionBy(*key).orderBy("_part")
    carry_w = parts_w.rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = []
    for i, s in enumerate(steps):
        if isinstance(s, RunningSum):
            carry_cols.append(F.coalesce(F.sum(f"_tot{i}").over(carry_w), F.lit(0)).alias(f"_car{i}"))
        elif isinstance(s, RunningMax):
            carry_cols.append(F.max(f"_tot{i}").over(carry_w).alias(f"_car{i}"))
        elif isinstance(s, Following):
            carry_cols.append(F.lead(f"_tot{i}").over(parts_w).alias(f"_car{i}"))
        else:
            carry_cols.append(F.last(f"_tot{i}", ignorenulls=True).over(carry_w).alias(f"_car{i}"))
    carry = summary.select(
        F.col("_part").alias("_cpart"), *[F.col(k).alias(f"_ckey{j}") for j, k in enumerate(key)], *carry_cols
    )
    # Null keys form a group of their own, so the join is null-safe.
    cond = F.col("_part") == F.col("_cpart")
    for j, k in enumerate(key):
        cond = cond & F.col(k).eqNullSafe(F.col(f"_ckey{j}"))
    joined = local.join(carry, cond, how="left")
    outputs = []
    for i, s in enumerate(steps):
        if isinstance(s, RunningSum):
            outputs.append((F.coalesce(F.col(f"_car{i}"), F.lit(0)) + F.col(f"_loc{i}")).alias(s.name))
        elif isinstance(s, RunningMax):
            outputs.append(F.greatest(F.col(f"_car{i}"), F.col(f"_loc{i}")).alias(s.name))
        else:
            outputs.append(F.coalesce(F.col(f"_loc{i}"), F.col(f"_car{i}")).alias(s.name))
    return joined.select(*[F.col(c) for c in df.columns], *outputs)
