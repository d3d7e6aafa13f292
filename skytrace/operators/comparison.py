"""How many keys changed their state between two moments, for many pairs of moments.

A key that turns on and off differs at the two ends of a window if it turned an
odd number of times in between.  Matching each turn with each window that holds it
would grow with the product of both.  Instead, a key's odd count is written as a
sum over pairs of its turns: each turn counts 1, and each pair of turns counts 2 or
-2, depending on how many lie between them.  Such pairs are counted for all windows
at one time by their two ends.  Keys that turn very often are looked up at the ends
of each window instead.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.settings import ship_code

#: shortest stretches of time that are looked at by themselves, as a power of two in microseconds: 72 minutes
STRETCH_BITS = 32
#: turns that are looked at together
TURNS = 1 << 20
#: turns of one key from which on it is looked up in each window
OFTEN = 16

COUNTED = pa.schema([("id", pa.int64()), ("odd", pa.int64()), ("net", pa.int64())])


def pairs_within(
    first: np.ndarray, last: np.ndarray, weight: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """For each window, the sum of ``weight`` of the pairs with ``first`` above ``low`` and ``last`` up to ``high``."""
    order = np.argsort(last, kind="stable")
    ends = np.searchsorted(last[order], high, "right")
    place = np.searchsorted(np.sort(first), first[order])
    begins = np.searchsorted(np.sort(first), low, "right")
    weight, count = weight[order], len(order)
    found = np.zeros(len(low), dtype=np.int64)
    # pairs up to an end are made of blocks, one for each bit of their number
    for bit in range(count.bit_length()):
        with_block = np.flatnonzero(ends >> bit & 1)
        if len(with_block):
            in_block = (np.arange(count) >> bit) * (count + 1) + place
            order = np.argsort(in_block)
            sums = np.concatenate([[0], np.cumsum(weight[order])])
            block = (ends[with_block] >> bit) - 1
            start = np.searchsorted(in_block[order], block * (count + 1) + begins[with_block])
            found[with_block] += sums[(block + 1) << bit] - sums[start]
    return found


def odd_keys(key: np.ndarray, time: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each window, the number of keys that turn an odd number of times in it."""
    order = np.lexsort((time, key))
    key, time = key[order], time[order]
    firsts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    sizes = np.diff(np.append(firsts, len(key)))
    odd = np.zeros(len(low), dtype=np.int64)
    for start, size in zip(firsts[sizes > OFTEN], sizes[sizes > OFTEN], strict=True):
        own = time[start : start + size]
        odd += (np.searchsorted(own, high, "right") - np.searchsorted(own, low, "right")) & 1
    seldom = np.repeat(sizes <= OFTEN, sizes)
    key, time = key[seldom], time[seldom]
    longest = (high - low).max()
    pairs = []
    for apart in range(min(OFTEN, len(key))):
        first, last = time[: len(time) - apart], time[apart:]
        held = (key[: len(key) - apart] == key[apart:]) & (last - first < longest)
        pairs.append((first[held], last[held], np.full(held.sum(), (-1) ** apart * (2 if apart else 1))))
    return odd + pairs_within(*map(np.concatenate, zip(*pairs, strict=True)), low, high) if pairs else odd


def count_turns(turns: pa.Table, windows: pa.Table) -> pa.Table:
    low, high = windows.column("low").to_numpy(), windows.column("high").to_numpy()
    if not turns.num_rows or not windows.num_rows:
        return COUNTED.empty_table()
    key = turns.column("key").combine_chunks().dictionary_encode().indices.to_numpy()
    time = turns.column("time").to_numpy()
    order = np.argsort(time)
    sums = np.concatenate([[0], np.cumsum(turns.column("delta").to_numpy()[order])])
    net = sums[np.searchsorted(time[order], high, "right")] - sums[np.searchsorted(time[order], low, "right")]
    return pa.Table.from_arrays(
        [windows.column("id"), pa.array(odd_keys(key, time, low, high)), pa.array(net)], schema=COUNTED
    )


def stretch(time: Column, level: Column) -> Column:
    """Number of the stretch of time, each twice as long as one of the level before."""
    return F.call_function("shiftright", time, level + STRETCH_BITS)


def changed_keys(turns: DataFrame, windows: DataFrame) -> DataFrame:
    """``id, off, on``: keys that are on only at the start, and only at the end, of each window.

    ``turns`` has ``key`` (text), ``time`` and ``delta``, 1 where a key turns on and -1 where it
    turns off.  ``windows`` has a whole number ``id`` and ends ``low`` and ``high``, the first
    below the second and not part of the window.  Times are in microseconds.  Windows without
    a turn can be missing.

    A window is counted in a stretch of time no shorter than itself, and so spans at
    most two.  Turns are given to their stretch and the one before.  A stretch with many
    turns is divided by key.
    """
    ship_code(turns.sparkSession)
    length = F.call_function("shiftright", F.col("high") - F.col("low") - 1, F.lit(STRETCH_BITS))
    level = F.when(length > 0, F.length(F.bin(length))).otherwise(0)
    placed = windows.withColumn("level", level).withColumn("stretch", stretch(F.col("low"), F.col("level")))
    spans = placed.groupBy("level", "stretch").agg(F.min("low").alias("from"), F.max("high").alias("to"))
    levels = [row.level for row in placed.select("level").distinct().collect()]
    dealt = (
        turns.withColumn("level", F.explode(F.array(*map(F.lit, levels)).cast("array<int>")))
        .withColumn("back", F.explode(F.array(F.lit(0), F.lit(1))))
        .withColumn("stretch", stretch(F.col("time"), F.col("level")) - F.col("back"))
        .join(spans, ["level", "stretch"])
        .where((F.col("time") > F.col("from")) & (F.col("time") <= F.col("to")))
    )
    parts = dealt.groupBy("level", "stretch").agg(F.ceil(F.count("*") / TURNS).cast("int").alias("parts"))
    group = ["level", "stretch", "part"]
    left = dealt.join(parts, group[:2]).select(
        *group[:2], F.pmod(F.hash("key"), "parts").alias("part"), "key", "time", "delta"
    )
    right = placed.join(parts, group[:2]).select(
        *group[:2], F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "id", "low", "high"
    )
    counted = left.groupBy(*group).cogroup(right.groupBy(*group)).applyInArrow(
        count_turns, "id bigint, odd bigint, net bigint"
    )
    both = counted.groupBy("id").agg(F.sum("odd").alias("odd"), F.sum("net").alias("net"))
    half = [F.call_function("shiftright", n, F.lit(1)) for n in (F.col("odd") - F.col("net"), F.col("odd") + F.col("net"))]
    return both.select("id", half[0].alias("off"), half[1].alias("on"))
