"""The square grid of web maps: a heat layer of tiles, and trails thinned to what a map shows."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytrace.functions.times import period
from skytrace.operators.fixes import TIME, timed_fixes
from skytrace.operators.latest import KEY, positioned
from skytrace.settings import ship_code

#: latitude at which the grid ends, north and south
EDGE = 85.0511287798
TILE_PIXELS = 256
DAY = 86_400
#: up to so many places, points are compared one by one
FEW = 24


def on_grid(lat: Column, lon: Column, zoom: int) -> tuple[Column, Column]:
    """Place in tiles from the grid's north-western corner, eastwards and southwards."""
    across = 2.0**zoom
    north = F.radians(F.greatest(F.least(lat, F.lit(EDGE)), F.lit(-EDGE)))
    stretched = F.log(F.tan(north) + 1 / F.cos(north)) / math.pi
    return across * (lon + 180) / 360, across * (1 - stretched) / 2


def on_globe(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))


def spaced(place: Column) -> Column:
    """The number with a zero bit before each of its bits."""
    return F.conv(F.bin(place), 4, 10).cast("bigint")


def heatmap(states: DataFrame, min_zoom: int = 0, max_zoom: int = 12) -> DataFrame:
    """Reports and distinct aircraft in each tile that holds any, at every zoom level.

    Rows are counted per aircraft and tile of the finest level first.  An aircraft's
    tiles are then put in an order in which every coarser tile is one run of them, so
    the tile before tells at which levels the aircraft is new.  That leaves one row per
    tile and level of the first difference to be added up to coarser tiles.
    """
    rows = on_globe(positioned(states.select(KEY, "latitude", "longitude")))
    last = 2**max_zoom - 1
    x, y = (
        F.greatest(F.least(F.floor(place), F.lit(last)), F.lit(0)).cast("bigint")
        for place in on_grid(F.col("latitude"), F.col("longitude"), max_zoom)
    )
    finest = rows.groupBy(KEY, x.alias("_x"), y.alias("_y")).agg(F.count("*").alias("_reports"))
    nested = Window.partitionBy(KEY).orderBy(2 * spaced(F.col("_y")) + spaced(F.col("_x")))
    apart = F.col("_x").bitwiseXOR(F.lag("_x").over(nested)).bitwiseOR(F.col("_y").bitwiseXOR(F.lag("_y").over(nested)))
    new_from = F.coalesce(F.lit(max_zoom + 1) - F.length(F.bin(apart)), F.lit(0))
    tiles = (
        finest.withColumn("_new_from", new_from)
        .groupBy("_x", "_y", "_new_from")
        .agg(F.sum("_reports").alias("_reports"), F.count(KEY).alias("_aircraft"))
    )
    levels = tiles.select("*", F.explode(F.sequence(F.lit(min_zoom), F.lit(max_zoom))).alias("zoom"))
    coarser = F.lit(max_zoom) - F.col("zoom")
    return levels.groupBy(
        "zoom",
        F.call_function("shiftright", F.col("_x"), coarser).alias("x"),
        F.call_function("shiftright", F.col("_y"), coarser).alias("y"),
    ).agg(
        F.sum("_reports").alias("reports"),
        F.sum(F.when(F.col("_new_from") <= F.col("zoom"), F.col("_aircraft")).otherwise(0)).alias("aircraft"),
    )


def near_segment(x: np.ndarray, y: np.ndarray, a: int, b: int, limit: float) -> bool:
    """Whether all points between places ``a`` and ``b`` lie within ``limit`` of the segment that joins these."""
    px, py = x[a + 1 : b] - x[a], y[a + 1 : b] - y[a]
    dx, dy = x[b] - x[a], y[b] - y[a]
    square = dx * dx + dy * dy
    along = np.clip((px * dx + py * dy) / square, 0, 1) if square else 0.0
    return bool((np.hypot(px - along * dx, py - along * dy) <= limit).all())


def few_near_segment(x: list[float], y: list[float], a: int, b: int, limit: float) -> bool:
    """The same for a few points, which take longer to put into arrays than to compare."""
    ax, ay = x[a], y[a]
    dx, dy = x[b] - ax, y[b] - ay
    square = dx * dx + dy * dy
    for i in range(a + 1, b):
        px, py = x[i] - ax, y[i] - ay
        along = min(max((px * dx + py * dy) / square, 0.0), 1.0) if square else 0.0
        if math.hypot(px - along * dx, py - along * dy) > limit:
            return False
    return True


def needed(x: np.ndarray, y: np.ndarray, limit: float = 1.0) -> list[int]:
    """Places of the points that a line needs to stay within ``limit`` of all points.

    None of them, the first and last apart, could be left out alone.
    """
    listed = x.tolist(), y.tolist()

    def near(a: int, b: int) -> bool:
        return few_near_segment(*listed, a, b, limit) if b - a <= FEW else near_segment(x, y, a, b, limit)

    last = len(x) - 1
    kept = [0]
    while kept[-1] < last:
        start = kept[-1]
        reach, step = start + 1, 1
        while reach + step <= last and near(start, reach + step):
            reach, step = reach + step, step * 2
        while step > 1:
            step //= 2
            if reach + step <= last and near(start, reach + step):
                reach += step
        kept.append(reach)
    before = len(kept) + 1
    while len(kept) < before:
        before, place = len(kept), 1
        while place < len(kept) - 1:
            if near(kept[place - 1], kept[place + 1]):
                del kept[place]
            else:
                place += 1
    return kept


def thinned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The needed points of trails that follow each other; a trail may go on in the next batch."""
    begun: list[pa.RecordBatch] = []
    for batch in itertools.chain(batches, [None]):
        parts = begun if batch is None else [*begun, batch]
        rows = pa.Table.from_batches(parts) if parts else None
        if not rows:
            continue
        key, day = (rows.column(name).combine_chunks() for name in (KEY, "_day"))
        new = pc.or_(pc.not_equal(key[1:], key[:-1]), pc.not_equal(day[1:], day[:-1])).to_numpy(zero_copy_only=False)
        firsts = [0, *(np.flatnonzero(new) + 1).tolist()]
        if batch is None:
            firsts.append(rows.num_rows)
        else:
            begun = rows.slice(firsts[-1]).to_batches()
        x, y = rows.column("_x").to_numpy(), rows.column("_y").to_numpy()
        kept = [low + place for low, high in itertools.pairwise(firsts) for place in needed(x[low:high], y[low:high])]
        yield from rows.select([KEY, TIME, "lat", "lon"]).take(pa.array(kept, pa.int64())).to_batches()


def trails(states: DataFrame, zoom: int = 8) -> DataFrame:
    """Each aircraft's path of each UTC day, thinned to the fixes that its line needs.

    Every fix left out lies within a pixel of the line at ``zoom``.  A trail is
    thinned in one task; it has at most one fix for each second of its day.
    """
    ship_code(states.sparkSession)
    x, y = on_grid(F.col("latitude"), F.col("longitude"), zoom)
    points = on_globe(timed_fixes(states)).select(
        KEY,
        TIME,
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"),
        (x * TILE_PIXELS).alias("_x"),
        (y * TILE_PIXELS).alias("_y"),
        period(F.col(TIME), DAY).alias("_day"),
    )
    ordered = points.repartition(KEY, "_day").sortWithinPartitions(KEY, "_day", TIME)
    return ordered.mapInArrow(thinned, f"{KEY} string, {TIME} bigint, lat double, lon double")
