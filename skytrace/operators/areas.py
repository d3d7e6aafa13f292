"""Points inside named boxes, as an equi-join on grid cells.

Testing every point against every box is a nested loop.  Instead each closed
box is exploded into the grid cells it overlaps and each point is given its
own cell; an equi-join on the cell finds the candidate boxes and the exact
inclusive box test confirms them.  A point meets only boxes that overlap its
cell, so the work grows with the points, not with points times boxes.

A box with a null bound is open and holds every point: every point also
carries one extra "all" cell, which is the only cell of an open box, so open
boxes go through the same join.  An inverted box holds none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.operators.view import within_box

# Grid cell size in degrees.
CELL = 1.0
# Cell indexes are clamped to this range so a far-away or huge box stays a
# bounded number of cells; the exact test after the join keeps results exact.
_MIN_CELL, _MAX_CELL = -200, 200
# Boxes are broadcast only when there are at most this many box cells.
BROADCAST_ROWS = 100_000
# The cell every point has and open boxes cover.
_ALL = -(2**31)

BOUNDS = ["lamin", "lomin", "lamax", "lomax"]


def _cell(v: Column) -> Column:
    c = F.floor(F.when(F.isnan(v), F.lit(0.0)).otherwise(v) / F.lit(CELL))
    return F.greatest(F.least(c, F.lit(_MAX_CELL)), F.lit(_MIN_CELL)).cast("int")


def is_open(areas_prefix: str = "") -> Column:
    return F.greatest(*[F.col(areas_prefix + b).isNull() for b in BOUNDS])


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast hint only when the frame is proven small; else leave it."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def area_cells(areas: DataFrame) -> DataFrame:
    """One row per (box, cell it overlaps); open boxes get the "all" cell.

    Inverted boxes get no cell.
    """
    closed = areas.where(
        ~is_open() & (F.col("lamin") <= F.col("lamax")) & (F.col("lomin") <= F.col("lomax"))
    )
    cells = closed.select(
        "*",
        F.explode(F.sequence(_cell(F.col("lamin")), _cell(F.col("lamax")))).alias("_cy"),
    ).select("*", F.explode(F.sequence(_cell(F.col("lomin")), _cell(F.col("lomax")))).alias("_cx"))
    every = areas.where(is_open()).select("*", F.lit(_ALL).alias("_cy"), F.lit(_ALL).alias("_cx"))
    return cells.unionByName(every)


def points_in_areas(points: DataFrame, areas: DataFrame, lat: str, lon: str) -> DataFrame:
    """Pairs of (box, point inside it), confirmed by the exact box test."""
    cells = bounded_broadcast(area_cells(areas))
    own = F.struct(_cell(F.col(lat)).alias("y"), _cell(F.col(lon)).alias("x"))
    every = F.struct(F.lit(_ALL).alias("y"), F.lit(_ALL).alias("x"))
    keyed = points.select("*", F.explode(F.array(own, every)).alias("_c")).select(
        "*", F.col("_c.y").alias("_cy"), F.col("_c.x").alias("_cx")
    ).drop("_c")
    joined = keyed.join(cells, ["_cy", "_cx"])
    inside = within_box(F.col(lat), F.col(lon), F.col("lamin"), F.col("lomin"), F.col("lamax"), F.col("lomax"))
    return joined.where(inside).drop("_cy", "_cx")
