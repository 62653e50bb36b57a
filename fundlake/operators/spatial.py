"""Point-in-polygon join over a quadtree, without comparing every point with every polygon.

Polygons are rings of ``struct<x double, y double>`` vertices.  Each is cut into
square cells, large ones where it has no border and small ones along it.  A cell keeps
only the few edges that decide about points in it, and none where it lies wholly
inside.  A point lies in one cell of each size, so it finds its polygons by an
equi-join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CELL_FIELDS = "level int, cell_x long, cell_y long, inside boolean, at_x double, at_y double, edges array<array<double>>"


def ring_cells(ring: np.ndarray, cell: float, few: int) -> Iterator[tuple]:
    """The cells of one ring: level, place, and what decides whether a point in it is inside.

    That is whether one spot of the cell is ``inside``, and the ``edges`` that pass
    through the cell: a way from the spot to a point changes sides where it crosses one.
    A cell is split until at most ``few`` edges are left or its side is ``cell``.
    """
    low, high = np.floor(ring.min(0) / cell).astype(int), np.floor(ring.max(0) / cell).astype(int)
    level = 0
    while ((high >> level) - (low >> level)).max() > 1:
        level += 1
    whole = np.hstack([ring, np.roll(ring, -1, axis=0)])
    open_ = [(level, x, y, whole) for x in range(low[0] >> level, (high[0] >> level) + 1)
             for y in range(low[1] >> level, (high[1] >> level) + 1)]
    while open_:
        level, x, y, edges = open_.pop()
        side = cell * (1 << level)
        slack = 1e-9 * side
        left, right, bottom, top = x * side - slack, (x + 1) * side + slack, y * side - slack, (y + 1) * side + slack
        xa, ya, xb, yb = edges.T
        near = ((np.minimum(xa, xb) <= right) & (np.maximum(xa, xb) >= left)
                & (np.minimum(ya, yb) <= top) & (np.maximum(ya, yb) >= bottom))
        # An edge passes by if all corners lie on one side of its line.
        sides = np.array([(xb - xa) * (cy - ya) - (yb - ya) * (cx - xa) for cx in (left, right) for cy in (bottom, top)])
        edges = edges[near & ~((sides > 0).all(0) | (sides < 0).all(0))]
        if len(edges) > few and level:
            open_ += [(level - 1, 2 * x + i, 2 * y + j, edges) for i in (0, 1) for j in (0, 1)]
            continue
        # A spot off the middle is not on a border that follows the grid.
        at_x, at_y = (x + 0.4142135) * side, (y + 0.5857864) * side
        xa, ya, xb, yb = whole[(whole[:, 1] > at_y) != (whole[:, 3] > at_y)].T
        inside = bool((at_x < (xb - xa) * (at_y - ya) / (yb - ya) + xa).sum() % 2)
        if len(edges) or inside:
            yield level, x, y, inside, at_x, at_y, edges.tolist()


def polygon_cells(polygons: DataFrame, ring: str = "ring", cell: float = 0.001, few: int = 16) -> DataFrame:
    """The cells of every polygon with its other columns; rings of fewer than three points have none."""
    fields = [f for f in polygons.schema if f.name != ring]
    added = StructType.fromDDL(CELL_FIELDS).fields

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, cells = [], []
            for row, points in enumerate(batch[ring].to_pylist()):
                if points and len(points) > 2:
                    found = list(ring_cells(np.array([(p["x"], p["y"]) for p in points], float), cell, few))
                    rows += [row] * len(found)
                    cells += found
            kept = batch.select([f.name for f in fields]).take(pa.array(rows, pa.int64()))
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.bool_(), pa.float64(), pa.float64(), pa.list_(pa.list_(pa.float64()))]
            columns = list(zip(*cells)) or [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, *[pa.array(list(c), t) for c, t in zip(columns, kinds)]],
                names=[*[f.name for f in fields], *[f.name for f in added]])

    return polygons.mapInArrow(cut, StructType([*fields, *added]))


def inside_cell(x: Column, y: Column) -> Column:
    """Whether a point of a cell is inside the ring: across to the spot's x, then up or down to the spot."""
    at_x, at_y = F.col("at_x"), F.col("at_y")

    def step(found: Column, e: Column) -> Column:
        xa, ya, xb, yb = e[0], e[1], e[2], e[3]
        cross_x, cross_y = (xb - xa) * (y - ya) / (yb - ya) + xa, (yb - ya) * (at_x - xa) / (xb - xa) + ya
        across = F.when((ya > y) != (yb > y), (x < cross_x) != (at_x < cross_x)).otherwise(False)
        along = F.when((xa > at_x) != (xb > at_x), (y < cross_y) != (at_y < cross_y)).otherwise(False)
        return found != (across != along)

    return F.aggregate("edges", F.col("inside"), step)


def point_in_polygon_join(points: DataFrame, polygons: DataFrame, x: str = "x", y: str = "y",
                          ring: str = "ring", cell: float = 0.001, how: str = "inner") -> DataFrame:
    """Points joined to the polygons that contain them (``how``: inner or left).

    The polygons' columns come along, except for ``ring``.  ``cell`` is the side of the
    smallest cells in coordinate units.  A left join keeps points inside no polygon or
    without a place (polygon columns NULL).  Each distinct place is looked up once.
    Places and what they find grow with the points, so they are merged, not broadcast.
    """
    others = [c for c in polygons.columns if c != ring]
    cells = polygon_cells(polygons.select(F.struct(*others).alias("__area"), F.col(ring).alias("__ring")), "__ring", cell)
    cells = cells.checkpoint(eager=True)
    levels = [r[0] for r in cells.select("level").distinct().collect()]
    places = points.select(F.col(x).alias("__x"), F.col(y).alias("__y")).where("__x IS NOT NULL AND __y IS NOT NULL").distinct()
    at = lambda c: F.call_function("shiftright", F.floor(F.col(c) / cell).cast("long"), F.col("level"))
    places = places.select("*", F.explode(F.array(*map(F.lit, levels)).cast("array<int>")).alias("level")).select(
        "*", at("__x").alias("cell_x"), at("__y").alias("cell_y"))
    found = places.join(cells.hint("merge"), ["level", "cell_x", "cell_y"]).where(
        inside_cell(F.col("__x"), F.col("__y"))).select("__x", "__y", "__area")
    return points.join(found.hint("merge"), (points[x] == F.col("__x")) & (points[y] == F.col("__y")), how).select(
        *[points[c] for c in points.columns], *[F.col("__area")[c].alias(c) for c in others])
