"""Polygon edges and point-in-polygon tests as joins.

Outlines are nested arrays of rings (``array<array<array<struct<x, y>>>>``:
parts, rings, points; rings closed).  Instead of testing every point against
every polygon, points first meet the boxes of shapes on square tiles.  Both sides are
then cut into horizontal bands: an edge is listed in each band its y-range touches
and a point in the one band it falls in, so an equi-join on (polygon, band) pairs a
point only with the edges that can cross its horizontal ray.  The even-odd rule over all rings and parts then counts
holes and detached parts correctly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tile edge of the join between points and the boxes of shapes, in polygon units.
TILE = 0.5
# Default band height in polygon units (degrees for lon/lat outlines).
DEFAULT_BAND = 0.05
# Distance below which a point counts as lying on an edge, in polygon units.
ON_EDGE_TOLERANCE = 1e-9


def ring_edges(rings: DataFrame, keys: list[str], ring_col: str) -> DataFrame:
    """Explode closed rings into edges (x1, y1, x2, y2), keeping ``keys``."""
    pts = F.col(ring_col)
    pairs = F.arrays_zip(F.slice(pts, 1, F.size(pts) - 1).alias("a"),
                         F.slice(pts, 2, F.size(pts) - 1).alias("b"))
    return (
        rings.filter(F.size(ring_col) >= 2)
        .select(*keys, F.explode(pairs).alias("e"))
        .select(*keys,
                F.col("e.a.x").alias("x1"), F.col("e.a.y").alias("y1"),
                F.col("e.b.x").alias("x2"), F.col("e.b.y").alias("y2"))
        .filter(~((F.col("x1") == F.col("x2")) & (F.col("y1") == F.col("y2"))))
    )


def multipolygon_edges(shapes: DataFrame, keys: list[str], polygons_col: str) -> DataFrame:
    """Edges of every ring of every part of a multipolygon column."""
    rings = (shapes.select(*keys, F.explode(polygons_col).alias("_part"))
             .select(*keys, F.explode("_part").alias("_ring")))
    return ring_edges(rings, keys, "_ring")


def bounding_boxes(edges: DataFrame, keys: list[str]) -> DataFrame:
    """Bounding box (min_x, max_x, min_y, max_y) of each shape's edges."""
    return edges.groupBy(*keys).agg(
        F.least(F.min("x1"), F.min("x2")).alias("min_x"),
        F.greatest(F.max("x1"), F.max("x2")).alias("max_x"),
        F.least(F.min("y1"), F.min("y2")).alias("min_y"),
        F.greatest(F.max("y1"), F.max("y2")).alias("max_y"),
    )


def _band(v: Column, band: float) -> Column:
    return F.floor(v / F.lit(band)).cast("long")


def locate_points(points: DataFrame, point_keys: list[str], px: str, py: str,
                  edges: DataFrame, shape_keys: list[str],
                  band: float = DEFAULT_BAND) -> DataFrame:
    """Relate points to shapes: one row per (shape, point) whose box holds the point.

    Returns ``shape_keys + point_keys`` with ``inside`` (odd number of ray
    crossings, even-odd rule) and ``on_edge`` (within tolerance of an edge).
    Points inside or on a shape are the rows with ``inside or on_edge``.
    """
    boxes = bounding_boxes(edges, shape_keys)
    box_tiles = boxes
    for axis in ("x", "y"):
        tiles = F.sequence(_band(F.col(f"min_{axis}"), TILE), _band(F.col(f"max_{axis}"), TILE))
        box_tiles = box_tiles.withColumn(f"_t{axis}", F.explode(tiles))
    pts = points.select(*point_keys, F.col(px).alias("_px"), F.col(py).alias("_py")).withColumns(
        {"_band": _band(F.col("_py"), band), "_tx": _band(F.col("_px"), TILE), "_ty": _band(F.col("_py"), TILE)})
    candidates = (
        pts.join(box_tiles, ["_tx", "_ty"])
        .filter((F.col("_px") >= F.col("min_x")) & (F.col("_px") <= F.col("max_x"))
                & (F.col("_py") >= F.col("min_y")) & (F.col("_py") <= F.col("max_y")))
        .select(*shape_keys, *point_keys, "_px", "_py", "_band")
    )
    edge_bands = edges.select(
        *shape_keys, "x1", "y1", "x2", "y2",
        F.explode(F.sequence(_band(F.least("y1", "y2"), band),
                             _band(F.greatest("y1", "y2"), band))).alias("_band"))
    x, y = F.col("_px"), F.col("_py")
    x1, y1, x2, y2 = F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")
    straddles = (y1 > y) != (y2 > y)
    x_cross = x1 + F.try_divide((x2 - x1) * (y - y1), y2 - y1)
    crossing = F.when(straddles & (x < x_cross), 1).otherwise(0)
    length = F.sqrt((x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1))
    cross = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
    tol = F.lit(ON_EDGE_TOLERANCE)
    on_edge = ((F.abs(cross) <= tol * length)
               & (x >= F.least(x1, x2) - tol) & (x <= F.greatest(x1, x2) + tol)
               & (y >= F.least(y1, y2) - tol) & (y <= F.greatest(y1, y2) + tol))
    tested = (
        candidates.join(edge_bands, [*shape_keys, "_band"], "left")
        .groupBy(*shape_keys, *point_keys)
        .agg(F.sum(F.coalesce(crossing, F.lit(0))).alias("_crossings"),
             F.max(F.coalesce(on_edge, F.lit(False)).cast("int")).alias("_on_edge"))
    )
    return tested.select(*shape_keys, *point_keys,
                         (F.col("_crossings") % 2 == 1).alias("inside"),
                         (F.col("_on_edge") == 1).alias("on_edge"))
