"""Catchment geometry against the weather grid and the terrain raster."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydroframe.functions import geometry
from hydroframe.functions.projection import project, unproject

NODATA = -99999.0
# Width, in grid metres, of the buckets in which raster lines are looked up.
LINE_BUCKET_M = 20000.0


def latest_outlines(catchments: DataFrame) -> DataFrame:
    """The most recently updated outline per station."""
    return (catchments.groupBy("station_id")
            .agg(F.max_by("polygons", "updated_at").alias("polygons")))


def outline_edges(catchments: DataFrame) -> DataFrame:
    """Edges of every station's latest outline."""
    return geometry.multipolygon_edges(latest_outlines(catchments), ["station_id"], "polygons")


def cells_lonlat(cells: DataFrame) -> DataFrame:
    """Distinct cell centres (x, y) with their lon/lat by the inverse grid projection."""
    lon, lat = unproject("x", "y")
    return cells.select("x", "y").distinct().select("x", "y", lon.alias("lon"), lat.alias("lat"))


def cells_in_outlines(cells: DataFrame, catchments: DataFrame) -> DataFrame:
    """(station_id, x, y) for cells whose centre is inside or on the station's outline."""
    located = geometry.locate_points(cells_lonlat(cells), ["x", "y"], "lon", "lat",
                                     outline_edges(catchments), ["station_id"])
    return located.filter(F.col("inside") | F.col("on_edge")).select("station_id", "x", "y")


def cell_membership(grid: DataFrame, catchments: DataFrame) -> DataFrame:
    """Weather-grid cells of each catchment; a cell may belong to several stations."""
    return cells_in_outlines(grid.select("x", "y"), catchments)


def cells_in_basins(grid: DataFrame, subbasins: DataFrame) -> DataFrame:
    """(basin_id, x, y) for weather-grid cells whose centre is inside or on a sub-basin."""
    located = geometry.locate_points(cells_lonlat(grid), ["x", "y"], "lon", "lat",
                                     geometry.ring_edges(subbasins, ["basin_id"], "polygon"), ["basin_id"])
    return located.filter(F.col("inside") | F.col("on_edge")).select("basin_id", "x", "y")


def catchment_elevation(catchments: DataFrame, elevation: DataFrame) -> DataFrame:
    """Mean elevation of raster cells inside each outline, nodata excluded."""
    raster = elevation.groupBy("x", "y").agg(F.first("value").alias("value"))
    inside = cells_in_outlines(raster, catchments).join(raster, ["x", "y"])
    valid = F.when(F.col("value") != NODATA, F.col("value"))
    stats = inside.groupBy("station_id").agg(F.avg(valid).alias("mean_elevation"),
                                             F.count(valid).alias("n_cells"))
    return (latest_outlines(catchments).select("station_id").join(stats, "station_id", "left")
            .select("station_id", "mean_elevation",
                    F.coalesce("n_cells", F.lit(0)).cast("long").alias("n_cells")))


def project_gauges(gauges: DataFrame) -> DataFrame:
    """Gauge positions in grid metres."""
    x, y = project("lon", "lat")
    return gauges.select("station_id", x.alias("x"), y.alias("y"))


def _nearest_axis(points: DataFrame, axis_values: DataFrame, coord: str) -> DataFrame:
    """Nearest value of one raster axis per point (ties to the smaller value).

    A point is compared with the values in its own bucket and with the closest
    value in any bucket on either side, so no distance is too far.
    """
    bucket = F.floor(F.col("value") / LINE_BUCKET_M).alias("bucket")
    values = axis_values.select(F.col(coord).alias("value")).distinct().select("value", bucket)
    probes = points.select("station_id", F.col(coord).alias("value")).select("station_id", F.col("value").alias("point"), bucket)
    ranges = (values.groupBy("bucket").agg(F.min("value").alias("low"), F.max("value").alias("high"))
              .unionByName(probes.select("bucket").distinct(), allowMissingColumns=True)
              .groupBy("bucket").agg(F.min("low").alias("low"), F.max("high").alias("high")))
    along = Window.orderBy("bucket")  # one row per bucket of an axis
    beside = ranges.select("bucket", F.max("high").over(along.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
                           F.min("low").over(along.rowsBetween(1, Window.unboundedFollowing)).alias("after"))
    sides = probes.join(beside, "bucket").select("station_id", "point", F.explode(F.array("before", "after")).alias("value"))
    found = sides.filter(F.col("value").isNotNull()).unionByName(
        probes.join(values, "bucket").select("station_id", "point", "value"))
    best = F.min_by("value", F.struct(F.abs(F.col("value") - F.col("point")), F.col("value")))
    return found.groupBy("station_id").agg(best.alias(coord))


def station_elevation(gauges: DataFrame, elevation: DataFrame) -> DataFrame:
    """Terrain value at the raster cell nearest to each gauge on each axis."""
    pts = project_gauges(gauges)
    raster = elevation.groupBy("x", "y").agg(F.first("value").alias("value"))
    nx, ny = _nearest_axis(pts, raster, "x"), _nearest_axis(pts, raster, "y")
    cell = pts.select("station_id").join(nx, "station_id", "left").join(ny, "station_id", "left")
    return (cell.join(raster, ["x", "y"], "left")
            .select("station_id", "x", "y",
                    F.when(F.col("value") != NODATA, F.col("value")).alias("elevation_m")))


def locate_stations(gauges: DataFrame, subbasins: DataFrame) -> DataFrame:
    """Sub-basin strictly containing each gauge, with status inside / on_edge / outside."""
    edges = geometry.ring_edges(subbasins, ["basin_id"], "polygon")
    located = geometry.locate_points(gauges.select("station_id", "lon", "lat"), ["station_id"],
                                     "lon", "lat", edges, ["basin_id"])
    summary = located.groupBy("station_id").agg(
        F.min(F.when(F.col("inside") & ~F.col("on_edge"), F.col("basin_id"))).alias("basin_id"),
        F.max(F.col("on_edge").cast("int")).alias("_edge"))
    status = (F.when(F.col("basin_id").isNotNull(), "inside")
              .when(F.col("_edge") == 1, "on_edge").otherwise("outside"))
    return (gauges.select("station_id").join(summary, "station_id", "left")
            .select("station_id", "basin_id", status.alias("status")))


def cell_counts(membership: DataFrame, clean: DataFrame) -> DataFrame:
    """Per station and grid family: member cells with any data, and all member cells."""
    with_data = clean.filter(F.col("value").isNotNull()).select("family", "x", "y").distinct()
    families = clean.select("family").distinct()
    members = membership.groupBy("station_id").agg(F.count(F.lit(1)).alias("n_member"))
    counted = (membership.join(with_data, ["x", "y"])
               .groupBy("station_id", "family").agg(F.count(F.lit(1)).alias("n_cells")))
    return (members.crossJoin(F.broadcast(families))
            .join(counted, ["station_id", "family"], "left")
            .select("station_id", "family", F.coalesce("n_cells", F.lit(0)).cast("long").alias("n_cells"),
                    "n_member"))
