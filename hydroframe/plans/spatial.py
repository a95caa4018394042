"""Jobs over catchment geometry, the river network and the weather grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroframe.operators import daily_input as di
from hydroframe.operators import network, spatial
from hydroframe.sources import grid, store
from hydroframe.sources.tables import read_table
from hydroframe.plans.telemetry import daily


def project_gauges(spark: SparkSession, root: str) -> DataFrame:
    """Gauge positions in grid metres."""
    return spatial.project_gauges(read_table(spark, root, "gauges"))


def clean_weather_grid(spark: SparkSession, root: str) -> DataFrame:
    """The stored clean grid: one value per family, date and cell, a folder per family and year."""
    return store.stage(spark, root, "clean_grid",
                       lambda: grid.clean_grid(read_table(spark, root, "weather_grid")).withColumn("year", F.year("date")),
                       ["family", "year"]).drop("year")


def mask_glaciers(spark: SparkSession, root: str) -> DataFrame:
    """Clean grid with snow blanked on glacier cells."""
    return grid.mask_glaciers(clean_weather_grid(spark, root), read_table(spark, root, "glacier_mask"))


def membership(spark: SparkSession, root: str) -> DataFrame:
    """(station_id, x, y) of every weather-grid cell inside a catchment outline, stored."""
    return store.stage(spark, root, "cell_membership", lambda: spatial.cell_membership(
        read_table(spark, root, "weather_grid"), read_table(spark, root, "catchments")))


def catchment_cell_membership(spark: SparkSession, root: str) -> DataFrame:
    return membership(spark, root)


def catchment_elevation(spark: SparkSession, root: str) -> DataFrame:
    """Mean terrain elevation inside each catchment outline."""
    return spatial.catchment_elevation(read_table(spark, root, "catchments"),
                                       read_table(spark, root, "elevation"))


def station_elevation(spark: SparkSession, root: str) -> DataFrame:
    """Terrain value at the nearest raster cell of each gauge."""
    return spatial.station_elevation(read_table(spark, root, "gauges"),
                                     read_table(spark, root, "elevation"))


def locate_station(spark: SparkSession, root: str) -> DataFrame:
    """Sub-basin strictly containing each gauge."""
    return spatial.locate_stations(read_table(spark, root, "gauges"),
                                   read_table(spark, root, "subbasins"))


def catchment_cell_count(spark: SparkSession, root: str) -> DataFrame:
    """Member cells with data per station and family."""
    return spatial.cell_counts(membership(spark, root), clean_weather_grid(spark, root))


def closure(spark: SparkSession, root: str) -> DataFrame:
    located = locate_station(spark, root).filter(F.col("status") == "inside")
    return network.upstream_closure(located.select("station_id", "basin_id"),
                                    read_table(spark, root, "subbasins"))


def upstream_closure(spark: SparkSession, root: str) -> DataFrame:
    """Every sub-basin draining into each located gauge's basin, with depth."""
    return closure(spark, root).select("station_id", "basin_id", F.col("depth").cast("int"))


def network_faults(spark: SparkSession, root: str) -> DataFrame:
    """Dangling, cyclic and outlet-less basins."""
    return network.network_faults(read_table(spark, root, "subbasins"))


def catchment_basins_area(spark: SparkSession, root: str) -> DataFrame:
    """Summed sub-basin area of each gauge's closure against its reported area."""
    return network.closure_area(closure(spark, root), read_table(spark, root, "subbasins"),
                                read_table(spark, root, "gauges"))


def delineate_catchments(spark: SparkSession, root: str) -> DataFrame:
    """Dissolved outline edges of each gauge's upstream sub-basins."""
    return network.delineate(closure(spark, root), read_table(spark, root, "subbasins"))


def network_outlines(spark: SparkSession, root: str) -> DataFrame:
    """The stored outlines by the river network, with gauges that have nothing upstream marked."""
    return store.stage(spark, root, "network_outlines", lambda: delineate_catchments(spark, root))


def check_catchment_outlines(spark: SparkSession, root: str) -> DataFrame:
    """Weather-grid cells in each stored outline, in the outline by the river network, and in both."""
    network_outlines(spark, root)
    cells = spatial.cells_in_basins(read_table(spark, root, "weather_grid"), read_table(spark, root, "subbasins"))
    return network.compare_cells(membership(spark, root), cells, closure(spark, root))


def weather_stats(spark: SparkSession, root: str, rebuild: bool = False) -> DataFrame:
    """Per-family spatial statistics per station and grid day, stored by station.

    Only stations without stored statistics are worked on, unless ``rebuild``.
    """
    members = membership(spark, root)

    def build(stations: DataFrame) -> DataFrame:
        own = members.join(stations, "station_id", "left_semi")
        return di.weather_stats(grid.clean_cells(read_table(spark, root, "weather_grid"), own), own)

    return store.stage_by_station(spark, root, "weather_stats", members, build, rebuild)


def build_daily_input(spark: SparkSession, root: str, rebuild: bool = False) -> DataFrame:
    """Per-family spatial statistics and discharge per station and day, stored by station."""
    weather, discharge = weather_stats(spark, root, rebuild), daily(spark, root)

    def build(stations: DataFrame) -> DataFrame:
        return di.daily_input(weather.join(stations, "station_id", "left_semi"), discharge)

    return store.stage_by_station(spark, root, "daily_input", membership(spark, root), build, rebuild)


def spatial_mean_input(spark: SparkSession, root: str) -> DataFrame:
    """Catchment-mean weather per family and discharge per station and day."""
    return di.spatial_mean(clean_weather_grid(spark, root), membership(spark, root), daily(spark, root))


def pad_warmup(spark: SparkSession, root: str) -> DataFrame:
    """Daily input with a year of weather-only days before the discharge record."""
    return di.pad_warmup(weather_stats(spark, root), daily(spark, root))


def extend_horizon(spark: SparkSession, root: str) -> DataFrame:
    """Daily input with 20 placeholder days after each station's last date."""
    return di.extend_horizon(build_daily_input(spark, root), 20)


def daily_cube(spark: SparkSession, root: str) -> DataFrame:
    """All four families' rectangle cells per station and day as one array."""
    return di.daily_cube(clean_weather_grid(spark, root), membership(spark, root))


def grid_cells_wide(spark: SparkSession, root: str) -> DataFrame:
    """Per-station export layout, one named value per member cell and family."""
    return di.cells_wide_long(clean_weather_grid(spark, root), membership(spark, root))


def lag_tensor(spark: SparkSession, root: str) -> DataFrame:
    """Rolled per-cell block values at 36 lags of 10 days."""
    return di.lag_tensor(clean_weather_grid(spark, root), membership(spark, root))
