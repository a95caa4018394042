"""Declared schemas of the input tables.

Reading with a declared schema keeps a job from silently changing when a file
carries an extra or retyped column, and lets Spark prune columns at the scan.
"""

from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
RING = T.ArrayType(POINT)

GAUGES = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("river", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("elevation_m", T.DoubleType()),
    T.StructField("area_km2", T.DoubleType()),
    T.StructField("opened_on", T.DateType()),
    T.StructField("report_interval", T.StringType()),
])

CATCHMENTS = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("polygons", T.ArrayType(T.ArrayType(RING))),
    T.StructField("source", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

SUBBASINS = T.StructType([
    T.StructField("basin_id", T.LongType()),
    T.StructField("next_down_id", T.LongType()),
    T.StructField("area_km2", T.DoubleType()),
    T.StructField("polygon", RING),
])

WEATHER_GRID = T.StructType([
    T.StructField("variable", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("source_file", T.StringType()),
])

GAUGE_READINGS = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("station_id", T.StringType()),
    T.StructField("observed_at", T.TimestampNTZType()),
    T.StructField("discharge_m3_s", T.DoubleType()),
    T.StructField("stage_cm", T.DoubleType()),
    T.StructField("quality", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

GAUGE_EXPORTS = T.StructType([
    T.StructField("postaja", T.StringType()),
    T.StructField("datum", T.StringType()),
    T.StructField("pretok", T.StringType()),
    T.StructField("vodostaj", T.StringType()),
    T.StructField("export_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
])

ELEVATION = T.StructType([
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("value", T.DoubleType()),
])

GLACIER_MASK = T.StructType([
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("mask", T.IntegerType()),
])

SEASONAL_MEMBERS = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("issued", T.DateType()),
    T.StructField("lead", T.IntegerType()),
    T.StructField("member", T.IntegerType()),
    T.StructField("series", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

MODELLED_DISCHARGE = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("discharge", T.DoubleType()),
    T.StructField("measured", T.BooleanType()),
])

ISSUED_FORECASTS = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("issue_date", T.DateType()),
    T.StructField("lead_days", T.IntegerType()),
    T.StructField("discharge", T.DoubleType()),
])

TABLES = {
    "gauges": GAUGES,
    "catchments": CATCHMENTS,
    "subbasins": SUBBASINS,
    "weather_grid": WEATHER_GRID,
    "gauge_readings": GAUGE_READINGS,
    "gauge_exports": GAUGE_EXPORTS,
    "elevation": ELEVATION,
    "glacier_mask": GLACIER_MASK,
    "seasonal_members": SEASONAL_MEMBERS,
    "modelled_discharge": MODELLED_DISCHARGE,
    "issued_forecasts": ISSUED_FORECASTS,
}

# The 20 spatial statistics of the daily input, in feature order: families
# temperature, snow, precipitation, evapotranspiration; then mean and the
# 5/25/75/95 % quantiles.
FAMILIES = ["T", "S", "P", "E"]
STAT_SUFFIXES = ["", "5", "25", "75", "95"]
QUANTILES = [0.05, 0.25, 0.75, 0.95]
DAILY_COLUMNS = [f + s for f in FAMILIES for s in STAT_SUFFIXES]

DAILY_INPUT = T.StructType(
    [T.StructField("station_id", T.StringType()), T.StructField("date", T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c in DAILY_COLUMNS]
    + [T.StructField("Q", T.DoubleType())]
)

# Daily input stored by earlier runs: the same columns with discharge first.
DAILY_INPUTS = T.StructType([*DAILY_INPUT.fields[:2], DAILY_INPUT["Q"], *(DAILY_INPUT[c] for c in DAILY_COLUMNS)])
TABLES["daily_inputs"] = DAILY_INPUTS
