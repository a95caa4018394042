"""Clean grid and daily station input kept current from grid files arriving as a stream.

Each micro-batch of grid rows is appended to a raw log partitioned by month.
For the days it touched, the batch recomputes the clean grid from the log
(so a day repeated by the next year's file resolves to the same preferred
row however often it arrives) and the daily station statistics from that
clean grid, and writes both as the batch's deltas.  Checkpointed progress and
per-batch overwrite make restarts and replays idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hydroframe.operators import daily_input as di
from hydroframe.operators import spatial
from hydroframe.schemas import CATCHMENTS, DAILY_COLUMNS, GAUGE_READINGS, WEATHER_GRID
from hydroframe.sources.grid import clean_grid
from hydroframe.sources.telemetry import daily_discharge
from hydroframe.streaming import deltas

GRID_COLUMNS = [f.name for f in WEATHER_GRID.fields]
CLEAN_KEY = ["family", "date", "x", "y"]


def apply_batch(batch: DataFrame, batch_id: int, store: str, catchments_path: str, readings_path: str) -> None:
    """Fold one micro-batch of grid rows into the raw log, the clean grid and the daily input."""
    spark = batch.sparkSession
    log_path = deltas.table_path(store, "grid_log")
    clean_path = deltas.table_path(store, "clean_grid")
    daily_path = deltas.table_path(store, "daily_input")
    rows = (batch.select(*GRID_COLUMNS).withColumn("day", F.to_date("ts"))
            .withColumn("month", F.trunc("ts", "month")).cache())
    deltas.write_batch(rows, log_path, batch_id, ["month"])
    touched = rows.select("month", "day").distinct()
    log = deltas.read_rows(spark, log_path).join(touched, ["month", "day"], "left_semi")
    touched = touched.select("day")
    clean = clean_grid(log.select(*GRID_COLUMNS)).withColumn(deltas.DELETED, F.lit(False))
    deltas.write_batch(clean, clean_path, batch_id)
    current = deltas.latest(deltas.read_rows(spark, clean_path)
                            .join(touched.withColumnRenamed("day", "date"), "date", "left_semi"), CLEAN_KEY)
    catchments = spark.read.schema(CATCHMENTS).parquet(catchments_path)
    members = spatial.cell_membership(current.select("x", "y"), catchments)
    discharge = (daily_discharge(spark.read.schema(GAUGE_READINGS).parquet(readings_path))
                 .join(touched.withColumnRenamed("day", "date"), "date", "left_semi"))
    daily = di.daily_input(di.weather_stats(current, members), discharge).withColumn(deltas.DELETED, F.lit(False))
    deltas.write_batch(daily, daily_path, batch_id)
    rows.unpersist()


def start(spark: SparkSession, landing: str, store: str, checkpoint: str, catchments_path: str,
          readings_path: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Consume every grid file now in ``landing`` in arrival order, then stop.

    They make one batch unless ``files_per_batch`` limits it.  Each batch reads the log of those
    before it, so batches should follow deliveries and not the files these consist of.
    """
    source = spark.readStream.schema(WEATHER_GRID)
    if files_per_batch:
        source = source.option("maxFilesPerTrigger", files_per_batch)
    return (source.parquet(landing).writeStream
            .foreachBatch(lambda df, batch_id: apply_batch(df, batch_id, store, catchments_path, readings_path))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def read_clean_grid(spark: SparkSession, store: str) -> DataFrame:
    """The clean grid as of the last completed batch."""
    rows = deltas.read_rows(spark, deltas.table_path(store, "clean_grid"))
    return deltas.latest(rows, CLEAN_KEY).select("family", "date", "x", "y", "value")


def read_daily_input(spark: SparkSession, store: str) -> DataFrame:
    """The daily station input as of the last completed batch."""
    rows = deltas.read_rows(spark, deltas.table_path(store, "daily_input"))
    return deltas.latest(rows, ["station_id", "date"]).select("station_id", "date", *DAILY_COLUMNS, "Q")
