"""Daily input as text files, one for each station: the format in which inputs are exchanged.

A station's file lies in a folder named after it.  The name is URL-encoded, so that an id
may hold any character, and comes back as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroframe.schemas import DAILY_INPUTS
from hydroframe.sources.store import folder_exists

#: Begins every folder name, so that no id is read as a number or as missing.
MARK = "id-"


def export_station_files(inputs: DataFrame, path: str) -> None:
    """Write a comma-separated file with a header for each station that has none under ``path``.

    Rows without a station are left out, NaN becomes an empty field, and repeated rows of
    a date are written once.
    """
    values = [f.name for f in DAILY_INPUTS if f.name not in ("station_id", "date")]
    rows = inputs.select(F.concat(F.lit(MARK), F.url_encode("station_id")).alias("station"), "date",
                         *[F.nanvl(c, F.lit(None).cast("double")).alias(c) for c in values])
    rows = rows.filter("station IS NOT NULL")
    if folder_exists(inputs.sparkSession, path):
        rows = rows.join(_stations(inputs.sparkSession, path), "station", "left_anti").select(*rows.columns)
    # A station's record is a row a day, so that one task can write it.
    (rows.dropDuplicates(["station", "date"]).repartition("station").sortWithinPartitions("station", "date")
     .write.mode("append").partitionBy("station").option("header", True).csv(path))


def _stations(spark: SparkSession, path: str) -> DataFrame:
    """Folder names of the stations that have a file; the files themselves aren't read."""
    files = spark.read.format("binaryFile").load(path)
    none_yet = "station" not in files.columns
    return files.select((F.lit(None).cast("string") if none_yet else F.col("station")).alias("station")).distinct()


def read_station_files(spark: SparkSession, path: str) -> DataFrame:
    """All station files under ``path`` as one table with declared types."""
    fields = [f"{f.name} {f.dataType.simpleString()}" for f in DAILY_INPUTS if f.name != "station_id"]
    rows = spark.read.schema(", ".join([*fields, "station string"])).option("header", True).csv(path)
    station = F.url_decode(F.substring("station", len(MARK) + 1, 2**31 - 1))
    return rows.withColumn("station_id", station).select(*DAILY_INPUTS.names)
