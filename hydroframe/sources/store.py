"""Stored tables: stages that several jobs read, and results that grow run by run.

A stage is built once for each state of the input tables and then read back, so model
jobs do not rebuild the feature matrix from the raw grid.  Once a table gains, loses or
changes a file, stages are built anew beside the old ones.  Stages lie below the folder in the
session setting ``spark.hydroframe.store``; without it they lie in the checkpoint
folder and last as long as the session.  A folder given by the setting keeps its
stages until its owner deletes them.

Results are only ever added to.  A repair or a repeated run is a new version beside
the old one, and readers take the newest, so no path is overwritten while it is read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroframe import schemas
from hydroframe.session import ensure_checkpoint_dir
from hydroframe.sources.tables import table_path

STORE_SETTING = "spark.hydroframe.store"
#: Prefix of the folders' columns; the rows keep their own, with their types.
FOLDER = "by_"


def table_files(spark: SparkSession, path: str) -> list[str]:
    """Path, size and time of change of every data file of a table, or of the one file it is."""
    if not folder_exists(spark, path):
        return []
    folder, found = spark._jvm.org.apache.hadoop.fs.Path(path), []
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(folder, True)
    while files.hasNext():
        file = files.next()
        if not file.getPath().getName().startswith(("_", ".")):
            found.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return found


def input_files(spark: SparkSession, root: str) -> list[str]:
    """All files of the input tables under ``root``."""
    return sorted(file for name in schemas.TABLES for file in table_files(spark, table_path(root, name)))


def store_path(spark: SparkSession, root: str, name: str) -> str:
    """Where the table ``name`` made from the present inputs under ``root`` is stored."""
    base = spark.conf.get(STORE_SETTING, None) or ensure_checkpoint_dir(spark)
    state = "\n".join([root, *input_files(spark, root)])
    return f"{base}/tables-{hashlib.sha256(state.encode()).hexdigest()[:12]}/{name}"


def newest_build(spark: SparkSession, path: str) -> str:
    """The folder of the last finished rebuild of the stage at ``path``, or ``path`` itself."""
    if not folder_exists(spark, path):
        return path
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    names = [f.getPath().getName() for f in folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)]
    built = [name for name in names if name.isdigit() and is_stored(spark, f"{path}/{name}/seen")]
    return f"{path}/{max(built)}" if built else path


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether a write to the table at ``path`` has ended well."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/rows/_SUCCESS")
    return done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done)


def write_table(rows: DataFrame, path: str, by: Sequence[str] = ()) -> None:
    """Add rows to a table with a folder for each value of ``by``.

    Rows are brought together by folder; a folder too large for one task is split.
    An empty file beside the rows holds their columns, so a table may have no rows.
    """
    rows.limit(0).write.mode("ignore").parquet(f"{path}/columns")
    if by:
        rows = rows.withColumns({FOLDER + c: F.col(c) for c in by}).hint("rebalance", *[FOLDER + c for c in by])
    rows.write.mode("append").partitionBy(*[FOLDER + c for c in by]).parquet(f"{path}/rows")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    columns = spark.read.parquet(f"{path}/columns").schema
    return spark.read.schema(columns).parquet(f"{path}/rows").select(*columns.names)


def stage(spark: SparkSession, root: str, name: str, build: Callable[[], DataFrame],
          by: Sequence[str] = ()) -> DataFrame:
    """The stored table ``name``, built and written first if it is not there yet."""
    path = store_path(spark, root, name)
    if not is_stored(spark, path):
        write_table(build(), path, by)
    return read_table(spark, path)


def stage_by_station(spark: SparkSession, root: str, name: str, stations: DataFrame,
                     build: Callable[[DataFrame], DataFrame], rebuild: bool = False) -> DataFrame:
    """A stored table with a folder per station, to which only new stations are added.

    ``build`` gets the ``station_id`` values to work on.  Stations looked at before
    are skipped, also those without rows.  ``rebuild`` makes all anew, as a new version.
    """
    base = store_path(spark, root, name)
    path = newest_build(spark, base)
    if rebuild or not is_stored(spark, f"{path}/seen"):
        wanted = stations.select("station_id").distinct()
        path = f"{base}/{datetime.now(timezone.utc):%Y%m%d%H%M%S%f}" if rebuild else path
    else:
        wanted = stations.select("station_id").distinct().join(read_table(spark, f"{path}/seen"), "station_id", "left_anti")
    if rebuild or not is_stored(spark, f"{path}/seen") or not wanted.isEmpty():
        write_table(build(wanted), f"{path}/table", ["station_id"])
        write_table(wanted, f"{path}/seen")
    return read_table(spark, f"{path}/table")


def append_rows(spark: SparkSession, path: str, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add the rows of ``batch`` whose key the table at ``path`` lacks; the table after that.

    A key repeated in the batch is added once, with its smallest row, so repeating an
    append adds nothing.
    """
    values = [c for c in batch.columns if c not in key]
    new = (batch.groupBy(*key).agg(F.min(F.struct(*values)).alias("row")).select(*key, "row.*")
           .select(*batch.columns))
    if is_stored(spark, path):
        new = new.join(read_table(spark, path).select(*key).distinct(), list(key), "left_anti").select(*batch.columns)
    write_table(new, path)
    return read_table(spark, path)


def write_version(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as the newest version of the table at ``path`` and read them back."""
    version = f"{path}/version={datetime.now(timezone.utc):%Y%m%d%H%M%S%f}"
    rows.write.parquet(version)
    return rows.sparkSession.read.schema(rows.schema).parquet(version)


def folder_exists(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def newest_version(spark: SparkSession, path: str, key: Sequence[str] = ()) -> DataFrame:
    """The newest version of a table, or of each ``key`` in it."""
    rows = spark.read.parquet(path)
    newest = rows.groupBy(*key).agg(F.max("version").alias("version"))
    return rows.join(F.broadcast(newest) if not key else newest, ["version", *key]).select(
        *[c for c in rows.columns if c != "version"])
