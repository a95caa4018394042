"""Read the input tables from a root folder with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hydroframe import schemas


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (a folder or a single Parquet file)."""
    candidate = os.path.join(root, f"{name}.parquet")
    return candidate


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema.

    Column pruning and filter pushdown reach the Parquet scan because the
    reader is a plain ``spark.read.parquet`` with a fixed schema.
    """
    schema = schemas.TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))
