"""Helpers shared by the corpus operations."""

from __future__ import annotations

import string

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydroframe.session import scratch_path

#: Type of the column that names rows.
PLACE = "decimal(38,0)"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def free_name(df: DataFrame, stem: str) -> str:
    """A column name starting with ``stem`` that ``df`` does not use, in any letter case."""
    taken = {c.lower() for c in df.columns}
    name = stem
    while name.lower() in taken:
        name = "_" + name
    return name


def small_side(df: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """Mark a written table of narrow rows for broadcast if a count proves it small.

    Beyond ``max_rows`` the table is returned as it is and the join shuffles.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def numbered(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a column ``name`` that tells its rows apart, alike in every later read.

    Rows that come straight from Parquet files are named by their file and their place in
    it.  All others are written once, numbered in their order, and read back: a number
    given while reading would change with the cores that share the work.
    """
    if docs._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation" and "_metadata" not in docs.columns:
        try:
            file = F.xxhash64("_metadata.file_path").cast("decimal(20,0)") * F.lit(2**40).cast("decimal(13,0)")
            return docs.withColumn(name, (file + F.col("_metadata.row_index")).cast(PLACE))
        except AnalysisException:
            pass  # a format whose reader does not count rows
    folder = scratch_path(docs.sparkSession, "numbered")
    docs.withColumn(name, F.monotonically_increasing_id().cast(PLACE)).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)
