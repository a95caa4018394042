"""Contiguous shards of equal size by prefix sums over the whole input.

Each task adds up the bytes of the rows it reads.  The running total over these
per-partition sums tells where each partition begins, and a running sum within it
where each row begins.  Equal cuts of the grand total then give the shards: runs of
the input in its own order, whose sizes differ by no more than a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydroframe.session import scratch_path


def balanced_shards(docs: DataFrame, shards: int, text_column: str = "text",
                    carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Put every row of ``docs`` into one of ``shards`` contiguous shards of near equal bytes.

    A row's size is the UTF-8 bytes of its text and one more; null has no bytes.
    Rows are taken in the order of the input, repeated ones too.  A row goes where
    its middle byte falls, so one that is longer than a shard may leave its
    neighbour empty.  An empty input gives no rows.

    Returns the columns named in ``carry`` with ``size``, ``text_crc32`` (of the
    UTF-8 text), ``shard`` (from 0) and ``slot`` (the row's place in its shard).
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "shards")
    text = F.coalesce(F.col(text_column), F.lit(""))
    (docs.select(F.struct(*carry).alias("row"), (F.octet_length(text) + 1).cast("long").alias("size"),
                 F.crc32(text.cast("binary")).alias("text_crc32"),
                 F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("position"))
     .write.parquet(folder))
    rows = spark.read.parquet(folder)

    # One row per partition, so a single task can run through them all.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    begins = parts.select("part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("part_byte"),
                          F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("part_row"),
                          F.sum("bytes").over(Window.partitionBy()).alias("total"))

    within = Window.partitionBy("part").orderBy("position")
    middle = F.col("part_byte") + F.sum("size").over(within) - F.expr("size div 2") - 1
    placed = (rows.join(begins, "part")
              .select("row", "size", "text_crc32", "part_row", "total", middle.alias("middle"),
                      F.row_number().over(within).alias("number"))
              .select("row", "size", "text_crc32", (F.col("part_row") + F.col("number") - 1).alias("number"),
                      F.floor(F.col("middle").cast("decimal(38,0)") * shards / F.col("total")).cast("int").alias("shard")))
    firsts = placed.groupBy("shard").agg(F.min("number").alias("first"))
    return (placed.join(F.broadcast(firsts), "shard")  # at most one row per shard
            .select("row.*", "size", "text_crc32", "shard", (F.col("number") - F.col("first")).alias("slot")))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Sixteen shards of the documents table with near equal bytes."""
    placed = balanced_shards(spark.read.parquet(f"{root}/documents.parquet"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
