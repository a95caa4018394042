"""Exact deduplication by keyed streaming state.

Every text is reduced to a SHA-256 digest.  A Structured Streaming aggregation
keeps, for each digest, how many rows had it, the largest document id and the
position of that row in the input.  The state lives in RocksDB on disk, has no
watermark and so never expires, and is saved in the shared checkpoint folder,
from where a lost task goes on.  A digest alone does not make two texts equal:
the rows of every digest seen more than once are compared by their whole text.

A copied text held by a third of all rows does no harm: digests and texts are
both pre-aggregated by each task before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroframe.llm.common import ascii_lower, free_name, numbered, small_side
from hydroframe.session import scratch_path

#: State on disk; each task closes its store when done, so that open stores don't pile up on a machine.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}
LOWEST_ID = -(2**63)


def sha256_hex(text: Column) -> Column:
    return F.sha2(text, 256)


def _write_repeated_digests(keys: DataFrame, folder: str, files_per_batch: int) -> None:
    """Stream the key files at ``folder``/keys through the digest state.

    Each micro-batch writes the digests that it found again to its own folder
    below ``folder``/repeated, which a replayed batch writes anew.
    """
    spark = keys.sparkSession

    def write(batch: DataFrame, number: int) -> None:
        (batch.where("seen > 1").select("digest")
         .write.mode("overwrite").parquet(f"{folder}/repeated/batch={number}"))

    before = {name: spark.conf.get(name) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        arriving = (spark.readStream.schema(keys.schema)
                    .option("maxFilesPerTrigger", files_per_batch).parquet(f"{folder}/keys"))
        state = arriving.groupBy("digest").agg(
            F.count(F.lit(1)).alias("seen"),
            F.max("order_id").alias("order_id"),
            F.max_by("position", "order_id").alias("position"))
        (state.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", f"{folder}/state")
         .trigger(availableNow=True).start().awaitTermination())
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      digest: Callable[[Column], Column] = sha256_hex,
                      files_per_batch: int = 100_000, place: str | None = None) -> DataFrame:
    """Assign every row of ``docs`` to its class of equal texts.

    Texts are equal when identical after lower-casing A-Z; null counts as empty.
    The row with the largest id stays; a null id is smaller than any other, and
    of rows that repeat the largest id exactly one stays.  ``place`` names a column
    that tells rows apart, if ``docs`` has one.

    Returns one row per input row: the id, ``keep_id``, ``group_size``, ``kept``,
    ``text_digest`` and ``position`` (what tells the row apart).  An empty
    input gives an empty result; other columns of ``docs`` are not looked at.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "exact-dedup")
    place = place or free_name(docs, "position")
    docs = docs if place in docs.columns else numbered(docs, place)
    rows = docs.select(F.col(id_column).alias("id"), ascii_lower(F.col(text_column)).alias("content"),
                       F.col(place).alias("position"))
    rows = rows.select("id", F.coalesce("id", F.lit(LOWEST_ID)).alias("order_id"), "position", "content",
                       digest(F.col("content")).alias("digest"))
    rows.drop("content").write.parquet(f"{folder}/keys")
    keys = spark.read.parquet(f"{folder}/keys")

    _write_repeated_digests(keys, folder, files_per_batch)
    repeated = small_side(spark.read.schema("digest string").parquet(f"{folder}/repeated/*").distinct())
    hits = rows.join(repeated, "digest")
    (hits.groupBy("digest", "content")
     .agg(F.count(F.lit(1)).alias("size"), F.max("order_id").alias("keep_order"),
          F.max_by("position", "order_id").alias("keep_position"))
     .write.parquet(f"{folder}/classes"))
    classes = spark.read.parquet(f"{folder}/classes")

    found = keys.join(small_side(classes.drop("content")), "digest", "left")
    # Different texts under one digest are told apart by the text itself.
    clashing = classes.groupBy("digest").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1").select("digest")
    if not clashing.isEmpty():
        apart = hits.join(clashing, "digest", "left_semi").join(classes, ["digest", "content"])
        found = found.join(clashing, "digest", "left_anti").unionByName(apart.select(*found.columns))
    size = F.coalesce("size", F.lit(1).cast("long"))
    kept = F.coalesce(F.col("keep_position") == F.col("position"), F.lit(True))
    keep_order = F.coalesce("keep_order", "order_id")
    return found.select(
        F.col("id").alias(id_column),
        F.when(keep_order != LOWEST_ID, keep_order).alias("keep_id"),
        size.alias("group_size"), kept.alias("kept"), F.col("digest").alias("text_digest"), "position")


def drop_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with their columns unchanged."""
    spark = docs.sparkSession
    folder = scratch_path(spark, "exact-dedup-dropped")
    place = free_name(docs, "position")
    rows = numbered(docs, place)
    (duplicate_classes(rows, id_column, text_column, place=place).where(~F.col("kept"))
     .select(F.col("position").alias(place)).write.parquet(folder))
    dropped = small_side(spark.read.parquet(folder))
    return rows.join(dropped, place, "left_anti").select(*[rows[c] for c in docs.columns])


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy that stands for it, over the whole documents table."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return duplicate_classes(docs).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("text_digest").alias("text_sha256"))
