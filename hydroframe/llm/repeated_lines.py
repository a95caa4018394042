"""Removal of lines that many documents share: licences, menus, disclaimers.

Every line is reduced to a digest of its key.  The digests are range-partitioned and
sorted by document and line, so that one run through them meets each line's first
occurrence in every document and counts the documents.  A line held by a third of all
documents is dealt out by document too, and only its counts come together.  What
comes back to a document is a bitmap of the lines it keeps, stored as runs, and no text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydroframe.llm.common import ascii_lower, free_name, numbered, small_side
from hydroframe.session import scratch_path

#: Characters that don't count at either end of a line.
BLANKS = " \t\n\v\f\r"
#: Runs of kept lines that may be sent to every task at once.
MOST_RUNS = 2_000_000


def lines_of(text: Column) -> Column:
    """The lines between line feeds; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _shared_lines(lines: DataFrame, least_documents: int) -> DataFrame:
    """Digests found in at least so many documents."""
    shares = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = (lines.withColumn("share", F.pmod(F.xxhash64("place"), F.lit(shares)))
             .repartitionByRange("digest", "share"))
    in_order = Window.partitionBy("digest", "share").orderBy("place", "line")
    first = F.row_number().over(in_order) == 1
    next_document = F.col("place") != F.lag("place").over(in_order)
    return (dealt.select("digest", (first | next_document).alias("first"))
            .groupBy("digest").agg(F.count_if("first").alias("documents"))
            .where(F.col("documents") >= least_documents).select("digest"))


def kept_runs(docs: DataFrame, place: str, text_column: str = "text",
              least_documents: int = 10, least_chars: int = 1) -> DataFrame:
    """``place`` and ``keep`` of each row of ``docs`` that loses a line.

    ``keep`` is the row's bitmap of kept lines in compressed form: runs with the number
    of their ``first`` line (from 0) and the line that ``ends`` them.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "line-digests")
    (docs.select(F.col(place).alias("place"), F.posexplode(lines_of(F.col(text_column))).alias("line", "content"))
     .select("place", "line", ascii_lower(F.btrim("content", F.lit(BLANKS))).alias("key"))
     .where(F.length("key") >= least_chars)
     .select("place", "line", F.unhex(F.sha2("key", 256)).alias("digest")).write.parquet(f"{folder}/lines"))
    lines = spark.read.parquet(f"{folder}/lines")
    _shared_lines(lines, least_documents).write.parquet(f"{folder}/shared")
    shared = small_side(spark.read.parquet(f"{folder}/shared"))

    dropped = (lines.join(shared, "digest").groupBy("place")
               .agg(F.array_sort(F.collect_list("line")).alias("dropped")))
    runs = F.arrays_zip(F.concat(F.array(F.lit(0)), F.transform("dropped", lambda line: line + 1)).alias("first"),
                        F.concat("dropped", F.array(F.lit(2**31 - 1))).alias("ends"))
    dropped.select("place", F.filter(runs, lambda run: run["first"] < run["ends"]).alias("keep")).write.parquet(f"{folder}/keep")
    return spark.read.parquet(f"{folder}/keep")


def remove_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          least_documents: int = 10, least_chars: int = 1) -> DataFrame:
    """Remove the lines that at least ``least_documents`` rows of ``docs`` share, everywhere.

    Lines are the same when they agree without blanks at both ends and with A-Z
    lower-cased; those of fewer than ``least_chars`` characters always stay.  A line that one
    row repeats counts once for it.  A null text is an empty one; repeated rows are rows like
    others.  An empty input gives no rows, and other columns of ``docs`` are not looked at.

    Returns one row per input row: the id, ``n_lines`` before and ``n_dropped``, and the
    ``kept_text`` with its lines unchanged.
    """
    place = free_name(docs, "place")
    docs = numbered(docs, place)
    keep = kept_runs(docs, place, text_column, least_documents, least_chars)
    if (keep.agg(F.sum(F.size("keep") + 1)).first()[0] or 0) <= MOST_RUNS:
        keep = F.broadcast(keep)
    rows = docs.select(F.col(place).alias("place"), F.col(id_column).alias("id"), lines_of(F.col(text_column)).alias("lines"))
    kept = F.flatten(F.transform("keep", lambda run: F.slice(
        "lines", run["first"] + 1, F.least(run["ends"], F.size("lines")) - run["first"])))
    rows = rows.join(keep, "place", "left").select(
        "id", F.size("lines").cast("long").alias("n_lines"),
        F.when(F.col("keep").isNull(), F.col("lines")).otherwise(kept).alias("kept"))
    return rows.select(F.col("id").alias(id_column), "n_lines", (F.col("n_lines") - F.size("kept")).alias("n_dropped"),
                       F.array_join("kept", "\n").alias("kept_text"))


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines that each document has and loses, and a digest of what it keeps."""
    kept = remove_repeated_lines(spark.read.parquet(f"{root}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
