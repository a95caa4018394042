"""Removal of documents that repeat benchmark items, by a prefix-filtered join.

An item is cut into windows of consecutive words, as long as an item if that is
short.  A document holds a window only if it holds each of its words, so one word
is all the prefix that the join needs, and the window's rarest word in the corpus
brings the fewest candidates.  Its place in the window bounds where the window may
lie in the document, and there the two are compared word by word.  That happens in
the task that read the document, so texts are never shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydroframe.llm.common import ascii_lower, free_name, numbered, small_side
from hydroframe.session import scratch_path

#: ASCII characters that end a word once A-Z are lower-cased: all but digits and letters.
WORD_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(ascii_lower(text), WORD_BREAKS), "")


def _windows(items: DataFrame, length: int) -> DataFrame:
    """The distinct windows of each item, as arrays of words."""
    start = F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1))))
    return (items.where(F.size("words") > 0).select("item_id", "words", start.alias("start"))
            .select("item_id", F.slice("words", F.col("start"), length).alias("window")).distinct())


def _rarest_words(windows: DataFrame, words: DataFrame) -> DataFrame:
    """Each window with the word of it that the corpus has least often, and that word's place."""
    vocabulary = windows.select(F.explode("window").alias("word")).distinct()
    seen = (words.select(F.explode("words").alias("word")).join(F.broadcast(vocabulary), "word")
            .groupBy("word").agg(F.count(F.lit(1)).alias("seen")))
    placed = windows.select("item_id", "window", F.posexplode("window").alias("place", "word"))
    rank = F.struct(F.coalesce("seen", F.lit(0)).alias("seen"), "word", "place")
    return (placed.join(seen, "word", "left").groupBy("item_id", "window").agg(F.min(rank).alias("rarest"))
            .select("item_id", "window", F.col("rarest.word").alias("rare_word"), F.col("rarest.place").alias("place")))


def _occurrences(words: DataFrame, windows: DataFrame) -> DataFrame:
    """Where windows lie in documents; a document without any keeps one row with nulls."""
    start = F.col("at") - F.col("place")
    same = F.slice("words", F.greatest(start + 1, F.lit(1)), F.size("window")) == F.col("window")
    found = words.select("*", F.posexplode_outer("words").alias("at", "word")).join(
        F.broadcast(windows), (F.col("word") == F.col("rare_word")) & (start >= 0) & same, "left")
    return (found.where(F.col("window").isNotNull() | (F.coalesce("at", F.lit(0)) == 0))
            .select("position", "id", F.size("words").alias("n_words"), "item_id",
                    start.alias("start"), (start + F.size("window")).alias("end")))


def benchmark_overlap(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      window: int = 13, one_in: int = 20, windows_at_once: int = 500_000,
                      place: str | None = None) -> DataFrame:
    """Count for every row of ``docs`` the words that lie in a window of some item.

    ``items`` has ``item_id`` and ``text``.  Words are runs of digits, letters and
    non-ASCII characters with A-Z lower-cased.  Null and empty texts have no words
    and no hits; rows that repeat an id are counted on their own; an item without
    id makes hits but is not listed.  A document is contaminated when it has a hit
    and at least one word in ``one_in`` is one.

    The items' windows are sent to every task, at most ``windows_at_once`` of them;
    with more, the corpus is searched once for each such block.

    Returns one row per input row: the id, ``n_words``, ``n_hit``, ``item_ids``
    (sorted as strings), ``contaminated`` and ``position`` (what tells the row
    apart: the column ``place``, if ``docs`` has one).
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "benchmark-windows")
    place = place or free_name(docs, "position")
    docs = docs if place in docs.columns else numbered(docs, place)
    words = docs.select(F.col(place).alias("position"), F.col(id_column).alias("id"),
                        words_of(F.col(text_column)).alias("words"))
    _windows(items.select("item_id", words_of(F.col("text")).alias("words")), window).write.parquet(f"{folder}/all")
    windows = spark.read.parquet(f"{folder}/all")

    blocks = max(1, -(-windows.count() // windows_at_once))
    found = []
    for block in range(blocks):
        own = windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
        _rarest_words(own, words).write.parquet(f"{folder}/{block}")
        found.append(_occurrences(words, spark.read.parquet(f"{folder}/{block}")))
    hits = reduce(DataFrame.unionByName, found)

    earlier = Window.partitionBy("position", "id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest(F.col("start"), F.coalesce(F.max("end").over(earlier), F.lit(0)))
    counted = (hits.withColumn("new", F.greatest(F.col("end") - covered, F.lit(0)))
               .groupBy("position", "id")
               .agg(F.max("n_words").cast("long").alias("n_words"),
                    F.coalesce(F.sum("new"), F.lit(0)).alias("n_hit"),
                    F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")))
    contaminated = (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words"))
    return counted.select(F.col("id").alias(id_column), "n_words", "n_hit", "item_ids",
                          contaminated.alias("contaminated"), "position")


def drop_contaminated(docs: DataFrame, items: DataFrame, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that are not contaminated by ``items``."""
    spark = docs.sparkSession
    folder = scratch_path(spark, "contaminated")
    place = free_name(docs, "position")
    rows = numbered(docs, place)
    (benchmark_overlap(rows, items, id_column, text_column, place=place).where("contaminated")
     .select(F.col("position").alias(place)).write.parquet(folder))
    return (rows.join(small_side(spark.read.parquet(folder)), place, "left_anti")
            .select(*[rows[c] for c in docs.columns]))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document lies in 13-word windows of benchmark items."""
    found = benchmark_overlap(spark.read.parquet(f"{root}/documents.parquet"),
                              spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), "contaminated")
