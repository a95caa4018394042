"""From raw documents to packed training sequences, in five stages.

``STAGES`` names each stage with its function of (spark, docs, folder of the input
tables).  All but the last return the columns of the documents table.  ``run``
writes what each stage keeps to the shared checkpoint folder and reads it again
for the next, so a stage that fails is repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydroframe.llm.decontamination import drop_contaminated
from hydroframe.llm.exact_dedup import drop_duplicates
from hydroframe.llm.language import keep_known_languages
from hydroframe.llm.packing import pack_documents, read_vocabulary
from hydroframe.llm.simhash import keep_one_of_each
from hydroframe.session import scratch_path


def known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Without documents that have no letter or resemble no labelled language."""
    return keep_known_languages(docs)


def without_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of equal texts, the document with the largest id."""
    return drop_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of documents linked by close fingerprints, the one with the smallest id."""
    return keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Without documents that repeat items of the benchmark table."""
    return drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def training_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' token ids, placed in sequences of 2048."""
    return pack_documents(docs, read_vocabulary())


STAGES = [
    ("known_languages", known_languages),
    ("without_copies", without_copies),
    ("without_near_copies", without_near_copies),
    ("without_benchmarks", without_benchmarks),
    ("training_sequences", training_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        folder = scratch_path(spark, name)
        stage(spark, docs, root).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
