"""Token totals for every context limit from an exact histogram of document lengths."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydroframe.llm.packing import _tokenizer, read_vocabulary


def length_histogram(docs: DataFrame, vocabulary: str, text_column: str = "text") -> DataFrame:
    """One row per length in tokens that some row of ``docs`` has; null and empty texts have none.

    ``documents`` have that ``length``; ``at_least`` are as long or longer; ``tokens_within``
    is the total when every document is cut at ``length``; ``quantile`` is the share of
    documents no longer than it.  An empty input gives no rows.
    """
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series([len(_tokenizer(vocabulary).encode(t or "")) // 4 for t in texts], dtype="int64")

    counted = (docs.select(F.pandas_udf(count, "long")(F.col(text_column)).alias("length"))
               .groupBy("length").agg(F.count(F.lit(1)).alias("documents")))
    longer = Window.orderBy(F.desc("length"))  # one row per distinct length
    shorter = Window.orderBy("length")
    at_least = F.sum("documents").over(longer)
    upto = F.sum("documents").over(shorter)
    return counted.select(
        "length", "documents", at_least.alias("at_least"),
        (F.sum(F.col("length") * F.col("documents")).over(shorter)
         + F.col("length") * (at_least - F.col("documents"))).alias("tokens_within"),
        (upto / (upto + at_least - F.col("documents"))).alias("quantile"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lengths of all documents in tokens, with totals for every context limit."""
    return length_histogram(spark.read.parquet(f"{root}/documents.parquet"), read_vocabulary())
