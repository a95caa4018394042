"""Small tables of documents with odd rows, made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Texts with nulls, copies in other letter case, repeats, ties and words of many scripts.
TEXTS = [
    (1, "The river rose."), (2, "the RIVER rose."), (3, None), (4, ""), (5, "   "), (6, "É é ΣαΣ x."),
    (7, "é é ΣαΣ x."), (7, "The river rose."), (None, "The river rose."), (None, None),
    (8, "word " * 3000), (9, "a\x00b"), (10, "12 34!"),
]


def documents(spark: SparkSession, texts: list | None = None) -> DataFrame:
    """The texts as documents, with columns whose names an operator might use itself."""
    rows = [(i, t, "en", "s", 0, 0.5, "x") for i, t in (TEXTS if texts is None else texts)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, position int, score double, Digest string")
