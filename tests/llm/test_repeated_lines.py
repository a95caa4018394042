"""Lines shared by many documents against brute force."""

from __future__ import annotations

import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hydroframe.llm import repeated_lines
from conftest import data_dir
from rows import TEXTS, documents

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _key(line: str) -> str:
    return line.strip(" \t\n\v\f\r").translate(LOWER)


def _kept(texts: list, least: int, chars: int = 1) -> list[tuple[int, int, str]]:
    """Lines, dropped lines and remaining text of each text."""
    split = [(text or "").split("\n") for text in texts]
    held = Counter(key for lines in split for key in {_key(line) for line in lines})
    out = []
    for lines in split:
        kept = [line for line in lines if len(_key(line)) < chars or held[_key(line)] < least]
        out.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


ODD = [(20, "All rights reserved\nown one\n all RIGHTS reserved\t"), (21, "ALL RIGHTS RESERVED"), (22, "a\n\nall rights reserved\n"),
       (23, "\n\n\n"), (24, "É\nx"), (25, "é\nx"), (26, "\x1call rights reserved"), (27, "own\r\nx"), (28, "x\n" * 2000 + "last")]


@pytest.mark.parametrize(("least", "chars"), [(3, 1), (2, 0), (3, 2)])
def test_shared_lines_go(spark, least, chars):
    texts = [*TEXTS, *ODD]
    found = repeated_lines.remove_repeated_lines(documents(spark, texts), least_documents=least, least_chars=chars)
    assert found.columns == ["doc_id", "n_lines", "n_dropped", "kept_text"]
    expected = [(i, *kept) for (i, _), kept in zip(texts, _kept([t for _, t in texts], least, chars), strict=True)]
    assert Counter(map(tuple, found.collect())) == Counter(expected)
    assert repeated_lines.remove_repeated_lines(documents(spark).limit(0)).count() == 0


def test_digests_of_the_documents_table(spark):
    found = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in repeated_lines.document_lines(spark, data_dir("sf0.001")).collect()}
    docs = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").select("doc_id", "text").collect()
    kept = _kept([d.text for d in docs], 10)
    digests = spark.createDataFrame([(d.doc_id, text) for d, (_, _, text) in zip(docs, kept, strict=True)], "doc_id long, text string")
    digest = {r.doc_id: r.d for r in digests.select("doc_id", F.sha2("text", 256).alias("d")).collect()}
    assert found == {d.doc_id: (n, dropped, digest[d.doc_id]) for d, (n, dropped, _) in zip(docs, kept, strict=True)}
    assert sum(dropped for _, dropped, _ in kept) > 0


def test_rows_keep_their_lines_when_cores_change(spark):
    # Files are dealt to tasks by the number of cores, which may change between two reads.
    docs = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet")
    expected = sorted(map(str, repeated_lines.remove_repeated_lines(docs).collect()))
    found = repeated_lines.remove_repeated_lines(docs)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert sorted(map(str, found.collect())) == expected
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
