"""Exact and near duplicates against brute force."""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from hydroframe.llm import exact_dedup, simhash
from hydroframe.llm.components import components
from rows import TEXTS, documents

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _roots(count: int, links) -> list[int]:
    parent = list(range(count))

    def root(x: int) -> int:
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return [root(i) for i in range(count)]


@pytest.mark.parametrize("digest", [exact_dedup.sha256_hex, lambda text: F.substring(F.sha2(text, 256), 1, 1)],
                         ids=["sha256", "colliding"])
def test_classes_of_equal_texts(spark, digest):
    found = exact_dedup.duplicate_classes(documents(spark), digest=digest).collect()
    groups: dict[str, list] = {}
    for doc_id, text in TEXTS:
        groups.setdefault((text or "").translate(LOWER), []).append(doc_id)
    expected = sorted((str(i), str(max((x for x in own if x is not None), default=None)), len(own))
                      for own in groups.values() for i in own)
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size) for r in found) == expected
    assert sum(r.kept for r in found) == len(groups)
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_dropping_copies_keeps_columns_and_one_row_each(spark):
    docs = documents(spark)
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.schema == docs.schema
    texts = [(r.text or "").translate(LOWER) for r in kept.collect()]
    assert sorted(texts) == sorted({(t or "").translate(LOWER) for _, t in TEXTS})
    assert exact_dedup.drop_duplicates(docs.limit(0)).count() == 0


def test_state_in_several_batches_gives_the_same(spark):
    docs = documents(spark).repartition(5)
    columns = ["doc_id", "keep_id", "group_size"]
    one, many = (sorted(map(str, exact_dedup.duplicate_classes(docs, files_per_batch=n).select(columns).collect()))
                 for n in (100, 1))
    assert one == many


def _fingerprint(text: str) -> int:
    words = [w for w in "".join(" " if c in " \t\n\v\f\r" else c for c in text.translate(LOWER)).split(" ") if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints(spark):
    for _, text in [*TEXTS, (0, "one two three four"), (0, "one two\tthree four\x1cfive six one two three four")]:
        assert simhash.fingerprint(text) % 2**64 == _fingerprint(text or "")


def test_near_duplicate_groups(spark):
    base = " ".join(f"word{i}" for i in range(400))
    texts = [*TEXTS, *((100 + i, base.replace(f"word{40 * i + 7} ", "")) for i in range(9)), (200, base[::-1])]
    found = simhash.near_duplicate_classes(documents(spark, texts)).orderBy("position").collect()
    prints = [r.fingerprint % 2**64 for r in found]
    roots = _roots(len(found), ((i, j) for i in range(len(found)) for j in range(i)
                                if (prints[i] ^ prints[j]).bit_count() <= 4))
    for i, row in enumerate(found):
        ids = [r.doc_id for r, root in zip(found, roots, strict=True) if root == roots[i] and r.doc_id is not None]
        assert row.component_id == min(ids, default=None)
    docs = documents(spark, texts)
    kept = simhash.keep_one_of_each(docs)
    assert kept.schema == docs.schema
    assert kept.count() == len(set(roots))
    assert simhash.keep_one_of_each(docs.limit(0)).count() == 0


def test_tree_search_connects_all_close_fingerprints(spark):
    rng = np.random.default_rng(5)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 7), replace=False)) for _ in range(1500)],
                     dtype=np.uint64)
    centre = rng.integers(0, 2**64, dtype=np.uint64)
    points = np.unique(np.concatenate([rng.integers(0, 2**64, 2000, dtype=np.uint64), centre ^ flips]))
    links = simhash.close_links(spark.createDataFrame(pd.DataFrame({"fingerprint": points.view(np.int64)})),
                                shard_size=300).toPandas()
    place = {p: i for i, p in enumerate(points.view(np.int64).tolist())}
    found = [(place[a], place[b]) for a, b in links.itertuples(index=False)]
    assert all((int(points[a]) ^ int(points[b])).bit_count() <= 64 for a, b in found)
    close = np.argwhere(np.triu(np.bitwise_count(points[:, None] ^ points[None, :]) <= 4, 1)).tolist()
    assert _roots(len(points), found) == _roots(len(points), close)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1300)] + [(5, 5)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**dict.fromkeys(range(201), 0), **dict.fromkeys(range(1000, 1300), 1000)}
    assert len(found) == 501


def test_rows_keep_their_identity_when_cores_change(spark, tmp_path):
    # Files are dealt to tasks by the number of cores, which may change between two reads of one query.
    texts = [(i, f"text {i % 90} {'w' * (i % 7)}") for i in range(400)]
    documents(spark, texts).repartition(12).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    for rows in (docs, docs.where("doc_id >= 0")):
        kept = exact_dedup.drop_duplicates(rows)
        before = spark.conf.get("spark.sql.files.maxPartitionBytes")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
        try:
            found = [r.text for r in kept.collect()]
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        assert sorted(found) == sorted({text for _, text in texts})
