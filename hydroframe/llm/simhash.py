"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint holds, for each of 64 bits, whether more than half of a text's
word shingles have it in their hash.  Two documents are linked when their
fingerprints differ in few bits, and groups are what links connect.

Close fingerprints are found in vantage-point trees.  A node splits fingerprints
by their distance from one of them; by the triangle inequality, a search within
some radius needs the other side only near the border.  In 64 bits most distances
are alike and nearly every search would cross.  The bits are therefore cut into
segments with a tree each: fingerprints that differ in at most 4 bits differ in
at most 1 bit of one of three segments, and a search of radius 1 crosses far less.

The top of each tree comes from a bounded sample and cuts the fingerprints into
shards.  Every fingerprint lives in one shard per segment and also visits those
across a near border.  A task carries the tree on inside its shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroframe.llm.common import free_name, numbered, small_side
from hydroframe.llm.components import components
from hydroframe.session import scratch_path

HASH_SEED = 42
ALL_BITS = (1 << 64) - 1
BLOCK = 512


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The signed 64-bit SimHash of a text; zero if it has no words.

    A-Z are lower-cased, words end at ASCII white space, and a text shorter than
    a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = (zip(*(words[i:] for i in range(shingle_words)), strict=False)
                if len(words) > shingle_words else [words])
    hashes = np.frombuffer(b"".join([xxhash.xxh64_digest(b" ".join(s), HASH_SEED) for s in shingles]), dtype=np.uint8)
    hashes = hashes.reshape(-1, 8)
    ones = sum(np.unpackbits(hashes[i:i + 65536], axis=1).sum(axis=0, dtype=np.int64)
               for i in range(0, len(hashes), 65536))
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


@dataclass(frozen=True)
class Metric:
    """Hamming distance over the bits of ``mask``, and how far a search reaches."""

    mask: int
    radius: int

    def distances(self, points: np.ndarray, vantage: np.uint64) -> np.ndarray:
        return np.bitwise_count((points ^ vantage) & np.uint64(self.mask))


@dataclass(frozen=True)
class Split:
    """Points within ``border`` of ``vantage`` lie inside, the others outside."""

    metric: Metric
    vantage: np.uint64
    border: int

    def sides(self, points: np.ndarray, visiting: bool) -> tuple[np.ndarray, np.ndarray]:
        """Which points belong inside and outside; a visitor may need both."""
        far = self.metric.distances(points, self.vantage).astype(int)
        reach = self.metric.radius if visiting else 0
        return far <= self.border + reach, far > self.border - reach


def segments(max_bits: int, count: int = 3) -> list[Metric]:
    """``count`` runs of bits; close fingerprints are within the radius in one of them."""
    edges = [64 * i // count for i in range(count + 1)]
    return [Metric((1 << high) - (1 << low), max_bits // count) for low, high in zip(edges, edges[1:], strict=False)]


def best_split(homes: np.ndarray, visitors: np.ndarray, metrics: list[Metric]) -> Split | None:
    """The split that saves most comparisons of homes with visitors; None if none saves a fifth."""
    if not len(homes):
        return None
    some_homes, some_visitors = (p[::max(1, len(p) // 2000)] for p in (homes, visitors))
    least, best = 0.8 * len(some_homes) * len(some_visitors), None
    for vantage in some_homes[::max(1, len(some_homes) // 4)]:
        for metric in metrics:
            reach = metric.radius
            inside, visits = (np.cumsum(np.bincount(metric.distances(p, vantage), minlength=65))
                              for p in (some_homes, some_visitors))
            into = np.concatenate([visits[reach:], np.repeat(visits[-1], reach)])
            short = np.concatenate([np.zeros(reach, dtype=int), visits[:len(visits) - reach]])
            cost = inside * into + (inside[-1] - inside) * (visits[-1] - short)
            if cost.min() < least:
                least, best = cost.min(), Split(metric, vantage, int(cost.argmin()))
    return best


def _near(some: np.ndarray, others: np.ndarray, max_bits: int) -> np.ndarray:
    return np.bitwise_count(some[:, None] ^ others[None, :]) <= max_bits


def _groups(points: np.ndarray, max_bits: int) -> list[np.ndarray]:
    """Points that links connect, one array per group.

    A group takes its points out of the search as soon as one link reaches them,
    so a dense group of many near copies costs few comparisons.
    """
    found, rest = [], points
    while len(rest):
        block = rest[:BLOCK]
        linked = _near(block, rest, max_bits).sum(axis=1) > 1
        found += [block[i:i + 1] for i in np.flatnonzero(~linked)]
        rest = np.concatenate([block[linked], rest[BLOCK:]])
        for seed in block[linked]:
            if not (rest[:BLOCK] == seed).any():
                continue
            rest = rest[rest != seed]
            group, open_ = [np.array([seed])], np.array([seed])
            while len(open_) and len(rest):
                near = _near(open_[:BLOCK], rest, max_bits).any(axis=0)
                group.append(rest[near])
                open_, rest = np.concatenate([open_[BLOCK:], rest[near]]), rest[~near]
            found.append(np.concatenate(group))
    return found


def _leaf_links(homes: np.ndarray, visitors: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Enough links to connect all that is close among homes, and between homes and visitors."""
    single = []
    for group in _groups(homes, max_bits):
        if len(group) == 1:
            single.append(group)
            continue
        yield np.repeat(group[0], len(group) - 1), group[1:]
        rest = visitors
        for i in range(0, len(group), BLOCK):  # one link to the group is enough for a visitor
            near = _near(group[i:i + BLOCK], rest, max_bits).any(axis=0)
            yield np.repeat(group[0], near.sum()), rest[near]
            rest = rest[~near]
    alone = np.concatenate(single) if single else homes[:0]
    for i in range(0, len(alone), BLOCK):
        for j in range(0, len(visitors), 64 * BLOCK):
            a, b = np.nonzero(_near(alone[i:i + BLOCK], visitors[j:j + 64 * BLOCK], max_bits))
            yield alone[i + a], visitors[j + b]


def shard_links(homes: np.ndarray, visitors: np.ndarray, metrics: list[Metric], max_bits: int,
                leaf: int = 256) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search one shard: split on while it pays, then compare."""
    waiting = [(homes, visitors)]
    while waiting:
        homes, visitors = waiting.pop()
        split = best_split(homes, np.concatenate([homes, visitors]), metrics) if len(homes) > leaf else None
        if split is None:
            yield from _leaf_links(homes, visitors, max_bits)
            continue
        lives, visits, calls = split.sides(homes, False), split.sides(homes, True), split.sides(visitors, True)
        for side in (0, 1):
            across = homes[visits[side] & ~lives[side]]
            waiting.append((homes[lives[side]], np.concatenate([visitors[calls[side]], across])))


#: A split with the trees inside and outside it; a leaf is None.
Tree = tuple | None


def grow_tree(sample: np.ndarray, metric: Metric, smallest: int) -> Tree:
    """The top of a vantage-point tree over a sample; a leaf is None."""
    split = best_split(sample, sample, [metric]) if len(sample) > smallest else None
    if split is None:
        return None
    inside, outside = split.sides(sample, False)
    return split, grow_tree(sample[inside], metric, smallest), grow_tree(sample[outside], metric, smallest)


def _shards(tree: Tree, points: np.ndarray, home: np.ndarray, name: str) -> Iterator[pd.DataFrame]:
    """The shards that each point lives in or visits."""
    if tree is None:
        yield pd.DataFrame({"shard": name, "fingerprint": points.view(np.int64), "home": home})
        return
    split, *branches = tree
    lives, visits = split.sides(points, False), split.sides(points, True)
    for side, branch in enumerate(branches):
        yield from _shards(branch, points[visits[side]], (home & lives[side])[visits[side]], f"{name}{side}")


def close_links(distinct: DataFrame, max_bits: int = 4, shard_size: int = 30_000,
                sample_size: int = 8192) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_bits`` of each other.

    ``distinct`` has one long column ``fingerprint`` without repeats.  Not every
    close pair is returned, but every close pair is connected.  About
    ``sample_size`` fingerprints reach the driver to place the shards' borders.
    """
    total = distinct.count()
    share = min(1.0, sample_size / max(total, 1))
    sample = np.array([r[0] for r in distinct.where(
        F.pmod(F.xxhash64("fingerprint"), F.lit(1_000_000)) < int(1_000_000 * share) + 1).collect()],
        dtype=np.int64).view(np.uint64)
    metrics = segments(max_bits)
    smallest = max(16, int(shard_size * len(sample) / max(total, 1)))
    trees = [grow_tree(np.sort(sample), metric, smallest) for metric in metrics]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = batch["fingerprint"].to_numpy(dtype=np.int64).view(np.uint64)
            for number, tree in enumerate(trees):
                yield from _shards(tree, points, np.ones(len(points), dtype=bool), f"{number}:")

    def link(key: tuple, shard: pd.DataFrame) -> pd.DataFrame:
        points, home = shard["fingerprint"].to_numpy(dtype=np.int64).view(np.uint64), shard["home"].to_numpy(dtype=bool)
        own = metrics[int(key[0].split(":")[0])]
        pairs = list(shard_links(points[home], points[~home], [own, Metric(ALL_BITS, max_bits)], max_bits))
        a, b = (np.concatenate([p[i] for p in pairs] or [points[:0]]).view(np.int64) for i in (0, 1))
        return pd.DataFrame({"a": a, "b": b})

    return (distinct.select("fingerprint").mapInPandas(place, "shard string, fingerprint long, home boolean")
            .groupBy("shard").applyInPandas(link, "a long, b long"))


def near_duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           shingle_words: int = 4, max_bits: int = 4, place: str | None = None) -> DataFrame:
    """Fingerprint every row of ``docs`` and find the group that links connect it to.

    Null texts and texts without words have fingerprint zero, which is linked
    like any other.  Rows with equal fingerprints are always in one group.  Other
    columns of ``docs`` are not looked at, and an empty input gives no rows.
    ``place`` names a column that tells rows apart, if ``docs`` has one.

    Returns one row per input row: the id, ``fingerprint`` (long),
    ``component_id`` (the group's smallest id; null only if it has none),
    ``component`` (a fingerprint that names the group) and ``position`` (what
    tells the row apart).
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "simhash")
    place = place or free_name(docs, "position")
    docs = docs if place in docs.columns else numbered(docs, place)

    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    (docs.select(F.col(id_column).alias("id"), F.col(place).alias("position"),
                 F.pandas_udf(compute, "long")(F.col(text_column)).alias("fingerprint"))
     .write.parquet(f"{folder}/fingerprints"))
    prints = spark.read.parquet(f"{folder}/fingerprints")
    prints.groupBy("fingerprint").agg(F.min("id").alias("id")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")

    linked = components(close_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(linked, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    smallest = grouped.groupBy("component").agg(F.min("id").alias("component_id"))
    named = grouped.drop("id").join(smallest, "component")
    return (prints.join(named, "fingerprint")
            .select(F.col("id").alias(id_column), "fingerprint", "component_id", "component", "position"))


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the one with the smallest id."""
    spark = docs.sparkSession
    folder = scratch_path(spark, "simhash-dropped")
    place = free_name(docs, "position")
    rows = numbered(docs, place)
    near_duplicate_classes(rows, id_column, text_column, shingle_words, max_bits, place).write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    order = F.coalesce(F.col(id_column), F.lit(2**63 - 1))
    stays = classes.groupBy("component").agg(F.min_by("position", order).alias("stays"))
    (classes.join(stays, "component").where("position <> stays").select(F.col("position").alias(place))
     .write.parquet(f"{folder}/dropped"))
    dropped = small_side(spark.read.parquet(f"{folder}/dropped"))
    return rows.join(dropped, place, "left_anti").select(*[rows[c] for c in docs.columns])


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicate_classes(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
