"""Language identification by the nearest of several centroids per language.

A text is a vector of its letter trigrams, hashed into a fixed number of
buckets, weighted by TF-IDF and scaled to length one.  Document frequencies
cover all labelled texts.  The vectors of a bounded sample of each language are
clustered by cosine, so that one language may have several kinds of text.  The
closest centroid names the language.  A text farther from it than nearly all of
the language's own with about as many different trigrams, by a margin, is rejected:
the fewer trigrams a text has, the less it resembles any centroid.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroframe.llm.common import free_name

UNDETERMINED = "und"
BUCKETS = 4096
CHUNK_CHARS = 1 << 20
#: Numbers of different trigrams are told apart by their binary digits.
SIZES = BUCKETS.bit_length() + 1


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def trigram_counts(text: str | None) -> np.ndarray | None:
    """Bucket counts of the trigrams around each letter, lower-cased; None if the text has no letter.

    Any other character counts as a gap.  Long texts are read whole, in chunks.
    """
    if not text:
        return None
    counts = np.zeros(BUCKETS)
    for start in range(0, len(text), CHUNK_CHARS):
        last = start + CHUNK_CHARS >= len(text)
        chunk = " " * (start == 0) + text[max(0, start - 2):start + CHUNK_CHARS].lower() + " " * last
        points = np.frombuffer(chunk.encode("utf-32-le", "surrogatepass"), dtype="<u4")
        letter = _letters()[points]
        points = np.where(letter, points, 0).astype(np.uint32)
        mixed = points[:-2] * np.uint32(0x9E3779B1) + points[1:-1] * np.uint32(0x85EBCA77) + points[2:] * np.uint32(0xC2B2AE3D)
        mixed ^= mixed >> np.uint32(15)
        mixed *= np.uint32(0x27D4EB2F)
        counts += np.bincount((mixed[letter[1:-1]] >> np.uint32(20)).astype(np.intp), minlength=BUCKETS)
    return counts if counts.any() else None


@dataclass(frozen=True)
class LanguageModel:
    """Centroids (one row each), their languages, and the lowest cosine each accepts by size of the text."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    lowest: np.ndarray

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            counts = trigram_counts(text)
            if counts is None or not self.languages:
                out.append((UNDETERMINED, 0.0, True))
                continue
            near = self.centroids @ _weighted(counts, self.idf)
            best = int(near.argmax())
            out.append((self.languages[best], float(np.clip(near[best], 0, 1)), bool(near[best] < self.lowest[best, _size(counts)])))
        return pd.DataFrame(out, columns=["language", "score", "rejected"])


def _size(counts: np.ndarray) -> int:
    return int(np.count_nonzero(counts)).bit_length()


def _weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    vector = np.log1p(counts) * idf
    return vector / max(np.linalg.norm(vector), 1e-12)


def _document_frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per task: in how many texts each bucket occurs; bucket -1 counts the texts."""
    found, texts = np.zeros(BUCKETS, dtype=np.int64), 0
    for batch in batches:
        for text in batch["text"]:
            counts = trigram_counts(text)
            if counts is not None:
                found += counts > 0
                texts += 1
    yield pd.DataFrame({"bucket": np.arange(-1, BUCKETS), "texts": np.concatenate([[texts], found])})


def _clusters(vectors: np.ndarray, clusters: int, steps: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means, begun from typical to unusual vectors; the centroids and each vector's own."""
    unusual = np.argsort(-(vectors @ vectors.mean(axis=0)), kind="stable")
    clusters = min(clusters, len(vectors))
    centres = vectors[unusual[[(2 * k + 1) * len(vectors) // (2 * clusters) for k in range(clusters)]]]
    for _ in range(steps):
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
        own = (vectors @ centres.T).argmax(axis=1)
        centres = np.array([vectors[own == k].sum(axis=0) if (own == k).any() else centres[k]
                            for k in range(len(centres))])
    centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    return centres, (vectors @ centres.T).argmax(axis=1)


def _low_cosines(texts: list[str], centres: np.ndarray, idf: np.ndarray, share: float = 0.01) -> np.ndarray:
    """For each size, the cosine to the closest centroid that all but a small ``share`` of the texts reach.

    Beginnings of the texts count as texts too, so that every size has many.  No size
    asks for more than a larger one does.
    """
    near: list[list[float]] = [[] for _ in range(SIZES)]
    for text in texts:
        for part in [text, *(text[:1 << k] for k in range(1, SIZES) if 1 << k < len(text))]:
            counts = trigram_counts(part)
            if counts is not None:
                near[_size(counts)].append((centres @ _weighted(counts, idf)).max())
    low = np.array([np.quantile(own, share) if own else np.inf for own in near])
    low = np.minimum.accumulate(low[::-1])[::-1]
    return np.where(np.isinf(low), low[np.isfinite(low)].max(initial=0), low)


def fit_languages(labelled: DataFrame, text_column: str = "text", language_column: str = "lang",
                  sample_per_language: int = 500, clusters: int = 4, tolerance: float = 0.5) -> LanguageModel:
    """Learn from the rows of ``labelled`` whose language is not null.

    Document frequencies count every such row.  Centroids come from about
    ``sample_per_language`` rows of each language, picked by a hash of their place
    in the input.  A language accepts texts down to ``tolerance`` times the
    cosine that nearly all texts of like size in its sample have to the closest centroid.  The number of languages, not of rows,
    bounds what reaches the driver.
    """
    rows = labelled.where(F.col(language_column).isNotNull())
    pick = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(1_000_000))
    rows = rows.select(F.col(text_column).alias("text"), F.col(language_column).alias("language"), pick.alias("pick"))
    sizes = {r["language"]: r["count"] for r in rows.groupBy("language").count().collect()}
    empty = np.zeros((0, BUCKETS))
    if not sizes:
        return LanguageModel(np.ones(BUCKETS), empty, [], np.zeros((0, SIZES)))

    counted = (rows.select("text").mapInPandas(_document_frequencies, "bucket int, texts long")
               .groupBy("bucket").agg(F.sum("texts").alias("texts")).toPandas()
               .set_index("bucket")["texts"])
    found = counted.reindex(range(BUCKETS), fill_value=0).to_numpy(dtype=float)
    idf = np.log((1 + counted.get(-1, 0)) / (1 + found)) + 1

    shares = F.create_map(*[F.lit(x) for name, n in sizes.items()
                            for x in (name, int(1_000_000 * min(1.0, sample_per_language / n)) + 1)])

    def cluster(key: tuple, sample: pd.DataFrame) -> pd.DataFrame:
        texts = [(text, c) for text in sample["text"] if (c := trigram_counts(text)) is not None]
        if not texts:
            return pd.DataFrame({"language": [], "place": [], "centroid": [], "lowest": []})
        centres, own = _clusters(np.array([_weighted(c, idf) for _, c in texts]), clusters)
        centres = centres[np.unique(own)]
        lowest = tolerance * _low_cosines([text for text, _ in texts], centres, idf)
        return pd.DataFrame([(key[0], k, centre.tolist(), lowest.tolist()) for k, centre in enumerate(centres)],
                            columns=["language", "place", "centroid", "lowest"])

    fitted = (rows.where(F.col("pick") < shares[F.col("language")]).select("language", "text")
              .groupBy("language").applyInPandas(cluster, "language string, place int, centroid array<double>, lowest array<double>")
              .toPandas().sort_values(["language", "place"]))
    return LanguageModel(idf, np.array(fitted["centroid"].tolist()) if len(fitted) else empty,
                         fitted["language"].tolist(), np.array(fitted["lowest"].tolist()).reshape(-1, SIZES))


def language_of(model: LanguageModel, text: Column) -> Column:
    """A struct of ``language``, ``score`` (cosine, 0 to 1) and ``rejected`` for each whole text.

    Null texts and texts without a letter are ``und`` and rejected.
    """
    def predict(texts: pd.Series) -> pd.DataFrame:
        return model.predict(texts)

    return F.pandas_udf(predict, "language string, score double, rejected boolean")(text)


def keep_known_languages(docs: DataFrame, text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """Drop the rows whose text is in no language that the labelled rows of ``docs`` show."""
    model = fit_languages(docs.select(text_column, language_column), text_column, language_column)
    found = free_name(docs, "language_found")
    return (docs.withColumn(found, language_of(model, F.col(text_column)))
            .where(~F.col(found)["rejected"]).drop(found))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of them.

    Documents whose id has a CRC-32 that leaves remainder 1 when divided by 3
    are held out, so that their labels can measure the accuracy.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = fit_languages(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language_of(model, F.col("text")).alias("found"))
            .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score")))
