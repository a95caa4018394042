"""Phrases whose words belong together, by exact counts over the whole corpus.

Words are ranked by frequency and become numbers, small ones for frequent words.  Pairs
of neighbouring numbers then fall into square tiles of a large table.  Tiles of frequent
words are dense and counted by direct address; pairs in all other tiles are few, and are
sorted and counted as coordinates.  The frequent pairs are ranked in turn and become the
symbols of the next round: two pairs that overlap in a word make a phrase of three words,
and so on.  Each task adds up what it reads before Spark adds up the tasks.

A task knows the numbers of ``ranked`` phrases at most.  Phrases with rarer parts that may
still be frequent enough, which a bitmap of fixed size tells, are counted as text.
"""

from __future__ import annotations

import string
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydroframe.session import scratch_path

#: Ends a piece of text: no phrase goes across.
STOP = b"."
#: Lower-cases A-Z, and makes every mark that ends a piece a stop and every tab a space.
SIMPLE = bytes.maketrans(string.ascii_uppercase.encode() + b",;:!?\n\v\f\r\t", string.ascii_lowercase.encode() + STOP * 9 + b" ")
#: Bytes of text that are worked on at once, pairs counted together, and words counted before they are passed on.
CHUNK_BYTES, CHUNK_PAIRS, CHUNK_WORDS = 2_000_000, 2_000_000, 250_000
#: Edge of a tile, tiles along the side of the table that may be dense, and pairs that make one dense.
TILE, DENSE_TILES, DENSE_FROM = 1024, 8, 65_536
#: Bits that mark rarer phrases.
MARKS = 2**26
#: What stands in place of a number: no frequent phrase, or one that is known by its text only.
NONE, RARE = -1, -2


@dataclass
class Symbols:
    """What a task knows of the frequent phrases of one length: numbers of words by language, or of longer phrases by pair."""

    words: pa.Table  #: lang, phrase and number of single words
    pairs: np.ndarray  #: sorted
    ranks: np.ndarray  #: the number of each pair
    marks: np.ndarray | None  #: bitmap of all frequent phrases, if some have no number


def _mark(lang: str, phrase: bytes) -> int:
    return zlib.crc32(lang.encode() + b"\0" + phrase) % MARKS


def _texts(batches: Iterator[pa.RecordBatch], overlap: int) -> Iterator[tuple[str, list[bytes]]]:
    """Words and stops by language, in runs of bounded length that share ``overlap`` words with the next."""
    for batch in batches:
        by_lang: dict[str, list[bytes]] = {}
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(), strict=True):
            by_lang.setdefault(lang, []).append(text)
        for lang, texts in by_lang.items():
            whole, at, last = STOP.join(texts).translate(SIMPLE), 0, []
            while at < len(whole):
                end = whole.find(b" ", at + CHUNK_BYTES)
                end = len(whole) if end < 0 else end
                words = last + whole[at:end].replace(STOP, b" . ").split()
                yield lang, words
                last, at = words[-overlap:] if overlap else [], end


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def passed_on() -> pa.RecordBatch:
        counts_of = list(counts.items())
        counts.clear()
        return pa.RecordBatch.from_pydict({"lang": pa.array([k[0] for k, _ in counts_of], pa.string()),
                                           "phrase": pa.array([k[1] for k, _ in counts_of], pa.binary()).cast(pa.string()),
                                           "n": pa.array([n for _, n in counts_of], pa.int64())})

    for lang, words in _texts(batches, 0):
        for word, n in Counter(words).items():
            if word != STOP:
                counts[lang, word] += n
        if len(counts) > CHUNK_WORDS:
            yield passed_on()
    yield passed_on()


def pair_counts(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs, as ``left << 32 | right``, and how often each occurs."""
    keys, counts = [], []
    inner = (left < TILE * DENSE_TILES) & (right < TILE * DENSE_TILES)
    tile = np.where(inner, left // TILE * DENSE_TILES + right // TILE, DENSE_TILES**2)
    for number in np.flatnonzero(np.bincount(tile, minlength=DENSE_TILES**2 + 1)[:-1] >= DENSE_FROM):
        own = tile == number
        cells = np.bincount(left[own] % TILE * TILE + right[own] % TILE, minlength=TILE * TILE)
        held = np.flatnonzero(cells)
        row, column = np.divmod(held, TILE)
        keys.append((row + number // DENSE_TILES * TILE) << 32 | (column + number % DENSE_TILES * TILE))
        counts.append(cells[held])
        tile[own] = -1
    sparse = np.sort((left << 32 | right)[tile >= 0])
    starts = np.flatnonzero(np.concatenate([[True], sparse[1:] != sparse[:-1]])[:len(sparse)])
    return np.concatenate([*keys, sparse[starts]]), np.concatenate([*counts, np.diff(np.append(starts, len(sparse)))])


def _by_language(table: pa.Table) -> dict[str, dict[bytes, int]]:
    words: dict[str, dict[bytes, int]] = {}
    for batch in table.to_batches():
        columns = (batch["lang"], batch["phrase"].cast(pa.binary()), batch["number"])
        for lang, phrase, number in zip(*(c.to_pylist() for c in columns), strict=True):
            words.setdefault(lang, {})[phrase] = number
    return words


def _numbered(lang: str, words: list[bytes], own: dict[bytes, int], levels: list[Symbols]) -> np.ndarray:
    """The number of the phrase that begins at each word and is as long as there are levels."""
    def mark_rarer(numbers: np.ndarray, possible: np.ndarray, length: int) -> None:
        marks = levels[length - 1].marks
        if marks is not None:
            for at in np.flatnonzero((numbers == NONE) & possible).tolist():
                bit = _mark(lang, b" ".join(words[at:at + length]))
                if marks[bit >> 3] >> (bit & 7) & 1:
                    numbers[at] = RARE

    numbers = np.fromiter(map(own.get, words, repeat(NONE)), np.int64, len(words))
    if levels[0].marks is not None:
        mark_rarer(numbers, np.fromiter((w != STOP for w in words), bool, len(words)), 1)
    for length, level in enumerate(levels[1:], 2):
        left, right = numbers[:-1], numbers[1:]
        keys = np.where((left >= 0) & (right >= 0), left << 32 | right, -1)
        at = np.searchsorted(level.pairs[:-1], keys)
        numbers = np.where(level.pairs[at] == keys, level.ranks[at], NONE) if len(level.pairs) else np.full(len(keys), NONE)
        mark_rarer(numbers, (left != NONE) & (right != NONE), length)
    return numbers


def _phrase_counter(levels: list[Broadcast]):
    """Counts phrases one word longer than those of the last level, by numbers or by text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [level.value for level in levels]
        own = _by_language(known[0].words)
        waiting: list[tuple[np.ndarray, np.ndarray]] = []
        texts: Counter = Counter()

        def passed_on() -> pa.RecordBatch:
            left, right = (np.concatenate([w[i] for w in waiting] or [np.zeros(0, np.int64)]) for i in (0, 1))
            keys, counts = pair_counts(left, right)
            words, blank = list(texts.items()), len(keys)
            waiting.clear()
            texts.clear()
            return pa.RecordBatch.from_pydict({
                "pair": pa.concat_arrays([pa.array(keys, pa.int64()), pa.nulls(len(words), pa.int64())]),
                "lang": pa.concat_arrays([pa.nulls(blank, pa.string()), pa.array([k[0] for k, _ in words], pa.string())]),
                "phrase": pa.concat_arrays([pa.nulls(blank, pa.string()), pa.array([k[1] for k, _ in words], pa.binary()).cast(pa.string())]),
                "n": pa.array(np.concatenate([counts, [n for _, n in words]]).astype(np.int64))})

        for lang, words in _texts(batches, len(levels)):
            numbers = _numbered(lang, words, own.get(lang, {}), known)
            left, right = numbers[:-1], numbers[1:]
            both = (left >= 0) & (right >= 0)
            waiting.append((left[both], right[both]))
            for at in np.flatnonzero(~both & (left != NONE) & (right != NONE)).tolist():
                texts[lang, b" ".join(words[at:at + len(levels) + 1])] += 1
            if sum(len(w[0]) for w in waiting) > CHUNK_PAIRS or len(texts) > CHUNK_WORDS:
                yield passed_on()
        yield passed_on()
    return count


def _rank(counts: DataFrame, ranked: int, folder: str) -> tuple[Symbols, DataFrame]:
    """Number the most frequent phrases of a length; what tasks need of them, and their numbers as a table.

    Longer phrases have a ``pair``, the numbers of their two parts, or are known by text only.
    """
    spark = counts.sparkSession
    by_rank = [F.desc("n"), F.asc("lang"), F.asc("phrase")]
    longer = "pair" in counts.columns
    best = (counts.where("pair IS NOT NULL") if longer else counts).orderBy(*by_rank).limit(ranked)
    best.withColumn("number", F.row_number().over(Window.orderBy(*by_rank)) - 1).write.parquet(folder)
    names = spark.read.parquet(folder)
    top = names.select("number", *(["pair"] if longer else ["lang", "phrase"])).toArrow()  # no more than ``ranked`` rows
    pairs = ranks = np.zeros(0, np.int64)
    if longer:
        pairs, ranks = (top[c].to_numpy().astype(np.int64) for c in ("pair", "number"))
        order = np.argsort(pairs)
        pairs, ranks = pairs[order], ranks[order]
    return Symbols(top.slice(0, 0) if longer else top, pairs, ranks, _marks(counts) if counts.count() > len(top) else None), names


def _marks(counts: DataFrame) -> np.ndarray:
    """A bitmap with the marks of all phrases; a mark that others share only has a phrase counted in vain."""
    bit = (F.crc32(F.concat("lang", F.lit("\0"), "phrase").cast("binary")) % MARKS).alias("bit")
    parts = (counts.select(bit).groupBy(F.expr("bit div 32768").alias("part"))
             .agg(F.expr("bitmap_construct_agg(bit % 32768)").alias("bits")))
    marks = np.zeros(MARKS // 8, np.uint8)
    for row in parts.toLocalIterator():  # as large as the bitmap, whatever the corpus
        marks[row.part * 4096:(row.part + 1) * 4096] = np.frombuffer(row.bits, np.uint8)
    return marks


def phrase_counts(texts: DataFrame, longest: int = 3, least: int = 10, ranked: int = 2**20) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words that occur at least ``least`` times in their language, and all words of each.

    ``texts`` has ``lang`` and ``text``, without nulls.  Returns (lang, length, phrase, n) and (lang, words).
    """
    spark = texts.sparkSession
    folder = scratch_path(spark, "phrases")
    texts = texts.select("lang", "text")
    (texts.mapInArrow(_count_words, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
     .write.parquet(f"{folder}/words"))
    words = spark.read.parquet(f"{folder}/words")
    counts, levels = words.where(F.col("n") >= least), []
    every = counts.select("lang", F.lit(1).alias("length"), "phrase", "n")
    for length in range(2, longest + 1):
        symbols, names = _rank(counts, ranked, f"{folder}/names-{length - 1}")
        levels.append(spark.sparkContext.broadcast(symbols))
        (texts.mapInArrow(_phrase_counter(levels), "pair long, lang string, phrase string, n long")
         .groupBy("pair", "lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least).write.parquet(f"{folder}/found-{length}"))
        found = spark.read.parquet(f"{folder}/found-{length}")
        # Numbers become text again: all of the first part and the last word of the second.
        first = names.select(F.col("number").alias("a"), F.col("lang").alias("of"), F.col("phrase").alias("begin"))
        second = names.select(F.col("number").alias("b"), F.substring_index("phrase", " ", -1).alias("word"))
        (found.where("pair IS NOT NULL").join(first, F.shiftright("pair", 32) == F.col("a"))
         .join(second, F.col("pair").bitwiseAND(F.lit(2**32 - 1)) == F.col("b"))
         .select("pair", F.col("of").alias("lang"), F.concat_ws(" ", "begin", "word").alias("phrase"), "n")
         .unionByName(found.where("pair IS NULL")).write.parquet(f"{folder}/counts-{length}"))
        counts = spark.read.parquet(f"{folder}/counts-{length}")
        every = every.unionByName(counts.select("lang", F.lit(length).alias("length"), "phrase", "n"))
    return every, words.groupBy("lang").agg(F.sum("n").alias("words"))


def collocations(docs: DataFrame, lang_column: str = "lang", text_column: str = "text", longest: int = 3, least: int = 10,
                 covered: int = 50, best: int = 2000, ranked: int = 2**20) -> DataFrame:
    """The ``best`` phrases of two to ``longest`` words in each language of ``docs``, the closest bound first.

    A phrase of ``a`` occurrences is as bound as its weakest cut: for parts that occur ``l`` and ``r``
    times the ``score`` is the whole of 1,000,000 a² / (l r), at most a million.  Of equally weak
    cuts the first counts.  A phrase goes if a longer one that holds it has ``covered`` percent of its
    occurrences or more.  Ties go to the more frequent phrase, then to the first in byte order.

    A null text is empty and a null language ``und``; repeated rows count each time; a text may be of any
    length.  An empty input gives no rows, and other columns are not looked at.  Each task keeps the
    numbers of ``ranked`` phrases of a length; the result doesn't depend on it.
    """
    texts = docs.select(F.coalesce(F.col(lang_column), F.lit("und")).alias("lang"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    counts, totals = phrase_counts(texts, longest, least, ranked)
    longer = counts.where("length > 1").select("lang", "length", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))

    def part(first, length):
        return F.concat_ws(" ", F.slice("words", first, length))

    held = (longer.where("length > 2").select("lang", "a", "length", "words", F.explode(F.sequence(F.lit(2), F.col("length") - 1)).alias("size"))
            .select("lang", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("size") + 1)).alias("first"))
            .groupBy("lang", part(F.col("first"), F.col("size")).alias("phrase")).agg(F.max("a").alias("within")))
    candidates = (longer.join(held, ["lang", "phrase"], "left")
                  .where(F.col("within").isNull() | (100 * F.col("within") < covered * F.col("a"))))

    cuts = candidates.select("lang", "phrase", "a", "words", "length", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("begin"),
                       part(F.col("k") + 1, F.col("length") - F.col("k")).alias("end"))
    begin = counts.select("lang", F.col("phrase").alias("begin"), F.col("n").alias("l"))
    end = counts.select("lang", F.col("phrase").alias("end"), F.col("n").alias("r"))
    # Products pass 64 bits, so they are taken as decimals of 38 digits.
    score = F.expr("(cast(a AS decimal(16,0)) * cast(a AS decimal(16,0)) * 1000000BD) div (cast(l AS decimal(18,0)) * cast(r AS decimal(18,0)))")
    scored = (cuts.join(begin, ["lang", "begin"]).join(end, ["lang", "end"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= best).join(totals, "lang")
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", F.col("words").alias("n"), "score"))


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The phrases that are bound closest in each language of the documents table."""
    return collocations(spark.read.parquet(f"{root}/documents.parquet"))
