"""Removal of personal data and of the words that give it away.

Addresses and numbers are found by their form.  A word can reveal them as well: one
that the corpus uses mostly beside a certain address names its owner even where the
address is blanked.  How strongly is measured by information: the pointwise mutual
information of word and value, as a share of all the information in the value.  It is
estimated from every document that holds both, however far apart they stand.  Only a
word that also meets the value closely, in different passages, can reveal it, so copies
of one text prove nothing.  Above one threshold a word is replaced by its kind, above
another it is removed, wherever it stands in documents that hold the value.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroframe.llm.common import PLACE, free_name, numbered, small_side
from hydroframe.session import scratch_path

#: The form of each kind of value; that of an address begins at its @.
FORMS = {
    "email": re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: What may stand before the @ of an address.
MAILBOX = string.ascii_letters + string.digits + "._%+-"
#: A character without which a text has no value of that kind.
NEEDED = {"email": "@", "ip": ".", "card": "", "phone": "+"}
WORD = re.compile(r"[^\W\d_]{3,}")
CONTEXT_CHARS, CONTEXT_WORDS = 200, 6
SPANS = "array<struct<kind: string, start: long, end: long>>"


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _holds(kind: str, value: str) -> bool:
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in value.split("."))
    digits = re.sub("[^0-9]", "", value)
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    return kind != "phone" or 9 <= len(digits) <= 15


def _places(kind: str, text: str) -> Iterator[tuple[int, int]]:
    """Where the text has the form of a kind, in time that grows with its length alone."""
    free = 0
    for found in FORMS[kind].finditer(text):
        start, end = found.span()
        if kind == "email":
            before = text[max(free, text.rfind("@", free, start) + 1):start]
            start -= len(before) - len(before.rstrip(MAILBOX))
            if start == found.start():
                continue
            free = end
        yield start, end


def value_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of each value, by kind and then by place."""
    return [(kind, start, end) for kind in FORMS if NEEDED[kind] in text
            for start, end in _places(kind, text) if _holds(kind, text[start:end])]


def _nearby_words(text: str, start: int, end: int) -> list[str]:
    """The closest words before and after a value, lower-cased."""
    before = WORD.findall(text[max(0, start - CONTEXT_CHARS):start].lower())
    after = WORD.findall(text[end:end + CONTEXT_CHARS].lower())
    return before[-CONTEXT_WORDS:] + after[:CONTEXT_WORDS]


def _meetings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each value of each text once, with a digest of its surroundings and each word near it."""
    for batch in batches:
        rows = []
        for position, text in zip(batch["position"], batch["text"], strict=True):
            seen = {}
            for kind, start, end in value_spans(text or ""):
                near = _nearby_words(text, start, end)
                words, passage = seen.setdefault(f"{kind}:{text[start:end].lower()}", ({}, zlib.crc32(" ".join(near).encode())))
                words.update(dict.fromkeys(near))
            rows += [(position, value, passage, list(words)) for value, (words, passage) in seen.items()]
        yield pd.DataFrame(rows, columns=["position", "value", "passage", "words"])


def revealing_words(meetings: DataFrame, texts: Column, docs: DataFrame, least_strength: float,
                    least_passages: int = 2) -> DataFrame:
    """Where words reveal values: ``position``, ``value``, ``word`` and ``strength`` up to 1.

    ``meetings`` has a row for each value in each document, ``docs`` all documents with
    their ``position``.  There is a row for each document that holds value and word, if
    the strength is at least ``least_strength``.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "words-beside-values")
    (meetings.select("value", "passage", F.explode("words").alias("word")).distinct()
     .groupBy("value", "word").agg(F.count(F.lit(1)).alias("passages"))
     .where(F.col("passages") >= least_passages).select("value", "word").write.parquet(f"{folder}/near"))
    near = spark.read.parquet(f"{folder}/near")
    held_words = docs.select("position", F.explode(F.array_distinct(F.split(F.lower(texts), r"[^\p{L}]+"))).alias("word"))
    # Counted before the join, a word is one row in it however many documents hold it.
    having = (held_words.groupBy("word").agg(F.count(F.lit(1)).alias("with_word"))
              .join(small_side(near.select("word").distinct()), "word"))
    values = meetings.groupBy("value").agg(F.count(F.lit(1)).alias("with_value"))
    total = docs.count()

    def strength(both: Column) -> Column:
        own = F.log(F.lit(total) / F.col("with_value"))
        return F.when(own > 0, F.log(both * total / (F.col("with_word") * F.col("with_value"))) / own).otherwise(0.0)

    # Most words are too common to reveal a value even if every document with the one held the other.
    (near.join(having, "word").join(values, "value")
     .where(strength(F.least("with_word", "with_value")) >= least_strength).write.parquet(f"{folder}/possible"))
    possible = spark.read.parquet(f"{folder}/possible")
    # A document's values come first, so that its words meet only those that may reveal one of them.
    wanted = possible.groupBy("value").agg(F.collect_set("word").alias("candidates"))
    (meetings.select("position", "value").join(wanted, "value")
     .groupBy("position").agg(F.collect_list(F.struct("value", "candidates")).alias("values")).write.parquet(f"{folder}/asked"))
    words = F.array_distinct(F.split(F.lower(texts), r"[^\p{L}]+"))
    both = F.transform("values", lambda v: F.struct(v["value"].alias("value"), F.array_intersect("words", v["candidates"]).alias("words")))
    (docs.join(small_side(spark.read.parquet(f"{folder}/asked")), "position").select("position", "values", words.alias("words"))
     .select("position", F.explode(both).alias("both")).select("position", "both.value", F.explode("both.words").alias("word"))
     .write.parquet(f"{folder}/held"))
    held = spark.read.parquet(f"{folder}/held")
    strengths = (held.groupBy("value", "word").agg(F.count(F.lit(1)).alias("both")).join(possible, ["value", "word"])
                 .select("value", "word", strength(F.col("both")).alias("strength")))
    return (held.join(strengths.where(F.col("strength") >= least_strength), ["value", "word"])
            .select("position", "value", "word", "strength"))


def _sanitised(text: str | None, generalise: list[str] | None, remove: list[str] | None) -> tuple[str, list]:
    text = text or ""
    spans = value_spans(text)
    weak, strong = set(generalise if generalise is not None else []), set(remove if remove is not None else [])
    taken = sorted((start, end) for _, start, end in spans)
    if weak or strong:
        at = 0
        for found in WORD.finditer(text):
            while at < len(taken) and taken[at][1] <= found.start():
                at += 1
            free = at == len(taken) or found.end() <= taken[at][0]
            if free and found[0].lower() in weak | strong:
                spans.append(("term", found.start(), found.end()))
    out, done = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end in spans):
        if start >= done:
            out += [text[done:start], "" if kind == "term" and text[start:end].lower() in strong else f"[{kind}]"]
        done = max(done, end)
    return "".join([*out, text[done:]]), spans


def remove_private_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        generalise_from: float = 0.8, remove_from: float = 0.95) -> DataFrame:
    """Find and blank personal data in every row of ``docs``.

    Values become their kind in brackets; words that reveal a value of the same text
    become ``[term]`` from a strength of ``generalise_from`` and go from
    ``remove_from``.  Null counts as empty, repeated rows are handled each on its own,
    and other columns of ``docs`` are not looked at.

    Returns one row per input row: the id, ``clean_text`` and ``spans`` (kind, start
    and end in code points: values by kind, then words, each in order).
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "private-values")
    place = free_name(docs, "position")
    rows = numbered(docs, place).select(F.col(place).alias("position"), F.col(id_column).alias("id"),
                       F.col(text_column).alias("text"))
    (rows.select("position", "text")
     .mapInPandas(_meetings, f"position {PLACE}, value string, passage long, words array<string>")
     .write.parquet(f"{folder}/meetings"))
    meetings = spark.read.parquet(f"{folder}/meetings")

    strongest = (revealing_words(meetings, F.col("text"), rows, generalise_from)
                 .groupBy("position", "word").agg(F.max("strength").alias("strength")))
    (strongest.groupBy("position")
     .agg(F.collect_list(F.when(F.col("strength") < remove_from, F.col("word"))).alias("generalise"),
          F.collect_list(F.when(F.col("strength") >= remove_from, F.col("word"))).alias("remove"))
     .write.parquet(f"{folder}/words"))

    def sanitise(texts: pd.Series, generalise: pd.Series, remove: pd.Series) -> pd.DataFrame:
        done = [_sanitised(*row) for row in zip(texts, generalise, remove, strict=True)]
        return pd.DataFrame({"clean_text": [text for text, _ in done],
                             "spans": [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans] for _, spans in done]})

    blank = F.pandas_udf(sanitise, f"clean_text string, spans {SPANS}")
    return (rows.join(small_side(spark.read.parquet(f"{folder}/words")), "position", "left")
            .select(F.col("id").alias(id_column), blank("text", "generalise", "remove").alias("found"))
            .select(id_column, "found.clean_text", "found.spans"))


def document_private_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = remove_private_data(spark.read.parquet(f"{root}/documents.parquet"))
    values = F.filter("spans", lambda s: s["kind"] != "term")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *(count(kind) for kind in FORMS), F.sha2(listed(values), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
