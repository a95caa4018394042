"""Language, packing, sharding, decontamination and personal data against brute force."""

from __future__ import annotations

import re
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hydroframe.llm import decontamination, language, packing, private_data, sharding
from conftest import data_dir
from rows import TEXTS, documents


def test_languages_of_held_out_documents(spark):
    found = language.document_languages(spark, data_dir("sf0.01"))
    truth = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").select("doc_id", "lang")
    rows = found.where("held_out").join(truth, "doc_id").collect()
    assert len(rows) > 250
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_language_of_odd_texts(spark):
    docs = documents(spark, [*TEXTS, *((i, f"the river and the weather {i}") for i in range(50))])
    model = language.fit_languages(docs)
    found = docs.select("text", language.language_of(model, F.col("text")).alias("l")).collect()
    for row in found:
        letters = any(c.isalpha() for c in row.text or "")
        assert row.l.language == ("en" if letters else "und")
        assert letters or row.l.rejected
    assert language.keep_known_languages(docs).schema == docs.schema
    assert language.keep_known_languages(docs.limit(0)).count() == 0


def test_long_texts_count_like_short_ones(monkeypatch):
    text = "Über den Fluss! " * 50
    whole = language.trigram_counts(text)
    monkeypatch.setattr(language, "CHUNK_CHARS", 7)
    assert (language.trigram_counts(text) == whole).all()


@pytest.fixture(scope="module")
def tokenizers():
    vocabulary = packing.read_vocabulary()
    return packing.WordTokenizer(vocabulary), Tokenizer.from_str(vocabulary)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["don't", "'tis", "É", "é", " ", "\n", "Σ", "AΣ", ".", "12", "<|endoftext|>", "İ", "ǅ", "\x1c", "_", "!!"])
                | st.text(max_size=4)).map("".join))
def test_word_ids_equal_whole_text_ids(tokenizers, text):
    by_word, whole = tokenizers
    ids = whole.encode(text, add_special_tokens=False).ids
    assert by_word.encode(text) == np.asarray(ids, dtype="<u4").tobytes()


def test_packed_sequences_hold_every_token_once(spark, tokenizers):
    texts = [*TEXTS, *((1000 + i, "flow gauge " * (i * 7 % 90)) for i in range(300))]
    packed = packing.pack_documents(documents(spark, texts).coalesce(2), packing.read_vocabulary(), window=64, block_tokens=5000).toPandas()
    places = packed.sort_values(["sequence_id", "offset"])
    ends = places.groupby("sequence_id")["length"].cumsum()
    assert (places["offset"] == ends - places["length"]).all() and ends.max() <= 64
    assert (packed["ids"].map(lambda ids: zlib.crc32(np.asarray(ids, "<u4").tobytes())) == packed["ids_crc32"]).all()
    assert packed["length"].sum() >= 0.97 * 64 * packed["sequence_id"].nunique()
    pieces: dict = {}
    for row in packed[packed["doc_id"] >= 1000].sort_values("start").itertuples():
        assert row.start == len(pieces.setdefault(row.doc_id, []))
        pieces[row.doc_id] += list(row.ids)
    assert pieces == {i: [*tokenizers[1].encode(t, add_special_tokens=False).ids, 1] for i, t in texts if i and i >= 1000}
    assert packing.pack_documents(documents(spark).limit(0), packing.read_vocabulary()).count() == 0


def test_tightest_window_is_found():
    windows, rng, room = packing.OpenWindows(100), np.random.default_rng(2), {}
    for length in rng.integers(1, 101, 3000).tolist():
        best = min((r for r in room.values() if r >= length), default=100)
        number, offset = windows.place(length)
        assert 100 - offset == best
        room[number] = best - length


def test_shards_are_contiguous_and_even(spark):
    texts = [*TEXTS[:10], *((i, "x" * (i % 37)) for i in range(100, 2100))]
    docs = documents(spark, texts).repartition(7)
    rows = sharding.balanced_shards(docs, 5, carry=("doc_id", "text")).collect()
    assert len(rows) == len(texts)
    sizes = np.zeros(5)
    for row in rows:
        data = (row.text or "").encode()
        assert (row.size, row.text_crc32) == (len(data) + 1, zlib.crc32(data))
        sizes[row.shard] += row.size
    assert sizes.max() - sizes.min() <= 2 * 37
    for shard in range(5):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.balanced_shards(docs.limit(0), 5).count() == 0


def _overlap(text, items, length=13):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), t or ""))
    own, hit, ids = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        for k in range(max(1, len(item) - length + 1) if item else 0):
            window = item[k:k + length]
            for at in range(len(own) - len(window) + 1):
                if own[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    ids.add(str(item_id))
    return len(own), len(hit), sorted(ids)


@pytest.mark.parametrize("at_once", [500_000, 3])
def test_benchmark_words(spark, at_once):
    count = " ".join(f"w{i % 23}" for i in range(60))
    items = [(1, count[30:150]), (2, "the"), (3, "É x"), (4, None), (5, "..."), (6, "word " * 20), (10, count[:80])]
    texts = [*TEXTS, (50, f"before {count} after"), (51, count.upper()), (52, "w1 w2 w3"), (53, "é x É X")]
    found = decontamination.benchmark_overlap(
        documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"), windows_at_once=at_once)
    rows = found.orderBy("position").collect()
    assert [(r.n_words, r.n_hit, r.item_ids) for r in rows] == [_overlap(t, items) for _, t in texts]
    assert all(r.contaminated == (r.n_hit > 0 and 20 * r.n_hit >= r.n_words) for r in rows)


def test_clean_documents_stay(spark):
    docs = documents(spark)
    items = spark.createDataFrame([(1, "the river rose")], "item_id long, text string")
    kept = decontamination.drop_contaminated(docs, items)
    assert kept.schema == docs.schema
    assert kept.count() == sum("river" not in (t or "").lower() for _, t in TEXTS)
    assert decontamination.drop_contaminated(docs, items.limit(0)).count() == len(TEXTS)


# Addresses and numbers below are made up for the tests.
def test_values_are_found_by_form():
    text = "Ask a.b@x.example.org, 10.0.0.255 or 10.0.0.256; pay 4111 1111-1111 1111 not 4111111111111112; ring +1 (20) 555-0100."
    found = [(kind, text[start:end]) for kind, start, end in private_data.value_spans(text)]
    assert found == [("email", "a.b@x.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111-1111 1111"),
                     ("phone", "+1 (20) 555-0100")]


@settings(max_examples=2000, deadline=None)
@given(st.text(alphabet="ab@@..-_ 12+", max_size=20))
def test_places_equal_those_of_plain_patterns(text):
    whole = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"}
    for kind, form in whole.items():
        assert list(private_data._places(kind, text)) == [found.span() for found in re.finditer(form, text)]


def test_long_runs_take_little_time():
    text = "a" * 2_000_000 + " x@y.z " + "1" * 1_000_000 + " 1.2.3.4 " + "@" * 200_000
    assert [kind for kind, _, _ in private_data.value_spans(text)] == ["email", "ip"]


def test_words_that_reveal_a_value_go_too(spark):
    filler = [(i, f"quiet water number {'abcdefghij'[i % 10]}qq flows north") for i in range(200)]
    secret = [(300 + i, f"{'uvwxyz'[i]}ab north Zanzibrook wrote from zan@example.org about {'uvwxyz'[i]}cd water") for i in range(4)]
    found = private_data.remove_private_data(documents(spark, [*TEXTS, *filler, *secret]))
    rows = {r.doc_id: r for r in found.collect()}
    for doc_id, text in secret:
        assert [text[s.start:s.end] for s in rows[doc_id].spans][:2] == ["zan@example.org", "Zanzibrook"]
        assert "[email]" in rows[doc_id].clean_text and "Zanzibrook" not in rows[doc_id].clean_text
        assert "water" in rows[doc_id].clean_text
    assert all(rows[i].clean_text == text and not rows[i].spans for i, text in filler)
    assert found.count() == len(TEXTS) + 204


def test_revealing_words_go_wherever_they_stand(spark):
    # Names and addresses are made up for the test.
    filler = [(i, f"quiet water number {'abcdefghij'[i % 10]}qq flows north") for i in range(200)]
    near = [(300 + i, f"{'uvwxyz'[i]}ab north Zanzibrook wrote from zan@example.org about {'uvwxyz'[i]}cd water") for i in range(2)]
    far = [(400 + i, f"Zanzibrook{' quiet water flows north' * 20} zan@example.org") for i in range(8)]
    found = {r.doc_id: r.clean_text for r in private_data.remove_private_data(documents(spark, [*filler, *near, *far])).collect()}
    assert all("Zanzibrook" not in found[i] and "[email]" in found[i] for i, _ in near + far)
    assert found[400] == f"{' quiet water flows north' * 20} [email]"
    assert all(found[i] == text for i, text in filler)


def test_texts_in_an_unlabelled_language_go(spark):
    docs = spark.read.parquet(data_dir("sf0.1") + "/documents.parquet").select("doc_id", "text", "lang").where("doc_id % 3 = 0")
    labelled = docs.withColumn("lang", F.when(F.col("lang") != "es", F.col("lang")))
    kept = {r.doc_id for r in language.keep_known_languages(labelled).select("doc_id").collect()}
    rows = [(r.doc_id in kept, r.lang == "es", r.n > 200) for r in docs.select("doc_id", "lang", F.length("text").alias("n")).collect()]
    known, short = [keep for keep, other, _ in rows if not other], [keep for keep, other, long in rows if not other and not long]
    other = [keep for keep, other, long in rows if other and long]
    assert len(other) > 200 and sum(other) <= 0.02 * len(other)
    assert sum(known) >= 0.998 * len(known) and sum(short) >= 0.98 * len(short)
