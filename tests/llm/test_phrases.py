"""Bound phrases against plain counting."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from hydroframe.llm import phrases


def _collocations(rows: list, least: int, best: int, longest: int) -> list[tuple]:
    counts: dict = defaultdict(Counter)
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        scored = []
        for phrase, a in frequent.items():
            if any(2 * b >= a and len(p) > len(phrase) and any(p[i:i + len(phrase)] == phrase for i in range(len(p))) for p, b in frequent.items()):
                continue
            score, _, left, right = min((10**6 * a * a // (own[phrase[:k]] * own[phrase[k:]]), k, own[phrase[:k]], own[phrase[k:]])
                                        for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        total = sum(n for p, n in own.items() if len(p) == 1)
        out += [(lang, i, p.decode(), -a, left, right, total, -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


@pytest.mark.parametrize(("ranked", "longest"), [(2**20, 3), (5, 4)])
def test_phrases_equal_plain_counts(spark, ranked, longest):
    # With few numbers, most phrases are counted by text.
    rng = np.random.default_rng(8)
    words = ["New", "york", "CITY", "É", "é", "river", "a\x1cb", "the", "of", "#", "x\x00", "日本"]
    rows = [(lang, "".join(w + sep for w, sep in zip(rng.choice(words, n, p=np.arange(12, 0, -1) / 78),
                                                     rng.choice([" ", "  ", "\t", ".", ", ", "\r\n"], n, p=[.8, .05, .05, .04, .03, .03]), strict=True)))
            for lang in ("en", None, "de") for n in (0, 1, 400, 900)]
    rows += [(None, None), ("en", "new york city " * 30), ("en", "New york city " * 30), ("zz", "once")]
    docs = spark.createDataFrame([(lang, text, 1, "x") for lang, text in rows], "lang string, text string, n int, phrase string").repartition(2)
    found = phrases.collocations(docs, best=40, ranked=ranked, longest=longest)
    assert sorted(map(tuple, found.collect())) == _collocations(rows, 10, 40, longest)
    if longest == 3:
        assert phrases.collocations(docs.limit(0)).count() == 0


def test_runs_of_a_long_text_hold_every_phrase_once(monkeypatch):
    text = " ".join(f"w{i * i % 11}{'.' * (i % 7 == 0)}" for i in range(500))
    batch = pa.RecordBatch.from_pydict({"lang": ["en", "en"], "text": [text, "last words"]})

    def windows():
        return Counter(tuple(words[i:i + 3]) for _, words in phrases._texts([batch], 2) for i in range(len(words) - 2))

    whole = windows()
    monkeypatch.setattr(phrases, "CHUNK_BYTES", 20)
    assert windows() == whole


def test_tiles_count_like_sorting():
    rng = np.random.default_rng(1)
    left, right = (np.minimum(rng.zipf(1.2, 400_000), 20_000).astype(np.int64) - 1 for _ in range(2))
    keys, counts = phrases.pair_counts(left, right)
    expected, times = np.unique(left << 32 | right, return_counts=True)
    order = np.argsort(keys)
    assert (keys[order] == expected).all() and (counts[order] == times).all()
    assert phrases.pair_counts(left[:0], right[:0])[0].size == 0
