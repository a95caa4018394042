"""Repaired conversations against every possible way to edit them."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np

from hydroframe.llm import conversations as cv

SOUND = re.compile(r"(s?(ua)+)?")


def _cheapest(turns: str) -> tuple[int, str]:
    """Cost and initials of the best edits, by trying all."""
    best = (4 * len(turns), "D" * len(turns))

    def go(at: int, cost: int, audit: str, roles: str, inserts: int) -> None:
        nonlocal best
        if cost > best[0]:
            return
        if at == len(turns) and SOUND.fullmatch(roles):
            best = min(best, (cost, audit))
        if inserts < 2:
            for role in "ua":
                go(at, cost + 3, audit + "I", roles + role, inserts + 1)
        if at < len(turns):
            turn = turns[at]
            go(at + 1, cost + 4, audit + "D", roles, 0)
            if turn != "-":
                cut = 3 if turn.isupper() or turn == "!" else 0
                go(at + 1, cost + cut, audit + "K", roles + turn.lower(), 0)
                for role in "ua":
                    go(at + 1, cost + cut + 3, audit + "R", roles + role, 0)

    go(0, 0, "", "", 0)
    return best


def test_edits_are_the_cheapest_and_first_in_text_order():
    rng = np.random.default_rng(3)
    cases = {"", *"suaSUA?!-", *("".join(rng.choice(list("ssuuaaSUA?!-"), rng.integers(2, 5))) for _ in range(150))}
    for turns in cases:
        cost, audit, repaired = cv.repair(turns)
        assert (cost, audit) == _cheapest(turns), turns
        roles = "".join(role[0] if role else turns[at].lower() for at, role in repaired)
        assert SOUND.fullmatch(roles)


# Conversations are made up for the test.
TALKS = {
    1: [(0, "system", "Be kind."), (1, "user", "Hello?"), (2, "assistant", "Good day.")],
    2: [(0, "user", "One."), (0, "user", "One."), (3, "user", "Two"), (9, "assistant", " \t"), (11, "tool", "x!"), (12, "assistant", "End.")],
    3: [(None, "assistant", None), (None, None, "What."), (5, "user", "What.")],
    None: [(1, "user", "Alone.")],
    5: [(i, "user" if i % 3 else "assistant", f"Turn {i % 17}{'.' if i % 5 else ''}") for i in range(60)],
}


def _report(talk: list) -> tuple:
    rows = sorted(((turn is not None, turn or 0), role or "", text or "") for turn, role, text in talk)
    faults, seen, kinds = defaultdict(int), set(), ""
    for _, role, text in rows:
        fault = ("blank" if not text.strip(" \t\n\v\f\r") else "duplicate" if (role, text) in seen
                 else "truncated" if text.strip(" \t\n\v\f\r")[-1] not in ".!?" else None)
        seen.add((role, text))
        faults[fault] += 1
        initial = role[:1] if role[:1] in ("s", "u", "a") else "?"
        kinds += "-" if fault in ("blank", "duplicate") else initial if not fault else "!" if initial == "?" else initial.upper()
    numbers = [turn for turn, _, _ in talk if turn is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    initials = [role[:1] for _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    cost, audit, repaired = cv.repair(kinds)
    texts = [(role or rows[at][1], rows[at][2] if at >= 0 else "") for at, role in repaired]
    return gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit, texts


def test_reports_of_short_and_cut_up_conversations(spark, monkeypatch):
    rows = [(conv, *turn, 1, "x") for conv, talk in TALKS.items() for turn in talk]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, piece int, place string").repartition(3)
    for size in (4096, 7):
        monkeypatch.setattr(cv, "PIECE_TURNS", size)
        found = cv.conversation_reports(cv.repair_conversations(turns)).collect()
        assert {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, [tuple(t) for t in r.repaired])
                for r in found} == {conv: _report(talk) for conv, talk in TALKS.items()}
    assert cv.conversation_reports(cv.repair_conversations(turns.limit(0))).count() == 0
