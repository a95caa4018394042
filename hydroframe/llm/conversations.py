"""Repair of conversations whose turns were lost, doubled, blanked, cut off or mislabelled.

A sound conversation may begin with a system turn and then alternates between user and
assistant.  Reading it needs four states, numbered as in :data:`STATES`.  The cheapest
edits that make a conversation sound are found by divide and conquer: cost vectors over
the four states run forward from the beginning and backward from the end, meet in the
middle, and the state where they cross splits the conversation in two.  Memory stays in
proportion to the turns.

Long conversations are cut into pieces of turn numbers.  Each piece is summed up by what
it costs to get from each state to each other one, the crossing states between pieces are
chosen from these sums, and then all pieces are repaired side by side.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydroframe.session import scratch_path

#: What has been read so far: nothing, a system turn, or last a user or an assistant turn.
STATES = ("nothing", "system", "user", "assistant")
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The state after one more user or assistant turn, whichever is due.
DUE = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Costs of the edits; a turn that was cut off and stays costs extra.
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
#: Turns inserted at the end to finish from each state.
UNFINISHED = (0, 2, 1, 0)
NEVER = 10**15
#: Turn numbers of one piece.
PIECE_TURNS = 4096
FIRST_PIECE = -(2**63)

# Each turn is one character: the initial of its role, in upper case if it was cut off,
# '-' if it has to go, and '?' for any other role ('!' if cut off).
KEEPABLE = {"s": [(NOTHING, SYSTEM)], "u": [(NOTHING, USER), (SYSTEM, USER), (ASSISTANT, USER)], "a": [(USER, ASSISTANT)]}

#: From each state to each: cost, and place among the edits from that state in text order.
Table = Sequence[Sequence[tuple[int, int]]]


@lru_cache
def _turn_edits(turn: str) -> list[list[tuple[int, str]]]:
    """The cheapest edits of one turn from each state to each, as initials; the first in text order among equals."""
    extra = CUT_OFF if turn == "!" or turn.isupper() else 0
    best = [[(NEVER, "")] * 4 for _ in range(4)]
    for start in range(4):
        state, inserted = start, ""
        while len(inserted) < 4:
            options = [(DELETE, "D", state)]
            if turn != "-":
                options.append((REROLE + extra, "R", DUE[state]))
                options += [(extra, "K", end) for begin, end in KEEPABLE.get(turn.lower(), ()) if begin == state]
            for cost, edit, end in options:
                best[start][end] = min(best[start][end], (INSERT * len(inserted) + cost, inserted + edit))
            state, inserted = DUE[state], inserted + "I"
    return best


@lru_cache
def _turn_table(turn: str) -> Table:
    edits = _turn_edits(turn)
    return [[(cost, sorted(word for _, word in row).index(edit)) for cost, edit in row] for row in edits]


def _forward(vector: list[tuple[int, int]], table: Table) -> list[tuple[int, int]]:
    """Cost of reaching each state, and its rank by the edits' text, after one more step.

    Edits up to two different states never begin alike to the end of either, so ranks
    can be carried on without the texts.
    """
    reached = [min((vector[q][0] + table[q][end][0], vector[q][1], table[q][end][1]) for q in range(4)) for end in range(4)]
    order = sorted({r[1:] for r in reached})
    return [(min(cost, NEVER), order.index((rank, place))) for cost, rank, place in reached]


def _begin(state: int) -> list[tuple[int, int]]:
    return [(0 if q == state else NEVER, q) for q in range(4)]


def crossings(tables: Sequence[Table], start: int, finish: Sequence[int]) -> list[int]:
    """The state after each step on the cheapest way, of equal ones that whose edits come first as text.

    ``finish`` is the cost of ending in each state.
    """
    ends = [0] * len(tables)

    def solve(low: int, high: int, start: int, finish: Sequence[int]) -> None:
        middle = (low + high) // 2 if high - low > 1 else high
        before, after = _begin(start), list(finish)
        for table in tables[low:middle]:
            before = _forward(before, table)
        for table in reversed(tables[middle:high]):
            after = [min(table[q][end][0] + after[end] for end in range(4)) for q in range(4)]
        state = min(range(4), key=lambda q: (before[q][0] + after[q], before[q][1]))
        ends[middle - 1] = state
        if high - low > 1:
            solve(low, middle, start, [0 if q == state else NEVER for q in range(4)])
            solve(middle, high, state, finish)

    if tables:
        solve(0, len(tables), start, finish)
    return ends


def piece_table(turns: str) -> Table:
    """What it costs to get through some turns from each state to each."""
    rows = []
    for start in range(4):
        vector = _begin(start)
        for turn in turns:
            vector = _forward(vector, _turn_table(turn))
        rows.append(vector)
    return rows


@lru_cache(100_000)
def repair(turns: str, start: int = NOTHING, end: int | None = None) -> tuple[int, str, list[tuple[int, str | None]]]:
    """Cost, initials of the edits, and the repaired turns.

    A repaired turn is the number of the old one (-1 if inserted) with its new role, or
    None if it keeps its own.  Without ``end`` the conversation is finished too.
    """
    finish = [INSERT * n for n in UNFINISHED] if end is None else [0 if q == end else NEVER for q in range(4)]
    cost, audit, repaired, state = 0, [], [], start
    for number, (turn, after) in enumerate(zip(turns, crossings([_turn_table(t) for t in turns], start, finish), strict=True)):
        price, edits = _turn_edits(turn)[state][after]
        cost += price
        audit.append(edits)
        for edit in edits:
            state = state if edit == "D" else SYSTEM if edit == "K" and turn in "sS" else DUE[state]
            if edit != "D":
                repaired.append((-1 if edit == "I" else number, None if edit == "K" else ROLES[state]))
    if end is None:
        for _ in range(UNFINISHED[state]):
            state = DUE[state]
            cost += INSERT
            audit.append("I")
            repaired.append((-1, ROLES[state]))
    return cost, "".join(audit), repaired


def _pieces(turns: DataFrame) -> DataFrame:
    """One row per conversation and piece of turn numbers, with its turns in order and their faults."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    shown = F.rtrim(F.translate(text, "\t\n\v\f\r", "     "))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
                        F.coalesce(F.col("turn").cast("long"), F.lit(FIRST_PIECE)).alias("place"),
                        F.sha2(text, 256).alias("digest"), (shown == "").alias("blank"),
                        (~F.right(shown, F.lit(1)).isin(".", "!", "?")).alias("cut_off"))
    # Where a text was first seen: counted by each task before the shuffle, however often it is repeated.
    first = rows.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("times"))
    again = first.where("times > 1").select(F.col("conv_id").alias("of"), F.col("role").alias("by"), F.col("digest").alias("saying"), "first")
    rows = rows.join(again, rows.conv_id.eqNullSafe(F.col("of")) & (rows.role == F.col("by")) & (rows.digest == F.col("saying")), "left")
    turn = F.struct("place", "role", "text", "turn", "blank", "cut_off", (F.col("place") > F.col("first")).alias("seen"))
    piece = F.coalesce(F.expr(f"turn div {PIECE_TURNS}"), F.lit(FIRST_PIECE))
    pieces = (rows.groupBy("conv_id", piece.alias("piece"))
              .agg(F.array_sort(F.collect_list(turn)).alias("rows")))
    # Equal rows of one turn stand side by side.
    before = F.concat(F.array(F.lit(None).cast("struct<role: string, text: string, place: long>")), F.transform(
        F.slice("rows", 1, F.size("rows") - 1), lambda r: F.struct(r["role"], r["text"], r["place"])))
    pairs = F.arrays_zip(F.col("rows").alias("row"), before.alias("before"))

    def fault(pair):
        row, last = pair["row"], pair["before"]
        twin = (row["place"] == last["place"]) & (row["role"] == last["role"]) & (row["text"] == last["text"])
        return (F.when(row["blank"], "blank").when(F.coalesce(row["seen"], F.lit(False)) | F.coalesce(twin, F.lit(False)), "duplicate")
                .when(row["cut_off"], "truncated"))

    return pieces.select("conv_id", "piece", "rows", F.transform(pairs, fault).alias("faults"))


def _piece_sums(turns: pd.Series) -> pd.Series:
    return turns.map(lambda t: [list(cell) for row in piece_table(t) for cell in row])


def _piece_ends(group: pd.DataFrame) -> pd.DataFrame:
    """Where each piece of one conversation begins and ends."""
    group = group.sort_values("piece")
    tables = [[[tuple(map(int, cell)) for cell in t[4 * q:4 * q + 4]] for q in range(4)] for t in group["sums"]]
    ends = crossings(tables, NOTHING, [INSERT * n for n in UNFINISHED])
    return pd.DataFrame({"conv_id": group["conv_id"], "piece": group["piece"], "start": [NOTHING, *ends[:-1]],
                         "end": pd.array([*ends[:-1], None], dtype="Int32")})


def _repaired(turns: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
    done = [repair(t, int(s), None if pd.isna(e) else int(e)) for t, s, e in zip(turns, starts, ends, strict=True)]
    return pd.DataFrame({"cost": [d[0] for d in done], "audit": [d[1] for d in done],
                         "turns": [[{"row": row, "role": role} for row, role in d[2]] for d in done]})


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Find faults in conversations and make each sound with the cheapest edits.

    ``turns`` has conv_id, turn, role and text; other columns are not looked at.  A null
    role or text counts as empty; turns are taken by number, null first, and equal numbers
    by role and text.  A turn has one fault at most: ``blank``; ``duplicate`` when its role
    and text were there before; ``truncated`` when it doesn't end in '.', '!' or '?'.  The
    first two are deleted.  Equally cheap edits are chosen by their initials (Delete,
    Insert, Keep, Rerole) in text order.  An empty table gives no rows.

    Returns the pieces of each conversation in order of ``piece`` (most have one): the
    number of each fault, ``illegal`` pairs of neighbouring roles within the piece with its
    ``first`` and ``last`` initial, its ``lowest``, ``highest`` and number of
    ``distinct_turns``, ``cost`` and ``audit`` of the edits, and the ``repaired`` turns.
    """
    spark = turns.sparkSession
    folder = scratch_path(spark, "conversations")
    kinds = F.transform(F.arrays_zip(F.col("rows.role").alias("role"), F.col("faults").alias("fault")), lambda t: F.when(
        t["fault"].isin("blank", "duplicate"), "-").when(
        F.left(t["role"], F.lit(1)).isin("s", "u", "a"),
        F.when(t["fault"].isNull(), F.left(t["role"], F.lit(1))).otherwise(F.upper(F.left(t["role"], F.lit(1)))))
        .when(t["fault"].isNull(), "?").otherwise("!"))
    _pieces(turns).withColumn("kinds", F.array_join(kinds, "")).write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")

    # Only conversations of several pieces need to know where the pieces meet.
    several = pieces.groupBy("conv_id").agg(F.count(F.lit(1)).alias("pieces")).where("pieces > 1").select(F.col("conv_id").alias("of"))
    sums = F.pandas_udf(_piece_sums, "array<array<long>>")
    (pieces.join(several, F.col("conv_id").eqNullSafe(F.col("of")), "left_semi").select("conv_id", "piece", sums("kinds").alias("sums"))
     .groupBy("conv_id").applyInPandas(_piece_ends, f"conv_id {pieces.schema['conv_id'].dataType.simpleString()}, piece long, start int, end int")
     .write.parquet(f"{folder}/ends"))
    ends = spark.read.parquet(f"{folder}/ends").withColumnsRenamed({"conv_id": "of", "piece": "part"})

    fix = F.pandas_udf(_repaired, "cost long, audit string, turns array<struct<row: int, role: string>>")
    fixed = (pieces.join(ends, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("piece") == F.col("part")), "left")
             .withColumn("fixed", fix("kinds", F.coalesce("start", F.lit(NOTHING)), "end")))
    initials = F.transform("rows", lambda r: F.when(r["role"] == "", "?").otherwise(F.left(r["role"], F.lit(1))))
    following = F.arrays_zip(F.slice(initials, 1, F.size("rows") - 1).alias("a"), F.slice(initials, 2, F.size("rows")).alias("b"))
    numbers = F.filter("rows.turn", lambda t: t.isNotNull())
    count = lambda kind: F.size(F.filter("faults", lambda f: f == kind)).cast("long").alias(kind)
    return fixed.select(
        "conv_id", "piece", count("blank"), count("duplicate"), count("truncated"),
        F.size(F.filter(following, lambda p: ~legal(p["a"], p["b"]))).cast("long").alias("illegal"),
        F.element_at(initials, 1).alias("first"), F.element_at(initials, -1).alias("last"),
        F.array_min(numbers).alias("lowest"), F.array_max(numbers).alias("highest"),
        F.size(F.array_distinct(numbers)).cast("long").alias("distinct_turns"), "fixed.cost", "fixed.audit",
        F.transform("fixed.turns", lambda t: F.when(t["row"] < 0, F.struct(t["role"].alias("role"), F.lit("").alias("text"))).otherwise(
            F.struct(F.coalesce(t["role"], F.get(F.col("rows.role"), t["row"])).alias("role"), F.get(F.col("rows.text"), t["row"]).alias("text")))).alias("repaired"))


def legal(before, after):
    """Whether a role with the initial ``after`` may follow one with ``before``."""
    return F.concat(before, after).isin("su", "ua", "au")


def conversation_reports(pieces: DataFrame) -> DataFrame:
    """One row per conversation: numbers of faults and ``gaps`` in its turns, ``cost`` and ``audit``, and its ``repaired`` turns."""
    whole = pieces.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("piece", "first", "last", "audit", "repaired"))).alias("pieces"),
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost", "distinct_turns")],
        F.min("lowest").alias("lowest"), F.max("highest").alias("highest"))
    borders = F.arrays_zip(F.slice("pieces.last", 1, F.size("pieces") - 1).alias("a"), F.slice("pieces.first", 2, F.size("pieces")).alias("b"))
    return whole.select(
        "conv_id", F.coalesce(F.col("highest") - F.col("lowest") + 1 - F.col("distinct_turns"), F.lit(0)).cast("long").alias("gaps"),
        "blank", "duplicate", "truncated",
        (F.col("illegal") + F.size(F.filter(borders, lambda p: ~legal(p["a"], p["b"])))).alias("illegal"),
        "cost", F.array_join("pieces.audit", "").alias("audit"), F.flatten("pieces.repaired").alias("repaired"))
