"""Conversations brought back to a valid order of speakers with the fewest costly edits.

A valid conversation has an optional system turn and then users and assistants in turn, the
assistant last; it may also be empty.  Every turn is kept, given to another speaker or deleted, and
turns without text may be inserted.  The cheapest edits are found by halving each conversation:
costs from the front and from the back meet in the middle, where the best state to cross in splits
the task in two.  So a conversation of n turns takes memory for n letters, whatever its texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catshift.llm.ordered_digests import turn_digest

SPACES = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

# States after a turn: at the start, after a system turn, after a user, after an assistant.
_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_WANTED = "uuau"
_FINAL = (0, 3)
_STATES = range(4)
_MUST_DELETE = "-"
_NEVER = float("inf")
#: Turns whose letters are gathered at once, before the pieces of a conversation are joined.
_LETTERS = 4096


def _inserted(state: int) -> Iterator[tuple[int, str]]:
    """The states that up to two inserted turns lead to; more only repeat them."""
    edits = ""
    for _ in range(3):
        yield state, edits
        state, edits = _NEXT[state, _WANTED[state]], edits + INSERT


@cache
def _steps(turn: str) -> list[tuple[int, int, int, str]]:
    """``(from, to, cost, edits)``: the best way past one turn between two states, where there is one.

    ``turn`` is the first letter of its role, in upper case if its text is cut off, or a dash if it
    must go.  Edits are inserts and then one edit of the turn itself.
    """
    best: dict[tuple[int, int], tuple[int, str]] = {}
    extra = TRUNCATED_COST if turn.isupper() else 0
    for start in _STATES:
        for state, edits in _inserted(start):
            ways = [(state, DELETE_COST, DELETE)]
            if turn != _MUST_DELETE:
                ways.append((_NEXT[state, _WANTED[state]], REROLE_COST + extra, REROLE))
                if (state, turn.lower()) in _NEXT:
                    ways.append((_NEXT[state, turn.lower()], extra, KEEP))
            for end, cost, edit in ways:
                way = (cost + INSERT_COST * len(edits), edits + edit)
                best[start, end] = min(best.get((start, end), way), way)
    return [(start, end, cost, edits) for (start, end), (cost, edits) in best.items()]


def _from_front(turns: str, start: int) -> list[tuple[float, int]]:
    """For each state after ``turns``: the least cost, and the rank of its edits among the four in
    alphabetical order.  No edits begin with all of others, since each set has one edit a turn."""
    reached = [(0 if state == start else _NEVER, 0) for state in _STATES]
    for turn in turns:
        best = [(_NEVER, 0, "")] * 4
        for state, end, cost, edits in _steps(turn):
            before, rank = reached[state]
            if before + cost <= best[end][0]:
                best[end] = min(best[end], (before + cost, rank, edits))
        order = sorted({way[1:] for way in best})
        reached = [(cost, order.index((rank, edits))) for cost, rank, edits in best]
    return reached


def _from_back(turns: str, end: int) -> list[float]:
    """For each state before ``turns``: the least cost to reach ``end``."""
    left = [0 if state == end else _NEVER for state in _STATES]
    for turn in reversed(turns):
        best = [_NEVER] * 4
        for state, after, cost, _ in _steps(turn):
            best[state] = min(best[state], cost + left[after])
        left = best
    return left


def _between(turns: str, start: int, end: int) -> str:
    """The cheapest edits from one state to another, alphabetically first among equals."""
    if len(turns) == 1:
        return next(edits for state, after, _, edits in _steps(turns) if (state, after) == (start, end))
    middle = len(turns) // 2
    front, back = _from_front(turns[:middle], start), _from_back(turns[middle:], end)
    cross = min(_STATES, key=lambda state: (front[state][0] + back[state], front[state][1]))
    return _between(turns[:middle], start, cross) + _between(turns[middle:], cross, end)


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and edits, one letter each, that make a conversation valid; see ``_steps`` for ``turns``.

    Of equally cheap edits the alphabetically first are taken.
    """
    reached = _from_front(turns, 0)
    cost, _, closing, end = min(
        (reached[state][0] + INSERT_COST * len(edits), reached[state][1], edits, state)
        for state in _STATES for last, edits in _inserted(state) if last in _FINAL)
    return int(cost), (_between(turns, 0, end) if turns else "") + closing


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults and repairs of each conversation in ``turns`` (conv_id, turn, role, text).

    Turns follow each other by ``turn``, null first, equal ones in an order of their own.  A null
    role or text is empty; rows without conv_id and other columns are ignored.  The first fault of
    a turn counts: ``blank`` has no text but white space, ``duplicate`` repeats role and text of an
    earlier turn, ``truncated`` ends in no full stop, exclamation or question mark.  ``gaps`` counts
    missing turn numbers and ``illegal`` neighbours whose roles may not meet.  ``audit`` has one letter
    for each edit in order (keep, rerole, delete, insert), and ``cost`` is their price.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.substring(role, 1, 1).alias("initial"), turn_digest(role, text).alias("said"),
        F.rtrim(text, F.lit(SPACES)).alias("text")).select(
        "conv_id", "turn", "initial", "said", (F.col("text") == "").alias("blank"),
        (~F.substring("text", -1, 1).isin(*".!?")).alias("cut"))
    by_turn = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "said")
    same = Window.partitionBy("conv_id", "said").orderBy(F.col("turn").asc_nulls_first())
    rows = rows.withColumn("again", F.row_number().over(same) > 1).select(
        "*", F.row_number().over(by_turn).alias("place"),
        F.concat(F.lag("initial").over(by_turn), "initial").alias("pair"), F.lag("turn").over(by_turn).alias("before"))
    fault = F.when(F.col("blank"), "blank").when(F.col("again"), "duplicate").when(F.col("cut"), "truncated")
    known = F.when(F.col("initial").isin(*"sua"), F.col("initial")).otherwise("x")
    letter = F.when(F.col("blank") | F.col("again"), _MUST_DELETE).when(F.col("cut"), F.upper(known)).otherwise(known)
    pieces = rows.withColumn("fault", fault).groupBy("conv_id", F.expr(f"place div {_LETTERS}").alias("piece")).agg(
        F.min("turn").alias("first"), F.max("turn").alias("last"),
        F.count_if(F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("before"))).alias("numbers"),
        *(F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")),
        F.count_if(~F.col("pair").isin("su", "ua", "au")).alias("illegal"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", letter.alias("letter")))),
                                 lambda turn: turn["letter"]), "").alias("letters"))
    counts = ("blank", "duplicate", "truncated", "illegal")
    found = pieces.groupBy("conv_id").agg(
        F.coalesce(F.max("last").cast("long") - F.min("first") + 1 - F.sum("numbers"), F.lit(0)).alias("gaps"),
        *(F.sum(name).alias(name) for name in counts),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("piece", "letters"))),
                                 lambda piece: piece["letters"]), "").alias("letters"))

    @F.pandas_udf("cost long, audit string")
    def edits(letters: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cheapest_edits(turns) for turns in letters], columns=["cost", "audit"])

    return found.withColumn("edits", edits("letters")).select("conv_id", "gaps", *counts, "edits.cost", "edits.audit")


def repair_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` of the repaired conversations, numbered from 0.

    ``plans`` is what ``plan_repairs`` says of ``turns``.  The turns of a conversation pass in order
    beside its edits, so that no text is held; they leave in order and in one partition.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.lit(None).cast("string").alias("audit"), "turn", turn_digest(role, text).alias("said"),
        role.alias("role"), text.alias("text"))
    ordered = (plans.select("conv_id", "audit").unionByName(rows, allowMissingColumns=True)
               .repartition("conv_id")
               .sortWithinPartitions("conv_id", F.col("audit").isNull(), F.col("turn").asc_nulls_first(), "said"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, audit, at, state, number = None, "", 0, 0, 0
        repaired: list[tuple] = []

        def say(role: str, text: str) -> None:
            nonlocal state, number
            repaired.append((conversation, number, role, text))
            state, number = _NEXT[state, role[0]], number + 1

        def insert() -> None:
            nonlocal at
            while audit[at:at + 1] == INSERT:
                say("assistant" if _WANTED[state] == "a" else "user", "")
                at += 1

        for batch in batches:
            for conv_id, edits, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if edits is not None:
                    insert()
                    conversation, audit, at, state, number = conv_id, edits, 0, 0, 0
                    continue
                insert()
                edit, at = audit[at], at + 1
                if edit == KEEP:
                    say(role, text)
                elif edit == REROLE:
                    say("assistant" if _WANTED[state] == "a" else "user", text)
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in repaired], schema)
            repaired.clear()
        insert()
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in repaired], schema)

    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(
        apply, "conv_id long, turn long, role string, text string")
