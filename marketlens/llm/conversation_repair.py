"""Repair conversations so that turns alternate: an optional system turn, then pairs of user and assistant.

Blank and repeated turns have to go, others may be kept, given another role or
deleted, and empty turns may be inserted.  The cheapest list of edits is found
by iterative-deepening A*: a depth-first search tries the edits of each turn in
alphabetical order and gives up where the cost so far and a lower bound for the
rest exceed the limit, which then rises to the least cost that was refused.  A
table keeps what is known about failed states.  So the first complete path is
the cheapest one, and of equally cheap ones the first in alphabetical order.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.shared import settled

RELABEL, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
# What a conversation's turns so far end with.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (NOTHING, ASSISTANT)
# Longer conversations are searched in stretches of this many turns.
STRETCH = 16
# A turn is written as its role's initial (x: any other role), in upper case if its text is truncated;
# "-" has to be deleted.
_GONE = "-"
_SPACE = " \t\n\x0b\f\r"
# Turns whose codes are joined to one string before they are gathered by conversation, as a power of two.
_JOINED = 6
_FOUND = -1


def _after(state: int) -> int:
    """The state after the one turn, user or assistant, that may be added to any state."""
    return ASSISTANT if state == USER else USER


def _kept(turn: str, state: int) -> int | None:
    """The state after keeping a turn's role, if that is allowed."""
    if turn in "sS":
        return SYSTEM if state == NOTHING else None
    wanted = "aA" if state == USER else "uU"
    return _after(state) if turn in wanted else None


@lru_cache(1 << 16)
def cheapest_edits(turns: str, start: int, goals: tuple[int, ...]) -> tuple[int, str]:
    """Cost and edits (D, I, K or R each) that lead from ``start`` over all ``turns`` to one of ``goals``."""
    least = [DELETE if t == _GONE else TRUNCATED if t.isupper() else 0 for t in turns]
    needs = {(i, state): cost for i, cost in enumerate(accumulate(reversed(least), initial=0)) for state in range(4)}
    total = len(turns)
    path: list[str] = []

    def search(place: int, state: int, budget: int) -> int:
        """``_FOUND``, or what the rest costs at least."""
        if (known := needs[total - place, state]) > budget:
            return known
        if place == total and state in goals:
            return _FOUND
        steps = [("I", INSERT, place, _after(state))]
        if place < total:
            turn = turns[place]
            steps.insert(0, ("D", DELETE, place + 1, state))
            if turn != _GONE:
                extra = TRUNCATED if turn.isupper() else 0
                if (kept := _kept(turn, state)) is not None:
                    steps.append(("K", extra, place + 1, kept))
                steps.append(("R", RELABEL + extra, place + 1, _after(state)))
        lowest = []
        for edit, cost, following, reached in steps:
            path.append(edit)
            if (rest := search(following, reached, budget - cost)) == _FOUND:
                return _FOUND
            path.pop()
            lowest.append(cost + rest)
        needs[total - place, state] = min(lowest)
        return min(lowest)

    limit = needs[total, start]
    while (needed := search(0, start, limit)) != _FOUND:
        limit = needed
    return limit, "".join(path)


def _reachable(turns: str, start: int, goal: int) -> bool:
    return goal >= USER or goal == start or (start, goal) == (NOTHING, SYSTEM) and bool({"s", "S"} & set(turns))


def plan_edits(turns: str) -> tuple[int, str]:
    """Cost and edits that make ``turns`` a complete conversation.

    A long conversation is searched stretch by stretch, from each state to
    each state.  No cheapest list of edits begins another one that ends in the
    same state, so the best lists of its stretches make up the best of all.
    """
    if len(turns) <= 2 * STRETCH:
        return cheapest_edits(turns, NOTHING, COMPLETE)
    best = {NOTHING: (0, "")}
    for at in range(0, len(turns), STRETCH):
        part = turns[at:at + STRETCH]
        reached: dict[int, tuple[int, str]] = {}
        for state, (cost, edits) in best.items():
            for goal in range(4):
                if _reachable(part, state, goal):
                    more, added = cheapest_edits(part, state, (goal,))
                    found = (cost + more, edits + added)
                    reached[goal] = min(reached.get(goal, found), found)
        best = reached
    return min(best[state] for state in COMPLETE if state in best)


def _steps(turns: str, edits: str) -> list[list[tuple[str, str | None]]]:
    """Each turn's edits, with the role that an edit gives; insertions at the end go with the last turn."""
    out, state, waiting = [], NOTHING, []
    for edit in edits:
        role = None
        if edit in "IR":
            state = _after(state)
            role = "user" if state == USER else "assistant"
        elif edit == "K":
            state = _kept(turns[len(out)], state)
        waiting.append((edit, role))
        if edit != "I":
            out.append(waiting)
            waiting = []
    if waiting:
        out[-1] += waiting
    return out


_PLAN = ("struct<illegal: long, cost: long, audit: string, "
         "edits: array<struct<place: long, steps: array<struct<edit: string, role: string>>>>>")


_STEPS = pa.list_(pa.struct({"edit": pa.string(), "role": pa.string()}))
_PLAN_TYPE = pa.struct({"illegal": pa.int64(), "cost": pa.int64(), "audit": pa.string(),
                        "edits": pa.list_(pa.struct({"place": pa.int64(), "steps": _STEPS}))})


def _plans(parts: pa.Array) -> pa.Array:
    """Plans for conversations given as strings of turn codes and role initials, each with its first place."""
    out = []
    for conversation in parts.to_pylist():
        turns = "".join(p["codes"] for p in conversation)
        roles = "".join(p["roles"] for p in conversation)
        places = [p["first"] + i for p in conversation for i in range(len(p["codes"]))]
        cost, audit = plan_edits(turns)
        steps = [[{"edit": e, "role": r} for e, r in steps] for steps in _steps(turns, audit)]
        out.append({"illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
                    "cost": cost, "audit": audit,
                    "edits": [{"place": p, "steps": s} for p, s in zip(places, steps)]})
    return pa.array(out, _PLAN_TYPE)


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns with their ``place`` in the order of conversation, turn (nulls first), role and text, and their faults.

    Ranges of this order are dealt to tasks, so a very long conversation is
    spread over several.
    """
    written = F.rtrim("text", F.lit(_SPACE))
    keys = ["conv_id", "turn", "role"]
    ranged = (turns.select("conv_id", F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"),
                           F.coalesce("text", F.lit("")).alias("text"))
              .repartitionByRange(*keys).sortWithinPartitions(*keys, "text"))
    return settled(ranged.select("*", F.monotonically_increasing_id().alias("place"), (written == "").alias("blank"),
                                 (~F.right(written, F.lit(1)).isin(".", "!", "?")).alias("truncated")), "turns")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Plans and repaired turns for conversations of ``turns (conv_id, turn, role, text)``.

    The first frame has a row per conversation: ``gaps`` in the turn numbers,
    turns that are ``blank``, ``duplicate`` (role and text came before) or
    ``truncated`` (no sentence mark at the end), each turn counted once under
    its first fault, ``illegal`` neighbours, and the ``cost`` and ``audit`` of
    the cheapest edits.  The second holds ``conv_id, place, step, role, text``
    of every turn of the repaired conversations; ``place, step`` give their
    order.  Null roles and texts count as empty, null turn numbers come first,
    and rows without a conversation id form one conversation.
    """
    rows = _ordered(turns)
    same = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))
    first = rows.groupBy("conv_id", same).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    initial = F.when(F.col("role") == "", " ").otherwise(F.left("role", F.lit(1)))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    fault = (F.when(F.col("blank"), "blank").when(F.col("new").isNull(), "duplicate")
             .when(F.col("truncated"), "truncated"))
    code = (F.when(F.col("fault").isin("blank", "duplicate"), _GONE)
            .when(F.col("fault") == "truncated", F.upper(known)).otherwise(known))
    coded = (rows.drop("text").join(first, "place", "left").withColumn("fault", fault)
             .select("conv_id", "turn", "place", "fault", F.struct("place", code.alias("code"), initial.alias("role"))
                     .alias("mark")))
    faults = ["blank", "duplicate", "truncated"]
    marks = F.array_sort(F.collect_list("mark"))
    parts = (coded.groupBy("conv_id", F.shiftright("place", _JOINED))
             .agg(F.min("place").alias("first"), marks.alias("marks"),
                  *[F.count_if(F.col("fault") == f).alias(f) for f in faults])
             .withColumn("part", F.struct("first", F.array_join("marks.code", "").alias("codes"),
                                          F.array_join("marks.role", "").alias("roles"))))
    numbers = (coded.groupBy("conv_id", "turn").agg(F.lit(1).alias("one")).groupBy(F.col("conv_id").alias("of"))
               .agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps")))
    plan = F.arrow_udf(_plans, _PLAN)
    plans = (parts.groupBy("conv_id").agg(F.array_sort(F.collect_list("part")).alias("parts"),
                                          *[F.sum(f).alias(f) for f in faults])
             .withColumn("plan", plan("parts")).select("conv_id", *faults, "plan.*"))
    plans = settled(plans.join(numbers, F.col("conv_id").eqNullSafe(F.col("of"))).drop("of"), "repair-plans")
    edits = plans.select(F.explode("edits").alias("edit")).select("edit.*")
    step = F.col("what")
    repaired = (rows.join(edits, "place").select("*", F.posexplode("steps").alias("step", "what"))
                .where(step["edit"] != "D")
                .select("conv_id", "place", "step", F.coalesce(step["role"], "role").alias("role"),
                        F.when(step["edit"] != "I", F.col("text")).otherwise("").alias("text")))
    return plans.drop("edits"), repaired
