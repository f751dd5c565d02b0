"""Repair of conversations: a generalised LR parser that edits turns until their roles fit the grammar.

A conversation is ``Pairs``, or ``system Pairs``, or nothing; ``Pairs`` is one or more ``user assistant``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
ROLES = {"u": "user", "a": "assistant"}
#: Faults of a turn, as marked in :func:`cheapest_edits`.
UNUSABLE, TRUNCATED, SOUND = "-~."

# States of the parser, named for what lies on top of the stack.
START, SYSTEM, USER, ASSISTANT, PAIRS, SYSTEM_PAIRS, NEXT_USER, NEXT_ASSISTANT = range(8)
SHIFT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT,
         (PAIRS, "u"): NEXT_USER, (SYSTEM_PAIRS, "u"): NEXT_USER, (NEXT_USER, "a"): NEXT_ASSISTANT}
#: A complete pair: how many symbols become ``Pairs``.
REDUCE = {ASSISTANT: 2, NEXT_ASSISTANT: 3}
GOTO = {START: PAIRS, SYSTEM: SYSTEM_PAIRS}
ACCEPT = (START, PAIRS, SYSTEM_PAIRS)
#: Audits are cut to their order when they grow by so many edits, which keeps long conversations linear.
_FOLD = 4096


class Top(NamedTuple):
    """A node of the graph-structured stack: its state, the node below, and the cheapest edits that lead to it.

    Tops compare by ``(cost, order, edits)``: ``order`` stands for the edits in ``before``, which are
    equally many for all live tops.
    """

    cost: int
    order: int
    edits: str
    state: int
    below: Top | None
    before: tuple | None

    def push(self, role: str, edit: str, cost: int) -> Top | None:
        """Shift a role, reducing a pair that it completes; none if the grammar has no such role here."""
        state = SHIFT.get((self.state, role))
        if state is None:
            return None
        below = self
        if state in REDUCE:
            for _ in range(REDUCE[state] - 1):
                below = below.below
            state = GOTO[below.state]
        return Top(self.cost + cost, self.order, self.edits + edit, state, below, self.before)


def _merge(tops: dict[int, Top], new: Top | None) -> bool:
    """Keep the cheaper of two equal stack tops, and of equally cheap ones that with the smaller audit."""
    if new is None or (new.state in tops and tops[new.state][:3] <= new[:3]):
        return False
    tops[new.state] = new
    return True


def _with_inserts(tops: dict[int, Top]) -> dict[int, Top]:
    """Also reach the tops that inserted turns lead to."""
    fresh = list(tops.values())
    while fresh:
        top = fresh.pop()
        for role in ROLES:
            new = top.push(role, INSERT, COST[INSERT])
            if _merge(tops, new):
                fresh.append(new)
    return tops


def _fold(tops: dict[int, Top]) -> dict[int, Top]:
    length = min(len(t.edits) for t in tops.values())
    heads = sorted({(t.order, t.edits[:length]) for t in tops.values()})
    return {s: t._replace(order=heads.index((t.order, t.edits[:length])), edits=t.edits[length:], before=(t.before, t.edits[:length]))
            for s, t in tops.items()}


@lru_cache(maxsize=1 << 16)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of turns, each given as its role's initial and its fault.

    Keeping is free, another role or an inserted turn costs 3, deleting 4; a truncated turn that stays costs 3
    more, and an unusable one must go.  The audit names the edits in order, the first by ASCII among the cheapest.
    """
    tops = {START: Top(0, 0, "", START, None, None)}
    for i in range(0, len(turns), 2):
        role, fault = turns[i], turns[i + 1]
        after: dict[int, Top] = {}
        for top in _with_inserts(tops).values():
            _merge(after, top._replace(cost=top.cost + COST[DELETE], edits=top.edits + DELETE))
            if fault != UNUSABLE:
                more = TRUNCATED_COST if fault == TRUNCATED else 0
                _merge(after, top.push(role, KEEP, more))
                for other in ROLES:
                    _merge(after, top.push(other, REROLE, COST[REROLE] + more))
        tops = _fold(after) if len(next(iter(after.values())).edits) > _FOLD else after
    best = min(t for s, t in _with_inserts(tops).items() if s in ACCEPT)
    parts, before = [best.edits], best.before
    while before:
        before, part = before
        parts.append(part)
    return best.cost, "".join(reversed(parts))


def _apply(audit: str, turns: list[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """The repaired turns.  Roles that an edit sets follow from the one before."""
    left, last = iter(turns), ""
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(left)
        if edit != DELETE:
            if edit != KEEP:
                role = ROLES["a" if last == "u" else "u"]
            last = role[:1]
            yield role, text


_SPACE = " \t\n\v\f\r"


def _repair(turns: list[tuple[int | None, str, str]]) -> dict:
    """The report and the repaired turns of one conversation, given as ``(turn, role, text)`` in order."""
    seen, marks = set(), []
    for _, role, text in turns:
        end = text.rstrip(_SPACE)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else ""
        seen.add((role, text))
        marks.append((role[:1] or "?", fault))
    cost, audit = cheapest_edits("".join(r + {"": SOUND, "truncated": TRUNCATED}.get(f, UNUSABLE) for r, f in marks))
    numbers = {t for t, _, _ in turns if t is not None}
    faults = [f for _, f in marks]
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(marks, marks[1:])),
        "cost": cost, "audit": audit,
        "repaired": [{"role": r, "text": t} for r, t in _apply(audit, [t[1:] for t in turns])],
    }


def _repair_sorted(schema: pa.Schema):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, turns, done = None, [], []
        for batch in batches:
            for conversation, *turn in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text"))):
                if turns and conversation != name:
                    done.append({"conv_id": name, **_repair(turns)})
                    turns = []
                name = conversation
                turns.append(turn)
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
                done = []
        if turns:
            yield pa.RecordBatch.from_pylist([{"conv_id": name, **_repair(turns)}], schema)

    return run


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repair every conversation of rows ``(conv_id, turn, role, text)`` at the least cost.

    Returns one row per conversation: turn numbers missing between the first and the last (``gaps``); turns
    that are ``blank``, a ``duplicate`` of an earlier one or ``truncated``, each counted once; ``illegal`` neighbours; the
    ``cost`` and ``audit`` of :func:`cheapest_edits`; and ``repaired``, the turns that a model can be trained on.

    Turns are taken in order of their number, those without one first, equal numbers by role and text.  A null role or text
    reads as one space.  Rows without a ``conv_id`` are one conversation.  A conversation is one record, so one
    task holds its turns; the many conversations of a task pass one after the other.
    """
    key = turns.schema["conv_id"].dataType.simpleString()
    out = turns.sparkSession.createDataFrame(
        [], f"conv_id {key}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
            "repaired array<struct<role: string, text: string>>").schema
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(_repair_sorted(to_arrow_schema(out)), out)
