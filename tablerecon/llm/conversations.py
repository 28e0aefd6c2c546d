"""Repair the structure of conversations with the cheapest edits.

A sound conversation is empty, or has an optional system turn and then pairs of
a user and an assistant turn. Turns are kept, given another role, deleted or
inserted (as empty ones), each at a fixed cost. The cheapest edits are found by
the Viterbi method: after every turn, one best path is known for each role that
the repaired conversation may end with by then. Of equally cheap paths, the one
whose edits' initials come first in ASCII order is taken.

The paths form a tree of backpointers. Every step counts the steps that build
on it; those that none builds on are dropped. As soon as all paths share
a step, it is final and leaves the tree. So a conversation of any length streams
through a task, which holds only the turns that are still undecided. Where paths
of equal cost meet, their whole undecided parts are compared.

Turns are taken in the order of ``turn`` (null first); turns of the same number
by role and text. A turn's first fault counts:

* blank: nothing but white space; deleted. Null texts are blank.
* duplicate: role and text were seen earlier in the conversation; deleted.
* truncated: the text doesn't end with a full stop, exclamation or question
  mark. Such turns can stay at an extra cost.

Rows with a null conversation id are one conversation. Turns whose role begins
with no known initial, null ones included, can't be kept as they are. All of a
conversation is read by one task, sorted on disk if need be.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "Keep", "Rerole", "Delete", "Insert"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3

#: Initial of the last role ("" before the first) -> initials that may follow.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
#: The role that a new turn or a turn with another role gets.
FITTING = {"": "user", "s": "user", "u": "assistant", "a": "user"}
#: Insertions that end a conversation soundly.
CLOSING = {"": 0, "s": 2, "u": 1, "a": 0}
#: A path can imitate how any other goes on with at most one insertion and one deletion.
IMITATION = COSTS[INSERT] + COSTS[DELETE]

_BLANK = " \t\n\x0b\x0c\r"
_EDITS = "edit string, turn long, old_role string, role string, text string, fault string, cost long"


class Turn(NamedTuple):
    turn: int | None
    role: str | None
    text: str | None
    repeated: bool

    def fault(self) -> str | None:
        said = (self.text or "").strip(_BLANK)
        if not said:
            return "blank"
        return "duplicate" if self.repeated else None if said[-1] in ".!?" else "truncated"


class Step:
    """The edits that one turn brings on one path: perhaps insertions, then its own."""

    __slots__ = ("before", "heirs", "edits", "turn", "fault")

    def __init__(self, before: Step | None, edits: tuple[str, ...], turn: Turn | None, fault: str | None) -> None:
        self.before, self.edits, self.turn, self.fault = before, edits, turn, fault
        self.heirs: set[Step] = set()


def _initials(step: Step | None, edits: tuple[str, ...] = ()) -> str:
    """The undecided edits up to ``step``, then ``edits``, by their initials."""
    parts = ["".join(e[0] for e in edits)]
    while step:
        parts.append("".join(e[0] for e in step.edits))
        step = step.before
    return "".join(reversed(parts))


def _cheaper(cost: int, step: Step, edits: tuple[str, ...], best: tuple[int, Step, tuple[str, ...]] | None) -> bool:
    if best is None or cost != best[0]:
        return best is None or cost < best[0]
    return _initials(step, edits) < _initials(*best[1:])


def _choices(last: str, turn: Turn, fault: str | None) -> Iterator[tuple[str, int, tuple[str, ...]]]:
    """(new last initial, cost, edits) for each way to go on from ``last`` with ``turn``.

    A deletion comes before insertions: that costs the same and sorts first.
    """
    yield last, COSTS[DELETE], (DELETE,)
    if fault in ("blank", "duplicate"):
        return
    initial, extra = (turn.role or "")[:1], TRUNCATED_COST if fault else 0
    for inserted in range(3):
        edits, cost = (INSERT,) * inserted, inserted * COSTS[INSERT] + extra
        if initial and initial in FOLLOWS[last]:
            yield initial, cost, (*edits, KEEP)
        yield FITTING[last][0], cost + COSTS[REROLE], (*edits, REROLE)
        last = FITTING[last][0]


def cheapest_edits(turns: Iterable[Turn]) -> Iterator[tuple[tuple[str, ...], Turn | None, str | None]]:
    """(edits, turn, fault) for each turn, as soon as they are final; last the insertions at the end."""
    root = Step(None, (), None, None)
    paths = {"": (0, root)}
    for turn in turns:
        fault, best = turn.fault(), {}
        for last, (spent, step) in paths.items():
            for state, cost, edits in _choices(last, turn, fault):
                if _cheaper(spent + cost, step, edits, best.get(state)):
                    best[state] = (spent + cost, step, edits)
        least = min(cost for cost, _, _ in best.values())
        ends, paths = [step for _, step in paths.values()], {}
        for state, (cost, step, edits) in best.items():
            if cost <= least + IMITATION:
                paths[state] = cost - least, Step(step, edits, turn, fault)
                step.heirs.add(paths[state][1])
        for step in ends:
            while not step.heirs:
                step.before.heirs.remove(step)
                step = step.before
        while len(root.heirs) == 1:
            (root,) = root.heirs
            root.before = None
            yield root.edits, root.turn, root.fault
            root.edits = ()
    best = None
    for last, (spent, step) in paths.items():
        edits = (INSERT,) * CLOSING[last]
        if _cheaper(spent + COSTS[INSERT] * len(edits), step, edits, best):
            best = spent + COSTS[INSERT] * len(edits), step, edits
    _, step, closing = best
    rest = []
    while step is not root:
        rest.append((step.edits, step.turn, step.fault))
        step = step.before
    yield from reversed(rest)
    yield closing, None, None


def _edited(turns: Iterable[Turn]) -> Iterator[tuple]:
    """The rows of ``_EDITS`` for one conversation."""
    last = ""
    for edits, turn, fault in cheapest_edits(turns):
        for edit in edits:
            if edit == INSERT:
                row = None, None, FITTING[last], "", None, COSTS[INSERT]
            else:
                role = {KEEP: turn.role, REROLE: FITTING[last], DELETE: None}[edit]
                extra = TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0
                row = turn.turn, turn.role, role, turn.text, fault, COSTS[edit] + extra
            last = last if edit == DELETE else row[2][0]
            yield edit, *row


def _streamed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + sum(len(x) for x in row if isinstance(x, str))
        if size > 4 << 20:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    text, number = pa.string(), pa.int64()
    kinds = {"edit": text, "turn": number, "old_role": text, "role": text, "text": text, "fault": text, "cost": number}
    rows = ((key, *row) for key, turns in groupby(_streamed(batches), lambda r: r[0]) for row in _edited(Turn(*t[1:]) for t in turns))
    yield from _batches(rows, pa.schema({"id": text, **kinds}))


def repair(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Every edit of every conversation: ``id_col``, edit, turn, old_role, role, text, fault and cost.

    The repaired conversation is what isn't deleted, with its ``role``. Rows of a
    conversation follow each other in order, all in one partition.
    """
    kind = turns.schema[id_col].dataType.simpleString()
    rows = turns.select(
        F.col(id_col).cast("string").alias("id"), F.col(turn_col).cast("long").alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text")
    )
    order = [F.asc_nulls_first("turn"), "role", "text"]
    seen = Window.partitionBy("id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    # The window keeps the partitions by id, so texts are shuffled once.
    marked = rows.repartition("id").withColumn("repeated", F.row_number().over(seen) > 1)
    edits = marked.sortWithinPartitions("id", *order, "repeated").mapInArrow(_repair, f"id string, {_EDITS}")
    return edits.withColumn("id", F.col("id").cast(kind)).withColumnRenamed("id", id_col)


def _count_faults(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def reports() -> Iterator[tuple]:
        for key, rows in groupby(_streamed(batches), lambda r: r[0]):
            faults, audit, digest, between = {"blank": 0, "duplicate": 0, "truncated": 0}, [], sha256(), b""
            first = last = before = None
            distinct = illegal = total = 0
            for _, edit, turn, old_role, role, text, fault, cost in rows:
                audit.append(edit[0])
                total += cost
                if edit != DELETE:
                    digest.update(between + f"{role}:{text}".encode())
                    between = b"\n"
                if edit == INSERT:
                    continue
                if fault:
                    faults[fault] += 1
                if turn is not None and turn != last:
                    first, last, distinct = turn if first is None else first, turn, distinct + 1
                initial = (old_role or "")[:1]
                illegal += before is not None and before + initial not in ("su", "ua", "au")
                before = initial
            gaps = last - first + 1 - distinct if distinct else 0
            yield key, gaps, *faults.values(), illegal, total, "".join(audit), digest.hexdigest()

    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema({"id": pa.string(), **dict.fromkeys(names, pa.int64()), "audit": pa.string(), "repaired_sha256": pa.string()})
    yield from _batches(reports(), schema)


def reports(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repair``'s result, which must be passed on as it is.

    gaps (missing turn numbers), faults by kind, illegal (neighbouring roles
    that can't follow each other), cost, audit (the edits' initials) and the
    digest of the repaired conversation as lines of ``role:text``.
    """
    id_col, kind = repaired.columns[0], repaired.schema[0].dataType.simpleString()
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    rows = repaired.withColumn(id_col, F.col(id_col).cast("string")).mapInArrow(_count_faults, f"id string, {counts}")
    return rows.withColumn("id", F.col("id").cast(kind)).withColumnRenamed("id", id_col)
