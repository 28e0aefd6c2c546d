"""Repaired conversations against a search over all edits. All turns are made up for the test."""

import heapq
import random
import re
from hashlib import sha256

from tablerecon.llm.conversations import Turn, cheapest_edits, repair, reports

NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}


def faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        said = re.sub(r"[\x20\x09-\x0D]+$", "", text or "")
        found.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def search(rows):
    """Cheapest edits by trying all in order of cost, then of their initials."""
    kinds, queue, done = faults(rows), [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, lines = heapq.heappop(queue)
        if at == len(rows) and last in ("", "a"):
            return cost, audit, "\n".join(lines)
        # Equal costs come out in the order of their initials, but a longer one may still come first.
        if (cost, at, last, audit) in done:
            continue
        done.add((cost, at, last, audit))
        new = "assistant" if last == "u" else "user"
        if audit[-3:] != "III":
            heapq.heappush(queue, (cost + 3, audit + "I", at, new[0], (*lines, new + ":")))
        if at < len(rows):
            _, role, text = rows[at]
            extra = 3 if kinds[at] == "truncated" else 0
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, last, lines))
            if kinds[at] not in ("blank", "duplicate"):
                if (role or " ")[0] in NEXT[last]:
                    heapq.heappush(queue, (cost + extra, audit + "K", at + 1, role[0], (*lines, f"{role}:{text}")))
                heapq.heappush(queue, (cost + 3 + extra, audit + "R", at + 1, new[0], (*lines, f"{new}:{text}")))


def expected(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "", r[2] is not None, r[2] or ""))
    kinds, turns = faults(rows), {r[0] for r in rows} - {None}
    pairs = [(a[1] or "")[:1] + (b[1] or "")[:1] for a, b in zip(rows, rows[1:])]
    cost, audit, text = search(rows)
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    counts = [kinds.count(k) for k in ("blank", "duplicate", "truncated")]
    return gaps, *counts, sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, sha256(text.encode()).hexdigest()


def made_up(seed, conversations, most):
    rng, rows = random.Random(seed), []
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    texts = ["Yes.", "No!", "Why?", "well", "  ", "", None, "Ünd. \n", "so "]
    for key in range(conversations):
        for k in range(rng.randint(1, most)):
            role = ("user", "assistant")[k % 2] if rng.random() < 0.6 else rng.choice(roles)
            text = f"Turn {k}." if rng.random() < 0.6 else rng.choice(texts)
            rows.append((key or None, None if rng.random() < 0.05 else k + rng.choice([0, 0, 0, 1, 3]), role, text))
    return rows


def test_repairs_equal_a_search_over_all_edits(spark):
    rows = made_up(1, 250, 7)
    schema = "conv_id int, turn long, role string, text string, cost string, id long"
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], schema).repartition(5)
    found = {r[0]: tuple(r[1:]) for r in reports(repair(turns)).collect()}
    assert found == {key: expected([r[1:] for r in rows if r[0] == key]) for key in {r[0] for r in rows}}
    assert reports(repair(turns.limit(0))).count() == 0


def test_edits_leave_as_soon_as_they_are_final():
    read = 0

    def endless():
        nonlocal read
        while True:
            read += 1
            yield Turn(read, ("assistant", "user")[read % 2], f"Turn {read}.", False)

    for given, (edits, turn, _) in zip(range(1, 20_000), cheapest_edits(endless())):
        assert turn.turn == given and edits == ("Keep",) and read - given <= 3


def test_repaired_turns(spark):
    rows = [(1, 0, "user", "Hello."), (1, 1, "user", "Hello."), (1, 2, "user", "Anyone?"), (2, 5, "assistant", "Yes.")]
    turns = repair(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert [(r.edit, r.turn, r.role, r.fault, r.cost) for r in turns if r.conv_id == 1] == [
        ("Keep", 0, "user", None, 0), ("Delete", 1, None, "duplicate", 4), ("Rerole", 2, "assistant", None, 3)
    ]
    assert [(r.edit, r.role, r.text) for r in turns if r.conv_id == 2] == [("Insert", "user", ""), ("Keep", "assistant", "Yes.")]
