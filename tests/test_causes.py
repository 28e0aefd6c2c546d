"""Jobs that tell where differences come from, and the merge of corrections, over made-up ledgers."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from fractions import Fraction
from itertools import combinations

import pytest
from tablerecon.plans import accounts, changes, ledger
from tests.test_followup import LEDGER, save, sorted_rows

money = lambda v: Decimal(str(v)).quantize(Decimal("0.000001"))


def slices_by_hand(rows, names, top):
    """The same report from the definition: every slice counted over all rows."""
    total, changed = len(rows), sum(r[-1] for r in rows)
    if changed in (0, total):
        return []
    counts = {}
    for size in (1, 2):
        for places in combinations(range(len(names)), size):
            for r in rows:
                n = counts.setdefault((places, tuple(r[p] for p in places)), [0, 0])
                n[0] += 1
                n[1] += r[-1]
    excess = {k: d - Fraction(n * changed, total) for k, (n, d) in counts.items()}
    single = lambda places, values, k: excess[(places[k],), (values[k],)]
    good = [k for k, x in excess.items() if x > 0 and (len(k[0]) == 1 or x > max(single(*k, 0), single(*k, 1)))]
    named = sorted((-excess[k], len(k[0]), [names[p] for p in k[0]], list(k[1]), *counts[k]) for k in good)[:top]
    return [(i + 1, columns, values, n, d, float(-x)) for i, (x, _, columns, values, n, d) in enumerate(named)]


def test_amount_difference_by_cause(spark, scratch):
    legacy = [(1, "a", "5"), (2, "a", "6"), (3, "a", "7"), (4, "a", "nan"), (5, "b", "1"), (5, "b", "1"), (7, None, "2")]
    migrated = [(1, "a", "5.0000001"), (2, "b", "6"), (3, "a", "7.5"), (5, "b", "1"), (6, "c", ""), (6, "c", "-3"), (7, "", "1")]
    save(spark, scratch, "legacy_txn", legacy, LEDGER)
    save(spark, scratch, "migrated_txn", migrated, LEDGER)
    want = [("", "changed", 1, 1), ("a", "changed", 1, -0.5), ("a", "missing", 1, 0), ("a", "moved", 1, 6), ("b", "missing", 1, 1), ("b", "moved", 1, -6), ("c", "extra", 2, 3)]
    assert sorted_rows(ledger.explain_amount_difference(spark, scratch)) == [(a, c, n, money(x)) for a, c, n, x in want]


def test_amount_difference_adds_up(spark, tiny):
    found = ledger.explain_amount_difference(spark, tiny).groupBy().sum("amount").first()[0]
    assert found == ledger.daily_control_totals(spark, tiny).groupBy().sum("amount_diff").first()[0] != 0


def test_breaks_of_reported_balances(spark, scratch):
    day = lambda d: dt.date(2024, 1, d)
    postings = [(1, "a", 1, 5.0), (2, "a", 2, 3.0), (2, "a", 2, 3.0), (3, "a", 2, 3.0), (4, "a", 3, 1.0), (5, "a", 5, None), (6, "b", 1, 2.0), (7, "c", 1, 4.0), (8, "c", 2, 1.0)]
    save(spark, scratch, "legacy_txn", [(t, a, day(d), x) for t, a, d, x in postings], "txn_id bigint, account_no string, posting_date date, amount double")
    reports = [("a", 1, 5), ("a", 2, 11), ("a", 3, 12), ("a", 4, 15), ("a", 5, 14), ("b", 1, 2), ("c", 2, 4), ("c", 2, 4)]
    reports = [(a, day(d), Decimal(x), dt.datetime(2024, 2, 1)) for a, d, x in reports]
    save(spark, scratch, "migrated_balance", reports, "account_no string, balance_date date, closing_balance decimal(18,2), reported_at timestamp_ntz")
    # Account a has 5, 14, 15, 15, 15 by its postings: one of three equal ones was left out on day 2.
    want = [("a", 2, 3, 3, 3, False, [2, 3]), ("a", 5, 5, 1, 1, True, []), ("c", 1, 1, 4, 4, False, [7]), ("c", 2, 2, 1, -3, True, [])]
    found = accounts.trace_balance_breaks(spark, scratch).select("account_no", "first_day", "last_day", "delta", "step", "is_open", "txn_ids")
    assert sorted_rows(found) == [(a, day(f), day(l), money(d), money(s), o, t) for a, f, l, d, s, o, t in want]


FEED = "change_seq bigint, commit_ts timestamp_ntz, op string, " + LEDGER
AT = dt.datetime(2026, 1, 1)


def merged(spark, folder, legacy, migrated, feed):
    save(spark, folder, "legacy_txn", legacy, LEDGER)
    save(spark, folder, "migrated_txn", migrated, LEDGER)
    save(spark, folder, "migrated_txn_changes", [(k, AT, *c) for k, c in enumerate(feed)], FEED)
    return sorted_rows(changes.merge_ledger_corrections(spark, folder))


def test_corrections_keep_later_changes(spark, scratch):
    legacy = [(1, "a", "5"), (1, "a", "5"), (2, "a", "6"), (3, "a", "7"), (4, "a", "8"), (5, "a", "9"), (5, "a", "1")]
    loaded = [(1, "a", "0"), (2, "x", "6"), (3, "a", "0"), (4, "a", "8"), (5, "a", "2"), (5, "a", "9"), (6, "f", "1"), (7, "g", "1")]
    feed = [("U", 2, "x", "60"), ("U", 3, "a", "1"), ("D", 4, None, None), ("U", 5, "b", "2"), ("I", 8, "h", "1"), ("U", 7, "g", "2"), ("U", 3, "a", "70")]
    assert merged(spark, scratch, legacy, loaded, feed) == [
        ("1", "a", "5", []), ("1", "a", "5", []), ("2", "a", "60", []), ("3", "a", "70", ["amount"]), ("5", "b", "1", []), ("7", "g", "2", []), ("8", "h", "1", []),
    ]


def test_without_changes_the_merge_gives_the_legacy_rows(spark, scratch):
    legacy = [(1, "a", "5"), (1, "a", "5"), (2, None, "6")]
    assert merged(spark, scratch, legacy, [(1, "a", "0"), (3, "b", "1")], []) == [("1", "a", "5", []), ("1", "a", "5", []), ("2", "", "6", [])]
