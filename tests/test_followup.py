"""Jobs that follow up a reconciliation, over small tables that the tests write."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tablerecon.plans import accounts, changes, ledger, profiles

LEDGER = "txn_id bigint, account_no string, amount string"


def save(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_repair_covers_updates_inserts_deletes_and_copies(spark, scratch):
    save(spark, scratch, "legacy_txn", [(1, "a", "5"), (2, "a", "6"), (3, None, "7"), (3, None, "7"), (4, "b", "1")], LEDGER)
    save(spark, scratch, "migrated_txn", [(1, "a", "5"), (2, "a", "9"), (3, "", "7"), (5, "b", "1"), (4, "b", "1"), (4, "b", "1")], LEDGER)
    assert sorted_rows(ledger.repair_migrated_ledger(spark, scratch)) == [
        ("D", "4", 2, "b", "1"), ("D", "5", 1, "b", "1"), ("I", "3", 2, "", "7"), ("U", "2", 1, "a", "6"),
    ]


def test_a_repair_that_fails_is_reported(spark, scratch, monkeypatch):
    save(spark, scratch, "legacy_txn", [(1, "a", "5")], LEDGER)
    save(spark, scratch, "migrated_txn", [(1, "a", "6")], LEDGER)
    monkeypatch.setattr(ledger.keyed, "repaired", lambda pair, keys, changes: pair.right.select(*pair.common))
    with pytest.raises(ledger.RepairError):
        ledger.repair_migrated_ledger(spark, scratch)


def test_followup_tells_resolved_open_and_new(spark, scratch):
    save(spark, scratch, "legacy_txn", [(1, "a", "5"), (2, "a", "6"), (3, "a", "7"), (4, "a", "8")], LEDGER)
    save(spark, scratch, "migrated_txn", [(1, "a", "5"), (2, "a", "0"), (3, "a", "0"), (4, "a", "8")], LEDGER)
    at = dt.datetime(2026, 1, 1)
    feed = [(1, at, "U", 2, "a", "6"), (2, at, "D", 3, None, None), (3, at, "U", 4, "a", "9"), (3, at, "U", 4, "a", "9")]
    save(spark, scratch, "migrated_txn_changes", feed, "change_seq bigint, commit_ts timestamp_ntz, op string, " + LEDGER)
    assert sorted_rows(changes.difference_followup(spark, scratch)) == [("2", 2, 0, "resolved"), ("3", 2, 1, "open"), ("4", 0, 2, "new")]


def test_daily_balances_carry_both_sides_forward(spark, scratch):
    day = lambda d: dt.date(2024, 1, d)
    at = lambda h: dt.datetime(2024, 2, 1, h)
    postings = [("a", day(1), 1.5), ("a", day(1), 0.1 + 0.2), ("a", day(3), float("nan")), ("a ", day(4), -2.0), ("b", day(2), None)]
    save(spark, scratch, "legacy_txn", postings, "account_no string, posting_date date, amount double")
    reports = [("a", day(2), 1.0, at(1)), ("a", day(2), 3.0, at(2)), ("a", day(2), 2.0, at(2)), ("c", day(1), 4.0, at(1))]
    reports = [(a, d, Decimal(str(b)), t) for a, d, b, t in reports]
    save(spark, scratch, "migrated_balance", reports, "account_no string, balance_date date, closing_balance decimal(18,2), reported_at timestamp_ntz")
    money = lambda v: None if v is None else Decimal(str(v)).quantize(Decimal("0.000001"))
    expected = [("a", 1, 1.8, None, 1.8), ("a", 2, 1.8, 3, -1.2), ("a", 3, 1.8, 3, -1.2), ("a", 4, -0.2, 3, -3.2), ("b", 2, 0, None, 0), ("c", 1, 0, 4, -4)]
    found = sorted_rows(accounts.account_daily_balances(spark, scratch))
    assert found == [(a, day(d), money(x), money(y), money(z)) for a, d, x, y, z in expected]


def test_broken_links_on_both_sides(spark, scratch):
    numbers = {"legacy_txn": ["1", "1 ", "2", None], "migrated_txn": ["2", "3", "3"], "legacy_account": ["2", "3", "9"], "migrated_account": ["1", "2", "2"]}
    for name, values in numbers.items():
        save(spark, scratch, name, [(v,) for v in values], "account_no string")
    assert sorted_rows(accounts.broken_account_links(spark, scratch)) == [
        ("Datasource1", "", 1, False), ("Datasource1", "1", 2, True), ("Datasource2", "3", 2, True),
    ]


def test_history_compares_with_the_last_good_run(spark, scratch):
    save(spark, scratch, "recon_profiles", [(1, "daily"), (2, "unused")], "profile_id bigint, profile_name string")
    at = lambda d, h: dt.datetime(2025, 1, d, h)
    runs = [
        (11, 1, at(1, 1), "error", "timeout", None),
        (12, 1, at(1, 2), "ok", None, 5),
        (13, 1, at(1, 3), "error", "timeout", None),
        (15, 1, at(3, 1), "ok", None, 4),
        (14, 1, at(3, 1), "ok", None, 7),
        (14, 1, at(3, 1), "ok", None, 7),
        (16, 8, at(1, 1), "ok", None, 1),
    ]
    save(spark, scratch, "recon_runs", runs, "run_id bigint, profile_id bigint, started_at timestamp_ntz, status string, error string, unmatched_rows bigint")
    found = profiles.profile_history(spark, scratch).select("run_id", "run_no", "previous_unmatched_rows", "delta", "regressed")
    assert sorted_rows(found) == [(11, 1, None, None, False), (12, 2, None, None, False), (13, 3, 5, None, True), (14, 4, 5, 2, True), (15, 5, 7, -3, False)]
