"""Whole jobs over small tables that the tests write."""

from __future__ import annotations

import datetime as dt
import threading

import pytest

from tablerecon.plans import changes, extracts, profiles, reports, triage

LEDGER = "txn_id bigint, posting_date string, amount string"
CHANGES = "change_seq bigint, commit_ts timestamp_ntz, op string, txn_id bigint, posting_date string, amount string"


def save(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{folder}/{name}.parquet")


def sorted_rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture()
def extract_dir(spark, scratch):
    # Made-up extracts: one changed amount, one record on each side only, and a column that is text in one file.
    files = [(1, 7, "source", "txn", ","), (2, 7, "target", "txn", ";")]
    save(spark, scratch, "extract_files", files, "file_id bigint, pair_id bigint, side string, dataset string, delimiter string")
    texts = {1: ["Txn ID,Amount,Code", "1,5,1", "2,6,2", "3,7,3"], 2: ["txn_id;amount;code", "1;5;1", "2;9;x", "4;7;3"]}
    lines = [(f, i, line) for f, text in texts.items() for i, line in enumerate(text, 1)]
    save(spark, scratch, "extract_lines", lines, "file_id bigint, line_no bigint, line string")
    return scratch


def test_every_view_of_extract_pairs(spark, extract_dir):
    assert sorted_rows(extracts.reconcile_extract_pairs(spark, extract_dir)) == [(7, "txn", 3, 3, 3, 0, 0, 4)]
    assert sorted_rows(extracts.extract_findings(spark, extract_dir)) == [
        (7, 0, "Dtype mismatch", "code", "S1=double S2=string", 1),
        (7, 1, "Row differences", "PK-aligned differences", "Rows with any non-key column differing", 1),
        (7, 2, "Unmatched rows", "Present on one side only", "See unmatched_rows view", 4),
        (7, 3, "Column distribution diff", "amount", "Top Δ across values", 2),
        (7, 4, "Column distribution diff", "code", "Top Δ across values", 2),
        (7, 5, "Column distribution diff", "txn_id", "Top Δ across values", 2),
    ]
    deltas = extracts.extract_value_count_deltas(spark, extract_dir).where("column_name = 'amount'")
    assert sorted_rows(deltas) == [
        (7, "amount", "5", 1, 1, 0, ""),
        (7, "amount", "6", 1, 0, 1, "Datasource1"),
        (7, "amount", "7", 1, 1, 0, ""),
        (7, "amount", "9", 0, 1, -1, "Datasource2"),
    ]


def test_extract_pairs_are_reported_once_when_both_files_are_there(spark, extract_dir):
    manifest = "file_id bigint, pair_id bigint, side string, dataset string, delimiter string"
    first = (7, "txn", 3, 3, 3, 0, 0, 4)
    arrive = lambda: sorted_rows(extracts.extract_arrival_reconcile(spark, extract_dir, f"{extract_dir}/state"))
    assert arrive() == [first]
    # Made-up records of a second pair, whose files come one after the other.
    lines = [(f, i, line) for f in (3, 4) for i, line in enumerate(["txn id|amount", "1|5", f"2|{f}"], 1)]
    save(spark, extract_dir, "extract_lines", lines, "file_id bigint, line_no bigint, line string")
    save(spark, extract_dir, "extract_files", [(3, 8, "source", "txn", "|")], manifest)
    assert arrive() == [first]
    save(spark, extract_dir, "extract_files", [(4, 8, "target", "txn", "|")], manifest)
    assert arrive() == [first, (8, "txn", 2, 2, 2, 0, 0, 2)]
    # Each file was parsed once, when its pair was complete.
    assert spark.read.parquet(f"{extract_dir}/state/parsed/*/records").count() == 6 + 4


def test_failing_profile_does_not_stop_others(spark, extract_dir, monkeypatch):
    schema = "profile_id bigint, key_text string, left_kind string, left_ref string, right_kind string, right_ref string, row_limit int, low_memory boolean, timeout_minutes int"
    saved = [(n, "txn id", "extract", "txn", "extract", "txn", 0, False, 0) for n in (1, 2, 2)]
    save(spark, extract_dir, "recon_profiles", saved, schema)
    run, calls = profiles.run_profile, []

    def sometimes(spark, data_dir, profile, catalog, out):
        calls.append(profile["profile_id"])
        if profile["profile_id"] == 1:
            raise RuntimeError("made up for the test")
        return run(spark, data_dir, profile, catalog, out)

    monkeypatch.setattr(profiles, "run_profile", sometimes)
    state = f"{extract_dir}/state"
    spark.range(0).write.parquet(f"{state}/outcomes/profile=2/copy=1")  # as left by a stop while writing
    for _ in range(2):  # the second run finds all of them done
        got = [tuple(r) for r in profiles.run_saved_profiles(spark, extract_dir, state).collect()]
        assert got == [(1, None, "error", "failed", None, None, None)] + [(2, 7, "ok", None, 3, 3, 4)] * 2
    assert calls == [1, 2, 2]


def test_profiles_run_side_by_side(spark, scratch, monkeypatch):
    schema = "profile_id bigint, timeout_minutes int"
    save(spark, scratch, "recon_profiles", [(1, 0), (2, 1)], schema)
    both = threading.Barrier(2, timeout=20)

    def meet(spark, data_dir, profile, catalog, out):
        both.wait()
        return [(profile["profile_id"], None, "ok", None, spark.range(5).count(), 0, 0)]

    monkeypatch.setattr(profiles, "run_profile", meet)
    assert sorted_rows(profiles.run_saved_profiles(spark, scratch)) == [(n, None, "ok", None, 5, 0, 0) for n in (1, 2)]


def test_month_without_rows_ends(spark, scratch):
    both = [(1, "2024-01-05", "1"), (2, "2024-02-05", "2"), (3, None, "3")]
    for folder, rows in (("old", both), ("new", both[1:])):
        for name in ("legacy_txn", "migrated_txn"):
            save(spark, f"{scratch}/{folder}", name, rows, LEDGER)
    out = f"{scratch}/months"
    month = lambda name: (name, 1, 1, 0, 0)
    assert sorted_rows(reports.monthly_reconcile(spark, f"{scratch}/old", out_dir=out)) == [month(""), month("2024-01"), month("2024-02")]
    assert len(reports.monthly_reconcile(spark, f"{scratch}/new", ["2024-02"], out).collect()) == 3
    assert sorted_rows(reports.monthly_reconcile(spark, f"{scratch}/new", ["2024-01"], out)) == [month(""), month("2024-02")]
    assert len(reports.monthly_reconcile(spark, f"{scratch}/old", out_dir=out).collect()) == 3


def test_feed_jobs_go_on_where_they_stopped(spark, scratch):
    save(spark, scratch, "legacy_txn", [(1, "d", "1"), (2, "d", "2"), (10, "d", "3")], LEDGER)
    loaded = [(1, "d", "1", "L", dt.datetime(2026, 1, 1)), (2, "d", "x", "L", dt.datetime(2026, 1, 1))]
    save(spark, scratch, "migrated_txn", loaded, LEDGER + ", load_batch string, loaded_at timestamp_ntz")
    day = dt.datetime(2026, 1, 2)
    expected = [
        ([(1, day, "U", 2, "d", "2")], [("Datasource1", "10", "d", "3")], 1),
        ([(1, day, "U", 2, "d", "2"), (2, day, "U", 1, "d", "9")], [("Datasource1", "1", "d", "1"), ("Datasource2", "1", "d", "9"), ("Datasource1", "10", "d", "3")], 2),
    ]
    for batch, unmatched, changed in expected:
        save(spark, scratch, "migrated_txn_changes", batch, CHANGES)
        for _ in range(2):  # the second call finds nothing new
            report = changes.streaming_unmatched_rows(spark, scratch, f"{scratch}/report")
            assert [tuple(r) for r in report.collect()] == unmatched
        daily = changes.changes_per_day(spark, scratch, f"{scratch}/daily")
        assert sorted_rows(daily) == [(day.date(), "U", changed)]


def test_shares_and_value_diffs(spark, scratch):
    save(spark, scratch, "legacy_txn", [(n, "d", "1") for n in range(4)], LEDGER)
    save(spark, scratch, "migrated_txn", [(n, "d", "1") for n in range(3)] + [(9, "d", "1"), (9, "d", "1")], LEDGER)
    assert sorted_rows(triage.sampled_unmatched_share(spark, scratch)) == [("Datasource1", 0.25), ("Datasource2", 0.4)]
    diffs = triage.approx_column_value_diffs(spark, scratch).where("delta <> 0")
    assert sorted_rows(diffs) == [
        ("amount", "1", 4, 5, -1, ""),
        ("posting_date", "d", 4, 5, -1, ""),
        ("txn_id", "3", 1, 0, 1, "Datasource1"),
        ("txn_id", "9", 0, 2, -2, "Datasource2"),
    ]
