"""Ledger and account reports over a few rows, against results worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tablerecon.plans import accounts, ledger, triage

ONE, TWO = "Datasource1", "Datasource2"


def save(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("reports"))
    legacy = [(1, 5.0, "POSTED", 1), (2, 6.0, "POSTED", 1), (2, 6.0, "POSTED", 1), (3, 7.5, None, 1), (100001, 1.0, "X", 2)]
    save(spark, folder, "legacy_txn", legacy, "txn_id bigint, amount double, status string, batch_id bigint")
    migrated = [(1.0, "5", "SETTLED", "b"), (2.0, "6", "SETTLED", "b"), (4.0, "7.5", "", "b"), (100001.0, "1", " X", "b")]
    migrated = [(k, Decimal(a), s, b) for k, a, s, b in migrated]
    save(spark, folder, "migrated_txn", migrated, "txn_id double, amount decimal(18,2), status string, load_batch string")
    # Made-up accounts and addresses.
    old = [("a", Decimal(5), ["x", "y"], "m@x"), ("b", None, None, "n@x")]
    save(spark, folder, "legacy_account", old, "account_no string, credit_limit decimal(14,2), tags array<string>, email string")
    new = [("a", 5.0, ["y", "x"], "m@x"), ("b", None, None, "n@x"), ("b", 1.0, None, "k@x")]
    save(spark, folder, "migrated_account", new, "account_no string, credit_limit double, tags array<string>, e_mail string")
    return folder


def test_schema_reports(spark, tables):
    assert sorted_rows(ledger.column_compare(spark, tables)) == [
        (0, "txn_id", "batch_id", "load_batch"), (1, "amount", None, None), (2, "status", None, None),
    ]
    assert [r[0] for r in ledger.diff_columns(spark, tables).collect()] == ["amount", "status", "txn_id"]
    aligned = ledger.align_columns(spark, tables)
    assert aligned.columns == ["_datasource", "txn_id", "amount", "status", "batch_id", "load_batch"]
    assert aligned.count() == 9
    assert sorted_rows(aligned.where("txn_id in ('3', '4')")) == [(ONE, "3", "7.5", "", "1", ""), (TWO, "4", "7.5", "", "", "b")]


def test_value_counts(spark, tables):
    assert sorted_rows(ledger.value_counts(spark, tables)) == sorted(
        [("txn_id", "1", 1), ("txn_id", "2", 2), ("txn_id", "3", 1), ("txn_id", "100001", 1)]
        + [("amount", "5", 1), ("amount", "6", 2), ("amount", "7.5", 1), ("amount", "1", 1)]
        + [("status", "POSTED", 3), ("status", "", 1), ("status", "X", 1), ("batch_id", "1", 4), ("batch_id", "2", 1)],
        key=repr,
    )


def test_keys_and_changes(spark, tables):
    assert sorted_rows(ledger.duplicate_key_check(spark, tables)) == [(ONE, "2", 2, 1)]
    assert sorted_rows(ledger.self_reconcile_check(spark, tables)) == [(5, 5, 4, 0, 0, 0, 0, 0)]
    assert sorted_rows(ledger.cell_change_patterns(spark, tables)) == [("status", "POSTED", "SETTLED", 2)]
    assert sorted_rows(ledger.unkeyed_row_pairing(spark, tables, min_score=2)) == [
        (0, 1, 2, ["status"]), (2, 4, 2, ["status"]), (5, 6, 2, ["txn_id"]),
    ]


def test_profiles_and_digests(spark, tables):
    profile = [
        (ONE, "txn_id", 5, 0, 4, "1", "3"), (ONE, "amount", 5, 0, 4, "1", "7.5"), (ONE, "status", 5, 1, 3, "POSTED", "X"),
        (ONE, "batch_id", 5, 0, 2, "1", "2"), (TWO, "txn_id", 4, 0, 4, "1", "4"), (TWO, "amount", 4, 0, 4, "1", "7.5"),
        (TWO, "status", 4, 1, 3, "SETTLED", "X"), (TWO, "load_batch", 4, 0, 1, "b", "b"),
    ]
    assert sorted_rows(triage.column_profile(spark, tables)) == sorted(profile, key=repr)
    assert sorted_rows(triage.approx_distinct_per_column(spark, tables)) == sorted(((r[0], r[1], float(r[4])) for r in profile), key=repr)
    assert sorted_rows(triage.key_range_digest_compare(spark, tables)) == [(0, 4, 3, False), (1, 1, 1, True)]
    drift = sorted_rows(triage.amount_quantile_drift(spark, tables))
    assert [r[0] for r in drift] == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    assert drift[0][1:] == (1.0, 1.0) and drift[-1][1:] == (7.5, 7.5)


def test_accounts(spark, tables):
    assert [tuple(r) for r in accounts.account_unmatched_rows(spark, tables).collect()] == [
        (ONE, "a", "5", '["x","y"]'), (TWO, "a", "5", '["y","x"]'), (TWO, "b", "1", ""),
    ]
    assert sorted_rows(accounts.account_cell_mismatches(spark, tables)) == [("a", 1, "tags", '["x","y"]', '["y","x"]')]
    assert sorted_rows(accounts.key_candidate_search(spark, tables)) == [(["credit_limit"], 1)]
    assert sorted_rows(accounts.column_pairing_by_values(spark, tables)) == [("email", "e_mail", pytest.approx(2 / 3))]
