"""The ledger jobs against their reference SQL, run in DuckDB on the same tables."""

from __future__ import annotations

from decimal import Decimal

import duckdb
import pytest

from tablerecon.plans import ledger
from tablerecon.plans.ledger_sql import LEDGER_REFERENCE_SQL

ORDERED = {"unmatched_rows"}


def normalize(value):
    if isinstance(value, Decimal):
        return value.normalize()
    return value


@pytest.fixture(scope="module")
def duck(small):
    con = duckdb.connect()
    for table in ("legacy_txn", "migrated_txn"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{small}/{table}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(LEDGER_REFERENCE_SQL))
def test_matches_reference(spark, duck, small, name):
    job = getattr(ledger, name)
    got_df = job(spark, small)
    got = [tuple(normalize(v) for v in r) for r in got_df.collect()]
    want = [tuple(normalize(v) for v in r) for r in duck.execute(LEDGER_REFERENCE_SQL[name]).fetchall()]
    if name not in ORDERED:
        got, want = sorted(got, key=repr), sorted(want, key=repr)
    assert len(got) == len(want)
    assert got == want
