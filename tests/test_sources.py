"""Database readers: query text and options (no database is contacted)."""

from __future__ import annotations

import pytest

from tablerecon.sources import limited
from tablerecon.sources.bigquery import bigquery_options
from tablerecon.sources.jdbc import DIALECTS, EmptyQueryError, count_query, jdbc_options
from tablerecon.sources.limited import first_rows, limited_scan


def test_limit_syntax_per_dialect():
    sql = "select * from t;"
    assert DIALECTS["postgres"].limit(sql, 5).endswith("LIMIT 5")
    assert DIALECTS["sqlserver"].limit(sql, 5).startswith("SELECT TOP 5")
    assert DIALECTS["oracle"].limit(sql, 5).endswith("FETCH FIRST 5 ROWS ONLY")
    assert count_query(sql) == "SELECT COUNT(*) AS row_count FROM (select * from t) q"


def test_jdbc_options():
    # Made-up connection settings for the test.
    opts = jdbc_options("postgres", {"host": "db.example", "database": "ledger"}, "select 1", row_limit=10)
    assert opts["url"] == "jdbc:postgresql://db.example:5432/ledger"
    assert opts["dbtable"] == "(SELECT * FROM (select 1) q LIMIT 10) q"
    assert "password" not in opts
    with pytest.raises(EmptyQueryError):
        jdbc_options("mysql", {"host": "h"}, "  ")


def test_bigquery_options():
    opts = bigquery_options("select 1", project="p", row_limit=3)
    assert opts["query"] == "SELECT * FROM (select 1) q LIMIT 3" and opts["parentProject"] == "p"


def test_limited_scan_orders_and_counts(spark):
    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b"), (1, "a")], "id bigint, v string")
    out = limited_scan(df, 3, keys="id").collect()
    assert [(r["id"], r["v"], r["sample_rows"]) for r in out] == [(1, "a", 3), (1, "a", 3), (2, "b", 3)]
    assert first_rows(df, 0).count() == 4


def test_sampled_sides_break_ties_alike(spark):
    from tablerecon.plans.comparison import sampled_compare

    # Made-up rows: one key, and columns in another order on the right.
    left = spark.createDataFrame([(1, "a", "z"), (1, "b", "y")], "id long, p string, q string")
    right = left.select("id", "q", "p")
    assert sampled_compare(left, right, 1, "id").unmatched_rows().count() == 0


@pytest.mark.parametrize("limit", [1, 7, 40, 5000])
def test_first_rows_with_a_sampled_bound(spark, monkeypatch, limit):
    """Small samples, so that several bounds are needed; with nulls, ties and a row that is a third of all."""
    monkeypatch.setattr(limited, "SAMPLE", 60)
    rows = [(k * 7919 % 1000 if k % 50 else None, f"v{k % 3}") for k in range(2000)] + [(500, "copy")] * 1000
    df = spark.createDataFrame(rows, "id bigint, v string").repartition(6)
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))[:limit]
    order = [df["id"], df["v"]]
    assert [tuple(r) for r in first_rows(df, limit, order=order).collect()] == want
    narrowed = limited._up_to_bound(df, order, limit).count()
    assert limit <= narrowed < 3000 or limit >= 3000
