"""Saved profiles: limits, timeouts and their own keys. All rows are made up for the test."""

from __future__ import annotations

import time

import pytest

from tablerecon.plans import extracts, profiles
from tablerecon.plans.comparison import compare


def test_equal_tables_with_columns_in_another_order_are_cut_alike(spark, scratch):
    rows = [(1, a, b) for a, b in (("x", "3"), ("y", "2"), ("z", "1"))]
    left = spark.createDataFrame(rows, "k bigint, a string, b string")
    left.write.parquet(f"{scratch}/one.parquet")
    left.select("b", "a", "k").write.parquet(f"{scratch}/two.parquet")
    profile = {"profile_id": 1, "left_ref": "one", "right_ref": "two", "row_limit": 1, "low_memory": True}
    found = profiles.run_table_profile(spark, scratch, profile, ["k"], f"{scratch}/report")
    assert found == [(1, None, "ok", None, 3, 3, 0)]
    assert compare(left, left.select("b", "a", "k"), "k", row_limit=1).unmatched_rows().count() == 0


def test_profile_is_stopped_even_if_no_job_runs_at_its_deadline(spark):
    def late_job():
        time.sleep(1.5)
        return spark.range(5).count()

    with pytest.raises(profiles.ProfileTimeout):
        profiles.run_with_timeout(spark, 0.5 / 60, late_job)
    with pytest.raises(profiles.ProfileTimeout):
        profiles.run_with_timeout(spark, 0.5 / 60, lambda: time.sleep(1))
    assert profiles.run_with_timeout(spark, 1, lambda: spark.range(5).count()) == 5
    assert spark.range(3).count() == 3


def test_views_of_extract_profiles_use_their_own_key(spark):
    files = [(1, 7, "source", "txn", ","), (2, 7, "target", "txn", ",")]
    texts = {1: ["txn_id,day,code,v", "1,a,x,5", "2,a,y,6"], 2: ["txn_id,day,code,v", "9,a,x,5", "2,a,y,7", "3,b,x,1"]}
    lines = [(f, i, line) for f, text in texts.items() for i, line in enumerate(text, 1)]
    manifest = spark.createDataFrame(files, "file_id bigint, pair_id bigint, side string, dataset string, delimiter string")
    parsed = extracts.ParsedExtracts(manifest, spark.createDataFrame(lines, "file_id bigint, line_no bigint, line string"), keys=["day", "code"])
    assert sorted(tuple(r) for r in parsed.cell_mismatches().collect()) == [
        (7, "a,x", 1, "txn_id", "1", "9"), (7, "a,y", 1, "v", "6", "7")
    ]
    assert [tuple(r) for r in parsed.missing_keys().collect()] == [(7, "Datasource2", "b,x")]
    assert [r["row"][2] for r in parsed.unmatched().collect()] == ["x", "x", "y", "y", "x"]
