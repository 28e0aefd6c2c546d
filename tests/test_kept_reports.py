"""Reports kept current by signed counts, against comparisons of whole tables after the same changes."""

from __future__ import annotations

import datetime as dt

import pytest

from tablerecon.operators import changes as ch
from tablerecon.plans import changes
from tablerecon.plans.comparison import Comparison
from tablerecon.session import new_run_dir
from tablerecon.sources.tables import read_table
from tablerecon.streaming import kept
from tablerecon.streaming.feed import stream_source

T0 = dt.datetime(2026, 1, 5, 10)
FEED_SCHEMA = "change_seq bigint, commit_ts timestamp_ntz, op string, txn_id double, amount string"
REPORTS = {"unmatched_rows": kept.UNMATCHED_ROWS, "missing_keys": kept.MISSING_KEYS, "value_count_deltas": kept.VALUE_COUNT_DELTAS}

# Made-up changes in three files: a repeated delivery, an update that makes rows equal, a change
# that arrives after a later one, deletes, inserts, and changes without a key.
FILES = [
    [(1, T0, "U", 1.0, "10"), (2, T0, "D", 2.0, None), (4, T0, "U", 3.0, "33"), (4, T0, "U", 3.0, "33"), (5, T0, "I", None, "5")],
    [(3, T0, "U", 3.0, "32"), (6, T0, "I", 2.0, "20"), (7, T0, "I", 9.0, "99"), (8, T0, "U", None, "6")],
    [(9, T0, "D", 9.0, None), (10, T0, "D", 4.0, None), (11, T0, "D", 77.0, None)],
]


@pytest.fixture(scope="module")
def legacy(spark):
    return spark.createDataFrame([(1, "10"), (2, "20"), (3, "30"), (4, "40"), (4, "40"), (5, None), (None, "6")], "txn_id bigint, amount string")


@pytest.fixture(scope="module")
def target(spark):
    loaded = [(1.0, "11"), (2.0, "20"), (2.0, "20"), (4.0, "40"), (6.0, "60"), (6.0, "60"), (None, "7")]
    return spark.createDataFrame([(*r, "L1", T0) for r in loaded], "txn_id double, amount string, load_batch string, loaded_at timestamp_ntz")


def listed(df):
    return sorted(map(tuple, df.collect()), key=repr)


def whole(spark, legacy, target, files, view):
    """The report by comparing both tables as a whole."""
    feed = spark.createDataFrame([c for f in files for c in f], FEED_SCHEMA)
    return listed(Comparison(legacy, ch.apply_change_feed(target, feed), "txn_id").view(view))


@pytest.mark.parametrize("view", REPORTS)
def test_every_state_equals_a_whole_comparison(spark, legacy, target, scratch, view):
    state = new_run_dir(spark, "test-kept")
    schema = spark.createDataFrame([], FEED_SCHEMA).schema
    for done, changes_ in enumerate(FILES, 1):
        spark.createDataFrame(changes_, FEED_SCHEMA).coalesce(1).write.parquet(f"{scratch}/part{done}")
        # A new object each time, as after a stop.
        report = kept.KeptReport(legacy, target, REPORTS[view], state, buckets=3)
        report.run(stream_source(spark, f"{scratch}/part*", schema, max_files_per_trigger=1))
        assert listed(report.current()) == whole(spark, legacy, target, FILES[:done], view)
    # The last micro-batch once more, as after a failure just before it was noted as done.
    report._apply(spark.createDataFrame(FILES[2], FEED_SCHEMA), 2)
    assert listed(report.current()) == whole(spark, legacy, target, FILES, view)


def test_results_worked_out_by_hand(spark, legacy, target):
    report = kept.KeptReport(legacy, target, kept.MISSING_KEYS, new_run_dir(spark, "test-kept"))
    assert listed(report.current()) == [("Datasource1", "3"), ("Datasource1", "5"), ("Datasource2", "6")]
    report._apply(spark.createDataFrame([], FEED_SCHEMA), 0)
    report._apply(spark.createDataFrame(FILES[0], FEED_SCHEMA), 1)
    assert listed(report.current()) == [("Datasource1", "2"), ("Datasource1", "5"), ("Datasource2", "6")]


def test_target_is_stored_in_buckets_by_key(spark, legacy, target, scratch):
    report = kept.KeptReport(legacy, target, kept.UNMATCHED_ROWS, new_run_dir(spark, "test-kept"), buckets=50)
    stored = spark.read.parquet(f"{report.start}/target")
    assert stored.select(kept.BUCKET).distinct().count() > 3 and report.buckets == 50
    assert listed(stored.select(*target.columns)) == listed(target)


@pytest.mark.parametrize("view, job", [("missing_keys", changes.streaming_missing_keys), ("value_count_deltas", changes.streaming_value_deltas), ("unmatched_rows", changes.streaming_unmatched_rows)])
def test_ledger_jobs_equal_whole_comparisons(spark, tiny, view, job):
    corrected = ch.apply_change_feed(read_table(spark, tiny, changes.TARGET), read_table(spark, tiny, changes.FEED))
    want = Comparison(read_table(spark, tiny, changes.LEGACY), corrected, "txn_id").view(view)
    got = job(spark, tiny)
    assert got.columns == want.columns
    if view == "unmatched_rows":
        assert got.collect() == want.collect()  # in order
    else:
        assert listed(got) == listed(want)
