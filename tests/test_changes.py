"""Change feeds: batch merge against a brute-force replay, and streams against batch."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from tablerecon.operators import changes as ch
from tablerecon.session import new_run_dir
from tablerecon.streaming.feed import ChangeApplier, stream_changes_per_day, stream_dedup, stream_source

BASE_SCHEMA = "txn_id double, amount string, load_batch string, loaded_at timestamp_ntz"
FEED_SCHEMA = "change_seq bigint, commit_ts timestamp_ntz, op string, txn_id double, amount string"


def t(minute):
    return dt.datetime(2026, 1, 5, 10, minute)


@pytest.fixture(scope="module")
def base(spark):
    # Made-up loaded rows for the test: id 2 loaded twice, id 4 never changed.
    return spark.createDataFrame(
        [(1.0, "10", "L1", t(0)), (2.0, "20", "L1", t(0)), (2.0, "20", "L2", t(1)), (4.0, "40", "L1", t(0))],
        BASE_SCHEMA,
    )


@pytest.fixture(scope="module")
def feed_rows():
    # Made-up changes: a repeated delivery, a late commit, delete then re-insert,
    # an update of an id the load dropped, and an insert of a new id.
    return [
        (1, t(10), "U", 1.0, "11"),
        (2, t(12), "D", 2.0, None),
        (3, t(11), "I", 2.0, "22"),
        (3, t(11), "I", 2.0, "22"),
        (4, t(13), "U", 3.0, "33"),
        (5, t(14), "D", 1.0, None),
        (6, t(15), "I", 9.0, "99"),
        (7, t(9), "U", 9.0, "98"),
    ]


def brute_force(base_rows, feed_rows):
    last = {}
    for seq, commit, op, key, amount in sorted(set(feed_rows)):
        last[key] = (seq, commit, op, amount)
    out = [r for r in base_rows if r[0] not in last]
    for key, (seq, commit, op, amount) in last.items():
        if op != "D":
            out.append((key, amount, None, commit))
    return sorted(out, key=lambda r: (r[0], r[2] or "", r[3]))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: (r[0], r[2] or "", r[3]))


def test_batch_merge_matches_replay(spark, base, feed_rows):
    feed = spark.createDataFrame(feed_rows, FEED_SCHEMA)
    merged = ch.apply_change_feed(base, feed)
    assert rows(merged) == brute_force([tuple(r) for r in base.collect()], feed_rows)


def test_late_changes(spark, feed_rows):
    feed = spark.createDataFrame(feed_rows, FEED_SCHEMA)
    late = [tuple(r) for r in ch.late_changes(feed).orderBy("change_seq").collect()]
    assert late == [(3, t(11), t(12), 60_000_000), (7, t(9), t(15), 360_000_000)]


def test_latest_change_per_key(spark, feed_rows):
    feed = spark.createDataFrame(feed_rows, FEED_SCHEMA)
    got = {r["txn_id"]: (r["changes"], r["last_change_seq"], r["last_op"]) for r in ch.latest_change_per_key(feed).collect()}
    assert got == {1: (2, 5, "D"), 2: (2, 3, "I"), 3: (1, 4, "U"), 9: (2, 7, "U")}


def write_split_feed(spark, feed_rows, folder):
    """The feed as several files, so a stream sees several micro-batches."""
    pdf = pd.DataFrame(feed_rows, columns=["change_seq", "commit_ts", "op", "txn_id", "amount"])
    for i, chunk in enumerate([pdf.iloc[:3], pdf.iloc[3:5], pdf.iloc[5:]]):
        spark.createDataFrame(chunk, FEED_SCHEMA).coalesce(1).write.parquet(f"{folder}/part{i}")
    return f"{folder}/part*"


def test_stream_merge_equals_batch_and_resumes(spark, base, feed_rows, scratch):
    path = write_split_feed(spark, feed_rows, scratch)
    schema = spark.createDataFrame([], FEED_SCHEMA).schema
    state = new_run_dir(spark, "test_stream_merge")
    applier = ChangeApplier(spark, base, state)
    applier.run(stream_source(spark, path, schema, max_files_per_trigger=1))
    expected = brute_force([tuple(r) for r in base.collect()], feed_rows)
    assert rows(applier.current()) == expected
    # A restart finds nothing new and changes nothing.
    again = ChangeApplier(spark, base, state)
    again.run(stream_source(spark, path, schema, max_files_per_trigger=1))
    assert rows(again.store()) == expected


def test_stream_dedup_and_daily_counts(spark, feed_rows, scratch):
    path = write_split_feed(spark, feed_rows, scratch)
    schema = spark.createDataFrame([], FEED_SCHEMA).schema
    feed = spark.createDataFrame(feed_rows, FEED_SCHEMA)
    deduped = stream_dedup(spark, stream_source(spark, path, schema, 1), new_run_dir(spark, "test_dedup"))
    assert sorted(r["change_seq"] for r in deduped.collect()) == [1, 2, 3, 4, 5, 6, 7]
    per_day = stream_changes_per_day(spark, stream_source(spark, path, schema, 1), new_run_dir(spark, "test_days"))
    assert sorted(map(tuple, per_day.collect())) == sorted(map(tuple, ch.changes_per_day(feed).collect()))


def test_lateness_ignores_the_session_zone(spark):
    # Made-up commits on either side of a clock change in Berlin.
    feed = spark.createDataFrame(
        [(1, dt.datetime(2026, 3, 29, 4, 0, 0, 250), "I", 1.0, "1"), (2, dt.datetime(2026, 3, 28, 1, 30), "U", 1.0, "2")], FEED_SCHEMA
    )
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        late = ch.late_changes(feed).select("change_seq", "lateness_us").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [tuple(r) for r in late] == [(2, (26 * 60 + 30) * 60_000_000 + 250)]
