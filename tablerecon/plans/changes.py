"""Jobs over the migrated ledger's change feed (``migrated_txn_changes``).

The feed is read as a stream wherever the result must survive restarts and
any split into micro-batches; the batch forms in
:mod:`tablerecon.operators.changes` give the same final results.

Jobs with a ``state_dir`` keep their stream's progress there. Called again with
the same folder, after a stop or when more changes have come, they go on from the
last applied change; without one, each call starts anew.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerecon.functions.canonical import canonical_select
from tablerecon.operators import changes as ch
from tablerecon.operators.merge import three_way_merge
from tablerecon.plans.comparison import Comparison
from tablerecon.plans.ledger import reconcile_tables
from tablerecon.session import new_run_dir, written
from tablerecon.sources.tables import read_table, table_path
from tablerecon.streaming.feed import ChangeApplier, stream_changes_per_day, stream_dedup, stream_source
from tablerecon.streaming.kept import MISSING_KEYS, UNMATCHED_ROWS, VALUE_COUNT_DELTAS, KeptReport, Report

FEED = "migrated_txn_changes"
TARGET = "migrated_txn"
LEGACY = "legacy_txn"
KEY = "txn_id"


def feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    schema = read_table(spark, data_dir, FEED).schema
    return stream_source(spark, table_path(data_dir, FEED), schema)


def applied_target(spark: SparkSession, data_dir: str, job: str, state_dir: str | None = None) -> DataFrame:
    """Stream the feed into a stored copy of the migrated ledger; return the stored table."""
    applier = ChangeApplier(spark, read_table(spark, data_dir, TARGET), state_dir or new_run_dir(spark, job), KEY)
    applier.run(feed_stream(spark, data_dir))
    return applier.store()


def apply_change_feed(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The migrated ledger after every change of its feed (stored, then returned)."""
    return applied_target(spark, data_dir, "apply_change_feed", state_dir)


def change_feed_dedup(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    return stream_dedup(spark, feed_stream(spark, data_dir), state_dir or new_run_dir(spark, "change_feed_dedup"))


def late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ch.late_changes(read_table(spark, data_dir, FEED))


def latest_change_per_txn(spark: SparkSession, data_dir: str) -> DataFrame:
    return ch.latest_change_per_key(read_table(spark, data_dir, FEED), KEY)


def changes_per_day(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    return stream_changes_per_day(spark, feed_stream(spark, data_dir), state_dir or new_run_dir(spark, "changes_per_day"))


def replay_changes_and_reconcile(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Apply the feed to the migrated ledger, then reconcile it with the legacy ledger."""
    target = applied_target(spark, data_dir, "replay_changes", state_dir)
    comparison = Comparison(read_table(spark, data_dir, LEGACY), target, KEY)
    return reconcile_tables(comparison, spark, "replay_changes_and_reconcile")


def _kept_report(spark: SparkSession, data_dir: str, report: Report, job: str, state_dir: str | None) -> DataFrame:
    """A report on the legacy ledger and its target, after all changes of the feed."""
    kept = KeptReport(read_table(spark, data_dir, LEGACY), read_table(spark, data_dir, TARGET), report, state_dir or new_run_dir(spark, job), KEY)
    kept.run(feed_stream(spark, data_dir))
    return kept.current()


def streaming_value_deltas(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    return _kept_report(spark, data_dir, VALUE_COUNT_DELTAS, "streaming_value_deltas", state_dir)


def streaming_unmatched_rows(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The one-sided rows after every change, in key order."""
    return _kept_report(spark, data_dir, UNMATCHED_ROWS, "streaming_unmatched_rows", state_dir)


def streaming_missing_keys(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    return _kept_report(spark, data_dir, MISSING_KEYS, "streaming_missing_keys", state_dir)


def difference_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transaction: its one-sided rows before and after the change feed corrected the target.

    Equal rows of the legacy ledger, the target as loaded and the corrected
    target are counted together, so both comparisons cost one shuffle of the rows.
    """
    legacy, loaded = read_table(spark, data_dir, LEGACY), read_table(spark, data_dir, TARGET)
    corrected = ch.apply_change_feed(loaded, read_table(spark, data_dir, FEED), KEY)
    before, after = Comparison(legacy, loaded, KEY), Comparison(legacy, corrected, KEY)
    tables = {"_legacy": before.pair.left, "_before": before.pair.right, "_after": after.pair.right}
    rows = reduce(DataFrame.unionByName, [t.select(*before.common, F.lit(name).alias("_table")) for name, t in tables.items()])
    copies = rows.groupBy(*before.common).agg(*[F.count_if(F.col("_table") == name).alias(name) for name in tables])

    def one_sided(name: str) -> F.Column:
        lacking = (F.col("_legacy") == 0) | (F.col(name) == 0)
        return F.sum(F.when(lacking, F.col("_legacy") + F.col(name)).otherwise(0))

    counts = copies.groupBy(KEY).agg(one_sided("_before").alias("rows_before"), one_sided("_after").alias("rows_after"))
    outcome = F.when(F.col("rows_after") == 0, "resolved").when(F.col("rows_before") == 0, "new").otherwise("open")
    return counts.where("rows_before + rows_after > 0").withColumn("outcome", outcome)


def merge_ledger_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger as it stands today, without the migration's errors but with all that changed since.

    The legacy ledger says what was meant, the ledger as loaded what the migration
    made of it, and the change feed what the new platform did afterwards. The
    corrected ledger is stored as a new table, then returned.
    """
    legacy, loaded = read_table(spark, data_dir, LEGACY), read_table(spark, data_dir, TARGET)
    latest = written(ch.latest_changes(read_table(spark, data_dir, FEED), KEY), "latest_changes")
    before, after = Comparison(legacy, loaded, KEY), Comparison(legacy, ch.last_images(loaded, latest), KEY)
    touched = canonical_select(latest.select(KEY))
    merged = three_way_merge(before.pair.left, before.pair.right, after.pair.right, touched, KEY, before.common)
    return written(merged, "merge_ledger_corrections")
