"""Comparison reports kept current while one of the two tables changes.

A report is kept as counts: how often each row, key or cell value occurs on
either side. They are counted once over both tables. After that, each
micro-batch of changes adds signed counts: minus one for what its rows were
before, plus one for what they are afterwards. So a micro-batch costs what it
touches. The report is read from the sums whenever it is wanted.

The images before a change come from a copy of the target that is cut into
buckets by key, and from the log of earlier changes, cut alike. Only the
buckets of changed keys are read.

Everything is written to new folders. A micro-batch that runs again after a
failure computes the same counts, and one of its attempts is read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablerecon.functions.frames import literal_frame
from tablerecon.functions.names import normalize_names
from tablerecon.operators import changes as ch
from tablerecon.operators import distribution, rows
from tablerecon.operators.align import DATASOURCE, LEFT_LABEL, RIGHT_LABEL, SIDE, PreparedPair, prepare, tagged_union
from tablerecon.sources.tables import stored_or_none
from tablerecon.streaming.feed import run_to_end

BUCKET = "__bucket"
#: Rows of the target for each bucket, about, and the most buckets that there are.
ROWS_PER_BUCKET, MOST_BUCKETS = 1_000_000, 10_000
COUNTS = [rows.LEFT_COUNT, rows.RIGHT_COUNT]


@dataclass(frozen=True)
class Report:
    """What is counted in rows of canonical text, and how the report reads from the counts."""

    items: Callable[[DataFrame, PreparedPair, str], DataFrame]
    view: Callable[[DataFrame, PreparedPair, str], DataFrame]


def _missing(counts: DataFrame, pair: PreparedPair, key: str) -> DataFrame:
    label = F.when(F.col(rows.RIGHT_COUNT) == 0, LEFT_LABEL).otherwise(RIGHT_LABEL)
    return counts.where(" = 0 OR ".join(COUNTS) + " = 0").select(label.alias(DATASOURCE), key)


def _deltas(counts: DataFrame, pair: PreparedPair, key: str) -> DataFrame:
    named = counts.withColumnsRenamed(dict(zip(COUNTS, ("datasource1", "datasource2"))))
    name = distribution.column_name_of(pair.common).alias("column_name")
    return distribution.with_delta(named).select(name, *distribution.DELTA_COLUMNS[1:])


UNMATCHED_ROWS = Report(lambda df, pair, key: df, lambda counts, pair, key: rows.unmatched_rows(pair, [key], counts))
MISSING_KEYS = Report(lambda df, pair, key: df.select(key, *COUNTS), _missing)
VALUE_COUNT_DELTAS = Report(lambda df, pair, key: distribution.unpivot(df, pair.common, keep=COUNTS), _deltas)


def _summed(items: DataFrame) -> DataFrame:
    by = [c for c in items.columns if c not in COUNTS]
    return items.groupBy(*by).agg(*(F.sum(c).cast("long").alias(c) for c in COUNTS))


class KeptReport:
    """A report on ``left`` against ``target``, whose changes come as a stream.

    ``key`` is the target's key column. All state is in ``state_dir``; with the
    same folder, a later run goes on after the last change that was applied.
    """

    def __init__(self, left: DataFrame, target: DataFrame, report: Report, state_dir: str, key: str = "txn_id", buckets: int | None = None) -> None:
        self.pair = prepare(left, target)
        self.report, self.state_dir, self.key = report, state_dir.rstrip("/"), key
        self.text_key = dict(zip(target.columns, normalize_names(target.columns)))[key]
        self.start, self.buckets = self._started(buckets)

    def _started(self, buckets: int | None) -> tuple[str, int]:
        """The folder with the first counts and the target's copy, and the number of its buckets."""
        spark, notes = self.pair.spark, f"{self.state_dir}/started"
        known = stored_or_none(spark, notes)
        first = known.orderBy("path").first() if known is not None else None
        if first:
            return first["path"], first["buckets"]
        target = self.pair.raw_right
        buckets = buckets or min(MOST_BUCKETS, 1 + target.count() // ROWS_PER_BUCKET)
        path = f"{self.state_dir}/start-{uuid.uuid4().hex}"
        # Rebalancing splits a bucket that one key fills over several tasks.
        self._bucketed(target, buckets).hint("rebalance", F.col(BUCKET)).write.partitionBy(BUCKET).parquet(f"{path}/target")
        sides = [(F.col(SIDE) == side).cast("long").alias(name) for side, name in enumerate(COUNTS, 1)]
        both = tagged_union(self.pair, self.pair.require_common()).select(*self.pair.common, *sides)
        _summed(self.report.items(both, self.pair, self.text_key)).write.parquet(f"{path}/counts")
        # Noted last: a start that was cut short is never read.
        literal_frame(spark, [(path, buckets)], "path string, buckets int").write.mode("append").parquet(notes)
        return path, buckets

    def _bucketed(self, df: DataFrame, buckets: int) -> DataFrame:
        return df.withColumn(BUCKET, F.pmod(F.xxhash64(self.key), F.lit(buckets)).cast("int"))

    def run(self, feed: DataFrame) -> None:
        """Apply all changes that ``feed`` has now."""
        run_to_end(feed.writeStream.foreachBatch(self._apply), f"{self.state_dir}/checkpoint")

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        spark, log = batch.sparkSession, f"{self.state_dir}/log"
        latest = ch.latest_changes(batch, self.key).select(self.key, "__last")
        # A batch that runs again adds equal changes, which folding ignores.
        self._bucketed(latest, self.buckets).write.mode("append").partitionBy(BUCKET).parquet(f"{log}/batch={batch_id}")
        changes = stored_or_none(spark, log)
        if changes is None:  # an empty batch
            return
        new = F.col("batch") == batch_id
        hit = [r[0] for r in changes.where(new).select(BUCKET).distinct().collect()]  # MOST_BUCKETS numbers at most
        if not hit:
            return
        keys = changes.where(new).select(F.col(self.key).alias("__key")).distinct()
        touched = lambda df: df.where(F.col(BUCKET).isin(hit)).join(keys, F.col(self.key).eqNullSafe(F.col("__key")), "left_semi")
        target = touched(spark.read.parquet(f"{self.start}/target")).select(*self.pair.raw_right.columns)
        after = touched(changes.where(F.col("batch") <= batch_id))
        images = []
        for log_rows, sign in ((after.where(~new), -1), (after, 1)):
            table = ch.apply_latest(target, ch.fold_latest(log_rows, self.key), self.key)
            text = prepare(self.pair.raw_left, table).right.select(*self.pair.common)
            images.append(text.select("*", F.lit(0).cast("long").alias(COUNTS[0]), F.lit(sign).cast("long").alias(COUNTS[1])))
        signed = _summed(self.report.items(images[0].unionByName(images[1]), self.pair, self.text_key))
        attempt = f"a{uuid.uuid4().hex}"  # never taken for a number
        signed.where(F.col(COUNTS[1]) != 0).write.parquet(f"{self.state_dir}/signed/batch={batch_id}/attempt={attempt}")

    def counts(self) -> DataFrame:
        """The counts of everything that occurs on either side now."""
        spark = self.pair.spark
        first = spark.read.parquet(f"{self.start}/counts")
        signed = stored_or_none(spark, f"{self.state_dir}/signed")
        if signed is None:
            return first
        attempts = signed.groupBy("batch").agg(F.min("attempt").alias("attempt"))
        signed = signed.join(attempts, ["batch", "attempt"], "left_semi").select(*first.columns)
        return _summed(first.unionByName(signed)).where(" + ".join(COUNTS) + " > 0")

    def current(self) -> DataFrame:
        """The report after every applied change."""
        return self.report.view(self.counts(), self.pair, self.text_key)
