"""Apply a change feed as a stream.

The merged target is stored as the base table plus, per micro-batch, that
batch's last change per key (written under its batch id, overwritten if the
batch is replayed). Folding all batches keeps the highest ``change_seq`` per
key, which is idempotent and independent of how the feed was split, so the
stored target after any sequence of runs and restarts equals the batch merge
over the whole feed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerecon.operators import changes as ch
from tablerecon.operators.rows import without_keys
from tablerecon.sources.tables import stored_or_none


def as_stream_path(path: str) -> str:
    """A path the file stream source accepts for a folder or a single file.

    The stream source lists a folder; a single file is given as a glob that
    matches exactly that path (its last character as a one-letter class).
    """
    path = path.rstrip("/")
    if any(ch in path for ch in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def stream_source(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet change files under ``path`` (a folder, file or glob) read as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(as_stream_path(path))


#: Keeps the state of a stream on the executors' disks, so that it may outgrow their memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_to_end(query_builder, checkpoint: str) -> None:
    """Run a stream over all that its source has now. Its state store is set for this query alone."""
    conf, name = SparkSession.active().conf, "spark.sql.streaming.stateStore.providerClass"
    before = conf.get(name)
    conf.set(name, STATE_STORE)
    try:  # a query takes its settings when it starts
        query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        conf.set(name, before)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


class ChangeApplier:
    """Stores a target table plus the changes applied to it, by micro-batch.

    ``state_dir`` holds ``latest/batch=<id>`` (last change per key of each
    micro-batch) and the stream checkpoint.
    """

    def __init__(self, spark: SparkSession, base: DataFrame, state_dir: str, key: str = "txn_id") -> None:
        self.spark = spark
        self.base = base
        self.state_dir = state_dir.rstrip("/")
        self.key = key

    @property
    def latest_dir(self) -> str:
        return f"{self.state_dir}/latest"

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Append only: a replayed micro-batch adds an identical copy, which
        # the fold by highest change_seq ignores.
        latest = ch.latest_changes(batch, self.key).select(self.key, "__last")
        latest.write.mode("append").parquet(f"{self.latest_dir}/batch={batch_id}")

    def run(self, feed: DataFrame) -> None:
        run_to_end(feed.writeStream.foreachBatch(self._write_batch), f"{self.state_dir}/checkpoint")

    def latest(self) -> DataFrame | None:
        stored = stored_or_none(self.spark, self.latest_dir)
        return None if stored is None else ch.fold_latest(stored.drop("batch"), self.key)

    def current(self) -> DataFrame:
        """The target as it stands after every applied micro-batch."""
        latest = self.latest()
        if latest is None:
            return self.base
        # Most rows were never changed: they stay where they are.
        untouched = without_keys(self.base, latest, self.key)
        return untouched.unionByName(ch.last_images(self.base, latest))

    def store(self, name: str = "target") -> DataFrame:
        """Write the current target as a table under the state folder and read it back."""
        path = f"{self.state_dir}/{name}-{uuid.uuid4().hex[:12]}"
        self.current().write.parquet(path)
        return self.spark.read.parquet(path)


def stream_dedup(spark: SparkSession, feed: DataFrame, out_dir: str) -> DataFrame:
    """Each change_seq once, written by an exactly-once file sink; late commits kept."""
    deduped = feed.dropDuplicates([ch.SEQ])
    run_to_end(deduped.writeStream.format("parquet").option("path", f"{out_dir}/data"), f"{out_dir}/checkpoint")
    return spark.read.parquet(f"{out_dir}/data")


def stream_changes_per_day(spark: SparkSession, feed: DataFrame, out_dir: str) -> DataFrame:
    """Distinct changes per commit day and op as a streaming aggregate.

    No watermark: a late change still counts in its own day however late it
    arrives, and a repeated delivery is recognised by the deduplication
    state. Each micro-batch rewrites the complete (small: days x ops) result.
    """
    counts = (
        feed.dropDuplicates([ch.SEQ])
        .groupBy(F.to_date(F.col(ch.COMMIT)).alias("commit_date"), F.col(ch.OP).alias("op"))
        .agg(F.count(F.lit(1)).cast("long").alias("changes"))
    )

    def snapshot(batch: DataFrame, batch_id: int) -> None:
        # Complete results per micro-batch, each in its own folder.
        batch.write.mode("append").parquet(f"{out_dir}/result/batch={batch_id:09d}")

    run_to_end(counts.writeStream.outputMode("complete").foreachBatch(snapshot), f"{out_dir}/checkpoint")
    results = spark.read.parquet(f"{out_dir}/result")
    newest = results.agg(F.max("batch").alias("__b"))
    return results.join(newest, results["batch"] == newest["__b"], "left_semi").drop("batch").distinct()
