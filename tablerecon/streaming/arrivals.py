"""Reconcile extract pairs as their files arrive, reading the manifest as a stream.

Each micro-batch of newly arrived manifest rows is appended to an arrival
log (written under its batch id, so a replayed batch overwrites itself).
Pairs whose source and target files have both arrived, and that no earlier
batch reported, are reconciled together (see
:class:`tablerecon.plans.extracts.ParsedExtracts`) and reported under the
batch id. A pair is therefore reported exactly once, whatever the split of
the manifest into batches and across restarts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerecon.plans.extracts import ParsedExtracts
from tablerecon.streaming.feed import run_to_end


class ArrivalReconciler:
    def __init__(self, spark: SparkSession, lines: DataFrame, state_dir: str) -> None:
        self.spark = spark
        self.lines = lines
        self.state_dir = state_dir.rstrip("/")

    def _read(self, name: str, before: int) -> DataFrame | None:
        try:
            df = self.spark.read.parquet(f"{self.state_dir}/{name}")
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise
        return df.where(F.col("batch") < before)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        # Append only: a replayed micro-batch adds identical rows, removed here.
        batch.write.mode("append").parquet(f"{self.state_dir}/arrived/batch={batch_id}")
        arrived = (
            self.spark.read.parquet(f"{self.state_dir}/arrived").where(F.col("batch") <= batch_id).drop("batch").distinct()
        )
        complete = (
            arrived.groupBy("pair_id")
            .agg(F.count_distinct("side").alias("__sides"))
            .where(F.col("__sides") == 2)
            .select("pair_id")
        )
        reported = self._read("reported", batch_id)
        if reported is not None:
            complete = complete.join(reported.select("pair_id"), "pair_id", "left_anti")
        files = arrived.join(complete, "pair_id", "left_semi")
        parsed = ParsedExtracts.stored(files, self.lines, f"{self.state_dir}/parsed/{batch_id}-{uuid.uuid4().hex[:12]}")
        summary = parsed.summary()
        summary.write.mode("append").parquet(f"{self.state_dir}/reported/batch={batch_id}")

    def run(self, manifest_stream: DataFrame) -> None:
        run_to_end(manifest_stream.writeStream.foreachBatch(self.handle), f"{self.state_dir}/checkpoint")

    def reported(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.state_dir}/reported").drop("batch").distinct()
