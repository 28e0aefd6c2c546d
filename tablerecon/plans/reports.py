"""Exports and incremental reports of the ledger reconciliation."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablerecon.functions.frames import literal_frame
from tablerecon.operators import rows
from tablerecon.plans.comparison import VIEW_NAMES
from tablerecon.plans.ledger import ledger_comparison
from tablerecon.session import new_run_dir
from tablerecon.sources.export import export_stamp, export_view, read_export


def export_unmatched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ledger's unmatched rows as delimited text and read the file back."""
    comparison = ledger_comparison(spark, data_dir)
    path = export_view(comparison.unmatched_rows(), "unmatched_rows", new_run_dir(spark, "export_view"))
    return read_export(spark, path)


def export_ledger_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every non-empty ledger report view under one timestamp; return the manifest.

    The report is stored first (see ``Comparison.write``). It tells how many rows
    each view has, and what differs is sorted once more, into the view's own order.
    """
    comparison = ledger_comparison(spark, data_dir)
    out = new_run_dir(spark, "export_ledger_views")
    paths = comparison.write(f"{out}/stored")
    stamp = export_stamp()
    manifest = []
    for name in VIEW_NAMES:
        if name == "summary":
            continue
        count = spark.read.parquet(paths[name]).count()
        if count:
            export_view(comparison.view(name), name, f"{out}/export", stamp, check_empty=False)
            manifest.append((name, count))
    return literal_frame(spark, manifest, "view string, rows bigint")


def monthly_reconcile(spark: SparkSession, data_dir: str, months: list[str] | None = None, out_dir: str | None = None) -> DataFrame:
    """Reconcile the ledger per posting month, one stored partition per month and run.

    The month is the first seven characters of the canonical posting date
    ('' when empty). Because posting_date is a compared column, a month's
    one-sided rows are exactly the whole-table one-sided rows of that month,
    so all months come from one presence aggregate. Each run appends its
    months under ``posting_month=<m>/run=<stamp>``; a month's newest run is
    its result, so rerunning some ``months`` supersedes only those months
    and nothing is deleted. A month that has lost all its rows gets a result
    of zeros, which ends it.
    """
    comparison = ledger_comparison(spark, data_dir)
    presence = comparison.row_presence()
    month = F.substring(F.col("posting_date"), 1, 7)
    left_only = F.when(F.col(rows.RIGHT_COUNT) == 0, F.col(rows.LEFT_COUNT)).otherwise(0)
    right_only = F.when(F.col(rows.LEFT_COUNT) == 0, F.col(rows.RIGHT_COUNT)).otherwise(0)
    per_month = presence.groupBy(month.alias("posting_month")).agg(
        F.sum(rows.LEFT_COUNT).cast("long").alias("source1_rows"),
        F.sum(rows.RIGHT_COUNT).cast("long").alias("source2_rows"),
        F.sum(left_only).cast("long").alias("only_in_ds1"),
        F.sum(right_only).cast("long").alias("only_in_ds2"),
    )
    if months is not None:
        per_month = per_month.where(F.col("posting_month").isin(months))
    target = out_dir or new_run_dir(spark, "monthly_reconcile")
    run = f"t{time.time_ns():020d}"

    def append(results: DataFrame) -> None:
        by_month = results.withColumn("run", F.lit(run)).repartition("posting_month")
        by_month.write.mode("append").partitionBy("posting_month", "run").parquet(target)

    def current() -> DataFrame:
        """Each month's newest run; older runs stay as history."""
        counts = "source1_rows bigint, source2_rows bigint, only_in_ds1 bigint, only_in_ds2 bigint"
        stored = spark.read.schema(f"{counts}, posting_month string, run string").parquet(target)
        stored = stored.withColumn("posting_month", F.coalesce("posting_month", F.lit("")))
        newest = F.max("run").over(Window.partitionBy("posting_month"))
        return stored.withColumn("__newest", newest).where(F.col("run") == F.col("__newest")).drop("__newest")

    append(per_month)
    gone = current().where(F.col("run") < run).where(F.col("source1_rows") + F.col("source2_rows") > 0)
    if months is not None:
        gone = gone.where(F.col("posting_month").isin(months))
    append(gone.select("posting_month", *[F.lit(0).cast("long").alias(c) for c in per_month.columns[1:]]))
    return current().where(F.col("source1_rows") + F.col("source2_rows") > 0).select(*per_month.columns)
