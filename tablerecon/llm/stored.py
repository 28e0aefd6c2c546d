"""Intermediate tables of the corpus jobs, kept in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablerecon.session import new_run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and return it read back.

    Later stages then start from files that outlive any executor, and values
    that depend on how rows were dealt to tasks stay as they were written.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession, size: str = "2m") -> Iterator[None]:
    """Jobs that run inside hand Python about ``size`` bytes at a time.

    Rows with whole texts are long: batches of the usual size take much memory in
    the executor and once more in each of its Python workers, which keep it.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, size)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _as_in_files(df: DataFrame) -> bool:
    """Whether each row of ``df`` is one row of a file, so that its place there tells it apart."""
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.children().head()
    return plan.children().isEmpty() and bool(df.inputFiles())


def numbered(docs: DataFrame, job: str) -> DataFrame:
    """``docs`` as (row, doc): a key that no other row has, even an equal one, and the row itself.

    The key is made from the row's file and its place there. Only rows that
    don't come from files as they are get written first. The numbers of the files
    are broadcast: one short row for each file, of which the driver has a list anyway.
    """
    if not _as_in_files(docs):
        docs = stored(docs, job)
    columns = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    placed = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    files = placed.select("_file").distinct().select("_file", F.row_number().over(Window.orderBy("_file")).cast("long").alias("_number"))
    row = F.call_function("shiftleft", "_number", F.lit(36)) + F.col("_place")
    return placed.join(F.broadcast(stored(files, f"{job}-files")), "_file").select(row.alias("row"), columns.alias("doc"))
