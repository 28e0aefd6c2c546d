"""Running totals over ordered rows of a group, without a per-group task.

A window partitioned only by the group would put a whole group (one huge
file, say) into one task. Instead rows are cut into fixed-size chunks of the
order column: per-chunk totals are aggregated (small), their prefix over
chunks gives each chunk's offset, and the remaining window is bounded by the
chunk size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

CHUNK = 1 << 16


def exclusive_running_sum(
    df: DataFrame, group: list[str], order: str, value: str, out: str, chunk: int = CHUNK
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over earlier rows (by ``order``) of the group."""
    summed = _exclusive_running(df, group, order, value, out, F.sum, chunk)
    return summed.withColumn(out, F.coalesce(F.col(out), F.lit(0)).cast("long"))


def exclusive_running_max(
    df: DataFrame, group: list[str], order: str, value: str, out: str, chunk: int = CHUNK
) -> DataFrame:
    """Add ``out``: the largest ``value`` among earlier rows (NULL for the first)."""
    return _exclusive_running(df, group, order, value, out, F.max, chunk)


def _exclusive_running(df, group, order, value, out, agg, chunk):
    with_chunk = df.withColumn("__chunk", F.floor(F.col(order) / chunk))
    per_chunk = with_chunk.groupBy(*group, "__chunk").agg(agg(value).alias("__chunk_total"))
    before_chunk = Window.partitionBy(*group).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_chunk.select(*group, "__chunk", agg("__chunk_total").over(before_chunk).alias("__chunk_offset"))
    within = Window.partitionBy(*group, "__chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    combine = F.greatest if agg is F.max else (lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))
    return (
        with_chunk.join(offsets, [*group, "__chunk"])
        .withColumn(out, combine(F.col("__chunk_offset"), agg(value).over(within)))
        .drop("__chunk", "__chunk_offset")
    )
