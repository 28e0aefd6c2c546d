"""Operations on a finished report view: narrow, sort, number, preview."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablerecon.session import ensure_checkpoint_dir

ALL = "(all)"
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
DATE_FORMATS = ("M/d/yyyy", "M/d/yyyy H:mm", "M/d/yyyy H:mm:ss")
MODE_SHARE = 0.9


def filter_view(view: DataFrame, column_name: str) -> DataFrame:
    """Keep the rows of one source column; ``(all)`` keeps everything.

    A view without a ``column_name`` field (such as row_differences) is
    returned unchanged.
    """
    if column_name == ALL or "column_name" not in view.columns:
        return view
    return view.where(F.col("column_name") == F.lit(column_name))


def diff_columns(value_diffs: DataFrame) -> DataFrame:
    """Sorted distinct source columns of a value-diff view (the filter choices)."""
    return value_diffs.select("column_name").distinct().orderBy("column_name")


def with_position(ordered: DataFrame, order: list[Column | str], name: str = "position") -> DataFrame:
    """Number the rows of a globally sorted view from 0, without a single-task window.

    The sorted view is checkpointed to the shared folder so that its
    partitions are fixed; each row's position is its partition's offset (a
    prefix sum over per-partition counts, one row per partition) plus its
    index within the partition.
    """
    spark = ordered.sparkSession
    ensure_checkpoint_dir(spark)
    fixed = ordered.orderBy(*order).checkpoint(eager=True)
    tagged = fixed.withColumn("__pid", F.spark_partition_id()).withColumn(
        "__local", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    )
    counts = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: a size bound known before the broadcast.
    offsets = counts.select(
        "__pid",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__offset"),
    )
    numbered = tagged.join(F.broadcast(offsets), "__pid").withColumn(
        name, (F.col("__offset") + F.col("__local")).cast("long")
    )
    return numbered.drop("__pid", "__local", "__offset")


def sort_mode(view: DataFrame, column: str) -> DataFrame:
    """One row: the share of rows that read as numbers and as datetimes."""
    value = F.col(column)
    return view.agg(
        F.count(F.lit(1)).alias("__rows"),
        F.count_if(as_number(value).isNotNull()).alias("__numbers"),
        F.count_if(as_datetime(value).isNotNull()).alias("__dates"),
    )


def as_number(value: Column) -> Column:
    """The value with commas removed, as a double, or NULL when it is not a number."""
    cleaned = F.regexp_replace(value, ",", "")
    return F.when(cleaned.rlike(NUMBER_PATTERN), F.trim(cleaned).cast("double"))


def as_datetime(value: Column) -> Column:
    """The value as a timestamp in ISO or M/d/yyyy form, or NULL."""
    text = F.trim(value)
    parsed = [F.try_to_timestamp(text)] + [F.try_to_timestamp(text, F.lit(f)) for f in DATE_FORMATS]
    return F.when(F.length(text) > 0, F.coalesce(*parsed))


def smart_sort(
    view: DataFrame,
    column: str,
    view_order: list[str],
    ascending: bool = True,
) -> DataFrame:
    """Sort a view by one column the way a reviewer expects.

    As numbers when at least 90% of the rows hold a number (commas removed),
    else as datetimes when at least 90% read as dates, else as lower-cased
    text. Values that do not read in the chosen mode go last in either
    direction; equal values keep the view's own order (``view_order``). An
    unknown column keeps the view's order. Adds ``position`` from 0.
    """
    if column not in view.columns:
        return with_position(view, list(view_order))
    mode = sort_mode(view, column)
    rows, numbers, dates = (mode.select(c).scalar() for c in ("__rows", "__numbers", "__dates"))
    value = F.col(column)
    number_mode = numbers >= F.lit(MODE_SHARE) * rows
    date_mode = ~number_mode & (dates >= F.lit(MODE_SHARE) * rows)
    text_mode = ~number_mode & ~date_mode
    by_number = F.when(number_mode, as_number(value))
    by_date = F.when(date_mode, as_datetime(value))
    by_text = F.when(text_mode, F.lower(value))

    def direction(c: Column) -> Column:
        return c.asc_nulls_last() if ascending else c.desc_nulls_last()

    keyed = view.withColumns({"__num": by_number, "__date": by_date, "__text": by_text})
    order = [direction(F.col("__num")), direction(F.col("__date")), direction(F.col("__text"))]
    order += [F.col(c) for c in view_order]
    return with_position(keyed, order).drop("__num", "__date", "__text")


def preview(view: DataFrame, order: list[str], n: int = 1000) -> DataFrame:
    """The first ``n`` rows of a sorted view with their position and the view's total."""
    total = view.select(F.count(F.lit(1))).scalar()
    head = view.orderBy(*order).limit(n)
    # At most n rows: a bounded single-task window.
    numbered = head.withColumn(
        "position", (F.row_number().over(Window.orderBy(*order)) - 1).cast("long")
    )
    return numbered.select("position", total.cast("long").alias("total_rows"), *view.columns).orderBy(
        "position"
    )
