"""Value-frequency comparison per column.

The table is unpivoted to (column, value) and counted in one aggregation for
all columns at once: the scan count does not grow with the number of columns,
and partial aggregation collapses frequent values before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablerecon.operators.align import LEFT_LABEL, RIGHT_LABEL, SIDE, PreparedPair, tagged_union
from tablerecon.session import written

COLUMN_INDEX = "__col"
TOP_VALUES = 25
TOP_COLUMNS = 10


def unpivot(df: DataFrame, columns: list[str], keep: list[str] | None = None) -> DataFrame:
    """(``__col`` index, ``value``) per cell of ``columns``, plus ``keep`` columns."""
    keep = keep or []
    cells = F.array(
        *[F.struct(F.lit(i).alias(COLUMN_INDEX), F.col(c).alias("value")) for i, c in enumerate(columns)]
    )
    return df.select(*keep, F.inline(cells))


def column_name_of(columns: list[str]) -> F.Column:
    """Map a ``__col`` index back to its column name."""
    return F.element_at(F.array(*[F.lit(c) for c in columns]), F.col(COLUMN_INDEX) + 1)


def value_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Exact frequency of every canonical value in every column."""
    columns = columns or df.columns
    return (
        unpivot(df, columns)
        .groupBy(COLUMN_INDEX, "value")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(column_name_of(columns).alias("column_name"), "value", "count")
    )


def value_count_deltas_indexed(pair: PreparedPair) -> DataFrame:
    """Frequencies per side, keyed by column index; see :func:`value_count_deltas`."""
    common = pair.require_common()
    counted = (
        unpivot(tagged_union(pair, common), common, keep=[SIDE])
        .groupBy(COLUMN_INDEX, "value")
        .agg(
            F.count_if(F.col(SIDE) == 1).alias("datasource1"),
            F.count_if(F.col(SIDE) == 2).alias("datasource2"),
        )
    )
    return with_delta(counted)


def value_count_deltas_from_presence(presence: DataFrame, columns: list[str]) -> DataFrame:
    """The same frequencies from a stored row-presence aggregate.

    Every row of either side belongs to exactly one presence row, which
    carries its copy count per side, so summing those counts per (column,
    value) gives exact frequencies without reading the sources again.
    """
    counted = (
        unpivot(presence, columns, keep=["left_count", "right_count"])
        .groupBy(COLUMN_INDEX, "value")
        .agg(
            F.sum("left_count").cast("long").alias("datasource1"),
            F.sum("right_count").cast("long").alias("datasource2"),
        )
    )
    return with_delta(counted)


def leading_deltas(pair: PreparedPair, uneven: DataFrame, topn: int = TOP_VALUES) -> DataFrame:
    """The frequencies that :func:`top_deltas` needs, from the row presence of an uneven pair.

    Rows that are left out of ``uneven`` occur equally often on both sides, so it
    has all differences. Their leading values are then counted in the left table
    alone. A column with fewer than ``topn`` differences is counted whole, since
    values without a difference fill up its list. ``uneven`` must be stored.
    """
    common = pair.require_common()
    order = Window.partitionBy(COLUMN_INDEX).orderBy(F.abs("delta").desc(), "value")
    differing = value_count_deltas_from_presence(uneven, common).where("delta <> 0")
    leading = differing.withColumn("__rank", F.row_number().over(order)).where(F.col("__rank") <= topn)
    leading = written(leading.select(COLUMN_INDEX, "value", "delta"), "leading-values")
    found = {r[COLUMN_INDEX]: r["count"] for r in leading.groupBy(COLUMN_INDEX).count().collect()}
    short = [i for i in range(len(common)) if found.get(i, 0) < topn]
    cells = unpivot(pair.left, common).join(F.broadcast(leading.withColumnRenamed("delta", "__hit")), [COLUMN_INDEX, "value"], "left")
    wanted = cells.where(F.col("__hit").isNotNull() | F.col(COLUMN_INDEX).isin(short))
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    parts = wanted.select(COLUMN_INDEX, "value", one.alias("n"), zero.alias("delta")).unionByName(leading.withColumn("n", zero))
    counted = parts.groupBy(COLUMN_INDEX, "value").agg(F.sum("n").alias("datasource1"), (F.sum("n") - F.sum("delta")).alias("datasource2"))
    return with_delta(counted)


def with_delta(counted: DataFrame) -> DataFrame:
    d1, d2 = F.col("datasource1"), F.col("datasource2")
    return counted.withColumn("delta", d1 - d2).withColumn(
        "only_in",
        F.when((d1 > 0) & (d2 == 0), F.lit(LEFT_LABEL))
        .when((d2 > 0) & (d1 == 0), F.lit(RIGHT_LABEL))
        .otherwise(F.lit("")),
    )


DELTA_COLUMNS = ["column_name", "value", "datasource1", "datasource2", "delta", "only_in"]


def value_count_deltas(pair: PreparedPair) -> DataFrame:
    """Per common column and value: both frequencies, their difference, where only.

    ``delta`` is left minus right; zero differences are kept.
    """
    common = pair.require_common()
    return value_count_deltas_indexed(pair).select(
        column_name_of(common).alias("column_name"), *DELTA_COLUMNS[1:]
    )


def top_deltas(indexed: DataFrame, columns: list[str], topn: int = TOP_VALUES) -> DataFrame:
    """Per column, the ``topn`` values with the largest absolute delta.

    Ties break by value (code point order); zero deltas are kept when they
    rank. The per-column limit runs as a window group limit, which Spark also
    applies before the shuffle, so only candidates travel.
    """
    window = Window.partitionBy(COLUMN_INDEX).orderBy(F.abs(F.col("delta")).desc(), F.col("value"))
    ranked = indexed.withColumn("__rank", F.row_number().over(window)).where(F.col("__rank") <= topn)
    return ranked.orderBy(COLUMN_INDEX, "__rank").select(
        column_name_of(columns).alias("column_name"), *DELTA_COLUMNS[1:]
    )


def column_value_diffs(pair: PreparedPair, topn: int = TOP_VALUES, deltas: DataFrame | None = None) -> DataFrame:
    """Per common column, the values whose frequencies differ most between sides."""
    common = pair.require_common()
    indexed = deltas if deltas is not None else value_count_deltas_indexed(pair)
    return top_deltas(indexed, common, topn)


def column_drift_ranking(value_diffs: DataFrame, top: int = TOP_COLUMNS) -> DataFrame:
    """The columns whose reported top values drift most.

    The score sums absolute deltas over the rows of the value-diff view only.
    Ties break by column name; zero scores are included when they rank.
    """
    scores = value_diffs.groupBy("column_name").agg(
        F.sum(F.abs(F.col("delta"))).cast("long").alias("score")
    )
    # At most one row per column of the schema: a bounded, single-task window.
    ranked = scores.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("score").desc(), F.col("column_name"))).cast("long"),
    )
    return ranked.where(F.col("rank") <= top).select("rank", "column_name", "score").orderBy("rank")
