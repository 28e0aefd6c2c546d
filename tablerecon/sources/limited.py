"""Ordered row limits: the first N rows of a side in a stated order.

"First N rows" is undefined on a distributed table, so every limit here names
its order. A plain top-N sends N rows of every task to one last task. So the place
where the first N rows end is narrowed down before: a bound is taken from a
sample of the rows, and the rows up to it are counted. Few more than N
rows are sorted in the end, however many tasks read the table. The reported count of
the limited side is min(N, full count).
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablerecon.functions.canonical import canonical_column
from tablerecon.functions.names import normalize_names, parse_key_text

#: Rows in a sample, about, and how many times the limit may be sorted in the end.
SAMPLE, SPARE = 10_000, 4


def canonical_order(
    df: DataFrame, keys: str | Sequence[str] | None = None, columns: Sequence[str] | None = None
) -> list[Column]:
    """Key columns' canonical text, then that of ``columns`` (normalized names; default: all) in their order."""
    fields = df.schema.fields
    names = normalize_names([f.name for f in fields])
    key_names = parse_key_text(keys if isinstance(keys, str) or keys is None else ",".join(keys))
    text = {n: canonical_column(f.name, f.dataType) for n, f in zip(names, fields)}
    ordered = [text[k] for k in key_names if k in text]
    ordered += [text[n] for n in columns or names if n not in key_names]
    return ordered


def common_names(left: DataFrame, right: DataFrame) -> list[str]:
    """Normalized names of the columns that both sides have, in the left order."""
    in_right = set(normalize_names(right.columns))
    return [n for n in normalize_names(left.columns) if n in in_right]


def _up_to_bound(df: DataFrame, order: list[Column], limit: int) -> DataFrame:
    """The rows of ``df`` up to some row in ``order``: at least ``limit``, and not many more.

    Rows that are equal in everything can't be told apart, so all copies of the last one stay.
    """
    key = F.struct(*[c.alias(f"k{i}") for i, c in enumerate(order)])
    rows, count = df, df.count()
    while count > SPARE * limit:
        place = SAMPLE * limit / count
        sample = rows.sample(min(1.0, SAMPLE / count), seed=count).select(key.alias("key"))
        last = sample.orderBy("key").limit(ceil(place + 5 * sqrt(place) + 10)).agg(F.max("key").alias("key"))
        types, bound = last.schema["key"].dataType, last.first()["key"]
        if bound is None:
            break
        values = [F.lit(v).cast(t.dataType) for v, t in zip(bound, types)]
        # The first column alone rules out most rows, already while files are read.
        first = (order[0] <= values[0]) | order[0].isNull()
        fewer = df.where(first & (key <= F.struct(*[v.alias(t.name) for v, t in zip(values, types)])))
        left = fewer.count()
        if not limit <= left < count:
            break
        rows, count = fewer, left
    return rows


def first_rows(
    df: DataFrame,
    row_limit: int | None,
    keys: str | Sequence[str] | None = None,
    order: list[Column] | None = None,
) -> DataFrame:
    """The first ``row_limit`` rows in ``order`` (default: canonical key order).

    A limit of 0 or None keeps every row.
    """
    if not row_limit:
        return df
    order = order if order is not None else canonical_order(df, keys)
    whole_row = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]))
    order = [*order, whole_row]
    return _up_to_bound(df, order, int(row_limit)).orderBy(*order).limit(int(row_limit))


def limited_scan(
    df: DataFrame,
    row_limit: int | None,
    order: list[Column] | None = None,
    keys: str | Sequence[str] | None = None,
) -> DataFrame:
    """First rows of a side plus ``sample_rows``: the count the comparison reports.

    ``sample_rows`` is the limit, or the table's row count when smaller (or
    the full count when there is no limit).
    """
    total = df.select(F.count(F.lit(1))).scalar()
    limited = first_rows(df, row_limit, keys, order)
    sample = F.least(F.lit(int(row_limit)).cast("long"), total) if row_limit else total
    return limited.withColumn("sample_rows", sample.cast("long"))
