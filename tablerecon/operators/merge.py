"""Three-way merge: take corrections into a table that has changed in the meantime."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablerecon.operators.rows import MARKED, with_marks, without_keys

CONFLICTS = "conflicts"


def three_way_merge(right: DataFrame, loaded: DataFrame, changed: DataFrame, touched: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Rows as they should be, from the correct ones, those once loaded, and those changed since.

    All tables hold canonical text. ``touched`` has the keys that changed since the
    load, and ``changed`` the row that each of them has now, if any. Keys that
    nothing touched get their correct rows, copies included. For the others, a
    column keeps its present value if it changed since the load, and is corrected
    if not. ``conflicts`` lists the columns that were loaded wrongly and then
    changed to something else again. Of several correct or loaded rows of a touched key,
    the first by their values counts; without one of either, the present row stays.
    Rows of keys that nothing touched are not shuffled.
    """
    untouched = without_keys(right, touched, key).select(*columns, F.array().cast("array<string>").alias(CONFLICTS))
    hashes = touched.select(F.xxhash64(key).alias("hash"))
    maybe = lambda rows: with_marks(rows, F.xxhash64(key), hashes).where(MARKED)
    tables = {"_right": maybe(right), "_loaded": maybe(loaded), "_now": changed}
    rows = reduce(DataFrame.unionByName, [t.select(*columns, F.lit(name).alias("_table")) for name, t in tables.items()])
    values = F.struct(*[c for c in columns if c != key])
    first = [F.min(F.when(F.col("_table") == name, values)).alias(name) for name in tables]
    versions = rows.join(touched, key, "left_semi").groupBy(key).agg(*first).where(F.col("_now").isNotNull())

    def column(c: str) -> F.Column:
        if c == key:
            return F.col(key)
        corrected = F.col("_now")[c] == F.col("_loaded")[c]
        return F.when(corrected & F.col("_right").isNotNull(), F.col("_right")[c]).otherwise(F.col("_now")[c]).alias(c)

    def conflict(c: str) -> F.Column:
        now, loaded_, right_ = (F.col(t)[c] for t in ("_now", "_loaded", "_right"))
        return F.when((now != loaded_) & (now != right_) & (loaded_ != right_), F.lit(c))

    conflicts = F.array_compact(F.array(*[conflict(c) for c in columns if c != key]))
    return untouched.unionByName(versions.select(*[column(c) for c in columns], conflicts.alias(CONFLICTS)))
