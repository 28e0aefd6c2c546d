"""Keyed comparison: pair rows that share a key and find what changed.

Keys are canonical text, so 7000000000000 (bigint) and 7000000000000.0
(double) are one key. Repeated keys pair by rank: within a key, each side's
rows are ranked in ascending order of their non-key columns, and rank i on
the left pairs with rank i on the right; surplus rows stay unpaired.

The plan shuffles once: both sides are hash-partitioned by key, the rank
window and the (key, rank) grouping both reuse that partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablerecon.functions.frames import literal_frame
from tablerecon.functions.names import parse_key_text
from tablerecon.operators.align import (
    DATASOURCE,
    LEFT_LABEL,
    RIGHT_LABEL,
    SIDE,
    PreparedPair,
    tagged_union,
)
from tablerecon.session import ensure_checkpoint_dir

PAIR_RANK = "pair_rank"
DIFFERS = "__differs"


class UnknownKeyError(ValueError):
    """A key name is not a column both sides share."""


def resolve_keys(pair: PreparedPair, keys: str | Sequence[str] | None) -> list[str]:
    """Normalize key names (text or list) and check them against common columns.

    A key that is not common raises instead of silently shortening the key,
    since a shorter key pairs the wrong rows.
    """
    if keys is None:
        return []
    names = parse_key_text(keys) if isinstance(keys, str) else parse_key_text(",".join(keys))
    common = set(pair.common)
    unknown = [k for k in names if k not in common]
    if unknown:
        raise UnknownKeyError(f"key columns not common to both sides: {unknown}")
    seen: list[str] = []
    for k in names:
        if k not in seen:
            seen.append(k)
    return seen


def non_key_columns(pair: PreparedPair, keys: list[str]) -> list[str]:
    return [c for c in pair.common if c not in keys]


# A key with more rows than this is "hot": it is ranked across many tasks.
HOT_KEY_ROWS = 1_000_000
# Rows sampled to look for hot keys (the sample, not the table, is grouped).
HOT_KEY_SAMPLE_ROWS = 2_000_000


def hot_keys(union: DataFrame, keys: list[str], total_rows: int) -> list[tuple]:
    """Keys likely to hold more than ``HOT_KEY_ROWS`` rows, found on a sample.

    The sample rate keeps about ``HOT_KEY_SAMPLE_ROWS`` rows; a key is hot
    when its sampled count reaches half its expected share. At most
    ``total_rows / HOT_KEY_ROWS * 2`` keys can qualify, so the list is small.
    """
    if total_rows <= HOT_KEY_ROWS:
        return []
    rate = min(1.0, HOT_KEY_SAMPLE_ROWS / total_rows)
    threshold = max(1.0, HOT_KEY_ROWS * rate / 2)
    sampled = union.select(*keys).sample(fraction=rate, seed=29)
    found = sampled.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") >= threshold)
    return [tuple(r[k] for k in keys) for r in found.collect()]


def _rank_by_key(rows: DataFrame, keys: list[str], order: list) -> DataFrame:
    window = Window.partitionBy(*keys, SIDE).orderBy(*order)
    return rows.repartition(*keys).withColumn(PAIR_RANK, F.row_number().over(window).cast("long"))


def _rank_hot(rows: DataFrame, keys: list[str], nonkey: list[str]) -> DataFrame:
    """Rank rows of hot keys without putting a key into one task.

    Rows are range-partitioned by (key, side, values), so one key spans many
    partitions; equal rows are interchangeable, and a random last column
    spreads them too. The partitioned rows are stored, since ranks depend on
    them twice. Each row is ranked within its (partition, key, side); the
    rows of the same key and side in earlier partitions (a small table: one
    row per partition and hot key) give the offset.
    """
    order_cols = [*keys, SIDE, *nonkey]
    ensure_checkpoint_dir(rows.sparkSession)
    spread = rows.withColumn("__tie", F.rand(29)).repartitionByRange(*order_cols, "__tie").drop("__tie")
    spread = spread.withColumn("__pid", F.spark_partition_id()).checkpoint()
    local = Window.partitionBy("__pid", *keys, SIDE).orderBy(*[F.col(c) for c in nonkey] or [F.lit(0)])
    ranked = spread.withColumn("__local", F.row_number().over(local))
    counts = ranked.groupBy("__pid", *keys, SIDE).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*keys, SIDE).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__pid", *keys, SIDE, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    # One row per (partition, hot key, side): bounded by partitions x hot keys x 2.
    return (
        ranked.join(F.broadcast(offsets), ["__pid", *keys, SIDE])
        .withColumn(PAIR_RANK, (F.col("__offset") + F.col("__local")).cast("long"))
        .drop("__pid", "__local", "__offset")
    )


def ranked_rows(pair: PreparedPair, keys: list[str], hot: list[tuple] | None = None) -> list[DataFrame]:
    """Both sides over the common columns, ranked within (key, side).

    Returns one ranked frame per path: ordinary keys (hash-partitioned by
    key, so ranking and pairing share one shuffle) and, when there are any,
    hot keys (ranked across tasks).
    """
    nonkey = non_key_columns(pair, keys)
    order = [F.col(c) for c in nonkey] or [F.lit(0)]
    union = tagged_union(pair, pair.common)
    if hot is None:
        total = union.agg(F.count(F.lit(1)).alias("n")).first()["n"]
        hot = hot_keys(union, keys, total)
    if not hot:
        return [_rank_by_key(union, keys, order)]
    hot_frame = literal_frame(
        pair.spark, hot, ", ".join(f"`{k}` string" for k in keys)
    )
    ordinary = union.join(F.broadcast(hot_frame), keys, "left_anti")
    heavy = union.join(F.broadcast(hot_frame), keys, "left_semi")
    return [_rank_by_key(ordinary, keys, order), _rank_hot(heavy, keys, nonkey)]


def aligned_pairs(pair: PreparedPair, keys: list[str], hot: list[tuple] | None = None) -> DataFrame:
    """One row per key-aligned pair: keys, pair_rank, l_<col> and r_<col>."""
    nonkey = non_key_columns(pair, keys)
    parts = [_pair_up(ranked, keys, nonkey) for ranked in ranked_rows(pair, keys, hot)]
    result = parts[0]
    for extra in parts[1:]:
        result = result.unionByName(extra)
    return result


def _pair_up(ranked: DataFrame, keys: list[str], nonkey: list[str]) -> DataFrame:
    if not nonkey:
        values = F.lit(True)
        agg = [
            F.max(F.when(F.col(SIDE) == 1, values)).alias("__l"),
            F.max(F.when(F.col(SIDE) == 2, values)).alias("__r"),
        ]
        grouped = ranked.groupBy(*keys, PAIR_RANK).agg(*agg)
        return grouped.where(F.col("__l").isNotNull() & F.col("__r").isNotNull()).select(
            *keys, PAIR_RANK, F.lit(False).alias(DIFFERS)
        )
    values = F.struct(*[F.col(c) for c in nonkey])
    grouped = ranked.groupBy(*keys, PAIR_RANK).agg(
        F.max(F.when(F.col(SIDE) == 1, values)).alias("__l"),
        F.max(F.when(F.col(SIDE) == 2, values)).alias("__r"),
    )
    interleaved = []
    for c in nonkey:
        interleaved.append(F.col(f"__l.{c}").alias(f"l_{c}"))
        interleaved.append(F.col(f"__r.{c}").alias(f"r_{c}"))
    # One struct comparison flags a differing pair; filters test this single
    # column instead of an OR over every column.
    return grouped.where(F.col("__l").isNotNull() & F.col("__r").isNotNull()).select(
        *keys, PAIR_RANK, *interleaved, (F.col("__l") != F.col("__r")).alias(DIFFERS)
    )


def differs(nonkey: list[str] | None = None) -> F.Column:
    """True when any non-key column of an aligned pair differs."""
    return F.col(DIFFERS)


def row_differences(pair: PreparedPair, keys: list[str], pairs: DataFrame | None = None) -> DataFrame:
    """Both full rows of every aligned pair that differs, sorted by key then values."""
    common = pair.common
    if not keys:
        return _empty_rows(pair)
    nonkey = non_key_columns(pair, keys)
    pairs = pairs if pairs is not None else aligned_pairs(pair, keys)
    if not nonkey:
        return _empty_rows(pair)

    def side_struct(label: str, prefix: str) -> F.Column:
        fields = [F.lit(label).alias(DATASOURCE)]
        for c in common:
            fields.append((F.col(c) if c in keys else F.col(f"{prefix}_{c}")).alias(c))
        return F.struct(*fields)

    rows = pairs.where(differs(nonkey)).select(
        F.inline(F.array(side_struct(LEFT_LABEL, "l"), side_struct(RIGHT_LABEL, "r")))
    )
    return rows.orderBy(*keys, *nonkey, DATASOURCE)


def _empty_rows(pair: PreparedPair) -> DataFrame:
    cols = [F.lit("").alias(DATASOURCE)] + [F.lit("").alias(c) for c in pair.common]
    return pair.left.select(*cols).limit(0)


def cell_mismatches(pair: PreparedPair, keys: list[str], pairs: DataFrame | None = None) -> DataFrame:
    """One row per differing cell of an aligned pair, with both values."""
    nonkey = non_key_columns(pair, keys)
    if not keys or not nonkey:
        cols = [F.lit("").alias(k) for k in keys] + [
            F.lit(0).cast("long").alias(PAIR_RANK),
            F.lit("").alias("_column"),
            F.lit("").alias("_datasource1"),
            F.lit("").alias("_datasource2"),
        ]
        return pair.left.select(*cols).limit(0)
    pairs = pairs if pairs is not None else aligned_pairs(pair, keys)
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("_column"),
                F.col(f"l_{c}").alias("_datasource1"),
                F.col(f"r_{c}").alias("_datasource2"),
            )
            for c in nonkey
        ]
    )
    differing = F.filter(cells, lambda s: s["_datasource1"] != s["_datasource2"])
    return (
        pairs.where(differs(nonkey))
        .select(*keys, PAIR_RANK, F.inline(differing))
    )


def key_aligned_rows(pair: PreparedPair, keys: list[str], pairs: DataFrame | None = None) -> DataFrame:
    """The aligned pairs themselves, both sides' values side by side."""
    if not keys:
        raise UnknownKeyError("key_aligned_rows needs at least one key column")
    pairs = pairs if pairs is not None else aligned_pairs(pair, keys)
    return pairs.drop(DIFFERS)


def missing_keys(pair: PreparedPair, keys: list[str]) -> DataFrame:
    """Distinct key values found on one side only, tagged by that side.

    One aggregation over both sides' keys (partial aggregation first, so a
    key repeated on one side travels once per task).
    """
    if not keys:
        cols = [F.lit("").alias(DATASOURCE)]
        return pair.left.select(*cols).limit(0)
    keyed = tagged_union(pair, keys).groupBy(*keys).agg(
        F.max(F.col(SIDE) == 1).alias("__in_left"),
        F.max(F.col(SIDE) == 2).alias("__in_right"),
    )
    return keyed.where(F.col("__in_left") != F.col("__in_right")).select(
        F.when(F.col("__in_left"), F.lit(LEFT_LABEL)).otherwise(F.lit(RIGHT_LABEL)).alias(DATASOURCE),
        *keys,
    )


def duplicate_keys(df: DataFrame, keys: list[str], label: str) -> DataFrame:
    """Keys held by two or more rows of one canonical side.

    ``copies`` counts the rows, ``distinct_rows`` the distinct rows over all of
    the side's own columns. Distinct rows are counted first, so exact repeats
    collapse map-side before the second, per-key aggregation.
    """
    cols = df.columns
    per_row = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    return (
        per_row.groupBy(*keys)
        .agg(
            F.sum("__n").cast("long").alias("copies"),
            F.count(F.lit(1)).cast("long").alias("distinct_rows"),
        )
        .where(F.col("copies") >= 2)
        .select(F.lit(label).alias(DATASOURCE), *keys, "copies", "distinct_rows")
    )


def duplicate_key_check(pair: PreparedPair, keys: list[str]) -> DataFrame:
    """Every key held more than once on a side; empty means a strict keyed run may proceed."""
    return duplicate_keys(pair.left, keys, LEFT_LABEL).unionByName(
        duplicate_keys(pair.right, keys, RIGHT_LABEL)
    )


def outer_pairs(pair: PreparedPair, keys: list[str], columns: list[str]) -> DataFrame:
    """Every row of either side by key and rank, with or without a partner.

    ``__l`` and ``__r`` hold the values of ``columns`` on each side, and null where
    that side has no row of this rank.
    """
    values = F.struct(*columns)
    sides = [
        ranked.groupBy(*keys, PAIR_RANK).agg(
            F.max(F.when(F.col(SIDE) == 1, values)).alias("__l"), F.max(F.when(F.col(SIDE) == 2, values)).alias("__r")
        )
        for ranked in ranked_rows(pair, keys)
    ]
    return reduce(DataFrame.unionByName, sides)


def repairs(pair: PreparedPair, keys: list[str]) -> DataFrame:
    """The changes that turn the right side into the left one, over the common columns.

    ``op`` is U for a pair that differs (with the left values), I for a left row
    without partner, D for a right row without partner (with its own values).
    """
    changed = outer_pairs(pair, keys, pair.common).where(~F.col("__l").eqNullSafe(F.col("__r")))
    op = F.when(F.col("__r").isNull(), "I").when(F.col("__l").isNull(), "D").otherwise("U")
    named = changed.select(op.alias("op"), PAIR_RANK, F.coalesce("__l", "__r").alias("__row"))
    rest = [c for c in pair.common if c not in keys]
    return named.select("op", *[F.col("__row")[k].alias(k) for k in keys], PAIR_RANK, *[F.col("__row")[c].alias(c) for c in rest])


def repaired(pair: PreparedPair, keys: list[str], changes: DataFrame) -> DataFrame:
    """The right side, over the common columns, after the changes that ``repairs`` found."""
    ranked = reduce(DataFrame.unionByName, ranked_rows(pair, keys)).where(F.col(SIDE) == 2)
    untouched = ranked.join(changes.select(*keys, PAIR_RANK), [*keys, PAIR_RANK], "left_anti")
    return untouched.select(*pair.common).unionByName(changes.where("op <> 'D'").select(*pair.common))
