"""Cheap looks at a ledger pair before (or instead of) the full comparison.

These jobs trade exactness for cost where their purpose allows it: key-range
digests, samples, sketches and profiles. Each states its accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablerecon.operators.align import LEFT_LABEL, RIGHT_LABEL, SIDE, PreparedPair, prepare, tagged_union
from tablerecon.operators.distribution import COLUMN_INDEX, DELTA_COLUMNS, column_name_of, top_deltas, unpivot, with_delta
from tablerecon.plans.ledger import ledger_sides

BLOCK_SIZE = 100_000
QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
QUANTILE_ACCURACY = 10_000
# Sampled value counts are within 0.001 N of the truth at this many
# expected rows per unit of relative error (about five standard deviations).
SKETCH_ROWS = 50_000_000
CANDIDATES_PER_COLUMN = 200
EXACT_DISTINCT_BELOW = 2_000


def _pair(spark: SparkSession, data_dir: str) -> PreparedPair:
    legacy, migrated = ledger_sides(spark, data_dir)
    return prepare(legacy, migrated)


def key_range_digest_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per block of 100,000 txn_ids: row copies per side and whether the rows agree.

    Each side's rows in a block are summarised by their count and two sums
    of independent 64-bit row hashes over the common columns' canonical text
    (exact decimal sums, so no overflow). Equal multisets always give equal
    digests; different ones collide with negligible probability. One
    aggregation with partial aggregation: nothing but digests is shuffled.
    """
    pair = _pair(spark, data_dir)
    common = pair.require_common()
    both = tagged_union(pair, common)
    block = F.floor(F.col("txn_id").try_cast("decimal(38,6)") / BLOCK_SIZE).cast("long")
    h1 = F.xxhash64(*common).cast("decimal(20,0)")
    h2 = F.xxhash64(F.lit("second digest"), *common).cast("decimal(20,0)")
    zero = F.lit(0).cast("decimal(38,0)")

    def side_sum(side: int, h) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col(SIDE) == side, h)), zero)

    digests = both.groupBy(block.alias("block")).agg(
        F.count_if(F.col(SIDE) == 1).cast("long").alias("left_rows"),
        F.count_if(F.col(SIDE) == 2).cast("long").alias("right_rows"),
        side_sum(1, h1).alias("__l1"),
        side_sum(2, h1).alias("__r1"),
        side_sum(1, h2).alias("__l2"),
        side_sum(2, h2).alias("__r2"),
    )
    equal = (F.col("left_rows") == F.col("right_rows")) & (F.col("__l1") == F.col("__r1")) & (F.col("__l2") == F.col("__r2"))
    return digests.select("block", "left_rows", "right_rows", equal.alias("is_equal"))


def _side_rows(pair: PreparedPair) -> tuple[int, int]:
    counts = pair.left.agg(F.count(F.lit(1)).alias("n")).crossJoin(
        pair.right.agg(F.count(F.lit(1)).alias("m"))
    ).first()
    return counts["n"], counts["m"]


def sampled_unmatched_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each side's rows that are one-sided, from row digests.

    Rows are counted by a 128-bit digest of their canonical text, so only
    digests are shuffled. Small shares come out as well as large ones, which a
    sample of keys can't promise.
    """
    pair = _pair(spark, data_dir)
    common = pair.require_common()
    digest = [F.xxhash64(*common).alias("__h1"), F.xxhash64(F.lit("second digest"), *common).alias("__h2")]
    left, right = F.count_if(F.col(SIDE) == 1), F.count_if(F.col(SIDE) == 2)
    copies = tagged_union(pair, common).groupBy(*digest).agg(left.alias("l"), right.alias("r"))
    counts = copies.agg(
        F.sum("l").alias("left_rows"),
        F.sum("r").alias("right_rows"),
        F.sum(F.when(F.col("r") == 0, F.col("l")).otherwise(0)).alias("only_in_ds1"),
        F.sum(F.when(F.col("l") == 0, F.col("r")).otherwise(0)).alias("only_in_ds2"),
    )
    share = counts.select(
        F.inline(
            F.array(
                F.struct(
                    F.lit(LEFT_LABEL).alias("_datasource"),
                    (F.col("only_in_ds1") / F.nullif(F.col("left_rows"), F.lit(0))).alias("unmatched_share"),
                ),
                F.struct(
                    F.lit(RIGHT_LABEL).alias("_datasource"),
                    (F.col("only_in_ds2") / F.nullif(F.col("right_rows"), F.lit(0))).alias("unmatched_share"),
                ),
            )
        )
    )
    return share.select("_datasource", F.coalesce("unmatched_share", F.lit(0.0)).cast("double").alias("unmatched_share"))


def amount_quantile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount quantiles of both sides (rank error at most 1/10,000 of the rows)."""
    legacy, migrated = ledger_sides(spark, data_dir)
    ps = F.array(*[F.lit(p) for p in QUANTILES])

    def quantiles(df: DataFrame, alias: str) -> DataFrame:
        return df.agg(F.percentile_approx(F.col("amount").cast("double"), ps, QUANTILE_ACCURACY).alias(alias))

    both = quantiles(legacy, "l").crossJoin(quantiles(migrated, "r"))
    return both.select(
        F.inline(
            F.transform(
                ps,
                lambda p, i: F.struct(
                    p.cast("double").alias("p"),
                    F.element_at(F.col("l"), i + 1).alias("legacy_value"),
                    F.element_at(F.col("r"), i + 1).alias("migrated_value"),
                ),
            )
        )
    )


def approx_distinct_per_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct canonical values per column and side (HyperLogLog++, 1% error).

    Columns whose estimate is small are recounted exactly, so counts below
    1,000 are exact; only those low-cardinality columns are shuffled by value.
    """
    pair = _pair(spark, data_dir)
    sides = [(LEFT_LABEL, pair.left, pair.left_names), (RIGHT_LABEL, pair.right, pair.right_names)]
    results = []
    for label, df, names in sides:
        cells = unpivot(df, names)
        est = cells.groupBy(COLUMN_INDEX).agg(F.approx_count_distinct("value", 0.01).alias("__est"))
        small = [r[COLUMN_INDEX] for r in est.where(F.col("__est") < EXACT_DISTINCT_BELOW).collect()]
        exact = (
            cells.where(F.col(COLUMN_INDEX).isin(small))
            .groupBy(COLUMN_INDEX)
            .agg(F.count_distinct("value").alias("__exact"))
        )
        merged = est.join(exact, COLUMN_INDEX, "left").select(
            F.lit(label).alias("_datasource"),
            column_name_of(names).alias("column_name"),
            F.coalesce(F.col("__exact"), F.col("__est")).cast("double").alias("distinct_estimate"),
        )
        results.append(merged)
    return results[0].unionByName(results[1])


def approx_column_value_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top value-frequency differences per column from a bounded-size sample.

    With N rows on the larger side, rows are sampled at a rate that keeps
    about ``SKETCH_ROWS`` of them (every row when N is small); sampled counts
    are scaled up, the best ``CANDIDATES_PER_COLUMN`` values per column are
    taken as candidates, and the candidates (a table bounded by the schema
    width) are recounted exactly over all rows. The reported counts are
    exact; only the candidate choice is approximate.
    """
    pair = _pair(spark, data_dir)
    common = pair.require_common()
    n, m = _side_rows(pair)
    rate = min(1.0, SKETCH_ROWS / max(n, m, 1))
    both = tagged_union(pair, common)
    sampled = unpivot(both.sample(fraction=rate, seed=17), common, keep=[SIDE])
    scaled = sampled.groupBy(COLUMN_INDEX, "value").agg(
        (F.count_if(F.col(SIDE) == 1) / rate).alias("__d1"),
        (F.count_if(F.col(SIDE) == 2) / rate).alias("__d2"),
    )
    pick = Window.partitionBy(COLUMN_INDEX).orderBy(F.abs(F.col("__d1") - F.col("__d2")).desc(), "value")
    candidates = (
        scaled.withColumn("__r", F.row_number().over(pick))
        .where(F.col("__r") <= CANDIDATES_PER_COLUMN)
        .select(COLUMN_INDEX, "value")
    )
    exact = (
        unpivot(both, common, keep=[SIDE])
        .join(F.broadcast(candidates), [COLUMN_INDEX, "value"], "left_semi")
        .groupBy(COLUMN_INDEX, "value")
        .agg(
            F.count_if(F.col(SIDE) == 1).alias("datasource1"),
            F.count_if(F.col(SIDE) == 2).alias("datasource2"),
        )
    )
    return top_deltas(with_delta(exact), common).select(*DELTA_COLUMNS)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, empty cells, distinct values and text range of every column of both sides."""
    pair = _pair(spark, data_dir)
    out = []
    for label, df, names in ((LEFT_LABEL, pair.left, pair.left_names), (RIGHT_LABEL, pair.right, pair.right_names)):
        per_value = unpivot(df, names).groupBy(COLUMN_INDEX, "value").agg(F.count(F.lit(1)).alias("__n"))
        nonempty = F.when(F.col("value") != "", F.col("value"))
        profile = per_value.groupBy(COLUMN_INDEX).agg(
            F.sum("__n").cast("long").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("value") == "", F.col("__n"))), F.lit(0)).cast("long").alias("empty"),
            F.count(F.lit(1)).cast("long").alias("distinct"),
            F.min(nonempty).alias("min_value"),
            F.max(nonempty).alias("max_value"),
        )
        out.append(
            profile.select(
                F.lit(label).alias("_datasource"),
                column_name_of(names).alias("column_name"),
                "rows",
                "empty",
                "distinct",
                "min_value",
                "max_value",
            )
        )
    return out[0].unionByName(out[1])

