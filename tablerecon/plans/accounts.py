"""Reconciliation jobs for the account master and its migrated copy.

``legacy_account`` is Datasource1 and ``migrated_account`` Datasource2, keyed
on ``account_no``. Struct and list columns (address, tags) compare by their
canonical JSON text, so a reordered tag list differs while two null
addresses are equal.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablerecon.functions.canonical import canonical_column, canonical_select, exact_amount
from tablerecon.functions.frames import literal_frame
from tablerecon.operators.align import DATASOURCE, LEFT_LABEL, RIGHT_LABEL
from tablerecon.operators.distribution import COLUMN_INDEX, unpivot
from tablerecon.plans.comparison import Comparison
from tablerecon.plans.ledger import reconcile_tables
from tablerecon.sources.tables import read_table

LEGACY = "legacy_account"
MIGRATED = "migrated_account"
KEY_TEXT = "account_no"
MAX_KEY_COLUMNS = 3
PAIRING_THRESHOLD = 0.5


def account_comparison(spark: SparkSession, data_dir: str) -> Comparison:
    return Comparison(read_table(spark, data_dir, LEGACY), read_table(spark, data_dir, MIGRATED), KEY_TEXT)


def reconcile_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole account reconciliation: write every view, return the summary row."""
    return reconcile_tables(account_comparison(spark, data_dir), spark, "reconcile_accounts")


def account_unmatched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return account_comparison(spark, data_dir).unmatched_rows()


def account_cell_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return account_comparison(spark, data_dir).cell_mismatches()


def key_candidate_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimal sets of 1 to 3 common columns that identify rows on both sides.

    Each side is made distinct over the common columns; a set is a key of a
    side when its distinct projection has as many rows as the side. Sets are
    checked level by level (1, 2, then 3 columns), each level in one
    aggregation per side with an exact distinct count per set; supersets of
    a confirmed key are never minimal and are not checked.
    """
    comparison = account_comparison(spark, data_dir)
    common = comparison.common
    sides = [comparison.pair.left.select(*common).distinct(), comparison.pair.right.select(*common).distinct()]
    minimal: list[tuple] = []
    for size in range(1, MAX_KEY_COLUMNS + 1):
        level = [
            c for c in combinations(common, size) if not any(set(k) <= set(c) for k in minimal)
        ]
        for rows in sides:
            if not level:
                break
            # One small row of counts per level (one number per set).
            exact = rows.agg(
                F.count(F.lit(1)).alias("__rows"),
                *[F.count_distinct(F.struct(*c)).alias(f"__k{i}") for i, c in enumerate(level)],
            ).first()
            level = [c for i, c in enumerate(level) if exact[f"__k{i}"] == exact["__rows"]]
        minimal.extend(level)
    schema_rows = [([*c], len(c)) for c in minimal]
    return literal_frame(spark, schema_rows, "columns array<string>, size bigint")


def column_pairing_by_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair one-sided columns by the Jaccard overlap of their distinct values.

    Pairs are chosen greedily: highest similarity first (ties by left, then
    right name); both columns leave; stop when the best remaining pair is
    below 0.5.
    """
    comparison = account_comparison(spark, data_dir)
    pair = comparison.pair
    only_left, only_right = pair.only_left, pair.only_right
    if not only_left or not only_right:
        return literal_frame(spark, [], "left_column string, right_column string, jaccard double")
    left = unpivot(pair.left.select(*only_left), only_left).where(F.col("value") != "").distinct()
    right = unpivot(pair.right.select(*only_right), only_right).where(F.col("value") != "").distinct()
    left_sizes = left.groupBy(COLUMN_INDEX).agg(F.count(F.lit(1)).alias("__a"))
    right_sizes = right.groupBy(COLUMN_INDEX).agg(F.count(F.lit(1)).alias("__b"))
    overlap = (
        left.withColumnRenamed(COLUMN_INDEX, "__li")
        .join(right.withColumnRenamed(COLUMN_INDEX, "__ri"), "value")
        .groupBy("__li", "__ri")
        .agg(F.count(F.lit(1)).alias("__both"))
    )
    # One row per (left-only, right-only) column pair: bounded by the schema.
    grid = literal_frame(
        spark,
        [(i, j, a, b) for i, a in enumerate(only_left) for j, b in enumerate(only_right)],
        "__li int, __ri int, left_column string, right_column string",
    )
    scored = (
        grid.join(left_sizes.withColumnRenamed(COLUMN_INDEX, "__li"), "__li", "left")
        .join(right_sizes.withColumnRenamed(COLUMN_INDEX, "__ri"), "__ri", "left")
        .join(overlap, ["__li", "__ri"], "left")
        .select(
            "left_column",
            "right_column",
            F.coalesce("__a", F.lit(0)).alias("__a"),
            F.coalesce("__b", F.lit(0)).alias("__b"),
            F.coalesce("__both", F.lit(0)).alias("__both"),
        )
    )
    union = F.col("__a") + F.col("__b") - F.col("__both")
    jaccard = F.when(union == 0, F.lit(0.0)).otherwise(F.col("__both") / union)
    candidates = scored.select("left_column", "right_column", jaccard.alias("jaccard"))
    return greedy_pairs(candidates)


def greedy_pairs(candidates: DataFrame) -> DataFrame:
    """Greedy one-to-one choice over a schema-sized candidate table.

    The table has one row per pair of one-sided columns, so it is small by
    construction and is resolved on the driver.
    """
    rows = sorted(candidates.collect(), key=lambda r: (-r["jaccard"], r["left_column"], r["right_column"]))
    used_left, used_right, chosen = set(), set(), []
    for r in rows:
        if r["jaccard"] < PAIRING_THRESHOLD:
            break
        if r["left_column"] in used_left or r["right_column"] in used_right:
            continue
        used_left.add(r["left_column"])
        used_right.add(r["right_column"])
        chosen.append((r["left_column"], r["right_column"], float(r["jaccard"])))
    return literal_frame(candidates.sparkSession, chosen, "left_column string, right_column string, jaccard double")


def broken_account_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with postings on a side whose account master lacks them.

    One aggregate over the account numbers of both ledgers and both masters, so
    an account with very many postings is counted before the shuffle.
    """
    tables = {"postings1": "legacy_txn", "postings2": "migrated_txn", "master1": LEGACY, "master2": MIGRATED}
    numbers = [
        canonical_select(read_table(spark, data_dir, table).select("account_no")).select("account_no", F.lit(use).alias("use"))
        for use, table in tables.items()
    ]
    uses = reduce(DataFrame.unionByName, numbers).groupBy("account_no").agg(*[F.count_if(F.col("use") == u).alias(u) for u in tables])

    def side(label: str, own: str, other: str) -> F.Column:
        return F.struct(
            F.lit(label).alias(DATASOURCE),
            F.col("account_no"),
            F.col(f"postings{own}").alias("postings"),
            (F.col(f"master{other}") > 0).alias("in_other_master"),
            (F.col(f"master{own}") > 0).alias("known"),
        )

    sides = uses.select(F.inline(F.array(side(LEFT_LABEL, "1", "2"), side(RIGHT_LABEL, "2", "1"))))
    return sides.where((F.col("postings") > 0) & ~F.col("known")).drop("known")


def _legacy_postings(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    """Account, day and exact amount of every legacy posting; the amount is null where it is no number."""
    ledger = read_table(spark, data_dir, "legacy_txn")
    text = {f.name: canonical_column(f.name, f.dataType) for f in ledger.schema if f.name in ("account_no", "amount")}
    return ledger.select(*more, text["account_no"].alias("account_no"), F.col("posting_date").alias("balance_date"), exact_amount(text["amount"]).alias("amount"))


def account_daily_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance of every account by its legacy postings and as reported, on each day that has either.

    Postings and reports are first reduced to one row per account and day, so
    the running balance of an account goes over days, however many postings it has.
    """
    money = "decimal(38,6)"
    postings = _legacy_postings(spark, data_dir)
    reports = read_table(spark, data_dir, "migrated_balance")
    reports = reports.select(
        canonical_column("account_no", reports.schema["account_no"].dataType).alias("account_no"), "balance_date", F.struct("reported_at", "closing_balance").alias("report")
    )
    days = (
        postings.unionByName(reports, allowMissingColumns=True)
        .groupBy("account_no", "balance_date")
        .agg(F.sum("amount").alias("amount"), F.max("report").alias("report"))
    )
    so_far = Window.partitionBy("account_no").orderBy("balance_date").rowsBetween(Window.unboundedPreceding, 0)
    legacy = F.coalesce(F.sum("amount").over(so_far), F.lit(0)).cast(money)
    reported = F.last("report.closing_balance", ignorenulls=True).over(so_far).cast(money)
    balances = days.select("account_no", "balance_date", legacy.alias("legacy_balance"), reported.alias("migrated_balance"))
    delta = F.col("legacy_balance") - F.coalesce("migrated_balance", F.lit(0).cast(money))
    return balances.withColumn("delta", delta.cast(money))


def trace_balance_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each account's reported balance went off, by how much and how long, and the postings that explain it.

    A break is a run of days with the same difference. ``step`` is what the
    difference changed by when the break began; a legacy posting of that day with
    just this amount is probably the one that the new platform left out.
    """
    by_day = Window.partitionBy("account_no").orderBy("balance_date")
    days = account_daily_balances(spark, data_dir).select(
        "account_no",
        "balance_date",
        "delta",
        (F.col("delta") - F.coalesce(F.lag("delta").over(by_day), F.lit(0).cast("decimal(38,6)"))).alias("step"),
        F.lead("balance_date").over(by_day).isNull().alias("is_last"),
    )
    run = F.count_if(F.col("step") != 0).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    breaks = (
        days.withColumn("run", run)
        .where("delta <> 0")
        .groupBy("account_no", "run")
        .agg(
            F.min("balance_date").alias("first_day"),
            F.max("balance_date").alias("last_day"),
            F.max("delta").alias("delta"),
            F.min_by("step", "balance_date").alias("step"),
            F.max("is_last").alias("is_open"),
        )
        .drop("run")
    )
    postings = _legacy_postings(spark, data_dir, "txn_id").withColumnsRenamed({"balance_date": "first_day", "amount": "step"})
    explained = breaks.join(postings, ["account_no", "first_day", "step"], "left")
    return explained.groupBy("account_no", "first_day", "last_day", "delta", "step", "is_open").agg(F.sort_array(F.collect_set("txn_id")).alias("txn_ids"))
