"""Reconciliation jobs for the payments ledger and its migrated copy.

The legacy extract (``legacy_txn``) is Datasource1 and the ledger as the new
platform loaded it (``migrated_txn``) is Datasource2. Columns pair by
normalized name, cells compare as canonical text, and the key typed by users
is ``Txn ID`` (normalized to ``txn_id``). Every job takes the Spark session
and the folder holding the tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablerecon.functions.frames import literal_frame
from tablerecon.functions.canonical import canonical_column, canonical_select, exact_amount
from tablerecon.functions.names import normalize_names
from tablerecon.operators import keyed, rows, views
from tablerecon.operators.align import LEFT_LABEL, RIGHT_LABEL, SIDE, tagged_union
from tablerecon.operators.distribution import value_counts as count_values
from tablerecon.operators.hotspots import hotspots
from tablerecon.plans.comparison import Comparison, sampled_compare
from tablerecon.session import new_run_dir
from tablerecon.sources.limited import limited_scan
from tablerecon.sources.tables import read_table

LEGACY = "legacy_txn"
MIGRATED = "migrated_txn"
KEY_TEXT = "Txn ID"
LEDGER_TABLES = (
    "legacy_txn",
    "migrated_txn",
    "migrated_txn_changes",
    "legacy_account",
    "migrated_account",
    "extract_files",
    "extract_lines",
    "recon_profiles",
)
SAMPLE_ROWS = 50_000
QUICK_LOOK_ROWS = 1_000
CHOSEN_FILTER_COLUMN = "status"
SORT_COLUMN = "amount"


def ledger_sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, LEGACY), read_table(spark, data_dir, MIGRATED)


def ledger_comparison(spark: SparkSession, data_dir: str, keys: str | None = KEY_TEXT) -> Comparison:
    legacy, migrated = ledger_sides(spark, data_dir)
    return Comparison(legacy, migrated, keys)


# -- whole reconciliations ------------------------------------------------------


def reconcile_tables(comparison: Comparison, spark: SparkSession, job: str) -> DataFrame:
    """Write every report view of a comparison to a fresh folder; return its summary."""
    out = new_run_dir(spark, job)
    paths = comparison.write(out)
    return spark.read.parquet(paths["summary"])


def reconcile_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole ledger reconciliation keyed on txn_id: write every view, return the summary."""
    return reconcile_tables(ledger_comparison(spark, data_dir), spark, "reconcile_ledger")


def sampled_ledger_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the first 50,000 rows of each side (key order) with full row counts."""
    legacy, migrated = ledger_sides(spark, data_dir)
    comparison = sampled_compare(legacy, migrated, SAMPLE_ROWS, KEY_TEXT)
    return reconcile_tables(comparison, spark, "sampled_ledger_check")


def self_reconcile_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy ledger against itself: every difference count must be zero."""
    legacy = read_table(spark, data_dir, LEGACY)
    comparison = Comparison(legacy, legacy, "txn_id")
    summary = comparison.summary()
    differing = comparison.differing_pair_count().select("differing_pairs").scalar()
    missing = comparison.missing_keys().select(F.count(F.lit(1))).scalar()
    return summary.select(
        *summary.columns,
        differing.cast("long").alias("differing_pairs"),
        missing.cast("long").alias("missing_keys"),
    )


# -- schema and value rendering -------------------------------------------------


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column name of every project table with its normalized form."""
    rows_out = []
    for table in LEDGER_TABLES:
        original = read_table(spark, data_dir, table).columns
        for position, (raw, norm) in enumerate(zip(original, normalize_names(original))):
            rows_out.append((table, position, raw, norm))
    return literal_frame(spark, 
        rows_out, "table_name string, position bigint, original_name string, normalized_name string"
    )


def canonicalize_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell of the migrated ledger as canonical comparison text."""
    migrated = read_table(spark, data_dir, MIGRATED)
    return canonical_select(migrated, normalize_names(migrated.columns))


def align_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_comparison(spark, data_dir).align_columns()


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_comparison(spark, data_dir).counts()


def column_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_comparison(spark, data_dir).column_map()


def column_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_comparison(spark, data_dir).column_compare()


def dtype_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_comparison(spark, data_dir).dtype_compare()


# -- row views ------------------------------------------------------------------


def row_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_comparison(spark, data_dir).row_presence()


def only_in_datasource1(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_comparison(spark, data_dir).only_in_datasource1()


def only_in_datasource2(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_comparison(spark, data_dir).only_in_datasource2()


def unmatched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_comparison(spark, data_dir).unmatched_rows()


def key_aligned_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_comparison(spark, data_dir).key_aligned_rows()


def row_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_comparison(spark, data_dir).row_differences()


def missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_comparison(spark, data_dir).missing_keys()


def cell_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_comparison(spark, data_dir).cell_mismatches()


def duplicate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_comparison(spark, data_dir).duplicate_key_check()


# -- distributions and roll-ups -------------------------------------------------


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact frequency of every canonical value in every legacy column."""
    legacy = read_table(spark, data_dir, LEGACY)
    canonical = canonical_select(legacy, normalize_names(legacy.columns))
    return count_values(canonical)


def value_count_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_comparison(spark, data_dir).value_count_deltas()


def column_value_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_comparison(spark, data_dir).column_value_diffs()


def column_drift_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_comparison(spark, data_dir).column_drift_ranking()


def diff_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_comparison(spark, data_dir).diff_columns()


def findings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_comparison(spark, data_dir).findings()


def summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_comparison(spark, data_dir).summary()


# -- browsing a view ------------------------------------------------------------


def filter_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The value-diff rows of the status column, as a user narrowing the report."""
    diffs = ledger_comparison(spark, data_dir).column_value_diffs()
    return views.filter_view(diffs, CHOSEN_FILTER_COLUMN)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 1,000 unmatched rows in view order, with the view's total row count."""
    comparison = ledger_comparison(spark, data_dir)
    return views.preview(comparison.unmatched_rows(), comparison.unmatched_order)


def smart_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmatched rows sorted by amount: as numbers, dates or text, whichever fits."""
    comparison = ledger_comparison(spark, data_dir)
    return views.smart_sort(comparison.unmatched_rows(), SORT_COLUMN, comparison.unmatched_order)


def limited_ledger_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 1,000 legacy rows by txn_id, then the other columns' canonical text."""
    legacy = read_table(spark, data_dir, LEGACY)
    fields = legacy.schema.fields
    order = [F.col(fields[0].name)] + [canonical_column(f.name, f.dataType) for f in fields[1:]]
    return limited_scan(legacy, QUICK_LOOK_ROWS, order=order)


# -- migration analytics over aligned pairs -------------------------------------


def mismatch_counts_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per non-key column, how many aligned pairs differ in it, beside the pair total."""
    comparison = ledger_comparison(spark, data_dir)
    nonkey = comparison.non_key
    pairs = comparison.aligned_pairs()
    totals = pairs.agg(
        F.count(F.lit(1)).alias("__pairs"),
        *[F.count_if(F.col(f"l_{c}") != F.col(f"r_{c}")).alias(f"__m{i}") for i, c in enumerate(nonkey)],
    )
    per_column = F.array(
        *[
            F.struct(F.lit(i).alias("__i"), F.lit(c).alias("column_name"), F.col(f"__m{i}").alias("mismatches"))
            for i, c in enumerate(nonkey)
        ]
    )
    return (
        totals.select(F.col("__pairs").alias("pairs"), F.inline(per_column))
        .orderBy("__i")
        .select("column_name", F.col("mismatches").cast("long"), F.col("pairs").cast("long"))
    )


def cell_change_patterns(spark: SparkSession, data_dir: str, top: int = 25) -> DataFrame:
    """Per column, the most frequent (legacy value, migrated value) substitutions."""
    cells = ledger_comparison(spark, data_dir).cell_mismatches()
    grouped = cells.groupBy("_column", "_datasource1", "_datasource2").agg(
        F.count(F.lit(1)).cast("long").alias("cells")
    )
    window = Window.partitionBy("_column").orderBy(
        F.col("cells").desc(), F.col("_datasource1"), F.col("_datasource2")
    )
    return (
        grouped.withColumn("__rank", F.row_number().over(window))
        .where(F.col("__rank") <= top)
        .orderBy("_column", "__rank")
        .select(
            F.col("_column").alias("column_name"),
            F.col("_datasource1").alias("legacy_value"),
            F.col("_datasource2").alias("migrated_value"),
            "cells",
        )
    )


def unmatched_by_posting_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-sided row copies per posting date and side, summed from the presence counts."""
    presence = ledger_comparison(spark, data_dir).row_presence()
    left_only = F.when(F.col(rows.RIGHT_COUNT) == 0, F.col(rows.LEFT_COUNT)).otherwise(0)
    right_only = F.when(F.col(rows.LEFT_COUNT) == 0, F.col(rows.RIGHT_COUNT)).otherwise(0)
    per_date = presence.groupBy("posting_date").agg(
        F.sum(left_only).alias("__l"), F.sum(right_only).alias("__r")
    )
    sides = F.array(
        F.struct(F.lit(LEFT_LABEL).alias("_datasource"), F.col("__l").alias("rows")),
        F.struct(F.lit(RIGHT_LABEL).alias("_datasource"), F.col("__r").alias("rows")),
    )
    return (
        per_date.select("posting_date", F.inline(sides))
        .where(F.col("rows") > 0)
        .select("posting_date", "_datasource", F.col("rows").cast("long"))
    )


def daily_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per posting date: row counts and exact amount totals of both sides, and differences."""
    comparison = ledger_comparison(spark, data_dir)
    both = tagged_union(comparison.pair, ["posting_date", "amount"])
    amount = exact_amount("amount")
    zero = F.lit(0).cast("decimal(38,6)")
    totals = both.groupBy("posting_date").agg(
        F.count_if(F.col(SIDE) == 1).cast("long").alias("legacy_rows"),
        F.count_if(F.col(SIDE) == 2).cast("long").alias("migrated_rows"),
        F.coalesce(F.sum(F.when(F.col(SIDE) == 1, amount)), zero).cast("decimal(38,6)").alias("legacy_amount"),
        F.coalesce(F.sum(F.when(F.col(SIDE) == 2, amount)), zero).cast("decimal(38,6)").alias("migrated_amount"),
    )
    return totals.select(
        "posting_date",
        "legacy_rows",
        "migrated_rows",
        "legacy_amount",
        "migrated_amount",
        (F.col("legacy_rows") - F.col("migrated_rows")).alias("rows_diff"),
        (F.col("legacy_amount") - F.col("migrated_amount")).cast("decimal(38,6)").alias("amount_diff"),
    )


def changed_pairs_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per legacy account: aligned pairs and how many of them differ.

    A plain grouped count: partial aggregation absorbs the hot account (a
    tenth of all rows) before the shuffle.
    """
    comparison = ledger_comparison(spark, data_dir)
    pairs = comparison.aligned_pairs()
    return pairs.groupBy(F.col("l_account_no").alias("account_no")).agg(
        F.count(F.lit(1)).cast("long").alias("aligned_pairs"),
        F.count_if(keyed.differs(comparison.non_key)).cast("long").alias("differing_pairs"),
    )


def difference_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The column values, alone or two together, under which migrated postings differ unusually often."""
    comparison = ledger_comparison(spark, data_dir)
    return hotspots(comparison.aligned_pairs(), comparison.non_key)


def explain_amount_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, the money by which the ledgers differ: missing, extra, moved and changed postings.

    The amounts of an account add up to its legacy total minus its migrated one.
    Each task adds up its own pairs first, so an account with very many postings is no burden.
    """
    comparison = ledger_comparison(spark, data_dir)
    pairs = keyed.outer_pairs(comparison.pair, comparison.keys, ["account_no", "amount"])
    amount = lambda side: F.coalesce(exact_amount(F.col(side)["amount"]), F.lit(0).cast("decimal(38,6)"))
    pairs = pairs.select("__l", "__r", amount("__l").alias("l_amount"), amount("__r").alias("r_amount"))

    def share(side: str, cause: str, money: str) -> F.Column:
        return F.struct(F.col(side)["account_no"].alias("account_no"), F.lit(cause).alias("cause"), F.expr(money).cast("decimal(38,6)").alias("amount"))

    shares = (
        F.when(F.col("__r").isNull(), F.array(share("__l", "missing", "l_amount")))
        .when(F.col("__l").isNull(), F.array(share("__r", "extra", "-r_amount")))
        .when(F.col("__l.account_no") != F.col("__r.account_no"), F.array(share("__l", "moved", "l_amount"), share("__r", "moved", "-r_amount")))
        .when(F.col("l_amount") != F.col("r_amount"), F.array(share("__l", "changed", "l_amount - r_amount")))
    )
    totals = pairs.select(F.inline(shares)).groupBy("account_no", "cause")
    return totals.agg(F.count("*").alias("postings"), F.sum("amount").cast("decimal(38,6)").alias("amount"))


def unkeyed_row_pairing(spark: SparkSession, data_dir: str, min_score: int = 10) -> DataFrame:
    """Pair one-sided ledger rows that share at least ``min_score`` of the common columns."""
    from tablerecon.operators.pairing import candidate_pairs, greedy_match

    comparison = ledger_comparison(spark, data_dir)
    numbered = views.with_position(comparison.unmatched_rows(), comparison.unmatched_order)
    left = numbered.where(F.col("_datasource") == LEFT_LABEL)
    right = numbered.where(F.col("_datasource") == RIGHT_LABEL)
    candidates = candidate_pairs(left, right, comparison.common, min_score)
    return greedy_match(candidates).select("left_position", "right_position", "score", "differing_columns")


class RepairError(RuntimeError):
    """A repaired copy of the migrated ledger still differs from the legacy ledger."""


def repair_migrated_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserts, updates and deletes that make the migrated ledger equal to the legacy one.

    The change set is stored and tried on a copy; the tables themselves stay as
    they are. Raises RepairError unless the copy then has exactly the legacy rows.
    """
    comparison = ledger_comparison(spark, data_dir)
    pair, keys = comparison.pair, comparison.keys
    out = new_run_dir(spark, "repair_migrated_ledger")
    keyed.repairs(pair, keys).write.parquet(f"{out}/changes")
    changes = spark.read.parquet(f"{out}/changes")
    keyed.repaired(pair, keys, changes).write.parquet(f"{out}/ledger")
    check = Comparison(pair.left.select(*pair.common), spark.read.parquet(f"{out}/ledger"), None).row_presence()
    if not check.where(F.col(rows.LEFT_COUNT) != F.col(rows.RIGHT_COUNT)).isEmpty():
        raise RepairError(f"the repaired copy in {out}/ledger differs from the legacy ledger")
    return changes
