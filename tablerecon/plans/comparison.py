"""The whole reconciliation of two tables.

:class:`Comparison` prepares both sides once (normalized names, canonical
text) and exposes every report view as a lazy DataFrame:

========================  ====================================================
counts                    row count of each side
column_map                normalized names with each side's original spelling
column_compare            common, left-only and right-only column lists
dtype_compare             declared types of each common column
only_in_datasource1/2     rows found on one side only, every copy kept
unmatched_rows            both of those together, in key order
key_aligned_rows          rows paired by key (repeated keys paired by rank)
row_differences           both rows of every aligned pair that differs
missing_keys              key values found on one side only
cell_mismatches           one row per differing cell of an aligned pair
column_value_diffs        per column, the values whose frequencies differ most
findings                  all of the above rolled into one ordered table
summary                   one row of headline numbers
========================  ====================================================

:meth:`Comparison.write` first stores the rows of all keys that differ in
anything, and what the views share (the presence of these rows and the pairs
that differ). Every view comes from them, so a full report shuffles digests of
the whole tables and, apart from those, what differs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablerecon.functions.frames import literal_frame
from tablerecon.operators import distribution, keyed, rows, schema, views
from tablerecon.operators.align import PreparedPair, align_columns, prepare
from tablerecon.sources.limited import canonical_order, common_names, first_rows

VIEW_NAMES = (
    "counts",
    "column_map",
    "column_compare",
    "dtype_compare",
    "only_in_datasource1",
    "only_in_datasource2",
    "unmatched_rows",
    "row_differences",
    "missing_keys",
    "cell_mismatches",
    "column_value_diffs",
    "findings",
    "summary",
)

SUMMARY_COLUMNS = (
    "source1_rows",
    "source2_rows",
    "common_columns",
    "only_in_ds1_columns",
    "only_in_ds2_columns",
    "unmatched_rows",
)

COUNTS_SCHEMA = "metric string, source string, value bigint"
FINDINGS_COLUMNS = ("position", "category", "item", "details", "count")


class Comparison:
    """A lazy reconciliation of ``left`` (Datasource1) against ``right`` (Datasource2).

    ``keys`` is comma-separated key text as a user typed it, or a list of
    names; each is normalized like a column name and must be a common column.
    ``left_count`` / ``right_count`` override the reported row counts (used
    when only a sample of each side is compared). Repeated keys pair by rank.
    """

    def __init__(
        self,
        left: DataFrame,
        right: DataFrame,
        keys: str | Sequence[str] | None = None,
        topn: int = distribution.TOP_VALUES,
        top_columns: int = distribution.TOP_COLUMNS,
        left_count: DataFrame | None = None,
        right_count: DataFrame | None = None,
    ) -> None:
        self.pair: PreparedPair = prepare(left, right)
        self.keys: list[str] = keyed.resolve_keys(self.pair, keys)
        self.topn = topn
        self.top_columns = top_columns
        self._left_count = left_count
        self._right_count = right_count
        self._presence: DataFrame | None = None
        self._pairs: DataFrame | None = None
        self._one_sided: DataFrame | None = None
        # Set once a report is written: what it stored.
        self._uneven: DataFrame | None = None
        self._changed: DataFrame | None = None
        self._value_diffs: DataFrame | None = None

    # -- shared intermediates -------------------------------------------------

    @property
    def common(self) -> list[str]:
        return self.pair.common

    @property
    def spark(self):
        return self.pair.spark

    def row_presence(self) -> DataFrame:
        if self._presence is None:
            self._presence = rows.row_presence(self.pair)
        return self._presence

    def aligned_pairs(self) -> DataFrame:
        if self._pairs is None:
            self._pairs = keyed.aligned_pairs(self.pair, self.keys)
        return self._pairs

    def changed_pairs(self) -> DataFrame:
        """The aligned pairs that differ, from the stored ones if there are any."""
        return self._changed if self._changed is not None else self.aligned_pairs().where(keyed.differs())

    @property
    def non_key(self) -> list[str]:
        return keyed.non_key_columns(self.pair, self.keys)

    @property
    def unmatched_order(self) -> list[str]:
        return rows.sort_columns(self.common, self.keys) + ["_datasource"]

    # -- counts and schema ----------------------------------------------------

    def row_count_frame(self) -> DataFrame:
        """One row: ``left_rows`` and ``right_rows``."""
        if self._left_count is not None and self._right_count is not None:
            return self._left_count.select(F.col("rows").alias("left_rows")).crossJoin(
                self._right_count.select(F.col("rows").alias("right_rows"))
            )
        left = self.pair.raw_left.agg(F.count(F.lit(1)).alias("left_rows"))
        right = self.pair.raw_right.agg(F.count(F.lit(1)).alias("right_rows"))
        return left.crossJoin(right)

    def counts(self) -> DataFrame:
        totals = self.row_count_frame()
        return totals.select(
            F.inline(
                F.array(
                    F.struct(F.lit("RowCount").alias("metric"), F.lit("Datasource 1").alias("source"), F.col("left_rows").cast("long").alias("value")),
                    F.struct(F.lit("RowCount").alias("metric"), F.lit("Datasource 2").alias("source"), F.col("right_rows").cast("long").alias("value")),
                )
            )
        )

    def column_map(self) -> DataFrame:
        return schema.column_map(self.pair)

    def column_compare(self) -> DataFrame:
        return schema.column_compare(self.pair)

    def dtype_compare(self) -> DataFrame:
        return schema.dtype_compare(self.pair)

    def align_columns(self) -> DataFrame:
        return align_columns(self.pair)

    # -- row views ------------------------------------------------------------

    def one_sided_presence(self) -> DataFrame:
        """Counts per side of the rows that only one side holds, from the stored ones if there are any."""
        if self._uneven is not None:
            return self._uneven
        if self._one_sided is None:
            self._one_sided = rows.one_sided_presence(self.pair)
        return self._one_sided

    def only_in_datasource1(self) -> DataFrame:
        return rows.only_in_datasource1(self.pair, self.one_sided_presence())

    def only_in_datasource2(self) -> DataFrame:
        return rows.only_in_datasource2(self.pair, self.one_sided_presence())

    def unmatched_rows(self) -> DataFrame:
        return rows.unmatched_rows(self.pair, self.keys, self.one_sided_presence())

    def key_aligned_rows(self) -> DataFrame:
        return keyed.key_aligned_rows(self.pair, self.keys, self.aligned_pairs() if self.keys else None)

    def row_differences(self) -> DataFrame:
        if not self.keys:
            return keyed.row_differences(self.pair, [])
        return keyed.row_differences(self.pair, self.keys, self.changed_pairs())

    def missing_keys(self) -> DataFrame:
        if self._uneven is not None and self.keys:
            per_key = self._uneven.groupBy(*self.keys).agg(
                F.max(F.col("left_count") > 0).alias("__in_left"),
                F.max(F.col("right_count") > 0).alias("__in_right"),
            )
            return per_key.where(F.col("__in_left") != F.col("__in_right")).select(
                F.when(F.col("__in_left"), F.lit("Datasource1")).otherwise(F.lit("Datasource2")).alias("_datasource"),
                *self.keys,
            )
        return keyed.missing_keys(self.pair, self.keys)

    def cell_mismatches(self) -> DataFrame:
        if not self.keys:
            return keyed.cell_mismatches(self.pair, [])
        return keyed.cell_mismatches(self.pair, self.keys, self.changed_pairs())

    def duplicate_key_check(self) -> DataFrame:
        return keyed.duplicate_key_check(self.pair, self.keys)

    # -- distributions --------------------------------------------------------

    def value_count_deltas(self) -> DataFrame:
        return distribution.value_count_deltas(self.pair)

    def column_value_diffs(self) -> DataFrame:
        if self._value_diffs is not None:
            place = F.array_position(F.array(*map(F.lit, self.common)), F.col("column_name"))
            return self._value_diffs.orderBy(place, F.abs("delta").desc(), "value")
        if self._uneven is not None:
            deltas = distribution.leading_deltas(self.pair, self._uneven, self.topn)
            return distribution.column_value_diffs(self.pair, self.topn, deltas)
        return distribution.column_value_diffs(self.pair, self.topn)

    def column_drift_ranking(self) -> DataFrame:
        return distribution.column_drift_ranking(self.column_value_diffs(), self.top_columns)

    def diff_columns(self) -> DataFrame:
        return views.diff_columns(self.column_value_diffs())

    # -- roll-ups -------------------------------------------------------------

    def differing_pair_count(self) -> DataFrame:
        """One row: the number of aligned pairs that differ (0 without keys)."""
        if not self.keys or not self.non_key:
            return self.spark.range(1).select(F.lit(0).cast("long").alias("differing_pairs"))
        return self.changed_pairs().agg(F.count(F.lit(1)).cast("long").alias("differing_pairs"))

    def unmatched_total(self) -> DataFrame:
        """One row: ``unmatched_rows``, the row count of the unmatched view."""
        presence = self._uneven if self._uneven is not None else rows.digest_presence(self.pair)
        return rows.unmatched_count(presence).select("unmatched_rows")

    def findings(
        self,
        differing: DataFrame | None = None,
        unmatched: DataFrame | None = None,
        drift: DataFrame | None = None,
    ) -> DataFrame:
        """Type mismatches, differing pairs, unmatched rows and drifting columns, in order."""
        spark = self.spark
        schema_rows = [
            (0, i, "Dtype mismatch", name, f"S1={t1} S2={t2}", 1)
            for i, (name, t1, t2, ok) in enumerate(r for r in schema.dtype_rows(self.pair) if not r[3])
        ]
        findings_schema = "__grp int, __sub bigint, category string, item string, details string, count bigint"
        parts = [literal_frame(spark, schema_rows, findings_schema)]
        differing = differing if differing is not None else self.differing_pair_count()
        parts.append(
            differing.where(F.col("differing_pairs") > 0).select(
                F.lit(1).alias("__grp"),
                F.lit(0).cast("long").alias("__sub"),
                F.lit("Row differences").alias("category"),
                F.lit("PK-aligned differences").alias("item"),
                F.lit("Rows with any non-key column differing").alias("details"),
                F.col("differing_pairs").cast("long").alias("count"),
            )
        )
        if self.common:
            unmatched = unmatched if unmatched is not None else self.unmatched_total()
            parts.append(
                unmatched.where(F.col("unmatched_rows") > 0).select(
                    F.lit(2).alias("__grp"),
                    F.lit(0).cast("long").alias("__sub"),
                    F.lit("Unmatched rows").alias("category"),
                    F.lit("Present on one side only").alias("item"),
                    F.lit("See unmatched_rows view").alias("details"),
                    F.col("unmatched_rows").cast("long").alias("count"),
                )
            )
            drift = drift if drift is not None else self.column_drift_ranking()
            parts.append(
                drift.select(
                    F.lit(3).alias("__grp"),
                    F.col("rank").cast("long").alias("__sub"),
                    F.lit("Column distribution diff").alias("category"),
                    F.col("column_name").alias("item"),
                    F.lit("Top Δ across values").alias("details"),
                    F.col("score").cast("long").alias("count"),
                )
            )
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        # Bounded by the schema width plus two rows: a single small task.
        ordered = Window.orderBy("__grp", "__sub")
        return union.select(
            (F.row_number().over(ordered) - 1).cast("long").alias("position"),
            "category",
            "item",
            "details",
            "count",
        ).orderBy("position")

    def summary(self, unmatched: DataFrame | None = None) -> DataFrame:
        """One row: both row counts, the three column-list lengths, unmatched rows."""
        totals = self.row_count_frame()
        if self.common:
            unmatched = unmatched if unmatched is not None else self.unmatched_total()
            unmatched_col = unmatched.select(F.col("unmatched_rows").alias("__u")).scalar()
        else:
            unmatched_col = F.lit(0).cast("long")
        return totals.select(
            F.col("left_rows").cast("long").alias("source1_rows"),
            F.col("right_rows").cast("long").alias("source2_rows"),
            F.lit(len(self.common)).cast("long").alias("common_columns"),
            F.lit(len(self.pair.only_left)).cast("long").alias("only_in_ds1_columns"),
            F.lit(len(self.pair.only_right)).cast("long").alias("only_in_ds2_columns"),
            unmatched_col.cast("long").alias("unmatched_rows"),
        )

    # -- all views ------------------------------------------------------------

    def view(self, name: str) -> DataFrame:
        if name not in VIEW_NAMES and name not in ("key_aligned_rows", "value_count_deltas", "row_presence"):
            raise KeyError(name)
        return getattr(self, name)()

    def write(self, out_dir: str, fmt: str = "parquet") -> dict[str, str]:
        """Write every report view under ``out_dir`` (one new folder per view;
        nothing is overwritten).

        The rows of keys that differ, their presence and the pairs that differ
        are written first and re-read, so each is computed once and every later
        view starts from them rather than from the sources. Empty views are still
        written with their full schema. Returns view name -> path.
        """
        spark = self.spark
        work = f"{out_dir}/_work"
        paths: dict[str, str] = {}

        def put(name: str, df: DataFrame) -> None:
            path = f"{out_dir}/{name}"
            df.write.format(fmt).save(path)
            paths[name] = path

        if self.common:
            uneven = rows.uneven_pair(self.pair, self.keys, f"{work}/uneven_rows")
            rows.row_presence(uneven).write.parquet(f"{work}/row_presence")
            self._uneven = spark.read.parquet(f"{work}/row_presence")
            if self.keys:
                keyed.aligned_pairs(uneven, self.keys).where(keyed.differs()).write.parquet(f"{work}/changed_pairs")
                self._changed = spark.read.parquet(f"{work}/changed_pairs")

        put("counts", self.counts())
        put("column_map", self.column_map())
        put("column_compare", self.column_compare())
        put("dtype_compare", self.dtype_compare())
        if self.common:
            put("only_in_datasource1", self.only_in_datasource1())
            put("only_in_datasource2", self.only_in_datasource2())
            put("unmatched_rows", self.unmatched_rows())
        put("row_differences", self.row_differences())
        put("missing_keys", self.missing_keys())
        put("cell_mismatches", self.cell_mismatches())
        if self.common:
            put("column_value_diffs", self.column_value_diffs())
            self._value_diffs = spark.read.format(fmt).load(paths["column_value_diffs"])
            drift = distribution.column_drift_ranking(self._value_diffs, self.top_columns)
        else:
            drift = None
        put("findings", self.findings(drift=drift) if drift is not None else self.findings())
        put("summary", self.summary())
        return paths


def compare(
    left: DataFrame, right: DataFrame, keys: str | Sequence[str] | None = None, row_limit: int | None = None
) -> Comparison:
    """Reconcile two tables. With ``row_limit`` each side is cut to its first
    rows (in canonical text order) and the counts are those of the cut rows.
    """
    if row_limit:
        common = common_names(left, right)
        left, right = (first_rows(side, row_limit, order=canonical_order(side, keys, common)) for side in (left, right))
    return Comparison(left, right, keys)


def sampled_compare(
    left: DataFrame,
    right: DataFrame,
    sample_rows: int,
    keys: str | Sequence[str] | None = None,
) -> Comparison:
    """Low-memory check: compare only the first ``sample_rows`` of each side
    (ordered by key, then the other columns) while reporting full row counts.
    """
    common = common_names(left, right)
    left_count = left.agg(F.count(F.lit(1)).alias("rows"))
    right_count = right.agg(F.count(F.lit(1)).alias("rows"))
    return Comparison(
        *(first_rows(side, sample_rows, order=canonical_order(side, keys, common)) for side in (left, right)),
        keys,
        left_count=left_count,
        right_count=right_count,
    )


__all__ = ["Comparison", "compare", "sampled_compare", "VIEW_NAMES", "SUMMARY_COLUMNS"]
