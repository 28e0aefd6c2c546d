"""Reconcile delimited extract files pairwise, all pairs in the same jobs.

Each pair (``pair_id`` in the manifest) holds a source file (Datasource1) and
a target file (Datasource2), each with its own delimiter and header. Instead
of one Spark job per pair, every pair is reconciled at once: a parsed record
becomes an array of canonical texts over its pair's common columns, and the
row-presence aggregate, the key pairing and the counts are grouped by
``pair_id`` as well. The number of jobs does not grow with the number of
pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablerecon.functions.names import normalize_name
from tablerecon.operators.align import LEFT_LABEL, RIGHT_LABEL
from tablerecon.operators.distribution import DELTA_COLUMNS, TOP_COLUMNS, TOP_VALUES, with_delta
from tablerecon.operators.rows import COPY, expand_copies
from tablerecon.session import new_run_dir
from tablerecon.sources.delimited import csv_cells, parse_files
from tablerecon.sources.tables import read_table

# Key text users type for each extract dataset.
DATASET_KEYS = {"txn": "txn id", "account": "Account No"}
# The columns every transaction extract pair shares.
TXN_EXTRACT_COLUMNS = ("txn_id", "account_no", "posted_on", "amount", "currency", "memo")
SUMMARY_COLUMNS = (
    "source1_rows",
    "source2_rows",
    "common_columns",
    "only_in_ds1_columns",
    "only_in_ds2_columns",
    "unmatched_rows",
)


def read_extracts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "extract_files"), read_table(spark, data_dir, "extract_lines")


def key_column_of(dataset: F.Column) -> F.Column:
    """The normalized key column for a dataset (NULL when the dataset has none)."""
    mapping = F.create_map(*[x for d, k in DATASET_KEYS.items() for x in (F.lit(d), F.lit(normalize_name(k)))])
    return F.element_at(mapping, dataset)


def key_values() -> F.Column:
    """A row's values in the key columns ``keys``, in their order."""
    return F.transform("keys", lambda k: F.get("row", (F.array_position("common", k) - 1).cast("int")))


class ParsedExtracts:
    """Parsed files of a manifest and the per-pair column layout.

    Records pair by ``keys`` (normalized names) or else by the key of their dataset.
    """

    def __init__(
        self,
        files: DataFrame,
        lines: DataFrame | None = None,
        parsed: tuple[DataFrame, DataFrame] | None = None,
        keys: Sequence[str] | None = None,
    ) -> None:
        self.files = files
        self.headers, self.records = parsed or parse_files(files, lines)
        sides = files.select("file_id", "pair_id", "side", "dataset")
        by_pair = sides.groupBy("pair_id").agg(
            F.first("dataset").alias("dataset"),
            F.max(F.when(F.col("side") == "source", F.col("file_id"))).alias("source_file"),
            F.max(F.when(F.col("side") == "target", F.col("file_id"))).alias("target_file"),
        )
        h = self.headers
        s = h.select(
            F.col("file_id").alias("source_file"),
            F.col("names").alias("names1"),
            F.col("original").alias("original1"),
        )
        t = h.select(
            F.col("file_id").alias("target_file"),
            F.col("names").alias("names2"),
            F.col("original").alias("original2"),
        )
        layout = by_pair.join(s, "source_file").join(t, "target_file")
        names1, names2 = F.col("names1"), F.col("names2")
        key_names = F.array(key_column_of(F.col("dataset"))) if keys is None else F.array(*map(F.lit, keys)).cast("array<string>")
        self.pairs = layout.select(
            "pair_id",
            "dataset",
            "source_file",
            "target_file",
            "names1",
            "names2",
            "original1",
            "original2",
            F.filter(names1, lambda n: F.array_contains(names2, n)).alias("common"),
            F.filter(names1, lambda n: ~F.array_contains(names2, n)).alias("only1"),
            F.filter(names2, lambda n: ~F.array_contains(names1, n)).alias("only2"),
            key_names.alias("keys"),
        ).withColumn("has_key", (F.size("keys") > 0) & F.forall("keys", lambda k: F.array_contains("common", k)))

    @classmethod
    def stored(cls, files: DataFrame, lines: DataFrame, out: str, keys: Sequence[str] | None = None) -> ParsedExtracts:
        """Parse the files once, keep the result under ``out`` and go on from there."""
        kept = []
        for name, table in zip(("headers", "records"), parse_files(files, lines)):
            table.write.parquet(f"{out}/{name}")
            kept.append(files.sparkSession.read.parquet(f"{out}/{name}"))
        return cls(files, parsed=tuple(kept), keys=keys)

    def pair_rows(self) -> DataFrame:
        """``pair_id, __side`` (1 source, 2 target), ``row``: values over the pair's common columns."""
        files = self.pairs.select(
            "pair_id",
            "common",
            F.inline(
                F.array(
                    F.struct(F.col("source_file").alias("file_id"), F.lit(1).alias("__side"), F.col("names1").alias("names")),
                    F.struct(F.col("target_file").alias("file_id"), F.lit(2).alias("__side"), F.col("names2").alias("names")),
                )
            ),
        )
        return self.records.join(files, "file_id").select(
            "pair_id",
            "__side",
            "record_no",
            F.transform(
                "common", lambda n: F.element_at(F.col("values"), F.array_position(F.col("names"), n).cast("int"))
            ).alias("row"),
        )

    def presence(self) -> DataFrame:
        """Distinct rows per pair with copies per side (partial aggregation first)."""
        return self.pair_rows().groupBy("pair_id", "row").agg(
            F.count_if(F.col("__side") == 1).alias("left_count"),
            F.count_if(F.col("__side") == 2).alias("right_count"),
        )

    def record_counts(self) -> DataFrame:
        per_file = self.records.groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
        p = self.pairs.select("pair_id", "source_file", "target_file")
        return (
            p.join(per_file.withColumnRenamed("file_id", "source_file").withColumnRenamed("n", "source1_rows"), "source_file", "left")
            .join(per_file.withColumnRenamed("file_id", "target_file").withColumnRenamed("n", "source2_rows"), "target_file", "left")
            .select(
                "pair_id",
                F.coalesce("source1_rows", F.lit(0)).cast("long").alias("source1_rows"),
                F.coalesce("source2_rows", F.lit(0)).cast("long").alias("source2_rows"),
            )
        )

    def summary(self, presence: DataFrame | None = None) -> DataFrame:
        presence = presence if presence is not None else self.presence()
        unmatched = presence.groupBy("pair_id").agg(
            F.sum(F.when(F.col("right_count") == 0, F.col("left_count")).otherwise(0)).alias("__u1"),
            F.sum(F.when(F.col("left_count") == 0, F.col("right_count")).otherwise(0)).alias("__u2"),
        )
        return (
            self.pairs.join(self.record_counts(), "pair_id")
            .join(unmatched, "pair_id", "left")
            .select(
                "pair_id",
                "dataset",
                "source1_rows",
                "source2_rows",
                F.size("common").cast("long").alias("common_columns"),
                F.size("only1").cast("long").alias("only_in_ds1_columns"),
                F.size("only2").cast("long").alias("only_in_ds2_columns"),
                (F.coalesce("__u1", F.lit(0)) + F.coalesce("__u2", F.lit(0))).cast("long").alias("unmatched_rows"),
            )
        )

    def unmatched(self, presence: DataFrame | None = None) -> DataFrame:
        """One-sided record copies per pair: ``pair_id, _datasource, row`` (array), in order."""
        presence = presence if presence is not None else self.presence()
        sided = []
        for side, mine, other, label in ((1, "left_count", "right_count", LEFT_LABEL), (2, "right_count", "left_count", RIGHT_LABEL)):
            one = presence.where((F.col(other) == 0) & (F.col(mine) > 0)).select(
                "pair_id", "row", F.col(mine).alias("__n")
            )
            sided.append(expand_copies(one, "__n").select("pair_id", F.lit(label).alias("_datasource"), "row", COPY))
        both = sided[0].unionByName(sided[1])
        keyed = both.join(self.pairs.select("pair_id", "common", "keys", "has_key"), "pair_id")
        return keyed.orderBy("pair_id", F.when(F.col("has_key"), key_values()).asc_nulls_first(), "row", "_datasource", COPY).select(
            "pair_id", "_datasource", "common", "row"
        )

    def aligned_pairs(self) -> DataFrame:
        """Key-aligned record pairs of every pair with a key: arrays of non-key values."""
        info = self.pairs.where(F.col("has_key")).select("pair_id", "common", "keys")
        rows = self.pair_rows().join(info, "pair_id")
        keyed = rows.select(
            "pair_id",
            "__side",
            key_values().alias("key_values"),
            F.filter("row", lambda _v, i: ~F.array_contains("keys", F.get("common", i))).alias("nonkey"),
            F.array_except("common", "keys").alias("nonkey_names"),
        ).repartition("pair_id", "key_values")
        window = Window.partitionBy("pair_id", "key_values", "__side").orderBy("nonkey")
        ranked = keyed.withColumn("pair_rank", F.row_number().over(window).cast("long"))
        grouped = ranked.groupBy("pair_id", "key_values", "pair_rank").agg(
            F.first("nonkey_names").alias("nonkey_names"),
            F.max(F.when(F.col("__side") == 1, F.col("nonkey"))).alias("l"),
            F.max(F.when(F.col("__side") == 2, F.col("nonkey"))).alias("r"),
        )
        both = grouped.where(F.col("l").isNotNull() & F.col("r").isNotNull())
        return both.withColumn("key_value", F.array_join("key_values", ",")).drop("key_values")

    def cell_mismatches(self) -> DataFrame:
        pairs = self.aligned_pairs()
        cells = F.filter(
            F.arrays_zip(F.col("nonkey_names").alias("n"), F.col("l").alias("a"), F.col("r").alias("b")),
            lambda s: s["a"] != s["b"],
        )
        return pairs.select(
            "pair_id", "key_value", "pair_rank", F.inline(cells)
        ).select(
            "pair_id",
            "key_value",
            "pair_rank",
            F.col("n").alias("_column"),
            F.col("a").alias("_datasource1"),
            F.col("b").alias("_datasource2"),
        )

    def missing_keys(self) -> DataFrame:
        info = self.pairs.where(F.col("has_key")).select("pair_id", "common", "keys")
        keyed = self.pair_rows().join(info, "pair_id").groupBy("pair_id", key_values().alias("key_values")).agg(
            F.max(F.col("__side") == 1).alias("__l"), F.max(F.col("__side") == 2).alias("__r")
        )
        return keyed.where(F.col("__l") != F.col("__r")).select(
            "pair_id",
            F.when(F.col("__l"), F.lit(LEFT_LABEL)).otherwise(F.lit(RIGHT_LABEL)).alias("_datasource"),
            F.array_join("key_values", ",").alias("key_value"),
        )

    def column_map(self) -> DataFrame:
        """Per pair: union of normalized names with each file's original header."""
        p = self.pairs
        union = F.concat(F.col("names1"), F.col("only2"))

        def original_of(names: str, original: str, n: F.Column) -> F.Column:
            idx = F.array_position(F.col(names), n).cast("int")
            return F.when(idx > 0, F.element_at(F.col(original), idx))

        entries = F.transform(
            union,
            lambda n, i: F.struct(
                i.alias("__pos"),
                n.alias("normalized"),
                F.coalesce(original_of("names1", "original1", n), F.lit("")).alias("source1_cols"),
                F.coalesce(original_of("names2", "original2", n), F.lit("")).alias("source2_cols"),
                (
                    F.coalesce(original_of("names1", "original1", n) == original_of("names2", "original2", n), F.lit(False))
                ).alias("is_match"),
            ),
        )
        return p.select("pair_id", F.inline(entries)).orderBy("pair_id", "__pos").drop("__pos")


    def column_compare(self) -> DataFrame:
        """Per pair: the common, source-only and target-only column lists."""
        return self.pairs.select("pair_id", "common", "only1", "only2")

    def dtype_compare(self) -> DataFrame:
        """Per pair and common column: each file's type (``double`` if all its values are numbers)."""
        numeric = self.headers.select("file_id", "numeric")
        pairs = self.pairs
        for side in ("source", "target"):
            pairs = pairs.join(numeric.withColumnsRenamed({"file_id": f"{side}_file", "numeric": f"{side}_numeric"}), f"{side}_file")

        def kind(numeric: str, names: str, name: F.Column) -> F.Column:
            is_number = F.element_at(F.col(numeric), F.array_position(F.col(names), name).cast("int"))
            return F.when(is_number, F.lit("double")).otherwise(F.lit("string"))

        columns = F.transform(
            "common",
            lambda n, i: F.struct(
                i.alias("position"),
                n.alias("column_name"),
                kind("source_numeric", "names1", n).alias("source1_dtype"),
                kind("target_numeric", "names2", n).alias("source2_dtype"),
            ),
        )
        return pairs.select("pair_id", F.inline(columns)).withColumn("is_match", F.col("source1_dtype") == F.col("source2_dtype"))

    def row_differences(self) -> DataFrame:
        """Both records of every key-aligned pair that differs, values in the order of ``nonkey_names``."""
        sides = [F.struct(F.lit(label).alias("_datasource"), F.col(c).alias("values")) for label, c in ((LEFT_LABEL, "l"), (RIGHT_LABEL, "r"))]
        changed = self.aligned_pairs().where("l <> r")
        return changed.select("pair_id", "key_value", "pair_rank", "nonkey_names", F.inline(F.array(*sides)))

    def value_count_deltas(self, presence: DataFrame | None = None) -> DataFrame:
        """Per pair, common column and value: how many records of either file hold it."""
        presence = presence if presence is not None else self.presence()
        cells = presence.join(self.pairs.select("pair_id", "common"), "pair_id").select(
            "pair_id", "left_count", "right_count", F.inline(F.arrays_zip(F.col("common").alias("column_name"), F.col("row").alias("value")))
        )
        counted = cells.groupBy("pair_id", "column_name", "value").agg(
            F.sum("left_count").alias("datasource1"), F.sum("right_count").alias("datasource2")
        )
        return with_delta(counted).select("pair_id", *DELTA_COLUMNS)

    def column_value_diffs(self, presence: DataFrame | None = None) -> DataFrame:
        """Per pair and common column, the values whose frequencies differ most."""
        order = Window.partitionBy("pair_id", "column_name").orderBy(F.abs("delta").desc(), "value")
        ranked = self.value_count_deltas(presence).withColumn("__rank", F.row_number().over(order))
        return ranked.where(F.col("__rank") <= TOP_VALUES).drop("__rank")

    def findings(self, presence: DataFrame | None = None) -> DataFrame:
        """Per pair: type mismatches, differing records, unmatched records, drifting columns, in this order."""

        def entry(rows: DataFrame, group: int, place, category: str, item, details, count) -> DataFrame:
            order = [F.lit(group).alias("__group"), place.cast("long").alias("__place")]
            texts = [F.lit(category).alias("category"), item.alias("item"), details.alias("details")]
            return rows.select("pair_id", *order, *texts, count.cast("long").alias("count"))

        zero, one = F.lit(0), F.lit(1)
        types = F.concat(F.lit("S1="), "source1_dtype", F.lit(" S2="), "source2_dtype")
        differing = self.aligned_pairs().where("l <> r").groupBy("pair_id").agg(F.count("*").alias("n"))
        comparable = self.summary(presence).where("common_columns > 0 AND unmatched_rows > 0")
        scores = self.column_value_diffs(presence).groupBy("pair_id", "column_name").agg(F.sum(F.abs("delta")).alias("score"))
        place = F.row_number().over(Window.partitionBy("pair_id").orderBy(F.desc("score"), "column_name"))
        drifting = scores.withColumn("rank", place).where(F.col("rank") <= TOP_COLUMNS)
        mismatched = self.dtype_compare().where("NOT is_match")
        text = F.lit
        found = (
            entry(mismatched, 0, F.col("position"), "Dtype mismatch", F.col("column_name"), types, one)
            .unionByName(entry(differing, 1, zero, "Row differences", text("PK-aligned differences"), text("Rows with any non-key column differing"), F.col("n")))
            .unionByName(entry(comparable, 2, zero, "Unmatched rows", text("Present on one side only"), text("See unmatched_rows view"), F.col("unmatched_rows")))
            .unionByName(entry(drifting, 3, F.col("rank"), "Column distribution diff", F.col("column_name"), text("Top Δ across values"), F.col("score")))
        )
        position = F.row_number().over(Window.partitionBy("pair_id").orderBy("__group", "__place")) - 1
        return found.select("pair_id", position.cast("long").alias("position"), "category", "item", "details", "count")

    def write_views(self, out: str, summary: DataFrame | None = None) -> DataFrame:
        """Write every report view of all pairs under ``out``; returns the stored summary.

        Parsed records and the presence of rows are stored first, so that files
        are parsed once.
        """
        spark = self.files.sparkSession

        def put(name: str, view: DataFrame) -> DataFrame:
            view.write.parquet(f"{out}/{name}")
            return spark.read.parquet(f"{out}/{name}")

        presence = put("_work/row_presence", self.presence())
        unmatched = put("unmatched_rows", self.unmatched(presence))
        for k, label in enumerate((LEFT_LABEL, RIGHT_LABEL), 1):
            put(f"only_in_datasource{k}", unmatched.where(F.col("_datasource") == label))
        put("counts", self.record_counts())
        for view in (self.column_map, self.column_compare, self.dtype_compare, self.row_differences, self.missing_keys, self.cell_mismatches):
            put(view.__name__, view())
        put("column_value_diffs", self.column_value_diffs(presence))
        put("findings", self.findings(presence))
        return put("summary", summary if summary is not None else self.summary(presence))


def reconcile_extract_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse both files of every pair and reconcile them; one summary row per pair.

    Every report view is written to a fresh folder under the shared folder.
    """
    out = new_run_dir(spark, "reconcile_extract_pairs")
    return ParsedExtracts.stored(*read_extracts(spark, data_dir), f"{out}/_work").write_views(out)


def extract_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The findings table of every extract pair."""
    return ParsedExtracts.stored(*read_extracts(spark, data_dir), new_run_dir(spark, "extract_findings")).findings()


def extract_value_count_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each value of each common column occurs in either file of every extract pair."""
    return ParsedExtracts(*read_extracts(spark, data_dir)).value_count_deltas()


def extract_unmatched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records found in one file of a transaction extract pair only, per pair."""
    files, lines = read_extracts(spark, data_dir)
    parsed = ParsedExtracts(files.where(F.col("dataset") == "txn"), lines)
    rows = parsed.unmatched()
    return rows.select(
        "pair_id",
        "_datasource",
        *[
            F.coalesce(
                F.element_at(F.col("row"), F.array_position(F.col("common"), F.lit(c)).cast("int")), F.lit("")
            ).alias(c)
            for c in TXN_EXTRACT_COLUMNS
        ],
    )


def extract_column_map(spark: SparkSession, data_dir: str) -> DataFrame:
    files, lines = read_extracts(spark, data_dir)
    return ParsedExtracts(files, lines).column_map()


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field of every extract file as canonical text, one row per field."""
    files, lines = read_extracts(spark, data_dir)
    headers, records = parse_files(files, lines)
    return csv_cells(headers, records)


def ingest_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every file, store its records, and report each file's shape."""
    files, lines = read_extracts(spark, data_dir)
    headers, records = parse_files(files, lines)
    out = new_run_dir(spark, "ingest_extract_files")
    headers.write.parquet(f"{out}/headers")
    records.write.partitionBy("file_id").parquet(f"{out}/records")
    stored_headers = spark.read.parquet(f"{out}/headers")
    counts = spark.read.parquet(f"{out}/records").groupBy("file_id").agg(F.count(F.lit(1)).alias("records"))
    return (
        files.select("file_id")
        .join(stored_headers, "file_id", "left")
        .join(counts, "file_id", "left")
        .select(
            "file_id",
            F.coalesce("records", F.lit(0)).cast("long").alias("records"),
            F.coalesce(F.size("names"), F.lit(0)).cast("long").alias("columns"),
            F.coalesce("names", F.array().cast("array<string>")).alias("column_names"),
        )
    )


def extract_arrival_reconcile(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Reconcile each extract pair once both of its files have arrived (manifest as a stream).

    With the ``state_dir`` of an earlier call, only pairs completed since are reconciled.
    """
    from tablerecon.sources.tables import table_path
    from tablerecon.streaming.arrivals import ArrivalReconciler
    from tablerecon.streaming.feed import stream_source

    files, lines = read_extracts(spark, data_dir)
    reconciler = ArrivalReconciler(spark, lines, state_dir or new_run_dir(spark, "extract_arrival_reconcile"))
    reconciler.run(stream_source(spark, table_path(data_dir, "extract_files"), files.schema))
    return reconciler.reported()
