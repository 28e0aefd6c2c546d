"""Saved comparison profiles: validate them, run them all, resume after a stop.

A profile names two sources (``table`` names a stored table; ``extract``
names a dataset whose extract file pairs are compared pairwise), key text as
a user typed it, a row limit, a low-memory flag and a timeout. Profiles are
configuration (a handful of rows), so the driver walks them, a few at a time;
every comparison they start runs as Spark jobs.
"""

from __future__ import annotations

import logging
import threading
import time
import uuid
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablerecon.functions.frames import literal_frame
from tablerecon.functions.names import normalize_names, parse_key_text
from tablerecon.plans.comparison import Comparison
from tablerecon.plans.extracts import ParsedExtracts, read_extracts
from tablerecon.session import new_run_dir
from tablerecon.sources.delimited import read_headers
from tablerecon.sources.limited import canonical_order, common_names, first_rows
from tablerecon.sources.tables import read_table, table_exists

log = logging.getLogger(__name__)

#: Profiles that run at the same time: while one waits for its last tasks or plans a view, others use the cluster.
AT_ONCE = 4

OUTCOME_SCHEMA = (
    "profile_id bigint, pair_id bigint, status string, error string, "
    "source1_rows bigint, source2_rows bigint, unmatched_rows bigint"
)
VALIDATION_SCHEMA = (
    "profile_id bigint, key_columns array<string>, left_exists boolean, "
    "right_exists boolean, unknown_keys array<string>, valid boolean"
)


class ProfileTimeout(RuntimeError):
    """A profile ran longer than its timeout."""


def read_profiles(spark: SparkSession, data_dir: str) -> list:
    """The saved profiles (configuration rows, collected in id order)."""
    return read_table(spark, data_dir, "recon_profiles").orderBy("profile_id").collect()


class SourceCatalog:
    """Resolves profile sources against the stored tables and extract manifest."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self._tables: dict[str, bool] = {}
        self._extract_columns: dict[str, list[set[str]]] | None = None
        self._reading = threading.Lock()

    def table_exists(self, name: str) -> bool:
        if name not in self._tables:
            self._tables[name] = table_exists(self.spark, self.data_dir, name)
        return self._tables[name]

    def extract_common_columns(self) -> dict[str, list[set[str]]]:
        """Per dataset, each pair's common column set (one small row per pair)."""
        with self._reading:  # once, whichever profile asks first
            if self._extract_columns is None:
                files, lines = read_extracts(self.spark, self.data_dir)
                headers = read_headers(files, lines)
                pairs = ParsedExtracts(files, parsed=(headers, headers)).pairs.select("dataset", "common").collect()
                grouped: dict[str, list[set[str]]] = {}
                for row in pairs:
                    grouped.setdefault(row["dataset"], []).append(set(row["common"]))
                self._extract_columns = grouped
            return self._extract_columns

    def exists(self, kind: str, ref: str) -> bool:
        if kind == "table":
            return self.table_exists(ref)
        if kind == "extract":
            return bool(self.extract_common_columns().get(ref))
        return False

    def table_columns(self, name: str) -> list[str]:
        return normalize_names(read_table(self.spark, self.data_dir, name).columns)


def validate_profile(catalog: SourceCatalog, profile) -> tuple:
    keys = parse_key_text(profile["key_text"])
    left_ok = catalog.exists(profile["left_kind"], profile["left_ref"])
    right_ok = catalog.exists(profile["right_kind"], profile["right_ref"])
    unknown: list[str] = []
    if left_ok and right_ok:
        if profile["left_kind"] == "table" and profile["right_kind"] == "table":
            left_cols = catalog.table_columns(profile["left_ref"])
            right = set(catalog.table_columns(profile["right_ref"]))
            common = {c for c in left_cols if c in right}
            unknown = [k for k in keys if k not in common]
        else:
            pair_sets = catalog.extract_common_columns().get(profile["left_ref"], [])
            unknown = [k for k in keys if any(k not in s for s in pair_sets)]
    valid = left_ok and right_ok and not unknown
    return (profile["profile_id"], keys, left_ok, right_ok, unknown, valid)


def validate_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every saved profile: key text parsed, sources present, keys common."""
    catalog = SourceCatalog(spark, data_dir)
    rows = [validate_profile(catalog, p) for p in read_profiles(spark, data_dir)]
    return literal_frame(spark, rows, VALIDATION_SCHEMA)


def _limited(df: DataFrame, profile, keys: list[str], common: list[str], path: str) -> tuple[DataFrame, DataFrame | None]:
    """Apply a profile's row limit; returns (rows to compare, full count or None).

    Rows are ordered by key, then by the columns ``common`` to both sides, so that
    equal tables are cut alike whatever the order of their columns.
    Cut rows are kept under ``path``, so the views don't look for them again.
    """
    limit = profile["row_limit"]
    if not limit:
        return df, None
    first_rows(df, int(limit), order=canonical_order(df, keys, common)).write.parquet(path)
    cut = df.sparkSession.read.schema(df.schema).parquet(path)
    if profile["low_memory"]:
        return cut, df.agg(F.count(F.lit(1)).alias("rows"))
    return cut, None


def run_table_profile(spark: SparkSession, data_dir: str, profile, keys: list[str], out: str) -> list[tuple]:
    left = read_table(spark, data_dir, profile["left_ref"])
    right = read_table(spark, data_dir, profile["right_ref"])
    common = common_names(left, right)
    left_cut, left_count = _limited(left, profile, keys, common, f"{out}/_work/left")
    right_cut, right_count = _limited(right, profile, keys, common, f"{out}/_work/right")
    comparison = Comparison(left_cut, right_cut, keys, left_count=left_count, right_count=right_count)
    paths = comparison.write(out)
    s = spark.read.parquet(paths["summary"]).first()
    return [(profile["profile_id"], None, "ok", None, s["source1_rows"], s["source2_rows"], s["unmatched_rows"])]


def run_extract_profile(spark: SparkSession, data_dir: str, profile, keys: list[str], out: str) -> list[tuple]:
    files, lines = read_extracts(spark, data_dir)
    dataset_files = files.where(F.col("dataset") == profile["left_ref"])
    parsed = ParsedExtracts.stored(dataset_files, lines, f"{out}/_work", keys)
    limit = profile["row_limit"]
    full_counts = parsed.record_counts()
    if limit:
        parsed.records = _first_records(parsed, keys, int(limit))
    summary = parsed.summary()
    if limit and profile["low_memory"]:
        summary = summary.drop("source1_rows", "source2_rows").join(full_counts, "pair_id")
    key_ok = parsed.pairs.select(
        "pair_id", F.forall(F.array(*[F.lit(k) for k in keys]), lambda k: F.array_contains("common", k)).alias("__ok")
    ) if keys else parsed.pairs.select("pair_id", F.lit(True).alias("__ok"))
    parsed.write_views(out, summary)
    rows = spark.read.parquet(f"{out}/summary").join(key_ok, "pair_id").orderBy("pair_id").collect()
    outcomes = []
    for r in rows:
        if r["__ok"]:
            outcomes.append((profile["profile_id"], r["pair_id"], "ok", None, r["source1_rows"], r["source2_rows"], r["unmatched_rows"]))
        else:
            outcomes.append((profile["profile_id"], r["pair_id"], "error", "unknown_key", None, None, None))
    return outcomes


def _first_records(parsed: ParsedExtracts, keys: list[str], limit: int) -> DataFrame:
    """Each file cut to its first ``limit`` records in key order, then the other values.

    A per-file top-N: the window limit keeps at most ``limit`` rows per file
    in every task before the shuffle.
    """
    from pyspark.sql.window import Window

    names = parsed.headers.select("file_id", "names")
    records = parsed.records.join(names, "file_id")
    key_values = F.transform(
        F.array(*[F.lit(k) for k in keys]),
        lambda k: F.element_at(F.col("values"), F.array_position(F.col("names"), k).cast("int")),
    ) if keys else F.array().cast("array<string>")
    order = Window.partitionBy("file_id").orderBy(key_values, F.col("values"))
    return (
        records.withColumn("__r", F.row_number().over(order))
        .where(F.col("__r") <= limit)
        .select("file_id", "record_no", "values")
    )


def run_profile(spark: SparkSession, data_dir: str, profile, catalog: SourceCatalog, out: str) -> list[tuple]:
    pid = profile["profile_id"]
    _, keys, left_ok, right_ok, unknown, _ = validate_profile(catalog, profile)
    if not (left_ok and right_ok):
        return [(pid, None, "error", "missing_source", None, None, None)]
    if profile["left_kind"] == "extract":
        return run_extract_profile(spark, data_dir, profile, keys, out)
    if unknown:
        return [(pid, None, "error", "unknown_key", None, None, None)]
    return run_table_profile(spark, data_dir, profile, keys, out)


def run_with_timeout(spark: SparkSession, minutes: float, work):
    """Run ``work()`` for at most ``minutes`` (0 disables).

    From then on its Spark jobs are cancelled, also those that it starts later,
    until it ends. A result that comes too late doesn't count.
    """
    if not minutes:
        return work()
    tag, ended, deadline = f"profile-{uuid.uuid4().hex}", threading.Event(), time.monotonic() + minutes * 60

    def cancel() -> None:
        wait = minutes * 60
        while not ended.wait(wait):
            spark.interruptTag(tag)
            wait = 0.2

    spark.addTag(tag)
    threading.Thread(target=cancel, daemon=True).start()
    try:
        result = work()
    except Exception as err:
        if time.monotonic() >= deadline:
            raise ProfileTimeout(f"stopped after {minutes} minutes") from err
        raise
    finally:
        ended.set()
        spark.removeTag(tag)
    if time.monotonic() >= deadline:
        raise ProfileTimeout(f"took more than {minutes} minutes")
    return result


def run_saved_profiles(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Run every saved profile and record one outcome row per profile (and pair).

    Outcomes are written per profile under ``state_dir/outcomes``; a rerun
    with the same ``state_dir`` skips profiles already recorded, so a stopped
    run resumes where it left off. A profile whose jobs fail is recorded with
    the error ``failed`` (the log has the cause), and the others go on.
    """
    state = state_dir or new_run_dir(spark, "run_saved_profiles")
    outcomes_dir = f"{state}/outcomes"
    done: set[tuple] = set()
    try:
        done = {tuple(r) for r in spark.read.parquet(outcomes_dir).select("profile", "copy").distinct().collect()}
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
    catalog = SourceCatalog(spark, data_dir)

    def run(profile, copy: int) -> None:
        pid = profile["profile_id"]
        # A fresh folder per attempt: a profile stopped half-way leaves its
        # partial views behind and is simply run again.
        out = f"{state}/views/profile_id={pid}/attempt={uuid.uuid4().hex[:12]}"
        try:
            rows = run_with_timeout(
                spark, profile["timeout_minutes"], lambda: run_profile(spark, data_dir, profile, catalog, out)
            )
        except ProfileTimeout:
            rows = [(pid, None, "error", "timeout", None, None, None)]
        except Exception:
            log.exception("profile %s failed", pid)
            rows = [(pid, None, "error", "failed", None, None, None)]
        # One file, so an outcome is there whole or not at all; appending passes over what a stop left.
        outcome = literal_frame(spark, rows, OUTCOME_SCHEMA).coalesce(1)
        outcome.write.mode("append").parquet(f"{outcomes_dir}/profile={pid}/copy={copy}")

    copies: Counter[int] = Counter()  # a profile saved twice runs twice
    with ThreadPoolExecutor(AT_ONCE) as pool:
        started = []
        for profile in read_profiles(spark, data_dir):
            pid = profile["profile_id"]
            copies[pid] += 1
            if (pid, copies[pid]) not in done:
                started.append(pool.submit(run, profile, copies[pid]))
    for ended in started:
        ended.result()
    return spark.read.parquet(outcomes_dir).drop("profile", "copy").orderBy("profile_id", "pair_id")


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of every saved profile beside the profile's last good run before it.

    Runs are numbered, and good ones carried forward, within a day; a small table
    with one row per profile and day adds what came before that day. So no task
    gets the whole history of a profile that runs all the time.
    """
    names = read_table(spark, data_dir, "recon_profiles").select("profile_id", "profile_name")
    runs = read_table(spark, data_dir, "recon_runs").dropDuplicates(["run_id"]).join(names, "profile_id")
    good = F.when(F.col("status") == "ok", F.col("unmatched_rows"))
    runs = runs.withColumns({"_day": F.to_date("started_at"), "_good": good})
    day = Window.partitionBy("profile_id", "_day").orderBy("started_at", "run_id")
    earlier = (Window.unboundedPreceding, -1)
    numbered = runs.withColumns({"_no": F.row_number().over(day), "_before": F.last("_good", True).over(day.rowsBetween(*earlier))})

    last_good = F.max(F.when(F.col("_good").isNotNull(), F.struct("started_at", "run_id", "_good")))
    days = runs.groupBy("profile_id", "_day").agg(F.count("*").alias("_runs"), last_good.alias("_last"))
    past = Window.partitionBy("profile_id").orderBy("_day").rowsBetween(*earlier)
    days = days.select(
        "profile_id", "_day", F.coalesce(F.sum("_runs").over(past), F.lit(0)).alias("_offset"), F.last("_last._good", True).over(past).alias("_past")
    )
    previous = F.col("previous_unmatched_rows")
    return (
        numbered.join(days, ["profile_id", "_day"])
        .withColumn("previous_unmatched_rows", F.coalesce("_before", "_past"))
        .withColumn("delta", F.col("unmatched_rows") - previous)
        .select(
            "run_id",
            "profile_id",
            "profile_name",
            (F.col("_offset") + F.col("_no")).alias("run_no"),
            "started_at",
            "status",
            "error",
            "unmatched_rows",
            "previous_unmatched_rows",
            "delta",
            (previous.isNotNull() & ((F.col("status") != "ok") | F.coalesce(F.col("delta") > 0, F.lit(False)))).alias("regressed"),
        )
    )
