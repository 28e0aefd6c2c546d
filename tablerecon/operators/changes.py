"""A target table's change feed: deduplicate, order, and merge it.

A change carries ``change_seq`` (its order), ``commit_ts``, ``op`` (I, U or
D) and the row image. Repeated deliveries of one ``change_seq`` are identical
and count once. For each key the change with the highest ``change_seq``
decides, whatever the commit times say: D removes the key, I or U leaves
exactly that image. Merging is therefore idempotent and order-free: folding
any split of the feed, in any order, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablerecon.functions.running import exclusive_running_max

SEQ = "change_seq"
COMMIT = "commit_ts"
OP = "op"
FEED_META = (SEQ, COMMIT, OP)


def dedup_changes(changes: DataFrame) -> DataFrame:
    """Each ``change_seq`` once (its deliveries are identical copies)."""
    return changes.dropDuplicates([SEQ])


def latest_changes(changes: DataFrame, key: str = "txn_id") -> DataFrame:
    """Per key, the change with the highest ``change_seq`` (as a ``__last`` struct).

    A plain grouped ``max_by``: partial aggregation reduces each task's
    changes per key before the shuffle, so a key changed very often costs one
    record per task. Repeated deliveries need no separate pass.
    """
    image = F.struct(*[F.col(c) for c in changes.columns])
    return changes.groupBy(key).agg(F.max_by(image, F.col(SEQ)).alias("__last"))


def fold_latest(latest: DataFrame, key: str = "txn_id") -> DataFrame:
    """Combine several ``latest_changes`` results (e.g. one per micro-batch)."""
    return latest.groupBy(key).agg(F.max_by(F.col("__last"), F.col("__last." + SEQ)).alias("__last"))


def apply_latest(base: DataFrame, latest: DataFrame, key: str = "txn_id") -> DataFrame:
    """The target after its changes: untouched rows as loaded, touched keys
    replaced by their last image (none after a delete).

    A row from a change has ``load_batch`` NULL and ``loaded_at`` equal to the
    change's commit time.
    """
    return base.join(latest.select(key), key, "left_anti").unionByName(last_images(base, latest))


def last_images(base: DataFrame, latest: DataFrame) -> DataFrame:
    """The rows that the changes leave in ``base``, with its columns and types."""
    return latest.where(F.col("__last." + OP) != "D").select(
        *[
            (
                F.lit(None).cast(base.schema[c].dataType)
                if c == "load_batch"
                else F.col("__last." + COMMIT).cast(base.schema[c].dataType)
                if c == "loaded_at"
                else F.col("__last." + c).cast(base.schema[c].dataType)
            ).alias(c)
            for c in base.columns
        ]
    )


def apply_change_feed(base: DataFrame, changes: DataFrame, key: str = "txn_id") -> DataFrame:
    """Merge a whole change feed into ``base`` (batch form)."""
    return apply_latest(base, latest_changes(changes, key), key)


def late_changes(changes: DataFrame) -> DataFrame:
    """Changes whose commit time is earlier than that of a change sequenced before them.

    The running maximum of earlier commit times is computed in chunks of
    ``change_seq`` (see :mod:`tablerecon.functions.running`), never as one
    global window.
    """
    distinct = dedup_changes(changes).select(SEQ, COMMIT)
    with_prior = exclusive_running_max(distinct, [], SEQ, COMMIT, "max_prior_commit_ts")
    # The times have no zone, so their difference must not depend on the session's.
    gap = F.col("max_prior_commit_ts") - F.col(COMMIT)
    part = lambda unit: F.extract(F.lit(unit), gap)
    minutes = (part("DAY").cast("long") * 24 + part("HOUR")) * 60 + part("MINUTE")
    lateness = minutes * 60_000_000 + part("SECOND") * 1_000_000
    return with_prior.where(F.col("max_prior_commit_ts") > F.col(COMMIT)).select(
        SEQ, COMMIT, "max_prior_commit_ts", lateness.cast("long").alias("lateness_us")
    )


def latest_change_per_key(changes: DataFrame, key: str = "txn_id") -> DataFrame:
    """Per key: number of distinct changes, and the last change's seq, op and commit time.

    Repeated deliveries are dropped by ``change_seq``, which spreads a key changed
    very often over all tasks; then each task sends one record per key.
    """
    last = lambda name: F.max_by(name, SEQ)
    return (
        changes.select(key, *FEED_META)
        .dropDuplicates([SEQ])
        .groupBy(key)
        .agg(F.count("*").alias("changes"), F.max(SEQ).alias("last_change_seq"), last(OP).alias("last_op"), last(COMMIT).alias("last_commit_ts"))
        .withColumn(key, F.col(key).cast("long"))
    )


def changes_per_day(changes: DataFrame) -> DataFrame:
    """Distinct changes per commit day and operation (batch form)."""
    return (
        dedup_changes(changes)
        .groupBy(F.to_date(F.col(COMMIT)).alias("commit_date"), F.col(OP).alias("op"))
        .agg(F.count(F.lit(1)).cast("long").alias("changes"))
    )
