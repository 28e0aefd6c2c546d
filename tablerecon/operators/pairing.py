"""Pair one-sided rows without a key, by how many columns they share.

Candidates: a left and a right row whose texts agree in at least
``min_score`` of the n common columns. Such rows differ in at most
d = n - min_score columns, so they agree on every column outside some set of
d columns: each row emits one signature per d-subset of columns (a hash of
the remaining columns), and rows sharing a signature are verified
candidates. This finds every candidate exactly, without comparing all pairs.

Choice: repeatedly take the remaining candidate with the highest score
(ties: lower left position, then lower right position); both rows leave.
For a strict order this greedy result equals adding, in rounds, every
candidate that is the best remaining one for both of its rows, which runs as
a few distributed aggregations per round.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablerecon.session import ensure_checkpoint_dir


def candidate_pairs(left: DataFrame, right: DataFrame, columns: list[str], min_score: int) -> DataFrame:
    """``left_position, right_position, score, differing_columns`` for every verified candidate."""
    drop = len(columns) - min_score
    subsets = list(combinations(range(len(columns)), drop)) if drop > 0 else [()]

    def signatures(df: DataFrame, pos: str) -> DataFrame:
        sigs = F.array(
            *[
                F.struct(
                    F.lit(i).alias("__sub"),
                    F.xxhash64(*[F.col(c) for j, c in enumerate(columns) if j not in s]).alias("__sig"),
                )
                for i, s in enumerate(subsets)
            ]
        )
        return df.select(F.col("position").alias(pos), F.inline(sigs))

    pairs = (
        signatures(left, "left_position")
        .join(signatures(right, "right_position"), ["__sub", "__sig"])
        .select("left_position", "right_position")
        .distinct()
    )
    l_rows = left.select(F.col("position").alias("left_position"), F.struct(*columns).alias("__l"))
    r_rows = right.select(F.col("position").alias("right_position"), F.struct(*columns).alias("__r"))
    verified = pairs.join(l_rows, "left_position").join(r_rows, "right_position")
    equal = [(F.col(f"__l.{c}") == F.col(f"__r.{c}")).cast("int") for c in columns]
    score = equal[0]
    for e in equal[1:]:
        score = score + e
    differing = F.filter(
        F.array(*[F.when(F.col(f"__l.{c}") != F.col(f"__r.{c}"), F.lit(c)) for c in columns]),
        lambda x: x.isNotNull(),
    )
    return verified.select(
        "left_position", "right_position", score.cast("long").alias("score"), differing.alias("differing_columns")
    ).where(F.col("score") >= min_score)


def greedy_match(candidates: DataFrame) -> DataFrame:
    """Greedy one-to-one matching by (score desc, left asc, right asc), in rounds.

    Each round keeps the candidates that are the best remaining one for both
    their left and their right row, removes every candidate touching a
    matched row, and checkpoints the remainder to the shared folder so the
    lineage stays short.
    """
    spark = candidates.sparkSession
    ensure_checkpoint_dir(spark)
    remaining = candidates.checkpoint(eager=True)
    matched: list[DataFrame] = []
    by_left = Window.partitionBy("left_position").orderBy(F.col("score").desc(), "right_position")
    by_right = Window.partitionBy("right_position").orderBy(F.col("score").desc(), "left_position")
    while not remaining.isEmpty():
        ranked = remaining.withColumn("__bl", F.row_number().over(by_left)).withColumn(
            "__br", F.row_number().over(by_right)
        )
        chosen = ranked.where((F.col("__bl") == 1) & (F.col("__br") == 1)).drop("__bl", "__br").checkpoint(eager=True)
        matched.append(chosen)
        remaining = (
            remaining.join(chosen.select("left_position"), "left_position", "left_anti")
            .join(chosen.select("right_position"), "right_position", "left_anti")
            .checkpoint(eager=True)
        )
    if not matched:
        return candidates.limit(0)
    result = matched[0]
    for m in matched[1:]:
        result = result.unionByName(m)
    return result
