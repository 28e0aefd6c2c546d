"""Mix documents of several sources so that each source has its share of words.

Every source gets a target number of words. It is met by taking all of the
source's documents equally often, and once more those whose hash lies below a
threshold. The threshold comes from histograms: words are summed by source and
leading bits of the hash, and only the bucket in which the target is reached is
split further, by the next bits. So no document is ever sorted, and the same
documents are taken on every run.

Null texts have size 0. Null sources are a source of their own, the last one.
Repeated ids are taken or left together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablerecon.llm.stored import stored

#: Bits of the hash that one histogram resolves, and how many histograms there are.
BITS, LEVELS = 12, 5
#: What separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: Sequence[float], most: int) -> DataFrame:
    """(source, source_size, target, full) for each source of ``sizes``.

    Sources in code-point order take the weights in turn. Where a weight asks
    for more than ``most`` times a source's size, the source is ``full`` and the
    others share the rest by weight: a common level L gives each the smaller
    of L x weight and its limit, and all together the size of the input.
    """
    # One row for each source from here on.
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    whole = Window.partitionBy()
    ranked = totals.select(
        "source",
        "source_size",
        F.element_at(cycle, (F.row_number().over(in_order) - 1) % len(weights) + 1).alias("weight"),
        (F.col("source_size") * most).alias("limit"),
        F.sum("source_size").over(whole).alias("total"),
    )
    level = F.col("limit") / F.col("weight")
    upto = Window.orderBy(level, "source").rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.orderBy(level, "source").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    at_level = F.coalesce(F.sum("limit").over(upto), F.lit(0)) + level * F.sum("weight").over(onward)
    full = ranked.withColumn("full", at_level <= F.col("total"))
    spent = F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0)).over(whole)
    sharing = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(whole)
    share = F.when(F.col("full"), F.col("limit")).otherwise((F.col("total") - spent) / sharing * F.col("weight"))
    return full.select("source", "source_size", share.cast("double").alias("target"), "full")


def mix(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    most: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    hash_col: str | None = None,
) -> DataFrame:
    """For every row: ``id_col``, size, source_size, target and copies (how often the mix takes it).

    The hash is that of ``hash_col``, or else of ``id_col``.
    """
    code = F.shiftrightunsigned(F.xxhash64(F.col(hash_col or id_col)), 64 - BITS * LEVELS)
    sizes = stored(
        docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(text_col).alias("size"), code.alias("code")),
        "mixing-sizes",
    )
    wanted = targets(sizes, weights, most)
    rounds = F.when(F.col("full"), F.lit(most)).when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
    rounds = F.coalesce(rounds, F.lit(0)).cast("long")
    extra = F.when(F.col("full"), 0.0).otherwise(F.col("target") - rounds * F.col("source_size"))
    sources = stored(wanted.select("*", rounds.alias("rounds"), extra.alias("extra")), "mixing-sources")

    # edge: the leading bits of the threshold so far; missing: words still to be taken at or after it.
    edges = sources.where("extra > 0").select("source", F.lit(0).cast("long").alias("edge"), F.col("extra").alias("missing"))
    for depth in range(1, LEVELS + 1):
        below = BITS * (LEVELS - depth)
        inside = sizes.where("size > 0").join(edges, sizes["source"].eqNullSafe(edges["source"])).drop(edges["source"])
        inside = inside.where(F.shiftright("code", below + BITS) == F.col("edge"))
        histogram = inside.groupBy("source", "missing", F.shiftright("code", below).alias("edge")).agg(F.sum("size").alias("words"))
        in_source = Window.partitionBy("source").orderBy("edge")
        summed = histogram.withColumn("upto", F.sum("words").over(in_source)).withColumn("last", F.lead("edge").over(in_source).isNull())
        # The bucket in which the target is reached; rounding may leave the last one just short of it.
        reached = (F.col("upto") - F.col("words") < F.col("missing")) & (F.col("last") | (F.col("upto") >= F.col("missing")))
        edges = stored(
            summed.where(reached).select("source", "edge", (F.col("missing") - F.col("upto") + F.col("words")).alias("missing"), "words"),
            "mixing-edges",
        )
    # The last bucket holds one hash value: take it when that comes closer to the target.
    threshold = edges.select(F.col("source").alias("at"), (F.col("edge") + (2 * F.col("missing") >= F.col("words")).cast("long")).alias("threshold"))
    decided = sources.join(threshold, sources["source"].eqNullSafe(threshold["at"]), "left").select(
        F.col("source").alias("of"), "source_size", "target", "rounds", "threshold"
    )
    once_more = F.coalesce((F.col("code") < F.col("threshold")).cast("long"), F.lit(0))
    return sizes.join(decided, sizes["source"].eqNullSafe(decided["of"])).select(
        F.col("id").alias(id_col), "size", "source_size", "target", F.least(F.col("rounds") + once_more, F.lit(most)).alias("copies")
    )
