"""Near-duplicate texts: MinHash signatures joined on single coordinates.

A text is a set of word shingles, and its signature has ``COORDINATES`` minimum
hashes. Texts of the asked similarity agree in at least a known number of
coordinates. So documents are posted under coordinate values, and pairs that
meet there often enough are compared on their full sets:

* Prefix: of its values, rarest first, a document is posted under just enough
  that two documents with enough agreements must meet once. Values that only
  one document has are never posted.
* Skip: a posting list isn't expanded into pairs. Its most widely shared
  documents are compared with the others; members that are connected by then
  are skipped, and only lists that still hold unconnected members go on, with
  more documents to compare. A large group of copies costs one comparison each,
  and every pair that could still connect something is looked at in the end.
  From then on a pair must also share one of both sets' rarest shingles, early
  enough that the rest can make them similar. Texts that have only a passage in
  common fail that.

Texts with equal sets are one document throughout. Groups are the connected
components of the links. Null texts and texts without words link with nothing.
Rows with null or repeated ids are texts of their own: ``near_groups`` gives every
row a key, by which ``near_rows`` finds the groups. One row of each group is
kept, that with the smallest id; a null id is kept only where the group has no other.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablerecon.llm.components import merged
from tablerecon.llm.rolling import mix, running_hash, span_hash
from tablerecon.llm.stored import numbered, small_batches, stored

COORDINATES = 64
#: Chance with which a pair of just the asked similarity may agree in too few coordinates.
MISS = 1e-5

_FACTORS = np.random.default_rng(64).integers(1, 1 << 63, size=COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the text's distinct runs of ``words`` words; fewer words are one run."""
    data = _FOLD[np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)]
    edges = np.diff(np.concatenate([[True], _BLANK[data], [True]]).astype(np.int8))
    start, end = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    if not len(start):
        return np.empty(0, np.uint64)
    hashes = span_hash(running_hash(data), start, end)
    size = min(words, len(hashes))
    runs = np.full(len(hashes) - size + 1, size, np.uint64)
    for k in range(size):
        runs = mix(runs * np.uint64(3) + hashes[k : len(hashes) - size + 1 + k])
    return np.unique(runs)


def least_agreements(similarity: float) -> int:
    """Coordinates in which a pair of this similarity agrees but for a chance of MISS."""
    below = 0.0
    for k in range(COORDINATES + 1):
        below += comb(COORDINATES, k) * similarity**k * (1 - similarity) ** (COORDINATES - k)
        if below > MISS:
            return max(1, k)
    return COORDINATES


def _sketch(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, signatures = [], [], []
            for text in batch.column(1):
                runs = shingles(text.as_py(), words)
                sizes.append(len(runs))
                names.append(np.array([mix(runs).sum(), mix(~runs).sum()], np.uint64).tobytes())
                least = np.empty(COORDINATES if len(runs) else 0, np.uint64)
                for k in range(len(least)):
                    least[k] = (runs * _FACTORS[k]).min()
                signatures.append(least.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), pa.array(signatures, pa.list_(pa.int64()))],
                names=["id", "n_shingles", "name", "signature"],
            )

    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [shingles(t.as_py(), words).view(np.int64) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(runs, pa.list_(pa.int64()))], names=["id", "runs"])

    return run


def _agreements(left: Column | str, right: Column | str) -> Column:
    return F.size(F.filter(F.arrays_zip(F.col(left).alias("l"), F.col(right).alias("r")), lambda v: v["l"] == v["r"]))


def _prefixes(singles: DataFrame, least: int) -> DataFrame:
    """(id, shared, prefix): the rarest values of each document; shared says how common its values are."""
    posted = singles.select("id", F.explode("signature").alias("value"))
    often = posted.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    values = posted.join(often, "value").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("n", "value"))).alias("values"))
    own = COORDINATES - F.size("values")  # values that no other document has come first
    prefix = F.slice("values", 1, F.greatest(F.lit(0), COORDINATES - least + 1 - own))
    shared = F.aggregate("values", F.lit(0).cast("long"), lambda total, v: total + v["n"])
    return values.select("id", shared.alias("shared"), F.transform(prefix, lambda v: v["value"]).alias("prefix")).where(F.size("prefix") > 0)


def _rarest(known: DataFrame, percent: int) -> DataFrame:
    """(id, size, common, rarest): common counts what another set has too,
    and rarest holds so many of the rarest shingles that similar sets share one of them."""
    runs = known.select("id", F.explode("runs").alias("run"))
    often = runs.groupBy("run").agg(F.count("*").alias("n"))
    ordered = runs.join(often, "run").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("n", "run"))).alias("runs"))
    size = F.size("runs")
    few = size - F.ceil(size * percent / 100) + 1
    common = F.size(F.filter("runs", lambda r: r["n"] > 1)).alias("common")
    return ordered.select("id", size.alias("size"), common, F.transform(F.slice("runs", F.lit(1), few.cast("int")), lambda r: r["run"]).alias("rarest"))


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, similarity: float = 0.8) -> DataFrame:
    """For every row: ``id_col``, n_shingles, component_id (smallest id of its group) and kept."""
    rows = numbered(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")), "near-rows")
    groups = near_rows(rows.select("row", "doc.text"), words, similarity).join(rows.select("row", "doc.id"), "row")
    groups = stored(groups, "near-groups")
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")).alias("first")
    # Most groups are one row, which is its own first.
    shared = groups.groupBy("group").agg(F.count("*").alias("n"), first).where("n > 1").drop("n")
    first = F.coalesce("first", F.struct(F.col("id").isNull().alias("unnamed"), "id", "row"))
    return groups.join(shared, "group", "left").select(
        F.col("id").alias(id_col), "n_shingles", first["id"].alias("component_id"), (first["row"] == F.col("row")).alias("kept")
    )


def near_rows(texts: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """(row, n_shingles, group) for ``texts`` (row, text), whose rows have unique keys; group is the smallest key of it."""
    texts = texts.select(F.col("row").alias("id"), "text")
    with small_batches(texts.sparkSession):
        sketches = stored(texts.mapInArrow(_sketch(words), "id long, n_shingles long, name binary, signature array<long>"), "near-sketches")
    classes = sketches.where("n_shingles > 0").groupBy("name").agg(F.min("id").alias("first"))
    singles = sketches.join(classes.select(F.col("first").alias("id")), "id", "left_semi")
    least = least_agreements(similarity)
    prefixes = stored(_prefixes(singles, least), "near-prefixes")
    members = prefixes.select("id")
    sets = texts.join(members, "id", "left_semi").mapInArrow(_sets(words), "id long, runs array<long>")
    with small_batches(texts.sparkSession):
        known = stored(sets.join(sketches.select("id", "signature"), "id"), "near-sets")

    percent = round(similarity * 100)
    postings = prefixes.select("id", "shared", F.explode("prefix").alias("value"))
    labels = members.withColumn("label", F.col("id"))
    done, more = 0, 1
    while True:
        live = postings.join(labels, "id")
        lists = live.groupBy("value").agg(F.count("*").alias("n"), F.min("label").alias("low"), F.max("label").alias("high"))
        open_lists = lists.where((F.col("n") > done + 1) & (F.col("low") != F.col("high"))).select("value")
        live = stored(live.join(open_lists, "value"), "near-live")
        if live.isEmpty():
            break
        if done == 1:
            open_sets = known.join(live.select("id").distinct(), "id", "left_semi")
            details = stored(_rarest(open_sets, percent).join(prefixes.select("id", "prefix"), "id"), "near-details")
        if done:
            live = live.join(details, "id")
        place = F.row_number().over(Window.partitionBy("value").orderBy(F.desc("shared"), "id"))
        heads = live.withColumn("place", place).where(F.col("place") <= more).where(F.col("place") > done)
        heads = heads.select("value", *(F.col(c).alias(f"head_{c}") for c in live.columns if c != "value"))
        apart = live.join(heads, "value").where("label <> head_label")
        if done:  # several heads now: a pair is looked at in the first list that has both
            apart = apart.where(_can_link(F.least("common", "head_common"), percent))
            apart = apart.where(F.get(F.array_intersect("prefix", "head_prefix"), F.lit(0)) == F.col("value"))
            # Only what follows the first common shingle in both sets can be common too.
            first = F.get(F.array_intersect("rarest", "head_rarest"), F.lit(0))
            rest = [F.col(f"{side}size") + 1 - F.array_position(f"{side}rarest", first) for side in ("", "head_")]
            apart = apart.where(_can_link(F.least(*rest), percent))
        pairs = apart.select(F.least("id", "head_id").alias("a"), F.greatest("id", "head_id").alias("b")).distinct()
        links = _links(pairs, known, least, percent)
        for name in ("a", "b"):
            links = links.join(labels.withColumnRenamed("id", name), name).withColumn(name, F.col("label")).drop("label")
        labels = merged(labels, links)
        done, more = more, more * 8

    lowest = labels.groupBy("label").agg(F.min("id").alias("component_id"))
    named = labels.join(lowest, "label").select(F.col("id").alias("first"), "component_id")
    groups = classes.join(named, "first", "left").select("name", F.coalesce("component_id", "first").alias("component_id"))
    return (
        sketches.select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("name")).alias("name"))
        .join(groups, "name", "left")
        .select(F.col("id").alias("row"), "n_shingles", F.coalesce("component_id", "id").alias("group"))
    )


def _can_link(most: Column, percent: int) -> Column:
    """Whether two sets are similar enough if they have at most ``most`` shingles in common."""
    return 100 * most >= percent * (F.col("size") + F.col("head_size") - most)


def _links(pairs: DataFrame, known: DataFrame, least: int, percent: int) -> DataFrame:
    """The pairs that agree in enough coordinates and whose full sets are similar enough."""
    side = lambda name: known.select(F.col("id").alias(name), F.col("signature").alias(f"s_{name}"), F.col("runs").alias(f"r_{name}"))
    both = F.size(F.array_intersect("r_a", "r_b"))
    similar = 100 * both >= percent * (F.size("r_a") + F.size("r_b") - both)
    return pairs.join(side("a"), "a").join(side("b"), "b").where(_agreements("s_a", "s_b") >= least).where(similar).select("a", "b")
