"""Connected components of a graph whose links are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablerecon.llm.stored import stored


def merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (id, label) with the labels joined that ``links`` (a, b) connect.

    Each round, every label is replaced by the neighbour (or itself) that comes
    first in a random order, and links are renamed with it. That keeps connected
    what was connected and shrinks chains and stars alike, so few rounds are needed.
    """
    while True:
        links = stored(links.where("a <> b").distinct(), "components-links")
        if links.isEmpty():
            return labels
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = both.unionByName(both.select("a", F.col("a").alias("b")))
        first = stored(near.groupBy("a").agg(F.min_by("b", F.xxhash64("b")).alias("to")), "components-first")
        renamed = lambda rows, name: rows.join(first.withColumnsRenamed({"a": name, "to": "_to"}), name, "left").withColumn(name, F.coalesce("_to", name)).drop("_to")
        labels = stored(renamed(labels, "label"), "components-labels")
        links = renamed(renamed(links, "a"), "b")
