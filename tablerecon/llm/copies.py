"""Exact duplicates among texts, found by progressively closer looks.

Rows are grouped by length, then by a hash of their first characters, and only
rows that still share both with another row are read whole and hashed. Texts
are equal when they are identical after lower-casing A to Z. Null counts as
empty. Of equal texts, one row with the largest id stays. Ids may be null or
repeated: rows are told apart by keys of their own.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablerecon.llm.stored import numbered, stored

#: Characters of a text that the second look hashes.
PREFIX = 64


def folded(text: Column | str) -> Column:
    """Text with A to Z lower-cased and nothing else changed; null as empty."""
    return F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)


def shared_texts(rows: DataFrame) -> DataFrame:
    """(row, keep, n) for each of ``rows`` (row, id, text) whose text others have too: keep is the (id, row) that stays."""
    texts = rows.select("row", "id", F.coalesce("text", F.lit("")).alias("text"))
    looks = texts.select("row", F.octet_length("text").alias("bytes"), F.xxhash64(folded(F.substring("text", 1, PREFIX))).alias("head"))
    for keys in (["bytes"], ["bytes", "head"]):
        shared = looks.groupBy(keys).agg(F.count("*").alias("n")).where("n > 1").drop("n")
        looks = looks.join(shared, keys)
    digests = texts.join(looks.select("row"), "row", "left_semi").select("row", "id", F.unhex(F.sha2(folded("text"), 256)).alias("digest"))
    digests = stored(digests, "copies-digests")  # used twice; the texts travel once
    groups = digests.groupBy("digest").agg(F.max(F.struct("id", "row")).alias("keep"), F.count("*").alias("n")).where("n > 1")
    return digests.join(groups, "digest").select("row", "keep", "n")


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """For every row: ``id_col``, keep_id (the row that stays for it), group_size, kept and the columns ``carry``."""
    rows = numbered(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *(F.col(c).alias(f"carried_{c}") for c in carry)), "copies-rows")
    members = shared_texts(rows.select("row", "doc.id", "doc.text"))
    return (
        rows.select("row", "doc.id", *(f"doc.carried_{c}" for c in carry))
        .join(members, "row", "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("keep.id", "id").alias("keep_id"),
            F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
            (F.coalesce("keep.row", "row") == F.col("row")).alias("kept"),
            *(F.col(f"carried_{c}").alias(c) for c in carry),
        )
    )


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One whole row of each group of equal texts."""
    rows = numbered(docs, "copies-rows")
    members = shared_texts(rows.select("row", F.col("doc")[id_col].alias("id"), F.col("doc")[text_col].alias("text")))
    return rows.join(members.where("keep.row <> row").select("row"), "row", "left_anti").select("doc.*")
