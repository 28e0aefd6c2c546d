"""Exact duplicates against grouping in plain Python."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tablerecon.llm.copies import copy_groups
from tablerecon.llm.stored import numbered


def test_groups(spark):
    same_start = "q" * 80
    texts = ["One text", "one TEXT", None, "", "É", "é", same_start + "a", same_start + "b", same_start + "A", "one texT", "other", "x" * 50000]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, n long")
    fold = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
    groups = defaultdict(list)
    for k, t in enumerate(texts):
        groups[fold(t)].append(k)
    want = {k: (max(g), len(g), k == max(g)) for g in groups.values() for k in g}
    assert {r[0]: tuple(r[1:]) for r in copy_groups(docs).collect()} == want


def test_empty_table(spark):
    assert copy_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_repeated_rows_and_null_ids(spark):
    rows = [(1, "same")] * 3 + [(None, "same"), (None, "alone"), (None, "two"), (None, "TWO"), (4, "four"), (4, "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("also", F.upper("text")).repartition(3)
    got = Counter(tuple(r) for r in copy_groups(docs, carry=["also"]).collect())
    assert got == Counter(
        {
            (1, 1, 4, True, "SAME"): 1,
            (1, 1, 4, False, "SAME"): 2,
            (None, 1, 4, False, "SAME"): 1,
            (None, None, 1, True, "ALONE"): 1,
            (None, None, 2, True, "TWO"): 1,
            (None, None, 2, False, "TWO"): 1,
            (4, 4, 1, True, "FOUR"): 1,
            (4, 4, 1, True, "OTHER"): 1,
        }
    )


def test_row_keys_come_from_files(spark, scratch):
    rows = [(k % 7, "a b", {"_file": k}) for k in range(500)]
    spark.createDataFrame(rows, "id long, text string, row map<string, int>").repartition(6).write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    for some, n in ((docs, 500), (docs.where("id > 3").withColumn("more", F.lit(1)), 213), (docs.union(docs), 1000)):
        keyed = numbered(some, "test")
        assert keyed.select("doc.*").columns == some.columns
        assert keyed.count() == keyed.select("row").distinct().count() == n
