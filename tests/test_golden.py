"""Every report view on a five-row pair whose answers are worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablerecon import Comparison
from tablerecon.operators.keyed import UnknownKeyError


@pytest.fixture(scope="module")
def pair(spark):
    # Made-up rows for the test (the names are invented).
    left = spark.createDataFrame(
        [(1, "Ann", 10.0), (2, " Bob ", 20.5), (3, None, 30.0), (4, "Dee", 40.0), (10, "Eve", 0.1 + 0.2)],
        "id bigint, name string, amount double",
    )
    right = spark.createDataFrame(
        [(1.0, "Ann", 10.0), (2.0, "Bob", 20.5), (3.0, "", 31.0), (5.0, "Fay", 50.0), (10.0, "Eve", 0.3)],
        "id double, name string, amount double",
    )
    return Comparison(left, right, "id")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_unmatched_rows_in_order(pair):
    assert rows(pair.unmatched_rows()) == [
        ("Datasource1", "3", "", "30"),
        ("Datasource2", "3", "", "31"),
        ("Datasource1", "4", "Dee", "40"),
        ("Datasource2", "5", "Fay", "50"),
    ]


def test_one_sided_views(pair):
    assert sorted(rows(pair.only_in_datasource1())) == [("Datasource1", "3", "", "30"), ("Datasource1", "4", "Dee", "40")]
    assert sorted(rows(pair.only_in_datasource2())) == [("Datasource2", "3", "", "31"), ("Datasource2", "5", "Fay", "50")]


def test_keyed_views(pair):
    assert rows(pair.row_differences()) == [("Datasource1", "3", "", "30"), ("Datasource2", "3", "", "31")]
    assert rows(pair.cell_mismatches()) == [("3", 1, "amount", "30", "31")]
    assert sorted(rows(pair.missing_keys())) == [("Datasource1", "4"), ("Datasource2", "5")]
    assert pair.key_aligned_rows().count() == 4


def test_value_diffs_and_findings(pair):
    diffs = pair.column_value_diffs()
    assert diffs.count() == 19
    assert diffs.where("delta != 0").count() == 8
    assert rows(pair.findings().select("category", "item", "count")) == [
        ("Dtype mismatch", "id", 1),
        ("Row differences", "PK-aligned differences", 1),
        ("Unmatched rows", "Present on one side only", 4),
        ("Column distribution diff", "amount", 4),
        ("Column distribution diff", "id", 2),
        ("Column distribution diff", "name", 2),
    ]


def test_summary_and_counts(pair):
    assert rows(pair.summary()) == [(5, 5, 3, 0, 0, 4)]
    assert rows(pair.counts()) == [("RowCount", "Datasource 1", 5), ("RowCount", "Datasource 2", 5)]


def test_schema_views(pair):
    assert rows(pair.dtype_compare()) == [
        ("id", "bigint", "double", False),
        ("name", "string", "string", True),
        ("amount", "double", "double", True),
    ]
    assert [r[3] for r in rows(pair.column_map())] == [True, True, True]


def test_duplicates_are_anti_join_not_except(spark):
    left = spark.createDataFrame([("a",), ("a",), ("b",), ("b",)], "v string")
    right = spark.createDataFrame([("a",), ("c",)], "v string")
    c = Comparison(left, right)
    assert sorted(rows(c.only_in_datasource1())) == [("Datasource1", "b"), ("Datasource1", "b")]
    assert rows(c.only_in_datasource2()) == [("Datasource2", "c")]
    deltas = {r["value"]: r["delta"] for r in c.value_count_deltas().collect()}
    assert deltas == {"a": 1, "b": 2, "c": -1}


def test_identical_tables_keep_zero_findings(spark):
    df = spark.createDataFrame([(1, "x"), (2, "y"), (2, "y")], "k bigint, v string")
    c = Comparison(df, df, "k")
    assert c.unmatched_rows().count() == 0
    assert c.row_differences().count() == 0
    assert {r["category"] for r in c.findings().collect()} == {"Column distribution diff"}
    assert all(r["count"] == 0 for r in c.findings().collect())


def test_empty_sides(spark):
    df = spark.createDataFrame([(1, "x")], "k bigint, v string")
    empty = spark.createDataFrame([], "k bigint, v string")
    assert Comparison(df, empty).unmatched_rows().count() == 1
    both = Comparison(empty, empty, "k")
    assert both.unmatched_rows().count() == 0
    assert both.unmatched_rows().columns == ["_datasource", "k", "v"]
    assert rows(both.summary()) == [(0, 0, 2, 0, 0, 0)]


def test_unknown_key_and_no_common_columns(spark):
    a = spark.createDataFrame([(1,)], "x bigint")
    b = spark.createDataFrame([(1,)], "y bigint")
    with pytest.raises(UnknownKeyError):
        Comparison(a, a, "nope")
    with pytest.raises(ValueError):
        Comparison(a, b).unmatched_rows()
    assert rows(Comparison(a, b).summary()) == [(1, 1, 0, 1, 1, 0)]


def test_null_key_pairs_with_empty_key(spark):
    left = spark.createDataFrame([(None, "1")], "k string, v string")
    right = spark.createDataFrame([("", "2")], "k string, v string")
    c = Comparison(left, right, "k")
    assert rows(c.cell_mismatches()) == [("", 1, "v", "1", "2")]


def test_repeated_keys_pair_by_rank(spark):
    left = spark.createDataFrame([(1, "b"), (1, "a")], "k bigint, v string")
    right = spark.createDataFrame([(1, "a"), (1, "c"), (1, "d")], "k bigint, v string")
    c = Comparison(left, right, "k")
    assert rows(c.key_aligned_rows()) == [("1", 1, "a", "a"), ("1", 2, "b", "c")] or sorted(
        rows(c.key_aligned_rows())
    ) == [("1", 1, "a", "a"), ("1", 2, "b", "c")]
    assert rows(c.cell_mismatches()) == [("1", 2, "v", "b", "c")]


def test_large_copy_counts_expand_exactly(spark):
    big = spark.range(10_000).selectExpr("'same' as v")
    other = spark.createDataFrame([("x",)], "v string")
    c = Comparison(big, other)
    assert c.only_in_datasource1().count() == 10_000
    assert c.unmatched_rows().count() == 10_001


def test_nested_columns_compare_as_json(spark):
    schema = T.StructType([
        T.StructField("k", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
    ])
    left = spark.createDataFrame([("1", ["a", "b"]), ("2", None)], schema)
    right = spark.createDataFrame([("1", ["b", "a"]), ("2", None)], schema)
    c = Comparison(left, right, "k")
    assert rows(c.cell_mismatches()) == [("1", 1, "tags", '["a","b"]', '["b","a"]')]


def test_hot_keys_rank_across_tasks(spark, monkeypatch):
    from tablerecon.operators import keyed

    # Made-up skewed pair: one key holds most rows, with repeats on both sides.
    left = spark.range(3000).selectExpr("cast(id % 3 = 0 as int) * 0 + 7 as k", "cast(id % 50 as string) as v").union(
        spark.createDataFrame([(1, "x"), (2, "y")], "k int, v string")
    )
    right = spark.range(2900).selectExpr("7 as k", "cast((id + 1) % 50 as string) as v").union(
        spark.createDataFrame([(1, "x"), (2, "z")], "k int, v string")
    )
    plain = Comparison(left, right, "k").cell_mismatches()
    expected = sorted(rows(plain))
    monkeypatch.setattr(keyed, "HOT_KEY_ROWS", 100)
    monkeypatch.setattr(keyed, "HOT_KEY_SAMPLE_ROWS", 10_000)
    assert keyed.hot_keys(keyed.tagged_union(Comparison(left, right, "k").pair, ["k", "v"]), ["k"], 5904) == [("7",)]
    split = Comparison(left, right, "k")
    assert sorted(rows(split.cell_mismatches())) == expected
    assert split.key_aligned_rows().count() == Comparison(left, right, "k").key_aligned_rows().count()


def test_written_views_equal_lazy_views(spark, pair, scratch):
    fresh = Comparison(pair.pair.raw_left, pair.pair.raw_right, "id")
    paths = fresh.write(f"{scratch}/report")
    for name in ("missing_keys", "column_value_diffs", "findings", "summary", "unmatched_rows"):
        stored = sorted(rows(spark.read.parquet(paths[name])))
        assert stored == sorted(rows(getattr(pair, name)())), name


@pytest.mark.parametrize("marks", [1 << 15, 1 << 29])
def test_one_sided_rows_are_found_digest_first(spark, monkeypatch, marks):
    from tablerecon.operators import rows as row_views

    # With all marks set, equal rows are looked at twice too; the result stays the same.
    monkeypatch.setattr(row_views, "MOST_MARKS", marks)
    count = 60_000 if marks == 1 << 15 else 501
    left = spark.range(count).selectExpr("id as k", "concat('a,', id % 7) as v", "'1,b' as w")
    right = spark.range(3, count).selectExpr("id as k", "concat('a,', id % 7) as v", "if(id % 3 = 0, '1,c', '1,b') as w").union(
        spark.createDataFrame([(-1, "", None)] * 3, "k bigint, v string, w string")
    )
    c = Comparison(left, right, "k")
    full = row_views.row_presence(c.pair)
    want = sorted(map(tuple, full.where("left_count = 0 or right_count = 0").collect()))
    some = row_views.one_sided_presence(c.pair)
    assert sorted(map(tuple, some.where("left_count = 0 or right_count = 0").collect())) == want
    changed = count // 3 - 1
    assert c.only_in_datasource1().count() == changed + 3 and c.only_in_datasource2().count() == changed + 3
    assert c.summary().first()["unmatched_rows"] == 2 * changed + 6
    if marks > 1 << 15:
        assert some.count() < 2 * changed + 6 + 60


@pytest.mark.parametrize("keys", ["k", None])
def test_report_stores_what_differs_and_has_every_view(spark, scratch, keys):
    # Made-up rows: changed ones, ids on one side only, and copies that shift the pairing of a repeated id.
    left = spark.range(3000).selectExpr("id as k", "id % 3 as g", "concat('v', id) as v", "'same' as w")
    right = left.where("k > 9").withColumn("v", F.expr("if(k % 100 = 0, concat(v, '!'), v)"))
    one = lambda *vs: spark.createDataFrame([(77, 2, v, "same") for v in vs], "k bigint, g bigint, v string, w string")
    left, right = left.unionByName(one("a", "a", "b")), right.unionByName(one("a", "b"))
    lazy, kept = Comparison(left, right, keys), Comparison(left, right, keys)
    paths = kept.write(f"{scratch}/report")
    for name, path in paths.items():
        want = rows(lazy.view(name))
        assert sorted(rows(spark.read.parquet(path))) == sorted(want), name
        if name in ("unmatched_rows", "row_differences", "column_value_diffs", "findings"):
            assert rows(kept.view(name)) == want, name
    assert spark.read.parquet(f"{scratch}/report/_work/uneven_rows").count() < 200


def test_rows_of_other_keys_stay_where_they_are(spark):
    from tablerecon.operators import rows as row_views

    table = spark.range(5000).selectExpr("if(id = 0, null, id) as k", "id as v").union(spark.createDataFrame([(7, 1)], "k bigint, v bigint"))
    for kind in ("bigint", "double"):
        touched = spark.range(5, 15).selectExpr(f"cast(id as {kind}) as k")
        left = row_views.without_keys(table, touched, "k")
        assert sorted(r["v"] for r in left.collect()) == [*range(5), *range(15, 5000)]
    hashes = spark.range(5, 15).select(F.xxhash64("id").alias("hash"))
    assert 11 <= row_views.with_marks(table, F.xxhash64("k"), hashes).where(row_views.MARKED).count() < 50
