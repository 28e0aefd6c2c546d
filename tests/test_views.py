"""Operations on finished views: filter, smart sort, preview, positions."""

from __future__ import annotations

from tablerecon.operators import views


def test_smart_sort_numbers(spark):
    view = spark.createDataFrame([("1,000",), ("9",), ("20",)], "v string")
    out = views.smart_sort(view, "v", ["v"]).orderBy("position").collect()
    assert [r["v"] for r in out] == ["9", "20", "1,000"]


def test_smart_sort_mostly_numbers_puts_others_last(spark):
    values = [str(i) for i in range(1, 10)] + ["x"]
    view = spark.createDataFrame([(v,) for v in values], "v string")
    asc = [r["v"] for r in views.smart_sort(view, "v", ["v"]).orderBy("position").collect()]
    desc = [r["v"] for r in views.smart_sort(view, "v", ["v"], ascending=False).orderBy("position").collect()]
    assert asc == values
    assert desc[-1] == "x" and desc[0] == "9"


def test_smart_sort_dates_and_text(spark):
    dates = spark.createDataFrame([("01/15/2024",), ("12/01/2023",), ("02/01/2024",)], "v string")
    assert [r["v"] for r in views.smart_sort(dates, "v", ["v"]).orderBy("position").collect()] == [
        "12/01/2023", "01/15/2024", "02/01/2024",
    ]
    text = spark.createDataFrame([("b",), ("A",), ("a",), ("10",)], "v string")
    got = [r["v"] for r in views.smart_sort(text, "v", ["v"]).orderBy("position").collect()]
    assert got[0] == "10" and got[-1] == "b"


def test_unknown_column_keeps_order(spark):
    view = spark.createDataFrame([("b",), ("a",)], "v string")
    assert [r["v"] for r in views.smart_sort(view, "nope", ["v"]).orderBy("position").collect()] == ["a", "b"]


def test_with_position_is_dense(spark):
    df = spark.range(0, 5000, 1, 7).selectExpr("cast(id * 7 % 5000 as long) as v")
    out = views.with_position(df, ["v"]).collect()
    assert sorted((r["position"], r["v"]) for r in out) == [(i, i) for i in range(5000)]


def test_preview_and_filter(spark):
    view = spark.range(2500).selectExpr("cast(id as string) as column_name", "id as delta")
    pv = views.preview(view, ["delta"], n=1000)
    rows = pv.collect()
    assert len(rows) == 1000 and rows[0]["total_rows"] == 2500 and rows[999]["position"] == 999
    assert views.filter_view(view, "7").count() == 1
    assert views.filter_view(view, "(all)").count() == 2500
