"""Canonical comparison text, checked against the rules and against Python."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablerecon.functions.canonical import canonical_column, canonical_select


def render(spark, values, dtype):
    schema = T.StructType([T.StructField("v", dtype, True)])
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in canonical_select(df).collect()]


def render_single(spark, values, dtype):
    schema = T.StructType([T.StructField("v", dtype, True)])
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(canonical_column("v", dtype)).collect()]


def python_double_text(x):
    """Canonical double text as Python's own formatting gives it."""
    if x is None or math.isnan(x):
        return ""
    if math.isinf(x):
        return "inf" if x > 0 else "-inf"
    if x == int(x):
        return str(int(x))
    return format(x, ".15g")


def test_doubles(spark):
    values = [None, float("nan"), float("inf"), float("-inf"), 1.0, -0.0, 1e20, 0.1 + 0.2,
              0.9999999999999999, 0.0001, 0.00001, 12345678.9, 2.0**70, -123.45]
    expected = ["", "", "inf", "-inf", "1", "0", "100000000000000000000", "0.3", "1", "0.0001",
                "1e-05", "12345678.9", str(2**70), "-123.45"]
    assert render(spark, values, T.DoubleType()) == expected


def test_float_is_widened(spark):
    assert render(spark, [0.1], T.FloatType()) == ["0.100000001490116"]


def test_integers_booleans_decimals(spark):
    assert render(spark, [9007199254740993, None], T.LongType()) == ["9007199254740993", ""]
    assert render(spark, [True, False, None], T.BooleanType()) == ["1", "0", ""]
    assert render(spark, [Decimal("1.50"), Decimal("100.00"), Decimal("-0.05"), None], T.DecimalType(10, 2)) == [
        "1.5", "100", "-0.05", "",
    ]
    assert render(spark, [Decimal("100")], T.DecimalType(10, 0)) == ["100"]


def test_strings(spark):
    # Padded values made up for the test, using several Unicode spaces.
    values = ["\t a b ", "   ", "1.0", "Ab", "　x ", " y\n", None]
    assert render(spark, values, T.StringType()) == ["a b", "", "1.0", "Ab", "x", "y", ""]


def test_dates_and_timestamps(spark):
    assert render(spark, [dt.date(2024, 1, 1)], T.DateType()) == ["2024-01-01"]
    ts = [dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 0, 0, 0, 120000)]
    assert render(spark, ts, T.TimestampNTZType()) == ["2024-01-01 00:00:00", "2024-01-01 00:00:00.120000"]


def test_nested_values(spark):
    schema = T.StructType(
        [
            T.StructField("a", T.StructType([T.StructField("x", T.StringType()), T.StructField("y", T.StringType())])),
            T.StructField("t", T.ArrayType(T.StringType())),
        ]
    )
    df = spark.createDataFrame([(("1", None), ["b", "a"]), (None, []), (None, None)], schema)
    out = canonical_select(df).collect()
    assert [tuple(r) for r in out] == [('{"x":"1"}', '["b","a"]'), ("", "[]"), ("", "")]


def test_idempotent(spark):
    values = ["  a ", "", "x　"]
    once = render(spark, values, T.StringType())
    assert render(spark, once, T.StringType()) == once


def test_random_money_like_doubles_match_python(spark):
    rng = random.Random(7)
    values = [round(rng.uniform(-1e6, 1e6), 2) * rng.choice([1, 1000, 0.001]) for _ in range(2000)]
    values += [a + b for a, b in zip(values[:500], values[500:1000])]
    assert render(spark, values, T.DoubleType()) == [python_double_text(v) for v in values]


def test_ties_round_from_the_exact_binary_value(spark):
    # 16-digit shortest forms ending in 5: the exact binary value decides.
    values = [76079.81999999995, -653386865358210.5, 123456789012345.5, 0.30000000000000004]
    assert render(spark, values, T.DoubleType()) == [python_double_text(v) for v in values]


def test_wide_range_matches_python(spark):
    rng = random.Random(11)
    values = [rng.choice([-1, 1]) * 10 ** rng.uniform(-4, 14.9) for _ in range(3000)]
    assert render(spark, values, T.DoubleType()) == [python_double_text(v) for v in values]


def test_single_column_form_agrees_away_from_ties(spark):
    values = [1.5, -0.25, 123.456, 1e20, 0.1 + 0.2]
    assert render_single(spark, values, T.DoubleType()) == render(spark, values, T.DoubleType())


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.one_of(st.floats(min_value=-1e37, max_value=1e37), st.sampled_from([float("nan"), float("inf"), float("-inf")])),
        min_size=1,
        max_size=20,
    )
)
def test_whole_and_special_doubles(spark, xs):
    whole = [float(int(x)) if x == x and abs(x) != float("inf") and abs(x) < 1e30 else x for x in xs]
    got = render(spark, whole, T.DoubleType())
    assert got == [python_double_text(v) for v in whole]


def test_one_projection(spark):
    df = spark.range(3).select(F.col("id"), (F.col("id") * 1.5).alias("x"))
    plan = canonical_select(df)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_doubles_round_from_their_exact_value(spark):
    texts = {
        -71326.51880734065: "-71326.5188073406",  # just below the half
        5.700092953578995e-10: f"{5.700092953578995e-10:.15g}",
        2.811092393594915e-07: "2.81109239359491e-07",
        0.5: "0.5",
        9.999999999999995: f"{9.999999999999995:.15g}",
        1234567890123456.5: "1234567890123460",
    }
    found = canonical_select(spark.createDataFrame([(x,) for x in texts], "x double")).collect()
    assert [r.x for r in found] == list(texts.values())
