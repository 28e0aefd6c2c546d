"""Column-name normalization rules, in Python and as Spark expressions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablerecon.functions.names import (
    dedupe_header_expr,
    normalize_names,
    normalize_names_expr,
    parse_key_text,
)

CASES = [
    ([" Order ID ", "Total\tPrice ($)"], ["order_id", "total_price"]),
    (["a__b", "_x_", "p.q"], ["a_b", "x", "p_q"]),
    (["Größe", "2024 Q1"], ["größe", "2024_q1"]),
    (["a", "A", "a_2"], ["a", "a_2", "a_2_2"]),
    (["a", "a_2", "A"], ["a", "a_2", "a_3"]),
    (["a", "a"], ["a", "a_2"]),
    (["id", "%%%"], ["id", "unnamed_1"]),
    (["Txn ID", "E-Mail", "TXN-ID"], ["txn_id", "e_mail", "txn_id_2"]),
]


@pytest.mark.parametrize("names,expected", CASES)
def test_normalize_names(names, expected):
    assert normalize_names(names) == expected


@pytest.mark.parametrize("names,expected", CASES)
def test_spark_normalization_matches(spark, names, expected):
    df = spark.range(1).select(F.array(*[F.lit(n) for n in names]).alias("n"))
    assert df.select(normalize_names_expr(F.col("n"))).first()[0] == expected


HEADERS = [
    (["Id", "Amt", "Amt", "", "Note", "Amt"], ["Id", "Amt", "Amt.1", "Unnamed: 3", "Note", "Amt.2"]),
    (["", None, "A"], ["Unnamed: 0", "Unnamed: 1", "A"]),
]


@pytest.mark.parametrize("names,expected", HEADERS)
def test_header_rules(spark, names, expected):
    df = spark.createDataFrame([(names,)], "n array<string>")
    assert df.select(dedupe_header_expr(F.col("n"))).first()[0] == expected


def test_wide_repeated_header():
    names = normalize_names(["Amount"] * 20_000)
    assert names[:2] == ["amount", "amount_2"] and names[-1] == "amount_20000"


def test_parse_key_text():
    assert parse_key_text(" TXN_ID , account_no") == ["txn_id", "account_no"]
    assert parse_key_text("Txn-ID") == ["txn_id"]
    assert parse_key_text(None) == []
    assert parse_key_text(" , ") == []
