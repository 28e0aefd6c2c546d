"""Secret scan: rule positions, and detection of unseen random strings. All credentials here are made up."""

import base64
import random
import re

import pytest

from tablerecon.llm.secrets import find_secrets, log_ratio, rule_spans, train, train_on_corpus


def spans(text):
    return [f"{k}:{a}:{b}" for a, b, k, _ in rule_spans(text)]


def test_rules():
    assert spans('é API_KEY = "abcdefgh" x') == ["assign:2:21"]
    assert spans("secret:token:abcdefghijk") == []  # the first match is too short and uses up the second keyword
    assert spans("ſecret=abcdefghijk") == []
    assert spans("AKIA" + "A1" * 6 + " AKIAABC") == ["access:0:16"]
    assert spans("token=" + "0a" * 20) == ["assign:0:46", "hex:6:46"]
    assert spans("F" + "a" * 32 + "g" + "b" * 31) == ["hex:1:33"]


@pytest.fixture(scope="module")
def strings():
    rng = random.Random(8)
    parts = ["get", "user", "name", "_", "list", "of", "open", "Order", "Line", "By", "total", "-", "page", "/", "status", "2024"]
    ordinary = ["".join(rng.choice(parts) for _ in range(9)) for _ in range(1500)]
    noise = [base64.b64encode(rng.randbytes(24)).decode() for _ in range(1500)]
    return ordinary, noise


def test_unseen_random_strings_are_told_from_identifiers(spark, strings):
    ordinary, noise = strings
    rows = [(t, False) for t in ordinary[::2]] + [(t, True) for t in noise[::2]] + [(None, None)]
    model = train(spark.createDataFrame(rows, "text string, random boolean").repartition(3))
    assert sum(log_ratio(model, t) > 0.5 for t in noise[1::2]) >= 740
    assert sum(log_ratio(model, t) > 0.5 for t in ordinary[1::2]) <= 5


def test_corpus_trains_itself_and_rule_spans_stay(spark, strings):
    ordinary, noise = strings
    rows = [(k, " ".join(ordinary[k * 10 : k * 10 + 10]), 0) for k in range(150)]
    rows += [(200 + k, f"token = {noise[k]} and", 0) for k in range(20)]
    rows += [(300, f"see {noise[50]} here", 0), (301, None, 0), (302, "", 0), (303, "word " * 60000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start long").repartition(3)
    got = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in find_secrets(docs, train_on_corpus(docs)).collect()}
    assert got[300] == [("markov", 4, 36)]
    assert all(got[200 + k] == [(s[2], s[0], s[1]) for s in rule_spans(rows[150 + k][1])] != [] for k in range(20))
    assert not any(s for k, s in got.items() if k < 200 or k > 300)


def test_tokens_beside_rule_spans_in_very_long_texts(spark, strings):
    """Every token of a text with thousands of rule spans, against a comparison of each with all spans."""
    ordinary, noise = strings
    model = train(spark.createDataFrame([(t, False) for t in ordinary] + [(t, True) for t in noise], "text string, random boolean"))
    line = lambda k: f"token={noise[k]} {noise[k + 1]} {'0a' * 17}{noise[k + 2]} {ordinary[k]}\n"
    short = "".join(line(k) for k in range(0, 60, 3))
    rules = [s[:3] for s in rule_spans(short)]
    tokens = [(m.start(), m.end()) for m in re.finditer(r"[A-Za-z0-9+/_=-]{20,}", short)]
    apart = [(a, b, "markov") for a, b in tokens if all(b <= s or e <= a for s, e, _ in rules) and log_ratio(model, short[a:b]) > 0.5]
    docs = spark.createDataFrame([(1, short), (2, short * 400)], "doc_id long, text string")
    got = {r["doc_id"]: [(s["start"], s["end"], s["kind"]) for s in r["spans"]] for r in find_secrets(docs, model).collect()}
    assert got[1] == sorted(rules + apart, key=lambda s: s[0]) and len(apart) > 10
    assert got[2] == [(a + k * len(short), b + k * len(short), kind) for k in range(400) for a, b, kind in got[1]]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert find_secrets(docs, train_on_corpus(docs)).count() == 0
