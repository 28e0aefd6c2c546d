"""Mixing: targets against repeated resharing in plain Python, and what is taken against them."""

import random
import re

import pytest

from tablerecon.llm.mixing import mix


def reshared(sizes, weights, most):
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    full, total = {}, sum(sizes.values())
    while True:
        rest = {s: w for s, w in weight.items() if s not in full}
        share = {s: (total - sum(full.values())) * w / sum(rest.values()) for s, w in rest.items()}
        over = {s: most * sizes[s] for s in rest if share[s] > most * sizes[s]}
        if not over:
            return full | share
        full |= over


@pytest.mark.parametrize("seed", range(3))
def test_targets_and_taken_words(spark, seed):
    rng = random.Random(seed)
    rows = []
    for source in ["b", "a", None, "", "ä", "z", "c"]:
        for _ in range(rng.choice([1, 5, 80])):
            rows.append((len(rows), rng.choice([None, "", "  x\ty"] + [" w" * rng.randint(1, 30)] * 9), source, 1))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long").repartition(3)
    got = {r["doc_id"]: r for r in mix(docs).collect()}
    count = {k: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for k, t, *_ in rows}
    sizes = {s: sum(count[k] for k, _, x, _ in rows if x == s) for s in {r[2] for r in rows}}
    want = reshared(sizes, (5, 2, 1), 3)
    for source, size in sizes.items():
        own = [got[k] for k, _, x, _ in rows if x == source]
        assert all(r["source_size"] == size and r["target"] == pytest.approx(want[source]) for r in own)
        taken = sum(r["size"] * r["copies"] for r in own)
        assert abs(taken - want[source]) <= max(r["size"] for r in own) / 2 + 1e-6
    assert {k: r["size"] for k, r in got.items()} == count
    assert all(0 <= r["copies"] <= 3 for r in got.values())
    again = {r["doc_id"]: r["copies"] for r in mix(docs.repartition(5)).collect()}
    assert again == {k: r["copies"] for k, r in got.items()}


def test_empty_tables(spark):
    kind = "doc_id long, text string, source string"
    assert mix(spark.createDataFrame([], kind)).count() == 0
    assert [r["copies"] for r in mix(spark.createDataFrame([(1, None, "a")], kind)).collect()] in ([0], [3])
