"""Top inner products against all products in numpy."""

import numpy as np
import pytest

from tablerecon.llm import nearest


def brute(rows, top):
    usable = {k: np.floor(256 * np.array(v, float)) for k, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    out = set()
    for q in usable:
        if q % 7 == 0:
            products = ((-int(sum(usable[q][: len(v)] * v[: len(usable[q])])), k) for k, v in usable.items() if k != q)
            out |= {(q, r + 1, k, -s) for r, (s, k) in enumerate(sorted(products)[:top])}
    return out


@pytest.mark.parametrize("page, group", [(nearest.PAGE, nearest.GROUP), (9, 4)])
def test_equals_brute_force(spark, monkeypatch, page, group):
    monkeypatch.setattr(nearest, "PAGE", page)
    monkeypatch.setattr(nearest, "GROUP", group)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 8))
    vectors = (centres[rng.integers(0, 6, 500)] + rng.normal(size=(500, 8)) * 0.2) * rng.choice([0.1, 1, 3], 500)[:, None]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors.astype("float32"))] + [(1000 + k, [0.5] * 8) for k in range(90)]
    rows += [(2002, None), (2009, [0.1, None]), (2016, [float("nan")] * 8), (2023, [float("inf")] + [0.0] * 7), (2030, [1.0, 2.0]), (2037, [0.0] * 8)]
    table = spark.createDataFrame([(k, v, "x") for k, v in rows], "vec_id long, embedding array<float>, leaf string").repartition(3)
    got = nearest.top_products(table, table.where("vec_id % 7 = 0")).collect()
    assert {tuple(r) for r in got} == brute(rows, 5) and len(got) == len(brute(rows, 5))


def test_few_and_no_vectors(spark):
    kind = "vec_id long, embedding array<float>"
    one = spark.createDataFrame([(0, [1.0])], kind)
    two = spark.createDataFrame([(0, [1.0]), (3, [-2.0])], kind)
    none = spark.createDataFrame([], kind)
    assert nearest.top_products(none, none).count() == nearest.top_products(one, one).count() == 0
    assert sorted(map(tuple, nearest.top_products(two, two).collect())) == [(0, 1, 3, -131072), (3, 1, 0, -131072)]


def test_repeated_ids(spark):
    rows = [(0, [1.0, 0.0]), (0, [3.0, 0.0]), (1, [2.0, 0.0]), (1, [2.0, 0.0]), (1, [1.0, 5.0]), (2, [0.5, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = sorted(map(tuple, nearest.top_products(table, table.where("vec_id = 0"), top=3).collect()))
    first = [(0, 1, 1, 2 << 16), (0, 2, 1, 2 << 16), (0, 3, 1, 1 << 16)]
    second = [(0, 1, 1, 6 << 16), (0, 2, 1, 6 << 16), (0, 3, 1, 3 << 16)]
    assert got == sorted(first + second)
