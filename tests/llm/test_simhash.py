"""Fingerprint groups against all pairs in plain Python."""

import random
import re

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64

from tablerecon.llm import simhash


def plain_fingerprint(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(found[i : i + words]) for i in range(max(1, len(found) - words + 1))] if found else []
    hashes = [xxh64(r.encode(), seed=42).intdigest() for r in runs]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def components(points):
    group = {p: p for p in points}
    links = [(a, b) for a in group for b in group if a < b and (a ^ b).bit_count() <= 3]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return group


def signed(x):
    return x - (1 << 64) if x >> 63 else x


def test_homes_and_anchors_cover_all_words(spark):
    rng = random.Random(5)
    words = [0, 0xFFFFFFFF, *(rng.getrandbits(32) for _ in range(300))]
    pairs = [(x, x ^ (1 << k)) for x in words for k in range(32)] + [(x, x) for x in words]
    home = lambda c: simhash.anchors(F.col(c))[0]
    near = simhash.anchors(F.col("b"))[1]
    table = spark.createDataFrame(pairs, "a long, b long")
    found = table.select("a", "b", home("a").alias("home"), near.alias("near")).collect()
    assert all((r.a ^ r.home).bit_count() <= 1 and r.home in r.near for r in found)
    assert all(len(set(r.near)) == len(r.near) in (2, 17) and max((r.b ^ n).bit_count() for n in r.near) <= 2 for r in found)


@pytest.mark.parametrize("group", [5, 4096])
def test_groups_of_fingerprints_equal_all_pairs(spark, group):
    rng, points = random.Random(group), [0, (1 << 64) - 1]
    for size in (1, 1, 2, 3, 8, 60, 150):
        for _ in range(6 if size < 9 else 1):
            centre = rng.getrandbits(64)
            for _ in range(size):  # dense groups, and chains that lead away from their centre
                start = rng.choice([centre, points[-1]])
                points.append(start ^ sum(1 << k for k in rng.sample(range(64), rng.randint(0, 4))))
    want = components(set(points))
    fps = spark.createDataFrame([(signed(p),) for p in want], "fp long").repartition(4)
    labels = {r.fp: r.label for r in simhash.fingerprint_groups(fps, group).collect()}
    found = {p: labels.get(signed(p), signed(p)) for p in want}
    by_label = {}
    for p, label in found.items():
        by_label.setdefault(label, set()).add(p)
    by_first = {}
    for p, first in want.items():
        by_first.setdefault(first, set()).add(p)
    assert sorted(map(sorted, by_label.values())) == sorted(map(sorted, by_first.values()))


def test_documents_with_odd_rows(spark):
    rng = random.Random(9)
    word = lambda: rng.choice(["one", "Two", "DREI", "é", "É", "x,"]) + str(rng.randint(0, 30))
    texts = [None, "", " \t", "Word", "word", "two words", "Two\nWORDS", "a b c", "many " * 100_000]
    for _ in range(20):
        base = [word() for _ in range(rng.choice([4, 80, 300]))]
        for _ in range(rng.choice([1, 3])):
            texts.append(" ".join(base))
            base[rng.randrange(len(base))] = word()
    rows = [(None if k % 11 == 5 else k // 2, t, 1) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp int").repartition(3)
    prints = [plain_fingerprint(t, 3) for _, t, _ in rows]
    group = components(set(prints))
    lowest = {}
    for (k, _, _), p in zip(rows, prints):
        ids = [i for i in (lowest.get(group[p]), k) if i is not None]
        lowest[group[p]] = min(ids, default=None)
    key = lambda r: tuple((x is not None, x) for x in r)
    want = sorted(((k, f"{p:016x}", lowest[group[p]]) for (k, _, _), p in zip(rows, prints)), key=key)
    assert sorted((tuple(r) for r in simhash.simhash_groups(docs, words=3).collect()), key=key) == want
    assert simhash.simhash_groups(docs.limit(0)).count() == 0
