"""Near-duplicate groups against all pairs in plain Python."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tablerecon.llm import near
from tablerecon.llm.near import least_agreements, near_groups


def brute(rows, words, percent):
    sets = {}
    for k, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[k] = {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
    group = {k: k for k in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return {k: (len(sets[k]), group[k], group[k] == k) for k in sets}


def corpus(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6)))
    texts = [None, "", " \t\n", "Two words", "two WORDS", "two  words\x0b", "É", "é", "long " * 40000]
    passage = [word() for _ in range(60)]
    for _ in range(25):
        base = [word() for _ in range(rng.choice([3, 20, 50, 120]))] + (passage if rng.random() < 0.4 else [])
        for _ in range(rng.choice([1, 2, 4, 12])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("seed, words", [(1, 4), (2, 5)])
def test_groups_equal_all_pairs(spark, seed, words):
    rows = corpus(seed)
    docs = spark.createDataFrame([(k, t, 0) for k, t in rows], "doc_id long, text string, label long").repartition(3)
    assert {r[0]: tuple(r[1:]) for r in near_groups(docs, words=words).collect()} == brute(rows, words, 80)


def test_least_agreements_and_empty_table(spark):
    assert 34 <= least_agreements(0.8) <= 40 and least_agreements(1.0) == 64
    assert near_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_null_and_repeated_ids(spark):
    rows = [(None, "one two three"), (7, "One two three"), (7, "one two three"), (7, "four"), (None, "five six"), (None, "five six"), (None, None), (3, ""), (3, "")]
    docs = spark.createDataFrame([(k, t, 1) for k, t in rows], "doc_id long, text string, row long").repartition(3)
    got = sorted((tuple(r) for r in near_groups(docs).collect()), key=repr)
    want = [(7, 1, 7, True), (7, 1, 7, True), (7, 1, 7, False), (None, 1, 7, False), (None, 1, None, True), (None, 1, None, False), (None, 0, None, True), (3, 0, 3, True), (3, 0, 3, True)]
    assert got == sorted(want, key=repr)


def test_python_gets_few_texts_at_a_time(spark, monkeypatch):
    def bounded(made):
        def run(batches):
            def checked():
                for batch in batches:
                    assert batch.nbytes < 4 << 20, batch.nbytes
                    yield batch

            return made(checked())

        return run

    for name in ("_sketch", "_sets"):
        monkeypatch.setattr(near, name, lambda words, make=getattr(near, name): bounded(make(words)))
    size = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(size)
    text = F.concat(F.repeat(F.lit("one two three four "), 200), F.floor(F.col("id") / 2).cast("string"))
    docs = spark.range(0, 3000, 1, 1).select(F.col("id").alias("doc_id"), text.alias("text"))
    assert near_groups(docs).where("n_shingles > 0").count() == 3000
    assert spark.conf.get(size) == before
