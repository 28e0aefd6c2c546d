"""Removal of repeated byte strings against a direct count of every window."""

import random
from collections import Counter

import pytest

from tablerecon.llm import substrings


def brute(texts, length):
    data = {k: (t or "").encode() for k, t in texts}
    seen = Counter(b[i : i + length] for b in data.values() for i in range(len(b) - length + 1))
    out = {}
    for k, b in data.items():
        gone = [False] * len(b)
        for i in range(len(b) - length + 1):
            if seen[b[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[k] = (len(b), sum(gone), spans, bytes(c for c, g in zip(b, gone) if not g))
    return out


def corpus():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    passage, line = text(60), text(12)
    texts = [text(rng.randint(1, 120)) for _ in range(25)]
    texts += [text(20) + passage + text(9) for _ in range(9)] + [line + " " + text(30) for _ in range(9)]
    for t in texts[:8]:
        words = t.split(" ")
        words[len(words) // 2] = "changed"
        texts += [t, " ".join(words)]
    texts += [None, "", "x" * 900, "ab" * 300, passage[:200], passage[1:], passage + passage]
    return list(enumerate(texts))


@pytest.mark.parametrize("task_bucket", [substrings.TASK_BUCKET, 3])
def test_removed_bytes_equal_brute_force(spark, monkeypatch, task_bucket):
    monkeypatch.setattr(substrings, "TASK_BUCKET", task_bucket)
    texts = corpus()
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts], "doc_id long, text string, start string").repartition(3)
    got = {r[0]: (r[1], r[2], r[3], bytes(r[4])) for r in substrings.without_repeats(docs).collect()}
    assert got == brute(texts, 200)


def test_repeated_and_null_ids(spark):
    passage = "".join(random.Random(6).choices("abcdefgh ", k=260))
    texts = [(4, "x" + passage), (4, passage + "yz"), (4, "short"), (None, passage), (None, None), (9, "z" * 199), (9, "z" * 199)]
    got = substrings.without_repeats(spark.createDataFrame(texts, "doc_id long, text string").repartition(3)).collect()
    alone = brute(enumerate(t for _, t in texts), 200)
    assert sorted(((r[0], r[1], r[2], r[3], bytes(r[4])) for r in got), key=repr) == sorted(((k, *alone[i]) for i, (k, _) in enumerate(texts)), key=repr)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert substrings.without_repeats(docs).count() == 0
