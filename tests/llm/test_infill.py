"""Fill-in-the-middle samples against slices of Python strings."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from tablerecon.llm import infill, queries


def brute(doc_id, text):
    text, digest = text or "", hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * k : 8 * k + 8], 16) for k in range(4))
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    low, high = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if h4 % 100 < 20:
        return n, "spm", low, high - low, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", low, high - low, f"<P>{prefix}<S>{suffix}<M>{middle}"


def corpus():
    rng = random.Random(3)
    texts = [None, "", "a", "é", "漢", "😀", "a<M>b", "<P", "S><", "\x00\x00", "<" * 50, "é漢😀x" * 60_000]
    texts += ["".join(rng.choices("ab é漢😀\n<>PSḾ", k=rng.randint(0, 90))) for _ in range(400)]
    return [(None if i % 50 == 7 else i // 2, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("block", [1, 100, 16 << 20])
def test_cuts_at_any_block_size(monkeypatch, block):
    monkeypatch.setattr(infill, "BLOCK_BYTES", block)
    texts = [t or "" for _, t in corpus()]
    draws = np.random.default_rng(1).integers(0, 1 << 32, size=(2, len(texts) + 3))
    array = pa.array(["é", "", "xyz", *texts]).slice(3)  # a slice: offsets don't start at 0
    cuts = infill._cuts(array, *(pa.array(d).slice(3) for d in draws)).to_pylist()
    for text, a, b, cut in zip(texts, *draws[:, 3:], cuts):
        low, high = sorted((a % (len(text) + 1), b % (len(text) + 1)))
        assert cut["units"] == len(text) and (cut["low"], cut["high"]) == (low, high)
        assert (cut["low_byte"], cut["high_byte"]) == tuple(len(text[:k].encode()) for k in (low, high))


def test_samples_equal_slices_and_restore_the_text(spark):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, form string, n int").repartition(3)
    samples = infill.infill(docs)
    found = samples.select("*", infill.restored("output", "form").alias("back")).collect()
    key = lambda r: tuple((x is not None, x) for x in r)
    want = [(i, *brute(i, t), t or "") for i, t in rows]
    assert sorted((tuple(r) for r in found), key=key) == sorted(want, key=key)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert infill.infill(docs.limit(0)).count() == 0


def test_digests_of_documents(spark, scratch):
    rows = [(i, t) for i, t in corpus() if i is not None]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    sha = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    want = sorted((i, *brute(i, t)[:2], sha(brute(i, t)[4]), sha(t)) for i, t in rows)
    found = queries.infill_documents(spark, scratch)
    assert sorted((r.doc_id, r.n, r.form, r.output_sha256, r.restored_sha256) for r in found.collect()) == want
