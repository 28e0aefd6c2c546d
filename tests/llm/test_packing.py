"""Packing: exact round trip of all token ids, gapless sequences, few of them."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from tablerecon.llm.packing import byte_bpe, pack, plan, sequences, token_ids

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_encoder_equals_the_tokenizers_library():
    odd = ["", " ", "a<|endoftext|> b", "l'été  n'est\r\n\t pas là", "x" * 5000, "日本語 🙂🙂", "\x00\x1f  1²³ ½"]
    slow = Tokenizer.from_file(FILE)
    for text in odd:
        assert byte_bpe(FILE).encode(text, allowed_special="all") == slow.encode(text, add_special_tokens=False).ids


def test_all_ids_come_back_in_order(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choice(["tea", "of", "Übung", "x"]) for _ in range(rng.choice([0, 3, 30, 70, 300]))) for _ in range(60)]
    rows = [(k, t, 1) for k, t in enumerate([*texts, None, ""])] + [(5, texts[5], 2), (None, "no id", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(4)
    packed = pack(docs, FILE, capacity=64, keep_ids=True).cache()
    pieces = packed.collect()
    encode = lambda t: [*byte_bpe(FILE).encode(t or "", allowed_special="all"), 0]
    assert sum(p["length"] for p in pieces) == sum(len(encode(t)) for _, t, _ in rows)
    whole = {r[0]: np.frombuffer(bytes(r[1]), "<u4") for r in sequences(packed).collect()}
    assert all(len(s) <= 64 for s in whole.values())
    for key, text, _ in rows:
        own = sorted((p for p in pieces if p["doc_id"] == key), key=lambda p: (p["start"], p["sequence_id"], p["offset"]))
        own = own[::2] if key == 5 else own
        got = np.concatenate([whole[p["sequence_id"]][p["offset"] : p["offset"] + p["length"]] for p in own])
        assert got.tolist() == encode(text)
        assert all(p["length"] == 64 for p in own if p["piece"])
    packed.unpersist()


def test_plan_is_best_fit_decreasing():
    rng = random.Random(4)
    counts = {rng.randint(1, 50): rng.randint(1, 40) for _ in range(20)}
    bins: list[int] = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            fits = [k for k, left in enumerate(bins) if left >= length]
            k = min(fits, key=lambda k: bins[k]) if fits else len(bins)
            bins[k : k + 1] = [(bins[k] if fits else 50) - length]
    used: dict[int, set[int]] = {}
    for length, _, ranks, first, offset, each in plan(counts, 50):
        for r in range(ranks):
            span = range(offset + r % each * length, offset + (r % each + 1) * length)
            cells = used.setdefault(first + r // each, set())
            assert not cells & {*span}
            cells |= {*span}
    assert len(used) == len(bins)
    assert all(cells == {*range(len(cells))} for cells in used.values())


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), FILE).count() == 0


def test_very_long_white_space_is_encoded():
    for text in (" " * 1_000_000 + "end", "a" + "\n" * 1_000_000):
        assert token_ids(FILE, text) == Tokenizer.from_file(FILE).encode(text, add_special_tokens=False).ids
