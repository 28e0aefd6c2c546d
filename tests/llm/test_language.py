"""Language identification: accuracy on held-out texts and the cases without a language."""

import random

from tablerecon.llm.language import highest_key, predict, train

PARTS = {"aa": ["the", "ing", "and", "er", "ou"], "bb": ["ß", "der", "sch", "ein", "ung"], "cc": ["que", "ción", "los", "ar"]}


def rows(seed, n):
    rng = random.Random(seed)
    text = lambda parts: " ".join("".join(rng.choice(parts) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(4, 60)))
    return [(k, text(PARTS[lang]), lang, "x") for k, lang in enumerate(rng.choices([*PARTS], [8, 2, 1], k=n))]


def test_held_out_accuracy_and_calibration(spark):
    kind = "doc_id long, text string, lang string, score string"
    known = spark.createDataFrame(rows(1, 400) + [(900, None, "aa", ""), (901, "the", None, "")], kind).repartition(3)
    other = rows(2, 300)
    got = {r["doc_id"]: r for r in predict(spark.createDataFrame(other, kind), train(known), ["doc_id"]).collect()}
    assert sum(got[k]["lang_pred"] == lang for k, _, lang, _ in other) >= 297
    assert all(1 / 3 <= r["score"] <= 1 for r in got.values())


def test_without_letters_or_labels(spark):
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !!"), (4, "the " * 50000), (5, "\U00020000")], "doc_id long, text string")
    model = train(spark.createDataFrame(rows(1, 60), "doc_id long, text string, lang string, x string"))
    got = {r["doc_id"]: r["lang_pred"] for r in predict(odd, model, ["doc_id"]).collect()}
    assert [got[k] for k in (1, 2, 3, 4)] == ["und", "und", "und", "aa"] and got[5] != "und"
    empty = train(spark.createDataFrame([], "text string, lang string"))
    assert {r["lang_pred"] for r in predict(odd, empty, ["doc_id"]).collect()} == {"und"}


def test_sample_is_bounded_at_any_size_and_with_copies(spark):
    for texts in (10, 4_000, 256_000, 50_000_000_000):
        share = (highest_key(texts, 4000) + (1 << 63)) / (1 << 64)
        assert abs(share - min(1, 4000 / texts)) < 1e-9
    kind = "doc_id long, text string, lang string, x string"
    copies = [(k, "the ing and", "aa", "") for k in range(3000)]  # most rows are one text
    model = train(spark.createDataFrame(rows(1, 200) + copies, kind), sample=2000)
    other = rows(2, 100)
    got = {r["doc_id"]: r["lang_pred"] for r in predict(spark.createDataFrame(other, kind), model, ["doc_id"]).collect()}
    assert sum(got[k] == lang for k, _, lang, _ in other) >= 97
