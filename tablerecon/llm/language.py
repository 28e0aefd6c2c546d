"""Tell the language of texts by sparse logistic regression on character n-grams.

Features are hashed n-grams of one to three characters, weighted by TF-IDF. The
document frequencies come from all labelled texts. Weights are learned from a
bounded sample of them by follow-the-regularised-leader with L1 and L2
penalties, so most stay zero; a temperature fitted on other sampled rows makes
the scores probabilities.

Texts that are null or have no letter are ``und`` with score 0, and so is
everything when there are no labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablerecon.llm.stored import small_batches

#: Number of hashed features.
FEATURES = 1 << 15
#: Labelled rows that the weights are fitted on, about.
SAMPLE = 4000
UNKNOWN = "und"


@dataclass(frozen=True)
class Model:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(1 << 16)])


def _grams(text: str | None) -> tuple[np.ndarray, np.ndarray] | None:
    """Features of a text and their counts; None without a letter."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[np.minimum(codes, 0xFFFF)]
    if not letter.any() and not any(c.isalpha() for c in (text or "") if ord(c) > 0xFFFF):
        return None
    codes = np.where(letter | (codes > 0xFFFF), codes, 0)
    known, counts = np.zeros(len(codes), np.uint32), np.zeros(FEATURES, np.int64)
    for n in range(3):
        known = known[: len(codes) - n] * np.uint32(0x01000193) + codes[n:] + np.uint32(1)
        counts += np.bincount((known * np.uint32(0x9E3779B1)) >> np.uint32(17), minlength=FEATURES)
    at = np.flatnonzero(counts)
    return at, counts[at]


def _weighted(at: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    x = (1 + np.log(counts)) * idf[at]
    return x / max(np.linalg.norm(x), 1e-12)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of the task have each feature; feature -1 counts the texts."""
    total = np.zeros(FEATURES + 1, np.int64)
    for batch in batches:
        for text in batch.column(0).to_pylist():
            if grams := _grams(text):
                total[grams[0]] += 1
                total[-1] += 1
    at = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"feature": np.where(at == FEATURES, -1, at), "n": total[at]})


def _sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(lang, *g, key) for text, lang, key in zip(*(c.to_pylist() for c in batch.columns)) if (g := _grams(text))]
        if rows:
            yield pa.RecordBatch.from_pydict(
                {
                    "lang": [r[0] for r in rows],
                    "features": pa.array([r[1].astype(np.int32) for r in rows]),
                    "counts": pa.array([r[2].astype(np.int32) for r in rows]),
                    "key": [r[3] for r in rows],
                }
            )


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _follow_leader(rows: list, idf: np.ndarray, classes: int, epochs: int = 3, rate: float = 1.0, l1: float = 0.02, l2: float = 0.01) -> np.ndarray:
    """Weights (features x classes) after some passes over (features, counts, class) rows."""
    z, n = np.zeros((FEATURES, classes)), np.zeros((FEATURES, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((1 + np.sqrt(n)) / rate + l2)

    for _ in range(epochs):
        for at, counts, label in rows:
            x, w = _weighted(at, counts, idf), weights(z[at], n[at])
            error = _softmax(x @ w)
            error[label] -= 1
            slope = x[:, None] * error
            grown = n[at] + slope**2
            z[at] += slope - (np.sqrt(grown) - np.sqrt(n[at])) / rate * w
            n[at] = grown
    return weights(z, n)


def highest_key(texts: int, sample: int) -> int:
    """The 64-bit hash up to which about ``sample`` of ``texts`` texts lie."""
    return min((1 << 64) * sample // max(1, texts), (1 << 64) - 1) - (1 << 63)


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", sample: int = SAMPLE) -> Model:
    """Learn from the rows that have a text and a language."""
    known = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    table = known.select("text").mapInArrow(_document_frequencies, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    with small_batches(docs.sparkSession):
        frequency = {r["feature"]: r["n"] for r in table.collect()}
    texts = frequency.pop(-1, 0)
    idf = np.full(FEATURES, np.log(1 + texts) + 1)
    idf[[*frequency]] = np.log((1 + texts) / (1 + np.array([*frequency.values()]))) + 1
    # Copies of a text are one, so that the sample stays small even if one text makes up most rows.
    keyed = known.withColumn("key", F.xxhash64("text")).where(F.col("key") <= F.lit(highest_key(texts, sample)))
    chosen = keyed.groupBy("key", "lang").agg(F.min("text").alias("text")).select("text", "lang", "key")
    with small_batches(docs.sparkSession):
        rows = chosen.mapInArrow(_sparse, "lang string, features array<int>, counts array<int>, key long").toArrow()
    if not len(rows):
        return Model([], idf, np.zeros((FEATURES, 0), np.float32), 1.0)
    languages = sorted(rows["lang"].unique().to_pylist())
    order = pc.sort_indices(rows.select(["key", "lang"]), [("key", "ascending"), ("lang", "ascending")])  # the same on every run
    # Views of the collected columns, so the driver holds the sample once.
    data = [(*(rows[c][k].values.to_numpy() for c in ("features", "counts")), languages.index(rows["lang"][k].as_py())) for k in order.to_pylist()]
    apart = data[::5] if len(data) >= 50 else data
    weights = _follow_leader([d for k, d in enumerate(data) if k % 5 or apart is data], idf, len(languages))
    scores = np.array([_weighted(at, counts, idf) @ weights[at] for at, counts, _ in apart]).reshape(len(apart), len(languages))
    labels = np.array([label for *_, label in apart], int)
    doubt = 1 / (len(labels) + 2)  # so that no errors on few rows don't mean certainty

    def loss(temperature: float) -> float:
        costs = -np.log(np.maximum(_softmax(scores / temperature), 1e-12))
        return (1 - doubt) * costs[np.arange(len(labels)), labels].mean() + doubt * costs.mean()

    return Model(languages, idf, weights.astype(np.float32), min(np.geomspace(0.02, 20, 200), key=loss))


def _predict(model: Model):
    def run(texts: pa.Array) -> pa.Array:
        found, scores = [], []
        for text in texts:
            grams = _grams(text.as_py()) if model.languages else None
            if grams is None:
                found.append(UNKNOWN)
                scores.append(0.0)
                continue
            chance = _softmax(_weighted(*grams, model.idf) @ model.weights[grams[0]] / model.temperature)
            found.append(model.languages[int(chance.argmax())])
            scores.append(float(chance.max()))
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(scores, pa.float64())], names=["lang_pred", "score"])

    return run


def predict(docs: DataFrame, model: Model, carry: list[str], text_col: str = "text") -> DataFrame:
    """For every row: the columns ``carry``, lang_pred and score. Only the text is looked at, and only it goes to Python."""
    # As if not deterministic: else a filter on the result makes Spark predict twice.
    told = F.arrow_udf(_predict(model), "lang_pred string, score double").asNondeterministic()
    return docs.select(*carry, told(text_col).alias("_told")).select(*carry, "_told.*")
