"""Find credentials in texts: known shapes, and strings that look random.

Three rules find assignments, access keys and long hexadecimal strings. Beyond
them, two character Markov models judge every long token: one of random strings
and one of ordinary identifiers and words. A token is reported when its mean
log-likelihood ratio between the two is above a threshold. The models are
trained from labelled samples. A corpus labels its own: values that the rules
find are random, all other words are ordinary.

Null texts count as empty. Positions are in code points, ends exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RULES = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")

#: Characters that tokens are made of; the models know transitions between them.
ALPHABET = ascii_letters + digits + "+/_=-"
_CODE = np.full(256, len(ALPHABET), np.int64)
_CODE[np.frombuffer(ALPHABET.encode(), np.uint8)] = np.arange(len(ALPHABET))

#: Characters from which on a token is judged, and the mean log ratio above which it is reported.
LEAST, THRESHOLD = 20, 0.5
_TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % LEAST)


def rule_spans(text: str) -> list[tuple[int, int, str, int]]:
    """(start, end, kind, start of the value) by start, then kind in the order of RULES."""
    found = [(m.start(), m.end(), "assign", m.start(1)) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 8]
    found += [(m.start(), m.end(), "access", m.start()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [(m.start(), m.end(), "hex", m.start()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], RULES.index(s[2])))


def _transitions(text: str) -> np.ndarray:
    """How often each character of the alphabet follows each other one."""
    code, n = _CODE[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)], len(ALPHABET) + 1
    return np.bincount(code[:-1] * n + code[1:], minlength=n * n).reshape(n, n)[:-1, :-1]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Transitions in samples whose label is known, summed over the task."""
    total = np.zeros((2, len(ALPHABET), len(ALPHABET)), np.int64)
    for batch in batches:
        texts: tuple[list[str], list[str]] = ([], [])
        for text, random in zip(*(c.to_pylist() for c in batch.columns)):
            texts[bool(random)].append(text or "")
        for random in (0, 1):
            total[random] += _transitions("\n".join(texts[random]))
    yield _cells(total)


def _count_corpus(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same for texts whose samples the rules label."""
    total = np.zeros((2, len(ALPHABET), len(ALPHABET)), np.int64)
    for batch in batches:
        for text in batch.column(0).to_pylist():
            values, rest, at = [], [], 0
            for start, end, _, value in rule_spans(text or ""):
                if start >= at:
                    values.append(text[value:end])
                    rest.append(text[at:start])
                    at = end
            total[1] += _transitions("\n".join(values)) if values else 0
            total[0] += _transitions("\n".join([*rest, (text or "")[at:]]))
    yield _cells(total)


def _cells(total: np.ndarray) -> pa.RecordBatch:
    random, before, after = np.nonzero(total)
    return pa.RecordBatch.from_pydict({"random": random, "before": before, "after": after, "n": total[random, before, after]})


def _model(cells: DataFrame) -> np.ndarray:
    """Log ratio of each transition, random over ordinary. At most two counts for each pair of characters come here."""
    counts = np.zeros((2, len(ALPHABET), len(ALPHABET)))
    for r in cells.groupBy("random", "before", "after").agg(F.sum("n").alias("n")).collect():
        counts[r["random"], r["before"], r["after"]] = r["n"]
    even = 1 / len(ALPHABET)
    counts = np.maximum(counts - 1, 0)  # a string seen once must not vouch for itself
    # Where a transition has not been seen, how common the second character is decides.
    single = counts.sum(axis=1, keepdims=True) + 0.5
    ordinary, random = (counts + single / single.sum(axis=2, keepdims=True)) / (counts.sum(axis=2, keepdims=True) + 1)
    # Random strings of other alphabets than the samples' are random too.
    return np.log((random + even) / 2) - np.log(ordinary)


_CELLS = "random long, before long, after long, n long"


def train(samples: DataFrame, text_col: str = "text", random_col: str = "random") -> np.ndarray:
    """A model from labelled strings: ``random_col`` is true for random ones."""
    return _model(samples.select(text_col, random_col).mapInArrow(_count, _CELLS))


def train_on_corpus(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """A model from all texts of a corpus, labelled by the rules."""
    return _model(docs.select(text_col).mapInArrow(_count_corpus, _CELLS))


def log_ratio(model: np.ndarray, token: str) -> float:
    """Mean log-likelihood ratio for each character of a token."""
    code = _CODE[np.frombuffer(token.encode(), np.uint8)]
    return float(model[code[:-1], code[1:]].mean())


def _scan(model: np.ndarray, threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            out = []
            for text in batch.column(1).to_pylist():
                spans = [s[:3] for s in rule_spans(text or "")]
                known = len(spans)
                passed = reach = 0  # rule spans that start before the token's end, and where the last of them ends
                for m in _TOKEN.finditer(text or ""):
                    while passed < known and spans[passed][0] < m.end():
                        reach = max(reach, spans[passed][1])
                        passed += 1
                    if reach <= m.start() and log_ratio(model, m.group()) > threshold:
                        spans.append((m.start(), m.end(), "markov"))
                if len(spans) > known:
                    spans.sort(key=lambda s: s[0])  # stable: the rules' order stands
                out.append([{"kind": kind, "start": start, "end": end} for start, end, kind in spans])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, kind)], names=["id", "spans"])

    return run


def find_secrets(docs: DataFrame, model: np.ndarray, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """For every row: ``id_col`` and spans (kind, start, end), kind being a rule's name or markov."""
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _scan(model, threshold), f"`{id_col}` long, spans array<struct<kind: string, start: int, end: int>>"
    )
