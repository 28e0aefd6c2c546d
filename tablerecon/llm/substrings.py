"""Find and remove byte strings that occur more than once in a corpus.

A byte is removed when some string of ``length`` bytes that covers it also
starts at another place, in the same text or another one. The method is
bucket-pointer refinement of a sparse suffix array:

1. Every window of ``length`` bytes points to one q-gram inside it, the one
   with the smallest hash. Equal windows point to equal q-grams at equal
   offsets, so the q-grams (about one in seventy positions) are the initial
   buckets and windows of different buckets never need comparing.
2. Buckets with one member are settled: nothing in them repeats. Buckets whose
   members agree over their whole surroundings are settled too: all of it does.
3. In the others, windows are refined by the bucket labels at later offsets:
   the label of 2q bytes at p is made of the labels of q bytes at p and p + q,
   and the labels of one round are the input of the next, up to ``length``.
   Only windows whose label still repeats go on.

Members with equal surroundings are collapsed before the refinement, so copies
cost one row. Buckets that still have many different members are refined by a
distributed count of window labels instead of inside one task.

Null texts count as empty. Texts shorter than ``length`` keep all bytes. Ids may
be null or repeated: each row is a text of its own and keeps its id in the
result. Other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablerecon.llm.rolling import all_spans, mix, running_hash, span_hash
from tablerecon.llm.stored import numbered, stored

#: Window starts handled at once; longer texts are worked through in pieces.
_PIECE = 1 << 20
#: Bytes of surroundings refined together in a task.
_BLOCK = 2 << 20
#: Different members up to which a bucket is refined inside one task.
TASK_BUCKET = 2000

_ANCHORS = "bucket long, surroundings long, id long, start long, windows int"
_SEGMENTS = "bucket long, id long, start long, windows int, single boolean, wide boolean, data binary"
_RANGES = "id long, start long, windows int"


def _anchors(data: np.ndarray, length: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(bucket, surroundings, start, windows) arrays: runs of windows that point to one q-gram."""
    reach = length - gram + 1
    for first in range(0, len(data) - length + 1, _PIECE):
        piece = data[first : first + _PIECE + length - 1]
        sums = running_hash(piece)
        grams = all_spans(sums, gram)
        places = np.arange(len(grams), dtype=np.uint64)
        ranked = (grams & np.uint64(0xFFFFFFFFFFE00000)) | places
        blocks = np.concatenate([ranked, np.full(-len(ranked) % reach, 2**64 - 1, np.uint64)]).reshape(-1, reach)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        n = len(piece) - length + 1
        chosen = (np.minimum(behind[:n], ahead[reach - 1 : reach - 1 + n]) & np.uint64(0x1FFFFF)).astype(np.int64)
        turns = np.flatnonzero(np.diff(chosen)) + 1
        start = np.concatenate([[0], turns])
        end = np.concatenate([turns, [n]])
        at = chosen[start]
        around = mix(span_hash(sums, start, end - 1 + length) + ((at - start) * length + end - start).astype(np.uint64))
        yield grams[at], around, start + first, end - start


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)


def _find_anchors(length: int, gram: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[np.ndarray, ...]] = []
            held = 0
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for bucket, around, start, windows in _anchors(_bytes(text.as_py()), length, gram):
                    found.append((bucket.view(np.int64), around.view(np.int64), np.full(len(start), key), start, windows.astype(np.int32)))
                    held += len(start)
                if held > 200_000:
                    yield _batch(found, ["bucket", "surroundings", "id", "start", "windows"])
                    found, held = [], 0
            if found:
                yield _batch(found, ["bucket", "surroundings", "id", "start", "windows"])

    return run


def _batch(parts: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*parts)], names=names)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress texts, the last column, before they are moved between machines."""
    squeeze = zstandard.ZstdCompressor(level=1)
    for batch in batches:
        packed = [squeeze.compress((t.as_py() or "").encode("utf-8", "replace")) for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(packed, pa.binary())], names=[*batch.schema.names[:-1], "packed"])


def _cut_segments(length: int):
    """Take the surroundings of the listed members out of their texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor()
        for batch in batches:
            for row in batch.to_pylist():
                data = expand.decompress(row["packed"])
                members = row["members"]
                yield pa.RecordBatch.from_pydict(
                    {
                        "bucket": [m["bucket"] for m in members],
                        "id": [row["id"]] * len(members),
                        "start": [m["start"] for m in members],
                        "windows": pa.array([m["windows"] for m in members], pa.int32()),
                        "single": [m["single"] for m in members],
                        "wide": [m["wide"] for m in members],
                        "data": pa.array([data[m["start"] : m["start"] + m["windows"] + length - 1] for m in members], pa.binary()),
                    }
                )

    return run


def _repeats(labels: np.ndarray) -> np.ndarray:
    """True where a label occurs more than once."""
    order = np.argsort(labels, kind="stable")
    same = labels[order][1:] == labels[order][:-1]
    out = np.zeros(len(labels), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def _window_labels(segments: pa.RecordBatch, length: int, gram: int, prune: bool) -> tuple[np.ndarray, ...]:
    """(segment, offset, label) of the windows in segments, refined from q-gram labels.

    With ``prune``, windows whose label has become unique here are left out.
    """
    data = np.frombuffer(b"".join(segments.column("data").to_pylist()), np.uint8)
    windows = segments.column("windows").to_numpy().astype(np.int64)
    begin = np.concatenate([[0], np.cumsum(windows + length - 1)[:-1]])
    segment = np.repeat(np.arange(len(windows)), windows)
    offset = np.arange(len(segment)) - np.repeat(np.cumsum(windows) - windows, windows)
    labels = all_spans(running_hash(data), gram)
    place, known, live = begin[segment] + offset, gram, np.arange(len(segment))
    while True:
        step = min(known, length - known)
        joined = mix(labels[:-step] * np.uint64(3) + labels[step:])
        labels, known = joined, known + step
        if prune:
            live = live[_repeats(labels[place[live]])]
        if known == length:
            return segment[live], offset[live], labels[place[live]]


def _refine(length: int, gram: int):
    """Windows that occur in more than one member, buckets arriving in order."""

    def settle(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        block = pa.Table.from_batches(rows).combine_chunks().to_batches()[0]
        segment, offset, _ = _window_labels(block, length, gram, prune=True)
        open_ = block.column("single").to_numpy(zero_copy_only=False)[segment]
        segment, offset = segment[open_], offset[open_]
        breaks = np.flatnonzero((np.diff(segment) != 0) | (np.diff(offset) != 1)) + 1 if len(segment) else np.empty(0, np.int64)
        first = np.concatenate([[0], breaks]).astype(np.int64)[: len(segment)]
        size = np.diff(np.concatenate([first, [len(segment)]]))
        return pa.RecordBatch.from_arrays(
            [
                pa.array(block.column("id").to_numpy()[segment[first]]),
                pa.array(block.column("start").to_numpy()[segment[first]] + offset[first]),
                pa.array(size.astype(np.int32)),
            ],
            names=["id", "start", "windows"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            if sum(b.nbytes for b in held) > _BLOCK:
                buckets = batch.column("bucket").to_numpy()
                others = np.flatnonzero(buckets != held[-1].column("bucket")[-1].as_py())
                if len(others):
                    yield settle([*held, batch.slice(0, others[0])])
                    held, batch = [], batch.slice(others[0])
            held.append(batch)
        if held:
            yield settle(held)

    return run


def _label_windows(length: int, gram: int):
    """Every window of the given members with its label, for a distributed count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 1000):
                rows = batch.slice(k, 1000)
                segment, offset, label = _window_labels(rows, length, gram, prune=False)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(label.view(np.int64)),
                        pa.array(rows.column("id").to_numpy()[segment]),
                        pa.array(rows.column("start").to_numpy()[segment] + offset),
                        pa.array(rows.column("single").to_numpy(zero_copy_only=False)[segment]),
                    ],
                    names=["label", "id", "start", "single"],
                )

    return run


def repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """Runs of window starts (id, start, windows) whose ``length`` bytes also start elsewhere. Ids must tell texts apart."""
    gram = max(1, length // 3)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    anchors = texts.where(F.octet_length("text") >= length).mapInArrow(_find_anchors(length, gram), _ANCHORS)
    buckets = (
        anchors.groupBy("bucket")
        .agg(F.count("*").alias("n"), F.min("surroundings").alias("least"), F.max("surroundings").alias("most"))
        .where("n > 1")
        .select("bucket", (F.col("least") == F.col("most")).alias("settled"))
    )
    shared = stored(anchors.join(buckets, "bucket"), "substrings-shared")
    mixed = shared.where("not settled")
    classes = stored(
        mixed.groupBy("bucket", "surroundings").agg(
            F.count("*").alias("n"), F.first("id").alias("id"), F.first("start").alias("start"), F.first("windows").alias("windows")
        ),
        "substrings-classes",
    )
    widths = classes.groupBy("bucket").agg((F.count("*") > TASK_BUCKET).alias("wide"))
    members = (
        classes.join(widths, "bucket")
        .groupBy("id")
        .agg(F.collect_list(F.struct("bucket", "start", "windows", (F.col("n") == 1).alias("single"), "wide")).alias("members"))
    )
    packed = texts.where(F.octet_length("text") >= length).mapInArrow(_pack, "id long, packed binary")
    segments = stored(packed.join(members, "id").mapInArrow(_cut_segments(length), _SEGMENTS), "substrings-segments")
    in_tasks = (
        segments.where("not wide").repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_refine(length, gram), _RANGES)
    )
    labelled = segments.where("wide").mapInArrow(_label_windows(length, gram), "label long, id long, start long, single boolean")
    common = labelled.groupBy("label").agg(F.count("*").alias("n")).where("n > 1").select("label")
    counted = labelled.where("single").join(common, "label").select("id", "start", F.lit(1).alias("windows"))
    copied = mixed.join(classes.where("n > 1").select("bucket", "surroundings"), ["bucket", "surroundings"])
    whole = shared.where("settled").unionByName(copied.select(shared.columns)).select("id", "start", "windows")
    return whole.unionByName(in_tasks).unionByName(counted)


def _removal(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor()
        for batch in batches:
            rows = []
            for key, packed, runs in zip(*(batch.column(k) for k in ("given_id", "packed", "runs"))):
                data = np.frombuffer(expand.decompress(packed.as_py()), np.uint8)
                edges = np.zeros(len(data) + 1, np.int32)
                if runs.is_valid:
                    start = runs.values.field("start").to_numpy()
                    np.add.at(edges, start, 1)
                    np.add.at(edges, start + runs.values.field("windows").to_numpy() + length - 1, -1)
                gone = np.cumsum(edges[:-1]) > 0
                spans = int(np.count_nonzero(np.diff(np.concatenate([[False], gone]).astype(np.int8)) == 1))
                rows.append((key.as_py(), len(data), int(gone.sum()), spans, data[~gone].tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, kind) for x, kind in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                    names=["id", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    return run


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """Each text without the bytes that repeated strings cover.

    Returns ``id_col``, n_bytes, n_removed, n_spans (maximal removed runs) and
    kept (the remaining bytes, which may cut a character in two).
    """
    rows = numbered(docs.select(F.col(id_col).cast("long").alias("given_id"), F.col(text_col).alias("text")), "substrings-rows")
    texts = rows.select(F.col("row").alias("id"), "doc.given_id", "doc.text")
    runs = (
        repeated_windows(texts, "id", "text", length)
        .groupBy("id")
        .agg(F.collect_list(F.struct("start", "windows")).alias("runs"))
    )
    packed = texts.mapInArrow(_pack, "id long, given_id long, packed binary")
    return (
        packed.join(runs, "id", "left")
        .mapInArrow(_removal(length), "id long, n_bytes long, n_removed long, n_spans long, kept binary")
        .withColumnRenamed("id", id_col)
    )
