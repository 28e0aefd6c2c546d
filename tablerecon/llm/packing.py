"""Pack tokenised documents into training sequences of bounded length.

The packing is planned on counts of lengths, not on documents: best fit, longest
first, over at most ``capacity`` different lengths. The plan says which ranks
within a length go to which sequences and offsets; documents then take their
slots by joining on their length and their rank within it.

A document is its token ids followed by a separator id. Only documents longer
than ``capacity`` are cut: all pieces but the first hold ``capacity`` ids.
Null texts count as empty (the separator alone). Repeated rows are packed as
often as they occur. Ids and other columns may be null or repeated.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablerecon.llm.stored import small_batches, stored

#: How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_PIECES = "id long, piece int, start long, length int, ids_crc32 long, ids binary, task int, place long"


@cache
def byte_bpe(tokenizer_file: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary of a tokenizer.json file, in the faster encoder."""
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = json.load(file)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shown = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(shown[c] for c in token): rank for token, rank in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@cache
def _patient_bpe(tokenizer_file: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file)


def token_ids(tokenizer_file: str, text: str) -> list[int]:
    """The ids of a text. The faster encoder refuses very long runs of white space; the other one takes them."""
    try:
        return byte_bpe(tokenizer_file).encode(text, allowed_special="all")
    except ValueError:
        return _patient_bpe(tokenizer_file).encode(text, add_special_tokens=False).ids


def _cut(tokenizer_file: str, capacity: int, separator: int, keep_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        seen: Counter[int] = Counter()
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array([*token_ids(tokenizer_file, text.as_py() or ""), separator], "<u4")
                end = len(ids) % capacity or min(capacity, len(ids))
                start = piece = 0
                while start < len(ids):
                    part = ids[start:end].tobytes()
                    rows.append((key, piece, start, end - start, zlib.crc32(part), part if keep_ids else None, task, seen[end - start]))
                    seen[end - start] += 1
                    start, end, piece = end, end + capacity, piece + 1
            if rows:
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.int32(), pa.int64())
                names = ["id", "piece", "start", "length", "ids_crc32", "ids", "task", "place"]
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names=names)

    return run


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit over counts: (length, first rank, ranks, first sequence, offset, per sequence).

    Rank r of a run goes to sequence ``first sequence + r // per sequence``. The
    number of runs depends on ``capacity``, not on how many documents there are.
    """
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free ids -> runs of sequences (first, how many)
    free: list[int] = []
    runs, opened = [], 0

    def put(left: int, first: int, many: int) -> None:
        if left and many:
            if left not in room:
                insort(free, left)
            room[left].append((first, many))

    for length in sorted(counts, reverse=True):
        rank, todo = 0, counts[length]
        while todo:
            at = bisect_left(free, length)
            if at < len(free):
                left = free[at]
                first, many = room[left].pop()
                if not room[left]:
                    del room[left], free[at]
            else:
                left, first, many = capacity, opened, -(-todo // (capacity // length))
                opened += many
            each = left // length
            filled, rest = divmod(min(todo, many * each), each)
            if filled:
                runs.append((length, rank, filled * each, first, capacity - left, each))
            if rest:
                runs.append((length, rank + filled * each, rest, first + filled, capacity - left, rest))
            put(left - each * length, first, filled)
            put(left - rest * length, first + filled, 1 if rest else 0)
            put(left, first + filled + bool(rest), many - filled - bool(rest))
            rank += filled * each + rest
            todo -= filled * each + rest
    return runs


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 2048,
    separator: int = 0,
    keep_ids: bool = False,
) -> DataFrame:
    """One row per piece: where it comes from and its sequence and offset.

    ``ids`` holds the piece's token ids (little-endian, 32 bits each) with
    ``keep_ids``; ``sequences`` puts them together.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    with small_batches(docs.sparkSession):
        pieces = stored(texts.mapInArrow(_cut(tokenizer_file, capacity, separator, keep_ids), _PIECES), "packing-pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranks = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = docs.sparkSession.createDataFrame(
        plan(counts, capacity), "length int, first_rank long, ranks long, first_sequence long, first_offset int, each int"
    )
    rank, within = F.col("before") + F.col("place"), F.col("rank") - F.col("first_rank")
    return (
        pieces.join(ranks, ["length", "task"])
        .withColumn("rank", rank)
        .join(F.broadcast(slots), "length")
        .where((within >= 0) & (within < F.col("ranks")))
        .select(
            F.col("id").alias(id_col),
            "piece",
            "start",
            F.col("length").cast("long").alias("length"),
            "ids_crc32",
            (F.col("first_sequence") + F.floor(within / F.col("each"))).alias("sequence_id"),
            (F.col("first_offset") + within % F.col("each") * F.col("length")).cast("long").alias("offset"),
            *(["ids"] if keep_ids else []),
        )
    )


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, from ``pack`` with ``keep_ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    whole = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return packed.groupBy("sequence_id").agg(whole.alias("ids"))
