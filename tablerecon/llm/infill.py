"""Fill-in-the-middle samples: a text's middle is moved behind its suffix.

Cuts are counted in code points but made in bytes. A batch of texts is read as
64-bit words of UTF-8. Shifts and masks mark every byte that ends a code point,
a bit count gives the marks of each word, and running sums of these counts lead
to the word that holds a wanted mark. Byte-wise sums inside that one word find
the mark itself. No text is decoded or split into characters.

A text is cut at two places drawn from a hash of its id, so reruns agree and
equal ids with equal texts give equal samples. A null id is hashed as an empty
one, a null text is an empty one. Empty texts, texts that hold one of the marks
and a share of the others stay as they are (form ``plain``).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: Bytes of text that are searched at a time.
BLOCK_BYTES = 16 << 20

_ONES = np.uint64(0x0101010101010101)
_HIGH = np.uint64(0x8080808080808080)


def unit_ends(data: np.ndarray) -> np.ndarray:
    """Words of 8 bytes, with the high bit set of every byte that ends a code point of ``data`` (uint8).

    A byte ends a code point if the next one isn't of the form 10xxxxxx, so the
    words are read one byte further on.
    """
    padded = np.full(-(-len(data) // 8) * 8, 0x80, np.uint8)
    padded[: len(data) - 1] = data[1:]
    padded[len(data) - 1 : len(data)] = 0
    words = padded.view("<u8")
    return ~(words & ~(words << np.uint64(1))) & _HIGH


def select(words: np.ndarray, running: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """How many bytes it takes to pass ``rank`` marks; ``running`` holds the sums of marks up to each word."""
    at = np.searchsorted(running, rank)
    within = rank - np.where(at > 0, running[at - 1], 0)
    # Byte k of the product holds the marks in bytes 0 to k; those below the wanted number come before it.
    sums = (words[np.minimum(at, len(words) - 1)] >> np.uint64(7)) * _ONES
    reached = ((sums | _HIGH) - within.astype(np.uint64) * _ONES) & _HIGH
    return np.where(rank > 0, at * 8 + 9 - np.bitwise_count(reached), 0)


def cut_places(data: np.ndarray, ends: np.ndarray, first: np.ndarray, second: np.ndarray) -> list[np.ndarray]:
    """For texts that lie one after the other in ``data`` and end at ``ends``: code points, and the two cuts of each.

    ``first`` and ``second`` are any numbers; modulo the number of possible
    cuts they give the places. Cuts come in order, in code points and in bytes.
    """
    starts = np.concatenate([[0], ends[:-1]])
    if not len(data):
        return [np.zeros(len(ends), np.int64)] * 5
    words = unit_ends(data)
    running = np.cumsum(np.bitwise_count(words), dtype=np.int64)
    # Marks before a text: those of whole words, and those of the word it starts in.
    word, byte = np.divmod(ends, 8)
    inside = words[np.minimum(word, len(words) - 1)] & ((np.uint64(1) << (byte * 8).astype(np.uint64)) - np.uint64(1))
    passed = np.where(word > 0, running[word - 1], 0) + np.bitwise_count(inside)
    before = np.concatenate([[0], passed[:-1]])
    units = passed - before
    low, high = np.sort([first % (units + 1), second % (units + 1)], axis=0)
    places = [np.where(cut > 0, select(words, running, before + cut) - starts, 0) for cut in (low, high)]
    return [units, low, high, *places]


_CUTS = "struct<units: long, low: long, high: long, low_byte: long, high_byte: long>"


def _cuts(text: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    offsets = np.frombuffer(text.buffers()[1] or bytes(8), np.int64 if pa.types.is_large_string(text.type) else np.int32)
    offsets = offsets[text.offset : text.offset + len(text) + 1].astype(np.int64)
    data = np.frombuffer(text.buffers()[2] or b"", np.uint8)
    draws = [x.to_numpy(zero_copy_only=False) for x in (first, second)]
    parts, row = [], 0
    while row < len(text):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        block = data[offsets[row] : offsets[end]]
        parts.append(cut_places(block, offsets[row + 1 : end + 1] - offsets[row], *(d[row:end] for d in draws)))
        row = end
    columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.empty(0, np.int64)] * 5
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=["units", "low", "high", "low_byte", "high_byte"])


def infill(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1, percent: int = 90, suffix_first: int = 20
) -> DataFrame:
    """One sample per row: ``id_col``, n (code points), form, prefix_chars, middle_chars and output.

    ``percent`` of the texts are cut; of these, ``suffix_first`` percent have
    the suffix in front (form ``spm``), the others the prefix (``psm``).
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draw = lambda k: F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), *(draw(k).alias(f"h{k + 1}") for k in range(4)))
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked |= F.contains("text", F.lit(mark))
    plain = marked | (F.col("text") == "") | (F.col("h3") % 100 >= percent)
    form = F.when(plain, "plain").when(F.col("h4") % 100 < suffix_first, "spm").otherwise("psm")
    cut = rows.select("id", "text", form.alias("form"), F.arrow_udf(_cuts, _CUTS)("text", "h1", "h2").alias("at"))

    part = lambda start, end: F.substring(F.col("text").cast("binary"), (start + 1).cast("int"), (end - start).cast("int")).cast("string")
    low, high = F.col("at.low_byte"), F.col("at.high_byte")
    prefix, middle, suffix = part(F.lit(0), low), part(low, high), part(high, F.octet_length("text"))
    output = (
        F.when(F.col("form") == "plain", F.col("text"))
        .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
    )
    moved = F.col("form") != "plain"
    return cut.select(
        F.col("id").alias(id_col),
        F.col("at.units").alias("n"),
        "form",
        F.when(moved, F.col("at.low")).alias("prefix_chars"),
        F.when(moved, F.col("at.high") - F.col("at.low")).alias("middle_chars"),
        output.alias("output"),
    )


def restored(output: Column | str, form: Column | str) -> Column:
    """The text that a sample was made from."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(F.substr(output, F.lit(len(PREFIX) + 1)), f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    joined = lambda *order: F.concat(*(parts[k] for k in order))
    return F.when(form == "plain", output).when(form == "psm", joined(0, 2, 1)).otherwise(joined(1, 2, 0))
