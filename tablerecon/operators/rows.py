"""Row-level presence: which rows exist on one side only.

A row is one-sided when no row of the other side is equal over all common
columns (canonical text). Every copy of a one-sided row is reported, so a row
held twice on the left and once on the right is matched, while a row held
twice on the left and never on the right appears twice.

Rows are counted per side, by :func:`row_presence` as a whole or by
:func:`digest_presence` under a digest of 256 bits. The partial (map-side)
aggregation collapses repeated rows before the shuffle, so a row repeated
billions of times costs one record per map task, and no join ever multiplies
copies.

The one-sided rows themselves are found digest first: digests are shuffled and
compared, and the hashes of those on one side only make a bitmap, which goes to
all tasks. In a second pass, only rows that it marks are shuffled whole and
compared again. Equal rows share their mark, so a row that is marked by chance
still meets its equal, and the result is exact.

Whole reports start in the same way, but by key: :func:`uneven_pair` leaves out the
keys that have equal rows on both sides. All that differs is among the others.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablerecon.functions.canonical import canonical_column, canonical_select
from tablerecon.operators.align import (
    DATASOURCE,
    LEFT_LABEL,
    RIGHT_LABEL,
    SIDE,
    PreparedPair,
    tagged_union,
)
from tablerecon.session import written

LEFT_COUNT = "left_count"
RIGHT_COUNT = "right_count"
COPY = "__copy"
MARKED = "__marked"

# Copies of a row are made in chunks of this many, which are spread over tasks.
CHUNK_ROWS = 4096

# The bitmap of one-sided rows is broadcast in pieces of 4 KB, at most 64 MB of them.
PIECE = 1 << 15
MOST_MARKS = 1 << 29


def row_presence(pair: PreparedPair) -> DataFrame:
    """Every distinct row over the common columns with its copy count per side."""
    common = pair.require_common()
    return _counted(tagged_union(pair, common), common)


def _counted(rows: DataFrame, columns: list[str]) -> DataFrame:
    sides = (F.count_if(F.col(SIDE) == side).alias(name) for side, name in ((1, LEFT_COUNT), (2, RIGHT_COUNT)))
    return rows.groupBy(*columns).agg(*sides)


def row_digest(columns: list[str]) -> Column:
    """256 bits for a row of canonical text; lengths tell where each cell ends."""
    return F.unhex(F.sha2(F.concat_ws(",", *(part for c in columns for part in (F.octet_length(c).cast("string"), F.col(c)))), 256))


def digest_presence(pair: PreparedPair, hashed: list[str] | None = None) -> DataFrame:
    """Like :func:`row_presence`, with a ``digest`` in place of the row and a shorter ``hash`` of the columns ``hashed`` (default: all)."""
    common = pair.require_common()
    sides = tagged_union(pair, common).select(SIDE, row_digest(common).alias("digest"), F.xxhash64(*(hashed or common)).alias("hash"))
    return _counted(sides, ["digest", "hash"])


def _piece(at: Column) -> Column:
    return F.call_function("shiftright", at, F.lit(PIECE.bit_length() - 1))


def _marks(hashes: DataFrame) -> tuple[DataFrame, int]:
    """A bitmap of ``hashes`` (hash) in pieces (piece, bits), and its length.

    It has 16 bits for each hash, but at most ``MOST_MARKS``. Beyond that many
    one-sided rows, more and more equal rows are marked and travel with them.
    """
    length = min(MOST_MARKS, max(PIECE, 1 << (16 * hashes.count()).bit_length()))
    at = F.col("hash").bitwiseAND(F.lit(length - 1))
    pieces = hashes.select(_piece(at).alias("piece"), at.bitwiseAND(F.lit(PIECE - 1)).alias("at"))
    return pieces.groupBy("piece").agg(F.bitmap_construct_agg("at").alias("bits")), length


def with_marks(rows: DataFrame, hash_: Column, hashes: DataFrame) -> DataFrame:
    """``rows`` and whether ``hash_`` may be among ``hashes`` (hash): true for all that are, and for few others."""
    marks, length = _marks(hashes)
    # Masks and shifts are never null, so that no filter on the join key works out the hashes once more.
    at = hash_.bitwiseAND(F.lit(length - 1))
    placed = rows.withColumn("__at", at).withColumn("piece", _piece(F.col("__at")))
    within = F.col("__at").bitwiseAND(F.lit(PIECE - 1)).cast("int")
    byte = F.conv(F.hex(F.substring(F.col("bits"), F.call_function("shiftright", within, F.lit(3)) + 1, F.lit(1))), 16, 10).cast("int")
    marked = byte.bitwiseAND(F.call_function("shiftleft", F.lit(1), within.bitwiseAND(F.lit(7)))) != 0
    return placed.join(F.broadcast(marks), "piece", "left").select(*rows.columns, F.coalesce(marked, F.lit(False)).alias(MARKED))


def one_sided_presence(pair: PreparedPair) -> DataFrame:
    """:func:`row_presence` of all rows that only one side holds; few others are in it."""
    common = pair.require_common()
    found = digest_presence(pair).where((F.col(LEFT_COUNT) == 0) | (F.col(RIGHT_COUNT) == 0))
    hashes = written(found.select("hash"), "one-sided-rows")
    return _counted(with_marks(tagged_union(pair, common), F.xxhash64(*common), hashes).where(MARKED), common)


def uneven_pair(pair: PreparedPair, keys: list[str], path: str) -> PreparedPair:
    """The common columns of all rows whose key has other rows, or other numbers of copies, on the two sides.

    Few other keys are in it, each with all its rows; without ``keys``, each row is
    its own key. The rows are stored under ``path``. Whole tables are only read,
    and of the keys that are left out, only digests are shuffled.
    """
    common = pair.require_common()
    by = keys or common
    found = digest_presence(pair, by).where(F.col(LEFT_COUNT) != F.col(RIGHT_COUNT))
    hashes = written(found.select("hash"), "uneven-rows")
    sides = []
    for side, raw, names in ((1, pair.raw_left, pair.left_names), (2, pair.raw_right, pair.right_names)):
        types = dict(zip(names, raw.schema.fields))
        cells = raw.toDF(*[f"__c{i}" for i in range(len(names))])
        # Other columns become text only after most rows are left out.
        key = F.xxhash64(*[canonical_column(f"__c{names.index(k)}", types[k].dataType) for k in by])
        uneven = with_marks(cells, key, hashes).where(MARKED).drop(MARKED)
        sides.append(canonical_select(uneven, names).select(F.lit(side).alias(SIDE), *common))
    sides[0].unionByName(sides[1]).write.parquet(path)
    stored = pair.spark.read.parquet(path)
    result = replace(pair)
    result.left, result.right = (stored.where(F.col(SIDE) == side).select(*common) for side in (1, 2))
    return result


def without_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is not in ``keys``. Only those that may be in it are shuffled."""
    if rows.schema[key].dataType != keys.schema[key].dataType:
        return rows.join(keys.select(key), key, "left_anti")
    marked = with_marks(rows, F.xxhash64(key), keys.select(F.xxhash64(key).alias("hash")))
    maybe = marked.where(MARKED).join(keys.select(key), key, "left_anti")
    return marked.where(~F.col(MARKED)).unionByName(maybe).drop(MARKED)


def expand_copies(df: DataFrame, count_col: str) -> DataFrame:
    """Turn a row with a copy count into that many rows, numbered by ``__copy``.

    The copies are cut into chunks that are dealt to tasks before they expand,
    so one huge group of copies never lands in a single task.
    """
    copies = F.col(count_col).cast("long")
    last = F.floor((copies - 1) / CHUNK_ROWS)
    chunks = df.withColumn("__chunk", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    first = F.col("__chunk") * CHUNK_ROWS
    numbers = F.sequence(first, F.least(copies, first + CHUNK_ROWS) - 1)
    return chunks.repartition(*chunks.columns).withColumn(COPY, F.explode(numbers)).drop("__chunk")


def one_sided(presence: DataFrame, common: list[str]) -> DataFrame:
    """Copies of rows that only one side holds, labelled, with a ``__copy`` number."""
    label = F.when(F.col(RIGHT_COUNT) == 0, LEFT_LABEL).otherwise(RIGHT_LABEL)
    rows = presence.where((F.col(LEFT_COUNT) == 0) | (F.col(RIGHT_COUNT) == 0)).select(
        label.alias(DATASOURCE), *common, (F.col(LEFT_COUNT) + F.col(RIGHT_COUNT)).alias("__n")
    )
    return expand_copies(rows, "__n").drop("__n")


def only_in_datasource1(pair: PreparedPair, presence: DataFrame | None = None) -> DataFrame:
    """Left rows with no equal right row, every copy kept. Row order is open."""
    presence = presence if presence is not None else one_sided_presence(pair)
    return one_sided(presence.where(F.col(RIGHT_COUNT) == 0), pair.common).drop(COPY)


def only_in_datasource2(pair: PreparedPair, presence: DataFrame | None = None) -> DataFrame:
    """Right rows with no equal left row, every copy kept. Row order is open."""
    presence = presence if presence is not None else one_sided_presence(pair)
    return one_sided(presence.where(F.col(LEFT_COUNT) == 0), pair.common).drop(COPY)


def sort_columns(common: list[str], keys: list[str]) -> list[str]:
    """Keys first, then the other common columns in column order."""
    return list(keys) + [c for c in common if c not in keys]


def unmatched_rows(
    pair: PreparedPair, keys: list[str] | None = None, presence: DataFrame | None = None
) -> DataFrame:
    """All one-sided rows of both sides, sorted as text by key, then the rest.

    Sorting compares text by code point (so '10' precedes '9'). The copy number
    breaks ties last, which lets the range partitioner split a long run of
    identical rows over several tasks.
    """
    presence = presence if presence is not None else one_sided_presence(pair)
    common = pair.common
    both = one_sided(presence, common)
    order = sort_columns(common, keys or [])
    return both.orderBy(*order, DATASOURCE, COPY).drop(COPY)


def unmatched_count(presence: DataFrame) -> DataFrame:
    """One row: the number of one-sided row copies per side and in total."""
    left = F.sum(F.when(F.col(RIGHT_COUNT) == 0, F.col(LEFT_COUNT)).otherwise(0))
    right = F.sum(F.when(F.col(LEFT_COUNT) == 0, F.col(RIGHT_COUNT)).otherwise(0))
    return presence.agg(
        F.coalesce(left, F.lit(0)).cast("long").alias("only_in_ds1"),
        F.coalesce(right, F.lit(0)).cast("long").alias("only_in_ds2"),
        F.coalesce(F.sum(LEFT_COUNT), F.lit(0)).cast("long").alias("left_rows"),
        F.coalesce(F.sum(RIGHT_COUNT), F.lit(0)).cast("long").alias("right_rows"),
    ).withColumn("unmatched_rows", F.col("only_in_ds1") + F.col("only_in_ds2"))
