"""Schema comparison views. They read only the two schemas, never rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tablerecon.functions.frames import literal_frame
from tablerecon.operators.align import PreparedPair

COLUMN_MAP_SCHEMA = T.StructType(
    [
        T.StructField("normalized", T.StringType(), False),
        T.StructField("source1_cols", T.StringType(), False),
        T.StructField("source2_cols", T.StringType(), False),
        T.StructField("is_match", T.BooleanType(), False),
    ]
)

COLUMN_COMPARE_SCHEMA = T.StructType(
    [
        T.StructField("position", T.LongType(), False),
        T.StructField("common", T.StringType(), True),
        T.StructField("only_in_datasource1", T.StringType(), True),
        T.StructField("only_in_datasource2", T.StringType(), True),
    ]
)

DTYPE_COMPARE_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType(), False),
        T.StructField("source1_dtype", T.StringType(), False),
        T.StructField("source2_dtype", T.StringType(), False),
        T.StructField("is_match", T.BooleanType(), False),
    ]
)


def column_map_rows(pair: PreparedPair) -> list[tuple]:
    left = dict(zip(pair.left_names, pair.left_original))
    right = dict(zip(pair.right_names, pair.right_original))
    rows = []
    for name in pair.all_names:
        l_orig, r_orig = left.get(name), right.get(name)
        is_match = l_orig is not None and r_orig is not None and l_orig == r_orig
        rows.append((name, l_orig or "", r_orig or "", is_match))
    return rows


def column_map(pair: PreparedPair) -> DataFrame:
    """One row per normalized name with each side's original spelling.

    ``is_match`` is true only when both sides have the column and spell it
    identically, character for character.
    """
    return literal_frame(pair.spark, column_map_rows(pair), COLUMN_MAP_SCHEMA)


def column_compare(pair: PreparedPair) -> DataFrame:
    """Common, left-only and right-only names side by side, null-padded."""
    lists = [pair.common, pair.only_left, pair.only_right]
    length = max((len(x) for x in lists), default=0)
    rows = [
        (i, *[(x[i] if i < len(x) else None) for x in lists]) for i in range(length)
    ]
    return literal_frame(pair.spark, rows, COLUMN_COMPARE_SCHEMA)


def dtype_rows(pair: PreparedPair) -> list[tuple]:
    rows = []
    for name in pair.common:
        t1 = pair.left_types[name].simpleString()
        t2 = pair.right_types[name].simpleString()
        rows.append((name, t1, t2, t1 == t2))
    return rows


def dtype_compare(pair: PreparedPair) -> DataFrame:
    """Declared types of each common column, as stored, and whether they agree."""
    return literal_frame(pair.spark, dtype_rows(pair), DTYPE_COMPARE_SCHEMA)
