"""Bring two tables onto comparable ground.

Names are normalized per side (by position, so raw names with dots or repeats
are safe) and every cell becomes canonical text. Only schemas are inspected on
the driver; the projections stay lazy.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablerecon.functions.canonical import canonical_select
from tablerecon.functions.names import normalize_names

DATASOURCE = "_datasource"
LEFT_LABEL = "Datasource1"
RIGHT_LABEL = "Datasource2"
SIDE = "__side"


class NoCommonColumnsError(ValueError):
    """Row-level views need at least one column that both sides share."""


@dataclass
class PreparedPair:
    """Two tables ready for comparison.

    ``left`` and ``right`` hold canonical text under normalized names, in each
    side's own column order; they are made when first asked for. The raw inputs
    are kept for row counts and type reports.
    """

    raw_left: DataFrame
    raw_right: DataFrame
    left_names: list[str]
    right_names: list[str]
    left_original: list[str]
    right_original: list[str]
    left_types: dict[str, T.DataType] = field(repr=False)
    right_types: dict[str, T.DataType] = field(repr=False)

    @cached_property
    def left(self) -> DataFrame:
        return canonical_select(self.raw_left, self.left_names)

    @cached_property
    def right(self) -> DataFrame:
        return canonical_select(self.raw_right, self.right_names)

    @property
    def common(self) -> list[str]:
        right = set(self.right_names)
        return [c for c in self.left_names if c in right]

    @property
    def only_left(self) -> list[str]:
        right = set(self.right_names)
        return [c for c in self.left_names if c not in right]

    @property
    def only_right(self) -> list[str]:
        left = set(self.left_names)
        return [c for c in self.right_names if c not in left]

    @property
    def all_names(self) -> list[str]:
        return self.left_names + self.only_right

    @property
    def spark(self):
        return self.raw_left.sparkSession

    def require_common(self) -> list[str]:
        common = self.common
        if not common:
            raise NoCommonColumnsError("the two sides share no column")
        return common


def prepare(left: DataFrame, right: DataFrame) -> PreparedPair:
    """Normalize names; canonical text is rendered lazily."""
    left_original = [f.name for f in left.schema.fields]
    right_original = [f.name for f in right.schema.fields]
    left_names = normalize_names(left_original)
    right_names = normalize_names(right_original)
    return PreparedPair(
        raw_left=left,
        raw_right=right,
        left_names=left_names,
        right_names=right_names,
        left_original=left_original,
        right_original=right_original,
        left_types={n: f.dataType for n, f in zip(left_names, left.schema.fields)},
        right_types={n: f.dataType for n, f in zip(right_names, right.schema.fields)},
    )


def tagged_union(pair: PreparedPair, columns: list[str]) -> DataFrame:
    """Both sides over ``columns`` with an integer side tag (1 left, 2 right)."""
    left = pair.left.select(F.lit(1).alias(SIDE), *columns)
    right = pair.right.select(F.lit(2).alias(SIDE), *columns)
    return left.unionByName(right)


def align_columns(pair: PreparedPair) -> DataFrame:
    """Both sides on one column list: left order, then right-only columns.

    A column a side lacks holds ''. Rows keep their copies; ``_datasource``
    tells the sides apart.
    """
    names = pair.all_names

    def side(df: DataFrame, own: list[str], label: str) -> DataFrame:
        present = set(own)
        return df.select(
            F.lit(label).alias(DATASOURCE),
            *[F.col(n) if n in present else F.lit("").alias(n) for n in names],
        )

    return side(pair.left, pair.left_names, LEFT_LABEL).unionByName(
        side(pair.right, pair.right_names, RIGHT_LABEL)
    )
