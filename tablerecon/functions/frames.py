"""Small DataFrames built from literals on the JVM side.

Schema-derived reports (column maps, type tables) have one row per column of
a schema. Building them from literals keeps them in the JVM: no Python
worker, no pickled rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fields(schema: T.StructType | str) -> list[T.StructField]:
    parsed = T.DataType.fromDDL(schema) if isinstance(schema, str) else schema
    return list(parsed.fields)


def literal_frame(spark: SparkSession, rows: Sequence[Sequence[object]], schema: T.StructType | str) -> DataFrame:
    """A DataFrame of ``rows`` with the given schema, built from literals."""
    fields = _fields(schema)
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
    structs = [
        F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, fields)]) for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))
