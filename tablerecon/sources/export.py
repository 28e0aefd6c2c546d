"""Write report views as delimited text, and read them back.

A view is written whole, in its own order, as comma-delimited text with a
header line. Values are written verbatim: no trimming, empty text as an empty
field, and fields holding the delimiter, a quote or a line break quoted with
inner quotes doubled. The output is a folder named ``<view>_<timestamp>``
whose part files, concatenated in name order, are the view in order (each
part starts with the header), so the write stays parallel however large the
view is.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerecon.operators.views import with_position

CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class EmptyViewError(ValueError):
    """An empty view is not exported."""


def export_stamp() -> str:
    return datetime.now(timezone.utc).strftime("%Y%m%d_%H%M%S")


def export_view(view: DataFrame, name: str, directory: str, stamp: str | None = None, check_empty: bool = True) -> str:
    """Write one view as ``<directory>/<name>_<stamp>``; refuse an empty view."""
    if check_empty and view.isEmpty():
        raise EmptyViewError(f"view {name} has no rows")
    path = f"{directory.rstrip('/')}/{name}_{stamp or export_stamp()}"
    text = view.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in view.columns])
    text.write.options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported view back, in its written order, with ``line_no`` from 1.

    Part files are read whole (one task each, since records may span lines)
    and ordered by part name, then by position within the part.
    """
    raw = (
        spark.read.options(**CSV_READ_OPTIONS)
        .csv(path)
        .withColumn("__file", F.col("_metadata.file_path"))
        .withColumn("__row", F.monotonically_increasing_id())
    )
    columns = [c for c in raw.columns if not c.startswith("__")]
    numbered = with_position(raw, ["__file", "__row"], "__pos")
    return numbered.select(
        (F.col("__pos") + 1).cast("long").alias("line_no"),
        *[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in columns],
    ).orderBy("line_no")
