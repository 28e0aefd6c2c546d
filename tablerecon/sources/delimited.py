"""Delimited text files as comparison sides.

Files arrive as physical lines (``file_id, line_no, line``) with a manifest
naming each file's delimiter. Parsing follows the usual CSV rules:

* a record spans several lines when a quoted field holds a line break; a line
  starts a record when the quotes before it are balanced;
* fields are split on the file's delimiter outside quotes; a quoted field
  loses its quotes and ``""`` inside becomes ``"``;
* line 1 is the header: a blank name at position p becomes ``Unnamed: p``, a
  repeated name gets the first free of ``.1``, ``.2``, ..., then names are normalized;
* the common null tokens (below) read as null, and a column whose non-null
  fields in that file all read as decimal numbers is numeric: its values take
  the canonical number text (``007`` gives ``7``, ``12.0`` gives ``12``);
  other columns keep their text with outer whitespace stripped.

Everything runs as Spark jobs over the lines table; a parsed file is a table
of records whose ``values`` array is aligned with its header's ``names``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablerecon.functions.canonical import double_text, strip_text
from tablerecon.functions.names import dedupe_header_expr, normalize_names_expr
from tablerecon.functions.running import exclusive_running_sum

# Delimiters a file may use: comma, tab, semicolon, pipe and caret.
DELIMITERS = (",", "\t", ";", "|", "^")

# Field texts read as null, as common CSV readers do by default.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

DECIMAL_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
INTEGER_NUMBER = r"^[+-]?\d+$"
# Marks the delimiters that split a record. Where the text itself has the first
# character of the mark, ESCAPED stands for it until the record is split.
SPLIT_MARK, ESCAPE, ESCAPED = "\x01s", "\x01", "\x01e"


class BadDelimiterError(ValueError):
    """A file names a delimiter other than comma, tab, semicolon, pipe or caret."""


def checked_delimiter(delimiter: Column) -> Column:
    """The delimiter, or a job failure naming the unsupported value."""
    return F.when(delimiter.isin(*DELIMITERS), delimiter).otherwise(
        F.raise_error(F.concat(F.lit("unsupported delimiter: "), F.coalesce(delimiter, F.lit("NULL"))))
    )


def assemble_records(lines: DataFrame) -> DataFrame:
    """Join physical lines into records: ``file_id, record_no`` (0 = header), ``text``."""
    quotes = lines.select(
        "file_id",
        "line_no",
        "line",
        (F.length("line") - F.length(F.regexp_replace("line", '"', ""))).cast("long").alias("__q"),
    )
    with_quotes = exclusive_running_sum(quotes, ["file_id"], "line_no", "__q", "__q_before")
    starts = with_quotes.withColumn(
        "__start", F.when(F.col("__q_before") % 2 == 0, F.lit(1)).otherwise(F.lit(0)).cast("long")
    )
    numbered = exclusive_running_sum(starts, ["file_id"], "line_no", "__start", "__starts_before")
    record_no = (F.col("__starts_before") + F.col("__start") - 1).alias("record_no")
    return (
        numbered.select("file_id", record_no, "line_no", "line")
        .groupBy("file_id", "record_no")
        .agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("__lines"))
        .select("file_id", "record_no", F.array_join(F.col("__lines.line"), "\n").alias("text"))
    )


def split_fields(text: Column, delimiter: Column) -> Column:
    """Split a record on its delimiter outside quotes and unquote each field.

    Cut at every quote, a record has its unquoted parts at even places; only
    delimiters there split it. The time taken is linear in the record's length.
    """
    parts = F.split(F.replace(text, F.lit(ESCAPE), F.lit(ESCAPED)), '"')
    marked = F.transform(parts, lambda p, i: F.when(i % 2 == 0, F.replace(p, delimiter, F.lit(SPLIT_MARK))).otherwise(p))
    fields = F.split(F.array_join(marked, '"'), SPLIT_MARK)
    plain = F.transform(fields, lambda f: F.replace(f, F.lit(ESCAPED), F.lit(ESCAPE)))
    return F.transform(
        plain,
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
            F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )


def _fields(files: DataFrame, lines: DataFrame) -> DataFrame:
    """``file_id, record_no, fields`` of the files of the manifest; no other lines are looked at."""
    manifest = files.select("file_id", checked_delimiter(F.col("delimiter")).alias("delimiter"))
    records = assemble_records(lines.join(files.select("file_id"), "file_id", "left_semi")).join(manifest, "file_id")
    return records.select("file_id", "record_no", split_fields(F.col("text"), F.col("delimiter")).alias("fields"))


def _headers(fields: DataFrame) -> DataFrame:
    named = fields.where(F.col("record_no") == 0).select("file_id", dedupe_header_expr(F.col("fields")).alias("original"))
    return named.select("file_id", "original", normalize_names_expr(F.col("original")).alias("names"))


def read_headers(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Only the header of every file of the manifest: ``file_id, original, names``."""
    return _headers(_fields(files, lines))


def parse_files(files: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse every file of the manifest.

    Returns ``(headers, records)``. ``headers``: one row per file with
    ``file_id, original, names, numeric`` (arrays aligned by position).
    ``records``: ``file_id, record_no`` (from 1) and ``values``, the canonical
    text of each header position ('' for null or missing fields).
    """
    fields = _fields(files, lines)
    header_rows = _headers(fields)
    data = fields.where(F.col("record_no") >= 1)

    # Field texts aligned with the header (missing fields are null), without outer white space.
    nulls = F.array(*[F.lit(t) for t in NULL_TOKENS])
    field = lambda i: F.coalesce(F.get("fields", i), F.lit(""))
    cells = data.join(header_rows.select("file_id", "names"), "file_id").select(
        "file_id",
        "record_no",
        F.transform("names", lambda _n, i: F.when(~F.array_contains(nulls, field(i)), strip_text(field(i)))).alias("raw"),
    )

    # A column is numeric when all its non-null fields in the file are numbers.
    per_column = cells.select("file_id", F.posexplode("raw").alias("position", "v")).groupBy(
        "file_id", "position"
    ).agg(F.bool_and(F.col("v").isNull() | F.col("v").rlike(DECIMAL_NUMBER)).alias("numeric"))
    numeric = per_column.groupBy("file_id").agg(
        F.array_sort(F.collect_list(F.struct("position", "numeric"))).alias("__n")
    ).select("file_id", F.col("__n.numeric").alias("numeric"))
    headers = header_rows.join(numeric, "file_id", "left").select(
        "file_id",
        "original",
        "names",
        F.coalesce(F.col("numeric"), F.transform("names", lambda _n: F.lit(True))).alias("numeric"),
    )

    values = cells.join(headers.select("file_id", "numeric"), "file_id").select(
        "file_id",
        "record_no",
        F.expr(f"transform(raw, (v, i) -> coalesce(IF(get(numeric, i), {number_text('v')}, v), ''))").alias("values"),
    )
    return headers, values


def number_text(value: str) -> str:
    """SQL for the canonical text of a numeric field: exact for integers, else via double."""
    exact = f"CAST(try_cast({value} AS DECIMAL(38, 0)) AS STRING)"
    whole = f"{value} RLIKE r'{INTEGER_NUMBER}' AND {exact} IS NOT NULL"
    return f"IF({whole}, {exact}, {double_text(f'double({value})')})"


def csv_cells(headers: DataFrame, records: DataFrame) -> DataFrame:
    """One row per field: ``file_id, record_no, position, column_name, value``."""
    return records.join(headers.select("file_id", "names"), "file_id").select(
        "file_id",
        "record_no",
        F.inline(
            F.transform(
                F.col("names"),
                lambda n, i: F.struct(
                    i.cast("long").alias("position"),
                    n.alias("column_name"),
                    F.element_at(F.col("values"), i + 1).alias("value"),
                ),
            )
        ),
    )
