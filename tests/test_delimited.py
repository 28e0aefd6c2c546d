"""Parsing delimited files from their lines, and exporting views as delimited text."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablerecon.sources.delimited import csv_cells, parse_files
from tablerecon.sources.export import EmptyViewError, export_view, read_export

# A made-up two-file extract for the test: duplicate and blank headers, a
# leading-zero id, a quoted field with a doubled quote, a delimiter and a
# line break, and null tokens.
LINES = [
    "Id{d}Amt{d}Amt{d}{d}Note{d}D",
    "007{d}1.0{d}2{d}3{d}NA{d}2024-01-01",
    '8{d}{d}4{d}5{d}"x ""q""{d} y',
    'z"{d}2024-01-02',
]


def manifest(spark, delimiter):
    files = spark.createDataFrame([(1, 10, "source", "txn", "f.csv", delimiter)], "file_id bigint, pair_id bigint, side string, dataset string, file_name string, delimiter string")
    lines = spark.createDataFrame(
        [(1, i + 1, line.format(d=delimiter)) for i, line in enumerate(LINES)], "file_id bigint, line_no bigint, line string"
    )
    return files, lines


@pytest.mark.parametrize("delimiter", [",", "\t", ";", "|", "^"])
def test_parse_with_each_delimiter(spark, delimiter):
    files, lines = manifest(spark, delimiter)
    headers, records = parse_files(files, lines)
    h = headers.first()
    assert h["original"] == ["Id", "Amt", "Amt.1", "Unnamed: 3", "Note", "D"]
    assert h["names"] == ["id", "amt", "amt_1", "unnamed_3", "note", "d"]
    got = [tuple(r["values"]) for r in records.orderBy("record_no").collect()]
    assert got == [
        ("7", "1", "2", "3", "", "2024-01-01"),
        ("8", "", "4", "5", f'x "q"{delimiter} y\nz', "2024-01-02"),
    ]
    cells = csv_cells(headers, records)
    assert cells.count() == 12
    assert cells.where("record_no = 1 and position = 0").first()["column_name"] == "id"


def test_bad_delimiter_fails(spark):
    files, lines = manifest(spark, ",")
    files = files.withColumn("delimiter", F.lit(":"))
    headers, _ = parse_files(files, lines)
    with pytest.raises(Exception, match="unsupported delimiter"):
        headers.collect()


def test_export_round_trip(spark, scratch):
    # Made-up values for the test: commas, quotes, line breaks, padding, empties.
    view = spark.createDataFrame(
        [("a,b", ' "q" ', ""), ("line\nbreak", "  ", "x")] * 3, "c1 string, c2 string, c3 string"
    ).orderBy("c1", "c2")
    path = export_view(view, "unmatched_rows", scratch)
    back = read_export(spark, path)
    assert [tuple(r)[1:] for r in back.collect()] == [tuple(r) for r in view.collect()]
    assert [r["line_no"] for r in back.collect()] == list(range(1, 7))


def test_export_refuses_empty_view(spark, scratch):
    with pytest.raises(EmptyViewError):
        export_view(spark.createDataFrame([], "a string"), "unmatched_rows", scratch)


def parsed(spark, lines):
    files = spark.createDataFrame([(1, ",")], "file_id bigint, delimiter string")
    numbered = [(1, i, line) for i, line in enumerate(lines, 1)]
    headers, records = parse_files(files, spark.createDataFrame(numbered, "file_id bigint, line_no bigint, line string"))
    return headers.first()["original"], [r["values"] for r in records.orderBy("record_no").collect()]


def test_field_with_very_many_quotes(spark):
    # Made-up text for the test, with the characters that mark splits inside it too.
    _, values = parsed(spark, ["a,b,c", '1,"' + '"",' * 100_000 + '",x\x01s\x01e\x01'])
    assert values == [["1", '",' * 100_000, "x\x01s\x01e\x01"]]


def test_repeated_header_takes_a_new_name(spark):
    assert parsed(spark, ["A,A,A.1,A,,"])[0] == ["A", "A.2", "A.1", "A.3", "Unnamed: 4", "Unnamed: 5"]


def test_numbers_padded_with_any_white_space_stay_numbers(spark):
    files = spark.createDataFrame([(1, ",")], "file_id bigint, delimiter string")
    lines = ["n,m", " 007,　1.50\t", " 8 ,2"]
    rows = spark.createDataFrame([(1, i, line) for i, line in enumerate(lines, 1)], "file_id bigint, line_no bigint, line string")
    headers, records = parse_files(files, rows)
    assert headers.first()["numeric"] == [True, True]
    assert sorted(r["values"] for r in records.collect()) == [["7", "1.5"], ["8", "2"]]
