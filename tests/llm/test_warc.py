"""Exact round trip of pages through archives, payloads with record magic inside included."""

import hashlib

import pytest

from tablerecon.llm.warc import MAGIC, pages_of, read_archives, write_archives


def fake_record(body):
    """Invented payload text that looks like a complete record."""
    return f"{MAGIC}WARC-Type: response\r\nWARC-Record-ID: <urn:page:999>\r\nContent-Length: {len(body)}\r\n\r\n{body}\r\n\r\n"


def want(pages):
    data = {k: (h or "").encode() for k, _, h in pages}
    out = {}
    for k, b in data.items():
        first = min(j for j, c in data.items() if c == b)
        again = len(b) >= 100 and first != k
        out[k] = (len(b), hashlib.sha256(b).hexdigest(), "revisit" if again else "response", first if again else None)
    return out


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_round_trip(spark, scratch, compression):
    shown = fake_record("HTTP/1.1 200 OK\r\n\r\ninner")
    htmls = [None, "", "a", "a", "é" * 50, "é" * 50, "é" * 49, "x\r\n\r\ny" * 40, MAGIC, MAGIC * 9, shown, "<p>" + shown * 3, shown + "tail", "z" * 300_000]
    pages = [(k, f"http://example.com/{k}\r\nWARC-Type: no" if k % 3 else None, h) for k, h in enumerate([*htmls, *htmls, "last"])]
    spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3).createOrReplaceTempView("pages_in")
    write_archives(spark.table("pages_in"), f"{scratch}/warc", rows_per_file=7, compression=compression)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("134217728", "5000"):  # whole files, then many blocks to a file
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            rows = pages_of(read_archives(spark, f"{scratch}/warc")).collect()
            assert len(rows) == len(pages)
            assert {r["page_id"]: tuple(r[c] for c in ("payload_bytes", "payload_digest", "record_type", "refers_to")) for r in rows} == want(pages)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_repeated_and_null_ids(spark, scratch):
    page = "p" * 200
    pages = [(5, "u", page), (5, "u", page), (5, "u", "q" * 150), (7, "u", page), (None, "u", page), (None, "u", "short"), (None, None, None)]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), f"{scratch}/odd")
    got = pages_of(read_archives(spark, f"{scratch}/odd")).select("page_id", "payload_bytes", "record_type", "refers_to").collect()
    want_rows = [(5, 200, "response", None), (5, 200, "revisit", 5), (5, 150, "response", None), (7, 200, "revisit", 5)]
    want_rows += [(None, 200, "revisit", 5), (None, 5, "response", None), (None, 0, "response", None)]
    assert sorted(map(tuple, got), key=repr) == sorted(want_rows, key=repr)


def test_empty_table(spark, scratch):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none")
    assert pages_of(read_archives(spark, f"{scratch}/none")).count() == 0
