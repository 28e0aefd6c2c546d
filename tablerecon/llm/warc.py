"""Write web pages as WARC archives and read such archives back in parallel.

Archives are plain WARC/1.0 files. Pages with equal payloads of some length are
written once, as a response; the others become revisit records without a body.

Reading splits archives wherever the record magic stands, which may also be
inside a payload. So each task only emits candidates: a position and, from its
header's Content-Length, the position of the record that would follow. Pointer
jumping from the start of each file then finds the candidates that the chain of
records really reaches. All others are part of a payload and are put back there.

The candidates of one archive meet in one task, as a few numbers each; archives
are files of limited size (the writer's is ``rows_per_file`` records).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerecon.llm.stored import numbered, stored

MAGIC = "WARC/1.0\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
#: Bytes that follow every record.
CLOSE = "\r\n\r\n"


def _line(name: str, value: Column | str) -> Column:
    """A header line, or nothing where the value is null."""
    value = F.lit(value) if isinstance(value, str) else value
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def _record_id(page: Column | str, row: Column | str) -> Column:
    """The page's id, and the row's number, since ids may be null or repeated."""
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(":"), row, F.lit(">"))


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    date: str = "2024-01-01T00:00:00Z",
    shared_from: int = 100,
    rows_per_file: int = 100_000,
    compression: str = "gzip",
) -> None:
    """Write one record for each page into the new folder ``path``.

    With gzip a file is read by one task; ``compression`` none lets several share it.

    Of equal payloads of at least ``shared_from`` bytes, the page with the
    smallest id is the response that the others refer to. Null html is an empty
    payload; a null url leaves the target header out. Ids may be null (which
    counts as the largest) or repeated: each row is a record of its own, and of
    rows with one id and payload, one is the response.
    """
    given = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    rows = numbered(given, "warc-pages").select(
        "row",
        "doc.id",
        F.regexp_replace("doc.url", r"[\r\n]+", "").alias("url"),
        F.coalesce("doc.html", F.lit("")).alias("html"),
    )
    digest, long_enough = F.sha2("html", 256), F.octet_length("html") >= shared_from
    least = F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first")
    first = rows.where(long_enough).groupBy(digest.alias("same")).agg(least, F.count("*").alias("n")).where("n > 1")
    listed = rows.where(long_enough).select("row", digest.alias("same")).join(first, "same").where("row <> first.row").select("row", "first")
    revisit = F.col("first").isNotNull()
    body = F.concat(F.lit(HTTP), F.when(revisit, "").otherwise(F.col("html")))
    record = F.concat(
        F.lit(MAGIC),
        _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", _record_id("id", "row")),
        _line("WARC-Date", date),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), digest)),
        _line("WARC-Refers-To", _record_id("first.id", "first.row")),
        _line("WARC-Profile", F.when(revisit, PROFILE)),
        _line("Content-Type", "application/http; msgtype=response"),
        _line("Content-Length", F.octet_length(body).cast("string")),
        F.lit("\r\n"),
        body,
        F.lit(CLOSE[:-1]),  # the writer ends each row with the last line feed
    )
    rows.join(listed, "row", "left").select(record).write.option("maxRecordsPerFile", rows_per_file).text(path, compression=compression)


def _candidates(spark: SparkSession, path: str) -> DataFrame:
    """What stands between two magics, in file order within each block of a file."""
    text = spark.read.option("lineSep", MAGIC).text(path)
    return text.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value"),
    )


def _reached(rows: pd.DataFrame) -> pd.DataFrame:
    """For each candidate of a file, the start of the record that it belongs to."""
    rows = rows.sort_values(["block", "row"], ignore_index=True)
    at = np.concatenate([[0], np.cumsum(rows["bytes"].to_numpy() + len(MAGIC))])
    size = rows["record_bytes"].to_numpy()
    after = at[:-1] + size + len(MAGIC)
    following = np.searchsorted(at, after)
    end = len(rows)
    good = (size > 0) & (after <= at[-1]) & (at[np.minimum(following, end)] == after)
    jump = np.append(np.where(good, following, end), end)
    reach = np.zeros(end + 1, bool)
    reach[1 if end > 1 else end] = True  # the file begins with a magic
    while True:
        grown = reach.copy()
        grown[jump[reach]] = True
        if (grown == reach).all():
            break
        reach, jump = grown, jump[jump]
    start = np.maximum.accumulate(np.where(reach[:-1], np.arange(end), -1))
    rows["start"] = np.where(start < 0, -1, at[start])
    rows["at"] = at[:-1]
    rows["pieces"] = rows.groupby("start")["at"].transform("size")
    return rows[rows["start"] >= 0][["file", "start", "at", "pieces", "whole"]]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in a folder.

    Returns record_id, type, refers_to, target, payload_digest (of the payload
    as read; for a revisit, of the payload it refers to) and payload_bytes.
    """
    header = F.substring_index("value", "\r\n\r\n", 1)
    length = F.regexp_extract(header, r"(?im)^Content-Length: *(\d+)", 1).try_cast("long")
    record_bytes = F.octet_length(header) + len(CLOSE) + length + len(CLOSE)
    scanned = _candidates(spark, path).withColumn("bytes", F.octet_length("value").cast("long"))
    candidates = stored(
        scanned.select(
            "file", "block", "row", "bytes", F.coalesce(record_bytes, F.lit(0)).alias("record_bytes"), F.sha2("value", 256).alias("whole"), *_fields("value")
        ),
        "warc-candidates",
    )
    narrow = candidates.select("file", "block", "row", "bytes", "record_bytes", "whole")
    kinds = "file string, start long, at long, pieces long, whole string"
    chain = stored(narrow.groupBy("file").applyInPandas(_reached, kinds), "warc-chain")

    # Records in one piece have been read in the scan; equal pieces are equal records.
    read = candidates.dropDuplicates(["whole"]).select("whole", "record")
    single = chain.where("pieces = 1").join(read, "whole").select("record.*")
    # Payloads with a magic inside: fetch their pieces by digest and join them again.
    torn = chain.where("pieces > 1")
    if torn.isEmpty():
        return single
    texts = scanned.select(F.sha2("value", 256).alias("whole"), "value").join(torn.select("whole").distinct(), "whole", "left_semi")
    pieces = F.array_sort(F.collect_list(F.struct("at", "value")))
    joined = torn.join(texts.dropDuplicates(["whole"]), "whole").groupBy("file", "start").agg(F.array_join(F.transform(pieces, lambda p: p["value"]), MAGIC).alias("value"))
    return single.unionByName(joined.select(*_fields("value")).select("record.*"))


def _fields(value: str) -> list[Column]:
    """One struct column, record, with what a record's text says."""
    header = F.substring_index(value, "\r\n\r\n", 1)
    field = lambda name: F.nullif(F.regexp_extract(header, rf"(?im)^{name}: *([^\r\n]*)", 1), F.lit(""))
    http = F.octet_length(F.substring_index(value, "\r\n\r\n", 2)) + len(CLOSE)
    payload = F.substring(F.col(value).cast("binary"), http + 1, F.octet_length(value) - http - len(CLOSE))
    revisit = field("WARC-Type") == "revisit"
    return [
        F.struct(
            field("WARC-Record-ID").alias("record_id"),
            field("WARC-Type").alias("type"),
            field("WARC-Refers-To").alias("refers_to"),
            field("WARC-Target-URI").alias("target"),
            F.when(revisit, F.substring_index(field("WARC-Payload-Digest"), ":", -1)).otherwise(F.sha2(payload, 256)).alias("payload_digest"),
            F.when(~revisit, F.octet_length(payload).cast("long")).alias("payload_bytes"),
        ).alias("record")
    ]


def pages_of(records: DataFrame) -> DataFrame:
    """One row for each page: page_id, payload_bytes, payload_digest, record_type, refers_to.

    A revisit takes its size from the response that it refers to.
    """
    page = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d*):\d+>$", 1).try_cast("long").alias("page_id" if name == "record_id" else name)
    listed = lambda rows: rows.select(page("record_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), page("refers_to"))
    responses = records.where("type = 'response'")
    sizes = responses.select(F.col("record_id").alias("refers_to"), "payload_bytes")
    revisits = records.where("type = 'revisit'").drop("payload_bytes").join(sizes, "refers_to")
    return listed(responses).unionByName(listed(revisits))
