"""Web archives: written, normalised to one gzip member a record, and read."""

from __future__ import annotations

import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewpay.llm.tables import written
from crewpay.session import work_dir

# Shorter payloads are stored again rather than revisited.
LEAST_REVISITED = 1000
RECORDS_PER_FILE = 20_000
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _named(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))


def _lines(*fields: tuple[str, Column]) -> Column:
    """Header lines, without those whose value is null, and the empty line."""
    lines = [F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit("")) for name, value in fields]
    return F.concat(*lines, F.lit("\r\n"))


def records(pages: DataFrame, date: str) -> DataFrame:
    """One WARC record (``record``) for each row of ``pages(page_id, url, html)``.

    Of equal payloads of LEAST_REVISITED bytes or more, the page with the
    largest id is a response and the others revisit it. A null page is empty; a
    null address is replaced by the page's own name.
    """
    body = F.coalesce("html", F.lit(""))
    full = pages.select("page_id", "url", body.alias("body")).withColumns(
        {"size": F.octet_length("body"), "digest": F.sha1("body")}
    )
    equal = (
        full.where(F.col("size") >= LEAST_REVISITED)
        .groupBy("digest")
        .agg(F.max("page_id").alias("kept"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    joined = full.join(written(equal, "equal"), "digest", "left")
    again = F.coalesce(F.col("kept") != F.col("page_id"), F.lit(False))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\n"),
        _lines(("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", F.col("size").cast("string"))),
    )
    block = F.when(again, http).otherwise(F.concat(http, F.col("body")))
    address = F.regexp_replace(F.coalesce("url", F.concat(F.lit("urn:page:"), F.col("page_id"))), r"[\x00-\x20]", "%20")
    head = _lines(
        ("WARC-Type", F.when(again, F.lit("revisit")).otherwise(F.lit("response"))),
        ("WARC-Record-ID", _named(F.col("page_id"))),
        ("WARC-Target-URI", address),
        ("WARC-Date", F.lit(date)),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        ("WARC-Refers-To", F.when(again, _named(F.col("kept")))),
        ("WARC-Profile", F.when(again, F.lit(_REVISIT))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length("block").cast("string")),
    )
    return joined.withColumn("block", block).select(
        F.concat(F.lit("WARC/1.1\r\n"), head, F.col("block"), F.lit("\r\n\r\n")).alias("record")
    )


def write_archives(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z") -> None:
    """Writes ``pages`` as WARC files, each one gzip stream from end to end."""
    # The writer ends every row with a line feed: the last byte of a record.
    text = records(pages, date).select(F.expr("substring(record, 1, length(record) - 1)"))
    text.write.option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """The fields, the head as it stands and the block of each WARC record."""
    while line := stream.readline():
        if not line.strip():
            continue
        head = [line]
        while (line := stream.readline()).strip():
            head.append(line)
        pairs = (field.decode("utf-8", "replace").partition(":") for field in head[1:])
        fields = {name.strip().lower(): value.strip() for name, _, value in pairs}
        yield fields, b"".join(head), stream.read(int(fields["content-length"]))


def _normalised(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for file in files:
        for path, content in zip(file.path, file.content, strict=True):
            out, index = io.BytesIO(), []
            for fields, head, block in read_records(gzip.GzipFile(fileobj=io.BytesIO(content))):
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                member = packer.compress(head + b"\r\n" + block + b"\r\n\r\n") + packer.flush()
                index.append((fields["warc-record-id"], out.tell(), len(member)))
                out.write(member)
            name = path.rsplit("/", 1)[-1].split(".")[0]
            if index:
                yield pd.DataFrame({"archive": [name], "content": [out.getvalue()], "records": [index]})


def normalise_archives(spark: SparkSession, source: str, path: str) -> None:
    """Rewrites every gzipped WARC file under ``source`` with each record as a
    gzip member of its own, to ``path``/archives, and where each record lies
    (``archive``, ``record_id``, ``offset``, ``length``) to ``path``/index.

    A file is inflated once, as a stream; a task holds one compressed file.
    """
    files = spark.read.format("binaryFile").load(source).select("path", "content")
    done = written(
        files.mapInPandas(
            _normalised,
            "archive string, content binary, records array<struct<record_id string, offset long, length long>>",
        ),
        "normalised",
    )
    # A row ends with a zero byte, which gzip allows as padding after a member.
    content = done.select("archive", F.col("content").cast("string"))
    content.write.partitionBy("archive").option("lineSep", "\0").text(f"{path}/archives")
    done.select("archive", F.inline("records")).write.parquet(f"{path}/index")


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _read(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for file in files:
        for content in file.content:
            rows = []
            for fields, _, block in read_records(gzip.GzipFile(fileobj=io.BytesIO(content))):
                http, _, body = block.partition(b"\r\n\r\n")
                kind, size = fields["warc-type"], int(http.rpartition(b"Content-Length:")[2])
                digest = fields["warc-payload-digest"].removeprefix("sha1:")
                if kind == "response":
                    size, digest = len(body), hashlib.sha1(body).hexdigest()
                rows.append((_page(fields["warc-record-id"]), size, digest, kind, _page(fields.get("warc-refers-to"))))
            out = pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
            yield out.astype({"page_id": "Int64", "refers_to": "Int64"})


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """A row for each record under ``path``: ``page_id``, ``payload_bytes`` and
    ``payload_digest`` of the full payload, ``record_type`` and ``refers_to``
    (the page that a revisit repeats)."""
    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(
        _read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    )


def archived(pages: DataFrame) -> DataFrame:
    """Writes ``pages`` to archives, normalises them and reads them back."""
    spark, path = pages.sparkSession, work_dir(pages.sparkSession, "warc")
    write_archives(pages, f"{path}/plain")
    normalise_archives(spark, f"{path}/plain", path)
    return read_archives(spark, f"{path}/archives")
