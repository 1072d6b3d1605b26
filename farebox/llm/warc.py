"""Write web captures to WARC archives and assemble them again from their records."""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.common import with_row_key

#: Payloads of at least so many bytes are stored once; later copies refer to it.
REVISIT_BYTES = 1000
CAPTURES_PER_FILE = 5000
END = "\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(kind: Column, record_id: Column, headers: list[Column], block: Column) -> Column:
    """One record without its closing line breaks; headers that are null are left out."""
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind), F.concat(F.lit("WARC-Record-ID: "), record_id),
                                *headers, F.concat(F.lit("Content-Length: "), F.octet_length(block))), F.lit(END), block)


def _id(kind: str, row: Column, digest: Column) -> Column:
    h = F.md5(F.concat_ws("|", F.lit(kind), row, digest))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(h, r"^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def write_captures(pages: DataFrame, path: str) -> None:
    """Write a request, a response or revisit, and a metadata record for every page to gzipped WARC files below ``path``.

    Of pages with equal payloads of ``REVISIT_BYTES`` or more, the one with the
    largest page_id is the response and the others revisit it. The text writer's
    line separator is what ends a WARC record, so any file system that Spark
    writes to will do. A null html is an empty payload.
    """
    body = F.coalesce("html", F.lit(""))
    keyed = with_row_key(pages.select("page_id", "url", "html"), "row").withColumns({"digest": F.sha1(body), "bytes": F.octet_length(body).cast("long")})
    stored = (keyed.where(F.col("bytes") >= REVISIT_BYTES).groupBy("digest")
              .agg(F.max(F.struct("page_id", "row")).alias("last"), F.count("*").alias("copies")).where("copies > 1")
              .select("digest", F.col("last.row").alias("stored_row")))
    captures = keyed.join(stored, "digest", "left")
    again = F.coalesce(F.col("stored_row") != F.col("row"), F.lit(False))
    main = _id("main", F.col("row"), F.col("digest"))
    header = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    common = [header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
              header("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", " "))]
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes").cast("string"), F.lit(END))
    target = F.coalesce(F.regexp_extract("url", r"^[a-zA-Z]+://[^/?#]*([^#\s]*)", 1), F.lit(""))
    host = F.coalesce(F.regexp_extract("url", r"^[a-zA-Z]+://([^/?#\s]*)", 1), F.lit(""))
    concurrent = header("WARC-Concurrent-To", main)
    records = F.concat_ws(
        END,
        _record(F.lit("request"), _id("request", F.col("row"), F.col("digest")), [*common, concurrent, F.lit("Content-Type: application/http;msgtype=request")],
                F.concat(F.lit("GET "), F.when(target.startswith("/"), target).otherwise(F.concat(F.lit("/"), target)), F.lit(" HTTP/1.1\r\nHost: "), host, F.lit(END))),
        _record(F.when(again, "revisit").otherwise("response"), main,
                [*common, header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
                 F.when(again, header("WARC-Refers-To", _id("main", F.col("stored_row"), F.col("digest")))),
                 F.when(again, F.lit(f"WARC-Profile: {_PROFILE}")), F.lit("Content-Type: application/http;msgtype=response")],
                F.when(again, http).otherwise(F.concat(http, body))),
        _record(F.lit("metadata"), _id("metadata", F.col("row"), F.col("digest")), [*common, concurrent, F.lit("Content-Type: application/warc-fields")],
                F.concat_ws("\r\n", header("page-id", F.col("page_id").cast("string")), F.lit("via: archive"))))
    (captures.select(records.alias("value")).write.option("lineSep", END).option("compression", "gzip")
     .option("maxRecordsPerFile", CAPTURES_PER_FILE).text(path))


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of an uncompressed archive."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue  # the empty lines between records
        headers: dict[str, str] = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, stream.read(int(headers.get("content-length") or 0))


def read_records(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """One row per record of the gzipped archives below ``path``.

    The payload's size and digest are taken from its bytes, for a revisit from its
    header. ``payloads`` adds the bytes themselves.
    """
    columns = ["record_id", "record_type", "concurrent_to", "refers_to", "url", "payload_digest", "payload_bytes", "fields", "payload"]
    schema = ("record_id string, record_type string, concurrent_to string, refers_to string, url string, payload_digest string,"
              " payload_bytes long, fields map<string,string>, payload binary")

    def row(h: dict[str, str], block: bytes) -> tuple:
        kind, digest, size, fields, payload = h.get("warc-type"), None, None, None, None
        if kind == "response":
            payload = block.partition(b"\r\n\r\n")[2]
            digest, size = hashlib.sha1(payload).hexdigest(), len(payload)
        elif kind == "revisit":
            digest = h.get("warc-payload-digest", "").removeprefix("sha1:")
        elif kind == "metadata":
            fields = {k.strip(): v.strip() for k, _, v in (x.partition(":") for x in block.decode("utf-8", "replace").split("\r\n")) if k}
        return (h.get("warc-record-id"), kind, h.get("warc-concurrent-to"), h.get("warc-refers-to"), h.get("warc-target-uri"),
                digest, size, fields, payload if payloads else None)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for content in b["content"]:
                rows = []
                with gzip.open(io.BytesIO(content)) as stream:
                    for record in parse_records(stream):
                        rows.append(row(*record))
                        if len(rows) == 1000:
                            yield pd.DataFrame(rows, columns=columns).astype({"payload_bytes": "Int64"})
                            rows = []
                yield pd.DataFrame(rows, columns=columns).astype({"payload_bytes": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInPandas(scan, schema)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture_id`` and the structs ``request``, ``response`` and ``metadata``.

    A request or metadata record names the response or revisit it belongs to in
    its concurrent-to identifier. A record that is missing leaves its struct null;
    records without an identifier can't be assigned and are left out.
    """
    record = F.struct("record_id", "record_type", "refers_to", "url", "payload_digest", "payload_bytes", "fields", "payload")
    of = lambda *kinds: F.first(F.when(F.col("record_type").isin(*kinds), record), ignorenulls=True)
    return (records.withColumn("capture_id", F.coalesce("concurrent_to", "record_id")).where("capture_id is not null").groupBy("capture_id")
            .agg(of("request").alias("request"), of("response", "revisit").alias("response"), of("metadata").alias("metadata")))
