"""Convert legacy ARC web archives to WARC, and read WARC archives back.

An ARC file starts with a version block whose last line names the fields of all header lines; records
follow, each as long as its header declares.  Their WARC counterparts get record ids derived from where
they were found, so that a repeated conversion gives the same ids.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.staging import stage

#: Payloads from this size on are stored once; further copies refer to the first.
LEAST_SHARED_BYTES = 100
#: Payload bytes of one archive file, on average.
FILE_BYTES = 32_000_000
#: Payload bytes handed to Spark at a time.
BATCH_BYTES = 8_000_000
#: Level of the archives' compression.  Higher ones take several times the CPU for files a tenth smaller.
GZIP_LEVEL = "BEST_SPEED"
REVISIT = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"

ARC_COLUMNS = "record_id string, uri string, date string, ip string, mime string, type string, headers binary, " \
              "payload binary, payload_bytes long, digest string"
WARC_COLUMNS = "record_id string, uri string, date string, type string, refers_to string, headers binary, " \
               "payload binary, payload_bytes long, digest string"


def _uncompressed(data: bytes) -> bytes:
    return gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    head, gap, payload = block.partition(b"\r\n\r\n")
    return head + gap, payload


def parse_arc(data: bytes, source: str) -> Iterator[tuple]:
    """Records of one uncompressed ARC file, as ARC_COLUMNS.  Both versions of the format are known by
    the field names they declare.  A record cut short by the file's end keeps what there is of it."""
    at, fields = 0, []
    while at < len(data):
        end = data.find(b"\n", at)
        end = len(data) if end < 0 else end
        line, begin = data[at:end].rstrip(b"\r"), at
        at = end + 1
        if not line:
            continue
        length = line.rpartition(b" ")[2]
        if not length.isdigit() or not fields and not line.startswith(b"filedesc:"):
            raise ValueError(f"no ARC header at byte {begin} of {source}")
        block = data[at:at + int(length)]
        at += int(length)
        if line.startswith(b"filedesc:"):
            fields = block.decode("latin-1").strip().splitlines()[1:2] and block.decode("latin-1").splitlines()[1].lower().split()
            continue
        # Only the address may hold blanks, and it comes first.
        values = dict(zip(fields, line.decode("utf-8", "replace").rsplit(" ", len(fields) - 1)))
        http = block.startswith(b"HTTP/")
        headers, payload = _split_http(block) if http else (b"", block)
        t = values["archive-date"].ljust(14, "0")
        yield (f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source}#{begin}')}", values["url"],
               f"{t[:4]}-{t[4:6]}-{t[6:8]}T{t[8:10]}:{t[10:12]}:{t[12:14]}Z", values["ip-address"], values["content-type"],
               "response" if http else "resource", headers, payload, len(payload), hashlib.sha256(payload).hexdigest())


def parse_warc(data: bytes, source: str) -> Iterator[tuple]:
    """Records of one uncompressed WARC file, as WARC_COLUMNS.  Raises where a payload doesn't match its digest."""
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        values = {k.lower(): v for k, _, v in (line.partition(": ") for line in lines)}
        begin, at = end + 4, end + 4 + int(values["content-length"])
        block, kind = data[begin:at], values["warc-type"]
        headers, payload = (b"", block) if kind == "resource" else _split_http(block)
        digest = values["warc-payload-digest"].removeprefix("sha256:")
        if kind != "revisit" and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"damaged payload at byte {begin} of {source}")
        yield (values["warc-record-id"].strip("<>"), values.get("warc-target-uri"), values.get("warc-date"), kind,
               values.get("warc-refers-to", "").strip("<>") or None, headers, payload,
               int(values["warc-payload-length"]), digest)


def _read(spark: SparkSession, path: str, parse, schema: str) -> DataFrame:
    """Records of all archives in a folder.  Files have a bounded size, so each is parsed in memory."""
    columns = [c.split()[0] for c in schema.split(", ")]

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for source, content in zip(batch["path"], batch["content"]):
                rows, held = [], 0
                for row in parse(_uncompressed(content), source):
                    rows.append(row)
                    held += len(row[columns.index("payload")])
                    if held >= BATCH_BYTES:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=columns)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInPandas(records, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, parse_arc, ARC_COLUMNS)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, parse_warc, WARC_COLUMNS)


def write_warc(records: DataFrame, path: str, order: Column) -> None:
    """Write records (ARC_COLUMNS) as compressed WARC files to a new folder.

    Of equal payloads, from LEAST_SHARED_BYTES on, the record that comes first by ``order`` (then by id)
    is stored whole; the others become revisit records that name it.  Records need an id of their own, headers,
    payload and digest; other null fields are left out of the record and read back as null.  Line breaks in an
    address, which would end its header line, are written as %0D and %0A.  No records give an empty folder.
    """
    records = records.withColumn("_order", order)
    key = F.struct(F.col("_order").isNull().alias("last"), "_order", "record_id")
    # Stored, so that the archives are parsed once for it and once to be converted.
    payloads = stage(records.groupBy("digest").agg(
        F.min(key)["record_id"].alias("first"), F.count(F.lit(1)).alias("copies"), F.max("payload_bytes").alias("size")), "payloads")
    first = payloads.where((F.col("copies") > 1) & (F.col("size") >= LEAST_SHARED_BYTES)).select("digest", "first")
    n, size = payloads.agg(F.sum("copies"), F.sum(F.col("copies") * F.col("size"))).first()
    n, size = n or 0, size or 0
    joined = records.join(first, "digest", "left")
    revisit = F.coalesce(F.col("first") != F.col("record_id"), F.lit(False))
    block = F.when(revisit, F.col("headers")).otherwise(F.concat("headers", "payload"))
    http = F.col("type") == "response"
    head = F.concat_ws(
        "\r\n", F.lit("WARC/1.0"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise(F.col("type"))),
        F.concat(F.lit("WARC-Record-ID: <"), "record_id", F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), F.replace(F.replace("uri", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))),
        F.concat(F.lit("WARC-Date: "), "date"),
        F.concat(F.lit("WARC-IP-Address: "), "ip"),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"),
        F.concat(F.lit("WARC-Payload-Length: "), "payload_bytes"),
        F.when(revisit, F.concat(F.lit(f"WARC-Profile: {REVISIT}\r\nWARC-Refers-To: <"), "first", F.lit(">"))),
        F.concat(F.lit("Content-Type: "), F.when(http, "application/http;msgtype=response").otherwise(F.col("mime"))),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)), F.lit("\r\n"))
    # Every WARC record ends with two line breaks, which is what the writer puts between rows.
    joined.select(F.concat(head.cast("binary"), block).cast("string").alias("value")).write \
        .option("lineSep", "\r\n\r\n").option("compression", "gzip").option("zlib.compress.level", GZIP_LEVEL) \
        .option("maxRecordsPerFile", max(1, FILE_BYTES * n // max(size, 1))).text(path)
