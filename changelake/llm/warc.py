"""Convert legacy ARC web archives into WARC archives, and read those.

An ARC file opens with a version block that says which fields its record
headers have; every record is one header line and as many bytes as the line
declares.  The WARC record made from it gets an identifier, a timestamp, a
type and a payload digest.  A payload that occurs more than once is stored
once; the other records refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.session import checkpointed

#: Fields of a record's header line by the version in the file's first block.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "type", "length"),
    b"2": ("url", "ip", "date", "type", "status", "checksum", "location", "offset", "file", "length"),
}
#: HTTP header that carries the number by which records are told apart.
RECORD_HEADER = b"X-Record-Id"
#: Records in one archive file, at most.
FILE_RECORDS = 2000

_SEPARATOR = "\r\n\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "record_id long, url string, date string, http string, payload binary, payload_digest string"
_READ = "record_id long, record_type string, refers_to long, payload_digest string, payload_bytes long, date string, url string"


def arc_records(content: bytes) -> Iterator[dict]:
    """The records of one ARC file with their declared lengths honoured."""
    fields, at = None, 0
    while at < len(content):
        end = content.index(b"\n", at)
        line = content[at:end].split(b" ")
        size = int(line[-1])
        block = content[end + 1:end + 1 + size]
        at = end + 1 + size
        while content[at:at + 1] == b"\n":
            at += 1
        if fields is None:  # the version block describes the file, it is no page
            fields = ARC_FIELDS[block.split(b" ", 1)[0]]
            continue
        yield dict(zip(fields, line)) | {"block": block}


def http_headers(head: bytes) -> dict[bytes, bytes]:
    return {name.lower(): value.strip() for name, _, value in
            (line.partition(b":") for line in head.split(b"\r\n")[1:])}


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _converted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for archive in batch.column("content"):
            rows = []
            for record in arc_records(archive.as_py() or b""):
                head, _, payload = record["block"].partition(b"\r\n\r\n")
                number = http_headers(head).get(RECORD_HEADER.lower())
                date = record["date"].decode()
                rows.append((int(number) if number else None, record["url"].decode(),
                             f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z",
                             head.decode("utf-8", "replace"), payload, payload_digest(payload)))
            columns = zip(*rows) if rows else [[]] * 6
            kinds = (pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), k) for c, k in zip(columns, kinds)],
                ["record_id", "url", "date", "http", "payload", "payload_digest"])


def convert_archives(archives: DataFrame) -> DataFrame:
    """Turn ARC files (a column ``content``) into the texts of WARC records.

    Of records with equal payloads, that with the smallest number becomes the
    response and the others revisits of it, which hold the HTTP headers only.
    Returns one column ``record``.
    """
    records = archives.select("content").mapInArrow(_converted, _RECORD)
    slim = records.groupBy("payload_digest").agg(F.min("record_id").alias("first_id"), F.count("*").alias("n"))
    shared = checkpointed(slim.where("n > 1").drop("n"))
    joined = records.join(shared, "payload_digest", "left")
    revisit = F.coalesce(F.col("record_id") != F.col("first_id"), F.lit(False))
    name = lambda number: F.concat(F.lit("<urn:record:"), F.coalesce(number.cast("string"), F.lit("none")), F.lit(">"))
    size = (F.octet_length("http") + len(_SEPARATOR) + F.when(revisit, 0).otherwise(F.octet_length("payload")))
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"),
                         F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
                         F.concat(F.lit("WARC-Record-ID: "), name(F.col("record_id"))),
                         F.concat(F.lit("WARC-Date: "), "date"),
                         F.concat(F.lit("WARC-Target-URI: "), "url"),
                         F.concat(F.lit("WARC-Payload-Digest: sha1:"), "payload_digest"),
                         F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name(F.col("first_id")))),
                         F.when(revisit, F.lit(f"WARC-Profile: {_REVISIT}")),
                         F.lit("Content-Type: application/http; msgtype=response"),
                         F.concat(F.lit("Content-Length: "), size.cast("string")))
    body = F.when(revisit, F.lit(b"")).otherwise(F.col("payload")).cast("string")
    return joined.select(F.concat(header, F.lit(_SEPARATOR), "http", F.lit(_SEPARATOR), body).alias("record"))


def write_archives(records: DataFrame, folder: str) -> None:
    """Write WARC records to compressed files of at most ``FILE_RECORDS`` records."""
    (records.write.option("lineSep", _SEPARATOR).option("maxRecordsPerFile", FILE_RECORDS)
     .option("compression", "gzip").text(folder))


def _number(name: bytes | None) -> int | None:
    digits = (name or b"none").strip(b"<>").rpartition(b":")[2]
    return None if digits == b"none" else int(digits)


def warc_records(content: bytes) -> Iterator[tuple]:
    """What the headers of each record in a WARC file say, by declared lengths."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        fields = http_headers(content[at:end])
        at = end + 4 + int(fields[b"content-length"])
        block = content[end + 4:at]
        at += 4
        head, _, payload = block.partition(b"\r\n\r\n")
        kind = fields[b"warc-type"].decode()
        size = len(payload) if kind == "response" else int(http_headers(head)[b"content-length"])
        yield (_number(fields[b"warc-record-id"]), kind,
               _number(fields[b"warc-refers-to"]) if kind == "revisit" else None,
               fields[b"warc-payload-digest"].decode().removeprefix("sha1:"), size,
               fields[b"warc-date"].decode(), fields[b"warc-target-uri"].decode())


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string())
    names = [field.split()[0] for field in _READ.split(", ")]
    for batch in batches:
        for file in batch.column("content"):
            rows = list(warc_records(gzip.decompress(file.as_py())))
            columns = zip(*rows) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], names)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the compressed WARC files in a folder."""
    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(_read, _READ)
