"""Conversion of legacy ARC web archives to WARC.

An ARC file opens with a ``filedesc`` record whose second line names the
format's version. Every record is one line of fields (five in version 1, ten
in version 2), then as many bytes as its last field declares, then a line end.
WARC wants more than that holds: identifiers, ISO times, record types and
digests are made from the record's address, place and content, so converting a
file again gives the same records. Payloads that several records share are
kept once; the others become revisits of it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.session import run_folder, ship_package, stored

#: Fields of a record's line by the version in the file's first record.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "type", "length"),
    b"2": ("url", "ip", "date", "type", "result", "checksum", "location", "offset", "filename", "length"),
}
#: Payloads below this many bytes are not worth a revisit.
REVISIT_BYTES = 1000
#: Records of a WARC file, at most.
FILE_RECORDS = 5000

RECORDS = (
    "record_id string, uri string, date string, ip string, kind string, content_type string, "
    "head binary, payload binary, digest string, truncated boolean"
)
ARCHIVED = (
    "record_id string, kind string, uri string, date string, digest string, payload_bytes bigint, refers_to string, refers_to_uri string"
)
#: Bytes of payload that are handed to Spark at a time, about.
BATCH_BYTES = 8 << 20
#: The empty line that ends an HTTP head; old servers and crawlers left out carriage returns.
_HEAD_END = re.compile(rb"\r?\n\r?\n")
_REVISIT = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def digest(payload: bytes) -> str:
    """SHA-1 as WARC files write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def iso_time(date: str) -> str:
    """``2001-02-03T04:05:06Z`` from the 14 digits of an ARC date; missing last digits count as the earliest time."""
    digits = date if date.isdigit() else ""
    full = digits + "00000101000000"[len(digits) :] if len(digits) < 14 else digits[:14]
    return f"{full[:4]}-{full[4:6]}-{full[6:8]}T{full[8:10]}:{full[10:12]}:{full[12:]}Z"


def http_parts(block: bytes) -> tuple[bytes, bytes]:
    """The HTTP head with the empty line that ends it, and the payload. Without such a line all is head."""
    end = _HEAD_END.search(block)
    at = end.end() if end else len(block)
    return block[:at], block[at:]


def arc_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes, bool]]:
    """Place, fields and bytes of every record but the file's first, and whether the file ends within it."""
    if content[:2] == b"\x1f\x8b":
        try:
            content = gzip.decompress(content)
        except (EOFError, OSError, zlib.error) as error:
            raise ValueError(f"broken compression: {error}") from error
    at, fields = 0, ()
    while at < len(content):
        if content[at : at + 1] in (b"\n", b"\r"):
            at += 1
            continue
        end = content.find(b"\n", at)
        end = len(content) if end < 0 else end
        line = content[at:end].rstrip(b"\r")
        if not fields:
            version = content[end + 1 : end + 40].split(b"\n")[0].split(b" ")[0]
            if not line.startswith(b"filedesc:") or version not in ARC_FIELDS:
                raise ValueError(f"not an ARC file of version 1 or 2: {line[:80]!r}")
            names = ARC_FIELDS[b"1"] if line.count(b" ") < len(ARC_FIELDS[b"2"]) - 1 else ARC_FIELDS[b"2"]
        else:
            names = fields
        values = line.rsplit(b" ", len(names) - 1)  # an address may hold spaces
        if len(values) != len(names) or not values[-1].isdigit():
            raise ValueError(f"broken record line at byte {at}: {line[:80]!r}")
        length = int(values[-1])
        block = content[end + 1 : end + 1 + length]
        if fields:
            yield at, {n: v.decode("utf-8", "replace") for n, v in zip(names, values)}, block, len(block) < length
        fields = fields or ARC_FIELDS[version]
        at = end + 1 + length


def convert_arc(files: DataFrame) -> DataFrame:
    """The WARC records of ARC files, a row each.

    ``files`` has ``path`` and ``content``, as Spark's binary file source
    gives them; plain and gzipped content is taken, and NULL or empty content
    has no records. A web page's HTTP head is split from its payload and makes
    it a ``response``; what has no head is a ``resource``. A file that is
    broken gives the records before the break and one of kind ``metadata``,
    whose address is the file's path and whose payload says what is wrong.
    """
    kinds = {"binary": pa.binary(), "boolean": pa.bool_(), "string": pa.string()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in RECORDS.split(", "))])

    def record(path: str, at: object, fields: dict[str, str], block: bytes, truncated: bool) -> dict:
        web = block.startswith(b"HTTP/")
        head, payload = http_parts(block) if web else (b"", block)
        name = uuid.uuid5(uuid.NAMESPACE_URL, f"{path} {at} {fields['url']} {fields['date']}")
        return {
            "record_id": f"<urn:uuid:{name}>",
            "uri": fields["url"],
            "date": iso_time(fields["date"]),
            "ip": fields["ip"],
            "kind": "response" if web else fields.get("kind", "resource"),
            "content_type": "application/http;msgtype=response" if web else fields["type"],
            "head": head,
            "payload": payload,
            "digest": digest(payload),
            "truncated": truncated,
        }

    def converted(path: str, content: bytes) -> Iterator[dict]:
        try:
            for at, fields, block, truncated in arc_records(content):
                yield record(path, at, fields, block, truncated)
        except ValueError as error:
            about = {"url": path, "ip": None, "date": "", "type": "text/plain", "kind": "metadata"}
            yield record(path, "broken", about, str(error).encode(), False)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows, size = [], 0
                for row in converted(path.as_py() or "", content.as_py() or b""):
                    rows.append(row)
                    size += len(row["payload"])
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    ship_package(files.sparkSession)
    return files.select("path", "content").mapInArrow(run, RECORDS)


def mark_revisits(records: DataFrame, newest: Column, least_bytes: int = REVISIT_BYTES) -> DataFrame:
    """``records`` with ``refers_to``, ``refers_to_uri`` and ``refers_to_date`` where another has the same payload.

    Of equal payloads of ``least_bytes`` or more, the record with the greatest
    ``newest`` stays as it is and the others, which refer to it, are revisits.
    """
    same = records.where(F.octet_length("payload") >= least_bytes).groupBy(F.col("digest").alias("_digest"))
    kept = same.agg(F.max(F.struct(newest.alias("newest"), "record_id", "uri", "date")).alias("_kept"), F.count("*").alias("_times"))
    kept = stored(kept.where(F.col("_times") > 1), f"{run_folder(records.sparkSession, 'archives')}/kept")
    joined = records.join(kept, F.col("digest") == F.col("_digest"), "left")
    other = F.col("_kept.record_id") != F.col("record_id")
    return joined.select(
        *records.columns,
        F.when(other, F.col("_kept.record_id")).alias("refers_to"),
        F.when(other, F.col("_kept.uri")).alias("refers_to_uri"),
        F.when(other, F.col("_kept.date")).alias("refers_to_date"),
    )


def _warc(row: dict) -> bytes:
    """One record's bytes."""
    revisit = row["refers_to"] is not None
    block = row["head"] if revisit else row["head"] + row["payload"]
    fields = {
        "WARC-Type": "revisit" if revisit else row["kind"],
        "WARC-Record-ID": row["record_id"],
        "WARC-Target-URI": row["uri"],
        "WARC-Date": row["date"],
        "WARC-IP-Address": row["ip"],
        "WARC-Payload-Digest": row["digest"],
        "WARC-Truncated": "unspecified" if row["truncated"] else None,
        "WARC-Profile": _REVISIT if revisit else None,
        "WARC-Refers-To": row["refers_to"],
        "WARC-Refers-To-Target-URI": row["refers_to_uri"],
        "WARC-Refers-To-Date": row["refers_to_date"],
        "X-Payload-Length": len(row["payload"]),
        "Content-Type": row["content_type"],
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.0\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_warc(records: DataFrame, folder: str) -> None:
    """Write marked records to gzipped WARC files in the new ``folder``.

    Spark's text writer puts them down, a record for a line: its line end is
    the last byte of the record. So files are committed as any Spark output,
    wherever the folder is.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                lines = [_warc(row)[:-1] for row in batch.slice(at, 256).to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(lines, pa.binary())], ["value"])

    lines = records.mapInArrow(run, "value binary").select(F.col("value").cast("string"))
    lines.write.option("compression", "gzip").option("lineSep", "\n").option("maxRecordsPerFile", FILE_RECORDS).text(folder)


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields and block of every record of a gzipped WARC file."""
    with gzip.GzipFile(fileobj=io.BytesIO(content)) as file:
        while line := file.readline():
            if not line.startswith(b"WARC/"):
                raise ValueError(f"not the start of a record: {line[:80]!r}")
            fields = {}
            while (line := file.readline()) not in (b"\r\n", b""):
                name, _, value = line.decode().partition(": ")
                fields[name] = value.removesuffix("\r\n")
            yield fields, file.read(int(fields["Content-Length"]))
            file.read(4)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """What the WARC files of a folder hold, a row for each record.

    ``payload_bytes`` and ``digest`` are those of the whole payload, also for
    a revisit. A record whose payload doesn't have its digest is an error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for fields, block in warc_records(content.as_py()):
                    payload = http_parts(block)[1] if fields["Content-Type"].startswith("application/http") else block
                    if fields["WARC-Type"] != "revisit" and digest(payload) != fields["WARC-Payload-Digest"]:
                        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
                    rows.append(
                        {
                            "record_id": fields["WARC-Record-ID"],
                            "kind": fields["WARC-Type"],
                            "uri": fields["WARC-Target-URI"],
                            "date": fields["WARC-Date"],
                            "digest": base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex(),
                            "payload_bytes": int(fields["X-Payload-Length"]) if fields["WARC-Type"] == "revisit" else len(payload),
                            "refers_to": fields.get("WARC-Refers-To"),
                            "refers_to_uri": fields.get("WARC-Refers-To-Target-URI"),
                        }
                    )
                schema = pa.schema([(n, pa.int64() if t == "bigint" else pa.string()) for n, t in (c.split() for c in ARCHIVED.split(", "))])
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("content").mapInArrow(run, ARCHIVED)
