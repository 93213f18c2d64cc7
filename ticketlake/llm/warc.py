"""WARC archives: a writer with one gzip member per record, and a sequential reader.

The reader takes an archive as a stream of bytes. It inflates one member at a time in
small steps, finds each record's end by its content length, and checks the digest of the payload
while it passes. Archives are files below a shared folder; tasks list only the
archives they finished, so a repeated task leaves no records twice.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.session import materialize, scratch_path

#: Payloads below this size are stored again rather than referred to.
SMALLEST_REVISIT = 1000
#: An archive is closed once it holds this many bytes.
ARCHIVE_BYTES = 128 << 20
STEP_BYTES = 1 << 18
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary, problem string"


def file_system(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a Hadoop-style path or URI, and the path within it."""
    path = re.sub(r"^file:/+", "/", path)
    return (pafs.LocalFileSystem(), path) if path.startswith("/") else pafs.FileSystem.from_uri(path)


def with_record_types(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) as page_id, url, payload, payload_digest, record_type and refers_to.

    Of equal payloads of at least ``SMALLEST_REVISIT`` bytes the one with the largest page_id is the response, and the
    others revisit it. Rows that repeat that id are all responses, and so are equal payloads without any id.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("payload_digest"))
    large = pages.filter(F.octet_length("payload") >= SMALLEST_REVISIT).groupBy("payload_digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
    joined = pages.join(large.filter("n > 1").drop("n"), "payload_digest", "left")
    again = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    return joined.select("page_id", "url", "payload", "payload_digest", F.when(again, "revisit").otherwise("response").alias("record_type"), F.when(again, F.col("original")).alias("refers_to"))


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, kind: str, refers_to: int | None, date: str) -> bytes:
    """One uncompressed record. A revisit has the response's headers but not its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if kind == "response" else http
    target = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or "about:blank")
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>", "WARC-Date": date, "WARC-Target-URI": target, "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if kind == "revisit":
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    return b"WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(spark: SparkSession, records: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``records`` (see ``with_record_types``) to new archives in ``folder``; returns (path, records). ``date`` is when they were captured."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = file_system(folder)
        files.create_dir(root, recursive=True)
        out, done, path, count, size = None, [], "", 0, 0
        for batch in batches:
            for page_id, url, payload, digest, kind, refers_to in zip(*(batch.column(i) for i in range(6)), strict=True):
                if out is None:
                    path, count, size = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = files.open_output_stream(file_system(path)[1], compression=None)
                packer = zlib.compressobj(3, zlib.DEFLATED, 31)
                record = record_bytes(page_id.as_py(), url.as_py(), payload.as_py(), digest.as_py(), kind.as_py(), refers_to.as_py(), date)
                member = packer.compress(record) + packer.flush()
                out.write(member)
                count, size = count + 1, size + len(member)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    done.append((path, count))
                    out = None
        if out is not None:
            out.close()
            done.append((path, count))
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())], names=["path", "records"])

    return materialize(spark, records.select("page_id", "url", "payload", "payload_digest", "record_type", "refers_to").mapInArrow(write, "path string, records long"), "archives")


class Member:
    """One gzip member of a stream, inflated as it is read."""

    def __init__(self, stream: BinaryIO, ahead: bytes) -> None:
        self.stream, self.packed, self.plain = stream, ahead, bytearray()
        self.inflater = zlib.decompressobj(31)

    def fill(self) -> bool:
        """Inflate another step; False at the end of the member."""
        if self.inflater.eof:
            return False
        self.packed = self.packed or self.stream.read(STEP_BYTES)
        if not self.packed:
            raise ValueError("the archive ends within a record")
        self.plain += self.inflater.decompress(self.packed, STEP_BYTES)
        self.packed = self.inflater.unused_data if self.inflater.eof else self.inflater.unconsumed_tail
        return True

    def head(self) -> bytes:
        """Everything up to the next empty line."""
        at = self.plain.find(b"\r\n\r\n")
        while at < 0:
            if not self.fill():
                raise ValueError("a record has no end of header")
            at = self.plain.find(b"\r\n\r\n")
        found = bytes(self.plain[:at])
        del self.plain[: at + 4]
        return found

    def take(self, length: int) -> Iterator[bytes]:
        """The next ``length`` bytes, in steps."""
        while length:
            if not self.plain and not self.fill():
                raise ValueError("a record is shorter than its content length")
            part = bytes(self.plain[:length])
            del self.plain[: len(part)]
            length -= len(part)
            yield part


def fields_of(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def page_of(reference: str | None) -> int | None:
    """The page id in a record id."""
    found = re.fullmatch(r"<urn:page:(-?[0-9]+)>", reference or "")
    return int(found[1]) if found else None


def read_records(stream: BinaryIO, with_payload: bool = True) -> Iterator[dict]:
    """The records of one archive, in order. A record that breaks off or is no gzip ends the archive with its ``problem``."""
    ahead = stream.read(STEP_BYTES)
    while ahead:
        record = dict.fromkeys(("page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload", "problem"))
        try:
            member = Member(stream, ahead)
            fields = fields_of(member.head())
            record |= {"page_id": page_of(fields.get("warc-record-id")), "url": fields.get("warc-target-uri"), "record_type": fields.get("warc-type"), "refers_to": page_of(fields.get("warc-refers-to"))}
            http = member.head()
            declared = int(fields_of(http)["content-length"])
            digest, parts, size = hashlib.sha1(), [], 0
            for part in member.take(int(fields["content-length"]) - len(http) - 4):
                digest.update(part)
                size += len(part)
                if with_payload:
                    parts.append(part)
            while member.fill():
                pass
            told = fields.get("warc-payload-digest", "").removeprefix("sha1:")
            record |= {"payload_bytes": declared, "payload_digest": told}
            if record["record_type"] == "response":
                record |= {"payload_bytes": size, "payload_digest": digest.hexdigest(), "payload": b"".join(parts) if with_payload else None}
                if told != digest.hexdigest() or size != declared:
                    record["problem"] = "the payload does not match its digest"
            if bytes(member.plain) != b"\r\n\r\n":
                record["problem"] = "the record is longer than its content length"
            ahead = member.packed or stream.read(STEP_BYTES)
        except (ValueError, KeyError, zlib.error) as error:
            record["problem"], ahead = f"unreadable: {error}", b""
        yield record


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """All records of the archives in ``path``, each archive read by one task from start to end."""
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()), ("problem", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, size = [], 0
                files, inner = file_system(path)
                with files.open_input_stream(inner, compression=None) as stream:
                    for record in read_records(stream, with_payload):
                        rows.append(record)
                        size += len(record["payload"] or b"") + 200
                        if size > 16 * STEP_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.select("path").mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page of ``pages`` to archives, read them back, and return what the records say."""
    records = with_record_types(spark.read.parquet(f"{folder}/pages.parquet"))
    archives = write_archives(spark, records, scratch_path(spark, "warc"))
    return read_archives(archives.repartition(max(archives.count(), 1)), with_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "problem")
