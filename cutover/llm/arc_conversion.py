"""Conversion of legacy ARC web archives to WARC.

An ARC archive opens with a version block, whose text names the fields of all
header lines after it; each record is a header line and as many bytes as it
declares. Conversion gives each record what WARC asks for beyond that: an
identifier, an ISO timestamp, a type and digests. Records with equal payloads
are stored once: the first is the response, the others revisit it.

Archives may be compressed, as one gzip member or one for each record. A damaged
record is set aside with its reason, and reading goes on at the next header line.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.llm.common import BATCH_BYTES, batch_of, bound_batches, read_files, write_files

#: Bytes of records, before compression, after which a task begins another archive.
ARCHIVE_BYTES = 32 << 20
#: Bytes of a compressed archive that are unpacked at a time.
UNPACKED_AT_ONCE = 16 << 10
GZIP = b"\x1f\x8b\x08"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: Fields of an ARC header line by the version that the version block states.
ARC_FIELDS = {
    "1": ("URL", "IP-address", "Archive-date", "Content-type", "Archive-length"),
    "2": ("URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum", "Location", "Offset", "Filename", "Archive-length"),
}


class ArcRecord(NamedTuple):
    url: str
    address: str
    date: str
    kind: str
    content: bytes


class Damage(NamedTuple):
    """A place in an archive (in bytes, after unpacking) where no record can be read."""

    at: int
    reason: str


def unpack(data: bytes) -> tuple[bytes, str | None]:
    """An archive's bytes, decompressed if need be, and what is wrong with the compression.

    Of a damaged member only what comes before the damage is left; later members are whole.
    """
    if not data.startswith(GZIP):
        return data, None
    parts, wrong, begin = [], None, 0
    while 0 <= begin < len(data):
        member, at = zlib.decompressobj(31), begin
        try:
            while not member.eof and at < len(data):
                piece = data[at : at + UNPACKED_AT_ONCE]
                parts.append(member.decompress(piece))
                at += len(piece) - len(member.unused_data)
            if not member.eof:
                wrong = wrong or "the last gzip member is cut off"
            begin = at
        except zlib.error as error:
            wrong = wrong or f"damaged gzip member: {error}"
            begin = data.find(GZIP, begin + 1)
    return b"".join(parts), wrong


def _header(data: bytes, at: int, names: tuple[str, ...]) -> tuple[list[str], int] | None:
    """The fields of the header line at a place and where its content begins; None if
    there is no such line or the archive ends before its content does.

    A field may hold spaces in its URL only, so lines are read from their end.
    """
    end = data.find(b"\n", at)
    parts = data[at : max(end, at)].decode("utf-8", "replace").rstrip("\r").rsplit(" ", len(names) - 1)
    fits = len(parts) == len(names) and parts[-1].isdecimal() and ":" in parts[0] and timestamp(parts[2])
    return (parts, end + 1) if fits and end + 1 + int(parts[-1]) <= len(data) else None


def scan_arc(data: bytes) -> Iterator[ArcRecord | Damage]:
    """The records of an ARC archive after its version block, and the damaged places between them."""
    data, wrong = unpack(data)
    at, fields, damaged = 0, ARC_FIELDS["1"], False
    while at < len(data):
        if data[at : at + 1] in b"\r\n":
            at += 1
            continue
        version_block = data.startswith(b"filedesc:", at)
        found = _header(data, at, ARC_FIELDS["1"] if version_block else fields)
        if not found:
            if not damaged:
                yield Damage(at, f"not an ARC record: {data[at : at + 100]!r}")
            damaged = True
            at = data.find(b"\n", at) + 1 or len(data)
            continue
        parts, start = found
        damaged = False
        content = data[start : start + int(parts[-1])]
        at = start + len(content)
        if not version_block:
            yield ArcRecord(*parts[:4], content)
        elif (version := content.split(b" ", 1)[0].decode("ascii", "replace")) in ARC_FIELDS:
            fields = ARC_FIELDS[version]
        else:
            yield Damage(start, f"unknown ARC version {version!r}")
            return
    if wrong:
        yield Damage(len(data), wrong)


def read_arc(data: bytes) -> Iterator[ArcRecord]:
    """The records of a sound ARC archive; raises ValueError at the first damaged place."""
    for record in scan_arc(data):
        if isinstance(record, Damage):
            raise ValueError(f"{record.reason} at byte {record.at}")
        yield record


def split_response(content: bytes) -> tuple[bytes, bytes]:
    """The HTTP head of a record's content, with the empty line after it, and its payload."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    head, line, payload = content.partition(b"\r\n\r\n")
    return (head + line, payload) if line else (content, b"")


def digest(data: bytes) -> str:
    """The SHA-1 of some bytes in upper-case base 32."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(url: str, date: str, source: str) -> str:
    """An identifier that another conversion of the same record gives again."""
    return f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {date} {url}')}"


def timestamp(date: str) -> str | None:
    """An ARC date (yyyyMMddHHmmss, or less of it) as WARC writes it; None if there is no such date."""
    digits = date + "00000101000000"[len(date) :]
    try:
        return datetime.strptime(digits, "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return None


def warc_record(record: ArcRecord, source: tuple[int, int], first: tuple[int, int]) -> bytes:
    """A WARC record of an ARC record. ``source`` is its archive and its position
    there, from 0. If ``first`` is another place, the record there has the same
    payload and this is a revisit."""
    head, payload = split_response(record.content)
    revisit = first != source
    block = head if revisit else record.content
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Target-URI": record.url,
        "WARC-Date": timestamp(record.date),
        "WARC-Record-ID": f"<{record_id(record.url, record.date, '{}/{}'.format(*source))}>",
        "WARC-IP-Address": record.address,
        "WARC-Payload-Digest": "sha1:" + digest(payload),
        "WARC-Block-Digest": "sha1:" + digest(block),
        "Content-Type": "application/http;msgtype=response" if head else record.kind,
        "Content-Length": str(len(block)),
        "X-Source-Archive": str(source[0]),
        "X-Source-Position": str(source[1]),
        "X-Payload-Length": str(len(payload)),
    }
    if revisit:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "X-Refers-To-Archive": str(first[0]), "X-Refers-To-Position": str(first[1])}
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def read_warc(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and block of each record of a compressed WARC archive."""
    with gzip.open(io.BytesIO(data)) as records:
        while records.readline():  # the version line of the next record
            lines = iter(records.readline, b"\r\n")
            fields = dict(line.decode().rstrip("\r\n").split(": ", 1) for line in lines)
            yield fields, records.read(int(fields["Content-Length"]))
            records.read(4)


def convert_archives(archives: DataFrame, path: str) -> None:
    """Writes the records of ARC ``archives`` as compressed WARC files under ``path``.

    ``archives`` has archive_id, an integer, and content, the archive's bytes. Of
    records with equal payloads, also empty ones, the first by archive_id and
    position in the archive becomes the response. Null contents are left out, and so
    are damaged records; ``damaged_records`` lists those.
    """
    bound_batches(archives.sparkSession)
    place = pa.schema([("archive_id", pa.int64()), ("position", pa.int64()), ("digest", pa.string())])
    fields = [pa.field(n, pa.binary() if n == "content" else pa.string()) for n in ArcRecord._fields]

    def split(whole: bool) -> DataFrame:
        """A row for each record: its place and payload digest, and if ``whole`` its fields."""
        schema = pa.schema([*place, *fields]) if whole else place

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows, size = [], 0
            for batch in batches:
                for source, content in zip(*(c.to_pylist() for c in batch.columns)):
                    for position, record in enumerate(r for r in scan_arc(content) if isinstance(r, ArcRecord)):
                        row = (source, position, digest(split_response(record.content)[1]))
                        rows.append(row + record if whole else row)
                        size += len(record.content) if whole else 100
                        if size > BATCH_BYTES:
                            yield batch_of(zip(*rows), schema)
                            rows, size = [], 0
            if rows:
                yield batch_of(zip(*rows), schema)

        names = "archive_id long, position long, digest string"
        return given.mapInArrow(run, names + ", url string, address string, date string, kind string, content binary" * whole)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("content", pa.binary())])
        # An empty member ends each file, so that its last byte is zero.
        members, size, last = [], 0, _member(b"")
        for batch in batches:
            for *places, url, address, date, kind, content in zip(*(c.to_pylist() for c in batch.columns)):
                record = warc_record(ArcRecord(url, address, date, kind, content), tuple(places[:2]), tuple(places[2:]))
                members.append(_member(record))
                size += len(record)
                if size > ARCHIVE_BYTES:
                    yield batch_of(([b"".join([*members, last])],), schema)
                    members, size = [], 0
        if members:
            yield batch_of(([b"".join([*members, last])],), schema)

    given = archives.where("content IS NOT NULL AND archive_id IS NOT NULL").select(F.col("archive_id").cast("long"), "content")
    first = split(False).groupBy("digest").agg(F.min(F.struct("archive_id", "position")).alias("first"))
    places = ("archive_id", "position", F.col("first.archive_id").alias("first_archive"), F.col("first.position").alias("first_position"))
    joined = split(True).join(first, "digest").select(*places, *ArcRecord._fields)
    write_files(joined.mapInArrow(write, "content binary"), "content", path)


def damaged_records(archives: DataFrame) -> DataFrame:
    """What ``convert_archives`` has to leave out of ``archives``: archive_id, at (bytes
    before it in the archive, after unpacking) and reason."""
    bound_batches(archives.sparkSession)
    schema = pa.schema([("archive_id", pa.int64()), ("at", pa.int64()), ("reason", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sources = zip(*(c.to_pylist() for c in batch.columns))
            rows = [(source, *r) for source, content in sources for r in scan_arc(content) if isinstance(r, Damage)]
            if rows:
                yield batch_of(zip(*rows), schema)

    given = archives.where("content IS NOT NULL AND archive_id IS NOT NULL").select(F.col("archive_id").cast("long"), "content")
    return given.mapInArrow(run, "archive_id long, at long, reason string")


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of WARC files under ``path``: archive_id, position (in the
    archive, from 0), url, date, payload_bytes, payload_digest, record_type,
    refers_to and refers_to_position (the archive_id and position of the response
    that a revisit has its payload from)."""
    bound_batches(spark)
    columns = {
        "archive_id": ("X-Source-Archive", int), "position": ("X-Source-Position", int), "url": ("WARC-Target-URI", str), "date": ("WARC-Date", str),
        "payload_bytes": ("X-Payload-Length", int), "payload_digest": ("WARC-Payload-Digest", lambda d: d.removeprefix("sha1:")),
        "record_type": ("WARC-Type", str), "refers_to": ("X-Refers-To-Archive", int), "refers_to_position": ("X-Refers-To-Position", int),
    }
    whole = ("archive_id", "position", "payload_bytes", "refers_to", "refers_to_position")
    schema = pa.schema([(c, pa.int64() if c in whole else pa.string()) for c in columns])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                rows = []
                for fields, block in read_warc(data.as_py()):
                    if fields["WARC-Block-Digest"] != "sha1:" + digest(block):
                        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
                    rows.append([make(fields[name]) if name in fields else None for name, make in columns.values()])
                if rows:
                    yield batch_of(zip(*rows), schema)

    names = ", ".join(f"{c} {'long' if c in whole else 'string'}" for c in columns)
    return read_files(spark, path).select("content").mapInArrow(read, names)
