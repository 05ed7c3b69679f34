"""Web pages in WARC archives that are packaged as ZIP files, written and read by Spark tasks.

An archive holds WARC records (each its own gzip member) in `archive/`, and in `indexes/` one
line of JSON per record with its place and length. Both are stored in the ZIP file without
further compression. So a reader needs the ZIP directory and the index only: any record
can then be fetched as a range of bytes, and many tasks can share one large archive.

A page whose payload another page has too is written as a revisit that refers to it.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.session import Scratch
from markbook.sources.tables import table_path

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
ARCHIVE_BYTES = 1 << 30
# Ranges of one archive that lie at most this far apart are read at once, up to so many bytes.
GAP, READ_BYTES = 1 << 16, 8 << 20
# Copies of the table of repeated payloads, so that a payload on very many pages is spread over tasks.
SPREAD = 16

PAGE_URN = "urn:page:"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Signatures and fixed parts of the ZIP format (little-endian).
END, END_SIZE = b"PK\5\6", 22
END64, LOCATOR64, LOCATOR64_SIZE = b"PK\6\6", b"PK\6\7", 20
ENTRY, ENTRY_SIZE = b"PK\1\2", 46
LOCAL, LOCAL_SIZE = b"PK\3\4", 30
COMMENT_MOST = 0xFFFF
FULL16, FULL32 = 0xFFFF, 0xFFFFFFFF
EXTRA64 = 1


class Member(NamedTuple):
    """A file in an archive: its name, the first byte of its data, its length, and whether it is stored as is."""

    name: str
    start: int
    length: int
    stored: bool


def open_store(uri: str) -> tuple[pa.fs.FileSystem, str]:
    """The storage and path of a URI or an absolute path; object stores and HDFS work as well."""
    return pa.fs.FileSystem.from_uri(uri)


# Writing

def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A WARC record; a revisit has the HTTP headers of its page but no payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit",
              "WARC-Record-ID": f"<{uuid.uuid4().urn}>", "WARC-Date": "1970-01-01T00:00:00Z",
              "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response",
              "Content-Length": str(len(block))}
    if page_id is not None:
        fields["WARC-Page-ID"] = f"<{PAGE_URN}{page_id}>"
    if url is not None:
        # Signs that would end or bend a header line are escaped; `%` stays.
        fields["WARC-Target-URI"] = "".join(c if c.isprintable() and c != " " else quote(c) for c in url)
    if refers_to is not None:
        fields |= {"WARC-Profile": REVISIT, "WARC-Refers-To": f"<{PAGE_URN}{refers_to}>"}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _write_archives(folder: str, most: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        rows = ((page_id, url, html, refers_to) for batch in batches
                for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        row = next(rows, None)
        while row is not None:
            # A name of its own for every attempt: archives of a lost task are never listed.
            name, index, at = f"{uuid.uuid4().hex}.wacz", [], 0
            with (store.open_output_stream(f"{root}/{name}") as out,
                  zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive):
                with archive.open(RECORDS, "w", force_zip64=True) as records:
                    while row is not None and at < most:
                        page_id, url, html, refers_to = row
                        member = zlib.compressobj(1, wbits=31)
                        data = member.compress(_record(page_id, url, (html or "").encode(), refers_to)) + member.flush()
                        records.write(data)
                        index.append(json.dumps({"offset": at, "length": len(data)}))
                        at += len(data)
                        row = next(rows, None)
                archive.writestr(INDEX, "\n".join(index))
            yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "records": [len(index)]})
    return write


def write_archives(pages: DataFrame, folder: str, most: int = ARCHIVE_BYTES) -> DataFrame:
    """Write pages (page_id, url, html) to archives in `folder` and return their list: archive, records.

    The folder must be one that every executor can reach. NULL html counts as empty. Of the pages with
    equal payloads the one with the largest page_id is written whole, the others refer to it;
    rows that repeat that page_id are written whole too, as is a payload whose pages have no id. An archive
    ends with the record that takes it past `most` bytes, so a page of any length is one record. Other
    columns are left out; without pages there are no archives.
    """
    scratch = Scratch(pages.sparkSession, "web-archives")
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", "html", F.sha1(html.cast("binary")).alias("digest"))
    # Stored first, so that Spark knows its size when it plans the join with the pages.
    again = scratch.store(pages.groupBy("digest").agg(F.max("page_id").alias("whole"), F.count("*").alias("times"))
                          .where("times > 1 and whole is not null").select("digest", "whole"), "repeated-payloads")
    again = again.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    salted = pages.withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(SPREAD)).cast("int"))
    rows = salted.join(again, ["digest", "salt"], "left").select(
        "page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("whole")), F.col("whole")).alias("refers_to"))
    open_store(folder)[0].create_dir(open_store(folder)[1])
    return scratch.store(rows.mapInArrow(_write_archives(folder, most), "archive string, records bigint"), "archives")


# Reading

def _large_sizes(extra: bytes, values: list[int]) -> list[int]:
    """Fill sizes and offsets that do not fit 32 bits from the ZIP64 part of an entry's extra data."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == EXTRA64:
            large = iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
            return [next(large) if v == FULL32 else v for v in values]
        at += 4 + size
    return values


def archive_members(file: pa.NativeFile) -> list[Member]:
    """The files in a ZIP archive, from its central directory; only the directories are read."""
    size = file.size()
    tail_at = max(0, size - END_SIZE - COMMENT_MOST - LOCATOR64_SIZE)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(END, 0, max(0, len(tail) - END_SIZE + len(END)))
    while end >= 0 and end + END_SIZE + struct.unpack_from("<H", tail, end + 20)[0] != len(tail):
        end = tail.rfind(END, 0, end)  # the signature may occur in a comment
    if end < 0:
        raise ValueError("not a ZIP archive: no end of central directory")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if tail[max(0, end - LOCATOR64_SIZE):end].startswith(LOCATOR64):
        at, = struct.unpack_from("<Q", tail, end - LOCATOR64_SIZE + 8)
        end64 = file.read_at(56, at)
        if not end64.startswith(END64):
            raise ValueError("damaged ZIP64 archive: no end record where its locator points")
        count, length, start = struct.unpack_from("<QQQ", end64, 32)
    directory, members, at = file.read_at(length, start), [], 0
    for _ in range(count):
        if directory[at:at + 4] != ENTRY:
            raise ValueError("damaged ZIP archive: entry expected in the central directory")
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, whole, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", directory, at + 20)
        local, = struct.unpack_from("<I", directory, at + 42)
        name_end = at + ENTRY_SIZE + name_size
        # ZIP64 data list the whole size before the packed one.
        whole, packed, local = _large_sizes(directory[name_end:name_end + extra_size], [whole, packed, local])
        head = file.read_at(LOCAL_SIZE, local)
        if not head.startswith(LOCAL):
            raise ValueError("damaged ZIP archive: no file where its directory points")
        members.append(Member(directory[at + ENTRY_SIZE:name_end].decode(), local + LOCAL_SIZE + sum(struct.unpack_from("<HH", head, 26)),
                              packed, method == 0))
        at = name_end + extra_size + comment_size
    return members


def _locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every record's range of bytes in its archive, from the archive's index."""
    for batch in batches:
        for archive in batch.column(0).to_pylist():
            store, path = open_store(archive)
            with store.open_input_file(path) as file:
                members = {m.name: m for m in archive_members(file)}
                for name in (RECORDS, INDEX):
                    if name not in members or not members[name].stored:
                        raise ValueError(f"{archive} has no stored file {name}")
                records, index = members[RECORDS], members[INDEX]
                at, end, rest = index.start, index.start + index.length, b""
                while at < end:
                    part = file.read_at(min(READ_BYTES, end - at), at)
                    at += len(part)
                    *lines, rest = (rest + part).split(b"\n")
                    lines += [rest] if at == end and rest else []
                    places = [json.loads(line) for line in lines]
                    yield pa.RecordBatch.from_pydict({
                        "archive": pa.array([archive] * len(places), pa.string()),
                        "at": pa.array([records.start + p["offset"] for p in places], pa.int64()),
                        "length": pa.array([p["length"] for p in places], pa.int64())})


def parse_record(record: bytes) -> tuple:
    """Page id, URL, record type, payload (NULL for revisits), its length and digest, and the page referred to."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("no WARC record at the indexed place")
    fields = dict(line.split(": ", 1) for line in lines)
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    if kind == "response" and (len(payload) != length or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError("payload differs from its digest")
    page = lambda name: int(fields[name].strip("<>").removeprefix(PAGE_URN)) if name in fields else None
    return (page("WARC-Page-ID"), fields.get("WARC-Target-URI"), kind, payload.decode() if kind == "response" else None,
            length, digest, page("WARC-Refers-To"))


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read the records at the given ranges; neighbours are read together."""
    names = ["page_id", "url", "record_type", "html", "payload_bytes", "payload_digest", "refers_to"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    file, opened = None, None
    for batch in batches:
        ranges = list(zip(*(c.to_pylist() for c in batch.columns), strict=True))
        first = 0
        while first < len(ranges):
            archive, start, length = ranges[first]
            last, end = first + 1, start + length
            while (last < len(ranges) and ranges[last][0] == archive and 0 <= ranges[last][1] - end <= GAP
                   and ranges[last][1] + ranges[last][2] - start <= READ_BYTES):
                end = ranges[last][1] + ranges[last][2]
                last += 1
            if archive != opened:
                if file is not None:
                    file.close()
                store, path = open_store(archive)
                file, opened = store.open_input_file(path), archive
            data = memoryview(file.read_at(end - start, start))
            rows = [parse_record(zlib.decompress(data[at - start:at - start + size], wbits=31))
                    for _, at, size in ranges[first:last]]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)
            first = last
    if file is not None:
        file.close()


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of all archives in a table with a column `archive`.

    Returns page_id, url, record_type (response or revisit), html (NULL for revisits), payload_bytes,
    payload_digest (SHA-1 in base 32, checked for responses) and refers_to. Records are dealt out to
    tasks by their place, so one large archive is read by many tasks. An archive that is damaged or has no index
    stops the job with an error that says so.
    """
    parts = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    places = archives.select("archive").repartition(parts, "archive").mapInArrow(_locate, "archive string, at bigint, length bigint")
    return (places.repartition(parts, "archive", F.floor(F.col("at") / READ_BYTES)).sortWithinPartitions("archive", "at")
            .mapInArrow(_fetch, "page_id bigint, url string, record_type string, html string, payload_bytes bigint, "
                                "payload_digest string, refers_to bigint"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and list what each page's record says."""
    pages = spark.read.parquet(table_path(folder, "pages"))
    archives = write_archives(pages, f"{Scratch(spark, 'web-archives').root}/archives")
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
