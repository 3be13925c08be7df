"""Web archives: WARC records packed in ZIP files, written and read by Spark tasks.

A package holds its records as one stored member, each record compressed on its
own, and an index member with the place of every record.  The reader never
unpacks a package: it fetches the directory at the file's end, finds the
members, reads the index and then fetches the records by their byte ranges.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import zipfile
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO, NamedTuple

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.sieve import SIEVE_BITS, build_sieve, has
from ledgerline.llm.stored import stored
from ledgerline.session import fresh_dir

RECORDS, INDEX = "archive/pages.warc.gz", "indexes/pages.jsonl"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_URN = "urn:x-page:"

#: The directory's end record is within this many bytes of the file's end, its comment included.
END_BYTES = 22 + 0xFFFF
#: Neighbouring records are fetched together up to this size.
FETCH_BYTES = 4 << 20


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI, and the path there."""
    if re.match(r"\w+:", uri) and not uri.startswith("file:"):
        return fs.FileSystem.from_uri(uri)
    return fs.LocalFileSystem(), re.sub(r"^file:/*", "/", uri)


class Member(NamedTuple):
    """A file inside a ZIP package."""

    name: str
    method: int
    size: int
    header_at: int


def read_at(file: BinaryIO, at: int, size: int) -> bytes:
    file.seek(at)
    return file.read(size)


def zip_members(file: BinaryIO, file_size: int) -> list[Member]:
    """The members that the central directory lists, ZIP64 fields included."""
    tail_at = max(0, file_size - END_BYTES)
    tail = read_at(file, tail_at, file_size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("The file has no ZIP directory")
    count, size, at = struct.unpack_from("<HLL", tail, end + 10)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
        (end64,) = struct.unpack_from("<Q", tail, end - 12)
        count, size, at = struct.unpack_from("<QQQ", read_at(file, end64, 56), 32)
    directory, found, place = read_at(file, at, size), [], 0
    for _ in range(count):
        method, stored_size, full_size, names, extras, comments, header_at = struct.unpack_from("<10xH8xLLHHH8xL", directory, place)
        name = directory[place + 46 : place + 46 + names].decode("utf-8")
        extra, field = directory[place + 46 + names : place + 46 + names + extras], 0
        while field + 4 <= len(extra):
            kind, length = struct.unpack_from("<HH", extra, field)
            if kind == 1:  # ZIP64: the values whose usual fields are full, in this order
                large = iter(struct.unpack_from(f"<{length // 8}Q", extra, field + 4))
                full_size, stored_size, header_at = (next(large) if v == 0xFFFFFFFF else v for v in (full_size, stored_size, header_at))
            field += 4 + length
        found.append(Member(name, method, stored_size, header_at))
        place += 46 + names + extras + comments
    return found


def data_start(file: BinaryIO, member: Member) -> int:
    """Where a stored member's bytes start."""
    if member.method != zipfile.ZIP_STORED:
        raise ValueError(f"{member.name} is compressed and has no byte ranges to read")
    names, extras = struct.unpack_from("<HH", read_at(file, member.header_at, 30), 26)
    return member.header_at + 30 + names + extras


def warc_record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record without payload, compressed on its own."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    address = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<{PAGE_URN}{page_id}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", address),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if refers_to is not None:
        fields += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", f"<{PAGE_URN}{refers_to}>")]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 3, mtime=0)


def parse_headers(text: bytes) -> dict[str, str]:
    """Fields by lower-case name, without the first line."""
    pairs = (line.split(":", 1) for line in text.decode("utf-8").split("\r\n")[1:] if ":" in line)
    return {k.strip().lower(): v.strip() for k, v in pairs}


def parse_record(data: bytes) -> dict:
    """A record's page, type, payload and digest; the digest of a stored payload is checked."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = parse_headers(head)
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    revisit = fields["warc-type"] == "revisit"
    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"{fields['warc-record-id']} doesn't have the payload that its digest names")
    page = lambda field: int(fields[field].strip("<>").removeprefix(PAGE_URN))
    return {
        "page_id": page("warc-record-id"),
        "url": fields["warc-target-uri"],
        "payload": None if revisit else payload,
        "payload_bytes": int(parse_headers(http)["content-length"]),
        "payload_digest": digest,
        "record_type": fields["warc-type"],
        "refers_to": page("warc-refers-to") if revisit else None,
    }


def mark_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Pages with ``sha1`` and ``refers_to``, the smallest page with an equal payload of ``least_bytes`` or more.

    A sieve of the revisits' ids goes to the pages; only pages that it lets
    through are joined with the revisits, so other payloads are never shuffled.
    """
    html = F.coalesce("html", F.lit("")).alias("html")
    pages = pages.select("page_id", "url", html).withColumn("sha1", F.sha1("html"))
    prints = pages.select("page_id", F.col("sha1").alias("print"), F.octet_length("html").alias("n")).where(F.col("n") >= least_bytes)
    groups = prints.groupBy("print", "n").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1")
    revisits = stored(prints.join(groups, ["print", "n"]).where("page_id <> refers_to").select("page_id", "refers_to"), "revisits")
    code = F.pmod("page_id", F.lit(SIEVE_BITS))
    sieve = pages.sparkSession.sparkContext.broadcast(build_sieve(revisits.select(code.alias("code"))))

    @F.pandas_udf("boolean")
    def may_revisit(codes: pd.Series) -> pd.Series:
        return pd.Series(has(sieve.value, codes.to_numpy()))

    responses = pages.where(~may_revisit(code)).withColumn("refers_to", F.lit(None).cast("long"))
    return responses.unionByName(pages.where(may_revisit(code)).join(revisits, "page_id", "left"))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str | None = None) -> DataFrame:
    """Write every page as a record; returns ``path`` and ``records`` of each package.

    Each attempt of a task writes a package under a name of its own, and only
    packages of finished tasks are returned, so retries leave no record twice.
    A null payload counts as empty, a null address as ``about:blank``; an empty
    table gives packages without records. A payload of any length is one record.
    ``date`` is the records' date, such as ``2024-05-31T12:00:00Z``, by default
    the time of the call.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import uuid

        system, root = file_system(folder)
        system.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.zip"
        index, at = [], 0
        with system.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(RECORDS, "w", force_zip64=True) as records:
                for batch in batches:
                    for row in batch.to_pylist():
                        digest = base64.b32encode(bytes.fromhex(row["sha1"])).decode()
                        data = warc_record(row["page_id"], row["url"], row["html"].encode("utf-8", "replace"), digest, row["refers_to"], date)
                        records.write(data)
                        index.append({"page_id": row["page_id"], "offset": at, "length": len(data)})
                        at += len(data)
            package.writestr(INDEX, "".join(json.dumps(entry) + "\n" for entry in index))
        yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}", "records": len(index)}])

    return stored(mark_revisits(pages, least_bytes).mapInArrow(write, "path string, records long"), "archive-list")


def read_package(path: str) -> Iterator[dict]:
    """The records of a package, by ranges from its index."""
    system, place = file_system(path)
    with system.open_input_file(place) as file:
        members = {m.name: m for m in zip_members(file, file.size())}
        start = data_start(file, members[RECORDS])
        lines = read_at(file, data_start(file, members[INDEX]), members[INDEX].size).splitlines()
        run: list[tuple[int, int]] = []

        def fetch() -> Iterator[dict]:
            data = read_at(file, start + run[0][0], run[-1][0] + run[-1][1] - run[0][0])
            for offset, length in run:
                yield parse_record(data[offset - run[0][0] : offset - run[0][0] + length])

        for entry in map(json.loads, lines):
            if run and (entry["offset"] != sum(run[-1]) or sum(run[-1]) - run[0][0] >= FETCH_BYTES):
                yield from fetch()
                run = []
            run.append((entry["offset"], entry["length"]))
        if run:
            yield from fetch()


def read_archives(packages: DataFrame) -> DataFrame:
    """All records of the packages named in ``path``, one row each.

    Returns ``page_id, url, payload`` (null for revisits), ``payload_bytes``,
    ``payload_digest`` (base32 SHA-1), ``record_type`` and ``refers_to``.
    Empty packages give no rows; a payload that doesn't fit its digest is an error.
    """
    schema = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    arrow = pa.schema([(n, kinds[k]) for n, k in (f.split() for f in schema.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, size = [], 0
                for record in read_package(path):
                    rows.append(record)
                    size += len(record["payload"] or b"")
                    if size > FETCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, arrow)

    spread = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return packages.select("path").repartition(spread, "path").mapInArrow(read, schema)


def new_archive_folder(pages: DataFrame) -> str:
    """An unused folder for packages in the cluster's shared folder."""
    return fresh_dir(pages.sparkSession, "web-archives")
