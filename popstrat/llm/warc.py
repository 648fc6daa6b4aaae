"""Web archives: WARC records in ZIP packages, read by range without unpacking.

A package holds one stored member of gzip-compressed WARC records and one stored
member that indexes them.  Readers find both through the central directory at
the package's end and fetch only the bytes of the records they want.
"""

from __future__ import annotations

import base64
import hashlib
import io
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popstrat.llm.ordering import stored
from popstrat.session import bounded_broadcast, scratch_dir
from popstrat.tables import table_path

RECORDS, INDEX = "archive/data.warc.gz", "indexes/records.jsonl"
#: A package is closed when its records reach this size; a reader's task takes one package.
PACKAGE_BYTES = 64 << 20
#: Neighbouring records are fetched together up to this size.
FETCH_BYTES = 4 << 20
DATE = "2024-01-01T00:00:00Z"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, first_id: int | None, revisit: bool) -> bytes:
    """One WARC record.  A revisit names the response that has its payload and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {DATE}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.insert(3, "WARC-Target-URI: " + quote(url, safe="!#$%&'()*+,/:;=?@[]~"))
    if revisit:
        head.append(f"WARC-Refers-To: <urn:page:{'' if first_id is None else first_id}>")
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


@dataclass
class Record:
    """A record as read: its WARC headers, its HTTP headers and the payload it carries."""

    headers: dict[str, str]
    http: dict[str, str]
    payload: bytes


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.split(": ", 1) for line in lines.decode("utf-8").split("\r\n")[1:])
    return {name.lower(): value for name, value in pairs}


def parse_record(data: bytes) -> Record:
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = _headers(head)
    http, _, payload = rest[: int(headers["content-length"])].partition(b"\r\n\r\n")
    return Record(headers, _headers(http), payload)


def payload_facts(r: Record) -> tuple[int, str]:
    """Length and digest of a record's payload; a response whose payload is not what its headers say is an error."""
    said = int(r.http["content-length"]), r.headers["warc-payload-digest"].removeprefix("sha1:")
    if r.headers["warc-type"] == "response":
        found = len(r.payload), payload_digest(r.payload)
        if found != said:
            raise ValueError(f"the payload of {r.headers['warc-record-id']} is {found}, but its headers say {said}")
    return said


def write_packages(folder: str, records: Iterable[bytes], package_bytes: int = PACKAGE_BYTES) -> Iterator[str]:
    """Write records to packages in ``folder`` and give the path of each complete one.

    Names are never reused: what a lost task leaves behind is not in anyone's list.
    """
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    records = iter(records)
    following = next(records, None)
    while following is not None:
        name = f"{uuid.uuid4().hex}.zip"
        index, at = io.StringIO(), 0
        with store.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(RECORDS, "w", force_zip64=True) as member:
                while following is not None and at < package_bytes:
                    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
                    data = pack.compress(following) + pack.flush()
                    member.write(data)
                    index.write(json.dumps({"offset": at, "length": len(data)}) + "\n")
                    at += len(data)
                    following = next(records, None)
            package.writestr(INDEX, index.getvalue())
        yield f"{folder}/{name}"


def read_at(file: pa.NativeFile, offset: int, length: int) -> bytes:
    file.seek(offset)
    return file.read(length)


def members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Offset and length of the data of each stored member, from the central directory."""
    size = file.size()
    tail = read_at(file, max(0, size - 65_557), 65_557)  # the end record and the longest comment
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP package: it has no end-of-directory record")
    count, length, start = struct.unpack("<HII", tail[end + 10 : end + 20])
    if 0xFFFF == count or 0xFFFFFFFF in (length, start):
        locator = read_at(file, max(0, size - len(tail)) + end - 20, 20)
        if locator[:4] != b"PK\x06\x07":
            raise ValueError("the ZIP64 directory has no locator")
        wide = read_at(file, struct.unpack("<Q", locator[8:16])[0], 56)
        count, length, start = struct.unpack("<QQQ", wide[32:56])
    directory, found, at = read_at(file, start, length), {}, 0
    for _ in range(count):
        method, packed, full, n_name, n_extra, n_comment, offset = struct.unpack(
            "<10xH8xIIHHH8xI", directory[at : at + 46]
        )
        name = directory[at + 46 : at + 46 + n_name].decode()
        extra = directory[at + 46 + n_name : at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack("<HH", extra[:4])
            if kind == 1:  # the fields that did not fit, in this order
                wide = iter(struct.unpack(f"<{n // 8}Q", extra[4 : 4 + n // 8 * 8]))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                offset = next(wide) if offset == 0xFFFFFFFF else offset
            extra = extra[4 + n :]
        if method != zipfile.ZIP_STORED:
            raise ValueError(f"{name} is compressed, so it cannot be read by range")
        n_name_here, n_extra_here = struct.unpack("<HH", read_at(file, offset + 26, 4))
        found[name] = (offset + 30 + n_name_here + n_extra_here, packed)
        at += 46 + n_name + n_extra + n_comment
    return found


def read_package(path: str) -> Iterator[Record]:
    """All records of a package, fetched in runs of neighbours."""
    store, name = fs.FileSystem.from_uri(path)
    with store.open_input_file(name) as file:
        found = members(file)
        start, _ = found[RECORDS]
        at, length = found[INDEX]
        entries = [json.loads(line) for line in read_at(file, at, length).splitlines()]
        run = b""
        run_start = 0
        for entry in entries:
            begin = entry["offset"] - run_start
            if begin + entry["length"] > len(run):
                run_start, begin = entry["offset"], 0
                run = read_at(file, start + run_start, max(FETCH_BYTES, entry["length"]))
            yield parse_record(zlib.decompress(run[begin : begin + entry["length"]], 31))


def _writing(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[bytes]:
            for batch in batches:
                for row in zip(*batch.columns, strict=True):
                    page_id, url, html, first_id, is_first, copies = (x.as_py() for x in row)
                    for copy in range(copies):
                        yield record(page_id, url, html.encode(), first_id, revisit=not is_first or copy > 0)

        for path in write_packages(folder, records()):
            yield pa.record_batch([pa.array([path])], ["path"])

    return run


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for each page into packages in ``folder``; returns their paths.

    Of pages with equal html, the one with the smallest page_id is a response and
    the others revisit it; a page_id of null comes last, and of repeated rows one
    is the response.  Columns read: page_id, url, html; null html is empty.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    rank = F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "url")
    # Only ids and digests are moved to find equal pages.
    each = rows.groupBy("digest", rank.alias("page")).agg(F.count(F.lit(1)).cast("int").alias("copies"))
    equal = each.groupBy(F.col("digest").alias("of")).agg(
        F.min("page").alias("first"), F.min_by("copies", "page").alias("copies"), F.sum("copies").alias("n")
    )
    equal = stored(equal.where("n > 1").drop("n"), "equal-pages")
    planned = rows.join(bounded_broadcast(equal), F.col("digest") == F.col("of"), "left").select(
        "page_id",
        "url",
        "html",
        F.when(F.col("of").isNotNull(), F.col("first.page_id")).otherwise(F.col("page_id")).alias("first_id"),
        (F.col("of").isNull() | rank.eqNullSafe(F.col("first"))).alias("is_first"),
        F.coalesce("copies", F.lit(1)).alias("copies"),
    )
    # Where the first page is itself repeated, its rows become one that stands for all.
    if equal.where("copies > 1").isEmpty():
        planned = planned.withColumn("copies", F.lit(1))
    else:
        repeated = F.col("is_first") & (F.col("copies") > 1)
        key = ["page_id", "url", "first_id", "is_first", "copies"]
        together = planned.where(repeated).groupBy(F.xxhash64("html").alias("content"), *key).agg(F.first("html").alias("html"))
        columns = ["page_id", "url", "html", "first_id", "is_first", "copies"]
        planned = planned.where(~repeated).withColumn("copies", F.lit(1)).select(*columns).union(together.select(*columns))
    return stored(planned.mapInArrow(_writing(folder), "path string"), "warc-packages")


def _reading(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = lambda urn: int(urn[len("<urn:page:") : -1]) if len(urn) > len("<urn:page:>") else None
    schema = pa.schema(
        [
            ("page_id", pa.int64()),
            ("payload_bytes", pa.int64()),
            ("payload_digest", pa.string()),
            ("record_type", pa.string()),
            ("refers_to", pa.int64()),
        ]
    )
    for batch in batches:
        for path in batch.column(0).to_pylist():
            rows = []
            for r in read_package(path):
                refers_to = r.headers.get("warc-refers-to")
                payload_bytes, digest = payload_facts(r)
                rows.append(
                    {
                        "page_id": number(r.headers["warc-record-id"]),
                        "payload_bytes": payload_bytes,
                        "payload_digest": digest,
                        "record_type": r.headers["warc-type"],
                        "refers_to": number(refers_to) if refers_to else None,
                    }
                )
            yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(packages: DataFrame) -> DataFrame:
    """What the records of all packages say: one row for each, by ranges of the stored files."""
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    # A number that is given is not merged again, however short the list of packages is.
    return packages.repartitionByRange(max(1, packages.count()), "path").mapInArrow(_reading, schema)


def archive_and_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page and describe the records found in the packages."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    return read_archives(archive_pages(pages, scratch_dir(spark, "warc")))
