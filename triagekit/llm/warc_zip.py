"""WARC records in ZIP packages: writing, and reading without extraction.

A package holds ``archive/data.warc.gz`` and ``indexes/index.jsonl``, both
stored uncompressed by the ZIP format.  Every record is a gzip member of its
own, so a reader that knows the index fetches single records by byte range.
"""

from __future__ import annotations

import base64
import gzip
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagekit.llm.tables import stored
from triagekit.session import run_dir, ship_package

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
PACKAGE_BYTES = 64 << 20
RANGE_BYTES = 4 << 20

#: Signatures of the ZIP format.
END, END64, LOCATOR64, CENTRAL, LOCAL = b"PK\x05\x06", b"PK\x06\x06", b"PK\x06\x07", b"PK\x01\x02", b"PK\x03\x04"


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, size: int, refers_to: int | None) -> bytes:
    """One gzip-compressed record; a revisit has no block and names the record that holds its payload."""
    revisit = refers_to is not None
    http = b"" if revisit else b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Target-URI": "".join(url.splitlines()) if url else None,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "X-Payload-Length": size,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + len(payload),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return gzip.compress(b"WARC/1.1\r\n" + head.encode("utf-8", "replace") + b"\r\n" + http + payload + b"\r\n\r\n", 4, mtime=0)


def write_package(fs, path: str, rows: Iterator[tuple]) -> tuple[int, int]:
    """Write records until the package is full or ``rows`` end; records and bytes written."""
    index, at = [], 0
    with fs.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open(zipfile.ZipInfo(ARCHIVE), "w") as archive:
            for row in rows:
                record = warc_record(*row)
                archive.write(record)
                index.append(json.dumps({"id": row[0], "offset": at, "length": len(record)}))
                at += len(record)
                if at >= PACKAGE_BYTES:
                    break
        package.writestr(zipfile.ZipInfo(INDEX), "\n".join(index))
    return len(index), at


def write_packages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Write every row as a record; returns ``path``, ``records``, ``bytes`` of each package in the shared folder.

    Of rows with equal payloads the one with the smallest id is the response
    and the others revisit it; rows that repeat that id are responses too, and
    so are rows whose copies all lack an id.  A null payload counts as empty.
    A repeated task writes packages under new names, and only those of the
    task that counts are returned.
    """
    spark = pages.sparkSession
    ship_package(spark)
    folder = run_dir(spark, "warc")
    payload = F.encode(F.coalesce(F.col(payload_col), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("payload"), F.sha1(payload).alias("digest"))
    copied = rows.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "first")
    refers_to = F.when(F.col("first").isNotNull() & (F.col("id").isNull() | (F.col("id") > F.col("first"))), F.col("first"))
    marked = rows.join(copied, "digest", "left").withColumn("refers_to", refers_to).select(
        "id", "url", F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"), "digest", F.length("payload").cast("long").alias("size"), "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = pyarrow.fs.FileSystem.from_uri(folder)

        def records():
            for batch in batches:
                for page_id, url, held, digest, size, first in zip(*(column.to_pylist() for column in batch.columns)):
                    yield page_id, url, held or b"", base64.b32encode(bytes.fromhex(digest)).decode(), size, first

        rows = records()
        while True:
            path = f"{base}/{uuid.uuid4().hex}.zip"
            n, size = write_package(fs, path, rows)
            if n:
                yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{path.rsplit('/', 1)[1]}"], "records": [n], "bytes": [size]})
            if size < PACKAGE_BYTES:
                return

    return stored(marked.mapInArrow(write, "path string, records long, bytes long"), "packages")


def extra_field(extra: bytes, wanted: int) -> bytes:
    """The data of one extra field of a directory entry."""
    while len(extra) >= 4:
        kind, size = struct.unpack_from("<HH", extra)
        if kind == wanted:
            return extra[4:4 + size]
        extra = extra[4 + size:]
    return b""


def stored_members(file) -> dict[str, tuple[int, int]]:
    """Where the data of each stored member lies (offset, size), from the central directory, ZIP64 included."""
    size = file.size()
    tail_at = max(0, size - (1 << 16) - 22 - 20)
    file.seek(tail_at)
    tail = file.read()
    end = tail.rfind(END)
    if end < 0:
        raise ValueError("not a ZIP package")
    count, directory_size, directory = struct.unpack_from("<HII", tail, end + 10)
    if tail[max(0, end - 20):end].startswith(LOCATOR64) and (0xFFFF == count or 0xFFFFFFFF in (directory_size, directory)):
        file.seek(struct.unpack_from("<Q", tail, end - 12)[0])
        record = file.read(56)
        if not record.startswith(END64):
            raise ValueError("the ZIP64 directory can't be found")
        count, directory_size, directory = struct.unpack_from("<QQQ", record, 32)
    file.seek(directory)
    raw, at, out = file.read(directory_size), 0, {}
    for _ in range(count):
        if raw[at:at + 4] != CENTRAL:
            raise ValueError("the ZIP directory is damaged")
        method, = struct.unpack_from("<H", raw, at + 10)
        packed, full, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", raw, at + 20)
        offset, = struct.unpack_from("<I", raw, at + 42)
        name = raw[at + 46:at + 46 + name_size].decode("utf-8", "replace")
        wide = extra_field(raw[at + 46 + name_size:at + 46 + name_size + extra_size], 1)
        for field in ("full", "packed", "offset"):
            if {"full": full, "packed": packed, "offset": offset}[field] == 0xFFFFFFFF:
                value, = struct.unpack_from("<Q", wide)
                wide = wide[8:]
                full, packed, offset = (value if field == x else y for x, y in (("full", full), ("packed", packed), ("offset", offset)))
        if method == 0:
            out[name] = offset, packed
        at += 46 + name_size + extra_size + note_size
    return out


def member_start(file, header: int) -> int:
    """Where a member's data begin: after its local header, whose length only that header tells."""
    file.seek(header)
    raw = file.read(30)
    if not raw.startswith(LOCAL):
        raise ValueError("a ZIP member is damaged")
    return header + 30 + sum(struct.unpack_from("<HH", raw, 26))


def parse_record(raw: bytes) -> tuple:
    """id, url, record type, payload, its digest and length, and the id that a revisit refers to."""
    head, _, block = zlib.decompress(raw, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    block = block[:int(fields["Content-Length"])]
    kind, name = fields["WARC-Type"], fields["WARC-Record-ID"][len("<urn:page:"):-1]
    page_id = int(name) if name else None
    if kind == "revisit":
        return (page_id, fields.get("WARC-Target-URI"), kind, None, fields["WARC-Payload-Digest"][5:], int(fields["X-Payload-Length"]),
                int(fields["WARC-Refers-To"][len("<urn:page:"):-1]))
    payload = block.partition(b"\r\n\r\n")[2]
    digest = base64.b32encode(sha1(payload).digest()).decode()
    if fields["WARC-Payload-Digest"] != f"sha1:{digest}":
        raise ValueError(f"the payload of record {name} is damaged")
    return page_id, fields.get("WARC-Target-URI"), kind, payload, digest, len(payload), None


RECORD = pa.schema({
    "page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "payload": pa.binary(), "payload_digest": pa.string(),
    "payload_bytes": pa.int64(), "refers_to": pa.int64()})


def read_package(file) -> Iterator[list[tuple]]:
    """Records of a package in lists; neighbouring ones are fetched together, up to a bounded range."""
    members = stored_members(file)
    header, size = members[INDEX]
    file.seek(member_start(file, header))
    index = [json.loads(line) for line in file.read(size).decode().splitlines()]
    start, first = member_start(file, members[ARCHIVE][0]), 0
    while first < len(index):
        last = first + 1
        while last < len(index) and index[last]["offset"] + index[last]["length"] - index[first]["offset"] <= RANGE_BYTES:
            last += 1
        base = index[first]["offset"]
        file.seek(start + base)
        raw = file.read(index[last - 1]["offset"] + index[last - 1]["length"] - base)
        yield [parse_record(raw[x["offset"] - base:x["offset"] - base + x["length"]]) for x in index[first:last]]
        first = last


def read_packages(packages: DataFrame) -> DataFrame:
    """All records of the packages at ``path``: id, url, type, payload (null for revisits), digest, full length, refers_to."""
    ship_package(packages.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            fs, name = pyarrow.fs.FileSystem.from_uri(path)
            with fs.open_input_file(name) as file:
                for records in read_package(file):
                    yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*records), RECORD)], schema=RECORD)

    paths = packages.select("path").repartition(max(1, packages.count()))
    return paths.mapInArrow(read, "page_id long, url string, record_type string, payload binary, payload_digest string, payload_bytes long, refers_to long")
