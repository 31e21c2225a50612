"""Web archives in ZIP packages: write pages as WARC records, and read records back by range.

A package is a ZIP file whose members are stored as they are: ``archive/data.warc.gz`` with one gzip member per
record, and ``indexes/index.cdxj`` with the place of every record. A reader therefore needs the directory at the
package's end, the index and the wanted ranges; nothing is unpacked. Packages beyond 4 GB have ZIP64 directories.

Tasks open packages by address (``file``, ``s3``, ``gs`` or ``hdfs``), so they must lie in storage that all machines share.
"""

from __future__ import annotations

import gzip
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

WARC, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: Shorter payloads are stored again instead of referring to an equal one.
LEAST_SHARED = 100
#: A package is closed once its records take this many bytes.
PACKAGE_BYTES = 1 << 30
#: Neighbouring records are read in one range of about this many bytes.
RANGE_BYTES = 1 << 20
RANGES_A_TASK = 8
#: Places in which records of one payload look for the first of them.
SPREAD = 32
#: What a page's record is called, before its page_id.
ID = "urn:page:"
RANGE = pa.schema({"package": pa.string(), "start": pa.int64(), "lengths": pa.list_(pa.int64())})
RECORD = pa.schema({"record_id": pa.string(), "record_type": pa.string(), "url": pa.string(), "refers_to": pa.string(),
                    "payload": pa.binary(), "payload_bytes": pa.int64(), "payload_digest": pa.string()})


def _file(address: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^file:/+", "file:///", address))


def _digest() -> Column:
    return F.sha2(F.coalesce("html", F.lit("")), 256)


def first_copies(pages: DataFrame) -> DataFrame:
    """``page_id``, ``digest`` and ``refers_to`` of pages whose payload a smaller page_id has too."""
    payloads = pages.where(F.octet_length("html") >= LEAST_SHARED).select("page_id", _digest().alias("digest")).checkpoint()
    firsts = payloads.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("refers_to != last")
    # a third of all pages may be equal, so the first of them is met in several places
    spread = firsts.drop("last").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return (payloads.withColumn("part", F.pmod(F.xxhash64("page_id"), F.lit(SPREAD)).cast("int")).join(spread, ["digest", "part"])
            .where("page_id != refers_to").select("page_id", "digest", "refers_to").distinct())


def _header(first: str, fields: dict[str, object]) -> bytes:
    return (f"{first}\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None) + "\r\n").encode()


def warc_record(page_id: int, url: str | None, html: str | None, digest: str, refers_to: int | None, date: str) -> bytes:
    """One page as a WARC record: a response, or a revisit whose HTTP header still tells the payload's length."""
    payload, known = (html or "").encode(), refers_to is not None
    http = _header("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    body = http if known else http + payload
    return _header("WARC/1.1", {
        "WARC-Type": "revisit" if known else "response",
        "WARC-Record-ID": f"<{ID}{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Refers-To": f"<{ID}{refers_to}>" if known else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if known else None,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    }) + body + b"\r\n\r\n"


def write_package(target: BinaryIO, records: Iterator[tuple[int, bytes]], date: str, limit: int = PACKAGE_BYTES) -> int:
    """Write records (page_id, record) to one package until it holds ``limit`` bytes; returns how many it took."""
    index, offset, day = [], 0, re.sub(r"\D", "", date)
    with zipfile.ZipFile(target, "w", zipfile.ZIP_STORED) as package:
        with package.open(WARC, "w", force_zip64=True) as member:
            for page_id, data in records:
                packed = gzip.compress(data, 3, mtime=0)
                member.write(packed)
                place = json.dumps({"filename": WARC.rpartition("/")[2], "offset": offset, "length": len(packed)})
                index.append(f"{ID}{page_id} {day} {place}\n")
                offset += len(packed)
                if offset >= limit:
                    break
        package.writestr(INDEX, "".join(index))
    return len(index)


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) to packages in ``folder``; returns ``package`` (addresses) and ``records``.

    Of equal payloads of at least ``LEAST_SHARED`` bytes, only the smallest page_id's is stored; the others' records
    refer to it. Null html is an empty payload, a null url is left out. The returned list covers every page once:
    packages that a lost or repeated task leaves behind are not in it. No pages give no packages.
    """
    columns = ["page_id", "url", "html", "digest", "refers_to"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[batch.column(c).to_pylist() for c in columns]))
        for first in rows:
            address = f"{folder}/pages-{uuid.uuid4().hex}.wacz"
            store, path = _file(address)
            store.create_dir(path.rpartition("/")[0])
            with store.open_output_stream(path) as target:
                count = write_package(target, ((row[0], warc_record(*row, date)) for row in chain([first], rows)), date)
            yield pa.record_batch([pa.array([address]), pa.array([count], pa.int64())], ["package", "records"])

    known = pages.select("page_id", "url", "html", _digest().alias("digest")).join(first_copies(pages), ["page_id", "digest"], "left")
    return known.select(columns).mapInArrow(write, "package STRING, records BIGINT").checkpoint()


def stored_members(source: BinaryIO) -> dict[str, tuple[int, int]]:
    """Where the data of every stored member of a ZIP file begins, and how long it is, from its directories."""
    members = {}
    with zipfile.ZipFile(source) as package:
        for entry in package.infolist():
            if entry.compress_type == zipfile.ZIP_STORED and not entry.is_dir():
                source.seek(entry.header_offset + 26)
                name, extra = struct.unpack("<HH", source.read(4))
                members[entry.filename] = entry.header_offset + 30 + name + extra, entry.file_size
    return members


def record_ranges(source: BinaryIO) -> Iterator[tuple[int, list[int]]]:
    """Ranges of neighbouring records: where each begins in the package, and the lengths of its records."""
    members = stored_members(source)
    places = []
    for name, (start, length) in members.items():
        if name.startswith("indexes/"):
            source.seek(start)
            lines = source.read(length)
            lines = gzip.decompress(lines) if name.endswith(".gz") else lines
            entries = (json.loads(line[line.index(b"{"):]) for line in lines.splitlines() if b"{" in line)
            places += [(members[f"archive/{e['filename']}"][0] + int(e["offset"]), int(e["length"])) for e in entries]
    begin, lengths = 0, []
    for start, length in sorted(set(places)):
        if lengths and (start != begin + sum(lengths) or sum(lengths) + length > RANGE_BYTES):
            yield begin, lengths
            lengths = []
        begin = begin if lengths else start
        lengths.append(length)
    if lengths:
        yield begin, lengths


def _fields(head: bytes) -> dict[str, str]:
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in head.decode().split("\r\n")[1:])}


def parsed_record(data: bytes) -> dict[str, object]:
    """The parts of one WARC record; ``payload`` is null where the record only refers to another."""
    head, _, body = data.partition(b"\r\n\r\n")
    warc = _fields(head)
    http, _, payload = body[:int(warc["content-length"])].partition(b"\r\n\r\n")
    return {
        "record_id": warc["warc-record-id"].strip("<>"), "record_type": warc["warc-type"], "url": warc.get("warc-target-uri"),
        "refers_to": warc["warc-refers-to"].strip("<>") if "warc-refers-to" in warc else None,
        "payload": payload if warc["warc-type"] == "response" else None, "payload_bytes": int(_fields(http).get("content-length", len(payload))),
        "payload_digest": warc.get("warc-payload-digest", "").rpartition(":")[2] or None,
    }


def read_archives(packages: DataFrame) -> DataFrame:
    """All records of the packages whose addresses ``package`` holds, read by range (columns as in ``RECORD``).

    ``payload_bytes`` and ``payload_digest`` are those that the record declares, for the whole payload also where it
    refers to another record. Members that are compressed as ZIP members, and records that no index lists, are not read.
    """
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for address in (address for batch in batches for address in batch.column("package").to_pylist()):
            store, path = _file(address)
            with store.open_input_file(path) as source:
                rows = [{"package": address, "start": start, "lengths": lengths} for start, lengths in record_ranges(source)]
            yield pa.RecordBatch.from_pylist(rows, RANGE)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            store, path = _file(row["package"])
            with store.open_input_file(path) as source:
                source.seek(row["start"])
                yield pa.RecordBatch.from_pylist([parsed_record(gzip.decompress(source.read(n))) for n in row["lengths"]], RECORD)

    ranges = packages.select("package").mapInArrow(locate, from_arrow_schema(RANGE)).checkpoint()
    # ranges are short rows with much to read behind them, so the number of tasks is set and not left to their size
    tasks = -(-ranges.count() // RANGES_A_TASK) or 1
    return ranges.repartition(tasks, "package", "start").mapInArrow(read, from_arrow_schema(RECORD))
