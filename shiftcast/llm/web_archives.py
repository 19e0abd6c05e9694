"""Web pages in ZIP-packaged WARC archives, written and read in parallel.

Each archive is a ZIP file with two stored members: the WARC records, each
compressed by itself, and an index of their places. The reader parses the ZIP directories (ZIP64 ones too)
from the end of the file, reads the index and then ranges of records, without
unpacking anything.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftcast.session import ship_package
from shiftcast.sources import tables

RECORDS, INDEX = "archive/pages.warc.gz", "indexes/index.jsonl"
#: Equal payloads of at least so many bytes are stored once.
MIN_SHARED_BYTES = 1000
#: An archive is closed when its records reach this size.
ARCHIVE_BYTES = 256 << 20
#: Records are packed quickly rather than tightly.
GZIP_LEVEL = 2
#: Neighbouring records are read together up to this size.
READ_BYTES = 8 << 20

_ARCHIVES = "path string, n_records bigint, n_bytes bigint"
_PLACES = "path string, part int, start bigint, stop bigint, at string"
_ENTRIES = ("page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
            "payload_digest string, intact boolean")


# --- writing ---------------------------------------------------------------------------------

def _header_value(text: str | None) -> str:
    return " ".join((text or "").split())


def warc_record(page_id: int | None, url: str | None, payload: bytes, n_bytes: int, digest: str,
                refers_to: int | None) -> bytes:
    """One WARC record: a response with its payload, or a revisit that has only the HTTP header."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {n_bytes}\r\n\r\n".encode()
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Target-URI: {_header_value(url)}",
             "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}",
             "Content-Type: application/http;msgtype=response"]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:page:{refers_to}>"]
        payload = b""
    lines.append(f"Content-Length: {len(http) + len(payload)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


def _write_archives(folder: str):
    """Write a partition's rows to archives in ``folder``; a finished archive appears by a rename."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, root = pafs.FileSystem.from_uri(folder)
        fs.create_dir(root, recursive=True)
        out, done, index, size = None, [], [], 0

        def close() -> None:
            nonlocal out
            member.close()
            packed.writestr(INDEX, "".join(index))
            packed.close()
            n_bytes = out.tell()
            out.close()
            fs.move(f"{root}/{name}.part", f"{root}/{name}.zip")
            done.append((f"{folder}/{name}.zip", len(index), n_bytes))
            out = None

        for frame in frames:
            for r in frame.itertuples(index=False):
                if out is None:
                    name, index, size = uuid.uuid4().hex, [], 0
                    out = fs.open_output_stream(f"{root}/{name}.part")
                    packed = zipfile.ZipFile(out, "w", zipfile.ZIP_STORED, allowZip64=True)
                    member = packed.open(RECORDS, "w", force_zip64=True)
                page_id, refers_to = (None if pd.isna(x) else int(x) for x in (r.page_id, r.refers_to))
                record = warc_record(page_id, r.url, (r.html or "").encode(), int(r.payload_bytes), r.payload_digest,
                                     refers_to)
                record = gzip.compress(record, GZIP_LEVEL, mtime=0)
                member.write(record)
                index.append(json.dumps({"page": page_id, "offset": size, "length": len(record)}) + "\n")
                size += len(record)
                if size >= ARCHIVE_BYTES:
                    close()
        if out is not None:
            close()
        yield pd.DataFrame(done, columns=["path", "n_records", "n_bytes"])
    return run


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Store ``pages`` (page_id, url, html) as archives in ``folder``; returns (path, n_records, n_bytes).

    Of pages with equal HTML of at least ``MIN_SHARED_BYTES`` UTF-8 bytes, the one
    with the largest page_id keeps the payload and the others refer to it. Null
    HTML is empty. The list of archives is a written table, so a repeated task
    leaves at most an archive that no list names.
    """
    spark = pages.sparkSession
    ship_package(spark)
    body = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html",
                         F.octet_length(body).cast("long").alias("payload_bytes"), F.sha1(body).alias("payload_digest"))
    shared = (pages.where(F.col("payload_bytes") >= MIN_SHARED_BYTES).groupBy("payload_digest")
              .agg(F.max("page_id").alias("keeper"), F.count("*").alias("n")).where("n > 1").drop("n"))
    refers = F.when((F.col("payload_bytes") >= MIN_SHARED_BYTES) & (F.col("keeper") != F.col("page_id")), F.col("keeper"))
    rows = pages.join(shared, "payload_digest", "left").withColumn("refers_to", refers)
    rows = rows.withColumn("html", F.when(refers.isNull(), F.col("html")))
    written = rows.select("page_id", "url", "html", "payload_bytes", "payload_digest", "refers_to").mapInPandas(
        _write_archives(folder), _ARCHIVES)
    return tables.save_and_reload(written, tables.scratch_path(spark, "archives"))


# --- reading ---------------------------------------------------------------------------------

def _zip64(extra: bytes, fields: list[int]) -> list[int]:
    """Replace 32-bit fields that are full by the values in the ZIP64 extra field."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            values = iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
            return [next(values) if f == 0xFFFFFFFF else f for f in fields]
        at += 4 + size
    return fields


def stored_members(file, size: int) -> dict[str, tuple[int, int]]:
    """{name: (offset of the data, length)} of a ZIP file's members, from its central directory.

    ``file`` has ``read_at(n_bytes, offset)``. Compressed members can't be read by
    range and raise an error.
    """
    tail_at = max(0, size - (1 << 16) - 22 - 76)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if 0xFFFF == count or 0xFFFFFFFF in (length, start):
        locator = tail.rfind(b"PK\x06\x07", 0, end)
        wide_at = struct.unpack_from("<Q", tail, locator + 8)[0]
        count, length, start = struct.unpack_from("<QQQ", file.read_at(56, wide_at), 32)
    directory, at, found = file.read_at(length, start), 0, {}
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + n_name].decode()
        extra = directory[at + 46 + n_name:at + 46 + n_name + n_extra]
        full, packed, header = _zip64(extra, [full, packed, header])
        if method:
            raise ValueError(f"{name} is compressed")
        local = struct.unpack("<HH", file.read_at(4, header + 26))
        found[name] = (header + 30 + sum(local), packed)
        at += 46 + n_name + n_extra + n_comment
    return found


def _record_places(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Ranges of records to read together, from each archive's index."""
    for frame in frames:
        for path in frame["path"]:
            fs, inner = pafs.FileSystem.from_uri(path)
            with fs.open_input_file(inner) as file:
                members = stored_members(file, file.size())
                (base, _), (index_at, index_size) = members[RECORDS], members[INDEX]
                entries = [json.loads(x) for x in io.BytesIO(file.read_at(index_size, index_at))]
            ranges, at = [], []
            for k, e in enumerate(entries):
                at.append(e["offset"])
                stop = e["offset"] + e["length"]
                if stop - at[0] >= READ_BYTES or k == len(entries) - 1:
                    ranges.append((path, len(ranges), base + at[0], base + stop, json.dumps([x - at[0] for x in at])))
                    at = []
            yield pd.DataFrame(ranges, columns=["path", "part", "start", "stop", "at"])


def parse_record(record: bytes) -> dict:
    """Page id, type, reference, payload size and digest of one WARC record; checks a payload it has."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = next(int(x[15:]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"

    def page(name: str) -> int | None:
        text = fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(text) if text else None

    return {"page_id": page("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
            "refers_to": page("WARC-Refers-To"), "payload_bytes": length, "payload_digest": digest,
            "intact": revisit or (len(payload) == length and hashlib.sha1(payload).hexdigest() == digest)}


def _read_ranges(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for r in frame.itertuples(index=False):
            fs, inner = pafs.FileSystem.from_uri(r.path)
            with fs.open_input_file(inner) as file:
                data = file.read_at(r.stop - r.start, r.start)
            at = [*json.loads(r.at), len(data)]
            rows = pd.DataFrame([parse_record(gzip.decompress(data[a:b])) for a, b in zip(at, at[1:])])
            yield rows.astype({"page_id": "Int64", "refers_to": "Int64"})


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of the archives (path): page, type, reference, payload size and digest.

    ``intact`` says whether a stored payload has the size and digest that its
    header names. Ranges of records are dealt over the cluster, so one large
    archive is read by many tasks.
    """
    spark = archives.sparkSession
    ship_package(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    places = archives.select("path").repartition(parts, "path").mapInPandas(_record_places, _PLACES)
    return places.repartition(parts, "path", "part").mapInPandas(_read_ranges, _ENTRIES)
