"""Writing web pages to WARC 1.1 archives and reading them back.

Pages are sorted by key over evenly filled key ranges, so the same pages always give the same files.  A page
whose payload another page already holds becomes a short revisit record.  Every record is a gzip member of its
own, and a file is closed once it has the wanted compressed size.  Tasks write under temporary names; only files
of tasks that succeeded are listed in the manifest and get their final names, so lost or repeated tasks do no harm.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm.common import range_bounds, range_number, shared_store, slices
from meterlake.session import materialize

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:page:{}"
MANIFEST_SCHEMA = "part int, number int, temporary string, name string, records long, bytes long"


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(headers: dict[str, str | None], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"WARC-Block-Digest: {_digest(block)}", f"Content-Length: {len(block)}"])
    return gzip.compress(head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def page_record(key: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response, or a revisit of the page ``refers_to``, with all headers and digests made anew."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    return _record({
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<{RECORD_ID.format('' if key is None else key)}>",
        "WARC-Date": date, "WARC-Target-URI": quote(url, safe=":/?#[]@!$&'()*+,;=%~") if url else None,
        "WARC-Profile": PROFILE if revisit else None,
        "WARC-Refers-To": f"<{RECORD_ID.format(refers_to)}>" if revisit else None,
        "WARC-Payload-Digest": _digest(payload), "Content-Type": "application/http;msgtype=response",
    }, http if revisit else http + payload)


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 1000, file_bytes: int = 1 << 30,
                   date: str = "1970-01-01T00:00:00Z", key: str = "page_id", url: str = "url",
                   html: str = "html") -> DataFrame:
    """Write every page to archives in ``folder`` (shared storage) and return their manifest.

    Of pages with equal payloads of ``min_revisit_bytes`` or more, that with the largest key is stored and the
    others revisit it.  A null payload is empty, a null URL is left out, a page with a null key never takes part in
    revisits, and rows with the largest key and the same payload are all stored.  The manifest has a row per file:
    ``name``, ``records``, ``bytes``.  It is also stored in ``folder``, as Parquet, after the last file has its name.
    """
    source = pages.select(F.col(key).cast("long").alias("key"), F.col(url).cast("string").alias("url"),
                          F.encode(F.coalesce(F.col(html).cast("string"), F.lit("")), "UTF-8").alias("payload"))
    digests = (source.where((F.octet_length("payload") >= min_revisit_bytes) & F.col("key").isNotNull())
               .select("key", F.unhex(F.sha1("payload")).alias("digest")))
    stored = digests.groupBy("digest").agg(F.max("key").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = digests.join(stored, "digest").where("key < refers_to").select("key", "digest", "refers_to")
    bounds = range_bounds(source, "key", int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # Revisit marks travel with the pages and sort before them, so the payloads are shuffled once.
    columns = ["key", "url", "payload", "digest", "refers_to"]
    ranged = (source.withColumns({"digest": F.lit(None).cast("binary"), "refers_to": F.lit(None).cast("long")})
              .select(columns).unionByName(revisits.distinct(), allowMissingColumns=True)
              .withColumn("part", range_number(bounds)("key")).repartition("part")
              .sortWithinPartitions("part", "key", F.col("digest").isNull(), "digest", "url", F.xxhash64("payload")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, marks = None, {}
        for batch in slices(batches):
            for row in batch.to_pylist():
                if row["payload"] is None:
                    if marks.get("key") != row["key"]:
                        marks = {"key": row["key"]}
                    marks[row["digest"]] = row["refers_to"]
                    continue
                if file and (file.part != row["part"] or file.bytes >= file_bytes):
                    yield file.close()
                    file = _File(folder, row["part"], file.number + 1 if file.part == row["part"] else 0, date)
                file = file or _File(folder, row["part"], 0, date)
                known = marks.get("key") == row["key"] and len(marks) > 1
                refers_to = marks.get(hashlib.sha1(row["payload"]).digest()) if known else None
                file.add(page_record(row["key"], row["url"], row["payload"], refers_to, date))
        if file:
            yield file.close()

    manifest = materialize(ranged.mapInArrow(write, MANIFEST_SCHEMA))  # of the attempts that count
    named = materialize(manifest.repartition("name").mapInArrow(_commit(folder), MANIFEST_SCHEMA))
    named.select("name", "records", "bytes").coalesce(1).write.parquet(posixpath.join(folder, "manifest"))
    return named.select("name", "records", "bytes")


class _File:
    """One archive under a temporary name."""

    def __init__(self, folder: str, part: int, number: int, date: str):
        self.part, self.number, self.records, self.bytes = part, number, 0, 0
        self.name = f"pages-{part:06d}-{number:05d}.warc.gz"
        self.temporary = f"_temporary-{uuid.uuid4().hex}"
        store, path = shared_store(folder)
        store.create_dir(path, recursive=True)
        self.out = store.open_output_stream(posixpath.join(path, self.temporary), compression=None)
        info = f"software: meterlake\r\nformat: WARC File Format 1.1\r\nisPartOf: {self.name}\r\n".encode()
        self._write(_record({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:file:{self.name}>", "WARC-Date": date,
                             "WARC-Filename": self.name, "Content-Type": "application/warc-fields"}, info))

    def _write(self, member: bytes) -> None:
        self.out.write(member)
        self.bytes += len(member)

    def add(self, member: bytes) -> None:
        self._write(member)
        self.records += 1

    def close(self) -> pa.RecordBatch:
        self.out.close()
        return pa.RecordBatch.from_pylist([{
            "part": self.part, "number": self.number, "temporary": self.temporary, "name": self.name,
            "records": self.records, "bytes": self.bytes}], _MANIFEST)


_MANIFEST = pa.schema([("part", pa.int32()), ("number", pa.int32()), ("temporary", pa.string()), ("name", pa.string()),
                       ("records", pa.int64()), ("bytes", pa.int64())])


def _commit(folder: str):
    """Give finished files their final names; a file that already has it is left alone, so retries are safe."""

    def rename(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = shared_store(folder)
        for batch in batches:
            for row in batch.to_pylist():
                old = posixpath.join(path, row["temporary"])
                if store.get_file_info(old).type != pa.fs.FileType.NotFound:
                    store.move(old, posixpath.join(path, row["name"]))
            yield batch

    return rename


def records_of(file) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of a gzipped archive, read as a stream."""
    unzip, data = zlib.decompressobj(31), bytearray()
    while chunk := file.read(1 << 20):
        while chunk:
            data += unzip.decompress(chunk)
            chunk = unzip.unused_data
            if unzip.eof:
                head, _, rest = bytes(data).partition(b"\r\n\r\n")
                headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                yield headers, rest[:int(headers["Content-Length"])]
                unzip, data = zlib.decompressobj(31), bytearray()
    if data:
        raise ValueError("the archive ends within a record")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Pages of the archives that the manifest in ``folder`` lists, with their digests checked.

    Rows: ``key``, ``url``, ``record_type``, ``refers_to`` (key of the page that a revisit refers to),
    ``payload_bytes`` and ``payload_digest`` (hex SHA-1) of the full payload, and ``payload`` (null for revisits).
    """
    names = spark.read.parquet(posixpath.join(folder, "manifest")).select("name")
    names = names.repartition(max(1, names.count()), "name")  # by number: otherwise so few bytes would share one task

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = shared_store(folder)
        for batch in batches:
            for name in batch["name"].to_pylist():
                rows, size = [], 0
                with store.open_input_stream(posixpath.join(path, name), compression=None) as file:
                    for headers, block in records_of(file):
                        if headers["WARC-Type"] == "warcinfo":
                            continue
                        rows.append(_page(headers, block))
                        size += len(block)
                        if size > 16 << 20:
                            yield pa.RecordBatch.from_pylist(rows, _PAGES)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, _PAGES)

    return names.mapInArrow(read, "key long, url string, record_type string, refers_to long, payload_bytes long, "
                                  "payload_digest string, payload binary")


_PAGES = pa.schema([("key", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])


def _key_in(record_id: str | None) -> int | None:
    digits = re.fullmatch(r"<urn:page:(-?\d+)>", record_id or "")
    return int(digits[1]) if digits else None


def _page(headers: dict[str, str], block: bytes) -> dict:
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = headers["WARC-Type"] == "revisit"
    if _digest(block) != headers["WARC-Block-Digest"] or not revisit and _digest(payload) != headers["WARC-Payload-Digest"]:
        raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
    return {"key": _key_in(headers["WARC-Record-ID"]), "url": headers.get("WARC-Target-URI"),
            "record_type": headers["WARC-Type"], "refers_to": _key_in(headers.get("WARC-Refers-To")),
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
            "payload_digest": base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex(),
            "payload": None if revisit else payload}
