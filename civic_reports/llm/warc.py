"""WARC archives of web pages with a capture index in two levels.

Pages are sorted by URL key (the host's labels reversed, so that a site stands together) and dealt out by ranges. Each
task writes one archive of separately compressed records and one index of it: lines in key order, packed into compressed
blocks, and behind them a sparse directory with the first key and the place of every block. A look-up finds archive,
block and line by binary search and reads only the block and the record it needs.

Of captures with equal payloads, one is kept in full and the others refer to it.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civic_reports.llm.storage import keep

#: Payloads of fewer bytes are stored again rather than referred to.
LEAST_REFERRED = 1000
BLOCK_LINES = 1000
#: Copies of a page are spread over so many tasks.
SALTS = 32
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_PARTS = "path string, first_key string, last_key string, records long"
_CAPTURE = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                      ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
CAPTURE = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def url_key(url: Column) -> Column:
    """`org,example,www)/path` for `http://www.example.org/path`; a text without a host is its own key."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    rest = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([\s\S]*)$", 1)
    key = F.when(host == "", url).otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest))
    return F.regexp_replace(F.coalesce(key, F.lit("")), r"[\t\r\n]", " ")


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(name: str) -> int | None:
    number = name.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _record(page_id: int | None, url: str, size: int, digest: bytes, payload: bytes | None, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if payload is None else 'response'}", f"WARC-Record-ID: {_name(page_id)}", f"WARC-Date: {date}",
            "WARC-Target-URI: " + " ".join(url.split()), f"WARC-Payload-Digest: sha1:{base64.b32encode(digest).decode()}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if payload is None:
        head += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: {_name(refers_to)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_record(page_id: int | None, url: str, payload: bytes, refers_to: int | None, is_revisit: bool, date: str) -> bytes:
    """One WARC record. A revisit has the HTTP header of its response, but no payload."""
    return _record(page_id, url, len(payload), hashlib.sha1(payload).digest(), None if is_revisit else payload, refers_to, date)


def _headers(data: bytes) -> dict[str, str]:
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in data.decode().split("\r\n")[1:])}


def read_record(data: bytes) -> tuple:
    """The columns of `CAPTURE`; the digest of a stored payload is taken from the payload itself."""
    head, _, rest = data.partition(b"\r\n\r\n")
    warc = _headers(head)
    http, _, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
    revisit = warc["warc-type"] == "revisit"
    if revisit:
        size, digest = int(_headers(http)["content-length"]), base64.b32decode(warc["warc-payload-digest"].removeprefix("sha1:")).hex()
    else:
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    return (_page(warc["warc-record-id"]), warc["warc-target-uri"], warc["warc-type"], _page(warc["warc-refers-to"]) if revisit else None,
            size, digest, None if revisit else payload)


class ArchiveWriter:
    """An archive and its index, written record by record in key order."""

    def __init__(self, folder: str):
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        name = f"part-{uuid.uuid4().hex}"
        self.path = f"{folder.rstrip('/')}/{name}"
        self.archive, self.index = (store.open_output_stream(f"{base}/{name}.{end}", compression=None) for end in ("warc.gz", "index"))
        self.at = self.index_at = self.records = 0
        self.lines, self.directory, self.last = [], [], ""

    def add(self, key: str, url: str, record: bytes) -> None:
        self.add_packed(key, url, gzip.compress(record, 6, mtime=0))

    def add_packed(self, key: str, url: str, packed: bytes) -> None:
        self.archive.write(packed)
        self.lines.append(f"{key}\t{self.at}\t{len(packed)}\t{json.dumps(url)}")
        self.at += len(packed)
        self.records += 1
        self.last = key
        if len(self.lines) == BLOCK_LINES:
            self._end_block()

    def _end_block(self) -> None:
        packed = gzip.compress("\n".join(self.lines).encode(), 6, mtime=0)
        self.directory.append((self.lines[0].partition("\t")[0], self.index_at, len(packed)))
        self.index.write(packed)
        self.index_at += len(packed)
        self.lines = []

    def close(self) -> tuple[str, str, str, int]:
        if self.lines:
            self._end_block()
        packed = gzip.compress(json.dumps(self.directory).encode(), 6, mtime=0)
        self.index.write(packed + len(packed).to_bytes(8, "big"))
        self.index.close()
        self.archive.close()
        return self.path, self.directory[0][0], self.last, self.records


class ArchiveReader:
    """Range reads from one archive by way of its index."""

    def __init__(self, path: str):
        store, base = fs.FileSystem.from_uri(path)
        self.archive, self.index = store.open_input_file(f"{base}.warc.gz"), store.open_input_file(f"{base}.index")
        size = self.index.size()
        length = int.from_bytes(self.index.read_at(8, size - 8), "big")
        self.directory = json.loads(gzip.decompress(self.index.read_at(length, size - 8 - length)))
        self.first_keys = [entry[0] for entry in self.directory]

    def block(self, number: int) -> list[list[str]]:
        """(key, place, length, URL) of the lines of a block."""
        _, at, length = self.directory[number]
        return [line.split("\t", 3) for line in gzip.decompress(self.index.read_at(length, at)).decode().split("\n")]

    def record(self, at: int, length: int) -> tuple:
        return read_record(gzip.decompress(self.archive.read_at(length, at)))

    def all(self) -> Iterator[tuple]:
        for number in range(len(self.directory)):
            for _, at, length, _ in self.block(number):
                yield self.record(int(at), int(length))

    def captures(self, key: str) -> Iterator[tuple]:
        """The records with a key, which may go on over several blocks."""
        number = max(0, bisect.bisect_left(self.first_keys, key) - 1)
        while number < len(self.directory) and self.first_keys[number] <= key:
            lines = self.block(number)
            for i in range(bisect.bisect_left(lines, key, key=lambda line: line[0]), len(lines)):
                if lines[i][0] != key:
                    return
                yield self.record(int(lines[i][1]), int(lines[i][2]))
            number += 1

    def close(self) -> None:
        self.archive.close()
        self.index.close()


def _batches(rows: Iterator[tuple], size: int = 256) -> Iterator[pa.RecordBatch]:
    part = []
    for row in rows:
        part.append(row)
        if len(part) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), _CAPTURE)], schema=_CAPTURE)
            part = []
    if part:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), _CAPTURE)], schema=_CAPTURE)


def write_archives(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Write `pages` (`page_id`, `url`, `html`) to archives in a shared folder; returns the list of archives.

    Of captures with equal payloads of at least `LEAST_REFERRED` bytes, the one with the largest `page_id` is stored and
    the others become revisits of it. Rows that repeat that `page_id` are all stored; rows without one refer to it like any
    other, and are all stored where no equal capture has one. A null page is an empty payload, a null URL an empty one. An
    archive counts once it is in the list that this returns (`path`, `first_key`, `last_key`, `records`), so what a lost
    task leaves behind is never read.

    Records are compressed where the pages are read, and only compressed records are shuffled. Copies of one page are
    dealt over `SALTS` tasks when they learn which of them is stored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                page_ids, urls, payloads = (part[c].to_pylist() for c in ("page_id", "url", "html"))
                digests = [hashlib.sha1(p).digest() for p in payloads]
                packed = [gzip.compress(_record(i, u, len(p), d, p, None, date), 6, mtime=0) for i, u, p, d in zip(page_ids, urls, payloads, digests)]
                yield pa.RecordBatch.from_arrays([part["key"], part["page_id"], part["url"], pa.array(map(len, payloads), pa.int64()), pa.array(digests, pa.binary()),
                                                  pa.array(packed, pa.binary())], names=["key", "page_id", "url", "size", "digest", "record"])

    url, html = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("url", "html"))
    rows = pages.select(url_key(url).alias("key"), F.col("page_id").cast("long").alias("page_id"), url.alias("url"), html.cast("binary").alias("html"))
    records = rows.mapInArrow(pack, "key string, page_id long, url string, size long, digest binary, record binary")
    # digests alone tell which captures are stored; those of a single capture take no part in the join
    stored = (rows.select("page_id", F.unhex(F.sha1("html")).alias("digest"), F.octet_length("html").alias("size")).where(F.col("size") >= LEAST_REFERRED)
              .groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1 AND stored IS NOT NULL")
              .select("digest", "stored", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    salted = records.withColumn("salt", F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS)).cast("int"))
    refers = ~F.col("stored").eqNullSafe(F.col("page_id")) & F.col("stored").isNotNull()
    rows = salted.join(stored, ["digest", "salt"], "left").select(
        "key", "page_id", "url", "size", "digest", F.when(refers, F.col("stored")).alias("refers_to"), F.when(~refers, F.col("record")).alias("record"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in batches:
            for key, page_id, url, size, digest, refers_to, record in zip(*(c.to_pylist() for c in batch.columns)):
                writer = writer or ArchiveWriter(folder)
                if record is None:
                    writer.add(key, url, _record(page_id, url, size, digest, None, refers_to, date))
                else:
                    writer.add_packed(key, url, record)
        if writer:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in writer.close()], names=["path", "first_key", "last_key", "records"])

    return keep(rows.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id").mapInArrow(write, _PARTS))


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the listed archives, with the columns of `CAPTURE`; the payload of a revisit is null."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                reader = ArchiveReader(path)
                yield from _batches(reader.all())
                reader.close()

    return archives.select("path").mapInArrow(read, CAPTURE)


def find_captures(archives: DataFrame, urls: DataFrame) -> DataFrame:
    """The records of the URLs in column `url`. The list of archives, one row for each task that wrote, goes to every task."""
    listed = sorted((r.last_key, r.first_key, r.path) for r in archives.collect())

    def hits(keys: list[str]) -> Iterator[tuple]:
        reader = at = None
        for key in sorted(keys):
            for last, first, path in listed[bisect.bisect_left(listed, (key,)) :]:
                if first > key:
                    break
                if path != at:
                    if reader:
                        reader.close()
                    reader, at = ArchiveReader(path), path
                yield from reader.captures(key)
        if reader:
            reader.close()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _batches(hits(batch.column(0).to_pylist()))

    return urls.where("url IS NOT NULL").select(url_key(F.col("url")).alias("key")).distinct().mapInArrow(find, CAPTURE)
