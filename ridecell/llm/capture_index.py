"""Web archives with a two-level index of their captures.

Captures are WARC 1.1 records, one gzip member each.  The index has a line per
capture, sorted by the URL's reversed-host key and cut into compressed blocks.
A sparse directory holds the first key of each block, so a lookup is a binary
search in the directory, one block, and range reads of the records found.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecell.llm.work import Workspace, pieces
from ridecell.sources.tables import read_table

BLOCK_LINES = 3000
ARCHIVE_BYTES = 1 << 29
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_LINE = "key string, page_id bigint, file string, offset bigint, length bigint"


def url_key(url: Column) -> Column:
    """Sortable key of a URL: host labels in reverse, then path and query (``com,example)/a?b=1``).

    Scheme, user, port, a leading ``www.`` and the fragment are left out.  A
    null URL has the key ``)``.
    """
    url = F.coalesce(url, F.lit(""))
    site = F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//(?:[^/?#@]*@)?(?:[wW]{3}\d*\.)?([^/?#:]*)", 1)
    path = F.regexp_extract(url, r"^(?:(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//[^/?#]*)?([^#]*)", 1)
    return F.concat(F.array_join(F.reverse(F.split(F.lower(site), r"\.")), ","), F.lit(")"), path)


def with_first_copies(pages: DataFrame, work: Workspace, least_bytes: int) -> DataFrame:
    """Add ``first``: the smallest page_id with the same payload, where a payload of enough bytes repeats."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digests = pages.select("page_id", F.sha1(payload).alias("sha1"), F.length(payload).alias("size"))
    digests = work.save(digests.where(F.col("size") >= least_bytes), "digests")
    groups = digests.groupBy("sha1").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
    repeated = work.save(groups.where("copies > 1").drop("copies"), "repeated")
    copies = digests.join(repeated, "sha1").where("page_id > first").groupBy("page_id").agg(F.min("first").alias("first"))
    return pages.join(copies, "page_id", "left")


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write a record per page (page_id, url, html) below ``folder``; return the lines for the index.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    smallest page_id is stored as a response and the others as revisits that
    refer to it.  A null html is an empty payload.  Every attempt of a task
    writes files of its own, and the index only names files of finished tasks.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        out, name = None, ""
        for batch in pieces(batches, "html"):
            if out is None or out.tell() > ARCHIVE_BYTES:
                if out is not None:
                    out.close()
                name = f"{uuid.uuid4().hex}.warc.gz"
                out = store.open_output_stream(f"{root}/{name}", compression=None)
            places = []
            for row in batch.to_pylist():
                low = out.tell()
                out.write(gzip.compress(_record(row), 6))
                places.append((row["key"], row["page_id"], name, low, out.tell() - low))
            yield pa.record_batch([pa.array(x) for x in zip(*places, strict=True)], ["key", "page_id", "file", "offset", "length"])
        if out is not None:
            out.close()

    work = Workspace(pages.sparkSession, "captures")
    rows = with_first_copies(pages.select("page_id", "url", "html"), work, least_bytes)
    lines = work.save(rows.withColumn("key", url_key(F.col("url"))).mapInArrow(write, _LINE), "lines")
    work.drop("digests", "repeated")
    return lines


def _record(row: dict) -> bytes:
    payload = (row["html"] or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    body = _HTTP.format(len(payload)).encode() + (payload if row["first"] is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if row['first'] is None else 'revisit'}"]
    head += [f"WARC-Record-ID: <urn:page:{row['page_id']}>", "WARC-Date: 2009-01-01T00:00:00Z"]
    head += [f"WARC-Target-URI: {' '.join((row['url'] or 'about:blank').split())}", f"WARC-Payload-Digest: sha1:{digest}"]
    if row["first"] is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
        head += [f"WARC-Refers-To: <urn:page:{row['first']}>"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join([*head, "", ""]).encode() + body + b"\r\n\r\n"


def write_index(lines: DataFrame, folder: str) -> list[tuple[str, str]]:
    """Sort the lines by key into compressed blocks; return the first key and name of each index file.

    A file covers a range of keys and ends with the directory of its own
    blocks, so what a lookup loads stays small however large the index is.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        name, directory, rest = f"{uuid.uuid4().hex}.cdx", [], []

        def put(out: pa.NativeFile, block: list[dict]) -> None:
            low = out.tell()
            out.write(zlib.compress("\n".join(map(json.dumps, block)).encode()))
            directory.append((block[0]["key"], low, out.tell() - low))

        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                rest += batch.to_pylist()
                while len(rest) > BLOCK_LINES:
                    put(out, rest[:BLOCK_LINES])
                    rest = rest[BLOCK_LINES:]
            if rest:
                put(out, rest)
            packed = zlib.compress(json.dumps(directory).encode())
            out.write(packed + len(packed).to_bytes(8, "little"))
        if directory:
            yield pa.record_batch([[directory[0][0]], [name]], ["first", "file"])

    ordered = lines.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    return sorted(tuple(x) for x in ordered.mapInArrow(write, "first string, file string").collect())


class IndexReader:
    """Looks keys up in index files; keeps the last directory and block it read."""

    def __init__(self, folder: str, files: list[tuple[str, str]]) -> None:
        self.store, self.root = fs.FileSystem.from_uri(folder)
        self.firsts, self.names = zip(*files, strict=True) if files else ((), ())
        self.directory = lru_cache(2)(self._directory)
        self.block = lru_cache(2)(self._block)

    def _directory(self, name: str) -> list[list]:
        with self.store.open_input_file(f"{self.root}/{name}") as file:
            size = file.size()
            length = int.from_bytes(file.read_at(8, size - 8), "little")
            return json.loads(zlib.decompress(file.read_at(length, size - 8 - length)))

    def _block(self, name: str, offset: int, length: int) -> list[dict]:
        with self.store.open_input_file(f"{self.root}/{name}") as file:
            return list(map(json.loads, zlib.decompress(file.read_at(length, offset)).splitlines()))

    def find(self, key: str) -> Iterator[list[dict]]:
        """Lines of all captures under ``key``, block by block."""
        for at in range(max(0, bisect_left(self.firsts, key) - 1), bisect_right(self.firsts, key)):
            directory = self.directory(self.names[at])
            low = max(0, bisect_left(directory, key, key=itemgetter(0)) - 1)
            for _, offset, length in directory[low : bisect_right(directory, key, key=itemgetter(0))]:
                block = self.block(self.names[at], offset, length)
                found = block[bisect_left(block, key, key=itemgetter("key")) : bisect_right(block, key, key=itemgetter("key"))]
                if found:
                    yield found


def find_captures(urls: DataFrame, folder: str, files: list[tuple[str, str]]) -> DataFrame:
    """Index lines of every capture of the URLs in column ``url``, each once; unknown URLs have none."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = IndexReader(folder, files)
        for batch in batches:
            for key in batch.column("key").to_pylist():
                yield from map(pa.RecordBatch.from_pylist, reader.find(key))

    keys = urls.select(url_key(F.col("url")).alias("key")).distinct()
    return keys.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(find, _LINE)


def read_records(lines: DataFrame, folder: str) -> DataFrame:
    """Range-read the records that index lines point to: page_id, record type, refers_to, digest, size and payload.

    A revisit has no payload of its own; its size and digest are those of the
    payload it shares with the page it refers to.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name, file = None, None
        for batch in batches:
            rows, size = [], 0
            for line in batch.to_pylist():
                if line["file"] != name:
                    name, file = line["file"], store.open_input_file(f"{root}/{line['file']}")
                rows.append(parse_record(gzip.decompress(file.read_at(line["length"], line["offset"]))))
                size += len(rows[-1]["payload"] or b"")
                if size > 8 << 20:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, _RECORD)

    places = lines.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    schema = "page_id bigint, record_type string, refers_to bigint, payload_digest string, payload_bytes bigint, payload binary"
    return places.mapInArrow(read, schema)


_RECORD = pa.schema(
    [
        ("page_id", pa.int64()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload", pa.binary()),
    ]
)


def parse_record(record: bytes) -> dict:
    """Fields of one WARC record that holds an HTTP response or a revisit of one."""
    head, body = record.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = body[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    page = lambda value: int(value.strip("<>").rpartition(":")[2])
    return {
        "page_id": page(fields["WARC-Record-ID"]),
        "record_type": fields["WARC-Type"],
        "refers_to": page(fields["WARC-Refers-To"]) if "WARC-Refers-To" in fields else None,
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, index the captures, and read each back through the index by its URL."""
    pages = read_table(spark, folder, "pages")
    store = Workspace(spark, "web-archive").root
    files = write_index(write_archives(pages, f"{store}/archives"), f"{store}/index")
    records = read_records(find_captures(pages, f"{store}/index", files), f"{store}/archives")
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
