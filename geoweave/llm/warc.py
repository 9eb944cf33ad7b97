"""Write pages to WARC archives, index them by address, and read captures back.

Every page becomes one compressed record.  Pages with equal contents are stored
once: the one with the smallest id keeps its payload, the others become revisit
records that refer to it.  Payloads under ``LEAST_SHARED`` bytes are always kept.

The index has two levels.  Its lines are sorted by address, host labels reversed
so that a domain's captures lie together, then by page id; they are cut into
compressed blocks.  A sparse directory holds the first key of each block.  A
capture is found by binary search in the directory, then in the one block that can
hold it, and read from its archive as a byte range.

A null page has an empty payload; a null address is empty; a page without an id
is written and indexed as such and never referred to, unless no equal page has
one, in which case all keep their payloads.  Pages that share id and contents
are equal captures, and all are read back.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.llm.token_files import mounted
from geoweave.llm.url_reputation import host_of
from geoweave.session import new_folder, stored
from geoweave.sources.tables import read_table

LEAST_SHARED = 100

#: Index lines in a compressed block.
BLOCK = 500

DATE = "2000-01-01T00:00:00Z"  # the tables hold no capture times
PAGE_URI = "urn:page:"


def index_key(url: Column, page: Column) -> Column:
    """Reversed host, rest of the address, and page id: "org,example,www)/path 12"."""
    host = F.array_join(F.reverse(F.split(host_of(url), "\\.")), ",")
    rest = F.coalesce(F.regexp_extract(url, "://[^/?#]*([^\\x00]*)", 1), F.lit(""))
    return F.concat(F.regexp_replace(F.concat(host, F.lit(")"), rest), "\\s", "+"), F.lit(" "),
                    F.coalesce(page.cast("string"), F.lit("-")))


def _record(page: dict) -> bytes:
    """One WARC record, compressed on its own; a level of 1 is several times faster and little larger."""
    payload, revisit = page["payload"], page["refers_to"] is not None
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    body = http if revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: <{PAGE_URI}{'' if page['page'] is None else page['page']}>",
             f"WARC-Target-URI: {re.sub(r'\s', '+', page['url'] or '')}", f"WARC-Date: {DATE}",
             f"WARC-Payload-Digest: sha256:{page['digest']}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(body)}"]
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <{PAGE_URI}{page['refers_to']}>"]
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n") + packer.flush()


def parse_record(packed: bytes) -> dict:
    """Type, page, address, payload (None in a revisit), its size and digest, and the page referred to."""
    head, _, rest = zlib.decompress(packed, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if not revisit and (len(payload) != size or sha256(payload).hexdigest() != digest):
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    page, refers_to = (fields.get(name, "").strip("<>").removeprefix(PAGE_URI) for name in ("WARC-Record-ID", "WARC-Refers-To"))
    return {"page_id": int(page) if page else None, "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
            "payload": None if revisit else payload, "payload_bytes": size, "payload_digest": digest,
            "refers_to": int(refers_to) if refers_to else None}


def write_archives(pages: DataFrame, folder: str, *, page_id: str = "page_id", url: str = "url",
                   html: str = "html") -> DataFrame:
    """Write one archive per task below ``folder``; returns (key, archive, start, size) of every record."""
    folder = mounted(folder)
    os.makedirs(folder, exist_ok=True)
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(page_id).cast("bigint").alias("page"), F.col(url).alias("url"), payload.alias("payload"),
                        F.sha2(payload, 256).alias("digest"), index_key(F.col(url), F.col(page_id)).alias("key"))
    shared = rows.filter(F.octet_length("payload") >= LEAST_SHARED).groupBy("digest").agg(
        F.min("page").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    refers_to = F.when(~F.col("page").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to")
    rows = rows.join(shared, "digest", "left").select("page", "url", "payload", "digest", "key", refers_to)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/{uuid.uuid4().hex}.warc.gz"  # a repeated task writes another file, and only one is indexed
        at = 0
        with open(path, "wb") as archive:
            for batch in batches:
                places = []
                for k in range(batch.num_rows):
                    record = _record(batch.slice(k, 1).to_pylist()[0])
                    archive.write(record)
                    places.append((at, len(record)))
                    at += len(record)
                if places:
                    start, size = zip(*places)
                    archive.flush()
                    yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array([path] * len(places)), pa.array(start),
                                                      pa.array(size)], names=["key", "archive", "start", "size"])

    return stored(rows.mapInArrow(write, "key string, archive string, start bigint, size bigint"), "captures")


def write_index(captures: DataFrame, folder: str) -> list[tuple[bytes, str]]:
    """Write the sorted index below ``folder``; returns the first key and path of each of its parts.

    A part is a file of blocks (``.blocks``) and its directory (``.directory``).
    """
    folder = mounted(folder)
    os.makedirs(folder, exist_ok=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (f"{r['key']}\t{r['archive']}\t{r['start']}\t{r['size']}\n".encode() for b in batches for r in b.to_pylist())
        path, at, first = f"{folder}/{uuid.uuid4().hex}", 0, None
        with open(f"{path}.blocks", "wb") as blocks, open(f"{path}.directory", "wb") as directory:
            while block := list(islice(lines, BLOCK)):
                packed = zlib.compress(b"".join(block), 1)
                key = block[0].partition(b"\t")[0]
                first = key if first is None else first
                blocks.write(packed)
                directory.write(b"%s\t%d\t%d\n" % (key, at, len(packed)))
                at += len(packed)
        if first is not None:
            yield pa.RecordBatch.from_pydict({"first": pa.array([first], pa.binary()), "path": [path]})

    ordered = captures.repartitionByRange("key").sortWithinPartitions("key")
    return sorted((bytes(r["first"]), r["path"]) for r in ordered.mapInArrow(write, "first binary, path string").collect())


@lru_cache(maxsize=4)
def _directory(path: str) -> tuple[list[bytes], list[tuple[int, int]]]:
    with open(f"{path}.directory", "rb") as lines:
        entries = [line.rstrip(b"\n").split(b"\t") for line in lines]
    return [e[0] for e in entries], [(int(e[1]), int(e[2])) for e in entries]


@lru_cache(maxsize=4)
def _block(path: str, start: int, size: int) -> tuple[list[bytes], list[list[bytes]]]:
    with open(f"{path}.blocks", "rb") as blocks:
        blocks.seek(start)
        entries = [line.split(b"\t") for line in zlib.decompress(blocks.read(size)).splitlines()]
    return [e[0] for e in entries], [e[1:] for e in entries]


def _find(parts: list[tuple[bytes, str]], key: bytes) -> Iterator[tuple[str, int, int]]:
    """Archive, start and size of all captures with a key, which may run on into later blocks and parts."""
    firsts = [first for first, _ in parts]
    for part in range(max(0, bisect_left(firsts, key) - 1), bisect_right(firsts, key)):
        keys, places = _directory(parts[part][1])
        for block in range(max(0, bisect_left(keys, key) - 1), bisect_right(keys, key)):
            own, captures = _block(parts[part][1], *places[block])
            for archive, start, size in captures[bisect_left(own, key):bisect_right(own, key)]:
                yield archive.decode(), int(start), int(size)


RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload", pa.binary()),
                    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64())])


def look_up(keys: DataFrame, parts: list[tuple[bytes, str]], *, key: str = "key", payloads: bool = True) -> DataFrame:
    """The records of all captures with the given index keys; without ``payloads`` these stay null."""
    sent = keys.sparkSession.sparkContext.broadcast(parts)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, archive = None, None
        for batch in batches:
            wanted = batch.column(0).to_pylist()
            for at in range(0, len(wanted), 200):
                found = []
                for own in wanted[at:at + 200]:
                    for place, start, size in _find(sent.value, own.encode()):
                        if place != path:
                            if archive:
                                archive.close()
                            path, archive = place, open(place, "rb")
                        archive.seek(start)
                        record = parse_record(archive.read(size))
                        found.append(record if payloads else record | {"payload": None})
                yield pa.RecordBatch.from_pylist(found, schema=RECORD)
        if archive:
            archive.close()

    # In the order of the index, a task finds most keys in the block it has open.  Keys are small and records are not,
    # so there are as many tasks as the keys' table has parts, not as many as the keys would fill.
    tasks = max(keys.rdd.getNumPartitions(), keys.sparkSession.sparkContext.defaultParallelism)
    ordered = keys.select(key).distinct().repartitionByRange(tasks, key).sortWithinPartitions(key)
    return ordered.mapInArrow(read, "page_id bigint, url string, record_type string, payload binary, payload_bytes bigint, "
                                    "payload_digest string, refers_to bigint")


def archived_pages(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Archive all pages, then read each back through the index: its payload's size and digest, and what it refers to."""
    pages = read_table(spark, base, "pages")
    folder = folder or new_folder(spark, "archives")
    parts = write_index(write_archives(pages, folder), f"{folder}/index")
    records = look_up(pages.select(index_key(F.col("url"), F.col("page_id")).alias("key")), parts, payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
