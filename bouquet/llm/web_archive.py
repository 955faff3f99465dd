"""Write pages as WARC archives, normalise them to one gzip member per record, and read them back.

Crawlers often compress a whole archive as a single gzip stream, which can
only be read from its start.  :func:`normalise_archives` inflates such a
stream once, writes every record as a gzip member of its own and a sidecar
index of their places, so that any record can be read alone.

Archives lie in a folder that every executor reaches.  Each task attempt
writes files of new names and reports them in its result, which is
checkpointed: files of lost attempts are never read.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bouquet.session import checkpoint_dir

CHUNK = 1 << 20
#: Digests of repeated pages are broadcast up to this number (some 60 bytes each).
BROADCAST_DIGESTS = 100_000
INDEXED = ".warc.gz"
INDEX = ".offsets.jsonl"


def _open(path: str):
    """The file system and plain path of a URI or local path."""
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("/") else path.replace("file:", "file://", 1))


def repeated_pages(pages: DataFrame, min_bytes: int) -> DataFrame:
    """``pages`` with payload (null html is empty), digest, and original: the page whose equal payload stands for this one's.

    Payloads of ``min_bytes`` or more that occur repeatedly are kept once, with
    the largest page_id.
    """
    checkpoint_dir(pages.sparkSession)
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    pages = pages.withColumn("digest", F.sha1(F.encode("payload", "utf-8"))).withColumn("bytes", F.octet_length("payload"))
    copies = pages.where(F.col("bytes") >= min_bytes).groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("n"))
    copies = copies.where("n > 1").select("digest", "kept").checkpoint()
    copies = F.broadcast(copies) if copies.count() <= BROADCAST_DIGESTS else copies
    return pages.join(copies, "digest", "left").withColumn("original", F.when(F.col("kept") != F.coalesce("page_id", F.lit(-1)), F.col("kept")))


def _record(page: dict, level_date: str) -> bytes:
    """One WARC record: the full response, or a revisit that keeps its HTTP header only."""
    payload = page["payload"].encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = page["original"] == page["original"] and page["original"] is not None
    block = http if revisit else http + payload
    name = lambda x: "<urn:page:>" if x is None or x != x else f"<urn:page:{int(x)}>"
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": name(page["page_id"]),
        "WARC-Date": level_date,
        "WARC-Target-URI": "".join((page["url"] or "").split()),
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if revisit:
        head |= {"WARC-Refers-To": name(page["original"]), "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    lines = "".join(f"{k}: {v}\r\n" for k, v in (head | {"Content-Length": len(block)}).items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 1000, level: int = 3, date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) as whole-file gzip archives under ``folder``; returns their paths."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _open(folder)
        store.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.stream.gz"
        packer, records = zlib.compressobj(level, wbits=31), 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for page in batch.to_dict("records"):
                    out.write(packer.compress(_record(page, date)))
                    records += 1
            out.write(packer.flush())
        if records:
            yield pd.DataFrame({"path": [f"{folder}/{name}"]})

    rows = repeated_pages(pages, min_bytes).select(F.col("page_id").cast("string").alias("page_id"), "url", "payload", "digest", F.col("original").cast("string").alias("original"))
    return rows.mapInPandas(write, "path string").checkpoint()


def _inflated(source) -> Iterator[bytes]:
    """The content of a gzip file of one or several members, in pieces of bounded size."""
    unpacker = zlib.decompressobj(wbits=31)
    while data := source.read(CHUNK):
        while data:
            yield unpacker.decompress(data, CHUNK)
            data = unpacker.unconsumed_tail
            if unpacker.eof:
                data = unpacker.unused_data
                unpacker = zlib.decompressobj(wbits=31)


def _records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header and bytes of each record in a stream of WARC records."""
    held = bytearray()

    def fill(enough) -> bool:
        while not enough():
            piece = next(pieces, None)
            if piece is None:
                return False
            held.extend(piece)
        return True

    while fill(lambda: b"\r\n\r\n" in held):
        end = held.index(b"\r\n\r\n") + 4
        head = header_fields(bytes(held[:end]))
        size = end + int(head["content-length"]) + 4
        if not fill(lambda: len(held) >= size):
            raise ValueError(f"archive ends within record {head.get('warc-record-id')}")
        yield head, bytes(held[:size])
        del held[:size]


def header_fields(head: bytes) -> dict[str, str]:
    """Header lines as names in lower case and values."""
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode().split("\r\n")[1:]) if k}


def normalise_archives(archives: DataFrame, folder: str, level: int = 3) -> DataFrame:
    """Rewrite archives (column path) with one gzip member per record; returns the new paths.

    Beside each new archive lies its index, a line per record with its id,
    offset and length.  Any gzip archive is accepted, also one that already
    has several members.  A task rewrites the archives of one partition of
    ``archives``, which is a single one after :func:`write_archives`.
    """

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (path for batch in batches for path in batch["path"]):
            (source, place), (store, root) = _open(path), _open(folder)
            store.create_dir(root, recursive=True)
            name, offset = uuid.uuid4().hex, 0
            with source.open_input_stream(place, compression=None) as stream, \
                    store.open_output_stream(f"{root}/{name}{INDEXED}", compression=None) as out, \
                    store.open_output_stream(f"{root}/{name}{INDEX}", compression=None) as index:
                for head, record in _records(_inflated(stream)):
                    member = gzip.compress(record, level, mtime=0)
                    out.write(member)
                    index.write(json.dumps({"id": head.get("warc-record-id"), "offset": offset, "length": len(member)}).encode() + b"\n")
                    offset += len(member)
            yield pd.DataFrame({"path": [f"{folder}/{name}"]})

    return archives.mapInPandas(rewrite, "path string").checkpoint()


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of normalised archives, each read alone by its place in the index.

    Returns page_id, url, record_type, refers_to, payload_bytes and
    payload_digest (SHA-1 in hex; both of the full payload, also for
    revisits), and payload (null for revisits).
    """
    columns = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        page = lambda x: int(x[10:-1]) if x and len(x) > 11 else None
        for path in (path for batch in batches for path in batch["path"]):
            store, place = _open(path)
            with store.open_input_stream(place + INDEX, compression=None) as index:
                entries = [json.loads(line) for line in index.read().splitlines()]
            rows, held = [], 0
            with store.open_input_file(place + INDEXED) as archive:
                for entry in entries:
                    record = gzip.decompress(archive.read_at(entry["length"], entry["offset"]))
                    head, _, block = record[:-4].partition(b"\r\n\r\n")
                    head, (http, _, payload) = header_fields(head), block.partition(b"\r\n\r\n")
                    revisit = head["warc-type"] == "revisit"
                    digest = head["warc-payload-digest"].removeprefix("sha1:") if revisit else hashlib.sha1(payload).hexdigest()
                    size = int(header_fields(http)["content-length"]) if revisit else len(payload)
                    rows.append((page(head["warc-record-id"]), head["warc-target-uri"], head["warc-type"], page(head.get("warc-refers-to")), size, digest, None if revisit else payload.decode()))
                    held += len(payload)
                    if held > 16 * CHUNK:
                        yield _frame(rows, columns)
                        rows, held = [], 0
            if rows:
                yield _frame(rows, columns)

    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload string"
    return archives.mapInPandas(read, schema)


def _frame(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    ids = ("page_id", "refers_to")  # as whole numbers, also where some are missing
    values = zip(*rows, strict=True)
    return pd.DataFrame({c: pd.array(x, dtype="Int64") if c in ids else list(x) for c, x in zip(columns, values, strict=True)})
