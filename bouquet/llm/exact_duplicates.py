"""Find documents whose texts are the same, by an extendible-hash index over files that all executors share.

One pass over the documents writes the index's data: a short row for each
document and, once for each text that a task meets, the text itself.  The
leading bits of a text's hash choose its bucket.  A directory holds one slot
for every value of these bits; while a bucket is overfull, the directory
doubles and that bucket splits, the others just get more slots.  Each bucket
has one owner task, which walks through its range of hashes in order.  Texts
with equal hashes form a chain and are told apart by their bytes.

Texts repeated within a task travel once, so a text that makes up a third of
all documents reaches its owner about once for each task.
"""

from __future__ import annotations

import hashlib
import math
from collections import OrderedDict
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bouquet.llm.text import bounded_batches, small
from bouquet.session import checkpoint_dir, scratch_path

#: Texts that a task remembers, in bytes; what it forgets reaches the owner again, with the same result.
HELD_BYTES = 32_000_000
_SPACE = b" \t\n\v\f\r"
_DATA = "doc_id long, row long, hash long, digest string, first_id long, first_row long, copies long, text binary"
_GROUPS = "hash long, digest string, keep_id long, keep_row long, group_size long"

Batches = Iterator[pa.RecordBatch]


def normalised(data: bytes | None) -> bytes:
    """A text with every run of white space as one space; a null text is empty."""
    data = data or b""
    middle = b" ".join(data.split())  # bytes split at space, \t, \n, \v, \f and \r only
    if not middle:
        return b" " if data else b""
    return b" " * (data[0] in _SPACE) + middle + b" " * (data[-1] in _SPACE)


def _order(doc_id: int | None, row: int) -> tuple:
    """Sorts rows by id, those without one last, and rows of equal id by their place."""
    return doc_id is None, doc_id or 0, row


def _index_rows(batches: Batches, hash_bits: int) -> Batches:
    """A row for each document, then one for each different text in the task, with its first document and count."""
    schema = pa.schema([("doc_id", pa.int64()), ("row", pa.int64()), ("hash", pa.int64()), ("digest", pa.string()), ("first_id", pa.int64()), ("first_row", pa.int64()), ("copies", pa.int64()), ("text", pa.binary())])
    held, size = OrderedDict(), 0

    def entry(text: bytes) -> dict:
        code, digest, first, copies = held.pop(text)
        return {"hash": code, "digest": digest, "first_id": first[0], "first_row": first[1], "copies": copies, "text": text}

    for batch in batches:
        rows = []
        for doc_id, row, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "row", "text")), strict=True):
            text = normalised(text)
            if text in held:
                code, digest, first, copies = held[text]
                held[text] = code, digest, min(first, (doc_id, row), key=lambda x: _order(*x)), copies + 1
                held.move_to_end(text)
            else:
                code = (xxhash.xxh3_64_intdigest(text) >> (64 - hash_bits) << (64 - hash_bits)) - 2**63
                digest = hashlib.sha256(text).hexdigest()
                held[text] = code, digest, (doc_id, row), 1
                size += len(text)
            rows.append({"doc_id": doc_id, "row": row, "hash": code, "digest": digest})
            while size > HELD_BYTES and len(held) > 1:
                oldest = next(iter(held))
                size -= len(oldest)
                rows.append(entry(oldest))
        yield pa.RecordBatch.from_pylist(rows, schema)
    while held:
        rows, out = [], 0
        while held and out < HELD_BYTES // 8:
            rows.append(entry(next(iter(held))))
            out += len(rows[-1]["text"])
        yield pa.RecordBatch.from_pylist(rows, schema)


def _slot(depth: int) -> Column:
    """The first ``depth`` bits of a hash (1 at least)."""
    return F.shiftrightunsigned(F.col("hash").bitwiseXOR(F.lit(-(2**63))), 64 - depth)


def bucket_directory(hashes: DataFrame, capacity: int) -> tuple[DataFrame, int]:
    """The directory (slot, bucket) of an extendible hash over distinct ``hashes``, and its depth in bits.

    No bucket holds more than ``capacity`` hashes.  A bucket is named by its
    first slot, so its hashes are a range.  Slots without hashes are left out.
    """
    depth = max(1, math.ceil(math.log2(max(1, hashes.count()) * 2 / capacity)))  # as if doubled until half full on average
    settled, open_hashes = [], hashes
    while True:
        load = open_hashes.groupBy(_slot(depth).alias("slot")).count().checkpoint()
        overfull = load.where(F.col("count") > capacity).select("slot")
        settled.append((depth, load.where(F.col("count") <= capacity).select("slot")))
        if overfull.isEmpty():
            break
        open_hashes = open_hashes.withColumn("slot", _slot(depth)).join(overfull, "slot", "left_semi").select("hash")
        depth += 1
    slots = None
    for own, buckets in settled:
        first = F.shiftleft("slot", depth - own)
        buckets = buckets.select(F.explode(F.sequence(first, first + (1 << (depth - own)) - 1)).alias("slot"), first.alias("bucket"))
        slots = buckets if slots is None else slots.unionByName(buckets)
    return slots, depth


def _chains(batches: Batches) -> Batches:
    """One row for each different text, from entries in the order of their hashes."""
    schema = pa.schema([("hash", pa.int64()), ("digest", pa.string()), ("keep_id", pa.int64()), ("keep_row", pa.int64()), ("group_size", pa.int64())])
    chain, current = [], None

    def closed() -> list[dict]:
        if len({link["digest"] for link in chain}) < len(chain):
            raise ValueError("two different texts have the same SHA-256")
        return [{"hash": current, "digest": x["digest"], "keep_id": x["first"][0], "keep_row": x["first"][1], "group_size": x["copies"]} for x in chain]

    for batch in batches:
        rows = []
        for new in batch.to_pylist():
            if new["hash"] != current:
                rows += closed()
                chain, current = [], new["hash"]
            first = new["first_id"], new["first_row"]
            for link in chain:
                if link["text"] == new["text"]:
                    link["copies"] += new["copies"]
                    link["first"] = min(link["first"], first, key=lambda x: _order(*x))
                    break
            else:
                chain.append({"text": new["text"], "digest": new["digest"], "first": first, "copies": new["copies"]})
        yield pa.RecordBatch.from_pylist(rows, schema)
    yield pa.RecordBatch.from_pylist(closed(), schema)


def exact_duplicates(docs: DataFrame, capacity: int = 20_000, hash_bits: int = 64) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal if they are after each run of white space became one
    space; a null text counts as empty.  Of a group the row with the smallest
    doc_id is kept, rows without one come last, and of rows with equal ids
    just one is kept.  keep_id is null only if no row of the group has an id.
    Other columns of ``docs`` are not looked at.  An empty table gives an
    empty result.

    ``capacity`` is the number of different hashes in a bucket.  Fewer
    ``hash_bits`` make more texts share a hash; the result stays the same.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    folder = scratch_path(spark, "exact-index")
    bounded_batches(spark)
    rows = docs.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("row"), F.col("text").cast("binary").alias("text"))
    rows.mapInArrow(lambda batches: _index_rows(batches, hash_bits), _DATA).write.parquet(f"{folder}/data")
    data = spark.read.schema(_DATA).parquet(f"{folder}/data")
    entries = data.where("copies is not null").select("hash", "digest", "first_id", "first_row", "copies", "text")

    directory, depth = bucket_directory(entries.select("hash").distinct(), capacity)
    placed = entries.withColumn("slot", _slot(depth)).join(small(directory.checkpoint(), 16), "slot").drop("slot")
    owned = placed.repartition("bucket").sortWithinPartitions("bucket", "hash").drop("bucket")
    owned.mapInArrow(_chains, _GROUPS).write.parquet(f"{folder}/groups")

    repeated = spark.read.schema(_GROUPS).parquet(f"{folder}/groups").where("group_size > 1")
    members = data.where("copies is null").select("doc_id", "row", "hash", "digest")
    found = members.join(repeated, ["hash", "digest"], "left")
    alone = F.col("group_size").isNull()
    return found.select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("keep_row") == F.col("row"))).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
