"""What a word is, and how words become 64-bit hashes inside Python tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: White space that parts words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]"

#: A doc_id that sorts after every other, for rows without one.
LAST_ID = 2**63 - 1


def count_words(text: Column) -> Column:
    """Number of words in a text; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def attach(rows: DataFrame, found: DataFrame, keys: tuple[str, ...] = ("doc_id", "text_hash")) -> DataFrame:
    """``rows`` with the columns of ``found`` for the same keys, null where there are none; null keys equal each other."""
    other = found.withColumnsRenamed({k: f"{k}__found" for k in keys})
    same = [rows[k].eqNullSafe(other[f"{k}__found"]) for k in keys]
    return rows.join(other, same, "left").drop(*(f"{k}__found" for k in keys))


def bounded_batches(spark: SparkSession, size: str = "4m") -> None:
    """From now on the session hands texts to Python tasks in batches of about ``size``, however long they are."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


def text_parts(batches: Iterator[pa.RecordBatch], chars: int) -> Iterator[pa.RecordBatch]:
    """Batches cut between rows where their texts (column text) reach ``chars`` characters."""
    for batch in batches:
        lengths = pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // chars
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(start, end - start) for start, end in zip(cuts[:-1], cuts[1:], strict=True) if end > start)


def small(rows: DataFrame, bytes_each: Column | int = 40, limit: int = 64_000_000) -> DataFrame:
    """Checkpointed ``rows``, to be broadcast if together they are below ``limit`` bytes; else left to a shuffle join."""
    size = rows.agg(F.sum(F.lit(bytes_each) if isinstance(bytes_each, int) else bytes_each)).first()[0] or 0
    return F.broadcast(rows) if size <= limit else rows


def word_hashes(text: str | None, lower: bool = False) -> np.ndarray:
    """64-bit hash of every word in order; ``lower`` folds A-Z first."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = (data.lower() if lower else data).split()  # bytes split at exactly the white space of WORD
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two adjoining pieces from the hashes of each, element by element."""
    x = left * np.uint64(0x9E3779B97F4A7C15) + (right ^ np.uint64(0x632BE59BD9B4E019)) * np.uint64(0xC2B2AE3D27D4EB4F)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of n consecutive words (empty when there are fewer)."""
    if len(words) < n:
        return words[:0]
    piece, size, out, covered = words, 1, None, 0
    while True:  # pieces of doubling size, joined where n has a bit set
        if n & size:
            out = piece if out is None else join_hashes(out[: len(words) - covered - size + 1], piece[covered:])
            covered += size
        if covered == n:
            return out[: len(words) - n + 1]
        piece = join_hashes(piece[:-size], piece[size:])
        size *= 2
