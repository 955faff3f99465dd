"""Remove long passages that stand in an earlier document, by compacting a De Bruijn graph of word k-mers.

A passage repeats if ``WINDOW`` consecutive words also start in a document
with a smaller id.  Comparing every window of a corpus would shuffle a row per
word.  Instead each document is a path through a graph whose edges are its
k-mers, and only some nodes of the path are kept: the k-mer with the smallest
hash among those of each window, so equal windows keep equal nodes.  Per
node, Spark aggregates the documents that pass through it and whether they
all arrive and leave the same way.  Along a stretch without branches all
documents are the same, so one node decides for every window that lies within
the stretch.  Only windows that reach over a branching point, at the edges of
passages, are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bouquet.llm.text import LAST_ID, gram_hashes, join_hashes, small, word_hashes
from bouquet.session import checkpoint_dir

WINDOW = 50
#: Words in a k-mer; at least half a window, so that neighbouring nodes of a path overlap or touch.
MER = 26


#: Words handled at a time, or one longer text.
CHUNK_WORDS = 300_000


def _lowest(values: np.ndarray, span: int) -> np.ndarray:
    """The place of the smallest of every ``span`` neighbouring values, the first of equals."""
    low, at, width, n = values, np.arange(len(values)), 1, len(values) - span + 1
    while width < span:  # runs of doubling width, the last two overlapping
        step = min(width, span - width)
        left, right = slice(None, len(low) - step), slice(step, None)
        at = np.where(low[right] < low[left], at[right], at[left])
        low = np.minimum(low[left], low[right])
        width += step
    return at[:n]


class Paths:
    """The paths of some texts with at least a window of words each, laid end to end."""

    def __init__(self, texts: list[np.ndarray]):
        lengths = np.array([len(words) for words in texts])
        self.end = np.cumsum(lengths)  # of each text
        self.begin = self.end - lengths
        self.mers = gram_hashes(np.concatenate(texts), MER)
        text = np.repeat(np.arange(len(texts)), lengths)
        self.start = np.flatnonzero(text[: 1 - WINDOW] == text[WINDOW - 1 :])  # of each window
        lowest = _lowest(self.mers, WINDOW - MER + 1)[self.start]  # never falls from one window to the next
        new = np.diff(lowest, prepend=-1) > 0
        self.places = lowest[new]  # of the nodes that are kept
        self.node = np.cumsum(new) - 1  # of each window
        self.text = text[self.places]  # of each node
        self.window_text = text[self.start]


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, Paths]]:
    """Row numbers and paths of the texts that have a window, some at a time."""
    rows, texts, size = [], [], 0
    for row, text in enumerate(batch.column("text")):
        words = word_hashes(text.as_py())
        if len(words) >= WINDOW:
            rows.append(row), texts.append(words)
            size += len(words)
        if size >= CHUNK_WORDS:
            yield np.array(rows), Paths(texts)
            rows, texts, size = [], [], 0
    if rows:
        yield np.array(rows), Paths(texts)


def _nodes(docs: DataFrame) -> DataFrame:
    """One row per node of each document's path: mer, doc_id, text_hash, place, and hashes of the ways in and out."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, hashes = batch.column("doc_id").to_numpy(), batch.column("text_hash").to_numpy()
            for rows, path in _chunks(batch):
                # The next k-mer and its distance tell all words between; at the ends, the text's first or last k-mer.
                places, text = path.places, path.text
                first, last = np.diff(text, prepend=-1) > 0, np.diff(text, append=len(rows)) > 0
                came_from = np.where(first, path.begin[text], np.roll(places, 1))
                goes_to = np.where(last, path.end[text] - MER, np.roll(places, -1))
                before, after = (
                    join_hashes(join_hashes(path.mers[stop], np.zeros(1, np.uint64)), (gap * 2 + at_end).astype(np.uint64)).view(np.int64)
                    for stop, gap, at_end in ((came_from, places - came_from, first), (goes_to, goes_to - places, last))
                )
                row = rows[text]
                columns = [path.mers[places].view(np.int64), ids[row], hashes[row], (places - path.begin[text]).astype(np.int32), before, after]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["mer", "doc_id", "text_hash", "place", "before", "after"])

    return docs.mapInArrow(read, "mer long, doc_id long, text_hash long, place int, before long, after long")


def _covered(starts: np.ndarray, n: int) -> np.ndarray:
    """Words that windows with these starts cover."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(starts + WINDOW, minlength=n + 1)
    return np.cumsum(change[:n]) > 0


def _lists(values: np.ndarray, text: np.ndarray, n: int) -> pa.ListArray:
    """One list per text of the values that belong to it."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(n + 1)).astype(np.int32)), pa.array(values))


def _judged(docs: DataFrame) -> DataFrame:
    """Rows with shared nodes: doc_id, text_hash, removed (ranges of words), and windows left to compare (place, hash).

    ``docs`` has the shared nodes in arrays: place, first_id, one_before and one_after.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, path in _chunks(batch):
                places, text, n = path.places, path.text, len(path.places)
                part = batch.take(pa.array(rows))
                ids = part.column("doc_id").to_numpy()
                place, first_id, before, after = (
                    part.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("place", "first_id", "one_before", "one_after")
                )
                at = np.searchsorted(places, place + np.repeat(path.begin, part.column("place").value_lengths().to_numpy()))
                first = np.full(n, LAST_ID)
                repeats, one_before, one_after = np.zeros((3, n), bool)
                repeats[at], first[at], one_before[at], one_after[at] = True, first_id, before, after
                # How far the text around a node is the same wherever the node stands.
                order = np.arange(n)
                back = np.maximum.accumulate(np.where(one_before, -1, order))
                ahead = np.minimum.accumulate(np.where(one_after, n, order)[::-1])[::-1]
                from_word = np.where(back < np.searchsorted(text, text), path.begin[text], places[back])
                to_word = np.where(ahead >= np.searchsorted(text, text, side="right"), path.end[text], places[np.minimum(ahead, n - 1)] + MER)
                start, node = path.start, path.node
                known = (from_word[node] <= start) & (to_word[node] >= start + WINDOW)
                removed = _covered(start[repeats[node] & known & (first[node] < ids[text[node]])], path.end[-1])
                # Runs of removed words, ended where a text ends.
                heads, tails = removed.copy(), removed.copy()
                heads[1:] &= ~removed[:-1]
                tails[:-1] &= ~removed[1:]
                heads[path.begin], tails[path.end - 1] = removed[path.begin], removed[path.end - 1]
                runs = np.stack([np.flatnonzero(heads), np.flatnonzero(tails) + 1], axis=1)
                of = np.searchsorted(path.end, runs[:, 0], side="right")
                ranges = _lists((runs - path.begin[of][:, None]).astype(np.int32).ravel(), np.repeat(of, 2), len(rows))
                left = repeats[node] & ~known
                open_at, of = start[left], path.window_text[left]
                hashes = join_hashes(path.mers[open_at], path.mers[open_at + WINDOW - MER]).view(np.int64)
                open_lists = _lists((open_at - path.begin[of]).astype(np.int32), of, len(rows)), _lists(hashes, of, len(rows))
                columns = [part.column("doc_id"), part.column("text_hash"), ranges, *open_lists]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "removed", "open_at", "open_hash"])

    return docs.mapInArrow(judge, "doc_id long, text_hash long, removed array<int>, open_at array<int>, open_hash array<long>")


def without_repeated_spans(docs: DataFrame) -> DataFrame:
    """What stays of every row of ``docs``: doc_id, n_words, n_removed, kept_text.

    A word goes if it lies in a window of 50 consecutive words that also
    starts in a document with a smaller doc_id.  All windows are judged on the
    texts as given.  ``kept_text`` has the other words, parted by single
    spaces.  Null and empty texts have no words; shorter ones keep all.  A row
    without doc_id comes after all others; rows that repeat an id are one
    document and don't remove each other's words.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.coalesce("doc_id", F.lit(LAST_ID)).alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    nodes = _nodes(docs)
    shared = (
        nodes.groupBy("mer")
        .agg(
            F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"),
            (F.min("before") == F.max("before")).alias("one_before"), (F.min("after") == F.max("after")).alias("one_after"),
        )
        .where("first_id < last_id")
        .drop("last_id")
    )
    paths = nodes.select("mer", "doc_id", "text_hash", "place").join(shared, "mer").groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.struct("place", "first_id", "one_before", "one_after")).alias("shared")
    )
    nodes_of = [F.col(f"shared.{c}").alias(c) for c in ("place", "first_id", "one_before", "one_after")]
    judged = _judged(docs.join(paths, ["doc_id", "text_hash"]).select("doc_id", "text_hash", "text", *nodes_of)).distinct().checkpoint()

    windows = judged.select("doc_id", "text_hash", F.inline(F.arrays_zip(F.col("open_at").alias("at"), F.col("open_hash").alias("hash"))))
    first = windows.groupBy("hash").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id")
    late = windows.join(first, "hash").where("first_id < doc_id").groupBy("doc_id", "text_hash").agg(F.collect_list("at").alias("late"))
    removals = judged.select("doc_id", "text_hash", "removed").join(late, ["doc_id", "text_hash"], "left").where("size(removed) > 0 or late is not null").checkpoint()
    removals = small(removals, 60 + 4 * F.size("removed") + 4 * F.coalesce(F.size("late"), F.lit(0)))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, removed, late in zip(batch["text"], batch["removed"], batch["late"], strict=True):
                words = (text or "").encode().split()
                gone = np.zeros(len(words), bool)
                if late is not None:
                    gone = _covered(np.asarray(late), len(words))
                for start, end in np.reshape(removed if removed is not None else [], (-1, 2)).astype(int):
                    gone[start:end] = True
                kept = [word for word, out in zip(words, gone.tolist(), strict=True) if not out] if gone.any() else words
                rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            made = pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_text"], index=batch.index)
            yield pd.concat([batch[["doc_id"]], made], axis=1)

    out = docs.join(removals, ["doc_id", "text_hash"], "left").mapInPandas(cut, "doc_id long, n_words long, n_removed long, kept_text string")
    return out.withColumn("doc_id", F.nullif("doc_id", F.lit(LAST_ID)))
