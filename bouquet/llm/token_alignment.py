"""Align the tokens that two tokenizers cut the same texts into, and learn which tokens stand for each other.

Both token sequences spell the same bytes, so they can be compared by where
their tokens end.  Places where tokens of both end part the text into groups.
Mostly one token meets one token: the sequences then run along a diagonal, at
a fixed shift between the positions.  Once such a run has a few tokens, it is
jumped over in steps that double as long as the ends agree.  Where they part, the group is closed by
walking on with whichever token ends first, and the shift is set anew.

All tokens of a group are linked.  Links are counted over all documents, by
ids of the two vocabularies, which shows how usual each link of a document is.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bouquet.llm.text import bounded_batches, small, text_parts
from bouquet.session import checkpoint_dir, scratch_path

#: How byte-level models part a text before they merge bytes.
_BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACE_MARK = "▁"
#: A link is one number: the first token's id times this, plus the second's.
LINK = 1 << 32
#: Characters aligned at a time; a longer text is aligned by itself.
CHUNK_CHARS = 500_000
#: Tokens in a run before it is jumped over; most runs are shorter, for which steps cost less than jumps.
STEPS = 8

Batches = Iterator[pa.RecordBatch]


@dataclass
class Tokenizer:
    """Encodes texts, each with a space in front, and knows what bytes each id stands for."""

    encode: Callable[[list[str]], list[list[int]]]
    spelled: list[bytes]


def _byte_symbols() -> dict[str, int]:
    """Byte-level vocabularies write visible Latin-1 bytes as themselves and the others as the characters from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(others)}


@cache
def byte_level_tokenizer(content: bytes) -> Tokenizer:
    """A byte-level BPE model from the content of its tokenizer.json; its ids are its merge ranks.

    Strings of special tokens are encoded as plain text.
    """
    model = json.loads(content)
    special = {token["content"] for token in model["added_tokens"]}
    symbols = _byte_symbols()
    ranks = {bytes(symbols[c] for c in token): rank for token, rank in model["model"]["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding("byte-level", pat_str=_BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
    spelled = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        spelled[rank] = token
    return Tokenizer(lambda texts: [encoding.encode_ordinary(f" {text}") for text in texts], spelled)


@cache
def piece_tokenizer(content: bytes) -> Tokenizer:
    """A SentencePiece model from the content of its file; it puts the space in front by itself."""
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    spelled = [bytes([int(piece[3:-1], 16)]) if model.is_byte(i) else piece.replace(_SPACE_MARK, " ").encode() for i, piece in enumerate(map(model.id_to_piece, range(model.get_piece_size())))]
    return Tokenizer(lambda texts: model.encode(texts, num_threads=1), spelled)


def _run_length(a: list[int], b: list[int], i: int, j: int) -> int:
    """How many values agree one to one from a[i] and b[j] on."""
    left, run, step = min(len(a) - i, len(b) - j), 0, 1
    while run + step <= left and a[i + run : i + run + step] == b[j + run : j + run + step]:
        run += step
        step *= 2
    while step > 1:  # the run ends within the last step
        step //= 2
        if run + step <= left and a[i + run : i + run + step] == b[j + run : j + run + step]:
            run += step
    return run


def shared_ends(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """The positions in ``a`` and in ``b`` right after each value that both hold.

    Both lists ascend and end with the same value.
    """
    after_a, after_b, i, j, run, end = [], [], 0, 0, 0, len(a)
    while i < end:
        x, y = a[i], b[j]
        if x == y:
            i, j, run = i + 1, j + 1, run + 1
            after_a.append(i)
            after_b.append(j)
            if run == STEPS:
                jump, run = _run_length(a, b, i, j), 0
                after_a += range(i + 1, i + jump + 1)
                after_b += range(j + 1, j + jump + 1)
                i, j = i + jump, j + jump
            continue
        run = 0  # an irregular group: walk on to the next end that both share
        if x < y:
            i += 1
        else:
            j += 1
    return after_a, after_b


def _within(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... for each size in turn."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


@cache
def _numerals(count: int, mark: str) -> np.ndarray:
    """The numbers below ``count`` as text, each followed by ``mark``."""
    return np.array([f"{i}{mark}" for i in range(count)], object)


def _written(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, docs: np.ndarray, vocabularies: tuple[int, int]) -> list[str]:
    """The groups of each document as text, a1,a2|b1;a3|b2,b3; ``docs`` has the number of groups of each."""
    tokens = np.empty(len(a) + len(b), object)
    end_a, end_b = np.cumsum(size_a), np.cumsum(size_b)
    place_a = np.arange(len(a)) + np.repeat(end_b - size_b, size_a)  # a group's first tokens stand before its second ones
    place_b = np.arange(len(b)) + np.repeat(end_a, size_b)
    for ids, count, place, last, mark in ((a, vocabularies[0], place_a, end_a - 1, "|"), (b, vocabularies[1], place_b, end_b - 1, ";")):
        tokens[place] = _numerals(count, ",")[ids]
        tokens[place[last]] = _numerals(count, mark)[ids[last]]
    cuts = np.concatenate([[0], np.cumsum(size_a + size_b)])[np.concatenate([[0], np.cumsum(docs)])]
    return ["".join(tokens[start:end])[:-1] for start, end in zip(cuts[:-1], cuts[1:], strict=True)]


def _aligned(part: pa.RecordBatch, first: Tokenizer, second: Tokenizer, bytes_a: np.ndarray, bytes_b: np.ndarray) -> pa.RecordBatch:
    texts = [text or "" for text in part.column("text").to_pylist()]
    rows = [(x, y) if text and _spell(first, x) == _spell(second, y) == f" {text}".encode() else ([], []) for text, x, y in zip(texts, first.encode(texts), second.encode(texts), strict=True)]
    n_a, n_b = (np.array([len(row[side]) for row in rows], np.int64) for side in (0, 1))
    a, b = (np.fromiter(chain.from_iterable(row[side] for row in rows), np.int64, n.sum()) for side, n in ((0, n_a), (1, n_b)))

    after_a, after_b = map(np.array, shared_ends(np.cumsum(bytes_a[a]).tolist(), np.cumsum(bytes_b[b]).tolist()))
    size_a, size_b = np.diff(after_a, prepend=0).astype(np.int64), np.diff(after_b, prepend=0).astype(np.int64)
    doc = np.searchsorted(np.cumsum(n_a), after_a, side="left")  # texts end where tokens of both end, so no group spans two
    n_groups = np.bincount(doc, minlength=len(rows))
    n_links = np.bincount(doc, weights=size_a * size_b, minlength=len(rows)).astype(np.int64)

    partners = np.repeat(size_b, size_a)  # of every first token
    n_second = len(bytes_b)
    linked = np.repeat(a, partners) * n_second + b[np.repeat(np.repeat(np.cumsum(size_b) - size_b, size_a), partners) + _within(partners)]
    n_pairs = len(bytes_a) * n_second  # with the row in front, a pair still fits 64 bits
    own, times = np.unique(np.repeat(doc, size_a * size_b) * n_pairs + linked, return_counts=True)
    offsets = np.searchsorted(own, np.arange(len(rows) + 1) * n_pairs).astype(np.int32)
    of_first, of_second = np.divmod(own % n_pairs, n_second)
    return pa.RecordBatch.from_pydict({
        "doc_id": part.column("doc_id"),
        "n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links,
        "groups": pa.array(_written(a, b, size_a, size_b, n_groups, (len(bytes_a), len(bytes_b))), pa.string()),
        "links": pa.ListArray.from_arrays(offsets, of_first * LINK + of_second),
        "times": pa.ListArray.from_arrays(offsets, times),
    })


def _spell(tokenizer: Tokenizer, ids: list[int]) -> bytes:
    return b"".join(map(tokenizer.spelled.__getitem__, ids))


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """For each row of ``docs`` (doc_id, text) how the tokens of two models, a and b, cover each other.

    Returns doc_id, n_a and n_b (tokens), n_groups, n_links (all pairs of
    tokens that share a group), groups (ids as ``a1,a2|b1;a3|b2,b3``), and
    links with times: each different pair, a x LINK + b, and how often it
    occurs.  A text that is null or empty, or that one of the models doesn't
    give back byte by byte, has no tokens.  Other columns are not looked at.
    A task holds the tokens of CHUNK_CHARS characters, or of one longer text.
    """
    bounded_batches(docs.sparkSession)
    with open(byte_level_file, "rb") as a, open(piece_file, "rb") as b:  # the models travel with the tasks
        content = a.read(), b.read()

    def align(batches: Batches) -> Batches:
        first, second = byte_level_tokenizer(content[0]), piece_tokenizer(content[1])
        sizes = [np.array([len(x) for x in tokenizer.spelled]) for tokenizer in (first, second)]
        for part in text_parts(batches, CHUNK_CHARS):
            yield _aligned(part, first, second, *sizes)

    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links array<long>, times array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, schema)


def link_usage(aligned: DataFrame) -> DataFrame:
    """``aligned`` with n_best and count_sum instead of links and times.

    A link counts once for each document that holds it.  count_sum adds up
    the counts of a document's links; n_best is how many of these links have
    the highest count of all with their first token, ties included.  Both
    count repeated links repeatedly.  Rows that repeat count each by itself.
    """
    spark = aligned.sparkSession
    checkpoint_dir(spark)
    path = scratch_path(spark, "aligned")
    aligned.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    aligned = spark.read.parquet(path)
    links = aligned.select("row", F.explode(F.arrays_zip("links", "times")).alias("own")).select("row", F.col("own.links").alias("link"), F.col("own.times").alias("times"))
    by_first = Window.partitionBy(F.floor(F.col("link") / LINK))  # at most one row for each id of the second model
    usage = links.groupBy("link").agg(F.count("*").alias("count")).withColumn("best", F.col("count") == F.max("count").over(by_first))
    sums = links.join(small(usage.checkpoint()), "link").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum")
    )
    return aligned.join(sums, "row", "left").drop("row", "links", "times").fillna(0, ["n_best", "count_sum"])
