"""Sampled segmentations of text into SentencePiece pieces, and back without loss.

The ways to cut a word into vocabulary pieces form a lattice.  Forward
filtering adds up the weight of all paths to each position; backward sampling
then walks from the word's end to its start, choosing each piece in
proportion to the weight of the paths through it, so a whole segmentation is
drawn with exactly its probability.  Random numbers are a hash of the row's
key, the word's place and the step: a row is cut alike in every run, on every
machine.

Lattices are built once for each different word, kept by the task for as long
as there is room, and sampled for all occurrences together, in arrays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from bouquet.llm.text import bounded_batches, text_parts

SPACE_MARK = "▁"
#: What is segmented by itself: a run without white space, with the space before it, or other white space.
UNIT = re.compile(r" ?\S+|\s")
#: Characters handled at a time, or one longer text.
CHUNK_CHARS = 300_000
#: Characters of words whose lattices a task keeps.
KEPT_CHARS = 500_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 20
_SHIFT = np.uint64(64 - _FILTER_BITS)


@dataclass
class Vocabulary:
    """Pieces of a model as plain data that travels with the tasks."""

    pieces: list[str]
    weights: np.ndarray  # log weight of each piece
    bytes_at: int  # id of the piece for byte 0; the other 255 follow
    byte_weight: float

    def decoded(self) -> list[bytes]:
        """The bytes that each id stands for."""
        out = [piece.replace(SPACE_MARK, " ").encode() for piece in self.pieces]
        out[self.bytes_at : self.bytes_at + 256] = [bytes([b]) for b in range(256)]
        return out


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a SentencePiece model with byte pieces.

    Models trained by merging rank their pieces instead of giving them
    probabilities; the piece of rank r weighs 1 / (r + 10), as word frequencies do.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    usable = np.array([not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)) for i in ids])
    ranks = np.array([-model.get_score(i) for i in ids])
    weights = np.where(usable, -np.log(np.maximum(ranks, 0) + 10), -np.inf)
    first = next(i for i in ids if model.is_byte(i))
    pieces = [model.id_to_piece(i) if usable[i] or i >= first and model.is_byte(i) else "" for i in ids]
    return Vocabulary(pieces, weights, first, -np.log(len(pieces) * 10.0))


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        return number


@dataclass
class Lattice:
    """The ways to cut words into pieces: a node after every character, and an edge for every piece that ends there."""

    start: np.ndarray  # node that each edge comes from, or -1 for the word's start
    piece: np.ndarray  # id of each edge's piece, or -1 - code point for a character written as bytes
    below: np.ndarray  # chance of the edges before it into the same node, together
    last_edge: np.ndarray  # of each node
    word_end: np.ndarray  # last node of each word

    def extend(self, other: Lattice) -> None:
        """Add the other's words after these.

        The arrays grow where they are, so that no second copy of them is ever held.
        """
        nodes, edges = np.int32(len(self.last_edge)), np.int32(len(self.start))
        start = np.where(other.start < 0, other.start, other.start + nodes)
        added = start, other.piece, other.below, other.last_edge + edges, other.word_end + nodes
        for kept, more in zip((self.start, self.piece, self.below, self.last_edge, self.word_end), added, strict=True):
            size = len(kept)
            kept.resize(size + len(more), refcheck=False)
            kept[size:] = more


class Segmenter:
    """Samples segmentations for many texts at once; built once per task."""

    def __init__(self, vocabulary: Vocabulary, sharpness: float):
        self.vocabulary = vocabulary
        keys, ids, weights, beginnings = [], [], [], set()
        for i in np.flatnonzero(np.isfinite(vocabulary.weights)):
            if SPACE_MARK not in vocabulary.pieces[i][1:]:  # units have their space in front
                hashes = self._hashes(vocabulary.pieces[i].replace(SPACE_MARK, " "))
                keys.append(hashes[-1])
                beginnings.update(hashes)
                ids.append(i)
                weights.append(vocabulary.weights[i] * sharpness)
        order = np.argsort(np.array(keys, np.uint64))
        self.keys, self.ids, self.weights = np.array(keys, np.uint64)[order], np.array(ids, np.int32)[order], np.array(weights)[order]
        self.longest = max(len(vocabulary.pieces[i]) for i in ids)
        # By the first bits of a hash: whether a piece begins so (or, rarely, does not), and where the keys with these bits lie.
        self.begins_piece = np.zeros(1 << _FILTER_BITS, bool)
        self.begins_piece[np.array(list(beginnings), np.uint64) >> _SHIFT] = True
        self.keys_before = np.searchsorted(self.keys >> _SHIFT, np.arange((1 << _FILTER_BITS) + 1, dtype=np.uint64)).astype(np.int32)
        self.most_keys = int(np.diff(self.keys_before).max())
        self.byte_weight = vocabulary.byte_weight * sharpness
        self._forget()

    def _forget(self) -> None:
        """Start with the lattices of no word."""
        self.words = _Numbers()
        self.known = self.lattice([])

    def lattices(self, texts: list[str]) -> tuple[list[np.ndarray], Lattice]:
        """The words of each text by number, and the lattices of all words known so far."""
        if len(self.known.last_edge) > KEPT_CHARS:
            self._forget()
        known, numbers = len(self.words), []
        for text in texts:
            units = UNIT.findall(f" {text}")
            numbers.append(np.fromiter(map(self.words.__getitem__, units), np.int64, len(units)))
        self.known.extend(self.lattice(list(islice(self.words, known, None))))
        return numbers, self.known

    @staticmethod
    def _hashes(text: str) -> list[int]:
        """Hashes of the first character, the first two, and so on."""
        values = [0]
        for c in text:
            values.append(((values[-1] + ord(c) + 1) * int(_BASE)) % 2**64)
        return values[1:]

    def _slots(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are those of whole pieces, and the places of these pieces among the keys."""
        first = self.keys_before[values >> _SHIFT]
        slot = np.minimum(first, len(self.keys) - 1)
        for step in range(1, self.most_keys):  # keys that share their first bits
            other = np.flatnonzero(self.keys[slot] < values)
            slot[other] = np.minimum(first[other] + step, len(self.keys) - 1)
        hit = np.flatnonzero(self.keys[slot] == values)
        return hit, slot[hit]

    def lattice(self, units: list[str]) -> Lattice:
        """The lattices of some words.

        Nodes are numbered by their distance from the word's start, longer
        words first, so that all nodes of one distance, and the edges into
        them, lie side by side.
        """
        lengths = np.array([len(u) for u in units], np.int64)
        by_length = np.argsort(-lengths, kind="stable")
        bounds = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        codes = np.frombuffer("".join(units).encode("utf-32-le"), np.uint32).astype(np.uint64)
        row = np.empty(len(units), np.int64)
        row[by_length] = np.arange(len(units))
        depth = np.arange(len(codes)) - np.repeat(bounds[:-1], lengths)
        levels = np.concatenate([[0], np.cumsum(np.bincount(depth), dtype=np.int64)])  # first node of each distance
        node = levels[depth] + np.repeat(row, lengths)  # after each character
        left = np.repeat(lengths, lengths) - depth  # characters to the word's end

        starts, ends, ranks, pieces, weights = [], [], [], [], []
        count = np.zeros(len(codes), np.int64)  # edges into each node

        def add(found: np.ndarray, length: int, piece: np.ndarray, weight: np.ndarray) -> None:
            end = node[found + length - 1]
            starts.append(np.where(depth[found] > 0, node[found - 1], -1)), ends.append(end), ranks.append(count[end])
            pieces.append(piece), weights.append(weight)
            count[end] += 1

        value, at = np.zeros(len(codes), np.uint64), np.arange(len(codes))
        for length in range(1, self.longest + 1):
            if length > 1:
                keep = np.flatnonzero(left[at] >= length)
                at, value = at[keep], value[keep]
            if not len(at):
                break
            value = (value + codes[at + length - 1] + np.uint64(1)) * _BASE
            goes_on = np.flatnonzero(self.begins_piece[value >> _SHIFT])
            at, value = at[goes_on], value[goes_on]
            hit, slot = self._slots(value)
            add(at[hit], length, self.ids[slot], self.weights[slot])
            if length == 1:
                rare = np.flatnonzero(count[node] == 0)  # no piece of its own: its bytes
                add(rare, 1, -1 - codes[rare].astype(np.int32), _byte_count(codes[rare]) * self.byte_weight)
        edges = np.concatenate([[0], np.cumsum(count)])  # first edge into each node
        start, piece, path = np.empty(edges[-1], np.int32), np.empty(edges[-1], np.int32), np.empty(edges[-1])
        for begin, end, rank, what, weight in zip(starts, ends, ranks, pieces, weights, strict=True):
            slot = edges[end] + rank  # shorter pieces first
            start[slot], piece[slot], path[slot] = begin, what, weight

        # Forward filtering, one character further in all words at a time.
        total = np.zeros(len(codes) + 1)  # log weight of all paths to each node; the last is a word's start
        below = np.empty(len(start))
        for lo, hi in zip(levels[:-1].tolist(), levels[1:].tolist(), strict=True):
            here, heads, sizes = slice(edges[lo], edges[hi]), edges[lo:hi] - edges[lo], count[lo:hi]
            sums = path[here] + total[start[here]]
            top = np.maximum.reduceat(sums, heads)
            share = np.exp(sums - np.repeat(top, sizes))
            sums = np.add.reduceat(share, heads)
            total[lo:hi] = top + np.log(sums)
            share /= np.repeat(sums, sizes)
            before = np.cumsum(share) - share
            below[here] = before - np.repeat(before[heads], sizes)
        return Lattice(start, piece, below, (edges[1:] - 1).astype(np.int32), node[bounds[1:] - 1].astype(np.int32))

    def sample(self, texts: list[str], seeds: np.ndarray) -> list[np.ndarray]:
        """Piece ids of every text (not empty), drawn by its seed."""
        per_text, known = self.lattices(texts)
        counts = np.array([len(x) for x in per_text])
        unit = np.concatenate(per_text)
        place = np.arange(len(unit)) - np.repeat(np.cumsum(counts) - counts, counts)
        noise = _mix(np.repeat(seeds, counts) ^ _mix(place.astype(np.uint64)))

        # Backward sampling: all words step from their ends to their starts together.
        active, at = np.arange(len(unit)), known.word_end[unit]
        steps = []
        while len(active):
            chance = (_mix(noise[active] + np.uint64((len(steps) + 1) * int(_BASE) % 2**64)) >> np.uint64(11)) / 2.0**53
            edge = known.last_edge[at]  # long pieces are the likely ones
            back = np.flatnonzero(known.below[edge] > chance)
            while len(back):
                edge[back] -= 1
                back = back[known.below[edge[back]] > chance[back]]
            steps.append((active, known.piece[edge]))
            at = known.start[edge]
            more = np.flatnonzero(at >= 0)
            active, at = active[more], at[more]
        taken = np.zeros(len(unit), np.int64)  # pieces of each word, which were drawn from last to first
        for step, (who, _) in enumerate(steps, 1):
            taken[who] = step
        ends = np.cumsum(taken)
        what = np.empty(ends[-1], np.int32)
        for step, (who, pieces) in enumerate(steps, 1):
            what[ends[who] - step] = pieces
        ids = self._with_bytes(what)
        sizes = np.where(what < 0, _byte_count(np.maximum(-1 - what, 0)), 1)
        cuts = np.cumsum(sizes)[ends[np.cumsum(counts) - 1] - 1]  # after each text's last piece
        return np.split(ids, cuts[:-1])

    def _with_bytes(self, pieces: np.ndarray) -> np.ndarray:
        """Characters written as bytes replaced by the pieces of their bytes."""
        rare = np.flatnonzero(pieces < 0)
        if not len(rare):
            return pieces.astype(np.int32)
        spelled = [np.frombuffer(chr(-1 - c).encode(), np.uint8).astype(np.int64) + self.vocabulary.bytes_at for c in pieces[rare].tolist()]
        sizes = np.ones(len(pieces), np.int64)
        sizes[rare] = [len(x) for x in spelled]
        out = np.repeat(pieces, sizes)
        out[np.repeat(pieces < 0, sizes)] = np.concatenate(spelled)
        return out.astype(np.int32)


def _byte_count(codes: np.ndarray) -> np.ndarray:
    """Bytes of code points in UTF-8."""
    return 1 + (codes >= 0x80).astype(np.int64) + (codes >= 0x800) + (codes >= 0x10000)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit over all 64."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


Batches = Iterator[pa.RecordBatch]


def _with_pieces(batches: Batches, vocabulary: Vocabulary, key: str, seed: int, sharpness: float) -> Batches:
    segmenter = Segmenter(vocabulary, sharpness)
    for part in text_parts(batches, CHUNK_CHARS):
        texts, keys = part.column("text").to_pylist(), part.column(key).to_pylist()
        held = [row for row, text in enumerate(texts) if text]
        sizes, ids = np.zeros(len(texts) + 1, np.int32), [np.zeros(0, np.int32)]
        if held:
            seeds = np.array([xxhash.xxh3_64_intdigest(str(keys[row]), seed) for row in held], np.uint64)
            ids = segmenter.sample([texts[row] for row in held], seeds)
            sizes[np.array(held) + 1] = [len(x) for x in ids]
        missing = np.array([*(text is None for text in texts), False])
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes, dtype=np.int32), mask=missing), pa.array(np.concatenate(ids)))
        yield part.append_column("pieces", lists)


def _spelled(pieces: pa.ListArray, words: list[bytes]) -> list[bytes | None]:
    """The text of every list of ids, in UTF-8 and without the space that it begins with."""
    parts = [words[i] for i in pieces.flatten().to_numpy().tolist()]
    out, start = [], 0
    for size in pieces.value_lengths().to_pylist():
        out.append(None if size is None else b"".join(parts[start : start + size])[1:])
        start += size or 0
    return out


def encode_pieces(docs: DataFrame, model_file: str, key: str = "doc_id", seed: int = 7, sharpness: float = 1.0) -> DataFrame:
    """``docs`` with pieces (array of ids), a segmentation of text sampled by the row's key.

    ``sharpness`` raises the weights to a power: above 1 likely pieces gain,
    near 0 all segmentations are alike.  Characters without a piece are
    written as bytes, and the text's first piece begins with a space, as the
    model expects.  A null text gives null, an empty one no pieces.  Rows with
    equal key and text are cut alike.  A column called pieces is replaced.
    """
    vocabulary = load_vocabulary(model_file)
    bounded_batches(docs.sparkSession)
    docs = docs.drop("pieces")
    schema = StructType([*docs.schema.fields, StructField("pieces", ArrayType(IntegerType()))])
    return docs.mapInArrow(lambda batches: _with_pieces(batches, vocabulary, key, seed, sharpness), schema)


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with decoded, the text that its pieces spell; null pieces give null."""
    words = load_vocabulary(model_file).decoded()

    def decode(batches: Batches) -> Batches:
        for batch in batches:
            texts = [None if text is None else text.decode() for text in _spelled(batch.column("pieces"), words)]
            yield batch.append_column("decoded", pa.array(texts, pa.string()))

    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(decode, StructType([*encoded.schema.fields, StructField("decoded", StringType())]))


def replace_text_by_pieces(docs: DataFrame, model_file: str, key: str = "doc_id", seed: int = 7, sharpness: float = 1.0) -> DataFrame:
    """``docs`` with pieces, as :func:`encode_pieces` gives them, and lossless instead of text.

    ``lossless`` tells whether decoding the pieces gave back the text exactly;
    true for a null text.  Both are done in one pass, so texts and pieces
    travel between Spark and Python once.  Columns called pieces or lossless
    are replaced.
    """
    vocabulary = load_vocabulary(model_file)
    words = vocabulary.decoded()
    bounded_batches(docs.sparkSession)
    docs = docs.drop("pieces", "lossless")

    def encode(batches: Batches) -> Batches:
        for part in _with_pieces(batches, vocabulary, key, seed, sharpness):
            texts = [None if text is None else text.encode() for text in part.column("text").to_pylist()]
            same = [text == spelled for text, spelled in zip(texts, _spelled(part.column("pieces"), words), strict=True)]
            yield part.append_column("lossless", pa.array(same)).drop_columns(["text"])

    kept = [field for field in docs.schema.fields if field.name != "text"]
    return docs.mapInArrow(encode, StructType([*kept, StructField("pieces", ArrayType(IntegerType())), StructField("lossless", BooleanType())]))
