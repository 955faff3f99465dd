"""Group near-duplicate documents: a multi-index Hamming join over MinHash signatures, confirmed on full word sets.

A document is the set of its 2-word shingles.  Its signature holds one
minimum hash per position; two documents with similarity J agree in about J
of the positions.  The first positions are split into chunks.  By the
pigeonhole principle, signatures that differ in fewer positions than twice
the number of chunks have a chunk with at most one difference, so each chunk
is indexed once for every position left out: all such pairs share an index
entry.

Entries are shared by large groups, so pairs are never formed within an
entry: its members are tied to one of them, drawn anew in each entry.  Of its
ties, each document confirms the likeliest on the full sets, which joins most
of a group.  Documents left outside the main component of their cluster then
meet all of the cluster, in blocks of bounded size that hold every text once.
Ties hold a cluster together however far apart their ends are, so members of
an entry meet even if neither is near the one they are tied to.  Only pairs
with near signatures are compared on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bouquet.llm.text import LAST_ID, attach, gram_hashes, small, word_hashes
from bouquet.operators.components import connected_components
from bouquet.session import checkpoint_dir, scratch_path

POSITIONS, CHUNKS, CHUNK = 96, 10, 5
#: Positions of 96 that may differ for a pair to be compared in full: five standard deviations above what similarity 0.8 gives.
MAX_DIFFERENT = 37
#: Documents of a cluster that meet in one task.
BLOCK = 512

_FACTORS = np.random.default_rng(20250101).integers(0, 2**63, POSITIONS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str | None, n: int) -> np.ndarray:
    """Sorted hashes of the distinct n-word shingles, A-Z folded; with fewer words, the whole sequence as one."""
    words = word_hashes(text, lower=True)
    return np.unique(gram_hashes(words, min(n, len(words)))) if len(words) else words


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash at each position."""
    pieces = [(shingles[at : at + 4096, None] * _FACTORS).min(axis=0) for at in range(0, len(shingles), 4096)]
    return np.minimum.reduce(pieces)


#: For every chunk and position left out of it, the positions that stay.
_INDEXED = np.array([[k * CHUNK + i for i in range(CHUNK) if i != out] for k in range(CHUNKS) for out in range(CHUNK)])


def index_keys(signature: np.ndarray) -> np.ndarray:
    """A key for every chunk and position left out of it."""
    return np.array([xxhash.xxh3_64_intdigest(part.tobytes(), at) for at, part in enumerate(signature[_INDEXED])], np.uint64)


def sketch(signature: np.ndarray) -> np.ndarray:
    """Four bits of every position, packed into longs, to count differing positions quickly.

    Low bits, as the high ones of a minimum are nearly always 0.
    """
    nibbles = (signature >> np.uint64(8) & np.uint64(15)).reshape(-1, 16) << (np.arange(16, dtype=np.uint64) * np.uint64(4))
    return np.bitwise_or.reduce(nibbles, axis=1)


def _different(a: str, b: str) -> Column:
    """Number of positions in which two sketches differ."""

    def count(k: int) -> str:
        x = f"({a}[{k}] ^ {b}[{k}])"
        pairs = f"({x} | shiftrightunsigned({x}, 1))"
        return f"bit_count(({pairs} | shiftrightunsigned({pairs}, 2)) & 1229782938247303441L)"  # 0x1111...

    return F.expr(" + ".join(count(k) for k in range(POSITIONS // 16)))


def count_different(sketches: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Number of positions in which each of ``sketches`` differs from ``other``."""
    x = sketches ^ other
    x |= x >> np.uint64(1)
    x |= x >> np.uint64(2)
    return np.bitwise_count(x & np.uint64(0x1111111111111111)).sum(axis=1)


def _fingerprints(docs: DataFrame, n: int) -> DataFrame:
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                shingles = shingle_set(text, n)
                if len(shingles):
                    mins = signature(shingles)
                    whole = xxhash.xxh3_64_intdigest(shingles.tobytes())
                    rows.append((len(shingles), np.uint64(whole).astype(np.int64), sketch(mins).astype(np.int64), index_keys(mins).astype(np.int64)))
                else:
                    rows.append((0, None, None, None))
            made = pd.DataFrame(rows, columns=["n_shingles", "set_key", "sketch", "keys"], index=batch.index).astype({"set_key": "Int64"})
            yield pd.concat([batch[["doc_id", "text_hash"]], made], axis=1)

    rows = docs.select(F.coalesce("doc_id", F.lit(LAST_ID)).alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInPandas(read, "doc_id long, text_hash long, n_shingles long, set_key long, sketch array<long>, keys array<long>")


def _confirmed(pairs: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, own = None, None
        for batch in batches:
            keep = []
            for a, text_a, text_b in zip(batch["a"], batch["text_a"], batch["text_b"], strict=True):
                if a != last:
                    last, own = a, shingle_set(text_a, n)
                other = shingle_set(text_b, n)
                both = len(np.intersect1d(own, other, assume_unique=True))
                keep.append(100 * both >= percent * (len(own) + len(other) - both))
            yield batch.loc[keep, ["a", "b"]]

    left = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return pairs.select("a", "b").join(right, "b").join(left, "a").mapInPandas(compare, "a long, b long")


def _given(doc_id: str) -> Column:
    """A doc_id as it was in the documents."""
    return F.nullif(F.col(doc_id), F.lit(LAST_ID))


def near_duplicates(docs: DataFrame, shingle: int = 2, percent: int = 80) -> DataFrame:
    """The group of every row of ``docs``: doc_id, text_hash, n_shingles, component_id, kept.

    Documents are linked when ``percent`` or more of the union of their
    shingle sets is common; ``component_id`` is the smallest doc_id reachable
    over links.  Empty and null texts have no shingles and no links.  ``kept``
    marks one document per group.  Equal sets are one node of the graph, so
    exact copies cost nothing.  Rows without doc_id come last (component_id
    null if they reach no other); rows that repeat an id are one document.
    """
    rows = _grouped(docs, shingle, percent).withColumn("component_id", F.coalesce("first.doc_id", "doc_id"))
    kept = F.col("doc_id") == F.col("component_id")
    return rows.select(_given("doc_id").alias("doc_id"), "text_hash", "n_shingles", _given("component_id").alias("component_id"), kept.alias("kept"))


def _grouped(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Every row of ``docs`` with the first doc_id and text_hash of its group: doc_id, text_hash, n_shingles, first.

    Rows without doc_id have LAST_ID; ``first`` is null for texts without shingles.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    rows = _fingerprints(docs, shingle).checkpoint()
    nodes = (
        rows.where("set_key is not null")
        .groupBy(F.col("set_key").alias("node"))
        .agg(F.min(F.struct("doc_id", "text_hash")).alias("first"))
    )
    marks = rows.where("set_key is not null").select(F.col("set_key").alias("node"), "sketch", "keys").dropDuplicates(["node"])
    members = marks.select("node", F.explode("keys").alias("key"))
    sketches = marks.select("node", "sketch").checkpoint()

    shared = members.groupBy("key").agg(F.min(F.struct(F.xxhash64("key", "node"), "node"))["node"].alias("centre"), F.count("*").alias("size")).where("size > 1")
    index = members.join(shared, "key").where("node != centre").select("node", "centre").distinct()
    stars = _with_distances(index.select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")), sketches).checkpoint()

    wanted = small(stars.select(F.col("a").alias("node")).distinct().union(stars.select("b").distinct()).distinct().join(nodes, "node").select("node", "first.*").checkpoint())
    path = scratch_path(spark, "near-duplicate-texts")
    ids = docs.select(F.coalesce("doc_id", F.lit(LAST_ID)).alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    ids.join(wanted, ["doc_id", "text_hash"]).select("node", "text").write.parquet(path)
    texts = spark.read.parquet(path)

    nearest = Window.partitionBy("b").orderBy("different", "a")
    likeliest = stars.where(F.col("different") <= MAX_DIFFERENT).withColumn("nth", F.row_number().over(nearest)).where("nth = 1").select("a", "b")
    links = _confirmed(likeliest, texts, shingle, percent).checkpoint()
    components = connected_components(links)
    merged = connected_components(_links_of_outsiders(stars, components, texts.join(sketches, "node"), shingle, percent))

    groups = _relabelled(nodes.join(components, "node", "left"), merged)
    smallest = groups.groupBy("component").agg(F.min("first").alias("first"))
    groups = groups.drop("first").join(smallest, "component").select(F.col("node").alias("set_key"), "first")
    return rows.select("doc_id", "text_hash", "n_shingles", "set_key").join(groups, "set_key", "left").drop("set_key")


def _with_distances(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Distinct pairs with the number of positions in which their signatures differ: a, b, different."""
    a = sketches.select(F.col("node").alias("a"), F.col("sketch").alias("sketch_a"))
    b = sketches.select(F.col("node").alias("b"), F.col("sketch").alias("sketch_b"))
    return pairs.distinct().join(a, "a").join(b, "b").select("a", "b", _different("sketch_a", "sketch_b").alias("different"))


def _relabelled(rows: DataFrame, merged: DataFrame, name: str = "component") -> DataFrame:
    """``rows`` (node, component, ...) with what their component belongs to after ``merged``, as column ``name``.

    A node without a component is one of its own.
    """
    own = rows.withColumn("component", F.coalesce("component", "node"))
    other = merged.select(F.col("node").alias("component"), F.col("component").alias("merged"))
    return own.join(other, "component", "left").withColumn(name, F.coalesce("merged", "component")).drop("merged")


def _links_of_outsiders(ties: DataFrame, components: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Links (a, b) between components of one cluster, a cluster being what ``ties`` connect.

    Every document outside its cluster's largest component meets the whole
    cluster, and is compared with those whose signature is near its own; of
    its links, one to each component is returned.  ``texts`` has node, text
    and sketch.  Clusters of two have been compared already.
    """
    component_of = lambda end: components.select(F.col("node").alias(end), F.col("component").alias(f"component_{end}"))
    between = ties.join(component_of("a"), "a", "left").join(component_of("b"), "b", "left")
    between = between.select(F.coalesce("component_a", "a").alias("a"), F.coalesce("component_b", "b").alias("b"))
    placed = _relabelled(texts.select("node").distinct().join(components, "node", "left"), connected_components(between), "cluster").checkpoint()
    parts = placed.groupBy("cluster", "component").agg(F.count("*").alias("size"))
    clusters = parts.groupBy("cluster").agg(F.max_by("component", F.struct("size", "component")).alias("main"), F.sum("size").alias("members"), F.max("size").alias("inside"))
    clusters = clusters.where("members > 2 and inside < members").select(
        "cluster", "main", F.ceil(F.col("members") / BLOCK).cast("int").alias("blocks"), F.ceil((F.col("members") - F.col("inside")) / BLOCK).cast("int").alias("outer_blocks")
    )
    rows = placed.join(clusters, "cluster").join(texts, "node")
    dealt = lambda blocks: F.pmod(F.xxhash64("node"), F.col(blocks)).cast("int")
    each = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    held = ["cluster", "node", "component", "text", "sketch"]
    members = rows.select(*held, F.lit(False).alias("outside"), dealt("blocks").alias("block"), each("outer_blocks").alias("outer_block"))
    outsiders = rows.where("component != main").select(*held, F.lit(True).alias("outside"), each("blocks").alias("block"), dealt("outer_blocks").alias("outer_block"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        sketches = np.stack(group["sketch"]).view(np.uint64)
        component, inside, found = group["component"].to_numpy(), ~group["outside"].to_numpy(bool), []
        near = {}
        for row in np.flatnonzero(~inside):
            others = np.flatnonzero(inside & (component != component[row]) & (count_different(sketches, sketches[row]) <= MAX_DIFFERENT))
            if len(others):
                near[row] = others
        if near:
            read = np.unique(np.concatenate([[*near], *near.values()]))
            sets = [shingle_set(text, n) for text in group["text"].iloc[read]]
            sizes = np.array([len(x) for x in sets])
            _, shingles = np.unique(np.concatenate(sets), return_inverse=True)
            starts = np.cumsum(sizes) - sizes
        for row, others in near.items():
            at, others_at = np.searchsorted(read, row), np.searchsorted(read, others)
            own = np.zeros(len(shingles), np.int32)
            own[shingles[starts[at] : starts[at] + sizes[at]]] = 1
            both = np.add.reduceat(own[shingles], starts)[others_at]
            linked = others[100 * both >= percent * (sizes[others_at] + sizes[at] - both)]
            _, one_each = np.unique(component[linked], return_index=True)
            found += [(component[row], component[other]) for other in linked[one_each]]
        return pd.DataFrame(found, columns=["a", "b"])

    return members.unionByName(outsiders).groupBy("cluster", "block", "outer_block").applyInPandas(compare, "a long, b long")


def without_near_duplicates(docs: DataFrame, shingle: int = 2, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, whether or not ids are missing or repeated.

    Texts without words are in no group and stay.
    """
    is_first = F.struct("doc_id", "text_hash") == F.col("first")
    texts = _grouped(docs, shingle, percent).where("first is not null").groupBy("doc_id", "text_hash").agg(F.min(is_first).alias("first__found"), F.count("*").alias("copies"))
    # Only what doesn't simply stay: texts to drop, and first ones that stand in several rows.
    marks = texts.where("not first__found or copies > 1").select(_given("doc_id").alias("doc_id"), "text_hash", "first__found").checkpoint()
    marked = attach(docs.withColumn("text_hash", F.xxhash64("text")), small(marks))
    out = marked.where("first__found is null")
    if not marks.where("first__found").isEmpty():
        out = out.unionByName(marked.where("first__found").dropDuplicates(["doc_id", "text_hash"]))
    return out.select(*docs.columns)
