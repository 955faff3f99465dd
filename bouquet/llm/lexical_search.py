"""Rank all documents for short queries by the terms they share, reading the texts themselves.

There is no index of the documents.  The terms of all queries go into one
Aho-Corasick automaton that every task holds.  Each term has a space as guard
on either side and every other character that is no part of a term counts as
a space, so the automaton meets whole terms only.  Each term leads to the
queries that hold it.

A first pass over the documents counts how many hold each term, a second one
counts again, scores, and passes on the best documents of each task.  Nothing
grows with the documents but the time to read them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from operator import itemgetter

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from bouquet.llm.text import LAST_ID, bounded_batches
from bouquet.session import checkpoint_dir

#: ASCII letters become lower case, digits stay, all other ASCII characters part terms.
_TERM_BYTES = bytes(ord(chr(b).lower()) if b >= 128 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
#: Texts of the queries in one automaton, in bytes; further queries get a scan of their own.
QUERY_BYTES = 16_000_000
#: Documents times queries scored at once.
_CELLS = 100_000

Batches = Iterator[pd.DataFrame]


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a text in order."""
    return (text or b"").translate(_TERM_BYTES).split()


@dataclass
class Queries:
    """Queries by position, with the distinct terms of all of them."""

    terms: list[bytes]
    holders: list[list[tuple[int, int]]]  # for each term, the queries that hold it and how often

    @classmethod
    def of(cls, texts: list[bytes | None]) -> Queries:
        holders: dict[bytes, list[tuple[int, int]]] = {}
        for query, text in enumerate(texts):
            for term, times in Counter(terms_of(text)).items():
                holders.setdefault(term, []).append((query, times))
        return cls(list(holders), list(holders.values()))

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Finds every term between its guards; a byte is a character here."""
        automaton = ahocorasick.Automaton()
        for number, term in enumerate(self.terms):
            automaton.add_word(f" {term.decode('latin-1')} ", number)
        automaton.make_automaton()
        return automaton

    def count(self, text: bytes | None) -> tuple[int, Counter]:
        """How many terms a text has, and how often each known one occurs."""
        guarded = b" " + (text or b"").translate(_TERM_BYTES) + b" "
        found = self.automaton.iter(guarded.decode("latin-1")) if self.terms else ()
        return len(guarded.split()), Counter(map(itemgetter(1), found))


def _statistics(batches: Batches, queries: Queries) -> Batches:
    """One row per known term with the task's documents that hold it; term -1 counts documents, -2 their terms."""
    holding, documents, length = np.zeros(len(queries.terms), np.int64), 0, 0
    for batch in batches:
        for text in batch["text"]:
            size, found = queries.count(text)
            documents, length = documents + (size > 0), length + size
            holding[list(found)] += 1
    seen = np.flatnonzero(holding)
    yield pd.DataFrame({"term": [-1, -2, *seen], "n": [documents, length, *holding[seen]]})


def _ranked(found: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best rows of each query."""
    found = found.sort_values(["query", "score", "place", "row"], ascending=[True, False, True, True])
    return found[found.groupby("query").cumcount() < k]


def _best(batches: Batches, queries: Queries, n_queries: int, weights: np.ndarray, documents: int, length: int, k: int) -> Batches:
    """The k best documents of the task for each query."""
    reach = np.array([len(x) for x in queries.holders], np.int64)
    first = np.cumsum(reach) - reach
    holder, times = np.array([x for own in queries.holders for x in own], np.int64).reshape(-1, 2).T
    least = np.ones(n_queries, np.int64)  # a document below this score cannot be among the best
    best = pd.DataFrame({c: np.zeros(0, np.int64) for c in ("query", "place", "row", "score")})
    for batch in batches:
        step = max(1, _CELLS // max(1, n_queries))
        for start in range(0, len(batch), step):
            part = batch.iloc[start : start + step]
            counts = [queries.count(text) for text in part["text"]]
            norm = np.array([12 * (75 + 25 * size * documents // max(1, length)) for size, _ in counts], np.int64)
            doc = np.repeat(np.arange(len(part)), [len(found) for _, found in counts])
            term = np.fromiter((t for _, found in counts for t in found), np.int64, len(doc))
            tf = np.fromiter((n for _, found in counts for n in found.values()), np.int64, len(doc))
            value = weights[term] * (1_000_000_000 * tf // (1000 * tf + norm[doc]))
            each = reach[term]  # from every term of a document to the queries that hold it
            at = np.repeat(first[term] - np.cumsum(each) + each, each) + np.arange(each.sum())
            scores = np.zeros((len(part), n_queries), np.int64)
            np.add.at(scores, (np.repeat(doc, each), holder[at]), np.repeat(value, each) * times[at])
            row, query = np.nonzero(scores >= least)
            new = pd.DataFrame({"query": query, "place": part["place"].to_numpy()[row], "row": part["row"].to_numpy()[row], "score": scores[row, query]})
            best = _ranked(pd.concat([best, new]), k)
            full = best.groupby("query")["score"].agg(["size", "min"]).query("size == @k")
            least[full.index] = full["min"]
    yield best


def _search_part(docs: DataFrame, texts: list[bytes | None], k: int) -> DataFrame:
    """The best documents for queries by their position in ``texts``."""
    queries, n_queries = Queries.of(texts), len(texts)
    counts = docs.select("text").mapInPandas(lambda batches: _statistics(batches, queries), "term long, n long")
    known = {row.term: row.n for row in counts.groupBy("term").agg(F.sum("n").alias("n")).collect()}
    documents, length = known.get(-1, 0), known.get(-2, 0)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * known.get(t, 0) + 1))) for t in range(len(queries.terms))], np.int64)

    found = docs.mapInPandas(lambda batches: _best(batches, queries, n_queries, weights, documents, length, k), "query long, place long, row long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "place", "row")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query", "rank", F.expr(f"nullif(place, {LAST_ID})").alias("doc_id"), "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best rows of ``docs`` (doc_id, text) for each row of ``items`` (item_id, text): item_id, rank, doc_id, score.

    Scores are whole numbers, so every run and every partitioning gives the
    same ranking.  A rare term counts more than a common one, repeats count
    less and less, and long documents need more of them.  Equal scores rank by
    doc_id, rows without one last.  Only scores above 0 are listed: texts that
    are null or without terms appear nowhere, on either side.  Rows that
    repeat, also in ``items``, are ranked each by itself.  Other columns are
    not looked at.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    bounded_batches(spark)
    text = F.col("text").cast("binary").alias("text")
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("place"), F.monotonically_increasing_id().alias("row"), text)
    items = items.select("item_id", text)
    size = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    parts = -(-size // QUERY_BYTES) or 1
    found = None
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        names = spark.createDataFrame([(query, item.item_id) for query, item in enumerate(own)], StructType([StructField("query", LongType()), items.schema["item_id"]]))
        ranked = _search_part(docs, [item.text for item in own], k).join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
        found = ranked if found is None else found.unionByName(ranked)
    return found
