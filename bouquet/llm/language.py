"""Identify languages by rank-order profiles of letter n-grams.

A language's profile is the list of its most frequent n-grams.  A document's
own most frequent n-grams are compared with each profile by out-of-place
distance: how far each stands from its rank there, or the profile's full
length if it is missing.  The nearest profile names the language.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from bouquet.llm.text import bounded_batches

UNDETERMINED = "und"
GRAM_SIZES = (2, 3)
_BITS = np.uint64(21)  # a code point


@cache
def _letters() -> np.ndarray:
    """For every code point, itself if it is a letter, else a space."""
    return np.array([c if chr(c).isalpha() else 32 for c in range(sys.maxunicode + 1)], np.uint32)


def gram_codes(text: str | None) -> np.ndarray:
    """Every 2- and 3-gram of a text's letters as an integer, words parted by single spaces."""
    codes = _letters()[np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le"), np.uint32)].astype(np.uint64)
    space = codes == 32
    codes = codes[~space | ~np.roll(space, 1)]  # the first character is a space and follows the last one
    codes = np.concatenate([np.array([32], np.uint64), codes]) if len(codes) and codes[0] != 32 else codes
    if len(codes) < 2:
        return codes[:0]
    pairs = (codes[:-1] << _BITS) | codes[1:]
    return np.concatenate([pairs, (pairs[:-1] << _BITS) | codes[2:]])


def _profile(grams: np.ndarray, size: int) -> np.ndarray:
    """The most frequent grams, most frequent first; of equal counts the smaller code."""
    kinds, counts = np.unique(grams, return_counts=True)
    return kinds[np.argsort(-counts, kind="stable")[:size]]


def language_profiles(labelled: DataFrame, size: int = 400) -> DataFrame:
    """The ``size`` most frequent n-grams of each language: lang, gram, rank (from 0).

    ``labelled`` has text and lang; rows with a null in either teach nothing.
    All rows are counted; each task passes on one count per language and gram.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                grams, counts = np.unique(np.concatenate([gram_codes(text) for text in texts]), return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": grams.astype(np.int64), "n": counts})

    bounded_batches(labelled.sparkSession)
    counts = labelled.select("lang", "text").where("lang is not null and text is not null").mapInPandas(count, "lang string, gram long, n long")
    counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return counts.withColumn("rank", F.row_number().over(by_count) - 1).where(F.col("rank") < size).select("lang", "gram", "rank")


def identify_language(docs: DataFrame, profiles: DataFrame) -> DataFrame:
    """``docs`` with lang_pred and score (0 to 1, higher is nearer); columns of these names are replaced.

    Only text is looked at, whole.  A text that is null or has no letter is
    ``und`` with score 0, as is every text when there are no profiles.  Of two
    languages equally near, the first in code point order is taken.
    The profiles (a few hundred rows a language) travel with the tasks.
    """
    bounded_batches(docs.sparkSession)
    rows = profiles.toPandas().sort_values(["lang", "rank"])
    known = {lang: own["gram"].to_numpy(np.uint64) for lang, own in rows.groupby("lang")}
    size = max(map(len, known.values()), default=0)
    names = sorted(known)
    grams = np.unique(np.concatenate([*known.values(), np.zeros(1, np.uint64)]))  # code 0 stands in no text
    ranks = np.full((len(names), len(grams)), -1)
    for k, lang in enumerate(names):
        ranks[k, np.searchsorted(grams, known[lang])] = np.arange(len(known[lang]))

    def nearest(text: str | None) -> tuple[str, float]:
        own = _profile(gram_codes(text), size)
        if not len(own) or not names:
            return UNDETERMINED, 0.0
        at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
        there = np.where(grams[at] == own, ranks[:, at], -1)
        distance = np.where(there >= 0, np.abs(there - np.arange(len(own))), size).sum(axis=1)
        best = int(distance.argmin())
        return names[best], 1 - float(distance[best]) / (size * len(own))

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [nearest(text) for text in batch["text"]]
            yield batch.assign(lang_pred=[x for x, _ in found], score=[x for _, x in found])

    docs = docs.drop("lang_pred", "score")
    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return docs.mapInPandas(predict, schema)
