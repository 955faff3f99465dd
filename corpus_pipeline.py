"""From raw documents to training tokens, stage by stage.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame.  Its
result is written before the next stage reads it, so a lost executor costs a
part of one stage and no plan grows over the whole pipeline.  Documents need
doc_id, text, lang and source; other columns, whatever their names, keep
their values, except that n_chars follows the text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bouquet.llm.language import UNDETERMINED, identify_language, language_profiles
from bouquet.llm.mixing import mixed_documents
from bouquet.llm.near_duplicates import without_near_duplicates
from bouquet.llm.personal_data import mask_personal_data
from bouquet.llm.pieces import replace_text_by_pieces
from bouquet.llm.queries import tokenizer_model
from bouquet.session import checkpoint_dir, scratch_path


def _measured(docs: DataFrame) -> DataFrame:
    """n_chars, where there is such a column, of the text as it is now."""
    return docs.withColumns({c: F.length("text").cast(kind) for c, kind in docs.dtypes if c == "n_chars"})


def _with_other_columns(docs: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``stage`` applied to the columns it needs; the others travel in a single one, so that no operator meets their names."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "lang", "source")]
    if not others:
        return stage(docs)
    out = stage(docs.select("doc_id", "text", "lang", "source", F.struct(*(F.col(f"`{c}`") for c in others)).alias("other_columns")))
    return out.select(*(F.col("other_columns")[c].alias(c) if c in others else c for c in docs.columns))


def identify_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents written in a language that the labelled ones teach; others go.  A missing lang is filled in.

    If no document is labelled, all that have a letter stay, with lang null.
    """
    checkpoint_dir(spark)
    profiles = language_profiles(docs).checkpoint()
    if profiles.isEmpty():
        return docs.where(F.regexp_like("text", F.lit(r"\p{L}")))

    def known(docs: DataFrame) -> DataFrame:
        found = identify_language(docs, profiles).where(F.col("lang_pred") != UNDETERMINED)
        return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)

    return _with_other_columns(docs, known)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates.

    Shingles of five words tell texts made from one template apart, which differ in a few words each.
    """
    return _with_other_columns(docs, lambda docs: without_near_duplicates(docs, shingle=5))


def mask_personal(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; null and empty texts stay as they are."""
    return _measured(_with_other_columns(docs, mask_personal_data))


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents in the proportions of the mix, repeated or left out as their source's weight asks.

    Null and empty texts add nothing to a mix and are left out.  There are as
    many shards as the session shuffles into, 64 at least.
    """
    shards = max(64, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return _measured(_with_other_columns(docs, lambda docs: mixed_documents(docs, shards=shards)))


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document: doc_id, lang, source, pieces, and lossless (they decode to the text).

    A null text has null pieces, an empty one none.
    """
    return replace_text_by_pieces(docs.select("doc_id", "lang", "source", "text"), tokenizer_model())


STAGES = [
    ("identify languages", identify_languages),
    ("remove near duplicates", remove_near_duplicates),
    ("mask personal data", mask_personal),
    ("mix sources", mix),
    ("encode pieces", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over documents.parquet in ``base_dir``."""
    docs, folder = spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet"), scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
