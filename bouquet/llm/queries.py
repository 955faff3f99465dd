"""The operators applied to the standard tables, one function per published result.

Each takes ``(spark, base_dir)``, where ``base_dir`` holds documents.parquet,
pages.parquet and embeddings.parquet, reads the whole table and returns one
row per document, page or hit with counts and digests of what the operator
found.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bouquet.llm.exact_duplicates import exact_duplicates
from bouquet.llm.language import identify_language, language_profiles
from bouquet.llm.lexical_search import rank_documents
from bouquet.llm.licenses import license_report
from bouquet.llm.line_quality import line_quality
from bouquet.llm.mixing import mix_sources
from bouquet.llm.near_duplicates import near_duplicates
from bouquet.llm.personal_data import KINDS, PATTERNS, SECRET, personal_spans
from bouquet.llm.pieces import replace_text_by_pieces
from bouquet.llm.repeated_spans import without_repeated_spans
from bouquet.llm.token_alignment import align_tokens, link_usage
from bouquet.llm.vector_search import nearest_vectors
from bouquet.llm.web_archive import normalise_archives, read_archives, write_archives
from bouquet.session import scratch_path


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a mix of all sources at weights 5, 2, 1 takes of each document.

    Columns: doc_id, size, source_size, target (its source's words to take),
    taken (words taken, repeats counted), shards (that its draws go to).
    """
    drawn = mix_sources(_table(spark, base_dir, "documents"))
    return drawn.groupBy("doc_id", "size", "source_size", "target").agg(
        F.sum("words").alias("taken"), F.sort_array(F.collect_list("shard")).alias("shards")
    )


def personal_data_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data per document: counts of pattern matches, a digest of them, and all spans.

    Spans are written kind:start:end (code points, end exclusive).  n_secret
    counts the secrets among them and n_spans all.
    """
    found = personal_spans(_table(spark, base_dir, "documents"))
    names = F.array(*map(F.lit, KINDS))
    fixed = F.filter("spans", lambda s: s["fixed"])
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    count = lambda spans, k: F.size(F.filter(spans, lambda s: s["kind"] == k)).cast("long")
    counts = [count(fixed, k).alias(f"n_{kind}") for k, kind in enumerate(PATTERNS)]
    totals = [count("spans", SECRET).alias("n_secret"), F.size("spans").cast("long").alias("n_spans")]
    return found.select("doc_id", *counts, F.sha2(written(fixed), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"), *totals)


def license_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence names and notices per document, with the places of the exact phrases."""
    joined: dict[str, Column] = {c: F.array_join(c, ",") for c in ("phrase_labels", "labels")}
    return license_report(_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
        joined["phrase_labels"].alias("base_labels"), joined["labels"].alias("labels"), "score",
    )


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts and the verdict of line-first cleaning per document."""
    return line_quality(_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost"
    )


def page_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """All pages written to archives, normalised, and read back: one row per page, repeats stored as revisits."""
    folder = scratch_path(spark, "warc")
    written = write_archives(_table(spark, base_dir, "pages"), f"{folder}/crawl")
    records = read_archives(normalise_archives(written, f"{folder}/indexed"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def vector_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest other vectors of every vector whose id is divisible by 50."""
    return nearest_vectors(_table(spark, base_dir, "embeddings"), is_query=F.col("vec_id") % 50 == 0)


def document_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language per document; a quarter of the documents is held out of learning to measure accuracy."""
    docs = _table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    profiles = language_profiles(docs.where(~held_out))
    return identify_language(docs.select("doc_id", "text"), profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def tokenizer_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> str:
    """A model's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """A sampled segmentation of every document, and whether it decodes to the same text."""
    encoded = replace_text_by_pieces(_table(spark, base_dir, "documents").select("doc_id", "text"), tokenizer_model())
    return encoded.select("doc_id", F.coalesce(F.size("pieces"), F.lit(0)).alias("n_pieces"), "pieces", "lossless")


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document and whether it is the one that stays."""
    return near_duplicates(_table(spark, base_dir, "documents"), shingle=2).drop("text_hash")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words per document, how many of them stand in a passage of an earlier document, and a digest of the rest."""
    kept = without_repeated_spans(_table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def exact_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document the first one with the same text, white space aside, and how many there are."""
    return exact_duplicates(_table(spark, base_dir, "documents"))


def benchmark_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item, by their terms."""
    return rank_documents(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def token_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece model cover each other in every document, with a digest of the groups."""
    aligned = align_tokens(_table(spark, base_dir, "documents"), tokenizer_model(name="byte_bpe_50k.json"), tokenizer_model())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return link_usage(aligned.withColumn("groups_sha256", digest).drop("groups"))
