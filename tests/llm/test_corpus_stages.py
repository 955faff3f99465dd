"""Stages of the corpus pipeline on small made-up tables."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string"


def test_texts_from_one_template_all_stay(spark):
    words = [f"w{i}" for i in range(110)]
    filled = ["other" if i in (15, 35, 55, 75, 95) else word for i, word in enumerate(words)]
    copy = [*words[:-1], "end"]
    docs = spark.createDataFrame([(k, " ".join(text), "en", "s") for k, text in enumerate([words, filled, copy])], SCHEMA)
    assert {r["doc_id"] for r in corpus_pipeline.remove_near_duplicates(spark, docs, "").collect()} == {0, 1}


def test_unlabelled_documents_with_letters_stay(spark):
    texts = ["the red roses", "ดอกกุหลาบ", "123 !?", "", None]
    docs = spark.createDataFrame([(k, text, None, "s") for k, text in enumerate(texts)], SCHEMA)
    assert {(r["doc_id"], r["lang"]) for r in corpus_pipeline.identify_languages(spark, docs, "").collect()} == {(0, None), (1, None)}


@pytest.fixture(scope="module")
def crowded(spark):
    """Made-up prose in two languages with every column name that the operators use themselves."""
    rng = random.Random(4)
    words = {"en": "the roses are red and violets blue in this garden".split(), "fr": "les fleurs sont belles dans le jardin et sous la pluie".split()}
    rows = [(k, " ".join(rng.choices(words[lang], k=rng.randint(30, 60))) + f" call a{k}@example.com", lang if k % 3 else None, f"s{k % 4}") for k, lang in enumerate(["en", "fr"] * 20)]
    rows += [(100, None, "en", "s0"), (101, "", None, None), (102, rows[0][1], "en", "s1")]
    names = "text_hash score lang_pred size bucket start quota order_key source_key source_size offset block block_words target draw words shard place spans first copies component_id cluster other.name".split()
    return spark.createDataFrame(rows, SCHEMA).select("*", F.length("text").alias("n_chars"), *(F.concat(F.lit(f"{name}-"), "doc_id").alias(name) for name in names))


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_other_columns_keep_their_values(spark, crowded, stage):
    out = stage(spark, crowded, "")
    assert out.columns == crowded.columns
    rows = out.collect()
    assert len(rows) > 20
    for row in rows:
        assert all(row[name] == f"{name}-{row.doc_id}" for name in crowded.columns[5:])
        assert row.n_chars == (None if row.text is None else len(row.text))


def test_pipeline_leaves_clean_masked_tokens(spark, crowded, scratch):
    crowded.write.parquet(f"{scratch}/documents.parquet")
    rows = corpus_pipeline.run(spark, scratch).collect()
    assert all(row.lossless and len(row.pieces) > 20 for row in rows)
    assert {row.doc_id for row in rows} <= set(range(40)) | {102}
    assert {0, 102} - {row.doc_id for row in rows}  # copies of one another
    assert all(row.lang in ("en", "fr") for row in rows)
