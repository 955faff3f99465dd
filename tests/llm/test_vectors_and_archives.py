"""Vector search against brute force, and archives read back as written."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
from pyspark.sql import functions as F

from bouquet.llm.vector_search import _survivors, nearest_vectors
from bouquet.llm.web_archive import normalise_archives, read_archives, write_archives
from bouquet.session import scratch_path


def test_nearest_vectors_match_brute_force(spark):
    rng = random.Random(2)
    rows = [(i, [rng.gauss(0, 1) for _ in range(12)]) for i in range(600)]
    rows[7] = (7, rows[8][1])  # a tie
    odd = [(601, None), (602, [1.0, None] * 6), (603, [float("nan")] * 12), (604, [float("inf")] * 12), (None, [1.0] * 12)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>")
    got = nearest_vectors(table, F.col("vec_id") % 50 == 0, block=128, query_block=8)
    floats = {r["vec_id"]: [math.floor(256 * x) for x in r["embedding"]] for r in table.where("vec_id < 600").collect()}
    expected = []
    for q in range(0, 600, 50):
        scores = sorted((-sum(a * b for a, b in zip(floats[q], floats[v])), v) for v in floats if v != q)
        expected += [(q, n, v, -s) for n, (s, v) in enumerate(scores[:5], 1)]
    assert sorted(tuple(r) for r in got.collect()) == expected


def test_reading_stops_when_few_vectors_can_still_be_among_the_best():
    rng = np.random.default_rng(3)
    for n in (4, 6, 20, 2000):
        vectors = np.floor(256 * rng.normal(size=(n, 32)))
        own = np.eye(min(n, 40), n, dtype=bool)
        alive = _survivors(vectors[:40], vectors, 5, own)
        scores = np.where(own, -np.inf, vectors[:40] @ vectors.T)
        best = np.argsort(-scores, axis=1)[:, : min(5, n - 1)]
        assert np.take_along_axis(alive, best, axis=1).all()
        assert not (alive & own).any() and alive.sum(axis=1).max() <= 20


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0]), (3, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in nearest_vectors(table, F.col("vec_id") == 0).collect()] == [(0, 1, 3, 256 * 512)]
    assert nearest_vectors(table.where("false"), F.col("vec_id") == 0).count() == 0


def test_archives_round_trip(spark):
    page = "<p>" + "é\r\n\r\n" * 400  # blank lines in a payload don't end its record
    pages = [(1, "http://a.example/1", page), (2, "http://a.example/2", page), (3, None, page), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (7, "u", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = scratch_path(spark, "archive-test")
    got = {r["page_id"]: r for r in read_archives(normalise_archives(write_archives(table, folder), folder)).collect()}
    assert len(got) == len(pages)
    for page_id, _, html in pages:
        payload, row = (html or "").encode(), got[page_id]
        repeat = page_id in (1, 2)
        assert (row["record_type"], row["refers_to"]) == (("revisit", 3) if repeat else ("response", None))
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert row["payload"] == (None if repeat else payload.decode())
    assert read_archives(normalise_archives(write_archives(table.where("false"), folder), folder)).count() == 0


def test_archives_keep_large_ids_beside_missing_ones_and_one_task_each(spark):
    rows = [(2**53 + 1, "u", "a" * 1500), (None, "u", "b"), (2**53 + 3, "u", "a" * 1500)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    folder = scratch_path(spark, "archive-test")
    got = {(r["page_id"], r["refers_to"]) for r in read_archives(normalise_archives(write_archives(pages, folder), folder)).collect()}
    assert got == {(2**53 + 1, 2**53 + 3), (None, None), (2**53 + 3, None)}
    many = normalise_archives(write_archives(pages.union(pages).repartition(5), folder), folder)
    held = many.groupBy(F.spark_partition_id()).count().collect()
    assert len(held) > 1
    assert all(r["count"] == 1 for r in held)
