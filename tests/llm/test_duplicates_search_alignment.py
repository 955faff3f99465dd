"""Exact duplicates, ranked search and token alignment against direct computations, with odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
import sentencepiece
import tokenizers
from bouquet.llm import exact_duplicates as index
from bouquet.llm.exact_duplicates import exact_duplicates
from bouquet.llm.lexical_search import rank_documents
from bouquet.llm.token_alignment import LINK, align_tokens, link_usage, shared_ends

#: Columns beside doc_id and text have names that the operators use themselves.
SCHEMA = "doc_id long, text string, row string, hash string, score string, links string, rank string, bucket string"


def table(spark, rows):
    return spark.createDataFrame([(doc_id, text, *"abcdef") for doc_id, text in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def documents():
    """Made-up texts with copies, other white space, missing and repeated ids."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 4))) for _ in range(90)] + ["The", "THE", "x-y", "3.5", "漢字", "<|endoftext|>", "</s>"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(120)]
    texts += [*texts[:40], *texts[:9], *(text.replace(" ", " \n\t") for text in texts[:20]), *(f" {text}" for text in texts[:5])]
    odd = [None, "", " ", "\n \t", "...", " ", "▁ x", "a" * 30_000, " " * 3_000, "the " * 20_000, "\x00 a\x01"]
    rows = [(7 * n % 501, text) for n, text in enumerate([*texts, *odd])]
    return [*rows, (None, texts[0]), (None, "only here"), (3, texts[1]), rows[5], rows[5]]


@pytest.mark.parametrize(("capacity", "hash_bits"), [(20_000, 64), (8, 64), (4, 5)])
def test_exact_duplicates_match_grouping_by_text(spark, documents, monkeypatch, capacity, hash_bits):
    """Also with buckets that split and with many texts to a hash, and when tasks forget texts early."""
    monkeypatch.setattr(index, "HELD_BYTES", 2_000)
    found = exact_duplicates(table(spark, documents), capacity, hash_bits).collect()
    groups = defaultdict(list)
    for doc_id, text in documents:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = Counter()
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        expected.update((i, keep, len(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == expected
    kept = [r for r in found if r.kept]
    assert Counter(r.text_sha256 for r in kept) == {hashlib.sha256(text.encode()).hexdigest(): 1 for text in groups}
    assert all(r.doc_id == r.keep_id for r in kept)


def test_no_bucket_is_overfull_and_every_hash_has_one(spark):
    hashes = spark.range(3_000).selectExpr("xxhash64(id) as hash")
    directory, depth = index.bucket_directory(hashes, 8)
    load = hashes.withColumn("slot", index._slot(depth)).join(directory, "slot").groupBy("bucket").count().collect()
    assert sum(r["count"] for r in load) == 3_000
    assert max(r["count"] for r in load) <= 8
    assert len(load) < 2**depth  # buckets that had room did not split


def test_ranking_matches_scoring_every_document(spark, documents):
    items = [(n, text) for n, (_, text) in enumerate(documents[::9])] + [(500, None), (501, "..."), (502, "the THE x-y the"), (None, "the abc")]
    found = rank_documents(table(spark, documents), table(spark, items).withColumnRenamed("doc_id", "item_id"), k=7)
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    terms = [(doc_id, Counter(split(text))) for doc_id, text in documents]
    n_docs, length = sum(bool(c) for _, c in terms), sum(c.total() for _, c in terms)
    holding = Counter(term for _, c in terms for term in c)
    expected = Counter()
    for item, text in items:
        scored = []
        for doc_id, own in terms:
            norm = 75 + 25 * own.total() * n_docs // length
            weigh = lambda term, tf, norm=norm: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[term] + 1))) * (10**9 * tf // (1000 * tf + 12 * norm))
            scored.append((-sum(weigh(term, own[term]) for term in split(text) if own[term]), doc_id is None, doc_id))
        best = sorted(((s, none, doc_id or 0) for s, none, doc_id in scored if s < 0))[:7]
        expected.update((item, rank, None if none else doc_id, -s) for rank, (s, none, doc_id) in enumerate(best, 1))
    assert Counter(map(tuple, found.collect())) == expected


def test_queries_scanned_in_parts_rank_alike(spark, documents, monkeypatch):
    docs, items = table(spark, documents), table(spark, documents[:30]).withColumnRenamed("doc_id", "item_id")
    whole = Counter(map(tuple, rank_documents(docs, items).collect()))
    monkeypatch.setattr("bouquet.llm.lexical_search.QUERY_BYTES", 1_500)
    assert Counter(map(tuple, rank_documents(docs, items).collect())) == whole


def test_shared_ends():
    rng = random.Random(1)
    for _ in range(300):
        last = rng.randint(1, 60)
        a, b = (sorted({*rng.sample(range(1, last + 1), rng.randint(0, last)), last}) for _ in range(2))
        after_a, after_b = shared_ends(a, b)
        assert [a[i - 1] for i in after_a] == [b[i - 1] for i in after_b] == sorted(set(a) & set(b))
    assert shared_ends([], []) == ([], [])
    for length in range(1, 40):  # runs that are walked, and runs that are jumped over
        a, b = [*range(1, length + 1), length + 3], [*range(1, length + 1), length + 1, length + 2, length + 3]
        assert shared_ends(a, b) == ([*range(1, length + 2)], [*range(1, length + 1), length + 3])


def test_alignment_matches_cutting_by_shared_offsets(spark, documents):
    """Encoded here by the library that the model file belongs to."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    byte_level, pieces = tokenizers.Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    byte_level.encode_special_tokens = True
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = {256 + n: b for n, b in enumerate(b for b in range(256) if b not in visible)}
    spell_a = lambda i: bytes(hidden.get(ord(c), ord(c)) for c in byte_level.id_to_token(i))
    spell_b = lambda i: bytes([int(pieces.id_to_piece(i)[1:-1], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()

    rows = []
    for doc_id, text in documents:
        sides = [(byte_level.encode(f" {text}", add_special_tokens=False).ids, spell_a), (pieces.encode(text), spell_b)] if text else []
        if not text or any(b"".join(map(spell, ids)) != f" {text}".encode() for ids, spell in sides):
            rows.append((doc_id, [], []))
            continue
        ends, tokens = [], []
        for ids, spell in sides:
            at, own = 0, []
            for i in ids:
                own.append((at := at + len(spell(i)), i))
            tokens.append(own)
            ends.append({end for end, _ in own})
        groups = []
        left, right = (iter(own) for own in tokens)
        for end in sorted(ends[0] & ends[1]):
            group = []
            for side in (left, right):
                ids = []
                while True:
                    at, i = next(side)
                    ids.append(i)
                    if at == end:
                        break
                group.append(ids)
            groups.append(group)
        rows.append((doc_id, [len(own) for own in tokens], groups))
    usage = Counter()
    linked = [Counter((i, j) for a, b in groups for i in a for j in b) for _, _, groups in rows]
    for own in linked:
        usage.update(own.keys())
    highest = defaultdict(int)
    for (i, _), n in usage.items():
        highest[i] = max(highest[i], n)
    expected = Counter(
        (doc_id, *(n or (0, 0)), len(groups), own.total(), ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups),
         sum(n for pair, n in own.items() if usage[pair] == highest[pair[0]]), sum(n * usage[pair] for pair, n in own.items()))
        for (doc_id, n, groups), own in zip(rows, linked, strict=True)
    )
    aligned = align_tokens(table(spark, documents), *files)
    assert Counter(map(tuple, link_usage(aligned).collect())) == expected
    first = aligned.where("n_links > 0").first()
    assert sum(first.times) == first.n_links
    assert all(0 <= link // LINK < 50_257 and link % LINK < 32_000 for link in first.links)


def test_empty_tables_give_empty_results(spark):
    empty, files = table(spark, [(1, "a")]).where("doc_id is null"), [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    items = table(spark, [(1, "a")]).withColumnRenamed("doc_id", "item_id")
    assert exact_duplicates(empty).count() == 0
    assert rank_documents(empty, items).count() == 0
    assert rank_documents(table(spark, [(1, "a")]), items.where("item_id is null")).count() == 0
    assert link_usage(align_tokens(empty, *files)).count() == 0
