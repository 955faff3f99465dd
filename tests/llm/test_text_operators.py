"""Operators on documents against direct computations, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from bouquet.llm.language import identify_language, language_profiles
from bouquet.llm.licenses import license_report
from bouquet.llm.line_quality import line_quality
from bouquet.llm.mixing import deal_blocks, mix_sources, mixed_documents
from bouquet.llm.near_duplicates import near_duplicates, without_near_duplicates
from bouquet.llm.personal_data import KINDS, mask_personal_data, personal_spans
from bouquet.llm.pieces import CHUNK_CHARS, Segmenter, decode_pieces, encode_pieces, load_vocabulary, replace_text_by_pieces
from bouquet.llm.repeated_spans import _lowest, without_repeated_spans

SCHEMA = "doc_id long, text string, lang string, source string, words string, spans string, score string, size string, pieces string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def table(spark, texts, **columns):
    """Documents with these texts, and columns whose names the operators use themselves."""
    rows = [(i, text, columns.get("lang", {}).get(i), f"s{i % 3}" if i % 7 else None, "w", "x", "y", "z", "p") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: prose of random words, copies, near copies, shared passages and odd ones."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(800)]
    prose = lambda n: [rng.choice(words) for _ in range(n)]
    shared, out = prose(90), [None, "", "   \n\t", "one", "one two", "a b a b a b a b a b a b a b"]
    for k in range(40):
        body = prose(rng.randint(20, 200))
        if k % 4 == 0:
            body[10:10] = shared[rng.randint(0, 20) : rng.randint(65, 90)]
        out.append(" ".join(body))
        if k % 5 == 0:
            out.append(" ".join(body))
        if k % 5 < 2:
            changed = list(body)
            for _ in range(rng.randint(1, 1 + len(body) // 15)):
                changed[rng.randrange(len(changed))] = "changed"
            out.append(" ".join(changed))
    return [*out, " ".join(prose(20_000)), "x" * 50_000]


def test_repeated_spans_match_comparing_every_window(spark, texts):
    first, expected = {}, {}
    split = [WORD.findall(text or "") for text in texts]
    for doc, words in enumerate(split):
        for i in range(len(words) - 49):
            first.setdefault(tuple(words[i : i + 50]), doc)
    for doc, words in enumerate(split):
        gone = {i + j for i in range(len(words) - 49) if first[tuple(words[i : i + 50])] < doc for j in range(50)}
        expected[doc] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    got = {r[0]: tuple(r[1:]) for r in without_repeated_spans(table(spark, texts)).collect()}
    assert got == expected
    assert sum(x[1] for x in expected.values()) > 500


def test_repeated_spans_end_with_their_text(spark):
    """Made-up texts handled side by side: one that goes up to its last word, before one that goes from its first."""
    words = [f"w{i}" for i in range(400)]
    first, second = words[:120], words[200:330]
    texts = [first, second, ["new"] + first[30:], second[:90] + ["own"], words[330:400], second[:49]]
    got = {r["doc_id"]: (r["n_removed"], r["kept_text"]) for r in without_repeated_spans(table(spark, [" ".join(t) for t in texts]).coalesce(1)).collect()}
    assert got[2] == (90, "new") and got[3] == (90, "own")
    assert all(got[i] == (0, " ".join(texts[i])) for i in (0, 1, 4, 5))


def test_lowest_of_neighbours_is_the_first_of_equals():
    values = np.random.default_rng(3).integers(0, 6, 500).astype(np.uint64)
    for span in (1, 2, 7, 16, 25):
        assert _lowest(values, span).tolist() == [i + int(values[i : i + span].argmin()) for i in range(501 - span)]


def _groups(texts):
    sets = []
    for text in texts:
        words = (text or "").split()
        sets.append(set(zip(words, words[1:])) or ({tuple(words)} if words else set()))
    smallest = list(range(len(sets)))

    def top(x):
        while smallest[x] != x:
            x = smallest[x]
        return x

    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                smallest[high] = low
    return {x: (len(sets[x]), top(x)) for x in range(len(sets))}


def test_near_duplicate_groups_match_comparing_all_pairs(spark, texts):
    docs = table(spark, texts)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(docs).collect()}
    assert got == _groups(texts)
    kept = {r["doc_id"] for r in without_near_duplicates(docs).collect()}
    assert kept == {x for x, (_, group) in got.items() if x == group}


def test_one_row_of_each_group_stays_when_ids_repeat_or_are_missing(spark):
    base = [f"w{i}" for i in range(100)]
    near, other = " ".join([*base[:-1], "end"]), " ".join(f"v{i}" for i in range(100))
    base = " ".join(base)
    third = other.replace("v", "u")
    rows = [(1, base), (1, base), (2, near), (2, near), (None, other), (None, other), (None, f"{other} end"), (None, third), (1, third + " end"), (3, None), (None, ""), (None, "")]
    kept = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(r["doc_id"] for r in kept if r["text"]) == {1: 2, None: 1}
    assert {(r["text"] or "-")[:2] for r in kept if r["text"]} == {"w0", "v0", "u0"}
    assert sum(not r["text"] for r in kept) == 3


def test_a_group_of_near_copies_larger_than_a_block_is_complete(spark, monkeypatch):
    from bouquet.llm import near_duplicates as module

    monkeypatch.setattr(module, "BLOCK", 16)
    rng = random.Random(3)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for _ in range(120):  # made-up copies with up to a quarter of their words changed
        copy = list(base)
        for at in rng.sample(range(120), rng.randint(0, 30)):
            copy[at] = f"x{rng.randrange(10_000)}"
        texts.append(" ".join(copy))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(table(spark, texts)).collect()}
    assert got == _groups(texts)


def test_signatures_of_unrelated_texts_are_far_apart_and_those_of_near_copies_are_not():
    from bouquet.llm.near_duplicates import MAX_DIFFERENT, count_different, signature, sketch

    rng = np.random.default_rng(4)
    for n in (5, 30, 100, 1000):
        for _ in range(100):
            one, other = rng.integers(0, 2**64, (2, n), np.uint64)
            near = np.concatenate([one[n // 5 :], other[: n // 20]])
            far, close = count_different(np.stack([sketch(signature(other)), sketch(signature(near))]), sketch(signature(one)))
            assert close <= MAX_DIFFERENT < far


def test_signatures_share_the_index_keys_of_chunks_with_one_difference():
    from bouquet.llm.near_duplicates import CHUNK, CHUNKS, POSITIONS, index_keys

    one = np.random.default_rng(5).integers(0, 2**64, POSITIONS, np.uint64)
    keys = index_keys(one)
    assert len(set(keys.tolist())) == CHUNKS * CHUNK
    for at in range(CHUNKS * CHUNK):
        other = one.copy()
        other[at] += np.uint64(1)
        first = at - at % CHUNK
        same = [k for k in range(CHUNKS * CHUNK) if k == at or not first <= k < first + CHUNK]
        assert np.flatnonzero(index_keys(other) == keys).tolist() == same
    assert len(set(index_keys(np.zeros(POSITIONS, np.uint64)).tolist())) == CHUNKS * CHUNK  # equal parts of different places don't meet


def test_near_copies_meet_among_texts_that_share_half_of_their_words(spark):
    rng = random.Random(6)
    form = [f"w{i}" for i in range(100)]
    filled = [form + [f"x{rng.randrange(10**9)}" for _ in range(80)] for _ in range(150)]  # made-up entries of one form
    near = [[*words[:-8], *(f"y{k}-{i}" for i in range(8))] for k, words in enumerate(filled[:40])]
    texts = [" ".join(words) for words in filled + near]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(table(spark, texts)).collect()}
    assert got == _groups(texts)
    assert len({group for _, group in got.values()}) == 150


def test_quality_counts(spark, texts):
    texts = [*texts, "buy $$$ now!\n\nbuy $$$ now!\n  \nthe end of this text is here, at last."]
    got = {r["doc_id"]: r for r in line_quality(table(spark, texts)).collect()}
    for doc, text in enumerate(texts):
        words, places = WORD.findall(text or ""), defaultdict(list)
        for i in range(len(words) - 4):
            places[tuple(words[i : i + 5])].append(i)
        repeated = len({i + j for at in places.values() if len(at) > 1 for i in at for j in range(5)})
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        row = got[doc]
        assert (row["n_words"], row["n_repeat_words"], row["n_dup_lines"]) == (len(words), repeated, len(lines) - len(set(lines)))
        assert row["word_chars"] == sum(map(len, words))
        assert row["base_failed"] == (len(words) < 10 or 100 * repeated > 20 * len(words))
    assert got[len(texts) - 1]["clean_text"] == "the end of this text is here, at last."


def test_long_lines_are_judged_by_how_much_of_them_is_navigation(spark):
    prose = "the count of roses in a vase is larger when the vase is wide, as everybody knows. " * 3
    distinct = " ".join(f"word{k}" for k in range(300))  # made-up texts, no word of which repeats
    texts = [
        f"{distinct}, so a > b and b > c, hence a > d {prose}",
        distinct,
        "Home » Shop » Flowers » Roses » Red roses\nHome • About us • Contact • Imprint\n" + prose,
    ]
    got = {r["doc_id"]: r for r in line_quality(table(spark, texts)).collect()}
    assert [got[k]["clean_text"] for k in range(3)] == [texts[0], texts[1], prose]
    assert got[0]["kept"] and got[1]["kept"]


def test_short_lines_without_punctuation_go_and_verses_stay(spark):
    menu = [f"{word} {k}" for k, word in enumerate("home shop roses tulips vases offers contact about".split())]
    verse = [f"so sweet{k} and small{k} a rose{k}" for k in range(6)]
    texts = ["\n".join(menu), "\n".join(["Roses", *verse]), "\n".join(f"ดอกกุหลาบสีแดงดอกที่ {k}" for k in range(12)), "\n".join(f"It grew, {k}." for k in range(12))]
    got = {r["doc_id"]: r for r in line_quality(table(spark, texts)).collect()}
    assert [got[k]["kept"] for k in range(4)] == [False, True, True, True]
    assert [got[k]["clean_text"] for k in range(4)] == ["", "\n".join(verse), texts[2], texts[3]]
    assert got[0]["n_symbols"] == 0


def test_mix_gives_each_source_its_target(spark, texts):
    docs = table(spark, texts)
    drawn = mix_sources(docs, shards=5, blocks_per_shard=8)
    per_source = drawn.groupBy("source").agg(F.sum("words").alias("words"), F.max("target").alias("target"), F.max("source_size").alias("size"), F.max("size").alias("longest")).collect()
    for row in per_source:
        assert abs(row["words"] - row["target"]) <= row["longest"] / 2 + 0.5 and row["target"] <= 3 * row["size"]
    assert sum(r["target"] for r in per_source) == pytest.approx(sum(r["size"] for r in per_source))
    again = mix_sources(docs.repartition(7), shards=5, blocks_per_shard=8)
    columns = ["doc_id", "draw", "words", "shard"]
    assert sorted(map(str, drawn.select(columns).collect())) == sorted(map(str, again.select(columns).collect()))
    mixed = mixed_documents(docs, shards=5, blocks_per_shard=8)
    assert mixed.columns == docs.columns
    assert sum(len(WORD.findall(r["text"])) for r in mixed.collect()) == sum(r["words"] for r in per_source)


def test_mix_takes_whole_documents_up_to_the_nearest_to_the_target(spark):
    sizes = {"a": [10] * 30, "b": [7] * 50, "c": [100, 90, 80], "d": [1] * 500}
    rows = [(source, " ".join([source] * n)) for source, all_sizes in sizes.items() for n in all_sizes]
    docs = spark.createDataFrame([(k, f"{text}{k}", source) for k, (source, text) in enumerate(rows)], "doc_id long, text string, source string")
    drawn = mix_sources(docs, shards=5, blocks_per_shard=8)
    taken = {r["source"]: r for r in drawn.groupBy("source").agg(F.sum("words").alias("words"), F.max("target").alias("target")).collect()}
    for source, row in taken.items():
        assert abs(row["words"] - row["target"]) <= max(sizes[source]) / 2 + 0.5  # targets are rounded to words
    mixed = [r["text"] for r in mixed_documents(docs, shards=5, blocks_per_shard=8).collect()]
    assert set(mixed) <= {r["text"] for r in docs.collect()}
    assert sum(len(WORD.findall(text)) for text in mixed) == sum(r["words"] for r in taken.values())


def test_splitting_tree_deals_every_block_once_and_evenly(spark):
    quotas = spark.createDataFrame([("a", 400), ("b", 100), ("c", 0), ("d", 7)], "source_key string, blocks long")
    dealt = deal_blocks(quotas, 6, seed=1).collect()
    assert Counter((r["source_key"], r["block"]) for r in dealt) == {(s, b): 1 for s, n in (("a", 400), ("b", 100), ("d", 7)) for b in range(n)}
    sizes = Counter(r["shard"] for r in dealt)
    assert set(sizes) == set(range(6)) and max(sizes.values()) - min(sizes.values()) <= 2


#: Invented personal data for the tests.
PERSONAL = [
    "write to ann.b@mail.example.org, or x@y.zz_q@r.st.",
    "host 10.0.0.1 and 300.1.1.1 and 1.2.3.4.5.6.7.8",
    "card 4111 1111 1111 1111 not 4111 1111 1111 1112",
    "call +1 (555) 010-9999 or +12",
    "é😀 ann@b.cc",
]


def test_personal_data_positions_and_masks(spark):
    texts = [*PERSONAL, None, "", "a" * 60_000, "1" * 60_000]
    rows = {r["doc_id"]: r["spans"] for r in personal_spans(table(spark, texts)).collect()}
    found = {doc: [(KINDS[s["kind"]], texts[doc][s["start"] : s["end"]]) for s in spans if s["fixed"]] for doc, spans in rows.items()}
    assert found[0] == [("email", "ann.b@mail.example.org"), ("email", "x@y.zz"), ("email", "_q@r.st")]
    assert found[1] == [("ip", "10.0.0.1"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8")]
    assert found[2] == [("card", "4111 1111 1111 1111")] or found[2] == []
    assert found[3] == [("phone", "+1 (555) 010-9999")]
    assert found[4] == [("email", "ann@b.cc")]
    assert not any(found[doc] for doc in range(5, 9))
    masked = {r["doc_id"]: r["text"] for r in mask_personal_data(table(spark, texts)).collect()}
    assert masked[4] == "é😀 [email]" and masked[5] is None and masked[6] == ""


def test_contexts_of_seeds_reveal_unseen_identifiers(spark):
    # made-up texts: numbers after "phone number" are phones, written in a form that no pattern knows
    texts = [f"my phone number +1 555 010 {k:04d} thanks" for k in range(100, 120)] + ["my phone number 555-0199x thanks", "order code 555-0199y thanks"]
    rows = {r["doc_id"]: r["spans"] for r in personal_spans(table(spark, texts)).collect()}
    assert [(KINDS[s["kind"]], s["fixed"]) for s in rows[20]] == [("phone", False)]
    assert rows[21] == []


def test_license_places_and_notices(spark):
    texts = ["Apache License! apache license; CC BY x", None, "", "the mit licence", "permission is hereby granted free of any charge to any person obtaining a copy of this software and associated documentation files"]
    got = {r["doc_id"]: r for r in license_report(table(spark, texts)).collect()}
    assert (got[0]["n_words"], got[0]["n_phrases"], got[0]["first_word"], got[0]["last_word"], got[0]["phrase_labels"]) == (7, 3, 0, 4, ["apache", "cc-by"])
    assert all(got[doc]["labels"] == [] and got[doc]["score"] == 0 for doc in (1, 2, 3))
    assert got[4]["labels"] == ["mit"] and got[4]["n_phrases"] == 0


def test_language_by_profile(spark):
    english, german = "the cat and the dog went to the other house", "der hund und die katze gingen in das andere haus"
    texts = [english, german] * 4 + ["the other dog", "das andere", None, "", "123 !?"]
    docs = table(spark, texts, lang={i: ("en", "de")[i % 2] for i in range(8)})
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in identify_language(docs, language_profiles(docs)).collect()}
    assert [got[i][0] for i in range(8, 13)] == ["en", "de", "und", "und", "und"]
    assert all(0 <= score <= 1 for _, score in got.values())
    nobody = identify_language(docs, language_profiles(docs.where("false")))
    assert {r["lang_pred"] for r in nobody.collect()} == {"und"}


def test_pieces_decode_to_the_same_text_and_repeat(spark, texts):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = table(spark, [*texts, " two  spaces\n\n\ttab ", "▁ mark 😀 ünï", " "])
    encoded = replace_text_by_pieces(docs, model).collect()
    assert all(r["lossless"] for r in encoded)
    assert all(r["decoded"] == r["text"] for r in decode_pieces(encode_pieces(docs, model), model).collect())
    again = {r["doc_id"]: r["pieces"] for r in encode_pieces(docs.repartition(5), model).collect()}
    assert again == {r["doc_id"]: r["pieces"] for r in encoded}


def test_empty_tables(spark):
    docs = table(spark, ["x"]).where("false")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    for result in (
        without_repeated_spans(docs), near_duplicates(docs), line_quality(docs), mix_sources(docs), personal_spans(docs),
        license_report(docs), identify_language(docs, language_profiles(docs)), encode_pieces(docs, model),
    ):
        assert result.count() == 0


def test_digest_of_no_words_is_that_of_the_empty_text(spark):
    kept = without_repeated_spans(table(spark, [None, ""])).select(F.sha2("kept_text", 256)).collect()
    assert {r[0] for r in kept} == {hashlib.sha256(b"").hexdigest()}


def test_segmentations_are_drawn_by_their_weight():
    """Against all ways to cut a word; in a long one, pieces may stand anywhere."""
    vocabulary = load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    weight = {piece.replace("▁", " "): np.exp(w) for piece, w in zip(vocabulary.pieces, vocabulary.weights, strict=True) if np.isfinite(w)}

    def ways(word):
        if not word:
            return {(): 1.0}
        return {(word[:n], *rest): weight[word[:n]] * w for n in range(1, len(word) + 1) if word[:n] in weight for rest, w in ways(word[n:]).items()}

    every, n, segmenter = ways(" thing"), 40_000, Segmenter(vocabulary, 1.0)
    drawn = Counter(tuple(vocabulary.pieces[i].replace("▁", " ") for i in ids) for ids in segmenter.sample(["thing"] * n, np.arange(n, dtype=np.uint64)))
    assert drawn.keys() <= every.keys()
    for way, w in every.items():
        share = w / sum(every.values())
        assert abs(drawn[way] / n - share) < 5 * (share * (1 - share) / n) ** 0.5 + 1e-4

    # Alike whatever words were cut before, and beside which others.
    texts, seeds = ["thing anything", "x" * 70 + " Ωmega\n\tthe", "a"], np.arange(3, dtype=np.uint64)
    together = [ids.tolist() for ids in segmenter.sample(texts, seeds)]
    assert together == [Segmenter(vocabulary, 1.0).sample([text], seeds[i : i + 1])[0].tolist() for i, text in enumerate(texts)]

    ends = Counter()
    for ids in Segmenter(vocabulary, 0.1).sample(["an" * 60] * 500, np.arange(500, dtype=np.uint64)):
        ends.update(np.cumsum([len(vocabulary.pieces[i]) for i in ids]).tolist())
    assert max(ends[k] for k in range(2, 120)) < 500  # no place parts all segmentations


def test_segmenting_ever_new_words_takes_bounded_memory():
    segmenter = Segmenter(load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")), 1.0)
    letters = "".join(random.Random(3).choices("etaoinshrdlu", k=2_400_000))
    text = " ".join(letters[i : i + 7] for i in range(0, len(letters), 7))  # made-up words, hardly one twice
    tracemalloc.start()
    try:
        for at in range(0, len(text), CHUNK_CHARS):
            segmenter.sample([text[at : at + CHUNK_CHARS]], np.zeros(1, np.uint64))
        assert tracemalloc.get_traced_memory()[1] < 120e6
    finally:
        tracemalloc.stop()
