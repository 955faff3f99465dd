"""Published results on small made-up tables, against direct computations."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from bouquet.llm import queries
from bouquet.llm.licenses import license_spans
from bouquet.llm.personal_data import mask_personal_data

SCHEMA = "doc_id long, text string, lang string, source string"

#: Made-up addresses, numbers and secrets, some of them malformed.
PARTS = [
    "a.b@example.com", "x@y@example.org", "no@dot", "@", "10.0.0.1", "1.2.3.4.5", "300.1.1.1", "1.2.3", "4111 1111 1111 1111", "4111-1111-1111-1112",
    "4111111111111111 5", "+1 (555) 010-9999", "+44 20 7946", "++1234567890", "+12 34)", "GNU General Public License", "gnu  general, public license",
    "MIT License", "cc by cc by", "CC-BY-SA", "apache\nlicense", "apachelicense", "é", " ", "#", "*$", "word", "THE", "\n", "\t",
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(9)
    texts = [None, "", " \n", *("".join(rng.choice(PARTS) + rng.choice(["", " ", " ", ", "]) for _ in range(rng.randint(1, 40))) for _ in range(300))]
    path = str(tmp_path_factory.mktemp("published"))
    rows = [(k, text, "en", rng.choice(["a", "b", "é", "z", None]) if k % 3 else "a") for k, text in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    return path, rows


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def test_personal_data_patterns_match_a_plain_search(spark, folder):
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: all(int(x) <= 255 for x in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m, d: 13 <= len(d) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, d: 9 <= len(d) <= 15),
    }
    path, rows = folder
    total = Counter()
    got = {r.doc_id: r for r in queries.personal_data_report(spark, path).collect()}
    assert len(got) == len(rows)
    for doc_id, text, *_ in rows:
        spans = []
        for kind, (pattern, valid) in rules.items():
            found = [m for m in re.finditer(pattern, text or "") if valid(m[0], re.sub("[^0-9]", "", m[0]))]
            assert got[doc_id][f"n_{kind}"] == len(found), (kind, text)
            spans += [f"{kind}:{m.start()}:{m.end()}" for m in found]
            total[kind] += len(found)
        assert got[doc_id].base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(got[doc_id].spans.split(","))
    assert min(total[kind] for kind in rules) > 10


def test_license_phrases_match_a_plain_search(spark, folder):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    path, rows = folder
    got = {r.doc_id: r for r in queries.license_scan(spark, path).collect()}
    for doc_id, text, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(k, label) for phrase, label in phrases.items() for k in range(len(words)) if words[k : k + phrase.count(" ") + 1] == phrase.split()]
        starts, labels = [k for k, _ in places], sorted({label for _, label in places})
        row = got[doc_id]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(labels) and set(labels) <= set(row.labels.split(",")) | {""}


def test_mix_targets_match_sharing_the_excess_by_weight(spark, folder):
    path, rows = folder
    sizes, source_of = Counter(), {}
    for doc_id, text, _, source in rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        source_of[doc_id] = source
    weights = {source: (5, 2, 1)[k % 3] for k, source in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    full = set()
    while True:
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        share = {s: rest * w / sum(weights[x] for x in weights if x not in full) for s, w in weights.items() if s not in full}
        over = {s for s in share if share[s] > 3 * sizes[s]}
        if not over:
            break
        full |= over
    targets = share | {s: 3 * sizes[s] for s in full}
    taken = Counter()
    for row in queries.source_mix(spark, path).collect():
        source = source_of[row.doc_id]
        assert row.source_size == sizes[source] and row.target == pytest.approx(targets[source])
        assert row.taken <= 3 * row.size
        taken[source] += row.taken
    assert all(taken[s] == pytest.approx(targets[s], rel=0.05) for s in targets)


def test_secrets_and_values_of_known_fields_are_found(spark):
    # Made-up credentials and numbers.
    key = lambda k: hashlib.sha1(str(k).encode()).hexdigest()
    texts = [f'some words token = "{key(k)}" and more' for k in range(5)]
    texts += [f"contact phone: +1 555 010 {1000 + k} today" for k in range(9)] + ["contact phone: 555-01099 today"]
    texts += [f"the commit {key(9)} fixed issue 123456", f'checksum = "{key(8)}"', "password = short1", f"api_key: {key(7)}", "token = 1234567890123456789012"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = [r.text for r in mask_personal_data(docs).orderBy("doc_id").collect()]
    assert masked[:5] == ['some words token = "[secret]" and more'] * 5
    assert masked[5:15] == ["contact phone: [phone] today"] * 10
    assert masked[15:18] == texts[15:18]
    assert masked[18] == "api_key: [secret]"


def test_notices_are_told_apart_with_changed_words(spark):
    notice = "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation"
    texts = {
        "gpl": notice.format("program", ""),
        "lgpl": notice.format("library", "Lesser "),
        "agpl": notice.format("program", "Affero "),
        "apache": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "boost": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
        "cc-by-sa": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        None: "the terms of the agreement and the use of this software under the license of the person " * 200,
    }
    docs = spark.createDataFrame([(k, text) for k, text in enumerate(texts.values())], "doc_id long, text string")
    found = {(r.doc_id, r.label) for r in license_spans(docs).collect()}
    assert found == {(k, label) for k, label in enumerate(texts) if label}
