"""Find licence notices by diagonal voting over word 2-grams.

Every run of two words in a text is joined with the places where it stands in
the licence templates.  A match at text word ``i`` and template word ``j``
votes for the diagonal ``i - j``: a notice copied word for word puts all its
votes on one diagonal, one with a few words added or missing on neighbouring
ones.  Neighbouring diagonals are merged, and a merged span is accepted if it
covers enough of the template.  Licences borrow each other's sentences, so of
notices that overlap the ones that cover most of their template stay.

The template table is a constant of this module, so it is broadcast; texts
are never shuffled, only their few votes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bouquet.llm.text import attach

#: Between words: everything but ASCII letters and digits, and characters beyond ASCII.
NO_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Short names that count wherever they stand word for word: phrase and label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Names and sentences by which licences are given, matched even if some words differ: label and texts.
NOTICES = {
    "agpl": (
        "gnu affero general public license",
        "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation",
    ),
    "apache": ("licensed under the apache license version 2 0 you may not use this file except in compliance with the license",),
    "boost": ("permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",),
    "bsd": ("redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",),
    "cc-by": ("licensed under a creative commons attribution 4 0 international license",),
    "cc-by-nc": ("creative commons attribution noncommercial",),
    "cc-by-sa": ("creative commons attribution sharealike",),
    "cc0": ("has waived all copyright and related or neighboring rights to",),
    "epl": ("made available under the terms of the eclipse public license",),
    "gpl": ("you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",),
    "isc": ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",),
    "lgpl": (
        "gnu lesser general public license",
        "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation",
    ),
    "mit": ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",),
    "mpl": ("this source code form is subject to the terms of the mozilla public license",),
    "unlicense": ("this is free and unencumbered software released into the public domain",),
    "zlib": ("in no event will the authors be held liable for any damages arising from the use of this software",),
}


def _templates(spark) -> DataFrame:
    """One row per 2-gram of a template: template, label, exact, grams, place, gram."""
    texts = [(text, label, True) for text, label in PHRASES.items()] + [(text, label, False) for label, given in NOTICES.items() for text in given]
    rows = [(n, *text) for n, text in enumerate(texts)]
    words = spark.createDataFrame(rows, "template int, text string, label string, exact boolean").withColumn("words", F.split("text", " "))
    grams = F.expr("transform(sequence(0, size(words) - 2), i -> xxhash64(words[i], words[i + 1]))")
    return words.select("template", "label", "exact", (F.size("words") - 1).alias("grams"), F.posexplode(grams).alias("place", "gram"))


def _words(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash and the lower-case words of every row."""
    words = F.filter(F.split(F.lower(F.coalesce("text", F.lit(""))), NO_WORD), lambda w: w != "")
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words.alias("words"))


def license_spans(docs: DataFrame, max_shift: int = 3, min_coverage: float = 0.7, min_votes: int = 3) -> DataFrame:
    """Licence notices found: doc_id, text_hash, label, exact, start, end (words from 0, end exclusive), coverage.

    ``exact`` spans are the phrases of PHRASES, one row per place.  Others
    are notices of which ``min_coverage`` of the 2-grams or more stand on
    diagonals at most ``max_shift`` apart, with ``min_votes`` or more on each,
    so that everyday word pairs don't count.  Repeated rows count once.  A
    null or empty text has none.
    """
    words = _words(docs)
    grams = F.expr("transform(sequence(0, size(words) - 2), i -> xxhash64(words[i], words[i + 1]))")
    rolling = words.where("size(words) >= 2").select("doc_id", "text_hash", F.posexplode(grams).alias("at", "gram"))
    votes = rolling.join(F.broadcast(_templates(docs.sparkSession)), "gram").withColumn("diagonal", F.col("at") - F.col("place"))
    key = ["doc_id", "text_hash", "template", "label", "exact", "grams"]
    diagonals = votes.groupBy(*key, "diagonal").agg(F.collect_set("place").alias("places"), F.min("at").alias("start"), (F.max("at") + 2).alias("end"))

    whole = F.size("places") == F.col("grams")
    diagonals = diagonals.where(F.when(F.col("exact"), whole).otherwise(F.size("places") >= min_votes))
    in_order = Window.partitionBy(*key).orderBy("diagonal")
    joined = ~F.col("exact") & (F.col("diagonal") - F.lag("diagonal").over(in_order) <= max_shift)
    spans = (
        diagonals.withColumn("opens", F.when(joined, 0).otherwise(1))
        .withColumn("run", F.sum("opens").over(in_order))
        .groupBy(*key, "run")
        .agg(F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("covered"), F.min("start").alias("start"), F.max("end").alias("end"))
        .withColumn("coverage", F.col("covered") / F.col("grams"))
        .where(F.col("coverage") >= min_coverage)
    )
    # Overlapping notices form a cluster; a phrase stays wherever it stands.
    by_start = Window.partitionBy("doc_id", "text_hash", "exact").orderBy("start", "end", "template")
    apart = F.coalesce(F.col("start") >= F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    clusters = spans.withColumn("apart", apart.cast("int")).withColumn("cluster", F.sum("apart").over(by_start))
    best = F.max("coverage").over(Window.partitionBy("doc_id", "text_hash", "exact", "cluster"))
    kept = clusters.withColumn("best", best).where("exact or coverage = best")
    return kept.select("doc_id", "text_hash", "label", "exact", F.col("start").cast("long"), F.col("end").cast("long"), "coverage")


def license_report(docs: DataFrame, **options) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, and what :func:`license_spans` found there.

    Exact phrases: n_phrases (places), first_word and last_word (smallest and
    largest start; null without any), phrase_labels.  With notices: labels,
    and score, the best coverage (0 to 1).
    """
    found = license_spans(docs, **options).groupBy("doc_id", "text_hash").agg(
        F.count_if("exact").alias("n_phrases"),
        F.min(F.when(F.col("exact"), F.col("start"))).alias("first_word"),
        F.max(F.when(F.col("exact"), F.col("start"))).alias("last_word"),
        F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("label")))).alias("phrase_labels"),
        F.array_sort(F.collect_set("label")).alias("labels"),
        F.max("coverage").alias("score"),
    )
    sizes = _words(docs).select("doc_id", "text_hash", F.size("words").cast("long").alias("n_words"))
    none = F.array().cast("array<string>")
    return attach(sizes, found).select(
        "doc_id", "n_words",
        F.coalesce("n_phrases", F.lit(0)).cast("long").alias("n_phrases"),
        "first_word", "last_word",
        F.coalesce("phrase_labels", none).alias("phrase_labels"),
        F.coalesce("labels", none).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
