"""Clean documents line by line, then reject those that lost too much.

Each line with a word is judged alone: short lines without punctuation, lines
made of symbols, shouted lines, navigation bars and tables, and boilerplate
notices fail, as do repeats of an earlier line.  Failing lines are taken out, and a document that lost more of
its text than allowed is rejected.

One pass over the rows with Spark's own expressions; nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bouquet.llm.text import SPACE, WORD

#: Characters that mark up or decorate rather than write.
SYMBOLS = r"[#*$%&|<>]"
#: What parts the entries of navigation bars and table rows, and how many characters there are to each at most.
SEPARATOR, ENTRY = r"[|»›•·>]\s", 30
#: Up to three words without any punctuation, as in menus and word lists.  Only Latin script is judged by it: others may do without spaces and marks.
FRAGMENT, FRAGMENT_LENGTH = r"^\s*(?=.*\p{IsLatin})[^\p{P}\s]+(\s+[^\p{P}\s]+){0,2}\s*$", 40
#: Site notices that are no text of their own.
BOILERPLATE = r"(?i)\b(all rights reserved|cookie policy|accept (all )?cookies|enable javascript|terms of (use|service)|privacy policy|lorem ipsum|click here|subscribe to our)\b"


def _count(text: Column, pattern: str) -> Column:
    """Number of characters of a one-character pattern."""
    return F.length(F.regexp_replace(text, f"[^{pattern[1:]}+" if pattern[0] == "[" else rf"[^{pattern}]+", ""))


def failing_line(line: Column) -> Column:
    """Whether a line by itself is no running text."""
    shouted = (_count(line, r"\p{Lu}") > 0.5 * _count(line, r"\p{L}")) & (_count(line, r"\p{L}") >= 20)
    decorated = _count(line, SYMBOLS) * 20 > F.length(line)
    separators = F.regexp_count(line, F.lit(SEPARATOR))
    navigation = (separators >= 3) & (F.length(line) <= separators * ENTRY)
    boilerplate = F.regexp_like(line, F.lit(BOILERPLATE)) & (F.length(line) < 300)
    fragment = (F.length(line) <= FRAGMENT_LENGTH) & F.regexp_like(line, F.lit(FRAGMENT))
    return fragment | decorated | navigation | shouted | boilerplate


def line_quality(docs: DataFrame, min_words: int = 10, max_repeated: int = 20, max_lost: float = 0.5) -> DataFrame:
    """``docs`` with counts, the cleaned text and a verdict.

    Added (columns of these names are replaced): n_words, word_chars (code
    points in words), n_symbols, n_dup_lines (lines equal to an earlier one),
    n_repeat_words (words in 5-word windows that occur twice or more in the
    text), base_failed (fewer than ``min_words`` words, or more than
    ``max_repeated`` percent repeated ones), clean_text (the lines that
    passed), lost (share of the text's characters in lines taken out), kept.
    A null text counts as empty: no words, base_failed, not kept.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "clean_text", "lost", "kept"]
    text = F.coalesce("text", F.lit(""))
    out = docs.drop(*added, "words", "grams", "lines", "passed").withColumn("words", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))
    out = out.withColumn(
        "grams",
        F.expr("if(size(words) < 5, array(), transform(sequence(0, size(words) - 5), i -> xxhash64(words[i], words[i + 1], words[i + 2], words[i + 3], words[i + 4])))").cast("array<bigint>"),
    ).withColumn("lines", F.filter(F.split(text, "\n"), lambda line: F.regexp_like(line, F.lit(WORD))))
    # Windows sorted by hash stand beside their equals; the starts of repeated ones, in order, cover five
    # words each, or as many as there are to the next start.
    some = F.size(F.array_distinct("grams")) < F.size("grams")
    out = out.withColumn("sorted", F.when(some, F.sort_array(F.transform("grams", lambda g, i: F.struct(g.alias("gram"), i.alias("start"))))))
    out = out.withColumn(
        "starts",
        F.expr("sort_array(transform(filter(sorted, (x, k) -> x.gram <=> get(sorted, k - 1).gram or x.gram <=> get(sorted, k + 1).gram), x -> x.start))"),
    )
    covered = F.expr("aggregate(transform(starts, (s, k) -> least(5, coalesce(get(starts, k + 1) - s, 5))), 0L, (n, x) -> n + x)")

    passed = F.filter("lines", lambda line: ~failing_line(line))
    out = out.select(
        *[c for c in docs.columns if c not in added],
        "lines",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace(text, SPACE + "+", "")).cast("long").alias("word_chars"),
        _count(text, SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.array_distinct(passed).alias("passed"),
    )
    length = lambda lines: F.aggregate(lines, F.lit(0).cast("long"), lambda n, line: n + F.length(line))
    base_failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    lost = 1 - length(F.col("passed")) / F.greatest(length(F.col("lines")), F.lit(1))
    out = out.select("*", base_failed.alias("base_failed"), F.array_join("passed", "\n").alias("clean_text"), lost.alias("lost"))
    return out.withColumn("kept", ~F.col("base_failed") & (F.col("lost") <= max_lost)).drop("lines", "passed")
