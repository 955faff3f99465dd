"""Find personal data: fixed patterns first, then identifiers that stand in the same surroundings.

Email addresses, IP addresses, payment cards and phone numbers are matched by
pattern and check rule.  Secrets have no pattern of their own; their seeds are
long tokens of letters and digits in a field named for a credential, such as
``token = "..."``.  All seeds start a bootstrap: the field name or the words
before a seed form a context pattern, the corpus is searched for
identifier-like tokens in the same contexts, and patterns and instances score
each other over a few rounds, as in a bipartite graph: a pattern is as good as the instances it extracts, an
instance as good as the patterns that extract it.  Instances that good
patterns agree on are reported with the kind of their seeds.  A context vouches for a
kind only as far as its tokens are of that kind, so everyday words, which
precede anything, never do.

Everything is built from Spark's own expressions.  The graph is aggregated to
(pattern, token) counts before any round, so a context that fills a third of
the corpus is a single row with a large count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bouquet.llm.text import attach
from bouquet.session import checkpoint_dir

# A match starts where a run of its first characters starts, or where the last match ended (\G); with
# possessive repeats this finds the leftmost matches in one pass, also in very long runs.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: All kinds, those with a pattern first.
KINDS = (*PATTERNS, "secret")
SECRET = KINDS.index("secret")

#: An identifier-like token: five characters or more, at least one of them a digit.
IDENTIFIER = r"(?<![A-Za-z0-9_.@-])(?=[A-Za-z_.@-]*+[0-9])[A-Za-z0-9_.@-]{5,}+"
#: The two words before an identifier, in the characters that precede it.
CONTEXT = r"(\p{L}+[^\p{L}]{1,4}\p{L}+)[^\p{L}]{0,4}$"
#: A field name before an identifier, as in ``phone: `` or ``"api_key" = "``.
FIELD = r"""(\p{L}[\p{L}\p{N}_-]*+)["'\])]?\s{0,3}[:=]\s{0,3}["'(<\[]?$"""
CONTEXT_REACH = 60

#: Field names that announce a secret, alone or as the last part of a longer name, and the length from which their values are seeds.
CREDENTIAL = r"(?:^|[_-])(?:token|secret|password|passwd|credential|api[_-]?key|access[_-]?key|private[_-]?key|secret[_-]?key)s?:$"
SECRET_LENGTH = 16


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return F.length(_digits(match)).between(13, 19) & F.call_function("luhn_check", _digits(match))
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    return F.lit(True)


def _located(text: Column, pattern: str) -> Column:
    """All matches as array of (match, start, end), in code points, end exclusive.

    The texts between matches and the matches themselves, laid end to end,
    are the whole text, so their lengths give every position.
    """
    zipped = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"), F.split(text, pattern).alias("gap"))
    none = F.array().cast("array<struct<match:string,start:bigint,end:bigint>>")
    step = lambda done, x: F.struct(
        (done["at"] + F.length(x["gap"]) + F.coalesce(F.length(x["match"]), F.lit(0))).cast("long").alias("at"),
        F.when(x["match"].isNull(), done["found"]).otherwise(
            F.concat(
                done["found"],
                F.array(
                    F.struct(
                        x["match"].alias("match"),
                        (done["at"] + F.length(x["gap"])).cast("long").alias("start"),
                        (done["at"] + F.length(x["gap"]) + F.length(x["match"])).cast("long").alias("end"),
                    )
                ),
            )
        ).alias("found"),
    )
    start = F.struct(F.lit(0).cast("long").alias("at"), none.alias("found"))
    return F.when(F.regexp_like(text, F.lit(pattern)), F.aggregate(zipped, start, step, lambda done: done["found"])).otherwise(none)


def fixed_spans(text: Column) -> Column:
    """Spans that the fixed patterns find: array of (kind, start, end, match), by kind as listed, then start.  A null text has none."""
    text = F.coalesce(text, F.lit(""))

    def of_kind(order: int, kind: str) -> Column:
        valid = F.filter(_located(text, PATTERNS[kind]), lambda x: _valid(kind, x["match"]))
        return F.transform(valid, lambda x: F.struct(F.lit(order).alias("kind"), x["start"], x["end"], x["match"]))

    return F.concat(*[of_kind(*x) for x in enumerate(PATTERNS)])


def _context(text: Column, start: Column) -> Column:
    """What announces the identifier at a position, in lower case; null if nothing does.

    A field name with a colon (whatever stands between it and the value), else
    the two words before, with the characters between them.
    """
    near = F.substring(text, F.greatest(start - CONTEXT_REACH, F.lit(0)).cast("int") + 1, F.least(start, F.lit(CONTEXT_REACH)).cast("int"))
    field, words = (F.nullif(F.lower(F.regexp_extract(near, pattern, 1)), F.lit("")) for pattern in (FIELD, CONTEXT))
    return F.coalesce(F.concat(field, F.lit(":")), words)


def _is_secret(context: Column, token: Column) -> Column:
    return context.rlike(CREDENTIAL) & (F.length(token) >= SECRET_LENGTH) & token.rlike("[A-Za-z]")


def _identifiers(text: Column, spans: Column) -> Column:
    """Identifier-like tokens outside the fixed spans, with their contexts; ``kind`` is set for secrets only."""
    free = F.filter(_located(text, IDENTIFIER), lambda c: ~F.exists(spans, lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"])))
    placed = F.transform(free, lambda c: F.struct(_context(text, c["start"]).alias("context"), c["match"].alias("token"), c["start"], c["end"]))
    return F.transform(placed, lambda c: c.withField("kind", F.when(_is_secret(c["context"], c["token"]), F.lit(SECRET))))


def trusted_contexts(edges: DataFrame, rounds: int, min_instances: int, min_confidence: float) -> DataFrame:
    """Score contexts and tokens by each other; the contexts that tell a kind: context, kind.

    ``edges`` has one row per context and token: context, token, kind (null
    if the token is no seed).  In each round a context's confidence in a kind
    is the mean score its tokens have for it, and an unknown token takes the
    kind and confidence of its best context.  Seeds keep score 1.
    """
    known = edges.withColumn("score", F.when(F.col("kind").isNotNull(), 1.0).otherwise(0.0))
    for turn in range(rounds):
        votes = [F.struct((F.sum(F.when(F.col("kind") == k, F.col("score")).otherwise(0.0)) / F.count("*")).alias("confidence"), F.lit(-k).alias("rank")) for k in range(len(KINDS))]
        contexts = known.groupBy("context").agg(F.count("*").alias("instances"), F.greatest(*votes).alias("best"))
        contexts = contexts.where(f"instances >= {min_instances} and best.confidence >= {min_confidence if turn == rounds - 1 else 0.5}")
        if turn < rounds - 1:
            voted = edges.where("kind is null").join(contexts, "context").groupBy("token").agg(F.max("best").alias("best"))
            known = edges.join(voted, "token", "left").select(
                "context", "token",
                F.coalesce("kind", -F.col("best.rank")).alias("kind"),
                F.when(F.col("kind").isNotNull(), 1.0).otherwise(F.coalesce("best.confidence", F.lit(0.0))).alias("score"),
            )
    return contexts.select("context", (-F.col("best.rank")).alias("kind"))


def personal_spans(docs: DataFrame, rounds: int = 3, min_instances: int = 3, min_confidence: float = 0.8) -> DataFrame:
    """The personal data of every row of ``docs``: doc_id, text_hash, spans.

    ``spans`` is an array of (kind, start, end, fixed), by kind (a position in
    KINDS) and then start; ``fixed`` tells pattern matches from secrets and
    discovered spans, which never overlap a fixed one.  Null and empty texts have none.
    Only doc_id and text are read; repeated rows give repeated results.

    A context counts once ``min_instances`` different tokens follow it and its
    confidence after ``rounds`` rounds is ``min_confidence`` or more.
    """
    checkpoint_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), text.alias("text")).withColumn("fixed", fixed_spans(F.col("text")))
    found = found.select(
        "doc_id", "text_hash",
        F.transform("fixed", lambda s: F.struct(s["kind"], s["start"], s["end"], F.lit(True).alias("fixed"))).alias("fixed"),
        F.transform("fixed", lambda s: F.struct(_context(F.col("text"), s["start"]).alias("context"), s["match"].alias("token"), s["kind"])).alias("seeds"),
        _identifiers(F.col("text"), F.col("fixed")).alias("others"),
    ).checkpoint()

    seeds = found.select(F.inline("seeds"))
    others = found.select("doc_id", "text_hash", F.inline("others")).where("context is not null")
    edges = seeds.where("context is not null").unionByName(others.select("context", "token", "kind"))
    edges = edges.groupBy("context", "token").agg(F.max("kind").alias("kind")).checkpoint()
    trusted = trusted_contexts(edges, rounds, min_instances, min_confidence)

    told = others.join(trusted.withColumnRenamed("kind", "told"), "context", "left").withColumn("kind", F.coalesce("kind", "told"))
    discovered = told.where("kind is not null").groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.struct("kind", "start", "end", F.lit(False).alias("fixed"))).alias("discovered")
    )
    spans = F.array_sort(F.concat("fixed", F.coalesce("discovered", F.array().cast("array<struct<kind:int,start:bigint,end:bigint,fixed:boolean>>"))))
    return attach(found.select("doc_id", "text_hash", "fixed"), discovered).select("doc_id", "text_hash", spans.alias("spans"))


def mask_personal_data(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in brackets, such as [email].

    Overlapping spans of two kinds become one mark, that of the earlier start.
    Columns and rows stay as they are otherwise.
    """
    spans = personal_spans(docs, **options).where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_hash"])
    spans = spans.withColumnRenamed("spans", "spans__found")
    in_order = F.array_sort(F.transform("spans__found", lambda s: F.struct(s["start"], s["end"], s["kind"])))
    marks = F.array(*[F.lit(f"[{kind}]") for kind in KINDS])
    text = F.col("text")

    def write(done: Column, s: Column) -> Column:
        overlaps = s["start"] < done["at"]
        before = F.substring(text, done["at"].cast("int") + 1, (s["start"] - done["at"]).cast("int"))
        return F.struct(
            F.when(overlaps, done["text"]).otherwise(F.concat(done["text"], before, F.get(marks, s["kind"]))).alias("text"),
            F.greatest(done["at"], s["end"]).alias("at"),
        )

    rest = lambda done: F.concat(done["text"], F.substring(text, done["at"].cast("int") + 1, F.length(text)))
    masked = F.aggregate(in_order, F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at")), write, rest)
    rows = attach(docs.withColumn("text_hash", F.xxhash64("text")), spans)
    return rows.withColumn("text", F.when(F.col("spans__found").isNotNull(), masked).otherwise(text)).select(*docs.columns)
