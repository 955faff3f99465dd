"""Mix sources to target weights: draw whole documents from each source and deal them to output shards.

The documents of a source stand in one pseudo-random order, laid end to end
and repeated as often as needed; the mix takes the first documents of that
stream, as many as come nearest to the source's target.  The stream is cut into
equal blocks.  A splitting tree deals the blocks: the root holds every
source's number of blocks, each node hands a multivariate hypergeometric
draw of them to its left half of the shards and the rest to its right half.
So the shards' shares add up to the quotas exactly, and each shard is a
random sample of the whole mix.

Only the tree's small tables are gathered; documents are numbered within
(source, bucket) partitions, so no source is ever held by one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bouquet.llm.text import count_words
from bouquet.session import checkpoint_dir

WEIGHTS = (5, 2, 1)
#: Buckets that a source's documents are dealt to for numbering.
BUCKET_BITS = 10
#: Dealt blocks are broadcast up to this number of rows (some 40 bytes each).
BROADCAST_BLOCKS = 200_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeat: int = 3) -> DataFrame:
    """The words to take from each source.

    ``sizes`` has one row per source: source, source_size.  Sources in code
    point order (null last) weigh ``weights``, repeating, and share all words.
    No target exceeds ``max_repeat`` times its source; the excess is shared
    again by weight among the others.  With every source below its cap at one
    common level of words per unit of weight, that level is the largest among
    "what remains / weight that remains" when sources reach their caps in turn.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    reached_before = Window.orderBy("cap_level", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    before = lambda c: F.coalesce(F.sum(c).over(reached_before), F.lit(0))
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1))
    weighed = weighed.withColumn("cap", F.col("source_size") * max_repeat).withColumn("cap_level", F.col("cap") / F.col("weight"))
    level = (F.sum("source_size").over(everything) - before("cap")) / (F.sum("weight").over(everything) - before("weight"))
    return (
        weighed.withColumn("level", level)
        .withColumn("target", F.least(F.col("cap").cast("double"), F.max("level").over(everything) * F.col("weight")))
        .withColumn("quota", F.round("target").cast("long"))
        .select("source", "source_key", "source_size", "target", "quota")
    )


def deal_blocks(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Deal blocks to shards by the splitting tree.

    ``quotas`` has source_key and blocks (how many the source gives).  Returns
    one row per block: source_key, block, shard.  One row per tree node holds
    an array with an entry per source.
    """
    node = quotas.where("blocks > 0").agg(
        F.sort_array(F.collect_list(F.struct("source_key", F.lit(0).cast("long").alias("first"), "blocks"))).alias("holds")
    )
    node = node.select(F.lit(0).alias("lo"), F.lit(shards).alias("hi"), "holds")
    # Each block in turn goes left with the chance (places left there) / (blocks left to deal): drawing without replacement.
    chance = f"(xxhash64({seed}L, lo, hi, q.source_key, i) & 9007199254740991L) / 9007199254740992D"
    drawn = f"""
        aggregate(holds,
          named_struct('places', cast(round(aggregate(holds, 0L, (n, q) -> n + q.blocks) * (mid - lo) / (hi - lo)) as bigint),
                       'undealt', aggregate(holds, 0L, (n, q) -> n + q.blocks), 'left', cast(array() as array<bigint>)),
          (s, q) -> named_struct('places', s.places, 'undealt', s.undealt - q.blocks, 'left', concat(s.left, array(
            aggregate(sequence(1L, q.blocks), named_struct('places', s.places - aggregate(s.left, 0L, (n, x) -> n + x), 'undealt', s.undealt, 'taken', 0L),
              (t, i) -> if({chance} * t.undealt < t.places,
                named_struct('places', t.places - 1L, 'undealt', t.undealt - 1L, 'taken', t.taken + 1L),
                named_struct('places', t.places, 'undealt', t.undealt - 1L, 'taken', t.taken)),
              t -> t.taken)))),
          s -> s.left)"""
    part = "filter(transform(holds, (q, k) -> named_struct('source_key', q.source_key, 'first', {first}, 'blocks', {blocks})), q -> q.blocks > 0)"
    left = part.format(first="q.first", blocks="went_left[k]")
    right = part.format(first="q.first + went_left[k]", blocks="q.blocks - went_left[k]")
    for _ in range(math.ceil(math.log2(shards)) if shards > 1 else 0):
        node = node.withColumn("mid", F.expr("(lo + hi) div 2").cast("int")).withColumn("went_left", F.expr(f"if(hi - lo > 1, {drawn}, null)"))
        node = node.select(
            F.expr(
                f"""inline(if(hi - lo > 1,
                array(named_struct('lo', lo, 'hi', mid, 'holds', {left}), named_struct('lo', mid, 'hi', hi, 'holds', {right})),
                array(named_struct('lo', lo, 'hi', hi, 'holds', holds))))"""
            )
        )
    held = node.select(F.col("lo").alias("shard"), F.inline("holds"))
    return held.select("source_key", F.explode(F.expr("sequence(first, first + blocks - 1)")).alias("block"), "shard")


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    max_repeat: int = 3,
    shards: int = 64,
    blocks_per_shard: int = 64,
    seed: int = 17,
    size: Column | None = None,
) -> DataFrame:
    """Every document with what the mix takes of it, one row per time it is drawn.

    ``docs`` needs doc_id, text and source; other columns are kept, except
    that columns of the names added here are replaced.  Added: size (words;
    null text 0), source_size, target, draw (0 for the first time; null when
    never drawn), words (taken this time), shard, and place (sort by it within
    the shard to shuffle locally).  Documents are taken whole: the one that
    reaches beyond its source's target is drawn if at least half of it lies
    within, so a source misses its target by half a document at most.  Empty
    documents are never drawn.  Rows with equal ids are separate documents.
    The result depends on the rows and ``seed`` only, not on partitioning.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    added = ("size", "source_size", "target", "draw", "words", "shard", "place", "source_key", "bucket", "order_key", "quota", "start", "block_words")
    docs = docs.drop(*added).select(
        "*",
        (count_words(F.col("text")) if size is None else size).alias("size"),
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key"),
        F.xxhash64(F.lit(seed), "doc_id").alias("order_key"),
    )
    docs = docs.withColumn("bucket", F.shiftrightunsigned("order_key", 64 - BUCKET_BITS))

    buckets = docs.groupBy("source", "source_key", "bucket").agg(F.sum("size").alias("bucket_size")).checkpoint()
    sources = source_targets(buckets.groupBy("source", "source_key").agg(F.sum("bucket_size").alias("source_size")), weights, max_repeat)
    block_words = F.greatest(F.ceil(F.sum("quota").over(Window.partitionBy()) / (shards * blocks_per_shard)), F.lit(1))
    sources = sources.withColumn("block_words", block_words.cast("long")).checkpoint()
    before = Window.partitionBy("source_key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    layout = (
        buckets.select("source_key", "bucket", F.coalesce(F.sum("bucket_size").over(before), F.lit(0)).alias("start"))
        .join(sources.drop("source"), "source_key")
    )
    dealt = deal_blocks(sources.select("source_key", F.ceil(F.col("quota") / F.col("block_words")).alias("blocks")), shards, seed).checkpoint()

    in_bucket = Window.partitionBy("source_key", "bucket").orderBy("order_key", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = docs.withColumn("offset", F.coalesce(F.sum("size").over(in_bucket), F.lit(0))).join(layout, ["source_key", "bucket"])
    placed = placed.withColumn("offset", F.col("offset") + F.col("start"))
    room = "(2 * (quota - offset) - size)"  # twice the words from the document's middle to the target
    draws = F.when((F.col("size") > 0) & (F.expr(room) >= 0), F.expr(f"sequence(0L, {room} div (2 * source_size))"))
    drawn = placed.select("*", F.explode_outer(draws).alias("draw"))
    at = F.col("draw") * F.col("source_size") + F.col("offset")
    drawn = drawn.withColumn("block", F.floor(at / F.col("block_words"))).withColumn(
        "words", F.when(F.col("draw").isNull(), 0).otherwise(F.col("size"))
    )
    if dealt.count() <= BROADCAST_BLOCKS:
        dealt = F.broadcast(dealt)
    return drawn.join(dealt, ["source_key", "block"], "left").withColumn(
        "place", F.xxhash64(F.lit(seed + 1), "doc_id", "draw")
    ).drop("source_key", "bucket", "order_key", "quota", "start", "offset", "block", "block_words")


def mixed_documents(docs: DataFrame, shards: int = 64, **options) -> DataFrame:
    """The mix itself: the drawn documents with the columns of ``docs``, shard by shard in local random order.

    A document drawn several times appears as often, always whole.
    """
    mix = mix_sources(docs, shards=shards, **options).where(F.col("draw").isNotNull())
    return mix.repartition("shard").sortWithinPartitions("shard", "place").select(*docs.columns)
