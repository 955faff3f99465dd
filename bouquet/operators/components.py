"""Connected components of a graph, in a few shuffles whatever its shape.

Large-star and small-star steps alternate: the first links every larger
neighbour of a node to the smallest node near it, the second does so for the
smaller ones.  Long chains shrink by a constant factor each round, so the
number of rounds grows with the logarithm of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bouquet.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node reaches: node, component.

    ``links`` has columns a and b of one type; direction and repeats don't
    matter.  Links with a null or from a node to itself say nothing; nodes
    without any other link are absent from the result.  A node with very many
    links is aggregated on the map side and joined by key, so adaptive
    execution can split it.  Each round is checkpointed.
    """
    checkpoint_dir(links.sparkSession)
    tasks = 2 * links.sparkSession.sparkContext.defaultParallelism  # links are short rows: more tasks would only cost their start
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a is not null and b is not null and a != b").distinct().coalesce(tasks).checkpoint()
    state = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or found[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = found
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(near, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        below = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(below, "a").select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("least").alias("b")), F.struct("a", F.col("least").alias("b")))).alias("link"))
        links = small.select("link.*").where("a != b").distinct().coalesce(tasks).checkpoint()
