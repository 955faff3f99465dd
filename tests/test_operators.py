"""Bucketed sequence operators and distributed ranks against Spark's plain windows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from bouquet.operators.sequence import with_neighbours, with_running, with_sessions


@pytest.fixture(scope="module")
def timeline(spark):
    rnd = random.Random(7)
    rows = []
    eid = 0
    for customer in [1, 2, 3, None]:
        n = 400 if customer == 1 else rnd.randint(0, 30)
        for _ in range(n):
            eid += 1
            t = 1_700_000_000_000 + rnd.randint(0, 20) * 1000
            rows.append((customer, eid, t, rnd.choice(["a", "b", "c", None]), rnd.choice([None, 1, 2, 3])))
    # an exact copy of a row, as repeated deliveries produce
    rows.append(rows[3])
    df = spark.createDataFrame(rows, "customer_id long, event_id long, ms long, name string, v int")
    return df.withColumn("t", F.timestamp_millis("ms")).drop("ms")


def _none_last(row):
    return tuple((v is None, v if v is not None else 0) for v in row)


def _collect(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_none_last)


@pytest.mark.parametrize("bucket_ms", [1_000, 3_600_000])
def test_neighbours_match_lag_and_lead(spark, timeline, bucket_ms):
    got = with_neighbours(
        timeline, "customer_id", "t", ["event_id"], ["name"], previous=True, following=True, bucket_ms=bucket_ms
    )
    w = Window.partitionBy("customer_id").orderBy("t", "event_id", "name")
    want = timeline.select(
        "*",
        F.lag("name").over(w).alias("prev_name"),
        F.lead("name").over(w).alias("next_name"),
        F.lag("t").over(w).alias("prev_t"),
        (F.row_number().over(w) > 1).alias("has_prev"),
    )
    cols = ["customer_id", "event_id", "t", "name", "prev_name", "next_name", "prev_t", "has_prev"]
    assert _collect(got, cols) == _collect(want, cols)


@pytest.mark.parametrize("descending", [False, True])
def test_running_matches_cumulative_window(spark, timeline, descending):
    aggs = {"s": ("sum", "v"), "c": ("count", "v"), "lo": ("min", "name"), "hi": ("max", "v")}
    got = with_running(timeline, "customer_id", "t", ["event_id"], aggs, bucket_ms=1_000, descending=descending)
    order = [F.col("t").desc(), F.col("event_id").desc()] if descending else [F.col("t"), F.col("event_id")]
    w = Window.partitionBy("customer_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    want = timeline.select(
        "*",
        F.sum("v").over(w).alias("s"),
        F.count("v").over(w).alias("c"),
        F.min("name").over(w).alias("lo"),
        F.max("v").over(w).alias("hi"),
    )
    # the copied row ties on (t, event_id); compare on the unique rows only
    uniq = lambda df: df.dropDuplicates(["event_id"]).where("event_id <> 4")
    cols = ["customer_id", "event_id", "s", "c", "lo", "hi"]
    assert _collect(uniq(got), cols) == _collect(uniq(want), cols)


@pytest.mark.parametrize("gap_ms", [0, 2_000, 5_000])
def test_sessions_match_gap_flags_and_running_count(spark, timeline, gap_ms):
    uniq = timeline.dropDuplicates(["event_id"])
    got = with_sessions(uniq, "customer_id", "t", ["event_id"], gap_ms, bucket_ms=1_000)
    w = Window.partitionBy("customer_id").orderBy("t", "event_id")
    gap = F.unix_millis("t") - F.unix_millis(F.lag("t").over(w))
    flagged = uniq.withColumn("new", F.when(F.lag("t").over(w).isNull() | (gap > gap_ms), 1).otherwise(0))
    want = flagged.withColumn("session_no", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    cols = ["customer_id", "event_id", "session_no"]
    assert _collect(got, cols) == _collect(want, cols)
