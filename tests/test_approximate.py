"""Approximate and watermarked queries against the guarantees they promise."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from bouquet import jobs
from bouquet.functions.columns import month_start_date, utc_date
from bouquet.operators.sequence import with_neighbours
from bouquet.plans import campaigns, staging
from bouquet.streaming import feeds
from conftest import data_dir


def base(sf="sf0.01"):
    return os.path.join(data_dir(), sf)


def test_daily_unique_visitors_within_five_percent(spark):
    approx = jobs.approx_daily_unique_visitors(spark, base())
    exact = jobs.stg_website_events(spark, base()).groupBy(utc_date("event_time").alias("metric_date"), "platform").agg(
        F.count_distinct("customer_id").alias("exact"), F.count(F.lit(1)).alias("rows")
    )
    joined = approx.join(exact, ["metric_date", "platform"], "full").collect()
    assert all(r["approx_users"] is not None and r["exact"] is not None for r in joined)
    assert all(abs(r["approx_users"] - r["exact"]) <= 0.05 * r["exact"] for r in joined)
    assert all(r["events"] == r["rows"] for r in joined)


def test_campaign_reach_within_five_percent(spark):
    approx = jobs.approx_campaign_reach(spark, base())
    hits = campaigns.paid(jobs.stg_website_hits(spark, base()))
    exact = hits.groupBy("campaign_id", month_start_date("event_time").alias("visit_month")).agg(
        F.count_distinct("customer_id").alias("exact"), F.count(F.lit(1)).alias("rows")
    )
    joined = approx.join(exact, ["campaign_id", "visit_month"], "full").collect()
    assert all(abs(r["approx_reach"] - r["exact"]) <= 0.05 * r["exact"] for r in joined)
    assert all(r["hit_rows"] == r["rows"] for r in joined)


def test_order_value_quantiles_have_the_right_rank(spark):
    q = jobs.approx_order_value_quantiles(spark, base()).collect()
    orders = jobs.stg_flower_orders(spark, base()).dropDuplicates(["order_id"]).select(
        month_start_date("order_time").alias("revenue_month"), "platform", F.col("order_value").cast("double").alias("v")
    ).collect()
    groups = {}
    for r in orders:
        groups.setdefault((r["revenue_month"], r["platform"]), []).append(r["v"])
    for r in q:
        values = groups[(r["revenue_month"], r["platform"])]
        n = len(values)
        assert r["orders"] == n
        for col, p in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]:
            v = float(r[col])
            assert sum(x <= v for x in values) >= (p - 0.01) * n
            assert sum(x >= v for x in values) >= (1 - p - 0.01) * n


def test_watermarked_hours_never_overcount(spark):
    hourly = feeds.stream_late_event_watermark(spark, base("sf0.001")).collect()
    events = staging.page_hits(jobs.stg_website_events(spark, base("sf0.001")))
    exact = {
        (r["h"], r["platform"]): r["n"]
        for r in events.groupBy(F.date_trunc("hour", "event_time").alias("h"), "platform").count().withColumnRenamed("count", "n").collect()
    }
    assert hourly
    assert all(r["page_hits"] <= exact[(r["hour_start"], r["platform"])] for r in hourly)


def test_hot_customer_is_spread_over_partitions(spark):
    # made-up traffic: customer 1 holds a third of all rows, spread over many hours
    rows = [(1 if i % 3 == 0 else 2 + i % 50, i, 1_700_000_000_000 + i * 60_000, "page_hit") for i in range(6000)]
    df = spark.createDataFrame(rows, "customer_id long, event_id long, ms long, event_name string").select(
        "customer_id", "event_id", F.timestamp_millis("ms").alias("event_time"), "event_name"
    )
    seq = with_neighbours(df, "customer_id", "event_time", ["event_id"], ["event_name"])
    # look at the partitions as the plan defines them, without run-time coalescing or broadcasts
    saved = {k: spark.conf.get(k) for k in ["spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold"]}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        per_partition = seq.where("customer_id = 1").groupBy(F.spark_partition_id().alias("p")).count().collect()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert len(per_partition) >= 4
    assert max(r["count"] for r in per_partition) < 2000
