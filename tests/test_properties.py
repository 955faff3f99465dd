"""Properties that must hold whatever the data or the partitioning."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from bouquet import jobs
from bouquet.plans import campaigns, customers, staging
from compare import compare_rows
from conftest import data_dir


def base():
    return os.path.join(data_dir(), "sf0.001")


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize(
    "build",
    [
        lambda m: campaigns.marketing_channel_attribution(m.hits, m.events),
        lambda m: campaigns.campaign_comparison(m.hits, m.events),
        lambda m: customers.web_sessions(m.events),
        lambda m: customers.customer_rfm_segments(m.events, __import__("datetime").date(2025, 12, 31)),
        lambda m: campaigns.time_to_first_purchase(m.hits, m.events),
    ],
    ids=["attribution", "comparison", "sessions", "rfm", "time_to_purchase"],
)
def test_results_survive_repartitioning(spark, build):
    m = jobs.Models.load(spark, base())
    before = build(m)
    want = _rows(before)
    saved = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        shuffled = jobs.Models(
            jobs.RawTables(
                website_events=m.raw.website_events.repartition(13),
                orders=m.raw.orders,
                customers=m.raw.customers,
                addresses=m.raw.addresses,
                campaign_events=m.raw.campaign_events.repartition(5),
            )
        )
        got = _rows(build(shuffled))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", saved)
    assert not compare_rows(got, want, before.columns)


def test_first_and_last_touch_credit_the_same_purchases(spark):
    m = jobs.Models.load(spark, base())
    first = campaigns.purchase_first_touch(m.hits, m.events)
    last = campaigns.purchase_last_touch(m.hits, m.events)
    assert first.count() == last.count()
    totals = [df.agg(F.sum("purchase_value")).first()[0] for df in (first, last)]
    assert totals[0] == totals[1]


def test_day_7_retention_never_exceeds_day_30(spark):
    for name in ["sf0.001", "odd"]:
        folder = os.path.join(data_dir(), name)
        if not os.path.isdir(folder):
            continue
        bad = jobs.campaign_comparison(spark, folder).where(F.col("day_7_retained") > F.col("day_30_retained"))
        assert bad.count() == 0


def test_staging_keeps_repeats_and_drops_only_invalid_rows(spark):
    m = jobs.Models.load(spark, base())
    raw, kept, dropped = m.raw.website_events.count(), m.events.count(), staging.invalid_events(m.raw.website_events).count()
    assert kept + dropped == raw
