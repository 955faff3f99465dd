"""Edge cases: ties, thresholds, label duplication, empty inputs, calendars.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from bouquet import jobs
from bouquet.plans import campaigns, customers, incremental, staging
from bouquet.sources.raw import RAW_SCHEMAS
from fixture_tables import TABLES, ms, write_tables

EVENTS_SCHEMA = RAW_SCHEMAS["raw_website_events"]
ADS_SCHEMA = RAW_SCHEMAS["raw_marketing_campaign_events"]


def staged(spark, rows):
    return staging.stg_website_events(spark.createDataFrame(rows, EVENTS_SCHEMA))


def test_tied_hits_break_by_hit_id(spark):
    rows = [
        (11, 1, ms(2, 1, 9), "page_hit", None, None, "Web", 1),
        (10, 1, ms(2, 1, 9), "page_hit", None, None, "Web", 2),
        (12, 1, ms(2, 1, 10), "purchase", Decimal("5.00"), None, "Web", None),
    ]
    ads = spark.createDataFrame([(1, 1, "a", "emails", 0, None), (2, 2, "b", "videos", 0, None)], ADS_SCHEMA)
    events = staged(spark, rows)
    hits = staging.stg_website_hits(events, ads)
    first = campaigns.purchase_first_touch(hits, events).collect()[0]
    last = campaigns.purchase_last_touch(hits, events).collect()[0]
    assert first["hit_id"] == 10 and first["campaign_id"] == 2
    assert last["hit_id"] == 11 and last["campaign_id"] == 1


def test_hit_at_the_purchase_instant_counts_as_a_touch(spark):
    rows = [
        (1, 1, ms(2, 1, 9), "page_hit", None, None, "Web", 1),
        (2, 1, ms(2, 1, 9), "purchase", Decimal("5.00"), None, "Web", None),
    ]
    ads = spark.createDataFrame([(1, 1, "a", "emails", 0, None)], ADS_SCHEMA)
    events = staged(spark, rows)
    touches = campaigns.purchase_last_touch(staging.stg_website_hits(events, ads), events).collect()
    assert [r["hit_id"] for r in touches] == [1]


def test_support_threshold_is_strict(spark):
    rows, eid = [], 0
    # customer 1 repeats a -> b -> c six times, customer 2 repeats x -> y -> z five times
    for customer, names, reps in [(1, ["a", "b", "c"], 6), (2, ["x", "y", "z"], 5)]:
        for r in range(reps):
            for i, name in enumerate(names):
                eid += 1
                rows.append((eid, customer, ms(3, 1 + r, 10, i), name, None, None, "Web", None))
    paths = {
        (r["prev_event"], r["current_event"], r["next_event"]): r["transition_count"]
        for r in customers.product_affinity_analysis(staged(spark, rows)).collect()
    }
    assert paths.get(("a", "b", "c")) == 6
    assert not any(k[0] == "x" for k in paths)


def test_campaign_with_two_labels_pairs_every_label(spark):
    rows = [
        (1, 1, ms(2, 1, 9), "page_hit", None, None, "Web", 7),
        (2, 1, ms(2, 1, 10), "purchase", Decimal("8.00"), None, "Web", None),
    ]
    ads = spark.createDataFrame([(1, 7, "old", "emails", 0, None), (2, 7, "new", "emails", 0, None)], ADS_SCHEMA)
    events = staged(spark, rows)
    hits = staging.stg_website_hits(events, ads)
    assert hits.count() == 2
    out = campaigns.marketing_channel_attribution(hits, events).collect()
    # first touch picks the smaller name, last touch the larger; paired on id alone
    assert len(out) == 1
    assert out[0]["campaign_name"] == "new" and out[0]["blended_attribution_revenue"] == 8.0


def test_empty_previous_table_stays_empty(spark):
    events = staged(spark, [(1, 1, ms(2, 1, 9), "page_hit", None, None, "Web", None)])
    previous = customers.user_engagement_score(events.limit(0), dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc))
    refreshed = incremental.refresh_engagement(events, previous, dt.datetime(2024, 2, 2, tzinfo=dt.timezone.utc))
    assert refreshed.count() == 0


def test_late_event_before_the_mark_is_not_activity(spark):
    mark = dt.datetime(2024, 2, 10, tzinfo=dt.timezone.utc)
    rows = [
        (1, 1, ms(2, 5, 9), "page_hit", None, None, "Web", None),
        (2, 1, ms(2, 12, 9), "page_hit", None, None, "Web", None),
        (3, 1, ms(2, 9, 9), "login", None, None, "Web", None),
    ]
    events = staged(spark, rows)
    previous = customers.user_engagement_score(events.where("event_id = 1"), mark)
    refreshed = incremental.refresh_engagement(events, previous, dt.datetime(2024, 2, 15, tzinfo=dt.timezone.utc))
    r = refreshed.collect()[0]
    assert (r["days_active_last_30"], r["events_last_30"], r["unique_event_types"]) == (1, 1, 1)


def test_tier_boundaries(spark):
    # counts 1..5: percent ranks 0, .25, .5, .75, 1
    hit_counts = spark.createDataFrame(
        [(i, "c", "t", "Web", dt.datetime(2024, 1, 1, i), i) for i in range(1, 6)],
        "campaign_id long, campaign_name string, campaign_type string, platform string, event_time timestamp, total_num_events long",
    )
    tiers = {r["total_num_events"]: r["performance_tier"] for r in campaigns.agg_events_ranked(hit_counts).collect()}
    assert tiers == {1: "Low Performer", 2: "Below Average", 3: "Above Average", 4: "Top Performer", 5: "Top Performer"}


def test_empty_inputs_give_empty_tables(spark, scratch):
    empty = {name: [] for name in TABLES}
    base = write_tables(spark, scratch, empty)
    for name in ["campaign_comparison", "marketing_channel_attribution", "web_sessions", "user_engagement_score",
                 "customer_rfm_segments", "product_affinity_analysis", "time_to_first_purchase"]:
        assert getattr(jobs, name)(spark, base).count() == 0, name
    assert jobs.rolling_metrics(spark, base).count() == 2192


def test_streams_over_an_empty_landing_folder(spark, scratch):
    import os

    from bouquet.streaming import feeds

    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    for name in ["stream_campaign_hit_counts", "stream_daily_revenue", "stream_web_sessions", "stream_late_event_watermark"]:
        if name == "stream_campaign_hit_counts":
            write_tables(spark, landing, {"raw_marketing_campaign_events": []})
        assert getattr(feeds, name)(spark, landing).count() == 0, name
