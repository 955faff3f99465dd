"""Events that land with wrong clocks, and folders that hold only some of the tables."""

from __future__ import annotations

import datetime as dt

from bouquet import jobs
from bouquet.plans import staging
from bouquet.sources.raw import RAW_SCHEMAS, WEBSITE_EVENTS
from bouquet.streaming import feeds


def _land(spark, folder, part, times):
    """Made-up page hits at the given times, as one more file."""
    hits = [
        (part * 100 + i, 1, int(dt.datetime.fromisoformat(f"{time}+00:00").timestamp() * 1000), staging.PAGE_HIT, None, None, "web", None)
        for i, time in enumerate(times)
    ]
    spark.createDataFrame(hits, RAW_SCHEMAS[WEBSITE_EVENTS]).coalesce(1).write.parquet(f"{folder}/{WEBSITE_EVENTS}-{part}.parquet")


def test_an_event_from_the_future_closes_no_hour(spark, scratch):
    source = f"{scratch}/{WEBSITE_EVENTS}*.parquet"
    for part, times in enumerate([["2025-01-01 10:05", "2090-01-01 00:00"], ["2025-01-01 10:50", "2025-01-01 15:00"]]):
        _land(spark, scratch, part, times)
        feeds._await(
            feeds.start_late_event_watermark(spark, source, f"{scratch}/hours", f"{scratch}/cp", available_now=True),
            feeds.start_future_event_quarantine(spark, source, f"{scratch}/apart", f"{scratch}/cp-apart", available_now=True),
        )
    hours = {(r["hour_start"].hour, r["page_hits"]) for r in spark.read.parquet(f"{scratch}/hours").collect()}
    assert hours == {(10, 2)}
    assert [r["event_id"] for r in spark.read.parquet(f"{scratch}/apart").collect()] == [1]


def test_a_job_needs_only_the_tables_it_reads(spark, scratch):
    _land(spark, scratch, 0, ["2025-01-01 10:05", "2025-01-01 10:35", "2025-01-01 11:06"])
    spark.read.parquet(f"{scratch}/{WEBSITE_EVENTS}-0.parquet").write.parquet(f"{scratch}/{WEBSITE_EVENTS}.parquet")
    assert sorted(r["events"] for r in jobs.web_sessions(spark, scratch).collect()) == [1, 2]
