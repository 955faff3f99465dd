"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import os

import pytest

from bouquet import jobs
from bouquet.plans import campaigns, customers
from conftest import data_dir

EVENT_SIZED = [
    "stg_website_hits",
    "stg_customers",
    "campaign_comparison",
    "campaign_performance_summary",
    "marketing_channel_attribution",
    "purchase_last_touch",
    "product_affinity_analysis",
    "event_transition_matrix",
    "customer_purchase_sequence",
    "repeat_purchase_analysis",
    "web_sessions",
    "daily_platform_metrics",
    "platform_performance_metrics",
    "order_purchase_reconciliation",
    "session_campaign_conversion",
    "cart_abandonment",
    "checkout_funnel",
    "customer_churn_risk",
    "address_quality_report",
    "site_search_report",
    "campaign_fatigue",
]

ALL_BATCH = EVENT_SIZED + [
    "agg_events_ranked",
    "campaign_overlap",
    "time_to_first_purchase",
    "monthly_revenue_trends",
    "rolling_metrics",
    "weekly_growth_metrics",
    "user_engagement_score",
    "customer_rfm_segments",
    "customer_profile_360",
    "campaign_daily_spend",
]


def plan_of(spark, name):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    df = getattr(jobs, name)(spark, os.path.join(data_dir(), "sf0.001"))
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ALL_BATCH)
def test_no_cartesian_product_or_row_python(spark, name):
    plan = plan_of(spark, name)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("name", EVENT_SIZED)
def test_event_sized_work_never_funnels_into_one_partition(spark, name):
    assert "SinglePartition" not in plan_of(spark, name)


def test_fatigue_shuffles_the_events_once_for_all_visits_and_once_for_their_bounds(spark):
    df = jobs.campaign_fatigue(spark, os.path.join(data_dir(), "sf0.001"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    dealt = [line for line in plan.splitlines() if "REPARTITION_BY_NUM" in line]
    assert len(dealt) == 3 and sum("ReusedExchange" in line for line in dealt) == 1
    assert "hashpartitioning(event_id" not in plan


def test_validation_reaches_the_scan(spark):
    plan = plan_of(spark, "stg_website_events")
    pushed = plan[plan.index("PushedFilters"):].split("]")[0]
    for f in ["IsNotNull(event_time)", "IsNotNull(customer_id)", "IsNotNull(event_name)", "IsNotNull(platform)", "GreaterThan(event_time,0)"]:
        assert f in pushed


def test_engagement_window_reaches_the_scan(spark):
    plan = plan_of(spark, "engagement_events")  # the scores themselves are read back from their stored table
    assert "GreaterThanOrEqual(event_time,1732579200000)" in plan


def test_hits_read_only_needed_columns(spark):
    plan = plan_of(spark, "stg_website_hits")
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line and "raw_website_events" in line]
    assert schemas and all("additional_details" not in line and "event_value" not in line for line in schemas)


def test_calendar_bounds_reach_the_scan(spark):
    for name in ("rolling_metrics", "revenue_anomalies"):
        plan = plan_of(spark, name)
        scans = [line for line in plan.splitlines() if "PushedFilters" in line and "raw_website_events" in line]
        assert scans
        assert all("GreaterThanOrEqual(event_time,1577836800000)" in line and "LessThan(event_time,1767225600000)" in line for line in scans)


def test_later_events_are_summed_and_ordered_in_one_shuffle(spark):
    df = jobs.Models.load(spark, os.path.join(data_dir(), "sf0.001")).events
    plan = campaigns.events_after_each_instant(df)._jdf.queryExecution().executedPlan().toString()
    by_rows = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "_seq_bucket" in line]
    assert by_rows
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "event_time" in line]


def test_more_events_are_dealt_to_more_tasks(spark, monkeypatch):
    events = jobs.Models.load(spark, os.path.join(data_dir(), "sf0.001")).events
    monkeypatch.setattr("bouquet.operators.sequence.ROWS_PER_TASK", 100)
    tasks = -(-events.count() // 100)
    assert tasks > 8
    plan = campaigns.events_after_for_hits(events)._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "REPARTITION_BY_NUM" in line]
    assert len(dealt) >= 2 and all(f", {tasks})" in line for line in dealt)


def test_copies_of_events_are_joined_in_tasks_that_follow_their_number(spark, monkeypatch):
    counted = []
    monkeypatch.setattr(customers, "tasks_for", lambda df: counted.append(df.count()) or 3)
    events = jobs.Models.load(spark, os.path.join(data_dir(), "sf0.001")).events
    customers.user_engagement_score(events, jobs.ENGAGEMENT_AS_OF)
    assert counted == [customers.in_engagement_window(events, jobs.ENGAGEMENT_AS_OF).count()]


def test_a_visit_is_not_gathered_to_find_its_last_purchase(spark):
    assert not [line for line in plan_of(spark, "cart_abandonment").splitlines() if "Window" in line and "session_no" in line.split("windowspecdefinition")[-1]]
