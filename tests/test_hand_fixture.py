"""Expected values worked out by hand for the edge cases of each table."""

from __future__ import annotations

import datetime as dt

import pytest

from bouquet import jobs
from bouquet.operators.sinks import TableStore
from bouquet.plans import customers
from fixture_tables import write_tables


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("shop")))


def rows(df):
    return [r.asDict() for r in df.collect()]


def by(rs, key):
    return {r[key]: r for r in rs}


def test_staging_filters(spark, shop):
    assert sorted(r["event_id"] for r in rows(jobs.stg_website_events(spark, shop))) == [1, 2, 3, 4, 5, 6]
    assert sorted(r["order_id"] for r in rows(jobs.stg_flower_orders(spark, shop))) == [1, 2, 3]


def test_campaign_rollup_trims_last_character(spark, shop):
    c = by(rows(jobs.stg_marketing_campaigns(spark, shop)), "campaign_id")
    assert c[1]["campaign_type"] == "email"
    assert c[1]["campaign_duration"] == 2
    assert float(c[1]["total_campaign_spent"]) == 40
    assert c[1]["event_ids"] == [901, 902]


def test_hits_label_untrimmed_and_organic(spark, shop):
    hits = by(rows(jobs.stg_website_hits(spark, shop)), "order_id")
    assert sorted(hits) == [1, 2, 4, 6]
    assert (hits[6]["campaign_id"], hits[6]["campaign_name"], hits[6]["campaign_type"]) == (-1, "organic", "organic")
    assert hits[1]["campaign_type"] == "emails"


def test_hit_counts_multiply_by_ad_rows(spark, shop):
    counts = sorted(r["total_num_events"] for r in rows(jobs.stg_web_events_per_campaign(spark, shop)))
    assert counts == [1, 1, 2, 2]
    totals = {(r["campaign_name"], r["platform"]): r["distinct_events"] for r in rows(jobs.agg_events_and_campaigns(spark, shop))}
    assert totals == {("spring", "Web"): 4, ("promo", "Web"): 1, ("organic", "iOS"): 1}


def test_customers_one_row_per_hit(spark, shop):
    rs = rows(jobs.stg_customers(spark, shop))
    assert len(rs) == 5
    assert sum(1 for r in rs if r["customer_id"] == 1) == 3
    bo = [r for r in rs if r["customer_id"] == 2][0]
    assert bo["full_name"] is None and bo["state"] is None
    cy = [r for r in rs if r["customer_id"] == 3][0]
    assert cy["campaign_id"] is None and cy["campaign_name"] is None


def test_ranked_rows(spark, shop):
    rs = rows(jobs.agg_events_ranked(spark, shop))
    two = [r for r in rs if r["total_num_events"] == 2][0]
    one = [r for r in rs if r["total_num_events"] == 1][0]
    assert two["event_rank"] == 1 and two["event_percentile"] == pytest.approx(2 / 3)
    assert two["performance_tier"] == "Above Average" and two["pct_of_total_events"] == 33.33
    assert one["event_rank"] == 3 and one["event_percentile"] == 0
    assert one["performance_tier"] == "Low Performer" and one["pct_of_total_events"] == 16.67


def test_campaign_comparison(spark, shop):
    c = by(rows(jobs.campaign_comparison(spark, shop)), "campaign_id")
    assert c[1]["total_post_visit_events"] == 4
    assert c[1]["avg_hours_to_first_event"] == pytest.approx(874 / 7)
    assert c[1]["day_7_retained"] == 1
    assert c[2]["engaged_customers"] is None and c[2]["engagement_rate"] is None
    assert c[2]["day_7_retained"] == 0 and c[2]["day_30_retained"] == 0


def test_performance_counts_revenue_per_earlier_hit(spark, shop):
    c = by(rows(jobs.campaign_performance_summary(spark, shop)), "campaign_id")
    assert c[1]["total_purchases"] == 2
    assert float(c[1]["total_revenue"]) == 140
    assert c[1]["return_on_ad_spend"] == pytest.approx(3.5)
    assert c[2]["purchasers"] is None and c[2]["return_on_ad_spend"] is None


def test_attribution_is_inclusive(spark, shop):
    c = by(rows(jobs.marketing_channel_attribution(spark, shop)), "campaign_id")
    assert float(c[1]["first_touch_revenue"]) == 70 and float(c[1]["last_touch_revenue"]) == 50
    assert c[1]["blended_attribution_revenue"] == 60
    assert c[2]["first_touch_revenue"] is None and float(c[2]["last_touch_revenue"]) == 20
    assert c[2]["blended_attribution_revenue"] == 10


def test_monthly_revenue(spark, shop):
    m = {r["revenue_month"].month: r for r in rows(jobs.monthly_revenue_trends(spark, shop))}
    assert float(m[1]["total_revenue"]) == 50 and m[1]["total_transactions"] == 2
    assert float(m[3]["total_revenue"]) == 75 and float(m[3]["prev_month_revenue"]) == 50
    assert m[3]["revenue_growth_rate"] == pytest.approx(50)
    assert m[3]["new_visits"] is None and m[3]["cumulative_visits"] == 1


def test_platform_paying_customers_has_no_purchase_filter(spark, shop):
    p = by(rows(jobs.platform_performance_metrics(spark, shop)), "platform")
    assert p["iOS"]["paying_customers"] == 1 and p["iOS"]["total_purchases"] == 0


def test_affinity_needs_support(spark, shop):
    assert jobs.product_affinity_analysis(spark, shop).count() == 0


def test_repeat_purchases(spark, shop):
    rs = [r for r in rows(jobs.repeat_purchase_analysis(spark, shop)) if r["customer_id"] == 1]
    assert len(rs) == 3
    r = rs[0]
    assert float(r["total_lifetime_value"]) == 70 and r["avg_days_between_purchases"] == 8
    assert r["purchase_frequency_stddev"] is None
    assert r["purchase_frequency_segment"] == "Second Time" and r["purchase_cadence"] == "Monthly"


def test_rolling_calendar(spark, shop):
    rs = by(rows(jobs.rolling_metrics(spark, shop)), "metric_date")
    assert len(rs) == 2192
    d = rs[dt.date(2024, 1, 10)]
    assert float(d["rolling_7d_revenue"]) == 20 and float(d["rolling_30d_revenue"]) == 70
    assert d["rolling_30d_orders"] == 3


def test_engagement_scores(spark, shop):
    as_of = dt.datetime(2024, 1, 11, tzinfo=dt.timezone.utc)
    s = by(rows(jobs.user_engagement_score(spark, shop, as_of=as_of)), "customer_id")
    assert s[1]["engagement_score"] == pytest.approx(56.5) and s[1]["engagement_decile"] == 2
    assert s[2]["engagement_score"] == pytest.approx(7.1) and s[2]["engagement_decile"] == 1


def test_engagement_refresh_counts_only_new_activity(spark, shop, scratch):
    m = jobs.Models.load(spark, shop)
    first_as_of = dt.datetime(2024, 1, 8, tzinfo=dt.timezone.utc)
    early = m.events.where("event_id IN (1, 2, 3, 6)")
    store_root = f"{scratch}/engagement"
    TableStore(spark, store_root).write(customers.user_engagement_score(early, first_as_of))
    before = by(rows(TableStore(spark, store_root).read()), "customer_id")
    after = by(
        rows(jobs.refresh_user_engagement_score(spark, shop, store_root, dt.datetime(2024, 1, 11, tzinfo=dt.timezone.utc))),
        "customer_id",
    )
    assert after[1]["engagement_score"] == pytest.approx(52.2) and after[1]["engagement_decile"] == 1
    assert after[2] == before[2]


def test_weekly_growth(spark, shop):
    rs = rows(jobs.weekly_growth_metrics(spark, shop))
    assert len(rs) == 3
    weeks = {(r["week_start"].date(), r["platform"]): r for r in rs}
    assert (dt.date(2024, 1, 1), "iOS") in weeks
    w = weeks[(dt.date(2024, 1, 8), "Web")]
    assert float(w["prev_week_revenue"]) == 50 and w["prev_week_visits"] is None


def test_quality_report_only_customer_view_fails(spark, shop):
    failed = [(r["relation"], r["column_name"], r["test"]) for r in rows(jobs.data_quality_report(spark, shop)) if not r["passed"]]
    assert failed == [("stg_customers", "customer_id", "unique")]
