"""One function per published table: ``fn(spark, base_dir) -> DataFrame``.

``base_dir`` is the folder holding the raw tables
(``raw_website_events.parquet`` and the others).  Each function reads the
raw tables it needs, builds the staging views it depends on and returns the
table as a lazy DataFrame; nothing is collected to the driver.

Run-time parameters (``as_of``, calendar bounds, output folders) are
keyword arguments with the defaults the tables are documented with.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bouquet.operators.sequence import tasks_for
from bouquet.operators.sinks import AppendStore, TableStore, publish_view
from bouquet.plans import (
    campaigns,
    customers,
    demand,
    forecasting,
    incremental,
    journeys,
    markov,
    quality,
    recommendations,
    retention,
    searches,
    staging,
    trends,
)
from bouquet.session import checkpoint_dir, scratch_path, use_utc
from bouquet.sources.raw import RawTables

ENGAGEMENT_AS_OF = dt.datetime(2024, 12, 26, tzinfo=dt.timezone.utc)
RFM_AS_OF = dt.date(2025, 12, 31)
DEMAND_AS_OF = dt.date(2025, 10, 1)
RETENTION_FROM, RETENTION_AS_OF = dt.date(2024, 1, 1), dt.date(2025, 12, 31)


@dataclass
class Models:
    """Lazily built staging views over one set of raw tables."""

    raw: RawTables

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str) -> "Models":
        use_utc(spark)
        return cls(RawTables.load(spark, base_dir))

    @cached_property
    def events(self) -> DataFrame:
        return staging.stg_website_events(self.raw.website_events)

    @cached_property
    def orders(self) -> DataFrame:
        return staging.stg_flower_orders(self.raw.orders)

    @cached_property
    def campaigns(self) -> DataFrame:
        return staging.stg_marketing_campaigns(self.raw.campaign_events)

    @cached_property
    def hits(self) -> DataFrame:
        return staging.stg_website_hits(self.events, self.raw.campaign_events)

    @cached_property
    def hit_counts(self) -> DataFrame:
        return staging.stg_web_events_per_campaign(self.events, self.raw.campaign_events)

    @cached_property
    def customers(self) -> DataFrame:
        return staging.stg_customers(self.raw.customers, self.hits, self.raw.addresses)


# ---------------------------------------------------------------- staging


def stg_website_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validated events, published as the session view ``stg_website_events``."""
    return publish_view(Models.load(spark, base_dir).events, "stg_website_events")


def stg_flower_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validated orders, published as the session view ``stg_flower_orders``."""
    return publish_view(Models.load(spark, base_dir).orders, "stg_flower_orders")


def _stored(spark: SparkSession, df: DataFrame, store_root: str | None) -> DataFrame:
    """``df`` committed as the new version of the table at ``store_root``, by default a new one in the shared folder."""
    return TableStore(spark, store_root or scratch_path(spark, "table")).write(df)


def stg_marketing_campaigns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ad deliveries rolled up per campaign label: span, delivery count, spend and ad ids."""
    return Models.load(spark, base_dir).campaigns


def stg_website_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page hits labelled with every ad label of their campaign, or organic."""
    return Models.load(spark, base_dir).hits


def stg_web_events_per_campaign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Joined hit rows per campaign label, platform and exact instant."""
    return Models.load(spark, base_dir).hit_counts


def stg_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers with each of their page-hit labels and their address, one row per customer and hit label."""
    return Models.load(spark, base_dir).customers


def invalid_event_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw events that validation drops, with the first failed check."""
    return staging.invalid_events(Models.load(spark, base_dir).raw.website_events)


def invalid_order_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw orders that validation drops, with the first failed check."""
    return staging.invalid_orders(Models.load(spark, base_dir).raw.orders)


# ---------------------------------------------------------------- campaigns


def agg_events_and_campaigns(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Joined hit traffic per campaign name and platform."""
    return _stored(spark, campaigns.agg_events_and_campaigns(Models.load(spark, base_dir).hit_counts), store_root)


def agg_events_ranked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every traffic row ranked, tiered by percent rank and compared with its tier and the total."""
    return campaigns.agg_events_ranked(Models.load(spark, base_dir).hit_counts)


def campaign_tier_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size and traffic statistics of each performance tier."""
    return campaigns.campaign_tier_summary(Models.load(spark, base_dir).hit_counts)


def campaign_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per paid label: reach, activity span, engagement after a visit and day-7 / day-30 return."""
    m = Models.load(spark, base_dir)
    return campaigns.campaign_comparison(m.hits, m.events)


def campaign_performance_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per paid label: visitors, spend, purchases after a visit, conversion and return on spend."""
    m = Models.load(spark, base_dir)
    return campaigns.campaign_performance_summary(m.hits, m.events, m.raw.campaign_events)


def marketing_channel_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-touch, last-touch and blended revenue per credited campaign label."""
    m = Models.load(spark, base_dir)
    return campaigns.marketing_channel_attribution(m.hits, m.events)


def purchase_first_touch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each purchase with the earliest paid hit at or before it."""
    m = Models.load(spark, base_dir)
    return campaigns.purchase_first_touch(m.hits, m.events)


def purchase_last_touch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each purchase with the latest paid hit at or before it."""
    m = Models.load(spark, base_dir)
    return campaigns.purchase_last_touch(m.hits, m.events)


def campaign_roi_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """One scorecard per paid campaign id: spend, visitors, day-30 return, attributed revenue."""
    m = Models.load(spark, base_dir)
    return campaigns.campaign_roi_overview(m.hits, m.events, m.raw.campaign_events)


def campaign_daily_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily spend and deliveries per campaign id next to paid visitors and last-touch revenue."""
    m = Models.load(spark, base_dir)
    return campaigns.campaign_daily_spend(m.hits, m.events, m.raw.campaign_events)


def campaign_label_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Campaign ids carrying more than one (name, type) label, one row per label."""
    return campaigns.campaign_label_conflicts(Models.load(spark, base_dir).raw.campaign_events)


def campaign_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers shared by each pair of paid campaign ids, with reach and Jaccard index."""
    return campaigns.campaign_overlap(Models.load(spark, base_dir).hits)


def time_to_first_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per paid campaign id: hours from a customer's first hit to their next purchase."""
    m = Models.load(spark, base_dir)
    return campaigns.time_to_first_purchase(m.hits, m.events)


def approx_campaign_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct customers per paid campaign id and month."""
    return campaigns.approx_campaign_reach(Models.load(spark, base_dir).hits)


# ---------------------------------------------------------------- trends


def monthly_revenue_trends(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Monthly item revenue, buyers and orders per platform with visits, running totals and growth."""
    m = Models.load(spark, base_dir)
    return _stored(spark, trends.monthly_revenue_trends(m.orders, m.hits), store_root)


def platform_performance_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scorecard per platform: visitors, campaigns, activity, purchases, revenue and rates."""
    m = Models.load(spark, base_dir)
    return trends.platform_performance_metrics(m.hits, m.events)


def rolling_metrics(
    spark: SparkSession,
    base_dir: str,
    start_date: dt.date | str = trends.ROLLING_START,
    end_date: dt.date | str = trends.ROLLING_END,
) -> DataFrame:
    """Gap-free daily visitors, revenue and active users with 7- and 30-day frames."""
    m = Models.load(spark, base_dir)
    events = staging.stg_website_events(staging.raw_events_between(m.raw.website_events, start_date, end_date))
    return trends.rolling_metrics(spark, staging.stg_website_hits(events, m.raw.campaign_events), events, start_date, end_date)


def revenue_anomalies(
    spark: SparkSession,
    base_dir: str,
    start_date: dt.date | str = trends.ROLLING_START,
    end_date: dt.date | str = trends.ROLLING_END,
) -> DataFrame:
    """Days whose revenue is unusually high or low for their weekday."""
    raw = Models.load(spark, base_dir).raw.website_events
    events = staging.stg_website_events(staging.raw_events_between(raw, start_date, end_date))
    return trends.revenue_anomalies(spark, events, start_date, end_date)


def weekly_growth_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly visitors per platform and campaign type with the platform's week and growth."""
    m = Models.load(spark, base_dir)
    return trends.weekly_growth_metrics(m.hits, m.events)


def daily_platform_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily active users, events, purchases and purchase revenue per platform."""
    return trends.daily_platform_metrics(Models.load(spark, base_dir).events)


def basket_mix_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly flowers / vases / chocolates revenue per platform and their shares."""
    return trends.basket_mix_monthly(Models.load(spark, base_dir).orders)


def approx_daily_unique_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct customers per day and platform, with exact event counts."""
    return trends.approx_daily_unique_visitors(Models.load(spark, base_dir).events)


def approx_order_value_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile order value per month and platform."""
    return trends.approx_order_value_quantiles(Models.load(spark, base_dir).orders)


# ---------------------------------------------------------------- customers


def product_affinity_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three-step event paths per customer time line, seen more than five times."""
    return customers.product_affinity_analysis(Models.load(spark, base_dir).events)


def event_transition_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transition counts and probabilities between consecutive event names."""
    return customers.event_transition_matrix(Models.load(spark, base_dir).events)


def customer_purchase_sequence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each purchase row numbered per customer with the gap and change from the previous one."""
    return customers.customer_purchase_sequence(Models.load(spark, base_dir).events)


def repeat_purchase_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchase history per customer joined to the customer's staging rows."""
    m = Models.load(spark, base_dir)
    return customers.repeat_purchase_analysis(m.events, m.customers)


def engagement_events(spark: SparkSession, base_dir: str, as_of: dt.datetime = ENGAGEMENT_AS_OF) -> DataFrame:
    """The staged events that engagement at ``as_of`` is scored from."""
    start = customers.engagement_window_start_ms(as_of)
    return staging.stg_website_events(Models.load(spark, base_dir).raw.website_events, min_event_time_ms=start)


def user_engagement_score(
    spark: SparkSession,
    base_dir: str,
    as_of: dt.datetime = ENGAGEMENT_AS_OF,
    store_root: str | None = None,
) -> DataFrame:
    """Engagement scores at ``as_of``; the 30-day window is pushed into the event scan.

    Given ``store_root``, the scores replace the stored table as a new
    committed version (keyed by ``customer_id``).
    """
    events = engagement_events(spark, base_dir, as_of)
    return _stored(spark, customers.user_engagement_score(events, as_of), store_root)


def customer_rfm_segments(spark: SparkSession, base_dir: str, as_of: dt.date = RFM_AS_OF) -> DataFrame:
    """Recency, frequency and monetary quintile scores of purchasing customers as of a date."""
    return customers.customer_rfm_segments(Models.load(spark, base_dir).events, as_of)


def monthly_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers by month of first purchase and how many buy again N months later."""
    return customers.monthly_cohort_retention(Models.load(spark, base_dir).events)


def customer_profile_360(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per customer account with identity, address, activity, purchases and orders."""
    m = Models.load(spark, base_dir)
    return customers.customer_profile_360(m.raw.customers, m.raw.addresses, m.events, m.orders, m.hits)


def web_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits split by more than 30 minutes of inactivity, one row each."""
    return customers.web_sessions(Models.load(spark, base_dir).events)


def customer_identity_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts linked by normalised email or shared address, as connected groups."""
    checkpoint_dir(spark)
    return customers.customer_identity_clusters(Models.load(spark, base_dir).raw.customers)


def order_purchase_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """App orders against site purchases per customer and day, with a status."""
    m = Models.load(spark, base_dir)
    return customers.order_purchase_reconciliation(m.orders, m.events)


# ---------------------------------------------------------------- quality


def _tested_relations(m: Models, spark: SparkSession) -> dict[str, DataFrame]:
    return {
        "raw_flower_orders": m.raw.orders,
        "raw_customers": m.raw.customers,
        "raw_addresses": m.raw.addresses,
        "raw_website_events": m.raw.website_events,
        "stg_website_events": m.events,
        "stg_marketing_campaigns": m.campaigns,
        "stg_customers": m.customers,
        "platform_performance_metrics": trends.platform_performance_metrics(m.hits, m.events),
        "rolling_metrics": trends.rolling_metrics(spark, m.hits, m.events),
        "agg_events_and_campaigns": campaigns.agg_events_and_campaigns(m.hit_counts),
        "agg_events_ranked": campaigns.agg_events_ranked(m.hit_counts),
    }


def data_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 25 declared uniqueness and not-null tests with their failing counts."""
    m = Models.load(spark, base_dir)
    return quality.data_quality_report(_tested_relations(m, spark))


def duplicate_key_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every repeated value of the columns declared unique."""
    m = Models.load(spark, base_dir)
    return quality.duplicate_key_report(_tested_relations(m, spark))


# ---------------------------------------------------------------- stored tables


def refresh_user_engagement_score(
    spark: SparkSession,
    base_dir: str,
    store_root: str,
    as_of: dt.datetime = ENGAGEMENT_AS_OF,
) -> DataFrame:
    """Refresh the stored engagement table at ``store_root`` and return the new version.

    Reads the newest committed version (none: full rebuild), merges the
    rescored customers and commits the result as a new version, so a stop
    mid-run leaves the previous version in place.
    """
    m = Models.load(spark, base_dir)
    start = customers.engagement_window_start_ms(as_of)
    events = staging.stg_website_events(m.raw.website_events, min_event_time_ms=start)
    store = TableStore(spark, store_root)
    return store.write(incremental.refresh_engagement(events, store.read(), as_of))


def website_events_incremental_append(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Load raw event files not yet loaded into the deduplicated staging table."""
    store = AppendStore(spark, store_root or scratch_path(spark, "stg-website-events"))
    source = f"{base_dir.rstrip('/')}/raw_website_events.parquet"
    use_utc(spark)
    return incremental.append_new_event_files(spark, source, store)


def flower_orders_merge(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Merge the raw orders (as one batch) into the keyed orders table at ``store_root``."""
    m = Models.load(spark, base_dir)
    store = TableStore(spark, store_root or scratch_path(spark, "flower-orders"))
    return store.write(incremental.merge_orders(store.read(), m.raw.orders, incremental.file_order()))


def forget_inactive_customers(
    spark: SparkSession,
    base_dir: str,
    keep_from: dt.date = RETENTION_FROM,
    as_of: dt.date = RETENTION_AS_OF,
    store_root: str | None = None,
) -> DataFrame:
    """Copies of the raw tables without the personal data of inactive accounts; rows deleted and renamed per table."""
    return retention.forget_inactive_customers(Models.load(spark, base_dir).raw, store_root or scratch_path(spark, "retention"), keep_from, as_of)


STAGING_RELATIONS = [
    "stg_website_events",
    "stg_flower_orders",
    "stg_marketing_campaigns",
    "stg_website_hits",
    "stg_web_events_per_campaign",
    "stg_customers",
]
ANALYTICS_RELATIONS = [
    "agg_events_and_campaigns",
    "agg_events_ranked",
    "campaign_comparison",
    "campaign_performance_summary",
    "marketing_channel_attribution",
    "monthly_revenue_trends",
    "platform_performance_metrics",
    "product_affinity_analysis",
    "repeat_purchase_analysis",
    "rolling_metrics",
    "user_engagement_score",
    "weekly_growth_metrics",
]

_BUILD_SCHEMA = T.StructType(
    [
        T.StructField("relation", T.StringType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("row_count", T.LongType(), False),
    ]
)


def build_all_models(
    spark: SparkSession,
    base_dir: str,
    output_root: str | None = None,
    as_of: dt.datetime | None = None,
    run_tag: str | None = None,
) -> DataFrame:
    """Build the six staging views and twelve analytics tables in dependency order.

    Staging relations are published as session views; each analytics table
    is written as a new committed version under ``output_root/<name>``.
    Passing the ``run_tag`` of a stopped run resumes it: tables already
    committed under that tag are reused, the rest are rebuilt, and a table
    is never visible half-written.  Returns one row per relation with its
    row count.
    """
    m = Models.load(spark, base_dir)
    # the staged events and hits are read by most tables: keep them for the run,
    # in parts of a bounded number of rows, as a file's part may hold millions
    from pyspark import StorageLevel

    m.events = m.events.repartition(tasks_for(m.events), "customer_id", "event_time")
    m.events.persist(StorageLevel.MEMORY_AND_DISK)
    m.hits.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        root = (output_root or scratch_path(spark, "models")).rstrip("/")
        as_of = as_of or dt.datetime.now(dt.timezone.utc)
        tag = run_tag or dt.datetime.now(dt.timezone.utc).strftime("run%Y%m%dT%H%M%S")
        rows = []
        views = {
            "stg_website_events": m.events,
            "stg_flower_orders": m.orders,
            "stg_marketing_campaigns": m.campaigns,
            "stg_website_hits": m.hits,
            "stg_web_events_per_campaign": m.hit_counts,
            "stg_customers": m.customers,
        }
        for name in STAGING_RELATIONS:
            rows.append((name, "view", publish_view(views[name], name).count()))
        builders = {
            "agg_events_and_campaigns": lambda: campaigns.agg_events_and_campaigns(m.hit_counts),
            "agg_events_ranked": lambda: campaigns.agg_events_ranked(m.hit_counts),
            "campaign_comparison": lambda: campaigns.campaign_comparison(m.hits, m.events),
            "campaign_performance_summary": lambda: campaigns.campaign_performance_summary(
                m.hits, m.events, m.raw.campaign_events
            ),
            "marketing_channel_attribution": lambda: campaigns.marketing_channel_attribution(m.hits, m.events),
            "monthly_revenue_trends": lambda: trends.monthly_revenue_trends(m.orders, m.hits),
            "platform_performance_metrics": lambda: trends.platform_performance_metrics(m.hits, m.events),
            "product_affinity_analysis": lambda: customers.product_affinity_analysis(m.events),
            "repeat_purchase_analysis": lambda: customers.repeat_purchase_analysis(m.events, m.customers),
            "rolling_metrics": lambda: trends.rolling_metrics(spark, m.hits, m.events),
            "user_engagement_score": lambda: customers.user_engagement_score(m.events, as_of),
            "weekly_growth_metrics": lambda: trends.weekly_growth_metrics(m.hits, m.events),
        }
        for name in ANALYTICS_RELATIONS:
            store = TableStore(spark, f"{root}/{name}")
            done = store.read(tag=tag)
            table = done if done is not None else store.write(builders[name](), tag=tag)
            rows.append((name, "table", table.count()))
        return spark.createDataFrame(rows, _BUILD_SCHEMA)
    finally:
        m.events.unpersist()
        m.hits.unpersist()


# ---------------------------------------------------------------- attribution and predictions

PROPENSITY_AS_OF = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)
FORECAST_AS_OF = dt.datetime(2025, 10, 2, tzinfo=dt.timezone.utc)


def markov_channel_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Campaign credit by removal effect in a Markov chain of touch journeys."""
    m = Models.load(spark, base_dir)
    return markov.markov_channel_attribution(m.hits, m.events)


def purchase_propensity(spark: SparkSession, base_dir: str, as_of: dt.datetime = PROPENSITY_AS_OF) -> DataFrame:
    """Probability that each account purchases in the next 30 days.

    Only campaigns with ad deliveries count as paid.
    """
    m = Models.load(spark, base_dir)
    paid = m.raw.campaign_events.select(F.col("campaign_id").alias("paid_id")).distinct()
    campaign = F.coalesce("campaign_id", -F.col("event_id"))  # most events have none: spread them instead of joining them in one task
    events = m.events.join(paid, campaign == F.col("paid_id"), "left").withColumn("campaign_id", F.col("paid_id")).drop("paid_id")
    return forecasting.purchase_propensity(m.raw.customers.select(F.col("id").alias("customer_id")), events, as_of)


def customer_value_forecast(spark: SparkSession, base_dir: str, as_of: dt.datetime = FORECAST_AS_OF) -> DataFrame:
    """Forecast purchase value of each customer over the next 90 days."""
    m = Models.load(spark, base_dir)
    return forecasting.customer_value_forecast(m.events, m.orders, as_of)


# ---------------------------------------------------------------- sources, sinks, functions, checks

def source_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw app orders with their declared schema."""
    return Models.load(spark, base_dir).raw.orders


def source_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw customer accounts with their declared schema."""
    return Models.load(spark, base_dir).raw.customers


def source_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw postal addresses with their declared schema."""
    return Models.load(spark, base_dir).raw.addresses


def source_website_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw site events with their declared schema."""
    return Models.load(spark, base_dir).raw.website_events


def source_campaign_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw ad deliveries with their declared schema."""
    return Models.load(spark, base_dir).raw.campaign_events


def sink_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the staging events as the session view ``stg_website_events``."""
    return publish_view(Models.load(spark, base_dir).events, "stg_website_events")


def sink_table(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Write the monthly revenue table as a new committed version and read it back."""
    return monthly_revenue_trends(spark, base_dir, store_root)


def sink_upsert(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Upsert the raw orders into the keyed orders table (replace, insert, keep the rest)."""
    return flower_orders_merge(spark, base_dir, store_root)


def conversion_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visit-to-purchase rate per paid campaign label, rounded to two places."""
    return campaign_performance_summary(spark, base_dir).select(
        *staging.LABEL, "purchasers", "total_visits", "visit_to_purchase_rate"
    )


def date_spine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every calendar day from the first to the last valid event."""
    from pyspark.sql import functions as F

    from bouquet.functions.dates import date_spine as spine

    bounds = Models.load(spark, base_dir).events.agg(
        F.min(F.to_date("event_time")).alias("lo"), F.max(F.to_date("event_time")).alias("hi")
    ).first()
    if bounds["lo"] is None:
        return spine(spark, "2000-01-02", "2000-01-01")
    return spine(spark, bounds["lo"], bounds["hi"])


def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event ids that occur in more than one raw event row, with their row count."""
    return quality.check_unique(Models.load(spark, base_dir).raw.website_events, "event_id")


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw orders whose declared not-null ``order_id`` is NULL."""
    return quality.check_not_null(Models.load(spark, base_dir).raw.orders, "order_id")


def check_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alias of the data-quality report: every declared test with its failing count."""
    return data_quality_report(spark, base_dir)


def join_events_after(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each paid hit with totals of the customer's strictly later events and purchases."""
    m = Models.load(spark, base_dir)
    hits = campaigns.paid(m.hits).select("order_id", "campaign_id", "customer_id", "event_time")
    return hits.join(campaigns.events_after_for_hits(m.events), ["customer_id", "event_time"], "inner")


def agg_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per paid campaign id: customers back on a later day within 7 and 30 days."""
    m = Models.load(spark, base_dir)
    return campaigns.retention_by_campaign(campaigns.paid(m.hits), m.events)


def session_campaign_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per paid campaign id: visits opened by its hits, converted visits and their revenue."""
    m = Models.load(spark, base_dir)
    return customers.session_campaign_conversion(m.events, m.hits)


def customer_churn_risk(spark: SparkSession, base_dir: str, as_of: dt.date = RFM_AS_OF) -> DataFrame:
    """Customers whose time since their last visit is far above their own usual gap."""
    return customers.customer_churn_risk(Models.load(spark, base_dir).events, as_of)


def address_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Addresses whose state or city need trimming or case folding, with the customers and orders affected."""
    m = Models.load(spark, base_dir)
    return quality.address_quality_report(m.raw.addresses, m.raw.customers, m.orders)


def cart_abandonment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day and platform: visits with a cart, carts abandoned and the value left in them."""
    return customers.cart_abandonment(Models.load(spark, base_dir).events)


def checkout_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day and platform: visits reaching view, cart, checkout and purchase, with step rates."""
    return customers.checkout_funnel(Models.load(spark, base_dir).events)


def campaign_spend_pacing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each campaign's daily ad spend against its average daily spend, with over-pace days flagged."""
    return campaigns.campaign_spend_pacing(Models.load(spark, base_dir).raw.campaign_events)


def coupon_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases and revenue of visits with a coupon next to those without, per campaign and platform."""
    m = Models.load(spark, base_dir)
    return customers.coupon_conversion(m.events, m.hits)


def regional_sales_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly orders, buyers and order value per home state, with each state's share."""
    m = Models.load(spark, base_dir)
    return trends.regional_sales_monthly(m.orders, m.raw.customers, m.raw.addresses)


def campaign_journey_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sequences of paid campaigns that lead to purchases, with their conversion rates."""
    m = Models.load(spark, base_dir)
    return journeys.campaign_journey_paths(m.hits, m.events)


def campaign_payback(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many days the customers a campaign first brought in take to pay back its ad spend."""
    m = Models.load(spark, base_dir)
    return journeys.campaign_payback(m.hits, m.events, m.raw.campaign_events)


def campaign_fatigue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per campaign, how often hits convert by the number of its hits the customer saw before."""
    m = Models.load(spark, base_dir)
    return journeys.campaign_fatigue(m.hits, m.events)


def site_search_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per search term: demand, searches that found nothing, and searches followed by a purchase."""
    return searches.site_search_report(Models.load(spark, base_dir).events)


def product_recommendations(spark: SparkSession, base_dir: str, as_of: dt.date = RFM_AS_OF) -> DataFrame:
    """Three products for each customer, from the categories that suit them best."""
    checkpoint_dir(spark)
    return recommendations.product_recommendations(Models.load(spark, base_dir).events, as_of)


def item_demand_forecast(spark: SparkSession, base_dir: str, as_of: dt.date = DEMAND_AS_OF) -> DataFrame:
    """Expected daily demand of flowers, vases and chocolates for the next 90 days."""
    checkpoint_dir(spark)
    return demand.item_demand_forecast(Models.load(spark, base_dir).orders, as_of)


def campaign_uplift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much more often a campaign's visitors buy than similar visitors without a campaign."""
    m = Models.load(spark, base_dir)
    return journeys.campaign_uplift(m.hits, m.events)


def repeat_purchase_survival(spark: SparkSession, base_dir: str, as_of: dt.date = RFM_AS_OF) -> DataFrame:
    """How long new buyers take to buy again, per platform."""
    return customers.repeat_purchase_survival(Models.load(spark, base_dir).events, as_of)


def products_seen_together(spark: SparkSession, base_dir: str, item_field: str = "category", min_support: float = 0.001) -> DataFrame:
    """Groups of products that customers often look at in the same visit."""
    checkpoint_dir(spark)
    return recommendations.products_seen_together(Models.load(spark, base_dir).events, item_field, min_support)


def misspelt_account_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of accounts that may belong to one person whose name or email was typed differently."""
    m = Models.load(spark, base_dir)
    return customers.misspelt_account_matches(m.raw.customers, m.raw.addresses)


def site_load_peaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day, the largest number of visits open at the same time and when that was."""
    return trends.site_load_peaks(web_sessions(spark, base_dir))
