"""Campaign tables: traffic, ranking, post-visit engagement, spend and attribution.

Inputs are the staging views: ``hits`` is ``stg_website_hits``, ``events``
is ``stg_website_events``, ``hit_counts`` is ``stg_web_events_per_campaign``
and ``raw_ads`` the raw ad deliveries.  "Paid" hits are those whose
campaign id is not -1 (organic).

Models that pair a hit with every later event of the customer never build
those pairs.  Each customer's events are summed per instant, suffix totals
("everything strictly later") are computed along the customer's time line
with the bucketed operators of :mod:`bouquet.operators.sequence`, and each
hit looks up the totals at its own instant with an equi-join (every hit is
also an event, so the instant exists).  Sums over pairs become sums of
suffix totals; distinct counts use the customer's earliest hit only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bouquet.functions.columns import (
    conversion_rate,
    day_index,
    days_between,
    hour_index,
    month_start_date,
    safe_divide,
    threshold_ladder,
    utc_date,
)
from bouquet.operators.ranking import percent_rank_from, with_global_position, with_value_rank
from bouquet.operators.sequence import BUCKET, dealt_by_bucket, tasks_for, with_running
from bouquet.plans.staging import LABEL, ORGANIC_ID, PURCHASE

TIER_STEPS = [(0.75, "Top Performer"), (0.50, "Above Average"), (0.25, "Below Average")]
TIER_OTHERWISE = "Low Performer"
RETENTION_HORIZONS = (7, 30)


def paid(hits: DataFrame) -> DataFrame:
    return hits.where(F.col("campaign_id") != F.lit(ORGANIC_ID))


# --------------------------------------------------------------------------
# traffic
# --------------------------------------------------------------------------


def agg_events_and_campaigns(hit_counts: DataFrame) -> DataFrame:
    """Joined hit traffic per campaign name and platform (exact text)."""
    return hit_counts.groupBy("campaign_name", "platform").agg(
        F.sum("total_num_events").cast("long").alias("distinct_events")
    )


def _tiered(hit_counts: DataFrame) -> DataFrame:
    ranked = with_value_rank(hit_counts, "total_num_events")
    pct = percent_rank_from(F.col("rows_smaller"), F.col("rows_total"))
    return ranked.select(
        *hit_counts.columns,
        (F.col("rows_larger") + 1).cast("long").alias("event_rank"),
        pct.alias("event_percentile"),
        threshold_ladder(pct, TIER_STEPS, TIER_OTHERWISE).alias("performance_tier"),
    )


def _tier_stats(tiered: DataFrame) -> DataFrame:
    return tiered.groupBy("performance_tier").agg(
        F.count_distinct("campaign_id").alias("campaigns_in_tier"),
        F.count(F.lit(1)).alias("traffic_rows"),
        F.sum("total_num_events").cast("long").alias("tier_total_events"),
        F.avg("total_num_events").cast("double").alias("tier_avg_events"),
        F.min("total_num_events").cast("long").alias("tier_min_events"),
        F.max("total_num_events").cast("long").alias("tier_max_events"),
    )


def agg_events_ranked(hit_counts: DataFrame) -> DataFrame:
    """Rank every traffic row, tier it by percent rank, compare with tier and total.

    Ranks come from a histogram of the counts (see
    :func:`bouquet.operators.ranking.with_value_rank`).  The tier table has
    at most four rows, so it is broadcast.  The result has one row per
    traffic row and is left unsorted (sort by ``event_rank`` when reading);
    a final global sort would add a full shuffle of the table.
    """
    tiered = _tiered(hit_counts)
    stats = _tier_stats(tiered)
    stats = stats.withColumn("_grand_total", F.sum("tier_total_events").over(Window.partitionBy()))
    # at most four tiers
    joined = tiered.join(F.broadcast(stats), on="performance_tier", how="left")
    return joined.select(
        F.col("campaign_id").cast("long"),
        F.col("total_num_events").cast("long"),
        "event_rank",
        "event_percentile",
        "performance_tier",
        F.col("campaigns_in_tier").cast("long"),
        "tier_total_events",
        "tier_avg_events",
        "tier_min_events",
        "tier_max_events",
        conversion_rate("total_num_events", "tier_avg_events").alias("pct_of_tier_avg"),
        conversion_rate("total_num_events", "_grand_total").alias("pct_of_total_events"),
    )


def campaign_tier_summary(hit_counts: DataFrame) -> DataFrame:
    """One row per performance tier with its size and traffic statistics."""
    return _tier_stats(_tiered(hit_counts)).select(
        "performance_tier",
        F.col("campaigns_in_tier").cast("long"),
        F.col("traffic_rows").cast("long"),
        "tier_total_events",
        "tier_avg_events",
        "tier_min_events",
        "tier_max_events",
    )


# --------------------------------------------------------------------------
# post-visit engagement
# --------------------------------------------------------------------------


def events_after_each_instant(events: DataFrame, tasks: int | None = None) -> DataFrame:
    """Per ``(customer_id, event_time)``: totals of the customer's strictly later events.

    Columns ``after_rows`` (event rows, repeats counted), ``after_hour_sum``
    (sum of their hour indexes), ``after_events`` (distinct event ids),
    ``after_purchases`` (distinct purchase ids), ``after_purchase_rows``,
    ``after_purchase_value`` (sum of purchase values over rows) and
    ``after_purchase_values`` (non-NULL purchase values counted).

    Rows are first summed per event id, then per instant, then along the
    customer's time line; one shuffle by customer and hour serves all steps.
    "Strictly later" is the customer's total minus the running total up to
    and including the instant.  ``tasks`` defaults to as many as the events fill.
    """
    tasks = tasks or tasks_for(events)
    is_purchase = (F.col("event_name") == F.lit(PURCHASE)).cast("int")
    per_event = (
        dealt_by_bucket(events.select("customer_id", "event_time", "event_id", "event_name", "event_value"), "customer_id", "event_time", tasks)
        .groupBy(*BUCKET, "customer_id", "event_time", "event_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.max(is_purchase).alias("is_purchase"),
            F.sum(F.when(is_purchase == 1, F.col("event_value"))).alias("value"),
            F.count(F.when(is_purchase == 1, F.col("event_value"))).alias("values"),
        )
    )
    points = per_event.groupBy(*BUCKET, "customer_id", "event_time").agg(
        F.sum("rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_events"),
        F.sum("is_purchase").alias("n_purchases"),
        F.sum(F.col("rows") * F.col("is_purchase")).alias("n_purchase_rows"),
        F.coalesce(F.sum("value"), F.lit(0).cast("decimal(28,2)")).alias("purchase_value0"),
        F.sum("values").alias("n_purchase_values"),
    )
    # hour sums of a very active customer exceed 64 bits once summed over hits
    points = points.withColumn("hour_sum", (F.col("n_rows") * hour_index("event_time")).cast("decimal(38,0)"))
    stats = ["n_rows", "hour_sum", "n_events", "n_purchases", "n_purchase_rows", "purchase_value0", "n_purchase_values"]
    running = with_running(
        points,
        key="customer_id",
        time="event_time",
        tiebreak=[],
        aggregates={f"upto_{s}": ("sum", s) for s in stats},
        key_totals=True,
    )
    after = {s: F.col(f"upto_{s}_total") - F.col(f"upto_{s}") for s in stats}
    return running.select(
        "customer_id",
        "event_time",
        after["n_rows"].cast("long").alias("after_rows"),
        after["hour_sum"].cast("decimal(38,0)").alias("after_hour_sum"),
        after["n_events"].cast("long").alias("after_events"),
        after["n_purchases"].cast("long").alias("after_purchases"),
        after["n_purchase_rows"].cast("long").alias("after_purchase_rows"),
        after["purchase_value0"].cast("decimal(38,2)").alias("after_purchase_value"),
        after["n_purchase_values"].cast("long").alias("after_purchase_values"),
    )


def events_after_for_hits(events: DataFrame) -> DataFrame:
    """:func:`events_after_each_instant`, dealt for a join with hits to as many tasks as the events fill."""
    tasks = tasks_for(events)
    return events_after_each_instant(events, tasks).repartition(tasks, "customer_id", "event_time")


def _hits_with_after(paid_hits: DataFrame, after: DataFrame) -> DataFrame:
    return paid_hits.select("campaign_id", "customer_id", "event_time").join(
        after, on=["customer_id", "event_time"], how="inner"
    )


def _first_hits(paid_hits: DataFrame) -> DataFrame:
    """Earliest hit time of each (campaign id, customer)."""
    return paid_hits.groupBy("campaign_id", "customer_id").agg(F.min("event_time").alias("event_time"))


def next_active_day(events: DataFrame) -> DataFrame:
    """Per ``(customer_id, day)`` with events: the customer's next day with events.

    The window runs over distinct active days, at most one row per calendar
    day of a customer, so even the busiest customer's partition stays small.
    """
    days = events.select("customer_id", day_index("event_time").alias("day")).distinct()
    w = Window.partitionBy("customer_id").orderBy("day")
    return days.withColumn("next_day", F.lead("day").over(w))


def retention_by_campaign(paid_hits: DataFrame, events: DataFrame, horizons=RETENTION_HORIZONS) -> DataFrame:
    """Per campaign id: customers back on a later day within each horizon.

    A hit is retained within N days when the customer's next active day
    after the hit's day is at most N days on; a customer counts once per
    campaign id.  Columns ``day_{N}_retained``; 0 when nobody returned.
    """
    nd = next_active_day(events)
    h = paid_hits.select("campaign_id", "customer_id", day_index("event_time").alias("day")).distinct()
    joined = h.join(nd, on=["customer_id", "day"], how="left")
    gap = F.col("next_day") - F.col("day")
    per_customer = joined.groupBy("campaign_id", "customer_id").agg(
        *[F.max(F.when(gap <= n, F.lit(1)).otherwise(F.lit(0))).alias(f"r{n}") for n in horizons]
    )
    return per_customer.groupBy("campaign_id").agg(
        *[F.sum(f"r{n}").cast("long").alias(f"day_{n}_retained") for n in horizons]
    )


def engagement_by_campaign(paid_hits: DataFrame, after: DataFrame) -> DataFrame:
    """Per campaign id: later events, engaged customers and mean hours to them.

    ``avg_hours_to_first_event`` averages the hour boundaries crossed over
    every (hit row, later event row) pair, as the pair join would.  The
    distinct counts use each customer's earliest hit of the campaign, taken
    with ``min_by`` from the same join, so hits and totals are joined once.
    """
    wide = "decimal(38,0)"  # pair counts and hour gaps summed over hits can exceed 64 bits
    per_customer = _hits_with_after(paid_hits, after).groupBy("campaign_id", "customer_id").agg(
        F.sum(F.col("after_rows").cast(wide)).alias("pairs"),
        F.sum(F.col("after_hour_sum") - (F.col("after_rows") * hour_index("event_time")).cast(wide)).alias("hour_gaps"),
        F.min_by(F.struct("after_events", "after_rows"), F.col("event_time")).alias("first"),
    )
    joined = per_customer.groupBy("campaign_id").agg(
        F.sum("pairs").alias("pairs"),
        F.sum("hour_gaps").alias("hour_gaps"),
        F.sum("first.after_events").alias("post_events"),
        F.count(F.when(F.col("first.after_rows") > 0, F.lit(1))).alias("engaged"),
    )
    has_pairs = F.col("pairs") > 0
    return joined.select(
        "campaign_id",
        F.when(has_pairs, F.col("post_events")).cast("long").alias("total_post_visit_events"),
        F.when(has_pairs, F.col("engaged")).cast("long").alias("engaged_customers"),
        safe_divide("hour_gaps", "pairs").alias("avg_hours_to_first_event"),
    )


def campaign_comparison(hits: DataFrame, events: DataFrame) -> DataFrame:
    """Per paid label: reach, span, later engagement and day-7 / day-30 return.

    Engagement and retention are computed per campaign id (over the hits of
    every label of that id) and repeated on each of its labels.  Ordered by
    reach, largest first.
    """
    h = paid(hits)
    metrics = h.groupBy(*LABEL).agg(
        F.count_distinct("customer_id").alias("total_customers"),
        F.min("event_time").alias("campaign_start"),
        F.max("event_time").alias("campaign_end"),
        F.count_distinct(day_index("event_time")).alias("active_days"),
    )
    after = events_after_for_hits(events)
    engagement = engagement_by_campaign(h, after)
    retention = retention_by_campaign(h, events)
    out = metrics.join(engagement, on="campaign_id", how="left").join(retention, on="campaign_id", how="left")
    return out.select(
        F.col("campaign_id").cast("long"),
        "campaign_name",
        "campaign_type",
        F.col("total_customers").cast("long"),
        "campaign_start",
        "campaign_end",
        F.col("active_days").cast("long"),
        "total_post_visit_events",
        "engaged_customers",
        "avg_hours_to_first_event",
        F.coalesce(F.col("day_7_retained"), F.lit(0)).cast("long").alias("day_7_retained"),
        F.coalesce(F.col("day_30_retained"), F.lit(0)).cast("long").alias("day_30_retained"),
        conversion_rate("engaged_customers", "total_customers").alias("engagement_rate"),
        conversion_rate(F.coalesce(F.col("day_7_retained"), F.lit(0)), "total_customers").alias(
            "day_7_retention_rate"
        ),
        conversion_rate(F.coalesce(F.col("day_30_retained"), F.lit(0)), "total_customers").alias(
            "day_30_retention_rate"
        ),
        safe_divide("total_post_visit_events", "engaged_customers").alias("avg_events_per_engaged_user"),
    ).orderBy(F.col("total_customers").desc())


def ad_costs(raw_ads: DataFrame) -> DataFrame:
    """Per campaign id: total and mean cost over all ad rows (repeats count)."""
    return raw_ads.groupBy("campaign_id").agg(
        F.sum("cost").alias("total_spend"),
        safe_divide(F.sum("cost"), F.count("cost")).alias("avg_cost_per_event"),
    )


def purchases_after_visit(paid_hits: DataFrame, after: DataFrame) -> DataFrame:
    """Per campaign id: purchases strictly after a hit.

    ``total_revenue`` adds a purchase's value once per earlier hit row, as a
    pair join does; the counts are distinct and use each customer's
    earliest hit.  NULL without pairs.
    """
    wide = "decimal(38,0)"  # pair counts summed over hits can exceed 64 bits
    per_customer = _hits_with_after(paid_hits, after).groupBy("campaign_id", "customer_id").agg(
        F.sum(F.col("after_purchase_rows").cast(wide)).alias("pairs"),
        F.sum(F.col("after_purchase_values").cast(wide)).alias("valued_pairs"),
        F.sum("after_purchase_value").alias("revenue"),
        F.min_by(F.col("after_purchases"), F.col("event_time")).alias("first_purchases"),
    )
    joined = per_customer.groupBy("campaign_id").agg(
        F.sum("pairs").alias("pairs"),
        F.sum("valued_pairs").alias("valued_pairs"),
        F.sum("revenue").alias("revenue"),
        F.sum("first_purchases").alias("n_purchases"),
        F.count(F.when(F.col("first_purchases") > 0, F.lit(1))).alias("n_purchasers"),
    )
    has_pairs = F.col("pairs") > 0
    return joined.select(
        "campaign_id",
        F.when(has_pairs, F.col("n_purchasers")).cast("long").alias("purchasers"),
        F.when(F.col("valued_pairs") > 0, F.col("revenue")).cast("decimal(28,2)").alias("total_revenue"),
        F.when(has_pairs, F.col("n_purchases")).cast("long").alias("total_purchases"),
    )


def campaign_performance_summary(hits: DataFrame, events: DataFrame, raw_ads: DataFrame) -> DataFrame:
    """Per paid label: visitors, spend, purchases after a visit, rates and ROAS."""
    h = paid(hits)
    visits = h.groupBy(*LABEL).agg(
        F.count_distinct("customer_id").alias("total_visits"),
        F.min("event_time").alias("_first"),
        F.max("event_time").alias("_last"),
    )
    costs = ad_costs(raw_ads)
    post = purchases_after_visit(h, events_after_for_hits(events))
    out = visits.join(costs, on="campaign_id", how="left").join(post, on="campaign_id", how="left")
    return out.select(
        F.col("campaign_id").cast("long"),
        "campaign_name",
        "campaign_type",
        F.col("total_visits").cast("long"),
        F.col("total_spend").cast("decimal(28,2)"),
        "avg_cost_per_event",
        "purchasers",
        "total_revenue",
        "total_purchases",
        conversion_rate("purchasers", "total_visits").alias("visit_to_purchase_rate"),
        safe_divide("total_spend", "total_visits").alias("cost_per_visit"),
        safe_divide("total_revenue", "total_spend").alias("return_on_ad_spend"),
        days_between("_first", "_last").alias("campaign_duration_days"),
    )


# --------------------------------------------------------------------------
# attribution
# --------------------------------------------------------------------------

TOUCH_COLUMNS = [
    "purchase_event_id",
    "customer_id",
    "purchase_time",
    "purchase_value",
    "hit_id",
    "touch_time",
    "campaign_id",
    "campaign_name",
    "campaign_type",
]


def distinct_purchases(events: DataFrame) -> DataFrame:
    """One row per purchase event (copies of an event id collapse)."""
    return (
        events.where(F.col("event_name") == F.lit(PURCHASE))
        .select("customer_id", "event_id", "event_time", "event_value")
        .distinct()
    )


def purchase_touches(hits: DataFrame, events: DataFrame) -> DataFrame:
    """Each purchase with its first and last paid hit at or before it.

    Touches and purchases are put on one time line per customer, touches
    before purchases at the same instant, and the earliest / latest touch so
    far is carried along as a running min / max of the touch struct
    ``(time, hit id, name, type, campaign id)``.  This is a backward as-of
    join without a pair join and without a look-back limit.  Columns
    ``first_touch`` and ``last_touch`` are NULL for a purchase with no touch.
    """
    touch = F.struct(
        F.col("event_time").alias("touch_time"),
        F.col("order_id").alias("hit_id"),
        "campaign_name",
        "campaign_type",
        "campaign_id",
    )
    touches = paid(hits).select(
        "customer_id",
        "event_time",
        F.lit(0).alias("kind"),
        touch.alias("touch"),
        F.lit(None).cast("long").alias("event_id"),
        F.lit(None).cast("decimal(18,2)").alias("event_value"),
    )
    buys = distinct_purchases(events).select(
        "customer_id",
        "event_time",
        F.lit(1).alias("kind"),
        F.lit(None).cast(touch_type(touches)).alias("touch"),
        "event_id",
        "event_value",
    )
    timeline = touches.unionByName(buys)
    running = with_running(
        timeline,
        key="customer_id",
        time="event_time",
        tiebreak=["kind"],
        aggregates={"first_touch": ("min", "touch"), "last_touch": ("max", "touch")},
    )
    return running.where(F.col("kind") == 1).select(
        F.col("event_id").alias("purchase_event_id"),
        "customer_id",
        F.col("event_time").alias("purchase_time"),
        F.col("event_value").alias("purchase_value"),
        "first_touch",
        "last_touch",
    )


def touch_type(touches: DataFrame) -> str:
    return touches.schema["touch"].dataType.simpleString()


def _chosen_touch(touches: DataFrame, which: str) -> DataFrame:
    t = F.col(which)
    return touches.where(t.isNotNull()).select(
        "purchase_event_id",
        "customer_id",
        "purchase_time",
        "purchase_value",
        t.getField("hit_id").alias("hit_id"),
        t.getField("touch_time").alias("touch_time"),
        t.getField("campaign_id").alias("campaign_id"),
        t.getField("campaign_name").alias("campaign_name"),
        t.getField("campaign_type").alias("campaign_type"),
    )


def purchase_first_touch(hits: DataFrame, events: DataFrame) -> DataFrame:
    """Earliest paid hit at or before each purchase (ties: smaller hit id, name, type)."""
    return _chosen_touch(purchase_touches(hits, events), "first_touch")


def purchase_last_touch(hits: DataFrame, events: DataFrame) -> DataFrame:
    """Latest paid hit at or before each purchase (ties: larger hit id, name, type)."""
    return _chosen_touch(purchase_touches(hits, events), "last_touch")


def _credit(touches: DataFrame, prefix: str) -> DataFrame:
    return touches.groupBy(*LABEL).agg(
        F.count_distinct("purchase_event_id").cast("long").alias(f"{prefix}_purchases"),
        F.count_distinct("customer_id").cast("long").alias(f"{prefix}_customers"),
        F.sum("purchase_value").cast("decimal(28,2)").alias(f"{prefix}_revenue"),
    )


def marketing_channel_attribution(hits: DataFrame, events: DataFrame) -> DataFrame:
    """First-touch, last-touch and blended revenue per credited campaign.

    First- and last-touch totals are paired on campaign id only, so an id
    with several labels pairs each first-touch label with each last-touch
    label; the output takes the first-touch label where there is one.
    """
    touches = purchase_touches(hits, events)
    first = _credit(_chosen_touch(touches, "first_touch"), "first_touch").alias("f")
    last = _credit(_chosen_touch(touches, "last_touch"), "last_touch").alias("l")
    joined = first.join(last, F.col("f.campaign_id") == F.col("l.campaign_id"), "full")
    blended = (
        F.coalesce(F.col("f.first_touch_revenue"), F.lit(0)) + F.coalesce(F.col("l.last_touch_revenue"), F.lit(0))
    ).cast("double") / F.lit(2.0)
    return joined.select(
        F.coalesce(F.col("f.campaign_id"), F.col("l.campaign_id")).alias("campaign_id"),
        F.coalesce(F.col("f.campaign_name"), F.col("l.campaign_name")).alias("campaign_name"),
        F.coalesce(F.col("f.campaign_type"), F.col("l.campaign_type")).alias("campaign_type"),
        F.col("f.first_touch_purchases"),
        F.col("f.first_touch_customers"),
        F.col("f.first_touch_revenue"),
        F.col("l.last_touch_purchases"),
        F.col("l.last_touch_customers"),
        F.col("l.last_touch_revenue"),
        blended.alias("blended_attribution_revenue"),
    )


# --------------------------------------------------------------------------
# campaign-id scorecards
# --------------------------------------------------------------------------


def campaign_roi_overview(hits: DataFrame, events: DataFrame, raw_ads: DataFrame) -> DataFrame:
    """One scorecard per paid campaign id: spend, visitors, retention, attributed revenue."""
    h = paid(hits)
    base = h.groupBy("campaign_id").agg(
        F.count_distinct("campaign_name", "campaign_type").alias("labels"),
        F.count_distinct("customer_id").alias("visitors"),
    )
    spend = raw_ads.groupBy("campaign_id").agg(F.sum("cost").alias("total_spend"))
    retention = retention_by_campaign(h, events, horizons=(30,))
    touches = purchase_touches(hits, events)
    first = _chosen_touch(touches, "first_touch").groupBy("campaign_id").agg(
        F.sum("purchase_value").alias("first_touch_revenue")
    )
    last = _chosen_touch(touches, "last_touch").groupBy("campaign_id").agg(
        F.sum("purchase_value").alias("last_touch_revenue")
    )
    out = (
        base.join(spend, "campaign_id", "left")
        .join(retention, "campaign_id", "left")
        .join(first, "campaign_id", "left")
        .join(last, "campaign_id", "left")
    )
    return out.select(
        F.col("campaign_id").cast("long"),
        F.col("labels").cast("long"),
        F.col("visitors").cast("long"),
        F.col("total_spend").cast("decimal(28,2)"),
        F.coalesce(F.col("day_30_retained"), F.lit(0)).cast("long").alias("day_30_retained"),
        F.col("first_touch_revenue").cast("decimal(28,2)"),
        F.col("last_touch_revenue").cast("decimal(28,2)"),
        safe_divide("first_touch_revenue", "total_spend").alias("roas_first"),
        safe_divide("last_touch_revenue", "total_spend").alias("roas_last"),
    )


def campaign_daily_spend(hits: DataFrame, events: DataFrame, raw_ads: DataFrame) -> DataFrame:
    """Per campaign id and UTC day: ad spend and deliveries, paid visitors, last-touch revenue.

    The three sources are unioned and grouped once, so the day table costs a
    single shuffle.
    """
    ad_day = F.date_from_unix_date(F.floor(F.col("event_time") / F.lit(86_400_000)).cast("int"))
    ads = raw_ads.where(F.col("event_time").isNotNull()).select(
        "campaign_id",
        ad_day.alias("metric_date"),
        F.col("cost").alias("cost"),
        F.lit(1).alias("delivery"),
        F.lit(None).cast("long").alias("visitor"),
        F.lit(None).cast("decimal(18,2)").alias("revenue"),
    )
    visits = paid(hits).select(
        "campaign_id",
        utc_date("event_time").alias("metric_date"),
        F.lit(None).cast("decimal(18,2)").alias("cost"),
        F.lit(0).alias("delivery"),
        F.col("customer_id").alias("visitor"),
        F.lit(None).cast("decimal(18,2)").alias("revenue"),
    )
    last = purchase_last_touch(hits, events).select(
        "campaign_id",
        utc_date("purchase_time").alias("metric_date"),
        F.lit(None).cast("decimal(18,2)").alias("cost"),
        F.lit(0).alias("delivery"),
        F.lit(None).cast("long").alias("visitor"),
        F.col("purchase_value").alias("revenue"),
    )
    rows = ads.unionByName(visits).unionByName(last)
    return rows.groupBy("campaign_id", "metric_date").agg(
        F.coalesce(F.sum("cost"), F.lit(0)).cast("decimal(28,2)").alias("spend"),
        F.sum("delivery").cast("long").alias("deliveries"),
        F.count_distinct("visitor").cast("long").alias("paid_visitors"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,2)").alias("last_touch_revenue"),
    )


def campaign_label_conflicts(raw_ads: DataFrame) -> DataFrame:
    """Campaign ids with two or more (name, type) labels, one row per label.

    The window counts labels per id over the label table, which has one row
    per label, not per ad row.
    """
    labels = raw_ads.groupBy("campaign_id", "campaign_name", "c_name").agg(
        F.count(F.lit(1)).alias("ad_rows"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )
    counted = labels.withColumn("labels", F.count(F.lit(1)).over(Window.partitionBy("campaign_id")))
    return counted.where(F.col("labels") >= 2).select(
        F.col("campaign_id").cast("long"),
        "campaign_name",
        "c_name",
        F.col("ad_rows").cast("long"),
        F.col("first_time").cast("long"),
        F.col("last_time").cast("long"),
        F.col("labels").cast("long"),
    )


def campaign_overlap(hits: DataFrame) -> DataFrame:
    """Customers shared by each pair of paid campaign ids, with reach and Jaccard index.

    Customers are first grouped by the set of campaigns they saw, and the
    campaign pairs are expanded once per distinct set with its customer
    count, never once per customer.
    """
    reach_rows = paid(hits).where(F.col("customer_id").isNotNull()).select("campaign_id", "customer_id").distinct()
    reach = reach_rows.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("reach"))
    sets = reach_rows.groupBy("customer_id").agg(F.sort_array(F.collect_set("campaign_id")).alias("ids"))
    set_counts = sets.where(F.size("ids") >= 2).groupBy("ids").agg(F.count(F.lit(1)).alias("customers"))
    pairs = set_counts.select(
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(1), F.size("ids") - 1),
                    lambda i: F.transform(
                        F.slice("ids", i + 1, F.size("ids")),
                        lambda b: F.struct(F.element_at("ids", i).alias("a"), b.alias("b")),
                    ),
                )
            )
        ).alias("pair"),
        "customers",
    )
    shared = pairs.groupBy(
        F.col("pair.a").alias("campaign_a"), F.col("pair.b").alias("campaign_b")
    ).agg(F.sum("customers").alias("shared_customers"))
    ra = reach.select(F.col("campaign_id").alias("campaign_a"), F.col("reach").alias("reach_a"))
    rb = reach.select(F.col("campaign_id").alias("campaign_b"), F.col("reach").alias("reach_b"))
    out = shared.join(ra, "campaign_a").join(rb, "campaign_b")
    return out.select(
        F.col("campaign_a").cast("long"),
        F.col("campaign_b").cast("long"),
        F.col("shared_customers").cast("long"),
        F.col("reach_a").cast("long"),
        F.col("reach_b").cast("long"),
        safe_divide(
            "shared_customers", F.col("reach_a") + F.col("reach_b") - F.col("shared_customers")
        ).alias("jaccard"),
    )


def time_to_first_purchase(hits: DataFrame, events: DataFrame) -> DataFrame:
    """Per paid campaign id: hours from a customer's first hit to their next purchase.

    The next purchase strictly after each first hit is a forward as-of
    lookup, done as a running minimum over the customer's time line read
    backwards.  The lower median is picked by exact global positions, so a
    campaign with most of the converters is not sorted in one task.
    """
    firsts = _first_hits(paid(hits)).select(
        "customer_id",
        "event_time",
        F.lit(1).alias("kind"),
        "campaign_id",
        F.lit(None).cast("timestamp").alias("purchase_time"),
    )
    buys = distinct_purchases(events).select(
        "customer_id",
        "event_time",
        F.lit(0).alias("kind"),
        F.lit(None).cast("long").alias("campaign_id"),
        F.col("event_time").alias("purchase_time"),
    )
    running = with_running(
        firsts.unionByName(buys),
        key="customer_id",
        time="event_time",
        tiebreak=["kind"],
        aggregates={"next_purchase": ("min", "purchase_time")},
        descending=True,
    )
    conv = running.where((F.col("kind") == 1) & F.col("next_purchase").isNotNull()).select(
        "campaign_id",
        "customer_id",
        (
            (F.unix_millis("next_purchase") - F.unix_millis("event_time")).cast("double") / F.lit(3_600_000.0)
        ).alias("hours"),
    )
    # one ordered table feeds both the statistics and the median pick, so the
    # as-of lookup above runs once and its range exchange is reused
    ordered = with_global_position(conv, [F.col("campaign_id"), F.col("hours"), F.col("customer_id")])
    stats = ordered.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("converters"),
        F.avg("hours").alias("mean_hours"),
        F.max("hours").alias("max_hours"),
        F.min("position").alias("_start"),
    )
    medians = (
        ordered.join(stats.select("campaign_id", "_start", "converters"), "campaign_id")
        .where(F.col("position") == F.col("_start") + F.ceil(F.col("converters") / F.lit(2)) - 1)
        .select("campaign_id", F.col("hours").alias("median_hours"))
    )
    return stats.join(medians, "campaign_id").select(
        F.col("campaign_id").cast("long"),
        F.col("converters").cast("long"),
        "mean_hours",
        "median_hours",
        "max_hours",
    )


def approx_campaign_reach(hits: DataFrame) -> DataFrame:
    """Approximate distinct customers per paid campaign id and UTC month (HLL sketches)."""
    from bouquet.plans.trends import approx_distinct

    return (
        paid(hits)
        .groupBy("campaign_id", month_start_date("event_time").alias("visit_month"))
        .agg(
            approx_distinct("customer_id").alias("approx_reach"),
            F.count(F.lit(1)).cast("long").alias("hit_rows"),
        )
    )



PACING_LIMIT = 2.0


def campaign_spend_pacing(raw_ads: DataFrame, limit: float = PACING_LIMIT) -> DataFrame:
    """Each campaign id's daily ad spend against its average daily spend over its run.

    The run spans the first to the last delivery day, idle days included;
    ``avg_daily_spend`` is total spend over that many days.  ``over_pace``
    marks days whose spend exceeds ``limit`` times the average.
    """
    ad_day = F.floor(F.col("event_time") / F.lit(86_400_000)).cast("long")
    daily = raw_ads.where(F.col("event_time").isNotNull()).groupBy("campaign_id", ad_day.alias("day")).agg(
        F.coalesce(F.sum("cost"), F.lit(0)).alias("spend")
    )
    w = Window.partitionBy("campaign_id")
    run_days = F.max("day").over(w) - F.min("day").over(w) + 1
    paced = daily.select(
        "campaign_id",
        "day",
        "spend",
        (F.sum("spend").over(w).cast("double") / run_days.cast("double")).alias("avg_daily_spend"),
    )
    return paced.select(
        F.col("campaign_id").cast("long"),
        F.date_from_unix_date(F.col("day").cast("int")).alias("metric_date"),
        F.col("spend").cast("decimal(28,2)"),
        "avg_daily_spend",
        safe_divide("spend", "avg_daily_spend").alias("pace_ratio"),
        (F.coalesce(safe_divide("spend", "avg_daily_spend"), F.lit(0.0)) > limit).alias("over_pace"),
    )
