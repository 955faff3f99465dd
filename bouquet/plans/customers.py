"""Customer tables: event paths, purchase history, engagement, segments, sessions.

Per-customer orderings (previous / next event, running numbers) use the
bucketed operators of :mod:`bouquet.operators.sequence`, so one very active
account is spread over many tasks.  Whole-table tiles (deciles, quintiles)
use :mod:`bouquet.operators.ranking` instead of an unpartitioned window.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bouquet.functions.columns import (
    conditional_sum,
    conversion_rate,
    day_index,
    days_between,
    month_start_date,
    safe_divide,
    seconds_between,
    threshold_ladder,
    utc_date,
)
from bouquet.operators.components import connected_components
from bouquet.operators.ranking import with_ntile
from bouquet.operators.sequence import BUCKET, tasks_for, with_neighbours, with_running, with_sessions
from bouquet.plans.staging import PAGE_HIT, PURCHASE

MIN_TRANSITION_SUPPORT = 5
ENGAGEMENT_LOOKBACK_DAYS = 30
SESSION_GAP_MS = 30 * 60 * 1000

FREQUENCY_STEPS = [(10, "Super Frequent"), (5, "Frequent"), (3, "Repeat"), (2, "Second Time")]
ENGAGEMENT_STEPS = [(100, "Highly Engaged"), (50, "Moderately Engaged"), (20, "Lightly Engaged")]


def _is_purchase() -> Column:
    return F.col("event_name") == F.lit(PURCHASE)


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event id (rows equal in event id are copies).

    Copies lie at one place of the time line.  Events dealt by bucket therefore
    stay where they are, and one sort serves this and the time line.
    """
    if not set(BUCKET) <= set(events.columns):
        return events.dropDuplicates(["event_id"])
    copies = Window.partitionBy(*BUCKET, "event_time", "event_id").orderBy("event_id")
    return events.withColumn("copy", F.row_number().over(copies)).where("copy = 1").drop("copy")


# ------------------------------------------------------------------ paths


def product_affinity_analysis(events: DataFrame, min_support: int = MIN_TRANSITION_SUPPORT) -> DataFrame:
    """Three-step event paths (previous, current, next name) per customer time line.

    Repeated rows stay in the time line.  A customer's first row has no
    path; the last row's path ends in NULL.  Paths seen ``min_support`` times
    or fewer are dropped.  ``transition_probability`` is a percentage of all
    rows with the previous event's name.  Ordered by count, largest first.
    """
    seq = with_neighbours(
        events.select("customer_id", "event_time", "event_id", "event_name"),
        key="customer_id",
        time="event_time",
        tiebreak=["event_id"],
        carry=["event_name"],
        previous=True,
        following=True,
    ).where(F.col("has_prev"))
    paths = seq.groupBy(
        F.col("prev_event_name").alias("prev_event"),
        F.col("event_name").alias("current_event"),
        F.col("next_event_name").alias("next_event"),
    ).agg(
        F.count(F.lit(1)).alias("transition_count"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.avg(seconds_between("prev_event_time", "event_time")).alias("avg_seconds_between_events"),
    )
    paths = paths.where(F.col("transition_count") > min_support)
    totals = events.groupBy("event_name").agg(F.count("event_id").alias("n"))
    prev_t = totals.select(F.col("event_name").alias("prev_event"), F.col("n").alias("prev_event_total"))
    cur_t = totals.select(F.col("event_name").alias("current_event"), F.col("n").alias("current_event_total"))
    out = paths.join(prev_t, "prev_event", "left").join(cur_t, "current_event", "left")
    return out.select(
        "prev_event",
        "current_event",
        "next_event",
        F.col("transition_count").cast("long"),
        F.col("unique_customers").cast("long"),
        F.col("avg_seconds_between_events").cast("double"),
        F.col("prev_event_total").cast("long"),
        F.col("current_event_total").cast("long"),
        conversion_rate("transition_count", "prev_event_total").alias("transition_probability"),
    ).orderBy(F.col("transition_count").desc())


def event_transition_matrix(events: DataFrame) -> DataFrame:
    """First-order transitions between consecutive event names of a customer.

    Repeated rows count once.  ``probability`` is the share of all
    transitions leaving ``from_event``.
    """
    seq = with_neighbours(
        distinct_events(events).select("customer_id", "event_time", "event_id", "event_name"),
        key="customer_id",
        time="event_time",
        tiebreak=["event_id"],
        carry=["event_name"],
        previous=False,
        following=True,
    ).where(F.col("has_next"))
    pairs = seq.groupBy(
        F.col("event_name").alias("from_event"), F.col("next_event_name").alias("to_event")
    ).agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct("customer_id").alias("customers"),
        F.avg(seconds_between("event_time", "next_event_time")).alias("avg_seconds"),
    )
    leaving = F.sum("transitions").over(Window.partitionBy("from_event"))
    return pairs.select(
        "from_event",
        "to_event",
        F.col("transitions").cast("long"),
        F.col("customers").cast("long"),
        safe_divide(F.col("transitions"), leaving).alias("probability"),
        F.col("avg_seconds").cast("double"),
    )


# -------------------------------------------------------------- purchases


def purchase_rows(events: DataFrame) -> DataFrame:
    return events.where(_is_purchase()).select("customer_id", "event_id", "event_time", "event_value")


def customer_purchase_sequence(events: DataFrame) -> DataFrame:
    """Each purchase row numbered within its customer, with gap and amount change."""
    p = purchase_rows(events)
    numbered = with_running(
        p,
        key="customer_id",
        time="event_time",
        tiebreak=["event_id", "event_value"],
        aggregates={"purchase_number": ("count", F.lit(1))},
    )
    seq = with_neighbours(
        numbered,
        key="customer_id",
        time="event_time",
        tiebreak=["event_id", "event_value", "purchase_number"],
        carry=["event_value"],
    )
    return seq.select(
        "customer_id",
        F.col("event_id").alias("purchase_id"),
        F.col("event_time").alias("purchase_time"),
        F.col("event_value").alias("purchase_amount"),
        F.col("purchase_number").cast("long"),
        F.col("prev_event_time").alias("prev_purchase_time"),
        F.col("prev_event_value").alias("prev_purchase_amount"),
        days_between("prev_event_time", "event_time").alias("days_since_last_purchase"),
        (F.col("event_value") - F.coalesce(F.col("prev_event_value"), F.lit(0))).cast("decimal(19,2)").alias(
            "purchase_amount_change"
        ),
    )


def purchase_history(events: DataFrame) -> DataFrame:
    """Per purchasing customer: counts, value and the day gaps between purchases."""
    seq = with_neighbours(
        purchase_rows(events),
        key="customer_id",
        time="event_time",
        tiebreak=["event_id"],
        carry=["event_value"],
    )
    gap = F.when(F.col("has_prev"), days_between("prev_event_time", "event_time"))
    per = seq.groupBy("customer_id").agg(
        F.count_distinct("event_id").alias("total_purchases"),
        F.min("event_time").alias("first_purchase_date"),
        F.max("event_time").alias("last_purchase_date"),
        F.sum("event_value").cast("decimal(28,2)").alias("total_lifetime_value"),
        safe_divide(F.sum("event_value"), F.count("event_value")).alias("avg_purchase_value"),
        F.avg(gap).cast("double").alias("avg_days_between_purchases"),
        F.stddev_samp(gap).cast("double").alias("purchase_frequency_stddev"),
    )
    return per.select(
        "customer_id",
        F.col("total_purchases").cast("long"),
        "first_purchase_date",
        "last_purchase_date",
        "total_lifetime_value",
        "avg_purchase_value",
        "avg_days_between_purchases",
        "purchase_frequency_stddev",
        days_between("first_purchase_date", "last_purchase_date").alias("customer_purchase_lifespan"),
        threshold_ladder("total_purchases", FREQUENCY_STEPS, "One Time").alias("purchase_frequency_segment"),
    )


def _cadence(mean_gap: Column) -> Column:
    return (
        F.when(mean_gap <= 7, F.lit("Weekly"))
        .when(mean_gap <= 30, F.lit("Monthly"))
        .when(mean_gap <= 90, F.lit("Quarterly"))
        .otherwise(F.lit("Infrequent"))
    )


def repeat_purchase_analysis(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Purchase history per customer joined to each of their staging-customer rows.

    A customer with several rows in ``stg_customers`` (one per hit) repeats;
    one without any gets a single row with NULL profile columns.  Written as
    an inner join plus the unmatched purchasers so a customer with many
    profile rows can be split by Spark's skew handling.
    """
    history = purchase_history(events)
    profile = customers.select("customer_id", "platform", "campaign_type", "state")
    matched = history.join(profile, "customer_id", "inner")
    known = profile.select("customer_id").distinct()
    unmatched = history.join(known, "customer_id", "left_anti").select(
        *history.columns,
        F.lit(None).cast("string").alias("platform"),
        F.lit(None).cast("string").alias("campaign_type"),
        F.lit(None).cast("string").alias("state"),
    )
    out = matched.unionByName(unmatched)
    return out.select(
        "customer_id",
        "total_purchases",
        "first_purchase_date",
        "last_purchase_date",
        "total_lifetime_value",
        "avg_purchase_value",
        "avg_days_between_purchases",
        "purchase_frequency_stddev",
        "customer_purchase_lifespan",
        "purchase_frequency_segment",
        "platform",
        "campaign_type",
        "state",
        safe_divide("total_lifetime_value", "total_purchases").alias("actual_avg_order_value"),
        _cadence(F.col("avg_days_between_purchases")).alias("purchase_cadence"),
    )


# ------------------------------------------------------------- engagement


def engagement_window_start_ms(as_of: dt.datetime, lookback_days: int = ENGAGEMENT_LOOKBACK_DAYS) -> int:
    """Epoch ms of 00:00 UTC on the date ``lookback_days`` before ``as_of``'s UTC date."""
    if as_of.tzinfo is not None:
        as_of = as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)
    start = dt.datetime.combine(as_of.date() - dt.timedelta(days=lookback_days), dt.time())
    return int((start - dt.datetime(1970, 1, 1)).total_seconds()) * 1000


def as_of_literal(as_of: dt.datetime) -> Column:
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    micros = int(as_of.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def _score(events: DataFrame, counts: Column, as_of: dt.datetime) -> DataFrame:
    """Scores of customers; only rows where ``counts`` holds are activity, all purchases count.

    Copies of an event are joined first, in as many tasks as the events fill;
    days and names, of which a customer has few, are counted apart.
    """
    per_event = events.repartition(tasks_for(events), "customer_id", "event_id").groupBy("customer_id", "event_id").agg(
        F.max(counts.cast("int")).alias("active"),
        F.max(_is_purchase().cast("int")).alias("bought"),
        conditional_sum(_is_purchase(), "event_value").alias("value"),
    )
    totals = per_event.groupBy("customer_id").agg(
        F.sum("active").alias("events_last_30"), F.sum("bought").alias("purchases_last_30"), F.sum("value").alias("revenue_last_30")
    )
    activity = events.where(counts).groupBy("customer_id").agg(
        F.count_distinct(day_index("event_time")).alias("days_active_last_30"), F.count_distinct("event_name").alias("unique_event_types")
    )
    scored = totals.join(activity, "customer_id")
    tenths = (
        F.col("days_active_last_30") * 20
        + F.col("events_last_30")
        + F.col("unique_event_types") * 50
        + F.col("purchases_last_30") * 200
    )
    scored = scored.withColumn("_tenths", tenths.cast("long")).withColumn(
        "engagement_score", F.col("_tenths").cast("double") / F.lit(10.0)
    )
    tiled = with_ntile(scored, 10, [F.col("_tenths"), F.col("customer_id")], "engagement_decile")
    return tiled.select(
        F.col("customer_id").cast("long"),
        F.col("days_active_last_30").cast("long"),
        F.col("events_last_30").cast("long"),
        F.col("unique_event_types").cast("long"),
        F.col("purchases_last_30").cast("long"),
        F.col("revenue_last_30").cast("decimal(28,2)"),
        "engagement_score",
        F.col("engagement_decile").cast("long"),
        threshold_ladder("engagement_score", ENGAGEMENT_STEPS, "Minimally Engaged").alias("engagement_tier"),
        as_of_literal(as_of).alias("last_updated"),
    )


def in_engagement_window(events: DataFrame, as_of: dt.datetime) -> DataFrame:
    start = engagement_window_start_ms(as_of)
    return events.where(F.unix_millis("event_time") >= F.lit(start))


def user_engagement_score(events: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Score customers active since midnight 30 days before ``as_of`` (no upper bound).

    ``engagement_score = 2*days + events/10 + 5*types + 20*purchases``,
    computed in integer tenths so equal scores tie exactly; deciles are
    ``ntile(10)`` over (score, customer id) across the whole table.
    """
    return _score(in_engagement_window(events, as_of), F.lit(True), as_of)


def rescore_since(events: DataFrame, mark_micros: int, as_of: dt.datetime) -> DataFrame:
    """Rescore customers with events after the mark (epoch microseconds).

    Activity (days, events, types) counts only rows after the mark;
    purchases and revenue use the whole 30-day window; deciles rank the
    rescored customers among themselves.
    """
    return _score(in_engagement_window(events, as_of), F.unix_micros("event_time") > F.lit(mark_micros), as_of)


def upsert(previous: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Replace rows of ``previous`` whose ``key`` is in ``updates``, insert the new, keep the rest."""
    kept = previous.join(updates.select(key), on=key, how="left_anti")
    return kept.unionByName(updates.select(*previous.columns))


# --------------------------------------------------------------- segments


def customer_rfm_segments(events: DataFrame, as_of: dt.date) -> DataFrame:
    """Recency, frequency and monetary quintile scores of purchasing customers."""
    as_of_day = (as_of - dt.date(1970, 1, 1)).days
    p = distinct_events(events.where(_is_purchase() & (day_index("event_time") <= F.lit(as_of_day))))
    per = p.groupBy("customer_id").agg(
        (F.lit(as_of_day) - F.max(day_index("event_time"))).cast("long").alias("recency_days"),
        F.count(F.lit(1)).cast("long").alias("frequency"),
        F.sum("event_value").cast("decimal(28,2)").alias("monetary"),
    )
    cid = F.col("customer_id").asc()
    # each score is an independent whole-table tile of the same customers
    r = with_ntile(per, 5, [F.col("recency_days").desc(), cid], "r_score").select("customer_id", "r_score")
    f = with_ntile(per, 5, [F.col("frequency").asc(), cid], "f_score").select("customer_id", "f_score")
    m = with_ntile(per, 5, [F.col("monetary").asc_nulls_first(), cid], "m_score").select("customer_id", "m_score")
    scored = per.join(r, "customer_id").join(f, "customer_id").join(m, "customer_id")
    return scored.select(
        F.col("customer_id").cast("long"),
        "recency_days",
        "frequency",
        "monetary",
        "r_score",
        "f_score",
        "m_score",
        (F.col("r_score") * 100 + F.col("f_score") * 10 + F.col("m_score")).cast("long").alias("rfm"),
    )


def monthly_cohort_retention(events: DataFrame) -> DataFrame:
    """Customers by month of first purchase and how many buy again N months later."""
    p = distinct_events(events.where(_is_purchase()))
    month = month_start_date("event_time")
    cohorts = p.groupBy("customer_id").agg(F.min(month).alias("cohort_month"))
    active = p.select("customer_id", month.alias("month")).distinct()
    joined = active.join(cohorts, "customer_id")
    since = (F.year("month") * 12 + F.month("month")) - (F.year("cohort_month") * 12 + F.month("cohort_month"))
    counts = joined.groupBy("cohort_month", since.cast("long").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    out = counts.where(F.col("months_since") >= 0).join(sizes, "cohort_month")
    return out.select(
        "cohort_month",
        "months_since",
        F.col("cohort_size").cast("long"),
        F.col("active_customers").cast("long"),
        safe_divide("active_customers", "cohort_size").alias("retention_rate"),
    )


def customer_profile_360(
    raw_customers: DataFrame,
    raw_addresses: DataFrame,
    events: DataFrame,
    orders: DataFrame,
    hits: DataFrame,
) -> DataFrame:
    """One row per customer account with identity, address, activity, purchases and orders."""
    people = raw_customers.select(
        F.col("id").alias("customer_id"),
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        "email",
        "address_id",
    ).join(raw_addresses.select("address_id", "city", "state"), "address_id", "left")
    ev = distinct_events(events).groupBy("customer_id").agg(
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.count(F.lit(1)).alias("total_events"),
        F.count(F.when(_is_purchase(), F.lit(1))).alias("purchases"),
        F.sum(F.when(_is_purchase(), F.col("event_value"))).alias("purchase_value"),
    )
    od = orders.dropDuplicates(["order_id"]).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_value").alias("order_revenue")
    )
    first_touch = (
        hits.where(F.col("campaign_id") != -1)
        .groupBy("customer_id")
        .agg(F.min(F.struct("event_time", "order_id", "campaign_id")).alias("_t"))
        .select("customer_id", F.col("_t.campaign_id").alias("first_campaign_id"))
    )
    out = (
        people.join(ev, "customer_id", "left")
        .join(od, "customer_id", "left")
        .join(first_touch, "customer_id", "left")
    )
    return out.select(
        F.col("customer_id").cast("long"),
        "full_name",
        "email",
        "city",
        "state",
        "first_seen",
        "last_seen",
        F.coalesce(F.col("total_events"), F.lit(0)).cast("long").alias("total_events"),
        F.coalesce(F.col("purchases"), F.lit(0)).cast("long").alias("purchases"),
        F.col("purchase_value").cast("decimal(28,2)"),
        F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"),
        F.col("order_revenue").cast("decimal(28,2)"),
        F.col("first_campaign_id").cast("long"),
    )


# --------------------------------------------------------------- sessions


def sessionize(events: DataFrame, gap_ms: int = SESSION_GAP_MS, carry: Sequence[str] = ()) -> DataFrame:
    """Events (one per id) with ``session_no``: a customer's visit number.

    A new visit starts at a customer's first event and whenever the gap to
    the previous event exceeds ``gap_ms`` (exactly the gap continues it).
    ``carry`` names further columns to keep.
    """
    ev = distinct_events(events).select(
        "customer_id", "event_time", "event_id", "event_name", "event_value", "platform", *carry
    )
    return with_sessions(ev, key="customer_id", time="event_time", tiebreak=["event_id"], gap_ms=gap_ms)


def with_last_purchase(sessioned: DataFrame) -> DataFrame:
    """Events of :func:`sessionize` with ``last_purchase``: time and id of the last purchase in their visit, or NULL.

    Purchases are aggregated before they meet the other events, so a visit of
    any length is spread over tasks.
    """
    visit = ["customer_id", "session_no"]
    bought = sessioned.where(_is_purchase()).groupBy(*visit).agg(F.max(F.struct("event_time", "event_id")).alias("last_purchase"))
    return sessioned.join(bought, visit, "left")


def summarize_sessions(sessioned: DataFrame) -> DataFrame:
    is_hit = F.col("event_name") == F.lit(PAGE_HIT)
    grouped = sessioned.groupBy("customer_id", "session_no").agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(is_hit, F.lit(1))).alias("page_hits"),
        F.count(F.when(_is_purchase(), F.lit(1))).alias("purchases"),
        F.coalesce(F.sum(F.when(_is_purchase(), F.col("event_value"))), F.lit(0)).alias("revenue"),
        F.min_by("platform", F.struct("event_time", "event_id")).alias("first_platform"),
    )
    return grouped.select(
        F.col("customer_id").cast("long"),
        "session_start",
        "session_end",
        F.col("events").cast("long"),
        F.col("page_hits").cast("long"),
        F.col("purchases").cast("long"),
        F.col("revenue").cast("decimal(28,2)"),
        "first_platform",
        (F.col("purchases") > 0).alias("converted"),
    )


def web_sessions(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Visits separated by more than 30 minutes of inactivity, one row each."""
    return summarize_sessions(sessionize(events, gap_ms))


# ---------------------------------------------------------------- identity


def normalized_email(email: Column) -> Column:
    return F.lower(F.regexp_replace(email, r"^\s+|\s+$", ""))


def identity_links(raw_customers: DataFrame) -> DataFrame:
    """Bipartite links account -> shared key (normalised email or address id)."""
    email = normalized_email(F.col("email"))
    by_email = raw_customers.where(email.isNotNull() & (email != F.lit(""))).select(
        F.col("id").alias("customer_id"), F.concat(F.lit("e:"), email).alias("link_key")
    )
    by_address = raw_customers.where(F.col("address_id").isNotNull()).select(
        F.col("id").alias("customer_id"), F.concat(F.lit("a:"), F.col("address_id").cast("string")).alias("link_key")
    )
    return by_email.unionByName(by_address).distinct()


def customer_identity_clusters(raw_customers: DataFrame) -> DataFrame:
    """Connected groups of accounts sharing a normalised email or an address.

    Accounts are linked to the smallest account with the same key; an account
    without any link is a cluster of its own.
    """
    links = identity_links(raw_customers)
    first = links.groupBy("link_key").agg(F.min("customer_id").alias("a"))
    joined = connected_components(links.join(first, "link_key").select("a", F.col("customer_id").alias("b")))
    accounts = raw_customers.select(F.col("id").alias("customer_id")).distinct()
    labels = accounts.join(joined.withColumnRenamed("node", "customer_id"), "customer_id", "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("label")
    )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("customer_id").cast("long"),
        F.col("label").cast("long").alias("cluster_id"),
        F.col("cluster_size").cast("long"),
    )


# ---------------------------------------------------------- reconciliation


def order_purchase_reconciliation(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Orders against purchase events per customer and UTC day, with a status."""
    o = orders.dropDuplicates(["order_id"]).groupBy("customer_id", utc_date("order_time").alias("activity_date")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_value").alias("order_amount")
    )
    p = (
        distinct_events(events.where(_is_purchase()))
        .groupBy("customer_id", utc_date("event_time").alias("activity_date"))
        .agg(F.count(F.lit(1)).alias("purchase_events"), F.sum("event_value").alias("purchase_amount"))
    )
    joined = o.join(p, ["customer_id", "activity_date"], "full")
    n_orders = F.coalesce(F.col("orders"), F.lit(0))
    n_events = F.coalesce(F.col("purchase_events"), F.lit(0))
    status = (
        F.when(n_events == 0, F.lit("orders_only"))
        .when(n_orders == 0, F.lit("events_only"))
        .when(
            (n_orders == n_events)
            & F.col("order_amount").isNotNull()
            & F.col("purchase_amount").isNotNull()
            & (F.col("order_amount") == F.col("purchase_amount")),
            F.lit("matched"),
        )
        .otherwise(F.lit("mismatch"))
    )
    return joined.select(
        F.col("customer_id").cast("long"),
        "activity_date",
        n_orders.cast("long").alias("orders"),
        F.col("order_amount").cast("decimal(28,2)"),
        n_events.cast("long").alias("purchase_events"),
        F.col("purchase_amount").cast("decimal(28,2)"),
        status.alias("status"),
    )



def session_campaign_conversion(events: DataFrame, hits: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Per paid campaign id: visits that a hit of the campaign opened, and how many bought.

    A visit is a 30-minute-gap session as in :func:`web_sessions`; it belongs
    to the campaign of its first event when that event is a paid page hit.
    ``conversion_rate`` is the rounded percentage of those visits with a
    purchase; ``revenue`` sums their purchase values.
    """
    sessioned = sessionize(events, gap_ms)
    is_buy = F.col("event_name") == F.lit(PURCHASE)
    visits = sessioned.groupBy("customer_id", "session_no").agg(
        F.min_by("event_id", F.struct("event_time", "event_id")).alias("entry_event_id"),
        F.count(F.when(is_buy, F.lit(1))).alias("purchases"),
        F.sum(F.when(is_buy, F.col("event_value"))).alias("revenue"),
    )
    entries = (
        hits.where(F.col("campaign_id") != F.lit(-1))
        .select(F.col("order_id").alias("entry_event_id"), "campaign_id")
        .distinct()
    )
    per_campaign = visits.join(entries, "entry_event_id").groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("purchases") > 0, F.lit(1))).alias("converted_sessions"),
        F.sum("revenue").alias("revenue"),
    )
    return per_campaign.select(
        F.col("campaign_id").cast("long"),
        F.col("sessions").cast("long"),
        F.col("converted_sessions").cast("long"),
        conversion_rate("converted_sessions", "sessions").alias("conversion_rate"),
        F.col("revenue").cast("decimal(28,2)"),
    )


CHURN_MIN_ACTIVE_DAYS = 3
CHURN_RATIO = 3.0


def customer_churn_risk(
    events: DataFrame,
    as_of: dt.date,
    min_active_days: int = CHURN_MIN_ACTIVE_DAYS,
    ratio: float = CHURN_RATIO,
) -> DataFrame:
    """Customers whose time since their last visit is far above their usual gap.

    Per customer with events on or before ``as_of``: active days, first and
    last active date, the mean gap between consecutive active days (which is
    ``(last - first) / (days - 1)``, so no ordering is needed), days since the
    last visit and their ratio.  ``at_risk`` marks customers with at least
    ``min_active_days`` active days whose ratio is at least ``ratio``.
    """
    as_of_day = (as_of - dt.date(1970, 1, 1)).days
    days = events.where(day_index("event_time") <= F.lit(as_of_day)).select(
        "customer_id", day_index("event_time").alias("day")
    ).distinct()
    per = days.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("active_days"), F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )
    mean_gap = F.when(
        F.col("active_days") > 1,
        (F.col("last_day") - F.col("first_day")).cast("double") / (F.col("active_days") - 1).cast("double"),
    )
    since = (F.lit(as_of_day) - F.col("last_day")).cast("long")
    risk = safe_divide(since, mean_gap)
    return per.select(
        F.col("customer_id").cast("long"),
        F.col("active_days").cast("long"),
        F.date_from_unix_date(F.col("first_day").cast("int")).alias("first_active_date"),
        F.date_from_unix_date(F.col("last_day").cast("int")).alias("last_active_date"),
        mean_gap.alias("mean_gap_days"),
        since.alias("days_since_last_visit"),
        risk.alias("risk_ratio"),
        ((F.col("active_days") >= min_active_days) & (F.coalesce(risk, F.lit(0.0)) >= ratio)).alias("at_risk"),
    )


ADD_TO_CART = "add_to_cart"
REMOVE_FROM_CART = "remove_from_cart"


def cart_abandonment(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Per UTC day and platform of the visit's start: carts filled and carts abandoned.

    A visit is a 30-minute-gap session as in :func:`web_sessions`; it has a
    cart when it contains an ``add_to_cart`` event.  A purchase empties the
    cart.  A visit is abandoned when more items were added than removed after
    its last purchase, or in all of it without one; ``abandoned_cart_value``
    sums their values less the removed ones, at least 0 per visit.
    ``abandonment_rate`` is abandoned / carts.
    """
    at = F.struct("event_time", "event_id")
    is_cart = F.col("event_name") == F.lit(ADD_TO_CART)
    sessioned = with_last_purchase(sessionize(events, gap_ms))
    change = F.when(F.col("last_purchase").isNull() | (at > F.col("last_purchase")), F.when(is_cart, 1).when(F.col("event_name") == F.lit(REMOVE_FROM_CART), -1))
    visits = sessioned.groupBy("customer_id", "session_no").agg(
        F.min("event_time").alias("session_start"),
        F.min_by("platform", F.struct("event_time", "event_id")).alias("platform"),
        F.count(F.when(is_cart, F.lit(1))).alias("carts"),
        F.sum(change).alias("items_left"),
        F.greatest(F.sum(change * F.col("event_value")), F.lit(0)).alias("value_left"),
    )
    abandoned = F.col("items_left") > 0
    daily = visits.where(F.col("carts") > 0).groupBy(utc_date("session_start").alias("metric_date"), "platform").agg(
        F.count(F.lit(1)).alias("cart_sessions"),
        F.count(F.when(abandoned, F.lit(1))).alias("abandoned_sessions"),
        F.coalesce(F.sum(F.when(abandoned, F.col("value_left"))), F.lit(0)).alias("abandoned_cart_value"),
    )
    return daily.select(
        "metric_date",
        "platform",
        F.col("cart_sessions").cast("long"),
        F.col("abandoned_sessions").cast("long"),
        safe_divide("abandoned_sessions", "cart_sessions").alias("abandonment_rate"),
        F.col("abandoned_cart_value").cast("decimal(28,2)"),
    )


FUNNEL_STEPS = ["view_product", "add_to_cart", "begin_checkout", "purchase"]


def checkout_funnel(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Per UTC day and platform of the visit's start: visits reaching each funnel step.

    A visit counts at a step when it contains an event of that name and of
    every step before it, in any order.  Step rates divide each step's visits
    by the previous step's, so they are at most 1; NULL when the previous is 0.
    """
    sessioned = sessionize(events, gap_ms)
    visits = sessioned.groupBy("customer_id", "session_no").agg(
        F.min("event_time").alias("session_start"),
        F.min_by("platform", F.struct("event_time", "event_id")).alias("platform"),
        *[F.max((F.col("event_name") == F.lit(step)).cast("int")).alias(step) for step in FUNNEL_STEPS],
    )
    for before, step in zip(FUNNEL_STEPS[:-1], FUNNEL_STEPS[1:]):
        visits = visits.withColumn(step, F.col(before) * F.col(step))
    daily = visits.groupBy(utc_date("session_start").alias("metric_date"), "platform").agg(
        F.count(F.lit(1)).alias("sessions"),
        *[F.sum(step).alias(f"{step}_sessions") for step in FUNNEL_STEPS],
    )
    return daily.select(
        "metric_date",
        "platform",
        F.col("sessions").cast("long"),
        *[F.col(f"{step}_sessions").cast("long") for step in FUNNEL_STEPS],
        safe_divide("add_to_cart_sessions", "view_product_sessions").alias("view_to_cart_rate"),
        safe_divide("begin_checkout_sessions", "add_to_cart_sessions").alias("cart_to_checkout_rate"),
        safe_divide("purchase_sessions", "begin_checkout_sessions").alias("checkout_to_purchase_rate"),
    )


def coupon_conversion(events: DataFrame, hits: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Visits with and without a coupon per campaign and platform: how many buy, and for how much.

    A visit belongs to the campaign of its first paid page hit, or to -1, and
    to the platform of its first event.  It is a coupon visit when it contains
    an ``apply_coupon`` event, before or after a purchase.
    """
    paid = hits.where(F.col("campaign_id") != F.lit(-1)).select(F.col("order_id").alias("event_id"), "campaign_id").distinct()
    is_buy = F.col("event_name") == F.lit(PURCHASE)
    paid_hit = F.when(F.col("campaign_id").isNotNull(), F.struct("event_time", "event_id", "campaign_id"))
    visits = sessionize(events, gap_ms).join(paid, "event_id", "left").groupBy("customer_id", "session_no").agg(
        F.coalesce(F.min(paid_hit)["campaign_id"], F.lit(-1)).alias("campaign_id"),
        F.min_by("platform", F.struct("event_time", "event_id")).alias("platform"),
        F.max(F.col("event_name") == F.lit("apply_coupon")).alias("coupon"),
        F.max(is_buy).alias("bought"),
        F.sum(F.when(is_buy, F.col("event_value"))).alias("revenue"),
    )
    kinds = {"coupon": F.col("coupon"), "plain": ~F.col("coupon")}
    totals = visits.groupBy("campaign_id", "platform").agg(
        *(F.count_if(kind).alias(f"{name}_visits") for name, kind in kinds.items()),
        *(F.count_if(kind & F.col("bought")).alias(f"{name}_purchases") for name, kind in kinds.items()),
        *(F.coalesce(F.sum(F.when(kind, F.col("revenue"))), F.lit(0)).cast("decimal(28,2)").alias(f"{name}_value") for name, kind in kinds.items()),
    )
    columns = [
        [f"{name}_visits", f"{name}_purchases", f"{name}_value", conversion_rate(f"{name}_purchases", f"{name}_visits").alias(f"{name}_rate")]
        for name in kinds
    ]
    return totals.select("campaign_id", "platform", *columns[0], *columns[1])


def repeat_purchase_survival(events: DataFrame, as_of: dt.date) -> DataFrame:
    """Per platform of the first purchase: how many new buyers have not bought again after each number of days.

    ``not_returned_share`` is the Kaplan-Meier estimate: buyers without a
    second purchase count as at risk for as long as they have been watched,
    up to ``as_of``.  There is a row for each wait after which somebody
    returned.
    """
    as_of_day = (as_of - dt.date(1970, 1, 1)).days
    bought = distinct_events(events.where(_is_purchase() & (day_index("event_time") <= as_of_day)))
    place = F.row_number().over(Window.partitionBy("customer_id").orderBy("event_time", "event_id"))
    first_two = bought.select("customer_id", "platform", day_index("event_time").alias("day"), place.alias("place")).where("place <= 2")
    second = F.max(F.when(F.col("place") == 2, F.col("day")))
    buyers = first_two.groupBy("customer_id").agg(
        F.max(F.when(F.col("place") == 1, F.col("platform"))).alias("platform"),
        (F.coalesce(second, F.lit(as_of_day)) - F.min("day")).cast("long").alias("days"),
        second.isNotNull().alias("returned"),
    )
    waits = buyers.groupBy("platform", "days").agg(F.count("*").alias("n"), F.count_if("returned").alias("returned"))
    per_platform = Window.partitionBy("platform")  # at most one row per day of the calendar
    waits = waits.withColumn("at_risk", F.sum("n").over(per_platform.orderBy(F.desc("days")))).where("returned > 0")
    share = F.product(1 - F.col("returned") / F.col("at_risk")).over(per_platform.orderBy("days"))
    return waits.select("platform", "days", "at_risk", "returned", share.alias("not_returned_share"))


MAX_EDITS = 2


def _plain(text: Column) -> Column:
    """Lower case, single spaces, none at the ends; NULL if nothing is left."""
    return F.nullif(F.lower(F.btrim(F.regexp_replace(text, r"(?U)\s+", " "))), F.lit(""))


#: Only so many first characters are shortened: the number of forms grows with their square.
COMPARED_START = 16
FORMS_PER_TASK = 4_000_000


def _shortened(codes: np.ndarray) -> np.ndarray:
    """Hashes of texts of one length with 0 to 2 characters left out; one row of code points per text.

    Two texts that share a form still share one if its last characters are
    left out too.  Texts of ``COMPARED_START`` characters meet none that are
    longer, so forms with exactly two left out will do for them.

    A hash is the sum of each character's value times a power for its place.
    Characters behind a gap move one place forward, which divides their part
    of the sum by the base, so all forms come from one running sum.
    """
    n, length = codes.shape
    base, back = np.uint64(0x9E3779B97F4A7C15), np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
    values = (codes.astype("uint64") + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    upto = np.zeros((n, length + 1), "uint64")
    np.cumsum(values * np.cumprod(np.full(length, base)), axis=1, out=upto[:, 1:])
    whole, one = upto[:, -1:], np.arange(length)
    i, j = np.triu_indices(length, 1)
    without_two = upto[:, i] + back * (upto[:, j] - upto[:, i + 1] + back * (whole - upto[:, j + 1]))
    if length == COMPARED_START:
        return without_two
    without_one = upto[:, one] + back * (whole - upto[:, one + 1])
    return np.hstack([whole, without_one, without_two])


def _forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(id, form)`` for each shortened form of the texts in ``(id, text, place)``; forms of two places differ."""
    for batch in batches:
        ids, places = batch["id"].to_numpy(zero_copy_only=False), batch["place"].to_numpy(zero_copy_only=False).astype("uint64")
        texts = np.array(batch["text"].to_pylist(), object)
        lengths = np.array([len(text) for text in texts], int)
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            codes = np.frombuffer("".join(texts[rows]).encode("utf-32-le"), "uint32").reshape(len(rows), length)
            forms = _shortened(codes) + places[rows, None]
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids[rows], forms.shape[1])), pa.array(forms.ravel().view("int64"))], ["id", "form"])


def _sharing_a_form(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of different ids with a form in common, among all rows of a task."""
    held = pa.Table.from_batches(batches, pa.schema([("id", pa.int64()), ("form", pa.int64())]))
    form, ids = held["form"].to_numpy(), held["id"].to_numpy()
    order = np.argsort(form)
    form, ids = form[order], ids[order]
    first, apart = np.arange(len(form)), 0
    while len(first):  # each row with the next one, then with the one after that, as long as the form is the same
        apart += 1
        first = first[first + apart < len(form)]
        first = first[form[first] == form[first + apart]]
        a, b = ids[first], ids[first + apart]
        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)[a != b]), pa.array(np.maximum(a, b)[a != b])], ["customer_a", "customer_b"])


def misspelt_account_matches(raw_customers: DataFrame, raw_addresses: DataFrame) -> DataFrame:
    """Pairs of accounts whose names differ by two typing errors at most, and so do their emails, or their towns are equal.

    Case and extra white space don't matter, accents do.  Accounts meet only
    under a shortened form of the start of their email, or of their name
    within a town.  Texts at most two edits apart share one, and so do their
    starts: what an edit moves over the end of a start can be left out there.
    """
    towns = raw_addresses.select("address_id", F.struct(_plain(F.col("city")).alias("city"), _plain(F.col("state")).alias("state")).alias("town"))
    first, last = _plain(F.col("first_name")), _plain(F.col("last_name"))
    people = raw_customers.select("id", "address_id", F.concat(first, F.lit(" "), last).alias("name"), _plain(F.col("email")).alias("email"))
    people = people.where("id is not null and name is not null").join(towns, "address_id", "left").drop("address_id")
    people = people.withColumn("town", F.when(F.col("town.city").isNotNull() & F.col("town.state").isNotNull(), F.col("town")))
    start = lambda text: F.substring(text, 1, COMPARED_START).alias("text")
    by_email = people.where("email is not null").select("id", start("email"), F.lit(0).cast("long").alias("place"))
    by_town = people.where("town is not null").select("id", start("name"), F.xxhash64("town").alias("place"))
    texts = by_email.unionByName(by_town)
    most = 1 + COMPARED_START * (COMPARED_START - 1) // 2
    tasks = max(raw_customers.sparkSession.sparkContext.defaultParallelism, 2 * most * raw_customers.count() // FORMS_PER_TASK)
    forms = texts.mapInArrow(_forms, "id long, form long").repartition(tasks, "form")
    pairs = forms.mapInArrow(_sharing_a_form, "customer_a long, customer_b long").distinct()
    side = lambda s: people.select(F.col("id").alias(f"customer_{s}"), *(F.col(c).alias(f"{c}_{s}") for c in ("name", "email", "town")))
    found = pairs.join(side("a"), "customer_a").join(side("b"), "customer_b").select(
        "customer_a", "customer_b",
        F.levenshtein("name_a", "name_b").cast("long").alias("name_edits"), F.levenshtein("email_a", "email_b").cast("long").alias("email_edits"),
        F.coalesce(F.col("town_a") == F.col("town_b"), F.lit(False)).alias("same_town"),
    )
    return found.where((F.col("name_edits") <= MAX_EDITS) & ((F.col("email_edits") <= MAX_EDITS) | F.col("same_town")))
