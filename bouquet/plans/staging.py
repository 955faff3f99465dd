"""Staging views: validated, typed versions of the raw tables.

Staging keeps raw values exactly (no trimming or case folding) and keeps
repeated rows; only rows that fail the required-field checks are dropped,
and epoch-millisecond times become UTC timestamps with milliseconds kept.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bouquet.functions.columns import MS_PER_DAY, epoch_millis_to_timestamp

ORGANIC_ID = -1
ORGANIC_LABEL = "organic"
PAGE_HIT = "page_hit"
PURCHASE = "purchase"

LABEL = ["campaign_id", "campaign_name", "campaign_type"]

EVENT_COLUMNS = [
    "event_id",
    "customer_id",
    "event_time",
    "event_name",
    "event_value",
    "additional_details",
    "platform",
    "campaign_id",
]
ORDER_COLUMNS = [
    "order_id",
    "customer_id",
    "order_time",
    "order_value",
    "flowers_amount",
    "vase_amount",
    "chocolate_amount",
    "delivery_id",
    "platform",
]

# Required-field checks in the order they are reported: (reason, column, kind).
EVENT_CHECKS = [
    ("event_time_null", "event_time", "null"),
    ("customer_id_null", "customer_id", "null"),
    ("event_name_null", "event_name", "null"),
    ("platform_null", "platform", "null"),
    ("event_time_not_positive", "event_time", "not_positive"),
]
ORDER_CHECKS = [
    ("order_time_null", "order_time", "null"),
    ("customer_id_null", "customer_id", "null"),
    ("order_value_null", "order_value", "null"),
    ("order_time_not_positive", "order_time", "not_positive"),
]


def _failed(column: str, kind: str) -> Column:
    return F.col(column).isNull() if kind == "null" else F.col(column) <= 0


def _first_failure(checks: list[tuple[str, str, str]]) -> Column:
    """Reason of the first failed check, NULL when every check passes."""
    expr = None
    for reason, column, kind in checks:
        expr = (F.when if expr is None else expr.when)(_failed(column, kind), F.lit(reason))
    return expr


def valid_event(min_event_time_ms: int | None = None) -> Column:
    """Predicate of a valid raw event: required fields set, time after the epoch.

    It reads raw columns only, so Spark pushes it into the Parquet scan.
    ``min_event_time_ms`` optionally narrows the scan to recent rows.
    """
    cond = (
        F.col("event_time").isNotNull()
        & F.col("customer_id").isNotNull()
        & F.col("event_name").isNotNull()
        & F.col("platform").isNotNull()
        & (F.col("event_time") > 0)
    )
    if min_event_time_ms is not None:
        cond = cond & (F.col("event_time") >= F.lit(min_event_time_ms))
    return cond


def valid_order() -> Column:
    return (
        F.col("order_time").isNotNull()
        & F.col("customer_id").isNotNull()
        & F.col("order_value").isNotNull()
        & (F.col("order_time") > 0)
    )


def stg_website_events(raw_events: DataFrame, min_event_time_ms: int | None = None) -> DataFrame:
    """Valid site events with ``event_time`` as a UTC timestamp; repeats kept."""
    return raw_events.where(valid_event(min_event_time_ms)).select(
        *[
            epoch_millis_to_timestamp("event_time").alias("event_time") if c == "event_time" else F.col(c)
            for c in EVENT_COLUMNS
        ]
    )


def stg_flower_orders(raw_orders: DataFrame) -> DataFrame:
    """Valid app orders with ``order_time`` as a UTC timestamp; repeats kept."""
    return raw_orders.where(valid_order()).select(
        *[
            epoch_millis_to_timestamp("order_time").alias("order_time") if c == "order_time" else F.col(c)
            for c in ORDER_COLUMNS
        ]
    )


def raw_events_between(raw_events: DataFrame, start_date: dt.date | str, end_date: dt.date | str) -> DataFrame:
    """Raw events on the UTC dates from ``start_date`` to ``end_date``; the bounds reach the Parquet scan."""
    midnight = lambda day: (dt.date.fromisoformat(str(day)) - dt.date(1970, 1, 1)).days * MS_PER_DAY
    return raw_events.where((F.col("event_time") >= midnight(start_date)) & (F.col("event_time") < midnight(end_date) + MS_PER_DAY))


def invalid_events(raw_events: DataFrame) -> DataFrame:
    """Raw events that staging drops, with the first failed check as ``reason``."""
    return raw_events.where(~valid_event()).select(
        "event_id",
        "customer_id",
        "event_time",
        "event_name",
        "platform",
        _first_failure(EVENT_CHECKS).alias("reason"),
    )


def invalid_orders(raw_orders: DataFrame) -> DataFrame:
    """Raw orders that staging drops, with the first failed check as ``reason``."""
    return raw_orders.where(~valid_order()).select(
        "order_id",
        "customer_id",
        "order_time",
        "order_value",
        _first_failure(ORDER_CHECKS).alias("reason"),
    )


def campaign_type(c_name: Column) -> Column:
    """Channel type: ``c_name`` without its last character, whatever it is."""
    return c_name.substr(F.lit(1), F.length(c_name) - 1)


def stg_marketing_campaigns(raw_ads: DataFrame) -> DataFrame:
    """One row per campaign label with its delivery span, count, spend and ids.

    The id list is the feature of this view: it holds every ad event id of the
    label, sorted, repeats kept.  It is built with a combinable
    ``collect_list`` and sorted once per label.
    """
    return (
        raw_ads.groupBy(
            "campaign_id", "campaign_name", campaign_type(F.col("c_name")).alias("campaign_type")
        )
        .agg(
            F.min("event_time").alias("_start"),
            F.max("event_time").alias("_end"),
            F.count("event_time").alias("campaign_duration"),
            F.sum("cost").alias("total_campaign_spent"),
            F.sort_array(F.collect_list("event_id")).alias("event_ids"),
        )
        .select(
            *LABEL,
            epoch_millis_to_timestamp("_start").alias("start_time"),
            epoch_millis_to_timestamp("_end").alias("end_time"),
            F.col("campaign_duration").cast("long"),
            "total_campaign_spent",
            "event_ids",
        )
    )


HIT_SHARES = 64


def ad_labels(raw_ads: DataFrame) -> DataFrame:
    """Distinct ``(campaign_id, campaign_name, c_name)`` with their ad row count.

    Collapsing the ad rows first means a hit is joined to each label once and
    weighted by ``ad_rows``, instead of being multiplied by every ad row.
    The result has one row per label, which Spark broadcasts at run time when
    it is small.
    """
    return raw_ads.groupBy("campaign_id", "campaign_name", "c_name").agg(
        F.count(F.lit(1)).alias("ad_rows")
    )


def page_hits(events: DataFrame) -> DataFrame:
    return events.where(F.col("event_name") == F.lit(PAGE_HIT))


def purchases(events: DataFrame) -> DataFrame:
    return events.where(F.col("event_name") == F.lit(PURCHASE))


def labelled_hits(events: DataFrame, raw_ads: DataFrame) -> DataFrame:
    """Page hits with each label of their campaign and its number of ad rows, or organic.

    Most hits have no campaign and some campaigns have most of the others.
    Each key is therefore dealt over ``HIT_SHARES`` join keys by event id, and
    the few labels are repeated for every share.
    """
    hits = page_hits(events).withColumn("share", F.pmod(F.xxhash64("event_id"), F.lit(HIT_SHARES)).cast("int")).alias("h")
    shares = F.explode(F.sequence(F.lit(0), F.lit(HIT_SHARES - 1)))
    labels = ad_labels(raw_ads).withColumn("share", shares).alias("a")
    same = (F.col("h.campaign_id") == F.col("a.campaign_id")) & (F.col("h.share") == F.col("a.share"))
    joined = hits.join(labels, same, "left")
    return joined.select(
        F.col("h.event_id").alias("event_id"),
        F.col("h.customer_id").alias("customer_id"),
        F.col("h.event_time").alias("event_time"),
        F.col("h.platform").alias("platform"),
        F.coalesce(F.col("a.campaign_id"), F.lit(ORGANIC_ID).cast("long")).alias("campaign_id"),
        F.coalesce(F.col("a.campaign_name"), F.lit(ORGANIC_LABEL)).alias("campaign_name"),
        F.coalesce(F.col("a.c_name"), F.lit(ORGANIC_LABEL)).alias("campaign_type"),
        F.col("a.ad_rows").alias("ad_rows"),
    )


def stg_website_hits(events: DataFrame, raw_ads: DataFrame) -> DataFrame:
    """Distinct page hits, each labelled with its campaign or as organic.

    ``order_id`` is the hit's event id.  A NULL or unknown campaign id gives
    ``(-1, 'organic', 'organic')``; a campaign with two labels gives two rows.
    The type is the ad's ``c_name`` as stored.
    """
    return (
        labelled_hits(events, raw_ads)
        .select(
            F.col("event_id").alias("order_id"),
            "customer_id",
            "event_time",
            "platform",
            *LABEL,
        )
        .distinct()
    )


def stg_web_events_per_campaign(events: DataFrame, raw_ads: DataFrame) -> DataFrame:
    """Joined hit rows per label, platform and exact instant.

    A hit counts once per ad row of its campaign (organic once) and a
    repeated raw hit counts again, as the joined rows do.
    """
    weighted = labelled_hits(events, raw_ads).select(
        *LABEL,
        "platform",
        "event_time",
        F.when(F.col("event_id").isNotNull(), F.coalesce(F.col("ad_rows"), F.lit(1))).otherwise(F.lit(0)).alias("_w"),
    )
    return weighted.groupBy(*LABEL, "platform", "event_time").agg(
        F.sum("_w").cast("long").alias("total_num_events")
    )


def stg_customers(raw_customers: DataFrame, hits: DataFrame, raw_addresses: DataFrame) -> DataFrame:
    """One row per customer and matching hit; customers without hits once.

    Written as an inner join plus the customers that have no hit, rather
    than a left join, so that a customer with millions of hits can be split
    by Spark's skew handling on either side.
    """
    c = raw_customers.select(
        F.col("id").alias("customer_id"),
        "first_name",
        "last_name",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        "email",
        "gender",
        "address_id",
    )
    h = hits.select("customer_id", *LABEL, "platform")
    with_hits = c.join(h, on="customer_id", how="inner")
    hit_customers = h.select("customer_id").distinct()
    without_hits = c.join(hit_customers, on="customer_id", how="left_anti").select(
        *c.columns,
        F.lit(None).cast("long").alias("campaign_id"),
        F.lit(None).cast("string").alias("campaign_name"),
        F.lit(None).cast("string").alias("campaign_type"),
        F.lit(None).cast("string").alias("platform"),
    )
    people = with_hits.unionByName(without_hits)
    addresses = raw_addresses.select("address_id", "full_address", "city", "state")
    return people.join(addresses, on="address_id", how="left").select(
        "customer_id",
        "first_name",
        "last_name",
        "full_name",
        "email",
        "gender",
        *LABEL,
        "platform",
        "address_id",
        "full_address",
        "city",
        "state",
    )
