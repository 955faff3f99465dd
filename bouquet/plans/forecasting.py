"""Per-customer predictions: 30-day purchase propensity and 90-day purchase value.

Features describe a customer's recent behaviour as of a cutoff (events,
active days, page hits, paid hits and campaigns seen, purchases and
revenue, recency).  A model is trained on the features as of one horizon
before ``as_of``, labelled with what happened in the following horizon,
and then scores the features as of ``as_of``.  Features are grouped
aggregates; training and scoring use Spark ML, so both run on the cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bouquet.functions.columns import MS_PER_DAY, day_index
from bouquet.plans.customers import as_of_literal
from bouquet.plans.staging import ORGANIC_ID, PAGE_HIT, PURCHASE

LOOKBACK_DAYS = 90
PROPENSITY_HORIZON_DAYS = 30
VALUE_HORIZON_DAYS = 90

FEATURES = [
    "events_30",
    "active_days_30",
    "page_hits_30",
    "paid_hits_30",
    "campaigns_30",
    "events_90",
    "purchases_30",
    "purchases_90",
    "revenue_90",
    "days_since_last_event",
    "days_since_last_purchase",
]


def _ms(t: dt.datetime) -> int:
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return int(t.timestamp() * 1000)


def _between(start_ms: int, end_ms: int) -> Column:
    t = F.unix_millis("event_time")
    return (t >= F.lit(start_ms)) & (t < F.lit(end_ms))


def customer_features(events: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Behaviour in the 30 and 90 days before ``cutoff``, per customer active in the 90 days."""
    end = _ms(cutoff)
    start90, start30 = end - LOOKBACK_DAYS * MS_PER_DAY, end - 30 * MS_PER_DAY
    recent = events.where(_between(start90, end)).dropDuplicates(["event_id"])
    in30 = F.unix_millis("event_time") >= F.lit(start30)
    buy = F.col("event_name") == F.lit(PURCHASE)
    hit = F.col("event_name") == F.lit(PAGE_HIT)
    paid_hit = hit & F.col("campaign_id").isNotNull() & (F.col("campaign_id") != F.lit(ORGANIC_ID))
    cutoff_day = end // MS_PER_DAY
    per = recent.groupBy("customer_id").agg(
        F.count(F.when(in30, F.lit(1))).alias("events_30"),
        F.count_distinct(F.when(in30, day_index("event_time"))).alias("active_days_30"),
        F.count(F.when(in30 & hit, F.lit(1))).alias("page_hits_30"),
        F.count(F.when(in30 & paid_hit, F.lit(1))).alias("paid_hits_30"),
        F.count_distinct(F.when(in30 & paid_hit, F.col("campaign_id"))).alias("campaigns_30"),
        F.count(F.lit(1)).alias("events_90"),
        F.count(F.when(in30 & buy, F.lit(1))).alias("purchases_30"),
        F.count(F.when(buy, F.lit(1))).alias("purchases_90"),
        F.coalesce(F.sum(F.when(buy, F.col("event_value"))), F.lit(0)).alias("revenue_90"),
        (F.lit(cutoff_day) - F.max(day_index("event_time"))).alias("days_since_last_event"),
        F.coalesce(F.lit(cutoff_day) - F.max(F.when(buy, day_index("event_time"))), F.lit(LOOKBACK_DAYS + 1)).alias(
            "days_since_last_purchase"
        ),
    )
    return per.select("customer_id", *[F.col(c).cast("double").alias(c) for c in FEATURES])


ORDER_FEATURES = ["orders_90", "order_value_90"]


def order_features(orders: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """App orders (one per order id) in the 90 days before ``cutoff``, per customer."""
    end = _ms(cutoff)
    t = F.unix_millis("order_time")
    recent = orders.where((t >= F.lit(end - LOOKBACK_DAYS * MS_PER_DAY)) & (t < F.lit(end))).dropDuplicates(["order_id"])
    return recent.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("double").alias("orders_90"),
        F.sum("order_value").cast("double").alias("order_value_90"),
    )


def _with_orders(feats: DataFrame, orders: DataFrame, cutoff: dt.datetime) -> DataFrame:
    joined = feats.join(order_features(orders, cutoff), "customer_id", "left")
    return joined.select(*feats.columns, *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ORDER_FEATURES])


def outcomes(events: DataFrame, start: dt.datetime, days: int) -> DataFrame:
    """Per customer: purchases and purchase value in ``[start, start + days)``."""
    s = _ms(start)
    bought = (F.col("event_name") == F.lit(PURCHASE)) & _between(s, s + days * MS_PER_DAY)
    buys = events.where(bought).dropDuplicates(["event_id"])
    return buys.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("future_purchases"),
        F.coalesce(F.sum("event_value"), F.lit(0)).cast("double").alias("future_value"),
    )


def features_of(accounts: DataFrame, events: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """:func:`customer_features` for every account; one that was idle for 90 days has zeros and the longest gaps."""
    idle = {c: float(LOOKBACK_DAYS + 1) if c.startswith("days_since") else 0.0 for c in FEATURES}
    found = customer_features(events, cutoff)
    return accounts.select("customer_id").distinct().join(found, "customer_id", "left").fillna(idle)


def _labelled(accounts: DataFrame, events: DataFrame, cutoff: dt.datetime, days: int) -> DataFrame:
    feats = features_of(accounts, events, cutoff)
    return feats.join(outcomes(events, cutoff, days), "customer_id", "left").select(
        *feats.columns,
        (F.coalesce(F.col("future_purchases"), F.lit(0)) > 0).cast("double").alias("label_buy"),
        F.coalesce(F.col("future_value"), F.lit(0.0)).alias("label_value"),
    )


def purchase_propensity(
    accounts: DataFrame, events: DataFrame, as_of: dt.datetime, horizon_days: int = PROPENSITY_HORIZON_DAYS
) -> DataFrame:
    """Probability of a purchase in the ``horizon_days`` after ``as_of``, for every account (customer_id), idle ones too."""
    train = _labelled(accounts, events, as_of - dt.timedelta(days=horizon_days), horizon_days)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label_buy", maxIter=50, regParam=0.01),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(features_of(accounts, events, as_of))
    return scored.select(
        F.col("customer_id").cast("long"),
        *[F.col(c) for c in ["events_30", "paid_hits_30", "purchases_90", "days_since_last_event"]],
        vector_to_array("probability")[1].alias("purchase_probability"),
        as_of_literal(as_of).alias("as_of"),
    )


def customer_value_forecast(
    events: DataFrame, orders: DataFrame, as_of: dt.datetime, horizon_days: int = VALUE_HORIZON_DAYS
) -> DataFrame:
    """Forecast purchase value in the ``horizon_days`` after ``as_of``, for every customer ever seen.

    Site behaviour is joined with the customer's recent app orders; a
    gradient-boosted regression learns the next-horizon purchase value.
    """
    cutoff = as_of - dt.timedelta(days=horizon_days)
    accounts = events.select("customer_id").union(orders.select("customer_id")).where("customer_id is not null").distinct()
    train = _with_orders(_labelled(accounts, events, cutoff, horizon_days), orders, cutoff)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES + ORDER_FEATURES, outputCol="features"),
            GBTRegressor(featuresCol="features", labelCol="label_value", maxIter=30, maxDepth=4, seed=7),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(_with_orders(features_of(accounts, events, as_of), orders, as_of))
    return scored.select(
        F.col("customer_id").cast("long"),
        *[F.col(c) for c in ["purchases_90", "revenue_90", "orders_90", "days_since_last_purchase"]],
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_value"),
        F.lit(horizon_days).cast("long").alias("horizon_days"),
        as_of_literal(as_of).alias("as_of"),
    )
