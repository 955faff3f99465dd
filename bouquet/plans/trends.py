"""Trend tables: monthly, weekly and daily series and the platform scorecard.

Windows here run over already aggregated series (a platform's months or
weeks, the calendar's days), whose size is bounded by the calendar, so
ordering them in few tasks is cheap at any data volume.  Everything over
raw events is a grouped aggregate with map-side partial aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bouquet.functions.columns import (
    MS_PER_DAY,
    conditional_count_distinct,
    conditional_sum,
    conversion_rate,
    day_index,
    days_between,
    growth_rate,
    month_start,
    month_start_date,
    safe_divide,
    utc_date,
    week_start,
)
from bouquet.functions.dates import date_spine
from bouquet.operators.sequence import with_running
from bouquet.plans.staging import PURCHASE

ROLLING_START = dt.date(2020, 1, 1)
ROLLING_END = dt.date(2025, 12, 31)


def _is_purchase() -> Column:
    return F.col("event_name") == F.lit(PURCHASE)


def item_revenue() -> Column:
    """Flowers + vase + chocolate amounts; NULL if any of them is NULL."""
    return F.col("flowers_amount") + F.col("vase_amount") + F.col("chocolate_amount")


def monthly_revenue_trends(orders: DataFrame, hits: DataFrame) -> DataFrame:
    """Monthly item revenue, buyers and orders per platform, with visits and growth.

    ``new_visits`` counts every visitor of the month and platform (organic
    included); a NULL platform never matches.  "Previous month" is the
    previous row of the platform, whatever the gap.  Ordered by month
    descending, then platform with NULLs last.
    """
    monthly = orders.groupBy(month_start("order_time").alias("revenue_month"), "platform").agg(
        F.sum(item_revenue()).cast("decimal(28,2)").alias("total_revenue"),
        F.count_distinct("customer_id").alias("paying_customers"),
        F.count_distinct("order_id").alias("total_transactions"),
    )
    visits = hits.groupBy(month_start("event_time").alias("revenue_month"), "platform").agg(
        F.count_distinct("customer_id").alias("new_visits")
    )
    joined = monthly.join(visits, on=["revenue_month", "platform"], how="left")
    w = Window.partitionBy("platform").orderBy("revenue_month")
    running = w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    out = joined.select(
        "revenue_month",
        "platform",
        "total_revenue",
        F.col("paying_customers").cast("long"),
        F.col("total_transactions").cast("long"),
        F.col("new_visits").cast("long"),
        F.sum("total_revenue").over(running).cast("decimal(38,2)").alias("cumulative_revenue"),
        F.sum("new_visits").over(running).cast("long").alias("cumulative_visits"),
        F.lag("total_revenue").over(w).alias("prev_month_revenue"),
    )
    return out.select(
        *out.columns,
        safe_divide("total_revenue", "paying_customers").alias("arpu"),
        safe_divide("total_revenue", "total_transactions").alias("avg_transaction_value"),
        growth_rate("total_revenue", "prev_month_revenue").alias("revenue_growth_rate"),
    ).orderBy(F.col("revenue_month").desc(), F.col("platform").asc_nulls_last())


def platform_performance_metrics(hits: DataFrame, events: DataFrame) -> DataFrame:
    """Scorecard per platform with a hit: visitors, campaigns, activity, purchases, revenue.

    ``paying_customers`` counts customers with any event on the platform,
    so it equals ``engaged_users``.
    """
    from_hits = hits.groupBy("platform").agg(
        F.count_distinct("customer_id").alias("total_visits"),
        F.count_distinct("campaign_id").alias("campaigns_used"),
        F.min("event_time").alias("_first"),
        F.max("event_time").alias("_last"),
    )
    from_events = events.groupBy("platform").agg(
        F.count_distinct("customer_id").alias("engaged_users"),
        F.count_distinct("event_id").alias("total_events"),
        F.count_distinct(day_index("event_time")).alias("active_days"),
        conditional_count_distinct(_is_purchase(), "event_id").alias("total_purchases"),
        conditional_sum(_is_purchase(), "event_value").alias("total_revenue"),
    )
    joined = from_hits.join(from_events, on="platform", how="left")
    return joined.select(
        "platform",
        F.col("total_visits").cast("long"),
        F.col("campaigns_used").cast("long"),
        F.col("engaged_users").cast("long"),
        F.col("total_events").cast("long"),
        F.col("active_days").cast("long"),
        F.col("engaged_users").cast("long").alias("paying_customers"),
        F.col("total_purchases").cast("long"),
        F.col("total_revenue").cast("decimal(28,2)"),
        conversion_rate("engaged_users", "total_visits").alias("visit_to_paying_rate"),
        safe_divide("total_events", "total_visits").alias("avg_events_per_visit"),
        safe_divide("total_revenue", "engaged_users").alias("avg_revenue_per_paying_customer"),
        days_between("_first", "_last").alias("platform_active_days"),
    )


def rolling_metrics(
    spark: SparkSession,
    hits: DataFrame,
    events: DataFrame,
    start_date: dt.date | str = ROLLING_START,
    end_date: dt.date | str = ROLLING_END,
) -> DataFrame:
    """Gap-free daily visitors, revenue and active users with 7- and 30-day frames.

    Every day of ``[start_date, end_date]`` gets a row (zeros when idle);
    data outside is ignored.  Frames count calendar days, are shorter at
    the start and include idle days.  The moving windows run over the
    calendar table, one row per day, which is bounded by the date range.
    Ordered by date, latest first.
    """
    spine = date_spine(spark, start_date, end_date).withColumnRenamed("date_day", "metric_date")
    visitors = hits.groupBy(utc_date("event_time").alias("metric_date")).agg(
        F.count_distinct("customer_id").alias("orders")
    )
    daily = events.groupBy(utc_date("event_time").alias("metric_date")).agg(
        conditional_sum(_is_purchase(), "event_value").alias("revenue"),
        F.count_distinct("customer_id").alias("active_users"),
    )
    combined = spine.join(visitors, "metric_date", "left").join(daily, "metric_date", "left").select(
        "metric_date",
        F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("daily_orders"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(28,2)").alias("daily_revenue"),
        F.coalesce(F.col("active_users"), F.lit(0)).cast("long").alias("daily_active_users"),
    )
    w = Window.orderBy("metric_date")
    w7, w30 = w.rowsBetween(-6, 0), w.rowsBetween(-29, 0)
    out = combined.select(
        "metric_date",
        "daily_orders",
        "daily_revenue",
        "daily_active_users",
        F.sum("daily_revenue").over(w7).cast("decimal(38,2)").alias("rolling_7d_revenue"),
        F.avg("daily_active_users").over(w7).cast("double").alias("rolling_7d_avg_dau"),
        F.sum("daily_orders").over(w30).cast("long").alias("rolling_30d_orders"),
        F.sum("daily_revenue").over(w30).cast("decimal(38,2)").alias("rolling_30d_revenue"),
        F.avg("daily_active_users").over(w30).cast("double").alias("rolling_30d_avg_dau"),
    )
    return out.withColumn(
        "rolling_30d_revenue_per_order", safe_divide("rolling_30d_revenue", "rolling_30d_orders")
    ).orderBy(F.col("metric_date").desc())


def weekly_growth_metrics(hits: DataFrame, events: DataFrame) -> DataFrame:
    """Weekly visitors per platform and campaign type, with the platform's week.

    Platform activity is repeated on each campaign-type row of the week.
    ``prev_week_revenue`` is the previous row of the platform ordered by
    (week, type), so it is usually the same week's revenue.  Ordered by week,
    latest first, then platform with NULLs last.
    """
    visits = hits.groupBy(week_start("event_time").alias("week_start"), "platform", "campaign_type").agg(
        F.count_distinct("customer_id").alias("new_visits")
    )
    activity = events.groupBy(week_start("event_time").alias("week_start"), "platform").agg(
        F.count_distinct("customer_id").alias("active_users"),
        F.count_distinct("event_id").alias("total_events"),
        conditional_sum(_is_purchase(), "event_value").alias("weekly_revenue"),
        conditional_count_distinct(_is_purchase(), "customer_id").alias("paying_customers"),
    )
    joined = visits.join(activity, on=["week_start", "platform"], how="left")
    by_type = Window.partitionBy("platform", "campaign_type").orderBy("week_start")
    by_platform = Window.partitionBy("platform").orderBy("week_start", "campaign_type")
    out = joined.select(
        "week_start",
        "platform",
        "campaign_type",
        F.col("new_visits").cast("long"),
        F.col("active_users").cast("long"),
        F.col("total_events").cast("long"),
        F.col("weekly_revenue").cast("decimal(28,2)"),
        F.col("paying_customers").cast("long"),
        F.lag("new_visits").over(by_type).cast("long").alias("prev_week_visits"),
        F.lag("weekly_revenue").over(by_platform).cast("decimal(28,2)").alias("prev_week_revenue"),
    )
    return out.select(
        *out.columns,
        growth_rate("new_visits", "prev_week_visits").alias("visit_growth_rate"),
        safe_divide("weekly_revenue", "new_visits").alias("revenue_per_visit"),
    ).orderBy(F.col("week_start").desc(), F.col("platform").asc_nulls_last())


def daily_platform_metrics(events: DataFrame) -> DataFrame:
    """Daily active users, events, purchases and purchase revenue per platform."""
    return events.groupBy(utc_date("event_time").alias("metric_date"), "platform").agg(
        F.count_distinct("customer_id").cast("long").alias("active_users"),
        F.count_distinct("event_id").cast("long").alias("total_events"),
        conditional_count_distinct(_is_purchase(), "event_id").cast("long").alias("purchases"),
        F.coalesce(F.sum(F.when(_is_purchase(), F.col("event_value"))), F.lit(0))
        .cast("decimal(28,2)")
        .alias("revenue"),
    )


def distinct_orders(orders: DataFrame) -> DataFrame:
    """One row per order id (repeated deliveries of an order are copies)."""
    return orders.dropDuplicates(["order_id"])


def basket_mix_monthly(orders: DataFrame) -> DataFrame:
    """Monthly flowers / vases / chocolates revenue per platform and their shares."""
    monthly = distinct_orders(orders).groupBy(month_start("order_time").alias("revenue_month"), "platform").agg(
        F.sum("flowers_amount").cast("decimal(28,2)").alias("flowers"),
        F.sum("vase_amount").cast("decimal(28,2)").alias("vases"),
        F.sum("chocolate_amount").cast("decimal(28,2)").alias("chocolates"),
        conditional_count_distinct(F.col("vase_amount") > 0, "order_id").cast("long").alias("orders_with_vase"),
        conditional_count_distinct(F.col("chocolate_amount") > 0, "order_id")
        .cast("long")
        .alias("orders_with_chocolate"),
    )
    total = F.col("flowers") + F.col("vases") + F.col("chocolates")
    return monthly.select(
        *monthly.columns,
        safe_divide("flowers", total).alias("flowers_share"),
        safe_divide("vases", total).alias("vases_share"),
        safe_divide("chocolates", total).alias("chocolates_share"),
    )


HLL_LG_K = 14  # 2^14 buckets: about 0.8% standard error once a sketch leaves its exact small-set mode


def approx_distinct(column: str, lg_config_k: int = HLL_LG_K) -> Column:
    """Approximate distinct count from a mergeable HLL sketch (Apache DataSketches).

    Small sets are kept as lists of 26-bit coupons, so they are counted
    almost exactly; large ones switch to HLL registers.  Sketches combine
    map-side, so no group's values are gathered in one place.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), lg_config_k)).cast("long")


def approx_daily_unique_visitors(events: DataFrame) -> DataFrame:
    """Approximate distinct customers per UTC day and platform, with exact row counts."""
    return events.groupBy(utc_date("event_time").alias("metric_date"), "platform").agg(
        approx_distinct("customer_id").alias("approx_users"),
        F.count(F.lit(1)).cast("long").alias("events"),
    )


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 order value per UTC month and platform.

    ``percentile_approx`` keeps a bounded sketch per group and merges
    partial sketches, so a platform with most orders is not sorted in one
    task; with ``accuracy`` 10,000 the rank error is at most 0.01% of orders.
    """
    q = F.percentile_approx("order_value", [0.5, 0.9, 0.99], accuracy)
    grouped = distinct_orders(orders).groupBy(month_start_date("order_time").alias("revenue_month"), "platform").agg(
        F.count(F.lit(1)).cast("long").alias("orders"), q.alias("_q")
    )
    return grouped.select(
        "revenue_month",
        "platform",
        "orders",
        F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(18,2)").alias("p90"),
        F.col("_q")[2].cast("decimal(18,2)").alias("p99"),
    )


def regional_sales_monthly(orders: DataFrame, raw_customers: DataFrame, raw_addresses: DataFrame) -> DataFrame:
    """Orders, buyers and order value per month and home state of the customer, with the state's share of the month.

    States are compared trimmed and in upper case; orders of customers without
    a known state form a group of their own (NULL).  Orders are added up per
    customer before the joins, so a customer with very many moves one row a month.
    """
    state = F.nullif(F.upper(F.regexp_replace("state", r"^\s+|\s+$", "")), F.lit(""))
    homes = raw_customers.join(raw_addresses.select("address_id", state.alias("state")), "address_id").select(F.col("id").alias("customer_id"), "state")
    per_customer = orders.dropDuplicates(["order_id"]).groupBy(month_start("order_time").alias("revenue_month"), "customer_id").agg(
        F.count("*").alias("orders"), F.sum("order_value").alias("order_value")
    )
    sales = per_customer.join(homes, "customer_id", "left").groupBy("revenue_month", "state").agg(
        F.sum("orders").alias("orders"), F.count("*").alias("customers"), F.sum("order_value").cast("decimal(28,2)").alias("order_value")
    )
    month = F.sum("order_value").over(Window.partitionBy("revenue_month"))
    return sales.select("revenue_month", "state", "orders", "customers", "order_value", safe_divide("order_value", month).alias("value_share"))


#: A day is compared with the same weekday of so many weeks before.
ANOMALY_WEEKS = 8
#: Turns a median distance into a standard deviation, if values are spread normally.
NORMAL_SPREAD = 1.4826
ANOMALY_LIMIT = 3


def _median(values: Column) -> Column:
    """Median of an array with an even number of values."""
    middle = ANOMALY_WEEKS // 2
    ordered = F.array_sort(values)
    return (F.get(ordered, F.lit(middle - 1)) + F.get(ordered, F.lit(middle))) / 2


def revenue_anomalies(
    spark: SparkSession, events: DataFrame, start_date: dt.date | str = ROLLING_START, end_date: dt.date | str = ROLLING_END
) -> DataFrame:
    """Days whose purchase value is far above or below that of the same weekday in the eight weeks before.

    ``expected`` is the median of these days and ``spread`` their median
    distance from it, scaled like a standard deviation; single odd days move
    neither.  A day more than three spreads off is ``high`` or ``low``.  The
    first eight weeks have no verdict, and later days never change one.
    """
    sums = events.where(_is_purchase()).groupBy(utc_date("event_time").alias("metric_date")).agg(F.sum("event_value").alias("value"))
    days = date_spine(spark, start_date, end_date).withColumnRenamed("date_day", "metric_date").join(sums, "metric_date", "left")
    days = days.select("metric_date", F.coalesce("value", F.lit(0)).cast("decimal(28,2)").alias("revenue"))
    calendar = Window.orderBy("metric_date")  # one row per day of the calendar
    past = F.array(*(F.lag(F.col("revenue").cast("double"), 7 * week).over(calendar) for week in range(1, ANOMALY_WEEKS + 1)))
    days = days.withColumn("past", past).withColumn("past", F.when(~F.exists("past", F.isnull), F.col("past")))
    days = days.withColumn("expected", _median(F.col("past")))
    days = days.withColumn("spread", NORMAL_SPREAD * _median(F.transform("past", lambda x: F.abs(x - F.col("expected")))))
    off = F.col("revenue").cast("double") - F.col("expected")
    limit = ANOMALY_LIMIT * F.col("spread")
    verdict = F.when(off > limit, "high").when(-off > limit, "low").when(off.isNotNull(), "normal")
    return days.select("metric_date", "revenue", "expected", "spread", verdict.alias("verdict"))


def site_load_peaks(visits: DataFrame) -> DataFrame:
    """Per UTC date the largest number of visits open at one instant, and the first time it was reached.

    ``visits`` has session_start and session_end, both included.  A visit that
    runs over midnight is open on both dates.  Starts and ends are summed per
    instant and then along the day, an hour to a task.
    """
    first, last = (day_index(c) for c in ("session_start", "session_end"))
    parts = visits.select(F.explode(F.sequence(first, last)).alias("day"), "session_start", "session_end")
    midnight = F.col("day") * MS_PER_DAY
    opens = F.greatest(F.unix_millis("session_start"), midnight)
    closes = F.least(F.unix_millis("session_end"), midnight + MS_PER_DAY - 1)
    change = lambda at, starts: F.struct(at.alias("at"), F.lit(starts).alias("starts"), F.lit(1 - starts).alias("ends"))
    points = parts.select("day", F.inline(F.array(change(opens, 1), change(closes, 0)))).groupBy("day", F.timestamp_millis("at").alias("at")).agg(
        F.sum("starts").alias("starts"), F.sum("ends").alias("ends")
    )
    line = with_running(points, "day", "at", [], {"started": ("sum", "starts"), "ended": ("sum", "ends")})
    open_now = F.col("started") - F.col("ended") + F.col("ends")  # who leaves at this instant is still there
    peak = F.max(F.struct(open_now.alias("visits"), (-F.unix_millis("at")).alias("earliest")))
    return line.groupBy("day").agg(F.sum("starts").alias("visits"), peak.alias("peak")).select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("metric_date"), "visits",
        F.col("peak.visits").alias("peak_visits"), F.timestamp_millis(-F.col("peak.earliest")).alias("peak_time"),
    )
