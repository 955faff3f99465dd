"""Customers' ways through paid campaigns: paths to a purchase, pay-back time, fatigue and uplift.

A touch is a page hit that a paid campaign brought.  Time lines are ordered by
:mod:`bouquet.operators.sequence`, so no task holds all rows of a customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bouquet.functions.columns import (
    MS_PER_DAY,
    conversion_rate,
    month_start_date,
    safe_divide,
    threshold_ladder,
    utc_date,
)
from bouquet.operators.ranking import with_value_rank
from bouquet.operators.sequence import BUCKET, dealt_by_bucket, tasks_for, with_neighbours, with_running
from bouquet.plans.campaigns import paid
from bouquet.plans.customers import SESSION_GAP_MS, distinct_events, sessionize, with_last_purchase
from bouquet.plans.staging import ORGANIC_ID, page_hits, purchases


def touches(hits: DataFrame) -> DataFrame:
    """One row per paid hit, however many labels its campaign has: customer_id, event_time, hit_id, campaign_id."""
    return paid(hits).select("customer_id", "event_time", F.col("order_id").alias("hit_id"), "campaign_id").dropDuplicates(["hit_id"])


def campaign_journeys(hits: DataFrame, events: DataFrame) -> DataFrame:
    """Every touch that changes the campaign within a journey: customer_id, journey, ended, event_time, hit_id, campaign_id.

    A purchase ends the journey of the touches since the customer's previous
    one, those at its own instant included.  ``journey`` counts the purchases
    before it; ``ended`` is false for touches after the last purchase.
    """
    bought = purchases(events).select("customer_id", "event_time").distinct()
    line = touches(hits).unionByName(bought, allowMissingColumns=True)
    line = line.withColumn("bought", F.col("hit_id").isNull().cast("int"))
    line = with_neighbours(line, "customer_id", "event_time", ["bought", "hit_id"], ["campaign_id"])
    changes = line.where((F.col("bought") == 1) | ~F.col("campaign_id").eqNullSafe(F.col("prev_campaign_id")))
    order = ["bought", "hit_id"]
    counted = with_running(changes.drop("has_prev", "prev_event_time", "prev_campaign_id"), "customer_id", "event_time", order, {"journey": ("sum", "bought")}, key_totals=True)
    return counted.where("bought = 0").withColumn("ended", F.col("journey") < F.col("journey_total")).drop("bought", "journey_total")


def campaign_journey_paths(hits: DataFrame, events: DataFrame) -> DataFrame:
    """The ordered sequences of paid campaigns that led to a purchase, with how often they did.

    ``journeys`` also counts those with the same path that no purchase has
    ended yet.  Open journeys longer than every one that ended match no path
    and are left out before paths are put together, so an account that never
    buys costs no task more than its share.  ``path_rank`` is 1 for the path
    with the most purchases; equal ones share a rank.
    """
    steps = campaign_journeys(hits, events)
    key = ["customer_id", "journey", "ended"]
    lengths = steps.groupBy(*key).agg(F.count("*").alias("touches"))
    longest = lengths.where("ended").agg(F.coalesce(F.max("touches"), F.lit(0))).first()[0]
    steps = steps.join(lengths.where(F.col("ended") | (F.col("touches") <= longest)), key, "left_semi")
    ordered = F.array_sort(F.collect_list(F.struct("event_time", "hit_id", "campaign_id")))
    paths = steps.groupBy(*key).agg(ordered["campaign_id"].alias("campaigns"))
    totals = paths.groupBy(F.array_join(F.col("campaigns").cast("array<string>"), ">").alias("path"), F.size("campaigns").cast("long").alias("touches")).agg(
        F.count("*").alias("journeys"), F.count_if("ended").alias("purchases")
    )
    ranked = with_value_rank(totals.where("purchases > 0"), "purchases")
    return ranked.select(
        "path", "touches", "journeys", "purchases",
        conversion_rate("purchases", "journeys").alias("conversion_rate"), (F.col("rows_larger") + 1).cast("long").alias("path_rank"),
    )


def campaign_payback(hits: DataFrame, events: DataFrame, raw_ads: DataFrame) -> DataFrame:
    """Per campaign: the customers it first brought in, and after how many days their purchases cover its ad spend.

    A customer is won by the campaign of their first touch.  ``payback_days``
    counts days of 24 hours from each customer's own first touch; it is NULL
    if the spend isn't covered yet, unknown, or nobody was won.
    """
    first = touches(hits).groupBy("customer_id").agg(F.min(F.struct("event_time", "hit_id", "campaign_id")).alias("first"))
    won = first.select("customer_id", F.col("first.event_time").alias("won_at"), F.col("first.campaign_id").alias("campaign_id"))
    bought = distinct_events(purchases(events)).select("customer_id", "event_time", "event_value")
    since = F.unix_millis("event_time") - F.unix_millis("won_at")
    daily = won.join(bought, "customer_id").where(since >= 0).groupBy("campaign_id", F.floor(since / MS_PER_DAY).alias("day")).agg(F.sum("event_value").alias("value"))

    spend = raw_ads.groupBy("campaign_id").agg(F.sum("cost").cast("decimal(28,2)").alias("total_spend"))
    spend = spend.join(won.groupBy("campaign_id").agg(F.count("*").alias("won_customers")), "campaign_id", "left").fillna(0, ["won_customers"])
    # From here on a campaign has a row for each day at most; day 0 stands for "nothing bought yet".
    days = daily.unionByName(spend.select("campaign_id", F.lit(0).cast("long").alias("day"), F.lit(0).alias("value"))).groupBy("campaign_id", "day").agg(F.sum("value").alias("value"))
    up_to = Window.partitionBy("campaign_id").orderBy("day")
    days = days.withColumn("covered", F.coalesce(F.sum("value").over(up_to), F.lit(0)))
    paid_back = (F.col("won_customers") > 0) & (F.col("covered") >= F.col("total_spend"))
    out = spend.join(days, "campaign_id").groupBy("campaign_id", "won_customers", "total_spend").agg(
        F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(28,2)").alias("revenue"), F.min(F.when(paid_back, F.col("day"))).alias("payback_days")
    )
    each = F.try_divide(F.col("total_spend").cast("double"), F.col("won_customers"))
    return out.select("campaign_id", "won_customers", "total_spend", each.alias("cost_per_customer"), "revenue", "payback_days")


def campaign_fatigue(hits: DataFrame, events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """How often a campaign's hits lead to a purchase in the same visit, by how many of its hits the customer saw before."""
    pair = F.concat_ws("/", "customer_id", "campaign_id")
    counted = with_running(touches(hits).withColumn("pair", pair), "pair", "event_time", ["hit_id"], {"seen": ("count", F.col("hit_id"))})
    # Purchases and page hits of a visit are read from one shuffle of the events; tasks get half the usual rows, as names are sorted with them.
    dealt = dealt_by_bucket(events, "customer_id", "event_time", 2 * tasks_for(events))
    visits = page_hits(with_last_purchase(sessionize(dealt, gap_ms, carry=BUCKET)))
    converting = visits.where(F.col("last_purchase.event_time") > F.col("event_time")).select(F.col("event_id").alias("hit_id"), F.lit(True).alias("converts"))
    totals = counted.join(converting, "hit_id", "left").groupBy("campaign_id", (F.col("seen") - 1).alias("earlier_hits")).agg(
        F.count("*").alias("hits"), F.count_if("converts").alias("converting_hits")
    )
    return totals.select("*", conversion_rate("converting_hits", "hits").alias("conversion_rate"))


UPLIFT_DAYS = 30
#: Customers are alike if they bought equally often before: 0, 1, 2, 3-4, 5-9, or 10 times and more.
HABIT_STEPS = [(10, 10), (5, 5), (3, 3), (2, 2), (1, 1)]


def arrivals(hits: DataFrame, events: DataFrame, days: int = UPLIFT_DAYS) -> DataFrame:
    """A customer's visits of one UTC date: customer_id, start, campaigns (paid ones), month, habit, succeeds.

    ``habit`` is the least number of earlier purchases in the customer's
    class; ``succeeds`` tells whether they buy within ``days`` after the
    start.  Purchases at the very instant of the start are neither.
    """
    campaigns = F.collect_set(F.when(F.col("campaign_id") != ORGANIC_ID, F.col("campaign_id"))).alias("campaigns")
    starts = hits.groupBy("customer_id", utc_date("event_time").alias("date")).agg(F.min("event_time").alias("event_time"), campaigns)
    bought = distinct_events(purchases(events)).select("customer_id", "event_time", F.unix_millis("event_time").alias("bought_at"))
    line = starts.unionByName(bought, allowMissingColumns=True).withColumns({"sale": F.col("bought_at").isNotNull().cast("int"), "start": F.col("bought_at").isNull().cast("int")})
    # At one instant a start comes before the purchases, whichever way the time line is read.
    line = with_running(line, "customer_id", "event_time", ["sale"], {"earlier": ("sum", "sale")})
    line = with_running(line, "customer_id", "event_time", ["start"], {"next_sale": ("min", "bought_at")}, descending=True)
    return line.where("start = 1").select(
        "customer_id", F.col("event_time").alias("start"), "campaigns", month_start_date("event_time").alias("month"),
        threshold_ladder("earlier", HABIT_STEPS, 0).alias("habit"),
        F.coalesce(F.col("next_sale") - F.unix_millis("event_time") <= days * MS_PER_DAY, F.lit(False)).alias("succeeds"),
    )


def campaign_uplift(hits: DataFrame, events: DataFrame) -> DataFrame:
    """How much more often a campaign's visitors buy than similar visitors who came without any campaign.

    Visitors are similar if they came in the same month and had bought about
    as often.  ``expected_rate`` is what the similar ones reach; visits without
    any similar one are not ``compared``.
    """
    came = arrivals(hits, events)
    alike = ["month", "habit"]
    organic = came.where(F.size("campaigns") == 0).groupBy(*alike).agg(F.avg(F.col("succeeds").cast("double")).alias("share"))
    classes = came.select(F.explode("campaigns").alias("campaign_id"), *alike, "succeeds").groupBy("campaign_id", *alike).agg(
        F.count("*").alias("n"), F.count_if("succeeds").alias("sales")
    )
    found = classes.join(organic, alike, "left").withColumn("known", F.when(F.col("share").isNotNull(), F.col("n")).otherwise(0))
    totals = found.groupBy("campaign_id").agg(
        F.sum("n").alias("arrivals"), F.sum("known").alias("compared"),
        safe_divide(F.sum(F.when(F.col("known") > 0, F.col("sales"))), F.sum("known")).alias("purchase_rate"),
        safe_divide(F.sum(F.col("share") * F.col("n")), F.sum("known")).alias("expected_rate"),
    )
    return totals.withColumn("uplift", F.col("purchase_rate") - F.col("expected_rate"))
