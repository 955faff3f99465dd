"""Daily demand of flowers, vases and chocolates in the coming weeks.

Demand follows the week and the year: each future day is forecast from the
same weekday one and two years earlier (364 and 728 days) and the weeks next
to it, scaled by how demand has grown since.  The result lies halfway between
the mean of these days, which follows the holiday peaks, and their median,
which ignores odd days.  Days far above all others, as single very large
orders make them, are capped first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bouquet.functions.columns import day_index, utc_date
from bouquet.functions.dates import date_spine

GROUPS = {"flowers": "flowers_amount", "vases": "vase_amount", "chocolates": "chocolate_amount"}
HORIZON_DAYS = 90
YEAR_DAYS = 364  # whole weeks
#: Weight of the same week, the weeks next to it, and those after them; and of each further year back.
WEEK_WEIGHTS, YEAR_WEIGHT, YEARS = (1.0, 0.35, 0.2), 0.7, 2
#: Growth compares the last days with those a year earlier, is kept within bounds and not followed all the way.
GROWTH_DAYS, GROWTH_BOUNDS, GROWTH_POWER = 84, (0.25, 4.0), 0.7
#: Days above this quantile count only as much as it does.
LARGE_DAY = 0.99


def daily_demand(orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Demand per UTC day and item group before ``as_of``, from the first order on, days without orders included."""
    past = orders.where(day_index("order_time") < (as_of - dt.date(1970, 1, 1)).days).dropDuplicates(["order_id"])
    sums = past.groupBy(utc_date("order_time").alias("day")).agg(*(F.sum(column).alias(group) for group, column in GROUPS.items())).checkpoint()
    first = sums.agg(F.min("day")).first()[0] or as_of
    every = date_spine(orders.sparkSession, first, as_of - dt.timedelta(days=1)).withColumnRenamed("date_day", "day")
    filled = every.join(sums, "day", "left")
    by_group = F.explode(F.array(*(F.struct(F.lit(g).alias("item_group"), F.coalesce(g, F.lit(0)).cast("double").alias("demand")) for g in GROUPS)))
    return filled.select("day", by_group.alias("own")).select("day", "own.item_group", "own.demand")


def without_outliers(history: DataFrame) -> DataFrame:
    """``history`` with the demand of very large days capped per item group."""
    cap = F.percentile(F.when(F.col("demand") > 0, F.col("demand")), F.lit(LARGE_DAY)).over(Window.partitionBy("item_group"))
    return history.withColumn("demand", F.coalesce(F.least("demand", cap), F.lit(0.0)))


def demand_growth(history: DataFrame, as_of: dt.date) -> DataFrame:
    """By how much each item group has grown within a year: item_group, growth (1 where history is too short)."""
    age = F.date_diff(F.lit(as_of), "day")
    sums = history.groupBy("item_group").agg(
        F.sum(F.when(age <= GROWTH_DAYS, F.col("demand"))).alias("recent"),
        F.sum(F.when((age > YEAR_DAYS) & (age <= YEAR_DAYS + GROWTH_DAYS), F.col("demand"))).alias("earlier"),
        F.max(age).alias("days"),
    )
    ratio = F.greatest(F.lit(GROWTH_BOUNDS[0]), F.least(F.lit(GROWTH_BOUNDS[1]), F.try_divide("recent", "earlier")))
    known = (F.col("days") >= YEAR_DAYS + GROWTH_DAYS) & (F.col("earlier") > 0)
    return sums.select("item_group", F.when(known, F.pow(ratio, F.lit(GROWTH_POWER))).otherwise(1.0).alias("growth"))


def item_demand_forecast(orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Expected demand of each item group on ``as_of`` and the 89 days after it: forecast_date, item_group, forecast.

    Only orders before ``as_of`` are looked at, each order id once.  With less
    than a year of history a day is forecast by the mean of its weekday over
    the last eight weeks, without any history as 0.  After the daily sums all
    tables are as small as the calendar.
    """
    spark = orders.sparkSession
    history = without_outliers(daily_demand(orders, as_of)).checkpoint()
    days = date_spine(spark, as_of, as_of + dt.timedelta(days=HORIZON_DAYS - 1)).select(
        F.col("date_day").alias("forecast_date"), F.explode(F.array(*map(F.lit, GROUPS))).alias("item_group")
    )
    lags = [
        (YEAR_DAYS * year + 7 * week, year, WEEK_WEIGHTS[abs(week)] * YEAR_WEIGHT ** (year - 1))
        for year in range(1, YEARS + 1) for week in range(1 - len(WEEK_WEIGHTS), len(WEEK_WEIGHTS))
    ]
    like = F.explode(F.array(*(F.struct(F.lit(lag).alias("lag"), F.lit(year).alias("year"), F.lit(weight).alias("weight")) for lag, year, weight in lags)))
    models = days.select("*", like.alias("like")).select("*", "like.*", F.date_sub("forecast_date", F.col("like.lag")).alias("day"))
    models = models.join(history, ["day", "item_group"]).join(F.broadcast(demand_growth(history, as_of)), "item_group")
    models = models.withColumn("scaled", F.col("demand") * F.pow("growth", "year"))
    each = Window.partitionBy("forecast_date", "item_group")
    below = F.sum("weight").over(each.orderBy("scaled", "lag").rowsBetween(Window.unboundedPreceding, 0))
    models = models.withColumn("upper_half", below >= F.sum("weight").over(each) / 2)
    seasonal = models.groupBy("forecast_date", "item_group").agg(
        ((F.sum(F.col("scaled") * F.col("weight")) / F.sum("weight") + F.min(F.when(F.col("upper_half"), F.col("scaled")))) / 2).alias("seasonal")
    )
    weekday = history.where(F.date_diff(F.lit(as_of), "day") <= 56).groupBy("item_group", F.weekday("day").alias("weekday")).agg(F.avg("demand").alias("recent"))
    found = days.withColumn("weekday", F.weekday("forecast_date")).join(seasonal, ["forecast_date", "item_group"], "left").join(weekday, ["item_group", "weekday"], "left")
    return found.select("forecast_date", "item_group", F.greatest(F.coalesce("seasonal", "recent", F.lit(0.0)), F.lit(0.0)).alias("forecast"))
