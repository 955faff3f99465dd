"""What to show a customer next, learned from what all customers look at, wish for and put in the cart.

Most single products are seen a few times only, so tastes are learned on
their categories: a matrix of customers and categories, filled with how much
interest each customer showed, is factorised by alternating least squares.
For each category that suits a customer, the product in demand there that
they have not met yet is recommended.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.fpm import FPGrowth
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bouquet.functions.columns import day_index
from bouquet.functions.payload import text_field
from bouquet.operators.ranking import with_global_position
from bouquet.plans.customers import sessionize

#: How much interest an event shows.
INTEREST = {"view_product": 1.0, "wishlist_add": 2.0, "add_to_cart": 3.0}
#: Interest loses half its weight in this many days.
HALF_LIFE_DAYS = 90
#: Products of a category that may be recommended.
SHELF = 10


def product_interest(events: DataFrame, as_of: dt.date) -> DataFrame:
    """Interest per customer, category and sku up to ``as_of``, older events counting less.

    Each event id counts once.  Events whose payload has no category, or is
    cut off, say nothing; a missing sku leaves sku NULL.
    """
    last_day = (as_of - dt.date(1970, 1, 1)).days
    age = F.lit(last_day) - day_index("event_time")
    shown = F.lit(0.0)
    for name, weight in INTEREST.items():
        shown = F.when(F.col("event_name") == name, weight).otherwise(shown)
    seen = events.where(F.col("event_name").isin(*INTEREST) & (age >= 0)).dropDuplicates(["event_id"])
    return (
        seen.select(
            "customer_id",
            text_field("additional_details", "category").alias("category"),
            text_field("additional_details", "sku").alias("sku"),
            (shown * F.pow(F.lit(0.5), age / HALF_LIFE_DAYS)).alias("interest"),
        )
        .where("category is not null")
        .groupBy("customer_id", "category", "sku")
        .agg(F.sum("interest").alias("interest"))
    )


def _numbered(rows: DataFrame, column: str, number: str) -> DataFrame:
    """The distinct values of a column with numbers from 0 on, as the factorisation needs small ones."""
    values = rows.select(column).distinct()
    return with_global_position(values, [F.col(column)], position=number, total="_n").select(column, F.col(number).cast("int"))


def category_tastes(interest: DataFrame, k: int, factors: int = 8, seed: int = 7) -> DataFrame:
    """The ``k`` categories that suit each customer of ``interest`` best: customer_id, category, score."""
    people, kinds = _numbered(interest, "customer_id", "person"), _numbered(interest, "category", "kind")
    ratings = interest.groupBy("customer_id", "category").agg(F.log1p(F.sum("interest")).cast("float").alias("rating"))
    ratings = ratings.join(people, "customer_id").join(kinds, "category").select("person", "kind", "rating")
    als = ALS(
        rank=factors, maxIter=10, regParam=0.05, implicitPrefs=True, alpha=10.0, seed=seed,
        userCol="person", itemCol="kind", ratingCol="rating",
    )
    best = als.fit(ratings).recommendForAllUsers(k).select("person", F.inline("recommendations"))
    return best.join(people, "person").join(kinds, "kind").select("customer_id", "category", F.col("rating").cast("double").alias("score"))


def _by(*order: Column, per: str | list[str]) -> Column:
    return F.row_number().over(Window.partitionBy(per).orderBy(*order))


def product_recommendations(events: DataFrame, as_of: dt.date, k: int = 3) -> DataFrame:
    """Up to ``k`` products for each customer seen up to ``as_of``: customer_id, rank, category, sku, score.

    A customer gets one product for each of their best categories: the one in
    most demand that they have not shown interest in, or the top one if they
    know them all.  ``score`` orders a customer's categories; about 1 is a
    sure taste.  Customers who never showed interest in a product get the
    categories in most demand, with a NULL score.  Without any interest at
    all the result is empty.
    """
    interest = product_interest(events, as_of).checkpoint()
    if interest.isEmpty():
        return events.select("customer_id", F.lit(0).alias("rank"), F.lit("").alias("category"), F.lit("").alias("sku"), F.lit(0.0).alias("score")).limit(0)
    demand = interest.groupBy("category").agg(F.sum("interest").alias("demand"))
    popular = [row.category for row in demand.orderBy(F.desc("demand"), "category").limit(k).collect()]
    tastes = category_tastes(interest, k).withColumn("rank", _by(F.desc("score"), F.col("category"), per="customer_id"))

    last_day = (as_of - dt.date(1970, 1, 1)).days
    others = events.where(day_index("event_time") <= last_day).select("customer_id").distinct().join(interest.select("customer_id").distinct(), "customer_id", "left_anti")
    others = others.select("customer_id", F.posexplode(F.array(*map(F.lit, popular))).alias("place", "category"), F.lit(None).cast("double").alias("score"))
    wanted = tastes.unionByName(others.select("customer_id", "category", "score", (F.col("place") + 1).alias("rank")))

    products = interest.where("sku is not null").groupBy("category", "sku").agg(F.sum("interest").alias("demand"))
    shelf = products.withColumn("place", _by(F.desc("demand"), F.col("sku"), per="category")).where(F.col("place") <= SHELF).drop("demand")
    known = interest.select("customer_id", "sku").where("sku is not null").distinct().withColumn("known", F.lit(True))
    choice = wanted.join(shelf, "category", "left").join(known, ["customer_id", "sku"], "left")
    best = F.min(F.struct(F.coalesce("known", F.lit(False)).alias("known"), "place", "sku"))
    return choice.groupBy("customer_id", "rank", "category", "score").agg(best["sku"].alias("sku")).select("customer_id", "rank", "category", "sku", "score")


def products_seen_together(events: DataFrame, item_field: str = "category", min_support: float = 0.001) -> DataFrame:
    """All groups of two or more products that customers view, wish for or put in the cart during the same visit.

    ``item_field`` is the payload field that names a product: ``category``, or
    ``sku`` for single ones.  ``support`` is the share of visits with any
    product that hold all of a group, at least ``min_support``; ``lift`` is how
    much larger that is than if the products were chosen independently.
    """
    named = F.when(F.col("event_name").isin(*INTEREST), text_field("additional_details", item_field))
    seen = sessionize(events.withColumn("item", named), carry=["item"]).where("item is not null")
    visits = seen.select("customer_id", "session_no", "item").distinct().groupBy("customer_id", "session_no").agg(F.collect_list("item").alias("items")).select("items").checkpoint()
    total = max(1, visits.count())
    groups = FPGrowth(itemsCol="items", minSupport=min_support).fit(visits).freqItemsets.select(F.array_sort("items").alias("items"), "freq").checkpoint()
    single = groups.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), (F.col("freq") / total).alias("own"))
    each = groups.where(F.size("items") > 1).select("items", "freq", F.explode("items").alias("item")).join(single, "item")
    found = each.groupBy("items", "freq").agg(F.product("own").alias("independent")).withColumn("support", F.col("freq") / total)
    return found.where(F.col("support") >= min_support).select(
        F.array_join("items", "|").alias("items"), F.size("items").cast("long").alias("item_count"), F.col("freq").alias("visits"), "support", (F.col("support") / F.col("independent")).alias("lift")
    )
