"""Demand forecasts, product recommendations and payload fields on hand-made rows."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F
from bouquet.plans.demand import item_demand_forecast
from bouquet.plans.recommendations import product_recommendations

AS_OF = dt.date(2025, 3, 3)


def orders(spark, amounts):
    """One order for each (day, flowers); vases sell for half as much, chocolates never."""
    rows = [(n, dt.datetime.combine(day, dt.time(12), dt.timezone.utc), float(value), value / 2) for n, (day, value) in enumerate(amounts)]
    table = spark.createDataFrame(rows, "order_id long, order_time timestamp, flowers double, vases double")
    return table.select("order_id", "order_time", *(F.col(c).cast("decimal(18,2)").alias(f"{c}_amount") for c in ("flowers",)),
                        F.col("vases").cast("decimal(18,2)").alias("vase_amount"), F.lit(None).cast("decimal(18,2)").alias("chocolate_amount"))


def forecast(spark, amounts):
    rows = item_demand_forecast(orders(spark, amounts), AS_OF).collect()
    assert len(rows) == 270
    return {(r.forecast_date, r.item_group): r.forecast for r in rows}


def days(first, last):
    return [first + dt.timedelta(days=n) for n in range((last - first).days)]


def test_a_steady_week_goes_on(spark):
    by_weekday = [10, 20, 30, 40, 50, 80, 5]
    past = [(day, by_weekday[day.weekday()]) for day in days(dt.date(2022, 6, 1), AS_OF)]
    later = [(AS_OF, 99_999), (AS_OF + dt.timedelta(days=9), 99_999)]
    found = forecast(spark, [*past, *past[:50], *later])  # the first 50 ids are other orders on the same days, years ago
    for (day, group), value in found.items():
        expected = by_weekday[day.weekday()] * {"flowers": 1, "vases": 0.5, "chocolates": 0}[group]
        assert value == pytest.approx(expected)


def test_growth_and_peaks_are_followed_and_single_large_orders_are_not(spark):
    peak = dt.date(2024, 5, 10)
    busy = {peak + dt.timedelta(days=n - 364 * year) for n in range(-3, 4) for year in (0, 1)}
    level = lambda day: 100 if day < dt.date(2024, 3, 4) else 200
    past = [(day, level(day) * (5 if day in busy else 1)) for day in days(dt.date(2022, 6, 1), AS_OF)]
    found = forecast(spark, [*past, (dt.date(2024, 4, 9), 50_000)])
    usual = found[dt.date(2025, 4, 3), "flowers"]
    assert 200 < usual < 400  # grew from 100 to 200 within the year
    assert found[peak + dt.timedelta(days=364), "flowers"] > 1.4 * usual
    assert found[dt.date(2025, 4, 8), "flowers"] < 4 * usual


def test_short_and_missing_histories(spark):
    recent = [(day, 30) for day in days(AS_OF - dt.timedelta(days=40), AS_OF)]
    assert {v for (_, group), v in forecast(spark, recent).items() if group == "flowers"} == {30.0}
    assert set(forecast(spark, [(AS_OF, 5)]).values()) == {0.0}


def test_customers_get_what_similar_customers_like(spark):
    """Made-up customers of two tastes; the last of each has not met one of the categories that the others like."""
    rng, rows = random.Random(2), []
    tastes = [["roses", "tulips", "lilies"], ["cacti", "succulents", "ferns"]]
    event = lambda customer, category, sku, name="view_product": (len(rows), customer, dt.datetime(2025, 3, 1), name, json.dumps({"category": category, "sku": sku}))
    for customer in range(60):
        for category in tastes[customer % 2]:
            for _ in range(3):
                rows.append(event(customer, category, f"{category}-{rng.randint(1, 4)}"))
    for customer, taste in ((100, tastes[0]), (101, tastes[1])):
        for category in taste[:2]:
            for n in (1, 2, 3):
                rows.append(event(customer, category, f"{category}-{n}"))
    rows.append((len(rows), 200, dt.datetime(2025, 3, 1), "page_hit", None))
    rows.append((len(rows), 201, dt.datetime(2025, 3, 1), "add_to_cart", '{"category": "ro'))
    rows.append(event(100, "later", "later-1")[:2] + (dt.datetime(2025, 4, 1), "add_to_cart", '{"category": "later", "sku": "later-1"}'))
    events = spark.createDataFrame(rows, "event_id long, customer_id long, event_time timestamp, event_name string, additional_details string")
    found = product_recommendations(events, AS_OF).collect()
    assert {r.customer_id for r in found} == {*range(60), 100, 101, 200, 201}
    chosen = lambda customer: {r.category for r in found if r.customer_id == customer}
    assert chosen(100) == set(tastes[0])
    assert chosen(101) == set(tastes[1])
    assert all(r.sku.startswith(r.category) for r in found)
    assert all(r.sku.endswith("-4") for r in found if r.customer_id in (100, 101) and r.category in ("roses", "tulips", "cacti", "succulents"))
    assert all(r.score is None for r in found if r.customer_id >= 200)
    assert all(sorted(r.rank for r in found if r.customer_id == c) == [1, 2, 3] for c in (3, 100, 200))
    assert product_recommendations(events.where("event_name = 'page_hit'"), AS_OF).count() == 0
