"""Campaign journeys, pay-back and fatigue on a few hand-made hits and purchases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from bouquet.plans.journeys import campaign_fatigue, campaign_journey_paths, campaign_payback

START = dt.datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def shop(spark):
    """(customer, minute, campaign or amount paid); a made-up account 9 has many hits and never buys."""
    hits = [(1, 0, 7), (1, 5, 7), (1, 10, 8), (1, 20, 7), (2, 0, 7), (2, 3, 8), (2, 9, 8), (3, 0, 7), (3, 1, 8), (4, 50, 8), (5, 0, 6)]
    hits += [(9, n, 7 + n % 2) for n in range(500)]
    sales = [(1, 10, 30), (1, 25, 10), (2, 4000, 20), (4, 40, 99), (1, 25, 1)]
    at = lambda minute: START + dt.timedelta(minutes=minute)
    events = [(n, c, at(m), "page_hit", None, "Web") for n, (c, m, _) in enumerate(hits)]
    events += [(1000 + n, c, at(m), "purchase", Decimal(value), "Web") for n, (c, m, value) in enumerate(sales)]
    schema = "event_id long, customer_id long, event_time timestamp, event_name string, event_value decimal(18,2), platform string"
    labelled = [(n, c, at(m), campaign, label) for n, (c, m, campaign) in enumerate(hits) for label in ("old", "new")]
    return spark.createDataFrame(labelled, "order_id long, customer_id long, event_time timestamp, campaign_id long, campaign_name string"), spark.createDataFrame(events + events[:3], schema)


def test_paths(shop):
    rows = {r.path: r[1:] for r in campaign_journey_paths(*shop).collect()}
    # customer 3 has an open journey 7>8; customer 4 bought before any touch
    assert rows == {"7>8": (2, 3, 2, 66.67, 1), "7": (1, 1, 1, 100.0, 2)}


def test_payback(spark, shop):
    ads = spark.createDataFrame([(7, Decimal(35)), (7, Decimal(15)), (7, None), (8, Decimal(5)), (5, Decimal(1)), (6, None)], "campaign_id long, cost decimal(18,2)")
    rows = {r.campaign_id: r[1:] for r in campaign_payback(*shop, ads).collect()}
    assert rows == {
        7: (4, Decimal(50), 12.5, Decimal(61), 2),  # 41 on the first day, 20 more on the third
        8: (1, Decimal(5), 5.0, Decimal(0), None),  # what customer 4 bought came before the hit
        5: (0, Decimal(1), None, Decimal(0), None),
        6: (1, None, None, Decimal(0), None),
    }


def test_fatigue(shop):
    rows = {(r.campaign_id, r.earlier_hits): r[2:] for r in campaign_fatigue(*shop).collect()}
    assert rows[7, 0] == (4, 1, 25.0)  # customers 1, 2, 3 and 9; only 1 buys in the same visit
    assert rows[7, 1] == (2, 1, 50.0)
    assert rows[8, 0] == (5, 1, 20.0)
    assert rows[7, 249] == (1, 0, 0.0)
    assert (6, 1) not in rows


def test_fatigue_with_repeated_rows_null_customers_and_no_rows(shop):
    hits, events = shop
    expected = sorted(campaign_fatigue(hits, events).collect())
    nobody = events.limit(1).selectExpr("-event_id - 1 event_id", "cast(null as long) customer_id", "event_time", "'purchase' event_name", "event_value", "platform")
    assert sorted(campaign_fatigue(hits.union(hits), events.union(events).union(nobody)).collect()) == expected
    assert campaign_fatigue(hits.limit(0), events.limit(0)).collect() == []
    assert {r.converting_hits for r in campaign_fatigue(hits, events.limit(0)).collect()} == {0}
