"""A hand-made shop: a few rows per raw table, chosen for edge cases.

Times are UTC in 2024.  The rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from bouquet.sources.raw import RAW_SCHEMAS


def ms(month: int, day: int, hour: int = 0, minute: int = 0) -> int:
    t = dt.datetime(2024, month, day, hour, minute, tzinfo=dt.timezone.utc)
    return int(t.timestamp() * 1000)


def D(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


WEBSITE_EVENTS = [
    (1, 1, ms(1, 1, 10), "page_hit", None, None, "Web", 1),
    (2, 1, ms(1, 1, 23, 59), "page_hit", None, None, "Web", 1),
    (3, 1, ms(1, 2, 0, 1), "purchase", D(50), None, "Web", None),
    (4, 1, ms(1, 10, 12), "page_hit", None, None, "Web", 2),
    (5, 1, ms(1, 10, 12), "purchase", D(20), None, "Web", None),
    (6, 2, ms(1, 7, 9), "page_hit", None, None, "iOS", 99),
    (7, None, ms(1, 7, 9), "page_hit", None, None, "iOS", 1),
    (8, 2, 0, "purchase", D(5), None, "iOS", None),
]

CAMPAIGN_EVENTS = [
    (901, 1, "spring", "emails", ms(1, 1), D(10)),
    (902, 1, "spring", "emails", ms(1, 2), D(30)),
    (903, 2, "promo", "ads", ms(1, 1), D(0)),
]

ORDERS = [
    (1, 1, ms(1, 2), D(50), D(30), D(15), D(5), 1, "Web"),
    (2, 1, ms(1, 10), D(20), D(20), None, D(0), 2, "Web"),
    (3, 2, ms(3, 5), D(75), D(75), D(0), D(0), 3, "Web"),
    (4, 2, ms(3, 6), None, D(9), D(0), D(0), 4, "Web"),
]

CUSTOMERS = [
    (1, "Ann", "Lee", "a@example.com", None, 1),
    (2, "Bo", None, None, None, 9),
    (3, "Cy", "Ng", None, None, None),
]

ADDRESSES = [(1, "1 Main St", "OR", "Salem")]

TABLES = {
    "raw_website_events": WEBSITE_EVENTS,
    "raw_marketing_campaign_events": CAMPAIGN_EVENTS,
    "raw_flower_orders": ORDERS,
    "raw_customers": CUSTOMERS,
    "raw_addresses": ADDRESSES,
}


def write_tables(spark, folder: str, tables: dict = TABLES) -> str:
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
