"""Carts, funnels and coupons of hand-made visits, regional sales, and file order.

All rows here are made up for the tests.
"""

from __future__ import annotations

from pathlib import Path

from bouquet.operators.sinks import AppendStore
from bouquet.plans import customers, incremental, staging, trends
from bouquet.sources.raw import RAW_SCHEMAS, read_raw
from fixture_tables import D, ms


def visits(spark, *visits_of_customers):
    """One visit per customer; each event is (name, value, campaign), a minute apart."""
    rows = [
        (100 * customer + minute, customer, ms(5, 1, 10, minute), name, D(value), None, "Web", campaign)
        for customer, visit in enumerate(visits_of_customers)
        for minute, (name, value, campaign) in enumerate(visit)
    ]
    return staging.stg_website_events(spark.createDataFrame(rows, RAW_SCHEMAS["raw_website_events"]))


def test_cart_left_after_removals_and_purchases(spark):
    add, other, remove, buy = ("add_to_cart", 10, None), ("add_to_cart", 7, None), ("remove_from_cart", 10, None), ("purchase", 10, None)
    events = visits(spark, [add, other, remove], [add, remove], [add, buy], [add, buy, other], [buy])
    row = customers.cart_abandonment(events).collect()[0]
    assert (row["cart_sessions"], row["abandoned_sessions"], row["abandoned_cart_value"]) == (4, 2, D(14))


def test_funnel_counts_a_step_only_after_the_one_before(spark):
    view, add, checkout, buy = ((name, None, None) for name in customers.FUNNEL_STEPS)
    row = customers.checkout_funnel(visits(spark, [view, add, checkout, buy], [view, buy], [add, checkout], [view, add])).collect()[0]
    assert [row[f"{step}_sessions"] for step in customers.FUNNEL_STEPS] == [3, 2, 1, 1]


def test_coupon_visits_next_to_plain_ones(spark):
    coupon, buy, hit = ("apply_coupon", None, None), ("purchase", 5, None), ("page_hit", None, 1)
    events = visits(spark, [hit, coupon, buy], [hit, buy, coupon], [hit], [coupon])
    ads = spark.createDataFrame([(1, 1, "spring", "emails", 0, None)], RAW_SCHEMAS["raw_marketing_campaign_events"])
    got = {r["campaign_id"]: tuple(r)[2:] for r in customers.coupon_conversion(events, staging.stg_website_hits(events, ads)).collect()}
    assert got == {1: (2, 2, D(10), 100.0, 1, 0, D(0), 0.0), -1: (1, 0, D(0), 0.0, 0, 0, D(0), None)}


def test_regional_sales_fold_states_and_keep_unknown_ones(spark):
    rows = [(n, customer, ms(6, n), D(value), None, None, None, None, "Web") for n, customer, value in [(1, 1, 10), (2, 1, 20), (3, 2, 30), (4, 3, 40)]]
    orders = staging.stg_flower_orders(spark.createDataFrame([*rows, rows[0]], RAW_SCHEMAS["raw_flower_orders"]))
    people = spark.createDataFrame([(1, "A", "B", None, None, 1), (2, "C", "D", None, None, 2)], RAW_SCHEMAS["raw_customers"])
    homes = spark.createDataFrame([(1, "", "ca", ""), (2, "", " CA\t", "")], RAW_SCHEMAS["raw_addresses"])
    got = {r["state"]: tuple(r)[2:] for r in trends.regional_sales_monthly(orders, people, homes).collect()}
    assert got == {"CA": (3, 2, D(60), 0.6), None: (1, 1, D(40), 0.4)}


def test_hits_of_one_key_spread_over_tasks(spark):
    events = visits(spark, *[[("page_hit", None, None)]] * 300)
    ads = spark.createDataFrame([(1, 1, "spring", "emails", 0, None)], RAW_SCHEMAS["raw_marketing_campaign_events"])
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        sizes = staging.labelled_hits(events, ads).rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(sizes) == 300 and max(sizes) < 150


def test_order_in_the_later_file_wins_though_larger_files_are_read_first(spark, scratch):
    row = lambda order, value: (order, 1, ms(6, 1), D(value), None, None, None, None, "Web")
    folder = Path(scratch, "raw_flower_orders.parquet")
    for name, rows in {"1": [row(n, 1) for n in range(5000)], "2": [row(7, 2)]}.items():
        spark.createDataFrame(rows, RAW_SCHEMAS["raw_flower_orders"]).coalesce(1).write.parquet(f"{scratch}/{name}")
        folder.mkdir(exist_ok=True)
        next(Path(scratch, name).glob("*.parquet")).rename(folder / f"{name}.parquet")
    merged = incremental.merge_orders(None, read_raw(spark, scratch, "raw_flower_orders"), incremental.file_order())
    assert merged.where("order_id = 7").first()["order_value"] == D(2)


def test_loaded_files_are_not_read_again(spark, scratch):
    event = lambda n: (n, 1, ms(5, 1), "page_hit", None, None, "Web", None)
    store = AppendStore(spark, f"{scratch}/events")
    for n in (1, 2):
        spark.createDataFrame([event(n)], RAW_SCHEMAS["raw_website_events"]).coalesce(1).write.parquet(f"{scratch}/new files/{n}")
        assert incremental.append_new_event_files(spark, f"{scratch}/new files/*", store).count() == n
        for file in Path(scratch, "new files", str(n)).glob("*.parquet"):
            file.write_bytes(b"deliberately unreadable")
