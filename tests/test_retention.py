"""Erasing inactive accounts: what goes, what stays, and that figures don't change."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from bouquet import jobs
from bouquet.operators import sinks
from bouquet.plans import retention
from bouquet.session import checkpoint_dir
from bouquet.sources.raw import CAMPAIGN_EVENTS, read_raw
from compare import compare_rows
from conftest import data_dir
from fixture_tables import TABLES, D, ms, write_tables

#: Made-up accounts: 1 and 2 are active, 3 shares an address with 1, 4 was last seen on the day before.
ACCOUNTS = {
    "raw_customers": [(k, f"name{k}", None, f"{k}@example.com", None, {1: 1, 2: 2, 3: 1, 4: 4}[k]) for k in range(1, 5)],
    "raw_addresses": [(k, f"{k} Main St", "OR", "Salem") for k in (1, 2, 4, 5)],
    "raw_website_events": [
        (1, 1, ms(3, 1), "page_hit", None, "{}", "Web", 1),
        (2, 4, ms(2, 29, 23, 59), "purchase", D(9), "{}", "Web", None),
        (2, 4, ms(2, 29, 23, 59), "purchase", D(9), "{}", "Web", None),
        (3, 3, None, "page_hit", None, "{}", "Web", None),
        (4, None, ms(3, 2), "page_hit", None, "{}", "Web", None),
        (5, -7, ms(3, 2), "page_hit", None, "{}", "Web", None),
    ],
    "raw_flower_orders": [(1, 2, ms(3, 31, 23, 59), D(5), D(5), None, None, None, "Web"), (2, 4, ms(1, 1), D(5), D(5), None, None, None, None)],
}
SPAN = {"keep_from": dt.date(2024, 3, 1), "as_of": dt.date(2024, 3, 31)}


def test_only_inactive_accounts_are_erased(spark, scratch):
    base, out = write_tables(spark, f"{scratch}/shop", TABLES | ACCOUNTS), f"{scratch}/out"
    report = jobs.forget_inactive_customers(spark, base, store_root=out, **SPAN)
    assert {tuple(r) for r in report.collect()} == {
        ("raw_customers", 4, 2, 0), ("raw_addresses", 4, 1, 0), ("raw_website_events", 6, 0, 3), ("raw_flower_orders", 2, 0, 1)
    }
    copies = {name: df.collect() for name, df in retention.published_tables(spark, out).items()}
    assert {r.id for r in copies["raw_customers"]} == {1, 2}
    assert {r.address_id for r in copies["raw_addresses"]} == {1, 2, 5}
    owner = {(r.event_id, r.customer_id, r.additional_details) for r in copies["raw_website_events"]}
    new = {event: customer for event, customer, details in owner if details is None}
    assert set(new) == {2, 3} and new[2] != new[3] and max(new.values()) < -7
    assert owner - {(event, customer, None) for event, customer in new.items()} == {(1, 1, "{}"), (4, None, "{}"), (5, -7, "{}")}
    assert {r.customer_id for r in copies["raw_flower_orders"]} == {2, new[2]}
    assert not [name for name in os.listdir(checkpoint_dir(spark).removeprefix("file:")) if name.startswith("pseudonyms")]


def test_nothing_is_published_when_a_copy_fails(spark, scratch, monkeypatch):
    base, out = write_tables(spark, f"{scratch}/shop", TABLES | ACCOUNTS), f"{scratch}/out"
    monkeypatch.setattr(retention, "_renamed", lambda rows, ids, *erased: rows)
    with pytest.raises(RuntimeError, match="erased accounts are left"):
        jobs.forget_inactive_customers(spark, base, store_root=out, **SPAN)
    assert retention.published_tables(spark, out) == {}


def test_a_folder_that_exists_is_never_removed(spark, scratch):
    with pytest.raises(FileExistsError), sinks.removed_after_use(spark, scratch):
        pass
    assert os.path.isdir(scratch)


def test_figures_stay_the_same(spark, scratch):
    base, out = os.path.join(data_dir(), "sf0.001"), f"{scratch}/out"
    report = {r.table_name: r for r in jobs.forget_inactive_customers(spark, base, store_root=out).collect()}
    assert report["raw_customers"].deleted_rows and report["raw_website_events"].anonymised_rows
    for name, rows in retention.published_tables(spark, out).items():
        rows.write.parquet(f"{scratch}/after/{name}.parquet")
    read_raw(spark, base, CAMPAIGN_EVENTS).write.parquet(f"{scratch}/after/{CAMPAIGN_EVENTS}.parquet")
    for job in (jobs.monthly_revenue_trends, jobs.rolling_metrics, jobs.campaign_comparison):
        before, after = ([tuple(r) for r in job(spark, folder).collect()] for folder in (base, f"{scratch}/after"))
        assert not compare_rows(after, before, job(spark, base).columns), job.__name__
