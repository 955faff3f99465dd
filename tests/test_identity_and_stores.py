"""Identity clusters against union-find, and the stored-table operations."""

from __future__ import annotations

import os
from decimal import Decimal

from pyspark.sql import functions as F

from bouquet import jobs
from bouquet.operators.sinks import AppendStore, TableStore
from bouquet.plans import customers, incremental
from bouquet.sources.raw import RAW_SCHEMAS
from conftest import data_dir


def union_find_clusters(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    seen = {}
    for cid, email, address in rows:
        keys = []
        if email is not None and email.strip().lower() != "":
            keys.append(("e", email.strip().lower()))
        if address is not None:
            keys.append(("a", address))
        for k in keys:
            if k in seen:
                union(seen[k], cid)
            else:
                seen[k] = cid
    roots = {cid: find(cid) for cid in parent}
    members = {}
    for cid, root in roots.items():
        members.setdefault(root, []).append(cid)
    return {cid: (min(members[root]), len(members[root])) for cid, root in roots.items()}


def test_identity_clusters_match_union_find(spark):
    # made-up accounts: a chain linked alternately by email and address
    extra = [
        (900001, "a", None, " X@Shop.test ", None, 70001),
        (900002, "b", None, "x@shop.test", None, 70002),
        (900003, "c", None, "other@shop.test", None, 70002),
        (900004, "d", None, "  ", None, None),
        (900005, "e", None, "OTHER@shop.test ", None, None),
    ]
    base = spark.read.schema(RAW_SCHEMAS["raw_customers"]).parquet(os.path.join(data_dir(), "odd", "raw_customers.parquet"))
    table = base.unionByName(spark.createDataFrame(extra, "id long, first_name string, last_name string, email string, gender string, address_id long"))
    got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"]) for r in customers.customer_identity_clusters(table).collect()}
    want = union_find_clusters([(r["id"], r["email"], r["address_id"]) for r in table.collect()])
    assert got == want
    assert got[900003] == (900001, 4)


def test_upsert_twice_changes_nothing(spark):
    prev = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    upd = spark.createDataFrame([(2, "B"), (3, "C")], "k long, v string")
    once = customers.upsert(prev, upd, "k")
    twice = customers.upsert(once, upd, "k")
    assert sorted(once.collect()) == sorted(twice.collect()) == [(1, "a"), (2, "B"), (3, "C")]


def test_table_store_keeps_last_committed_version(spark, scratch):
    store = TableStore(spark, f"{scratch}/t")
    assert store.read() is None
    store.write(spark.range(3))
    store.write(spark.range(5))
    assert store.read().count() == 5
    # a folder without a commit marker, as a stopped write leaves, is ignored
    os.makedirs(f"{scratch}/t/v999999999999999-stopped")
    assert store.read().count() == 5


def test_append_is_safe_to_rerun(spark, scratch):
    source = os.path.join(data_dir(), "sf0.001", "raw_website_events.parquet")
    store = AppendStore(spark, f"{scratch}/events")
    first = incremental.append_new_event_files(spark, source, store).count()
    again = incremental.append_new_event_files(spark, source, store).count()
    distinct_valid = jobs.stg_website_events(spark, os.path.join(data_dir(), "sf0.001")).dropDuplicates(["event_id"]).count()
    assert first == again == distinct_valid


def test_merge_keeps_last_row_of_batch(spark):
    d = lambda x: Decimal(x).quantize(Decimal("0.01"))
    rows = [
        (7, 1, 1000, d(10), d(1), d(1), d(1), None, "Web"),
        (7, 1, 2000, d(20), d(2), d(2), d(2), None, "iOS"),
        (8, 2, None, d(30), d(3), d(3), d(3), None, "Web"),
    ]
    raw = spark.createDataFrame(rows, RAW_SCHEMAS["raw_flower_orders"]).coalesce(1)
    merged = incremental.merge_orders(None, raw).collect()
    assert [(r["order_id"], float(r["order_value"]), r["platform"]) for r in merged] == [(7, 20.0, "iOS")]
    target = incremental.merge_orders(None, raw)
    again = incremental.merge_orders(target, raw.where(F.col("order_time") == 1000))
    assert [(r["order_id"], r["platform"]) for r in again.collect()] == [(7, "Web")]


def test_append_loads_only_new_files_and_ignores_failed_runs(spark, scratch):
    base = os.path.join(data_dir(), "sf0.001")
    raw = spark.read.schema(RAW_SCHEMAS["raw_website_events"]).parquet(os.path.join(base, "raw_website_events.parquet"))
    landing = os.path.join(scratch, "landing")
    raw.where(F.pmod("event_id", F.lit(2)) == 0).coalesce(1).write.parquet(f"{landing}/part-1")
    store = AppendStore(spark, f"{scratch}/events")
    first = incremental.append_new_event_files(spark, f"{landing}/part-*", store).count()
    # a run that stopped before committing leaves data without a manifest
    os.makedirs(f"{scratch}/events/run=v000000000000001-stopped/data")
    # the second delivery repeats some rows of the first
    raw.where((F.pmod("event_id", F.lit(2)) == 1) | (F.pmod("event_id", F.lit(10)) == 0)).coalesce(1).write.parquet(f"{landing}/part-2")
    second = incremental.append_new_event_files(spark, f"{landing}/part-*", store)
    distinct_valid = jobs.stg_website_events(spark, base).dropDuplicates(["event_id"]).count()
    assert 0 < first < distinct_valid
    assert second.count() == distinct_valid == second.select("event_id").distinct().count()
    assert len(store.committed_runs()) == 2
