"""Streaming feeds resume from their checkpoints without losing or repeating rows."""

from __future__ import annotations

import os
from bouquet.plans import staging
from bouquet.sources.raw import read_raw
from bouquet.streaming import feeds
from compare import compare_rows
from conftest import data_dir


def _land(spark, landing, part, df):
    df.coalesce(1).write.parquet(os.path.join(landing, f"raw_website_events-{part}.parquet"))


def test_orders_ingest_quarantines_exactly_the_invalid_rows(spark, scratch):
    base = os.path.join(data_dir(), "odd")
    if not os.path.isdir(base):
        base = os.path.join(data_dir(), "sf0.001")
    source = os.path.join(base, "raw_flower_orders*.parquet")
    out = os.path.join(scratch, "orders")
    feeds._await(*feeds.start_orders_ingest(spark, source, f"{out}/clean", f"{out}/quarantine", f"{out}/cp", True))
    got = [tuple(r) for r in spark.read.parquet(f"{out}/quarantine").collect()]
    want = [tuple(r) for r in staging.invalid_orders(read_raw(spark, base, "raw_flower_orders")).collect()]
    assert not compare_rows(got, want, ["order_id", "customer_id", "order_time", "order_value", "reason"])
    clean = spark.read.parquet(f"{out}/clean")
    assert clean.count() == clean.select("order_id").distinct().count()
