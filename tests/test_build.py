"""Building every table, and resuming a stopped build."""

from __future__ import annotations

import datetime as dt
import os

from bouquet import jobs
from bouquet.operators import sequence
from bouquet.operators.sinks import TableStore
from conftest import data_dir

AS_OF = dt.datetime(2024, 12, 26, tzinfo=dt.timezone.utc)


def test_build_all_and_resume(spark, scratch):
    base = os.path.join(data_dir(), "sf0.001")
    out = f"{scratch}/models"
    first = {r["relation"]: (r["kind"], r["row_count"]) for r in jobs.build_all_models(spark, base, out, AS_OF, "run1").collect()}
    assert len(first) == 18
    assert sum(1 for kind, _ in first.values() if kind == "view") == 6
    assert first["rolling_metrics"] == ("table", 2192)
    assert first["stg_website_events"][1] == jobs.stg_website_events(spark, base).count()

    # a stopped write leaves a version folder without its commit marker
    os.makedirs(f"{out}/weekly_growth_metrics/v999999999999999-run1-stopped/part-0")
    again = {r["relation"]: (r["kind"], r["row_count"]) for r in jobs.build_all_models(spark, base, out, AS_OF, "run1").collect()}
    assert again == first
    for name in jobs.ANALYTICS_RELATIONS:
        committed = TableStore(spark, f"{out}/{name}").committed_versions()
        assert len(committed) == 1, (name, committed)


def test_build_keeps_events_in_parts_of_bounded_rows(spark, scratch, monkeypatch):
    base = os.path.join(data_dir(), "sf0.001")
    rows = jobs.stg_website_events(spark, base).count()
    monkeypatch.setattr(sequence, "ROWS_PER_TASK", -(-rows // 9))
    monkeypatch.setattr(jobs, "ANALYTICS_RELATIONS", [])
    jobs.build_all_models(spark, base, f"{scratch}/models", AS_OF)
    kept = spark.table("stg_website_events")
    assert kept.rdd.getNumPartitions() == 9
    assert kept.count() == rows
