"""Markov attribution against a direct chain computation, and held-out quality of the models."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from bouquet import jobs
from bouquet.plans import forecasting, markov
from conftest import data_dir
from fixture_tables import ms


def _chain_conversion(journeys, removed=None):
    """Probability of conversion from start, by value iteration over counted transitions."""
    counts = {}
    for path, converted in journeys:
        states = ["S"] + path + (["C"] if converted else ["N"])
        for a, b in zip(states, states[1:]):
            counts.setdefault(a, {}).setdefault(b, 0)
            counts[a][b] += 1
    prob = {a: {b: n / sum(nexts.values()) for b, n in nexts.items()} for a, nexts in counts.items()}
    value = {s: 0.0 for s in prob}
    for _ in range(2000):
        value = {
            s: sum(p * (1.0 if b == "C" else 0.0 if b in ("N", removed) else value.get(b, 0.0)) for b, p in nexts.items())
            for s, nexts in prob.items()
        }
    return value["S"]


def test_markov_removal_effects_match_direct_chain(spark):
    # made-up journeys of three customers: paid hits on campaigns 1 and 2, then a purchase or not
    events = [
        (1, 1, ms(1, 1, 10), "page_hit", None, "Web", 1),
        (2, 1, ms(1, 1, 11), "purchase", 30, "Web", None),
        (3, 1, ms(1, 2, 10), "page_hit", None, "Web", 1),
        (4, 1, ms(1, 2, 11), "page_hit", None, "Web", 2),
        (5, 1, ms(1, 2, 12), "purchase", 20, "Web", None),
        (6, 2, ms(1, 3, 10), "page_hit", None, "iOS", 2),
        (7, 3, ms(1, 4, 10), "page_hit", None, "iOS", 2),
        (8, 3, ms(1, 4, 10), "purchase", 10, "iOS", None),
        (9, 3, ms(1, 5, 10), "page_hit", None, "iOS", 1),
    ]
    ev = spark.createDataFrame(
        [(e, c, t, n, None if v is None else float(v), p, k) for e, c, t, n, v, p, k in events],
        "event_id long, customer_id long, ms long, event_name string, value double, platform string, campaign_id long",
    ).select(
        "event_id", "customer_id", F.timestamp_millis("ms").alias("event_time"), "event_name",
        F.col("value").cast("decimal(18,2)").alias("event_value"), "platform", "campaign_id",
    )
    hits = ev.where("event_name = 'page_hit'").select(
        F.col("event_id").alias("order_id"), "customer_id", "event_time", "platform", "campaign_id",
        F.lit("c").alias("campaign_name"), F.lit("t").alias("campaign_type"),
    )
    got = {r["campaign_id"]: r for r in markov.markov_channel_attribution(hits, ev).collect()}
    journeys = [(["1"], True), (["1", "2"], True), (["2"], False), (["2"], True), (["1"], False)]
    base = _chain_conversion(journeys)
    for c in ["1", "2"]:
        effect = 1 - _chain_conversion(journeys, removed=c) / base
        assert got[int(c)]["removal_effect"] == pytest.approx(effect, abs=1e-6)
    assert sum(r["attributed_conversions"] for r in got.values()) == pytest.approx(3)
    assert sum(r["attributed_revenue"] for r in got.values()) == pytest.approx(60)


def test_markov_chains_followed_in_spark_match_those_solved_in_one_task(spark, monkeypatch):
    base = os.path.join(data_dir(), "sf0.001")
    solved = {r["campaign_id"]: r.asDict() for r in jobs.markov_channel_attribution(spark, base).collect()}

    def refuse(transitions):
        raise AssertionError("one task got all transitions")

    monkeypatch.setattr(markov, "FEW", 0)
    monkeypatch.setattr(markov, "_solve_chains", refuse)
    followed = {r["campaign_id"]: r.asDict() for r in jobs.markov_channel_attribution(spark, base).collect()}
    assert len(solved) > 5 and followed.keys() == solved.keys()
    for campaign, row in solved.items():
        assert followed[campaign] == pytest.approx(row, abs=1e-9)


def _auc(pairs):
    pos = [p for p, y in pairs if y]
    neg = [p for p, y in pairs if not y]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_propensity_ranks_held_out_buyers_first(spark):
    base = os.path.join(data_dir(), "sf0.01")
    as_of = dt.datetime(2025, 11, 1, tzinfo=dt.timezone.utc)
    scored = jobs.purchase_propensity(spark, base, as_of=as_of)
    events = jobs.Models.load(spark, base).events
    actual = forecasting.outcomes(events, as_of, 30).select("customer_id", F.lit(True).alias("bought"))
    rows = scored.join(actual, "customer_id", "left").select("purchase_probability", "bought").collect()
    auc = _auc([(r[0], bool(r[1])) for r in rows])
    assert auc > 0.6, auc


def test_value_forecast_beats_predicting_the_mean(spark):
    base = os.path.join(data_dir(), "sf0.01")
    as_of = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)
    m = jobs.Models.load(spark, base)
    pred = forecasting.customer_value_forecast(m.events, m.orders, as_of)
    actual = forecasting.outcomes(m.events, as_of, 90).select("customer_id", "future_value")
    rows = pred.join(actual, "customer_id", "left").select(
        "predicted_value", F.coalesce("future_value", F.lit(0.0)).alias("y")
    ).collect()
    ys = [r["y"] for r in rows]
    mean = sum(ys) / len(ys)
    model_se = sum((r["predicted_value"] - r["y"]) ** 2 for r in rows)
    mean_se = sum((mean - y) ** 2 for y in ys)
    assert model_se < mean_se
