"""Data-driven campaign attribution with a first-order Markov chain.

A customer's time line of paid hits and purchases is cut into journeys: a
journey is the run of paid touches since the previous purchase, ending in
a conversion (the next purchase) or in nothing.  Transitions between
consecutive states (start, campaign, conversion, null) are counted in
Spark with the bucketed neighbour operator, so no customer's history is
gathered in one place.

The chain's conversion probability is the probability of reaching
"conversion" from "start".  Removing a campaign sends every journey that
reaches it to "null"; its removal effect is the relative drop in that
probability.  Conversions and revenue are credited in proportion to the
removal effects.  All this runs on the aggregated transition table (one row
per pair of states, so its size is bounded by the number of campaigns squared,
not by traffic).  With few campaigns one task solves the chains directly; with
many, all chains are followed step by step in Spark, so no task holds them.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bouquet.operators.sequence import with_neighbours
from bouquet.plans.campaigns import distinct_purchases, paid
from bouquet.session import checkpoint_dir

# The solver runs in Python workers; ship this module's code with it so the
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

START = "(start)"
CONVERSION = "(conversion)"
NULL_STATE = "(null)"

#: Campaigns up to which one task solves all chains.
FEW = 200
#: Steps between checkpoints, and the share of journeys that may be on their way when a chain counts as settled.
STEPS, SETTLED = 4, 1e-12

RESULT_COLUMNS = [
    "campaign_id",
    "transitions_out",
    "conversion_probability",
    "conversion_probability_without",
    "removal_effect",
    "attribution_share",
    "attributed_conversions",
    "attributed_revenue",
]


def journey_transitions(hits: DataFrame, events: DataFrame) -> DataFrame:
    """Counted transitions ``(from_state, to_state, n, value)`` of all touch journeys.

    Campaign states are the campaign id as text.  ``value`` sums the
    purchase value of conversions.  Touches at the same instant as a
    purchase come before it.
    """
    touches = paid(hits).select(
        "customer_id",
        "event_time",
        F.lit(0).alias("kind"),
        F.col("order_id").alias("row_id"),
        F.col("campaign_id").cast("string").alias("state"),
        F.lit(None).cast("double").alias("value"),
    ).distinct()
    buys = distinct_purchases(events).select(
        "customer_id",
        "event_time",
        F.lit(1).alias("kind"),
        F.col("event_id").alias("row_id"),
        F.lit(CONVERSION).alias("state"),
        F.col("event_value").cast("double").alias("value"),
    )
    seq = with_neighbours(
        touches.unionByName(buys),
        key="customer_id",
        time="event_time",
        tiebreak=["kind", "row_id"],
        carry=["kind", "state", "value"],
        previous=True,
        following=True,
    )
    is_touch = F.col("kind") == 0
    # from each touch to whatever follows it
    onward = seq.where(is_touch).select(
        F.col("state").alias("from_state"),
        F.when(~F.col("has_next"), F.lit(NULL_STATE)).otherwise(F.col("next_state")).alias("to_state"),
        F.when(F.col("next_kind") == 1, F.col("next_value")).alias("value"),
    )
    # into each touch that opens a journey
    opening = seq.where(is_touch & (~F.col("has_prev") | (F.col("prev_kind") == 1))).select(
        F.lit(START).alias("from_state"), F.col("state").alias("to_state"), F.lit(None).cast("double").alias("value")
    )
    return (
        onward.unionByName(opening)
        .groupBy("from_state", "to_state")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("value"))
    )


def _conversion_probability(probs: dict, channels: list[str], removed: str | None) -> float:
    transient = [START] + [c for c in channels if c != removed]
    index = {s: i for i, s in enumerate(transient)}
    q = np.zeros((len(transient), len(transient)))
    r = np.zeros(len(transient))
    for (src, dst), p in probs.items():
        if src not in index:
            continue
        if dst == CONVERSION:
            r[index[src]] += p
        elif dst in index:
            q[index[src], index[dst]] += p
    x, *_ = np.linalg.lstsq(np.eye(len(transient)) - q, r, rcond=None)
    return float(x[0])


def _solve_chains(transitions: pd.DataFrame) -> pd.DataFrame:
    """Conversion probability without each state, solved directly: removed, probability."""
    out_totals = transitions.groupby("from_state")["n"].sum()
    probs = {
        (row.from_state, row.to_state): row.n / out_totals[row.from_state] for row in transitions.itertuples()
    }
    channels = sorted(s for s in out_totals.index if s != START)
    found = [(c, _conversion_probability(probs, channels, c)) for c in [START, *channels]]
    return pd.DataFrame(found, columns=["removed", "probability"])


def _follow_chains(transitions: DataFrame) -> DataFrame:
    """Conversion probability without each state, by following all chains at once: removed, probability.

    Repeats of a campaign are skipped, as they don't change where a journey goes next.
    """
    leaving = transitions.where("from_state != to_state")
    totals = leaving.groupBy("from_state").agg(F.sum("n").alias("total"))
    steps = leaving.join(totals, "from_state").where(F.col("to_state") != NULL_STATE)
    steps = steps.select("from_state", "to_state", (F.col("n") / F.col("total")).alias("p"))
    stay = transitions.sparkSession.range(1).select(F.lit(CONVERSION).alias("from_state"), F.lit(CONVERSION).alias("to_state"), F.lit(1.0).alias("p"))
    steps = steps.unionByName(stay).checkpoint()
    opening = steps.where(F.col("from_state") == START).select(F.col("to_state").alias("state"), F.col("p").alias("probability"))
    reached = totals.select(F.col("from_state").alias("removed")).crossJoin(opening).where("state != removed")
    while True:
        for _ in range(STEPS):
            onward = reached.join(steps, F.col("state") == F.col("from_state")).where("to_state != removed")
            reached = onward.groupBy("removed", F.col("to_state").alias("state")).agg(F.sum(F.col("probability") * F.col("p")).alias("probability"))
        reached = reached.checkpoint()
        moving = reached.where(F.col("state") != CONVERSION).groupBy("removed").agg(F.sum("probability").alias("share"))
        if (moving.agg(F.max("share")).first()[0] or 0) <= SETTLED:
            return reached.where(F.col("state") == CONVERSION).select("removed", "probability")


def markov_channel_attribution(hits: DataFrame, events: DataFrame) -> DataFrame:
    """Campaign credit by removal effect in a first-order Markov chain of touch journeys."""
    checkpoint_dir(hits.sparkSession)
    transitions = journey_transitions(hits, events).select(
        "from_state", "to_state", F.col("n").cast("long"), F.col("value").cast("double")
    ).checkpoint()
    channels = transitions.where(F.col("from_state") != START).groupBy("from_state").agg(F.sum("n").alias("transitions_out"))
    if channels.count() <= FEW:
        found = transitions.groupBy().applyInPandas(_solve_chains, "removed string, probability double")
    else:
        found = _follow_chains(transitions)
    return removal_effects(channels, found.checkpoint(), transitions.where(F.col("to_state") == CONVERSION))


def removal_effects(channels: DataFrame, found: DataFrame, conversions: DataFrame) -> DataFrame:
    """Removal effect and credit per campaign.

    ``found`` has the conversion probability without each campaign, and the
    full chain's as that without the start, which no journey returns to.  A
    campaign that is missing there leaves no conversions when removed.
    """
    whole = found.where(F.col("removed") == START).first()
    base = whole["probability"] if whole else 0.0
    total = conversions.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("value"), F.lit(0.0)).alias("value")).first()
    without = F.coalesce("probability", F.lit(0.0))
    effect = F.greatest(1 - without / F.lit(base), F.lit(0.0)) if base > 0 else F.lit(0.0)
    rows = channels.join(found, F.col("from_state") == F.col("removed"), "left").select(
        F.col("from_state").cast("long").alias("campaign_id"),
        "transitions_out",
        F.lit(base).alias("conversion_probability"),
        without.alias("conversion_probability_without"),
        effect.alias("removal_effect"),
    )
    total_effect = rows.agg(F.sum("removal_effect")).first()[0] or 0.0
    share = F.col("removal_effect") / F.lit(total_effect) if total_effect > 0 else F.lit(0.0)
    rows = rows.withColumn("attribution_share", share)
    return rows.withColumns(
        {
            "attributed_conversions": F.col("attribution_share") * F.lit(float(total["n"])),
            "attributed_revenue": F.col("attribution_share") * F.lit(total["value"]),
        }
    ).select(RESULT_COLUMNS)
