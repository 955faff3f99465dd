"""Misspelt accounts and joint products against comparing everything with everything, on made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from bouquet.plans.customers import COMPARED_START, _shortened, misspelt_account_matches
from bouquet.plans.recommendations import products_seen_together


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_misspelt_accounts_match_comparing_all_pairs(spark):
    rng = random.Random(8)

    def misspelt(text):
        text = list(text)
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(text) + 1)
            text[at : at + rng.randint(0, 1)] = rng.choice(["", "e", "é", "x"])
        return "".join(text)

    towns = [(1, "OR", "Salem"), (2, " or", "SALEM "), (3, "WA", "Yakima"), (4, None, "Salem"), (5, "", "Salem")]
    addresses = spark.createDataFrame(towns, "address_id long, state string, city string")
    people = []
    for n in range(40):
        first, last, email = rng.choice(["Ann", "José", "Li", "O"]), rng.choice(["Li", "Nguyen", "Ng", "Öz"]), f"{rng.choice('abc')}{n // 4}@example.com"
        people += [(first, last, email), (misspelt(first), misspelt(last), misspelt(email)), (f" {first.upper()} ", last, None)]
    people += [(None, "Li", "a@b.c"), ("  ", "Li", "a@b.c"), ("Ann", None, ""), ("Ann", "Li", " ")]
    rows = [(10_000_000_000 + n, *who, rng.choice([1, 2, 3, 4, 5, 77, None])) for n, who in enumerate(people)]
    customers = spark.createDataFrame(rows, "id long, first_name string, last_name string, email string, address_id long")
    found = [tuple(r) for r in misspelt_account_matches(customers, addresses).collect()]

    plain = lambda text: " ".join((text or "").lower().split()) or None
    places = {a: (plain(city), plain(state)) for a, state, city in towns}
    known = [(i, f"{plain(f)} {plain(x)}", plain(e), places.get(a)) for i, f, x, e, a in rows if plain(f) and plain(x)]
    expected = []
    for (i, name, email, town), (j, other, their_email, their_town) in combinations(known, 2):
        mail = edits(email, their_email) if email and their_email else None
        near = bool(town and all(town)) and town == their_town
        if edits(name, other) <= 2 and (near or (mail is not None and mail <= 2)):
            expected.append((i, j, edits(name, other), mail, near))
    assert sorted(found, key=lambda r: r[:2]) == sorted(expected)
    assert len(expected) > 50


def test_a_long_text_has_few_forms_and_edited_ones_share_one():
    rng = random.Random(5)
    forms = lambda text: set(_shortened(np.array([[ord(c) for c in text[:COMPARED_START]]]))[0].tolist())
    for _ in range(300):
        text = "".join(rng.choice("abé") for _ in range(rng.randint(3, 40)))  # made up for the test
        other = list(text)
        for _ in range(2):
            at = rng.randrange(len(other) + 1)
            other[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "é"])
        assert len(forms(text)) <= 121
        assert not other or forms(text) & forms("".join(other))


def test_joint_products_match_counting_all_groups(spark):
    rng, rows, baskets = random.Random(6), [], []
    kinds = ["roses", "tulips", "vases", "Lilies", "gift|box"]
    for visit in range(80):
        basket = set(rng.sample(kinds, rng.randint(1, 4)))
        baskets.append(basket)
        at = dt.datetime(2025, 1, 1) + dt.timedelta(hours=visit)
        for kind in [*basket, *basket]:
            rows.append((len(rows), visit % 3, at, rng.choice(["view_product", "wishlist_add", "add_to_cart"]), json.dumps({"category": kind})))
        rows.append((len(rows), visit % 3, at, "search", json.dumps({"category": "none"})))
        rows.append((len(rows), visit % 3, at, "view_product", '{"category": "cut'))
    rows.append((len(rows), 9, dt.datetime(2025, 1, 1), "view_product", None))
    schema = "event_id long, customer_id long, event_time timestamp, event_name string, additional_details string"
    events = spark.createDataFrame(rows + rows[:5], schema).selectExpr("*", "cast(null as decimal(18,2)) as event_value", "'Web' as platform")
    found = {r["items"]: tuple(r)[1:] for r in products_seen_together(events, min_support=0.1).collect()}
    held = Counter(group for basket in baskets for n in range(1, 6) for group in combinations(sorted(basket), n))
    expected = {}
    for group, visits in held.items():
        if len(group) > 1 and visits / 80 >= 0.1:
            independent = 1.0
            for kind in group:
                independent *= held[(kind,)] / 80
            expected["|".join(group)] = (len(group), visits, pytest.approx(visits / 80), pytest.approx(visits / 80 / independent))
    assert found == expected
    assert any(size > 2 for size, *_ in found.values())
    assert products_seen_together(events.where("event_name = 'search'")).count() == 0
