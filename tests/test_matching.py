"""Matching of two sites' listings and price plans against plain searches on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import re
from itertools import product

import pytest

from turnstile.operators.matching import match_listings
from turnstile.operators.price_plan import plan_prices


def _greedy(left, right, least):
    def words(title):
        return set(re.findall(r"[^\W_]+", (title or "").lower()))

    found = []
    for a, b in product(left, right):
        x, y = words(a[1]), words(b[1])
        if a[2] and b[2] and a[2].date() == b[2].date() and x and len(x & y) / len(x | y) >= least:
            found.append((-len(x & y) / len(x | y), a[0], b[0]))
    used, matched = set(), []
    for similarity, a, b in sorted(found):
        if (0, a) not in used and (1, b) not in used:
            used |= {(0, a), (1, b)}
            matched.append((a, b, -similarity))
    return sorted(matched)


@pytest.mark.parametrize("least", [0.8, 0.5, 0.34])
def test_matches_equal_a_greedy_search(spark, least):
    """Many copies of few titles on few days, so that ties and long chains are common."""
    draw = random.Random(int(least * 100))
    words = ["Jazz", "night", "été", "2025", "open-air", "GALA", "jazz"]

    def site(name, n):
        for i in draw.sample(range(1000), n):
            title = draw.choice([None, "", "!!", *[" ".join(draw.choices(words, k=draw.randint(1, 5))) for _ in range(12)]])
            yield f"{name}{i}", title, draw.choice([None, dt.datetime(2025, 7, 1, 19), dt.datetime(2025, 7, 1, 20), dt.datetime(2025, 7, 2)])

    left, right = list(site("t", 90)), list(site("g", 70))
    tables = [spark.createDataFrame(rows, "url string, title string, event_date timestamp_ntz") for rows in (left, right)]
    got = sorted(map(tuple, match_listings(*tables, least).collect()))
    want = _greedy(left, right, least)
    assert want and [g[:2] for g in got] == [w[:2] for w in want]
    assert [g[2] for g in got] == pytest.approx([w[2] for w in want])


def _best_revenue(events, target):
    """At most one event has a price between the limits in a best plan."""
    best = 0.0
    for middle in range(len(events)):
        rest = [e for i, e in enumerate(events) if i != middle]
        _, price, visitors, e = events[middle]
        for shares in product((0.5, 2.0), repeat=len(rest)):
            drawn = [a * s**x for (_, _, a, x), s in zip(rest, shares)]
            revenue = sum(p * s * d for (_, p, _, _), s, d in zip(rest, shares, drawn))
            need = (target - sum(drawn)) / visitors
            ends = sorted((0.5**e, 2.0**e))
            if need <= ends[1]:
                share = 2.0 if need <= ends[0] and e > -1 else 0.5 if e <= -1 else max(need, ends[0]) ** (1 / e)
                best = max(best, revenue + price * share * visitors * share**e)
    return best


@pytest.mark.parametrize("seed", range(5))
def test_price_plans_earn_nearly_the_most(spark, seed):
    draw = random.Random(seed)
    events = [(i, draw.choice([10.0, 10.0, 25.0, 80.0]), draw.choice([20, 50, 60, 400]), draw.choice([-0.4, -0.4, -0.7, -1.5])) for i in range(9)]
    table = spark.createDataFrame(events, "event_id long, price_value double, attendance long, e double")
    today = sum(e[2] for e in events)
    for target in (None, 0.8 * today, 1.2 * today, 5.0 * today):
        rows = plan_prices(table, target).collect()
        given = {e[0]: e for e in events}
        for r in rows:
            _, price, visitors, e = given[r["event_id"]]
            assert 0.5 * price <= r["planned_price"] <= 2 * price
            assert r["expected_demand"] == pytest.approx(visitors * (r["planned_price"] / price) ** e)
            assert r["revenue"] == pytest.approx(r["planned_price"] * r["expected_demand"])
        total = sum(r["expected_demand"] for r in rows)
        if target == 5.0 * today:
            assert total == pytest.approx(sum(a * 0.5**e for _, _, a, e in events))
        else:
            assert total >= (target or today) * (1 - 1e-9)
            assert sum(r["revenue"] for r in rows) >= 0.99 * _best_revenue(events, target or today)


def test_a_price_plan_of_no_events_is_empty(spark):
    none = spark.createDataFrame([], "event_id long, price_value double, attendance long, e double")
    assert plan_prices(none).collect() == []
