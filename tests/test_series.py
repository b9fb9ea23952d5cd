"""Breaks in interest series against every possible way to cut short ones."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction
from itertools import combinations

import pytest

from turnstile.operators.trends import interest_breaks

DAY = dt.date(2025, 1, 1)


def _best_cuts(values: list[int], penalty: int) -> list[int]:
    """Exact search; the order of the candidates settles ties."""
    best = None
    for parts in range(len(values)):
        for cuts in combinations(range(1, len(values)), parts):
            starts = [0, *cuts]
            pieces = [values[a:b] for a, b in zip(starts, [*cuts, len(values)])]
            cost = sum(sum(v * v for v in p) - Fraction(sum(p) ** 2, len(p)) + penalty for p in pieces)
            if best is None or cost < best[0]:
                best = cost, starts
    return best[1]


@pytest.mark.parametrize("penalty", [0, 4, 50, 1000])
def test_breaks_equal_an_exhaustive_search(spark, penalty):
    """Made-up series with gaps, nulls, revisions, repeats, ties and other places."""
    draw = random.Random(penalty)
    rows, want = [], []
    for k in range(25):
        level, values, dates = draw.randrange(60), [], []
        for i in range(draw.randrange(1, 10)):
            level = draw.choice([level, level, draw.randrange(60)])
            value, day = level + draw.choice([0, 0, 2]), DAY + dt.timedelta(days=i * draw.choice([1, 1, 3]) + 30 * i)
            rows += [(f"k{k}", "", day, value, dt.datetime(2025, 9, 2))] * draw.choice([1, 2])
            rows += [(f"k{k}", "", day, 99, dt.datetime(2025, 9, 1)), (f"k{k}", "US", day, 7, dt.datetime(2025, 9, 3))]
            values.append(value)
            dates.append(day)
        rows.append((f"k{k}", "", DAY - dt.timedelta(days=k), None, dt.datetime(2025, 9, 1)))
        starts, before = _best_cuts(values, penalty), None
        for a, b in zip(starts, [*starts[1:], len(values)]):
            mean = sum(values[a:b]) / (b - a)
            want.append((f"k{k}", dates[a], dates[b - 1], b - a, mean, None if before is None else mean - before))
            before = mean
    draw.shuffle(rows)
    series = spark.createDataFrame(rows, "keyword string, geo string, date date, interest int, fetched_at timestamp_ntz")
    got = sorted(map(tuple, interest_breaks(series, penalty).collect()))
    assert [g[:4] for g in got] == [w[:4] for w in sorted(want)]
    for g, w in zip(got, sorted(want)):
        assert g[4:] == pytest.approx(w[4:])
