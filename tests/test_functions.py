"""Boundary cases of the column rules, on small rows built here."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from turnstile.functions import calendar as cal
from turnstile.functions import parsing
from turnstile.functions import pricing as pr


def _map(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_parse_price(spark):
    texts = [None, "Free", "Price not specified", "free", "Not specified", "€20", "$ 20",
             "From $25.50", "$10 - $40", "$1,200", "$1.2.3", "Donation", "$45", "FREE", "Starts at $15"]
    assert _map(spark, texts, parsing.parse_price) == [
        0.0, 0.0, 0.0, None, None, None, None, 25.5, 10.0, 1.0, None, None, 45.0, None, 15.0,
    ]


def test_parse_event_date(spark):
    texts = [
        "Sat, Jul 15, 2023 7:00 PM", "Mon, Jul 15, 2023 7:00 PM", "jul 5, 2023", "2023-7-5",
        "Not specified", "2023-02-30", "Date not specified", None, "  July 15, 2025 ",
        "7/15/2025", "2025-07-15T19:00:00", "Tomorrow at 7:00 PM", "Sat, Sep 20 • 6:00 PM",
        "SAT, JUL 15 · 7:00 PM VST", "JULY 4, 2025",
    ]
    got = _map(spark, texts, parsing.parse_event_date)
    d = dt.datetime
    assert got == [
        d(2023, 7, 15, 19), d(2023, 7, 15, 19), d(2023, 7, 5), d(2023, 7, 5), None, None, None, None,
        d(2025, 7, 15), d(2025, 7, 15), d(2025, 7, 15, 19), None, None, None, d(2025, 7, 4),
    ]


def test_calendar_day_counts_differ_by_rule(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 7, 1, 0, 0),), (None,)], "ts timestamp_ntz")
    as_of = cal.as_timestamp("2025-07-01 01:00:00")
    rows = df.select(
        cal.calendar_days_until(F.col("ts"), as_of), cal.elapsed_days_floor(F.col("ts"), as_of), cal.is_weekend(F.col("ts"))
    ).collect()
    assert tuple(rows[0]) == (0, -1, 0)
    assert tuple(rows[1]) == (None, None, 0)


@pytest.mark.parametrize(
    "elasticity,objective,expected",
    [(-1.2, "revenue", 90.0), (-1.0, "revenue", 100.0), (-0.5, "revenue", 110.0), (-1.2, "profit", 65.0),
     (-1.2, "Revenue", 100.0), (-1.2, "volume", 100.0)],
)
def test_objective_price(spark, elasticity, objective, expected):
    df = spark.createDataFrame([(100.0, elasticity, objective)], "b double, e double, o string")
    got = df.select(pr.objective_price(F.col("b"), F.col("e"), F.col("o"))).first()[0]
    assert got == pytest.approx(expected)


@pytest.mark.parametrize("days,expected", [(31, 90.0), (30, 100.0), (7, 100.0), (6, 110.0), (None, 100.0)])
def test_timing_multipliers(spark, days, expected):
    df = spark.createDataFrame([(100.0, days)], "b double, d int")
    got = df.select(pr.optimize_price(F.col("b"), F.lit(-1.0), F.lit("revenue"), F.col("d"), F.lit(0))).first()[0]
    assert got == expected


def test_multipliers_come_after_the_clamp(spark):
    df = spark.createDataFrame([(100.0,)], "b double")
    got = df.select(pr.optimize_price(F.col("b"), F.lit(-1.0), F.lit("revenue"), F.lit(3), F.lit(1), 0.0, 50.0)).first()[0]
    assert got == 57.75


def test_clamp_keeps_null_and_lower_wins(spark):
    df = spark.createDataFrame([(None,), (5.0,)], "p double")
    assert [r[0] for r in df.select(pr.clamp(F.col("p"), 10.0, 8.0)).collect()] == [None, 10.0]


def test_round_cents_ties_to_even(spark):
    df = spark.createDataFrame([(0.125,), (0.375,), (2.5e-2,), (1.005,)], "x double")
    got = [r[0] for r in df.select(pr.round_cents(F.col("x"))).collect()]
    # Multiply by 100, round half to even, divide: what numpy.round does.
    assert got == [float(np.round(x, 2)) for x in (0.125, 0.375, 2.5e-2, 1.005)]


@pytest.mark.parametrize(
    "count,expected",
    [(3, [20.0, 25.0, 32.5]), (5, [17.5, 21.25, 25.0, 31.25, 37.5]), (4, [25.0])],
)
def test_tier_prices(spark, count, expected):
    df = spark.createDataFrame([(25.0,)], "r double")
    tiers = df.select(F.inline(pr.tier_array(F.col("r"), count))).collect()
    assert [t["price"] for t in tiers] == expected
    assert all(t["features"][0] == "Standard admission" for t in tiers)
    assert [t["tier_no"] for t in tiers] == list(range(1, len(expected) + 1))


def test_parsed_dates_do_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # 2:30 AM on this date falls in that zone's daylight-saving gap.
        got = _map(spark, ["Mar 9, 2025 2:30 AM", "2025-03-09T02:30:00"], parsing.parse_event_date)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [dt.datetime(2025, 3, 9, 2, 30)] * 2


def test_date_texts_are_cleaned_once_for_all_layouts(spark):
    rows = spark.createDataFrame([("Tue, Jul 15, 2025 7:00 PM",)], "date string").select(parsing.parse_event_date(F.col("date")).alias("at"))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace") == 2
    assert str(rows.first()["at"]) == "2025-07-15 19:00:00"
