"""Operators on small tables built here, checked against hand-worked or brute-force
values."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from turnstile.functions.parsing import parse_price
from turnstile.operators import quotes, stats, strategies, trends

D = dt.datetime


def _strategies(spark):
    rows = [
        ("Fixed Price", "fixed", None, None, None, None, None, 1),
        ("Revenue Maximizing", "optimize", "revenue", None, None, None, None, 2),
        ("Profit Maximizing", "optimize", "profit", None, None, None, None, 3),
        ("Early Bird Discount", "time_based", None, 0.2, 0.1, None, None, 4),
        ("Demand Based", "demand_based", None, None, None, 0.15, 0.15, 5),
    ]
    schema = (
        "strategy string, strategy_type string, objective string, early_discount double, late_premium double, "
        "low_demand_discount double, high_demand_premium double, display_order int"
    )
    return spark.createDataFrame(rows, schema)


def test_four_event_totals(spark):
    # Day counts and weekend flags are given, and kept, even where they disagree with the dates.
    events = spark.createDataFrame(
        [
            (0, 25.0, D(2023, 7, 15), 150, 30, 1),
            (1, 15.0, D(2023, 7, 20), 75, 35, 0),
            (2, 10.0, D(2023, 7, 25), 300, 40, 1),
            (3, 5.0, D(2023, 7, 30), 100, 45, 0),
        ],
        "event_id bigint, price_value double, event_date timestamp_ntz, attendance bigint, days_until_event int, is_weekend int",
    )
    results = strategies.apply_strategies(events, _strategies(spark), -1.2, days_col="days_until_event")
    assert results.count() == 4 * 5
    summary = {r["strategy"]: r for r in strategies.strategy_summary(results).collect()}
    assert summary["Fixed Price"]["revenue_sum"] == pytest.approx(8375.00, abs=0.01)
    assert summary["Fixed Price"]["profit_sum"] == pytest.approx(5312.50, abs=0.01)
    assert summary["Early Bird Discount"]["revenue_sum"] == pytest.approx(8586.08, abs=0.01)
    assert summary["Early Bird Discount"]["profit_sum"] == pytest.approx(5097.55, abs=0.01)
    assert summary["Demand Based"]["revenue_sum"] == pytest.approx(8345.99, abs=0.01)
    assert summary["Demand Based"]["profit_sum"] == pytest.approx(5317.48, abs=0.01)
    assert summary["Revenue Maximizing"]["revenue_sum"] == summary["Fixed Price"]["revenue_sum"]
    uplift = {r["strategy"]: r for r in strategies.with_uplift(strategies.strategy_summary(results)).collect()}
    assert uplift["Fixed Price"]["revenue_improvement_pct"] == 0.0
    best = strategies.best_strategies(strategies.strategy_summary(results)).first()
    assert best["best_revenue_strategy"] == "Early Bird Discount"
    assert best["best_profit_strategy"] == "Demand Based"


def test_catalogue_of_any_length_is_priced_without_a_join(spark):
    events = spark.createDataFrame([(1, 10.0, D(2025, 12, 1), 50)], "event_id bigint, price_value double, event_date timestamp_ntz, attendance bigint")
    discounts = spark.range(1500).select(
        F.concat(F.lit("s"), "id").alias("strategy"), F.lit("time_based").alias("strategy_type"),
        F.lit(None).cast("string").alias("objective"), (F.col("id") / 1500).alias("early_discount"),
        *[F.lit(None).cast("double").alias(c) for c in ("late_premium", "low_demand_discount", "high_demand_premium")],
    )
    results = strategies.apply_strategies(events, discounts)
    assert "Join" not in results._jdf.queryExecution().optimizedPlan().toString()
    prices = {r["strategy"]: r["optimized_price"] for r in results.collect()}
    assert len(prices) == 1500
    assert prices["s750"] == pytest.approx(5.0)


def test_outcomes_with_zero_and_missing_price(spark):
    events = spark.createDataFrame(
        [(1, 0.0, D(2025, 8, 1), 120), (2, None, D(2025, 8, 1), 80)],
        "event_id bigint, price_value double, event_date timestamp_ntz, attendance bigint",
    )
    fixed = _strategies(spark).where("strategy_type = 'fixed'")
    rows = {r["event_id"]: r for r in strategies.apply_strategies(events, fixed).collect()}
    zero, missing = rows[1], rows[2]
    assert zero["expected_demand"] == 120.0
    assert (zero["revenue"], zero["cost"], zero["price_change_pct"], zero["demand_change_pct"]) == (0.0, 0.0, 0.0, 0.0)
    assert missing["expected_demand"] == 80.0
    assert (missing["revenue"], missing["cost"], missing["profit"]) == (None, None, None)
    assert (missing["price_change_pct"], missing["demand_change_pct"]) == (0.0, 0.0)


def test_uplift_without_or_with_zero_baseline(spark):
    summary = spark.createDataFrame(
        [("A", 10.0, 5.0), ("Fixed Price", 0.0, -4.0)], "strategy string, revenue_sum double, profit_sum double"
    )
    rows = {r["strategy"]: r for r in strategies.with_uplift(summary).collect()}
    assert rows["A"]["revenue_improvement_pct"] is None
    assert rows["A"]["profit_improvement_pct"] == pytest.approx((5.0 + 4.0) / -4.0 * 100)
    none = strategies.with_uplift(summary, baseline="missing").collect()
    assert all(r["revenue_improvement_pct"] is None for r in none)


def test_best_strategy_ties_go_to_smallest_name(spark):
    summary = spark.createDataFrame(
        [("b", 10.0, 1.0), ("a", 10.0, 2.0), ("c", 9.0, 2.0)], "strategy string, revenue_sum double, profit_sum double"
    )
    best = strategies.best_strategies(summary).first()
    assert (best["best_revenue_strategy"], best["best_profit_strategy"]) == ("a", "a")


def _series(spark, rows):
    return spark.createDataFrame(rows, "keyword string, geo string, date date, interest int, fetched_at timestamp_ntz")


def test_trend_score_counts_observations_not_days(spark):
    end = dt.date(2025, 7, 1)
    fetched = D(2025, 7, 2)
    rows = [("ten", "", end - dt.timedelta(days=3 * i), 10 - i, fetched) for i in range(10)]
    rows += [("gap", "", end - dt.timedelta(days=40), 4, fetched), ("gap", "", end, 8, fetched)]
    # A revision: a later fetch replaces the value; a null on the same fetch loses to a value.
    rows += [("rev", "", end, 1, D(2025, 7, 1)), ("rev", "", end, 9, D(2025, 7, 3)), ("rev", "", end, None, D(2025, 7, 3))]
    rows += [("ten", "US", end, 100, fetched), ("old", "", dt.date(2025, 3, 1), 50, fetched)]
    scores = {r["keyword"]: r["trend_score"] for r in trends.trend_scores(_series(spark, rows), "2025-07-01").collect()}
    assert scores == {"ten": 7.0, "gap": 6.0, "rev": 9.0}
    events = spark.createDataFrame([(1, "ten"), (2, "nothing"), (3, "Ten")], "event_id bigint, title string")
    joined = {r["event_id"]: r["trend_score"] for r in trends.join_trend_score(events, trends.trend_scores(_series(spark, rows))).collect()}
    assert joined == {1: 7.0, 2: 0.0, 3: 0.0}


def test_elasticity_recovers_planted_slope(spark):
    prices = [5.0 + 3 * i for i in range(10)]
    rows = [(p, int(round(1000 * p ** -1.5 * 1000))) for p in prices]
    df = spark.createDataFrame(rows, "price_value double, attendance bigint")
    got = stats.price_elasticity(df).first()
    assert got["pairs"] == 10 and got["elasticity"] == pytest.approx(-1.5, abs=1e-3)
    nine = spark.createDataFrame(rows[:9], "price_value double, attendance bigint")
    assert stats.price_elasticity(nine).first()["elasticity"] is None
    assert stats.price_elasticity(nine, fallback=-1.0).first()["elasticity"] == -1.0
    flat = spark.createDataFrame([(10.0, 100 + i) for i in range(12)], "price_value double, attendance bigint")
    assert stats.price_elasticity(flat).first()["elasticity"] == 0.0


def test_histogram_and_density_against_brute_force(spark):
    values = [1.0, 1.0, 2.5, 3.0, 7.25, 9.0, 10.0, 10.0, None, 4.4]
    df = spark.createDataFrame([(v, 5) for v in values], "price_value double, attendance bigint")
    rows = stats.histogram(df).collect()
    xs = [v for v in values if v is not None]
    lo, hi = min(xs), max(xs)
    w = (hi - lo) / 20
    price = sorted((r for r in rows if r["column"] == "price_value"), key=lambda r: r["bin"])
    assert len(price) == 20
    for r in price:
        a, b = lo + r["bin"] * w, lo + (r["bin"] + 1) * w
        want = sum(1 for x in xs if a <= x < b or (r["bin"] == 19 and x == hi))
        assert r["count"] == want
    const = [r for r in rows if r["column"] == "attendance"]
    assert sum(r["count"] for r in const) == len(values) and min(r["lower"] for r in const) == 4.5

    dens = {r["point"]: r for r in stats.density_curve(df).collect() if r["column"] == "price_value"}
    n, s = len(xs), float(np.std(xs, ddof=1))
    h = s * n ** -0.2
    for k in (0, 57, 199):
        x = lo + k * (hi - lo) / 199
        want = sum(math.exp(-0.5 * ((x - v) / h) ** 2) for v in xs) / math.sqrt(2 * math.pi) / (n * h)
        assert dens[k]["density"] == pytest.approx(want, rel=1e-9)
        assert dens[k]["scaled"] == pytest.approx(want * n * (hi - lo) / 20, rel=1e-9)
    assert not [r for r in stats.density_curve(df).collect() if r["column"] == "attendance"]


def test_describe_matches_numpy(spark):
    values = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = stats.describe(df, ["x"]).first()
    xs = np.array([v for v in values if v is not None])
    assert got["count"] == len(xs)
    assert got["std"] == pytest.approx(np.std(xs, ddof=1))
    for q, c in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
        assert got[c] == pytest.approx(np.percentile(xs, q * 100))
    approx = stats.describe(df, ["x"], exact=False).first()
    assert approx["p50"] in set(xs)


def test_box_stats_against_brute_force(spark):
    xs = [1.0, 2.0, 2.0, 3.0, 4.0, 50.0, -40.0, 3.5]
    df = spark.createDataFrame([("s", "m", x) for x in xs] + [("s", "m", None)], "strategy string, measure string, value double")
    got = stats.box_stats(df, ["strategy", "measure"]).first()
    q1, med, q3 = np.percentile(xs, [25, 50, 75])
    iqr = q3 - q1
    inside = [x for x in xs if q1 - 1.5 * iqr <= x <= q3 + 1.5 * iqr]
    assert (got["q1"], got["median"], got["q3"]) == pytest.approx((q1, med, q3))
    assert (got["whisker_low"], got["whisker_high"]) == (min(inside), max(inside))
    assert got["outliers"] == len(xs) - len(inside)


def _requests(spark, rows):
    schema = (
        "request_id bigint, requested_at timestamp_ntz, event_id bigint, title string, price_value double, "
        "attendance bigint, days_until_event int, is_weekend int, elasticity double, objective string"
    )
    return spark.createDataFrame(rows, schema)


def test_quote_defaults_and_curve_ends(spark):
    t = D(2025, 1, 1, 12)
    reqs = _requests(
        spark,
        [
            (1, t, None, "a", 25 / 0.9, 100, 30, 0, -1.2, "revenue"),
            (2, t, None, "b", 25 / 1.1, 100, 30, 0, -0.5, None),
            (3, t, None, "c", 0.0, 0, 0, None, None, "Revenue"),
        ],
    )
    norm = quotes.normalise_quotes(reqs)
    third = norm.where("request_id = 3").first()
    assert (third["list_price"], third["attendance"], third["days_until_event"], third["is_weekend"]) == (25.0, 100, 30, 0)
    assert (third["elasticity"], third["objective"], third["event_date"]) == (-1.2, "Revenue", dt.date(2025, 1, 31))
    best = {r["request_id"]: r for r in quotes.revenue_max_price(norm).collect()}
    assert best[1]["price"] == pytest.approx(12.5) and best[1]["point"] == 0
    assert best[2]["price"] == pytest.approx(50.0) and best[2]["point"] == 99
    curve = quotes.demand_curve(norm).where("request_id = 1").orderBy("point").collect()
    assert len(curve) == 100 and curve[-1]["price"] == 50.0
    steps = np.diff([r["price"] for r in curve])
    assert np.allclose(steps, steps[0])


def test_exact_quantiles_match_numpy_on_large_tied_groups(spark):
    from turnstile.operators.quantiles import exact_quantiles

    rng = np.random.default_rng(11)
    groups = {
        "big": np.round(rng.lognormal(2, 1, 30_000), 1),
        "ties": np.concatenate([np.full(15_000, 3.0), rng.normal(0, 1, 15_000)]),
        "small": np.array([4.0, 1.0, 1.0, 9.0]),
        "one": np.array([2.5]),
    }
    rows = [(k, float(x)) for k, xs in groups.items() for x in xs] + [("small", None)]
    df = spark.createDataFrame(rows, "k string, value double")
    qs = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]
    got = {r["k"]: r for r in exact_quantiles(df, ["k"], qs, [f"q{i}" for i in range(6)], accuracy=2_000).collect()}
    for k, xs in groups.items():
        assert got[k]["n"] == len(xs)
        want = np.percentile(xs, [q * 100 for q in qs])
        assert np.allclose([got[k][f"q{i}"] for i in range(6)], want, rtol=1e-12, atol=0)


def test_csv_roundtrip_binds_by_header_and_reads_missing_tokens(spark, scratch):
    from turnstile.sources.csv_files import read_csv_table, write_csv

    path = f"{scratch}/csv-{np.random.default_rng().integers(1 << 30)}"
    # Made-up rows: a quoted comma, a line break inside a cell and missing-value tokens.
    df = spark.createDataFrame(
        [('a, "b"', "x\ny", "N/A", [1, 2]), ("plain", None, "12.5", None)],
        "title string, note string, price string, ids array<int>",
    )
    write_csv(df, path, ["price", "title", "note", "ids"])
    back = read_csv_table(spark, path, "title string, ids array<int>, price double, missing string")
    rows = sorted(back.collect(), key=lambda r: r["title"])
    assert [tuple(r) for r in rows] == [('a, "b"', [1, 2], None, None), ("plain", None, 12.5, None)]


def test_interest_trend_matches_a_least_squares_line(spark):
    end = dt.date(2025, 7, 1)
    fetched = D(2025, 7, 2)
    ys = [3, 5, 4, 8, 9, None, 12, 15]
    rows = [("up", "", end - dt.timedelta(days=2 * i), y, fetched) for i, y in enumerate(reversed(ys))]
    rows += [("flat", "", end, 7, fetched), ("old", "", end - dt.timedelta(days=120), 1, fetched)]
    rows += [("up", "", end - dt.timedelta(days=80), 100, fetched)]
    got = {r["keyword"]: r for r in trends.interest_trend(_series(spark, rows), "2025-07-01", observations=8).collect()}
    assert set(got) == {"up", "flat"}
    pts = [(-2 * i, y) for i, y in enumerate(reversed(ys)) if y is not None]
    slope = np.polyfit([p[0] for p in pts], [p[1] for p in pts], 1)[0]
    assert got["up"]["observations"] == 7
    assert got["up"]["slope_per_day"] == pytest.approx(slope)
    assert got["flat"]["slope_per_day"] is None and got["flat"]["mean_interest"] == 7.0


def test_curve_of_a_price_clamped_to_zero_has_no_demand(spark):
    # Made-up request with a negative list price: the recommended price clamps to 0.
    reqs = _requests(spark, [(9, D(2025, 1, 1), None, "neg", -10.0, 100, 30, 0, -1.2, "revenue")])
    norm = quotes.normalise_quotes(reqs)
    rows = quotes.demand_curve(norm).collect()
    assert len(rows) == 100 and all(r["demand"] is None for r in rows)
    best = quotes.revenue_max_price(norm).collect()
    assert len(best) == 1 and best[0]["revenue"] is None


def test_demand_at_given_prices_and_elasticity(spark):
    norm = spark.createDataFrame([(1, 20.0, 100, -1.2, 20, 0)], "request_id long, list_price double, attendance long, elasticity double, days_until_event int, is_weekend int")
    rows = quotes.demand_curve(norm, prices=[10, 40], elasticity=-1.0).orderBy("point").collect()
    assert [(r["point"], r["price"]) for r in rows] == [(0, 10.0), (1, 40.0)]
    assert rows[0]["demand"] == pytest.approx(4 * rows[1]["demand"])
    assert rows[0]["revenue"] == pytest.approx(rows[1]["revenue"])


def test_hot_key_join_equals_a_plain_join(spark):
    from turnstile.operators.joins import join_on_unique_key

    # Made-up rows: key "hot" holds most rows; some keys have no match; a null key.
    big = spark.createDataFrame(
        [(i, "hot") for i in range(40)] + [(100 + i, f"k{i % 5}") for i in range(10)] + [(200, None), (201, "none")],
        "id int, key string",
    )
    unique = spark.createDataFrame([("hot", 1.5), ("k0", 2.0), ("k3", 3.0)], "ukey string, v double")
    for how in ("inner", "left"):
        plain = big.join(unique, big["key"] == unique["ukey"], how)
        split = join_on_unique_key(big, unique, "key", "ukey", how, part_rows=1)
        assert split.columns == plain.columns
        assert sorted(map(tuple, split.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)


def test_a_column_of_nulls_is_described_by_a_row(spark):
    df = spark.createDataFrame([(1.0, None), (3.0, None)], "a double, b double")
    for exact in (True, False):
        rows = {r["column"]: r for r in stats.describe(df, ["a", "b"], exact).collect()}
        assert rows["a"]["count"] == 2 and rows["b"]["count"] == 0 and rows["b"]["mean"] is None


def test_prices_with_thousands_separators(spark):
    df = spark.createDataFrame([("$1,200.50",), ("$12,34",), ("From $25.5",), ("$1,234,567",)], "p string")
    assert [r[0] for r in df.select(parse_price(df["p"])).collect()] == [1, 12, 25.5, 1]
    assert [r[0] for r in df.select(parse_price(df["p"], thousands=True)).collect()] == [1200.5, 12, 25.5, 1234567]


def test_acceptance_counts_only_later_events(spark):
    priced = spark.createDataFrame(
        [(1, D(2025, 1, 1), 10.0, 50.0), (1, D(2025, 1, 2), 12.0, 90.0), (2, D(2025, 9, 1), 10.0, 1.0), (3, D(2025, 1, 1), 40.0, 5.0)],
        "event_id long, requested_at timestamp_ntz, optimal_price double, expected_demand double",
    )
    events = spark.createDataFrame(
        [(1, D(2025, 5, 1), 20.0, 60), (2, D(2025, 5, 1), 20.0, 60), (3, D(2025, 5, 1), 20.0, None)],
        "event_id long, event_date timestamp_ntz, price_value double, attendance long",
    )
    rows = [tuple(r) for r in quotes.acceptance_curve(priced, events).collect()]
    assert rows == [("Very Low", 2, 11.0, 20.0, 70.0, 60.0, 0.5)]


def test_category_demand_follows_its_elasticity(spark):
    rows = [("A", float(p), round(10_000 / p)) for p in range(1, 15)] + [("B", 5.0, 7)] * 12 + [("few", 5.0, 7)]
    events = spark.createDataFrame(rows, "category string, price_value double, attendance long")
    found = {(r["category"], r["price"]): r for r in stats.category_demand_curves(events, [10, 20, 10]).collect()}
    assert sorted(found) == [("A", 10.0), ("A", 20.0), ("B", 10.0), ("B", 20.0)]
    a, b = found["A", 10.0], found["A", 20.0]
    assert b["demand"] / a["demand"] == pytest.approx(2 ** a["elasticity"])
    assert a["demand"] == pytest.approx(1000, rel=0.01) and found["B", 20.0]["revenue"] == pytest.approx(140)
