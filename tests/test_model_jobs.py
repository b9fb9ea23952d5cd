"""Jobs that train, store and apply models, end to end on the smallest tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from turnstile.operators import models as md
from turnstile.operators import scenarios, stats
from turnstile.plans import models
from turnstile.sources.tables import read_table


def _close(a, b):
    return (a is None and b is None) or a == pytest.approx(b, rel=1e-9)


def test_the_first_best_candidate_wins(spark, small_tables):
    for job in (models.train_demand_model, models.train_price_model):
        board = job(spark, small_tables).collect()
        best = [r for r in board if r["is_best"]]
        assert len(best) == 1
        assert best[0]["r2"] == max(r["r2"] for r in board if r["r2"] is not None)


def test_stored_price_model_carries_bounds_and_elasticity(spark, small_tables):
    events = read_table(spark, small_tables, "attended_events")
    saved = models.saved_model(spark, small_tables, "price").extras
    bounds = stats.price_bounds(events).first()
    assert (saved["lower"], saved["upper"]) == (bounds["lower"], bounds["upper"])
    assert _close(saved["elasticity"], stats.price_elasticity(events, fallback=-1.0).first()["elasticity"])


def test_reloaded_models_score_every_event_as_before(spark, small_tables):
    rows = models.model_roundtrip(spark, small_tables).collect()
    assert len(rows) == read_table(spark, small_tables, "attended_events").count()
    assert all(r["predicted_demand"] == r["reloaded_demand"] and r["base_price"] == r["reloaded_price"] for r in rows)
    stored = {r["event_id"]: r["predicted_demand"] for r in models.predict_demand(spark, small_tables).collect()}
    assert all(_close(r["predicted_demand"], stored[r["event_id"]]) for r in rows)
    stored = {r["event_id"]: r["base_price"] for r in models.predict_base_price(spark, small_tables).collect()}
    assert all(_close(r["base_price"], stored[r["event_id"]]) for r in rows)


def test_simulation_prices_each_held_out_scenario_under_each_strategy(spark, small_tables):
    results = models.simulate_strategies(spark, small_tables, n=2).cache()
    held_out = scenarios.split_flag(read_table(spark, small_tables, "attended_events")).where("is_test")
    ids = {r["event_id"] for r in held_out.select("event_id").collect()}
    names = {r["strategy"] for r in read_table(spark, small_tables, "pricing_strategies").select("strategy").collect()}
    keys = [(r["event_id"], r["scenario_id"], r["strategy"]) for r in results.collect()]
    assert len(keys) == len(set(keys)) == len(ids) * 2 * len(names)
    assert {k[0] for k in keys} == ids
    fixed = results.where("strategy = 'Fixed Price'")
    assert fixed.where(~F.col("optimized_price").eqNullSafe(F.col("original_price"))).count() == 0


def test_upcoming_prices_follow_from_the_base_price(spark, small_tables):
    as_of = dt.datetime(2026, 3, 1)
    rows = models.price_upcoming_events(spark, small_tables, "2026-03-01").collect()
    saved = md.FittedModel.load(spark, models.model_dir(spark, small_tables, "upcoming_price")).extras
    assert rows and len({r["url"] for r in rows}) == len(rows)
    for r in rows:
        assert r["event_date"] >= as_of and r["predicted_demand"] is not None
        factor = 0.9 if saved["elasticity"] < -1 else 1.1 if saved["elasticity"] > -1 else 1.0
        price = max(saved["lower"], min(factor * r["base_price"], saved["upper"]))
        days = (r["event_date"].date() - as_of.date()).days
        price *= 0.9 if days > 30 else 1.1 if days < 7 else 1.0
        price *= 1.05 if r["event_date"].weekday() >= 5 else 1.0
        assert r["recommended_price"] == pytest.approx(price, abs=0.00501)


def test_each_quote_is_answered_once_from_the_stored_model(spark, small_tables):
    rows = models.model_quote_prices(spark, small_tables).collect()
    assert len({r["request_id"] for r in rows}) == len(rows) == read_table(spark, small_tables, "quote_requests").count()
    assert any(r["base_price"] is not None for r in rows)


def test_an_unfinished_model_leaves_the_stored_one_in_use(spark, small_tables):
    path = models.model_dir(spark, small_tables, "demand")
    before = models.saved_model(spark, small_tables, "demand")
    # What a save leaves behind that stops before its last step.
    spark.range(1).write.parquet(f"{path}/99999999999999999999-unfinished/pipeline")
    after = models.saved_model(spark, small_tables, "demand")
    assert (after.kind, after.coefficients, after.extras) == (before.kind, before.coefficients, before.extras)


def test_price_intervals_hold_the_stated_share_of_unseen_prices(spark, tables):
    rows = models.price_intervals(spark, tables).collect()
    parts = {part: [r for r in rows if r["part"] == part] for part in ("fit", "calibration", "test")}
    errors = sorted(abs(r["price_value"] - r["base_price"]) for r in parts["calibration"])
    width = errors[-(-9 * (len(errors) + 1) // 10) - 1]
    for r in rows:
        assert r["lower_price"] == pytest.approx(max(0.0, r["base_price"] - width))
        assert r["upper_price"] == pytest.approx(r["base_price"] + width)
    held = sum(r["lower_price"] <= r["price_value"] <= r["upper_price"] for r in parts["test"]) / len(parts["test"])
    assert 0.8 < held < 0.98
    stored = md.FittedModel.load(spark, models.model_dir(spark, tables, "price_interval"))
    assert stored.extras["interval_width"] == pytest.approx(width)
    none = models.with_interval(spark.createDataFrame([(5.0,)], "base_price double"), None).first()
    assert none["lower_price"] is None and none["upper_price"] is None


def test_the_demand_factor_report_equals_its_parts(spark, small_tables):
    events = read_table(spark, small_tables, "attended_events")
    report = models.demand_factor_report(spark, small_tables).first()
    assert _close(report["price_elasticity"], stats.price_elasticity(events).first()["elasticity"])
    assert report["weekday_effect"] == {r["day_of_week"]: pytest.approx(r["mean_attendance"]) for r in stats.weekday_effect(events).collect()}
    ranked = [(r["feature"], r["importance"]) for r in models.feature_importance(spark, small_tables).orderBy("rank").collect()]
    assert [(f["feature"], f["importance"]) for f in report["feature_importance"]] == ranked
