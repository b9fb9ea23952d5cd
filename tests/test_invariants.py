"""Invariants over the sf0.01 tables: row counts of the strategy grid, ascending tiers,
draws that do not depend on partitioning, and no Python outside page extraction."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from turnstile.operators import scenarios as sc
from turnstile.plans import events, listings, models, quotes, strategies, trends
from turnstile.sources.tables import read_table


def test_strategy_grid_has_one_row_per_scenario_and_strategy(spark, tables):
    n_events = read_table(spark, tables, "attended_events").count()
    n_strategies = read_table(spark, tables, "pricing_strategies").count()
    assert strategies.apply_strategies(spark, tables).count() == n_events * n_strategies
    assert strategies.scenario_strategies(spark, tables).count() == n_events * 5 * n_strategies
    uplift = {r["strategy"]: r for r in strategies.strategy_uplift(spark, tables).collect()}
    assert uplift["Fixed Price"]["revenue_improvement_pct"] == 0.0


def test_tier_prices_ascend(spark, tables):
    tiers = quotes.price_tiers(spark, tables)
    w = F.lag("price").over(Window.partitionBy("request_id").orderBy("tier_no"))
    assert tiers.withColumn("_prev", w).where(F.col("price") < F.col("_prev")).count() == 0


def test_draws_do_not_depend_on_partitioning(spark, tables):
    ev = read_table(spark, tables, "attended_events")
    a = sc.expand_scenarios(sc.split_flag(ev))
    b = sc.expand_scenarios(sc.split_flag(ev.repartition(7, "title")))
    cols = ["scenario_id", "event_date", "price_value", "attendance", "is_test"]
    assert a.select(*cols).exceptAll(b.select(*cols)).count() == 0
    assert a.count() == b.count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    events.describe_events, events.histogram, events.density_curve, events.price_elasticity,
    trends.trend_score, trends.demand_features, trends.pricing_features, trends.related_queries,
    quotes.quote_curve, quotes.format_quotes, quotes.revenue_max_price,
    strategies.apply_strategies, strategies.strategy_summary, strategies.change_box_stats,
    strategies.explore_results, listings.parse_event_date, listings.latest_event_details,
    models.standardize,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_outside_page_extraction(spark, tables, job):
    plan = _plan(job(spark, tables))
    for op in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas"):
        assert op not in plan, op
