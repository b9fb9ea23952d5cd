"""Physical plans: pruning and pushdown reach the scan, pricing needs no join, Python
runs only where pages are parsed, and top-k and last-N use their limited operators."""

from __future__ import annotations

from turnstile.operators import quotes as quote_ops
from turnstile.plans import events, listings, quotes, strategies, trends
from turnstile.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_strategy_pricing_has_no_join_or_python(spark, tables):
    plan = _plan(strategies.apply_strategies(spark, tables))
    for op in ("CartesianProduct", "BroadcastNestedLoopJoin", "SortMergeJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert op not in plan, op
    assert "Generate inline" in plan


def test_scans_read_only_needed_columns(spark, tables):
    plan = _plan(listings.parse_price(spark, tables))
    assert "ReadSchema: struct<url:string,price:string>" in plan
    plan = _plan(events.price_band(spark, tables))
    assert "ReadSchema: struct<event_id:bigint,price_value:double>" in plan


def test_page_filters_reach_the_scan(spark, tables):
    plan = _plan(listings.extract_ticketed_details(spark, tables))
    assert "EqualTo(status,200)" in plan and "IsNotNull(html)" in plan
    assert "MapInArrow" in plan


def test_quotes_and_curves_stay_in_one_projection(spark, tables):
    priced = quote_ops.priced_quotes(quote_ops.normalise_quotes(read_table(spark, tables, "quote_requests")))
    for df in (quote_ops.quote_answers(priced), quote_ops.quote_curve(priced), quotes.revenue_max_price(spark, tables)):
        plan = _plan(df)
        assert "Exchange" not in plan and "Python" not in plan


def test_top_k_and_last_n_use_limited_operators(spark, tables):
    assert "TakeOrderedAndProject" in _plan(strategies.explore_results(spark, tables))
    assert "WindowGroupLimit" in _plan(trends.trend_score(spark, tables))
