"""Each job against the DuckDB SQL that states what it returns, at sf0.01."""

from __future__ import annotations

import pytest

from tests.oracle import compare
from turnstile.plans import events, listings, quotes, strategies, trends
from turnstile.streaming import jobs as streams

CASES = [
    ("describe_events", events.describe_events, events.DESCRIBE_EVENTS_SQL),
    ("histogram", events.histogram, events.HISTOGRAM_SQL),
    ("density_curve", events.density_curve, events.DENSITY_CURVE_SQL),
    ("weekday_counts", events.weekday_counts, events.WEEKDAY_COUNTS_SQL),
    ("weekday_effect", events.weekday_effect, events.WEEKDAY_EFFECT_SQL),
    ("calendar_features", events.calendar_features, events.CALENDAR_FEATURES_SQL),
    ("price_category", events.price_category, events.PRICE_CATEGORY_SQL),
    ("price_band", events.price_band, events.PRICE_BAND_SQL),
    ("price_bounds", events.price_bounds, events.PRICE_BOUNDS_SQL),
    ("price_elasticity", events.price_elasticity, events.PRICE_ELASTICITY_SQL),
    ("category_price_elasticity", events.category_price_elasticity, events.CATEGORY_PRICE_ELASTICITY_SQL),
    ("impute_median", events.impute_median, events.IMPUTE_MEDIAN_SQL),
    ("train_test_split", events.train_test_split, events.TRAIN_TEST_SPLIT_SQL),
    ("expand_scenarios", events.expand_scenarios, events.EXPAND_SCENARIOS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, tables, name, job, sql):
    compare(job(spark, tables), tables, sql)

CASES_2 = [
    ("interest_over_time", trends.interest_over_time, trends.INTEREST_OVER_TIME_SQL),
    ("trend_score", trends.trend_score, trends.TREND_SCORE_SQL),
    ("join_trend_score", trends.join_trend_score, trends.JOIN_TREND_SCORE_SQL),
    ("interest_by_region", trends.interest_by_region, trends.INTEREST_BY_REGION_SQL),
    ("related_queries", trends.related_queries, trends.RELATED_QUERIES_SQL),
    ("related_topics", trends.related_topics, trends.RELATED_TOPICS_SQL),
    ("demand_features", trends.demand_features, trends.DEMAND_FEATURES_SQL),
    ("pricing_features", trends.pricing_features, trends.PRICING_FEATURES_SQL),
    ("trend_correlation", trends.trend_correlation, trends.TREND_CORRELATION_SQL),
    ("quote_defaults", quotes.quote_defaults, quotes.QUOTE_DEFAULTS_SQL),
    ("objective_price", quotes.objective_price, quotes.OBJECTIVE_PRICE_SQL),
    ("constrain_price", quotes.constrain_price, quotes.CONSTRAIN_PRICE_SQL),
    ("optimize_price", quotes.optimize_price, quotes.OPTIMIZE_PRICE_SQL),
    ("elasticity_class", quotes.elasticity_class, quotes.ELASTICITY_CLASS_SQL),
    ("price_tiers", quotes.price_tiers, quotes.PRICE_TIERS_SQL),
    ("quote_prices", quotes.quote_prices, quotes.QUOTE_PRICES_SQL),
    ("demand_curve", quotes.demand_curve, quotes.DEMAND_CURVE_SQL),
    ("revenue_max_price", quotes.revenue_max_price, quotes.REVENUE_MAX_PRICE_SQL),
    ("format_quotes", quotes.format_quotes, quotes.FORMAT_QUOTES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES_2, ids=[c[0] for c in CASES_2])
def test_trend_and_quote_jobs_match_sql(spark, tables, name, job, sql):
    compare(job(spark, tables), tables, sql)


CASES_3 = [
    ("apply_strategies", strategies.apply_strategies, strategies.APPLY_STRATEGIES_SQL),
    ("strategy_time_based", strategies.strategy_time_based, strategies.STRATEGY_TIME_BASED_SQL),
    ("strategy_demand_based", strategies.strategy_demand_based, strategies.STRATEGY_DEMAND_BASED_SQL),
    ("strategy_optimize", strategies.strategy_optimize, strategies.STRATEGY_OPTIMIZE_SQL),
    ("load_results", strategies.load_results, strategies.LOAD_RESULTS_SQL),
    ("strategy_summary", strategies.strategy_summary, strategies.STRATEGY_SUMMARY_SQL),
    ("strategy_uplift", strategies.strategy_uplift, strategies.STRATEGY_UPLIFT_SQL),
    ("best_strategy", strategies.best_strategy, strategies.BEST_STRATEGY_SQL),
    ("recommend_strategy", strategies.recommend_strategy, strategies.RECOMMEND_STRATEGY_SQL),
    ("distinct_strategies", strategies.distinct_strategies, strategies.DISTINCT_STRATEGIES_SQL),
    ("filter_strategies", strategies.filter_strategies, strategies.FILTER_STRATEGIES_SQL),
    ("explore_results", strategies.explore_results, strategies.EXPLORE_RESULTS_SQL),
    ("strategy_comparison", strategies.strategy_comparison, strategies.STRATEGY_COMPARISON_SQL),
    ("change_box_stats", strategies.change_box_stats, strategies.CHANGE_BOX_STATS_SQL),
    ("parse_price", listings.parse_price, listings.PARSE_PRICE_SQL),
    ("latest_event_details", listings.latest_event_details, listings.LATEST_EVENT_DETAILS_SQL),
    ("parse_event_date", listings.parse_event_date, listings.PARSE_EVENT_DATE_SQL),
    ("land_enriched_listings", listings.land_enriched_listings, listings.LAND_ENRICHED_LISTINGS_SQL),
    ("scenario_strategies", strategies.scenario_strategies, strategies.SCENARIO_STRATEGIES_SQL),
    ("source_price_profile", listings.source_price_profile, listings.SOURCE_PRICE_PROFILE_SQL),
    ("quote_curve", quotes.quote_curve, quotes.QUOTE_CURVE_SQL),
    ("strategy_report", strategies.strategy_report, strategies.STRATEGY_REPORT_SQL),
    ("trends_report", trends.trends_report, trends.TRENDS_REPORT_SQL),
    ("stream_quote_pricing", streams.stream_quote_pricing, quotes.STREAM_QUOTE_PRICING_SQL),
    ("stream_trend_scores", streams.stream_trend_scores, trends.TREND_SCORE_SQL),
    ("score_quotes", quotes.score_quotes, quotes.SCORE_QUOTES_SQL),
    ("stream_demand_repricing", streams.stream_demand_repricing, quotes.DEMAND_REPRICING_SQL),
    ("listing_price_history", listings.listing_price_history, listings.LISTING_PRICE_HISTORY_SQL),
    ("competitor_prices", listings.competitor_prices, listings.COMPETITOR_PRICES_SQL),
    ("crawl_quality_report", listings.crawl_quality_report, listings.CRAWL_QUALITY_SQL),
    ("label_listings", listings.label_listings, listings.LABEL_LISTINGS_SQL),
    ("realised_elasticity", quotes.realised_elasticity, quotes.REALISED_ELASTICITY_SQL),
    ("crawl_outage_alerts", streams.crawl_outage_alerts, listings.CRAWL_OUTAGES_SQL),
    ("trend_score_at_request", trends.trend_score_at_request, trends.TREND_SCORE_AT_REQUEST_SQL),
    ("pooled_organizer_elasticity", events.pooled_organizer_elasticity, events.POOLED_ORGANIZER_ELASTICITY_SQL),
    ("strategy_frontier", strategies.strategy_frontier, strategies.STRATEGY_FRONTIER_SQL),
    ("keyword_interest_trend", trends.keyword_interest_trend, trends.KEYWORD_INTEREST_TREND_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES_3, ids=[c[0] for c in CASES_3])
def test_strategy_and_listing_jobs_match_sql(spark, tables, name, job, sql):
    compare(job(spark, tables), tables, sql)


def test_market_reach_is_within_a_twentieth(spark, tables):
    compare(listings.market_reach(spark, tables), tables, listings.MARKET_REACH_SQL, tol=0.05)


ALL_CASES = CASES + CASES_2 + CASES_3


@pytest.mark.parametrize("name,job,sql", ALL_CASES, ids=[c[0] for c in ALL_CASES])
def test_jobs_match_sql_on_tables_with_nulls_and_repeats(spark, odd_tables, name, job, sql):
    compare(job(spark, odd_tables), odd_tables, sql)
