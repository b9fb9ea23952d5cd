"""Jobs comparing pricing strategies over past events and what-if scenarios."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions import pricing as pr
from turnstile.operators import scenarios as sc
from turnstile.operators import stats
from turnstile.operators import strategies as st
from turnstile.plans.events import EXPAND_SCENARIOS_SQL
from turnstile.session import materialize, run_dir
from turnstile.sources.reports import store, write_report_json, write_table
from turnstile.sources.results import load_results as load_stored
from turnstile.sources.tables import read_table

AS_OF = "2025-07-01"

#: Every past event under every catalogued strategy without models, with its title (DuckDB).
PRICED_EVENTS_SQL = """
WITH e AS (SELECT event_id, title, event_date, CAST(price_value AS DOUBLE) AS p0, CAST(attendance AS DOUBLE) AS q0,
                  date_diff('day', DATE '2025-07-01', CAST(event_date AS DATE)) AS days
           FROM attended_events),
m AS (SELECT avg(q0) AS m FROM e),
p AS (SELECT e.*, s.strategy,
             CASE s.strategy_type
               WHEN 'time_based' THEN
                 CASE WHEN days > 30 THEN p0 * (1e0 - coalesce(s.early_discount, 2e-1))
                      WHEN days < 7 THEN p0 * (1e0 + coalesce(s.late_premium, 1e-1)) ELSE p0 END
               WHEN 'demand_based' THEN
                 CASE WHEN q0 < 7e-1 * m.m THEN p0 * (1e0 - coalesce(s.low_demand_discount, 15e-2))
                      WHEN q0 > 13e-1 * m.m THEN p0 * (1e0 + coalesce(s.high_demand_premium, 15e-2)) ELSE p0 END
               ELSE p0 END AS p
      FROM e CROSS JOIN pricing_strategies s CROSS JOIN m),
o AS (SELECT *, CASE WHEN p > 0 AND p0 > 0 THEN q0 * pow(p / p0, -12e-1) ELSE q0 END AS q FROM p)
SELECT event_id, 'base' AS scenario_id, strategy, p0 AS original_price, p AS optimized_price,
       CASE WHEN p0 > 0 THEN (p - p0) / p0 * 100e0 ELSE 0e0 END AS price_change_pct,
       q0 AS original_demand, q AS expected_demand,
       CASE WHEN q0 > 0 THEN (q - q0) / q0 * 100e0 ELSE 0e0 END AS demand_change_pct,
       p * q AS revenue, p0 * 3e-1 * q + p0 * 10e0 AS cost, p * q - (p0 * 3e-1 * q + p0 * 10e0) AS profit,
       -12e-1 AS elasticity, title
FROM o
"""

APPLY_STRATEGIES_SQL = f"SELECT * EXCLUDE (title) FROM ({PRICED_EVENTS_SQL}) r"
_RESULTS = APPLY_STRATEGIES_SQL

STRATEGY_SUMMARY_SQL = f"""
SELECT strategy, count(*) AS rows,
       avg(revenue) AS revenue_mean, coalesce(sum(revenue), 0e0) AS revenue_sum, stddev_samp(revenue) AS revenue_std,
       avg(profit) AS profit_mean, coalesce(sum(profit), 0e0) AS profit_sum, stddev_samp(profit) AS profit_std,
       avg(expected_demand) AS expected_demand_mean, coalesce(sum(expected_demand), 0e0) AS expected_demand_sum,
       stddev_samp(expected_demand) AS expected_demand_std,
       avg(price_change_pct) AS price_change_pct_mean, min(price_change_pct) AS price_change_pct_min,
       max(price_change_pct) AS price_change_pct_max,
       avg(demand_change_pct) AS demand_change_pct_mean, min(demand_change_pct) AS demand_change_pct_min,
       max(demand_change_pct) AS demand_change_pct_max
FROM ({_RESULTS}) r GROUP BY strategy
"""

_UPLIFT = f"""
SELECT s.*,
       (s.revenue_sum - b.revenue_sum) / nullif(b.revenue_sum, 0) * 100e0 AS revenue_improvement_pct,
       (s.profit_sum - b.profit_sum) / nullif(b.profit_sum, 0) * 100e0 AS profit_improvement_pct
FROM ({STRATEGY_SUMMARY_SQL}) s LEFT JOIN (SELECT * FROM ({STRATEGY_SUMMARY_SQL}) WHERE strategy = 'Fixed Price') b ON TRUE
"""

STRATEGY_UPLIFT_SQL = f"SELECT strategy, revenue_improvement_pct, profit_improvement_pct FROM ({_UPLIFT}) u"

BEST_STRATEGY_SQL = f"""
SELECT (SELECT strategy FROM ({STRATEGY_SUMMARY_SQL}) ORDER BY revenue_sum DESC, strategy LIMIT 1) AS best_revenue_strategy,
       (SELECT max(revenue_sum) FROM ({STRATEGY_SUMMARY_SQL})) AS revenue_sum,
       (SELECT strategy FROM ({STRATEGY_SUMMARY_SQL}) ORDER BY profit_sum DESC, strategy LIMIT 1) AS best_profit_strategy,
       (SELECT max(profit_sum) FROM ({STRATEGY_SUMMARY_SQL})) AS profit_sum
"""

RECOMMEND_STRATEGY_SQL = f"""
SELECT strategy, price_change_pct_mean, demand_change_pct_mean, revenue_improvement_pct, profit_improvement_pct
FROM ({_UPLIFT}) u
WHERE strategy = (SELECT strategy FROM ({STRATEGY_SUMMARY_SQL}) ORDER BY profit_sum DESC, strategy LIMIT 1)
"""

DISTINCT_STRATEGIES_SQL = f"SELECT DISTINCT strategy FROM ({_RESULTS}) r"

FILTER_STRATEGIES_SQL = f"""
SELECT strategy, revenue_sum, profit_sum FROM ({STRATEGY_SUMMARY_SQL}) s
WHERE strategy IN ('Fixed Price', 'Demand Based')
"""

EXPLORE_RESULTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, event_id, strategy) AS INTEGER) AS rank,
       event_id, title, strategy, optimized_price, expected_demand, revenue, profit
FROM ({PRICED_EVENTS_SQL}) r
ORDER BY revenue DESC NULLS LAST, event_id, strategy LIMIT 10
"""

STRATEGY_COMPARISON_SQL = f"""
SELECT strategy, rows, revenue_sum, profit_sum, revenue_improvement_pct, profit_improvement_pct
FROM ({_UPLIFT}) u WHERE strategy IN ('Fixed Price', 'Early Bird Discount', 'Demand Based')
"""

_TYPE_PRICES = """
WITH e AS (SELECT event_id, event_date, CAST(price_value AS DOUBLE) AS p0, CAST(attendance AS DOUBLE) AS q0,
                  date_diff('day', DATE '2025-07-01', CAST(event_date AS DATE)) AS days
           FROM attended_events),
m AS (SELECT avg(q0) AS m FROM e),
b AS (SELECT greatest(0e0, 5e-1 * min(price_value)) AS lo, coalesce(15e-1 * max(price_value), 1000e0) AS hi
      FROM attended_events)
"""

STRATEGY_TIME_BASED_SQL = f"""{_TYPE_PRICES}
SELECT e.event_id, s.strategy,
       CASE WHEN days > 30 THEN p0 * (1e0 - coalesce(s.early_discount, 2e-1))
            WHEN days < 7 THEN p0 * (1e0 + coalesce(s.late_premium, 1e-1)) ELSE p0 END AS price
FROM e CROSS JOIN pricing_strategies s WHERE s.strategy_type = 'time_based'
"""

STRATEGY_DEMAND_BASED_SQL = f"""{_TYPE_PRICES}
SELECT e.event_id, s.strategy,
       CASE WHEN q0 < 7e-1 * m.m THEN p0 * (1e0 - coalesce(s.low_demand_discount, 15e-2))
            WHEN q0 > 13e-1 * m.m THEN p0 * (1e0 + coalesce(s.high_demand_premium, 15e-2)) ELSE p0 END AS price
FROM e CROSS JOIN m CROSS JOIN pricing_strategies s WHERE s.strategy_type = 'demand_based'
"""

_OBJ = """CASE WHEN o = 'revenue' THEN CASE WHEN -12e-1 < -1 THEN 9e-1 * p0 WHEN -12e-1 > -1 THEN 11e-1 * p0 ELSE p0 END
               WHEN o = 'profit' THEN (3e-1 * p0 + p0) / 2e0 ELSE p0 END"""
_CLAMPED = f"(CASE WHEN p0 IS NULL THEN NULL ELSE greatest(lo, least({_OBJ}, hi)) END)"
_TIMED = f"(CASE WHEN days > 30 THEN {_CLAMPED} * 9e-1 WHEN days < 7 THEN {_CLAMPED} * 11e-1 ELSE {_CLAMPED} END)"
_WEEKEND = f"(CASE WHEN isodow(event_date) >= 6 THEN {_TIMED} * 105e-2 ELSE {_TIMED} END)"

STRATEGY_OPTIMIZE_SQL = f"""{_TYPE_PRICES}
SELECT event_id, strategy, round_even({_WEEKEND} * 100e0, 0) / 100e0 AS price
FROM (SELECT e.*, s.strategy, coalesce(s.objective, 'revenue') AS o, b.lo, b.hi
      FROM e CROSS JOIN b CROSS JOIN pricing_strategies s WHERE s.strategy_type = 'optimize') x
"""

LOAD_RESULTS_SQL = f"""
WITH s AS ({STRATEGY_SUMMARY_SQL})
SELECT strategy, revenue_mean, revenue_sum, profit_mean, profit_sum, expected_demand_mean, expected_demand_sum,
       strategy = (SELECT strategy FROM s ORDER BY revenue_sum DESC, strategy LIMIT 1) AS best_revenue,
       strategy = (SELECT strategy FROM s ORDER BY profit_sum DESC, strategy LIMIT 1) AS best_profit
FROM s
"""

STRATEGY_REPORT_SQL = f"""
WITH u AS ({_UPLIFT}),
b AS (SELECT (SELECT strategy FROM u ORDER BY revenue_sum DESC, strategy LIMIT 1) AS r,
             (SELECT strategy FROM u ORDER BY profit_sum DESC, strategy LIMIT 1) AS p)
SELECT b.r AS best_revenue_strategy, b.p AS best_profit_strategy,
       (SELECT revenue_improvement_pct FROM u WHERE strategy = b.r) AS revenue_improvement_pct,
       (SELECT profit_improvement_pct FROM u WHERE strategy = b.p) AS profit_improvement_pct,
       (SELECT list({{'strategy': strategy, 'rows': rows, 'revenue_sum': revenue_sum, 'profit_sum': profit_sum,
                     'expected_demand_sum': expected_demand_sum,
                     'revenue_improvement_pct': revenue_improvement_pct,
                     'profit_improvement_pct': profit_improvement_pct}} ORDER BY strategy) FROM u) AS summary
FROM b
"""

SCENARIO_STRATEGIES_SQL = f"""
WITH e AS (SELECT event_id, scenario_id, price_value AS p0, attendance AS q0, days_until_event AS days
           FROM ({EXPAND_SCENARIOS_SQL}) x),
m AS (SELECT avg(q0) AS m FROM e),
p AS (SELECT e.*, s.strategy,
             CASE s.strategy_type
               WHEN 'time_based' THEN
                 CASE WHEN days > 30 THEN p0 * (1e0 - coalesce(s.early_discount, 2e-1))
                      WHEN days < 7 THEN p0 * (1e0 + coalesce(s.late_premium, 1e-1)) ELSE p0 END
               WHEN 'demand_based' THEN
                 CASE WHEN q0 < 7e-1 * m.m THEN p0 * (1e0 - coalesce(s.low_demand_discount, 15e-2))
                      WHEN q0 > 13e-1 * m.m THEN p0 * (1e0 + coalesce(s.high_demand_premium, 15e-2)) ELSE p0 END
               ELSE p0 END AS p
      FROM e CROSS JOIN pricing_strategies s CROSS JOIN m),
o AS (SELECT *, CASE WHEN p > 0 AND p0 > 0 THEN q0 * pow(p / p0, -12e-1) ELSE q0 END AS q FROM p)
SELECT event_id, scenario_id, strategy, p0 AS original_price, p AS optimized_price,
       CASE WHEN p0 > 0 THEN (p - p0) / p0 * 100e0 ELSE 0e0 END AS price_change_pct,
       q0 AS original_demand, q AS expected_demand,
       CASE WHEN q0 > 0 THEN (q - q0) / q0 * 100e0 ELSE 0e0 END AS demand_change_pct,
       p * q AS revenue, p0 * 3e-1 * q + p0 * 10e0 AS cost, p * q - (p0 * 3e-1 * q + p0 * 10e0) AS profit,
       -12e-1 AS elasticity
FROM o
"""

CHANGE_BOX_STATS_SQL = f"""
WITH v AS (SELECT strategy, 'price_change_pct' AS measure, price_change_pct AS value FROM ({_RESULTS}) r
           UNION ALL SELECT strategy, 'demand_change_pct', demand_change_pct FROM ({_RESULTS}) r),
q AS (SELECT strategy, measure, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3
      FROM v WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT q.strategy, q.measure, q1, median, q3, q3 - q1 AS iqr,
       min(value) FILTER (WHERE value >= q1 - 15e-1 * (q3 - q1)) AS whisker_low,
       max(value) FILTER (WHERE value <= q3 + 15e-1 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE value < q1 - 15e-1 * (q3 - q1) OR value > q3 + 15e-1 * (q3 - q1)) AS outliers
FROM q JOIN v USING (strategy, measure) WHERE value IS NOT NULL
GROUP BY q.strategy, q.measure, q1, median, q3
"""


_ABOVE = "{a}.{m} - {b}.{m} > 1e-9 * greatest(abs({a}.{m}), abs({b}.{m}))"
_MEASURES = ("revenue", "profit", "expected_demand")

STRATEGY_FRONTIER_SQL = f"""
WITH r AS (SELECT event_id, strategy, optimized_price, expected_demand, revenue, profit FROM ({_RESULTS}) x
           WHERE revenue IS NOT NULL AND profit IS NOT NULL AND expected_demand IS NOT NULL)
SELECT * FROM r WHERE NOT EXISTS (
  SELECT 1 FROM r o WHERE o.event_id = r.event_id AND ({" OR ".join(_ABOVE.format(a="o", b="r", m=m) for m in _MEASURES)})
                      AND NOT ({" OR ".join(_ABOVE.format(a="r", b="o", m=m) for m in _MEASURES)}))
"""


def _catalogue(spark: SparkSession, tables: str, kind: str | None = None) -> DataFrame:
    """The strategy catalogue, or its strategies of one type."""
    catalogue = read_table(spark, tables, "pricing_strategies")
    return catalogue if kind is None else catalogue.where(F.col("strategy_type") == kind)


def _events(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "attended_events")


def priced_events(spark: SparkSession, tables: str, as_of: str = AS_OF, elasticity: float = pr.DEFAULT_ELASTICITY, passthrough: Sequence[str] = ()) -> DataFrame:
    """Every past event under every catalogued strategy, without models."""
    return st.apply_strategies(_events(spark, tables), _catalogue(spark, tables), elasticity, as_of, passthrough=passthrough)


def apply_strategies(spark: SparkSession, tables: str) -> DataFrame:
    return priced_events(spark, tables)


def strategy_time_based(spark: SparkSession, tables: str, as_of: str = AS_OF) -> DataFrame:
    """Price of each event under each time-based strategy."""
    return st.strategy_prices(_events(spark, tables), _catalogue(spark, tables, "time_based"), as_of)


def strategy_demand_based(spark: SparkSession, tables: str, as_of: str = AS_OF) -> DataFrame:
    """Price of each event under each demand-based strategy."""
    return st.strategy_prices(_events(spark, tables), _catalogue(spark, tables, "demand_based"), as_of)


def strategy_optimize(spark: SparkSession, tables: str, as_of: str = AS_OF, elasticity: float = pr.DEFAULT_ELASTICITY) -> DataFrame:
    """Price of each event under each optimising strategy, its own price as base."""
    events = _events(spark, tables)
    bounds = stats.price_bounds(events)
    return st.strategy_prices(
        events,
        _catalogue(spark, tables, "optimize"),
        as_of,
        elasticity,
        base_price=F.col("p0"),
        lower=bounds.select("lower").scalar(),
        upper=bounds.select("upper").scalar(),
    )


def strategy_summary(spark: SparkSession, tables: str) -> DataFrame:
    return st.strategy_summary(priced_events(spark, tables))


def summary_with_uplift(spark: SparkSession, tables: str) -> DataFrame:
    """The summary with uplifts. Its few rows are stored first, so that looking up the
    baseline and the winners doesn't price all events again."""
    return st.with_uplift(materialize(strategy_summary(spark, tables)))


def strategy_uplift(spark: SparkSession, tables: str) -> DataFrame:
    return summary_with_uplift(spark, tables).select("strategy", "revenue_improvement_pct", "profit_improvement_pct")


def best_strategy(spark: SparkSession, tables: str) -> DataFrame:
    return st.best_strategies(strategy_summary(spark, tables))


def strategy_report(spark: SparkSession, tables: str) -> DataFrame:
    """The one-row strategy report, written as JSON beside the summary table."""
    summary = summary_with_uplift(spark, tables)
    root = run_dir(spark, "strategy_report")
    stored = store(summary, f"{root}/summary")
    return write_report_json(st.strategy_report(stored), f"{root}/report")


def recommend_strategy(spark: SparkSession, tables: str) -> DataFrame:
    return st.recommend(summary_with_uplift(spark, tables))


def change_box_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Box-plot statistics of price and demand changes per strategy."""
    results = priced_events(spark, tables)
    long = results.select("strategy", "price_change_pct", "demand_change_pct").unpivot(
        ["strategy"], ["price_change_pct", "demand_change_pct"], "measure", "value"
    )
    return stats.box_stats(long, ["strategy", "measure"])


def strategy_frontier(spark: SparkSession, tables: str) -> DataFrame:
    """Per event, the strategies that none beats in revenue, profit and demand at once."""
    results = priced_events(spark, tables)
    return st.frontier(results.select("event_id", "strategy", "optimized_price", "expected_demand", "revenue", "profit"))


def distinct_strategies(spark: SparkSession, tables: str) -> DataFrame:
    return priced_events(spark, tables).select("strategy").distinct()


def filter_strategies(spark: SparkSession, tables: str, selected: Sequence[str] = (st.BASELINE, "Demand Based")) -> DataFrame:
    return st.filter_strategies(strategy_summary(spark, tables), selected)


def explore_results(
    spark: SparkSession,
    tables: str,
    selected: Sequence[str] | None = None,
    sort_by: str = "revenue_desc",
    k: int = 10,
) -> DataFrame:
    """Top priced event-strategy rows for the selected strategies."""
    results = priced_events(spark, tables, passthrough=["title"])
    top = st.explore_results(results, selected, sort_by, k)
    return top.select("rank", "event_id", "title", "strategy", "optimized_price", "expected_demand", "revenue", "profit")


def load_results(spark: SparkSession, tables: str) -> DataFrame:
    """Store the priced results, then load them and rebuild the missing summary."""
    root = run_dir(spark, "results")
    write_table(priced_events(spark, tables), f"{root}/results")
    return load_stored(spark, f"{root}/results", f"{root}/summary")


def strategy_comparison(
    spark: SparkSession,
    tables: str,
    names: Sequence[str] = (st.BASELINE, "Early Bird Discount", "Demand Based"),
    baseline: str = st.BASELINE,
) -> DataFrame:
    """Totals of fixed, early-bird and demand-based pricing over all past events and
    their uplift over fixed prices."""
    catalogue = _catalogue(spark, tables).where(F.col("strategy").isin(list(names)))
    results = st.apply_strategies(_events(spark, tables), catalogue, pr.DEFAULT_ELASTICITY, AS_OF)
    summary = st.with_uplift(materialize(st.strategy_summary(results)), baseline)
    return summary.select("strategy", "rows", "revenue_sum", "profit_sum", "revenue_improvement_pct", "profit_improvement_pct")


def scenario_strategies(spark: SparkSession, tables: str, n: int = 5) -> DataFrame:
    """Every what-if scenario under every catalogued strategy."""
    scenarios = sc.expand_scenarios(_events(spark, tables), n=n, as_of=AS_OF)
    return st.apply_strategies(scenarios, _catalogue(spark, tables), pr.DEFAULT_ELASTICITY, AS_OF, days_col="days_until_event")
