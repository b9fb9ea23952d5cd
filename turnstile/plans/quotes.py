"""Jobs answering quote requests: defaults, prices, tiers, curves and display text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions import pricing as pr
from turnstile.functions.labels import elasticity_class as klass
from turnstile.operators import quotes as q
from turnstile.operators import sales
from turnstile.operators.joins import join_on_unique_key
from turnstile.session import output_dir
from turnstile.sources.reports import store
from turnstile.sources.tables import read_table


#: Quote requests with the form defaults filled in (DuckDB).
NORMALISED_QUOTES_SQL = """
SELECT request_id, requested_at,
       coalesce(nullif(price_value, 0), 25e0) AS list_price,
       coalesce(nullif(attendance, 0), 100) AS attendance,
       CAST(coalesce(nullif(days_until_event, 0), 30) AS INTEGER) AS days_until_event,
       CASE WHEN is_weekend = 1 THEN 1 ELSE 0 END AS is_weekend,
       coalesce(elasticity, -12e-1) AS elasticity,
       coalesce(objective, 'revenue') AS objective
FROM quote_requests
"""


def objective_price_sql(base: str, objective: str) -> str:
    return f"""(CASE WHEN {objective} = 'revenue' THEN
                 CASE WHEN elasticity < -1 THEN 9e-1 * {base} WHEN elasticity > -1 THEN 11e-1 * {base}
                      ELSE {base} END
               WHEN {objective} = 'profit' THEN (3e-1 * {base} + {base}) / 2e0
               ELSE {base} END)"""


def optimized_price_sql(base: str, objective: str, lower: str = "0e0", upper: str = "1000e0") -> str:
    clamped = f"greatest({lower}, least({objective_price_sql(base, objective)}, {upper}))"
    timed = f"(CASE WHEN days_until_event > 30 THEN {clamped} * 9e-1 WHEN days_until_event < 7 THEN {clamped} * 11e-1 ELSE {clamped} END)"
    weekend = f"(CASE WHEN is_weekend = 1 THEN {timed} * 105e-2 ELSE {timed} END)"
    return f"(round_even({weekend} * 100e0, 0) / 100e0)"


QUOTE_DEFAULTS_SQL = f"""
SELECT request_id, list_price, attendance, days_until_event, is_weekend, elasticity, objective,
       CAST(requested_at AS DATE) + days_until_event AS event_date
FROM ({NORMALISED_QUOTES_SQL}) q
"""

OBJECTIVE_PRICE_SQL = f"""
SELECT request_id, {objective_price_sql("list_price", "objective")} AS objective_price
FROM ({NORMALISED_QUOTES_SQL}) q
"""

CONSTRAIN_PRICE_SQL = f"""
SELECT request_id, greatest(0e0, least({objective_price_sql("list_price", "objective")}, 1000e0)) AS constrained_price
FROM ({NORMALISED_QUOTES_SQL}) q
"""

OPTIMIZE_PRICE_SQL = f"""
SELECT request_id, {optimized_price_sql("list_price", "objective")} AS optimized_price
FROM ({NORMALISED_QUOTES_SQL}) q
"""

ELASTICITY_CLASS_SQL = f"""
SELECT request_id, elasticity,
       CASE WHEN elasticity < -1 THEN 'elastic' WHEN elasticity > -1 THEN 'inelastic' ELSE 'unit elastic' END AS class
FROM ({NORMALISED_QUOTES_SQL}) q
"""

_TIERS_3 = """(VALUES (1, 'Basic', 8e-1, ['Standard admission', 'Basic amenities']),
        (2, 'Standard', 1e0, ['Standard admission', 'Basic amenities', 'Premium seating']),
        (3, 'Premium', 13e-1, ['Standard admission', 'Basic amenities', 'Premium seating', 'VIP access',
                               'Complimentary refreshments'])) AS t(tier_no, tier, multiplier, features)"""

_PRICED_QUOTES = f"""
SELECT q.*, {optimized_price_sql("list_price", "objective")} AS optimal_price,
       {optimized_price_sql("list_price", "'revenue'")} AS revenue_price
FROM ({NORMALISED_QUOTES_SQL}) q
"""

PRICE_TIERS_SQL = f"""
SELECT p.request_id, t.tier_no, t.tier, round_even(p.revenue_price * t.multiplier * 100e0, 0) / 100e0 AS price,
       t.features
FROM ({_PRICED_QUOTES}) p, {_TIERS_3}
"""

QUOTE_PRICES_SQL = f"""
SELECT request_id, optimal_price,
       attendance * pow(optimal_price / list_price, elasticity) AS expected_demand,
       optimal_price * (attendance * pow(optimal_price / list_price, elasticity)) AS projected_revenue,
       round_even(revenue_price * 8e-1 * 100e0, 0) / 100e0 AS basic_price,
       round_even(revenue_price * 1e0 * 100e0, 0) / 100e0 AS standard_price,
       round_even(revenue_price * 13e-1 * 100e0, 0) / 100e0 AS premium_price
FROM ({_PRICED_QUOTES}) p
"""

_CURVE = f"""
SELECT p.request_id, CAST(k AS INTEGER) AS point, p.attendance, p.elasticity, p.revenue_price AS anchor,
       CASE WHEN k = 99 THEN 2e0 * p.revenue_price
            ELSE greatest(1e0, p.revenue_price / 2e0)
                 + k * ((2e0 * p.revenue_price - greatest(1e0, p.revenue_price / 2e0)) / 99e0) END AS price
FROM ({_PRICED_QUOTES}) p, range(100) t(k)
"""

DEMAND_CURVE_SQL = f"""
SELECT request_id, point, price, attendance * pow(price / anchor, elasticity) AS demand,
       price * (attendance * pow(price / anchor, elasticity)) AS revenue
FROM ({_CURVE}) c
"""

REVENUE_MAX_PRICE_SQL = f"""
WITH c AS ({DEMAND_CURVE_SQL}),
m AS (SELECT request_id, max(revenue) AS top FROM c GROUP BY request_id),
b AS (SELECT c.request_id, min(c.point) AS point FROM c JOIN m USING (request_id)
      WHERE c.revenue >= m.top - 1e-9 * abs(m.top) GROUP BY c.request_id)
SELECT c.request_id, c.point, c.price, c.demand, c.revenue FROM c JOIN b USING (request_id, point)
"""

QUOTE_CURVE_SQL = f"""
WITH c AS (SELECT p.request_id, CAST(k AS INTEGER) AS point, p.attendance, p.elasticity, p.list_price,
                  CASE WHEN k = 99 THEN 2e0 * p.optimal_price
                       ELSE greatest(1e0, p.optimal_price / 2e0)
                            + k * ((2e0 * p.optimal_price - greatest(1e0, p.optimal_price / 2e0)) / 99e0) END AS price
           FROM ({_PRICED_QUOTES}) p, range(100) t(k)),
d AS (SELECT request_id, point, price, attendance * pow(price / list_price, elasticity) AS demand FROM c),
r AS (SELECT *, price * demand AS revenue FROM d),
m AS (SELECT request_id, max(demand) AS md, max(revenue) AS mr FROM r GROUP BY request_id)
SELECT r.request_id, r.point, r.price, r.demand, r.revenue,
       CASE WHEN m.mr > 0 THEN r.revenue * (m.md / m.mr) ELSE r.revenue * 1e-2 END AS scaled_revenue
FROM r JOIN m USING (request_id)
"""

STREAM_QUOTE_PRICING_SQL = f"""
SELECT request_id, requested_at, optimal_price,
       attendance * pow(optimal_price / list_price, elasticity) AS expected_demand,
       optimal_price * (attendance * pow(optimal_price / list_price, elasticity)) AS projected_revenue,
       round_even(revenue_price * 8e-1 * 100e0, 0) / 100e0 AS basic_price,
       round_even(revenue_price * 1e0 * 100e0, 0) / 100e0 AS standard_price,
       round_even(revenue_price * 13e-1 * 100e0, 0) / 100e0 AS premium_price
FROM ({_PRICED_QUOTES}) p
"""

#: Tickets, revenue and latest price of every request with usable sales reports.
REQUEST_SALES_SQL = """
SELECT request_id, CAST(sum(tickets_sold) AS BIGINT) AS tickets_sold, sum(accepted_price * tickets_sold) AS revenue,
       arg_max(accepted_price, sale_date) AS current_price
FROM (SELECT *, row_number() OVER (PARTITION BY request_id, sale_date ORDER BY reported_at DESC,
                                   tickets_sold DESC NULLS LAST, accepted_price DESC NULLS LAST) AS place
      FROM quote_outcomes)
WHERE place = 1 AND tickets_sold IS NOT NULL AND accepted_price IS NOT NULL GROUP BY request_id
"""

SCORE_QUOTES_SQL = f"""
WITH s AS (SELECT *, revenue / nullif(tickets_sold, 0) AS charged_price FROM ({REQUEST_SALES_SQL})),
e AS (SELECT p.request_id, p.optimal_price, s.charged_price, s.tickets_sold, s.revenue,
             CASE WHEN s.charged_price > 0 THEN attendance * pow(s.charged_price / list_price, elasticity) END AS expected_tickets,
             optimal_price * (attendance * pow(optimal_price / list_price, elasticity)) AS projected_revenue
      FROM ({_PRICED_QUOTES}) p JOIN s USING (request_id))
SELECT request_id, optimal_price, charged_price, charged_price / nullif(optimal_price, 0) AS price_ratio, expected_tickets,
       tickets_sold, tickets_sold / nullif(expected_tickets, 0) AS demand_ratio, projected_revenue, revenue,
       revenue / nullif(projected_revenue, 0) AS revenue_ratio
FROM e
"""

REALISED_ELASTICITY_SQL = f"""
WITH d AS (SELECT request_id, ln(accepted_price) AS x, ln(tickets_sold) AS y
           FROM (SELECT *, row_number() OVER (PARTITION BY request_id, sale_date ORDER BY reported_at DESC,
                                              tickets_sold DESC NULLS LAST, accepted_price DESC NULLS LAST) AS place
                 FROM quote_outcomes) WHERE place = 1 AND tickets_sold > 0 AND accepted_price > 0),
r AS (SELECT request_id, regr_sxx(y, x) AS sxx, regr_sxy(y, x) AS sxy, count(*) AS days FROM d GROUP BY request_id HAVING min(x) < max(x)),
q AS (SELECT n.request_id, n.elasticity, e.category FROM ({QUOTE_DEFAULTS_SQL}) n JOIN quote_requests USING (request_id)
      LEFT JOIN attended_events e USING (event_id))
SELECT category, sum(sxy) / sum(sxx) AS realised_elasticity, avg(elasticity) AS assumed_elasticity, count(*) AS requests,
       CAST(sum(days) AS BIGINT) AS sales_days
FROM r JOIN q USING (request_id) GROUP BY category
"""

DEMAND_REPRICING_SQL = f"""
WITH s AS ({REQUEST_SALES_SQL}), m AS (SELECT avg(tickets_sold) AS m FROM s)
SELECT request_id, tickets_sold, current_price,
       current_price * CASE WHEN tickets_sold < 7e-1 * m THEN 85e-2 WHEN tickets_sold > 13e-1 * m THEN 115e-2 ELSE 1e0 END AS new_price
FROM s, m
"""

FORMAT_QUOTES_SQL = f"""
WITH p AS ({_PRICED_QUOTES}),
t AS (SELECT p.request_id,
             string_agg(t.tier || ' $' || format('{{:.2f}}', round_even(p.revenue_price * t.multiplier * 100e0, 0) / 100e0)
                        || ' (' || array_to_string(t.features, ', ') || ')', '; ' ORDER BY t.tier_no) AS tiers_text
      FROM p, {_TIERS_3} GROUP BY p.request_id)
SELECT p.request_id, '$' || format('{{:.2f}}', p.optimal_price) AS optimal_price_text,
       CAST(CAST(trunc(attendance * pow(optimal_price / list_price, elasticity)) AS BIGINT) AS VARCHAR)
         AS expected_demand_text,
       '$' || format('{{:,.2f}}', optimal_price * (attendance * pow(optimal_price / list_price, elasticity)))
         AS projected_revenue_text,
       t.tiers_text
FROM p JOIN t USING (request_id)
"""


def _normalised(spark: SparkSession, tables: str) -> DataFrame:
    return q.normalise_quotes(read_table(spark, tables, "quote_requests"))


def quote_defaults(spark: SparkSession, tables: str) -> DataFrame:
    """Requests with the form defaults filled in and the event date derived."""
    return _normalised(spark, tables).select(
        "request_id", "list_price", "attendance", "days_until_event", "is_weekend",
        "elasticity", "objective", "event_date",
    )


def objective_price(spark: SparkSession, tables: str) -> DataFrame:
    """List price adjusted for each request's objective and elasticity."""
    df = _normalised(spark, tables)
    return df.select(
        "request_id",
        pr.objective_price(F.col("list_price"), F.col("elasticity"), F.col("objective")).alias("objective_price"),
    )


def constrain_price(spark: SparkSession, tables: str, lower: float = pr.DEFAULT_LOWER, upper: float = pr.DEFAULT_UPPER) -> DataFrame:
    """Objective price clamped into [lower, upper]."""
    df = _normalised(spark, tables)
    p = pr.objective_price(F.col("list_price"), F.col("elasticity"), F.col("objective"))
    return df.select("request_id", pr.clamp(p, lower, upper).alias("constrained_price"))


def optimize_price(
    spark: SparkSession, tables: str, lower: float = pr.DEFAULT_LOWER, upper: float = pr.DEFAULT_UPPER
) -> DataFrame:
    """Recommended price per request, with the objective's price kept in [lower, upper]."""
    df = _normalised(spark, tables)
    return df.select("request_id", q.quote_price(F.col("list_price"), F.col("objective"), lower, upper).alias("optimized_price"))


def quote_acceptance_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Recommended prices checked against the attendance of the quoted events."""
    return q.acceptance_curve(q.priced_quotes(_normalised(spark, tables)), read_table(spark, tables, "attended_events"))


def score_quotes(spark: SparkSession, tables: str) -> DataFrame:
    """Recommended prices scored against what organisers charged and sold."""
    return sales.score_quotes(q.priced_quotes(_normalised(spark, tables)), read_table(spark, tables, "quote_outcomes"))


def elasticity_class(spark: SparkSession, tables: str) -> DataFrame:
    """Elastic / inelastic / unit elastic class of each request's elasticity."""
    df = _normalised(spark, tables)
    return df.select("request_id", "elasticity", klass(F.col("elasticity")).alias("class"))


def price_tiers(spark: SparkSession, tables: str, count: int = 3) -> DataFrame:
    """Named ticket tiers per request around its revenue price."""
    return q.price_tiers(_normalised(spark, tables), count)


def demand_curve(
    spark: SparkSession, tables: str, prices: Sequence[float] | None = None, elasticity: float | None = None
) -> DataFrame:
    """Price-demand-revenue curve per request: at 100 prices around its own, or at ``prices``."""
    return q.demand_curve(_normalised(spark, tables), prices=prices, elasticity=elasticity)


def revenue_max_price(spark: SparkSession, tables: str) -> DataFrame:
    """The revenue-maximising curve point per request."""
    return q.revenue_max_price(_normalised(spark, tables))


def quote_prices(spark: SparkSession, tables: str) -> DataFrame:
    """Quote answers, written to the quotes table and read back from it."""
    answers = q.quote_answers(q.priced_quotes(_normalised(spark, tables)))
    return store(answers, f"{output_dir(spark)}/quotes")


def quote_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Demand and scaled revenue over 100 prices per quote."""
    return q.quote_curve(q.priced_quotes(_normalised(spark, tables)))


def format_quotes(spark: SparkSession, tables: str) -> DataFrame:
    """Display strings of each quote."""
    return q.format_quotes(q.priced_quotes(_normalised(spark, tables)))


def realised_elasticity(spark: SparkSession, tables: str) -> DataFrame:
    """How sales really react to price changes, per category, against what quotes assumed."""
    events = read_table(spark, tables, "attended_events").select(F.col("event_id").alias("_event"), "category")
    quotes = join_on_unique_key(_normalised(spark, tables), events, "event_id", "_event", "left")
    return sales.realised_elasticity(read_table(spark, tables, "quote_outcomes"), quotes.select("request_id", "category", "elasticity"))
