"""Jobs over past events: summaries, charts data, labels, elasticity and splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.labels import price_band as band
from turnstile.functions.labels import price_category as category
from turnstile.functions.pricing import DEFAULT_ELASTICITY
from turnstile.operators import features as feat
from turnstile.operators import scenarios as sc
from turnstile.operators import stats
from turnstile.operators.joins import join_on_unique_key
from turnstile.operators.price_plan import plan_prices
from turnstile.plans.oracle_parts import EVENT_VALUES_SQL, uniform_sql
from turnstile.sources.tables import read_table

DESCRIBE_EVENTS_SQL = f"""
SELECT "column", count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM (VALUES ('price_value'), ('attendance'), ('description_length')) n("column")
LEFT JOIN ({EVENT_VALUES_SQL}) v USING ("column") GROUP BY "column"
"""

_CHART_VALUES = f"""SELECT * FROM ({EVENT_VALUES_SQL}) v
WHERE value IS NOT NULL AND "column" IN ('price_value', 'attendance')"""

HISTOGRAM_SQL = f"""
WITH v AS ({_CHART_VALUES}),
r AS (SELECT "column",
             CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
             CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
      FROM v GROUP BY "column"),
b AS (SELECT "column", lo, hi, (hi - lo) / 20e0 AS w, CAST(i AS INTEGER) AS bin FROM r, range(20) t(i))
SELECT b."column", b.bin, b.lo + b.bin * b.w AS lower, b.lo + (b.bin + 1) * b.w AS upper,
       (SELECT count(*) FROM v WHERE v."column" = b."column" AND v.value >= b.lo + b.bin * b.w
          AND (v.value < b.lo + (b.bin + 1) * b.w OR (b.bin = 19 AND v.value <= b.hi))) AS count
FROM b
"""

DENSITY_CURVE_SQL = f"""
WITH v AS ({_CHART_VALUES}),
s AS (SELECT "column", count(*) AS n, min(value) AS lo, max(value) AS hi,
             stddev_samp(value) * pow(count(*), -0.2) AS h
      FROM v GROUP BY "column" HAVING count(*) >= 2),
g AS (SELECT s.*, CAST(k AS INTEGER) AS point, lo + k * ((hi - lo) / 199e0) AS x
      FROM s, range(200) t(k) WHERE h > 0)
SELECT g."column", g.point, g.x,
       sum(exp(-0.5 * ((g.x - v.value) / g.h) * ((g.x - v.value) / g.h))) / sqrt(2 * pi()) / (g.n * g.h) AS density,
       sum(exp(-0.5 * ((g.x - v.value) / g.h) * ((g.x - v.value) / g.h))) / sqrt(2 * pi()) / (g.n * g.h)
         * g.n * ((g.hi - g.lo) / 20e0) AS scaled
FROM g JOIN v ON v."column" = g."column"
GROUP BY g."column", g.point, g.x, g.n, g.h, g.lo, g.hi
"""

WEEKDAY_COUNTS_SQL = """
SELECT CAST(d.i AS INTEGER) AS day_of_week, dayname(DATE '2024-01-01' + CAST(d.i AS INTEGER)) AS day_name,
       count(e.event_id) AS events
FROM range(7) d(i) LEFT JOIN attended_events e ON isodow(e.event_date) - 1 = d.i
GROUP BY 1, 2
"""

WEEKDAY_EFFECT_SQL = """
SELECT CAST(isodow(event_date) - 1 AS INTEGER) AS day_of_week, avg(attendance) AS mean_attendance
FROM attended_events WHERE event_date IS NOT NULL GROUP BY 1
"""

CALENDAR_FEATURES_SQL = """
SELECT event_id, dayname(event_date) AS day_name,
       CASE WHEN isodow(event_date) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       CAST(date_diff('day', DATE '2025-07-01', CAST(event_date AS DATE)) AS INTEGER) AS days_until_event
FROM attended_events
"""

PRICE_CATEGORY_SQL = """
SELECT event_id, CASE WHEN price_value IS NULL OR price_value = 0 THEN 'Free'
                      WHEN price_value < 20 THEN 'Low' WHEN price_value < 50 THEN 'Medium'
                      ELSE 'High' END AS price_category
FROM attended_events
"""

PRICE_BAND_SQL = """
SELECT event_id, CASE WHEN price_value IS NULL OR price_value <= 0 THEN NULL
                      WHEN price_value <= 15 THEN 'Very Low' WHEN price_value <= 30 THEN 'Low'
                      WHEN price_value <= 50 THEN 'Medium' WHEN price_value <= 100 THEN 'High'
                      ELSE 'Very High' END AS price_band
FROM attended_events
"""

PRICE_BOUNDS_SQL = """
SELECT coalesce(greatest(0e0, 5e-1 * min(price_value)), 0e0) AS lower,
       coalesce(15e-1 * max(price_value), 1000e0) AS upper
FROM attended_events
"""

_PAIRS = """SELECT *, CASE WHEN price_value > 0 AND attendance > 0 THEN ln(price_value) END AS lp,
       CASE WHEN price_value > 0 AND attendance > 0 THEN ln(attendance) END AS lq FROM attended_events"""

PRICE_ELASTICITY_SQL = f"""
SELECT CASE WHEN count(lp) < 10 THEN NULL
            ELSE coalesce(CASE WHEN isnan(regr_slope(lq, lp)) THEN NULL ELSE regr_slope(lq, lp) END, 0e0)
       END AS elasticity,
       count(lp) AS pairs
FROM ({_PAIRS}) p
"""

CATEGORY_PRICE_ELASTICITY_SQL = f"""
SELECT category, elasticity, pairs,
       CASE WHEN elasticity < -1 THEN 'elastic' WHEN elasticity > -1 THEN 'inelastic'
            WHEN elasticity = -1 THEN 'unit elastic' END AS class
FROM (SELECT category,
             CASE WHEN count(lp) < 10 THEN NULL
                  ELSE coalesce(CASE WHEN isnan(regr_slope(lq, lp)) THEN NULL ELSE regr_slope(lq, lp) END, 0e0)
             END AS elasticity,
             count(lp) AS pairs
      FROM ({_PAIRS}) p GROUP BY category)
"""

POOLED_ORGANIZER_ELASTICITY_SQL = f"""
WITH p AS (SELECT organizer, lp AS x, lq AS y FROM ({_PAIRS}) WHERE lp IS NOT NULL),
g AS (SELECT CASE WHEN min(x) < max(x) THEN regr_slope(y, x) ELSE 0e0 END AS e,
             CASE WHEN min(x) < max(x) THEN var_pop(x) ELSE 0e0 END AS v FROM p),
o AS (SELECT organizer, count(*) AS pairs, CASE WHEN min(x) < max(x) THEN regr_sxx(y, x) ELSE 0e0 END AS sxx,
             CASE WHEN min(x) < max(x) THEN regr_sxy(y, x) ELSE 0e0 END AS sxy FROM p GROUP BY organizer)
SELECT organizer, pairs, CASE WHEN sxx > 0 THEN sxy / sxx END AS own_elasticity,
       CASE WHEN v > 0 THEN (sxy + 20 * v * e) / (sxx + 20 * v) ELSE 0e0 END AS elasticity
FROM o, g
"""

IMPUTE_MEDIAN_SQL = """
SELECT event_id, coalesce(CAST(attendance AS DOUBLE),
                          (SELECT median(CAST(attendance AS DOUBLE)) FROM attended_events)) AS attendance
FROM attended_events
"""

TRAIN_TEST_SPLIT_SQL = f"""
SELECT event_id, {uniform_sql("'42:' || CAST(event_id AS VARCHAR) || ':split'")} < 2e-1 AS is_test
FROM attended_events
"""

_SCENARIO_DRAW = "'42:' || scenario_id || ':{}'"

EXPAND_SCENARIOS_SQL = f"""
WITH s AS (SELECT e.*, CAST(e.event_id AS VARCHAR) || '_' || CAST(t.i AS VARCHAR) AS scenario_id
           FROM attended_events e, range(1, 6) t(i)),
d AS (SELECT event_id, scenario_id,
             event_date + to_days(CAST(floor({uniform_sql(_SCENARIO_DRAW.format('date'))} * 91e0) AS INTEGER) - 30)
               AS event_date,
             price_value * (8e-1 + 4e-1 * {uniform_sql(_SCENARIO_DRAW.format('price'))}) AS price_value,
             CAST(attendance AS DOUBLE) * (7e-1 + 6e-1 * {uniform_sql(_SCENARIO_DRAW.format('demand'))})
               AS attendance
      FROM s)
SELECT event_id, scenario_id, event_date, price_value, attendance,
       CAST(date_diff('day', DATE '2025-07-01', CAST(event_date AS DATE)) AS INTEGER) AS days_until_event,
       CAST(month(event_date) AS INTEGER) AS month, CAST(isodow(event_date) - 1 AS INTEGER) AS day_of_week,
       CASE WHEN isodow(event_date) >= 6 THEN 1 ELSE 0 END AS is_weekend
FROM d
"""


def _events(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "attended_events")


def describe_events(spark: SparkSession, tables: str) -> DataFrame:
    """Count, mean, deviation, min, exact quartiles and max of the numeric columns."""
    return stats.describe(_events(spark, tables))


def approx_describe_events(spark: SparkSession, tables: str) -> DataFrame:
    """As ``describe_events`` with approximate quartiles (rank error under 0.01%)."""
    return stats.describe(_events(spark, tables), exact=False)


def histogram(spark: SparkSession, tables: str) -> DataFrame:
    """20-bin histograms of price and attendance."""
    return stats.histogram(_events(spark, tables))


def density_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Kernel density of price and attendance on 200 points, scaled to the histogram."""
    return stats.density_curve(_events(spark, tables))


def weekday_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Events per weekday, Monday first."""
    return stats.weekday_counts(_events(spark, tables))


def weekday_effect(spark: SparkSession, tables: str) -> DataFrame:
    """Mean attendance per weekday."""
    return stats.weekday_effect(_events(spark, tables))


def calendar_features(spark: SparkSession, tables: str, as_of: str = feat.DEFAULT_AS_OF) -> DataFrame:
    """Weekday name, weekend flag and calendar days until each event."""
    df = feat.calendar_features(_events(spark, tables).select("event_id", "event_date"), as_of)
    return df.select("event_id", "day_name", "is_weekend", "days_until_event")


def price_category(spark: SparkSession, tables: str) -> DataFrame:
    """Free / Low / Medium / High label of each event's price."""
    return _events(spark, tables).select("event_id", category(F.col("price_value")).alias("price_category"))


def price_band(spark: SparkSession, tables: str) -> DataFrame:
    """Five right-closed price bands of each event's price."""
    return _events(spark, tables).select("event_id", band(F.col("price_value")).alias("price_band"))


def price_bounds(spark: SparkSession, tables: str) -> DataFrame:
    """Allowed price range learned from past prices."""
    return stats.price_bounds(_events(spark, tables))


def price_elasticity(spark: SparkSession, tables: str, fallback: float | None = None) -> DataFrame:
    """Elasticity of attendance to price over all past events."""
    return stats.price_elasticity(_events(spark, tables), fallback=fallback)


def category_price_elasticity(spark: SparkSession, tables: str) -> DataFrame:
    """Elasticity and its class per event category."""
    return stats.category_price_elasticity(_events(spark, tables))


def pooled_organizer_elasticity(spark: SparkSession, tables: str, weight: float = 20.0) -> DataFrame:
    """Elasticity per organiser; few events count little against all events together."""
    return stats.pooled_elasticity(_events(spark, tables), "organizer", weight)


def price_plan_for_attendance(spark: SparkSession, tables: str, target: float | None = None) -> DataFrame:
    """Prices at which all events together earn the most without losing visitors, or while
    drawing ``target`` of them. Categories with too few events count as usually elastic."""
    events = _events(spark, tables)
    per = stats.category_price_elasticity(events).select(F.col("category").alias("_category"), F.coalesce("elasticity", F.lit(DEFAULT_ELASTICITY)).alias("e"))
    priced = join_on_unique_key(events.where("price_value > 0 and attendance > 0"), per, "category", "_category", "left")
    return plan_prices(priced.withColumn("e", F.coalesce("e", F.lit(DEFAULT_ELASTICITY))), target)


def category_demand_curves(
    spark: SparkSession, tables: str, prices: Sequence[float] = tuple(range(5, 201, 5))
) -> DataFrame:
    """What an event of each category would draw and earn at the same given prices."""
    return stats.category_demand_curves(_events(spark, tables), prices)


def impute_median(spark: SparkSession, tables: str) -> DataFrame:
    """Attendance with nulls filled by the exact median."""
    return feat.impute_median(_events(spark, tables).select("event_id", "attendance"), "attendance")


def approx_impute_median(spark: SparkSession, tables: str) -> DataFrame:
    """Attendance with nulls filled by an approximate median (bounded memory)."""
    return feat.impute_median(_events(spark, tables).select("event_id", "attendance"), "attendance", exact=False)


def train_test_split(spark: SparkSession, tables: str) -> DataFrame:
    """Repeatable 80/20 split of past events by event id."""
    return sc.split_flag(_events(spark, tables).select("event_id")).select("event_id", "is_test")


def expand_scenarios(spark: SparkSession, tables: str, n: int = 5, as_of: str = "2025-07-01") -> DataFrame:
    """Five what-if variants per past event."""
    df = sc.expand_scenarios(_events(spark, tables), n=n, as_of=as_of)
    return df.select(
        "event_id", "scenario_id", "event_date", "price_value", "attendance",
        "days_until_event", "month", "day_of_week", "is_weekend",
    )
