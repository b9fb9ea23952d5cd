"""Jobs over search interest: series, scores, related terms, reports and features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from turnstile.operators import features as feat
from turnstile.operators import stats
from turnstile.operators import trends as tr
from turnstile.plans.oracle_parts import LATEST_OBSERVATIONS_SQL, TREND_SCORES_SQL
from turnstile.session import folder_key, output_dir
from turnstile.sources import reports
from turnstile.sources.tables import read_table


INTEREST_OVER_TIME_SQL = f"""
SELECT keyword, date, interest FROM ({LATEST_OBSERVATIONS_SQL}) o
WHERE geo = '' AND date > DATE '2025-07-01' - INTERVAL 3 MONTH AND date <= DATE '2025-07-01'
"""

TREND_SCORE_SQL = TREND_SCORES_SQL

JOIN_TREND_SCORE_SQL = f"""
SELECT e.event_id, e.title, coalesce(s.trend_score, 0e0) AS trend_score
FROM attended_events e LEFT JOIN ({TREND_SCORES_SQL}) s ON s.keyword = e.title
"""

INTEREST_BY_REGION_SQL = """
SELECT keyword, region, interest FROM (
  SELECT *, row_number() OVER (PARTITION BY keyword, region
                               ORDER BY fetched_on DESC, interest DESC NULLS LAST) AS rn
  FROM region_interest WHERE timeframe = 'today 3-m' AND resolution = 'COUNTRY')
WHERE rn = 1
"""


def _related_sql(term_type: str, label: str, top_value: str, rising_value: str) -> str:
    return f"""
WITH t AS (SELECT * FROM related_terms WHERE term_type = '{term_type}'),
l AS (SELECT t.* FROM t JOIN (SELECT keyword, max(fetched_on) AS f FROM t GROUP BY keyword) m
      ON t.keyword = m.keyword AND t.fetched_on = m.f)
SELECT keyword,
       coalesce(list({{'{label}': term, 'value': {top_value}}} ORDER BY rank, term, {top_value})
                FILTER (WHERE kind = 'top'), []) AS top,
       coalesce(list({{'{label}': term, 'value': {rising_value}}} ORDER BY rank, term, {rising_value})
                FILTER (WHERE kind = 'rising'), []) AS rising
FROM l GROUP BY keyword
"""


RELATED_QUERIES_SQL = _related_sql("query", "query", "TRY_CAST(value AS INTEGER)", "value")
RELATED_TOPICS_SQL = _related_sql(
    "topic", "topic", "TRY_CAST(replace(formatted_value, '%', '') AS INTEGER)", "formatted_value"
)

_DEMAND_CALENDAR = """
       CAST(floor((epoch_us(e.event_date) - epoch_us(TIMESTAMP '2025-07-01 00:00:00')) / 86400e6) AS INTEGER)
         AS days_until_event,
       CAST(month(e.event_date) AS INTEGER) AS month,
       CAST(isodow(e.event_date) - 1 AS INTEGER) AS day_of_week,
       CASE WHEN isodow(e.event_date) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       coalesce(s.trend_score, 0e0) AS trend_score"""

DEMAND_FEATURES_SQL = f"""
SELECT e.event_id, coalesce(e.price_value, 0e0) AS price_value,{_DEMAND_CALENDAR},
       e.attendance
FROM attended_events e LEFT JOIN ({TREND_SCORES_SQL}) s ON s.keyword = e.title
"""

PRICING_FEATURES_SQL = f"""
SELECT e.event_id,{_DEMAND_CALENDAR.replace("coalesce(s.trend_score, 0e0) AS trend_score", "")}
       coalesce(CAST(e.attendance AS DOUBLE),
                (SELECT median(CAST(attendance AS DOUBLE)) FROM attended_events)) AS attendance,
       coalesce(s.trend_score, 0e0) AS trend_score,
       e.price_value
FROM attended_events e LEFT JOIN ({TREND_SCORES_SQL}) s ON s.keyword = e.title
"""

TREND_CORRELATION_SQL = f"""
WITH f AS (SELECT coalesce(s.trend_score, 0e0) AS x, CAST(e.attendance AS DOUBLE) AS y
           FROM attended_events e LEFT JOIN ({TREND_SCORES_SQL}) s ON s.keyword = e.title
           WHERE e.attendance IS NOT NULL)
SELECT CASE WHEN count(*) < 2 OR var_pop(x) = 0 OR var_pop(y) = 0 THEN NULL ELSE corr(x, y) END AS correlation,
       count(*) AS pairs
FROM f
"""


KEYWORD_INTEREST_TREND_SQL = f"""
SELECT keyword, count(interest) AS observations, avg(interest) AS mean_interest,
       regr_slope(interest, date_diff('day', DATE '2025-07-01', date)) AS slope_per_day
FROM (SELECT *, row_number() OVER (PARTITION BY keyword ORDER BY date DESC) AS rn
      FROM ({INTEREST_OVER_TIME_SQL}) o)
WHERE rn <= 28 GROUP BY keyword
"""


TRENDS_REPORT_SQL = f"""
WITH o AS ({INTEREST_OVER_TIME_SQL}),
s AS (SELECT keyword AS category, list({{'date': date, 'interest': interest}} ORDER BY date) AS series
      FROM o WHERE keyword IN ('Concert', 'Workshop', 'Conference', 'Festival', 'Exhibition', 'Networking', 'Sports')
      GROUP BY keyword),
q AS (SELECT keyword, {{'top': top, 'rising': rising}} AS related_queries FROM ({RELATED_QUERIES_SQL}) x),
t AS (SELECT keyword, {{'top': top, 'rising': rising}} AS related_topics FROM ({RELATED_TOPICS_SQL}) y)
SELECT s.category, DATE '2025-07-01' AS run_date, '' AS location, 'today 3-m' AS timeframe, s.series,
       q.related_queries, t.related_topics
FROM s LEFT JOIN q ON q.keyword = s.category LEFT JOIN t ON t.keyword = s.category
"""


#: The mean of the 7 latest dates known to a request, each in its version of that time.
TREND_SCORE_AT_REQUEST_SQL = """
WITH a AS (SELECT DISTINCT title, requested_at AS t, CAST(requested_at AS DATE) AS d FROM quote_requests),
k AS (SELECT a.*, i.date, i.interest, row_number() OVER (PARTITION BY title, t, date ORDER BY fetched_at DESC, interest DESC NULLS LAST) AS v
      FROM a JOIN interest_series i ON i.keyword = a.title AND i.geo = '' AND i.fetched_at <= a.t
                                   AND i.date > a.d - INTERVAL 3 MONTH AND i.date <= a.d),
r AS (SELECT *, row_number() OVER (PARTITION BY title, t ORDER BY date DESC) AS place FROM k WHERE v = 1),
s AS (SELECT title, t, avg(interest) AS score, count(*) AS n FROM r WHERE place <= 7 GROUP BY ALL)
SELECT q.request_id, q.requested_at, q.title, coalesce(s.score, 0e0) AS trend_score, coalesce(s.n, 0) AS observations
FROM quote_requests q LEFT JOIN s ON s.title = q.title AND s.t = q.requested_at
"""


def _series(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "interest_series")


def interest_over_time(
    spark: SparkSession,
    tables: str,
    keywords: Sequence[str] | None = None,
    geo: str = "",
    timeframe: str = "today 3-m",
    as_of: str = "2025-07-01",
) -> DataFrame:
    """Daily interest of the keywords (all by default) over the timeframe before as_of."""
    return tr.interest_over_time(_series(spark, tables), keywords, geo, timeframe, as_of)


def trend_score(spark: SparkSession, tables: str, as_of: str = "2025-07-01") -> DataFrame:
    """Mean interest of each keyword's 7 latest observations."""
    return tr.trend_scores(_series(spark, tables), as_of)


def event_trend_scores(spark: SparkSession, tables: str, as_of: str = "2025-07-01") -> DataFrame:
    """Past events with their trend score (0 without a series)."""
    events = read_table(spark, tables, "attended_events")
    return tr.join_trend_score(events, tr.trend_scores(_series(spark, tables), as_of))


def join_trend_score(spark: SparkSession, tables: str, as_of: str = "2025-07-01") -> DataFrame:
    return event_trend_scores(spark, tables, as_of).select("event_id", "title", "trend_score")


def interest_by_region(
    spark: SparkSession,
    tables: str,
    keywords: Sequence[str] | None = None,
    timeframe: str = "today 3-m",
    resolution: str = "COUNTRY",
) -> DataFrame:
    """Interest per keyword and region from the latest fetch."""
    return tr.interest_by_region(read_table(spark, tables, "region_interest"), keywords, timeframe, resolution)


def related_queries(spark: SparkSession, tables: str) -> DataFrame:
    return tr.related_queries(read_table(spark, tables, "related_terms"))


def related_topics(spark: SparkSession, tables: str) -> DataFrame:
    return tr.related_topics(read_table(spark, tables, "related_terms"))


def trends_report(
    spark: SparkSession,
    tables: str,
    run_date: str = "2025-07-01",
    geo: str = "",
    timeframe: str = "today 3-m",
) -> DataFrame:
    """Per-category bundle of series and related terms, written as JSON under the run
    date (a rerun replaces that date) and read back. Each table folder has its own reports."""
    bundle = tr.trends_bundle(_series(spark, tables), read_table(spark, tables, "related_terms"), run_date, geo, timeframe)
    root = f"{output_dir(spark)}/trends_reports/{folder_key(tables)}"
    return reports.store_dated_json(bundle, root, "run_date", run_date)


def demand_features(spark: SparkSession, tables: str, as_of: str = feat.DEFAULT_AS_OF) -> DataFrame:
    """The demand model's feature row per past event."""
    events = read_table(spark, tables, "attended_events")
    scores = tr.trend_scores(_series(spark, tables), as_of)
    df = feat.demand_features(events, scores, as_of)
    return df.select("event_id", *feat.DEMAND_FEATURES, "attendance")


def pricing_features(spark: SparkSession, tables: str, as_of: str = feat.DEFAULT_AS_OF) -> DataFrame:
    """The price model's feature row per past event."""
    events = read_table(spark, tables, "attended_events")
    scores = tr.trend_scores(_series(spark, tables), as_of)
    df = feat.pricing_features(events, scores, as_of)
    return df.select("event_id", *feat.PRICE_FEATURES, "price_value")


def trend_correlation(spark: SparkSession, tables: str, as_of: str = "2025-07-01") -> DataFrame:
    """Pearson correlation of events' trend score and attendance."""
    return stats.trend_correlation(event_trend_scores(spark, tables, as_of))


def keyword_interest_trend(spark: SparkSession, tables: str, as_of: str = "2025-07-01") -> DataFrame:
    """Which keywords' search interest is rising: slope of the latest 28 observations."""
    return tr.interest_trend(_series(spark, tables), as_of)


def trend_score_at_request(spark: SparkSession, tables: str) -> DataFrame:
    """Every quote request with its event's trend score as it was known at that time."""
    rows = tr.scores_at_request(read_table(spark, tables, "quote_requests"), _series(spark, tables))
    return rows.select("request_id", "requested_at", "title", "trend_score", "observations")


def interest_breaks(spark: SparkSession, tables: str, penalty: float = 1000.0) -> DataFrame:
    """When search interest in a keyword moved to a new level."""
    return tr.interest_breaks(_series(spark, tables), penalty)
