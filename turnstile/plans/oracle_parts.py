"""Shared pieces of the DuckDB SQL that states what some jobs return.

The SQL constants live beside each job (``*_SQL`` in the plan modules); tests run a job
and its SQL over the same tables and compare the rows.
"""


def uniform_sql(key: str) -> str:
    """DuckDB form of the keyed draw: first 8 hex digits of md5(key) / 2^32."""
    return f"(CAST('0x' || substr(md5({key}), 1, 8) AS BIGINT) / 4294967296e0)"


#: Numeric columns of past events as (column, value) rows.
EVENT_VALUES_SQL = """
SELECT 'price_value' AS "column", CAST(price_value AS DOUBLE) AS value FROM attended_events
UNION ALL SELECT 'attendance', CAST(attendance AS DOUBLE) FROM attended_events
UNION ALL SELECT 'description_length', CAST(description_length AS DOUBLE) FROM attended_events
"""

#: Latest observation per (keyword, geo, date): latest fetch, then the larger interest.
LATEST_OBSERVATIONS_SQL = """
SELECT keyword, geo, date, interest FROM (
  SELECT *, row_number() OVER (PARTITION BY keyword, geo, date
                               ORDER BY fetched_at DESC, interest DESC NULLS LAST) AS rn
  FROM interest_series) WHERE rn = 1
"""

#: Trend score per keyword: mean non-null interest of the 7 latest worldwide
#: observations in the three months up to 2025-07-01.
TREND_SCORES_SQL = f"""
SELECT keyword, avg(interest) AS trend_score FROM (
  SELECT *, row_number() OVER (PARTITION BY keyword ORDER BY date DESC) AS rn
  FROM ({LATEST_OBSERVATIONS_SQL}) o
  WHERE geo = '' AND date > DATE '2025-07-01' - INTERVAL 3 MONTH AND date <= DATE '2025-07-01')
WHERE rn <= 7 GROUP BY keyword
"""
