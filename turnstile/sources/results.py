"""Reading stored strategy results back, rebuilding what is missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.operators import strategies as st
from turnstile.sources.tables import path_exists

SUMMARY_COLUMNS = (
    "strategy",
    "revenue_mean",
    "revenue_sum",
    "profit_mean",
    "profit_sum",
    "expected_demand_mean",
    "expected_demand_sum",
)


def load_results(spark: SparkSession, results_path: str, summary_path: str) -> DataFrame:
    """Stored summary with the winners flagged, rebuilt from the stored results (read by
    column name) only when no summary is stored."""
    if path_exists(spark, summary_path):
        summary = spark.read.parquet(summary_path)
    else:
        results = spark.read.parquet(results_path).select(*st.RESULT_COLUMNS)
        summary = st.strategy_summary(results)
    best = st.best_strategies(summary)
    return summary.select(
        *SUMMARY_COLUMNS,
        F.coalesce(F.col("strategy") == best.select("best_revenue_strategy").scalar(), F.lit(False)).alias("best_revenue"),
        F.coalesce(F.col("strategy") == best.select("best_profit_strategy").scalar(), F.lit(False)).alias("best_profit"),
    )
