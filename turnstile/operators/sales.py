"""Ticket sales that organisers report after a quote, against the recommended prices.

Reports can be repeated, corrected and late: per request and day only the newest counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.operators.strategies import HIGH_DEMAND_RATIO, LOW_DEMAND_RATIO, TYPE_DEFAULTS


def counting_reports(reports: DataFrame) -> DataFrame:
    """The newest report per request and day; on ties the one with more tickets, then the
    higher price. A maximum, so it may be taken again over its own results."""
    newest = F.max(F.struct("reported_at", "tickets_sold", "accepted_price")).alias("_newest")
    return reports.groupBy("request_id", "sale_date").agg(newest).select("request_id", "sale_date", "_newest.*")


def request_sales(reports: DataFrame) -> DataFrame:
    """Per request: tickets sold, revenue and the price of its latest day. Days whose newest
    report lacks the tickets or the price don't count."""
    days = counting_reports(reports).where("tickets_sold is not null and accepted_price is not null")
    return days.groupBy("request_id").agg(
        F.sum("tickets_sold").alias("tickets_sold"),
        F.sum(F.col("accepted_price") * F.col("tickets_sold")).alias("revenue"),
        F.max_by("accepted_price", "sale_date").alias("current_price"),
    )


def score_quotes(priced: DataFrame, reports: DataFrame) -> DataFrame:
    """Recommended against charged price, and expected against sold tickets and revenue, for
    every request with sales. ``expected_tickets`` is the demand at the charged price."""
    scored = priced.join(request_sales(reports), "request_id")
    scored = scored.withColumn("charged_price", F.try_divide("revenue", "tickets_sold"))
    expected = F.col("attendance") * F.pow(F.col("charged_price") / F.col("list_price"), F.col("elasticity"))
    scored = scored.withColumn("expected_tickets", F.when(F.col("charged_price") > 0, expected))
    return scored.select(
        "request_id",
        "optimal_price",
        "charged_price",
        F.try_divide("charged_price", "optimal_price").alias("price_ratio"),
        "expected_tickets",
        "tickets_sold",
        F.try_divide("tickets_sold", "expected_tickets").alias("demand_ratio"),
        "projected_revenue",
        "revenue",
        F.try_divide("revenue", "projected_revenue").alias("revenue_ratio"),
    )


def reprice_by_sales(sales: DataFrame) -> DataFrame:
    """Discount requests that sell far below the mean of all, raise those far above it."""
    mean = sales.select(F.avg("tickets_sold")).scalar()
    factor = (
        F.when(F.col("tickets_sold") < F.lit(LOW_DEMAND_RATIO) * mean, 1 - TYPE_DEFAULTS["low_demand_discount"])
        .when(F.col("tickets_sold") > F.lit(HIGH_DEMAND_RATIO) * mean, 1 + TYPE_DEFAULTS["high_demand_premium"])
        .otherwise(1.0)
    )
    return sales.select("request_id", "tickets_sold", "current_price", (F.col("current_price") * factor).alias("new_price"))


def realised_elasticity(reports: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per category, how sales reacted to price changes within each request, and the mean
    elasticity that the quotes assumed. ``quotes`` has ``request_id``, ``category`` and
    ``elasticity``. Only requests sold at two different prices or more take part."""
    days = counting_reports(reports).where("tickets_sold > 0 and accepted_price > 0")
    x, y = F.log("accepted_price"), F.log(F.col("tickets_sold").cast("double"))
    # Sums around the request's own means, so only its changes count.
    changes = days.groupBy("request_id").agg(
        F.regr_sxx(y, x).alias("_sxx"), F.regr_sxy(y, x).alias("_sxy"), F.count("*").alias("_days"),
        (F.min("accepted_price") < F.max("accepted_price")).alias("_changed"),
    )
    return changes.where("_changed").join(quotes, "request_id").groupBy("category").agg(
        (F.sum("_sxy") / F.sum("_sxx")).alias("realised_elasticity"),
        F.avg("elasticity").alias("assumed_elasticity"),
        F.count("*").alias("requests"),
        F.sum("_days").alias("sales_days"),
    )
