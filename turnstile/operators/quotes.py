"""Price quotes for organisers: one answer per request, computed as projections.

Curves are built as a 100-element array per request and reduced with higher-order
functions, so the maximum of a request's curve needs no shuffle or window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.functions import formats as fmt
from turnstile.functions import pricing as pr
from turnstile.functions.labels import price_band

CURVE_POINTS = 100


def normalise_quotes(requests: DataFrame) -> DataFrame:
    """Fill the quote form defaults: list price 25, attendance 100 and days 30 when
    missing or zero; weekend 1 only when flagged 1; elasticity -1.2 and objective
    ``revenue`` when missing. ``event_date`` is the request date plus the days."""
    days = F.coalesce(F.nullif(F.col("days_until_event"), F.lit(0)), F.lit(pr.DEFAULT_DAYS)).cast("int")
    return requests.withColumns(
        {
            "list_price": F.coalesce(F.nullif(F.col("price_value"), F.lit(0.0)), F.lit(pr.DEFAULT_LIST_PRICE)),
            "attendance": F.coalesce(F.nullif(F.col("attendance"), F.lit(0)), F.lit(pr.DEFAULT_ATTENDANCE)).cast("bigint"),
            "days_until_event": days,
            "is_weekend": F.when(F.col("is_weekend") == 1, F.lit(1)).otherwise(F.lit(0)),
            "elasticity": F.coalesce(F.col("elasticity"), F.lit(pr.DEFAULT_ELASTICITY)),
            "objective": F.coalesce(F.col("objective"), F.lit(pr.DEFAULT_OBJECTIVE)),
            "event_date": F.date_add(F.to_date(F.col("requested_at")), days),
        }
    )


def acceptance_curve(priced: DataFrame, events: DataFrame) -> DataFrame:
    """How recommended prices fared: per price band of ``priced`` quotes, the demand they
    expected against the attendance that the quoted events later drew."""
    quotes = priced.select("event_id", "requested_at", "optimal_price", "expected_demand")
    drawn = events.where("attendance is not null").select("event_id", "event_date", "price_value", "attendance")
    later = quotes.join(drawn, "event_id").where("event_date > requested_at")
    curve = later.groupBy(price_band(F.col("optimal_price")).alias("price_band")).agg(
        F.count("*").alias("quotes"),
        F.avg("optimal_price").alias("optimal_price"),
        F.avg("price_value").alias("charged_price"),
        F.avg("expected_demand").alias("expected_demand"),
        F.avg("attendance").alias("attendance"),
        F.avg((F.col("attendance") >= F.col("expected_demand")).cast("double")).alias("acceptance_rate"),
    )
    # Prices without a band are the missing and non-positive ones. A filter on the mean stays
    # behind the aggregation; one on the band would repeat the whole price formula in the scan.
    return curve.where("optimal_price > 0")


def quote_price(base: Column, objective: Column, lower=pr.DEFAULT_LOWER, upper=pr.DEFAULT_UPPER) -> Column:
    """Recommended price of a normalised request from ``base`` with ``objective``."""
    return pr.optimize_price(
        base, F.col("elasticity"), objective, F.col("days_until_event"), F.col("is_weekend"), lower, upper
    )


def priced_quotes(normalised: DataFrame, base: Column | None = None, lower=pr.DEFAULT_LOWER, upper=pr.DEFAULT_UPPER) -> DataFrame:
    """Add ``optimal_price`` (own objective), ``revenue_price`` (revenue objective),
    ``expected_demand``, ``projected_revenue`` and the three ``tiers``.

    ``base`` is the list price unless a model's base price is given; demand is always
    anchored at the list price.
    """
    b = F.col("list_price") if base is None else base
    opt = quote_price(b, F.col("objective"), lower, upper)
    rev = quote_price(b, F.lit("revenue"), lower, upper)
    df = normalised.withColumns({"optimal_price": opt, "revenue_price": rev})
    demand = F.col("attendance") * F.pow(F.col("optimal_price") / F.col("list_price"), F.col("elasticity"))
    return df.withColumns(
        {
            "expected_demand": demand,
            "projected_revenue": F.col("optimal_price") * demand,
            "tiers": pr.tier_array(F.col("revenue_price"), 3),
        }
    )


def quote_answers(priced: DataFrame, *also: str) -> DataFrame:
    """Answer columns of priced quotes: price, demand, revenue and the three tier prices,
    then the columns named in ``also``."""
    return priced.select(
        "request_id",
        "optimal_price",
        "expected_demand",
        "projected_revenue",
        F.col("tiers")[0]["price"].alias("basic_price"),
        F.col("tiers")[1]["price"].alias("standard_price"),
        F.col("tiers")[2]["price"].alias("premium_price"),
        *also,
    )


def price_tiers(normalised: DataFrame, count: int = 3) -> DataFrame:
    """One row per request and tier, priced from the revenue-objective price."""
    rev = quote_price(F.col("list_price"), F.lit("revenue"))
    return normalised.select("request_id", F.inline(pr.tier_array(rev, count)))


def _curve(grid: Column, demand_anchor: Column) -> Column:
    """Array of (point, price, demand) for a request at the prices of ``grid``."""
    return F.transform(
        grid,
        lambda p: F.struct(
            p["point"].alias("point"),
            p["price"].alias("price"),
            # A price clamped to 0 has no defined demand ratio: null, not a failed job.
            (F.col("attendance") * F.pow(F.try_divide(p["price"], demand_anchor), F.col("elasticity"))).alias("demand"),
        ),
    )


def _with_revenue(curve: Column) -> Column:
    return F.transform(
        curve,
        lambda c: F.struct(
            c["point"].alias("point"),
            c["price"].alias("price"),
            c["demand"].alias("demand"),
            (c["price"] * c["demand"]).alias("revenue"),
        ),
    )


def demand_curve_array(
    normalised: DataFrame,
    points: int = CURVE_POINTS,
    prices: Sequence[float] | None = None,
    elasticity: float | None = None,
) -> DataFrame:
    """Per request, ``curve``: the revenue-objective price P's grid with
    demand = attendance x (price / P)^e and revenue = price x demand. ``prices`` replaces
    the grid and ``elasticity`` the request's own e."""
    df = normalised if elasticity is None else normalised.withColumn("elasticity", F.lit(float(elasticity)))
    df = df.withColumn("_p", quote_price(F.col("list_price"), F.lit("revenue")))
    if prices is None:
        grid = pr.curve_points(F.col("_p"), points)
    else:
        grid = F.array(*[F.struct(F.lit(i).alias("point"), F.lit(float(p)).alias("price")) for i, p in enumerate(prices)])
    return df.withColumn("curve", _with_revenue(_curve(grid, F.col("_p")))).drop("_p")


def demand_curve(
    normalised: DataFrame,
    points: int = CURVE_POINTS,
    prices: Sequence[float] | None = None,
    elasticity: float | None = None,
) -> DataFrame:
    """One row per request and point of its demand curve (see ``demand_curve_array``)."""
    return demand_curve_array(normalised, points, prices, elasticity).select("request_id", F.inline("curve"))


def revenue_max_price(normalised: DataFrame, points: int = CURVE_POINTS, rel_tol: float = 1e-9) -> DataFrame:
    """The curve point of highest revenue per request; revenues within a relative
    ``rel_tol`` of the maximum tie and the lowest point wins."""
    curve = demand_curve_array(normalised, points)
    top = F.array_max(F.transform("curve", lambda c: c["revenue"]))
    best = F.try_element_at(
        F.filter(F.col("curve"), lambda c: c["revenue"] >= F.col("_top") - F.lit(rel_tol) * F.abs(F.col("_top"))),
        F.lit(1),
    )
    return curve.withColumn("_top", top).select(
        "request_id",
        best["point"].alias("point"),
        best["price"].alias("price"),
        best["demand"].alias("demand"),
        best["revenue"].alias("revenue"),
    )


def quote_curve(priced: DataFrame, points: int = CURVE_POINTS) -> DataFrame:
    """Chart data per quote: the optimal price's grid with demand anchored at the list
    price, and revenue scaled by max demand / max revenue (x 0.01 when max revenue is
    not positive) so both fit one axis."""
    curve = _with_revenue(_curve(pr.curve_points(F.col("optimal_price"), points), F.col("list_price")))
    df = priced.withColumn("_c", curve).withColumns(
        {
            "_maxd": F.array_max(F.transform("_c", lambda c: c["demand"])),
            "_maxr": F.array_max(F.transform("_c", lambda c: c["revenue"])),
        }
    )
    factor = F.when(F.col("_maxr") > 0, F.col("_maxd") / F.col("_maxr")).otherwise(F.lit(0.01))
    scaled = F.transform(
        "_c",
        lambda c: F.struct(
            c["point"].alias("point"),
            c["price"].alias("price"),
            c["demand"].alias("demand"),
            c["revenue"].alias("revenue"),
            (c["revenue"] * factor).alias("scaled_revenue"),
        ),
    )
    return df.select("request_id", F.inline(scaled))


def format_quotes(priced: DataFrame) -> DataFrame:
    """Display strings of each quote for organisers."""
    return priced.select(
        "request_id",
        fmt.money(F.col("optimal_price"), grouped=False).alias("optimal_price_text"),
        fmt.whole_count(F.col("expected_demand")).alias("expected_demand_text"),
        fmt.money(F.col("projected_revenue"), grouped=True).alias("projected_revenue_text"),
        fmt.tier_list(F.col("tiers")).alias("tiers_text"),
    )
