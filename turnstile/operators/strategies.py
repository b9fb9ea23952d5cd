"""Pricing strategies: price every event under every catalogued strategy and compare.

The strategy catalogue is configuration (a handful of rows, of any number). It is a scalar
subquery returning an array that every event row flattens, so pricing N events under S
strategies needs no join and no shuffle. Table-wide inputs (the mean demand, the price
bounds, the baseline totals) are scalar subqueries too: computed once and inlined as values.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions import calendar as cal
from turnstile.functions import pricing as pr

#: Parameter defaults of the strategy types.
TYPE_DEFAULTS = {
    "early_discount": 0.2,
    "late_premium": 0.1,
    "low_demand_discount": 0.15,
    "high_demand_premium": 0.15,
}

#: Demand relative to the mean below which demand-based pricing discounts, and above
#: which it adds a premium.
LOW_DEMAND_RATIO, HIGH_DEMAND_RATIO = 0.7, 1.3

#: Cost model: a share of the original price per attendee plus a fixed cost per event.
VARIABLE_COST_SHARE, FIXED_COST_FACTOR = 0.3, 10.0

BASELINE = "Fixed Price"

RESULT_COLUMNS = (
    "event_id",
    "scenario_id",
    "strategy",
    "original_price",
    "optimized_price",
    "price_change_pct",
    "original_demand",
    "expected_demand",
    "demand_change_pct",
    "revenue",
    "cost",
    "profit",
    "elasticity",
)


def catalogue_array(strategies: DataFrame) -> Column:
    """Scalar subquery: the catalogue as one array, with a struct per strategy that holds
    its name, type, objective and parameters (defaults filled in)."""
    row = F.struct(
        F.col("strategy"),
        F.col("strategy_type").alias("_type"),
        F.coalesce("objective", F.lit(pr.DEFAULT_OBJECTIVE)).alias("_objective"),
        *[F.coalesce(name, F.lit(default)).alias(f"_{name}") for name, default in TYPE_DEFAULTS.items()],
    )
    return strategies.select(F.collect_list(row)).scalar()


@dataclass(frozen=True)
class PricingContext:
    """Inputs shared by all rows: elasticity, mean demand and optimiser settings.

    ``base_price`` is the column the ``optimize`` strategies start from; without it they
    keep the original price. ``lower``/``upper`` bound the optimised price.
    """

    elasticity: Column
    mean_demand: Column | None = None
    base_price: Column | None = None
    lower: Column | float = pr.DEFAULT_LOWER
    upper: Column | float = pr.DEFAULT_UPPER
    days: Column | None = None
    weekend: Column | None = None


def strategy_price(ctx: PricingContext) -> Column:
    """Price of a row under the strategy it carries, from ``p0`` (original price), ``q0``
    (demand), ``days`` and the strategy's columns."""
    p0, q0, days, kind = F.col("p0"), F.col("q0"), F.col("days"), F.col("_type")
    time_based = (
        F.when(days > pr.FAR_DAYS, p0 * (F.lit(1.0) - F.col("_early_discount")))
        .when(days < pr.NEAR_DAYS, p0 * (F.lit(1.0) + F.col("_late_premium")))
        .otherwise(p0)
    )
    demand_based = (
        F.when(q0 < F.lit(LOW_DEMAND_RATIO) * ctx.mean_demand, p0 * (F.lit(1.0) - F.col("_low_demand_discount")))
        .when(q0 > F.lit(HIGH_DEMAND_RATIO) * ctx.mean_demand, p0 * (F.lit(1.0) + F.col("_high_demand_premium")))
        .otherwise(p0)
    )
    price = F.when(kind == "time_based", time_based).when(kind == "demand_based", demand_based)
    if ctx.base_price is not None:
        optimised = pr.optimize_price(
            ctx.base_price, ctx.elasticity, F.col("_objective"), ctx.days, ctx.weekend, ctx.lower, ctx.upper
        )
        price = price.when(kind == "optimize", F.coalesce(optimised, p0))
    # fixed, optimize without a price model, and unknown types keep the original price
    return price.otherwise(p0)


def event_inputs(
    events: DataFrame,
    as_of: str | dt.date = "2025-07-01",
    price_col: str = "price_value",
    demand_col: str = "attendance",
    days_col: str | None = None,
) -> DataFrame:
    """Add the pricing inputs ``p0``, ``q0`` (demand as double) and ``days`` (calendar
    days from ``as_of`` to the event date unless a days column is named)."""
    days = F.col(days_col) if days_col else cal.calendar_days_until(F.col("event_date"), cal.as_date(as_of))
    return events.withColumns(
        {
            "p0": F.col(price_col).cast("double") if price_col in events.columns else F.lit(0.0),
            "q0": F.col(demand_col).cast("double"),
            "days": days.cast("int"),
        }
    )


def mean_demand(inputs: DataFrame) -> Column:
    """Scalar subquery: mean of the non-null demand of all rows."""
    return inputs.select(F.avg("q0")).scalar()


def price_by_strategies(inputs: DataFrame, catalogue: DataFrame, ctx: PricingContext, keep: Sequence[str] = ()) -> DataFrame:
    """One row per input row and catalogue row: ``strategy`` and ``price`` plus ``keep``
    columns. The catalogue's array is flattened per row, without a join or shuffle."""
    options = inputs.select(*keep, "p0", "q0", "days", F.inline(catalogue_array(catalogue)))
    return options.select(*keep, "p0", "q0", "days", "strategy", strategy_price(ctx).cast("double").alias("price"))


def outcomes(priced: DataFrame, elasticity: Column) -> DataFrame:
    """Expected demand, revenue, cost, profit and changes at the new price ``price``.

    Demand follows the constant-elasticity curve ``q0 (p / p0)^e`` when both prices are
    positive, else stays ``q0``; cost is ``0.3 p0`` per attendee plus ``10 p0``.
    """
    p, p0, q0 = F.col("price"), F.col("p0"), F.col("q0")
    q = F.when((p > 0) & (p0 > 0), q0 * F.pow(p / p0, elasticity)).otherwise(q0)
    df = priced.withColumn("elasticity", elasticity.cast("double")).withColumn("expected_demand", q)
    q = F.col("expected_demand")
    revenue = p * q
    cost = p0 * F.lit(VARIABLE_COST_SHARE) * q + p0 * F.lit(FIXED_COST_FACTOR)
    return df.withColumns(
        {
            "original_price": p0,
            "optimized_price": p,
            "original_demand": q0,
            "revenue": revenue,
            "cost": cost,
            "profit": revenue - cost,
            "price_change_pct": F.when(p0 > 0, (p - p0) / p0 * F.lit(100.0)).otherwise(F.lit(0.0)),
            "demand_change_pct": F.when(q0 > 0, (q - q0) / q0 * F.lit(100.0)).otherwise(F.lit(0.0)),
        }
    )


def apply_strategies(
    events: DataFrame,
    catalogue: DataFrame,
    elasticity: Column | float = pr.DEFAULT_ELASTICITY,
    as_of: str | dt.date = "2025-07-01",
    base_price: Column | None = None,
    lower: Column | float = pr.DEFAULT_LOWER,
    upper: Column | float = pr.DEFAULT_UPPER,
    days_col: str | None = None,
    demand_col: str = "attendance",
    passthrough: Sequence[str] = (),
) -> DataFrame:
    """Price every event under every strategy and compute its outcomes.

    ``scenario_id`` is kept when present, else ``base``. The mean demand of
    demand-based strategies is over all input rows.
    """
    e = elasticity if isinstance(elasticity, Column) else F.lit(float(elasticity))
    inputs = event_inputs(events, as_of, demand_col=demand_col, days_col=days_col)
    if "scenario_id" not in inputs.columns:
        inputs = inputs.withColumn("scenario_id", F.lit("base"))
    keep = ["event_id", "scenario_id", *passthrough]
    optimiser = {}
    if base_price is not None:
        # Only the optimise strategies read the base price and the weekend flag.
        weekend = F.col("is_weekend") if "is_weekend" in events.columns else cal.is_weekend(F.col("event_date"))
        inputs = inputs.withColumns({"_base": base_price, "_weekend": weekend})
        keep += ["_base", "_weekend"]
        optimiser = {"base_price": F.col("_base"), "weekend": F.col("_weekend"), "lower": lower, "upper": upper}
    ctx = PricingContext(elasticity=e, mean_demand=mean_demand(inputs), days=F.col("days"), **optimiser)
    priced = price_by_strategies(inputs, catalogue, ctx, keep)
    return outcomes(priced, e).select(*RESULT_COLUMNS, *passthrough)


def strategy_prices(
    events: DataFrame,
    catalogue: DataFrame,
    as_of: str | dt.date = "2025-07-01",
    elasticity: float = pr.DEFAULT_ELASTICITY,
    base_price: Column | None = None,
    lower: Column | float = pr.DEFAULT_LOWER,
    upper: Column | float = pr.DEFAULT_UPPER,
) -> DataFrame:
    """``(event_id, strategy, price)`` for the given strategies, without outcomes.

    ``base_price`` (an expression over the events and ``p0``, the original price) is
    where optimise strategies start; they then use each event's calendar days and its
    weekend flag, within ``[lower, upper]``.
    """
    inputs = event_inputs(events, as_of)
    optimiser = {}
    if base_price is not None:
        inputs = inputs.withColumns({"_base": base_price, "_weekend": cal.is_weekend(F.col("event_date"))})
        optimiser = {"base_price": F.col("_base"), "weekend": F.col("_weekend"), "lower": lower, "upper": upper}
    ctx = PricingContext(
        elasticity=F.lit(float(elasticity)), mean_demand=mean_demand(inputs), days=F.col("days"), **optimiser
    )
    keep = ["event_id", *(["_base", "_weekend"] if optimiser else [])]
    return price_by_strategies(inputs, catalogue, ctx, keep).select("event_id", "strategy", "price")


def strategy_summary(results: DataFrame) -> DataFrame:
    """Per strategy: rows; mean, sum (0 when all null) and sample deviation of revenue,
    profit and expected demand; mean, min and max of both change percentages."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in ("revenue", "profit", "expected_demand"):
        aggs += [
            F.avg(c).alias(f"{c}_mean"),
            F.coalesce(F.sum(c), F.lit(0.0)).alias(f"{c}_sum"),
            F.stddev_samp(c).alias(f"{c}_std"),
        ]
    for c in ("price_change_pct", "demand_change_pct"):
        aggs += [F.avg(c).alias(f"{c}_mean"), F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max")]
    return results.groupBy("strategy").agg(*aggs)


def with_uplift(summary: DataFrame, baseline: str = BASELINE) -> DataFrame:
    """Add ``revenue_improvement_pct`` and ``profit_improvement_pct`` against the
    strategy named ``baseline``: ``(x - base) / base * 100``; null without a baseline or
    with a zero one (a negative base flips the sign)."""
    base = summary.where(F.col("strategy") == baseline)
    cols = {}
    for x in ("revenue", "profit"):
        b = base.select(F.max(f"{x}_sum")).scalar()
        cols[f"{x}_improvement_pct"] = F.try_divide(F.col(f"{x}_sum") - b, b) * F.lit(100.0)
    return summary.withColumns(cols)


def best_strategies(summary: DataFrame) -> DataFrame:
    """One row: the strategy of greatest total revenue and of greatest total profit,
    ties to the smallest name, with their totals."""
    rev = F.min(F.struct((-F.col("revenue_sum")).alias("k"), F.col("strategy").alias("s"), F.col("revenue_sum").alias("v")))
    pro = F.min(F.struct((-F.col("profit_sum")).alias("k"), F.col("strategy").alias("s"), F.col("profit_sum").alias("v")))
    return summary.where(F.col("revenue_sum").isNotNull() | F.col("profit_sum").isNotNull()).agg(
        rev.alias("_r"), pro.alias("_p")
    ).select(
        F.col("_r")["s"].alias("best_revenue_strategy"),
        F.col("_r")["v"].alias("revenue_sum"),
        F.col("_p")["s"].alias("best_profit_strategy"),
        F.col("_p")["v"].alias("profit_sum"),
    )


def strategy_report(summary_with_uplift: DataFrame) -> DataFrame:
    """One report row: both winners, the revenue winner's revenue uplift, the profit
    winner's profit uplift, and the summary rows ordered by strategy name."""
    s = summary_with_uplift
    best = best_strategies(s)
    rev_up = s.where(F.col("strategy") == best.select("best_revenue_strategy").scalar()).select(
        F.max("revenue_improvement_pct")
    ).scalar()
    pro_up = s.where(F.col("strategy") == best.select("best_profit_strategy").scalar()).select(
        F.max("profit_improvement_pct")
    ).scalar()
    entry = F.struct(
        "strategy",
        "rows",
        "revenue_sum",
        "profit_sum",
        "expected_demand_sum",
        "revenue_improvement_pct",
        "profit_improvement_pct",
    )
    return s.agg(F.sort_array(F.collect_list(entry)).alias("summary")).select(
        best.select("best_revenue_strategy").scalar().alias("best_revenue_strategy"),
        best.select("best_profit_strategy").scalar().alias("best_profit_strategy"),
        rev_up.alias("revenue_improvement_pct"),
        pro_up.alias("profit_improvement_pct"),
        "summary",
    )


def recommend(summary_with_uplift: DataFrame) -> DataFrame:
    """The profit winner with its mean price and demand changes and both uplifts."""
    best = best_strategies(summary_with_uplift).select(F.col("best_profit_strategy").alias("strategy"))
    return summary_with_uplift.join(best, "strategy", "left_semi").select(
        "strategy",
        "price_change_pct_mean",
        "demand_change_pct_mean",
        "revenue_improvement_pct",
        "profit_improvement_pct",
    )


#: Sort keys of the results explorer: column and direction.
SORT_KEYS = {
    "revenue_desc": ("revenue", False),
    "revenue_asc": ("revenue", True),
    "profit_desc": ("profit", False),
    "profit_asc": ("profit", True),
    "price_desc": ("optimized_price", False),
    "price_asc": ("optimized_price", True),
}


def explore_results(
    results: DataFrame,
    selected: Sequence[str] | None = None,
    sort_by: str = "revenue_desc",
    k: int = 10,
) -> DataFrame:
    """The top ``k`` result rows of the selected strategies, ranked 1..k.

    Sorted by the key in its direction with nulls last, ties by event id then
    strategy; an unknown key sorts by event id then strategy. Spark plans the sort and
    limit as a top-k per partition followed by a merge of k rows each.
    """
    df = results if selected is None else results.where(F.col("strategy").isin(list(selected)))
    order = []
    if sort_by in SORT_KEYS:
        c, asc = SORT_KEYS[sort_by]
        order.append(F.col(c).asc_nulls_last() if asc else F.col(c).desc_nulls_last())
    order += [F.col("event_id").asc(), F.col("strategy").asc()]
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def filter_strategies(summary: DataFrame, selected: Sequence[str] = (BASELINE, "Demand Based")) -> DataFrame:
    return summary.where(F.col("strategy").isin(list(selected))).select("strategy", "revenue_sum", "profit_sum")


def frontier(results: DataFrame, measures: Sequence[str] = ("revenue", "profit", "expected_demand")) -> DataFrame:
    """The rows of ``results`` that no other row of their event beats: one that is at least as
    high in all ``measures`` and higher in one. Rows that lack a measure are left out.

    Rows are compared within their event only, which has one for each strategy. Values
    within a relative 1e-9 are equal."""
    whole = results.where(" and ".join(f"{m} is not null" for m in measures))

    def above(a: Column, b: Column, m: str) -> Column:
        return a[m] - b[m] > F.lit(1e-9) * F.greatest(F.abs(a[m]), F.abs(b[m]))

    def beats(a: Column, b: Column) -> Column:
        lower, higher = (reduce(Column.__or__, [above(x, y, m) for m in measures]) for x, y in ((b, a), (a, b)))
        return higher & ~lower

    rows = whole.groupBy("event_id").agg(F.collect_list(F.struct(*[c for c in whole.columns if c != "event_id"])).alias("rows"))
    # Bound to a name of their own, the rows are gathered once for both sides.
    kept = F.flatten(F.transform(F.array("rows"), lambda all_rows: F.filter(all_rows, lambda r: ~F.exists(all_rows, lambda o: beats(o, r)))))
    return rows.select("event_id", F.inline(kept)).select(*results.columns)
