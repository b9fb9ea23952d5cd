"""Statistics of past events: summaries, histograms, densities, elasticity and effects.

Multi-column summaries unpivot the numeric columns into ``(column, value)`` rows and
aggregate once per column, so each statistic is one distributed aggregation with
map-side combine rather than one pass per column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.functions.calendar import day_of_week
from turnstile.functions.labels import elasticity_class
from turnstile.operators.quantiles import exact_quantiles

#: Numeric columns of past events described by the summaries.
EVENT_NUMERIC = ("price_value", "attendance", "description_length")

#: Pairs below which an elasticity estimate is not trusted.
MIN_ELASTICITY_PAIRS = 10

QUARTILES = (0.25, 0.5, 0.75)


def _long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column, value)`` rows of the non-null values of ``columns``, as doubles."""
    wide = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    return wide.unpivot([], list(columns), "column", "value").where(F.col("value").isNotNull())


def describe(df: DataFrame, columns: Sequence[str] = EVENT_NUMERIC, exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per numeric column.

    Exact quartiles interpolate linearly at position ``q * (n - 1)`` and are found
    without holding a column's values in one task (see ``exact_quantiles``); with
    ``exact=False`` they are approximate with rank error at most ``1/accuracy`` of n, in
    one aggregation.
    """
    v = F.col("value")
    long = _long(df, columns)
    moments = [
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    ]
    if exact:
        stats = exact_quantiles(long, ["column"], QUARTILES, ["p25", "p50", "p75"], extra=moments)
    else:
        qs = F.percentile_approx(v, list(QUARTILES), accuracy)
        stats = long.groupBy("column").agg(*moments, qs.alias("_q")).select(
            "*", *[F.col("_q")[i].cast("double").alias(c) for i, c in enumerate(("p25", "p50", "p75"))]
        )
    # A column without values still has its row: count 0 and nulls.
    named = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    stats = named.join(stats, "column", "left").withColumn("count", F.coalesce("count", F.lit(0)))
    return stats.select("column", "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def _ranges(long: DataFrame) -> DataFrame:
    return long.groupBy("column").agg(
        F.count("value").alias("n"),
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
        F.stddev_samp("value").alias("s"),
    )


def histogram(df: DataFrame, columns: Sequence[str] = ("price_value", "attendance"), bins: int = 20) -> DataFrame:
    """Counts in ``bins`` equal-width bins per column, every bin present.

    Bin i covers ``[lo + i*w, lo + (i+1)*w)``; the last bin also holds the maximum. A
    constant column is widened to ``[lo - 0.5, hi + 0.5]``. The per-column ranges are a
    table with one row per column, broadcast to the value rows.
    """
    long = _long(df, columns)
    rng = _ranges(long).select(
        "column",
        F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    lo, w = F.col("lo"), F.col("w")
    guess = F.floor((F.col("value") - lo) / w).cast("int")
    # Settle values next to a computed edge against the edge itself.
    fixed = (
        F.when(F.col("value") < lo + guess * w, guess - 1)
        .when(F.col("value") >= lo + (guess + 1) * w, guess + 1)
        .otherwise(guess)
    )
    binned = long.join(F.broadcast(rng), "column").select(
        "column", F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1)).alias("bin")
    )
    counts = binned.groupBy("column", "bin").count()
    spine = rng.select("column", "lo", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return spine.join(counts, ["column", "bin"], "left").select(
        "column",
        "bin",
        (lo + F.col("bin") * w).alias("lower"),
        F.when(F.col("bin") == bins - 1, lo + w * F.lit(float(bins))).otherwise(lo + (F.col("bin") + 1) * w).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def density_curve(
    df: DataFrame,
    columns: Sequence[str] = ("price_value", "attendance"),
    points: int = 200,
    bins: int = 20,
) -> DataFrame:
    """Gaussian kernel density per column on ``points`` grid points across its range.

    Bandwidth ``h = s * n^(-1/5)`` (Scott). ``scaled`` multiplies the density by ``n``
    and the width of a ``bins``-bin histogram so it overlays the histogram. Equal
    values are first counted once with their multiplicity, then each distinct value
    adds its kernel to every grid point inside a partial aggregation.
    """
    long = _long(df, columns)
    rng = _ranges(long).where((F.col("n") >= 2)).withColumn(
        "h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    ).where(F.col("h") > 0)
    distinct = long.groupBy("column", "value").count()
    step = (F.col("hi") - F.col("lo")) / F.lit(float(points - 1))
    grid = distinct.join(F.broadcast(rng), "column").select(
        "column", "value", "count", "lo", "hi", "h", "n",
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
    ).withColumn("x", F.col("lo") + F.col("point").cast("double") * step)
    z = (F.col("x") - F.col("value")) / F.col("h")
    kernel = F.exp(F.lit(-0.5) * z * z) / F.lit(math.sqrt(2.0 * math.pi))
    dens = grid.groupBy("column", "point", "x", "n", "h", "lo", "hi").agg(
        F.sum(F.col("count") * kernel).alias("_k")
    )
    density = F.col("_k") / (F.col("n") * F.col("h"))
    return dens.select(
        "column",
        "point",
        "x",
        density.alias("density"),
        (density * F.col("n") * ((F.col("hi") - F.col("lo")) / F.lit(float(bins)))).alias("scaled"),
    )


def weekday_counts(events: DataFrame, date_col: str = "event_date") -> DataFrame:
    """Events per weekday, Monday (0) first, all seven days present."""
    spark = events.sparkSession
    counts = (
        events.where(F.col(date_col).isNotNull())
        .groupBy(day_of_week(F.col(date_col)).alias("day_of_week"))
        .count()
    )
    days = spark.range(7).select(F.col("id").cast("int").alias("day_of_week"))
    names = F.date_format(F.date_add(F.lit("2024-01-01").cast("date"), F.col("day_of_week")), "EEEE")
    return days.join(counts, "day_of_week", "left").select(
        "day_of_week",
        names.alias("day_name"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("events"),
    )


def weekday_effect(events: DataFrame, demand_col: str = "attendance", date_col: str = "event_date") -> DataFrame:
    """Mean demand per weekday of the event date (Monday 0); null dates left out."""
    return (
        events.where(F.col(date_col).isNotNull())
        .groupBy(day_of_week(F.col(date_col)).alias("day_of_week"))
        .agg(F.avg(F.col(demand_col).cast("double")).alias("mean_attendance"))
    )


def elasticity_agg(price: Column, demand: Column, fallback: float | None) -> tuple[Column, Column]:
    """(elasticity, pairs) aggregates of ln(demand) on ln(price) over positive pairs.

    The slope is 0 when all prices are equal and ``fallback`` with fewer than 10 pairs.
    """
    ok = price.isNotNull() & demand.isNotNull() & (price > 0) & (demand > 0)
    lp = F.when(ok, F.log(price.cast("double")))
    lq = F.when(ok, F.log(demand.cast("double")))
    pairs = F.count(lp)
    slope = F.coalesce(F.regr_slope(lq, lp), F.lit(0.0))
    elasticity = F.when(pairs < MIN_ELASTICITY_PAIRS, F.lit(fallback).cast("double")).otherwise(slope)
    return elasticity, pairs


def price_elasticity(
    events: DataFrame,
    price_col: str = "price_value",
    demand_col: str = "attendance",
    fallback: float | None = None,
) -> DataFrame:
    """One row: the price elasticity of demand and the number of pairs used."""
    e, n = elasticity_agg(F.col(price_col), F.col(demand_col), fallback)
    return events.agg(e.alias("elasticity"), n.alias("pairs"))


def category_price_elasticity(events: DataFrame, group_col: str = "category") -> DataFrame:
    """Elasticity per category with its class (elastic, inelastic, unit elastic)."""
    e, n = elasticity_agg(F.col("price_value"), F.col("attendance"), None)
    per = events.groupBy(group_col).agg(e.alias("elasticity"), n.alias("pairs"))
    return per.withColumn("class", elasticity_class(F.col("elasticity")))


def pooled_elasticity(events: DataFrame, group_col: str = "organizer", weight: float = 20.0) -> DataFrame:
    """Elasticity per group, drawn towards that of all events as if the group had ``weight``
    further events that follow it; ``own_elasticity`` is that of its events alone (null if
    their prices are equal). Groups without a priced and attended event are left out."""
    positive = events.where("price_value > 0 and attendance > 0")
    pairs = positive.select(group_col, F.log(F.col("price_value").cast("double")).alias("x"), F.log(F.col("attendance").cast("double")).alias("y"))
    varied = F.min("x") < F.max("x")
    spread = F.when(varied, F.var_pop("x")).otherwise(0.0)
    prior = pairs.select(F.struct(spread.alias("v"), F.when(varied, F.regr_slope("y", "x")).otherwise(0.0).alias("e"))).scalar()
    sxx, sxy = (F.when(varied, f("y", "x")).otherwise(0.0) for f in (F.regr_sxx, F.regr_sxy))
    groups = pairs.groupBy(group_col).agg(F.count("*").alias("pairs"), sxx.alias("_sxx"), sxy.alias("_sxy"))
    pull = F.lit(weight) * prior["v"]
    return groups.select(
        group_col,
        "pairs",
        F.try_divide("_sxy", "_sxx").alias("own_elasticity"),
        F.coalesce(F.try_divide(F.col("_sxy") + pull * prior["e"], F.col("_sxx") + pull), F.lit(0.0)).alias("elasticity"),
    )


def category_demand_curves(events: DataFrame, prices: Sequence[float]) -> DataFrame:
    """Demand and revenue that each category's past events suggest at the given prices.

    A category's demand line is fitted to the logarithms of price and attendance; with equal
    prices throughout it is flat. Categories with too few pairs are left out.
    """
    price, demand = F.col("price_value"), F.col("attendance")
    ok = price.isNotNull() & demand.isNotNull() & (price > 0) & (demand > 0)
    lp, lq = F.when(ok, F.log(price.cast("double"))), F.when(ok, F.log(demand.cast("double")))
    elasticity, _ = elasticity_agg(price, demand, None)
    lines = events.groupBy("category").agg(elasticity.alias("elasticity"), F.avg(lp).alias("_p"), F.avg(lq).alias("_q"))
    given = F.array_distinct(F.array(*[F.lit(float(p)) for p in prices]))
    rows = lines.where("elasticity is not null").withColumn("price", F.explode(given))
    # The fitted line passes through both means.
    rows = rows.withColumn("demand", F.exp(F.col("_q") + F.col("elasticity") * (F.log("price") - F.col("_p"))))
    return rows.select("category", "price", "elasticity", "demand", (F.col("price") * F.col("demand")).alias("revenue"))


def correlation_agg(x: Column, y: Column) -> tuple[Column, Column]:
    """(Pearson correlation, pairs) over rows where both are non-null; null with fewer
    than two pairs or a constant column."""
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x.cast("double")), F.when(both, y.cast("double"))
    corr = F.try_divide(F.regr_sxy(ys, xs), F.sqrt(F.regr_sxx(ys, xs) * F.regr_syy(ys, xs)))
    return corr, F.count(xs)


def trend_correlation(features: DataFrame, demand_col: str = "attendance") -> DataFrame:
    c, n = correlation_agg(F.col("trend_score"), F.col(demand_col))
    return features.agg(c.alias("correlation"), n.alias("pairs"))


def price_bounds(events: DataFrame, price_col: str = "price_value") -> DataFrame:
    """One row: lower = max(0, half the lowest price), upper = 1.5 x the highest price;
    [0, 1000] without prices."""
    lo = F.greatest(F.lit(0.0), F.lit(0.5) * F.min(price_col))
    hi = F.lit(1.5) * F.max(price_col)
    return events.agg(
        F.coalesce(lo, F.lit(0.0)).alias("lower"),
        F.coalesce(hi, F.lit(1000.0)).alias("upper"),
    )


def box_stats(long: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Box-plot statistics of ``value`` per key: linear quartiles, IQR, 1.5 x IQR
    whiskers at the most extreme values inside the fences, and the outlier count.

    Quartiles are exact without gathering a key's values in one task; the quartile
    table has one row per key and is broadcast back to the values, so a key holding
    most rows is still spread over many tasks.
    """
    keys = list(keys)
    vals = long.where(F.col("value").isNotNull())
    q = exact_quantiles(vals, keys, QUARTILES, ["q1", "median", "q3"]).drop("n").withColumn(
        "iqr", F.col("q3") - F.col("q1")
    )
    lo_fence = F.col("q1") - F.lit(1.5) * F.col("iqr")
    hi_fence = F.col("q3") + F.lit(1.5) * F.col("iqr")
    v = F.col("value")
    # A value lies outside the whiskers exactly when it lies outside the fences.
    return vals.join(F.broadcast(q), keys).groupBy(*keys, "q1", "median", "q3", "iqr").agg(
        F.min(F.when(v >= lo_fence, v)).alias("whisker_low"),
        F.max(F.when(v <= hi_fence, v)).alias("whisker_high"),
        F.count_if((v < lo_fence) | (v > hi_fence)).cast("bigint").alias("outliers"),
    )
