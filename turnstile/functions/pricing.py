"""Price recommendation rules as column expressions.

Every rule works on a whole table: base price, elasticity, objective, days and weekend
flag are columns, so each row is priced by its own inputs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Quote form defaults used when a request leaves a value missing or zero.
DEFAULT_LIST_PRICE = 25.0
DEFAULT_ATTENDANCE = 100
DEFAULT_DAYS = 30
DEFAULT_ELASTICITY = -1.2
DEFAULT_OBJECTIVE = "revenue"

#: Price range used when no price model has been trained.
DEFAULT_LOWER = 0.0
DEFAULT_UPPER = 1000.0

#: Timing and weekend multipliers applied after the clamp.
FAR_DAYS, FAR_FACTOR = 30, 0.9
NEAR_DAYS, NEAR_FACTOR = 7, 1.1
WEEKEND_FACTOR = 1.05


def lit_col(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def round_cents(x: Column) -> Column:
    """Round to cents, ties to even: ``rint(x * 100) / 100``."""
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def objective_price(base: Column, elasticity: Column, objective: Column) -> Column:
    """Base price adjusted for the objective.

    ``revenue``: 0.9b when demand is elastic (e < -1), 1.1b when inelastic (e > -1),
    b at unit elasticity. ``profit``: (0.3b + b) / 2, a fixed heuristic that ignores
    elasticity. Any other objective (text compared exactly) keeps b.
    """
    revenue = (
        F.when(elasticity < -1, F.lit(0.9) * base)
        .when(elasticity > -1, F.lit(1.1) * base)
        .otherwise(base)
    )
    profit = (F.lit(0.3) * base + base) / F.lit(2.0)
    return (
        F.when(objective == "revenue", revenue).when(objective == "profit", profit).otherwise(base)
    )


def clamp(price: Column, lower, upper) -> Column:
    """``max(lower, min(price, upper))``; the lower bound wins if the bounds cross.

    A null price stays null (``least``/``greatest`` would skip it).
    """
    lo, hi = lit_col(lower), lit_col(upper)
    return F.when(price.isNull(), F.lit(None).cast("double")).otherwise(
        F.greatest(lo, F.least(price, hi))
    )


def timing_factor(days: Column) -> Column:
    """0.9 more than 30 days ahead, 1.1 under 7 days (past events included), else 1."""
    return (
        F.when(days > FAR_DAYS, F.lit(FAR_FACTOR))
        .when(days < NEAR_DAYS, F.lit(NEAR_FACTOR))
        .otherwise(F.lit(1.0))
    )


def optimize_price(
    base: Column,
    elasticity: Column,
    objective: Column,
    days: Column | None,
    weekend: Column | None,
    lower=DEFAULT_LOWER,
    upper=DEFAULT_UPPER,
) -> Column:
    """Recommended price: objective price, clamped, then timing, then weekend, then cents.

    The multipliers come after the clamp, so a result may leave ``[lower, upper]``.
    ``days`` or ``weekend`` may be ``None`` when the input lacks that column; the
    multiplier is then skipped.
    """
    p = clamp(objective_price(base, elasticity, objective), lower, upper)
    if days is not None:
        p = F.when(days > FAR_DAYS, p * F.lit(FAR_FACTOR)).when(
            days < NEAR_DAYS, p * F.lit(NEAR_FACTOR)
        ).otherwise(p)
    if weekend is not None:
        p = F.when(weekend == 1, p * F.lit(WEEKEND_FACTOR)).otherwise(p)
    return round_cents(p)


@dataclass(frozen=True)
class Tier:
    name: str
    multiplier: float
    features: tuple[str, ...]


_BASE_FEATURE = "Standard admission"

#: Ticket tier sets by tier count: name, multiplier of the revenue price, features.
TIER_SETS: dict[int, tuple[Tier, ...]] = {
    3: (
        Tier("Basic", 0.8, (_BASE_FEATURE, "Basic amenities")),
        Tier("Standard", 1.0, (_BASE_FEATURE, "Basic amenities", "Premium seating")),
        Tier(
            "Premium",
            1.3,
            (_BASE_FEATURE, "Basic amenities", "Premium seating", "VIP access",
             "Complimentary refreshments"),
        ),
    ),
    5: (
        Tier("Super Early Bird", 0.7, (_BASE_FEATURE, "Limited availability")),
        Tier("Early Bird", 0.85, (_BASE_FEATURE, "Basic amenities")),
        Tier("Regular", 1.0, (_BASE_FEATURE, "Basic amenities", "Regular seating")),
        Tier("VIP", 1.25, (_BASE_FEATURE, "Basic amenities", "Premium seating", "VIP access")),
        Tier(
            "Premium VIP",
            1.5,
            (_BASE_FEATURE, "Basic amenities", "Premium seating", "VIP access",
             "Complimentary refreshments", "Exclusive merchandise"),
        ),
    ),
}

#: The single tier offered for any other tier count.
SINGLE_TIER = (Tier("Standard", 1.0, (_BASE_FEATURE,)),)


def tiers_for(count: int) -> tuple[Tier, ...]:
    return TIER_SETS.get(count, SINGLE_TIER)


def tier_array(revenue_price: Column, count: int = 3) -> Column:
    """Array of ``struct(tier_no, tier, price, features)`` priced from the revenue price."""
    return F.array(
        *[
            F.struct(
                F.lit(i).alias("tier_no"),
                F.lit(t.name).alias("tier"),
                round_cents(revenue_price * F.lit(t.multiplier)).alias("price"),
                F.array(*[F.lit(f) for f in t.features]).alias("features"),
            )
            for i, t in enumerate(tiers_for(count), start=1)
        ]
    )


def curve_points(anchor_price: Column, points: int = 100) -> Column:
    """``points`` evenly spaced prices from ``max(1, P/2)`` to ``2P`` inclusive, as an
    array of ``struct(point, price)``; the last point is exactly ``2P``."""
    lo = F.greatest(F.lit(1.0), anchor_price / F.lit(2.0))
    hi = anchor_price * F.lit(2.0)
    step = (hi - lo) / F.lit(float(points - 1))
    return F.transform(
        F.sequence(F.lit(0), F.lit(points - 1)),
        lambda k: F.struct(
            k.alias("point"),
            F.when(k == points - 1, hi).otherwise(lo + k.cast("double") * step).alias("price"),
        ),
    )
