"""One price for every event, so that all together earn the most and draw enough visitors.

An event whose visitors react weakly to its price earns more at a high price and draws more at
a low one, and any price between does worse than a mix of both. Such events are lowered one by
one, those first that lose the least revenue for each visitor gained, until the total is
reached; the last one takes the price in between that reaches it exactly. All other events
have a price that is best for both.

The order is never built. Sums per range of the ratio show in which range the target is
reached, and that range is divided again, so each step is one small aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from turnstile.functions.draws import keyed, uniform
from turnstile.session import materialize

#: Lowest and highest price as a share of the event's own price.
LOWEST, HIGHEST = 0.5, 2.0
#: Ranges that a step divides its range into.
RANGES = 1024
#: Share of all revenue that the price in between may cost before other plans are tried, and
#: how many events may be set apart from the order in one plan.
TOLERANCE, SET_APART = 0.002, 8
#: The order of the events: revenue lost for each visitor, ties by a draw, then by id.
ORDER = ("rate", "draw", "event_id")


def _cut(rows: DataFrame, key: str, wanted: float) -> tuple[DataFrame, float]:
    """The rows of the smallest range of ``key`` within which the running sum of ``gain``, in
    order of ``key``, reaches ``wanted``; and the sum before it."""
    low, high = rows.agg(F.min(key), F.max(key)).first()
    before = 0.0
    while low is not None and low < high:
        width = (high - low) / RANGES
        place = F.least(F.floor((F.col(key) - low) / width), F.lit(RANGES - 1)) if width > 0 else F.lit(0)
        inside = rows.where(F.col(key).between(low, high))
        parts = inside.groupBy(place.alias("place")).agg(F.sum("gain").alias("gain"), F.min(key).alias("low"), F.max(key).alias("high"))
        for part in sorted(parts.collect()):  # at most one row a range
            if before + part["gain"] >= wanted:
                break
            before += part["gain"]
        else:
            before -= part["gain"]
        if (part["low"], part["high"]) == (low, high):
            break
        low, high = part["low"], part["high"]
    return rows.where(F.col(key).between(low, high)), before


def _place(event: Row) -> tuple[Column, Column]:
    """Whether a row comes before the event in the order, and whether it is the event."""
    before, same = F.lit(False), F.lit(True)
    for key in ORDER:
        before = before | (same & (F.col(key) < event[key]))
        same = same & (F.col(key) == event[key])
    return before, same


def _lower_enough(rows: DataFrame, wanted: float, revenue: float) -> Column:
    """The price share of each row, so that together they gain ``wanted`` visitors over their
    highest price and lose as little revenue as possible.

    The price in between costs little unless that event is a large part of the total. Then
    plans are tried in which it keeps its highest or takes its lowest price and the rest is
    ordered again, as long as they could still turn out better."""
    best: tuple[float, Column] | None = None
    plans = [(wanted, 0.0, F.lit(None).cast("double"), ())]
    while plans:
        wanted, base, fixed, apart = plans.pop()
        free = rows.where(~F.col("event_id").isin(*apart)) if apart else rows
        if wanted <= 0:
            if best is None or base < best[0]:
                best = base, F.coalesce(fixed, F.lit(HIGHEST))
            continue
        if (free.agg(F.sum("gain")).first()[0] or 0.0) < wanted * (1 - 1e-12):
            continue
        at, before = free, 0.0
        for key in ORDER:
            at, passed = _cut(at, key, wanted - before)
            before += passed
        sums = [F.sum(c).alias(c) for c in ("attendance", "gain", "loss")]
        event = at.groupBy(*ORDER, "price_value", "e").agg(*sums).first()
        earlier, same = _place(event)
        lost = base + (free.where(earlier).agg(F.sum("loss")).first()[0] or 0.0)
        part = min(1.0, (wanted - before) / event["gain"])
        if best is not None and lost + part * event["loss"] >= best[0]:
            continue
        demand = event["attendance"] * HIGHEST ** event["e"]
        share = max(LOWEST, ((demand + part * event["gain"]) / event["attendance"]) ** (1 / event["e"]))
        loss = event["price_value"] * (HIGHEST * demand - share * (demand + part * event["gain"]))
        plan = F.coalesce(fixed, F.when(earlier, LOWEST).when(same, share).otherwise(HIGHEST))
        if best is None or lost + loss < best[0]:
            best = lost + loss, plan
        if loss - part * event["loss"] > TOLERANCE * revenue and len(apart) < SET_APART:
            ids = (*apart, event["event_id"])
            one = F.col("event_id") == event["event_id"]
            plans.append((wanted, base, F.coalesce(fixed, F.when(one, HIGHEST)), ids))
            plans.append((wanted - event["gain"], base + event["loss"], F.coalesce(fixed, F.when(one, LOWEST)), ids))
    return best[1]


def plan_prices(events: DataFrame, target: float | None = None) -> DataFrame:
    """``event_id``, ``price_value``, ``planned_price``, ``expected_demand`` and ``revenue``.

    ``events`` has ``event_id``, ``price_value`` and ``attendance`` above 0, and the elasticity
    ``e`` of its demand. Prices stay between half and double the event's own. ``target`` is the
    total demand to reach, by default that of today; if no plan reaches it, every event takes
    the price with its highest demand.
    """
    e = F.col("e")
    share = F.when(e >= 0, HIGHEST).when(e <= -1, LOWEST)  # the others depend on the target
    low, high = (F.pow(F.lit(x), e) for x in (LOWEST, HIGHEST))
    gain = F.col("attendance") * (low - high)
    loss = F.col("price_value") * F.col("attendance") * (HIGHEST * high - LOWEST * low)
    rows = events.select("event_id", "price_value", F.col("attendance").cast("double").alias("attendance"), "e")
    rows = materialize(rows.withColumns({"share": share, "gain": gain, "loss": loss, "rate": F.try_divide(loss, gain), "draw": uniform(keyed("42", F.col("event_id"), "plan"))}))
    demand = F.col("attendance") * F.pow(F.coalesce("share", F.lit(HIGHEST)), e)
    revenue = F.col("price_value") * F.coalesce("share", F.lit(HIGHEST)) * demand
    today, least, most_revenue = rows.agg(F.sum("attendance"), F.sum(demand), F.sum(revenue)).first()
    wanted = ((today if target is None else target) or 0.0) - (least or 0.0)
    open_rows = rows.where("share is null")
    chosen = F.coalesce("share", F.lit(HIGHEST))
    if wanted > 0:
        possible = open_rows.agg(F.sum("gain")).first()[0] or 0.0
        lowered = F.lit(LOWEST) if possible <= wanted else _lower_enough(open_rows, wanted, most_revenue)
        chosen = F.coalesce("share", lowered)
    planned = rows.withColumn("_share", chosen)
    price = F.col("price_value") * F.col("_share")
    drawn = F.col("attendance") * F.pow("_share", e)
    return planned.select("event_id", "price_value", price.alias("planned_price"), drawn.alias("expected_demand"), (price * drawn).alias("revenue"))
