"""Repeatable splits and what-if scenarios keyed by ids, not by row order.

Every draw is a hash of (seed, key, purpose), so results do not change with
partitioning, row order or a re-run of a lost task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.functions import calendar as cal
from turnstile.functions.draws import keyed, uniform

SEED = 42
TEST_SIZE = 0.2

#: Scenario ranges: date shift in whole days, price and demand multipliers.
SHIFT_MIN_DAYS, SHIFT_SPAN_DAYS = -30, 91
PRICE_LOW, PRICE_SPAN = 0.8, 0.4
DEMAND_LOW, DEMAND_SPAN = 0.7, 0.6


def split_draw(seed: int = SEED, id_col: str = "event_id") -> Column:
    """The event's draw in [0, 1) that decides its part of a split."""
    return uniform(keyed(str(seed), F.col(id_col), "split"))


def split_flag(events: DataFrame, seed: int = SEED, test_size: float = TEST_SIZE, id_col: str = "event_id") -> DataFrame:
    """Add ``is_test``: true when the event's draw ``u(seed:id:split)`` is below ``test_size``."""
    return events.withColumn("is_test", split_draw(seed, id_col) < F.lit(test_size))


def expand_scenarios(
    events: DataFrame,
    n: int = 5,
    seed: int = SEED,
    as_of: str | dt.date = "2025-07-01",
    demand_cols: tuple[str, ...] = ("attendance",),
) -> DataFrame:
    """``n`` what-if variants per event, ``scenario_id`` = ``<event_id>_<i>``.

    Each variant shifts the event date by -30..+60 whole days, multiplies the price by
    U(0.8, 1.2) and each demand column (as double) by its own U(0.7, 1.3), and
    refreshes the calendar columns from the shifted date.
    """
    exploded = events.withColumn("_i", F.explode(F.sequence(F.lit(1), F.lit(n))))
    sid = F.concat_ws("_", F.col("event_id").cast("string"), F.col("_i").cast("string"))
    df = exploded.withColumn("scenario_id", sid)
    s = keyed(str(seed), F.col("scenario_id"))

    def draw(purpose: str):
        return uniform(F.concat(s, F.lit(":" + purpose)))

    shift = (F.floor(draw("date") * F.lit(float(SHIFT_SPAN_DAYS))) + F.lit(SHIFT_MIN_DAYS)).cast("int")
    shifted = F.timestamp_add("DAY", shift, F.col("event_date"))
    cols = {
        "event_date": shifted,
        "price_value": F.col("price_value") * (F.lit(PRICE_LOW) + F.lit(PRICE_SPAN) * draw("price")),
    }
    for c in demand_cols:
        cols[c] = F.col(c).cast("double") * (F.lit(DEMAND_LOW) + F.lit(DEMAND_SPAN) * draw("demand" if c == "attendance" else c))
    df = df.withColumns(cols)
    d = F.col("event_date")
    return df.withColumns(
        {
            "days_until_event": cal.calendar_days_until(d, cal.as_date(as_of)),
            "month": F.month(d),
            "day_of_week": cal.day_of_week(d),
            "is_weekend": cal.is_weekend(d),
        }
    ).drop("_i")
