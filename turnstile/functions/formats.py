"""Display strings for organisers: money, counts and tier lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money(x: Column, grouped: bool) -> Column:
    """``$`` and the value with two decimals, correctly rounded from the stored double.

    With ``grouped`` the thousands are comma separated (``$12,345.60``); a negative
    value keeps its sign after the ``$`` (``$-5.00``).
    """
    text = F.format_number(x, 2)
    if not grouped:
        text = F.regexp_replace(text, ",", "")
    return F.concat(F.lit("$"), text)


def whole_count(x: Column) -> Column:
    """A count truncated toward zero, without grouping; null when it is not a finite
    number that fits a long."""
    return x.try_cast("bigint").cast("string")


def tier_list(tiers: Column) -> Column:
    """Tiers joined by ``; `` as ``name $price (feature, feature)``."""
    return F.array_join(
        F.transform(
            tiers,
            lambda t: F.concat(
                t["tier"],
                F.lit(" "),
                money(t["price"], grouped=False),
                F.lit(" ("),
                F.array_join(t["features"], ", "),
                F.lit(")"),
            ),
        ),
        "; ",
    )
