"""Feature tables for the demand and price models and calendar features for reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.functions import calendar as cal
from turnstile.operators.quantiles import exact_quantiles
from turnstile.operators.trends import join_trend_score

#: Reference date of the feature tables unless a job passes its own.
DEFAULT_AS_OF = "2025-07-01"

#: Demand model inputs, in model order; label ``attendance``.
DEMAND_FEATURES = ("price_value", "days_until_event", "month", "day_of_week", "is_weekend", "trend_score")

#: Price model inputs, in model order; label ``price_value``.
PRICE_FEATURES = ("days_until_event", "month", "day_of_week", "is_weekend", "attendance", "trend_score")

#: Price model inputs for events whose attendance is still to come.
UPCOMING_PRICE_FEATURES = ("days_until_event", "month", "day_of_week", "is_weekend", "predicted_demand", "trend_score")


def calendar_features(events: DataFrame, as_of: str | dt.datetime = DEFAULT_AS_OF, date_col: str = "event_date") -> DataFrame:
    """Add ``day_name``, ``is_weekend`` and ``days_until_event`` (calendar days from the
    date of ``as_of``; negative in the past, null for a null date)."""
    d = F.col(date_col)
    return events.withColumns(
        {
            "day_name": cal.day_name(d),
            "is_weekend": cal.is_weekend(d),
            "days_until_event": cal.calendar_days_until(d, cal.as_timestamp(as_of)),
        }
    )


def model_calendar(date: Column, as_of: str | dt.datetime) -> dict[str, Column]:
    """Model calendar columns: floored elapsed days, month, weekday (Monday 0), weekend."""
    return {
        "days_until_event": cal.elapsed_days_floor(date, cal.as_timestamp(as_of)),
        "month": F.month(date),
        "day_of_week": cal.day_of_week(date),
        "is_weekend": cal.is_weekend(date),
    }


def demand_features(
    events: DataFrame,
    scores: DataFrame | None,
    as_of: str | dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Demand model row per event: price (null as 0), calendar features from
    ``event_date`` and the trend score when a score table is given (else the events'
    own ``trend_score``); ``attendance`` passes through as the label."""
    df = events.withColumns(
        {"price_value": F.coalesce(F.col("price_value"), F.lit(0.0)), **model_calendar(F.col("event_date"), as_of)}
    )
    if scores is not None:
        df = join_trend_score(df, scores)
    return df


def median_of(df: DataFrame, column: str, exact: bool = True, accuracy: int = 10_000) -> Column:
    """Scalar subquery with the median of the column's non-null values.

    Exact (mean of the two middle values for an even count) by default, found without
    gathering the column in one task; with ``exact=False`` an approximate median whose
    rank error is at most ``1/accuracy``.
    A scalar subquery runs once and is inlined as a value, so no join is planned.
    """
    value = F.col(column).cast("double")
    if exact:
        long = df.select(F.lit(0).alias("_all"), value.alias("value"))
        return exact_quantiles(long, ["_all"], [0.5], ["median"]).select("median").scalar()
    return df.select(F.percentile_approx(value, 0.5, accuracy).cast("double")).scalar()


def impute_median(df: DataFrame, column: str, exact: bool = True, fill: Column | float | None = None) -> DataFrame:
    """Replace nulls of ``column`` (as double) by its median, or by ``fill`` when given.

    If the column has no value the median is null and nulls stay null.
    """
    m = fill if fill is not None else median_of(df, column, exact)
    m = m if isinstance(m, Column) else F.lit(m)
    return df.withColumn(column, F.coalesce(F.col(column).cast("double"), m))


def pricing_features(
    events: DataFrame,
    scores: DataFrame | None,
    as_of: str | dt.datetime = DEFAULT_AS_OF,
    attendance_fill: Column | float | None = None,
) -> DataFrame:
    """Price model row per event: calendar features, median-filled ``attendance`` and the
    trend score; ``price_value`` passes through as the label.

    Calendar columns are derived only when the input lacks them. ``attendance_fill``
    (the training median when scoring with a saved model) replaces the table's median.
    """
    derived = {k: v for k, v in model_calendar(F.col("event_date"), as_of).items() if k not in events.columns}
    df = events.withColumns(derived) if derived else events
    df = impute_median(df, "attendance", fill=attendance_fill)
    if scores is not None:
        df = join_trend_score(df, scores)
    return df
