"""Search-interest series: latest observations, windows, trend scores and related terms.

Series are long tables ``(keyword, geo, date, interest, fetched_at)``. A later fetch may
revise the last days of a series, so each operator first keeps one observation per
``(keyword, geo, date)``: the latest fetch, ties to the larger interest, null lowest.
That step is an aggregation with map-side combine, so a heavily fetched keyword does
not end up in one task with all its raw rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions.calendar import as_date
from turnstile.operators.joins import join_on_unique_key

#: Trends timeframes and the months they span.
TIMEFRAME_MONTHS = {"today 1-m": 1, "today 3-m": 3, "today 12-m": 12, "today 5-y": 60}

#: Event categories that have their own interest series.
CATEGORIES = (
    "Concert",
    "Workshop",
    "Conference",
    "Festival",
    "Exhibition",
    "Networking",
    "Sports",
)

#: Observations a trend score averages over.
TREND_WINDOW = 7


def _months(timeframe: str) -> int:
    try:
        return TIMEFRAME_MONTHS[timeframe]
    except KeyError:
        raise ValueError(f"unknown timeframe {timeframe!r}") from None


def _preference(order: Column, value: Column) -> Column:
    """Sort key: ``order`` first, then a non-null ``value``, then the larger value."""
    return F.struct(order.alias("o"), value.isNotNull().alias("present"), value.alias("v"))


def latest_observations(series: DataFrame) -> DataFrame:
    """One row per (keyword, geo, date): the latest fetch, ties to the larger interest."""
    best = F.max(_preference(F.col("fetched_at"), F.col("interest")))
    return series.groupBy("keyword", "geo", "date").agg(best["v"].alias("interest"))


def window_filter(as_of: str | dt.date, months: int) -> Column:
    """Dates after ``as_of`` minus ``months`` and not after ``as_of``."""
    end = as_date(as_of)
    return (F.col("date") > F.add_months(end, -months)) & (F.col("date") <= end)


def interest_over_time(
    series: DataFrame,
    keywords: Sequence[str] | None = None,
    geo: str = "",
    timeframe: str = "today 3-m",
    as_of: str | dt.date = "2025-07-01",
) -> DataFrame:
    """Daily interest of the keywords for one location over the timeframe before ``as_of``.

    Keywords and geo compare exactly (case and white space matter); ``None`` keeps all.
    """
    cond = (F.col("geo") == geo) & window_filter(as_of, _months(timeframe))
    if keywords is not None:
        cond = cond & F.col("keyword").isin(list(keywords))
    latest = latest_observations(series.select("keyword", "geo", "date", "interest", "fetched_at").where(cond))
    return latest.select("keyword", "date", "interest")


def trend_scores(series: DataFrame, as_of: str | dt.date = "2025-07-01", geo: str = "") -> DataFrame:
    """Per keyword, the mean of the non-null interest of its 7 latest observations in the
    three months up to ``as_of`` (fewer if the series is shorter; gaps are not filled).

    The 7-latest step is a per-keyword ``row_number`` limit, which Spark plans as a
    window group limit; each keyword holds at most ~92 daily rows after the filter.
    """
    obs = interest_over_time(series, None, geo, "today 3-m", as_of)
    recent = Window.partitionBy("keyword").orderBy(F.col("date").desc())
    top = obs.withColumn("_n", F.row_number().over(recent)).where(F.col("_n") <= TREND_WINDOW)
    return top.groupBy("keyword").agg(F.avg("interest").alias("trend_score"))


def join_trend_score(events: DataFrame, scores: DataFrame, title_col: str = "title") -> DataFrame:
    """Attach ``trend_score`` by exact title match; 0 without a series or a score.

    Replaces a ``trend_score`` the events may already carry. ``scores`` has one row per
    keyword, so the join never multiplies events.
    """
    base = events.drop("trend_score") if "trend_score" in events.columns else events
    s = scores.select(F.col("keyword").alias("_kw"), F.col("trend_score").alias("_ts"))
    # Titles repeat across events (a promoted event very often): split hot titles off.
    joined = join_on_unique_key(base, s, title_col, "_kw", "left")
    return joined.withColumn("trend_score", F.coalesce(F.col("_ts"), F.lit(0.0))).drop("_kw", "_ts")


def interest_by_region(
    region_interest: DataFrame,
    keywords: Sequence[str] | None = None,
    timeframe: str = "today 3-m",
    resolution: str = "COUNTRY",
) -> DataFrame:
    """Interest per (keyword, region) from the latest fetch; low-volume regions stay."""
    cond = (F.col("timeframe") == timeframe) & (F.col("resolution") == resolution)
    if keywords is not None:
        cond = cond & F.col("keyword").isin(list(keywords))
    best = F.max(_preference(F.col("fetched_on"), F.col("interest")))
    return (
        region_interest.where(cond)
        .groupBy("keyword", "region")
        .agg(best["v"].alias("interest"))
    )


def _latest_terms(related: DataFrame, term_type: str) -> DataFrame:
    rows = related.where(F.col("term_type") == term_type)
    newest = rows.groupBy("keyword").agg(F.max("fetched_on").alias("fetched_on"))
    return rows.join(newest, ["keyword", "fetched_on"], "left_semi")


def _ordered(kind: str, label: str, value: Column) -> Column:
    entry = F.struct(
        F.col("rank").alias("r"),
        F.col("term").alias(label),
        value.alias("value"),
    )
    listed = F.sort_array(F.collect_list(F.when(F.col("kind") == kind, entry)))
    return F.transform(listed, lambda e: F.struct(e[label].alias(label), e["value"].alias("value")))


def related_queries(related: DataFrame) -> DataFrame:
    """Per keyword, the ``top`` and ``rising`` related queries of its latest fetch, by rank.

    Top values are read as integers (null otherwise); rising values stay text.
    """
    latest = _latest_terms(related, "query")
    return latest.groupBy("keyword").agg(
        _ordered("top", "query", F.col("value").try_cast("int")).alias("top"),
        _ordered("rising", "query", F.col("value")).alias("rising"),
    )


def related_topics(related: DataFrame) -> DataFrame:
    """As ``related_queries`` for topics: a top value is its formatted value with every
    ``%`` removed, read as an integer (``<1`` gives null); rising values stay text."""
    latest = _latest_terms(related, "topic")
    top_value = F.regexp_replace(F.col("formatted_value"), "%", "").try_cast("int")
    return latest.groupBy("keyword").agg(
        _ordered("top", "topic", top_value).alias("top"),
        _ordered("rising", "topic", F.col("formatted_value")).alias("rising"),
    )


def trends_bundle(
    series: DataFrame,
    related: DataFrame,
    run_date: str | dt.date = "2025-07-01",
    geo: str = "",
    timeframe: str = "today 3-m",
    categories: Sequence[str] = CATEGORIES,
) -> DataFrame:
    """Per category with interest in the timeframe: its series, related queries and
    related topics, with the run date, location and timeframe.

    A series holds at most one row per day of the timeframe, so collecting it per
    category is bounded by the timeframe, not by the data.
    """
    obs = interest_over_time(series, list(categories), geo, timeframe, run_date)
    bundled = obs.groupBy(F.col("keyword").alias("category")).agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("date", "interest"))),
            lambda e: F.struct(e["date"].alias("date"), e["interest"].alias("interest")),
        ).alias("series")
    )
    q = related_queries(related.where(F.col("keyword").isin(list(categories)))).select(
        F.col("keyword").alias("category"),
        F.struct("top", "rising").alias("related_queries"),
    )
    t = related_topics(related.where(F.col("keyword").isin(list(categories)))).select(
        F.col("keyword").alias("category"),
        F.struct("top", "rising").alias("related_topics"),
    )
    return (
        bundled.join(q, "category", "left")
        .join(t, "category", "left")
        .select(
            "category",
            as_date(run_date).alias("run_date"),
            F.lit(geo).alias("location"),
            F.lit(timeframe).alias("timeframe"),
            "series",
            "related_queries",
            "related_topics",
        )
    )


def interest_trend(
    series: DataFrame,
    as_of: str | dt.date = "2025-07-01",
    geo: str = "",
    observations: int = 28,
) -> DataFrame:
    """Per keyword, the least-squares slope of interest per day over its latest
    ``observations`` observations in the three months up to ``as_of`` (null with fewer
    than two observations or a single date), their count and mean interest."""
    obs = interest_over_time(series, None, geo, "today 3-m", as_of)
    recent = Window.partitionBy("keyword").orderBy(F.col("date").desc())
    top = obs.withColumn("_n", F.row_number().over(recent)).where(F.col("_n") <= observations)
    day = F.datediff(F.col("date"), as_date(as_of)).cast("double")
    y = F.col("interest").cast("double")
    return top.groupBy("keyword").agg(
        F.count(y).alias("observations"),
        F.avg(y).alias("mean_interest"),
        F.regr_slope(y, F.when(y.isNotNull(), day)).alias("slope_per_day"),
    )


def scores_at_request(requests: DataFrame, series: DataFrame, geo: str = "") -> DataFrame:
    """``requests`` with the ``trend_score`` of their title as it was known when they came in,
    and the number of ``observations`` it rests on.

    Known are the rows fetched up to ``requested_at``, for the three months up to its date.
    What is known only changes with a fetch or a new day, so requests are first reduced to
    such moments. A moment then meets the observations of its months, each in the version
    valid at that time. A title with very many requests is split by month throughout, and its
    requests never meet its series row by row.
    """
    rows = series.where(F.col("geo") == geo).select("keyword", "date", "interest", "fetched_at")
    month = F.trunc
    asked = requests.where("title is not null and requested_at is not null").select(F.col("title").alias("keyword"), F.col("requested_at").alias("at"))
    asked = asked.distinct()

    # The latest fetch before each request. A fetch also stands at the start of each later
    # month that begins before the next one, so months can be searched on their own.
    fetches = rows.select("keyword", F.col("fetched_at").alias("fetch")).distinct()
    last = F.lead("fetch").over(Window.partitionBy("keyword").orderBy("fetch"))
    fetches = fetches.withColumn("end", F.greatest(F.coalesce(last, asked.select(F.max("at")).scalar()), F.col("fetch")))
    months = F.sequence(month("fetch", "month"), month("end", "month"), F.expr("interval 1 month"))
    fetches = fetches.select("keyword", "fetch", F.explode(months).alias("month"))
    fetches = fetches.withColumn("at", F.greatest("fetch", F.col("month").cast("timestamp_ntz")))
    both = asked.withColumns({"month": month("at", "month"), "fetch": F.lit(None).cast("timestamp_ntz")}).unionByName(fetches)
    before = Window.partitionBy("keyword", "month").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("known", F.max("fetch").over(before)).where("fetch is null and known is not null")
    found = found.select("keyword", "at", "known", F.to_date("at").alias("day"))

    # Versions of an observation, each valid until the next fetch of its date.
    best = F.max(_preference(F.lit(0), F.col("interest")))["v"].alias("interest")
    versions = rows.groupBy("keyword", "date", "fetched_at").agg(best)
    until = F.lead("fetched_at").over(Window.partitionBy("keyword", "date").orderBy("fetched_at"))
    versions = versions.withColumns({"until": until, "month": month("date", "month")})

    moments = found.select("keyword", "known", "day").distinct().withColumn("since", F.add_months("day", -3))
    spans = moments.withColumn("month", F.explode(F.sequence(month("since", "month"), month("day", "month"), F.expr("interval 1 month"))))
    valid = (F.col("fetched_at") <= F.col("known")) & (F.col("until").isNull() | (F.col("until") > F.col("known")))
    seen = spans.join(versions, ["keyword", "month"]).where(valid & (F.col("date") > F.col("since")) & (F.col("date") <= F.col("day")))
    # At most one row for each day of three months.
    recent = F.slice(F.sort_array(F.collect_list(F.struct("date", "interest")), False), 1, TREND_WINDOW)
    scored = seen.groupBy("keyword", "known", "day").agg(recent.alias("recent")).select(
        "keyword", "known", "day",
        F.size("recent").cast("bigint").alias("observations"),
        F.try_divide(
            F.aggregate("recent", F.lit(0.0), lambda total, o: total + F.coalesce(o["interest"], F.lit(0))),
            F.size(F.filter("recent", lambda o: o["interest"].isNotNull())),
        ).alias("trend_score"),
    )
    answers = found.join(scored, ["keyword", "known", "day"]).select(
        F.col("keyword").alias("_keyword"), F.col("at").alias("_at"), "observations", "trend_score"
    )
    kept = requests.drop("observations", "trend_score")
    joined = kept.join(answers, (F.col("title") == F.col("_keyword")) & (F.col("requested_at") == F.col("_at")), "left")
    return joined.drop("_keyword", "_at").withColumns(
        {"trend_score": F.coalesce("trend_score", F.lit(0.0)), "observations": F.coalesce("observations", F.lit(0).cast("bigint"))}
    )


def cut_series(values: np.ndarray, penalty: float) -> list[int]:
    """Where the segments begin that minimise the squared distances from their means plus
    ``penalty`` each; ties go to fewer segments, then to the earlier cut."""
    n = len(values)
    sums, squares = np.r_[0.0, np.cumsum(values)], np.r_[0.0, np.cumsum(values * values)]
    cost, parts, cut = np.zeros(n + 1), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    for i in range(n - 1, -1, -1):
        ends = np.arange(i + 1, n + 1)
        spread = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i)
        total = np.maximum(spread, 0) + penalty + cost[ends]
        tied = ends[total <= total.min() + 1e-9 * max(1.0, abs(total.min()))]
        cut[i] = tied[np.argmin(parts[tied])]
        cost[i], parts[i] = total[cut[i] - i - 1], parts[cut[i]] + 1
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at = int(cut[at])
    return starts


def interest_breaks(series: DataFrame, penalty: float = 1000.0, geo: str = "") -> DataFrame:
    """Each keyword's interest cut into periods of a steady level: ``start_date``,
    ``end_date``, ``observations``, ``mean_interest`` and the ``change`` from the period
    before. A higher ``penalty`` gives fewer periods.

    A keyword holds at most one observation a day here, so one task holds a few years of one
    series, however often it was fetched."""
    daily = latest_observations(series.where(F.col("geo") == geo)).where("interest is not null").select("keyword", "date", "interest")

    def periods(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date")
        values, dates = rows["interest"].to_numpy(np.float64), rows["date"].to_numpy()
        starts = cut_series(values, penalty)
        ends = [*starts[1:], len(values)]
        means = [values[a:b].mean() for a, b in zip(starts, ends)]
        return pd.DataFrame(
            {
                "keyword": rows["keyword"].iloc[0],
                "start_date": dates[starts],
                "end_date": dates[[b - 1 for b in ends]],
                "observations": np.subtract(ends, starts),
                "mean_interest": means,
                "change": [None, *np.diff(means)],
            }
        )

    schema = "keyword string, start_date date, end_date date, observations bigint, mean_interest double, change double"
    return daily.groupBy("keyword").applyInPandas(periods, schema)
