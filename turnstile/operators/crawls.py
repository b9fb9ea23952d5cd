"""What repeated crawls of the search pages tell: price changes, competing events, outages.

A promoted event can hold a large share of all cards. Cards are therefore combined per event
and crawl before anything is ordered, and windows see one row per day or per price change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions.parsing import listed_price, parse_event_date
from turnstile.operators.joins import join_on_unique_key
from turnstile.operators.listings import newest_first

#: A search: its place and category (null: all categories).
MARKET = ("search_location", "search_category")


def _merge_equal_prices(periods: DataFrame, *keys: str) -> DataFrame:
    """Join neighbouring periods of equal price within each group of ``keys``."""
    in_order = Window.partitionBy(*keys).orderBy("valid_from")
    changed = ~F.lag("price_value").over(in_order).eqNullSafe(F.col("price_value"))
    numbered = periods.withColumn("_changed", changed.cast("int")).withColumn("_period", F.sum("_changed").over(in_order))
    return numbered.groupBy(*keys, "_period").agg(
        F.min("valid_from").alias("valid_from"),
        F.min("price_value").alias("price_value"),
        F.sum("sightings").alias("sightings"),
    )


def price_history(cards: DataFrame) -> DataFrame:
    """One row per event url and period of unchanged listed price, in order of the crawls.

    The lowest price of a crawl counts; cards without a price don't. Periods are first found
    within each day, so the order over all days only sees the changes.
    """
    priced = cards.select("url", F.col("crawled_at").alias("valid_from"), listed_price(F.col("price")).alias("price_value"))
    crawls = priced.where("price_value is not null").groupBy("url", "valid_from").agg(F.min("price_value").alias("price_value"))
    crawls = crawls.withColumns({"sightings": F.lit(1).cast("bigint"), "_day": F.to_date("valid_from")})
    periods = _merge_equal_prices(_merge_equal_prices(crawls, "url", "_day"), "url")
    in_order = Window.partitionBy("url").orderBy("valid_from")
    return periods.select(
        "url",
        "valid_from",
        F.lead("valid_from").over(in_order).alias("valid_to"),
        "price_value",
        F.lag("price_value").over(in_order).alias("previous_price"),
        "sightings",
    )


def latest_listing(cards: DataFrame) -> DataFrame:
    """Per event url, the newest known ``title``, ``event_date`` and, if cards have prices,
    ``listed_price``: each from its latest crawl that has one, the smallest value on ties."""

    def newest(value: Column) -> Column:
        return F.min(F.when(value.isNotNull(), F.struct(newest_first(F.col("crawled_at")).alias("age"), value.alias("value"))))["value"]

    price = [newest(listed_price(F.col("price"))).alias("listed_price")] if "price" in cards.columns else []
    return cards.groupBy("url").agg(
        newest(F.col("title")).alias("title"), newest(parse_event_date(F.col("date"))).alias("event_date"), *price
    )


def competitor_prices(cards: DataFrame, days: int = 7) -> DataFrame:
    """Per search and event, the number and mean price of the other events that the search
    shows within ``days`` calendar days of it.

    Prices are summed per search and event day first. The moving sums then run over days, not
    events, and each event takes its own price out of its day's sum.
    """
    events = latest_listing(cards).where("event_date is not null")
    events = events.select("url", "event_date", F.col("listed_price").alias("price_value"), F.unix_date(F.to_date("event_date")).alias("_day"))
    shown = cards.select(*MARKET, "url").distinct().join(events, "url")
    around = Window.partitionBy(*MARKET).orderBy("_day").rangeBetween(-days, days)
    daily = shown.groupBy(*MARKET, "_day").agg(F.count("price_value").alias("_n"), F.sum("price_value").alias("_sum"))
    nearby = daily.select(
        *[F.col(c).alias(f"_{c}") for c in MARKET], F.col("_day").alias("_near"),
        F.sum("_n").over(around).alias("_n"), F.sum("_sum").over(around).alias("_sum"),
    )
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in MARKET]
    others = F.col("_n") - F.col("price_value").isNotNull().cast("int")
    total = F.col("_sum") - F.coalesce("price_value", F.lit(0.0))
    return shown.join(nearby, [*same, F.col("_day") == F.col("_near")]).select(
        *MARKET, "url", "event_date", "price_value", others.alias("competitors"),
        F.when(others > 0, total / others).alias("competitor_price"),
    )


def crawl_quality(cards: DataFrame, source: str) -> DataFrame:
    """One row per day of a site's crawl, days without cards included: cards, events, repeated
    cards, and cards without a title, a readable date or a price (null without a price column)."""
    columns = cards.columns
    day = F.to_date("crawled_at").alias("crawl_date")
    unpriced = listed_price(F.col("price")).isNull() if "price" in columns else F.lit(None)
    distinct = cards.groupBy(*columns).agg(F.count("*").alias("_cards"))
    flags = {"untitled": F.col("title").isNull(), "undated": parse_event_date(F.col("date")).isNull(), "unpriced": unpriced}
    rows = distinct.select(day, "url", "_cards", *[(F.col("_cards") * f.cast("int")).alias(name) for name, f in flags.items()])
    totals = [F.sum(name).alias(name) for name in flags]
    events = rows.groupBy("crawl_date", "url").agg(F.sum("_cards").alias("cards"), F.sum(F.col("_cards") - 1).alias("repeated"), *totals)
    daily = events.groupBy("crawl_date").agg(
        F.sum("cards").alias("cards"), F.count("*").alias("events"), F.sum("repeated").alias("repeated"), *totals
    )
    # Each day also stands for the days without cards that follow it; their counts are zero.
    following = F.lead("crawl_date").over(Window.partitionBy(F.lit(source)).orderBy("crawl_date"))
    spans = daily.withColumn("_last", F.coalesce(F.date_sub(following, 1), F.col("crawl_date")))
    days = spans.withColumn("_date", F.explode(F.sequence("crawl_date", "_last")))
    counts = ("cards", "events", "repeated", *flags)
    return days.select(
        F.lit(source).alias("source"),
        F.col("_date").alias("crawl_date"),
        *[F.when(F.col("_date") == F.col("crawl_date"), F.col(c)).otherwise(F.col(c) * 0).cast("bigint").alias(c) for c in counts],
    )


# A sketch of 2**14 counters is within 2 % of the exact number of events nearly always.
_SKETCH_BITS = 14


def reach_summaries(cards: DataFrame) -> DataFrame:
    """One sketch of the event urls per search location and day. Sketches of one day may be
    added later for cards that come in late; together they count every url once."""
    day = F.to_date("crawled_at").alias("day")
    return cards.groupBy("search_location", day).agg(F.hll_sketch_agg("url", F.lit(_SKETCH_BITS)).alias("events"))


def reach_between(summaries: DataFrame, first: str, last: str, locations: Sequence[str] | None = None) -> DataFrame:
    """The number of distinct events that the searches of all ``locations`` together showed
    from ``first`` to ``last``, from the stored sketches alone."""
    kept = summaries.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    kept = kept if locations is None else kept.where(F.col("search_location").isin(list(locations)))
    return kept.select(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("events")), F.lit(0)).cast("double").alias("reach"))


def moving_reach(summaries: DataFrame, days: int = 28) -> DataFrame:
    """Per location and day, from its first to its last, the distinct events of the ``days``
    days up to it, from the stored sketches alone."""
    spans = summaries.groupBy("search_location").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    every = spans.select("search_location", F.explode(F.sequence("first", "last")).alias("day"))
    counted = summaries.select("search_location", "events", F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day"))
    unions = counted.groupBy("search_location", "day").agg(F.hll_sketch_estimate(F.hll_union_agg("events")).alias("n"))
    joined = every.join(unions, ["search_location", "day"], "left")
    return joined.select("search_location", "day", F.coalesce("n", F.lit(0)).cast("double").alias("reach"))


def active_runs(runs: DataFrame, hours: int = 24) -> DataFrame:
    """Runs (``since`` to ``until``) of each search, joined where the silence between them is
    no longer than ``hours``. The result is much smaller than the crawls, and joining it with
    further runs gives the same as joining all at once, in any order."""
    keys = ("source", "search_location")
    before = Window.partitionBy(*keys).orderBy("since", "until")
    past = F.max("until").over(before.rowsBetween(Window.unboundedPreceding, -1))
    new = past.isNull() | (F.col("since") > past + F.make_dt_interval(hours=F.lit(hours)))
    numbered = runs.withColumn("_new", new.cast("int")).withColumn("_run", F.sum("_new").over(before))
    return numbered.groupBy(*keys, "_run").agg(F.min("since").alias("since"), F.max("until").alias("until")).drop("_run")


def outages(runs: DataFrame, hours: int = 24) -> DataFrame:
    """One alert per search and silence of more than ``hours``; ``resumed_at`` is null while it
    lasts, as seen from the latest crawl of any search."""
    limit = F.make_dt_interval(hours=F.lit(hours))
    resumed = F.lead("since").over(Window.partitionBy("source", "search_location").orderBy("since"))
    rows = runs.withColumns({"resumed_at": resumed, "_now": runs.select(F.max("until")).scalar()})
    silent = rows.where(F.col("resumed_at").isNotNull() | (F.col("_now") > F.col("until") + limit))
    return silent.select("source", "search_location", F.col("until").alias("silent_from"), (F.col("until") + limit).alias("alert_at"), "resumed_at")


def _plain(title: Column) -> Column:
    """A title in lower case, without outer white space and with single inner spaces."""
    return F.regexp_replace(F.regexp_replace(F.lower(title), r"^\s+|\s+$", ""), r"\s+", " ")


def match_attendance(cards: DataFrame, events: DataFrame) -> DataFrame:
    """Per event url of the ``cards``, the past event that it shows: one with the title of any
    of its cards, on its day. ``reason`` says why a url has no usable event (``no event``,
    ``several matches``, ``no attendance``) and is null where it has one.

    Urls and events are counted per title and day first, so a title that very many of both
    share never forms pairs."""
    dated = latest_listing(cards).select("url", F.to_date("event_date").alias("day"))
    titled = cards.select("url", _plain(F.col("title")).alias("name")).where("name is not null").distinct()
    shown = titled.join(dated.where("day is not null"), "url")
    urls = shown.groupBy("name", "day").agg(F.count("*").alias("urls"))
    event = F.struct(*[F.col(c).alias(c) for c in ("event_id", "title", "category", "event_date", "attendance")])
    held = events.where("title is not null and event_date is not null").groupBy(_plain(F.col("title")).alias("name"), F.to_date("event_date").alias("day"))
    places = held.agg(F.count("*").alias("events"), F.min(event).alias("event")).join(urls, ["name", "day"])
    # Events of different titles differ, so those of a url add up.
    found = shown.join(places, ["name", "day"]).groupBy("url").agg(F.sum("events").alias("events"), F.max("urls").alias("urls"), F.min("event").alias("event"))
    rows = dated.select("url").join(found, "url", "left")
    several = (F.col("events") > 1) | (F.col("urls") > 1)
    reason = F.when(F.col("events").isNull(), "no event").when(several, "several matches").when(F.col("event.attendance").isNull(), "no attendance")
    return rows.select("url", F.when(~F.coalesce(several, F.lit(True)), F.col("event")).alias("event"), reason.alias("reason"))


def label_listings(cards: DataFrame, matches: DataFrame) -> DataFrame:
    """Training events from the urls that show one event with an attendance, at the price
    listed in the last crawl before the event that has one."""
    labelled = matches.where("reason is null").select("url", "event.*")
    priced = cards.select(F.col("url").alias("_url"), "crawled_at", listed_price(F.col("price")).alias("_price")).where("_price is not null")
    before = join_on_unique_key(priced, labelled.select("url", "event_date"), "_url", "url").where("crawled_at < event_date")
    latest = F.min(F.struct(newest_first(F.col("crawled_at")).alias("age"), "_price"))["_price"].alias("price_value")
    prices = before.groupBy("url").agg(latest)
    return labelled.join(prices, "url", "left").select("url", "event_id", "title", "category", "event_date", "price_value", "attendance")
