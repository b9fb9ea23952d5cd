"""Landed listings: cleaning, union of the two sites, calendar features and the join of
cards to event details.

Cleaning is per row (projections only), so the whole ingest is one scan and one
projection per source with no shuffle; only the card-detail join shuffles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.functions.labels import price_category
from turnstile.functions.parsing import parse_event_date, parse_price
from turnstile.operators.features import calendar_features
from turnstile.operators.joins import join_on_unique_key

TICKET_SOURCE = "Eventbrite"
GROUP_SOURCE = "Meetup"

#: Placeholders of missing card fields.
NO_TITLE = "Unknown Event"

#: Columns shared by both sites after cleaning.
UNION_COLUMNS = ("title", "url", "event_date", "price_value", "source", "processed_at")

PROCESSED_COLUMNS = (
    "title",
    "url",
    "event_date",
    "price_value",
    "source",
    "processed_at",
    "day_name",
    "is_weekend",
    "days_until_event",
    "price_category",
)


def clean_cards(cards: DataFrame, source: str, processed_at: Column) -> DataFrame:
    """Clean one site's cards into the shared columns; drops no rows.

    Ticketing cards get a parsed price; group cards have none (null).
    """
    price = parse_price(F.col("price")) if "price" in cards.columns else F.lit(None).cast("double")
    return cards.select(
        F.coalesce(F.col("title"), F.lit(NO_TITLE)).alias("title"),
        F.col("url"),
        parse_event_date(F.col("date")).alias("event_date"),
        price.alias("price_value"),
        F.lit(source).alias("source"),
        processed_at.cast("timestamp_ntz").alias("processed_at"),
    )


def process_listings(
    ticket_cards: DataFrame,
    group_cards: DataFrame,
    as_of: str | dt.datetime = "2025-07-01",
    processed_at: Column | None = None,
) -> DataFrame:
    """Processed events: both sites cleaned, unioned (duplicates kept), with weekday,
    weekend flag, calendar days until the event and the price category.

    ``processed_at`` is the run time (the same value for every row) unless given.
    """
    run_time = processed_at if processed_at is not None else F.localtimestamp()
    union = clean_cards(ticket_cards, TICKET_SOURCE, run_time).unionByName(
        clean_cards(group_cards, GROUP_SOURCE, run_time)
    )
    featured = calendar_features(union, as_of)
    return featured.withColumn("price_category", price_category(F.col("price_value"))).select(*PROCESSED_COLUMNS)


def newest_first(ts: Column) -> Column:
    """Ascending sort term that puts the latest timestamp first (negated microseconds)."""
    return F.timestamp_diff("MICROSECOND", ts, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def first_per_url(details: DataFrame, order: list[Column], count_col: str | None = None) -> DataFrame:
    """One detail row per url: the smallest ``order`` key; the rest of the row breaks
    remaining ties. With ``count_col`` also the number of rows of the url.

    A ``min`` over a struct of the ordering key and the row is an aggregation with
    map-side combine, so a url fetched very often does not gather all its fetches in
    one task: each map task sends on only its best row per url.
    """
    cols = [c for c in details.columns if c != "url"]
    key = F.struct(*[o.alias(f"_k{i}") for i, o in enumerate(order)], F.struct(*cols).alias("row"))
    aggs = [F.min(key)["row"].alias("_row")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = details.groupBy("url").agg(*aggs)
    return out.select("url", *[F.col("_row")[c].alias(c) for c in cols], *([count_col] if count_col else []))


def latest_details(details: DataFrame, count_col: str | None = None) -> DataFrame:
    """Newest detail per url: greatest ``fetched_at``, then the smallest title."""
    return first_per_url(details, [newest_first(F.col("fetched_at")), F.col("title")], count_col)


def join_cards_to_details(cards: DataFrame, details: DataFrame, source: str, card_cols: list[str]) -> DataFrame:
    """Cards joined to the one detail row of their url (inner; cards without details
    are dropped, repeated cards stay). ``details`` must be unique per url.

    The title comes from the detail; ``group_name`` from the detail when not null,
    else from the card. Missing columns of a site are null.
    """
    d = details.select(*[F.col(c).alias(f"_d_{c}") for c in details.columns])
    # A promoted url can hold a large share of all cards: split it off map-side.
    joined = join_on_unique_key(cards, d, "url", "_d_url", "inner")

    def detail(c: str, dtype: str = "string") -> Column:
        return F.col(f"_d_{c}") if c in details.columns else F.lit(None).cast(dtype)

    def card(c: str) -> Column:
        return F.col(c) if c in cards.columns else F.lit(None).cast("string")

    group_name = F.coalesce(detail("group_name"), card("group_name")) if source == GROUP_SOURCE else F.lit(None).cast("string")
    return joined.select(
        F.lit(source).alias("source"),
        *[F.col(c) for c in card_cols],
        F.col("url"),
        detail("title").alias("title"),
        card("date").alias("date"),
        card("price").alias("price"),
        group_name.alias("group_name"),
        detail("organizer").alias("organizer"),
        detail("tickets", "array<struct<name:string,price:string,availability:string>>").alias("tickets"),
        detail("description").alias("description"),
        detail("location").alias("location"),
        detail("date_time").alias("date_time"),
        detail("attendees").alias("attendees"),
    )
