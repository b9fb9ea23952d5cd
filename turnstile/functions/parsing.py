"""Parsing of the raw text landed from listing cards: prices and event dates."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Price texts that mean "no charge" (compared exactly, case included).
ZERO_PRICE_TEXTS = ("Free", "Price not specified")

#: Placeholder of a card without a date.
NO_DATE_TEXT = "Date not specified"

#: Date layouts a card date may have, tried in this order; the whole text must match one.
EVENT_DATE_FORMATS = (
    "MMM d, yyyy h:mm a",  # Jul 15, 2025 7:00 PM
    "MMM d, yyyy",  # Jul 15, 2025
    "MMMM d, yyyy",  # July 15, 2025
    "yyyy-M-d",  # 2025-7-15
    "M/d/yyyy",  # 7/15/2025
    "yyyy-MM-dd'T'HH:mm:ss",  # 2025-07-15T19:00:00
)

_LEADING_WEEKDAY = r"^(?i)(Mon|Tue|Wed|Thu|Fri|Sat|Sun),\s*"
_DOLLAR_RUN = r"\$([0-9.]+)"
_DOLLAR_RUN_WITH_SEPARATORS = r"\$([0-9]{1,3}(?:,[0-9]{3})+(?:\.[0-9]*)?|[0-9.]+)"


def parse_price(price: Column, thousands: bool = False) -> Column:
    """Numeric price of a card's price text.

    A null text counts as ``Price not specified``. ``Free`` and ``Price not specified``
    give 0. Otherwise the first ``$`` directly followed by digits or dots is read as a
    number, so ``From $25.50`` is 25.5, ``$10 - $40`` is 10 and ``$1,200`` is 1; a run
    that is no number (``$1.2.3``) or no such ``$`` (``free``, ``€20``, ``$ 20``) is null. With ``thousands`` a comma before each group of
    three digits belongs to the number: ``$1,200`` is 1200.
    """
    text = F.coalesce(price, F.lit("Price not specified"))
    run = F.regexp_extract(text, _DOLLAR_RUN_WITH_SEPARATORS if thousands else _DOLLAR_RUN, 1)
    run = F.replace(run, F.lit(","), F.lit(""))
    number = F.when(run != "", run).try_cast("double")
    return F.when(text.isin(*ZERO_PRICE_TEXTS), F.lit(0.0)).otherwise(number)


def listed_price(price: Column) -> Column:
    """Price that a card really lists: as ``parse_price``, but commas inside the number are
    dropped (``$1,200.00`` is 1200) and a card that names no price has none (null)."""
    run = F.replace(F.regexp_extract(price, r"\$([0-9.][0-9.,]*)", 1), F.lit(","), F.lit(""))
    number = F.when(run != "", run).try_cast("double")
    return F.when(price == "Free", F.lit(0.0)).when(price != "Price not specified", number)


def _has_marks_of(text: Column, fmt: str) -> Column:
    """Whether a text may match a date layout, by the separators that it has. A failed try costs
    much more than this look at the text."""
    has = [text.contains(mark) for mark in "-/," if mark in fmt]
    return reduce(and_, has, text.contains(":") if ":" in fmt else ~text.contains(":"))


def parse_event_date(date: Column) -> Column:
    """Event timestamp (no zone) of a card's date text, or null when it cannot be read.

    Surrounding white space and a leading weekday abbreviation with a comma are ignored
    (the weekday is not checked against the date). The rest must match one layout of
    ``EVENT_DATE_FORMATS`` exactly; month names may be in any case. Impossible dates,
    missing years and relative words (``Tomorrow``) give null.
    """
    trimmed = F.regexp_replace(date, r"^\s+|\s+$", "")
    body = F.concat(F.regexp_replace(trimmed, _LEADING_WEEKDAY, ""), F.lit(" +0000"))

    def first_match(text: Column) -> Column:
        return F.coalesce(*[F.when(_has_marks_of(text, fmt), F.try_to_timestamp(text, F.lit(f"{fmt} Z"))) for fmt in EVENT_DATE_FORMATS])

    # Parsed as UTC wall-clock time and moved onto a zone-less clock, so the result does
    # not depend on the session time zone (no daylight-saving gaps). As the variable of a
    # transform the text is cleaned once, not again for every layout.
    parsed = F.transform(F.array(body), first_match)[0]
    wall_clock = F.timestamp_add("MICROSECOND", F.unix_micros(parsed), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.when(date.isNull() | (date == NO_DATE_TEXT), F.lit(None)).otherwise(wall_clock)
