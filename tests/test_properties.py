"""Jobs whose results SQL cannot state exactly, checked against their promises on the
sf0.01 tables: approximate quantiles stay within their rank error, and the page scrape
joins every card to the newest detail of its url."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from turnstile.plans import events, listings
from turnstile.sources.tables import read_table


def _values(spark, tables, column):
    rows = read_table(spark, tables, "attended_events").where(F.col(column).isNotNull()).select(column).collect()
    return sorted(float(r[0]) for r in rows)


def test_approximate_quartiles_are_within_one_percent_of_rank(spark, tables):
    for row in events.approx_describe_events(spark, tables).collect():
        xs = _values(spark, tables, row["column"])
        n = len(xs)
        assert row["count"] == n
        for q, c in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            v = row[c]
            lo, hi = bisect.bisect_left(xs, v), bisect.bisect_right(xs, v) - 1
            assert lo <= hi, "value must be one of the column's values"
            target = q * (n - 1)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approximate_median_fill_splits_the_values_evenly(spark, tables):
    xs = _values(spark, tables, "attendance")
    filled = events.approx_impute_median(spark, tables)
    original = read_table(spark, tables, "attended_events").select("event_id", "attendance")
    fills = filled.join(original.where(F.col("attendance").isNull()).select("event_id"), "event_id")
    values = {r["attendance"] for r in fills.collect()}
    assert len(values) == 1
    m = values.pop()
    n = len(xs)
    below, above = bisect.bisect_left(xs, m), n - bisect.bisect_right(xs, m)
    assert abs(below - n / 2) <= 0.01 * n and abs(above - n / 2) <= 0.01 * n
    kept = filled.join(original.where(F.col("attendance").isNotNull()), "event_id")
    assert kept.where(filled["attendance"] != original["attendance"].cast("double")).count() == 0


def test_scrape_joins_each_card_to_its_newest_detail(spark, tables):
    scraped = listings.scrape_listings(spark, tables)
    tickets = listings.extract_ticketed_cards(spark, tables)
    details = listings.extract_ticketed_details(spark, tables).select("url").distinct()
    expected = tickets.join(details, "url").count()
    assert scraped.where(F.col("source") == "Eventbrite").count() == expected
    groups = listings.extract_group_cards(spark, tables)
    group_details = listings.extract_group_details(spark, tables).select("url").distinct()
    assert scraped.where(F.col("source") == "Meetup").count() == groups.join(group_details, "url").count()
    assert scraped.select("page_id", "card_no").distinct().count() == scraped.count()


def test_model_quotes_fall_back_to_the_list_price(spark, tables):
    from turnstile.plans import models, quotes

    model_answers = models.model_quote_prices(spark, tables)
    list_answers = quotes.quote_prices(spark, tables).select(
        "request_id", F.col("optimal_price").alias("list_optimal")
    )
    n = read_table(spark, tables, "quote_requests").count()
    assert model_answers.count() == n
    assert model_answers.select("request_id").distinct().count() == n
    # Every request carries all model features (defaults fill the form), so the model
    # scores each one, and the answers differ from the list-price answers somewhere.
    assert model_answers.where(F.col("base_price").isNull()).count() == 0
    assert model_answers.where(~(F.col("optimal_price") > 0) | F.isnan("optimal_price")).count() == 0
    joined = model_answers.join(list_answers, "request_id")
    assert joined.where(F.col("optimal_price") != F.col("list_optimal")).count() > 0
