"""Streaming jobs over tables that land in two rounds, with a stop and restart between
them: the final results equal the batch jobs over everything, with nothing lost or
repeated. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from tests.oracle import close, normal
from turnstile.operators import listings, quotes, trends
from turnstile.sources.tables import SCHEMAS
from turnstile.streaming import jobs

D = dt.datetime


def _land(spark, root, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).write.mode("append").parquet(f"{root}/{name}.parquet")


def _fresh(scratch, label):
    return f"{scratch}/{label}-{uuid.uuid4().hex[:8]}"


def test_trend_scores_survive_restart_with_late_and_revised_rows(spark, scratch):
    root = _fresh(scratch, "trend-stream")
    end = dt.date(2025, 7, 1)
    first = [("k", "", end - dt.timedelta(days=i), 10 + i, D(2025, 7, 1)) for i in range(10)]
    first += [("other", "", end, 40, D(2025, 7, 1)), ("other", "US", end, 99, D(2025, 7, 1))]
    _land(spark, root, "interest_series", first)
    sink, ckpt = f"{root}/out", f"{root}/ckpt"
    jobs.start_trend_score_stream(spark, root, sink, ckpt).awaitTermination()
    # Second round: revisions by a later fetch, a late row for an old date, a repeated row
    # and a null that must not replace a value of the same fetch.
    second = [("k", "", end, 90, D(2025, 7, 5)), ("k", "", end - dt.timedelta(days=20), 5, D(2025, 7, 5)),
              ("other", "", end, 40, D(2025, 7, 1)), ("other", "", end, None, D(2025, 7, 1)),
              ("late", "", end - dt.timedelta(days=30), 7, D(2025, 6, 1))]
    _land(spark, root, "interest_series", second)
    jobs.start_trend_score_stream(spark, root, sink, ckpt).awaitTermination()
    got = {r["keyword"]: r["trend_score"] for r in jobs.current_scores(spark.read.parquet(sink)).collect()}
    assert spark.read.parquet(sink).select("batch_id").distinct().count() == 2
    series = spark.read.schema(SCHEMAS["interest_series"]).parquet(f"{root}/interest_series.parquet")
    want = {r["keyword"]: r["trend_score"] for r in trends.trend_scores(series).collect()}
    assert got.keys() == want.keys() == {"k", "other", "late"}
    assert all(close(got[k], want[k]) for k in want)


def _request(i, t, **kw):
    row = dict(request_id=i, requested_at=t, event_id=None, title=f"r{i}", price_value=20.0 + i,
               attendance=100 + i, days_until_event=10 + i, is_weekend=i % 2, elasticity=-1.5, objective="revenue")
    row.update(kw)
    return tuple(row.values())


def test_quotes_are_answered_once_across_restarts(spark, scratch):
    root = _fresh(scratch, "quote-stream")
    _land(spark, root, "quote_requests", [_request(i, D(2025, 1, 10 + i)) for i in range(5)])
    sink, ckpt = f"{root}/out", f"{root}/ckpt"
    jobs.start_quote_stream(spark, root, sink, ckpt).awaitTermination()
    # Late requests (older timestamps) and request 2 seen again.
    _land(spark, root, "quote_requests", [_request(i, D(2024, 12, i)) for i in range(5, 8)] + [_request(2, D(2025, 1, 12))])
    jobs.start_quote_stream(spark, root, sink, ckpt).awaitTermination()
    got = spark.read.parquet(sink)
    assert got.count() == 8 and got.select("request_id").distinct().count() == 8
    batch = spark.read.schema(SCHEMAS["quote_requests"]).parquet(f"{root}/quote_requests.parquet").dropDuplicates(["request_id"])
    want = quotes.quote_answers(quotes.priced_quotes(quotes.normalise_quotes(batch)))
    g = sorted(normal(tuple(r)) for r in got.select(*want.columns).collect())
    w = sorted(normal(tuple(r)) for r in want.collect())
    assert all(close(a, b) for a, b in zip(g, w)) and len(g) == len(w)


def test_listing_stream_keeps_every_card_once(spark, scratch):
    root = _fresh(scratch, "listing-stream")
    card = ("Loc", None, 1, "Title", "https://tix.example/e/1", "Jul 15, 2025", "$10")
    _land(spark, root, "ticket_cards", [(D(2025, 7, 1),) + card, (D(2025, 7, 1),) + card])
    _land(spark, root, "group_cards", [(D(2025, 7, 1), "Loc", None, 1, None, "https://groups.example/g/1", None, "G")])
    sink, ckpt = f"{root}/out", f"{root}/ckpt"
    jobs.start_listing_stream(spark, root, sink, ckpt).awaitTermination()
    _land(spark, root, "ticket_cards", [(D(2025, 6, 1), "Loc", None, 2, "Late", "https://tix.example/e/2", "2025-07-20", "Free")])
    jobs.start_listing_stream(spark, root, sink, ckpt).awaitTermination()
    got = spark.read.parquet(sink).drop("processed_at")
    tickets = spark.read.schema(SCHEMAS["ticket_cards"]).parquet(f"{root}/ticket_cards.parquet")
    groups = spark.read.schema(SCHEMAS["group_cards"]).parquet(f"{root}/group_cards.parquet")
    want = listings.process_listings(tickets, groups).drop("processed_at")
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert got.where(F.col("title") == "Unknown Event").count() == 1


def test_outage_alerts_are_corrected_by_late_cards_and_survive_a_restart(spark, scratch):
    """Made-up crawls: an alert rises while its search is silent, and a late card splits it."""
    root, day = _fresh(scratch, "outages"), dt.timedelta(days=1)
    start = D(2025, 6, 1)

    def cards(*times):
        return [(start + t * day, "Hanoi", None, 1, None, "u", None, None) for t in times]

    _land(spark, root, "ticket_cards", cards(0, 0, 1))
    _land(spark, root, "group_cards", cards(4))

    def alerts():
        jobs.start_outage_stream(spark, root, root, f"{root}/ckpt").awaitTermination()
        rows = jobs.current_outages(spark, root).orderBy("source", "silent_from").collect()
        return [(r["source"], (r["silent_from"] - start) / day, (r["alert_at"] - start) / day, r["resumed_at"] and (r["resumed_at"] - start) / day) for r in rows]

    assert alerts() == [("Eventbrite", 1, 2, None)]
    _land(spark, root, "ticket_cards", cards(7))
    assert alerts() == [("Eventbrite", 1, 2, 7), ("Meetup", 4, 5, None)]
    _land(spark, root, "ticket_cards", cards(3, 3.5, 1))
    _land(spark, root, "group_cards", cards(6.5))
    assert alerts() == [("Eventbrite", 1, 2, 3), ("Eventbrite", 3.5, 4.5, 7), ("Meetup", 4, 5, 6.5)]


def test_repricing_survives_a_restart(spark, scratch):
    """Made-up sales; the second round corrects a day, repeats one and adds a request."""
    root = _fresh(scratch, "repricing")
    first = [(1, dt.date(2025, 6, 1), 10.0, 5, D(2025, 6, 2)), (2, dt.date(2025, 6, 1), 20.0, 50, D(2025, 6, 2))]
    second = [(1, dt.date(2025, 6, 1), 12.0, 6, D(2025, 6, 3)), first[1], (3, dt.date(2025, 6, 4), 8.0, 30, D(2025, 6, 5))]
    for rows in (first, second):
        _land(spark, root, "quote_outcomes", rows)
        jobs.start_repricing_stream(spark, root, f"{root}/out", f"{root}/ckpt").awaitTermination()
    got = {r["request_id"]: (r["tickets_sold"], r["current_price"], r["new_price"]) for r in spark.read.parquet(f"{root}/out/prices").collect()}
    assert set(got) == {1, 2, 3}
    assert got[1][:2] == (6, 12.0) and got[1][2] < 12.0 and got[2][2] > 20.0 and got[3] == (30, 8.0, 8.0)
