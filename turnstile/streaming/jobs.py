"""Streaming jobs: processed listings, quote answers, trend scores and prices that follow sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from turnstile.operators import crawls
from turnstile.operators import listings as ls
from turnstile.operators import quotes as q
from turnstile.operators import sales
from turnstile.operators import trends as tr
from turnstile.session import run_dir
from turnstile.sources.reports import write_table
from turnstile.sources.tables import folder_names, path_exists, read_stream

AS_OF = "2025-07-01"


def read_sink(spark: SparkSession, path: str, schema) -> DataFrame:
    """The rows a file sink has committed; empty (with ``schema``) before any batch."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _append(df: DataFrame, sink: str, checkpoint: str, available_now: bool, name: str | None = None) -> StreamingQuery:
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(sink)


# ------------------------------------------------------------------ listings


def processed_listing_stream(spark: SparkSession, tables: str, as_of: str = AS_OF) -> DataFrame:
    """Both card tables as one stream of processed events; ``processed_at`` is the time
    of the micro-batch that processed the row."""
    tickets = read_stream(spark, tables, "ticket_cards")
    groups = read_stream(spark, tables, "group_cards")
    return ls.process_listings(tickets, groups, as_of, processed_at=F.current_timestamp())


def start_listing_stream(spark: SparkSession, tables: str, sink: str, checkpoint: str, as_of: str = AS_OF, available_now: bool = True) -> StreamingQuery:
    return _append(processed_listing_stream(spark, tables, as_of), sink, checkpoint, available_now)


def stream_process_listings(spark: SparkSession, tables: str, as_of: str = AS_OF) -> DataFrame:
    """Process everything landed so far as a stream and return the appended table."""
    root = run_dir(spark, "stream_process_listings")
    query = start_listing_stream(spark, tables, f"{root}/processed_events", f"{root}/checkpoint", as_of)
    query.awaitTermination()
    schema = processed_listing_stream(spark, tables, as_of).schema
    return read_sink(spark, f"{root}/processed_events", schema).select(*ls.PROCESSED_COLUMNS)


# ------------------------------------------------------------------ quotes

QUOTE_COLUMNS = (
    "request_id",
    "requested_at",
    "optimal_price",
    "expected_demand",
    "projected_revenue",
    "basic_price",
    "standard_price",
    "premium_price",
)


def quote_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Quote requests answered as they arrive; a request id is answered once."""
    requests = read_stream(spark, tables, "quote_requests").dropDuplicates(["request_id"])
    priced = q.priced_quotes(q.normalise_quotes(requests))
    return priced.select(
        "request_id",
        "requested_at",
        "optimal_price",
        "expected_demand",
        "projected_revenue",
        F.col("tiers")[0]["price"].alias("basic_price"),
        F.col("tiers")[1]["price"].alias("standard_price"),
        F.col("tiers")[2]["price"].alias("premium_price"),
    )


def start_quote_stream(spark: SparkSession, tables: str, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    return _append(quote_stream(spark, tables), sink, checkpoint, available_now)


def stream_quote_pricing(spark: SparkSession, tables: str) -> DataFrame:
    root = run_dir(spark, "stream_quote_pricing")
    start_quote_stream(spark, tables, f"{root}/quotes", f"{root}/checkpoint").awaitTermination()
    return read_sink(spark, f"{root}/quotes", quote_stream(spark, tables).schema).select(*QUOTE_COLUMNS)


# ------------------------------------------------------------------ trend scores

_CHANGE_SCHEMA = "keyword string, date date, interest int, fetched_at timestamp_ntz, batch_id long"


def observation_changes(spark: SparkSession, tables: str, as_of: str | dt.date = AS_OF, geo: str = "") -> DataFrame:
    """Streaming state of the latest observation per (keyword, day): the latest fetch,
    then a non-null and larger interest, however late or revised the rows arrive.

    Only observations for ``geo`` inside the three months up to the fixed ``as_of`` can
    affect a score, so the stream is filtered first and the state holds at most one row
    per keyword and day of that window. The aggregation combines rows map-side, so a
    keyword with most of a batch's rows is not gathered raw in one task.
    """
    obs = read_stream(spark, tables, "interest_series").where((F.col("geo") == geo) & tr.window_filter(as_of, 3))
    best = F.max(F.struct(F.col("fetched_at").alias("o"), F.col("interest").isNotNull().alias("present"), F.col("interest").alias("v")))
    return obs.groupBy("keyword", "date").agg(best.alias("_best")).select(
        "keyword", "date", F.col("_best.v").alias("interest"), F.col("_best.o").alias("fetched_at")
    )


def start_trend_score_stream(spark: SparkSession, tables: str, sink: str, checkpoint: str, as_of: str = AS_OF, available_now: bool = True) -> StreamingQuery:
    """Append each batch's changed (keyword, day) observations under its batch id; a
    replayed batch overwrites its own partition, so the change log is exactly once."""

    def land(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, f"{sink}/batch_id={batch_id}")

    writer = observation_changes(spark, tables, as_of).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.foreachBatch(land).start()


def current_scores(changes: DataFrame, as_of: str | dt.date = AS_OF) -> DataFrame:
    """Trend scores from the change log: the newest state of each (keyword, day) and
    then the mean of each keyword's 7 latest days, as in the batch job."""
    series = changes.select("keyword", F.lit("").alias("geo"), "date", "interest", "fetched_at")
    return tr.trend_scores(series, as_of)


def stream_trend_scores(spark: SparkSession, tables: str, as_of: str = AS_OF) -> DataFrame:
    root = run_dir(spark, "stream_trend_scores")
    start_trend_score_stream(spark, tables, f"{root}/observation_changes", f"{root}/checkpoint", as_of).awaitTermination()
    return current_scores(read_sink(spark, f"{root}/observation_changes", _CHANGE_SCHEMA), as_of)


# ------------------------------------------------------------------ ticket sales

_SALES_SCHEMA = "request_id bigint, sale_date date, reported_at timestamp_ntz, tickets_sold bigint, accepted_price double"


def start_repricing_stream(spark: SparkSession, tables: str, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``sink/prices`` up to date while sales reports arrive.

    A batch is reduced to its newest report per request and day and stored under its batch
    id, where a replayed batch replaces itself. Prices follow from all stored reports, so
    late reports, repeats and restarts neither lose nor double any.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        write_table(sales.counting_reports(batch), f"{sink}/reports/batch_id={batch_id}")
        reports = batch.sparkSession.read.schema(_SALES_SCHEMA).parquet(f"{sink}/reports")
        write_table(sales.reprice_by_sales(sales.request_sales(reports)), f"{sink}/prices")

    writer = read_stream(spark, tables, "quote_outcomes").writeStream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.foreachBatch(land).start()


def stream_demand_repricing(spark: SparkSession, tables: str) -> DataFrame:
    """Reprice events by the ticket sales reported so far, read as a stream."""
    root = run_dir(spark, "stream_demand_repricing")
    start_repricing_stream(spark, tables, root, f"{root}/checkpoint").awaitTermination()
    return read_sink(spark, f"{root}/prices", "request_id bigint, tickets_sold bigint, current_price double, new_price double")


# ------------------------------------------------------------------ crawl outages

_RUNS_SCHEMA = "source string, search_location string, since timestamp_ntz, until timestamp_ntz"


def _version(batch_id: int) -> str:
    return f"{batch_id:012d}"


def _newest_version(spark: SparkSession, folder: str, before: str = "~") -> str | None:
    """The last complete version in ``folder`` that is older than ``before``."""
    names = (name for name in reversed(folder_names(spark, folder)) if name < before)
    return next((f"{folder}/{name}" for name in names if path_exists(spark, f"{folder}/{name}/_SUCCESS")), None)


def start_outage_stream(
    spark: SparkSession, tables: str, sink: str, checkpoint: str, hours: int = 24, available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Watch both sites' cards for searches that have gone silent; ``current_outages`` reads
    the alerts.

    Each batch joins its crawls with the runs of crawls known so far, which are few, and
    writes runs and alerts as a new version. A late card thereby splits, shortens or ends a
    silence. A repeated batch starts from the version before it and replaces its own.
    """
    sites = [(ls.TICKET_SOURCE, "ticket_cards"), (ls.GROUP_SOURCE, "group_cards")]
    cards = [
        read_stream(spark, tables, name, max_files_per_trigger).select(F.lit(source).alias("source"), "search_location", "crawled_at")
        for source, name in sites
    ]

    def land(batch: DataFrame, batch_id: int) -> None:
        session, version = batch.sparkSession, _version(batch_id)
        crawled = batch.distinct().select("source", "search_location", F.col("crawled_at").alias("since"), F.col("crawled_at").alias("until"))
        known = _newest_version(session, f"{sink}/runs", version)
        runs = crawled if known is None else crawled.unionByName(session.read.schema(_RUNS_SCHEMA).parquet(known))
        write_table(crawls.active_runs(runs, hours), f"{sink}/runs/{version}")
        stored = session.read.schema(_RUNS_SCHEMA).parquet(f"{sink}/runs/{version}")
        write_table(crawls.outages(stored, hours), f"{sink}/alerts/{version}")

    writer = cards[0].unionByName(cards[1]).writeStream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.foreachBatch(land).start()


def current_outages(spark: SparkSession, sink: str) -> DataFrame:
    """The alerts as of the last complete batch."""
    schema = "source string, search_location string, silent_from timestamp_ntz, alert_at timestamp_ntz, resumed_at timestamp_ntz"
    newest = _newest_version(spark, f"{sink}/alerts")
    return spark.createDataFrame([], schema) if newest is None else spark.read.schema(schema).parquet(newest)


def crawl_outage_alerts(spark: SparkSession, tables: str, hours: int = 24) -> DataFrame:
    """Searches that delivered nothing for longer than ``hours``, from the cards as a stream."""
    root = run_dir(spark, "crawl_outage_alerts")
    start_outage_stream(spark, tables, root, f"{root}/checkpoint", hours).awaitTermination()
    return current_outages(spark, root)
