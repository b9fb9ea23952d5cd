"""Jobs over landed listings: parsing, processing, snapshots, details and page scraping."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.calendar import as_date
from turnstile.functions.parsing import parse_event_date as parse_date
from turnstile.functions.parsing import parse_price as parse_money
from turnstile.operators import crawls
from turnstile.operators import listings as ls
from turnstile.operators import matching
from turnstile.operators.quantiles import exact_quantiles
from turnstile.session import materialize, output_dir, run_dir
from turnstile.sources import pages as pg
from turnstile.sources.csv_files import read_csv_table, write_csv
from turnstile.sources.reports import read_dated, store, store_parts, write_dated, write_table
from turnstile.sources.tables import SCHEMAS, read_table

AS_OF = "2025-07-01"

PARSE_PRICE_SQL = r"""
SELECT url, price,
       CASE WHEN coalesce(price, 'Price not specified') IN ('Free', 'Price not specified') THEN 0e0
            ELSE TRY_CAST(nullif(regexp_extract(price, '\$([0-9.]+)', 1), '') AS DOUBLE) END AS price_value
FROM ticket_cards
"""

#: Event date of a card, from its column ``date``.
_EVENT_DATE = r"""
CASE WHEN date <> 'Date not specified' THEN try_strptime(
  regexp_replace(regexp_replace(date, '^\s+|\s+$', '', 'g'), '^(?i)(mon|tue|wed|thu|fri|sat|sun),\s*', ''),
  ['%b %-d, %Y %-I:%M %p', '%b %-d, %Y', '%B %-d, %Y', '%Y-%-m-%-d', '%-m/%-d/%Y', '%Y-%m-%dT%H:%M:%S']) END
"""

PARSE_EVENT_DATE_SQL = f"""
SELECT url, date, {_EVENT_DATE} AS event_date
FROM (SELECT url, date FROM ticket_cards UNION ALL SELECT url, date FROM group_cards)
"""

SOURCE_PRICE_PROFILE_SQL = r"""
WITH p AS (SELECT 'Eventbrite' AS source,
                  CASE WHEN coalesce(price, 'Price not specified') IN ('Free', 'Price not specified') THEN 0e0
                       ELSE TRY_CAST(nullif(regexp_extract(price, '\$([0-9.]+)', 1), '') AS DOUBLE) END AS price_value
           FROM ticket_cards
           UNION ALL SELECT 'Meetup', CAST(NULL AS DOUBLE) FROM group_cards),
c AS (SELECT source, price_value,
             CASE WHEN price_value IS NULL OR price_value = 0 THEN 'Free' WHEN price_value < 20 THEN 'Low'
                  WHEN price_value < 50 THEN 'Medium' ELSE 'High' END AS price_category
      FROM p)
SELECT source, price_category, count(*) AS listings,
       count(*) / CAST(sum(count(*)) OVER (PARTITION BY source) AS DOUBLE) AS share_of_source,
       count(price_value) AS priced_listings, avg(price_value) AS mean_price, median(price_value) AS median_price
FROM c GROUP BY source, price_category
"""

_LATEST_DETAILS = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, title) AS rn FROM {table}) WHERE rn = 1
"""

#: Ticketing cards with the price that they list.
LISTED_PRICES_SQL = r"""
SELECT *, CASE WHEN price = 'Free' THEN 0e0 WHEN price <> 'Price not specified'
          THEN TRY_CAST(nullif(replace(regexp_extract(price, '\$([0-9.][0-9.,]*)', 1), ',', ''), '') AS DOUBLE) END AS listed
FROM ticket_cards
"""

LISTING_PRICE_HISTORY_SQL = f"""
WITH c AS (SELECT url, crawled_at, min(listed) AS p FROM ({LISTED_PRICES_SQL}) WHERE listed IS NOT NULL GROUP BY ALL),
f AS (SELECT *, lag(p) OVER (PARTITION BY url ORDER BY crawled_at) IS DISTINCT FROM p AS changed FROM c),
n AS (SELECT *, sum(changed::INT) OVER (PARTITION BY url ORDER BY crawled_at) AS period FROM f),
r AS (SELECT url, min(crawled_at) AS valid_from, min(p) AS price_value, count(*) AS sightings FROM n GROUP BY url, period)
SELECT url, valid_from, lead(valid_from) OVER w AS valid_to, price_value, lag(price_value) OVER w AS previous_price, sightings
FROM r WINDOW w AS (PARTITION BY url ORDER BY valid_from)
"""

COMPETITOR_PRICES_SQL = f"""
WITH c AS (SELECT *, {_EVENT_DATE} AS dated FROM ({LISTED_PRICES_SQL})),
u AS (SELECT url, first(dated ORDER BY crawled_at DESC, dated) FILTER (WHERE dated IS NOT NULL) AS event_date,
             first(listed ORDER BY crawled_at DESC, listed) FILTER (WHERE listed IS NOT NULL) AS price_value
      FROM c GROUP BY url),
d AS (SELECT DISTINCT search_location, search_category, url, event_date, price_value
      FROM ticket_cards JOIN u USING (url) WHERE event_date IS NOT NULL)
SELECT a.*, count(b.url) AS competitors, avg(b.price_value) AS competitor_price
FROM d a LEFT JOIN d b ON a.search_location = b.search_location AND a.search_category IS NOT DISTINCT FROM b.search_category
  AND a.url <> b.url AND b.price_value IS NOT NULL AND abs(CAST(a.event_date AS DATE) - CAST(b.event_date AS DATE)) <= 7
GROUP BY ALL
"""

CRAWL_QUALITY_SQL = f"""
WITH t AS (SELECT 'Eventbrite' AS source, CAST(crawled_at AS DATE) AS crawl_date, count(*) AS cards, count(DISTINCT url) AS events,
                  count(*) - count(DISTINCT c) AS repeated, count(*) - count(title) AS untitled,
                  count(*) - count({_EVENT_DATE}) AS undated, count(*) - count(listed) AS unpriced
           FROM ({LISTED_PRICES_SQL}) c GROUP BY ALL
           UNION ALL
           SELECT 'Meetup', CAST(crawled_at AS DATE), count(*), count(DISTINCT url), count(*) - count(DISTINCT c),
                  count(*) - count(title), count(*) - count({_EVENT_DATE}), NULL
           FROM group_cards c GROUP BY ALL),
d AS (SELECT source, CAST(unnest(generate_series(min(crawl_date), max(crawl_date), INTERVAL 1 DAY)) AS DATE) AS crawl_date
      FROM t GROUP BY source)
SELECT source, crawl_date, coalesce(cards, 0) AS cards, coalesce(events, 0) AS events, coalesce(repeated, 0) AS repeated,
       coalesce(untitled, 0) AS untitled, coalesce(undated, 0) AS undated,
       CASE WHEN source = 'Eventbrite' THEN coalesce(unpriced, 0) END AS unpriced
FROM d LEFT JOIN t USING (source, crawl_date)
"""

_PLAIN = r"regexp_replace(regexp_replace(lower(title), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')"

LABEL_LISTINGS_SQL = f"""
WITH c AS (SELECT *, {_EVENT_DATE} AS dated, {_PLAIN} AS name FROM ({LISTED_PRICES_SQL})),
u AS (SELECT url, first(dated ORDER BY crawled_at DESC, dated) FILTER (WHERE dated IS NOT NULL) AS shown FROM c GROUP BY url),
m AS (SELECT DISTINCT c.url, e.event_id, e.title, e.category, e.event_date, e.attendance
      FROM c JOIN u USING (url) JOIN (SELECT *, {_PLAIN} AS name FROM attended_events WHERE source = 'Eventbrite') e
        ON e.name = c.name AND CAST(e.event_date AS DATE) = CAST(u.shown AS DATE)),
o AS (SELECT *, count(*) OVER (PARTITION BY url) AS events, count(*) OVER (PARTITION BY event_id) AS urls FROM m)
SELECT o.url, event_id, o.title, category, event_date,
       (SELECT first(listed ORDER BY crawled_at DESC, listed) FROM c
        WHERE c.url = o.url AND crawled_at < o.event_date AND listed IS NOT NULL) AS price_value,
       attendance
FROM o WHERE events = 1 AND urls = 1 AND attendance IS NOT NULL
"""

#: Days and locations with the exact number of distinct events of the 28 days up to them.
MARKET_REACH_SQL = """
WITH c AS (SELECT DISTINCT search_location, CAST(crawled_at AS DATE) AS day, url FROM
           (SELECT search_location, crawled_at, url FROM ticket_cards UNION ALL SELECT search_location, crawled_at, url FROM group_cards)),
d AS (SELECT search_location, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM c GROUP BY search_location)
SELECT d.search_location, d.day, CAST(count(DISTINCT c.url) AS DOUBLE) AS reach
FROM d LEFT JOIN c ON c.search_location = d.search_location AND c.day > d.day - INTERVAL 28 DAY AND c.day <= d.day GROUP BY ALL
"""

CRAWL_OUTAGES_SQL = """
WITH c AS (SELECT DISTINCT 'Eventbrite' AS source, search_location, crawled_at AS t FROM ticket_cards
           UNION SELECT DISTINCT 'Meetup', search_location, crawled_at FROM group_cards),
n AS (SELECT *, lead(t) OVER (PARTITION BY source, search_location ORDER BY t) AS later, max(t) OVER () AS latest FROM c)
SELECT source, search_location, t AS silent_from, t + INTERVAL 24 HOUR AS alert_at, later AS resumed_at
FROM n WHERE coalesce(later, latest) > t + INTERVAL 24 HOUR
"""

LAND_ENRICHED_LISTINGS_SQL = f"""
SELECT 'Eventbrite' AS source, c.crawled_at, c.url, d.title, c.date, c.price, CAST(NULL AS VARCHAR) AS group_name,
       d.organizer, d.tickets, d.description, d.location, d.date_time, CAST(NULL AS VARCHAR) AS attendees
FROM ticket_cards c JOIN ({_LATEST_DETAILS.format(table="ticket_details")}) d ON c.url = d.url
UNION ALL
SELECT 'Meetup', c.crawled_at, c.url, d.title, c.date, CAST(NULL AS VARCHAR), coalesce(d.group_name, c.group_name),
       CAST(NULL AS VARCHAR), NULL, d.description, d.location, d.date_time, d.attendees
FROM group_cards c JOIN ({_LATEST_DETAILS.format(table="group_details")}) d ON c.url = d.url
"""

LATEST_EVENT_DETAILS_SQL = """
SELECT url, fetched_at, title, organizer, tickets, description, location, date_time, fetch_count FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, title) AS rn,
         count(*) OVER (PARTITION BY url) AS fetch_count
  FROM ticket_details) WHERE rn = 1
"""

ENRICHED_COLUMNS = (
    "source", "crawled_at", "url", "title", "date", "price", "group_name", "organizer",
    "tickets", "description", "location", "date_time", "attendees",
)
SCRAPED_COLUMNS = (
    "source", "page_id", "card_no", "url", "title", "date", "price", "group_name", "organizer",
    "tickets", "description", "location", "date_time", "attendees",
)


def parse_price(spark: SparkSession, tables: str, thousands: bool = False) -> DataFrame:
    """Numeric price of every ticketing card, duplicates kept. With ``thousands`` commas
    between groups of three digits belong to the price."""
    cards = read_table(spark, tables, "ticket_cards")
    return cards.select("url", "price", parse_money(F.col("price"), thousands).alias("price_value"))


def parse_event_date(spark: SparkSession, tables: str) -> DataFrame:
    """Event timestamp of every card of both sites, duplicates kept."""
    cols = ["url", "date"]
    cards = read_table(spark, tables, "ticket_cards").select(*cols).unionByName(
        read_table(spark, tables, "group_cards").select(*cols)
    )
    return cards.select("url", "date", parse_date(F.col("date")).alias("event_date"))


def processed_events(spark: SparkSession, tables: str, as_of: str = AS_OF) -> DataFrame:
    """Both card tables (either may be absent) cleaned, unioned and featured."""
    tickets = read_table(spark, tables, "ticket_cards", optional=True)
    groups = read_table(spark, tables, "group_cards", optional=True)
    return ls.process_listings(tickets, groups, as_of)


def process_listings(spark: SparkSession, tables: str, as_of: str = AS_OF, snapshot_date: str | None = None) -> DataFrame:
    """Write the processed events table (replacing the previous one) and a copy under
    the run's snapshot date (the date of ``as_of`` unless given); return the table."""
    out = output_dir(spark)
    current = store(processed_events(spark, tables, as_of), f"{out}/processed_events")
    day = snapshot_date or str(as_date_text(as_of))
    write_dated(current, f"{out}/processed_snapshots", "snapshot_date", day)
    return current.select(*ls.PROCESSED_COLUMNS)


def process_landed_csv(spark: SparkSession, tickets: str, groups: str, as_of: str = AS_OF) -> DataFrame:
    """Write the processed events table from the CSV files landed under two paths, one per
    site; a site without files counts as empty."""
    cards = [
        read_csv_table(spark, path, SCHEMAS[name], optional=True)
        for path, name in ((tickets, "ticket_cards"), (groups, "group_cards"))
    ]
    stored = store(ls.process_listings(*cards, as_of), f"{output_dir(spark)}/processed_events")
    return stored.select(*ls.PROCESSED_COLUMNS)


def as_date_text(value: str) -> dt.date:
    return dt.date.fromisoformat(str(value)[:10])


#: Runs of the snapshot job unless others are given: (run date, as_of). The last run
#: repeats the second date, so that date is replaced rather than added.
DEFAULT_RUNS = (
    ("2025-06-30", "2025-06-30 00:00:00"),
    ("2025-07-01", "2025-07-01 00:00:00"),
    ("2025-07-01", "2025-07-01 12:00:00"),
)


def listing_snapshots(spark: SparkSession, tables: str, runs: Sequence[tuple[str, str]] = DEFAULT_RUNS) -> DataFrame:
    """Process the card tables once per run and store each run under its run date; a
    rerun replaces only its date. Returns every stored snapshot with ``is_current`` on
    the newest date."""
    root = f"{run_dir(spark, 'listing_snapshots')}/processed_snapshots"
    schema = None
    for run_date, as_of in runs:
        rows = processed_events(spark, tables, as_of).withColumn("snapshot_date", as_date(run_date))
        schema = rows.schema
        write_dated(rows, root, "snapshot_date", run_date)
    stored = read_dated(spark, root, "snapshot_date", schema)
    return stored.select("snapshot_date", "is_current", *ls.PROCESSED_COLUMNS)


def latest_event_details(spark: SparkSession, tables: str) -> DataFrame:
    """Newest detail record per ticketing event url, with its number of fetches."""
    details = read_table(spark, tables, "ticket_details")
    return ls.latest_details(details, count_col="fetch_count")


def enriched_listings(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    """Each site's cards merged with their event's newest details, by source."""
    tickets = ls.join_cards_to_details(
        read_table(spark, tables, "ticket_cards"),
        ls.latest_details(read_table(spark, tables, "ticket_details")),
        ls.TICKET_SOURCE,
        ["crawled_at"],
    )
    groups = ls.join_cards_to_details(
        read_table(spark, tables, "group_cards"),
        ls.latest_details(read_table(spark, tables, "group_details")),
        ls.GROUP_SOURCE,
        ["crawled_at"],
    )
    return {ls.TICKET_SOURCE: tickets.select(*ENRICHED_COLUMNS), ls.GROUP_SOURCE: groups.select(*ENRICHED_COLUMNS)}


def land_enriched_listings(spark: SparkSession, tables: str) -> DataFrame:
    """Cards merged with their event's newest details, written per source (replacing
    the previous output) and read back."""
    return store_parts(enriched_listings(spark, tables), f"{output_dir(spark)}/enriched_listings", "source")


def _pages(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "event_pages")


def extract_ticketed_cards(spark: SparkSession, tables: str) -> DataFrame:
    return pg.ticketed_cards(_pages(spark, tables))


def extract_group_cards(spark: SparkSession, tables: str) -> DataFrame:
    return pg.group_cards(_pages(spark, tables))


def extract_ticketed_details(spark: SparkSession, tables: str) -> DataFrame:
    return pg.ticketed_details(_pages(spark, tables)).drop("fetched_at")


def extract_group_details(spark: SparkSession, tables: str) -> DataFrame:
    return pg.group_details(_pages(spark, tables)).drop("fetched_at")


def extract_tickets(spark: SparkSession, tables: str) -> DataFrame:
    return pg.tickets(pg.ticketed_details(_pages(spark, tables)))


def scrape_listings(spark: SparkSession, tables: str) -> DataFrame:
    """Parse every stored page once, join each card to the newest detail of its url
    and land the listings per source.

    The parsed records are written once to the run's folder, so the four record kinds
    are read from storage rather than re-parsed, and a lost executor re-reads them.
    """
    root = run_dir(spark, "scrape_listings")
    parsed = store(pg.parsed_pages(_pages(spark, tables)), f"{root}/parsed_pages")
    newest = [ls.newest_first(F.col("fetched_at")), -F.col("page_id")]

    def details(kind: str) -> DataFrame:
        d = parsed.where(F.col(kind).isNotNull()).select("url", "fetched_at", "page_id", f"{kind}.*")
        return ls.first_per_url(d, newest).drop("fetched_at", "page_id")

    def cards(kind: str) -> DataFrame:
        return parsed.select(F.col("page_id"), F.inline(kind))

    keys = ["page_id", "card_no"]
    landed = {
        ls.TICKET_SOURCE: ls.join_cards_to_details(cards("ticket_cards"), details("ticket_detail"), ls.TICKET_SOURCE, keys),
        ls.GROUP_SOURCE: ls.join_cards_to_details(cards("group_cards"), details("group_detail"), ls.GROUP_SOURCE, keys),
    }
    landed = {source: rows.select(*SCRAPED_COLUMNS) for source, rows in landed.items()}
    return store_parts(landed, f"{output_dir(spark)}/scraped_listings", "source")


PROCESSED_SCHEMA = (
    "title string, url string, event_date timestamp_ntz, price_value double, source string, "
    "processed_at timestamp_ntz, day_name string, is_weekend int, days_until_event int, price_category string"
)


def listings_csv_roundtrip(spark: SparkSession, tables: str, as_of: str = AS_OF) -> DataFrame:
    """Export the processed events as CSV for other tools and read the export back by
    header, typed, to check that every row and value survives the exchange."""
    root = run_dir(spark, "listings_csv")
    write_csv(processed_events(spark, tables, as_of), f"{root}/processed_events_csv")
    return read_csv_table(spark, f"{root}/processed_events_csv", PROCESSED_SCHEMA, missing=())


def source_price_profile(spark: SparkSession, tables: str, as_of: str = AS_OF) -> DataFrame:
    """How the two sites price their listings: per source and price category, the
    listings, their share of the source, how many carry a price, and the mean and
    exact median price."""
    processed = materialize(processed_events(spark, tables, as_of).select("source", "price_category", "price_value"))
    counts = processed.groupBy("source", "price_category").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count("price_value").alias("priced_listings"),
        F.avg("price_value").alias("mean_price"),
    )
    per_source = counts.groupBy("source").agg(F.sum("listings").alias("_all"))
    medians = exact_quantiles(
        processed.select("source", "price_category", F.col("price_value").alias("value")),
        ["source", "price_category"],
        [0.5],
        ["median_price"],
    ).drop("n")
    return (
        counts.join(per_source, "source")
        .join(medians, ["source", "price_category"], "left")
        .select(
            "source",
            "price_category",
            "listings",
            (F.col("listings") / F.col("_all")).alias("share_of_source"),
            "priced_listings",
            "mean_price",
            "median_price",
        )
    )


def listing_price_history(spark: SparkSession, tables: str) -> DataFrame:
    """How each ticketed event's listed price changed over the crawls."""
    return crawls.price_history(read_table(spark, tables, "ticket_cards"))


def competitor_prices(spark: SparkSession, tables: str, days: int = 7) -> DataFrame:
    """Mean price of the events that the same search shows around the same date."""
    return crawls.competitor_prices(read_table(spark, tables, "ticket_cards"), days)


def crawl_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Daily health of both sites' crawls, to notice outages and changed pages."""
    tickets = crawls.crawl_quality(read_table(spark, tables, "ticket_cards"), ls.TICKET_SOURCE)
    return tickets.unionByName(crawls.crawl_quality(read_table(spark, tables, "group_cards"), ls.GROUP_SOURCE))


def same_event_across_sites(spark: SparkSession, tables: str, least: float = 0.8) -> DataFrame:
    """Every listing of both sites with a key that the listings of one event share."""
    sites = [(ls.TICKET_SOURCE, "ticket_cards"), (ls.GROUP_SOURCE, "group_cards")]
    listings = [crawls.latest_listing(read_table(spark, tables, name)).select("url", "title", "event_date") for _, name in sites]
    found = matching.match_listings(*listings, least)
    keys = [found.select(F.col(c).alias("url"), F.col("left_url").alias("_key"), "similarity") for c in ("left_url", "right_url")]
    rows = [
        each.select(F.lit(source).alias("source"), "url").join(key, "url", "left").select("source", "url", F.coalesce("_key", "url").alias("event_key"), "similarity")
        for (source, _), each, key in zip(sites, listings, keys)
    ]
    return rows[0].unionByName(rows[1])


def label_listings(spark: SparkSession, tables: str) -> DataFrame:
    """Write the ticketed listings with a known attendance as training events, and all other
    urls with the reason to a quarantine table; return the training events."""
    cards = read_table(spark, tables, "ticket_cards")
    events = read_table(spark, tables, "attended_events").where(F.col("source") == ls.TICKET_SOURCE)
    root = run_dir(spark, "label_listings")
    matches = store(crawls.match_attendance(cards, events), f"{root}/matches")
    write_table(matches.where("reason is not null").select("url", "reason"), f"{root}/quarantine")
    return store(crawls.label_listings(cards, matches), f"{root}/labelled_events")


def add_reach(spark: SparkSession, tables: str, path: str) -> None:
    """Add the cards landed in a folder to the stored daily summaries, which aren't read."""
    for name in ("ticket_cards", "group_cards"):
        crawls.reach_summaries(read_table(spark, tables, name)).write.mode("append").parquet(path)


def market_reach(spark: SparkSession, tables: str, days: int = 28) -> DataFrame:
    """The distinct events that each city's searches showed over the days up to each day."""
    path = f"{run_dir(spark, 'market_reach')}/summaries"
    add_reach(spark, tables, path)
    return crawls.moving_reach(spark.read.parquet(path), days)
