"""turnstile: ticketed-event demand and pricing analytics on Spark.

The package is organised by what the code works on:

- ``functions``: ``Column`` builders (parsing, calendar, pricing rules, draws, formats).
- ``operators``: ``DataFrame -> DataFrame`` transforms (cleaning, trends, statistics,
  pricing, strategies, scenarios, models).
- ``sources``: readers and writers (landed tables, stored HTML pages, snapshots, reports).
- ``plans``: end-to-end jobs over a folder of landed tables, one per question answered.
- ``streaming``: incremental versions of the listing, quote and trend jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
