"""End-to-end jobs over a folder of landed tables.

Each job takes a ``SparkSession`` and the folder holding the landed Parquet tables and
returns a ``DataFrame``; jobs that land output write it under the session's output
folder (see ``turnstile.session``) and return what they wrote.
"""
