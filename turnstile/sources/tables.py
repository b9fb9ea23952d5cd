"""Landed input tables, read by column name from a folder of Parquet files.

Every job takes the folder as an argument. Columns are selected by name right at the
scan, so Parquet column pruning and filter pushdown reach the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TICKET = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("availability", T.StringType()),
    ]
)

#: Declared schemas of the landed tables; used to build empty tables for absent sources.
SCHEMAS: dict[str, str] = {
    "ticket_cards": "crawled_at timestamp_ntz, search_location string, search_category string, "
    "page_no int, title string, url string, date string, price string",
    "group_cards": "crawled_at timestamp_ntz, search_location string, search_category string, "
    "page_no int, title string, url string, date string, group_name string",
    "ticket_details": "url string, fetched_at timestamp_ntz, title string, organizer string, "
    "tickets array<struct<name:string,price:string,availability:string>>, description string, "
    "location string, date_time string",
    "group_details": "url string, fetched_at timestamp_ntz, title string, group_name string, "
    "description string, location string, date_time string, attendees string",
    "event_pages": "page_id bigint, url string, fetched_at timestamp_ntz, status int, html string",
    "interest_series": "keyword string, geo string, date date, interest int, fetched_at timestamp_ntz",
    "region_interest": "keyword string, timeframe string, resolution string, region string, "
    "interest int, fetched_on date",
    "related_terms": "keyword string, fetched_on date, term_type string, kind string, rank int, "
    "term string, value string, formatted_value string",
    "attended_events": "event_id bigint, title string, category string, location string, "
    "organizer string, source string, event_date timestamp_ntz, price_value double, "
    "attendance bigint, description_length bigint",
    "quote_requests": "request_id bigint, requested_at timestamp_ntz, event_id bigint, title string, "
    "price_value double, attendance bigint, days_until_event int, is_weekend int, "
    "elasticity double, objective string",
    "quote_outcomes": "request_id bigint, sale_date date, accepted_price double, tickets_sold bigint, "
    "reported_at timestamp_ntz",
    "pricing_strategies": "strategy string, strategy_type string, objective string, "
    "early_discount double, late_premium double, low_demand_discount double, "
    "high_demand_premium double, display_order int",
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names of what lies in a folder, sorted; none if it doesn't exist."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else []


def read_table(spark: SparkSession, base: str, name: str, optional: bool = False) -> DataFrame:
    """Read a landed table by name and select its declared columns by name.

    With ``optional=True`` an absent table reads as an empty table of the declared
    schema, so a job over several sources runs when one of them has not landed.
    """
    path = table_path(base, name)
    schema = SCHEMAS.get(name)
    if optional and not path_exists(spark, path):
        if schema is None:
            raise ValueError(f"no declared schema for optional table {name!r}")
        return spark.createDataFrame([], schema)
    df = spark.read.parquet(path)
    if schema is None:
        return df
    wanted = T._parse_datatype_string(schema)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in wanted.fields])


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def read_stream(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table as an unbounded stream of the files that land in it.

    A table stored as a folder is watched as a whole; a table stored as one file is read
    from its parent folder restricted to that file name. Columns are bound by name to
    the declared schema.
    """
    path = table_path(base, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(base)
