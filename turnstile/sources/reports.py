"""Sinks: tables replaced on each run, dated snapshots and JSON reports.

Every date of a dated output has a folder of its own. A rerun replaces that folder, also
when it has no rows, and leaves other dates untouched. The newest date is the current one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` to ``path``, replacing the previous output there."""
    df.write.mode("overwrite").format(fmt).save(path)


def store(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to ``path`` (replacing what is there) and continue from the stored
    copy, read back with ``df``'s schema and column order, so an empty result reads
    back as an empty table of the right shape."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return df.sparkSession.read.schema(df.schema).format(fmt).load(path).select(*df.columns)


def store_parts(parts: dict[str, DataFrame], path: str, column: str) -> DataFrame:
    """Store each part, whose rows all have its name in ``column``, in a folder of its own,
    replacing what that folder held; continue from the stored copy of all parts.

    Rows are written in the order they come in. Dividing one table by ``column`` would sort all
    rows first, which spills wide ones to disk and parts equal texts that compress well together.
    """
    for name, rows in parts.items():
        rows.drop(column).write.mode("overwrite").option("compression", "zstd").parquet(f"{path}/{column}={name}")
    first = next(iter(parts.values()))
    return first.sparkSession.read.schema(first.schema).parquet(path).select(*first.columns)


def write_dated(df: DataFrame, root: str, date_col: str, date: str, fmt: str = "parquet") -> str:
    """Store the rows of one date, replacing what that date held; returns their folder."""
    path = f"{root}/{date_col}={date}"
    write_table(df.drop(date_col), path, fmt)
    return path


def read_dated(spark: SparkSession, root: str, date_col: str, schema: T.StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """All stored dates, with ``is_current`` true on the rows of the newest date."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(root)
    newest = df.select(F.max(date_col)).scalar()
    return df.withColumn("is_current", F.col(date_col) == newest)


def store_dated_json(df: DataFrame, root: str, date_col: str, date: str) -> DataFrame:
    """Store one date of a JSON report and continue from the stored rows of that date."""
    path = write_dated(df, root, date_col, date, "json")
    stored = df.sparkSession.read.schema(df.drop(date_col).schema).json(path)
    return stored.withColumn(date_col, F.lit(date).cast(df.schema[date_col].dataType)).select(*df.columns)


def read_current_json(spark: SparkSession, root: str, date_col: str, schema: T.StructType) -> DataFrame:
    """The rows of the newest date of a dated JSON report, in ``schema`` column order."""
    df = read_dated(spark, root, date_col, schema, "json")
    return df.where("is_current").select(*schema.fieldNames())


def write_report_json(df: DataFrame, path: str) -> DataFrame:
    """Write a (nested) report as JSON, replacing the previous one, and read it back."""
    write_table(df, path, "json")
    return df.sparkSession.read.schema(df.schema).json(path)
