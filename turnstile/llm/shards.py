"""A table in global order, as numbered shards that later steps read one by one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.session import materialize


def sorted_shards(df: DataFrame, *order: Column | str) -> DataFrame:
    """``df`` ordered by ``order``, written once, with its range partition's number as
    ``shard``. Rows stay in order within a shard, and every shard is one partition, so
    ``mapInArrow`` sees them in order. Equal rows may lie in neighbouring shards."""
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(ordered.withColumn("shard", F.spark_partition_id()))
