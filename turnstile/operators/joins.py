"""Joins to a table with at most one row per key, robust to keys that hold a large
share of the other side's rows.

A plain shuffle join sends every row of a key to one task, so a key holding a third of
a very large table makes one task as big as a third of the input. Here a key with more
than ``part_rows`` rows is dealt over as many parts as it needs, and its one matching row
is repeated for each part. Rows without a key are dealt out in the same way. Counting the
keys is one aggregation with map-side combine over the key column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.session import materialize

#: Rows of one key that a single task joins; a key with more is dealt over several.
PART_ROWS = 1_000_000


def join_on_unique_key(
    big: DataFrame,
    unique: DataFrame,
    big_key: str,
    unique_key: str,
    how: str = "inner",
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """``big`` joined (inner or left) to ``unique``, which has at most one row per key.

    The result equals ``big.join(unique, big[big_key] == unique[unique_key], how)``. Both
    keys have the same type.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")
    parts = (
        big.groupBy(F.xxhash64(big_key).alias("_hash"))
        .count()
        .where(F.col("count") > part_rows)
        .select("_hash", F.ceil(F.col("count") / part_rows).cast("int").alias("_parts"))
    )
    # One row of 12 bytes for every part_rows rows at most: 12 MB for 10^12 rows.
    parts = F.broadcast(materialize(parts))

    def dealt(df: DataFrame, key: str) -> DataFrame:
        return df.withColumn("_hash", F.xxhash64(key)).join(parts, "_hash", "left").drop("_hash")

    # The row number within a split is the same again when a lost task is repeated.
    part = F.coalesce((F.monotonically_increasing_id() % F.col("_parts")).cast("int"), F.lit(0))
    left = dealt(big, big_key).withColumn("_part", part).drop("_parts")
    every_part = F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_parts"), F.lit(1)) - 1))
    right = dealt(unique, unique_key).withColumn("_of", every_part).drop("_parts")
    same = (F.col(big_key) == F.col(unique_key)) & (F.col("_part") == F.col("_of"))
    return left.join(right, same, how).drop("_part", "_of")
