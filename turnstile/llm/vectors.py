"""Shared parts of the vector searches: valid rows, matrices and blocked comparison."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors, and queries, that are compared in one group at most, on average.
BLOCK = 4096


def finite(vector: str) -> Column:
    """Whether a vector is present and every component is a finite number."""
    value = F.col(vector)
    inside = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(value.isNotNull() & (F.size(value) > 0) & inside, F.lit(False))


def matrix(table: pa.Table | pa.RecordBatch, column: str) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    values = table.column(column)
    chunks = values.chunks if isinstance(values, pa.ChunkedArray) else [values]
    flat = [c.flatten().to_numpy(zero_copy_only=False) for c in chunks]
    return np.concatenate(flat).reshape(table.num_rows, -1) if table.num_rows else np.zeros((0, 0))


def first_ids(ids: np.ndarray, order: np.ndarray, k: int) -> np.ndarray:
    """The first ``k`` positions of ``order``, without repeats of an id that follow it."""
    ranked = ids[order]
    return order[np.r_[True, ranked[1:] != ranked[:-1]][: len(order)]][:k]


def compare_blocks(
    vectors: DataFrame, queries: DataFrame, compare: Callable, schema: str, part: str = "part"
) -> DataFrame:
    """Run ``compare(vector_rows, query_rows)`` for the vectors and queries of each
    ``part``. A part with many rows is split into blocks by id, on both sides, so that each
    call sees a bounded number of rows and every pair within a part meets exactly once."""

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(part).agg(F.ceil(F.count("*") / BLOCK).cast("long").alias(name))

    sizes = blocks(vectors, "_v").join(blocks(queries, "_q"), part)

    def dealt(rows: DataFrame, key: str, own: str, other: str) -> DataFrame:
        return (
            rows.join(sizes, part)
            .withColumn(f"{own}_at", F.pmod(F.xxhash64(key), F.col(own)))
            .withColumn(f"{other}_at", F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))
            .drop("_v", "_q")
        )

    on = [part, "_v_at", "_q_at"]
    left = dealt(vectors, "vec_id", "_v", "_q").groupBy(*on)
    right = dealt(queries, "query_id", "_q", "_v").groupBy(*on)
    return left.cogroup(right).applyInArrow(lambda v, q: compare(v, q), schema)


def best_ranked(found: DataFrame, order: Column, k: int) -> DataFrame:
    """The first ``k`` distinct vectors of every query by ``order``, then by id."""
    within = Window.partitionBy("query_id").orderBy(order, "vec_id")
    return (
        found.withColumn("rank", F.dense_rank().over(within).cast("int"))
        .where(F.col("rank") <= k)
        .dropDuplicates(["query_id", "rank"])
        .select("query_id", "rank", "vec_id", "score")
    )
