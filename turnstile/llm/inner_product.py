"""Exact top-k inner products with vectors bucketed by length.

A product is at most the product of both lengths. Vectors of similar length share a
bucket, and a query knows from the longest vectors which product its ``k`` best exceed.
Divided by the query's length and a bucket's largest length, that gives the cosine a
vector there must reach: above 1 the bucket is skipped; when it is high, one coordinate
rules out most vectors; when it is low, their length does. Only the rest is multiplied.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.vectors import best_ranked, compare_blocks, finite, first_ids, matrix
from turnstile.session import materialize

#: Buckets at most, and the longest vectors that set each query's first threshold.
BUCKETS = 64
LONGEST = 4096
#: Local cosine threshold from which one coordinate prunes better than the length.
COORDINATE_COSINE = 0.5


def _survivors(unit: np.ndarray, lengths: np.ndarray, query: np.ndarray, threshold: float) -> np.ndarray:
    """Positions of the bucket's vectors that may reach ``threshold`` with ``query``."""
    size = float(np.sqrt(query @ query))
    if threshold <= 0 or size == 0:
        return np.arange(len(lengths))
    cosine = threshold / (size * lengths.max()) if lengths.max() > 0 else np.inf
    if cosine > 1 + 1e-9:
        return np.arange(0)
    if cosine < COORDINATE_COSINE:
        return np.flatnonzero(lengths * size >= threshold * (1 - 1e-9))
    # Unit vectors within the cosine's angle of the query have a coordinate in this range.
    focus = int(np.abs(query).argmax())
    own = abs(query[focus]) / size
    spread = np.sqrt(max(0.0, (1 - cosine**2) * (1 - own**2))) + 1e-6
    coordinate = unit[:, focus] * np.sign(query[focus])
    inside = coordinate >= own * cosine - spread
    if own < cosine:
        inside &= coordinate <= own * cosine + spread
    return np.flatnonzero(inside)


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the largest inner product with every query, exactly.

    ``vectors`` has ``vec_id`` and ``embedding``, ``queries`` has ``query_id`` and
    ``embedding``, both lists of integers. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``; equal products go to the smaller id. A query is not its own
    candidate; with ``k`` candidates or fewer it gets all of them.

    Null vectors, vectors with a null component and vectors whose length differs from most
    others take no part. Rows that repeat an id count once. Products must fit 64 bits.
    """
    whole = F.col("embedding").isNotNull() & (F.size("embedding") > 0) & F.forall("embedding", lambda x: x.isNotNull())
    value = F.col("embedding").cast("array<long>").alias("embedding")
    vectors = vectors.where(whole).select(F.col("vec_id").cast("long").alias("vec_id"), value)
    queries = queries.where(whole).select(F.col("query_id").cast("long").alias("query_id"), value)
    usual = vectors.groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), "d").first()
    spark = vectors.sparkSession
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    same = F.size("embedding") == usual["d"]
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    # Written once, so that the buckets below read each length instead of working it out again.
    vectors = materialize(vectors.where(same).withColumn("norm", norm))
    queries = queries.where(same).dropDuplicates(["query_id"])

    top = vectors.orderBy(F.desc("norm"), "vec_id").limit(LONGEST).toArrow()
    longest = spark.sparkContext.broadcast((top.column("vec_id").to_numpy(), matrix(top, "embedding").astype(np.float64)))
    edges = sorted(set(vectors.approxQuantile("norm", [i / BUCKETS for i in range(1, BUCKETS)], 0.002)))
    bucket = F.size(F.filter(F.lit(edges) if edges else F.array().cast("array<double>"), lambda e: e <= F.col("norm")))
    vectors = vectors.withColumn("part", bucket.cast("long"))
    tops = {r["part"]: r["top"] for r in vectors.groupBy("part").agg(F.max("norm").alias("top")).collect()}

    def route(batches):
        ids, points = longest.value
        parts, limits = np.array(list(tops)), np.array(list(tops.values()))
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                some = batch.slice(at, 512)
                wanted = matrix(some, "embedding").astype(np.float64)
                products = wanted @ points.T
                products[some.column("query_id").to_numpy()[:, None] == ids[None, :]] = -np.inf
                # Distinct ids only: a repeated row must not raise the threshold.
                _, first = np.unique(ids, return_index=True)
                products = products[:, first]
                if products.shape[1] >= k:
                    least = np.partition(products, -k, axis=1)[:, -k]
                else:
                    least = np.full(len(wanted), -np.inf)
                reach = np.sqrt((wanted**2).sum(1))[:, None] * limits[None, :]
                rows, cols = np.nonzero((least[:, None] <= 0) | (reach >= least[:, None] * (1 - 1e-9)))
                kept = some.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [*kept.columns, pa.array(parts[cols], pa.int64()), pa.array(least[rows])],
                    [*kept.schema.names, "part", "least"],
                )

    def compare(rows: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if rows.num_rows and asked.num_rows:
            points, ids = matrix(rows, "embedding"), rows.column("vec_id").to_numpy()
            lengths = rows.column("norm").to_numpy()
            unit = points / np.maximum(lengths, 1e-300)[:, None]
            least = asked.column("least").to_numpy()
            for name, query, bound in zip(asked.column("query_id").to_numpy(), matrix(asked, "embedding"), least):
                at = _survivors(unit, lengths, query.astype(np.float64), bound)
                at = at[ids[at] != name]
                score = points[at] @ query
                best = first_ids(ids[at], np.lexsort((ids[at], -score)), k)
                out += [(int(name), int(v), int(s)) for v, s in zip(ids[at][best], score[best])]
        columns = list(zip(*out)) or [[], [], []]
        return pa.table({c: pa.array(v, pa.int64()) for c, v in zip(("query_id", "vec_id", "score"), columns)})

    routed = materialize(queries.mapInArrow(route, "query_id long, embedding array<long>, part long, least double"))
    found = compare_blocks(vectors, routed, compare, "query_id long, vec_id long, score long")
    return best_ranked(found, F.col("score").desc(), k)


def to_integers(embedding: str = "embedding", scale: int = 1024):
    """A float vector as integers: ``floor(scale * x)`` of every component. Vectors with a
    non-finite component become null."""
    scaled = F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    return F.when(finite(embedding), scaled)
