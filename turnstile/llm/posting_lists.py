"""Approximate nearest neighbours with balanced posting lists.

Centroids, fitted on a bounded sample, each own a posting list. A vector near a boundary
is stored in several lists. A small graph over the centroids, held in memory by every
task, finds the lists near a vector. How many of them a query reads is set from the exact
neighbours of a bounded sample of queries, so it grows with the number of lists where the
data needs it. Distances are exact on the original vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.batches import extended
from turnstile.llm.vectors import best_ranked, compare_blocks, finite, first_ids, matrix
from turnstile.session import materialize

#: Vectors the centroids are fitted on at most, chosen by a hash of their id.
SAMPLE = 40_000
#: Vectors per posting list aimed at, and posting lists at most.
LIST_LENGTH = 400
MOST_LISTS = 4096
#: Neighbours of a centroid in the graph, and candidates kept while searching it at least.
#: A query reads at least as many lists.
DEGREE = 16
BREADTH = 48
#: A vector joins further lists up to this distance, relative to its nearest centroid.
BOUNDARY_RATIO = 1.15
COPIES = 4
#: Queries answered exactly to set the number of lists read, and the share of their
#: neighbours that those lists must hold.
SAMPLE_QUERIES = 256
RECALL = 0.95


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum(0, (a**2).sum(1)[:, None] + (b**2).sum(1)[None, :] - 2 * a @ b.T)


@dataclass
class CentroidGraph:
    """Centroids, the links between near ones, and the entry points of a search."""

    centroids: np.ndarray
    links: np.ndarray
    entries: np.ndarray

    @staticmethod
    def build(centroids: np.ndarray) -> CentroidGraph:
        n = len(centroids)
        near = np.argsort(_squares(centroids, centroids), axis=1, kind="stable")[:, 1 : DEGREE + 1]
        # A ring keeps the graph connected where all neighbours lie in one dense region.
        links = np.c_[near, (np.arange(n) + 1) % n].astype(np.int64)
        return CentroidGraph(centroids, links, np.unique(np.linspace(0, n - 1, min(n, 64)).astype(np.int64)))

    def search(self, points: np.ndarray, breadth: int = BREADTH) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroids found for every point and their squared distances, nearest
        first. Each step follows the links of the nearest centroid not yet visited; all
        points advance together until none has one left."""
        n, k = len(points), len(self.centroids)
        breadth = min(breadth, k)
        seen = np.zeros((n, k), bool)
        visited = np.zeros((n, k), bool)
        every = np.arange(n)[:, None]
        found = np.broadcast_to(self.entries, (n, len(self.entries)))
        far = _squares(points, self.centroids[self.entries])
        seen[:, self.entries] = True
        while True:
            order = np.argsort(far, axis=1, kind="stable")[:, :breadth]
            found, far = np.take_along_axis(found, order, 1), np.take_along_axis(far, order, 1)
            waiting = ~visited[every, found] & np.isfinite(far)
            if not waiting.any():
                return found, far
            front = np.argsort(~waiting, axis=1, kind="stable")[:, :4]
            steps = found[every, front]
            live = np.take_along_axis(waiting, front, 1)
            visited[every, steps] = True
            new = self.links[steps].reshape(n, -1)
            fresh = ~seen[every, new] & np.repeat(live, self.links.shape[1], axis=1)
            seen[every, new] |= fresh
            gap = self.centroids[new] - points[:, None, :]
            reach = np.where(fresh, np.einsum("ijk,ijk->ij", gap, gap), np.inf)
            # A centroid reached twice in one step counts once.
            first = np.argsort(new, axis=1, kind="stable")
            ordered = np.take_along_axis(new, first, 1)
            twice = np.zeros_like(fresh)
            np.put_along_axis(twice, first, np.c_[np.zeros(n, bool), ordered[:, 1:] == ordered[:, :-1]], 1)
            found, far = np.c_[found, new], np.c_[far, np.where(twice, np.inf, reach)]


def _fit_centroids(sample: np.ndarray, lists: int, rounds: int = 6) -> np.ndarray:
    """Balanced centroids: the usual means, then groups over twice the mean size pass a
    random half of their members' places to new centroids that replace the emptiest."""
    random = np.random.default_rng(7)
    sample = np.unique(sample, axis=0)
    lists = min(lists, len(sample))
    centroids = sample[random.choice(len(sample), lists, replace=False)]
    for turn in range(rounds):
        owner = np.concatenate([_squares(part, centroids).argmin(1) for part in np.array_split(sample, len(sample) // 4096 + 1)])
        sizes = np.bincount(owner, minlength=lists)
        sums = np.zeros_like(centroids)
        np.add.at(sums, owner, sample)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(1, sizes)[:, None], centroids)
        if turn < rounds - 1:
            large = np.flatnonzero(sizes > 2 * len(sample) / lists)
            small = np.argsort(sizes, kind="stable")[: min(len(large), lists // 8)]
            for into, out_of in zip(small, large[np.argsort(-sizes[large], kind="stable")]):
                centroids[into] = sample[random.choice(np.flatnonzero(owner == out_of))]
    return centroids


def _spread_lists(graph: CentroidGraph, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and list of every stored copy: the nearest list of every row first, then the
    next nearest lists within the boundary ratio."""
    found, far = graph.search(points, 16)
    near = far[:, 1:COPIES] <= BOUNDARY_RATIO**2 * far[:, :1]
    rows, cols = np.nonzero(near)
    return np.r_[np.arange(len(points)), rows], np.r_[found[:, 0], found[rows, cols + 1]]


def _points(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return matrix(table, "embedding").astype(float)


def _exact_lists(stored: DataFrame, sample: pa.Table, k: int) -> pa.Table:
    """The lists that hold the true ``k`` nearest vectors of the sampled queries, by
    comparing these with every vector: ``query_id``, ``vec_id`` and ``part``."""
    asked, names = _points(sample), sample.column("query_id").to_numpy()

    def scan(batches):
        ids, far = np.zeros((len(names), 0), np.int64), np.zeros((len(names), 0))
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                new = part.column("vec_id").to_numpy()
                gap = _squares(asked, _points(part))
                gap[names[:, None] == new[None, :]] = np.inf
                ids, far = np.c_[ids, np.broadcast_to(new, gap.shape)], np.c_[far, gap]
                if far.shape[1] > k:
                    best = np.argpartition(far, k - 1, axis=1)[:, :k]
                    ids, far = np.take_along_axis(ids, best, 1), np.take_along_axis(far, best, 1)
        rows, cols = np.nonzero(np.isfinite(far))
        yield pa.RecordBatch.from_arrays(
            [pa.array(names[rows]), pa.array(ids[rows, cols]), pa.array(far[rows, cols])], ["query_id", "vec_id", "score"]
        )

    found = stored.where("nearest").select("vec_id", "embedding").mapInArrow(scan, "query_id long, vec_id long, score double")
    exact = best_ranked(found, F.col("score").asc(), k).select("query_id", "vec_id")
    return stored.select("vec_id", "part").join(F.broadcast(exact), "vec_id").select("query_id", "vec_id", "part").toArrow()


def _reading_depth(graph: CentroidGraph, sample: pa.Table, exact: pa.Table) -> tuple[int, int]:
    """How broadly to search the graph, and how many of the lists found to read, so that
    they hold the wanted share of the exact neighbours."""
    lists, breadth = len(graph.centroids), BREADTH
    if not exact.num_rows:
        return breadth, breadth
    at = {name: i for i, name in enumerate(sample.column("query_id").to_pylist())}
    query = np.array([at[name] for name in exact.column("query_id").to_pylist()])
    pairs, pair = np.unique(np.c_[query, exact.column("vec_id").to_numpy()], axis=0, return_inverse=True)
    while True:
        found, far = graph.search(_points(sample), breadth)
        place = np.full((sample.num_rows, lists), lists)
        rows, cols = np.nonzero(np.isfinite(far))
        place[rows, found[rows, cols]] = cols
        first = np.full(len(pairs), lists)
        np.minimum.at(first, pair.ravel(), place[query, exact.column("part").to_numpy()])
        needed = int(np.sort(first)[int(np.ceil(RECALL * len(first))) - 1]) + 1
        if needed <= lists or breadth >= lists:
            return breadth, max(BREADTH, needed)
        breadth *= 2


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors found for every query by Euclidean distance.

    ``vectors`` has ``vec_id`` and ``embedding``, ``queries`` has ``query_id`` and
    ``embedding``. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the
    distance in double precision; equal distances go to the smaller id. A query is not
    its own neighbour. Every valid vector is stored, and a query reads as many lists as
    hold ``RECALL`` of the exact neighbours of sampled queries, and more until they hold
    more than ``k`` vectors, so it gets ``k`` rows wherever there are as many.

    Vectors that are null or zero, hold a null or non-finite component, or differ in length
    from most others take no part. Rows that repeat an id count once.
    """
    valid = finite("embedding") & F.exists("embedding", lambda x: x != 0)

    def numbers(rows: DataFrame, name: str) -> DataFrame:
        # Single precision is stored as it is, in half the space, and compared as double.
        kind = "array<float>" if dict(rows.dtypes)["embedding"] == "array<float>" else "array<double>"
        return rows.where(valid).select(F.col(name).cast("long").alias(name), F.col("embedding").cast(kind).alias("embedding"))

    vectors, queries = numbers(vectors, "vec_id"), numbers(queries, "query_id")
    usual = vectors.groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), "d").first()
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if usual is None:
        return empty
    same = F.size("embedding") == usual["d"]
    vectors, queries = vectors.where(same), queries.where(same)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toArrow()
    lists = max(1, min(MOST_LISTS, usual["count"] // LIST_LENGTH))
    sc = vectors.sparkSession.sparkContext
    graph = sc.broadcast(CentroidGraph.build(_fit_centroids(_points(sample), lists)))

    def store(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                part = batch.slice(at, 2048)
                rows, found = _spread_lists(graph.value, _points(part))
                first = np.arange(len(rows)) < part.num_rows
                kept = part.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [*kept.columns, pa.array(found, pa.int64()), pa.array(first)], [*kept.schema.names, "part", "nearest"]
                )

    stored = materialize(vectors.mapInArrow(store, extended(vectors, "part long, nearest boolean")))
    held = np.zeros(len(graph.value.centroids), np.int64)
    for row in stored.where("nearest").groupBy("part").count().collect():  # one row per list
        held[row["part"]] = row["count"]
    # Queries with equal vectors count once, so that a common one does not hide the others.
    asked = queries.dropDuplicates(["embedding"]).dropDuplicates(["query_id"])
    asked = asked.orderBy(F.xxhash64("query_id"), "query_id").limit(SAMPLE_QUERIES).toArrow()
    breadth, depth = _reading_depth(graph.value, asked, _exact_lists(stored, asked, k)) if asked.num_rows else (BREADTH, BREADTH)

    def route(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                found, far = graph.value.search(_points(part), breadth)
                before = np.cumsum(held[found], axis=1) - held[found]
                read = np.isfinite(far) & ((np.arange(found.shape[1]) < depth) | (before <= k))
                short = held[found].sum(1) <= k
                rows, cols = np.nonzero(read & ~short[:, None])
                lone = np.flatnonzero(short)  # too few vectors in reach: read every list
                rows = np.r_[rows, np.repeat(lone, len(held))]
                chosen = np.r_[found[read & ~short[:, None]], np.tile(np.arange(len(held)), len(lone))]
                kept = part.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(chosen, pa.int64())], [*kept.schema.names, "part"])

    def compare(rows: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if rows.num_rows and asked.num_rows:
            points, ids = _points(rows), rows.column("vec_id").to_numpy()
            wanted, names = _points(asked), asked.column("query_id").to_numpy()
            rough = _squares(wanted, points)
            rough[names[:, None] == ids[None, :]] = np.inf
            edge = np.partition(rough, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
            slack = 1e-9 * (1 + (wanted**2).sum(1) + (points**2).sum(1).max())
            for i, name in enumerate(names):
                at = np.flatnonzero((rough[i] <= edge[i] + slack[i]) & np.isfinite(rough[i]))
                score = np.sqrt(((points[at] - wanted[i]) ** 2).sum(1))
                best = first_ids(ids[at], np.lexsort((ids[at], score)), k)
                out += [(int(name), int(v), float(s)) for v, s in zip(ids[at][best], score[best])]
        columns = list(zip(*out)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    routed = materialize(queries.dropDuplicates(["query_id"]).mapInArrow(route, extended(queries, "part long")))
    found = compare_blocks(stored.drop("nearest"), routed, compare, "query_id long, vec_id long, score double")
    return best_ranked(found, F.col("score").asc(), k)
