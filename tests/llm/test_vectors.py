"""Vector searches against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from turnstile.llm.inner_product import largest_products, to_integers
from turnstile.llm import posting_lists
from turnstile.llm.posting_lists import COPIES, CentroidGraph, nearest_neighbours

ODD = [(9001, None), (9002, [0.0] * 8), (9003, [float("nan")] + [1.0] * 7), (9004, [None] + [1.0] * 7), (9005, [1.0]), (9006, [])]


def _vectors(spark, n, seed=4):
    random = np.random.default_rng(seed)
    points = random.normal(size=(12, 8))[random.integers(0, 12, n)] + 0.4 * random.normal(size=(n, 8))
    points *= random.lognormal(size=(n, 1))
    points[: n // 3] = points[0]  # one vector holds a third of the rows
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    frame = spark.createDataFrame([*rows, *ODD, rows[5]], "vec_id long, embedding array<double>")
    return frame.withColumn("part", F.lit("x")), points


def _queries(frame):
    return frame.where("vec_id % 50 = 0 or vec_id > 9000").withColumnRenamed("vec_id", "query_id")


def test_neighbours_reach_the_recall_and_exact_scores(spark):
    frame, points = _vectors(spark, 6000)
    found = nearest_neighbours(frame, _queries(frame)).toPandas()
    hits = 0
    for query, rows in found.groupby("query_id"):
        far = np.sqrt(((points - points[query]) ** 2).sum(1))
        far[query] = np.inf
        best = np.lexsort((np.arange(len(points)), far))[:10]
        hits += len(set(best) & set(rows["vec_id"]))
        assert rows.sort_values("rank")["score"].is_monotonic_increasing and len(rows) == 10
        np.testing.assert_allclose(far[rows["vec_id"]], rows["score"])
    assert found["query_id"].nunique() == 120
    assert hits >= 0.9 * 10 * 120


def test_few_vectors_are_all_returned(spark):
    frame, _ = _vectors(spark, 6)
    assert nearest_neighbours(frame, _queries(frame)).count() == 5
    assert nearest_neighbours(frame.limit(0), _queries(frame)).count() == 0


def test_graph_search_finds_the_nearest_centroids():
    centroids = np.random.default_rng(1).normal(size=(700, 16))
    points = np.random.default_rng(2).normal(size=(200, 16))
    found, _ = CentroidGraph.build(centroids).search(points)
    exact = ((points[:, None] - centroids[None]) ** 2).sum(2).argmin(1)
    assert (found[:, 0] == exact).mean() > 0.95


def _directions(n):
    """Nearly random unit vectors: no list is much nearer to one than the others."""
    points = np.random.default_rng(5).normal(size=(n, 64)).astype(np.float32)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_recall_holds_with_several_hundred_lists(spark, monkeypatch):
    monkeypatch.setattr(posting_lists, "LIST_LENGTH", 20)
    points = _directions(8000)
    frame = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<float>")
    found = nearest_neighbours(frame, frame.where("vec_id % 40 = 0").withColumnRenamed("vec_id", "query_id")).toPandas()
    hits = 0
    for query, rows in found.groupby("query_id"):
        product = points @ points[query]
        product[query] = -np.inf
        hits += len(set(np.argsort(-product)[:10]) & set(rows["vec_id"]))
    assert hits >= 0.9 * 10 * 200


def test_vectors_near_a_boundary_are_stored_in_several_lists():
    points = _directions(4000).astype(float)
    graph = CentroidGraph.build(posting_lists._fit_centroids(points, 10))
    rows, lists = posting_lists._spread_lists(graph, points)
    assert (rows[:4000] == np.arange(4000)).all() and len(set(zip(rows, lists))) == len(rows)
    copies = np.bincount(rows)
    assert copies.max() == COPIES and copies.mean() > 2


def test_largest_products_are_exact(spark):
    frame, points = _vectors(spark, 5000)
    whole = frame.select("vec_id", to_integers().alias("embedding"))
    found = largest_products(whole, _queries(whole)).toPandas()
    numbers = {i: p for i, p in enumerate(np.floor(points * 1024).astype(np.int64))} | {9002: np.zeros(8, np.int64)}
    ids = np.array(list(numbers))
    table = np.stack(list(numbers.values()))
    assert set(found["query_id"]) == {i for i in numbers if i % 50 == 0 or i > 9000}
    for query, rows in found.groupby("query_id"):
        score = table @ numbers[query]
        best = [i for i in np.lexsort((ids, -score)) if ids[i] != query][:10]
        rows = rows.sort_values("rank")
        assert rows["vec_id"].tolist() == ids[best].tolist() and rows["score"].tolist() == score[best].tolist()
    few = whole.where("vec_id < 4")
    assert largest_products(few, _queries(few)).count() == 3
    assert largest_products(whole.limit(0), _queries(few)).count() == 0
