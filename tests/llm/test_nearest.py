"""Neighbours against an exact search."""

import numpy as np
from pyspark.sql import functions as F

from cinesift.llm.nearest import CentroidGraph, lists_near, nearest_neighbours, nearest_rows


def test_finds_the_exact_neighbours_of_nearly_all_queries(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 12)).round(2)
    vectors[500:1500] = vectors[0]  # one vector that a third of the rows share
    odd = [None, [0.0] * 12, [float("nan")] + [1.0] * 11, [None] + [1.0] * 11, [float("inf")] * 12, [1.0, 2.0]]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(5000 + i * 50, v, "x") for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    found = nearest_neighbours(table, F.col("vec_id") % 50 == 0).collect()
    assert len(found) == 60 * 10
    right = 0
    for query in range(0, 3000, 50):
        d = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        order = [i for i in np.lexsort((np.arange(3000), d)) if i != query][:10]
        own = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert all(abs(r["score"] - d[r["vec_id"]]) < 1e-9 for r in own)
        right += len({r["vec_id"] for r in own} & set(order))
    assert right >= 0.95 * 600


def test_every_query_gets_all_its_rows(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(2600, 64))
    vectors[::20] *= 1000  # far from all others, so that some lists hold next to nothing
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    counts = nearest_neighbours(table, F.lit(True)).groupBy("query_id").count().collect()
    assert len(counts) == 2600 and {r["count"] for r in counts} == {10}


def test_search_widens_until_lists_hold_enough():
    centroids = np.arange(20.0)[:, None]
    graph = CentroidGraph(centroids, nearest_rows(centroids, centroids, 3), np.arange(20))
    rows = np.array([1] * 15 + [50] * 5)
    row, lists = lists_near(np.array([[0.0], [19.0]]), graph, 4, 1.6, 2, rows, 40)
    assert sorted(lists[row == 0]) == list(range(16)) and sorted(lists[row == 1]) == [18, 19]


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert nearest_neighbours(spark.createDataFrame([], schema), F.col("vec_id") == 0).collect() == []
    rows = nearest_neighbours(spark.createDataFrame([(0, [1.0]), (1, [4.0])], schema), F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in rows] == [(0, 1, 1, 3.0)]
