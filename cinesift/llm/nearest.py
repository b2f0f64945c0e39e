"""Approximate nearest neighbours through balanced posting lists.

Centroids are fitted on a bounded sample; every vector is then filed in the posting list
of its nearest centroid, and vectors near a boundary in the next lists too. Lists that are
longer than planned are cut into segments. A query searches the lists whose centroids are
not much farther than the nearest one, at least a few lists, and more until they are sure to
hold enough vectors. Vectors and queries find their centroids through an
in-memory graph that links each centroid to its nearest ones.

Equal vectors are filed once with their smallest ids, so a vector that a third of the rows
share costs as much as any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinesift.sources.storage import staged
from cinesift.sources.tables import read_table

#: Vectors planned for a posting list, and the most a segment of one holds, about.
LIST_ROWS = 256
SEGMENT_ROWS = 2048
MAX_LISTS = 16_384
SAMPLE_PER_LIST = 16


def distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of ``x`` and of ``y``."""
    return np.maximum((x * x).sum(1)[:, None] - 2 * x @ y.T + (y * y).sum(1), 0)


def nearest_rows(x: np.ndarray, y: np.ndarray, k: int) -> np.ndarray:
    """For each row of ``x`` the ``k`` nearest rows of ``y``, nearest first."""
    found = []
    for part in np.array_split(x, max(1, len(x) * len(y) // 20_000_000 + 1)):
        d = distances(part, y)
        best = np.argpartition(d, min(k, len(y)) - 1, axis=1)[:, :k]
        found.append(np.take_along_axis(best, np.take_along_axis(d, best, 1).argsort(1), 1))
    return np.concatenate(found)


@dataclass
class CentroidGraph:
    """Centroids, the links between near ones, and a few to start a search from."""

    centroids: np.ndarray
    links: np.ndarray
    entries: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, rounds: int = 6, degree: int = 24) -> CentroidGraph:
        """K-means on ``sample``; centroids without vectors move to where lists are longest."""
        random = np.random.default_rng(3)
        centroids = sample[random.choice(len(sample), lists, replace=False)].copy()
        for _ in range(rounds):
            own = nearest_rows(sample, centroids, 1)[:, 0]
            counts = np.bincount(own, minlength=lists)
            sums = np.zeros_like(centroids)
            np.add.at(sums, own, sample)
            centroids = sums / np.maximum(counts, 1)[:, None]
            # Balance: the shortest lists give their centroids to the longest ones.
            spare, full = np.flatnonzero(counts * 8 < counts.mean()), np.argsort(-counts)
            for i, j in zip(spare, full):
                centroids[i] = sample[random.choice(np.flatnonzero(own == j))]
        links = nearest_rows(centroids, centroids, min(degree, lists))
        return cls(centroids, links, random.choice(lists, min(lists, 4 * int(lists**0.5) + 1), replace=False))

    def search(self, x: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` nearest centroids found for each row of ``x``, and their squared distances."""
        k = min(k, len(self.centroids))
        found = self.entries[nearest_rows(x, self.centroids[self.entries], k)]
        best = None
        while best is None or not np.array_equal(best, found):
            best = found
            near = np.sort(np.concatenate([best, self.links[best[:, :8]].reshape(len(x), -1)], axis=1), axis=1)
            d = ((self.centroids[near] - x[:, None]) ** 2).sum(2)
            d[:, 1:][near[:, 1:] == near[:, :-1]] = np.inf
            order = d.argsort(1, kind="stable")[:, :k]
            found, d = np.take_along_axis(near, order, 1), np.take_along_axis(d, order, 1)
        return found, d


def usable(vector: str) -> F.Column:
    """True for vectors that are neither missing nor zero and have only finite components."""
    ok = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(ok & F.exists(vector, lambda x: x != 0), F.lit(False))


def lists_near(
    x: np.ndarray, graph: CentroidGraph, width: int, ratio: float, least: int, rows: np.ndarray, enough: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a row of ``x`` and a list near it.

    These are the lists among the ``width`` nearest whose centroid is less than ``ratio`` times
    as far as the nearest, in any case the ``least`` nearest ones, and as many more, of all
    lists, as it takes to have ``enough`` vectors; ``rows`` has the number in each list.
    """
    lists, d = graph.search(x, width)
    real = np.isfinite(d)
    chosen = np.sqrt(d) <= ratio * np.sqrt(d[:, :1]) + 1e-12
    chosen[:, :least] = True
    few = np.flatnonzero((rows[lists] * (chosen & real)).sum(1) < enough)
    chosen[few] = False
    row, at = np.nonzero(chosen & real)
    found = [(row, lists[row, at])]
    if len(few):
        every = nearest_rows(x[few], graph.centroids, len(graph.centroids))
        nearer = np.cumsum(rows[every], 1) - rows[every]
        row, at = np.nonzero((nearer < enough) | (np.arange(every.shape[1]) < least))
        found.append((few[row], every[row, at]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def files_in_lists(
    vectors: DataFrame, graph: CentroidGraph, width: int, ratio: float, least: int = 1, rows: np.ndarray | None = None, enough: int = 0
) -> DataFrame:
    """``vectors`` once for each list that ``lists_near`` chooses."""
    columns = vectors.columns
    rows = np.zeros(len(graph.centroids), np.int64) if rows is None else rows

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 512):
                part = batch.iloc[start : start + 512]
                row, lists = lists_near(np.stack(part["vector"]).astype(np.float64), graph, width, ratio, least, rows, enough)
                yield part.iloc[row].assign(list=lists)[[*columns, "list"]]

    return vectors.mapInPandas(file, ", ".join(f"{n} {t}" for n, t in [*vectors.dtypes, ("list", "int")]))


def nearest_neighbours(
    vectors: DataFrame,
    is_query: F.Column,
    k: int = 10,
    replicas: int = 4,
    boundary: float = 1.05,
    probes: int = 48,
    reach: float = 1.6,
    least: int = 8,
) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``(query_id, rank, vec_id, score)``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` marks the queries by
    ``vec_id``. ``score`` is the Euclidean distance in double precision, ties go to the
    smaller id, a query is no neighbour of its own. Vectors that are missing, zero or not
    finite take no part, nor do those whose length differs from most. Vectors are filed in
    up to ``replicas`` lists within ``boundary`` times the nearest centroid's distance, and
    queries search up to ``probes`` lists within ``reach`` times it, but no fewer than ``least``,
    and more where those could hold fewer than ``k`` neighbours. Each query thus gets ``k``
    rows, or one for each other vector if there are fewer.
    """
    valid = vectors.where(usable("embedding")).select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    by_size = valid.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    valid = staged(valid.where(F.size("vector") == (by_size["size"] if by_size else 0)), "nearest-valid")
    # Of equal vectors only the k + 1 smallest ids can be anybody's neighbours.
    same = Window.partitionBy("vector").orderBy("vec_id")
    distinct = staged(
        valid.select("vector", "vec_id", F.row_number().over(same).alias("n"))
        .where(F.col("n") <= k + 1)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_set("vec_id")).alias("ids"))
        .select(F.col("ids")[0].alias("id"), "ids", "vector"),
        "nearest-distinct",
    )
    queries = staged(valid.where(is_query).join(distinct.select("vector", "id"), "vector").select("vec_id", "id"), "nearest-queries")
    rows = distinct.count()
    if not rows:
        return valid.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    lists = max(1, min(rows // LIST_ROWS, MAX_LISTS))
    sample = distinct.orderBy(F.xxhash64("id")).limit(lists * SAMPLE_PER_LIST).select("vector").toPandas()
    graph = CentroidGraph.fit(np.stack(sample["vector"]), lists)

    filed = staged(files_in_lists(distinct.select("id", "vector"), graph, replicas, boundary), "nearest-lists")
    counts = filed.groupBy("list").count().toPandas()
    in_list = np.zeros(lists, np.int64)
    in_list[counts["list"]] = counts["count"]
    sizes = filed.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / SEGMENT_ROWS).cast("int").alias("segments"))
    filed = filed.join(F.broadcast(sizes), "list").withColumn("segment", F.pmod(F.xxhash64("id"), "segments").cast("int")).drop("segments")
    asked = distinct.select("id", "vector").join(queries.select("id").distinct(), "id", "left_semi")
    # A vector stands in up to ``replicas`` lists, and the query itself is among those found.
    asked = files_in_lists(asked, graph, probes, reach, least, in_list, (k + 1) * replicas).join(F.broadcast(sizes.toDF("list", "parts")), "list")
    asked = asked.withColumn("segment", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))

    def search(queries: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(own):
            stored, ids = np.stack(own["vector"]), own["id"].to_numpy()
            for query, vector in zip(queries["id"], queries["vector"]):
                d = np.sqrt(((stored - vector) ** 2).sum(1))
                best = np.lexsort((ids, d))[: k + 1]
                found.append(pd.DataFrame({"query": query, "id": ids[best], "score": d[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query": [], "id": [], "score": []})

    found = (
        asked.groupBy("list", "segment")
        .cogroup(filed.groupBy("list", "segment"))
        .applyInPandas(search, "query long, id long, score double")
        .distinct()
    )
    # A query's nearest vectors, each with the ids of all its copies that may count.
    first = Window.partitionBy("query").orderBy("score", "id")
    near = found.withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1).join(distinct.select("id", "ids"), "id")
    near = near.select("query", "score", F.explode("ids").alias("vec_id"))
    first = Window.partitionBy("query").orderBy("score", "vec_id")
    near = near.withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1).select("query", "score", "vec_id")
    answers = queries.select(F.col("vec_id").alias("query_id"), F.col("id").alias("query")).join(near, "query")
    ranks = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        answers.where("query_id <> vec_id")
        .withColumn("rank", F.row_number().over(ranks))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_neighbours_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all ``embeddings`` of ``data_dir``."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
