"""Approximate nearest neighbours by inner product, over balanced posting lists.

Vectors get one more component that makes their lengths equal, so the largest inner
product is the smallest distance. Each vector is filed under its nearest centroid and
also under others that are nearly as near. A query finds centroids through a graph
that links each to its neighbours, leaves out lists much further away than the nearest,
and is compared with every vector of the lists that remain. The nearest lists come first:
of the others, only vectors that beat what those gave are returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerpulse.llm.store import stored

POSTING = "list int, vec_id long, vector array<float>"
#: Points that are compared with all centroids at once.
PART = 1_024


@dataclass(frozen=True)
class CentroidGraph:
    """Centroids, the neighbours of each, and the length that all vectors are brought to."""

    centroids: np.ndarray
    neighbours: np.ndarray
    length: float

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.maximum(self.length ** 2 - (vectors ** 2).sum(1), 0)
        return np.hstack([vectors, np.sqrt(rest)[:, None]])

    def search(self, points: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` centroids found nearest to each point, and their distances, nearest first.

        All points walk the graph at once, each from its best centroid not yet left. Where that
        would touch as many centroids as there are, all are compared instead.
        """
        n, k = len(points), len(self.centroids)
        norms = (self.centroids ** 2).sum(1)
        own = (points ** 2).sum(1)
        if width * self.neighbours.shape[1] >= k:
            far = own[:, None] + norms - 2 * points @ self.centroids.T
            ids = np.argpartition(far, width - 1, axis=1)[:, :width]
            far = np.take_along_axis(far, ids, 1)
            left = np.ones((n, width), bool)
        else:
            seeds = np.linspace(0, k - 1, width).astype(int)
            ids = np.tile(seeds, (n, 1))
            far = own[:, None] + norms[seeds] - 2 * points @ self.centroids[seeds].T
            left = np.zeros((n, width), bool)
        rows = np.arange(n)
        while not left.all():
            at = np.where(left, np.inf, far).argmin(1)
            going = ~left[rows, at]
            left[rows, at] = True
            new = self.neighbours[ids[rows, at]]
            distance = own[:, None] + norms[new] - 2 * np.einsum("nd,nkd->nk", points, self.centroids[new])
            distance[(new[:, :, None] == ids[:, None, :]).any(2) | ~going[:, None]] = np.inf
            ids, far, left = np.hstack([ids, new]), np.hstack([far, distance]), np.hstack([left, np.zeros(new.shape, bool)])
            best = np.argpartition(far, width - 1, axis=1)[:, :width]
            ids, far, left = (np.take_along_axis(x, best, 1) for x in (ids, far, left))
        order = far.argsort(1, kind="stable")
        return np.take_along_axis(ids, order, 1), np.sqrt(np.maximum(np.take_along_axis(far, order, 1), 0))


def usable(vector: Column) -> Column:
    """False for vectors that are null, empty, zero or hold a null, NaN or infinite component."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(F.exists(F.coalesce(F.when(~odd, vector), F.array().cast("array<float>")), lambda x: x != 0), F.lit(False))


def balanced_centroids(points: np.ndarray, k: int, rounds: int = 12, pull: float = 0.5) -> np.ndarray:
    """k-means in which a crowded centroid counts as further away, in proportion to ``pull``.

    Distances are taken for some thousand points at a time, as all of them would not fit in memory.
    """
    rng = np.random.default_rng(0)
    centroids = points[rng.choice(len(points), k, replace=False)]
    size = np.full(k, len(points) / k)
    parts = np.split(points, range(PART, len(points), PART))

    def distances() -> Iterator[np.ndarray]:
        norms = (centroids ** 2).sum(1)
        return (norms - 2 * part @ centroids.T + (part ** 2).sum(1)[:, None] for part in parts)

    for _ in range(rounds):
        spread = max(float(np.concatenate([far.min(1) for far in distances()]).mean()), 1e-12)
        crowding = pull * spread * (size * k / len(points) - 1)
        own = np.concatenate([(far + crowding).argmin(1) for far in distances()])
        size = np.bincount(own, minlength=k)
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, points)
        centroids = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], points[rng.choice(len(points), k)])
    return centroids


def fit_graph(vectors: DataFrame, list_rows: int, max_lists: int, sample: int, links: int = 24) -> CentroidGraph | None:
    """Centroids from at most about ``sample`` vectors, chosen by a hash of their id; None without vectors."""
    n, length = vectors.agg(F.count("*"), F.max(F.sqrt(F.aggregate(
        "vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))))).first()
    if not n:
        return None
    chosen = vectors if n <= sample else vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < sample / n * 1_000_000)
    found = chosen.orderBy("vec_id").limit(2 * sample).select("vector").toArrow()["vector"]
    points = np.concatenate([np.zeros(0), *(part.flatten().to_numpy() for part in found.chunks)]).reshape(len(found), -1 if len(found) else 0)
    if not len(points):
        points = np.array([vectors.first()["vector"]], dtype=np.float64)
    plain = CentroidGraph(points[:1], np.zeros((1, 1), int), length)
    k = int(max(1, min(max_lists, n // list_rows, len(points) // 4)))
    centroids = balanced_centroids(plain.lift(points), k)
    norms = (centroids ** 2).sum(1)
    neighbours = [(norms - 2 * part @ centroids.T).argsort(1)[:, :links + 1].copy() for part in np.split(centroids, range(PART, k, PART))]
    return CentroidGraph(centroids, np.concatenate(neighbours), length)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, list_rows: int = 200, max_lists: int = 4096,
            sample: int = 50_000, copies: int = 4, near: float = 1.1, width: int = 96, share: float = 0.125,
            reach: float = 1.35, lead: int = 8, block_rows: int = 4_096) -> DataFrame:
    """The ``k`` rows of ``vectors`` (vec_id, vector) with the largest inner product for each query row.

    Returns query_id, rank (from 1), vec_id, score; equal scores by vec_id. A row is never its
    own neighbour, rows sharing a vec_id count once, and rows whose vector is not ``usable``
    take no part. All vectors are indexed: ``sample`` and ``max_lists`` bound only the
    centroids. A vector is filed under up to ``copies`` lists within ``near`` times its
    smallest distance; a query reads the nearest ``share`` of all lists, and of the ``width``
    nearest also those within ``reach`` times the smallest distance, and more where these
    hold too few rows. The ``lead`` nearest set the score that rows of the others must reach. Lists longer than ``block_rows`` are
    worked on in blocks.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("vector"))).select(
        "vec_id", F.col("vector").cast("array<float>").alias("vector"), is_query.alias("query"))
    graph = fit_graph(rows, list_rows, max_lists, sample)
    spark = SparkSession.getActiveSession()
    result = "query_id long, vec_id long, score double"
    if graph is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    shared = spark.sparkContext.broadcast(graph)

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        g = shared.value
        for whole in batches:
            for at in range(0, len(whole), 512):
                pdf = whole.iloc[at:at + 512]
                ids, far = g.search(g.lift(np.array(pdf["vector"].tolist(), dtype=np.float64)), min(32, len(g.centroids)))
                row, place = np.nonzero(far[:, :copies] <= near * far[:, :1] + 1e-9)
                yield pd.DataFrame({"list": ids[row, place], "vec_id": pdf["vec_id"].to_numpy()[row],
                                    "vector": pdf["vector"].to_numpy()[row]})

    postings = stored(rows.select("vec_id", "vector").mapInPandas(file, POSTING), "posting-lists")
    sizes = {r["list"]: r["count"] for r in postings.groupBy("list").count().collect()}  # one row for each centroid
    blocks = np.array([-(-sizes.get(i, 0) // block_rows) for i in range(len(graph.centroids))])
    held = np.array([sizes.get(i, 0) for i in range(len(graph.centroids))])

    n_read = min(max(width, int(np.ceil(share * len(graph.centroids)))), len(graph.centroids))

    def route(batches: Iterator[pd.DataFrame], leading: bool) -> Iterator[pd.DataFrame]:
        g = shared.value
        for whole in batches:
            for at in range(0, len(whole), 512):
                pdf = whole.iloc[at:at + 512]
                q = np.array(pdf["vector"].tolist(), dtype=np.float64)
                ids, far = g.search(np.hstack([q, np.zeros((len(q), 1))]), n_read)
                before = np.cumsum(held[ids], 1) - held[ids]
                wanted = (far <= reach * far[:, :1]) | (before < copies * (k + 1)) | (np.arange(n_read) < share * len(g.centroids))
                row, place = np.nonzero(wanted & ((np.arange(n_read) < lead) == leading))
                lists = ids[row, place]
                times = blocks[lists]
                row = np.repeat(row, times)
                block = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
                yield pd.DataFrame({"list": np.repeat(lists, times), "block": block, "vec_id": pdf["vec_id"].to_numpy()[row],
                                    "vector": pdf["vector"].to_numpy()[row], "least": pdf["least"].to_numpy(float)[row]})

    n_blocks = F.get(F.array(*map(F.lit, blocks.tolist())), F.col("list")) if blocks.max() > 1 else F.lit(1)
    dealt = postings.withColumn("block", F.pmod(F.xxhash64("vec_id"), n_blocks).cast("int"))

    def compare(wanted: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        if wanted.empty or there.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        there = there.drop_duplicates("vec_id").sort_values("vec_id")
        ids, v = there["vec_id"].to_numpy(), np.array(there["vector"].tolist(), dtype=np.float64)
        copy = pd.Series(np.unique(v, axis=0, return_inverse=True)[1].ravel())
        first = (copy.groupby(copy).cumcount() <= k).to_numpy()  # of equal vectors, those with larger ids can't be among k
        ids, v = ids[first], v[first]
        longest = np.sqrt((v ** 2).sum(1).max())
        out = []
        for at in range(0, len(wanted), 1_024):
            part = wanted.iloc[at:at + 1_024]
            own, q = part["vec_id"].to_numpy(), np.array(part["vector"].tolist(), dtype=np.float64)
            rough = q @ v.T  # equal vectors may differ in the last digits here
            rough[own[:, None] == ids] = -np.inf
            bound = part["least"].to_numpy()
            least = np.maximum(np.partition(rough, -k, axis=1)[:, -k], bound) if len(ids) > k else bound
            row, place = np.nonzero((rough >= (least - 1e-12 * longest * np.sqrt((q ** 2).sum(1)))[:, None]) & (rough > -np.inf))
            best = pd.DataFrame({"row": row, "query_id": own[row], "vec_id": ids[place], "score": (q[row] * v[place]).sum(1)})
            best = best[best["score"] >= bound[row]].sort_values(["row", "score", "vec_id"], ascending=[True, False, True])
            out.append(best.groupby("row").head(k)[["query_id", "vec_id", "score"]])
        return pd.concat(out)

    def search(queries: DataFrame, leading: bool) -> DataFrame:
        routed = queries.mapInPandas(lambda batches: route(batches, leading), POSTING.replace("vec_id", "block int, vec_id") + ", least double")
        return routed.groupBy("list", "block").cogroup(dealt.groupBy("list", "block")).applyInPandas(compare, result)

    def top(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    queries = rows.where("query").select("vec_id", "vector")
    first = stored(top(search(queries.withColumn("least", F.lit(float("-inf"))), True)), "leading-lists")
    if n_read <= lead:
        return first
    least = first.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"))
    bounded = queries.join(least, "vec_id", "left").select("vec_id", "vector", F.coalesce("least", F.lit(float("-inf"))).alias("least"))
    return top(first.select("query_id", "vec_id", "score").union(search(bounded, False)))
