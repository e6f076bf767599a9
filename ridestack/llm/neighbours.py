"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then filed under a leaf.
A query walks the tree best bin first: a priority queue yields leaves by how near
their centres are.  How many leaves to visit is widened until, for a set of trial
queries with known neighbours, enough of those lie in the visited leaves.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridestack.llm.shared import shuffle_partitions, written

SAMPLE_VECTORS = 20_000
BRANCHES = 8
# A node of the tree with at most this many sampled vectors is a leaf.
LEAF_SAMPLE = 40
TRIAL_QUERIES = 200
WANTED_RECALL = 0.94
# Vectors, and queries, that one piece of work compares.  Neighbouring leaves share a piece; there are at least so many pieces.
WORK_VECTORS, WORK_QUERIES = 50_000, 20_000
PIECES = 16
# Distances held in memory at a time.
DISTANCES = 4_000_000


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T


@dataclass
class Tree:
    """``children[n]`` are the nodes below node n; a node without any is a leaf.  Node 0 is the root."""

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)

    @classmethod
    def fit(cls, sample: np.ndarray, seed: int = 0) -> Tree:
        tree, random = cls(), np.random.default_rng(seed)

        def grow(points: np.ndarray) -> int:
            node = len(tree.centres)
            tree.centres.append(points.mean(0))
            tree.children.append([])
            if len(points) > LEAF_SAMPLE:
                centres = points[random.choice(len(points), BRANCHES, replace=False)]
                for _ in range(8):
                    nearest = _squared(points, centres).argmin(1)
                    centres = np.stack([points[nearest == k].mean(0) if (nearest == k).any() else centres[k] for k in range(BRANCHES)])
                parts = [points[nearest == k] for k in range(BRANCHES) if (nearest == k).any()]
                if len(parts) > 1:
                    tree.children[node] = [grow(part) for part in parts]
            return node

        grow(np.unique(sample, axis=0))
        return tree

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf under which each vector is filed."""
        leaves = np.zeros(len(vectors), np.int64)
        waiting = [(0, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            leaves[rows] = node
            if len(rows) and self.children[node]:
                nearest = _squared(vectors[rows], np.stack([self.centres[c] for c in self.children[node]])).argmin(1)
                waiting += [(child, rows[nearest == k]) for k, child in enumerate(self.children[node])]
        return leaves

    def leaves_near(self, queries: np.ndarray) -> Iterator[Iterator[int]]:
        """For each query, all leaves, best bin first."""

        def walk(distances: np.ndarray) -> Iterator[int]:
            queue = [(0.0, 0)]
            while queue:
                _, node = heapq.heappop(queue)
                if self.children[node]:
                    for child in self.children[node]:
                        heapq.heappush(queue, (distances[child], child))
                else:
                    yield node

        centres = np.stack(self.centres)
        for at in range(0, len(queries), 256):
            for distances in _squared(queries[at : at + 256], centres):
                yield walk(distances.tolist())


def _nearest(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest of ``vectors`` for each query, by exact distance and then ``vec_id``; never its own id.

    If the queries have ``leaves``, only vectors filed under one of those are candidates.
    """
    vectors = vectors.sort_values(["leaf", "vec_id"])
    stored = np.ascontiguousarray(np.stack(vectors["vector"]))
    # Of equal vectors, only the k + 1 smallest ids can be among the k nearest of another id.
    same = pd.Series(np.unique(stored.view(f"V{stored.itemsize * stored.shape[1]}").ravel(), return_inverse=True)[1].ravel())
    few = (same.groupby(same).cumcount() <= k).to_numpy()
    vec_ids, leaves, points = vectors["vec_id"].to_numpy()[few], vectors["leaf"].to_numpy()[few], stored[few].astype(float)
    starts = np.flatnonzero(np.diff(leaves, prepend=-1))
    ends = np.append(starts[1:], len(leaves))
    largest = (points**2).sum(1).max()
    found = []
    step = max(1, DISTANCES // len(points))
    for at in range(0, len(queries), step):
        part = queries.iloc[at : at + step]
        wanted, ids = np.stack(part["vector"]).astype(float), part["query_id"].to_numpy()
        if "leaves" in part:
            asking = pd.DataFrame({"leaf": part["leaves"].to_numpy(), "row": np.arange(len(part))}).explode("leaf").groupby("leaf")["row"].apply(np.array)
            rough = np.full((len(part), len(points)), np.inf)
            for start, end in zip(starts, ends):
                if leaves[start] in asking.index:
                    rows = asking[leaves[start]]
                    rough[rows, start:end] = _squared(wanted[rows], points[start:end])
        else:
            rough = _squared(wanted, points)
        rough[ids[:, None] == vec_ids] = np.inf
        limit = np.full(len(part), np.inf)
        if len(points) > k:
            # The quick formula rounds; everything within its error of the k-th is measured exactly.
            limit = np.partition(rough, k - 1)[:, k - 1] + 1e-12 * ((wanted**2).sum(1) + largest) * points.shape[1]
        row, near = np.nonzero((rough <= limit[:, None]) & (rough < np.inf))
        score = np.sqrt(((points[near] - wanted[row]) ** 2).sum(1))
        order = np.lexsort((vec_ids[near], score, row))
        best = pd.DataFrame({"query_id": ids[row], "vec_id": vec_ids[near], "leaf": leaves[near], "score": score, "row": row}).iloc[order]
        found.append(best[best.groupby("row").cumcount() < k].drop(columns="row"))
    return pd.concat(found)


FOUND = "query_id long, vec_id long, leaf long, score double"


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector`` of the rows that can be compared.

    Left out are null and all-zero vectors, those with a null, NaN or infinite
    component, and those whose length is not the most common one.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", F.col(column).alias("vector")).where(
        F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    )
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (common["n"] if common else 0))


def search(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each row of ``queries``, by Euclidean distance.

    Both have ``vec_id`` and ``vector`` as ``usable`` gives them.  Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller ``vec_id``.  Rows
    with the query's own ``vec_id`` are no candidates.  A query listed several times
    is answered once, for its smallest vector.
    """
    spark = vectors.sparkSession
    total = vectors.count()

    def sampled(rows: int, seed: int) -> DataFrame:
        return vectors.where(F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(1_000_003)) <= 1_000_003 * rows / max(total, 1)).limit(rows)

    sample = sampled(SAMPLE_VECTORS, 1).select("vector").toPandas()["vector"]
    if sample.empty:
        sample = vectors.limit(SAMPLE_VECTORS).select("vector").toPandas()["vector"]
    if sample.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    tree = Tree.fit(np.stack(sample).astype(float))

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=tree.leaf_of(np.stack(batch["vector"]).astype(float)))

    filed = written(vectors.select("vec_id", "vector").mapInPandas(file, "vec_id long, vector array<float>, leaf long"), "filed-vectors")
    # One row per leaf; the sample bounds their number.
    sizes = {r["leaf"]: r["count"] for r in filed.groupBy("leaf").count().collect()}

    trials = sampled(TRIAL_QUERIES, 2).select(F.col("vec_id").alias("query_id"), "vector").toPandas()

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield _nearest(trials, batch, k)

    truth = _ranked(filed.mapInPandas(compare, FOUND), k).select("query_id", "leaf").toPandas()
    of_trial = truth.groupby("query_id")["leaf"].apply(list).to_dict()
    needed = []
    if of_trial:
        for query_id, near in zip(trials["query_id"], tree.leaves_near(np.stack(trials["vector"]).astype(float))):
            place = {leaf: n for n, leaf in enumerate(near, 1)}
            needed += [place[leaf] for leaf in of_trial.get(query_id, [])]
    visits = int(np.quantile(needed, WANTED_RECALL, method="higher")) if needed else len(sizes)

    # Leaves are numbered along the tree, so those of one piece lie close together.  A leaf too large for a piece gets several of its own.
    size = min(WORK_VECTORS, -(-total // PIECES))
    pieces: dict[int, range] = {}
    piece, held = 0, 0
    for leaf in sorted(sizes):
        if held and held + sizes[leaf] > size:
            piece, held = piece + 1, 0
        pieces[leaf] = range(piece, piece + -(-sizes[leaf] // WORK_VECTORS))
        piece, held = pieces[leaf][-1], held + sizes[leaf]

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            rows = []
            for query_id, vector, near in zip(batch["query_id"], batch["vector"], tree.leaves_near(np.stack(batch["vector"]).astype(float))):
                seen, visited = 0, defaultdict(list)
                for n, leaf in enumerate(near, 1):
                    # Sparse leaves are no reason to return fewer than k.
                    if n > visits and seen > 4 * k:
                        break
                    seen += sizes.get(leaf, 0)
                    for piece in pieces.get(leaf, ()):
                        visited[piece].append(leaf)
                rows += [(query_id, vector, piece, leaves) for piece, leaves in visited.items()]
            yield pd.DataFrame(rows, columns=["query_id", "vector", "piece", "leaves"])

    asked = queries.groupBy(F.col("vec_id").alias("query_id")).agg(F.min("vector").alias("vector"))
    query_parts = -(-asked.count() // WORK_QUERIES)
    visited = (
        asked.repartition(shuffle_partitions(spark), "query_id")
        .mapInPandas(visit, "query_id long, vector array<float>, piece long, leaves array<long>")
        .withColumn("query_part", F.pmod(F.xxhash64("query_id"), F.lit(max(query_parts, 1)).cast("long")))
    )
    # One row per leaf.
    placed = spark.createDataFrame([(leaf, of[0], len(of)) for leaf, of in pieces.items()], "leaf long, first_piece long, own_pieces long")
    dealt = (
        filed.join(F.broadcast(placed), "leaf")
        .withColumn("piece", F.col("first_piece") + F.pmod(F.xxhash64("vec_id"), F.col("own_pieces")))
        .select("vec_id", "vector", "leaf", "piece", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(query_parts, 1) - 1).cast("long"))).alias("query_part"))
    )

    def answer(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if vectors.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "leaf": [], "score": []})
        return _nearest(queries, vectors, k)

    found = dealt.groupBy("piece", "query_part").cogroup(visited.groupBy("piece", "query_part")).applyInPandas(answer, FOUND)
    return _ranked(found, k).select("query_id", F.col("rank").cast("int"), "vec_id", "score")
