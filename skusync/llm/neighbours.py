"""Nearest vectors by inner product, searched in a hierarchical k-means tree."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skusync.session import ensure_checkpoint_dir

#: The tree is fitted on this many vectors; all vectors are indexed in it.
SAMPLE_ROWS = 16_384
BRANCHES = 12
#: Nodes with fewer sampled vectors are not divided further.
LEAF_SAMPLE = 256
#: Sampled vectors that are searched to find how many leaves a search must visit.
CALIBRATION_QUERIES = 256
#: Vectors and queries that one task multiplies at a time.
BLOCK_ROWS = 4096


def k_means(points: np.ndarray, k: int, rounds: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Centres of k clusters, and the cluster of each point. Clusters that run empty are dropped."""
    centres = points[np.linspace(0, len(points) - 1, k).astype(int)]
    for _ in range(rounds):
        owner = nearest_centre(points, centres)
        used, owner = np.unique(owner, return_inverse=True)
        sums = np.zeros((len(used), points.shape[1]))
        np.add.at(sums, owner, points)
        centres = sums / np.bincount(owner)[:, None]
    return centres, nearest_centre(points, centres)


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points @ centres.T - 0.5 * (centres ** 2).sum(axis=1)).argmax(axis=1)


@dataclass
class KMeansTree:
    """Nodes with their centres; ``children`` is empty for leaves. Node 0 is the root."""

    centres: np.ndarray
    children: list[list[int]] = field(default_factory=list)
    visits: int = 1

    @classmethod
    def fit(cls, sample: np.ndarray) -> KMeansTree:
        centres, children = [sample.mean(axis=0)], [[]]
        waiting = [(0, sample)]
        while waiting:
            node, points = waiting.pop()
            if len(points) < LEAF_SAMPLE:
                continue
            found, owner = k_means(points, BRANCHES)
            if len(found) < 2:
                continue
            for i, centre in enumerate(found):
                children[node].append(len(centres))
                waiting.append((len(centres), points[owner == i]))
                centres.append(centre)
                children.append([])
        return cls(np.array(centres), children)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: from the root down, always to the nearest centre."""
        node = np.zeros(len(vectors), np.int64)
        waiting = [0]
        while waiting:
            parent = waiting.pop()
            if below := self.children[parent]:
                here = np.flatnonzero(node == parent)
                node[here] = np.array(below)[nearest_centre(vectors[here], self.centres[below])]
                waiting += below
        return node

    def best_leaves(self, query: np.ndarray, count: int, sizes: dict[int, int] | None = None, least: int = 0) -> list[int]:
        """``count`` leaves, best bin first: the queue holds every branch that was passed by.

        More are taken until they hold ``least`` vectors by ``sizes``, or none is left.
        """
        scores = (self.centres @ query).tolist()
        queue, found, held = [(-scores[0], 0)], [], 0
        while queue and (len(found) < count or held < least):
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                found.append(node)
                held += sizes.get(node, 0) if sizes else 0
            for child in self.children[node]:
                heapq.heappush(queue, (-scores[child], child))
        return found

    def calibrate(self, sample: np.ndarray, neighbours: int, recall: float) -> None:
        """Widen the search until it finds this share of the nearest vectors within the sample."""
        leaf = self.leaves(sample)
        step = max(1, len(sample) // CALIBRATION_QUERIES)
        own = np.arange(0, len(sample), step)
        scores = sample[own] @ sample.T
        scores[np.arange(len(own)), own] = -np.inf
        nearest = np.argsort(-scores, axis=1)[:, :min(neighbours, len(sample) - 1)]
        # At which visit the leaf of each true neighbour is reached.
        reached = np.zeros(len(self.centres), np.int64)
        for i, row in zip(own, nearest):
            order = {node: turn for turn, node in enumerate(self.best_leaves(sample[i], len(self.centres)))}
            np.add.at(reached, [order[n] for n in leaf[row].tolist()], 1)
        share = np.cumsum(reached) / max(reached.sum(), 1)
        self.visits = 1
        while self.visits < len(share) and share[self.visits - 1] < recall:
            self.visits += 1


def vectors_of(column: pa.Array) -> np.ndarray:
    return np.array(column.flatten(), np.float64).reshape(len(column), -1)


def nearest_in_block(queries: np.ndarray, vectors: np.ndarray, ids: list[list[int]], count: int) -> list[list[dict]]:
    """The ``count`` best (score, vec_id) of a block for each query; ties go to smaller ids."""
    scores = queries @ vectors.T
    worst = np.partition(scores, -min(count, len(vectors)), axis=1)[:, -min(count, len(vectors))]
    # Matrix products round differently from place to place; the scores of those kept are summed anew.
    row, column = np.nonzero(scores >= worst[:, None] - 1e-9 * (1 + np.abs(worst[:, None])))
    exact = (queries[row] * vectors[column]).sum(axis=1)
    found: list[list[tuple]] = [[] for _ in queries]
    for r, c, score in zip(row.tolist(), column.tolist(), exact.tolist()):
        found[r] += [(-score, i) for i in ids[c]]
    return [[{"score": -s, "vec_id": i} for s, i in heapq.nsmallest(count, f)] for f in found]


def nearest_neighbours(embeddings: DataFrame, queries: DataFrame, neighbours: int = 20, recall: float = 0.97) -> DataFrame:
    """The ``neighbours`` vectors with the largest inner product for each query.

    ``embeddings`` needs vec_id and embedding (an array of numbers), ``queries`` the vec_id of those to search
    for; other columns are left aside. Vectors that are null, zero, not of the usual length, or hold nulls or
    non-finite numbers take no part. Returns query_id, rank (from 1), vec_id and score, without the query
    itself and with all candidates if there are fewer. Rows that repeat a vec_id count once.

    Equal vectors are one entry of the index, with as many of their smallest ids as a result can hold, so a
    vector that fills a third of the table is compared once. Leaves and the queries that visit them are
    multiplied in blocks.
    """
    ensure_checkpoint_dir(embeddings.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow().column("embedding").to_pylist()
    lengths = [len(v) for v in sample]
    size = max(set(lengths), key=lengths.count, default=0)
    usable = usable.where(F.size("embedding") == size)
    points = np.array([v for v in sample if len(v) == size]).reshape(lengths.count(size), size)
    tree = KMeansTree.fit(points) if len(points) else KMeansTree(np.zeros((1, size)), [[]])
    if len(points) > 1:
        tree.calibrate(points, neighbours, recall)
    held = neighbours + 1  # a query finds itself too

    by_vector = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = (usable.dropDuplicates(["vec_id"]).withColumn("place", F.row_number().over(by_vector)).where(F.col("place") <= held)
                .groupBy("embedding").agg(F.min("vec_id").alias("entry"), F.collect_list("vec_id").alias("ids")))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("leaf", pa.array(tree.leaves(vectors_of(batch.column("embedding")))))

    def route(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            visited = [tree.best_leaves(v, tree.visits, sizes, held) for v in vectors_of(batch.column("embedding"))]
            yield batch.append_column("leaves", pa.array(visited, pa.list_(pa.int64())))

    index = distinct.mapInArrow(place, "embedding array<double>, entry bigint, ids array<bigint>, leaf bigint").checkpoint()
    sizes = {r["leaf"]: r["held"] for r in index.groupBy("leaf").agg(F.sum(F.size("ids")).alias("held")).collect()}
    asked = (usable.join(queries.select("vec_id").distinct(), "vec_id").select(F.col("vec_id").alias("query_id"), "embedding").distinct()
             .join(index.select("embedding", "entry"), "embedding").select("query_id", "entry").checkpoint())
    searched = index.join(asked.select("entry").distinct(), "entry", "left_semi").select("entry", "embedding")
    visits = (searched.mapInArrow(route, "entry bigint, embedding array<double>, leaves array<bigint>")
              .select("entry", "embedding", F.explode("leaves").alias("leaf")).checkpoint())

    # Leaves and their visitors are divided into blocks; each part of one meets each part of the other.
    parts = (index.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("index_parts"))
             .join(visits.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("query_parts")), "leaf"))

    def spread(rows: DataFrame, own: str, other: str) -> DataFrame:
        return (rows.join(parts, "leaf").withColumn(own, F.pmod(F.xxhash64("entry"), F.col(own)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))))

    def search(own: pa.Table, asking: pa.Table) -> pa.Table:
        vectors, asked_for = (vectors_of(t.column("embedding").combine_chunks()) for t in (own, asking))
        if not len(vectors) or not len(asked_for):
            return pa.table({"entry": pa.array([], pa.int64()), "found": pa.array([], found_type)})
        found = nearest_in_block(asked_for, vectors, own.column("ids").to_pylist(), held)
        return pa.table({"entry": asking.column("entry"), "found": pa.array(found, found_type)})

    found_type = pa.list_(pa.struct([("score", pa.float64()), ("vec_id", pa.int64())]))
    keys = ("leaf", "index_parts", "query_parts")
    found = (spread(index, "index_parts", "query_parts").groupBy(*keys)
             .cogroup(spread(visits, "query_parts", "index_parts").groupBy(*keys))
             .applyInArrow(search, "entry bigint, found array<struct<score: double, vec_id: bigint>>"))
    best = Window.partitionBy("entry").orderBy(F.desc("score"), "vec_id")
    merged = (found.select("entry", F.inline("found")).withColumn("place", F.row_number().over(best))
              .where(F.col("place") <= held))
    order = Window.partitionBy("query_id").orderBy("place")
    return (asked.join(merged, "entry").where("vec_id != query_id").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score"))
