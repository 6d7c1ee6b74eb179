"""Exact top-k search by inner product over ball trees.

Vectors are dealt by id into shards of bounded size, each with its own ball
tree.  Queries go in blocks.  A block first searches one shard; the k-th score
it finds there is a floor that every other shard starts from, so most of their
nodes are never opened.  Inside a tree a query opens the child with the higher
upper bound, centre . query + radius * |query|, first, and skips a node whose
bound is under its current k-th score.

Components are turned into whole numbers, floor(scale * x), so scores are
exact longs and do not depend on the order of summation.  Vectors that are
null, or hold a null or non-finite component, take no part.  Only vectors of
the query's own length are candidates.  Ties go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from epipanel.llm.tables import stored, table

SHARD_ROWS = 16_384
BLOCK_QUERIES = 4_096
LEAF_ROWS = 128
EXACT_FLOAT = float(2**52)
SCALE = 256


def whole_vector(vector: Column, scale: int = SCALE) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))


def usable(vector: Column) -> Column:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf"))
    return vector.isNotNull() & F.coalesce(F.forall(vector, finite), F.lit(False))


class BallTree:
    """Vectors in leaf order, and nodes with a centre, a radius and a range of rows."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.centres, self.radii, self.ranges, self.children = [], [], [], []
        order = np.arange(len(ids))
        self._grow(vectors.astype(float), order, 0, len(ids))
        self.ids, self.vectors = ids[order], vectors[order]
        self.largest = float(np.abs(vectors).max(initial=0))

    def _grow(self, points: np.ndarray, order: np.ndarray, start: int, stop: int) -> int:
        own = points[order[start:stop]]
        centre = own.mean(axis=0)
        far = np.sqrt(((own - centre) ** 2).sum(axis=1))
        node = len(self.radii)
        self.centres.append(centre)
        self.radii.append(far.max() * (1 + 1e-9) + 1e-6)
        self.ranges.append((start, stop))
        self.children.append(None)
        if stop - start > LEAF_ROWS and far.max() > 0:
            one = own[far.argmax()]
            other = own[((own - one) ** 2).sum(axis=1).argmax()]
            order[start:stop] = order[start:stop][np.argsort(own @ (other - one), kind="stable")]
            middle = (start + stop) // 2
            self.children[node] = (self._grow(points, order, start, middle),
                                   self._grow(points, order, middle, stop))
        return node


class Search:
    """The best k rows of one tree for a block of queries."""

    def __init__(self, tree: BallTree, ids: np.ndarray, vectors: np.ndarray,
                 floor: np.ndarray, k: int) -> None:
        self.tree, self.ids, self.k, self.floor = tree, ids, k, floor.copy()
        self.queries = vectors.astype(float)
        self.norms = np.sqrt((self.queries ** 2).sum(axis=1))
        largest = tree.largest * np.abs(self.queries).max(initial=0) * max(1, vectors.shape[1])
        kind = float if largest < EXACT_FLOAT else np.int64
        self.exact, self.rows = vectors.astype(kind), tree.vectors.astype(kind)
        self.filled = np.zeros(len(ids), np.int64)
        self.scores = np.zeros((len(ids), k), np.int64)
        self.found = np.zeros((len(ids), k), np.int64)
        self._open(0, np.arange(len(ids)))

    def _bound(self, node: int, active: np.ndarray) -> np.ndarray:
        bound = (self.queries[active] @ self.tree.centres[node]
                 + self.norms[active] * self.tree.radii[node])
        return bound + np.abs(bound) * 1e-9 + 1e-3

    def _open(self, node: int, active: np.ndarray) -> None:
        if not len(active):
            return
        if self.tree.children[node] is None:
            self._scan(node, active)
            return
        left, right = self.tree.children[node]
        bounds = {left: self._bound(left, active), right: self._bound(right, active)}
        leftward = bounds[left] >= bounds[right]
        for mine, path in ((leftward, (left, right)), (~leftward, (right, left))):
            for child in path:
                self._open(child, active[mine & (bounds[child] >= self.floor[active])])

    def _scan(self, node: int, active: np.ndarray) -> None:
        start, stop = self.tree.ranges[node]
        scores = (self.exact[active] @ self.rows[start:stop].T).astype(np.int64)
        ids = self.tree.ids[start:stop]
        query, row = np.nonzero((scores >= self.floor[active][:, None])
                                & (ids[None, :] != self.ids[active][:, None]))
        if not len(query):
            return
        changed = active[np.unique(query)]
        held, slot = np.nonzero(np.arange(self.k) < self.filled[changed][:, None])
        held = changed[held]
        score = np.concatenate([self.scores[held, slot], scores[query, row]])
        query = np.concatenate([held, active[query]])
        found = np.concatenate([self.found[held, slot], ids[row]])
        order = np.lexsort((found, -score, query))
        query, score, found = query[order], score[order], found[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query, "left")
        best = rank < self.k
        query, score, found, rank = query[best], score[best], found[best], rank[best]
        self.scores[query, rank], self.found[query, rank] = score, found
        self.filled[changed] = np.bincount(query, minlength=len(self.ids))[changed]
        last = query[rank == self.k - 1]
        self.floor[last] = np.maximum(self.floor[last], self.scores[last, self.k - 1])


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(x, np.int64) for x in column])


def _search_shard(k: int):
    columns = ["query_id", "vec_id", "score"]

    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(rows):
            return pd.DataFrame({c: np.zeros(0, np.int64) for c in columns})
        tree = BallTree(rows["vec_id"].to_numpy(np.int64), _matrix(rows["vector"]))
        queries = queries.sort_values("vec_id", ignore_index=True)
        got = Search(tree, queries["vec_id"].to_numpy(np.int64), _matrix(queries["vector"]),
                     queries["floor"].to_numpy(np.int64), k)
        query, rank = np.nonzero(np.arange(k) < got.filled[:, None])
        return pd.DataFrame({"query_id": got.ids[query], "vec_id": got.found[query, rank],
                             "score": got.scores[query, rank]})

    return search


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k best-scoring rows of ``vectors`` for each row of ``queries``.

    Both have vec_id (unique) and vector (array<long>).  Returns query_id,
    rank (from 1), vec_id, score; a query's own id is never its candidate.
    """
    vectors, queries = stored(vectors, "vectors"), stored(queries, "queries")
    shards = -(-vectors.count() // SHARD_ROWS) or 1
    blocks = -(-queries.count() // BLOCK_QUERIES) or 1
    length = F.size("vector").alias("length")
    rows = vectors.select("vec_id", "vector", length,
                          F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"))
    asked = queries.select("vec_id", "vector", length,
                           F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).alias("block"))
    lowest = F.lit(-2**63).cast("long")
    first = F.pmod("block", F.lit(shards))
    every_shard, every_block = (F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
                                for n in (shards, blocks))
    keys = ["shard", "block", "length"]

    def search(own: DataFrame, against: DataFrame) -> DataFrame:
        return own.groupBy(*keys).cogroup(against.groupBy(*keys)).applyInPandas(
            _search_shard(k), "query_id long, vec_id long, score long")

    paired = rows.withColumn("block", every_block)
    home = stored(search(asked.withColumn("shard", first).withColumn("floor", lowest),
                         paired.where(F.col("shard") == first)), "first-shard")
    floors = (home.groupBy(F.col("query_id").alias("vec_id"))
              .agg(F.when(F.count("*") >= k, F.min("score")).alias("floor")))
    others = (asked.join(floors, "vec_id", "left")
              .withColumn("floor", F.coalesce("floor", lowest))
              .withColumn("shard", every_shard).where(F.col("shard") != first))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (home.unionByName(search(others, paired.where(F.col("shard") != first)))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    rows = (table(spark, data_dir, "embeddings").where(usable(F.col("embedding")))
            .select("vec_id", whole_vector(F.col("embedding")).alias("vector")))
    return top_k(rows, rows.where("vec_id % 50 = 0"))
