"""Exact search for the largest inner products, by branch and bound over ball trees.

The vectors are dealt over shards, and each shard becomes a tree of balls.  No
vector in a ball can have a larger product with a query than its centre has plus
the query's length times the radius, so balls are visited from the largest such
bound down, and those below the query's current k-th score are left out.  A first
shard gives every query a k-th score to start from in all other shards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.llm.texts import stored

LEAF_ROWS = 128
SHARD_ROWS = 8_192
BLOCK_ROWS = 8_192

#: Bounds are computed in floating point; this much is added, relative to their terms, so that they hold.
SLACK = 1e-9
LOWEST = -(2**63 - 1)
FOUND = "query_id long, vec_id long, score long"


def whole_components(embeddings: pd.Series) -> np.ndarray:
    """One row per vector: each component times 256, rounded down; short vectors are filled up with 0."""
    width = max(map(len, embeddings), default=0)
    rows = [np.pad(np.asarray(e, np.float64), (0, width - len(e))) for e in embeddings]
    return np.floor(256 * np.array(rows).reshape(len(rows), width))


def of_equal_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered rows; what a long can't hold becomes the largest or smallest long.

    Floating point is exact while no partial sum can reach 2**53; beyond that
    Python's integers do the work.
    """
    if np.linalg.norm(queries, axis=1).max() * np.linalg.norm(vectors, axis=1).max() < 2.0**53:
        return (queries @ vectors.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(queries) @ whole(vectors).T, LOWEST, -LOWEST).astype(np.int64)


def first_of_runs(keys: np.ndarray, k: int) -> np.ndarray:
    """True for the first ``k`` places of each run of equal keys."""
    start = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return np.arange(len(keys)) - np.repeat(start, np.diff(np.append(start, len(keys)))) < k


class BallTree:
    """Vectors in a balanced tree: each level halves the balls above it along their widest axis."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS):
        parts = [np.arange(len(ids))]
        self.levels = [self.balls(vectors, parts)]
        while len(parts[0]) > leaf_rows:
            parts = [half for part in parts for half in self.halves(vectors, part)]
            self.levels.append(self.balls(vectors, parts))
        self.leaves = [(ids[part], vectors[part]) for part in parts]

    @staticmethod
    def halves(vectors: np.ndarray, part: np.ndarray) -> list[np.ndarray]:
        own = vectors[part]
        axis = np.argmax(np.ptp(own, axis=0))
        return np.array_split(part[np.argsort(own[:, axis], kind="stable")], 2)

    @staticmethod
    def balls(vectors: np.ndarray, parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        centres = np.array([vectors[part].mean(axis=0) for part in parts])
        return centres, np.array([np.linalg.norm(vectors[part] - c, axis=1).max() for part, c in zip(parts, centres)])

    def bounds(self, queries: np.ndarray, least: np.ndarray) -> np.ndarray:
        """What each query's products with each leaf can reach; -inf below a ball that can't reach ``least``."""
        lengths = np.linalg.norm(queries, axis=1)
        bound = np.full((len(queries), 1), np.inf)
        for centres, radii in self.levels:
            reach = np.outer(lengths, radii + SLACK * (np.linalg.norm(centres, axis=1) + radii))
            bound = np.minimum(np.repeat(bound, len(radii) // bound.shape[1], axis=1), queries @ centres.T + reach)
            bound[bound < least[:, None]] = -np.inf
        return bound

    def search(self, queries: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows of ``queries``, ids and scores of the ``k`` best vectors whose score is not under ``least``.

        Every query visits the leaves in the order of its own bounds, first one,
        then two, four and so on; queries at the same leaf share a matrix
        product.  After each step only leaves that reach the new k-th score remain.
        """
        bound, least = self.bounds(queries, least), least.copy()
        order = np.argsort(-bound, axis=1, kind="stable")
        best = tuple(np.empty(0, np.int64) for _ in range(3))
        done, step = 0, 1
        while done < len(self.leaves):
            visits = order[:, done : done + step]
            rows, places = np.nonzero(np.take_along_axis(bound, visits, axis=1) >= least[:, None])
            if not rows.size:
                break
            leaf = visits[rows, places]
            found = [self.scan(at, queries, rows[leaf == at], least, k) for at in np.unique(leaf)]
            row, ids, score = (np.concatenate(column) for column in zip(best, *found))
            by_score = np.lexsort((ids, -score, row))
            by_score = by_score[first_of_runs(row[by_score], k)]
            best = row, ids, score = row[by_score], ids[by_score], score[by_score]
            full = ~first_of_runs(row, k - 1)  # each run's k-th place, where it has one
            least[row[full]] = np.maximum(least[row[full]], score[full])
            done, step = done + step, step * 2
        return best

    def scan(self, at: int, queries: np.ndarray, rows: np.ndarray, least: np.ndarray, k: int) -> tuple:
        ids, vectors = self.leaves[at]
        score = products(queries[rows], vectors)
        low = least[rows]
        if len(ids) > k:
            low = np.maximum(low, np.partition(score, len(ids) - k, axis=1)[:, len(ids) - k])
        row, column = np.nonzero(score >= low[:, None])
        return rows[row], ids[column], score[row, column]


def search_shard(vectors: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best vectors of one shard for each query of one block."""
    if vectors.empty or queries.empty:
        return pd.DataFrame({name: np.empty(0, np.int64) for name in ("query_id", "vec_id", "score")})
    points, asked = of_equal_width(whole_components(vectors["embedding"]), whole_components(queries["embedding"]))
    ids = vectors["vec_id"].to_numpy(np.int64)
    # Equal vectors have equal scores, so only the k smallest ids of each can be in a result.
    same = np.unique(points, axis=0, return_inverse=True)[1].reshape(-1) if points.shape[1] else np.zeros(len(ids), int)
    order = np.lexsort((ids, same))
    order = order[first_of_runs(same[order], k)]
    least = queries["least"].fillna(-np.inf).to_numpy(np.float64)
    row, found, score = BallTree(ids[order], points[order]).search(asked, least, k)
    return pd.DataFrame({"query_id": queries["vec_id"].to_numpy(np.int64)[row], "vec_id": found, "score": score})


def usable(vectors: DataFrame) -> DataFrame:
    """One row per id: vectors that are not null and hold finite components only."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & finite).groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, shard_rows: int = SHARD_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query.

    Both frames have ``vec_id`` (a whole number) and ``embedding`` (an array of
    numbers); other columns are ignored.  Components count as 256 times their
    value, rounded down, so scores are whole numbers and exact.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, fewer than ``k``
    rows where there are fewer vectors.  Ties go to the smaller id, and a query
    never finds its own id.

    Vectors that are null or hold a null or non-finite component take no part,
    nor do rows without an id.  Of rows that share an id the largest vector
    counts, once.  Missing components of shorter vectors count as 0.  An empty
    table gives an empty result.

    Every shard meets every block of queries in a task of its own, so neither
    the vectors nor the queries ever have to fit into one task.
    """
    points = stored(usable(vectors), "vectors")
    asked = stored(usable(queries), "queries")
    shards, blocks = (max(1, -(-frame.count() // rows)) for frame, rows in ((points, shard_rows), (asked, block_rows)))
    points = points.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))

    def visit(first: int, last: int, asked: DataFrame) -> DataFrame:
        """The best of each shard from ``first`` to ``last``; one more than k, since a query may find itself."""
        left = points.where(F.col("shard").between(first, last)).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
        right = asked.withColumn("shard", F.explode(F.sequence(F.lit(first).cast("long"), F.lit(last).cast("long"))))
        return left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInPandas(lambda v, q: search_shard(v, q, k + 1), FOUND)

    found = stored(visit(0, 0, asked.withColumn("least", F.lit(None).cast("double"))), "first-shard")
    if shards > 1:
        least = found.groupBy(F.col("query_id").alias("vec_id")).agg(F.when(F.count("*") > k, F.min("score")).cast("double").alias("least"))
        found = found.unionByName(visit(1, shards - 1, asked.join(least, "vec_id", "left")))
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.where("query_id <> vec_id").withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
