"""Approximate nearest neighbours by multiprobe hashing with p-stable projections.

Each table hashes a vector by several random Gaussian projections, cut into slots of equal
width. A query visits its own bucket and the perturbed ones around it, in the order of how
likely they hold its neighbours: the least squared distance from the query's projections to
the bucket's slots comes first. Candidates of all tables are merged and ranked by their exact
inner product. Vectors get one more component that makes all norms equal, so that the
largest inner product is the smallest distance, which the hashing preserves.

How many buckets hold the true neighbours depends on the vectors: in many dimensions, or at unequal
norms, a fixed number of them misses some. An exact check follows, therefore: the worst neighbour that
a query found rules out all buckets that lie too far from it to hold a better one, and the rest
are searched. So no neighbour is missed, and the hashing decides only how much is left to check.

The index and the queries are cut into blocks, and each task searches one block of the index
for one block of queries. Work per task is bounded, whatever the number of vectors or of
equal vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOUND = "query_id long, vec_id long, score double"


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, no null or non-finite component, and not zero."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def squared_distances(places: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """The squared distance from each place to each bucket, both with one column per projection.

    All buckets together have only few different slots of a projection. The distance to each of
    those is calculated once; a product with 0 and 1 adds up the ones that make a bucket."""
    parts, belongs = [], []
    for place, slot in zip(places.T, slots.T):
        different, which = np.unique(slot, return_inverse=True)
        off = np.abs(place[:, None] - (different + 0.5)).astype(np.float32) - 0.5
        parts.append(np.maximum(off, 0) ** 2)
        belongs.append(np.arange(len(different))[:, None] == which)
    return np.hstack(parts) @ np.vstack(belongs).astype(np.float32)


class HashTables:
    """Buckets of one block of the index."""

    def __init__(self, vectors: np.ndarray, max_norm: float, tables: int, projections: int, width: float, seed: int):
        rng = np.random.default_rng(seed)
        self.vectors, self.max_norm, self.width = vectors, max_norm, width * max_norm
        self.directions = rng.standard_normal((tables, vectors.shape[1] + 1, projections))
        self.shifts = rng.uniform(0, self.width, (tables, 1, projections))
        fill = np.sqrt(np.maximum(max_norm**2 - (vectors**2).sum(1, keepdims=True), 0))
        lifted = np.hstack([vectors, fill])
        slots = np.floor((lifted @ self.directions + self.shifts) / self.width)
        self.buckets = [np.unique(s, axis=0, return_inverse=True) for s in slots]

        # Centre and radius of the first table's buckets.
        self.bucket_of = self.buckets[0][1].reshape(-1)
        order, sizes = np.argsort(self.bucket_of, kind="stable"), np.bincount(self.bucket_of)
        firsts = np.cumsum(sizes) - sizes
        self.centres = np.add.reduceat(vectors[order], firsts) / sizes[:, None]
        off = np.linalg.norm(vectors - self.centres[self.bucket_of], axis=1)
        self.radii = np.maximum.reduceat(off[order], firsts)

    def candidates(self, queries: np.ndarray, probes: int) -> np.ndarray:
        """For each query and vector of the block: whether any table's first `probes` buckets hold it.

        Queries are hashed at the norm of the indexed vectors. That keeps the order of their inner
        products, while a short query would lie almost equally far from all buckets."""
        found = np.zeros((len(queries), len(self.vectors)), bool)
        queries = queries / np.abs(queries).max(axis=1, keepdims=True)
        queries = queries * (self.max_norm / np.linalg.norm(queries, axis=1, keepdims=True))
        lifted = np.hstack([queries, np.zeros((len(queries), 1))])
        for (slots, bucket_of), directions, shift in zip(self.buckets, self.directions, self.shifts):
            if probes < len(slots):
                distance = squared_distances((lifted @ directions + shift) / self.width, slots)
                last = np.partition(distance, probes - 1, axis=1)[:, probes - 1, None]
                found |= (distance <= last)[:, bucket_of.reshape(-1)]
            else:
                found[:] = True
        return found

    def within_reach(self, queries: np.ndarray, least: np.ndarray) -> np.ndarray:
        """For each query and vector of the block: whether the vector's bucket can hold an inner product
        with the query of `least` or more. The radii get a little more, for rounding."""
        norms = np.linalg.norm(queries, axis=1, keepdims=True)
        most = queries @ self.centres.T + norms * (self.radii + 1e-9 * self.max_norm)
        return (most >= least[:, None])[:, self.bucket_of]


def kth_largest(scores: np.ndarray, k: int) -> float:
    """The k-th largest score, or minus infinity if there are fewer."""
    return np.partition(scores, -k)[-k] if len(scores) >= k else -np.inf


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    tables: int = 8,
    projections: int = 8,
    width: float = 1.0,
    probes: int = 500,
    block_rows: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """The k nearest of `vectors` for each row of `queries`, both (vec_id, embedding).

    Columns: query_id, rank from 1, vec_id and score, the inner product in double precision;
    ties go to the smaller vec_id. A query's own vec_id is not among its neighbours. Vectors
    that are null, zero or hold a null or non-finite component take no part, as queries or
    candidates. All others must have the same length."""
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).filter(usable(F.col("embedding")))
    queries = queries.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).filter(usable(F.col("embedding")))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    rows, max_norm = vectors.agg(F.count("*"), F.max(norm)).first()
    blocks, query_blocks = -(-max(rows, 1) // block_rows), -(-max(queries.count(), 1) // block_rows)

    # Block numbers have the same type on both sides; else Spark deals equal ones to different tasks.
    def block_of(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    index_side = vectors.withColumns({"block": block_of(blocks), "query_block": each(query_blocks)})
    query_side = queries.withColumns({"query_block": block_of(query_blocks), "block": each(blocks)})

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(held):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        held = held.sort_values("vec_id")
        ids, data = held["vec_id"].to_numpy(), np.stack(held["embedding"].to_numpy())
        index = HashTables(data, max_norm, tables, projections, width, seed)
        found: list[tuple] = []
        for start in range(0, len(asked), 256):
            part = asked.iloc[start : start + 256]
            points = np.stack(part["embedding"].to_numpy())
            others = part["vec_id"].to_numpy()[:, None] != ids
            hashed = index.candidates(points, probes) & others
            least = np.array([kth_largest(data[near] @ point, k) for near, point in zip(hashed, points)])
            for query_id, point, near in zip(part["vec_id"], points, index.within_reach(points, least) & others):
                of = np.flatnonzero(near)
                scores = (data[of] * point).sum(axis=1)  # equal vectors get equal scores, wherever they stand
                best = np.argsort(-scores, kind="stable")[:k]
                found += zip([query_id] * len(best), ids[of[best]], scores[best])
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    keys = ["query_block", "block"]
    found = query_side.groupBy(*keys).cogroup(index_side.groupBy(*keys)).applyInPandas(search, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
