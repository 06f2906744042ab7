"""Approximate nearest neighbours by cosine: stable random projections searched through kd-trees.

Projecting with a Gaussian matrix scales squared distances by a chi-square variable, so a few
projected dimensions order the vectors well enough to look at near ones first. Each shard of the
vectors is a kd-tree over its projections. A query visits leaves by their projected distance,
verifies the vectors inside against the originals, and stops once the chi-square test says that a
closer neighbour would have shown up by now with the asked confidence.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitetally.llm.storage import saved

#: Even, so that the chi-square distribution has a closed form.
PROJECTED = 8
CONFIDENCE = 0.99
LEAF = 512
#: Vectors to a shard and queries to a block: what one task holds at a time.
SHARD_ROWS = 8192
BLOCK_ROWS = 1024


def chi_square_quantile(p: float, degrees: int) -> float:
    """Quantile of the chi-square distribution for an even number of degrees of freedom."""
    low, high = 0.0, 1e3
    for _ in range(80):
        x = (low + high) / 2
        tail = math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))
        low, high = (x, high) if 1 - tail < p else (low, x)
    return high


@cache
def _projection(size: int) -> np.ndarray:
    return np.random.default_rng(11).normal(size=(size, PROJECTED))


def _scaled(vectors: np.ndarray) -> np.ndarray:
    """Vectors times powers of two that bring their largest components near 1, so that no square over- or underflows.

    This changes no digit of a cosine.
    """
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _leaves(points: np.ndarray) -> list[np.ndarray]:
    """Row numbers of each kd-tree leaf: halves at the median of the widest dimension."""
    done, todo = [], [np.arange(len(points))]
    while todo:
        rows = todo.pop()
        if len(rows) <= LEAF:
            done.append(rows)
            continue
        spread = np.ptp(points[rows], axis=0)
        rows = rows[np.argsort(points[rows, spread.argmax()], kind="stable")]
        todo += [rows[: len(rows) // 2], rows[len(rows) // 2 :]]
    return done


def _dots(vectors: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Dot products in double precision, summed alike for every row so that equal vectors tie."""
    return (vectors * other).sum(axis=1)


class _Shard:
    """One kd-tree: ids, vectors and their projections in the order of the leaves, and where leaves end."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, points: np.ndarray, ends: np.ndarray):
        self.ids, self.vectors, self.points, self.ends = ids, vectors, points, ends
        self.norms = np.sqrt(_dots(vectors, vectors))
        starts = np.concatenate([[0], ends[:-1]])
        self.low, self.high = np.minimum.reduceat(points, starts), np.maximum.reduceat(points, starts)
        self.reach = chi_square_quantile(CONFIDENCE, PROJECTED)

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> _Shard:
        points = _unit(vectors) @ _projection(vectors.shape[1])
        leaves = _leaves(points)
        order = np.concatenate(leaves)
        return cls(ids[order], vectors[order], points[order], np.cumsum([len(x) for x in leaves]))

    def to_row(self) -> dict[str, bytes]:
        return {name: getattr(self, name).tobytes() for name in ("ids", "vectors", "points", "ends")}

    @classmethod
    def from_row(cls, row) -> _Shard:
        ids, ends = np.frombuffer(row.ids, np.int64), np.frombuffer(row.ends, np.int64)
        return cls(ids, np.frombuffer(row.vectors).reshape(len(ids), -1), np.frombuffer(row.points).reshape(len(ids), -1), ends)

    def nearest(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the ``k`` nearest found, nearest first, ties to the smaller id."""
        point = (_unit(query[None]) @ _projection(len(query)))[0]
        norm = np.sqrt((query * query).sum())
        outside = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        bounds = (outside * outside).sum(axis=1)
        ids, scores, seen, radius = np.zeros(0, np.int64), np.zeros(0), np.zeros(0), np.inf
        for leaf in np.argsort(bounds, kind="stable"):
            # Equal vectors project alike: going on up to the found ones' distance meets all ties.
            if bounds[leaf] > radius:
                break
            rows = slice(self.ends[leaf - 1] if leaf else 0, self.ends[leaf])
            away = ((self.points[rows] - point) ** 2).sum(axis=1)
            near = (away <= radius) & (self.ids[rows] != query_id)
            if not near.any():
                continue
            ids = np.concatenate([ids, self.ids[rows][near]])
            cosines = _dots(self.vectors[rows][near], query) / (self.norms[rows][near] * norm)
            scores = np.concatenate([scores, cosines])
            seen = np.concatenate([seen, away[near]])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores, seen = ids[best], scores[best], seen[best]
            if len(ids) == k:
                # Squared distance of unit vectors is 2 - 2 cos; the small part covers rounding.
                radius = max(self.reach * (2 - 2 * scores[-1]), seen.max()) + 1e-9
        return ids, scores


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) in double precision, without vectors that are null, zero or not finite throughout."""
    v = F.col("embedding").cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), v.alias("vector")).where(
        F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    )


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest vectors by cosine for each query: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding; other columns are ignored. A query never finds rows of
    its own id. Unusable vectors take no part, vectors of another length than the query's are no
    candidates, fewer than ``k`` candidates give as many rows, and rows that repeat an id count once.
    All vectors are indexed, each shard once. Queries meet each shard in blocks, and only ``k`` rows for each query
    and shard are shuffled on.
    """
    rows = usable_vectors(vectors).dropDuplicates(["vec_id"])
    rows = rows.withColumn("size", F.size("vector"))
    shards = max(1, math.ceil(rows.count() / SHARD_ROWS))
    asked = usable_vectors(queries).dropDuplicates(["vec_id"]).withColumn("size", F.size("vector"))
    blocks = max(1, math.ceil(asked.count() / BLOCK_ROWS))
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")

    def build(key: tuple, held: pd.DataFrame) -> pd.DataFrame:
        held = held.sort_values("vec_id")
        built = _Shard.build(held["vec_id"].to_numpy(np.int64), _scaled(np.vstack(held["vector"]).astype(np.float64)))
        return pd.DataFrame([{"size": key[0], "shard": key[1], **built.to_row()}])

    index = saved(
        rows.withColumn("shard", shard)
        .groupBy("size", "shard")
        .applyInPandas(build, "size int, shard int, ids binary, vectors binary, points binary, ends binary")
    )
    asked = asked.groupBy("size", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("vec_id", "vector"))).alias("asked")
    )
    # Each block of the query set goes to every shard.
    meetings = (
        saved(asked)
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
        .join(index, ["size", "shard"])
        .repartition(max(1, shards * blocks), "shard", "block")
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for row in b.itertuples():
                shard = _Shard.from_row(row)
                for q in row.asked:
                    ids, scores = shard.nearest(q["vec_id"], _scaled(np.asarray(q["vector"], np.float64)[None])[0], k)
                    yield pd.DataFrame({"query_id": q["vec_id"], "vec_id": ids, "score": scores})

    found = meetings.select("ids", "vectors", "points", "ends", "asked").mapInPandas(search, "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
