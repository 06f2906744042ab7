import math

import numpy as np

from sitetally.llm import neighbours


def test_recall_ties_and_unusable_vectors(spark):
    r = np.random.default_rng(5)
    data = r.normal(size=(2000, 24)) + 2 * r.normal(size=(20, 24))[r.integers(0, 20, 2000)]
    data[300:700] = data[3]  # equal vectors tie
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    rows += [(5000, None), (5050, [0.0] * 24), (5100, [math.nan] + [1.0] * 23), (5150, [math.inf] + [1.0] * 23), (5200, [None] + [1.0] * 23)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for x in neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(x.query_id, []).append(x.vec_id)
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    found = 0
    for i in range(0, 2000, 50):
        cosines = np.round(unit @ unit[i], 12)
        cosines[i] = -2
        found += len(set(np.lexsort((np.arange(2000), -cosines))[:5].tolist()) & set(got[i]))
    assert set(got) == set(range(0, 2000, 50)) and found >= 0.95 * 200
    assert got[350] == [3, 300, 301, 302, 303]


def test_few_candidates(spark):
    vectors = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (1, [1.0, 1.0])], "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(vectors, vectors.where("vec_id = 0")).collect()
    assert [(r.vec_id, round(r.score, 6)) for r in got] == [(1, 0.707107)]
    assert neighbours.nearest_neighbours(vectors.limit(0), vectors.limit(0)).isEmpty()


def test_very_large_and_very_small_vectors(spark):
    rows = [(0, [1.0, 1.0]), (1, [1e200, 0.0]), (2, [1e-200, 1e-200]), (3, [0.0, 5e-324]), (4, [-1e308, -1e308])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(vectors, vectors.where("vec_id = 0")).collect()
    assert sorted((r.vec_id, round(r.score, 9)) for r in got) == [(1, 0.707106781), (2, 1.0), (3, 0.707106781), (4, -1.0)]
