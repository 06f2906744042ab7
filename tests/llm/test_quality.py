import random

from sitetally.llm import quality


def _docs(n, seed):
    r = random.Random(seed)
    word = lambda: "".join(r.choices("etaoinshrdlu", k=r.randint(2, 9)))
    for i in range(n):
        words = [word() for _ in range(r.randint(20, 120))]
        yield i + seed * 10_000, " ".join(w + "$$$" for w in words) if i % 4 == 0 else " ".join(words) + ".", int(i % 4 > 0)


def test_held_out_accuracy_and_odd_rows(spark):
    rows = list(_docs(600, 1))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(None, 1), (5, None)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    unseen = list(_docs(200, 2)) + [(None, None, None), (1, "", None)]
    scored = quality.score_quality(spark.createDataFrame([(*r[:2], "x") for r in unseen], "doc_id long, text string, score string"), model).collect()
    assert len(scored) == len(unseen) and all(0 <= r.score <= 1 for r in scored)
    truth = {r[0]: r[2] for r in unseen if r[2] is not None}
    assert sum((r.score >= 0.3) == truth[r.doc_id] for r in scored if r.doc_id in truth) >= 0.97 * len(truth)


def test_without_labels_everything_scores_one(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    model = quality.fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert quality.score_quality(docs, model).first().score == 1
