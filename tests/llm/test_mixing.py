import random
from collections import defaultdict

from sitetally.llm import mixing


def test_targets_and_copies(spark):
    r = random.Random(6)
    rows = [(i, " ".join(["w"] * r.randint(1, 60)), r.choice(["a", "a", "a", "a", "b", "c", None])) for i in range(6000)]
    rows += [(9000, None, "a"), (9001, "", "zero")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(docs).collect()
    assert sorted(x.doc_id for x in got) == sorted(x[0] for x in rows)
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for x in got:
        size[x.source] += x.size
        taken[x.source] += x.copies * x.size
        target[x.source] = x.target
        assert 0 <= x.copies <= 2
    # Level by hand: sources that stop at twice their size leave the rest to the others by weight.
    weights = dict(zip(["a", "b", "c", "zero", None], [5, 2, 1, 5, 2], strict=True))
    full, rest = set(), 1.5 * sum(size.values())
    while over := {s for s in weights if s not in full and rest * weights[s] / sum(weights[t] for t in weights if t not in full) > 2 * size[s]}:
        full |= over
        rest = 1.5 * sum(size.values()) - sum(2 * size[s] for s in full)
    for s in weights:
        expected = 2 * size[s] if s in full else rest * weights[s] / sum(weights[t] for t in weights if t not in full)
        assert abs(target[s] - expected) < 1e-6 * max(expected, 1)
        assert abs(taken[s] - target[s]) <= 0.02 * target[s] + 1
    again = mixing.mix_sources(docs.repartition(7)).collect()
    assert sorted((x.doc_id, x.copies) for x in again) == sorted((x.doc_id, x.copies) for x in got)
    copies = {x.doc_id: x.copies for x in got}
    mixed = mixing.mixed_documents(docs).groupBy("doc_id").count().collect()
    assert {x.doc_id: x["count"] for x in mixed} == {i: n for i, n in copies.items() if n}


def test_empty_table(spark):
    assert mixing.mixed_documents(spark.createDataFrame([], "doc_id long, text string, source string")).isEmpty()
