import hashlib
import math
import random
import re
import zlib
from collections import Counter

from sitetally.llm import importance


def _features(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [zlib.crc32(f.encode()) % 10_000 for f in found + [f"{a} {b}" for a, b in zip(found, found[1:])]]


def _expected(docs, target):
    s, t = (Counter(b for text in texts for b in _features(text)) for texts in ([d[1] for d in docs], target))
    n_s, n_t = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * n_s / ((s[b] + 1) * n_t)))
    rows = []
    for doc_id, text in docs:
        found = _features(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((-r[3], r[0]) for r in rows if r[1] >= 39)
    ranks = {doc_id: i + 1 for i, (_, doc_id) in enumerate(able[: len(able) * 25 // 100])}
    return sorted((*r, ranks.get(r[0])) for r in rows)


def test_equals_brute_force(spark):
    r = random.Random(3)
    words = ["alpha", "Été", "x1", "ÄB", "don't", "naïve", "lot", "語", "Z", "q"]
    docs = [(i, r.choice([" ", ", ", "\n", "-"]).join(r.choices(words[: r.randint(2, 10)], k=r.randint(0, 60)))) for i in range(800)]
    docs += [(900, None), (901, ""), (902, "!!"), (903, "word " * 60_000)]
    target = ["alpha lot lot ÄB", None, "", "naïve q q"]
    # Columns that are named like those of the result must not matter.
    given = spark.createDataFrame([(*d, "x", None) for d in docs], "doc_id long, text string, score string, rank int").repartition(5)
    got = importance.rank_documents(given, spark.createDataFrame([(t,) for t in target], "text string"))
    assert sorted(map(tuple, got.collect())) == _expected(docs, target)


def test_equal_scores_go_by_id_and_repeated_rows_one_by_one(spark):
    text = "same words again and " * 5
    docs = spark.createDataFrame([(5, text)] * 30 + [(None, text)] * 10, "doc_id long, text string")
    ranks = [x["rank"] for x in importance.rank_documents(docs, docs).collect()]
    assert sorted(x for x in ranks if x) == list(range(1, 11)) and ranks.count(None) == 30


def test_drawn_documents_keep_their_columns(spark):
    docs = spark.createDataFrame([(i, f"w{i} " * 25, i, i) for i in range(40)], "doc_id long, text string, row_key int, weight int")
    drawn = importance.drawn_documents(docs, docs, percent=50)
    assert drawn.columns == docs.columns and drawn.distinct().count() == 20 and drawn.where("row_key <> doc_id or weight <> doc_id").isEmpty()


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert importance.rank_documents(docs.limit(0), docs).isEmpty()
    assert importance.rank_documents(docs, docs.limit(0), min_words=0).first()["rank"] is None
