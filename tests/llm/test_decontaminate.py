import random

from sitetally.llm import decontaminate

WORDS = [f"w{i}" for i in range(500)]


def _words(text):
    return (text or "").lower().replace(".", " ").split()


def _shingles(text, item):
    w, n = _words(text), min(5, len(_words(item)))
    return {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if n else set()


def test_matches_brute_force(spark):
    r = random.Random(3)
    items = [(i, " ".join(r.choices(WORDS, k=r.randint(5, 90)))) for i in range(40)] + [(98, "one two"), (99, None)]
    docs = [(i, " ".join(r.choices(WORDS, k=300))) for i in range(60)] + [(90, None), (91, ""), (92, "One. Two"), (93, "one two three")]
    for i in range(0, 40, 2):  # some items whole, some with a word changed
        words = items[i][1].upper().split()
        words[len(words) // 3] = "changed" if i % 4 else words[len(words) // 3]
        docs.append((100 + i, docs[i][1] + " " + " ".join(words) + ". " + docs[i + 1][1]))
    expected = {
        (d, i): len(_shingles(t, x) & _shingles(x, x)) / len(_shingles(x, x))
        for d, t in docs for i, x in items if _shingles(x, x) and len(_shingles(t, x) & _shingles(x, x)) >= 0.8 * len(_shingles(x, x))
    }
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.containment for r in decontaminate.contained_items(*frames).collect()}
    assert got == expected and len(got) > 10 and {(92, 98), (93, 98)} <= got.keys()
    assert {r.doc_id for r in decontaminate.without_leaks(*frames).collect()} == {d for d, _ in docs} - {d for d, i in expected if i != 98}


def test_only_the_leaking_row_goes(spark):
    item = "one two three four five six seven"
    docs = spark.createDataFrame([(None, f"so {item} then"), (None, "clean text"), (1, item), (1, "clean too")], "doc_id long, text string")
    left = decontaminate.without_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert sorted(x.text for x in left) == ["clean text", "clean too"]
