import random

from sitetally.llm import language

# Made-up languages: each draws its words from syllables of its own and from some that all share.
SYLLABLES = {"aa": "ka mo ti ru", "bb": "ße lü ön da", "cc": "что ла не го", "dd": "qu ix za vo", "ee": "ñe ll rr ía"}


def _text(r, lang, n):
    parts = SYLLABLES[lang].split() * 2 + ["en", "la", "re"]
    return " ".join("".join(r.choices(parts, k=r.randint(1, 4))) for _ in range(n))


def _rows(seed, n):
    r = random.Random(seed)
    # One language has most of the documents.
    return [(seed * 10_000 + i, _text(r, lang, r.randint(5, 60)), lang) for i in range(n) for lang in [r.choice(["aa"] * 8 + [*SYLLABLES])]]


def test_held_out_accuracy_and_odd_rows(spark):
    known = _rows(1, 600) + [(None, None, "aa"), (1, "12 34", "bb"), (2, "ka mo ti", None)]
    model = language.fit_languages(spark.createDataFrame(known, "doc_id long, text string, lang string").repartition(3))
    assert model.languages == sorted(SYLLABLES)
    unseen = _rows(2, 300)
    odd = [(1, None, None), (2, "", None), (3, " 12,5 \n!", None), (4, "ка" * 300_000, None)]
    docs = spark.createDataFrame(unseen + odd, "doc_id long, text string, language string")
    got = {r.doc_id: r.language for r in language.identify_languages(docs, model).collect()}
    assert sum(got[i].lang_pred == lang for i, _, lang in unseen) >= 0.97 * len(unseen)
    assert all(0 <= r.score <= 1 for r in got.values())
    assert [got[i].lang_pred for i in (1, 2, 3, 4)] == ["und", "und", "und", "cc"]


def test_text_between_two_languages_is_ambiguous(spark):
    model = language.fit_languages(spark.createDataFrame([(1, "xyxy", "x"), (2, "vwvw", "v")], "doc_id long, text string, lang string"))
    assert model.predict("xyxyvwvw")[2] and not model.predict("xyxyxyxyxy")[2]


def test_few_languages(spark):
    docs = spark.createDataFrame([(1, "ab", None), (2, "1", None)], "doc_id long, text string, lang string")
    none = language.fit_languages(docs)
    one = language.fit_languages(docs.fillna("zz", "lang"))
    assert (none.predict("ab")[:2], one.predict("ab")[:2], one.predict("1")[:2]) == (("und", 0.0), ("zz", 1.0), ("und", 0.0))


def test_codewords_are_far_apart():
    for n in (2, 4, 7, 30):
        code = language.codewords(n)
        apart = [int((a != b).sum()) for i, a in enumerate(code) for b in code[:i]]
        assert len(code) == n and min(apart) >= code.shape[1] / 2
