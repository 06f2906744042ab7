import random

from sitetally.llm.line_chunks import LINE_WORDS, PAIR_WORDS, dedup_lines


def _left(rows):
    """What stays by a plain scan: every pair of lines, and every long line, is kept where it stands first."""
    passages = []
    for i, text in rows:
        lines = [] if text is None else text.split("\n")
        passages += [(i, k, 2, tuple(lines[k : k + 2])) for k in range(len(lines) - 1) if len(" ".join(lines[k : k + 2]).split()) >= PAIR_WORDS]
        passages += [(i, k, 1, (line,)) for k, line in enumerate(lines) if len(line.split()) >= LINE_WORDS]
    first, gone = {}, set()
    for i, k, n, passage in sorted(passages):
        if first.setdefault(passage, (i, k)) != (i, k):
            gone |= {(i, k + j) for j in range(n)}
    return {i: None if t is None else "\n".join(x for k, x in enumerate(t.split("\n")) if (i, k) not in gone) for i, t in rows}


def test_passages_stay_where_they_stand_first(spark):
    r = random.Random(8)
    line = lambda n=12: " ".join(r.choices("abcdefghijklmnop", k=n))
    passages = [[line() for _ in range(n)] for n in (2, 3, 5, 20)] + [[line(60)]]
    rows = [(i, "\n".join([line() for _ in range(i % 5)] + (passages[i % 5] if i % 3 == 0 else []) + [line()])) for i in range(90)]
    rows += [(100, None), (101, ""), (102, "\n".join(passages[3] + passages[3])), (103, "Title\n\n\nx"), (104, "Title\n\n\nx"), (105, rows[3][1])]
    docs = spark.createDataFrame([(*x, 1) for x in rows], "doc_id long, text string, spot int")
    got = {x.doc_id: x for x in dedup_lines(docs).collect()}
    expected = _left(rows)
    assert {i: x.text for i, x in got.items()} == expected
    assert got[104].text == "Title\n\n\nx" and got[105].text == "" and got[102].removed_chunks > 0
    # Every line of the corpus is still there once.
    assert {x for _, t in rows if t for x in t.split("\n")} == {x for t in expected.values() if t for x in t.split("\n")} | {""}
    assert dedup_lines(docs.limit(0)).isEmpty()


def test_rows_that_share_an_id(spark):
    passage = " ".join("abcdefghijkl") + "\n" + " ".join("mnopqrstuvwx")
    rows = [(1, passage), (1, passage), (1, "other\ntext"), (2, "top\n" + passage)]
    got = dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(x.text for x in got) == sorted([passage, passage, "other\ntext", "top"])


def test_passages_of_short_lines(spark):
    r = random.Random(80)
    rows = []
    for i in range(60):
        lines = [" ".join(r.choices("abcdef", k=r.choice([1, 1, 2, 3, 4, 11]))) for _ in range(r.randrange(1, 12))]
        if rows and i % 2:
            earlier = r.choice(rows)[1].split("\n")
            at = r.randrange(len(earlier))
            lines[3:3] = earlier[at : at + r.randrange(1, 12)]
        rows.append((i, "\n".join(lines)))
    first, gone = {}, set()
    for i, text in rows:
        lines = text.split("\n")
        for a in range(len(lines)):
            for b in range(a + 2, len(lines) + 1):
                run = tuple(lines[a:b])
                if len(" ".join(run).split()) >= PAIR_WORDS and first.setdefault(run, (i, a)) != (i, a):
                    gone |= {(i, k) for k in range(a, b)}
    expected = {i: "\n".join(x for k, x in enumerate(t.split("\n")) if (i, k) not in gone) for i, t in rows}
    assert {x.doc_id: x.text for x in dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()} == expected


def test_blank_lines_inside_a_passage(spark):
    verse = "\n\n\n\n".join(["one two", "three", "four five six seven eight", "nine", "ten eleven"])
    rows = [(1, verse), (2, f"top\n{verse}\nend"), (3, "one two\n\n\n\nthree")]
    got = {x.doc_id: x for x in dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i].text for i in (1, 2, 3)] == [verse, "top\nend", rows[2][1]]
    assert [got[i].removed_chunks for i in (1, 2, 3)] == [0, 1, 0]
