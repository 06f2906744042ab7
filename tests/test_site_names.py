"""NDW items are matched to org units by name and county; value versions follow arrivals."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from sitetally.operators.site_names import similar_site_names
from sitetally.operators.upsert import value_history


def test_a_value_that_returns_has_three_versions(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    rows = [("KHIS", "e", "o", "p", "c", "a", day(i + 1), i, 0, v) for i, v in enumerate(["5", "5", "7", None, None, "5"])]
    rows.append(("KHIS", None, "o", "p", "c", "a", day(9), 9, 0, "1"))
    layout = "system string, dataElement string, orgUnit string, period string, categoryOptionCombo string, attributeOptionCombo string, fetched_at timestamp, batch_id long, seq int, value string"
    got = value_history(spark.createDataFrame(rows, layout)).orderBy("version").collect()
    assert [(r.version, r.value, r.valid_from.day, r.valid_to and r.valid_to.day) for r in got] == [
        (1, "5", 1, 3), (2, "7", 3, 4), (3, None, 4, 6), (4, "5", 6, None)
    ]


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_every_name_within_the_edits_is_found(spark):
    r = random.Random(11)
    word = lambda: "".join(r.choices("abcdeéō ", k=r.randint(1, 7)))
    ends = ["", " health centre", " dispensary", " sub-county hospital"]
    tree = [("c1", None, 2, "Lake County"), ("c2", None, 2, "Hill"), *[(f"u{i}", r.choice(["c1", "c2"]), 5, "") for i in range(150)]]
    units = [(f"u{i}", "KHIS", word() + r.choice(ends)) for i in range(150)] + [("u1x", "KHIS", "no county"), ("u2", "DATIM", "other system")]
    names = []
    for _ in range(400):
        name = list(r.choice(units)[2])
        for _ in range(r.randint(0, 4)):
            at = r.randrange(len(name) + 1)
            name[at : at + r.randint(0, 1)] = r.choice(["", "x", "é", " "])
        names.append((None, " ".join(["", "".join(name).upper(), ""]), r.choice(["Lake", "hill county", None])))
    squash = lambda text: " ".join(text.lower().split())
    county = {i: {"c1": "lake", "c2": "hill"}[up] for i, up, *_ in tree[2:]}
    asked = Counter((squash(n), c.lower().removesuffix(" county")) for _, n, c in names if c and squash(n))
    want = set()
    for (name, where), items in asked.items():
        near = [(i, squash(u), _edits(name, squash(u))) for i, s, u in units if s == "KHIS" and county.get(i) == where and squash(u)]
        near = [x for x in near if x[2] * 100 <= 15 * max(len(name), len(x[1]))]
        want |= {(name, where, *x, items, x[2] == min(y[2] for y in near)) for x in near}
    got = similar_site_names(
        spark.createDataFrame(names, "siteCode string, facilityName string, countyName string"),
        spark.createDataFrame(units, "id string, system string, name string"),
        spark.createDataFrame(tree, "id string, parent_id string, level int, name string"),
    ).collect()
    assert len(got) == len(want) > 200 and {tuple(x) for x in got} == want


def test_landed_items_are_matched_and_counted_once(spark, odd):
    from sitetally.plans import ndw

    got = ndw.ndw_site_name_match(spark, odd)
    lacking = ndw.read_indicator_extract(spark, odd).filter("siteCode IS NULL").count()
    assert got.agg({"items": "sum"}).first()[0] == lacking > 0
