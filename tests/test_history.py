"""Facts against the values of their time, versions in force during runs, and differences of deliveries."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from sitetally.operators import history
from sitetally.operators.upsert import VALUE_COLUMNS
from sitetally.plans import history as jobs

VALUES = (
    "system string, orgUnit string, dataElement string, period string, categoryOptionCombo string, attributeOptionCombo string, "
    "value string, fetched_at timestamp, batch_id long, seq int"
)
FACTS = "id long, orgUnitID string, dx_value string, period string, value long, created_at timestamp"


def _at(day, hour=0):
    return dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day, hours=hour)


def test_fact_reads_the_sum_of_its_moment(spark):
    combo = lambda day, value, c="c1", a="a", n=0: ("KHIS", "site", "de", "202402", c, a, value, _at(day), day, n)
    values = [
        combo(1, "5"),
        combo(1, "2", "c2", n=1),
        combo(4, "7"),  # replaces 5
        combo(6, None),  # replaces 7 by nothing
        combo(8, "1", a=None),  # has no full key, so it replaces nothing,
        combo(8, "1", a=None),  # and counts as often as it was delivered
        ("DATIM", "site", "de", "202402", "c1", "a", "99", _at(0), 0, 0),
    ]
    moments = [(0, None, 0), (1, 7, 1), (3, 7, 1), (4, 9, 4), (7, 2, 6), (9, 4, 8)]
    facts = [(i, "site", "de", "202402", 3, _at(day)) for i, (day, *_) in enumerate(moments)]
    facts += [(10, "site", "de", "202402", 3, _at(4)), (11, "elsewhere", "de", "202402", None, _at(4))]
    got = {r.id: r for r in history.values_when_stored(spark.createDataFrame(facts, FACTS), spark.createDataFrame(values, VALUES)).collect()}
    assert len(got) == len(facts)
    for i, (_, then, delivered) in enumerate(moments):
        assert (got[i].value_then, got[i].value_now) == (then, 4)
        assert got[i].delivered_at == (_at(delivered).replace(tzinfo=None) if delivered else None)
    assert got[10].value_then == 9 and got[11][5:] == (None,) * 4


def _delivery(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} {'boolean' if c == 'followup' else 'string'}" for c in VALUE_COLUMNS))


def test_difference_turns_one_delivery_into_the_other(spark):
    r = random.Random(2)
    text = lambda: r.choice([None, "", "a", "b"])
    rows = [("KHIS", "de", f"ou{i % 40}", f"2024{i % 12 + 1:02}", text(), text(), text(), text(), text(), r.choice([None, True]), text(), text()) for i in range(600)]
    # A value that moves to the next column, a copy more and a row less.
    swapped = ("KHIS", "de", "ou", "202401", "c", None, "x", None, None, None, None, None)
    moved = ("KHIS", "de", "ou", "202401", "c", None, None, "x", None, None, None, None)
    before, after = rows + [swapped], rows[1:] + [moved, rows[5]]
    one, other = _delivery(spark, before), _delivery(spark, after)
    got = Counter({(x.side, *x[2:]): x.copies for x in history.delivery_difference(one, other).collect()})
    want = Counter({("later", *k): n for k, n in (Counter(after) - Counter(before)).items()})
    want += Counter({("earlier", *k): n for k, n in (Counter(before) - Counter(after)).items()})
    assert got == want and len(want) >= 3
    back = {(x.side, *x[2:]) for x in history.delivery_difference(other, one).collect()}
    assert back == {({"later": "earlier", "earlier": "later"}[side], *k) for side, *k in want}
    assert history.delivery_difference(one, one).isEmpty()


def test_versions_in_force_equal_a_look_at_every_pair(spark):
    r = random.Random(4)
    versions = []
    for i in range(200):
        start = r.randint(-400, 400)
        end = r.choice([None, start, start + r.randint(1, 900)])
        versions.append(("KHIS", r.choice("de"), r.choice(["f1", "f2", "f3"]), "202402", "c", str(i), 1, "5", _at(start), end if end is None else _at(end)))
    requests = []
    for i in range(60):
        start = r.randint(-300, 300)
        requests.append((i, r.choice(["d", "e;d", "e;e", "x"]), "202402", r.choice(["s1", "s2", "top"]), _at(start).date(), _at(start + r.choice([-1, 0, 0, 5, 400])).date()))
    tree = [("f1", "KHIS", "f1", "s1", 5), ("f2", "KHIS", "f2", "s2", 5), ("f3", "KHIS", "f3", None, 5), ("s1", "KHIS", "s1", "top", 3), ("s2", "KHIS", "s2", "top", 3), ("top", "KHIS", "top", None, 1)]
    inside = {"s1": ["f1"], "s2": ["f2"], "top": ["f1", "f2"]}
    want = set()
    for q, dx, _, root, start, end in requests:
        for v in versions:
            opens = dt.datetime.combine(start, dt.time(), dt.timezone.utc)
            closes = dt.datetime.combine(end, dt.time(), dt.timezone.utc) + dt.timedelta(days=1)
            lasts = v[9] is None or (v[9] > opens and v[9] > v[8])
            if end >= start and v[1] in dx.split(";") and v[2] in inside[root] and v[8] < closes and lasts:
                want.add((q, v[5]))
    got = history.versions_during_runs(
        spark.createDataFrame(requests, "request_id long, dx string, period string, ou_root string, start_date date, end_date date"),
        spark.createDataFrame(versions, "system string, dataElement string, orgUnit string, period string, categoryOptionCombo string, attributeOptionCombo string, version int, value string, valid_from timestamp, valid_to timestamp"),
        spark.createDataFrame(tree, "id string, system string, name string, parent_id string, level int"),
    ).collect()
    assert len(got) == len(want) and {(x.request_id, x.attributeOptionCombo) for x in got} == want


def test_no_requests_no_versions(spark):
    empty = spark.createDataFrame([], "request_id long, dx string, period string, ou_root string, start_date date, end_date date")
    versions = spark.createDataFrame([], VALUES + ", version int, valid_from timestamp, valid_to timestamp")
    tree = spark.createDataFrame([], "id string, system string, name string, parent_id string, level int")
    assert history.versions_during_runs(empty, versions, tree).isEmpty()


def test_runs_are_never_broadcast(spark, small, capsys):
    jobs.versions_during_runs(spark, small).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line and "bin#" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
