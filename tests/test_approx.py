"""Approximate summaries checked against brute-force exact answers on the same tables."""

from __future__ import annotations

import math
from collections import defaultdict
from decimal import Decimal

from sitetally.functions.text import NUMERIC_PREFIX_PATTERN
from sitetally.operators import sketches
from sitetally.plans import reports


def _prefix(text):
    import re

    m = re.match(NUMERIC_PREFIX_PATTERN.replace("\\s", r"[ \t\n\r\f\v]"), text)
    return float(Decimal(m.group(1))) if m else 0.0


def _within(values_sorted, got, p):
    n = len(values_sorted)
    exact = math.ceil(p * n)
    slack = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values_sorted) if v == got]
    return any(abs(r - exact) <= slack for r in ranks)


def test_concordance_quantiles_within_rank_tolerance(spark, data_root):
    folder = f"{data_root}/sf0.01"
    ratios = reports.concordance_ratios(spark, folder).collect()
    groups = defaultdict(list)
    for r in ratios:
        if r["KHIS"] > 0 and r["DATIM"] > 0:
            groups[r["indicator"]].append(r["concordance_KHIS_to_DATIM"])
    for r in reports.concordance_quantiles(spark, folder).collect():
        vals = sorted(groups[r["indicator"]])
        assert r["sites"] == len(vals)
        assert r["within_10"] == sum(1 for v in vals if 90 <= v <= 110)
        for q, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            assert _within(vals, r[q], p)


def test_stored_sketches_answer_spans_after_each_delivery(spark, scratch):
    # So many sites that the sketches estimate.
    sites = {"KHIS": range(60_000), "DATIM": range(30_000, 80_000)}
    units = None
    for system, ids in sites.items():
        part = spark.range(ids.start, ids.stop).selectExpr(f"concat('{system}', id) id", f"'{system}' system", "concat('Keipsl ', id) code", "id n")
        units = part if units is None else units.unionByName(part)
    units = units.unionByName(spark.createDataFrame([("x", "KHIS", " ", -1), ("y", "KHIS", None, -1)], "id string, system string, code string, n long"))
    values = units.selectExpr("system", "id orgUnit", "if(system = 'KHIS', if(n % 2 = 0, '202402', '202405'), if(n % 2 = 0, '2024Q2', '2024W1')) period")
    table = f"{scratch}/sketches"
    near = lambda got, want, of: abs(got - want) <= 0.05 * of
    sketches.add_delivery(table, values.filter("system = 'KHIS'"), units)
    first = {(r.from_quarter, r.to_quarter): r for r in sketches.sites_in_spans(spark, table).collect()}
    assert near(first["2024Q1", "2024Q2"].khis_sites, 60_000, 60_000) and first["2024Q1", "2024Q2"].both_sites == 0
    for _ in range(2):
        sketches.add_delivery(table, values.filter("system = 'DATIM'"), units)
    got = {(r.from_quarter, r.to_quarter): r[2:] for r in sketches.sites_in_spans(spark, table).collect()}
    exact = {("2024Q1", "2024Q1"): (30_000, 0, 0), ("2024Q2", "2024Q2"): (30_000, 25_000, 0), ("2024Q1", "2024Q2"): (60_000, 25_000, 15_000)}
    assert got.keys() == exact.keys()
    for span, (khis, datim, both) in exact.items():
        assert near(got[span][0], khis, khis) and near(got[span][1], datim, datim) and near(got[span][2], both, khis + datim - both)
