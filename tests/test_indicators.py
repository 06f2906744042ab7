"""Pivot, ratios and rule tagging on hand-made long rows."""

from __future__ import annotations

from decimal import Decimal

from sitetally.operators import indicators as ind
from sitetally.rules import DEFAULT_RULES

LONG = "source string, indicator string, siteCode string, siteName string, value decimal(38,6), quarter string"


def test_ratios_are_zero_when_khis_is_zero(spark):
    rows = [
        ("KHIS", "TX_CURR", "s1", "A", Decimal(50), "202406"),
        ("DATIM", "TX_CURR", "s1", "A", Decimal(40), "2024Q3"),
        ("DATIM", "TX_CURR", "s2", "B", Decimal(40), "2024Q3"),
        ("NDW", "TX_CURR", None, "C", Decimal(9), "202406"),
    ]
    out = ind.concordance(spark.createDataFrame(rows, LONG)).collect()
    got = {r["siteCode"]: (r["KHIS"], r["DATIM"], r["NDW"], r["concordance_KHIS_to_DATIM"], r["concordance_KHIS_to_NDW"]) for r in out}
    assert got == {"s1": (50.0, 40.0, 0.0, 80.0, 0.0), "s2": (0.0, 40.0, 0.0, 0.0, 0.0)}


def test_pivot_totals_equal_input_totals(spark):
    rows = [
        ("KHIS", "HTS_TST_POS", "s1", "A", Decimal("1.5"), "202401"),
        ("KHIS", "HTS_TST_POS", "s1", "a", Decimal("2"), "202402"),
        ("NDW", "HTS_TST_POS", "s1", "A", None, "202404"),
        ("DATIM", "HTS_TST_POS", None, "A", Decimal(3), "2024Q3"),
    ]
    wide = ind.pivot_sources(spark.createDataFrame(rows, LONG)).collect()
    assert [(r["KHIS"], r["DATIM"], r["NDW"]) for r in wide] == [(3.5, 0.0, 0.0)]


def test_row_matching_two_rules_counts_for_both(spark):
    from sitetally.rules import Condition, Rule

    rules = (
        Rule("KHIS", "A", (Condition("numerdom", "in", ("HV01-17",)),)),
        Rule("KHIS", "B", (Condition("numerdom", "in", ("hv01-17", "HV01-18")),)),
    )
    df = spark.createDataFrame(
        [("KHIS", "HV01-17", "s1", "n", "3", "202401"), ("KHIS", "HV01-19", "s1", "n", "4", "202401")],
        "system string, numerdom string, siteCode string, orgUnitName string, value string, period string",
    )
    tagged = ind.tagged_long(df, rules, system_col="system")
    assert sorted((r["indicator"], r["value"]) for r in tagged.collect()) == [("A", Decimal(3)), ("B", Decimal(3))]


def test_coverage_gaps_only_list_sources_with_a_rule(spark):
    rows = [
        ("KHIS", "Infant Profilaxis", "s1", "A", Decimal(1), "202401"),
        ("KHIS", "MAT_HAART", "s1", "A", Decimal(0), "202401"),
        ("DATIM", "HTS_TST_POS", "s2", "A", Decimal(1), "2024Q3"),
    ]
    out = {(r["indicator"], r["siteCode"]): r["missing"] for r in ind.coverage_gaps(spark.createDataFrame(rows, LONG), DEFAULT_RULES).collect()}
    assert out == {("MAT_HAART", "s1"): ["DATIM"], ("HTS_TST_POS", "s2"): ["KHIS", "NDW"]}
